"""Jobs that build on what earlier runs left: hand-worked and brute-force results (all rows are made up for the tests)."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staffline.operators.matching import k_nearest_by_date
from staffline.plans.activity import refresh_daily_activity
from staffline.plans.billing import double_booked_hours
from staffline.plans.people import erase_deleted_applicants, merge_candidate_imports
from staffline.plans.rolling import number_workers, rolling_workforce, store_active_workers
from staffline.sinks.tables import overwrite_table
from staffline.streaming import corrections, funnel
from staffline.streaming.sources import file_stream
from staffline.workspace import run_database

DAY = dt.date(2024, 1, 1)


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


@pytest.mark.parametrize("k", [1, 3, 8])
def test_k_nearest_equal_brute_force(spark, k):
    rng = random.Random(k)
    candidates = [(i, rng.choice("ab"), day(rng.randrange(40)) if rng.random() < 0.9 else None) for i in range(120)] + [(900, "c", day(3))]
    queries = [(g, day(d)) for g in "abcd" for d in range(-5, 45, 3)] + [(None, day(1)), ("a", None)]
    got = k_nearest_by_date(spark.createDataFrame(queries + queries, "g string, q date"),
                            spark.createDataFrame(candidates, "id long, g string, d date"), "g", "q", "d", "id", k)
    want = set()
    for g, q in queries:
        near = sorted((abs((d - q).days), i, d) for i, own, d in candidates if own == g and d and q)[:k]
        want |= {(g, q, n, i, d, days) for n, (days, i, d) in enumerate(near, 1)}
    rows = [tuple(r) for r in got.select("g", "q", "position", "id", "d", "distance_days").collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_rolling_workforce_adds_weeks(spark):
    def history(rows):
        full = [(day(7 * w), "Active", "1", "01200", d, day(-99), None, a) for w, d, a in rows]
        return spark.createDataFrame(full, "snapshot_date date, position_status string, file_number string, client_code string, "
                                           "home_department_code string, hire_date date, rehire_date date, associate_id string")

    rng, db = random.Random(1), run_database(spark, "test_rolling")
    rows = [(w, rng.choice(["000001", "000002"]), f"E{rng.randrange(60)}") for w in range(6) for _ in range(25)]
    store_active_workers(history([r for r in rows if r[0] < 4]), db)
    store_active_workers(history(rows), db)  # only weeks 4 and 5 are new
    want = {(d, day(7 * end), n, len({a for w, own, a in rows if own == d and end - n < w <= end}))
            for d in ("000001", "000002") for end in range(6) for n in (1, 3)}
    assert {tuple(r) for r in rolling_workforce(spark, db, (1, 3)).collect()} == want
    numbers = sorted(r.number for r in spark.table(f"{db}.worker_numbers").filter("department_number = '000001'").collect())
    assert numbers == list(range(len(numbers)))


def test_workers_are_numbered_without_gaps(spark):
    workers = spark.range(500).select(F.lit("d").alias("department_number"), F.col("id").cast("string").alias("associate_id"))
    first = number_workers(workers.filter("associate_id < 200"), None)
    rest = number_workers(workers.unionByName(workers), first)
    assert sorted(r.number for r in first.unionByName(rest).collect()) == list(range(500))


def test_daily_activity_rewrites_changed_days_only(spark, scratch):
    at = dt.datetime(2024, 1, 1)
    rows = [(1, 1, 1, at, at), (2, 1, None, at, at), (3, 2, 1, at + dt.timedelta(days=1), at + dt.timedelta(days=1)),
            (4, 3, 2, at, at + dt.timedelta(days=9)), (4, 3, 2, at, at + dt.timedelta(days=9))]
    events = spark.createDataFrame(rows, "event_id long, applicant_id long, recruiter_id long, created_at timestamp_ntz, loaded_at timestamp_ntz")
    path = f"{scratch}/activity"
    refresh_daily_activity(events, path, upto=at + dt.timedelta(days=2))
    assert sorted(map(tuple, refresh_daily_activity(events, path).collect())) == [(day(0), 3, 2, 2, 1, True), (day(1), 1, 1, 1, 0, False)]
    files = {f for f in spark.read.parquet(path).inputFiles()}
    assert not any(r.recomputed for r in refresh_daily_activity(events, path).collect())
    assert {f for f in spark.read.parquet(path).inputFiles()} == files


def test_overlaps_reach_over_span_ends(spark):
    rows = [("a", 0, 100), ("b", 90, 20), ("c", 95, 5), ("d", 110, 10), ("e", 300, 10)]
    entries = spark.createDataFrame([(i, "1.csv", "m", None, str(s), str(n)) for i, s, n in rows] + [("e", "0.csv", "m", None, "0", "999")],
                                    "time_entry_id string, export_file string, username string, category string, start string, time_tracked string")
    for span in (10, 1000):
        got = {r.time_entry_id: round(r.double_hours * 3_600_000) for r in double_booked_hours(entries, span).collect()}
        assert got == {"b": 10, "c": 5}


def test_candidates_merge_through_others(spark):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    imports = spark.createDataFrame([
        (1, "x", "Ann", None, " A@x.org ", None, new), (2, "y", " ", "Lee", "b@x.org", "1 555 010 0001", old), (3, "y", "Bo", "Ray", None, None, old),
    ], "import_id long, list_name string, first_name string, last_name string, email string, phone_number string, updated_at timestamp_ntz")
    applicants = spark.createDataFrame([(7, "a@X.org", "555-010-0001", None), (8, "b@x.org", None, None), (9, "b@x.org", None, old)],
                                       "applicant_id long, email string, phone_number string, deleted_at timestamp_ntz")
    assert sorted(map(tuple, merge_candidate_imports(imports, applicants).collect())) == [
        (1, 2, 7, 2, "Ann", "Lee", "a@x.org", "5550100001"), (3, 1, None, 0, "Bo", "Ray", None, None)]


def test_erasure_happens_once_and_spares_others(spark):
    db, gone = run_database(spark, "test_erasure"), dt.datetime(2024, 1, 1)
    overwrite_table(spark.createDataFrame([(1, gone), (2, None), (3, gone)], "applicant_id long, deleted_at timestamp_ntz"), f"{db}.applicants")
    for table, ids in (("applications", [1, 1, 2, 2, None]), ("portal_events", [1, 5]), ("screen_scores", [2])):
        overwrite_table(spark.createDataFrame([(i, "x") for i in ids], "applicant_id long, note string"), f"{db}.{table}")
    assert sorted(map(tuple, erase_deleted_applicants(spark, db).collect())) == [(1, gone, 2, 1, 0), (3, gone, 0, 0, 0)]
    assert [r[0] for r in spark.table(f"{db}.applications").orderBy("applicant_id").collect()] == [None, 2, 2]
    assert [r[0] for r in spark.table(f"{db}.portal_events").collect()] == [5] and spark.table(f"{db}.applicants").count() == 1
    assert erase_deleted_applicants(spark, db).count() == 0


ENTRY = "time_entry_id string, export_file string, category string, time_tracked_text string, start string"


def test_corrections_book_differences_once(spark, scratch):
    def export(name, *rows):
        spark.createDataFrame([(i, name, c, t, s) for i, c, t, s in rows], ENTRY).coalesce(1).write.mode("append").parquet(f"{scratch}/drop")

    def run(folder="a", **options):
        return corrections.stream_corrections(file_stream(spark, f"{scratch}/drop", ENTRY), f"{scratch}/{folder}", f"{scratch}/{folder}-log", **options)

    january, may = "1704067200000", "1714521600000"
    export("1.csv", ("x", "BILLABLE - NORTH", "1:00", january), ("y", "Other", "2", january))
    assert {(r.time_entry_id, r.change) for r in run().collect()} == {("x", Decimal("175.00")), ("y", Decimal("0.00"))}
    export("2.csv", ("x", "BILLABLE - NORTH", "2:00", january), ("y", "Other", "2", january), ("z", None, "1", may))
    export("3.csv", ("x", "BILLABLE - PINE", "2:00", january))
    for _ in range(2):  # a restart without new files changes nothing
        booked = {(r.time_entry_id, r.export_file): (r.previous_client, r.change) for r in run().collect()}
        assert booked == {("x", "1.csv"): (None, Decimal("175.00")), ("x", "2.csv"): ("NORTH", Decimal("175.00")),
                          ("x", "3.csv"): ("NORTH", Decimal("-125.00")), ("y", "1.csv"): (None, Decimal("0.00")), ("z", "2.csv"): (None, Decimal("0.00"))}
    latest = {r.time_entry_id: (r.export_file, r.Client) for r in corrections.read_latest_versions(spark, f"{scratch}/a").collect()}
    assert latest == {"x": ("3.csv", "PINE"), "y": ("2.csv", "Other"), "z": ("2.csv", None)}

    run("b", keep_days=30)  # May's entry closes January, one export later
    export("4.csv", ("x", "BILLABLE - NORTH", "1:00", may))
    booked = {r.export_file: r.previous_client for r in run("b", keep_days=30).filter("time_entry_id = 'x'").collect()}
    assert booked == {"1.csv": None, "2.csv": "NORTH", "3.csv": "NORTH", "4.csv": None}  # the old state is gone


def test_corrections_compare_a_batch_without_a_call_per_entry(spark):
    known = spark.createDataFrame([("x", "2", "NORTH", 1.0, Decimal("175.00"))], f"time_entry_id string, {corrections.VERSION}")
    versions = spark.createDataFrame([(i, f, "PINE", float(h), Decimal(h)) for i, f, h in (
        ("x", "1", 9), ("x", "2", 9), ("x", "4", 4), ("x", "3", 3), ("x", "3", 3), (None, "1", 1), (None, "2", 2))], known.schema)
    compared = corrections.compare_versions(versions, known)
    assert {(r.time_entry_id, r.export_file, r.before and r.before.export_file) for r in compared.collect()} == {
        ("x", "3", "2"), ("x", "4", "3"), (None, "1", None), (None, "2", "1")}
    assert compared.count() == 4
    plan = compared._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("Python", "Pandas", "NestedLoop", "Cartesian"))


def test_funnel_takes_rows_in_any_order(spark, scratch):
    at = [dt.datetime(2024, 3, n) for n in range(1, 9)]
    schemas = {"applications": "requisition_id long, applicant_id long, created_at timestamp_ntz",
               "events": "requisition_id long, applicant_id long, event_kind string, type_id int, created_at timestamp_ntz",
               "scores": "requisition_id long, applicant_id long, score_kind string, score decimal(5,2), created_at timestamp_ntz"}

    def drop(name, rows):
        spark.createDataFrame(rows, schemas[name]).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")

    def run():
        return funnel.stream_funnel(*[file_stream(spark, f"{scratch}/{n}", s) for n, s in schemas.items()], f"{scratch}/out", f"{scratch}/log").collect()

    drop("events", [(1, 1, "offer_response", 1, at[6]), (1, 1, "view", None, at[2]), (1, 1, "stage", 3, dt.datetime(2023, 5, 1)), (2, 2, "view", None, at[0])])
    drop("scores", [(1, 1, "chat", Decimal("50"), at[3]), (1, 1, "chat", Decimal("60"), at[3])])
    drop("applications", [(9, 9, at[0])])
    assert [(r.requisition_id, r.first_view_at) for r in run()] == [(9, None)]
    drop("applications", [(1, 1, at[1]), (1, 1, at[0])])
    drop("events", [(1, 1, "view", None, at[1]), (1, 1, "stage", 3, at[4])])
    row = next(r for r in run() if r.requisition_id == 1)
    assert (row.applied_at, row.first_view_at, row.interview_at, row.hired_at, row.chat_score) == (at[0], at[1], at[4], at[6], Decimal("60.00"))
