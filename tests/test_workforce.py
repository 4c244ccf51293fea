"""Roster cleaning, headcount and the weekly load on small invented rosters."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staffline.plans.workforce import (
    REQUIRED_COLUMNS, ROSTER_TEXT_COLUMNS, RosterValidationError, active_headcount, clean_roster, rename_raw_headers,
    validate_week, weekly_roster_load,
)
from staffline.workspace import run_database

# Invented workers; every value is made up for the tests.
FIVE_WORKERS = [
    ("EMP001", "2023-01-01", "Active", "123", "01200"),
    ("EMP002", "2023-01-01", "Active", "456", "01100"),
    ("EMP003", "2023-01-01", "Terminated", "789", "01200"),
    ("EMP004", None, "Active", "101", "01200"),
    ("EMP005", "2024-02-01", "Active", "112", "01200"),
]


def roster(spark, rows, week=dt.date(2024, 1, 15), extra=None):
    """Raw roster rows with only the listed cells filled; the rest are NULL text."""
    data = []
    for i, (worker, hire, status, dept, client) in enumerate(rows):
        cells = {c: None for c in ROSTER_TEXT_COLUMNS}
        cells.update(file_number=f"{i + 1:06d}", associate_id=worker, hire_date=hire, position_status=status,
                     home_department_code=dept, client_code=client, payroll_name=f"Worker {i}",
                     home_department_description=f"Dept {dept}")
        cells.update((extra or {}).get(worker, {}))
        data.append((week, *[cells[c] for c in ROSTER_TEXT_COLUMNS]))
    schema = "workbook_date date, " + ", ".join(f"{c} string" for c in ROSTER_TEXT_COLUMNS)
    return spark.createDataFrame(data, schema)


def test_five_workers_one_active(spark):
    history = clean_roster(roster(spark, FIVE_WORKERS))
    assert history.count() == 5
    rows = active_headcount(history).collect()
    assert [(r.department_number, r.active_count, r.report_date) for r in rows] == [("000123", 1, dt.date(2024, 1, 8))]


def test_three_workers_two_departments(spark):
    rows = [("EMP001", "2023-01-15", "Active", "123", "01200"), ("EMP002", "2022-06-01", "Active", "456", "01200"),
            ("EMP003", "2023-03-10", "Active", "789", "01100")]
    raw = roster(spark, rows, extra={"EMP002": {"rehire_date": "2023-02-01"}})
    got = sorted((r.department_number, r.active_count) for r in active_headcount(clean_roster(raw)).collect())
    assert got == [("000123", 1), ("000456", 1)]


def test_cleaning_keeps_rows_and_types(spark):
    raw = roster(spark, FIVE_WORKERS + FIVE_WORKERS[:1], extra={"EMP001": {"requisition_id": "1001.0", "applicant_id": "7"}})
    history = clean_roster(raw)
    assert history.count() == 6
    assert dict(history.dtypes)["requisition_id"] == "bigint"
    assert history.filter(F.col("associate_id") == "EMP001").select("requisition_id").distinct().first()[0] == 1001


def test_code_length_check_and_null_warnings(spark):
    raw = roster(spark, FIVE_WORKERS)
    history = clean_roster(raw)
    assert validate_week(history)["file_number"] == 0
    bad = history.withColumn("home_department_code", F.lit("12345"))
    with pytest.raises(RosterValidationError):
        validate_week(bad)


def test_workbook_headers_renamed(spark):
    df = spark.createDataFrame([("1", "x", "y")], "`File Number` string, `Associate ID` string, `Previous Termination Date.1` string")
    out = rename_raw_headers(df)
    assert out.columns == ["file_number", "associate_id"]
    assert set(REQUIRED_COLUMNS) >= {"file_number", "associate_id"}


def test_weekly_load_guard_and_force(spark):
    db = run_database(spark, "test_roster")
    raw = roster(spark, FIVE_WORKERS)
    first = weekly_roster_load(spark, raw, db, created_at=dt.datetime(2024, 1, 15, 6))
    assert [(r.department_number, r.active_count) for r in first.collect()] == [("000123", 1)]
    # A rerun without force writes nothing and returns the stored week.
    changed = roster(spark, FIVE_WORKERS, extra={"EMP003": {"position_status": "Active"}})
    again = weekly_roster_load(spark, changed, db)
    assert again.count() == 1
    assert spark.table(f"{db}.roster_history").count() == 5
    forced = weekly_roster_load(spark, changed, db, force=True)
    assert sorted(r.department_number for r in forced.collect()) == ["000123", "000789"]
    assert spark.table(f"{db}.roster_history").count() == 5
    # A second week stays separate.
    weekly_roster_load(spark, roster(spark, FIVE_WORKERS, week=dt.date(2024, 1, 22)), db)
    assert spark.table(f"{db}.roster_history").select("snapshot_date").distinct().count() == 2


def test_weekly_load_requires_headers(spark):
    raw = roster(spark, FIVE_WORKERS).drop("associate_id")
    with pytest.raises(ValueError, match="associate_id"):
        weekly_roster_load(spark, raw, run_database(spark, "test_roster"))


def test_headcount_by_firm_cases(spark):
    from staffline.plans.workforce import ROSTER_TEXT_COLUMNS, clean_roster, headcount_by_firm

    # Invented roster rows: (associate, department, status, client code, hire date).
    rows = [("A1", "100", "Active", "01200", "2024-01-01"), ("A1", "101", "Active", "01200", "2024-01-01"),
            ("A2", "100", "Active", "01200", "2024-01-01"), ("A3", "200", "Active", "01200", "2024-01-01"),
            ("A4", "300", "Active", "01200", "2024-01-01"), ("A5", "100", "Terminated", "01200", "2024-01-01"),
            ("A6", "100", "Active", "01100", "2024-01-01"), ("A7", "100", "Active", "01200", "2024-06-03")]
    data = []
    for worker, dept, status, code, hire in rows:
        cells = {c: None for c in ROSTER_TEXT_COLUMNS}
        cells.update(associate_id=worker, home_department_code=dept, position_status=status, client_code=code,
                     hire_date=hire, file_number="F" + worker)
        data.append((dt.date(2024, 6, 3), *[cells[c] for c in ROSTER_TEXT_COLUMNS]))
    history = clean_roster(spark.createDataFrame(
        data, "workbook_date date, " + ", ".join(f"{c} string" for c in ROSTER_TEXT_COLUMNS)))
    depts = spark.createDataFrame([("000100", 1, "x"), ("000101", 1, "y"), ("000200", 1, "z"), ("000200", 2, "z")],
                                  "code string, firm_id bigint, description string")
    firms = spark.createDataFrame([(1, "One", "c1"), (2, "Two", "c2")], "firm_id bigint, name string, firm_code string")
    got = {r.firm_id: (r.firm_name, r.active_count) for r in headcount_by_firm(history, depts, firms).collect()}
    # A1 counts once across two departments of firm 1; A3's code belongs to both firms; A4's to none.
    assert got == {1: ("One", 3), 2: ("Two", 1), None: (None, 1)}


def test_department_turnover_cases(spark):
    from staffline.plans.workforce import ROSTER_TEXT_COLUMNS, clean_roster, department_turnover

    # Invented roster weeks: (week, associate, department, status).
    w1, w2, w3 = dt.date(2024, 6, 3), dt.date(2024, 6, 10), dt.date(2024, 6, 17)
    rows = [(w1, "A", "100", "Active"), (w1, "B", "100", "Active"), (w1, "C", "100", "Active"),
            (w1, "D", "200", "Active"), (w1, "D", "100", "Active"),
            (w2, "A", "100", "Active"),                              # stays
            (w2, "B", "200", "Active"),                              # moves: not a leaver
            (w2, "C", "100", "Terminated"),                          # leaves
            (w2, "E", "200", "Active"),                              # joins
            (w3, "A", "100", "Active"), (w3, "B", "200", "Active")]  # E leaves
    data = []
    for week, worker, dept, status in rows:
        cells = {c: None for c in ROSTER_TEXT_COLUMNS}
        cells.update(associate_id=worker, home_department_code=dept, position_status=status, client_code="01200",
                     hire_date="2024-01-01", file_number="F" + worker)
        data.append((week, *[cells[c] for c in ROSTER_TEXT_COLUMNS]))
    history = clean_roster(spark.createDataFrame(
        data, "workbook_date date, " + ", ".join(f"{c} string" for c in ROSTER_TEXT_COLUMNS)))
    got = {(r.department_number, r.week): (r.prior_active, r.leavers, r.turnover_rate)
           for r in department_turnover(history).collect()}
    # D was active in two departments in week 1 and is gone in week 2, so both lose D.
    assert got == {("000100", w2): (4, 2, 0.5), ("000200", w2): (1, 1, 1.0),
                   ("000100", w3): (1, 0, 0.0), ("000200", w3): (2, 1, 0.5)}


def test_explicit_snapshot_matches_latest(spark, sf001):
    from staffline.plans.workforce import clean_roster, current_tenure, latest_value
    from staffline.sources.tables import read_table

    history = clean_roster(read_table(spark, sf001, "roster_rows"))
    latest = latest_value(history, "snapshot_date")
    looked_up = sorted(map(tuple, current_tenure(history).collect()), key=str)
    named = sorted(map(tuple, current_tenure(history, snapshot=latest).collect()), key=str)
    assert looked_up == named and named
    earlier = sorted({r.snapshot_date for r in history.select("snapshot_date").distinct().collect()})[0]
    assert {r.snapshot_date for r in current_tenure(history, snapshot=earlier).collect()} == {earlier}


def test_append_twice_doubles_rows_and_aligns_columns(spark):
    from staffline.sinks.tables import append_rows, count_partition, drop_partitions

    db = run_database(spark, "append_test")
    table = f"{db}.roster_history"
    rows = [("EMP001", "2023-01-15", "Active", "123", "01200"), ("EMP002", "2022-06-01", "Active", "456", "01200"),
            ("EMP003", "2023-03-10", "Active", "789", "01100")]
    history = clean_roster(roster(spark, rows))
    assert append_rows(history, table, ["snapshot_date"]) == 3
    assert append_rows(history, table, ["snapshot_date"]) == 3  # appending again repeats the rows
    assert spark.table(table).count() == 6
    # An absent column is filled with NULL; an unknown one is refused.
    assert append_rows(history.drop("payroll_name"), table) == 3
    assert spark.table(table).filter(F.col("payroll_name").isNull()).count() == 3
    with pytest.raises(ValueError, match="not_a_column"):
        append_rows(history.withColumn("not_a_column", F.lit(1)), table)
    assert count_partition(spark, table, "snapshot_date", "2024-01-15") == 9
    drop_partitions(spark, table, "snapshot_date", ["2024-01-15"])
    assert count_partition(spark, table, "snapshot_date", "2024-01-15") == 0


def test_weekly_load_completes_after_a_stop_and_survives_force(spark, sf001):
    from staffline.plans.workforce import weekly_roster_load
    from staffline.sources.tables import read_table
    from staffline.workspace import run_database

    raw, db = read_table(spark, sf001, "roster_rows"), run_database(spark, "stopped_load")

    def counts(**options):
        return sorted((r.department_number, r.active_count) for r in weekly_roster_load(spark, raw, db, **options).collect())

    first = counts()
    assert sum(n for _, n in first) > 0
    spark.sql(f"DROP TABLE {db}.active_headcount")  # as if the load had stopped between its writes
    assert counts() == first
    assert counts(force=True) == first
