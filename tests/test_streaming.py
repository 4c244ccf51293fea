"""Streaming jobs over files dropped into a folder, including restarts and replays."""

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from staffline.streaming import exports, portal
from staffline.streaming.sources import file_stream

EXPORT_SCHEMA = ("time_entry_id string, start_text string, category string, username string, "
                 "time_tracked_text string, task_name string, custom_task_id string, export_file string")
EVENT_SCHEMA = ("event_id bigint, event_kind string, requisition_id bigint, applicant_id bigint, recruiter_id bigint, "
                "type_id int, created_at timestamp_ntz, loaded_at timestamp_ntz")


_ARROW = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "timestamp_ntz": pa.timestamp("us")}


def drop(spark, rows, schema, folder, name, order):
    """Write one Parquet file into the drop folder, with a modification time fixing its order."""
    fields = [f.strip().split(" ") for f in schema.split(",")]
    arrow_schema = pa.schema([(n, _ARROW[t]) for n, t in fields])
    table = pa.Table.from_pylist([dict(zip([n for n, _ in fields], r)) for r in rows], schema=arrow_schema)
    path = f"{folder}/{name}.parquet"
    pq.write_table(table, path)
    stamp = time.time() - 1000 + order
    os.utime(path, (stamp, stamp))


def export_row(entry, file, duration="01:00:00"):
    return (entry, "01/15/2024, 9:00:00 AM EST", "BILLABLE - NORTH", "member_001", duration, "task", "T-1", file)


def test_ingest_first_export_wins_and_restart_reads_nothing_twice(spark, scratch):
    folder, table, ckpt = f"{scratch}/drop", f"{scratch}/entries", f"{scratch}/ckpt"
    os.makedirs(folder)
    drop(spark, [export_row("1", "a.csv"), export_row("2", "a.csv"), export_row("2", "a.csv")], EXPORT_SCHEMA, folder, "a", 1)
    drop(spark, [export_row("2", "b.csv", "05:00"), export_row("3", "b.csv")], EXPORT_SCHEMA, folder, "b", 2)
    stream = file_stream(spark, folder, EXPORT_SCHEMA)
    out = exports.ingest_exports(stream, table, ckpt)
    got = {r.time_entry_id: (r.export_file, r.Billable_Hours) for r in out.collect()}
    assert got == {"1": ("a.csv", 1.0), "2": ("a.csv", 1.0), "3": ("b.csv", 1.0)}
    # Restart with the same checkpoint after a new export lands: old files are not re-read.
    drop(spark, [export_row("3", "c.csv"), export_row("4", "c.csv")], EXPORT_SCHEMA, folder, "c", 3)
    out = exports.ingest_exports(file_stream(spark, folder, EXPORT_SCHEMA), table, ckpt)
    assert sorted(r.time_entry_id for r in out.collect()) == ["1", "2", "3", "4"]


def test_ingest_takes_many_exports_at_once(spark, scratch):
    folder, table, ckpt = f"{scratch}/drop", f"{scratch}/entries", f"{scratch}/ckpt"
    os.makedirs(folder)
    for n in range(12):  # the newest export is dropped first
        drop(spark, [export_row("1", f"{n:02}.csv", f"{n}:00"), export_row(str(n + 2), f"{n:02}.csv")], EXPORT_SCHEMA, folder, str(n), 12 - n)
    out = exports.ingest_exports(file_stream(spark, folder, EXPORT_SCHEMA, files_per_batch=20), table, ckpt)
    got = {r.time_entry_id: (r.export_file, r.Billable_Hours) for r in out.collect()}
    assert got == {"1": ("00.csv", 0.0)} | {str(n + 2): (f"{n:02}.csv", 1.0) for n in range(12)} and out.count() == 13
    # A repeated micro-batch leaves the table as it is, and later ones add no entry again.
    batch = out.withColumn("export_file", F.lit("99.csv"))
    exports.append_new_entries(batch.limit(5).localCheckpoint(), table, 1)
    exports.append_new_entries(batch.withColumn("time_entry_id", F.lit(None).cast("string")).localCheckpoint(), table, 2)
    exports.append_new_entries(batch.withColumn("time_entry_id", F.lit(None).cast("string")).localCheckpoint(), table, 3)
    assert exports.read_cleaned_entries(spark, table).count() == 14


def events(rows):
    t = dt.datetime(2024, 3, 1, 10, 0)
    return [(eid, kind, 1, app, 7, typ, t + dt.timedelta(hours=h), t + dt.timedelta(hours=h + lag))
            for eid, kind, app, typ, h, lag in rows]


def test_first_stage_times_converge_to_batch(spark, scratch):
    folder = f"{scratch}/drop"
    os.makedirs(folder)
    first = events([(1, "stage", 1, 2, 5, 0), (2, "stage", 1, 3, 6, 0), (3, "view", 1, None, 1, 0)])
    late = events([(4, "stage", 1, 2, 2, 50), (5, "stage", 1, 2, 2, 50), (4, "stage", 1, 2, 2, 50), (6, "stage", 2, None, 1, 1)])
    drop(spark, first, EVENT_SCHEMA, folder, "p1", 1)
    drop(spark, late, EVENT_SCHEMA, folder, "p2", 2)
    out = portal.first_stage_times(file_stream(spark, folder, EVENT_SCHEMA), f"{scratch}/t", f"{scratch}/ckpt")
    got = sorted((r.applicant_id, r.stage, r.event_id) for r in out.collect())
    assert got == [(1, 2, 4), (1, 3, 2)]


def test_hourly_counts_drop_replays(spark, scratch):
    folder = f"{scratch}/drop"
    os.makedirs(folder)
    drop(spark, events([(1, "view", 1, None, 0, 0), (2, "view", 2, None, 0, 30), (2, "view", 2, None, 0, 30)]),
         EVENT_SCHEMA, folder, "p1", 1)
    drop(spark, events([(2, "view", 2, None, 0, 30), (3, "stage", 1, 2, 1, 0)]), EVENT_SCHEMA, folder, "p2", 2)
    out = portal.hourly_counts(file_stream(spark, folder, EVENT_SCHEMA), f"{scratch}/t", f"{scratch}/ckpt")
    got = sorted((r.hour.hour, r.event_kind, r.events, r.late_events) for r in out.collect())
    assert got == [(10, "view", 2, 1), (11, "stage", 1, 0)]


def test_changelog_replay_and_restart(spark, scratch):
    from staffline.sinks.changelog import append_changes, read_latest

    schema = "k bigint, v string"
    batch = spark.createDataFrame([(1, "a"), (2, "b")], schema)
    append_changes(batch, f"{scratch}/log", 0)
    append_changes(spark.createDataFrame([(2, "c")], schema), f"{scratch}/log", 1)
    append_changes(spark.createDataFrame([(2, "c")], schema), f"{scratch}/log", 1)  # the same batch replayed
    got = sorted(map(tuple, read_latest(spark, f"{scratch}/log", batch.schema, ["k"]).collect()))
    assert got == [(1, "a"), (2, "c")]
    assert read_latest(spark, f"{scratch}/none", batch.schema, ["k"]).count() == 0

    # A restarted stream folds a later file with an earlier event into the existing key.
    folder = f"{scratch}/drop"
    os.makedirs(folder)
    drop(spark, events([(1, "stage", 1, 2, 5, 0)]), EVENT_SCHEMA, folder, "p1", 1)
    out = portal.first_stage_times(file_stream(spark, folder, EVENT_SCHEMA), f"{scratch}/t", f"{scratch}/ckpt")
    assert [r.event_id for r in out.collect()] == [1]
    drop(spark, events([(9, "stage", 1, 2, 1, 9), (10, "stage", 1, 3, 1, 9)]), EVENT_SCHEMA, folder, "p2", 2)
    portal.first_stage_times(file_stream(spark, folder, EVENT_SCHEMA), f"{scratch}/t", f"{scratch}/ckpt")
    got = sorted((r.stage, r.event_id) for r in portal.read_first_stage_times(spark, f"{scratch}/t").collect())
    assert got == [(2, 9), (3, 10)]


def test_changelog_reads_start_from_the_latest_summary(spark, scratch):
    from staffline.sinks.changelog import keep_latest, read_latest

    def latest(upto=None):
        return sorted(map(tuple, read_latest(spark, path, spark.createDataFrame([], schema).schema, ["k"], upto).collect()))

    schema, path = "k bigint, v string", f"{scratch}/log"
    for epoch in range(6):
        keep_latest(spark.createDataFrame([(epoch % 4, f"v{epoch}"), (9, None)], schema), path, ["k"], epoch, summary_every=2)
    assert latest() == [(0, "v4"), (1, "v5"), (2, "v2"), (3, "v3"), (9, None)]
    assert latest(upto=3) == [(0, "v0"), (1, "v1"), (2, "v2"), (3, "v3"), (9, None)]
    files = read_latest(spark, path, spark.createDataFrame([], schema).schema, ["k"])
    assert files.count() == 5 and sorted(os.listdir(f"{path}/_summaries"))[-2:] == ["_epoch=2", "_epoch=4"]
    # Epochs up to the latest summary are not read any more: the table stays whole with their files unreadable.
    for epoch in range(4):
        for name in os.listdir(f"{path}/_epoch={epoch}"):
            with open(f"{path}/_epoch={epoch}/{name}", "w") as f:
                f.write("spoilt")
    assert latest() == [(0, "v4"), (1, "v5"), (2, "v2"), (3, "v3"), (9, None)]


def test_ingest_with_bounded_dedupe(spark, scratch):
    folder, table, ckpt = f"{scratch}/drop", f"{scratch}/entries", f"{scratch}/ckpt"
    os.makedirs(folder)
    schema = EXPORT_SCHEMA + ", start string"
    day = 86_400_000
    t0 = 1_704_067_200_000  # 2024-01-01 00:00 UTC in epoch milliseconds

    def row(entry, file, start_ms):
        return (*export_row(entry, file), str(start_ms))

    drop(spark, [row("1", "a.csv", t0), row("2", "a.csv", t0 + day), row("2", "a.csv", t0 + day)], schema, folder, "a", 1)
    drop(spark, [row("2", "b.csv", t0 + day), row("3", "b.csv", t0 + 100 * day)], schema, folder, "b", 2)
    # Entry 3 moves the watermark to day 70; a new entry starting on day 2 is still kept, and
    # entry 3 repeated within its window is dropped.
    drop(spark, [row("4", "c.csv", t0 + 2 * day), row("3", "c.csv", t0 + 100 * day)], schema, folder, "c", 3)
    out = exports.ingest_exports(file_stream(spark, folder, schema), table, ckpt, dedupe_within="30 days")
    got = sorted((r.time_entry_id, r.export_file) for r in out.collect())
    assert got == [("1", "a.csv"), ("2", "a.csv"), ("3", "b.csv"), ("4", "c.csv")]
