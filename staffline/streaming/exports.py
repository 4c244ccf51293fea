"""Continuous ingestion of dropped time-tracking exports.

Each new export file is cleaned once and appended to the cleaned-entries table. An entry id
seen in an earlier export is dropped, even when the repeat was edited: corrections go
through the monthly billing run instead. The stream's checkpoint records which files were
read, so a restart reads no file twice; a repeated micro-batch overwrites its own rows, so it
appends nothing twice. By default the table itself tells which ids were seen: each micro-batch
looks its ids up there, and may hold any number of exports. ``dedupe_within`` keeps ids as
streaming state instead: an id is remembered until the watermark on entry start times passes the
entry's start plus that interval. A repeat arriving later is appended again, so the interval must
exceed the span over which exports can repeat an entry; that is why the bound is opt-in. A table
is written in one of these two ways throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.plans.billing import ENTRIES_SQL, ENTRY_COLUMNS, clean_time_entries
from staffline.sinks.changelog import append_changes, read_latest, same_keys

ENTRY = ["time_entry_id"]


def append_new_entries(cleaned: DataFrame, table_path: str, epoch: int) -> None:
    """Append the entries that no earlier micro-batch held, each from its first export by name."""
    cleaned.persist()
    others = [c for c in cleaned.columns if c not in ENTRY]
    first = cleaned.groupBy(*ENTRY).agg(F.min_by(F.struct(*others), "export_file").alias("row")).select(*ENTRY, "row.*")
    seen = read_latest(cleaned.sparkSession, table_path, cleaned.select(*ENTRY, "export_file").schema, ENTRY, epoch - 1, among=cleaned)
    append_changes(first.join(seen, same_keys(first, seen, ENTRY), "left_anti"), table_path, epoch)
    cleaned.unpersist()


def ingest_exports(
    stream: DataFrame, table_path: str, checkpoint: str, until_idle: bool = True, dedupe_within: str | None = None,
) -> DataFrame | None:
    """Clean a stream of export rows, drop repeated ``time_entry_id`` and append to Parquet.

    With ``until_idle`` the query processes every file available now and stops, returning
    the table; otherwise the running query keeps polling and ``None`` is returned.
    ``dedupe_within`` (an interval such as ``"90 days"``) bounds the seen ids by a
    watermark on the entry's start time (epoch milliseconds in ``start``).
    """
    if dedupe_within is None:
        cleaned = clean_time_entries(stream, keep=("time_entry_id", "export_file"))
        writer = cleaned.writeStream.foreachBatch(lambda batch, epoch: append_new_entries(batch, table_path, epoch))
    else:
        started = stream.withColumn("_started", F.timestamp_millis(F.col("start").try_cast("bigint")))
        cleaned = clean_time_entries(started, keep=("time_entry_id", "export_file", "_started"))
        deduped = cleaned.withWatermark("_started", dedupe_within).dropDuplicatesWithinWatermark(
            ["time_entry_id"]).drop("_started")
        writer = deduped.writeStream.format("parquet").outputMode("append").option("path", table_path)
    writer = writer.option("checkpointLocation", checkpoint)
    if until_idle:
        writer.trigger(availableNow=True).start().awaitTermination()
        return read_cleaned_entries(stream.sparkSession, table_path)
    writer.start()
    return None


def read_cleaned_entries(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*ENTRY_COLUMNS, "time_entry_id", "export_file")


# --------------------------------------------------------------------------- reference SQL (DuckDB)
# The table after all exports are ingested: each entry's row from the first export holding it.

INGEST_NEW_EXPORTS_SQL = f"""
SELECT "Date", Month_Year, Client, Name, Billable_Hours, Task, Task_ID, time_entry_id, export_file
FROM ({ENTRIES_SQL})
QUALIFY ROW_NUMBER() OVER (PARTITION BY time_entry_id ORDER BY export_file) = 1
"""
