"""Streaming jobs over the portal event feed.

``first_stage_times`` keeps, per (requisition, applicant, stage), the earliest stage event;
late and replayed events are folded in, so the table converges to the batch answer.
``hourly_counts`` counts distinct events per event-time hour and kind; replays share their
``event_id`` and arrival time, so they are dropped with state bounded by a watermark on the
arrival time. Both aggregate in update mode; each micro-batch appends the keys it changed to
a changelog table, and readers take the newest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staffline.sinks.changelog import keep_latest, read_latest

STAGE_KEY = ("requisition_id", "applicant_id", "stage")
HOUR_KEY = ("hour", "event_kind")


def _run(agg: DataFrame, keys, table_path: str, checkpoint: str, until_idle: bool):
    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        keep_latest(batch, table_path, keys, epoch_id)

    writer = agg.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if until_idle:
        writer.trigger(availableNow=True).start().awaitTermination()
        return read_latest(agg.sparkSession, table_path, agg.schema, keys)
    return writer.start()


def hour_of(c: str):
    """Timestamp truncated to the hour, kept zone-free (``date_trunc`` would add a zone)."""
    t = F.col(c)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def first_stage_times(events: DataFrame, table_path: str, checkpoint: str, until_idle: bool = True) -> DataFrame | StreamingQuery:
    """Earliest stage event per (requisition, applicant, stage); ties to the lowest event id."""
    stages = events.filter((F.col("event_kind") == "stage") & F.col("type_id").isNotNull())
    agg = stages.groupBy("requisition_id", "applicant_id", F.col("type_id").alias("stage")).agg(
        F.min(F.struct("created_at", "event_id")).alias("_first")).select(
        *STAGE_KEY, F.col("_first.created_at").alias("first_at"), F.col("_first.event_id").alias("event_id"))
    return _run(agg, STAGE_KEY, table_path, checkpoint, until_idle)


def hourly_counts(events: DataFrame, table_path: str, checkpoint: str, late_after: str = "1 day",
                  until_idle: bool = True) -> DataFrame | StreamingQuery:
    """Distinct events per (created_at hour, kind), and how many arrived more than ``late_after`` late.

    Files may come in any order and repeat events at any time, so every event id seen stays in the
    state; use the RocksDB state store on a cluster. With ``until_idle`` false the running query is returned.
    """
    deduped = events.dropDuplicates(["event_id"])
    late = F.col("loaded_at") > F.col("created_at") + F.expr(f"INTERVAL {late_after}")
    agg = deduped.groupBy(hour_of("created_at").alias("hour"), "event_kind").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(late).alias("late_events"))
    return _run(agg, HOUR_KEY, table_path, checkpoint, until_idle)


def read_first_stage_times(spark: SparkSession, table_path: str) -> DataFrame:
    """The current table of the first-stage stream."""
    schema = "requisition_id bigint, applicant_id bigint, stage int, first_at timestamp_ntz, event_id bigint"
    return read_latest(spark, table_path, spark.createDataFrame([], schema).schema, STAGE_KEY)


def read_hourly_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The current table of the hourly-count stream."""
    schema = "hour timestamp_ntz, event_kind string, events bigint, late_events bigint"
    return read_latest(spark, table_path, spark.createDataFrame([], schema).schema, HOUR_KEY)


# --------------------------------------------------------------------------- reference SQL (DuckDB)
# The final state of each stream equals this batch statement over the whole table.

STREAM_FIRST_STAGE_TIMES_SQL = """
SELECT requisition_id, applicant_id, type_id AS stage, created_at AS first_at, event_id FROM portal_events
WHERE event_kind = 'stage' AND type_id IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY requisition_id, applicant_id, type_id ORDER BY created_at, event_id) = 1
"""

STREAM_HOURLY_PORTAL_COUNTS_SQL = """
SELECT date_trunc('hour', created_at) AS hour, event_kind, COUNT(DISTINCT event_id) AS events,
       COUNT(DISTINCT event_id) FILTER (WHERE loaded_at > created_at + INTERVAL 1 DAY) AS late_events
FROM portal_events GROUP BY 1, 2
"""
