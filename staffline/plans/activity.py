"""Daily portal activity, kept right while events arrive late.

An event counts on the day it happened but may be loaded weeks later. Every row of the activity table
remembers up to which load time it holds events, so a run looks at newly loaded events only to learn which
days they fall on, and recomputes those days from the event log. Rewritten days are appended as a new
version (``staffline.sinks.changelog``): a table with one row a day is far too small for a file a day.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.sinks.changelog import append_changes, read_latest
from staffline.sources.tables import read_table

log = logging.getLogger(__name__)

STORED = "day date, events bigint, applicants bigint, recruiters bigint, loaded_until timestamp_ntz"


def daily_activity(events: DataFrame) -> DataFrame:
    """Per day: distinct events, applicants and known recruiters. Copies of an event count once."""
    return events.groupBy(F.col("created_at").cast("date").alias("day")).agg(
        F.count_distinct("event_id").alias("events"), F.count_distinct("applicant_id").alias("applicants"),
        F.count_distinct("recruiter_id").alias("recruiters"))


def refresh_daily_activity(events: DataFrame, path: str, upto: datetime | None = None) -> DataFrame:
    """Bring the activity table at ``path`` up to the events loaded until ``upto``, by default all of them.

    Only days with events loaded since the last run are rewritten; without any, nothing is. A version is
    named by the load time it reaches, so a run repeated after a failure writes the same version again.
    Returns the whole table with the ``new_events`` of this run and whether a day was ``recomputed``.
    """
    spark = events.sparkSession
    stored = read_latest(spark, path, spark.createDataFrame([], STORED).schema, ["day"])
    done = stored.agg(F.max("loaded_until").alias("t")).first()["t"]
    known = events if upto is None else events.filter(F.col("loaded_at") <= F.lit(upto).cast("timestamp_ntz"))
    new = known if done is None else known.filter(F.col("loaded_at") > F.lit(done).cast("timestamp_ntz"))
    day = F.col("created_at").cast("date")
    # One row per calendar day with news, whatever the number of events.
    news = new.groupBy(day.alias("day")).agg(F.count_distinct("event_id").alias("new_events"), F.max("loaded_at").alias("reached")).collect()
    if news:
        reached = max(r["reached"] for r in news)
        touched = known if done is None else known.filter(day.isin([r["day"] for r in news]))
        version = int((reached - datetime(1970, 1, 1)).total_seconds() * 1_000_000)
        append_changes(daily_activity(touched).withColumn("loaded_until", F.lit(reached).cast("timestamp_ntz")).coalesce(1), path, version)
        stored = read_latest(spark, path, stored.schema, ["day"])
    else:
        log.info("no events loaded since %s; the table stays as it is", done)
    counts = spark.createDataFrame([(r["day"], r["new_events"]) for r in news], "day date, new_events bigint")
    return stored.join(counts, "day", "left").select(
        "day", "events", "applicants", "recruiters", F.coalesce("new_events", F.lit(0)).cast("long").alias("new_events"),
        F.col("new_events").isNotNull().alias("recomputed"))


# --------------------------------------------------------------------------- jobs over a table folder

def run_refresh_daily_activity(spark: SparkSession, data_dir: str, last_run: datetime = datetime(2025, 1, 1)) -> DataFrame:
    """Build the table as of ``last_run`` in a fresh run folder, then add everything loaded since."""
    from staffline.workspace import run_folder

    events = read_table(spark, data_dir, "portal_events", ["event_id", "applicant_id", "recruiter_id", "created_at", "loaded_at"])
    path = run_folder(spark, "activity")
    refresh_daily_activity(events, path, upto=last_run)
    return refresh_daily_activity(events, path)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

REFRESH_DAILY_ACTIVITY_SQL = """
SELECT CAST(created_at AS DATE) AS day, COUNT(DISTINCT event_id) AS events, COUNT(DISTINCT applicant_id) AS applicants,
       COUNT(DISTINCT recruiter_id) AS recruiters,
       COUNT(DISTINCT event_id) FILTER (WHERE loaded_at > TIMESTAMP '2025-01-01') AS new_events,
       COUNT(DISTINCT event_id) FILTER (WHERE loaded_at > TIMESTAMP '2025-01-01') > 0 AS recomputed
FROM portal_events GROUP BY 1
"""
