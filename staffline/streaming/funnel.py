"""A live hiring funnel from three feeds whose rows arrive in any order.

Joining the feeds as streams would need watermarks, and a row behind its watermark would be lost. Here
applications, portal events and screening scores become rows of one stream instead, and each requisition
and applicant keeps one small row of minima (first times) and maxima (latest scores). These do not depend
on order or repeats, so nothing is ever too late. Each micro-batch appends the pairs it changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staffline.functions.dates import year_floor
from staffline.sinks.changelog import keep_latest, read_latest

PAIR = ("requisition_id", "applicant_id")
#: Stage event types and the column each fills.
STAGES = {2: "phone_screen_at", 3: "interview_at", 4: "client_interview_at", 5: "offer_at", 7: "rejected_at", 8: "offer_accepted_at"}
#: Offer responses that do not lead to a hire.
NOT_HIRED = (2, 3, 4, 5, 6)


def funnel_rows(applications: DataFrame, events: DataFrame, scores: DataFrame, from_year: int = 2024) -> DataFrame:
    """The three feeds as rows of (pair, kind, created_at, score); stage and offer events before ``from_year`` are left out."""
    kind = (F.when(F.col("event_kind") == "view", F.lit("first_view_at"))
            .when((F.col("event_kind") == "stage") & F.col("type_id").isin(list(STAGES)), F.element_at(
                F.create_map(*[F.lit(x) for pair in STAGES.items() for x in pair]), F.col("type_id").cast("int")))
            .when((F.col("event_kind") == "offer_response") & ~F.col("type_id").isin(list(NOT_HIRED)), F.lit("hired_at")))
    recent = (F.col("event_kind") == "view") | (F.col("created_at") >= year_floor(from_year))
    none = F.lit(None).cast("decimal(5,2)").alias("score")
    return (applications.select(*PAIR, F.lit("applied_at").alias("kind"), "created_at", none)
            .unionByName(events.filter(recent).select(*PAIR, kind.alias("kind"), "created_at", none).filter("kind IS NOT NULL"))
            .unionByName(scores.filter(F.col("score").isNotNull() & F.col("score_kind").isin("chat", "resume")).select(
                *PAIR, F.concat("score_kind", F.lit("_score")).alias("kind"), "created_at", F.col("score").cast("decimal(5,2)").alias("score"))))


def funnel(rows: DataFrame) -> DataFrame:
    """One row per pair with its first times and latest scores; ties between scores go to the higher one."""
    def first(name: str) -> Column:
        return F.min(F.when(F.col("kind") == name, F.col("created_at"))).alias(name)

    def latest(name: str) -> Column:
        return F.max(F.when(F.col("kind") == name, F.struct("created_at", "score"))).alias(name)

    agg = rows.groupBy(*PAIR).agg(*[first(c) for c in ("applied_at", "first_view_at", *STAGES.values(), "hired_at")],
                                  latest("chat_score"), latest("resume_score"))
    return agg.withColumn("chat_score", F.col("chat_score.score")).withColumn("resume_score", F.col("resume_score.score"))


def stream_funnel(applications: DataFrame, events: DataFrame, scores: DataFrame, table_path: str, checkpoint: str,
                  from_year: int = 2024, until_idle: bool = True) -> DataFrame | StreamingQuery:
    """Keep the funnel table at ``table_path``; a restart from ``checkpoint`` loses and repeats nothing.

    With ``until_idle`` all rows present are taken in and the table is returned, else the running query.
    """
    table = funnel(funnel_rows(applications, events, scores, from_year))
    writer = table.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, epoch: keep_latest(batch, table_path, PAIR, epoch))
    if not until_idle:
        return writer.start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return read_funnel(applications.sparkSession, table_path)


def read_funnel(spark: SparkSession, table_path: str) -> DataFrame:
    """The current funnel of pairs that applied; others wait in the table for their application."""
    times = ", ".join(f"{c} timestamp_ntz" for c in ("applied_at", "first_view_at", *STAGES.values(), "hired_at"))
    schema = f"requisition_id bigint, applicant_id bigint, {times}, chat_score decimal(5,2), resume_score decimal(5,2)"
    return read_latest(spark, table_path, spark.createDataFrame([], schema).schema, PAIR).filter("applied_at IS NOT NULL")


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_SQL_STAGES = ",\n       ".join(
    f"MIN(created_at) FILTER (WHERE event_kind = 'stage' AND type_id = {n} AND created_at >= TIMESTAMP '2024-01-01') AS {c}"
    for n, c in STAGES.items())

STREAM_APPLICATION_FUNNEL_SQL = f"""
WITH a AS (SELECT requisition_id, applicant_id, MIN(created_at) AS applied_at FROM applications GROUP BY ALL),
  e AS (
    SELECT requisition_id, applicant_id, MIN(created_at) FILTER (WHERE event_kind = 'view') AS first_view_at,
       {_SQL_STAGES},
       MIN(created_at) FILTER (WHERE event_kind = 'offer_response' AND type_id NOT BETWEEN 2 AND 6
                               AND created_at >= TIMESTAMP '2024-01-01') AS hired_at
    FROM portal_events GROUP BY ALL),
  s AS (
    SELECT requisition_id, applicant_id, arg_max(score, (created_at, score)) FILTER (WHERE score_kind = 'chat') AS chat_score,
           arg_max(score, (created_at, score)) FILTER (WHERE score_kind = 'resume') AS resume_score
    FROM screen_scores WHERE score IS NOT NULL GROUP BY ALL)
SELECT * FROM a LEFT JOIN e USING (requisition_id, applicant_id) LEFT JOIN s USING (requisition_id, applicant_id)
"""
