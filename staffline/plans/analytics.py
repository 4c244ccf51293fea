"""Predictive reports: hire likelihood of open applications and next month's hours per client.

Both are trained or fitted inside Spark: the hire model with Spark ML's distributed logistic
regression over per-pair features built by joins and aggregations; the hours forecast as a
per-client least-squares trend whose sums are ordinary grouped aggregates.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.functions.dates import days_between
from staffline.operators.ranking import order_struct
from staffline.plans.billing import ENTRIES_SQL, clean_time_entries
from staffline.plans.recruiting import PAIR, is_hire
from staffline.sources.tables import read_table
from staffline.workspace import spooled

log = logging.getLogger(__name__)

NUMERIC_FEATURES = ("chat_score", "resume_score", "has_chat", "has_resume", "views", "days_to_first_view",
                    "viewed", "prior_applications")
# Stage 7 is a rejection; offer responses 2-6 decline. Either closes a pair without a hire.
REJECTED_STAGE = 7
DECLINED_RESPONSES = (2, 3, 4, 5, 6)


# --------------------------------------------------------------------------- hire likelihood

def pair_features(
    applications: DataFrame, scores: DataFrame, events: DataFrame, sources: DataFrame | None = None,
) -> DataFrame:
    """One row per applied pair: screening scores, source, view activity, timing and outcome.

    The source is the channel name from ``sources`` (``source_id``, ``name``) when given, else
    the channel id as text; a pair without a known channel has source ``none``.

    ``label`` is 1 for hired pairs and 0 for rejected or declined ones; open pairs have a
    NULL label. Stage events other than the closing ones are not used as features, since
    they are part of the outcome being predicted.
    """
    # The first application (its time and source) and the repeat count come from one pass.
    first = order_struct([("created_at", False), ("applicant_source_id", True)])
    first_app = applications.groupBy(*PAIR).agg(
        F.min(first).alias("_first"), (F.count(F.lit(1)) - 1).alias("prior_applications")).select(
        *PAIR, F.col("_first._o0").alias("applied_at"), F.col("_first._o1").alias("applicant_source_id"),
        "prior_applications")
    score_feats = scores.groupBy(*PAIR).agg(
        F.max(F.when(F.col("score_kind") == "chat", F.col("score"))).cast("double").alias("chat_score"),
        F.max(F.when(F.col("score_kind") == "resume", F.col("score"))).cast("double").alias("resume_score"),
    )
    closing = ((F.col("event_kind") == "stage") & (F.col("type_id") == REJECTED_STAGE)) | (
        (F.col("event_kind") == "offer_response") & F.col("type_id").isin(list(DECLINED_RESPONSES)))
    outcomes = events.groupBy(*PAIR).agg(
        F.max(is_hire()).alias("hired"), F.max(closing).alias("closed"),
        F.min(F.when(is_hire() | closing, F.col("created_at"))).alias("closed_at"))
    # Views after the outcome would give it away.
    views = events.filter(F.col("event_kind") == "view").join(outcomes.select(*PAIR, "closed_at"), list(PAIR)).filter(
        F.col("closed_at").isNull() | (F.col("created_at") < F.col("closed_at"))).groupBy(*PAIR).agg(
        F.count_distinct("event_id").alias("views"), F.min("created_at").alias("first_view_at"))
    event_feats = outcomes.drop("closed_at").join(views, list(PAIR), "left")
    joined = first_app.join(score_feats, list(PAIR), "left").join(event_feats, list(PAIR), "left")
    if sources is not None:
        names = sources.select(F.col("source_id").alias("applicant_source_id"), F.col("name").alias("_source"))
        joined = joined.join(names, "applicant_source_id", "left")
    else:
        joined = joined.withColumn("_source", F.col("applicant_source_id").cast("string"))
    label = F.when(F.col("hired"), F.lit(1.0)).when(F.col("closed"), F.lit(0.0))
    return joined.select(
        *PAIR, "applied_at",
        F.coalesce(F.col("_source"), F.lit("none")).alias("source"),
        F.coalesce("chat_score", F.lit(0.0)).alias("chat_score"),
        F.coalesce("resume_score", F.lit(0.0)).alias("resume_score"),
        F.col("chat_score").isNotNull().cast("double").alias("has_chat"),
        F.col("resume_score").isNotNull().cast("double").alias("has_resume"),
        F.coalesce("views", F.lit(0)).cast("double").alias("views"),
        F.coalesce(days_between("applied_at", "first_view_at"), F.lit(0.0)).alias("days_to_first_view"),
        F.col("first_view_at").isNotNull().cast("double").alias("viewed"),
        F.col("prior_applications").cast("double").alias("prior_applications"),
        label.alias("label"),
    )


def hire_model_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="source", outputCol="source_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["source_idx"], outputCols=["source_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, "source_vec"], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def area_under_roc(scored: DataFrame, label: str = "label", probability: str = "probability") -> float:
    """How often a positive row scores above a negative one, ties counting half; NaN without both classes.

    Scores are first counted in ten thousand steps, so only those are ordered.
    """
    step = F.floor(F.get(vector_to_array(probability), 1) * 10_000)
    steps = scored.groupBy(step.alias("step")).agg(
        F.count_if(F.col(label) == 1).alias("hits"), F.count_if(F.col(label) == 0).alias("misses"))
    below = F.sum("misses").over(Window.orderBy("step")) - F.col("misses") / 2
    sums = steps.select("hits", "misses", (F.col("hits") * below).alias("won")).agg(
        F.sum("won").alias("won"), (F.sum("hits") * F.sum("misses")).alias("pairs")).first()
    return sums["won"] / sums["pairs"] if sums["pairs"] else float("nan")


def train_hire_model(features: DataFrame, holdout: float = 0.2) -> tuple[PipelineModel, float]:
    """Fit on closed pairs; return the model and its area under ROC on the latest ``holdout`` of applications.

    Testing on later applications than were learned from shows how the model does on those still open. Those made
    just when the latest begin are split by the hash of their pair.
    """
    closed = features.filter(F.col("label").isNotNull())
    until = F.lit(closed.agg(F.percentile_approx("applied_at", 1 - holdout).alias("t")).first()["t"])
    at_start = (F.col("applied_at") == until) & (F.pmod(F.xxhash64(*PAIR), F.lit(1000)) < 1000 * holdout)
    late = F.coalesce((F.col("applied_at") > until) | at_start, F.lit(False))
    model = hire_model_pipeline().fit(closed.filter(~late))
    auc = area_under_roc(model.transform(closed.filter(late)))
    log.info("hire model held-out AUC %.3f", auc)
    return model, auc


def hire_likelihood(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Hire probability for every open pair (no hire, rejection or decline yet)."""
    open_pairs = features.filter(F.col("label").isNull())
    scored = model.transform(open_pairs)
    return scored.select(
        *PAIR, "applied_at", F.col("source").alias("applicant_source"), "chat_score", "resume_score",
        F.col("views").cast("bigint").alias("views"),
        F.get(vector_to_array("probability"), 1).alias("hire_probability"),
    )


# --------------------------------------------------------------------------- hours forecast

def hours_forecast(entries: DataFrame) -> DataFrame:
    """Next month's billable hours per client from a least-squares trend over past months.

    Months without entries between a client's first month and the data's last month count
    as 0 hours. The month grid per client is bounded by the calendar. With a single month the
    forecast is that month's hours; forecasts are never negative.
    """
    monthly = entries.filter(F.col("Client").isNotNull() & F.col("Date").isNotNull()).groupBy(
        "Client", F.trunc("Date", "month").alias("month")).agg(F.sum("Billable_Hours").alias("hours"))
    last_month = monthly.agg(F.max("month").alias("m")).first()["m"]
    if last_month is None:
        return monthly.select("Client", F.lit(None).cast("date").alias("forecast_month"),
                              F.lit(0).cast("bigint").alias("months_observed"), F.lit(0.0).alias("mean_monthly_hours"),
                              F.lit(0.0).alias("trend_per_month"), F.lit(0.0).alias("forecast_hours")).limit(0)
    last = F.lit(last_month)
    grid = monthly.groupBy("Client").agg(F.min("month").alias("first_month")).select(
        "Client", F.explode(F.sequence("first_month", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    dense = grid.join(monthly, ["Client", "month"], "left").select(
        "Client", F.months_between("month", last).cast("double").alias("x"),
        F.coalesce("hours", F.lit(0.0)).alias("y"))
    sums = dense.groupBy("Client").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when((F.col("n") > 1) & (denom != 0), (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    fitted = sums.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    return fitted.select(
        "Client",
        F.add_months(last, 1).alias("forecast_month"),
        F.col("n").alias("months_observed"),
        (F.col("sy") / F.col("n")).alias("mean_monthly_hours"),
        F.col("slope").alias("trend_per_month"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.lit(1.0)).alias("forecast_hours"),
    )


# --------------------------------------------------------------------------- jobs over a table folder

def run_hire_likelihood_model(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = spooled(pair_features(
        read_table(spark, data_dir, "applications"), read_table(spark, data_dir, "screen_scores"),
        read_table(spark, data_dir, "portal_events", ["event_id", "event_kind", "requisition_id", "applicant_id", "type_id",
                                                      "created_at"]),
        read_table(spark, data_dir, "source_channels", ["source_id", "name"]),
    ), "hire_model")
    model, _ = train_hire_model(feats)
    return hire_likelihood(feats, model)


def run_hours_forecast_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "time_entries", ["start_text", "category", "username", "time_tracked_text",
                                                       "task_name", "custom_task_id", "time_entry_id", "export_file"])
    # An entry may come again in a later export, edited or not; the latest row counts.
    rest = [c for c in raw.columns if c not in ("time_entry_id", "export_file")]
    latest = raw.groupBy("time_entry_id").agg(F.max(F.struct("export_file", *rest)).alias("row")).select("row.*")
    return hours_forecast(clean_time_entries(latest))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

LATEST_ENTRIES_SQL = """FROM (
  SELECT * FROM time_entries QUALIFY ROW_NUMBER() OVER (PARTITION BY time_entry_id ORDER BY export_file DESC,
    start_text DESC NULLS LAST, category DESC NULLS LAST, username DESC NULLS LAST, time_tracked_text DESC NULLS LAST) = 1)"""
HOURS_FORECAST_BY_CLIENT_SQL = f"""
WITH e AS (SELECT "Date", Client, Billable_Hours FROM ({ENTRIES_SQL.replace("FROM time_entries", LATEST_ENTRIES_SQL)}) WHERE Client IS NOT NULL AND "Date" IS NOT NULL),
m AS (SELECT Client, CAST(date_trunc('month', "Date") AS DATE) AS month, SUM(Billable_Hours) AS hours FROM e GROUP BY 1, 2),
last AS (SELECT MAX(month) AS last_month FROM m),
grid AS (
  SELECT c.Client, CAST(unnest(generate_series(c.first_month, last.last_month, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT Client, MIN(month) AS first_month FROM m GROUP BY 1) c CROSS JOIN last),
dense AS (
  SELECT g.Client, CAST(date_diff('month', last.last_month, g.month) AS DOUBLE) AS x, COALESCE(m.hours, 0.0) AS y
  FROM grid g CROSS JOIN last LEFT JOIN m ON m.Client = g.Client AND m.month = g.month),
sums AS (SELECT Client, COUNT(*) AS n, SUM(x) AS sx, SUM(y) AS sy, SUM(x * y) AS sxy, SUM(x * x) AS sxx
         FROM dense GROUP BY Client),
fitted AS (
  SELECT *, CASE WHEN n > 1 AND n * sxx - sx * sx <> 0 THEN (n * sxy - sx * sy) / (n * sxx - sx * sx) ELSE 0.0 END
              AS slope
  FROM sums)
SELECT Client, CAST((SELECT last_month FROM last) + INTERVAL 1 MONTH AS DATE) AS forecast_month, n AS months_observed,
       sy / n AS mean_monthly_hours, slope AS trend_per_month,
       greatest(0.0, (sy - slope * sx) / n + slope) AS forecast_hours
FROM fitted
"""
