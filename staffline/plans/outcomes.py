"""How hiring turns out: stage paths, the worth of screening scores, retention, hires against payroll.

Inputs are the portal's event log and screening scores, and the weekly payroll roster. Events reach
the reports as small counts per group, so a requisition with a large share of all events is reduced
inside each task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.functions.dates import effective_hire
from staffline.functions.scores import ai_method
from staffline.operators.ranking import exact_medians
from staffline.plans.recruiting import PAIR, hires_per_pair, is_hire
from staffline.plans.workforce import CLEAN_ROSTER_SQL, clean_roster
from staffline.sources.tables import read_table

MICROS_PER_DAY = 86_400_000_000


def stage_transitions(events: DataFrame) -> DataFrame:
    """Which hiring stage follows which: steps, pairs that took them and the exact median days between.

    A pair's stage events are ordered by time, then id; each but the first is a step from the one
    before, also when it goes back or repeats. Copies of an event lie next to each other in that
    order, so the window that finds the step also drops them.
    """
    order = Window.partitionBy(*PAIR).orderBy("created_at", "event_id")
    stages = events.filter((F.col("event_kind") == "stage") & F.col("type_id").isNotNull())
    before = F.lag(F.struct("event_id", "type_id", "created_at")).over(order)
    steps = stages.withColumn("before", before).filter(F.col("before.event_id") != F.col("event_id")).select(
        *PAIR, F.col("before.type_id").alias("from_stage"), F.col("type_id").alias("to_stage"),
        F.timestamp_diff("MICROSECOND", F.col("before.created_at"), F.col("created_at")).alias("gap"))
    stage = ["from_stage", "to_stage"]
    counts = steps.groupBy(*PAIR, *stage).agg(F.count(F.lit(1)).alias("steps")).groupBy(*stage).agg(
        F.sum("steps").alias("steps"), F.count(F.lit(1)).alias("pairs"))
    medians = exact_medians(steps, stage, "gap", MICROS_PER_DAY)
    return counts.join(medians, stage).select(*stage, "steps", "pairs", (F.col("median") / MICROS_PER_DAY).alias("median_days"))


def screening_score_validity(scores: DataFrame, requisitions: DataFrame, events: DataFrame) -> DataFrame:
    """Per firm and kind of score, how well scores tell later hires from other applicants (AUC).

    A pair counts with its earliest score of 0 or more, the lower one on ties, unless it was hired by
    then. The AUC comes from counts per distinct score, not from pairs of applicants: every hired
    applicant beats those with lower scores and half of those with the same.
    """
    first = scores.filter("score >= 0").groupBy(*PAIR, "score_kind").agg(
        F.min(F.struct("created_at", "score")).alias("first")).select(*PAIR, "score_kind", "first.*")
    known = first.join(hires_per_pair(events), list(PAIR), "left").filter(
        F.col("first_hire_date").isNull() | (F.col("first_hire_date") > F.col("created_at")))
    group = ["firm_id", "score_kind"]
    per_score = known.join(requisitions.select("requisition_id", "firm_id"), "requisition_id").groupBy(*group, "score").agg(
        F.count("first_hire_date").alias("hired"), F.count_if(F.col("first_hire_date").isNull()).alias("others"))
    lower = Window.partitionBy(*group).orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    beaten = F.coalesce(F.sum("others").over(lower), F.lit(0)) + F.col("others") / 2
    totals = per_score.withColumn("wins", F.col("hired") * beaten).groupBy(*group).agg(
        F.sum("hired").alias("hired"), F.sum("others").alias("others"), F.sum("wins").alias("wins"))
    return totals.select(*group, (F.col("hired") + F.col("others")).alias("scored"), "hired",
                         F.try_divide("wins", F.col("hired").cast("double") * F.col("others")).alias("auc"))


def retention_by_screening(history: DataFrame, requisitions: DataFrame) -> DataFrame:
    """Kaplan-Meier retention of workers hired with and without AI screening.

    A worker starts on the latest effective hire date of any week and leaves on the latest termination
    date, if that is not before the start; others are only known to have stayed until their last roster
    week. Workers without a start, a known requisition or a week since their start don't count.
    """
    workers = history.filter(F.col("associate_id").isNotNull()).groupBy("associate_id").agg(
        F.max(effective_hire("rehire_date", "hire_date")).alias("start"), F.max("termination_date").alias("ended"),
        F.max("snapshot_date").alias("last_week"), F.max("requisition_id").alias("requisition_id"))
    left = F.coalesce(F.col("ended") >= F.col("start"), F.lit(False))
    tenures = workers.withColumn("left", left).withColumn(
        "tenure_days", F.datediff(F.when(F.col("left"), F.col("ended")).otherwise(F.col("last_week")), "start")).filter("tenure_days >= 0")
    methods = requisitions.select("requisition_id", ai_method("use_ai_screen").alias("ai_method"))
    days = tenures.join(methods, "requisition_id").groupBy("ai_method", "tenure_days").agg(
        F.count(F.lit(1)).alias("workers"), F.count_if("left").alias("leavers"))
    # One row per method and day from here on, so the windows stay as small as the calendar.
    by_day = Window.partitionBy("ai_method").orderBy("tenure_days")
    at_risk = F.sum("workers").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return days.withColumn("at_risk", at_risk).filter("leavers > 0").select(
        "ai_method", "tenure_days", "at_risk", "leavers",
        F.product(1 - F.col("leavers") / F.col("at_risk")).over(by_day).alias("retention"))


def hire_payroll_reconciliation(events: DataFrame, history: DataFrame) -> DataFrame:
    """Hires in the portal against workers on the payroll roster, one row per applicant on either side.

    ``same_requisition`` tells whether some hire and some roster row name the same requisition.
    """
    on_roster = history.filter(F.col("applicant_id").isNotNull())
    hired = events.filter(is_hire()).groupBy(*PAIR).agg(F.min("created_at").alias("first_hire_at"))
    listed = on_roster.groupBy(*PAIR).agg(F.min("snapshot_date").alias("first_week"), F.max("snapshot_date").alias("last_week"))
    both = hired.unionByName(listed, allowMissingColumns=True).groupBy(*PAIR).agg(
        F.min("first_hire_at").alias("first_hire_at"), F.min("first_week").alias("first_week"), F.max("last_week").alias("last_week"))
    matched = F.col("requisition_id").isNotNull() & F.col("first_hire_at").isNotNull() & F.col("first_week").isNotNull()
    applicants = both.groupBy("applicant_id").agg(
        F.min("first_hire_at").alias("first_hire_at"), F.min("first_week").alias("first_week"),
        F.max("last_week").alias("last_week"), F.bool_or(matched).alias("same_requisition"))
    workers = on_roster.groupBy("applicant_id").agg(F.count_distinct("associate_id").alias("workers"))
    status = F.when(F.col("first_week").isNull(), "portal only").when(F.col("first_hire_at").isNull(), "roster only").otherwise("both")
    return applicants.join(workers, "applicant_id", "left").select(
        "applicant_id", status.alias("status"), "first_hire_at", "first_week", "last_week",
        F.coalesce("workers", F.lit(0)).cast("bigint").alias("workers"), "same_requisition")


# --------------------------------------------------------------------------- jobs over a table folder

def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_roster(read_table(spark, data_dir, "roster_rows"))


def run_stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_transitions(read_table(spark, data_dir, "portal_events"))


def run_screening_score_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening_score_validity(*[read_table(spark, data_dir, t) for t in ("screen_scores", "requisitions", "portal_events")])


def run_retention_by_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention_by_screening(_history(spark, data_dir), read_table(spark, data_dir, "requisitions"))


def run_hire_payroll_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return hire_payroll_reconciliation(read_table(spark, data_dir, "portal_events"), _history(spark, data_dir))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

STAGE_TRANSITIONS_SQL = """
WITH stages AS (
        SELECT DISTINCT event_id, requisition_id, applicant_id, type_id, created_at
        FROM portal_events WHERE event_kind = 'stage' AND type_id IS NOT NULL),
     steps AS (
        SELECT *, lag(type_id) OVER w AS from_stage, created_at - lag(created_at) OVER w AS gap
        FROM stages WINDOW w AS (PARTITION BY requisition_id, applicant_id ORDER BY created_at, event_id))
SELECT from_stage, type_id AS to_stage, COUNT(*) AS steps, COUNT(DISTINCT (requisition_id, applicant_id)) AS pairs,
       median(epoch_us(gap) / 86400000000.0) AS median_days
FROM steps WHERE from_stage IS NOT NULL GROUP BY ALL
"""

SCREENING_SCORE_VALIDITY_SQL = """
WITH hires AS (
        SELECT requisition_id, applicant_id, min(created_at) AS hired_at FROM portal_events
        WHERE event_kind = 'offer_response' AND type_id NOT BETWEEN 2 AND 6 GROUP BY ALL),
     first_scores AS (
        SELECT * FROM screen_scores WHERE score >= 0
        QUALIFY row_number() OVER (PARTITION BY requisition_id, applicant_id, score_kind ORDER BY created_at, score) = 1),
     rated AS (
        SELECT r.firm_id, s.score_kind, s.score, h.hired_at IS NOT NULL AS hired
        FROM first_scores s JOIN requisitions r USING (requisition_id) LEFT JOIN hires h USING (requisition_id, applicant_id)
        WHERE h.hired_at IS NULL OR h.hired_at > s.created_at),
     duels AS (
        SELECT a.firm_id, a.score_kind, avg(CASE WHEN a.score > b.score THEN 1 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS auc
        FROM rated a JOIN rated b ON a.firm_id IS NOT DISTINCT FROM b.firm_id AND a.score_kind = b.score_kind
        WHERE a.hired AND NOT b.hired GROUP BY ALL)
SELECT g.firm_id, g.score_kind, g.scored, g.hired, d.auc
FROM (SELECT firm_id, score_kind, COUNT(*) AS scored, COUNT(*) FILTER (hired) AS hired FROM rated GROUP BY ALL) g
LEFT JOIN duels d ON g.firm_id IS NOT DISTINCT FROM d.firm_id AND g.score_kind = d.score_kind
"""

RETENTION_BY_SCREENING_SQL = f"""
WITH history AS ({CLEAN_ROSTER_SQL}),
     workers AS (
        SELECT max(coalesce(rehire_date, hire_date)) AS start, max(termination_date) AS ended, max(snapshot_date) AS last_week,
               max(requisition_id) AS requisition_id
        FROM history WHERE associate_id IS NOT NULL GROUP BY associate_id),
     tenures AS (
        SELECT CASE WHEN r.use_ai_screen THEN 'MINNIE' ELSE 'NO AI' END AS ai_method, coalesce(ended >= start, false) AS has_left,
               CASE WHEN ended >= start THEN ended ELSE last_week END - start AS tenure_days
        FROM workers JOIN requisitions r USING (requisition_id)),
     days AS (
        SELECT t.ai_method, t.tenure_days, COUNT(*) FILTER (has_left) AS leavers,
               (SELECT COUNT(*) FROM tenures o WHERE o.ai_method = t.ai_method AND o.tenure_days >= t.tenure_days) AS at_risk
        FROM tenures t WHERE t.tenure_days >= 0 GROUP BY ALL)
SELECT ai_method, CAST(tenure_days AS INT) AS tenure_days, at_risk, leavers,
       (SELECT product(1 - o.leavers / o.at_risk) FROM days o
        WHERE o.ai_method = d.ai_method AND o.tenure_days <= d.tenure_days) AS retention
FROM days d WHERE leavers > 0
"""

HIRE_PAYROLL_RECONCILIATION_SQL = f"""
WITH history AS (SELECT * FROM ({CLEAN_ROSTER_SQL}) WHERE applicant_id IS NOT NULL),
     hires AS (SELECT * FROM portal_events WHERE event_kind = 'offer_response' AND type_id NOT BETWEEN 2 AND 6),
     portal AS (SELECT applicant_id, min(created_at) AS first_hire_at FROM hires GROUP BY ALL),
     roster AS (
        SELECT applicant_id, min(snapshot_date) AS first_week, max(snapshot_date) AS last_week, COUNT(DISTINCT associate_id) AS workers
        FROM history GROUP BY ALL)
SELECT applicant_id,
       CASE WHEN first_week IS NULL THEN 'portal only' WHEN first_hire_at IS NULL THEN 'roster only' ELSE 'both' END AS status,
       first_hire_at, first_week, last_week, coalesce(workers, 0) AS workers,
       applicant_id IN (SELECT h.applicant_id FROM hires h JOIN history r USING (applicant_id, requisition_id)) AS same_requisition
FROM portal FULL JOIN roster USING (applicant_id)
"""
