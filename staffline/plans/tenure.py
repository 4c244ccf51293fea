"""Tenure of the latest roster matched to hiring-portal requisitions and screening scores.

Roster workers carry a requisition key and sometimes a requisition id. First-time hires on an
ordinary requisition use their own requisition's scores (pass 1). Hires on a pipeline
requisition (pass 2) and rehires (pass 3) are matched to the requisition of their
department's firm whose fill-by date is nearest their effective hire date, in either
direction. The nearest-date search runs over distinct dates per firm (see
``staffline.operators.matching``), so a firm with many workers and requisitions does not
multiply them against each other.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.dates import effective_hire
from staffline.functions.scores import score_band
from staffline.operators.matching import k_nearest_by_date, nearest_by_date
from staffline.plans.workforce import CLEAN_ROSTER_SQL, clean_roster, latest_rows, tenure_columns
from staffline.sources.tables import read_table

EXCLUDED_REASON = "Company Code Change"
INTERNAL_CLIENT = "INTERNAL"


def latest_history(raw: DataFrame, snapshot: date | None = None) -> DataFrame:
    """Cleaned rows of the table-wide latest roster week, or of ``snapshot`` when given (the
    filter runs before cleaning, so it reaches the scan)."""
    return clean_roster(latest_rows(raw, "workbook_date", snapshot))


def tenure_population(history: DataFrame) -> DataFrame:
    """Drop company-code changes (a NULL reason stays) and internal or client-less workers."""
    return history.filter(~F.col("termination_reason").eqNullSafe(EXCLUDED_REASON) & (F.col("client") != INTERNAL_CLIENT))


def match_requisition_key(history: DataFrame, requisitions: DataFrame) -> DataFrame:
    """Left-join requisitions on the exact key; several matching keys multiply rows."""
    reqs = requisitions.select(
        "requisition_key", F.col("requisition_id").alias("matched_requisition_id"), "is_pipeline", "use_ai_screen",
    ).filter(F.col("requisition_key").isNotNull())
    return history.join(reqs, "requisition_key", "left")


def route_pass(requisition_id: str = "requisition_id") -> F.Column:
    """3 for rehires; 1 with a requisition id on an ordinary requisition; 2 on a pipeline one; else 0."""
    rid = F.col(requisition_id)
    return (
        F.when(F.col("rehire_date").isNotNull(), F.lit(3))
        .when(rid.isNotNull() & ~F.coalesce(F.col("is_pipeline"), F.lit(False)), F.lit(1))
        .when(rid.isNotNull() & F.col("is_pipeline"), F.lit(2))
        .otherwise(F.lit(0))
    )


def roster_requisition_backfill(history: DataFrame, requisitions: DataFrame) -> DataFrame:
    """Each worker's own requisition id, else the id of the requisition matched by key."""
    return match_requisition_key(history, requisitions).select(
        "associate_id", "requisition_key", "requisition_id",
        F.coalesce("requisition_id", "matched_requisition_id").alias("calc_requisition_id"),
        "is_pipeline", "use_ai_screen",
    )


def tenure_pass_routing(history: DataFrame, requisitions: DataFrame) -> DataFrame:
    """The matching pass of each worker in the tenure population (0 when none applies)."""
    matched = match_requisition_key(tenure_population(history), requisitions)
    return matched.select("associate_id", "applicant_id", "requisition_id", "is_pipeline", route_pass().alias("pass"))


def worker_firms(history: DataFrame, departments: DataFrame) -> DataFrame:
    """Attach the department's firm; a code listed under two firms gives two rows."""
    depts = departments.select(F.col("code").alias("home_department_code"), F.col("firm_id"))
    return history.join(depts, "home_department_code", "left")


def hired_applicants(history: DataFrame, departments: DataFrame) -> DataFrame:
    """Distinct (applicant_id, calc_hire_date, firm_id) of roster workers, none of them NULL."""
    return worker_firms(history, departments).select(
        "applicant_id", effective_hire("rehire_date", "hire_date").alias("calc_hire_date"), "firm_id",
    ).filter(F.col("applicant_id").isNotNull() & F.col("calc_hire_date").isNotNull() & F.col("firm_id").isNotNull()).distinct()


def nearest_requisition_match(history: DataFrame, departments: DataFrame, requisitions: DataFrame) -> DataFrame:
    """Per distinct (applicant, effective hire, firm), the firm's requisition with the nearest
    fill-by date (ties to the lower requisition id)."""
    workers = hired_applicants(history, departments)
    nearest = nearest_by_date(workers, requisitions, "firm_id", "calc_hire_date", "fill_by", "requisition_id")
    return workers.join(nearest, ["firm_id", "calc_hire_date"]).select(
        "applicant_id", "firm_id", "calc_hire_date", "requisition_id", "fill_by",
        F.col("distance_days").cast("int").alias("distance_days"))


def rank_nearest_requisitions(history: DataFrame, departments: DataFrame, requisitions: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` requisitions of a worker's firm whose fill-by dates lie nearest the hire date.

    Whoever corrects a wrong match picks from this list. ``position`` counts from 1, nearest first,
    ties to the lower requisition id; a firm with fewer dated requisitions gives fewer rows.
    """
    workers = hired_applicants(history, departments)
    ranked = k_nearest_by_date(workers, requisitions, "firm_id", "calc_hire_date", "fill_by", "requisition_id", k)
    return workers.join(ranked, ["firm_id", "calc_hire_date"]).select(
        "applicant_id", "firm_id", "calc_hire_date", "position", "requisition_id", "fill_by", "distance_days")


def scored_tenure(
    history: DataFrame,
    departments: DataFrame,
    firms: DataFrame,
    requisitions: DataFrame,
    scores: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Tenure per latest-roster worker with the screening scores of the matched requisition.

    Rows repeat when a pair has several scores; identical rows within a pass collapse, but
    equal rows from different passes both stay. ``as_of`` closes open tenures (default: the
    snapshot date).
    """
    end = F.lit(as_of).cast("date") if as_of is not None else F.col("snapshot_date")
    base = worker_firms(tenure_population(history), departments).join(
        firms.select("firm_id", F.col("name").alias("calc_client")), "firm_id", "left")
    rows = match_requisition_key(base, requisitions).withColumn(
        "final_requisition_id", F.coalesce("requisition_id", "matched_requisition_id")).withColumn(
        "pass", route_pass("final_requisition_id")).filter(F.col("pass") > 0).select(
        "pass", "applicant_id", "associate_id", "payroll_name", *tenure_columns(end), "firm_id",
        "final_requisition_id", F.col("requisition_key").alias("calc_requisition_key"), "calc_client", "use_ai_screen")

    searching = rows.filter((F.col("pass") > 1) & F.col("applicant_id").isNotNull() & F.col("firm_id").isNotNull())
    nearest = nearest_by_date(searching, requisitions, "firm_id", "calc_hire_date", "fill_by", "requisition_id")
    winners = searching.join(nearest, ["firm_id", "calc_hire_date"]).groupBy("pass", "applicant_id").agg(
        F.min(F.struct("distance_days", "requisition_id")).alias("_w")).select(
        "pass", "applicant_id", F.col("_w.requisition_id").alias("matched_id"))
    # Pass 1 keeps its own requisition; passes 2 and 3 take their applicant's nearest one and
    # drop out without a candidate. One left join keeps a single pass over the routed rows.
    routed = rows.join(winners, ["pass", "applicant_id"], "left").withColumn(
        "calc_requisition_id", F.when(F.col("pass") == 1, F.col("final_requisition_id")).otherwise(F.col("matched_id"))
    ).filter(F.col("calc_requisition_id").isNotNull()).drop("matched_id")

    chat = scores.filter(F.col("score_kind") == "chat").select(
        "applicant_id", F.col("requisition_id").alias("calc_requisition_id"), F.col("score").alias("chat_score"))
    resume = scores.filter(F.col("score_kind") == "resume").select(
        "applicant_id", F.col("requisition_id").alias("calc_requisition_id"), F.col("score").alias("resume_score"))
    scored = routed.join(chat, ["applicant_id", "calc_requisition_id"], "left").join(
        resume, ["applicant_id", "calc_requisition_id"], "left")
    cols = ["applicant_id", "associate_id", "payroll_name", "is_active", "calc_hire_date", "calc_termination_date",
            "tenure_days", "chat_score", "resume_score", "calc_requisition_id", "calc_requisition_key", "calc_client",
            "use_ai_screen"]
    return scored.select("pass", *cols).distinct().select(
        *cols,
        F.col("chat_score").isNotNull().alias("completed_bot"),
        score_band("chat_score", "resume_score").alias("ai_category"),
    )


# --------------------------------------------------------------------------- jobs over a table folder

def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_history(read_table(spark, data_dir, "roster_rows"))


def run_roster_requisition_backfill(spark, data_dir):
    return roster_requisition_backfill(_latest(spark, data_dir), read_table(spark, data_dir, "requisitions"))


def run_tenure_pass_routing(spark, data_dir):
    return tenure_pass_routing(_latest(spark, data_dir), read_table(spark, data_dir, "requisitions"))


def run_nearest_requisition_match(spark, data_dir):
    return nearest_requisition_match(_latest(spark, data_dir), read_table(spark, data_dir, "departments"),
                                     read_table(spark, data_dir, "requisitions"))


def run_rank_nearest_requisitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_nearest_requisitions(_latest(spark, data_dir), read_table(spark, data_dir, "departments"),
                                     read_table(spark, data_dir, "requisitions", ["requisition_id", "firm_id", "fill_by"]))


def run_scored_tenure(spark, data_dir):
    return scored_tenure(_latest(spark, data_dir), read_table(spark, data_dir, "departments"),
                         read_table(spark, data_dir, "firms"), read_table(spark, data_dir, "requisitions"),
                         read_table(spark, data_dir, "screen_scores"))


# --------------------------------------------------------------------------- reference SQL (DuckDB)

_SQL_LATEST = f"""(SELECT * FROM ({CLEAN_ROSTER_SQL}) h
                   WHERE snapshot_date = (SELECT MAX(workbook_date) FROM roster_rows))"""

ROSTER_REQUISITION_BACKFILL_SQL = f"""
SELECT h.associate_id, h.requisition_key, h.requisition_id, COALESCE(h.requisition_id, r.requisition_id) AS calc_requisition_id,
       r.is_pipeline, r.use_ai_screen
FROM {_SQL_LATEST} h LEFT JOIN requisitions r ON r.requisition_key = h.requisition_key
"""

TENURE_PASS_ROUTING_SQL = f"""
SELECT h.associate_id, h.applicant_id, h.requisition_id, r.is_pipeline,
       CASE WHEN h.rehire_date IS NOT NULL THEN 3
            WHEN h.requisition_id IS NOT NULL AND NOT COALESCE(r.is_pipeline, false) THEN 1
            WHEN h.requisition_id IS NOT NULL AND r.is_pipeline THEN 2 ELSE 0 END AS pass
FROM {_SQL_LATEST} h LEFT JOIN requisitions r ON r.requisition_key = h.requisition_key
WHERE COALESCE(h.termination_reason, '') <> 'Company Code Change' AND h.client <> 'INTERNAL'
"""

NEAREST_REQUISITION_MATCH_SQL = f"""
WITH w AS (SELECT DISTINCT h.applicant_id, COALESCE(h.rehire_date, h.hire_date) AS calc_hire_date, d.firm_id
           FROM {_SQL_LATEST} h JOIN departments d ON d.code = h.home_department_code
           WHERE h.applicant_id IS NOT NULL AND COALESCE(h.rehire_date, h.hire_date) IS NOT NULL AND d.firm_id IS NOT NULL)
SELECT w.applicant_id, w.firm_id, w.calc_hire_date, r.requisition_id, r.fill_by,
       CAST(abs(date_diff('day', w.calc_hire_date, r.fill_by)) AS INTEGER) AS distance_days
FROM w JOIN requisitions r ON r.firm_id = w.firm_id AND r.fill_by IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY w.applicant_id, w.calc_hire_date, w.firm_id
                           ORDER BY abs(date_diff('day', w.calc_hire_date, r.fill_by)), r.requisition_id) = 1
"""

RANK_NEAREST_REQUISITIONS_SQL = f"""
WITH w AS (SELECT DISTINCT h.applicant_id, COALESCE(h.rehire_date, h.hire_date) AS calc_hire_date, d.firm_id
           FROM {_SQL_LATEST} h JOIN departments d ON d.code = h.home_department_code
           WHERE h.applicant_id IS NOT NULL AND COALESCE(h.rehire_date, h.hire_date) IS NOT NULL AND d.firm_id IS NOT NULL),
  ranked AS (
    SELECT w.*, r.requisition_id, r.fill_by, abs(date_diff('day', w.calc_hire_date, r.fill_by)) AS days,
           ROW_NUMBER() OVER (PARTITION BY w.applicant_id, w.calc_hire_date, w.firm_id
                              ORDER BY abs(date_diff('day', w.calc_hire_date, r.fill_by)), r.requisition_id) AS n
    FROM w JOIN requisitions r ON r.firm_id = w.firm_id AND r.fill_by IS NOT NULL)
SELECT applicant_id, firm_id, calc_hire_date, CAST(n AS INTEGER) AS position, requisition_id, fill_by,
       CAST(days AS INTEGER) AS distance_days
FROM ranked WHERE n <= 5
"""
