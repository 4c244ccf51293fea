"""Hiring-portal reports: scope, first events, funnel, time to hire, sources and scores.

Tables: ``requisitions``, ``firms``, ``applicants``, ``applications``, ``portal_events``
(one log of views, stage changes and offer responses), ``screen_scores`` (chat and resume
screening results), ``recruiters`` and ``source_channels``.

``portal_events`` is by far the largest table. Reports that need several kinds of first
events read it once and pick every first in one aggregation keyed on the
(requisition, applicant) pair, instead of one scan and one shuffle per event type.
Small dimension tables are joined without hints; the optimizer broadcasts them only when
their measured size is under the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.dates import days_between, year_floor
from staffline.functions.scores import ai_method, pipeline_flag, score_band, viewed_before_score
from staffline.functions.text import EDGE_SPACE, join_name_keep_space, join_name_strict, normalise_email, normalise_phone
from staffline.operators.graph import connected_components
from staffline.operators.ranking import conditional_first, first_per_key
from staffline.sources.tables import read_table
from staffline.workspace import spooled

PAIR = ("requisition_id", "applicant_id")
# Hiring stages tracked per pair: type id -> name used in report columns.
HIRING_STAGES: dict[int, str] = {
    2: "phone_screen", 3: "interview", 4: "client_interview", 5: "offer", 7: "rejected", 8: "offer_accepted",
}
# Offer responses that are not hires.
NON_HIRE_RESPONSES: tuple[int, ...] = (2, 3, 4, 5, 6)
YEAR_FLOOR = 2024


# --------------------------------------------------------------------------- building blocks

def is_hire(non_hire: Sequence[int] = NON_HIRE_RESPONSES) -> Column:
    """An offer response whose type is known and is not one of the non-hire responses."""
    t = F.col("type_id")
    return (F.col("event_kind") == "offer_response") & t.isNotNull() & ~t.isin(list(non_hire))


def hires_per_pair(events: DataFrame, since: int | None = None) -> DataFrame:
    """Earliest hire per pair, optionally only hires on or after January 1 of ``since``."""
    cond = is_hire()
    if since is not None:
        cond = cond & (F.col("created_at") >= year_floor(since))
    return events.filter(cond).groupBy(*PAIR).agg(F.min("created_at").alias("first_hire_date"))


def recruiter_names(recruiters: DataFrame) -> DataFrame:
    """Recruiter id and display name, where a NULL name part is empty text."""
    return recruiters.select("recruiter_id", join_name_keep_space("first_name", "last_name").alias("recruiter_name"))


def with_recruiter_name(df: DataFrame, recruiters: DataFrame, id_col: str = "recruiter_id", name_col: str = "recruiter_name") -> DataFrame:
    """Left-join the recruiter's display name; NULL when the id is NULL or unknown."""
    names = recruiter_names(recruiters).withColumnRenamed("recruiter_id", id_col).withColumnRenamed("recruiter_name", name_col)
    return df.join(names, id_col, "left")


def application_pairs(applications: DataFrame) -> DataFrame:
    """Distinct applied pairs with their earliest application time."""
    return applications.groupBy(*PAIR).agg(F.min("created_at").alias("applied_at"))


# --------------------------------------------------------------------------- scope and first events

def requisition_scope(requisitions: DataFrame, firms: DataFrame, since: int = YEAR_FLOOR) -> DataFrame:
    """Requisitions with a known firm and a fill-by date on or after January 1 of ``since``."""
    reqs = requisitions.filter(F.col("fill_by") >= year_floor(since))
    return reqs.join(firms.select("firm_id", F.col("name").alias("firm_name")), "firm_id").select(
        "requisition_id", "firm_id", "firm_name", "requisition_key", "fill_by",
        pipeline_flag("requisition_key").alias("pipeline_flag"), "is_pipeline",
        ai_method("use_ai_screen").alias("ai_method"),
    )


def first_view_per_pair(events: DataFrame, recruiters: DataFrame) -> DataFrame:
    """Earliest view per pair and the recruiter of that view (ties: lowest id, NULL last)."""
    views = events.filter(F.col("event_kind") == "view")
    first = first_per_key(views, PAIR, [("created_at", False), ("recruiter_id", True)])
    return with_recruiter_name(first.withColumnRenamed("created_at", "first_view_at"), recruiters).select(
        *PAIR, "first_view_at", "recruiter_id", "recruiter_name")


def first_stage_times(
    events: DataFrame, recruiters: DataFrame, since: int = YEAR_FLOOR, stages: Sequence[int] = tuple(HIRING_STAGES),
) -> DataFrame:
    """First time and recruiter per pair and hiring stage, counting events since ``since``.

    The year filter runs before the first event is picked.
    """
    stage_events = events.filter(
        (F.col("event_kind") == "stage") & F.col("type_id").isin(list(stages)) & (F.col("created_at") >= year_floor(since)))
    first = first_per_key(stage_events.withColumnRenamed("type_id", "stage"), [*PAIR, "stage"],
                          [("created_at", False), ("recruiter_id", True)])
    return with_recruiter_name(first.withColumnRenamed("created_at", "first_at"), recruiters).select(
        *PAIR, "stage", "first_at", "recruiter_id", "recruiter_name")


def current_stage_per_pair(events: DataFrame) -> DataFrame:
    """Latest stage per pair (ties to the higher stage) and its count of distinct events."""
    stages = events.filter((F.col("event_kind") == "stage") & F.col("type_id").isNotNull())
    return stages.groupBy(*PAIR).agg(
        F.max(F.struct("created_at", "type_id")).alias("_last"),
        F.count_distinct("event_id").alias("stage_events"),
    ).select(*PAIR, F.col("_last.type_id").alias("last_stage"), F.col("_last.created_at").alias("last_at"), "stage_events")


def prescore_views(events: DataFrame, scores: DataFrame) -> DataFrame:
    """Per pair with a view or a score: first view, first chat and resume score times, and
    whether the view came strictly before the score."""
    views = events.filter(F.col("event_kind") == "view").select(*PAIR, F.lit("view").alias("kind"), "created_at")
    marks = views.unionByName(scores.select(*PAIR, F.col("score_kind").alias("kind"), "created_at"))
    firsts = marks.groupBy(*PAIR).agg(
        F.min(F.when(F.col("kind") == "view", F.col("created_at"))).alias("first_view_at"),
        F.min(F.when(F.col("kind") == "chat", F.col("created_at"))).alias("chat_at"),
        F.min(F.when(F.col("kind") == "resume", F.col("created_at"))).alias("resume_at"),
    )
    return firsts.withColumn("is_prescore_view", viewed_before_score("first_view_at", "chat_at", "resume_at"))


# --------------------------------------------------------------------------- scores

def score_fanout_pairs(scores: DataFrame) -> DataFrame:
    """Pairs with more than one chat or resume score, and how many report rows they make."""
    counts = scores.groupBy(*PAIR).agg(
        F.count_if(F.col("score_kind") == "chat").alias("chat_rows"),
        F.count_if(F.col("score_kind") == "resume").alias("resume_rows"),
    )
    return counts.filter((F.col("chat_rows") > 1) | (F.col("resume_rows") > 1)).withColumn(
        "fanout", F.greatest("chat_rows", F.lit(1)) * F.greatest("resume_rows", F.lit(1)))


def score_combinations(
    scores: DataFrame, extra_chat: Sequence[str] = (), extra_resume: Sequence[str] = (), pairs: DataFrame | None = None,
) -> DataFrame:
    """Every (chat row, resume row) combination per pair; a missing side is one NULL row.

    ``pairs`` defaults to every scored pair. The product per pair is what the reports show
    when both score tables are joined to a pair; it is an equi-join on the pair, and its size
    is the report's own size.
    """
    if pairs is None:
        pairs = scores.select(*PAIR).distinct()
    chat = scores.filter(F.col("score_kind") == "chat").select(
        *PAIR, F.col("score").alias("chat_score"), *[F.col(c).alias(f"chat_{c}") for c in extra_chat])
    resume = scores.filter(F.col("score_kind") == "resume").select(
        *PAIR, F.col("score").alias("resume_score"), *[F.col(c).alias(f"resume_{c}") for c in extra_resume])
    return pairs.join(chat, list(PAIR), "left").join(resume, list(PAIR), "left")


def screening_score_bands(scores: DataFrame) -> DataFrame:
    return score_combinations(scores).select(
        *PAIR, "chat_score", "resume_score", score_band("chat_score", "resume_score").alias("ai_category"))


# --------------------------------------------------------------------------- applicants and applications

def applicant_display_names(applicants: DataFrame, recruiters: DataFrame) -> DataFrame:
    """Applicant names (NULL if a part is NULL) and recruiter names (NULL part as empty text)."""
    a = applicants.select(F.lit("applicant").alias("kind"), F.col("applicant_id").alias("id"),
                          join_name_strict("first_name", "last_name").alias("name"))
    r = recruiters.select(F.lit("recruiter").alias("kind"), F.col("recruiter_id").alias("id"),
                          join_name_keep_space("first_name", "last_name").alias("name"))
    return a.unionByName(r)


def applicant_sources(applications: DataFrame, requisitions: DataFrame, channels: DataFrame, applicants: DataFrame) -> DataFrame:
    """One row per application with its source channel, requisition firm and live applicant."""
    live = applicants.filter(F.col("deleted_at").isNull()).select(
        "applicant_id", "first_name", "last_name", "email", F.col("created_at").alias("applicant_first_created_at"))
    return (
        applications.join(requisitions.select("requisition_id", F.col("firm_id").alias("client_id")), "requisition_id")
        .join(channels.select(F.col("source_id").alias("applicant_source_id"), F.col("name").alias("applicant_source_name"),
                              F.col("url_code").alias("source_url_code")), "applicant_source_id")
        .join(live, "applicant_id")
        .select("applicant_id", "requisition_id", "client_id", "applicant_source_id", "applicant_source_name",
                "source_url_code", F.col("created_at").alias("application_date"), "job_listing_id", "is_from_api",
                "is_internal_move", "first_name", "last_name", "email", "applicant_first_created_at")
    )


APPLICATION_COLUMNS = ("requisition_id", "applicant_id", "created_at", "applicant_source_id", "job_listing_id",
                       "is_from_api", "is_internal_move")


def distinct_applications(applications: DataFrame) -> DataFrame:
    """Whole-row distinct applications (NULLs equal) with how many rows each stood for."""
    return applications.groupBy(*APPLICATION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def applicant_dedup_clusters(applicants: DataFrame) -> DataFrame:
    """Applicants linked transitively through a shared normalised e-mail or phone.

    Returns (applicant_id, cluster_id = smallest id in the cluster, cluster_size); applicants
    with nothing to link are clusters of one.
    """
    keys = applicants.select("applicant_id", F.concat(F.lit("e:"), normalise_email("email")).alias("link")).unionByName(
        applicants.select("applicant_id", F.concat(F.lit("p:"), normalise_phone("phone_number")).alias("link")))
    labels = connected_components(keys, "applicant_id", "link")
    # Written first, both sides are shuffled for the last join alone and a giant cluster can be split.
    everyone = spooled(applicants.select("applicant_id").distinct().join(labels, "applicant_id", "left").select(
        "applicant_id", F.coalesce("component", "applicant_id").alias("cluster_id")), "applicant_clusters")
    sizes = spooled(everyone.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size")), "applicant_clusters")
    return everyone.join(sizes, "cluster_id").select("applicant_id", "cluster_id", "cluster_size")


# --------------------------------------------------------------------------- hiring outcomes

def time_to_hire(applications: DataFrame, events: DataFrame) -> DataFrame:
    """Per requisition: applied pairs, hired pairs and mean days from application to first hire."""
    pairs = application_pairs(applications).join(hires_per_pair(events), list(PAIR), "left")
    return pairs.groupBy("requisition_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count("first_hire_date").alias("hired"),
        F.avg(days_between("applied_at", "first_hire_date")).alias("avg_days_to_hire"),
    )


def requisition_fill_status(requisitions: DataFrame, events: DataFrame, as_of: date) -> DataFrame:
    """Per requisition: fill-by date, distinct hired applicants, and days past fill-by when unfilled."""
    hires = events.filter(is_hire()).groupBy("requisition_id").agg(F.count_distinct("applicant_id").alias("hires"))
    as_of_col = F.lit(as_of).cast("date")
    out = requisitions.select("requisition_id", "fill_by").join(hires, "requisition_id", "left").withColumn(
        "hires", F.coalesce("hires", F.lit(0)).cast("bigint"))
    overdue = (F.col("hires") == 0) & (F.col("fill_by") < as_of_col)
    return out.withColumn("days_past_fill_by", F.when(overdue, F.datediff(as_of_col, F.col("fill_by"))))


def funnel_stage_counts(applications: DataFrame, requisitions: DataFrame, events: DataFrame) -> DataFrame:
    """Per firm, application month and stage (1-8, plus 0 for all pairs): pairs reaching it."""
    pairs = application_pairs(applications).join(requisitions.select("requisition_id", "firm_id"), "requisition_id").select(
        *PAIR, "firm_id", F.date_format("applied_at", "yyyy-MM").alias("month"))
    # Each pair's reached stages as one bit mask, so every count comes from one aggregation.
    reached = events.filter((F.col("event_kind") == "stage") & F.col("type_id").between(1, 8)).groupBy(*PAIR).agg(
        F.bit_or(F.pow(F.lit(2), F.col("type_id")).cast("int")).alias("_stages"))
    stages = range(1, 9)
    counts = pairs.join(reached, list(PAIR), "left").groupBy("firm_id", "month").agg(
        F.count(F.lit(1)).alias("s0"),
        *[F.count_if(F.col("_stages").bitwiseAND(F.lit(1 << k)) != 0).alias(f"s{k}") for k in stages])
    rows = counts.unpivot(["firm_id", "month"], [f"s{k}" for k in (0, *stages)], "_stage", "pairs")
    return rows.select("firm_id", "month", F.substring("_stage", 2, 1).cast("int").alias("stage"), "pairs").filter(
        (F.col("stage") == 0) | (F.col("pairs") > 0))


def recruiter_weekly_activity(events: DataFrame, recruiters: DataFrame) -> DataFrame:
    """Per recruiter and week: views, stage events, offer responses and distinct applicants.

    Replayed events (same ``event_id``) are counted once.
    """
    distinct_events = events.filter(F.col("recruiter_id").isNotNull()).select(
        "event_id", "recruiter_id", "event_kind", "applicant_id", "created_at").distinct()
    weekly = distinct_events.groupBy("recruiter_id", F.trunc(F.to_date("created_at"), "week").alias("week")).agg(
        F.count_if(F.col("event_kind") == "view").alias("views"),
        F.count_if(F.col("event_kind") == "stage").alias("stages"),
        F.count_if(F.col("event_kind") == "offer_response").alias("offers"),
        F.count_distinct("applicant_id").alias("applicants"),
    )
    known = recruiters.select("recruiter_id", F.lit(True).alias("known"))
    return weekly.join(known, "recruiter_id", "left").withColumn("known", F.coalesce("known", F.lit(False)))


def source_effectiveness(applications: DataFrame, channels: DataFrame, events: DataFrame) -> DataFrame:
    """Per source channel (NULL a group): applications, distinct applicants and hired pairs."""
    per_pair = applications.groupBy("applicant_source_id", *PAIR).agg(F.count(F.lit(1)).alias("rows"))
    hired = events.filter(is_hire()).select(*PAIR).distinct().withColumn("hired", F.lit(True))
    flagged = per_pair.join(hired, list(PAIR), "left")
    per_source = flagged.groupBy("applicant_source_id").agg(
        F.sum("rows").alias("applications"),
        F.count_distinct("applicant_id").alias("applicants"),
        F.count_if(F.col("hired").isNotNull()).alias("hired_pairs"),
    )
    names = channels.select(F.col("source_id").alias("applicant_source_id"), F.col("name").alias("source_name"))
    return per_source.join(names, "applicant_source_id", "left").select(
        "applicant_source_id", "source_name", F.col("applications").cast("bigint"), "applicants", "hired_pairs")


def ai_screening_coverage(applications: DataFrame, requisitions: DataFrame, scores: DataFrame) -> DataFrame:
    """Per firm, application month and screening method: applications and how many were scored."""
    scored = scores.groupBy(*PAIR).agg(
        F.max(F.col("score_kind") == "chat").alias("has_chat"),
        F.max(F.col("score_kind") == "resume").alias("has_resume"),
    )
    apps = applications.select(*PAIR, "created_at").join(
        requisitions.select("requisition_id", "firm_id", "use_ai_screen"), "requisition_id")
    return apps.join(scored, list(PAIR), "left").groupBy(
        "firm_id", F.date_format("created_at", "yyyy-MM").alias("month"), ai_method("use_ai_screen").alias("ai_method"),
    ).agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(F.col("has_chat")).alias("completed_bot"),
        F.count_if(F.col("has_resume")).alias("resume_scored"),
    )


def approx_applicants_by_firm_month(applications: DataFrame, requisitions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct applicants per firm and application month (HyperLogLog++)."""
    apps = applications.select("requisition_id", "applicant_id", "created_at").join(
        requisitions.select("requisition_id", "firm_id"), "requisition_id")
    return apps.groupBy("firm_id", F.date_format("created_at", "yyyy-MM").alias("month")).agg(
        F.approx_count_distinct("applicant_id", rsd).alias("applicants"))


def approx_time_to_hire_quantiles(
    applications: DataFrame, requisitions: DataFrame, events: DataFrame, accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quartiles and 90th percentile of days from application to first hire, per firm."""
    pairs = application_pairs(applications).join(hires_per_pair(events), list(PAIR)).join(
        requisitions.select("requisition_id", "firm_id"), "requisition_id")
    days = days_between("applied_at", "first_hire_date")
    q = F.percentile_approx(days, [0.25, 0.5, 0.75, 0.9], accuracy)
    return pairs.groupBy("firm_id").agg(F.count(F.lit(1)).alias("hired_pairs"), q.alias("_q")).select(
        "firm_id", "hired_pairs", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75", "p90"))])


def recruiter_time_to_first_view(
    applications: DataFrame, events: DataFrame, recruiters: DataFrame, accuracy: int = 10_000,
) -> DataFrame:
    """Per recruiter, how soon they look at applicants: the median hours from a pair's first
    application to that recruiter's first view of the pair.

    Every (recruiter, requisition, applicant) with a view by the recruiter and an application
    counts once; a view before the application gives negative hours. The median is
    approximate (rank error at most ``1 / accuracy`` of the recruiter's pairs), because an
    exact one would sort all pairs of a busy recruiter in one task; the sketch is merged
    from partial results instead. ``viewed_pairs`` is exact.
    """
    views = events.filter((F.col("event_kind") == "view") & F.col("recruiter_id").isNotNull()).groupBy(
        "recruiter_id", *PAIR).agg(F.min("created_at").alias("first_view_at"))
    timed = views.join(application_pairs(applications), list(PAIR)).select(
        "recruiter_id", (days_between("applied_at", "first_view_at") * F.lit(24.0)).alias("hours"))
    per_recruiter = timed.groupBy("recruiter_id").agg(
        F.count(F.lit(1)).alias("viewed_pairs"), F.percentile_approx("hours", 0.5, accuracy).alias("median_hours"))
    return with_recruiter_name(per_recruiter, recruiters).select(
        "recruiter_id", "recruiter_name", "viewed_pairs", "median_hours")


# --------------------------------------------------------------------------- application progress

def application_progress(
    requisitions: DataFrame,
    firms: DataFrame,
    applicants: DataFrame,
    applications: DataFrame,
    events: DataFrame,
    scores: DataFrame,
    recruiters: DataFrame,
    since: int = YEAR_FLOOR,
) -> DataFrame:
    """Hiring funnel per (requisition, applicant): first application, view, each hiring stage
    and hire, with the recruiter of each first event and the screening labels.

    A pair appears when its requisition is in scope (known firm, fill-by since ``since``), the
    applicant exists, it has a stage event of any type or year, and it has an application.
    Stage and hire events count only since ``since``; views and applications at any time.
    Repeated chat or resume scores multiply the pair's rows.
    """
    scope = requisitions.filter(F.col("fill_by") >= year_floor(since)).join(
        firms.select("firm_id", F.col("name").alias("client_name")), "firm_id").select(
        F.col("firm_id").alias("client_id"), "client_name", "requisition_id", "requisition_key",
        pipeline_flag("requisition_key").alias("is_pipeline"), "use_ai_screen", "fill_by",
        ai_method("use_ai_screen").alias("ai_method"))
    # Events and applications are reduced to pairs before they meet the scope, so a requisition that
    # draws a tenth of all rows never gathers them in one task.
    floor = year_floor(since)
    order = [("created_at", False), ("recruiter_id", True)]
    firsts = [conditional_first(F.col("event_kind") == "view", order).alias("view")]
    for type_id, name in HIRING_STAGES.items():
        cond = (F.col("event_kind") == "stage") & (F.col("type_id") == type_id) & (F.col("created_at") >= floor)
        firsts.append(conditional_first(cond, order).alias(name))
    per_pair = events.groupBy(*PAIR).agg(
        F.max(F.col("event_kind") == "stage").alias("has_stage"),
        F.min(F.when(is_hire() & (F.col("created_at") >= floor), F.col("created_at"))).alias("first_hire_date"),
        *firsts,
    ).filter(F.col("has_stage"))
    applied = application_pairs(applications)
    names = recruiter_names(recruiters)

    def first_of(df: DataFrame, name: str, when_col: str, who_col: str) -> DataFrame:
        # Every milestone joins the same, unrenamed name frame, so its broadcast is built once
        # and reused; the name column is renamed after the join.
        picked = df.withColumn(f"_{name}_rec", F.col(f"{name}._o1")).withColumn(when_col, F.col(f"{name}._o0"))
        rn = names.alias(f"_n_{name}")
        joined = picked.join(rn, F.col(f"_{name}_rec") == F.col(f"_n_{name}.recruiter_id"), "left")
        keep = [F.col(c) for c in picked.columns if c not in (name, f"_{name}_rec")]
        return joined.select(*keep, F.col(f"_n_{name}.recruiter_name").alias(who_col))

    wide = per_pair
    wide = first_of(wide, "view", "first_applicant_view_date", "first_view_recruiter_name")
    labels = {
        "phone_screen": ("first_phone_screen_date", "phone_screen_recruiter_name"),
        "interview": ("first_interview_date", "interview_recruiter_name"),
        "client_interview": ("first_client_interview_date", "client_interview_recruiter_name"),
        "offer": ("first_offer_date", "offer_recruiter_name"),
        "rejected": ("first_rejected_date", "rejected_recruiter_name"),
        "offer_accepted": ("first_offer_accepted_date", "offer_accepted_recruiter_name"),
    }
    for name, (when_col, who_col) in labels.items():
        wide = first_of(wide, name, when_col, who_col)
    people = applicants.select("applicant_id", join_name_strict("first_name", "last_name").alias("applicant_name"),
                               "email", "phone_number")
    base = wide.join(applied, list(PAIR)).join(scope, "requisition_id").join(people, "applicant_id")
    rows = score_combinations(scores, extra_chat=("conversation_type", "created_at"), extra_resume=("created_at",),
                              pairs=base)
    return rows.select(
        "client_id", "client_name", "requisition_id", "requisition_key", "is_pipeline", "use_ai_screen", "fill_by",
        "ai_method", "applicant_id", "applicant_name", "email", "phone_number", "chat_score",
        F.col("chat_conversation_type").alias("conversation_type"), "resume_score",
        score_band("chat_score", "resume_score").alias("ai_category"),
        F.col("applied_at").alias("application_date"), "first_applicant_view_date", "first_view_recruiter_name",
        F.col("chat_created_at").alias("score_created_at"), F.col("resume_created_at").alias("resume_score_created_at"),
        *[c for pair in labels.values() for c in pair], "first_hire_date",
        viewed_before_score("first_applicant_view_date", "chat_created_at", "resume_created_at").alias("is_prescore_view"),
    )


# --------------------------------------------------------------------------- jobs over a table folder

def _t(spark: SparkSession, data_dir: str, name: str, cols: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, name, cols)


_EVENT_COLS = ["event_id", "event_kind", "requisition_id", "applicant_id", "recruiter_id", "type_id", "created_at"]


def run_requisition_scope(spark, data_dir):
    return requisition_scope(_t(spark, data_dir, "requisitions"), _t(spark, data_dir, "firms"))


def run_first_view_per_pair(spark, data_dir):
    return first_view_per_pair(_t(spark, data_dir, "portal_events", _EVENT_COLS), _t(spark, data_dir, "recruiters"))


def run_first_stage_times(spark, data_dir):
    return first_stage_times(_t(spark, data_dir, "portal_events", _EVENT_COLS), _t(spark, data_dir, "recruiters"))


def run_first_hire_per_pair(spark, data_dir):
    return hires_per_pair(_t(spark, data_dir, "portal_events", _EVENT_COLS), since=YEAR_FLOOR)


def run_current_stage_per_pair(spark, data_dir):
    return current_stage_per_pair(_t(spark, data_dir, "portal_events", _EVENT_COLS))


def run_prescore_views(spark, data_dir):
    return prescore_views(_t(spark, data_dir, "portal_events", _EVENT_COLS), _t(spark, data_dir, "screen_scores"))


def run_score_fanout_pairs(spark, data_dir):
    return score_fanout_pairs(_t(spark, data_dir, "screen_scores"))


def run_screening_score_bands(spark, data_dir):
    return screening_score_bands(_t(spark, data_dir, "screen_scores"))


def run_applicant_display_names(spark, data_dir):
    return applicant_display_names(_t(spark, data_dir, "applicants"), _t(spark, data_dir, "recruiters"))


def run_applicant_sources(spark, data_dir):
    return applicant_sources(_t(spark, data_dir, "applications"), _t(spark, data_dir, "requisitions"),
                             _t(spark, data_dir, "source_channels"), _t(spark, data_dir, "applicants"))


def run_distinct_applications(spark, data_dir):
    return distinct_applications(_t(spark, data_dir, "applications"))


def run_applicant_dedup_clusters(spark, data_dir):
    return applicant_dedup_clusters(_t(spark, data_dir, "applicants", ["applicant_id", "email", "phone_number"]))


def run_time_to_hire(spark, data_dir):
    return time_to_hire(_t(spark, data_dir, "applications"), _t(spark, data_dir, "portal_events", _EVENT_COLS))


def run_requisition_fill_status(spark, data_dir, as_of: date | None = None):
    """Fill status as of ``as_of``; by default the date of the latest portal event."""
    events = _t(spark, data_dir, "portal_events", _EVENT_COLS)
    if as_of is None:
        as_of = events.agg(F.max(F.to_date("created_at")).alias("d")).first()["d"]
    return requisition_fill_status(_t(spark, data_dir, "requisitions"), events, as_of)


def run_funnel_stage_counts(spark, data_dir):
    return funnel_stage_counts(_t(spark, data_dir, "applications"), _t(spark, data_dir, "requisitions"),
                               _t(spark, data_dir, "portal_events", _EVENT_COLS))


def run_recruiter_weekly_activity(spark, data_dir):
    return recruiter_weekly_activity(_t(spark, data_dir, "portal_events", _EVENT_COLS), _t(spark, data_dir, "recruiters"))


def run_source_effectiveness(spark, data_dir):
    return source_effectiveness(_t(spark, data_dir, "applications"), _t(spark, data_dir, "source_channels"),
                                _t(spark, data_dir, "portal_events", _EVENT_COLS))


def run_ai_screening_coverage(spark, data_dir):
    return ai_screening_coverage(_t(spark, data_dir, "applications"), _t(spark, data_dir, "requisitions"),
                                 _t(spark, data_dir, "screen_scores"))


def run_approx_applicants_by_firm_month(spark, data_dir):
    return approx_applicants_by_firm_month(_t(spark, data_dir, "applications"), _t(spark, data_dir, "requisitions"))


def run_approx_time_to_hire_quantiles(spark, data_dir):
    return approx_time_to_hire_quantiles(_t(spark, data_dir, "applications"), _t(spark, data_dir, "requisitions"),
                                         _t(spark, data_dir, "portal_events", _EVENT_COLS))


def run_application_progress(spark, data_dir):
    return application_progress(
        _t(spark, data_dir, "requisitions"), _t(spark, data_dir, "firms"), _t(spark, data_dir, "applicants"),
        _t(spark, data_dir, "applications"), _t(spark, data_dir, "portal_events", _EVENT_COLS),
        _t(spark, data_dir, "screen_scores"), _t(spark, data_dir, "recruiters"))


def run_recruiter_time_to_first_view(spark, data_dir):
    return recruiter_time_to_first_view(_t(spark, data_dir, "applications"),
                                        _t(spark, data_dir, "portal_events", _EVENT_COLS),
                                        _t(spark, data_dir, "recruiters"))

# --------------------------------------------------------------------------- reference SQL (DuckDB)

_SQL_HIRE = "event_kind = 'offer_response' AND type_id IS NOT NULL AND type_id NOT IN (2, 3, 4, 5, 6)"
_SQL_RECRUITER_NAME = "COALESCE(u.first_name, '') || ' ' || COALESCE(u.last_name, '')"
_SQL_BAND = """CASE WHEN chat_score > 86 OR resume_score > 81 THEN 'GREEN'
                    WHEN chat_score > 67 OR resume_score > 57 THEN 'YELLOW'
                    WHEN chat_score >= 0 OR resume_score >= 0 THEN 'RED' ELSE 'NONE' END"""

REQUISITION_SCOPE_SQL = """
SELECT r.requisition_id, r.firm_id, f.name AS firm_name, r.requisition_key, r.fill_by,
       CASE WHEN r.requisition_key LIKE '%Pipeline%' THEN 1 ELSE 0 END AS pipeline_flag, r.is_pipeline,
       CASE WHEN r.use_ai_screen THEN 'MINNIE' ELSE 'NO AI' END AS ai_method
FROM requisitions r JOIN firms f ON f.firm_id = r.firm_id
WHERE r.fill_by >= DATE '2024-01-01'
"""

FIRST_VIEW_PER_PAIR_SQL = f"""
SELECT e.requisition_id, e.applicant_id, e.created_at AS first_view_at, e.recruiter_id,
       CASE WHEN u.recruiter_id IS NOT NULL THEN {_SQL_RECRUITER_NAME} END AS recruiter_name
FROM portal_events e LEFT JOIN recruiters u ON u.recruiter_id = e.recruiter_id
WHERE e.event_kind = 'view'
QUALIFY ROW_NUMBER() OVER (PARTITION BY e.requisition_id, e.applicant_id
                           ORDER BY e.created_at, e.recruiter_id NULLS LAST) = 1
"""

FIRST_STAGE_TIMES_SQL = f"""
SELECT e.requisition_id, e.applicant_id, e.type_id AS stage, e.created_at AS first_at, e.recruiter_id,
       CASE WHEN u.recruiter_id IS NOT NULL THEN {_SQL_RECRUITER_NAME} END AS recruiter_name
FROM portal_events e LEFT JOIN recruiters u ON u.recruiter_id = e.recruiter_id
WHERE e.event_kind = 'stage' AND e.type_id IN (2, 3, 4, 5, 7, 8) AND e.created_at >= TIMESTAMP '2024-01-01'
QUALIFY ROW_NUMBER() OVER (PARTITION BY e.requisition_id, e.applicant_id, e.type_id
                           ORDER BY e.created_at, e.recruiter_id NULLS LAST) = 1
"""

FIRST_HIRE_PER_PAIR_SQL = f"""
SELECT requisition_id, applicant_id, MIN(created_at) AS first_hire_date FROM portal_events
WHERE {_SQL_HIRE} AND created_at >= TIMESTAMP '2024-01-01' GROUP BY requisition_id, applicant_id
"""

CURRENT_STAGE_PER_PAIR_SQL = """
WITH s AS (SELECT * FROM portal_events WHERE event_kind = 'stage' AND type_id IS NOT NULL),
     last AS (SELECT requisition_id, applicant_id, type_id AS last_stage, created_at AS last_at FROM s
              QUALIFY ROW_NUMBER() OVER (PARTITION BY requisition_id, applicant_id ORDER BY created_at DESC, type_id DESC) = 1),
     n AS (SELECT requisition_id, applicant_id, COUNT(DISTINCT event_id) AS stage_events FROM s GROUP BY 1, 2)
SELECT last.requisition_id, last.applicant_id, last_stage, last_at, stage_events
FROM last JOIN n USING (requisition_id, applicant_id)
"""

PRESCORE_VIEWS_SQL = """
WITH v AS (SELECT requisition_id, applicant_id, MIN(created_at) AS first_view_at FROM portal_events
           WHERE event_kind = 'view' GROUP BY 1, 2),
     c AS (SELECT requisition_id, applicant_id, MIN(created_at) FILTER (WHERE score_kind = 'chat') AS chat_at,
                  MIN(created_at) FILTER (WHERE score_kind = 'resume') AS resume_at
           FROM screen_scores GROUP BY 1, 2)
SELECT requisition_id, applicant_id, v.first_view_at, c.chat_at, c.resume_at,
       COALESCE(v.first_view_at < COALESCE(c.chat_at, c.resume_at), false) AS is_prescore_view
FROM v FULL OUTER JOIN c USING (requisition_id, applicant_id)
"""

SCORE_FANOUT_PAIRS_SQL = """
SELECT requisition_id, applicant_id, chat_rows, resume_rows, greatest(chat_rows, 1) * greatest(resume_rows, 1) AS fanout
FROM (SELECT requisition_id, applicant_id, COUNT(*) FILTER (WHERE score_kind = 'chat') AS chat_rows,
             COUNT(*) FILTER (WHERE score_kind = 'resume') AS resume_rows FROM screen_scores GROUP BY 1, 2)
WHERE chat_rows > 1 OR resume_rows > 1
"""

SCREENING_SCORE_BANDS_SQL = f"""
WITH p AS (SELECT DISTINCT requisition_id, applicant_id FROM screen_scores),
     c AS (SELECT requisition_id, applicant_id, score AS chat_score FROM screen_scores WHERE score_kind = 'chat'),
     r AS (SELECT requisition_id, applicant_id, score AS resume_score FROM screen_scores WHERE score_kind = 'resume')
SELECT p.requisition_id, p.applicant_id, c.chat_score, r.resume_score, {_SQL_BAND} AS ai_category
FROM p LEFT JOIN c USING (requisition_id, applicant_id) LEFT JOIN r USING (requisition_id, applicant_id)
"""

APPLICANT_DISPLAY_NAMES_SQL = """
SELECT 'applicant' AS kind, applicant_id AS id, first_name || ' ' || last_name AS name FROM applicants
UNION ALL
SELECT 'recruiter', recruiter_id, COALESCE(first_name, '') || ' ' || COALESCE(last_name, '') FROM recruiters
"""

APPLICANT_SOURCES_SQL = """
SELECT a.applicant_id, a.requisition_id, r.firm_id AS client_id, a.applicant_source_id, s.name AS applicant_source_name,
       s.url_code AS source_url_code, a.created_at AS application_date, a.job_listing_id, a.is_from_api,
       a.is_internal_move, p.first_name, p.last_name, p.email, p.created_at AS applicant_first_created_at
FROM applications a
JOIN requisitions r ON r.requisition_id = a.requisition_id
JOIN source_channels s ON s.source_id = a.applicant_source_id
JOIN applicants p ON p.applicant_id = a.applicant_id
WHERE p.deleted_at IS NULL
"""

DISTINCT_APPLICATIONS_SQL = """
SELECT requisition_id, applicant_id, created_at, applicant_source_id, job_listing_id, is_from_api, is_internal_move,
       COUNT(*) AS copies
FROM applications GROUP BY ALL
"""

_SQL_PAIRS = """(SELECT requisition_id, applicant_id, MIN(created_at) AS applied_at FROM applications GROUP BY 1, 2)"""
_SQL_HIRES = f"""(SELECT requisition_id, applicant_id, MIN(created_at) AS hired_at FROM portal_events
                  WHERE {_SQL_HIRE} GROUP BY 1, 2)"""

TIME_TO_HIRE_SQL = f"""
SELECT p.requisition_id, COUNT(*) AS pairs, COUNT(h.hired_at) AS hired,
       AVG((epoch_us(h.hired_at) - epoch_us(p.applied_at)) / 86400000000.0) AS avg_days_to_hire
FROM {_SQL_PAIRS} p LEFT JOIN {_SQL_HIRES} h USING (requisition_id, applicant_id)
GROUP BY p.requisition_id
"""

REQUISITION_FILL_STATUS_SQL = f"""
WITH as_of AS (SELECT CAST(MAX(created_at) AS DATE) AS d FROM portal_events),
     h AS (SELECT requisition_id, COUNT(DISTINCT applicant_id) AS hires FROM portal_events WHERE {_SQL_HIRE} GROUP BY 1)
SELECT r.requisition_id, r.fill_by, COALESCE(h.hires, 0) AS hires,
       CASE WHEN COALESCE(h.hires, 0) = 0 AND r.fill_by < as_of.d
            THEN CAST(date_diff('day', r.fill_by, as_of.d) AS INTEGER) END AS days_past_fill_by
FROM requisitions r LEFT JOIN h USING (requisition_id) CROSS JOIN as_of
"""

FUNNEL_STAGE_COUNTS_SQL = f"""
WITH p AS (SELECT p.requisition_id, p.applicant_id, r.firm_id, strftime(p.applied_at, '%Y-%m') AS month
           FROM {_SQL_PAIRS} p JOIN requisitions r USING (requisition_id)),
     s AS (SELECT DISTINCT requisition_id, applicant_id, type_id AS stage FROM portal_events
           WHERE event_kind = 'stage' AND type_id BETWEEN 1 AND 8)
SELECT firm_id, month, stage, COUNT(*) AS pairs FROM p JOIN s USING (requisition_id, applicant_id) GROUP BY 1, 2, 3
UNION ALL
SELECT firm_id, month, 0, COUNT(*) FROM p GROUP BY 1, 2
"""

RECRUITER_WEEKLY_ACTIVITY_SQL = """
WITH e AS (SELECT DISTINCT event_id, recruiter_id, event_kind, applicant_id, created_at FROM portal_events
           WHERE recruiter_id IS NOT NULL)
SELECT e.recruiter_id, CAST(date_trunc('week', e.created_at) AS DATE) AS week,
       COUNT(*) FILTER (WHERE event_kind = 'view') AS views, COUNT(*) FILTER (WHERE event_kind = 'stage') AS stages,
       COUNT(*) FILTER (WHERE event_kind = 'offer_response') AS offers, COUNT(DISTINCT applicant_id) AS applicants,
       bool_or(u.recruiter_id IS NOT NULL) AS known
FROM e LEFT JOIN recruiters u ON u.recruiter_id = e.recruiter_id
GROUP BY 1, 2
"""

SOURCE_EFFECTIVENESS_SQL = f"""
WITH h AS (SELECT DISTINCT requisition_id, applicant_id FROM portal_events WHERE {_SQL_HIRE}),
     a AS (SELECT a.*, h.requisition_id IS NOT NULL AS hired FROM applications a
           LEFT JOIN h USING (requisition_id, applicant_id))
SELECT a.applicant_source_id, MAX(s.name) AS source_name, COUNT(*) AS applications,
       COUNT(DISTINCT a.applicant_id) AS applicants,
       COUNT(DISTINCT CASE WHEN hired THEN (a.requisition_id, a.applicant_id) END) AS hired_pairs
FROM a LEFT JOIN source_channels s ON s.source_id = a.applicant_source_id
GROUP BY a.applicant_source_id
"""

AI_SCREENING_COVERAGE_SQL = """
WITH s AS (SELECT requisition_id, applicant_id, bool_or(score_kind = 'chat') AS has_chat,
                  bool_or(score_kind = 'resume') AS has_resume FROM screen_scores GROUP BY 1, 2)
SELECT r.firm_id, strftime(a.created_at, '%Y-%m') AS month,
       CASE WHEN r.use_ai_screen THEN 'MINNIE' ELSE 'NO AI' END AS ai_method,
       COUNT(*) AS applications, COUNT(*) FILTER (WHERE s.has_chat) AS completed_bot,
       COUNT(*) FILTER (WHERE s.has_resume) AS resume_scored
FROM applications a JOIN requisitions r USING (requisition_id)
LEFT JOIN s USING (requisition_id, applicant_id)
GROUP BY 1, 2, 3
"""

# The funnel as one statement: each stage's first event is its own ranked subquery, joined to
# the pairs one by one, which the Spark job replaces with a single aggregation.



# Components as a transitive closure over pairs that share a link: quadratic in a cluster's
# size, so fit for checking small tables only; the Spark job propagates labels instead.
APPLICANT_DEDUP_CLUSTERS_SQL = f"""
WITH RECURSIVE keys AS (
  SELECT applicant_id, 'e:' || lower(NULLIF(trim(email, '{EDGE_SPACE}'), '')) AS link FROM applicants
  UNION ALL
  SELECT applicant_id, 'p:' || NULLIF(CASE WHEN length(d) = 11 AND d LIKE '1%' THEN substr(d, 2) ELSE d END, '')
  FROM (SELECT applicant_id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS d FROM applicants)),
edges AS (SELECT DISTINCT a.applicant_id AS src, b.applicant_id AS dst
          FROM keys a JOIN keys b ON a.link = b.link WHERE a.link IS NOT NULL),
reach(src, dst) AS (SELECT src, dst FROM edges UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst),
labelled AS (
  SELECT p.applicant_id, COALESCE(MIN(r.dst), p.applicant_id) AS cluster_id
  FROM (SELECT DISTINCT applicant_id FROM applicants) p LEFT JOIN reach r ON r.src = p.applicant_id
  GROUP BY p.applicant_id)
SELECT applicant_id, cluster_id, COUNT(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labelled
"""
