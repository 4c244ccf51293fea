"""Physical plans of the jobs: no cartesian or nested-loop joins, no Python evaluation, and
filters that reach the Parquet scan."""

import inspect

import pytest

from staffline.plans import analytics, billing, materialize, recruiting, tenure, workforce
from tests.conftest import data_root

# Jobs that write tables or files run their actions when called; their returned frames are
# still plans over what they wrote, so they are checked too.
JOBS = [
    (name, fn)
    for module in (analytics, billing, materialize, recruiting, tenure, workforce)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if name.startswith("run_") and fn.__module__ == module.__name__
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,fn", JOBS, ids=[n for n, _ in JOBS])
def test_no_pairwise_joins_or_python(spark, name, fn):
    plan = plan_of(fn(spark, f"{data_root()}/sf0.001"))
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, (name, found)


@pytest.mark.parametrize("job", [recruiting.run_requisition_scope, recruiting.run_application_progress])
def test_year_floor_reaches_scan(spark, sf001, job):
    assert "GreaterThanOrEqual(fill_by,2024-01-01)" in plan_of(job(spark, sf001))


@pytest.mark.parametrize("job", [workforce.run_current_tenure, tenure.run_scored_tenure])
def test_latest_week_reaches_scan(spark, sf001, job):
    assert "EqualTo(workbook_date," in plan_of(job(spark, sf001))


def test_scans_read_only_needed_columns(spark, sf001):
    key = "spark.sql.maxMetadataStringLength"
    previous = spark.conf.get(key)
    spark.conf.set(key, "100000")
    try:
        plan = plan_of(workforce.run_active_headcount(spark, sf001))
    finally:
        spark.conf.set(key, previous)
    read = plan.split("ReadSchema: struct<")[1].split(">")[0]
    assert "associate_id" in read and "home_department_code" in read
    assert "payroll_name" not in read and "home_phone" not in read and "email" not in read


@pytest.mark.parametrize("job", [
    recruiting.run_application_progress, tenure.run_scored_tenure, tenure.run_nearest_requisition_match,
    recruiting.run_first_view_per_pair, recruiting.run_applicant_dedup_clusters, workforce.run_worker_history_scd2,
    billing.run_monthly_billing_run, workforce.run_department_turnover, recruiting.run_funnel_stage_counts,
], ids=lambda f: f.__name__.removeprefix("run_"))
def test_results_do_not_depend_on_partitioning(spark, sf001, job):
    from tests.frames import rows_of

    # Many small input splits, an odd shuffle width, and sort-merge joins everywhere.
    settings = {"spark.sql.shuffle.partitions": "13", "spark.sql.files.maxPartitionBytes": str(64 * 1024),
                "spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    baseline = rows_of(job(spark, sf001).collect(), 6)
    previous = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        split = rows_of(job(spark, sf001).collect(), 6)
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert baseline == split


def test_funnel_with_a_hot_requisition_and_skew_splitting(spark, scratch):
    """A requisition holding a third of all events, with sort-merge joins and skew splitting
    forced on tiny partitions, still gives the rows its SQL gives."""
    import datetime as dt
    import random

    from pyspark.sql import functions as F

    from tests.frames import assert_same

    # Invented portal tables.
    rng = random.Random(17)
    t0 = dt.datetime(2024, 1, 1)
    reqs = [(r, 1 + r % 2, f"REQ-{r}" + ("-Pipeline" if r % 4 == 0 else ""), dt.date(2024, 6, 1), r % 3 == 0, False, t0)
            for r in range(1, 31)]
    people = [(a, f"F{a}", None if a % 17 == 0 else f"L{a}", None, None, t0, None) for a in range(1, 301)]
    apps, events, scores = [], [], []
    eid = 0
    for _ in range(3000):
        req = 1 if rng.random() < 0.34 else rng.randint(2, 30)
        app = rng.randint(1, 300)
        when = t0 + dt.timedelta(hours=rng.randint(-9000, 9000))
        apps.append((req, app, when, 1, 1, False, False))
        for kind, typ in (("view", None), ("stage", rng.choice([1, 2, 3, 4, 5, 7, 8])), ("offer_response", rng.randint(1, 7))):
            eid += 1
            events.append((eid, kind, req, app, rng.choice([None, 1, 2, 3]), typ,
                           when + dt.timedelta(hours=rng.randint(0, 2000)), when))
        if rng.random() < 0.3:
            scores.append((req, app, rng.choice(["chat", "resume"]), float(rng.randint(0, 100)), None, when, None))
    tables = {
        "requisitions": spark.createDataFrame(reqs, "requisition_id bigint, firm_id bigint, requisition_key string, "
                                                    "fill_by date, use_ai_screen boolean, is_pipeline boolean, created_at timestamp_ntz"),
        "firms": spark.createDataFrame([(1, "One", "c1"), (2, "Two", "c2")], "firm_id bigint, name string, firm_code string"),
        "applicants": spark.createDataFrame(people, "applicant_id bigint, first_name string, last_name string, email string, "
                                                    "phone_number string, created_at timestamp_ntz, deleted_at timestamp_ntz"),
        "applications": spark.createDataFrame(apps, "requisition_id bigint, applicant_id bigint, created_at timestamp_ntz, "
                                                    "applicant_source_id bigint, job_listing_id bigint, is_from_api boolean, "
                                                    "is_internal_move boolean"),
        "portal_events": spark.createDataFrame(events, "event_id bigint, event_kind string, requisition_id bigint, "
                                                       "applicant_id bigint, recruiter_id bigint, type_id int, "
                                                       "created_at timestamp_ntz, loaded_at timestamp_ntz"),
        "screen_scores": spark.createDataFrame(scores, "requisition_id bigint, applicant_id bigint, score_kind string, "
                                                       "score double, conversation_type string, created_at timestamp_ntz, "
                                                       "scored_at timestamp_ntz").withColumn("score", F.col("score").cast("decimal(5,2)")),
        "recruiters": spark.createDataFrame([(1, "A", "B"), (2, None, "C")], "recruiter_id bigint, first_name string, last_name string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{scratch}/{name}.parquet")
    funnel = sorted(map(str, recruiting.run_application_progress(spark, scratch).collect()))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "true",
                "spark.sql.adaptive.skewJoin.enabled": "true", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert sorted(map(str, recruiting.run_application_progress(spark, scratch).collect())) == funnel
        for job, sql in ((recruiting.run_first_view_per_pair, recruiting.FIRST_VIEW_PER_PAIR_SQL),
                         (recruiting.run_time_to_hire, recruiting.TIME_TO_HIRE_SQL)):
            assert_same(job(spark, scratch), sql, scratch)
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
