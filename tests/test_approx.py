"""Approximate distinct counts and quantiles against exact values on the regular tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffline.functions.dates import days_between
from staffline.plans.recruiting import (
    PAIR, application_pairs, hires_per_pair, run_approx_applicants_by_firm_month, run_approx_time_to_hire_quantiles,
)
from staffline.sources.tables import read_table


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {(r.firm_id, r.month): r.applicants for r in run_approx_applicants_by_firm_month(spark, sf001).collect()}
    apps = read_table(spark, sf001, "applications").join(
        read_table(spark, sf001, "requisitions").select("requisition_id", "firm_id"), "requisition_id")
    exact = {(r.firm_id, r.month): r.n for r in apps.groupBy(
        "firm_id", F.date_format("created_at", "yyyy-MM").alias("month")).agg(F.count_distinct("applicant_id").alias("n")).collect()}
    assert set(got) == set(exact)
    within = sum(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert within >= 0.95 * len(exact)


def test_quantiles_within_rank_error(spark, sf001):
    got = {r.firm_id: r for r in run_approx_time_to_hire_quantiles(spark, sf001).collect()}
    pairs = application_pairs(read_table(spark, sf001, "applications")).join(
        hires_per_pair(read_table(spark, sf001, "portal_events")), list(PAIR)).join(
        read_table(spark, sf001, "requisitions").select("requisition_id", "firm_id"), "requisition_id")
    days = pairs.select("firm_id", days_between("applied_at", "first_hire_date").alias("d")).collect()
    by_firm = {}
    for r in days:
        by_firm.setdefault(r.firm_id, []).append(r.d)
    assert set(got) == set(by_firm)
    for firm, values in by_firm.items():
        values = np.sort(np.array(values))
        n = len(values)
        assert got[firm].hired_pairs == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            rank = np.searchsorted(values, getattr(got[firm], name), side="right")
            assert abs(rank - q * n) <= max(1, 0.01 * n) + 1


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_recruiter_view_median_within_rank_error(spark, request, tables):
    from staffline.plans.recruiting import run_recruiter_time_to_first_view
    from tests.frames import duck

    sf001 = request.getfixturevalue(tables)
    got = {r.recruiter_id: r for r in run_recruiter_time_to_first_view(spark, sf001).collect()}
    # Brute force: every (recruiter, pair) with a view and an application, in DuckDB.
    rows = duck(sf001).sql("""
        WITH v AS (SELECT recruiter_id, requisition_id, applicant_id, MIN(created_at) AS seen FROM portal_events
                   WHERE event_kind = 'view' AND recruiter_id IS NOT NULL GROUP BY 1, 2, 3),
             a AS (SELECT requisition_id, applicant_id, MIN(created_at) AS applied FROM applications GROUP BY 1, 2)
        SELECT recruiter_id, (epoch_us(seen) - epoch_us(applied)) / 3600e6 AS hours
        FROM v JOIN a USING (requisition_id, applicant_id)""").fetchall()
    by_recruiter = {}
    for rid, hours in rows:
        by_recruiter.setdefault(rid, []).append(hours)
    assert by_recruiter and set(got) == set(by_recruiter)
    names = {r.recruiter_id for r in read_table(spark, sf001, "recruiters").collect()}
    for rid, values in by_recruiter.items():
        values = np.sort(np.array(values))
        n = len(values)
        assert got[rid].viewed_pairs == n
        assert (got[rid].recruiter_name is not None) == (rid in names)
        rank = np.searchsorted(values, got[rid].median_hours, side="right")
        assert abs(rank - 0.5 * n) <= max(1, 0.01 * n) + 1
