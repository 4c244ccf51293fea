"""Every job with a reference SQL statement returns what the statement returns,
on the regular tables and on the small tables with NULLs, repeats and repeated keys."""

import pytest

from staffline.plans import activity, analytics, billing, materialize, outcomes, people, recruiting, rolling, tenure, workforce
from tests.frames import assert_same

CASES = [
    (billing.run_clean_time_entries, billing.CLEAN_TIME_ENTRIES_SQL),
    (billing.run_monthly_billing_run, billing.MONTHLY_BILLING_RUN_SQL),
    (billing.run_client_budget_summary, billing.CLIENT_BUDGET_SUMMARY_SQL),
    (billing.run_budget_alerts, billing.BUDGET_ALERTS_SQL),
    (billing.run_billing_totals_by_member, billing.BILLING_TOTALS_BY_MEMBER_SQL),
    (billing.run_billing_totals_by_client_month, billing.BILLING_TOTALS_BY_CLIENT_MONTH_SQL),
    (billing.run_billing_report_period, billing.BILLING_REPORT_PERIOD_SQL),
    (billing.run_bad_duration_counts, billing.BAD_DURATION_COUNTS_SQL),
    (billing.run_archive_month, billing.ARCHIVE_MONTH_SQL),
    (billing.run_entry_revisions, billing.ENTRY_REVISIONS_SQL),
    (billing.run_member_weekly_hours, billing.MEMBER_WEEKLY_HOURS_SQL),
    (billing.run_budget_rollforward, billing.BUDGET_ROLLFORWARD_SQL),
    (outcomes.run_stage_transitions, outcomes.STAGE_TRANSITIONS_SQL),
    (outcomes.run_screening_score_validity, outcomes.SCREENING_SCORE_VALIDITY_SQL),
    (outcomes.run_retention_by_screening, outcomes.RETENTION_BY_SCREENING_SQL),
    (outcomes.run_hire_payroll_reconciliation, outcomes.HIRE_PAYROLL_RECONCILIATION_SQL),
    (workforce.run_delete_roster_snapshot, workforce.DELETE_ROSTER_SNAPSHOT_SQL),
    (analytics.run_hours_forecast_by_client, analytics.HOURS_FORECAST_BY_CLIENT_SQL),
    (materialize.run_orders_per_item, materialize.ORDERS_PER_ITEM_SQL),
    (materialize.run_materialize_time_range, materialize.MATERIALIZE_TIME_RANGE_SQL),
    (materialize.run_audit_item_orders, materialize.AUDIT_ITEM_ORDERS_SQL),
    (materialize.run_check_grain, materialize.CHECK_GRAIN_SQL),
    (materialize.run_daily_orders_by_item, materialize.DAILY_ORDERS_BY_ITEM_SQL),
    (workforce.run_clean_roster, workforce.CLEAN_ROSTER_SQL),
    (workforce.run_weekly_roster_load, workforce.WEEKLY_ROSTER_LOAD_SQL),
    (workforce.run_active_headcount, workforce.ACTIVE_HEADCOUNT_SQL),
    (workforce.run_current_tenure, workforce.CURRENT_TENURE_SQL),
    (workforce.run_worker_tenure_days, workforce.WORKER_TENURE_DAYS_SQL),
    (workforce.run_roster_week_calendar, workforce.ROSTER_WEEK_CALENDAR_SQL),
    (workforce.run_roster_null_counts, workforce.ROSTER_NULL_COUNTS_SQL),
    (workforce.run_roster_week_changes, workforce.ROSTER_WEEK_CHANGES_SQL),
    (workforce.run_worker_history_scd2, workforce.WORKER_HISTORY_SCD2_SQL),
    (workforce.run_headcount_trend, workforce.HEADCOUNT_TREND_SQL),
    (workforce.run_headcount_by_firm, workforce.HEADCOUNT_BY_FIRM_SQL),
    (workforce.run_department_turnover, workforce.DEPARTMENT_TURNOVER_SQL),
    (workforce.run_snapshot_row_counts, workforce.SNAPSHOT_ROW_COUNTS_SQL),
    (tenure.run_roster_requisition_backfill, tenure.ROSTER_REQUISITION_BACKFILL_SQL),
    (tenure.run_tenure_pass_routing, tenure.TENURE_PASS_ROUTING_SQL),
    (tenure.run_nearest_requisition_match, tenure.NEAREST_REQUISITION_MATCH_SQL),
    (recruiting.run_distinct_applications, recruiting.DISTINCT_APPLICATIONS_SQL),
    (recruiting.run_requisition_fill_status, recruiting.REQUISITION_FILL_STATUS_SQL),
    (recruiting.run_score_fanout_pairs, recruiting.SCORE_FANOUT_PAIRS_SQL),
    (recruiting.run_applicant_display_names, recruiting.APPLICANT_DISPLAY_NAMES_SQL),
    (recruiting.run_applicant_sources, recruiting.APPLICANT_SOURCES_SQL),
    (recruiting.run_screening_score_bands, recruiting.SCREENING_SCORE_BANDS_SQL),
    (recruiting.run_first_view_per_pair, recruiting.FIRST_VIEW_PER_PAIR_SQL),
    (recruiting.run_first_stage_times, recruiting.FIRST_STAGE_TIMES_SQL),
    (recruiting.run_first_hire_per_pair, recruiting.FIRST_HIRE_PER_PAIR_SQL),
    (recruiting.run_prescore_views, recruiting.PRESCORE_VIEWS_SQL),
    (recruiting.run_requisition_scope, recruiting.REQUISITION_SCOPE_SQL),
    (recruiting.run_time_to_hire, recruiting.TIME_TO_HIRE_SQL),
    (recruiting.run_funnel_stage_counts, recruiting.FUNNEL_STAGE_COUNTS_SQL),
    (recruiting.run_recruiter_weekly_activity, recruiting.RECRUITER_WEEKLY_ACTIVITY_SQL),
    (recruiting.run_source_effectiveness, recruiting.SOURCE_EFFECTIVENESS_SQL),
    (recruiting.run_current_stage_per_pair, recruiting.CURRENT_STAGE_PER_PAIR_SQL),
    (recruiting.run_ai_screening_coverage, recruiting.AI_SCREENING_COVERAGE_SQL),
    (recruiting.run_applicant_dedup_clusters, recruiting.APPLICANT_DEDUP_CLUSTERS_SQL),
    (billing.run_billing_cube, billing.BILLING_CUBE_SQL),
    (billing.run_double_booked_hours, billing.DOUBLE_BOOKED_HOURS_SQL),
    (tenure.run_rank_nearest_requisitions, tenure.RANK_NEAREST_REQUISITIONS_SQL),
    (rolling.run_rolling_workforce, rolling.ROLLING_WORKFORCE_SQL),
    (activity.run_refresh_daily_activity, activity.REFRESH_DAILY_ACTIVITY_SQL),
    (people.run_merge_candidate_imports, people.MERGE_CANDIDATE_IMPORTS_SQL),
    (people.run_erase_deleted_applicants, people.ERASE_DELETED_APPLICANTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_matches_sql_regular_tables(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_matches_sql_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), sql, odd)
