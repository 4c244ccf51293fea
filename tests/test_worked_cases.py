"""Reports on rows small enough to work out by hand. All people, scores and dates are made up for the tests."""

import datetime as dt

from staffline.plans.billing import entry_revisions, member_weekly_hours
from staffline.plans.outcomes import hire_payroll_reconciliation, retention_by_screening, screening_score_validity, stage_transitions
from staffline.plans.recruiting import (
    ai_screening_coverage,
    current_stage_per_pair,
    funnel_stage_counts,
    recruiter_weekly_activity,
    requisition_fill_status,
    source_effectiveness,
    time_to_hire,
)
from staffline.plans.workforce import headcount_trend, roster_week_changes, worker_history_scd2

EVENTS = "event_id long, event_kind string, requisition_id long, applicant_id long, recruiter_id long, type_id int, created_at timestamp_ntz"
WEEKS = [dt.date(2024, 1, 8), dt.date(2024, 1, 15), dt.date(2024, 1, 22)]


def day(n: float) -> dt.datetime:
    return dt.datetime(2024, 3, 1) + dt.timedelta(days=n)


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_stage_steps_ignore_copies_and_count_repeats(spark):
    events = spark.createDataFrame([
        (1, "stage", 1, 1, None, 2, day(0)), (2, "stage", 1, 1, None, 3, day(2)), (2, "stage", 1, 1, None, 3, day(2)),
        (3, "stage", 1, 1, None, 7, day(3)), (4, "stage", 1, 2, None, 2, day(0)), (5, "view", 1, 2, None, None, day(1)),
        (6, "stage", 1, 2, None, 3, day(4)), (7, "stage", 1, 2, None, 3, day(5))], EVENTS)
    assert rows(stage_transitions(events)) == {(2, 3, 2, 2, 3.0), (3, 7, 1, 1, 1.0), (3, 3, 1, 1, 1.0)}


def test_score_validity_leaves_out_scores_after_the_hire(spark):
    scores = spark.createDataFrame(
        [(1, 1, "chat", 80.0, day(0)), (1, 2, "chat", 50.0, day(0)), (1, 3, "chat", 80.0, day(0)), (1, 3, "chat", 10.0, day(1)),
         (1, 4, "chat", -1.0, day(0)), (1, 5, "chat", 90.0, day(9))],
        "requisition_id long, applicant_id long, score_kind string, score double, created_at timestamp_ntz")
    events = spark.createDataFrame([
        (1, "offer_response", 1, 1, None, 1, day(5)), (2, "offer_response", 1, 5, None, 8, day(5)),
        (3, "offer_response", 1, 2, None, 3, day(5))], EVENTS)
    requisitions = spark.createDataFrame([(1, 7)], "requisition_id long, firm_id long")
    # The hired applicant's 80 beats the 50 and ties with the other 80.
    assert rows(screening_score_validity(scores, requisitions, events)) == {(7, "chat", 3, 1, 0.75)}


def test_retention_counts_those_who_stay_as_at_risk(spark):
    start, last = dt.date(2024, 1, 1), dt.date(2024, 1, 21)
    history = spark.createDataFrame([
        ("a", None, start, dt.date(2024, 1, 11), last, 1), ("b", None, start, None, last, 1),
        ("c", dt.date(2024, 1, 2), dt.date(2020, 1, 1), dt.date(2024, 2, 1), last, 1), ("d", None, None, None, last, 1)],
        "associate_id string, rehire_date date, hire_date date, termination_date date, snapshot_date date, requisition_id long")
    requisitions = spark.createDataFrame([(1, True)], "requisition_id long, use_ai_screen boolean")
    got = sorted((d, risk, left, round(share, 9)) for _, d, risk, left, share in rows(retention_by_screening(history, requisitions)))
    assert got == [(10, 3, 1, round(2 / 3, 9)), (30, 1, 1, 0.0)]


def test_hires_and_payroll_meet_on_the_applicant(spark):
    events = spark.createDataFrame([(i, "offer_response", 10, i, None, 1, day(i)) for i in (1, 2, 3)], EVENTS)
    history = spark.createDataFrame(
        [(1, 10, WEEKS[0], "a"), (1, 10, WEEKS[1], "a"), (2, 11, WEEKS[1], "b"), (2, 11, WEEKS[1], "c"), (4, None, WEEKS[2], "d")],
        "applicant_id long, requisition_id long, snapshot_date date, associate_id string")
    assert rows(hire_payroll_reconciliation(events, history)) == {
        (1, "both", day(1), WEEKS[0], WEEKS[1], 1, True), (2, "both", day(2), WEEKS[1], WEEKS[1], 2, False),
        (3, "portal only", day(3), None, None, 0, False), (4, "roster only", None, WEEKS[2], WEEKS[2], 1, False)}


def test_worker_versions_change_with_values_not_with_spelling(spark):
    raw = spark.createDataFrame([
        (WEEKS[0], "a", "100", "01200", "Active"), (WEEKS[1], "a ", " 000100 ", "01200", "Active"),
        (WEEKS[2], "a", "200", None, "Active"), (WEEKS[2], None, "200", None, "Active")],
        "workbook_date date, associate_id string, home_department_code string, client_code string, position_status string")
    assert rows(worker_history_scd2(raw)) == {
        ("a", WEEKS[0], WEEKS[2], "000100", "01200", "Active", False), ("a", WEEKS[2], None, "000200", None, "Active", True)}


def test_week_changes_compare_neighbouring_weeks(spark):
    seen = {"a": [0, 1], "b": [0, 2], "c": [1, 2]}
    raw = spark.createDataFrame([(WEEKS[w], who) for who, at in seen.items() for w in at], "workbook_date date, associate_id string")
    assert rows(roster_week_changes(raw).select("workbook_date", "associate_id", "change")) == {
        (WEEKS[1], "c", "joined"), (WEEKS[1], "b", "left"), (WEEKS[2], "b", "joined"), (WEEKS[2], "a", "left")}


def test_headcount_trend_has_weeks_without_active_workers(spark):
    hired = dt.date(2023, 1, 1)
    history = spark.createDataFrame(
        [(WEEKS[0], "a", "Active", "1", "01200", hired), (WEEKS[0], "b", "Active", "2", "01200", hired),
         (WEEKS[1], "a", "Terminated", "1", "01200", hired), (WEEKS[1], "b", "Active", "2", "01100", hired),
         (WEEKS[2], "b", "Active", "2", "01200", hired), (WEEKS[2], "c", "Active", "3", "01200", WEEKS[2])],
        "snapshot_date date, associate_id string, position_status string, file_number string, client_code string, hire_date date"
    ).selectExpr("*", "cast(null as date) rehire_date", "'000100' home_department_code", "'Yard' home_department_description")
    assert rows(headcount_trend(history)) == {("000100", WEEKS[0], 2, None), ("000100", WEEKS[1], 0, -2), ("000100", WEEKS[2], 1, 1)}


def applications(spark, found: list[tuple]):
    return spark.createDataFrame(found, "requisition_id long, applicant_id long, created_at timestamp_ntz, applicant_source_id long")


def test_hiring_time_runs_from_the_first_application_to_a_real_hire(spark):
    applied = applications(spark, [(1, 1, day(2), 1), (1, 1, day(0), 1), (1, 2, day(0), None)])
    events = spark.createDataFrame(
        [(1, "offer_response", 1, 1, None, 1, day(10)), (2, "offer_response", 1, 2, None, 3, day(4))], EVENTS)
    assert rows(time_to_hire(applied, events)) == {(1, 2, 1, 10.0)}
    channels = spark.createDataFrame([(1, "Job board")], "source_id long, name string")
    assert rows(source_effectiveness(applied, channels, events)) == {(1, "Job board", 2, 1, 1), (None, None, 1, 1, 0)}


def test_only_unfilled_requisitions_are_overdue(spark):
    due = day(0).date()
    requisitions = spark.createDataFrame([(1, due), (2, due), (3, None)], "requisition_id long, fill_by date")
    events = spark.createDataFrame([(1, "offer_response", 2, 1, None, 8, day(3))], EVENTS)
    assert rows(requisition_fill_status(requisitions, events, day(10).date())) == {(1, due, 0, 10), (2, due, 1, None), (3, None, 0, None)}


def test_funnel_counts_applied_pairs_once_a_stage(spark):
    applied = applications(spark, [(1, 1, day(0), 1), (1, 2, day(0), 1)])
    requisitions = spark.createDataFrame([(1, 7, True)], "requisition_id long, firm_id long, use_ai_screen boolean")
    events = spark.createDataFrame([
        (1, "stage", 1, 1, None, 2, day(1)), (2, "stage", 1, 1, None, 2, day(2)), (3, "stage", 1, 2, None, 2, day(1)),
        (4, "stage", 1, 1, None, 5, day(2)), (5, "stage", 1, 9, None, 2, day(1))], EVENTS)
    assert rows(funnel_stage_counts(applied, requisitions, events)) == {(7, "2024-03", 0, 2), (7, "2024-03", 2, 2), (7, "2024-03", 5, 1)}
    # Two stages at the same time: the higher one is current.
    assert (1, 1, 5, day(2), 3) in rows(current_stage_per_pair(events))
    scores = spark.createDataFrame([(1, 1, "chat"), (1, 1, "chat")], "requisition_id long, applicant_id long, score_kind string")
    assert rows(ai_screening_coverage(applied, requisitions, scores)) == {(7, "2024-03", "MINNIE", 2, 1, 0)}


def test_recruiter_weeks_start_on_monday_and_count_copies_once(spark):
    events = spark.createDataFrame([
        (1, "view", 1, 1, 5, None, day(0)), (1, "view", 1, 1, 5, None, day(0)), (2, "stage", 1, 2, 5, 2, day(2)),
        (3, "view", 1, 1, 5, None, day(3)), (4, "view", 1, 1, None, None, day(3))], EVENTS)
    recruiters = spark.createDataFrame([(6,)], "recruiter_id long")
    assert rows(recruiter_weekly_activity(events, recruiters)) == {
        (5, dt.date(2024, 2, 26), 1, 1, 0, 2, False), (5, dt.date(2024, 3, 4), 1, 0, 0, 1, False)}


def test_repeated_entries_and_weekly_hours(spark):
    entries = spark.createDataFrame([
        ("e1", "a.csv", "01:30:00", "m1", "09/29/2025, 1:23:21 PM EDT", "BILLABLE - NORTH"),
        ("e1", "b.csv", "01:30:00", "m1", "09/29/2025, 1:23:21 PM EDT", "BILLABLE - NORTH"),
        ("e2", "a.csv", "00:30:00", "m1", "10/05/2025, 1:23:21 PM EDT", "INTERNAL"),
        ("e2", "b.csv", None, "m1", "09/28/2025, 1:23:21 PM EDT", None),
        ("e3", "b.csv", "02:00:00", "m2", "09/28/2025, 1:23:21 PM EDT", None)],
        "time_entry_id string, export_file string, time_tracked_text string, username string, start_text string, category string")
    assert rows(entry_revisions(entries)) == {("e1", 2, 2, "a.csv", "b.csv", False), ("e2", 2, 2, "a.csv", "b.csv", True)}
    assert rows(member_weekly_hours(entries, {"BILLABLE - NORTH": "North"})) == {
        ("m1", dt.date(2025, 9, 29), 3.0, 0.5), ("m1", dt.date(2025, 9, 22), 0.0, 0.0), ("m2", dt.date(2025, 9, 22), 0.0, 2.0)}
