"""Hiring funnel and scored tenure on small invented portal tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staffline.plans.recruiting import application_progress, first_view_per_pair
from staffline.plans.tenure import scored_tenure, tenure_pass_routing
from staffline.plans.workforce import ROSTER_TEXT_COLUMNS, clean_roster

T = dt.datetime


@pytest.fixture
def portal(spark):
    # Invented firms, people and events.
    reqs = spark.createDataFrame([
        (1, 1, "REQ-1-Pipeline", dt.date(2024, 5, 1), True, True, T(2023, 1, 1)),
        (2, 1, "REQ-2", dt.date(2023, 5, 1), False, False, T(2023, 1, 1)),
        (3, None, "REQ-3", dt.date(2024, 5, 1), None, None, T(2023, 1, 1)),
        (4, 1, "REQ-4", dt.date(2024, 2, 1), None, False, T(2023, 1, 1)),
    ], "requisition_id bigint, firm_id bigint, requisition_key string, fill_by date, use_ai_screen boolean, "
       "is_pipeline boolean, created_at timestamp_ntz")
    firms = spark.createDataFrame([(1, "Firm One", "01200")], "firm_id bigint, name string, firm_code string")
    people = spark.createDataFrame([
        (10, "Ann", "Lee", "ann@example.org", "555", T(2023, 1, 1), None),
        (11, None, "Bo", None, None, T(2023, 1, 1), T(2024, 1, 1)),
    ], "applicant_id bigint, first_name string, last_name string, email string, phone_number string, "
       "created_at timestamp_ntz, deleted_at timestamp_ntz")
    apps = spark.createDataFrame([
        (1, 10, T(2024, 1, 5), 1, 1, False, False), (1, 10, T(2024, 1, 2), 1, 1, False, False),
        (1, 11, T(2024, 1, 3), 2, 1, False, False), (3, 10, T(2024, 1, 3), 2, 1, False, False),
    ], "requisition_id bigint, applicant_id bigint, created_at timestamp_ntz, applicant_source_id bigint, "
       "job_listing_id bigint, is_from_api boolean, is_internal_move boolean")
    events = spark.createDataFrame([
        (1, "stage", 1, 10, 5, 2, T(2023, 12, 30)), (2, "stage", 1, 10, 6, 2, T(2024, 1, 9)),
        (3, "stage", 1, 10, None, 2, T(2024, 1, 9)), (4, "view", 1, 10, 6, None, T(2024, 1, 4)),
        (5, "view", 1, 10, 5, None, T(2024, 1, 4)), (6, "offer_response", 1, 10, 5, 1, T(2024, 2, 1)),
        (7, "offer_response", 1, 10, 5, 3, T(2024, 1, 20)), (8, "stage", 1, 11, 5, 1, T(2022, 1, 1)),
        (9, "view", 1, 11, 5, None, T(2024, 1, 10)), (10, "stage", 3, 10, 5, 2, T(2024, 1, 9)),
    ], "event_id bigint, event_kind string, requisition_id bigint, applicant_id bigint, recruiter_id bigint, "
       "type_id int, created_at timestamp_ntz")
    scores = spark.createDataFrame([
        (1, 10, "chat", 90.0, "screening", T(2024, 1, 5), None), (1, 10, "chat", 50.0, None, T(2024, 1, 6), None),
        (1, 10, "resume", 60.0, None, T(2024, 1, 7), None), (1, 10, "resume", 10.0, None, T(2024, 1, 8), None),
        (1, 11, "resume", 70.0, None, T(2024, 1, 10), None),
    ], "requisition_id bigint, applicant_id bigint, score_kind string, score double, conversation_type string, "
       "created_at timestamp_ntz, scored_at timestamp_ntz").withColumn("score", F.col("score").cast("decimal(5,2)"))
    recruiters = spark.createDataFrame([(5, None, "B"), (6, "Cy", "Dee")], "recruiter_id bigint, first_name string, last_name string")
    return reqs, firms, people, apps, events, scores, recruiters


def test_application_progress_cases(spark, portal):
    reqs, firms, people, apps, events, scores, recruiters = portal
    rows = application_progress(reqs, firms, people, apps, events, scores, recruiters).collect()
    ann = [r for r in rows if r.applicant_id == 10]
    assert len(ann) == 4  # two chat scores x two resume scores
    r = ann[0]
    assert r.requisition_id == 1 and r.is_pipeline == 1 and r.ai_method == "MINNIE"
    assert r.application_date == T(2024, 1, 2)
    assert r.first_phone_screen_date == T(2024, 1, 9)  # the 2023 screen is before the year floor
    assert r.phone_screen_recruiter_name == "Cy Dee"  # lowest recruiter id among ties, NULL last
    assert r.first_applicant_view_date == T(2024, 1, 4) and r.first_view_recruiter_name == " B"
    assert r.first_hire_date == T(2024, 2, 1)
    assert {(float(x.chat_score), float(x.resume_score), x.ai_category) for x in ann} == {
        (90.0, 60.0, "GREEN"), (90.0, 10.0, "GREEN"), (50.0, 60.0, "YELLOW"), (50.0, 10.0, "RED")}
    bo = [r for r in rows if r.applicant_id == 11]
    assert len(bo) == 1 and bo[0].applicant_name is None
    assert bo[0].is_prescore_view is False  # view at exactly the score time
    assert {r.requisition_id for r in rows} == {1}


def test_first_view_replays_do_not_change_result(spark, portal):
    _, _, _, _, events, _, recruiters = portal
    once = first_view_per_pair(events, recruiters).collect()
    twice = first_view_per_pair(events.unionByName(events), recruiters).collect()
    assert sorted(map(tuple, once)) == sorted(map(tuple, twice))


def roster(spark, rows):
    data = []
    for worker, app, hire, rehire, req_id, key, dept, client in rows:
        cells = {c: None for c in ROSTER_TEXT_COLUMNS}
        cells.update(associate_id=worker, applicant_id=app, hire_date=hire, rehire_date=rehire, requisition_id=req_id,
                     requisition_key=key, home_department_code=dept, client=client, payroll_name=worker)
        data.append((dt.date(2024, 6, 3), *[cells[c] for c in ROSTER_TEXT_COLUMNS]))
    return clean_roster(spark.createDataFrame(data, "workbook_date date, " + ", ".join(f"{c} string" for c in ROSTER_TEXT_COLUMNS)))


def test_scored_tenure_passes(spark, portal):
    reqs, firms, _, _, _, scores, _ = portal
    depts = spark.createDataFrame([("000100", 1, "Dept")], "code string, firm_id bigint, description string")
    history = roster(spark, [
        ("W1", "10", "2024-01-01", None, "1", "REQ-4", "100", "Site"),           # ordinary requisition: pass 1
        ("W2", "10", "2024-04-20", None, "9", "REQ-1-Pipeline", "100", "Site"),  # pipeline: pass 2, nearest fill-by
        ("W3", "11", "2023-01-01", "2024-01-25", None, None, "100", "Site"),     # rehire: pass 3
        ("W4", "12", "2024-01-01", None, None, None, "100", "Site"),             # no requisition: no pass
        ("W5", "13", "2024-01-01", None, "4", "REQ-4", "100", "INTERNAL"),       # internal: excluded
    ])
    routing = {r.associate_id: r["pass"] for r in tenure_pass_routing(history, reqs).collect()}
    assert routing == {"W1": 1, "W2": 2, "W3": 3, "W4": 0}
    rows = scored_tenure(history, depts, firms, reqs, scores).collect()
    by_worker = {}
    for r in rows:
        by_worker.setdefault(r.associate_id, set()).add(r.calc_requisition_id)
    assert by_worker["W1"] == {1}
    assert by_worker["W2"] == {1}  # fill-by 2024-05-01 is 11 days away
    assert by_worker["W3"] == {4}  # fill-by 2024-02-01 is 7 days away
    assert "W4" not in by_worker and "W5" not in by_worker
    w1 = [r for r in rows if r.associate_id == "W1"]
    assert len(w1) == 4 and all(r.completed_bot for r in w1)
    assert all(r.calc_client == "Firm One" for r in rows)


def raw_roster(spark, week, rows):
    data = []
    for worker, app, hire, rehire, req_id, key, dept, client, reason in rows:
        cells = {c: None for c in ROSTER_TEXT_COLUMNS}
        cells.update(associate_id=worker, applicant_id=app, hire_date=hire, rehire_date=rehire, requisition_id=req_id,
                     requisition_key=key, home_department_code=dept, client=client, payroll_name=worker,
                     termination_reason=reason)
        data.append((week, *[cells[c] for c in ROSTER_TEXT_COLUMNS]))
    return spark.createDataFrame(data, "workbook_date date, " + ", ".join(f"{c} string" for c in ROSTER_TEXT_COLUMNS))


def test_scored_tenure_reaches_every_pass(spark, portal, scratch):
    from staffline.plans.tenure import run_scored_tenure

    reqs, firms, people, apps, events, scores, recruiters = portal
    more_reqs = spark.createDataFrame([
        (5, 1, "REQ-5", dt.date(2024, 4, 25), True, False, T(2023, 1, 1)),
        (6, 2, "REQ-6-Pipeline", dt.date(2024, 3, 1), False, True, T(2023, 1, 1)),
        (7, 1, "REQ-7", dt.date(2024, 4, 25), False, False, T(2023, 1, 1)),  # same fill-by as 5: tie
    ], reqs.schema)
    # Invented departments and weekly rosters.
    depts = spark.createDataFrame([("000100", 1, "Dept"), ("000200", 2, "Other"), ("000300", None, "Loose")],
                                  "code string, firm_id bigint, description string")
    more_firms = spark.createDataFrame([(2, "Firm Two", "01300")], firms.schema)
    more_scores = spark.createDataFrame([
        (5, 13, "chat", 70.0, "screening", T(2024, 4, 1), None), (4, 11, "resume", 85.0, None, T(2024, 1, 2), None),
        (4, 11, "resume", 85.0, None, T(2024, 1, 2), None),
    ], "requisition_id bigint, applicant_id bigint, score_kind string, score double, conversation_type string, "
       "created_at timestamp_ntz, scored_at timestamp_ntz").withColumn("score", F.col("score").cast("decimal(5,2)"))
    latest = dt.date(2024, 6, 3)
    roster_rows = raw_roster(spark, dt.date(2024, 5, 27), [
        ("OLD", "10", "2024-01-01", None, "1", "REQ-4", "100", "Site", None),
    ]).unionByName(raw_roster(spark, latest, [
        ("W1", "10", "2024-01-01", None, "1", "REQ-4", "100", "Site", None),
        ("W1", "10", "2024-01-01", None, "1", "REQ-4", "100", "Site", None),           # repeated row
        ("W2", "13", "4/20/2024", None, "9", "REQ-1-Pipeline", " 100 ", "Site", ""),  # pass 2
        ("W2b", "13", "2024-06-01", None, None, "REQ-1-Pipeline", "100", "Site", None),  # same applicant, pass 2
        ("W3", "11", "2023-01-01", "2024-01-25", None, None, "100", "Site", None),     # rehire: pass 3
        ("W3b", "14", "2023-01-01", "2024-02-27", None, None, "200", "Site", None),    # rehire, other firm
        ("W6", "15", "2023-01-01", "2024-02-01", None, None, "300", "Site", None),     # firm unknown: dropped
        ("W7", None, "2023-01-01", "2024-02-01", None, None, "100", "Site", None),     # no applicant: dropped
        ("W8", "16", "2024-01-01", None, "4", "REQ-4", "100", "Site", "Company Code Change"),
        ("W9", "17", "2024-01-01", None, "4", "REQ-4", "100", None, None),             # no client: dropped
        ("W10", "18", None, None, "4", "REQ-4", "100", "Site", None),                  # no hire date, pass 1
        ("W11", "19", "2024-01-01", None, "1", "REQ-1-Pipeline", "100", "Site", None),  # own id on pipeline req
    ]))
    tables = {
        "requisitions": reqs.unionByName(more_reqs), "firms": firms.unionByName(more_firms), "applicants": people,
        "applications": apps, "portal_events": events.withColumn("loaded_at", F.col("created_at")),
        "screen_scores": scores.unionByName(more_scores), "recruiters": recruiters, "departments": depts,
        "roster_rows": roster_rows,
    }
    for name, df in tables.items():
        df.write.parquet(f"{scratch}/{name}.parquet")
    found = {r.associate_id for r in run_scored_tenure(spark, scratch).collect()}
    assert found >= {"W1", "W2", "W2b", "W3", "W3b", "W10", "W11"}
    assert not found & {"OLD", "W6", "W7", "W9"}  # an earlier week, no firm, no applicant, no client
