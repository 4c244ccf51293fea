"""Hours forecast against a direct least-squares fit; hire model accuracy on held-out pairs."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffline.plans.analytics import hours_forecast, pair_features, train_hire_model


def test_forecast_matches_least_squares(spark):
    rng = random.Random(1)
    rows = []
    months = [dt.date(2024, m, 10) for m in range(1, 13)]
    for client, slope in (("A", 3.0), ("B", -1.0)):
        for i, d in enumerate(months):
            if client == "B" and i in (3, 4):
                continue  # months without entries count as 0 hours
            rows.append((d, client, 20 + slope * i + rng.uniform(-1, 1)))
    rows.append((dt.date(2024, 12, 1), "C", 5.0))
    rows.append((dt.date(2024, 12, 2), None, 9.0))
    df = spark.createDataFrame(rows, "Date date, Client string, Billable_Hours double")
    got = {r.Client: r for r in hours_forecast(df).collect()}
    assert set(got) == {"A", "B", "C"}
    for client in ("A", "B"):
        y = np.zeros(12)
        for d, c, h in rows:
            if c == client:
                y[d.month - 1] += h
        x = np.arange(12) - 11.0
        slope, intercept = np.polyfit(x, y, 1)
        assert got[client].forecast_hours == pytest.approx(max(0.0, intercept + slope), rel=1e-9)
        assert got[client].forecast_month == dt.date(2025, 1, 1)
    assert got["C"].forecast_hours == pytest.approx(5.0)


def test_hire_model_beats_chance_on_held_out_pairs(spark):
    rng = random.Random(11)
    apps, scores, evs = [], [], []
    t0 = dt.datetime(2024, 1, 1)
    eid = 0
    for a in range(1500):
        chat = rng.uniform(0, 100)
        hired = rng.random() < (0.85 if chat > 60 else 0.1)
        apps.append((1, a, t0, a % 3, 1, False, False))
        scores.append((1, a, "chat", chat, t0))
        eid += 1
        evs.append((eid, "view", 1, a, None, t0 + dt.timedelta(days=1)))
        if a % 5 == 0:
            continue  # open pair: no outcome yet
        eid += 1
        evs.append((eid, "offer_response", 1, a, 1, t0 + dt.timedelta(days=9)) if hired
                   else (eid, "stage", 1, a, 7, t0 + dt.timedelta(days=4)))
    applications = spark.createDataFrame(apps, "requisition_id bigint, applicant_id bigint, created_at timestamp_ntz, "
                                               "applicant_source_id bigint, job_listing_id bigint, is_from_api boolean, "
                                               "is_internal_move boolean")
    score_df = spark.createDataFrame(scores, "requisition_id bigint, applicant_id bigint, score_kind string, score double, "
                                             "created_at timestamp_ntz")
    event_df = spark.createDataFrame(evs, "event_id bigint, event_kind string, requisition_id bigint, applicant_id bigint, "
                                          "type_id int, created_at timestamp_ntz")
    feats = pair_features(applications, score_df, event_df)
    assert feats.filter(F.col("label").isNull()).count() == 300
    _, auc = train_hire_model(feats)
    assert auc > 0.75
