"""Column functions on small hand-built rows, including odd values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staffline.functions.billing import duration_is_readable, duration_to_hours, entry_amount, export_work_date
from staffline.functions.dates import (
    is_monday, next_monday, parse_date_text, parse_integral, period_label, week_monday, week_pair_check, week_range,
)
from staffline.functions.scores import ai_method, pipeline_flag, score_band, viewed_before_score
from staffline.functions.text import (
    join_name_keep_space, join_name_strict, normalise_email, normalise_phone, pad_code, strip_text,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("raw,want", [
    ("  123456 ", "123456"), ("\tActive \t", "Active"), ("\xa0Leave", "Leave"), ("x\x1c", "x"), ("a b", "a b"),
    ("\u2003em\u3000", "em"), ("\u200bzero-width", "\u200bzero-width"), ("", ""), (None, None),
])
def test_strip_text(spark, raw, want):
    assert one(spark, strip_text("v"), raw) == want


@pytest.mark.parametrize("raw,want", [
    ("123", "000123"), ("654321", "654321"), ("1234567", "123456"), ("", "000000"), (None, None), ("-12", "-00012"),
])
def test_pad_code(spark, raw, want):
    assert one(spark, pad_code("v"), raw) == want


@pytest.mark.parametrize("raw,want", [
    ("2024-01-15", dt.date(2024, 1, 15)), ("2024-01-15 00:00:00", dt.date(2024, 1, 15)),
    ("1/5/2024", dt.date(2024, 1, 5)), ("01/15/2024", dt.date(2024, 1, 15)),
    ("45000", None), ("n/a", None), ("TBD", None), (None, None),
])
def test_parse_date_text(spark, raw, want):
    assert one(spark, parse_date_text("v"), raw) == want


@pytest.mark.parametrize("raw,want", [("1001", 1001), ("1001.0", 1001), ("1.5", None), ("abc", None), (None, None)])
def test_parse_integral(spark, raw, want):
    assert one(spark, parse_integral("v"), raw) == want


@pytest.mark.parametrize("raw,hours,readable", [
    ("1:15", 1.25, True), ("2:30", 2.5, True), ("0:45", 0.75, True), ("00:20:59", 0.33, True), ("25:00", 25.0, True),
    ("1:90", 2.5, True), ("1.234", 1.234, True), ("-1:30", -0.5, True), ("01:15:00", 1.25, True),
    ("1.5:00", 0.0, False), ("abc", 0.0, False), ("", 0.0, False), (None, 0.0, False), (" 2:00 ", 2.0, True),
])
def test_duration(spark, raw, hours, readable):
    assert one(spark, duration_to_hours("v"), raw) == pytest.approx(hours)
    assert one(spark, duration_is_readable("v"), raw) is readable


def test_export_date(spark):
    assert one(spark, export_work_date("v"), "09/29/2025, 1:23:21 PM EDT") == dt.date(2025, 9, 29)
    assert one(spark, export_work_date("v"), "9/4/2025, 8:00:00 AM EDT") == dt.date(2025, 9, 4)


def test_entry_amount_half_even(spark):
    df = spark.createDataFrame([(1.25, "112.50"), (0.33, "112.50"), (1.0, None)], "h double, r string")
    got = [r["a"] for r in df.select(entry_amount("h", F.col("r").cast("decimal(10,2)")).alias("a")).collect()]
    assert [str(x) if x is not None else None for x in got] == ["140.62", "37.12", None]


@pytest.mark.parametrize("chat,resume,band", [
    (87, None, "GREEN"), (10, 82, "GREEN"), (86, 81, "YELLOW"), (68, None, "YELLOW"), (None, 58, "YELLOW"),
    (67, 57, "RED"), (0, None, "RED"), (None, None, "NONE"), (-1, None, "NONE"),
])
def test_score_band(spark, chat, resume, band):
    df = spark.createDataFrame([(chat, resume)], "c int, r int")
    assert df.select(score_band("c", "r")).first()[0] == band


def test_labels(spark):
    df = spark.createDataFrame([(True, "REQ-1-Pipeline"), (False, "req-2 pipeline"), (None, None)], "a boolean, k string")
    rows = df.select(ai_method("a"), pipeline_flag("k")).collect()
    assert [tuple(r) for r in rows] == [("MINNIE", 1), ("NO AI", 0), ("NO AI", 0)]


def test_names(spark):
    df = spark.createDataFrame([(None, "B"), ("A", "B"), ("A", None)], "f string, l string")
    rows = df.select(join_name_keep_space("f", "l"), join_name_strict("f", "l")).collect()
    assert [tuple(r) for r in rows] == [(" B", None), ("A B", "A B"), ("A ", None)]


def test_prescore(spark):
    t = dt.datetime
    df = spark.createDataFrame([
        (t(2024, 1, 1), t(2024, 1, 2), None), (t(2024, 1, 2), t(2024, 1, 2), None), (t(2024, 1, 1), None, None),
        (t(2024, 1, 1), None, t(2024, 1, 3)), (None, t(2024, 1, 1), None),
    ], "v timestamp_ntz, c timestamp_ntz, r timestamp_ntz")
    assert [r[0] for r in df.select(viewed_before_score("v", "c", "r")).collect()] == [True, False, False, True, False]


def test_normalise_contacts(spark):
    assert one(spark, normalise_email("v"), " \tMe@X.org ") == "me@x.org"
    assert one(spark, normalise_email("v"), "  ") is None
    assert one(spark, normalise_phone("v"), "1 (504) 066-0578") == "5040660578"
    assert one(spark, normalise_phone("v"), "n/a") is None


@pytest.mark.parametrize("d,monday,nxt,mon", [
    (dt.date(2024, 1, 15), dt.date(2024, 1, 15), dt.date(2024, 1, 15), True),
    (dt.date(2024, 1, 17), dt.date(2024, 1, 15), dt.date(2024, 1, 22), False),
    (dt.date(2024, 1, 21), dt.date(2024, 1, 15), dt.date(2024, 1, 22), False),
])
def test_calendar(spark, d, monday, nxt, mon):
    df = spark.createDataFrame([(d,)], "d date")
    r = df.select(week_monday("d"), next_monday("d"), is_monday("d")).first()
    assert tuple(r) == (monday, nxt, mon)


@pytest.mark.parametrize("s,r,want", [
    ((2024, 1, 15), (2024, 1, 8), "ok"), ((2024, 1, 16), (2024, 1, 8), "snapshot not Monday"),
    ((2024, 1, 15), (2024, 1, 9), "report not Monday"), ((2024, 1, 8), (2024, 1, 15), "report not earlier"),
    ((2024, 1, 15), (2024, 1, 1), "not seven days apart"),
])
def test_week_pair_check(spark, s, r, want):
    df = spark.createDataFrame([(dt.date(*s), dt.date(*r))], "s date, r date")
    assert df.select(week_pair_check("s", "r")).first()[0] == want


def test_period_label(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 15), dt.date(2024, 1, 8))], "s date, r date")
    assert df.select(period_label("s", "r")).first()[0] == "Week of 2024-01-08 through 2024-01-14 (reported 2024-01-15)"


def test_week_range(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 15),), (None,)], "d date")
    got = [tuple(r[0]) if r[0] else None for r in df.select(week_range("d")).collect()]
    assert got == [(dt.date(2024, 1, 15), dt.date(2024, 1, 21)), None]
    bad = spark.createDataFrame([(dt.date(2024, 1, 16),)], "d date")
    with pytest.raises(Exception, match="not a Monday: 2024-01-16"):
        bad.select(week_range("d")).collect()
