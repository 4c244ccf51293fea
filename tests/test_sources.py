"""Export and seed readers on files the tests write."""

import datetime as dt
import os

import pytest

from staffline.sources.exports import latest_export_in_folder, read_export_csv, read_seed_csv

# Made-up export rows: a task name with a comma and doubled quotes, one with a line break,
# and an empty duration field.
EXPORT = (
    'Time Entry ID,Username,Start Text,Time Tracked Text,Task Name\n'
    '1,member_001,"09/04/2025, 9:00:00 AM EDT",3:00,"Add profiles, ""quick"" fix"\n'
    '2,member_002,"09/08/2025, 1:00:00 PM EDT",,"Two\nlines"\n'
)


def test_export_csv_quotes_line_breaks_and_empty_fields(spark, scratch):
    path = os.path.join(scratch, "2025-10-01T13-31-41.225Z_export.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(EXPORT)
    rows = {r["Time Entry ID"]: r for r in read_export_csv(spark, path).collect()}
    assert rows["1"]["Task Name"] == 'Add profiles, "quick" fix'
    assert rows["1"]["Start Text"] == "09/04/2025, 9:00:00 AM EDT"
    assert rows["2"]["Task Name"] == "Two\nlines"
    assert rows["2"]["Time Tracked Text"] is None


def test_latest_export_sorts_by_name(spark, scratch):
    for name in ("2025-09-01T10-00-00.000Z_a.csv", "2025-10-01T13-31-41.225Z_b.csv", "2025-08-15T09-00-00.000Z_c.csv"):
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as f:
            f.write(EXPORT)
    with open(os.path.join(scratch, "zz_notes.txt"), "w", encoding="utf-8") as f:
        f.write("not an export")
    assert latest_export_in_folder(spark, scratch).endswith("2025-10-01T13-31-41.225Z_b.csv")
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    with pytest.raises(FileNotFoundError):
        latest_export_in_folder(spark, empty)


def test_seed_csv_types_and_failfast(spark, scratch):
    good = os.path.join(scratch, "good.csv")
    with open(good, "w", encoding="utf-8") as f:
        f.write("id,item_id,event_date\n1,2,2020-01-01\n2,-1,2020-01-02\n")
    rows = read_seed_csv(spark, good, "id bigint, item_id bigint, event_date date").collect()
    assert [(r.id, r.item_id, r.event_date) for r in rows] == [(1, 2, dt.date(2020, 1, 1)), (2, -1, dt.date(2020, 1, 2))]
    bad = os.path.join(scratch, "bad.csv")
    with open(bad, "w", encoding="utf-8") as f:
        f.write("id,item_id,event_date\n1,two,2020-01-01\n")
    with pytest.raises(Exception):
        read_seed_csv(spark, bad, "id bigint, item_id bigint, event_date date").collect()
