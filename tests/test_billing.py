"""Billing on an invented export mirroring a two-client month, plus files and archive."""

import csv
import datetime as dt
import glob
import io

import pytest

from staffline.plans.billing import (
    archive_month, budget_alerts, clean_time_entries, client_budget_summary, monthly_billing_run, price_entries,
    report_period, totals_by_client_month, validate_month,
)
from staffline.sinks.tables import replace_partitions
from staffline.workspace import run_database

# Invented clients, members and tasks.
CATEGORIES = {"BILLABLE - A": "A", "BILLABLE - B": "B"}
RATES = {"A": "175", "B": "150"}
BUDGETS = {"A": "200", "B": "3000"}
ENTRIES = [
    ("09/04/2025, 9:00:00 AM EDT", "BILLABLE - B", "Member 2", "03:00:00", 'Task with "quotes", and commas'),
    ("09/08/2025, 9:00:00 AM EDT", "BILLABLE - B", "Member 2", "01:30:00", "Task 2"),
    ("09/08/2025, 10:00:00 AM EDT", "BILLABLE - B", "Member 2", "01:15:00", "Task 3"),
    ("09/08/2025, 11:00:00 AM EDT", "BILLABLE - B", "Member 2", "01:00:00", "Task 4\nsecond line"),
    ("09/18/2025, 9:00:00 AM EDT", "BILLABLE - B", "Member 2", "02:00:00", "Task 5"),
    ("09/22/2025, 9:00:00 AM EDT", "BILLABLE - B", "Member 2", "00:30:00", "Task 6"),
    ("09/22/2025, 10:00:00 AM EDT", "BILLABLE - B", "Member 2", "01:00:00", "Task 7"),
    ("09/22/2025, 11:00:00 AM EDT", "BILLABLE - B", "Member 2", "01:00:00", "Task 8"),
    ("09/29/2025, 1:23:21 PM EDT", "BILLABLE - A", "Member 1", "01:00:00", "Task 9"),
]


@pytest.fixture
def export(spark):
    rows = [(str(i), str(1_757_000_000_000 + i), s, c, n, d, t, f"T-{i}", "2025-10-01T13-00-00.000Z_export.csv")
            for i, (s, c, n, d, t) in enumerate(ENTRIES)]
    return spark.createDataFrame(rows, "time_entry_id string, start string, start_text string, category string, "
                                       "username string, time_tracked_text string, task_name string, "
                                       "custom_task_id string, export_file string")


def test_golden_totals(spark, export):
    priced = price_entries(clean_time_entries(export, CATEGORIES), RATES)
    period = report_period(priced).first()
    assert (period.entries, round(period.hours, 2), str(period.amount)) == (9, 12.25, "1862.50")
    assert (period.first_date, period.last_date) == (dt.date(2025, 9, 4), dt.date(2025, 9, 29))
    assert (period.period_start, period.period_end) == (dt.date(2025, 9, 1), dt.date(2025, 9, 30))
    summary = {r.Client: r for r in client_budget_summary(priced, RATES, BUDGETS).collect()}
    assert (round(summary["A"].hours, 2), str(summary["A"].amount), str(summary["A"].remaining)) == (1.0, "175.00", "25.00")
    assert (round(summary["B"].hours, 2), str(summary["B"].amount), str(summary["B"].remaining)) == (11.25, "1687.50", "1312.50")
    assert round(summary["A"].months_left, 1) == 0.1 and round(summary["B"].months_left, 1) == 0.8
    alerts = sorted(r.Client for r in budget_alerts(client_budget_summary(priced, RATES, BUDGETS)).collect())
    assert alerts == ["A", "B"]
    assert [(r.Client, r.Month_Year) for r in totals_by_client_month(priced).orderBy("Client").collect()] == [
        ("A", "2025-09"), ("B", "2025-09")]


def test_no_budget_alerts_and_no_rate_is_zero(spark, export):
    priced = price_entries(clean_time_entries(export, CATEGORIES), {"A": "175"})
    rows = {r.Client: r for r in client_budget_summary(priced, {"A": "175"}, {}).collect()}
    assert rows["A"].months_left == -1.0
    assert str(rows["B"].amount) == "0.00" and rows["B"].months_left is None


def test_monthly_run_writes_files(spark, export, scratch):
    out = monthly_billing_run(export, scratch, CATEGORIES, RATES, BUDGETS, generated=dt.datetime(2025, 10, 1, 12, 0))
    assert out.count() == 9
    csv_dir = f"{scratch}/billing_report_2025-09-04_to_2025-09-29.csv"
    joined = "".join(open(p, newline="").read() for p in sorted(glob.glob(f"{csv_dir}/part-*")))
    header, *rows = csv.reader(io.StringIO(joined))
    assert header == ["Date", "Month-Year", "Client", "Name", "Billable Hours", "Task", "Task ID"]
    assert len(rows) == 9 and [r[0] for r in rows] == sorted(r[0] for r in rows)
    assert rows[0][4:6] == ["3.0", 'Task with "quotes", and commas'] and "Task 4\nsecond line" in [r[5] for r in rows]
    report = "".join(open(p).read() for p in sorted(glob.glob(f"{scratch}/billing_summary_2025-10.md/part-*")))
    lines = report.splitlines()
    assert lines[0] == "# Billing statement September 2025"
    assert "$1862.50 for 12.25 h in 9 entries, worked from 2025-09-04 to 2025-09-29." in lines
    at = lines.index("* **A** $175.00, 1.00 h; $25.00 of $200.00 budget left, 0.1 months")
    assert lines[at + 1:at + 3] == ["    * 2025-09: $175.00, 1.00 h", "    * Member 1: $175.00, 1.00 h"]
    assert "* 2025-09-08 Member 2 for B, 1.00 h at $150.00 = $150.00: Task 4 second line" in lines
    heads = [x for x in lines if x.startswith("## ")]
    assert heads == ["## Budgets to renew", "## By client", "## By member", "## Work done"]


def test_monthly_run_needs_an_export(spark, export, scratch):
    with pytest.raises(FileNotFoundError):
        monthly_billing_run(export.limit(0), scratch, CATEGORIES, RATES, BUDGETS)


def test_archive_month(spark, export):
    db = run_database(spark, "test_archive")
    entries = clean_time_entries(export, CATEGORIES)
    live, archive = f"{db}.live", f"{db}.archive"
    replace_partitions(entries.select("Date", "Client", "Name", "Billable_Hours", "Task", "Task_ID", "Month_Year"),
                       live, ["Month_Year"])
    moved = archive_month(spark, live, archive, 2025, 9)
    assert moved.count() == 9
    assert spark.table(live).count() == 0
    assert archive_month(spark, live, archive, 2025, 8).count() == 0
    late = entries.filter("Task = 'Task 9'").select(*spark.table(live).columns)
    for n in (10, 11):  # the same late entry in two later runs is two rows
        replace_partitions(late, live, ["Month_Year"])
        assert archive_month(spark, live, archive, 2025, 9).count() == n
    with pytest.raises(ValueError):
        validate_month(2019, 5)
    with pytest.raises(ValueError):
        validate_month(2025, 13)
