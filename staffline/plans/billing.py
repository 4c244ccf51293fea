"""Time billing: clean exports, price entries, summarise per client, member and month,
flag budgets running out, and produce the monthly accounting file and report.

Input is ``time_entries``: rows of time-tracking CSV exports, all text, with the name of the
export each came from. Pricing uses literal rate and budget maps (see
``staffline.functions.billing``), so no join is needed for the lookups.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from staffline.functions.billing import (
    CATEGORY_TO_CLIENT, CLIENT_BUDGETS, CLIENT_RATES, MONEY_TYPE, RATE_TYPE, category_to_client,
    client_budget, client_rate, duration_is_readable, duration_to_hours, entry_amount,
    export_work_date, map_lookup, month_label, months_left,
)
from staffline.functions.dates import parse_integral, week_monday
from staffline.functions.text import strip_text
from staffline.sources.exports import latest_export_file, parse_exports
from staffline.sources.tables import read_table

log = logging.getLogger(__name__)

ENTRY_COLUMNS: tuple[str, ...] = ("Date", "Month_Year", "Client", "Name", "Billable_Hours", "Task", "Task_ID")
# Header names of the accounting file, in column order.
ACCOUNTING_HEADERS: tuple[str, ...] = ("Date", "Month-Year", "Client", "Name", "Billable Hours", "Task", "Task ID")
ALERT_MONTHS = 2.0


# --------------------------------------------------------------------------- entries

def clean_time_entries(
    raw: DataFrame,
    category_map: Mapping[str, str] = CATEGORY_TO_CLIENT,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """The seven accounting columns for every export row, repeats included.

    ``keep`` names raw columns to carry along (for instance ``time_entry_id``).
    """
    date = export_work_date("start_text")
    return raw.select(
        date.alias("Date"),
        month_label(date).alias("Month_Year"),
        category_to_client("category", category_map).alias("Client"),
        F.col("username").alias("Name"),
        duration_to_hours("time_tracked_text").alias("Billable_Hours"),
        F.col("task_name").alias("Task"),
        F.col("custom_task_id").alias("Task_ID"),
        *[F.col(c) for c in keep],
    )


def price_entries(entries: DataFrame, rates: Mapping[str, str] = CLIENT_RATES) -> DataFrame:
    """Add ``Rate`` (NULL without one) and ``Amount`` rounded half-even to cents per entry."""
    rate = client_rate("Client", rates)
    return entries.withColumn("Rate", rate.cast(RATE_TYPE)).withColumn("Amount", entry_amount("Billable_Hours", "Rate"))


def _priced(raw: DataFrame, category_map=CATEGORY_TO_CLIENT, rates=CLIENT_RATES) -> DataFrame:
    return price_entries(clean_time_entries(raw, category_map), rates)


def _money_sum(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_TYPE)


# --------------------------------------------------------------------------- summaries

def totals_by_member(priced: DataFrame) -> DataFrame:
    """Entries, hours and amount per team member (NULL names dropped; no rate counts 0)."""
    return priced.filter(F.col("Name").isNotNull()).groupBy("Name").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("Billable_Hours").alias("hours"),
        _money_sum("Amount").alias("amount"),
    )


def totals_by_client_month(priced: DataFrame) -> DataFrame:
    """Hours and amount per client and work month (NULL keys dropped)."""
    return priced.filter(F.col("Client").isNotNull() & F.col("Month_Year").isNotNull()).groupBy(
        "Client", "Month_Year").agg(F.sum("Billable_Hours").alias("hours"), _money_sum("Amount").alias("amount"))


def billing_cube(priced: DataFrame) -> DataFrame:
    """Entries, hours and amount at every level of client, member and work month.

    One row per level and combination that occurs; a NULL column means "all", so an entry whose own
    client or month is NULL is left out of the levels with that column. Entries are reduced to single
    cells first, so the eight levels multiply only those.
    """
    keys = ("Client", "Name", "Month_Year")
    cells = priced.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("Billable_Hours").alias("h"), _money_sum("Amount").alias("a"))
    levels = cells.cube(*keys).agg(
        F.grouping_id().alias("level"), F.sum("n").alias("entries"), F.sum("h").alias("hours"), _money_sum("a").alias("amount"))
    for bit, key in zip((4, 2, 1), keys):
        levels = levels.filter((F.col("level").bitwiseAND(F.lit(bit)) != 0) | F.col(key).isNotNull())
    return levels.select(*keys, "entries", "hours", "amount")


def report_period(priced: DataFrame) -> DataFrame:
    """One row over every entry: count, hours, amount, work-date span and whole-month period."""
    return priced.agg(
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(F.sum("Billable_Hours"), F.lit(0.0)).alias("hours"),
        _money_sum("Amount").alias("amount"),
        F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"),
    ).select(
        "entries", "hours", "amount", "first_date", "last_date",
        F.trunc("first_date", "month").alias("period_start"),
        F.last_day("last_date").alias("period_end"),
    )


def client_budget_summary(
    priced: DataFrame, rates: Mapping[str, str] = CLIENT_RATES, budgets: Mapping[str, str] = CLIENT_BUDGETS,
) -> DataFrame:
    """Per client: hours, rate, amount, remaining budget and months of budget left.

    A client with no budget has 0 to spend, so any spend leaves it negative; a client with no
    rate bills 0 and has no months figure. The ``remaining`` column can serve as the next
    period's budget map.
    """
    per_client = priced.filter(F.col("Client").isNotNull()).groupBy("Client").agg(
        F.sum("Billable_Hours").alias("hours"), _money_sum("Amount").alias("amount"))
    budget = F.coalesce(client_budget("Client", budgets), F.lit(0).cast(MONEY_TYPE))
    remaining = (budget - F.col("amount")).cast(MONEY_TYPE)
    return per_client.select(
        "Client", "hours",
        F.coalesce(client_rate("Client", rates), F.lit(0).cast(RATE_TYPE)).cast(RATE_TYPE).alias("rate"),
        "amount",
        budget.cast(MONEY_TYPE).alias("budget"),
        remaining.alias("remaining"),
        months_left(remaining, F.col("amount")).alias("months_left"),
    )


def budget_alerts(summary: DataFrame, threshold: float = ALERT_MONTHS) -> DataFrame:
    """Clients with spend whose unrounded months left is below ``threshold``."""
    return summary.filter((F.col("amount") > 0) & (F.col("months_left") < threshold)).select(
        "Client", "amount", "remaining", "months_left")


def budget_rollforward(
    entries: DataFrame, rates: Mapping[str, str] = CLIENT_RATES, budgets: Mapping[str, str] = CLIENT_BUDGETS,
    threshold: float = ALERT_MONTHS,
) -> DataFrame:
    """Replay every billing run by export name, each opening with the budget that earlier runs left.

    ``entries`` are cleaned entries with their ``export_file``; one exported twice is billed twice, as
    the runs did. Only one row per run and client goes through the ordered window.
    """
    runs = price_entries(entries, rates).filter(F.col("Client").isNotNull()).groupBy("export_file", "Client").agg(
        _money_sum("Amount").alias("amount"))
    spent = F.sum("amount").over(Window.partitionBy("Client").orderBy("export_file"))
    budget = F.coalesce(client_budget("Client", budgets), F.lit(0).cast(MONEY_TYPE))
    left = runs.withColumn("remaining", (budget - spent).cast(MONEY_TYPE))
    months = months_left("remaining", "amount")
    return left.select("export_file", "Client", (F.col("remaining") + F.col("amount")).cast(MONEY_TYPE).alias("opening"), "amount",
                       "remaining", months.alias("months_left"), F.coalesce(months < threshold, F.lit(False)).alias("alert"))


def bad_duration_counts(raw: DataFrame) -> DataFrame:
    """Per export file: entries, and entries whose duration could not be read (billed as 0)."""
    return raw.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(~duration_is_readable("time_tracked_text")).alias("bad"),
    )


def entry_revisions(raw: DataFrame) -> DataFrame:
    """Entries exported more than once, and whether a repeat changed the tracked duration.

    NULL durations count as a value of their own when deciding whether the rows differ.
    """
    marker = F.coalesce(F.concat(F.lit("v:"), F.col("time_tracked_text")), F.lit("null"))
    return raw.groupBy("time_entry_id").agg(
        F.count_distinct("export_file").alias("exports"),
        F.count(F.lit(1)).alias("rows"),
        F.min("export_file").alias("first_file"),
        F.max("export_file").alias("last_file"),
        (F.count_distinct(marker) > 1).alias("changed"),
    ).filter(F.col("rows") > 1)


def member_weekly_hours(raw: DataFrame, category_map: Mapping[str, str] = CATEGORY_TO_CLIENT) -> DataFrame:
    """Hours per member and work week (Monday), split into mapped-client and other time."""
    mapped = map_lookup(category_map, "category").isNotNull()
    entries = raw.select(
        F.col("username").alias("Name"),
        week_monday(export_work_date("start_text")).alias("week"),
        duration_to_hours("time_tracked_text").alias("hours"),
        mapped.alias("mapped"),
    )
    return entries.groupBy("Name", "week").agg(
        F.coalesce(F.sum(F.when(F.col("mapped"), F.col("hours"))), F.lit(0.0)).alias("client_hours"),
        F.coalesce(F.sum(F.when(~F.col("mapped"), F.col("hours"))), F.lit(0.0)).alias("other_hours"),
    )


def double_booked_hours(raw: DataFrame, span_ms: int = 86_400_000) -> DataFrame:
    """Entries that overlap an earlier entry of the same member, with the hours that may be billed twice.

    Of a repeated entry the last export's row counts. As earlier entries all start no later, the part of an
    entry they cover runs from its start to the latest of their ends. That latest end is carried over spans of
    ``span_ms``, so a member's entries are ordered span by span and never all in one task.
    """
    last = raw.groupBy("time_entry_id").agg(
        F.max_by(F.struct("username", "category", "start", "time_tracked"), "export_file").alias("e")).select("time_entry_id", "e.*")
    start, length = parse_integral(strip_text("start")), parse_integral(strip_text("time_tracked"))
    timed = last.select("time_entry_id", "username", "category", start.alias("begin"), length.alias("length")).filter(
        F.col("begin").isNotNull() & (F.col("length") > 0)).withColumn("end", F.col("begin") + F.col("length")).withColumn(
        "span", F.floor(F.col("begin") / span_ms))
    before = Window.partitionBy("username").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = timed.groupBy("username", "span").agg(F.max("end").alias("last_end")).select(
        F.col("username").alias("member"), F.col("span").alias("at"), F.max("last_end").over(before).alias("carried"))
    earlier = Window.partitionBy("username", "span").orderBy("begin", "time_entry_id").rowsBetween(Window.unboundedPreceding, -1)
    busy = timed.join(carried, F.col("username").eqNullSafe(F.col("member")) & (F.col("span") == F.col("at"))).withColumn(
        "busy_until", F.greatest(F.max("end").over(earlier), "carried"))
    return busy.filter(F.col("busy_until") > F.col("begin")).select(
        "time_entry_id", "username", "category", (F.col("length") / 3_600_000).alias("hours"),
        ((F.least("busy_until", "end") - F.col("begin")) / 3_600_000).alias("double_hours"))


# --------------------------------------------------------------------------- monthly run

def sort_entries(priced: DataFrame, position: Sequence[str] = ("start",)) -> DataFrame:
    """Date, client and name with NULLs last; ties follow the ``position`` columns, such as file and line of an export."""
    keys = [F.asc_nulls_last(c) for c in ("Date", "Client", "Name")]
    for column in position:
        number = F.col(column).try_cast("bigint") if priced.schema[column].dataType == StringType() else F.col(column)
        keys += [F.asc_nulls_last(number), F.asc_nulls_last(column)]
    return priced.orderBy(*keys)


def _hours(c: str) -> Column:
    return F.concat(F.coalesce(F.format_string("%.2f", F.bround(F.col(c).cast("double"), 2)), F.lit("0.00")), F.lit(" h"))


def _money(c: str) -> Column:
    return F.concat(F.lit("$"), F.coalesce(F.col(c).cast(MONEY_TYPE), F.lit(0).cast(MONEY_TYPE)).cast("string"))


def report_lines(priced: DataFrame, summary: DataFrame, generated: datetime) -> DataFrame:
    """The billing statement as (section, position, line) rows, ready for ``write_report_lines``.

    Budgets that need a decision come first. Then every client is broken down by month and by member, every
    member by client, and the work is listed day by day. All totals come from one ``billing_cube``.
    """
    from staffline.sinks.files import lines_from

    def heading(section: int, text: str, over: DataFrame) -> DataFrame:
        """A section's heading, only where the section has lines."""
        return over.limit(1).select(F.lit(section).alias("section"), F.lit(-1).cast("long").alias("position"), F.lit(f"\n## {text}\n").alias("line"))

    whole = lines_from(report_period(priced), 0, F.concat(
        F.lit("# Billing statement "), F.date_format("period_start", "MMMM yyyy"),
        F.when(F.trunc("period_end", "month") > F.col("period_start"), F.concat(F.lit(" to "), F.date_format("period_end", "MMMM yyyy"))).otherwise(F.lit("")),
        F.lit("\n\n"), _money("amount"), F.lit(" for "), _hours("hours"), F.lit(" in "), F.col("entries").cast("string"),
        F.lit(" entries, worked from "), F.col("first_date").cast("string"), F.lit(" to "), F.col("last_date").cast("string"),
        F.lit(f".\nPrepared {generated:%d %B %Y}.")), [F.lit(1)])

    months = F.format_string("%.1f", "months_left")
    low = budget_alerts(summary)
    warnings = lines_from(low, 1, F.concat(F.lit("* "), F.col("Client"), F.lit(": "), _money("remaining"), F.lit(" left, "), months, F.lit(
        " months at this month's pace")), [F.col("months_left"), F.col("Client")])

    cube = billing_cube(priced)
    figures = F.concat(_money("amount"), F.lit(", "), _hours("hours"))
    budget = F.concat(F.lit("; "), _money("remaining"), F.lit(" of "), _money("budget"), F.lit(" budget left"),
                      F.coalesce(F.concat(F.lit(", "), months, F.lit(" months")), F.lit("")))
    known = summary.select(F.col("Client").alias("_client"), "remaining", "budget", "months_left")
    part = F.coalesce("Month_Year", "Name")
    clients = cube.filter(F.col("Client").isNotNull() & (F.col("Month_Year").isNull() | F.col("Name").isNull())).join(
        known, F.col("Client") == F.col("_client"), "left")
    by_client = lines_from(clients, 2, F.when(part.isNull(), F.concat(F.lit("* **"), F.col("Client"), F.lit("** "), figures, budget)).otherwise(
        F.concat(F.lit("    * "), part, F.lit(": "), figures)), [F.col("Client"), part.isNotNull(), F.col("Name").isNotNull(), part])
    members = cube.filter(F.col("Name").isNotNull() & F.col("Month_Year").isNull())
    by_member = lines_from(members, 3, F.when(F.col("Client").isNull(), F.concat(F.lit("* **"), F.col("Name"), F.lit("** "), figures)).otherwise(
        F.concat(F.lit("    * for "), F.col("Client"), F.lit(": "), figures)), [F.col("Name"), F.col("Client").isNotNull(), F.col("Client")])

    task = F.coalesce(F.regexp_replace("Task", r"\s+", " "), F.lit("(no task)"))
    price = F.coalesce(F.concat(F.lit(" at "), _money("Rate"), F.lit(" = "), _money("Amount")), F.lit(", not billed"))
    work = lines_from(priced, 4, F.concat(
        F.lit("* "), F.coalesce(F.col("Date").cast("string"), F.lit("undated")), F.lit(" "), F.coalesce("Name", F.lit("nobody")), F.lit(" for "),
        F.coalesce("Client", F.lit("no client")), F.lit(", "), _hours("Billable_Hours"), price, F.lit(": "), task),
        [F.asc_nulls_last("Date"), F.asc_nulls_last("Name"), F.asc_nulls_last("Client")])

    sections = [whole, heading(1, "Budgets to renew", low), warnings, heading(2, "By client", clients), by_client,
                heading(3, "By member", members), by_member, heading(4, "Work done", priced), work]
    return reduce(DataFrame.unionByName, sections)


def run_month_of(export_file: str) -> str:
    """Billing month a run belongs to: the ``yyyy-MM`` the export's name starts with."""
    m = re.match(r"(\d{4})-(\d{2})", export_file.rsplit("/", 1)[-1])
    return f"{m.group(1)}-{m.group(2)}" if m else datetime.now().strftime("%Y-%m")


def monthly_billing_run(
    raw: DataFrame,
    output_dir: str,
    category_map: Mapping[str, str] = CATEGORY_TO_CLIENT,
    rates: Mapping[str, str] = CLIENT_RATES,
    budgets: Mapping[str, str] = CLIENT_BUDGETS,
    generated: datetime | None = None,
) -> DataFrame:
    """Bill the newest export.

    Steps: pick the export that sorts last (failing when there is none); clean and price
    its entries; write the accounting CSV ``billing_report_<first>_to_<last>`` without money
    columns; write the summary report ``billing_summary_<run month>``; log how many durations
    could not be read. Returns the priced entries in accounting order.
    """
    from staffline.sinks.files import write_csv, write_report_lines
    from staffline.workspace import spooled

    latest = latest_export_file(raw)
    export = raw.filter(F.col("export_file") == F.lit(latest))
    priced = spooled(price_entries(clean_time_entries(export, category_map, keep=("start",)), rates), "priced_entries")
    stats = priced.agg(F.min("Date").alias("first"), F.max("Date").alias("last")).first()
    bad = export.filter(~duration_is_readable("time_tracked_text")).count()
    if bad:
        log.warning("%d entries in %s have an unreadable duration and were billed as 0 hours", bad, latest)
    accounting = sort_entries(priced).select(*[F.col(c).alias(h) for c, h in zip(ENTRY_COLUMNS, ACCOUNTING_HEADERS)])
    write_csv(accounting, f"{output_dir}/billing_report_{stats['first']}_to_{stats['last']}.csv")
    summary = client_budget_summary(priced, rates, budgets)
    write_report_lines(report_lines(priced, summary, generated or datetime.now()),
                       f"{output_dir}/billing_summary_{run_month_of(latest)}.md")
    result = sort_entries(priced).select(*ENTRY_COLUMNS, "Rate", "Amount")
    return result


def bill_export_files(files: DataFrame, output_dir: str, generated: datetime | None = None) -> DataFrame:
    """Bill raw export files (file_name, content), each time entry once, as the last file has it.

    A file that lacks a header billing needs, or holds an entry without a readable start date, is set
    aside whole under ``<output_dir>/rejected`` with the reason. The accounting CSV and the summary
    report of the other files go to ``accounting.csv`` and ``summary.md`` there. Returns the priced entries.
    """
    from staffline.sinks.files import write_csv, write_report_lines
    from staffline.workspace import spooled

    lines = spooled(parse_exports(files.repartition("file_name")), "export_lines")
    problem = F.coalesce("problem", F.when(export_work_date("start_text").isNull(), F.concat(
        F.lit("no start date in line "), F.col("line"))))
    rejected = lines.withColumn("reason", problem).filter("reason IS NOT NULL").groupBy("file_name").agg(
        F.min_by("reason", "line").alias("reason"))
    files.join(rejected, "file_name").write.parquet(f"{output_dir}/rejected")

    fields = [F.col(c) for c in lines.columns if c not in ("time_entry_id", "problem")]
    last = lines.join(rejected, "file_name", "left_anti").groupBy("time_entry_id").agg(
        F.max_by(F.struct(*fields), F.struct("file_name", "line")).alias("last")).select("time_entry_id", "last.*")
    priced = spooled(price_entries(clean_time_entries(last, keep=("time_entry_id", "file_name", "line"))), "priced_entries")
    accounting = sort_entries(priced, ("file_name", "line")).select(*[F.col(c).alias(h) for c, h in zip(ENTRY_COLUMNS, ACCOUNTING_HEADERS)])
    write_csv(accounting, f"{output_dir}/accounting.csv")
    write_report_lines(report_lines(priced, client_budget_summary(priced), generated or datetime.now()), f"{output_dir}/summary.md")
    return priced.select("time_entry_id", "file_name", "Date", "Client", "Name", "Billable_Hours", "Task", "Task_ID", "Amount")


# --------------------------------------------------------------------------- archive

def validate_month(year: int, month: int) -> None:
    if not (isinstance(year, int) and 2020 <= year <= 2100):
        raise ValueError(f"year must be between 2020 and 2100, got {year!r}")
    if not (isinstance(month, int) and 1 <= month <= 12):
        raise ValueError(f"month must be between 1 and 12, got {month!r}")


def archive_month(spark: SparkSession, live_table: str, archive_table: str, year: int, month: int) -> DataFrame:
    """Move one work month of cleaned entries from the live table to the archive table.

    The live table is partitioned by ``Month_Year``, the archive by month and batch. Steps: validate
    the month; add the month's rows to the archive as a batch; compare archived and live counts; drop
    the live partition. A batch's name is noted in ``<archive_table>_runs`` before it is written and closed
    once the month is gone from the live table, so a run repeated after a failure writes the same batch
    again, while entries that come in later make a batch of their own, even if they repeat archived ones.
    A month with no entries only logs a warning. Returns all archived rows of the month.
    """
    from staffline.sinks.tables import append_rows, count_partition, drop_partitions, replace_partitions, table_exists

    validate_month(year, month)
    label, runs = f"{year:04d}-{month:02d}", f"{archive_table}_runs"
    live_rows = spark.table(live_table).filter(F.col("Month_Year") == label)
    live_count = count_partition(spark, live_table, "Month_Year", label)
    if live_count == 0:
        log.warning("no entries for %s; nothing to archive", label)
        return live_rows.select(*ENTRY_COLUMNS)
    started = spark.table(runs).filter(F.col("Month_Year") == label).groupBy("batch").agg(
        F.bool_or("closed").alias("closed")).filter("NOT closed").first() if table_exists(spark, runs) else None
    batch = started["batch"] if started else uuid.uuid4().hex

    def note(closed: bool) -> None:
        append_rows(spark.createDataFrame([(label, batch, closed)], "Month_Year string, batch string, closed boolean"), runs)

    if not started:
        note(closed=False)
    replace_partitions(live_rows.select(*[c for c in ENTRY_COLUMNS if c != "Month_Year"], "Month_Year", F.lit(batch).alias("batch")),
                       archive_table, ["Month_Year", "batch"])
    archived = spark.table(archive_table).filter((F.col("Month_Year") == label) & (F.col("batch") == batch)).count()
    if archived != live_count:
        raise RuntimeError(f"archive of {label} holds {archived} rows but the live table has {live_count}")
    drop_partitions(spark, live_table, "Month_Year", [label])
    note(closed=True)
    return spark.table(archive_table).filter(F.col("Month_Year") == label).select(*ENTRY_COLUMNS)


# --------------------------------------------------------------------------- jobs over a table folder

_EXPORT_COLS = ["start_text", "category", "username", "time_tracked_text", "task_name", "custom_task_id"]


def _entries_raw(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return read_table(spark, data_dir, "time_entries", _EXPORT_COLS + list(extra))


def run_clean_time_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_time_entries(_entries_raw(spark, data_dir))


def run_client_budget_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return client_budget_summary(_priced(_entries_raw(spark, data_dir)))


def run_budget_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_alerts(client_budget_summary(_priced(_entries_raw(spark, data_dir))))


def run_billing_totals_by_member(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals_by_member(_priced(_entries_raw(spark, data_dir)))


def run_billing_totals_by_client_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals_by_client_month(_priced(_entries_raw(spark, data_dir)))


def run_billing_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing_cube(_priced(_entries_raw(spark, data_dir)))


def run_double_booked_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return double_booked_hours(read_table(spark, data_dir, "time_entries", [
        "time_entry_id", "export_file", "username", "category", "start", "time_tracked"]))


def run_billing_report_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_period(_priced(_entries_raw(spark, data_dir)))


def run_bad_duration_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return bad_duration_counts(read_table(spark, data_dir, "time_entries", ["export_file", "time_tracked_text"]))


def run_entry_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return entry_revisions(read_table(spark, data_dir, "time_entries", ["time_entry_id", "export_file", "time_tracked_text"]))


def run_member_weekly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_weekly_hours(read_table(spark, data_dir, "time_entries", ["username", "start_text", "time_tracked_text", "category"]))


def run_monthly_billing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill the newest export into a fresh run folder under the shared checkpoint root."""
    from staffline.workspace import run_folder

    raw = _entries_raw(spark, data_dir, ("export_file", "start"))
    return monthly_billing_run(raw, run_folder(spark, "billing"))


def run_budget_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    return budget_rollforward(clean_time_entries(_entries_raw(spark, data_dir, ("export_file",)), keep=("export_file",)))


def run_bill_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill all export files into a fresh run folder under the shared checkpoint root."""
    from staffline.workspace import run_folder

    return bill_export_files(read_table(spark, data_dir, "export_files"), run_folder(spark, "export_billing"))


def run_archive_month(spark: SparkSession, data_dir: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """Load all cleaned entries into a fresh live table, then archive one finished month.

    By default the month archived is the one before the latest work month in the data.
    """
    from staffline.sinks.tables import replace_partitions
    from staffline.workspace import run_database

    db = run_database(spark, "billing_archive")
    live, archive = f"{db}.time_entries_live", f"{db}.time_entries_archive"
    entries = clean_time_entries(_entries_raw(spark, data_dir))
    replace_partitions(entries.select(*[c for c in ENTRY_COLUMNS if c != "Month_Year"], "Month_Year"), live, ["Month_Year"])
    if year is None or month is None:
        latest = spark.table(live).agg(F.max("Date").alias("d")).first()["d"]
        if latest is None:
            raise ValueError("no dated entries to archive")
        y, m = (latest.year, latest.month - 1) if latest.month > 1 else (latest.year - 1, 12)
        year, month = (year or y), (month or m)
    return archive_month(spark, live, archive, year, month)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

def _sql_case(column: str, mapping: Mapping[str, str], quote_values: bool = True) -> str:
    arms = " ".join(f"WHEN '{k}' THEN {repr(v) if quote_values else v}" for k, v in mapping.items())
    return f"CASE {column} {arms} END"


_SQL_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_SQL_DUR = f"regexp_replace(time_tracked_text, '^{_SQL_SPACE}+|{_SQL_SPACE}+$', '', 'g')"
_SQL_INT = r"'^\s*[+-]?[0-9]+\s*$'"
_SQL_NUM = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_SQL_CLOCK_OK = (f"(regexp_matches(split_part(d, ':', 1), {_SQL_INT}) AND regexp_matches(split_part(d, ':', 2), {_SQL_INT}))")
_SQL_READABLE = (f"CASE WHEN d IS NULL OR d = '' THEN false WHEN contains(d, ':') THEN {_SQL_CLOCK_OK} "
                 f"ELSE regexp_matches(d, {_SQL_NUM}) END")
_SQL_HOURS = (f"CASE WHEN d IS NULL OR d = '' THEN 0.0 "
              f"WHEN contains(d, ':') THEN CASE WHEN {_SQL_CLOCK_OK} THEN "
              f"round(CAST(trim(split_part(d, ':', 1)) AS BIGINT) + CAST(trim(split_part(d, ':', 2)) AS BIGINT) / 60.0, 2) "
              f"ELSE 0.0 END "
              f"ELSE COALESCE(CASE WHEN regexp_matches(d, {_SQL_NUM}) THEN TRY_CAST(d AS DOUBLE) END, 0.0) END")

ENTRIES_SQL = f"""
SELECT CAST(try_strptime(split_part(start_text, ',', 1), '%m/%d/%Y') AS DATE) AS "Date",
       strftime(CAST(try_strptime(split_part(start_text, ',', 1), '%m/%d/%Y') AS DATE), '%Y-%m') AS Month_Year,
       COALESCE({_sql_case('category', CATEGORY_TO_CLIENT)}, category) AS Client,
       username AS Name, {_SQL_HOURS} AS Billable_Hours, task_name AS Task, custom_task_id AS Task_ID,
       time_entry_id, export_file, category
FROM (SELECT *, {_SQL_DUR} AS d FROM time_entries)
"""

PRICED_SQL = f"""
SELECT *, _rate AS Rate,
       CAST(round_even(CAST(Billable_Hours AS DECIMAL(24,6)) * _rate, 2) AS DECIMAL(18,2)) AS Amount
FROM (SELECT *, CAST({_sql_case('Client', CLIENT_RATES, quote_values=False)} AS DECIMAL(10,2)) AS _rate FROM ({ENTRIES_SQL}))
"""

CLEAN_TIME_ENTRIES_SQL = f"""SELECT "Date", Month_Year, Client, Name, Billable_Hours, Task, Task_ID FROM ({ENTRIES_SQL})"""

BILLING_TOTALS_BY_MEMBER_SQL = f"""
SELECT Name, COUNT(*) AS entries, SUM(Billable_Hours) AS hours, CAST(COALESCE(SUM(Amount), 0) AS DECIMAL(18,2)) AS amount
FROM ({PRICED_SQL}) WHERE Name IS NOT NULL GROUP BY Name
"""

BILLING_TOTALS_BY_CLIENT_MONTH_SQL = f"""
SELECT Client, Month_Year, SUM(Billable_Hours) AS hours, CAST(COALESCE(SUM(Amount), 0) AS DECIMAL(18,2)) AS amount
FROM ({PRICED_SQL}) WHERE Client IS NOT NULL AND Month_Year IS NOT NULL GROUP BY Client, Month_Year
"""

BILLING_CUBE_SQL = f"""
SELECT Client, Name, Month_Year, COUNT(*) AS entries, SUM(Billable_Hours) AS hours,
       CAST(COALESCE(SUM(Amount), 0) AS DECIMAL(18,2)) AS amount
FROM ({PRICED_SQL}) GROUP BY CUBE (Client, Name, Month_Year)
HAVING (GROUPING(Client) = 1 OR Client IS NOT NULL) AND (GROUPING(Name) = 1 OR Name IS NOT NULL)
   AND (GROUPING(Month_Year) = 1 OR Month_Year IS NOT NULL)
"""

DOUBLE_BOOKED_HOURS_SQL = """
WITH e AS (
    SELECT time_entry_id, username, category, TRY_CAST(start AS BIGINT) AS b, TRY_CAST(time_tracked AS BIGINT) AS n FROM time_entries
    QUALIFY ROW_NUMBER() OVER (PARTITION BY time_entry_id ORDER BY export_file DESC) = 1),
  m AS (
    SELECT *, MAX(b + n) OVER (PARTITION BY username ORDER BY b, time_entry_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy
    FROM e WHERE b IS NOT NULL AND n > 0)
SELECT time_entry_id, username, category, n / 3600000 AS hours, (least(busy, b + n) - b) / 3600000 AS double_hours
FROM m WHERE busy > b
"""

BILLING_REPORT_PERIOD_SQL = f"""
SELECT COUNT(*) AS entries, COALESCE(SUM(Billable_Hours), 0.0) AS hours,
       CAST(COALESCE(SUM(Amount), 0) AS DECIMAL(18,2)) AS amount, MIN("Date") AS first_date, MAX("Date") AS last_date,
       CAST(date_trunc('month', MIN("Date")) AS DATE) AS period_start, last_day(MAX("Date")) AS period_end
FROM ({PRICED_SQL})
"""

CLIENT_BUDGET_SUMMARY_SQL = f"""
WITH per_client AS (
    SELECT Client, SUM(Billable_Hours) AS hours, CAST(COALESCE(SUM(Amount), 0) AS DECIMAL(18,2)) AS amount
    FROM ({PRICED_SQL}) WHERE Client IS NOT NULL GROUP BY Client),
  priced AS (
    SELECT *, CAST(COALESCE({_sql_case('Client', CLIENT_RATES, quote_values=False)}, 0) AS DECIMAL(10,2)) AS rate,
           CAST(COALESCE({_sql_case('Client', CLIENT_BUDGETS, quote_values=False)}, 0) AS DECIMAL(18,2)) AS budget
    FROM per_client)
SELECT Client, hours, rate, amount, budget, CAST(budget - amount AS DECIMAL(18,2)) AS remaining,
       CASE WHEN amount > 0 THEN CAST(budget - amount AS DOUBLE) / CAST(amount AS DOUBLE) END AS months_left
FROM priced
"""

BUDGET_ALERTS_SQL = f"""
SELECT Client, amount, remaining, months_left FROM ({CLIENT_BUDGET_SUMMARY_SQL})
WHERE amount > 0 AND months_left < 2
"""

BUDGET_ROLLFORWARD_SQL = f"""
WITH runs AS (
    SELECT export_file, Client, CAST(COALESCE(SUM(Amount), 0) AS DECIMAL(18,2)) AS amount,
           CAST(COALESCE({_sql_case('Client', CLIENT_BUDGETS, quote_values=False)}, 0) AS DECIMAL(18,2)) AS budget
    FROM ({PRICED_SQL}) WHERE Client IS NOT NULL GROUP BY export_file, Client),
  opened AS (
    SELECT *, CAST(budget - COALESCE((SELECT SUM(e.amount) FROM runs e WHERE e.Client = r.Client AND e.export_file < r.export_file), 0)
                   AS DECIMAL(18,2)) AS opening FROM runs r)
SELECT export_file, Client, opening, amount, CAST(opening - amount AS DECIMAL(18,2)) AS remaining,
       CASE WHEN amount > 0 THEN CAST(opening - amount AS DOUBLE) / CAST(amount AS DOUBLE) END AS months_left,
       amount > 0 AND CAST(opening - amount AS DOUBLE) / CAST(amount AS DOUBLE) < 2 AS alert
FROM opened
"""

BAD_DURATION_COUNTS_SQL = f"""
SELECT export_file, COUNT(*) AS entries, COUNT(*) FILTER (WHERE NOT ({_SQL_READABLE})) AS bad
FROM (SELECT *, {_SQL_DUR} AS d FROM time_entries) GROUP BY export_file
"""

ENTRY_REVISIONS_SQL = """
SELECT time_entry_id, COUNT(DISTINCT export_file) AS exports, COUNT(*) AS rows, MIN(export_file) AS first_file,
       MAX(export_file) AS last_file, COUNT(DISTINCT COALESCE('v:' || time_tracked_text, 'null')) > 1 AS changed
FROM time_entries GROUP BY time_entry_id HAVING COUNT(*) > 1
"""

MEMBER_WEEKLY_HOURS_SQL = f"""
SELECT Name, CAST(date_trunc('week', "Date") AS DATE) AS week,
       COALESCE(SUM(Billable_Hours) FILTER (WHERE category IN ({", ".join(repr(k) for k in CATEGORY_TO_CLIENT)})), 0.0)
         AS client_hours,
       COALESCE(SUM(Billable_Hours) FILTER (WHERE category IS NULL OR category NOT IN
         ({", ".join(repr(k) for k in CATEGORY_TO_CLIENT)})), 0.0) AS other_hours
FROM ({ENTRIES_SQL}) GROUP BY Name, CAST(date_trunc('week', "Date") AS DATE)
"""

MONTHLY_BILLING_RUN_SQL = f"""
SELECT "Date", Month_Year, Client, Name, Billable_Hours, Task, Task_ID, Rate, Amount
FROM ({PRICED_SQL}) WHERE export_file = (SELECT MAX(export_file) FROM time_entries)
"""

ARCHIVE_MONTH_SQL = f"""
WITH e AS ({CLEAN_TIME_ENTRIES_SQL}),
     target AS (SELECT strftime(CAST(date_trunc('month', MAX("Date")) AS DATE) - INTERVAL 1 MONTH, '%Y-%m') AS m FROM e)
SELECT e.* FROM e, target WHERE e.Month_Year = target.m
"""
