"""Weekly roster jobs: cleaning, active headcount, tenure, calendar, week-over-week history.

Input is ``roster_rows``: one row per worker per weekly workbook, every cell as exported text,
plus the ``workbook_date`` of the week. Cleaning is a single projection (no shuffle); every
report after it aggregates per week, so the plans partition naturally by ``snapshot_date``.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.functions.dates import (
    effective_hire, is_monday, next_monday, parse_date_text, parse_integral, period_label,
    report_date, week_monday, week_pair_check,
)
from staffline.functions.text import blank_as_null, pad_code, strip_text
from staffline.sources.tables import read_table, require_columns

log = logging.getLogger(__name__)

# Text columns of a roster export, in workbook order.
ROSTER_TEXT_COLUMNS: tuple[str, ...] = (
    "file_number", "payroll_name", "hire_date", "rehire_date", "previous_termination_date",
    "termination_date", "termination_reason", "position_status", "leave_of_absence_start_date",
    "leave_of_absence_return_date", "home_department_code", "home_department_description",
    "payroll_company_code", "position_id", "client_code", "client", "regular_pay_rate",
    "recruited_by", "business_unit", "requisition_key", "email", "associate_id", "requisition_id",
    "applicant_id", "regular_hours", "ot_hours", "pto_sick_hours", "holiday_hours",
    "voluntary_involuntary_flag", "home_phone",
)
DATE_COLUMNS: tuple[str, ...] = ("hire_date", "rehire_date", "previous_termination_date", "termination_date")
ID_COLUMNS: tuple[str, ...] = ("requisition_id", "applicant_id")
HISTORY_COLUMNS: tuple[str, ...] = ("snapshot_date",) + ROSTER_TEXT_COLUMNS

# Workbook header -> history column, for rosters read straight from workbooks.
RAW_HEADER_TO_COLUMN: dict[str, str] = {
    "File Number": "file_number",
    "Payroll Name": "payroll_name",
    "Hire Date": "hire_date",
    "Rehire Date": "rehire_date",
    "Previous Termination Date": "previous_termination_date",
    "Termination Date": "termination_date",
    "Termination Reason Description": "termination_reason",
    "Position Status": "position_status",
    "Leave of Absence Start Date": "leave_of_absence_start_date",
    "Leave of Absence Return Date": "leave_of_absence_return_date",
    "Home Department Code": "home_department_code",
    "Home Department Description": "home_department_description",
    "Payroll Company Code": "payroll_company_code",
    "Position ID": "position_id",
    "Clock Full Code": "client_code",
    "Clock Full Description": "client",
    "Regular Pay Rate Amount": "regular_pay_rate",
    "Recruited by": "recruited_by",
    "Business Unit Description": "business_unit",
    "Requisition Key": "requisition_key",
    "Personal Contact: Personal Email": "email",
    "Associate ID": "associate_id",
    "Requisition_id": "requisition_id",
    "applicant_id": "applicant_id",
    "Regular Hours Total": "regular_hours",
    "Overtime Hours Total": "ot_hours",
    "Other hours": "pto_sick_hours",
    "Holiday": "holiday_hours",
    "Voluntary/Involuntary Termination Flag": "voluntary_involuntary_flag",
    "Personal Contact: Home Phone": "home_phone",
}
# Headers a workbook must carry before it is cleaned, and their column names.
REQUIRED_RAW_HEADERS: tuple[str, ...] = (
    "File Number", "Payroll Name", "Hire Date", "Position Status", "Home Department Code",
    "Clock Full Code", "Associate ID",
)
REQUIRED_COLUMNS: tuple[str, ...] = tuple(RAW_HEADER_TO_COLUMN[h] for h in REQUIRED_RAW_HEADERS)

EXCLUDED_CLIENT_CODES: tuple[str, ...] = ("01100",)


# --------------------------------------------------------------------------- cleaning

def rename_raw_headers(raw: DataFrame, mapping: dict[str, str] = RAW_HEADER_TO_COLUMN) -> DataFrame:
    """Apply the header map to a workbook frame; absent headers are skipped, unmapped kept.

    A second ``Previous Termination Date`` column (``.1`` suffix) is dropped first.
    """
    df = raw.drop("Previous Termination Date.1")
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def clean_roster(raw: DataFrame, snapshot_column: str = "workbook_date", keep: Sequence[str] = ()) -> DataFrame:
    """Typed history rows from raw roster rows; one output row per input row.

    Text is stripped of Unicode white space, department codes are zero-padded to six,
    the four dates are parsed (bad values NULL) and the two ids become bigints.
    Columns missing from ``raw`` come out as NULL, so narrower workbooks still clean. ``keep``
    names further columns to carry along.
    """
    def cell(name: str) -> Column:
        return strip_text(F.col(name)) if name in raw.columns else F.lit(None).cast("string")

    out = [F.col(snapshot_column).cast("date").alias("snapshot_date")]
    for name in ROSTER_TEXT_COLUMNS:
        c = cell(name)
        if name in DATE_COLUMNS:
            c = parse_date_text(c)
        elif name in ID_COLUMNS:
            c = parse_integral(c)
        elif name == "home_department_code":
            c = pad_code(c)
        out.append(c.alias(name))
    return raw.select(*out, *keep)


def latest_value(df: DataFrame, column: str):
    """The table-wide maximum of one column, fetched as a single value.

    Filtering on it afterwards uses a literal, which prunes partitions of a table
    partitioned by that column.
    """
    return df.agg(F.max(column).alias("m")).first()["m"]


def latest_rows(df: DataFrame, column: str, value=None) -> DataFrame:
    """Rows at the table-wide latest value of ``column`` (not each worker's latest row).

    A known ``value`` (for instance this week's snapshot date) skips the scan for the maximum.
    """
    if value is not None:
        return df.filter(F.col(column) == F.lit(value))
    value = latest_value(df, column)
    if value is None:
        return df.limit(0)
    return df.filter(F.col(column) == F.lit(value))


def week_pairs(df: DataFrame, column: str, week_name: str = "week") -> DataFrame:
    """(prev_week, week) for each pair of consecutive distinct values of ``column``.

    One row per roster week; the optimizer chooses the join from its measured size.
    """
    return df.select(column).distinct().select(
        F.col(column).alias("prev_week"), F.lead(column).over(Window.orderBy(column)).alias(week_name),
    ).filter(F.col(week_name).isNotNull())


# --------------------------------------------------------------------------- headcount

def active_worker_filter(excluded_codes: Sequence[str] = EXCLUDED_CLIENT_CODES) -> Column:
    """Active at the row's snapshot: status exactly ``Active``, a file number, an included
    client code, and an effective hire date strictly before the snapshot.

    Termination dates are not consulted. A NULL client code is excluded like a listed one.
    """
    code = F.col("client_code")
    included = code.isNotNull()
    if excluded_codes:
        included = included & ~code.isin(list(excluded_codes))
    return (
        (F.col("position_status") == "Active")
        & F.col("file_number").isNotNull()
        & included
        & (effective_hire("rehire_date", "hire_date") < F.col("snapshot_date"))
    )


def _stamp(created_at: datetime | None) -> Column:
    if created_at is None:
        return F.col("snapshot_date").cast("timestamp_ntz")
    return F.lit(created_at).cast("timestamp_ntz")


def active_headcount(
    history: DataFrame,
    created_at: datetime | None = None,
    excluded_codes: Sequence[str] = EXCLUDED_CLIENT_CODES,
) -> DataFrame:
    """Distinct active associates per (snapshot, department code, description).

    A code with two descriptions gives two rows; a NULL code gives none. ``created_at`` is
    stamped on every row; without one, each week carries the start of its snapshot day, so a
    rerun writes identical rows.
    """
    counts = (
        history.filter(active_worker_filter(excluded_codes) & F.col("home_department_code").isNotNull())
        .groupBy("snapshot_date", "home_department_code", "home_department_description")
        .agg(F.count_distinct("associate_id").alias("active_count"))
    )
    return counts.select(
        "snapshot_date",
        report_date("snapshot_date").alias("report_date"),
        F.col("home_department_code").alias("department_number"),
        F.col("active_count").cast("bigint").alias("active_count"),
        _stamp(created_at).alias("created_at"),
    )


def headcount_trend(history: DataFrame, excluded_codes: Sequence[str] = EXCLUDED_CLIENT_CODES) -> DataFrame:
    """Week-over-week change in active headcount per department code.

    Counts are summed over descriptions. Every department that had active workers in some
    week gets a row for every roster week (0 when nobody was active), so ``change`` compares
    consecutive weeks. The week list is the calendar of distinct snapshot dates, which is
    small whatever the data size.
    """
    counts = active_headcount(history, excluded_codes=excluded_codes).groupBy(
        "department_number", "snapshot_date").agg(F.sum("active_count").alias("active_count"))
    weeks = [r["snapshot_date"] for r in history.select("snapshot_date").distinct().collect()]
    if not weeks:
        return counts.select("department_number", "snapshot_date", "active_count", F.lit(None).cast("bigint").alias("change"))
    grid = counts.select("department_number").distinct().select(
        "department_number", F.explode(F.array(*[F.lit(w) for w in sorted(weeks)])).alias("snapshot_date"))
    dense = grid.join(counts, ["department_number", "snapshot_date"], "left").select(
        "department_number", "snapshot_date", F.coalesce("active_count", F.lit(0)).cast("bigint").alias("active_count"))
    w = Window.partitionBy("department_number").orderBy("snapshot_date")
    return dense.withColumn("change", (F.col("active_count") - F.lag("active_count").over(w)).cast("bigint"))


def headcount_by_firm(
    history: DataFrame,
    departments: DataFrame,
    firms: DataFrame,
    excluded_codes: Sequence[str] = EXCLUDED_CLIENT_CODES,
) -> DataFrame:
    """Distinct active associates per roster week and the firm their department belongs to.

    Activity is judged as for the department headcount. The firm comes from the department
    list on the padded code; a code listed under two firms counts its workers for both, and
    workers whose department has no known firm are counted under a NULL firm so none drop
    out of the weekly total. An associate in several departments of one firm counts once.
    """
    depts = departments.select(F.col("code").alias("home_department_code"), "firm_id").distinct()
    names = firms.select("firm_id", F.col("name").alias("firm_name"))
    active = history.filter(active_worker_filter(excluded_codes)).select(
        "snapshot_date", "associate_id", "home_department_code")
    counts = active.join(depts, "home_department_code", "left").groupBy("snapshot_date", "firm_id").agg(
        F.count_distinct("associate_id").alias("active_count"))
    return counts.join(names, "firm_id", "left").select(
        "snapshot_date", report_date("snapshot_date").alias("report_date"), "firm_id", "firm_name",
        F.col("active_count").cast("bigint").alias("active_count"))


def department_turnover(history: DataFrame, excluded_codes: Sequence[str] = EXCLUDED_CLIENT_CODES) -> DataFrame:
    """Per department and roster week: the previous week's active workers, how many of them
    are active nowhere this week, and that share.

    Activity is judged as for the headcount. Moving to another department is not leaving; a
    worker active in two departments last week counts in both. Rows exist for departments with
    active workers in the week before; the first roster week has none. Weeks pair through the
    calendar of distinct snapshot dates (``week_pairs``).
    """
    active = history.filter(active_worker_filter(excluded_codes) & F.col("associate_id").isNotNull())
    in_dept = active.filter(F.col("home_department_code").isNotNull()).select(
        F.col("snapshot_date").alias("prev_week"), F.col("home_department_code").alias("department_number"),
        "associate_id").distinct()
    still = active.select(F.col("snapshot_date").alias("week"), "associate_id").distinct().withColumn(
        "_stayed", F.lit(True))
    prior = in_dept.join(week_pairs(history, "snapshot_date"), "prev_week")
    flagged = prior.join(still, ["week", "associate_id"], "left")
    counts = flagged.groupBy("department_number", "week").agg(
        F.count(F.lit(1)).alias("prior_active"), F.count_if(F.col("_stayed").isNull()).alias("leavers"))
    return counts.select("department_number", "week", "prior_active", "leavers",
                         (F.col("leavers") / F.col("prior_active")).alias("turnover_rate"))


# --------------------------------------------------------------------------- tenure

def current_tenure(history: DataFrame, snapshot: date | None = None) -> DataFrame:
    """Latest snapshot rows with effective dates and the report date (repeats stay).

    The termination fallback here is the previous termination date. ``snapshot`` names the
    snapshot to report instead of looking up the latest one.
    """
    latest = latest_rows(history, "snapshot_date", snapshot)
    return latest.select(
        *HISTORY_COLUMNS,
        effective_hire("rehire_date", "hire_date").alias("calc_hire_date"),
        F.coalesce("termination_date", "previous_termination_date").alias("calc_termination_date"),
        report_date("snapshot_date").alias("report_date"),
    )


def tenure_columns(as_of: Column) -> list[Column]:
    """Effective hire, end (termination else ``as_of``), tenure days and the active flag."""
    hire = effective_hire("rehire_date", "hire_date")
    end = F.coalesce(F.col("termination_date"), as_of)
    return [
        hire.alias("calc_hire_date"),
        end.alias("calc_termination_date"),
        F.datediff(end, hire).alias("tenure_days"),
        F.col("termination_date").isNull().alias("is_active"),
    ]


def worker_tenure_days(history: DataFrame, as_of: date | None = None, snapshot: date | None = None) -> DataFrame:
    """Tenure in days for the latest snapshot's workers, one row per distinct result.

    ``as_of`` closes open tenures; by default it is the snapshot date itself. ``snapshot``
    names the snapshot to report instead of looking up the latest one.
    """
    latest = latest_rows(history, "snapshot_date", snapshot)
    end = F.lit(as_of).cast("date") if as_of is not None else F.col("snapshot_date")
    return latest.select("associate_id", "payroll_name", *tenure_columns(end)).distinct()


# --------------------------------------------------------------------------- weekly calendar and counts

def roster_week_calendar(raw: DataFrame, snapshot_column: str = "workbook_date") -> DataFrame:
    """Calendar facts and the week-pair check for every distinct roster date."""
    monday = week_monday("workbook_date")
    report = report_date(monday)
    return raw.select(F.col(snapshot_column).alias("workbook_date")).distinct().select(
        "workbook_date",
        monday.alias("snapshot_monday"),
        report.alias("report_date"),
        next_monday("workbook_date").alias("next_monday"),
        is_monday("workbook_date").alias("is_monday"),
        period_label(monday, report).alias("period_label"),
        week_pair_check("workbook_date", report_date("workbook_date")).alias("pair_check"),
    )


def roster_null_counts(raw: DataFrame) -> DataFrame:
    """Per week: rows, and rows missing a file number or associate id (blank counts as missing)."""
    return raw.groupBy("workbook_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(blank_as_null("file_number").isNull()).alias("null_file_number"),
        F.count_if(blank_as_null("associate_id").isNull()).alias("null_associate_id"),
    )


def snapshot_row_counts(raw: DataFrame) -> DataFrame:
    """Rows per roster week (repeats included) and distinct stripped associate ids."""
    return raw.groupBy("workbook_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(strip_text("associate_id")).alias("distinct_workers"),
    )


def _worker_weeks(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("workbook_date"), strip_text("associate_id").alias("associate_id")
    ).filter(F.col("associate_id").isNotNull()).distinct()


def roster_week_changes(raw: DataFrame) -> DataFrame:
    """Associates who joined or left between each roster week and the one before it."""
    present = _worker_weeks(raw)
    following = week_pairs(raw, "workbook_date", week_name="workbook_date")
    carried = present.withColumnRenamed("workbook_date", "prev_week").join(following, "prev_week").select(
        "workbook_date", "associate_id")
    current = present.join(following.select("workbook_date"), "workbook_date", "left_semi")
    joined = current.join(carried, ["workbook_date", "associate_id"], "left_anti").withColumn("change", F.lit("joined"))
    left = carried.join(present, ["workbook_date", "associate_id"], "left_anti").withColumn("change", F.lit("left"))
    return joined.unionByName(left)


def worker_history_scd2(raw: DataFrame) -> DataFrame:
    """Type-2 versions of each associate's department, client code and status.

    A week with several rows keeps the smallest (department, client code, status) with NULLs
    first. Consecutive observed weeks with equal values (NULLs equal) form one version.
    Partitioning is by associate, whose rows are bounded by the number of roster weeks.
    """
    cleaned = raw.select(
        "workbook_date",
        strip_text("associate_id").alias("associate_id"),
        pad_code(strip_text("home_department_code")).alias("home_department_code"),
        strip_text("client_code").alias("client_code"),
        strip_text("position_status").alias("position_status"),
    ).filter(F.col("associate_id").isNotNull())

    def nulls_first(c: str) -> list[Column]:
        return [F.col(c).isNotNull(), F.col(c)]

    key = F.struct(*nulls_first("home_department_code"), *nulls_first("client_code"), *nulls_first("position_status"))
    weekly = cleaned.groupBy("associate_id", "workbook_date").agg(F.min(key).alias("k")).select(
        "associate_id", "workbook_date",
        F.col("k").getField("home_department_code").alias("home_department_code"),
        F.col("k").getField("client_code").alias("client_code"),
        F.col("k").getField("position_status").alias("position_status"),
    )
    w = Window.partitionBy("associate_id").orderBy("workbook_date")
    values = ("home_department_code", "client_code", "position_status")
    same = None
    for c in values:
        eq = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = eq if same is None else same & eq
    starts = weekly.withColumn("is_start", F.when(F.lag("workbook_date").over(w).isNull(), True).otherwise(~same))
    versions = starts.filter("is_start").select("associate_id", F.col("workbook_date").alias("valid_from"), *values)
    wv = Window.partitionBy("associate_id").orderBy("valid_from")
    return versions.withColumn("valid_to", F.lead("valid_from").over(wv)).select(
        "associate_id", "valid_from", "valid_to", *values, F.col("valid_to").isNull().alias("is_current"))


# --------------------------------------------------------------------------- weekly load

class RosterValidationError(ValueError):
    pass


def validate_week(history: DataFrame) -> dict[str, int]:
    """Checks before a week is written, in one aggregation pass over the cleaned rows.

    Fails when a non-NULL department code is not six characters; returns the NULL counts of
    ``file_number``, ``associate_id`` and ``snapshot_date``, which only warrant a warning.
    """
    row = history.agg(
        F.count_if(F.col("home_department_code").isNotNull() & (F.length("home_department_code") != 6)).alias("bad_codes"),
        F.count_if(F.col("file_number").isNull()).alias("file_number"),
        F.count_if(F.col("associate_id").isNull()).alias("associate_id"),
        F.count_if(F.col("snapshot_date").isNull()).alias("snapshot_date"),
    ).first()
    if row["bad_codes"]:
        raise RosterValidationError(f"{row['bad_codes']} records have a department code that is not 6 characters")
    nulls = {k: int(row[k]) for k in ("file_number", "associate_id", "snapshot_date")}
    if any(nulls.values()):
        log.warning("NULL values in required columns: %s", {k: v for k, v in nulls.items() if v})
    return nulls


def weekly_roster_load(
    spark: SparkSession,
    raw: DataFrame,
    database: str,
    snapshot: date | None = None,
    force: bool = False,
    created_at: datetime | None = None,
) -> DataFrame:
    """Load one roster week into ``<database>.roster_history`` and its headcount into
    ``<database>.active_headcount``; return that week's headcount rows.

    Steps: require the seven roster headers and a Monday; clean; validate codes and warn on NULLs; skip
    a week already present unless ``force``; replace the week's history partition, then the
    week's headcount partition. Both tables are partitioned by ``snapshot_date``.
    """
    from staffline.sinks.tables import count_partition, replace_partitions

    require_columns(raw, REQUIRED_COLUMNS, "roster")
    if snapshot is None:
        snapshot = latest_value(raw, "workbook_date")
    if snapshot.weekday() != 0:
        raise RosterValidationError(f"roster weeks start on a Monday, not on {snapshot:%A %Y-%m-%d}")
    history_table, headcount_table = f"{database}.roster_history", f"{database}.active_headcount"
    existing = {
        "history": count_partition(spark, history_table, "snapshot_date", str(snapshot)),
        "headcount": count_partition(spark, headcount_table, "snapshot_date", str(snapshot)),
    }
    stamp = created_at or datetime.combine(snapshot, datetime.min.time())
    if existing["history"] and not force:
        log.warning("snapshot %s already loaded (%s)", snapshot, existing)
        if not existing["headcount"]:  # the load stopped between its two writes
            _write_headcount(spark, history_table, headcount_table, snapshot, stamp)
        return spark.table(headcount_table).filter(F.col("snapshot_date") == F.lit(snapshot)).select(
            "snapshot_date", "report_date", "department_number", "active_count", "created_at")

    week = clean_roster(raw.filter(F.col("workbook_date") == F.lit(snapshot)))
    validate_week(week)
    replace_partitions(week.select(*ROSTER_TEXT_COLUMNS, "snapshot_date"), history_table, ["snapshot_date"])
    _write_headcount(spark, history_table, headcount_table, snapshot, stamp)
    return spark.table(headcount_table).filter(F.col("snapshot_date") == F.lit(snapshot)).select(
        "snapshot_date", "report_date", "department_number", "active_count", "created_at")


def _write_headcount(spark: SparkSession, history_table: str, headcount_table: str, snapshot: date, stamp: datetime) -> None:
    """Replace one week's headcount by that of its history; a week without active workers has none."""
    from staffline.sinks.tables import drop_partitions, replace_partitions

    loaded = spark.table(history_table).filter(F.col("snapshot_date") == F.lit(snapshot))
    counts = active_headcount(loaded, created_at=stamp).select(
        "report_date", "department_number", "active_count", "created_at", "snapshot_date")
    replace_partitions(counts, headcount_table, ["snapshot_date"])
    if counts.isEmpty():
        drop_partitions(spark, headcount_table, "snapshot_date", [str(snapshot)])


def delete_roster_snapshot(spark: SparkSession, database: str, snapshot: date) -> DataFrame:
    """Remove one week from headcount (``silver``) and history (``bronze``); return the rows each lost.

    The headcount goes first, so a stop in between leaves history to delete again, not figures without rows.
    """
    from staffline.sinks.tables import count_partition, drop_partitions

    lost = []
    for layer, table in (("silver", f"{database}.active_headcount"), ("bronze", f"{database}.roster_history")):
        lost.append((layer, snapshot, count_partition(spark, table, "snapshot_date", str(snapshot))))
        if lost[-1][2]:
            drop_partitions(spark, table, "snapshot_date", [str(snapshot)])
    return spark.createDataFrame(lost, "layer string, snapshot_date date, rows_deleted bigint")


def load_roster_workbooks(spark: SparkSession, files: DataFrame, database: str, force: bool = False) -> DataFrame:
    """Load mailed workbooks (file_name, snapshot_date, content in base64) into history and headcount.

    Files that can't be read, are not dated on a Monday or lack a required header go to
    ``<database>.rejected_workbooks`` with the reason. Weeks already in ``roster_history`` are skipped unless
    ``force``; a week whose earlier load stopped before its headcount gets it now. Returns the headcount of
    all weeks in the accepted files.
    """
    from staffline.sinks.tables import append_rows, drop_partitions, partition_values, replace_partitions
    from staffline.sources.workbooks import decode_workbooks
    from staffline.workspace import spooled

    history_table, headcount_table = f"{database}.roster_history", f"{database}.active_headcount"
    dated = files.select(F.col("file_name").alias("source_file"), "snapshot_date")
    on_monday = F.coalesce(is_monday("snapshot_date"), F.lit(False))
    books = files.filter(on_monday).repartition("file_name").select(
        F.col("file_name").alias("source_file"), F.try_to_binary("content", F.lit("base64")).alias("content"))
    cells = spooled(decode_workbooks(books, list(RAW_HEADER_TO_COLUMN), REQUIRED_RAW_HEADERS).join(dated, "source_file"), "workbooks")
    append_rows(cells.filter("problem IS NOT NULL").select("source_file", "snapshot_date", "problem").unionByName(
        dated.filter(~on_monday).withColumn("problem", F.lit("not dated on a Monday"))), f"{database}.rejected_workbooks")

    accepted = cells.filter("problem IS NULL")
    weeks = {str(r[0]) for r in accepted.select("snapshot_date").distinct().collect()}  # as few as the calendar has
    new = weeks if force else weeks - set(partition_values(spark, history_table, "snapshot_date"))
    history = clean_roster(rename_raw_headers(accepted), "snapshot_date").filter(F.col("snapshot_date").isin(_dates(new)))
    replace_partitions(history.select(*ROSTER_TEXT_COLUMNS, "snapshot_date"), history_table, ["snapshot_date"])

    pending = new | (weeks - set(partition_values(spark, headcount_table, "snapshot_date")))
    counts = active_headcount(spark.table(history_table).filter(F.col("snapshot_date").isin(_dates(pending)))).select(
        "report_date", "department_number", "active_count", "created_at", "snapshot_date")
    replace_partitions(counts, headcount_table, ["snapshot_date"])
    counted = {str(r[0]) for r in counts.select("snapshot_date").distinct().collect()}
    drop_partitions(spark, headcount_table, "snapshot_date", pending - counted)
    return spark.table(headcount_table).filter(F.col("snapshot_date").isin(_dates(weeks))).select(
        "snapshot_date", "report_date", "department_number", "active_count")


def _dates(texts: Iterable[str]) -> list[date]:
    return [date.fromisoformat(t) for t in sorted(texts)]


# --------------------------------------------------------------------------- jobs over a table folder

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "roster_rows")


def run_clean_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_roster(_raw(spark, data_dir))


def run_active_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_headcount(clean_roster(_raw(spark, data_dir)))


def run_headcount_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return headcount_trend(clean_roster(_raw(spark, data_dir)))


def run_headcount_by_firm(spark: SparkSession, data_dir: str) -> DataFrame:
    return headcount_by_firm(clean_roster(_raw(spark, data_dir)), read_table(spark, data_dir, "departments"),
                             read_table(spark, data_dir, "firms"))


def run_department_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return department_turnover(clean_roster(_raw(spark, data_dir)))


def run_current_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_tenure(clean_roster(_raw(spark, data_dir)))


def run_worker_tenure_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return worker_tenure_days(clean_roster(_raw(spark, data_dir)))


def run_roster_week_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return roster_week_calendar(read_table(spark, data_dir, "roster_rows", ["workbook_date"]))


def run_roster_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return roster_null_counts(read_table(spark, data_dir, "roster_rows", ["workbook_date", "file_number", "associate_id"]))


def run_snapshot_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_row_counts(read_table(spark, data_dir, "roster_rows", ["workbook_date", "associate_id"]))


def run_roster_week_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return roster_week_changes(read_table(spark, data_dir, "roster_rows", ["workbook_date", "associate_id"]))


def run_worker_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["workbook_date", "associate_id", "home_department_code", "client_code", "position_status"]
    return worker_history_scd2(read_table(spark, data_dir, "roster_rows", cols))


def run_weekly_roster_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest roster week into a fresh run database and return its headcount."""
    from staffline.workspace import run_database

    return weekly_roster_load(spark, _raw(spark, data_dir), run_database(spark, "roster"))


def run_load_roster_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all workbooks into a fresh run database and return the headcount."""
    from staffline.workspace import run_database

    return load_roster_workbooks(spark, read_table(spark, data_dir, "roster_workbooks"), run_database(spark, "workbooks"))


def run_delete_roster_snapshot(spark: SparkSession, data_dir: str, snapshot: date | None = None) -> DataFrame:
    """Load every roster week into a fresh run database, then delete one, by default the latest."""
    from staffline.sinks.tables import replace_partitions
    from staffline.workspace import run_database

    database, raw = run_database(spark, "roster_delete"), _raw(spark, data_dir)
    replace_partitions(clean_roster(raw).select(*ROSTER_TEXT_COLUMNS, "snapshot_date"), f"{database}.roster_history", ["snapshot_date"])
    replace_partitions(active_headcount(spark.table(f"{database}.roster_history")), f"{database}.active_headcount", ["snapshot_date"])
    return delete_roster_snapshot(spark, database, snapshot or latest_value(raw, "workbook_date"))


# --------------------------------------------------------------------------- reference SQL (DuckDB)
# The same results stated in SQL over tables registered under their own names; the tests
# compare each job with its statement.

_SQL_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _sql_strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_SQL_SPACE}+|{_SQL_SPACE}+$', '', 'g')"


def _sql_date(c: str) -> str:
    s = _sql_strip(c)
    return (f"CAST(COALESCE(try_strptime({s}, '%Y-%m-%d'), try_strptime({s}, '%Y-%m-%d %H:%M:%S'), "
            f"try_strptime({s}, '%m/%d/%Y')) AS DATE)")


def _sql_integral(c: str) -> str:
    d = f"TRY_CAST({_sql_strip(c)} AS DECIMAL(38,9))"
    return f"CASE WHEN {d} = floor({d}) THEN CAST({d} AS BIGINT) END"


def _sql_pad(c: str) -> str:
    s = _sql_strip(c)
    return (f"CASE WHEN ({s} LIKE '-%' OR {s} LIKE '+%') AND length({s}) < 6 "
            f"THEN left({s}, 1) || lpad(substr({s}, 2), 5, '0') ELSE lpad({s}, 6, '0') END")


def _sql_clean_column(name: str) -> str:
    if name in DATE_COLUMNS:
        return f"{_sql_date(name)} AS {name}"
    if name in ID_COLUMNS:
        return f"{_sql_integral(name)} AS {name}"
    if name == "home_department_code":
        return f"{_sql_pad(name)} AS {name}"
    return f"{_sql_strip(name)} AS {name}"


CLEAN_ROSTER_SQL = (
    "SELECT workbook_date AS snapshot_date, "
    + ", ".join(_sql_clean_column(c) for c in ROSTER_TEXT_COLUMNS)
    + " FROM roster_rows"
)

_SQL_ACTIVE = """
    position_status = 'Active' AND file_number IS NOT NULL AND client_code IS NOT NULL
    AND client_code NOT IN ('01100') AND COALESCE(rehire_date, hire_date) < snapshot_date
"""

ACTIVE_HEADCOUNT_SQL = f"""
WITH history AS ({CLEAN_ROSTER_SQL})
SELECT snapshot_date, snapshot_date - 7 AS report_date, home_department_code AS department_number,
       COUNT(DISTINCT associate_id) AS active_count, CAST(snapshot_date AS TIMESTAMP) AS created_at
FROM history
WHERE {_SQL_ACTIVE} AND home_department_code IS NOT NULL
GROUP BY snapshot_date, home_department_code, home_department_description
"""

WEEKLY_ROSTER_LOAD_SQL = f"""
WITH history AS ({CLEAN_ROSTER_SQL}),
     week AS (SELECT * FROM history WHERE snapshot_date = (SELECT max(workbook_date) FROM roster_rows))
SELECT snapshot_date, snapshot_date - 7 AS report_date, home_department_code AS department_number,
       COUNT(DISTINCT associate_id) AS active_count, CAST(snapshot_date AS TIMESTAMP) AS created_at
FROM week
WHERE {_SQL_ACTIVE} AND home_department_code IS NOT NULL
GROUP BY snapshot_date, home_department_code, home_department_description
"""

HEADCOUNT_TREND_SQL = f"""
WITH history AS ({CLEAN_ROSTER_SQL}),
     counts AS (
        SELECT home_department_code AS department_number, snapshot_date, COUNT(DISTINCT associate_id) AS n
        FROM history WHERE {_SQL_ACTIVE} AND home_department_code IS NOT NULL
        GROUP BY home_department_code, home_department_description, snapshot_date),
     per_dept AS (SELECT department_number, snapshot_date, SUM(n) AS n FROM counts GROUP BY 1, 2),
     weeks AS (SELECT DISTINCT workbook_date AS snapshot_date FROM roster_rows),
     depts AS (SELECT DISTINCT department_number FROM per_dept),
     grid AS (
        SELECT d.department_number, w.snapshot_date, CAST(COALESCE(p.n, 0) AS BIGINT) AS active_count
        FROM depts d CROSS JOIN weeks w
        LEFT JOIN per_dept p ON p.department_number = d.department_number AND p.snapshot_date = w.snapshot_date)
SELECT department_number, snapshot_date, active_count,
       active_count - LAG(active_count) OVER (PARTITION BY department_number ORDER BY snapshot_date) AS change
FROM grid
"""

CURRENT_TENURE_SQL = f"""
WITH history AS ({CLEAN_ROSTER_SQL})
SELECT *, COALESCE(rehire_date, hire_date) AS calc_hire_date,
       COALESCE(termination_date, previous_termination_date) AS calc_termination_date,
       snapshot_date - 7 AS report_date
FROM history WHERE snapshot_date = (SELECT max(snapshot_date) FROM history)
"""

WORKER_TENURE_DAYS_SQL = f"""
WITH history AS ({CLEAN_ROSTER_SQL}),
     latest AS (SELECT * FROM history WHERE snapshot_date = (SELECT max(snapshot_date) FROM history))
SELECT DISTINCT associate_id, payroll_name, COALESCE(rehire_date, hire_date) AS calc_hire_date,
       COALESCE(termination_date, snapshot_date) AS calc_termination_date,
       CAST(date_diff('day', COALESCE(rehire_date, hire_date), COALESCE(termination_date, snapshot_date)) AS INTEGER)
         AS tenure_days,
       termination_date IS NULL AS is_active
FROM latest
"""

ROSTER_WEEK_CALENDAR_SQL = """
WITH d AS (SELECT DISTINCT workbook_date FROM roster_rows),
     c AS (SELECT workbook_date, CAST(date_trunc('week', workbook_date) AS DATE) AS snapshot_monday FROM d)
SELECT workbook_date, snapshot_monday, snapshot_monday - 7 AS report_date,
       workbook_date + CAST((8 - isodow(workbook_date)) % 7 AS INTEGER) AS next_monday,
       isodow(workbook_date) = 1 AS is_monday,
       'Week of ' || strftime(snapshot_monday - 7, '%Y-%m-%d') || ' through ' || strftime(snapshot_monday - 1, '%Y-%m-%d')
         || ' (reported ' || strftime(snapshot_monday, '%Y-%m-%d') || ')' AS period_label,
       CASE WHEN isodow(workbook_date) <> 1 THEN 'snapshot not Monday'
            WHEN isodow(workbook_date - 7) <> 1 THEN 'report not Monday'
            ELSE 'ok' END AS pair_check
FROM c
"""

ROSTER_NULL_COUNTS_SQL = f"""
SELECT workbook_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE NULLIF({_sql_strip('file_number')}, '') IS NULL) AS null_file_number,
       COUNT(*) FILTER (WHERE NULLIF({_sql_strip('associate_id')}, '') IS NULL) AS null_associate_id
FROM roster_rows GROUP BY workbook_date
"""

SNAPSHOT_ROW_COUNTS_SQL = f"""
SELECT workbook_date, COUNT(*) AS rows, COUNT(DISTINCT {_sql_strip('associate_id')}) AS distinct_workers
FROM roster_rows GROUP BY workbook_date
"""

ROSTER_WEEK_CHANGES_SQL = f"""
WITH present AS (
        SELECT DISTINCT workbook_date, {_sql_strip('associate_id')} AS associate_id FROM roster_rows
        WHERE associate_id IS NOT NULL),
     weeks AS (SELECT workbook_date, LAG(workbook_date) OVER (ORDER BY workbook_date) AS prev_week
               FROM (SELECT DISTINCT workbook_date FROM roster_rows))
SELECT w.workbook_date, p.associate_id, 'joined' AS change
FROM weeks w JOIN present p ON p.workbook_date = w.workbook_date
WHERE w.prev_week IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM present q WHERE q.workbook_date = w.prev_week AND q.associate_id = p.associate_id)
UNION ALL
SELECT w.workbook_date, p.associate_id, 'left' AS change
FROM weeks w JOIN present p ON p.workbook_date = w.prev_week
WHERE NOT EXISTS (SELECT 1 FROM present q WHERE q.workbook_date = w.workbook_date AND q.associate_id = p.associate_id)
"""

WORKER_HISTORY_SCD2_SQL = f"""
WITH cleaned AS (
        SELECT workbook_date, {_sql_strip('associate_id')} AS associate_id, {_sql_pad('home_department_code')} AS dept,
               {_sql_strip('client_code')} AS client_code, {_sql_strip('position_status')} AS position_status
        FROM roster_rows WHERE associate_id IS NOT NULL),
     weekly AS (
        SELECT * FROM (
            SELECT *, ROW_NUMBER() OVER (PARTITION BY associate_id, workbook_date
                                         ORDER BY dept NULLS FIRST, client_code NULLS FIRST, position_status NULLS FIRST) AS rn
            FROM cleaned) WHERE rn = 1),
     marked AS (
        SELECT *, LAG(workbook_date) OVER w IS NULL
                  OR (dept IS DISTINCT FROM LAG(dept) OVER w)
                  OR (client_code IS DISTINCT FROM LAG(client_code) OVER w)
                  OR (position_status IS DISTINCT FROM LAG(position_status) OVER w) AS is_start
        FROM weekly WINDOW w AS (PARTITION BY associate_id ORDER BY workbook_date)),
     versions AS (SELECT associate_id, workbook_date AS valid_from, dept, client_code, position_status
                  FROM marked WHERE is_start)
SELECT associate_id, valid_from, LEAD(valid_from) OVER (PARTITION BY associate_id ORDER BY valid_from) AS valid_to,
       dept AS home_department_code, client_code, position_status,
       LEAD(valid_from) OVER (PARTITION BY associate_id ORDER BY valid_from) IS NULL AS is_current
FROM versions
"""

HEADCOUNT_BY_FIRM_SQL = f"""
WITH history AS ({CLEAN_ROSTER_SQL}),
     depts AS (SELECT DISTINCT code, firm_id FROM departments),
     counts AS (
        SELECT h.snapshot_date, d.firm_id, COUNT(DISTINCT h.associate_id) AS active_count
        FROM history h LEFT JOIN depts d ON d.code = h.home_department_code
        WHERE {_SQL_ACTIVE}
        GROUP BY h.snapshot_date, d.firm_id)
SELECT c.snapshot_date, c.snapshot_date - 7 AS report_date, c.firm_id, f.name AS firm_name, c.active_count
FROM counts c LEFT JOIN firms f ON f.firm_id = c.firm_id
"""

DEPARTMENT_TURNOVER_SQL = f"""
WITH history AS ({CLEAN_ROSTER_SQL}),
     active AS (SELECT * FROM history WHERE {_SQL_ACTIVE} AND associate_id IS NOT NULL),
     in_dept AS (SELECT DISTINCT snapshot_date, home_department_code AS department_number, associate_id
                 FROM active WHERE home_department_code IS NOT NULL),
     still AS (SELECT DISTINCT snapshot_date, associate_id FROM active),
     weeks AS (SELECT snapshot_date AS prev_week, LEAD(snapshot_date) OVER (ORDER BY snapshot_date) AS week
               FROM (SELECT DISTINCT snapshot_date FROM history))
SELECT d.department_number, w.week, COUNT(*) AS prior_active, COUNT(*) FILTER (WHERE s.associate_id IS NULL) AS leavers,
       COUNT(*) FILTER (WHERE s.associate_id IS NULL) / COUNT(*) AS turnover_rate
FROM in_dept d JOIN weeks w ON w.prev_week = d.snapshot_date
LEFT JOIN still s ON s.snapshot_date = w.week AND s.associate_id = d.associate_id
WHERE w.week IS NOT NULL
GROUP BY d.department_number, w.week
"""

DELETE_ROSTER_SNAPSHOT_SQL = f"""
WITH last AS (SELECT max(workbook_date) AS week FROM roster_rows)
SELECT 'bronze' AS layer, week AS snapshot_date, (SELECT COUNT(*) FROM roster_rows WHERE workbook_date = week) AS rows_deleted FROM last
UNION ALL
SELECT 'silver', week, (SELECT COUNT(*) FROM ({ACTIVE_HEADCOUNT_SQL}) WHERE snapshot_date = week) FROM last
"""
