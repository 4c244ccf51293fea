"""Date parsing and the Monday-based weekly calendar used by roster loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts accepted in roster cells: ISO date, ISO date-time, US month/day/year.
ROSTER_DATE_FORMATS: tuple[str, ...] = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "M/d/yyyy")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c: Column | str, formats: Sequence[str] = ROSTER_DATE_FORMATS) -> Column:
    """Parse text with the first matching layout; anything else (serials, ``n/a``) is NULL."""
    c = _col(c)
    return F.coalesce(*[F.try_to_date(c, f) for f in formats])


def parse_integral(c: Column | str) -> Column:
    """Parse a number written as ``1001`` or ``1001.0`` into a bigint; fractions and junk give NULL."""
    num = _col(c).try_cast("decimal(38,9)")
    return F.when(num == F.floor(num), num.try_cast("bigint"))


def effective_hire(rehire: Column | str, hire: Column | str) -> Column:
    """Rehire date when present, else the original hire date."""
    return F.coalesce(_col(rehire), _col(hire))


def week_monday(c: Column | str) -> Column:
    """Monday of the week holding a date; weeks run Monday to Sunday."""
    return F.trunc(_col(c), "week")


def is_monday(c: Column | str) -> Column:
    return F.weekday(_col(c)) == 0


def next_monday(c: Column | str) -> Column:
    """The date itself when it is a Monday, else the following Monday."""
    return F.next_day(F.date_sub(_col(c), 1), "Mon")


def week_range(monday: Column | str) -> Column:
    """(start, end) of the Monday-to-Sunday week starting at ``monday``; any other day fails
    the query with an error naming the date. NULL stays NULL."""
    m = _col(monday)
    checked = F.when(m.isNull() | is_monday(m), m).otherwise(
        F.raise_error(F.concat(F.lit("not a Monday: "), m.cast("string"))).cast("date"))
    return F.when(checked.isNotNull(), F.struct(checked.alias("start"), F.date_add(checked, 6).alias("end")))


def report_date(snapshot: Column | str, days: int = 7) -> Column:
    """The reporting week starts seven days before the snapshot Monday."""
    return F.date_sub(_col(snapshot), days)


def period_label(snapshot: Column | str, report: Column | str) -> Column:
    """``Week of <report> through <its Sunday> (reported <snapshot>)``; ``report`` must be a Monday."""
    report = _col(report)
    fmt = "yyyy-MM-dd"
    return F.concat(
        F.lit("Week of "), F.date_format(report, fmt),
        F.lit(" through "), F.date_format(week_range(report)["end"], fmt),
        F.lit(" (reported "), F.date_format(_col(snapshot), fmt), F.lit(")"),
    )


def week_pair_check(snapshot: Column | str, report: Column | str) -> Column:
    """Name the first rule a (snapshot, report) pair breaks, or ``ok``.

    Rules in order: the snapshot is a Monday, the report date is a Monday, the report date is
    earlier, and the two are exactly seven days apart.
    """
    s, r = _col(snapshot), _col(report)
    return (
        F.when(~is_monday(s), F.lit("snapshot not Monday"))
        .when(~is_monday(r), F.lit("report not Monday"))
        .when(r >= s, F.lit("report not earlier"))
        .when(F.datediff(s, r) != 7, F.lit("not seven days apart"))
        .otherwise(F.lit("ok"))
    )


def year_floor(year: int) -> Column:
    """January 1 of ``year`` as a date literal; comparing against it reaches the Parquet scan."""
    return F.lit(f"{year:04d}-01-01").cast("date")


def days_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in fractional days for timestamps."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(86_400_000_000.0)
