"""Time-entry parsing and pricing expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffline.functions.text import strip_text

# Default rate card of the billing job: export category -> client, client -> hourly rate,
# client -> remaining budget. Callers pass their own mappings for other clients.
CATEGORY_TO_CLIENT: dict[str, str] = {
    "BILLABLE - NORTH": "NORTH",
    "BILLABLE - HARBOR": "HARBOR",
    "BILLABLE - PINE": "PINE",
    "BILLABLE - SUMMIT": "SUMMIT",
    "BILLABLE - DELTA": "DELTA",
}
CLIENT_RATES: dict[str, str] = {"NORTH": "175", "HARBOR": "150", "PINE": "112.50", "SUMMIT": "140", "DELTA": "160"}
CLIENT_BUDGETS: dict[str, str] = {"NORTH": "400000", "HARBOR": "1000000", "SUMMIT": "50000"}

RATE_TYPE = "decimal(10,2)"
MONEY_TYPE = "decimal(18,2)"

_INT_PART = r"^\s*[+-]?[0-9]+\s*$"
_PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_lookup(mapping: Mapping[str, str], key: Column | str, value_type: str = "string") -> Column:
    """Look a key up in a small literal map; a missing or NULL key gives NULL.

    A literal map stays inside the generated code, so no join or broadcast is needed.
    """
    if not mapping:
        return F.lit(None).cast(value_type)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v).cast(value_type)]
    return F.try_element_at(F.create_map(*pairs), _col(key))


def category_to_client(category: Column | str, mapping: Mapping[str, str] = CATEGORY_TO_CLIENT) -> Column:
    """Map an export category to its client; an unknown or NULL category passes through."""
    category = _col(category)
    return F.coalesce(map_lookup(mapping, category), category)


def export_work_date(start_text: Column | str) -> Column:
    """The ``M/d/yyyy`` date before the first comma of ``09/29/2025, 1:23:21 PM EDT``."""
    return F.try_to_date(F.substring_index(_col(start_text), ",", 1), "M/d/yyyy")


def month_label(date: Column | str) -> Column:
    return F.date_format(_col(date), "yyyy-MM")


def _duration_parts(text: Column | str):
    s = strip_text(text)
    parts = F.split(s, ":")
    hours_txt, minutes_txt = F.get(parts, 0), F.get(parts, 1)
    has_colon = s.contains(":")
    clock_ok = hours_txt.rlike(_INT_PART) & minutes_txt.rlike(_INT_PART)
    hours = F.trim(hours_txt).try_cast("bigint")
    minutes = F.trim(minutes_txt).try_cast("bigint")
    return s, has_colon, clock_ok & hours.isNotNull() & minutes.isNotNull(), hours, minutes


def duration_is_readable(text: Column | str) -> Column:
    """True when a duration is ``H:M[:S]`` with integer H and M, or a plain number."""
    s, has_colon, clock_ok, _, _ = _duration_parts(text)
    return (
        F.when(s.isNull() | (s == ""), F.lit(False))
        .when(has_colon, clock_ok)
        .otherwise(s.rlike(_PLAIN_NUMBER) & s.try_cast("double").isNotNull())
    )


def duration_to_hours(text: Column | str) -> Column:
    """Hours from a tracked-time text.

    ``H:M`` or ``H:M:S`` gives ``H + M/60`` rounded to 2 places (seconds ignored, minutes may
    exceed 59, ``-1:30`` is -0.5); text without a colon is taken as a number, unrounded; empty,
    NULL or unreadable text gives 0.
    """
    s, has_colon, clock_ok, hours, minutes = _duration_parts(text)
    clock = F.round(hours.cast("double") + minutes.cast("double") / F.lit(60.0), 2)
    plain = F.when(s.rlike(_PLAIN_NUMBER), s.try_cast("double"))
    value = F.when(s.isNull() | (s == ""), F.lit(0.0)).when(has_colon, F.when(clock_ok, clock)).otherwise(plain)
    return F.coalesce(value, F.lit(0.0))


def client_rate(client: Column | str, rates: Mapping[str, str] = CLIENT_RATES) -> Column:
    return map_lookup(rates, client, RATE_TYPE)


def client_budget(client: Column | str, budgets: Mapping[str, str] = CLIENT_BUDGETS) -> Column:
    return map_lookup(budgets, client, MONEY_TYPE)


def entry_amount(hours: Column | str, rate: Column | str) -> Column:
    """``hours x rate`` rounded half-even to cents per entry, in exact decimal arithmetic.

    NULL when there is no rate; summaries treat that as 0.
    """
    exact = _col(hours).try_cast("decimal(24,6)") * _col(rate)
    return F.bround(exact, 2).cast(MONEY_TYPE)


def months_left(remaining: Column | str, amount: Column | str) -> Column:
    """Remaining budget divided by this period's spend; NULL when nothing was spent."""
    amount = _col(amount)
    return F.when(amount > 0, _col(remaining).cast("double") / amount.cast("double"))
