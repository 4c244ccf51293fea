"""Screening labels shared by the recruiting reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band thresholds: (label, chat score above, resume score above); scores at or above 0 are RED.
SCORE_BANDS: tuple[tuple[str, int, int], ...] = (("GREEN", 86, 81), ("YELLOW", 67, 57))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def score_band(chat: Column | str, resume: Column | str) -> Column:
    """GREEN, YELLOW, RED or NONE; the first matching band wins and NULL comparisons are false."""
    chat, resume = _col(chat), _col(resume)
    expr = None
    for label, chat_above, resume_above in SCORE_BANDS:
        cond = (chat > chat_above) | (resume > resume_above)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when((chat >= 0) | (resume >= 0), F.lit("RED")).otherwise(F.lit("NONE"))


def ai_method(use_ai_screen: Column | str) -> Column:
    """``MINNIE`` when the requisition uses AI screening, else ``NO AI`` (NULL included)."""
    return F.when(_col(use_ai_screen) == F.lit(True), F.lit("MINNIE")).otherwise(F.lit("NO AI"))


def pipeline_flag(requisition_key: Column | str, marker: str = "Pipeline") -> Column:
    """1 when the key contains the marker (case-sensitive), else 0; a NULL key gives 0."""
    return F.when(_col(requisition_key).contains(marker), F.lit(1)).otherwise(F.lit(0))


def viewed_before_score(first_view: Column | str, chat_at: Column | str, resume_at: Column | str) -> Column:
    """True only if the first view is strictly before the chat-score time (or resume time without one)."""
    return F.coalesce(_col(first_view) < F.coalesce(_col(chat_at), _col(resume_at)), F.lit(False))
