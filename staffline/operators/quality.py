"""Data-quality checks. Each returns a DataFrame of findings; callers decide whether to fail."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class AuditFailure(RuntimeError):
    """Raised when a blocking audit finds rows, before anything is published."""


def audit_rows(df: DataFrame, failing: Column) -> DataFrame:
    """Rows that fail an audit predicate; a NULL predicate passes."""
    return df.filter(F.coalesce(failing, F.lit(False)))


def negative_item_rows(df: DataFrame, column: str = "item_id") -> DataFrame:
    """Rows with a negative item id; zero and NULL pass."""
    return audit_rows(df, F.col(column) < 0)


def check_grain(df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Grain values held by more than one row (NULL is a value), with how many rows hold each."""
    return df.groupBy(*grain).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
