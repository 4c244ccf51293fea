"""Top-1 and medians per key without windows over whole groups.

The earliest row per key is found with a ``min`` over a struct whose leading fields are the
ordering keys. It aggregates partially on the map side, so a hot key costs one small
partial result per task instead of a sort of all its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_struct(order: Sequence[tuple[str, bool]], values: Sequence[str] = ()) -> Column:
    """Struct that sorts like ``ORDER BY`` the given columns.

    ``order`` lists (column, nulls_last); a nulls-last column is preceded by its NULL flag.
    Value columns ride along after the ordering fields.
    """
    fields: list[Column] = []
    for i, (name, nulls_last) in enumerate(order):
        if nulls_last:
            fields.append(F.col(name).isNull().alias(f"_n{i}"))
        fields.append(F.col(name).alias(f"_o{i}"))
    for name in values:
        fields.append(F.col(name).alias(f"_v_{name}"))
    return F.struct(*fields)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]], values: Sequence[str] = (),
) -> DataFrame:
    """One row per key: the ordering and value columns of the first row under ``order``."""
    picked = df.groupBy(*keys).agg(F.min(order_struct(order, values)).alias("_first"))
    out = [F.col(k) for k in keys]
    for i, (name, _) in enumerate(order):
        out.append(F.col("_first").getField(f"_o{i}").alias(name))
    for name in values:
        if name not in {n for n, _ in order}:
            out.append(F.col("_first").getField(f"_v_{name}").alias(name))
    return picked.select(*out)


def conditional_first(condition: Column, order: Sequence[tuple[str, bool]], values: Sequence[str] = ()) -> Column:
    """Aggregate expression: the first row under ``order`` among rows meeting ``condition``.

    Several of these in one ``agg`` pick firsts for several event types in a single pass.
    """
    return F.min(F.when(condition, order_struct(order, values)))


def exact_medians(df: DataFrame, keys: Sequence[str], value: str, width: int) -> DataFrame:
    """Exact median of an integer column per group, as (keys, median); NULL values don't count.

    Values are first counted in ranges of ``width``. Only the ranges that hold a middle value are then
    counted value by value, so even a group with most of the rows never meets in one task.
    """
    keys = list(keys)
    ranged = df.filter(F.col(value).isNotNull()).withColumn("_range", F.floor(F.col(value) / width))
    group, upto = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy("_range")
    ranges = ranged.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        *keys, "_range", "_n", F.sum("_n").over(upto).alias("_end"), F.sum("_n").over(group).alias("_all"))
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1  # places of the middle values
    start = F.col("_end") - F.col("_n")
    middle = ranges.filter((start < high) & (F.col("_end") >= low)).select(
        *[F.col(k).alias(f"_{k}") for k in keys], F.col("_range").alias("_at"), start.alias("_start"), "_all")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    values = ranged.join(middle, [*same, F.col("_range") == F.col("_at")]).groupBy(*keys, "_at", "_start", "_all", value).agg(
        F.count(F.lit(1)).alias("_n"))
    last = F.col("_start") + F.sum("_n").over(Window.partitionBy(*keys, "_at").orderBy(value))
    found = values.withColumn("_last", last).withColumn("_first", F.col("_last") - F.col("_n") + 1)
    return found.groupBy(*keys).agg(((F.min(F.when(F.col("_last") >= low, F.col(value)))
                                      + F.max(F.when(F.col("_first") <= high, F.col(value)))) / 2).alias("median"))
