"""Partitioned catalog tables: append, replace partitions, drop partitions, count a partition."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def _aligned(df: DataFrame, spark: SparkSession, table: str) -> DataFrame:
    """Order and type columns as the target table has them; an absent column becomes NULL."""
    target = spark.table(table).schema
    unknown = [c for c in df.columns if c not in target.fieldNames()]
    if unknown:
        raise ValueError(f"columns not in {table}: {unknown}")
    return df.select(*[
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in target
    ])


def _by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Bring each table partition's rows together, so its files follow its size and not the number of tasks.

    Adaptive execution splits partitions too large for one task.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def append_rows(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> int:
    """Append by column name and return how many rows the table gained.

    The table is counted before and after, which reads no columns. An ``Observation`` would count on the way,
    but a session that has used one can no longer run Spark ML models.
    """
    spark = df.sparkSession
    before = 0
    if table_exists(spark, table):
        before = spark.table(table).count()
        _aligned(df, spark, table).write.insertInto(table, overwrite=False)
    else:
        _by_partition(df, partition_by).write.mode("append").partitionBy(*partition_by).saveAsTable(table)
    return spark.table(table).count() - before


def replace_partitions(df: DataFrame, table: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``; other partitions stay as they are."""
    spark = df.sparkSession
    if not table_exists(spark, table):
        _by_partition(df, partition_by).write.mode("overwrite").partitionBy(*partition_by).saveAsTable(table)
        return
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        _by_partition(_aligned(df, spark, table), partition_by).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, previous)


def overwrite_table(df: DataFrame, table: str) -> None:
    """Rebuild a whole table from its query."""
    df.write.mode("overwrite").saveAsTable(table)


def partition_values(spark: SparkSession, table: str, column: str) -> list[str]:
    """Values of one partition column, read from the catalog rather than the data."""
    if not table_exists(spark, table):
        return []
    values = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        for part in row[0].split("/"):
            key, _, value = part.partition("=")
            if key == column:
                values.append(value)
    return values


def drop_partitions(spark: SparkSession, table: str, column: str, values: Iterable[str]) -> int:
    """Drop the listed partitions (files included, as the tables are managed)."""
    n = 0
    for value in values:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({column} = '{value}')")
        n += 1
    return n


def count_partition(spark: SparkSession, table: str, column: str, value: str) -> int:
    """Rows in one partition; 0 when the table or the partition does not exist."""
    if not table_exists(spark, table):
        return 0
    return spark.table(table).filter(F.col(column) == F.lit(value).cast(spark.table(table).schema[column].dataType)).count()
