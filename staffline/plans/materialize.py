"""Materialised order models: a typed seed, a table kept incrementally by date, and a full
aggregate published only after its audit passes.

The incremental table is a managed catalog table partitioned by ``event_date``. A run over
``[start, end]`` overwrites exactly the partitions of that range that have rows and drops
the range's partitions that the rerun left empty; dates outside the range are untouched.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.operators.quality import AuditFailure, check_grain, negative_item_rows
from staffline.sinks.tables import drop_partitions, overwrite_table, partition_values, replace_partitions
from staffline.sources.exports import read_typed
from staffline.sources.tables import table_path

log = logging.getLogger(__name__)

# Declared schema of the order seed.
ORDER_SEED_SCHEMA = "id bigint, item_id bigint, event_date date"


def read_order_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seed with its declared column types; a column of another type fails the read."""
    return read_typed(spark, table_path(data_dir, "item_orders"), ORDER_SEED_SCHEMA)


def in_range(df: DataFrame, start: date | None, end: date | None, column: str = "event_date") -> DataFrame:
    """Rows with ``column`` between ``start`` and ``end``, both included; open ends allowed."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(end))
    return df.filter(cond)


def materialize_time_range(seed: DataFrame, table: str, start: date, end: date) -> DataFrame:
    """Recompute ``[start, end]`` of the incremental table from the seed.

    Returns the table's rows in the range after the run.
    """
    spark = seed.sparkSession
    rows = in_range(seed, start, end).select("id", "item_id", "event_date")
    present = {str(r["event_date"]) for r in rows.select("event_date").distinct().collect()}
    before = [v for v in partition_values(spark, table, "event_date") if str(start) <= v <= str(end)]
    replace_partitions(rows, table, ["event_date"])
    emptied = [v for v in before if v not in present]
    if emptied:
        drop_partitions(spark, table, "event_date", emptied)
        log.info("dropped %d partitions emptied by the rerun of %s..%s", len(emptied), start, end)
    return in_range(spark.table(table), start, end)


def orders_per_item(rows: DataFrame) -> DataFrame:
    """Distinct non-NULL order ids per item id; a NULL item id is its own row."""
    return rows.groupBy("item_id").agg(F.count_distinct("id").alias("num_orders"))


def daily_orders_by_item(rows: DataFrame) -> DataFrame:
    """Per (day, item): distinct order ids and rows, repeats included."""
    return rows.groupBy("event_date", "item_id").agg(
        F.count_distinct("id").alias("orders"), F.count(F.lit(1)).alias("rows"))


def publish_orders_per_item(
    spark: SparkSession, seed: DataFrame, database: str, start: date | None = None, end: date | None = None,
    fail_on_audit: bool = True,
) -> DataFrame:
    """Seed -> incremental table over ``[start, end]`` -> audited full table of orders per item.

    The negative-item audit runs on the kept rows before publishing. When it finds rows the
    full table is not written; with ``fail_on_audit`` the run raises ``AuditFailure``, else
    it logs the failure and returns the unpublished model rows. ``start``/``end`` default to
    the seed's own date span.
    """
    if start is None or end is None:
        span = seed.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi")).first()
        start, end = start or span["lo"], end or span["hi"]
    incremental = f"{database}.incremental_orders"
    kept = materialize_time_range(seed, incremental, start, end)
    model = orders_per_item(kept)
    bad = negative_item_rows(kept).count()
    if bad:
        message = f"audit positive_item_ids failed: {bad} kept rows have item_id < 0; full table not published"
        if fail_on_audit:
            raise AuditFailure(message)
        log.error(message)
        return model
    full = f"{database}.orders_per_item"
    overwrite_table(model, full)
    return spark.table(full)


# --------------------------------------------------------------------------- jobs over a table folder

def run_audit_item_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return negative_item_rows(read_order_seed(spark, data_dir))


def run_check_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_grain(read_order_seed(spark, data_dir), ["id"])


def run_daily_orders_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_orders_by_item(read_order_seed(spark, data_dir))


def run_materialize_time_range(spark: SparkSession, data_dir: str, start: date | None = None, end: date | None = None) -> DataFrame:
    """Load the whole seed into a fresh incremental table, then rerun ``[start, end]``.

    Without a range the rerun covers the seed's whole span, i.e. a full backfill.
    """
    from staffline.workspace import run_database

    seed = read_order_seed(spark, data_dir)
    db = run_database(spark, "orders")
    table = f"{db}.incremental_orders"
    span = seed.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi")).first()
    materialize_time_range(seed, table, span["lo"], span["hi"])
    return materialize_time_range(seed, table, start or span["lo"], end or span["hi"])


def run_orders_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish orders per item into a fresh run database.

    The seed holds negative item ids, so the audit blocks publishing; the run logs that and
    returns the audited model rows rather than raising.
    """
    from staffline.workspace import run_database

    return publish_orders_per_item(spark, read_order_seed(spark, data_dir), run_database(spark, "orders"),
                                   fail_on_audit=False)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

AUDIT_ITEM_ORDERS_SQL = "SELECT id, item_id, event_date FROM item_orders WHERE item_id < 0"
CHECK_GRAIN_SQL = "SELECT id, COUNT(*) AS rows FROM item_orders GROUP BY id HAVING COUNT(*) > 1"
DAILY_ORDERS_BY_ITEM_SQL = """
SELECT event_date, item_id, COUNT(DISTINCT id) AS orders, COUNT(*) AS rows FROM item_orders GROUP BY event_date, item_id
"""
ORDERS_PER_ITEM_SQL = "SELECT item_id, COUNT(DISTINCT id) AS num_orders FROM item_orders GROUP BY item_id"
MATERIALIZE_TIME_RANGE_SQL = "SELECT id, item_id, event_date FROM item_orders"
