"""Distinct workers over any span of weeks, from stored bitmaps.

Distinct counts of single weeks cannot be added up, so a yearly count would read the roster again for
every week. Instead each department numbers its workers once, and every week stores which numbers were
active as bitmaps. A span's count is the number of bits in the union of its weeks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.plans.workforce import _SQL_ACTIVE, CLEAN_ROSTER_SQL, active_worker_filter, clean_roster
from staffline.sinks.tables import append_rows, partition_values, replace_partitions, table_exists
from staffline.sources.tables import read_table

DEPARTMENT = "department_number"


def number_workers(workers: DataFrame, known: DataFrame | None, slots: int = 64) -> DataFrame:
    """Number workers (department_number, associate_id) who have none yet, without gaps per department.

    New workers continue after the department's ``known`` numbers. Each is first placed in one of ``slots``
    by hash and counted there, so a large department is numbered by many tasks.
    """
    new, start = workers.distinct(), None
    if known is not None:
        new = new.join(known, [DEPARTMENT, "associate_id"], "left_anti")
        start = known.groupBy(DEPARTMENT).agg((F.max("number") + 1).alias("start"))
    new = new.withColumn("slot", F.pmod(F.xxhash64("associate_id"), F.lit(slots)))
    before = Window.partitionBy(DEPARTMENT).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = new.groupBy(DEPARTMENT, "slot").agg(F.count(F.lit(1)).alias("n")).select(
        DEPARTMENT, "slot", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    if start is not None:
        offsets = offsets.join(start, DEPARTMENT, "left").withColumn("offset", F.col("offset") + F.coalesce("start", F.lit(0)))
    place = F.row_number().over(Window.partitionBy(DEPARTMENT, "slot").orderBy("associate_id")) - 1
    return new.withColumn("place", place).join(offsets, [DEPARTMENT, "slot"]).select(
        DEPARTMENT, "associate_id", (F.col("offset") + F.col("place")).cast("long").alias("number"))


def store_active_workers(history: DataFrame, database: str, weeks: Sequence[date] | None = None) -> None:
    """Store who was active per week and department, for ``weeks`` or else those not stored yet.

    ``worker_numbers`` grows by new workers only; ``active_workers`` holds bitmaps of 32,768 numbers each and
    is partitioned by week; ``roster_weeks`` lists every week, also one in which nobody worked. The weeks
    go last, so a run that stops before is done again with the same result.
    """
    spark = history.sparkSession
    numbers, bitmaps, listed = f"{database}.worker_numbers", f"{database}.active_workers", f"{database}.roster_weeks"
    stored = set(partition_values(spark, listed, "snapshot_date"))
    new = weeks if weeks is not None else [r[0] for r in history.select("snapshot_date").distinct().collect()
                                           if r[0] is not None and str(r[0]) not in stored]  # as few as the calendar has
    if not new:
        return
    active = history.filter(F.col("snapshot_date").isin(list(new)) & active_worker_filter()
                            & F.col("home_department_code").isNotNull() & F.col("associate_id").isNotNull()).select(
        "snapshot_date", F.col("home_department_code").alias(DEPARTMENT), "associate_id")
    append_rows(number_workers(active.select(DEPARTMENT, "associate_id"), spark.table(numbers) if table_exists(spark, numbers) else None), numbers)
    built = active.join(spark.table(numbers), [DEPARTMENT, "associate_id"]).groupBy(
        DEPARTMENT, F.bitmap_bucket_number("number").alias("bucket"), "snapshot_date").agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("workers"))
    replace_partitions(built.select(DEPARTMENT, "bucket", "workers", "snapshot_date"), bitmaps, ["snapshot_date"])
    replace_partitions(spark.createDataFrame([(len(new), w) for w in new], "loaded_with int, snapshot_date date"), listed, ["snapshot_date"])


def rolling_workforce(spark: SparkSession, database: str, weeks: Sequence[int] = (4, 13, 52)) -> DataFrame:
    """Distinct workers per department over the last ``weeks`` weeks, for every stored roster week.

    Reads the stored bitmaps only. A span ends with its roster week and reaches back 7 x weeks days,
    the first of them excluded. Each window holds one row a week of one department's bitmaps.
    """
    stored = spark.table(f"{database}.active_workers")
    calendar = sorted(r[0] for r in spark.table(f"{database}.roster_weeks").select("snapshot_date").distinct().collect())
    asked = stored.select(DEPARTMENT, "bucket").distinct().select(
        DEPARTMENT, "bucket", F.lit(None).cast("binary").alias("workers"),
        F.explode(F.lit(calendar).cast("array<date>")).alias("snapshot_date"), F.lit(True).alias("asked"))
    rows = stored.withColumn("asked", F.lit(False)).unionByName(asked).withColumn("day", F.unix_date("snapshot_date"))
    order = Window.partitionBy(DEPARTMENT, "bucket").orderBy("day")
    spans = [F.bitmap_count(F.bitmap_or_agg("workers").over(order.rangeBetween(1 - 7 * n, 0))).alias(f"w{n}") for n in weeks]
    counts = rows.select(DEPARTMENT, "snapshot_date", "asked", *spans).filter("asked")
    each = F.explode(F.array(*[F.struct(F.lit(n).alias("weeks"), F.col(f"w{n}").alias("n")) for n in weeks]))
    return counts.select(DEPARTMENT, "snapshot_date", each.alias("s")).groupBy(DEPARTMENT, "snapshot_date", "s.weeks").agg(
        F.sum("s.n").alias("workers")).filter("workers > 0")


# --------------------------------------------------------------------------- jobs over a table folder

def run_rolling_workforce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every roster week in a fresh run database and count over a month, a quarter and a year."""
    from staffline.workspace import run_database

    database = run_database(spark, "rolling")
    store_active_workers(clean_roster(read_table(spark, data_dir, "roster_rows")), database)
    return rolling_workforce(spark, database)


# --------------------------------------------------------------------------- reference SQL (DuckDB)

ROLLING_WORKFORCE_SQL = f"""
WITH history AS ({CLEAN_ROSTER_SQL}),
     active AS (SELECT DISTINCT home_department_code AS department_number, snapshot_date AS worked, associate_id
                FROM history WHERE {_SQL_ACTIVE} AND home_department_code IS NOT NULL AND associate_id IS NOT NULL),
     ends AS (SELECT DISTINCT workbook_date AS snapshot_date, w.weeks FROM roster_rows, (VALUES (4), (13), (52)) w(weeks))
SELECT a.department_number, e.snapshot_date, e.weeks, COUNT(DISTINCT a.associate_id) AS workers
FROM ends e JOIN active a ON a.worked <= e.snapshot_date AND a.worked > e.snapshot_date - 7 * e.weeks
GROUP BY a.department_number, e.snapshot_date, e.weeks
"""
