"""Keyed changelog tables for streaming outputs.

Plain Parquet has no MERGE, and rewriting the rows a micro-batch changes in place means
rewriting whole files, so the cost of every batch would grow with the table. Instead each
micro-batch appends its changed rows under its own epoch partition, and readers take, per
key, the row of the highest epoch. A batch replayed after a failure has the same epoch id and
the same rows; it overwrites only its own partition, so the table stays the same.

Now and then a batch also writes a summary: the newest row of every key up to its epoch. Readers start
from the latest summary and skip all earlier epochs, so a read costs the table and a few batches however
long the stream has run. Epochs and summaries older than the latest summary are no longer read; the table's
owner may delete them.

Reading picks the newest row with ``max_by`` per key, which aggregates partially inside each
task, so a key updated in every batch costs one small partial result per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

EPOCH = "_epoch"
#: A folder that readers of the table's own partitions pass over.
SUMMARIES = "_summaries"


def append_changes(changed: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch's changed rows as partition ``epoch_id`` of the table at ``path``."""
    (changed.withColumn(EPOCH, F.lit(epoch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(EPOCH).parquet(path))


def summarise(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], epoch_id: int) -> None:
    """Write the newest row of every key up to ``epoch_id`` for readers to start from."""
    append_changes(read_latest(spark, path, schema, keys, epoch_id), f"{path}/{SUMMARIES}", epoch_id)


def keep_latest(changed: DataFrame, path: str, keys: Sequence[str], epoch_id: int, summary_every: int = 50) -> None:
    """Append a micro-batch, and after every ``summary_every`` epochs a summary."""
    append_changes(changed, path, epoch_id)
    if epoch_id and epoch_id % summary_every == 0:
        summarise(changed.sparkSession, path, changed.schema, keys, epoch_id)


def _stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    try:
        return spark.read.schema(StructType([*schema.fields, StructField(EPOCH, LongType())])).parquet(path)
    except AnalysisException:
        return None


def same_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition on ``keys``; NULL equals NULL, as when grouping."""
    return reduce(Column.__and__, [left[k].eqNullSafe(right[k]) for k in keys])


def read_latest(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], upto: int | None = None,
                among: DataFrame | None = None) -> DataFrame:
    """The newest row of every key, on request as of epoch ``upto``; an empty frame when nothing has been written yet.

    With ``among`` only keys that occur in that frame are looked up, and the rest of the table is not grouped.
    """
    log, summaries = _stored(spark, path, schema), _stored(spark, f"{path}/{SUMMARIES}", schema)
    if log is None:
        return spark.createDataFrame([], schema)
    known = F.lit(True) if upto is None else F.col(EPOCH) <= upto
    log = log.filter(known)
    start = None if summaries is None else summaries.filter(known).agg(F.max(EPOCH)).first()[0]
    if start is not None:
        log = log.filter(F.col(EPOCH) > start).unionByName(summaries.filter(F.col(EPOCH) == start))
    if among is not None:
        log = log.join(among, same_keys(log, among, keys), "left_semi")
    values = [f.name for f in schema.fields if f.name not in keys]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(EPOCH)).alias("_row"))
    return newest.select(*[F.col(k) for k in keys], *[F.col("_row").getField(v).alias(v) for v in values]).select(
        *schema.fieldNames())
