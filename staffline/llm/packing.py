"""Packing documents into padded batches with optimal length buckets.

A batch pads its documents to the bucket's length. The bucket lengths come from the histogram of all
document lengths: dynamic programming finds the boundaries with the least padding in total. Inside a
bucket, documents fill batches up to the token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.llm.common import WORD
from staffline.sources.tables import read_table
from staffline.workspace import spooled


def length_bin(length: Column) -> Column:
    """Round lengths up to a grid of at least 256 steps per doubling; up to 512 they stay exact.

    This bounds the histogram by a few thousand rows, however long the longest document is.
    """
    width = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(F.greatest(length, F.lit(1)))) - 8, F.lit(0)))
    return (F.ceil(length / width) * width).cast("long")


def bucket_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with the least total padding.

    ``lengths`` are distinct and ascending. ``best[j]`` is the least padded size of the first ``j``
    lengths; the last bucket covers ``i`` to ``j`` and pads all to the length at ``j``.
    """
    if not len(lengths):
        return []
    total = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    best = np.concatenate([[0.0], lengths * total[1:]])
    cuts = []
    for _ in range(min(buckets, len(lengths)) - 1):
        now, cut = np.zeros(len(best)), np.zeros(len(best), dtype=int)
        for j in range(1, len(best)):
            sizes = best[:j] + lengths[j - 1] * (total[j] - total[:j])
            cut[j] = int(sizes.argmin())
            now[j] = sizes[cut[j]]
        cuts.append(cut)
        best = now
    ends, j = [len(lengths)], len(lengths)
    for cut in reversed(cuts):
        j = cut[j]
        if j == 0:
            break
        ends.append(j)
    return [int(lengths[e - 1]) for e in sorted(ends)]


def pack(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", buckets: int = 12, token_budget: int = 16_384) -> DataFrame:
    """One row per document: id, n_tokens, bucket_length, batch_id, slot.

    Tokens are words. A batch holds as many documents as fit the budget once padded, at least one, so a
    document beyond the budget is a batch of its own and is never cut. All batches of a bucket are full
    but its last. NULL and empty texts have no tokens and sit in the shortest bucket. Repeated rows are
    packed as often as they occur. An empty table gives no rows.
    """
    sizes = spooled(docs.select(F.col(doc_id).alias("id"), F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("n_tokens")), "packing")
    histogram = sizes.groupBy(length_bin(F.col("n_tokens")).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.max("n_tokens").alias("longest")).orderBy("bin").collect()
    ends = bucket_lengths(np.array([r.longest for r in histogram]), np.array([r.n for r in histogram]), buckets) or [0]
    bucket = F.coalesce(*[F.when(F.col("n_tokens") <= e, F.lit(e)) for e in ends]).cast("long")
    # Documents are numbered through each bucket in shards: counts of the shards before give each its start.
    shards = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = sizes.withColumn("bucket_length", bucket).withColumn("shard", F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.lit(shards)))
    rows = spooled(rows, "packing")
    starts = rows.groupBy("bucket_length", "shard").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "start", F.sum("n").over(Window.partitionBy("bucket_length").orderBy("shard")) - F.col("n")).drop("n")
    nth = F.row_number().over(Window.partitionBy("bucket_length", "shard").orderBy("id")) - 1
    placed = rows.withColumn("nth", nth).join(starts, ["bucket_length", "shard"]).withColumn("place", F.col("start") + F.col("nth"))
    fits = F.greatest(F.floor(F.lit(token_budget) / F.greatest("bucket_length", F.lit(1))), F.lit(1))
    return placed.select(
        F.col("id").alias(doc_id), "n_tokens", "bucket_length",
        F.concat_ws("-", F.col("bucket_length"), F.floor(F.col("place") / fits)).alias("batch_id"), (F.col("place") % fits).alias("slot"))


def run_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack ``documents`` into padded batches."""
    return pack(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
