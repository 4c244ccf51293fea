"""Exact duplicate removal by tree-merging sorted runs of text digests.

Every input partition forms a run: one entry per distinct digest with the smallest id and the
number of rows. Runs then merge in rounds. In round ``i`` groups of ``fan_in`` neighbouring runs
exchange their entries, each member taking one slice of the digest range, so after the last
round every slice holds its digests from all partitions. A merge keeps the smallest id. Entries
only merge when SHA-256 and byte length both agree. A text copied into a third of all rows
therefore never puts more than ``fan_in`` entries per run into one task.

Smallest ids are picked with ``min`` over a struct, for which Spark aggregates by sorting, so each
partition holds a sorted run and each round is a multiway merge of such runs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.llm.common import SPACES
from staffline.sources.tables import read_table
from staffline.workspace import spooled


def normalised(text: Column) -> Column:
    """Text with each run of ASCII white space replaced by one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def merge_runs(entries: DataFrame, fan_in: int = 16) -> DataFrame:
    """Merge (id, digest, n_bytes) rows into one entry per text: digest, n_bytes, keep_id, group_size."""
    partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rounds = max(1, math.ceil(math.log(max(2, partitions), fan_in)))
    runs = entries.select(
        F.spark_partition_id().alias("run"), "digest", "n_bytes",
        # Rows without an id are kept only where no copy has one.
        F.struct(F.col("id").isNull().alias("no_id"), "id").alias("first"), F.lit(1).cast("long").alias("n"))
    for level in range(1, rounds + 1):
        width = fan_in ** level
        # The group's first run number plus the slice of the digest range that this member takes.
        place = F.floor(F.col("run") / width) * width + F.pmod(F.xxhash64("digest"), F.lit(width))
        runs = runs.withColumn("run", place if level < rounds else F.pmod(F.xxhash64("digest"), F.lit(width))).groupBy(
            "run", "digest", "n_bytes").agg(F.min("first").alias("first"), F.sum("n").alias("n"))
    return runs.select("digest", "n_bytes", F.col("first.id").alias("keep_id"), F.col("n").alias("group_size"))


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, keep_id, group_size, kept, text_sha256.

    Of equal normalised texts the smallest id stays. NULL and empty texts are equal to each other.
    Repeated rows with the same id and text all count in ``group_size`` and all carry ``kept``;
    ``drop_exact_duplicates`` then leaves one of them. An empty table gives no rows.
    """
    clean = normalised(F.col(text))
    entries = spooled(docs.select(
        F.col(doc_id).alias("id"), F.unhex(F.sha2(clean, 256)).alias("digest"),
        F.octet_length(clean).cast("long").alias("n_bytes")), "exact_dedup")
    groups = merge_runs(entries)
    # Both sides are shuffled for this join alone, so adaptive execution can split a hot digest.
    return entries.join(groups, ["digest", "n_bytes"]).select(
        F.col("id").alias(doc_id), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay, one row for each distinct normalised text, with all their columns."""
    kept = exact_duplicates(docs, doc_id, text).filter("kept").select(
        F.col(doc_id).alias("id"), F.unhex("text_sha256").alias("digest")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("row_id"),
                       F.unhex(F.sha2(normalised(F.col(text)), 256)).alias("row_digest"))
    same = F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_digest") == F.col("digest"))
    # Rows repeated with id and text meet in the join's partitions; one of them stays.
    nth = F.row_number().over(Window.partitionBy("row_id", "row_digest").orderBy("row_id"))
    return rows.join(kept, same, "left_semi").withColumn("nth", nth).filter("nth = 1").select("doc.*")


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among ``documents``."""
    return exact_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
