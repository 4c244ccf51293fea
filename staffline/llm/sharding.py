"""Sharding by fixed virtual slots.

Records hash into thousands of slots that never change. A small versioned map says which shard each slot
belongs to, so growing or levelling a corpus edits the map and moves whole slots, while every other record
stays where it is. The map is made from the bytes in each slot: shards keep the slots that fit their equal
share, and the rest go, largest first, to the shard with the fewest bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from staffline.sources.tables import read_table
from staffline.workspace import run_folder, spooled

SLOTS = 4096
#: Bytes a record takes besides its text.
RECORD_BYTES = 8


def sized_records(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """One row per record: id, size, text_crc32 and virtual_slot.

    A NULL text has no bytes and counts as empty for the checksum. Slots hash the id and the checksum, so
    neither copies of one text nor records without an id meet in one slot.
    """
    crc = F.crc32(F.coalesce(text, F.lit("")).cast("binary"))
    sized = docs.select(F.col(doc_id).alias("id"), (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_BYTES).cast("long").alias("size"),
                        crc.alias("text_crc32"))
    return sized.withColumn("virtual_slot", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(slots)).cast("int"))


def slot_sizes(records: DataFrame) -> DataFrame:
    """Bytes and rows of every slot in use, at most one row per slot."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))


def _deal(loads: Column, slots: Column) -> Column:
    """Give each of the sorted (bytes, virtual_slot) to the shard with the least load."""
    start = F.struct(loads.alias("loads"), F.array().cast("array<struct<virtual_slot:int,shard:int>>").alias("dealt"))

    def give(state: Column, slot: Column) -> Column:
        least = F.array_min(state["loads"])
        grown = F.transform(state["loads"], lambda x: F.struct(
            F.when(x["shard"] == least["shard"], x["load"] + slot["bytes"]).otherwise(x["load"]).alias("load"), x["shard"].alias("shard")))
        return F.struct(grown.alias("loads"), F.concat(state["dealt"], F.array(F.struct(
            slot["virtual_slot"].alias("virtual_slot"), least["shard"].alias("shard")))).alias("dealt"))

    return F.aggregate(slots, start, give)["dealt"]


def slot_map(sizes: DataFrame, shards: int, previous: DataFrame | None = None) -> DataFrame:
    """Which shard each slot belongs to: virtual_slot, shard, bytes, rows.

    Without a ``previous`` map all slots are dealt out. With one, a shard keeps its slots, largest first, as
    far as they fit an equal share, and only the others move; slots of shards from ``shards`` on all move.
    The table has a row per slot, so these steps cost the same for any number of records.
    """
    known = sizes.withColumn("shard", F.lit(None).cast("int")) if previous is None else sizes.join(
        previous.filter(F.col("shard") < shards).select("virtual_slot", "shard"), "virtual_slot", "left")
    largest_first = Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot")
    share = F.sum("bytes").over(Window.partitionBy()) / shards
    placed = known.withColumn("stays", F.col("shard").isNotNull() & (F.sum("bytes").over(largest_first) <= share))
    kept = placed.filter("stays").select("virtual_slot", "shard")
    numbers = sizes.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"), F.lit(0).cast("long").alias("bytes"))
    loads = numbers.unionByName(placed.filter("stays").select("shard", "bytes")).groupBy("shard").agg(F.sum("bytes").alias("load"))
    # All shards and all moving slots, brought together in a single row.
    both = loads.select(F.struct("load", "shard").alias("load"), F.lit(None).cast("struct<bytes:bigint,virtual_slot:int>").alias("slot")).unionByName(
        placed.filter("NOT stays").select(F.lit(None).cast("struct<load:bigint,shard:int>").alias("load"), F.struct("bytes", "virtual_slot").alias("slot")))
    dealt = both.agg(F.collect_list("load").alias("loads"), F.sort_array(F.collect_list("slot"), asc=False).alias("slots")).select(
        F.explode(_deal(F.col("loads"), F.col("slots"))).alias("d"))
    return kept.unionByName(dealt.select("d.*")).join(sizes, "virtual_slot").select("virtual_slot", "shard", "bytes", "rows")


def save_map(mapping: DataFrame, path: str) -> int:
    """Store a map as the next version under ``path`` and return its number, from 1; older versions stay."""
    version = last_version(mapping.sparkSession, path) + 1
    mapping.coalesce(1).write.parquet(f"{path}/version={version}")
    return version


def last_version(spark: SparkSession, path: str) -> int:
    """The newest version under ``path``, 0 if there is none."""
    try:
        return spark.read.parquet(path).agg(F.max("version")).first()[0] or 0
    except AnalysisException:
        return 0


def read_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """A version of the map, by default the newest."""
    return spark.read.parquet(f"{path}/version={version or last_version(spark, path)}")


def place_records(records: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add each record's ``shard`` and its place in it, ``slot``, without gaps from 0.

    Places are counted within a virtual slot and moved on by the rows of the shard's earlier slots, so no
    shard is ever numbered by one task.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = mapping.select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("id", "text_crc32", "size")) - 1
    # The map has at most one row per slot, so it may always be sent to every task.
    return records.withColumn("within", within).join(F.broadcast(starts), "virtual_slot").withColumn(
        "slot", (F.col("start") + F.col("within")).cast("long")).drop("start", "within")


def shard_documents(docs: DataFrame, path: str, shards: int = 24, doc_id: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """Put all documents into ``shards`` of nearly equal bytes: id, size, text_crc32, shard, slot, virtual_slot, map_version.

    The slot map is stored as a new version under ``path``, made from the newest one there, so a grown corpus
    or another number of shards moves few documents. Repeated rows and NULL ids are records like any other;
    an empty table gives no rows.
    """
    spark = docs.sparkSession
    records = spooled(sized_records(docs, doc_id, text, slots), "sharding")
    last = last_version(spark, path)
    version = save_map(slot_map(slot_sizes(records), shards, read_map(spark, path, last) if last else None), path)
    return place_records(records, read_map(spark, path, version)).select(
        F.col("id").alias(doc_id), "size", "text_crc32", "shard", "slot", "virtual_slot", F.lit(version).alias("map_version"))


def run_shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard ``documents`` by bytes with a new map in a fresh run folder."""
    placed = shard_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]), run_folder(spark, "slot_map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version")
