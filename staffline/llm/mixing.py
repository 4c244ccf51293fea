"""Mixing document sources to target weights by pivotal dependent rounding.

A source whose target is 1.4 times its size should repeat each document 1.4 times. Every document
takes the whole copies; the fractional rest is rounded so that the source's word count stays near
its target. Documents meet in blocks, two at a time: one passes word mass to the other, at odds
that keep each document's expected share, until either is used up or full. The one left open meets
the next. Every block leaves one open document, and those meet again one level up, so a source of
``n`` documents is settled after about ``log(n) / log(block_size)`` grouped passes. The words taken
miss the mass by at most half the one document left open at the root. Long documents are therefore
settled first, and the shares of the short ones are moved to make up for what those took.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.llm.common import WORD, uniform
from staffline.sources.tables import read_table
from staffline.workspace import spooled

#: Documents of more than this many times the mean size of their source are long.
LONG = 4


def source_targets(sizes: DataFrame, weights: Sequence[float], max_copies: int) -> DataFrame:
    """Per source: source_size, docs and target words.

    Sources in code point order, NULL last, take the weights in turn. Targets share the words of
    all sources by weight; one above ``max_copies`` times its source stops there and the excess is
    shared among the others. That is the level ``share`` at which capped and uncapped targets add
    up to the total: with sources in order of the level that caps them, it is the largest level
    any prefix of capped sources leaves. Windows here run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", turn).withColumn("cap", F.col("source_size") * float(max_copies))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - before) / open_weight
    return sources.withColumn("level", level).withColumn("share", F.max("level").over(everything)).select(
        "source", "source_size", "docs", F.least("cap", F.col("weight") * F.col("share")).alias("target"))


def _meet(state: Column, other: Column, level: int, seed: int) -> Column:
    """One meeting of the open document with the next: returns the new state."""
    now = F.struct(
        state.open.alias("a"), other.alias("b"),
        (state.open.weight - state.open.mass).alias("room_a"), (other.weight - other.mass).alias("room_b"),
        uniform(state.open.id, other.id, F.lit(level), F.lit(seed)).alias("u"))

    def settle(m: Column) -> Column:
        def kept(x: Column, mass: Column) -> Column:
            return F.struct(x.id.alias("id"), x.size.alias("size"), x.n.alias("n"), x.weight.alias("weight"),
                            mass.alias("mass"))

        to_a = F.least(m.room_a, m.b.mass)
        to_b = F.least(m.a.mass, m.room_b)
        full_a, full_b = kept(m.a, m.a.weight), kept(m.b, m.b.weight)
        zero = F.lit(0.0)
        gives_a = F.when(m.room_a <= m.b.mass, F.struct(full_a.alias("done"), kept(m.b, m.b.mass - m.room_a).alias("open"))
                         ).otherwise(F.struct(kept(m.b, zero).alias("done"), kept(m.a, m.a.mass + m.b.mass).alias("open")))
        gives_b = F.when(m.room_b <= m.a.mass, F.struct(full_b.alias("done"), kept(m.a, m.a.mass - m.room_b).alias("open"))
                         ).otherwise(F.struct(kept(m.a, zero).alias("done"), kept(m.b, m.a.mass + m.b.mass).alias("open")))
        return F.when(m.u * (to_a + to_b) < to_b, gives_a).otherwise(gives_b)

    met = F.transform(F.array(now), settle)[0]
    return F.transform(F.array(met), lambda r: F.struct(
        r.open.alias("open"), F.concat(state.done, F.array(r.done)).alias("done")))[0]


def _round_level(units: DataFrame, level: int, block_size: int, seed: int) -> DataFrame:
    """Settle all but one document of every block; the open one has ``settled`` false."""
    blocks = F.ceil(F.col("docs") / float(block_size) ** level)
    block = F.pmod(F.xxhash64(F.col("id"), F.col("size"), F.lit(level), F.lit(seed)), F.greatest(blocks, F.lit(1)))
    unit = F.struct(uniform(F.col("id"), F.lit(-level), F.lit(seed)).alias("place"), "id", "size", "n", "weight", "mass")
    rows = units.groupBy("source", "docs", block.alias("block")).agg(F.sort_array(F.collect_list(unit)).alias("units"))
    plain = F.transform("units", lambda x: F.struct(x.id.alias("id"), x.size.alias("size"), x.n.alias("n"),
                                                    x.weight.alias("weight"), x.mass.alias("mass")))
    rows = rows.select("source", "docs", plain.alias("units"))
    first = F.struct(F.col("units")[0].alias("open"), F.slice("units", 1, 0).alias("done"))
    met = F.aggregate(F.expr("slice(units, 2, size(units))"), first, lambda s, x: _meet(s, x, level, seed))
    rows = rows.select("source", "docs", met.alias("r"))
    tagged = F.concat(F.transform("r.done", lambda x: F.struct(x.alias("u"), F.lit(True).alias("settled"))),
                      F.array(F.struct(F.col("r.open").alias("u"), F.lit(False).alias("settled"))))
    return rows.select("source", "docs", F.explode(tagged).alias("x")).select("source", "docs", "x.u.*", "x.settled")


def _rounded(units: DataFrame, levels: int, block_size: int, seed: int) -> DataFrame:
    """Whether each document takes one copy more: source, id, size, weight, extra. Those without mass are left out."""
    done, units = [], units.filter("mass > 0").select("source", "docs", "id", "size", "n", "weight", "mass")
    for level in range(1, levels + 1):
        met = spooled(_round_level(units, level, block_size, seed), "mixing")
        done.append(met.filter("settled"))
        units = met.filter("not settled").drop("settled")
    # One document of each source is still open at the root; it goes to the nearer side.
    done.append(units.withColumn("mass", F.when(F.col("mass") * 2 >= F.col("weight"), F.col("weight")).otherwise(0.0)))
    return reduce(DataFrame.unionByName, [d.select("source", "id", "size", "weight", (F.col("mass") > 0).alias("extra")) for d in done])


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: Sequence[float] = (5, 2, 1), max_copies: int = 3, block_size: int = 64, seed: int = 7) -> DataFrame:
    """One row per document: id, source, size, source_size, target, copies and taken (copies x size).

    ``size`` is the number of words; NULL and empty texts have none and take no part in rounding.
    Rows that repeat id, source and size share one decision. NULL is a source of its own. The same
    input gives the same mix, however it is partitioned. An empty table gives no rows.
    """
    sizes = spooled(docs.select(
        F.col(doc_id).alias("id"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mixing")
    targets = spooled(source_targets(sizes, weights, max_copies), "mixing")
    unit = sizes.groupBy("source", "id", "size").agg(F.count(F.lit(1)).alias("n"))
    t = targets.withColumnRenamed("source", "target_source")
    rate = F.least(F.col("target") / F.col("source_size"), F.lit(float(max_copies)))
    rated = unit.join(t, F.col("source").eqNullSafe(F.col("target_source"))).withColumn(
        "part", F.when(F.col("source_size") > 0, rate - F.floor(rate)).otherwise(0.0)).select(
        "source", "source_size", "docs", "id", "size", "n", "part", (F.col("size") * F.col("n")).cast("double").alias("weight"),
        (F.col("size") * F.col("n") * F.col("part")).alias("mass"))
    most = targets.agg(F.max("docs")).first()[0] or 0
    levels = max(1, math.ceil(math.log(max(2, most), block_size)))
    is_long = F.col("weight") > LONG * F.col("source_size") / F.col("docs")
    long = _rounded(rated.filter(is_long), levels, block_size, seed)
    # Short documents make up for what the long ones took too much or too little.
    took = spooled(rated.groupBy("source").agg(
        F.sum(F.when(is_long, F.col("weight")).otherwise(0).cast("long")).alias("long_size"),
        F.sum(F.when(~is_long, F.col("weight")).otherwise(0).cast("long")).alias("short_size"), F.max("part").alias("share")).join(
        long.filter("extra").groupBy(F.col("source").alias("s")).agg(F.sum(F.col("weight").cast("long")).alias("took")),
        F.col("source").eqNullSafe(F.col("s")), "left").select(
        F.col("source").alias("s"), ((F.col("long_size") + F.col("short_size")) * F.col("share") - F.coalesce("took", F.lit(0))).alias("rest"), "short_size"), "mixing")
    part = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("rest") / F.greatest("short_size", F.lit(1))))
    short = rated.filter(~is_long).join(took, F.col("source").eqNullSafe(F.col("s"))).withColumn("mass", F.col("weight") * part)
    extra = long.unionByName(_rounded(short, levels, block_size, seed))
    extra = extra.filter("extra").select(F.col("source").alias("s"), F.col("id").alias("i"), F.col("size").alias("z"))
    mixed = unit.join(extra, F.col("source").eqNullSafe(F.col("s")) & F.col("id").eqNullSafe(F.col("i"))
                      & (F.col("size") == F.col("z")), "left")
    mixed = mixed.join(t, F.col("source").eqNullSafe(F.col("target_source"))).withColumn(
        "copies", F.when(F.col("source_size") > 0, F.floor(rate)).otherwise(0) + F.col("z").isNotNull().cast("long"))
    return mixed.withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "n"))).select(
        F.col("id").alias(doc_id), F.col("source").alias(source), "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"))


def repeat_to_mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with all its columns."""
    mix = mix_sources(docs, doc_id, text, source, **options).select(
        F.col(doc_id).alias("i"), F.col(source).alias("s"), F.col("size").alias("z"), "copies").distinct().filter("copies > 0")
    rows = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("id"), F.col(source).alias("source"),
                       F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    return rows.join(mix, F.col("id").eqNullSafe(F.col("i")) & F.col("source").eqNullSafe(F.col("s"))
                     & (F.col("size") == F.col("z"))).select(
        "doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc.*")


def run_mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix ``documents`` by source."""
    mixed = mix_sources(read_table(spark, data_dir, "documents", ["doc_id", "text", "source"]))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies", "taken")
