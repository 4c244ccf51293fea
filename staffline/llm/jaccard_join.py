"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Sets are dealt into size bands, those near the end of a band also into the next. Within a band, sets
that agree in several min-hashes at once form a tile. Each set has as many tiles as it takes for two
similar sets to share one, but for a chance of ``MISSED``. A line or passage that a third of all
documents share rarely holds all those minima, so it does not bring them together.

Within tiles, a bitmap signature (the parity of hash counts) bounds the overlap of a pair from above
before the sorted arrays are intersected exactly. Documents first meet the leader of the tiles they
share most, the set with the most company, which in a group of edited copies is the original. Only
tiles that then still hold several groups compare the rest: sets outside a tile's largest group meet all
others, and a pair that is already connected is passed over. So a large group of near copies costs about
one comparison a copy instead of all pairs, and only links that join two groups leave a tile.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType

from staffline.llm.common import filter_place, mix64, passes, shared_filter, small_batches, window_hashes, word_hashes
from staffline.llm.ngram_models import gram_hash
from staffline.operators.graph import components_of_pairs
from staffline.sources.tables import read_table
from staffline.workspace import spooled

BAND, MISSED, MINIMA = 2, 1e-9, 5
#: Bitmaps have about two bits for each shingle, within these bounds.
LEAST_BITS, MOST_BITS = 512, 1 << 14
KNOWN_SETS = 300_000
#: Bytes of sets that stand on one side of a comparison, and in one task.
BLOCK_BYTES, TASK_BYTES = 8 << 20, 24 << 20


class Shingles:
    """Hashes a text's distinct shingles."""

    def __init__(self, length: int):
        self.length = length

    def __call__(self, text: str | None) -> np.ndarray:
        """Sorted distinct shingle hashes; a text of fewer words is one shingle, one without words none."""
        found = word_hashes(text, lower=True)
        return np.unique(window_hashes(found, min(self.length, len(found)))) if len(found) else found


@cache
def factors(percent: int) -> np.ndarray:
    """Odd factors of the min-hashes, ``MINIMA`` for each tile of a set."""
    tiles = math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** MINIMA))
    return np.random.default_rng(5).integers(0, 1 << 31, tiles * MINIMA, np.uint32) * np.uint32(2) + np.uint32(1)


def tile_keys(items: np.ndarray, percent: int) -> np.ndarray:
    """The tiles of a set in its size band and, near the end, in the next; none where similar sets must be equal."""
    if (len(items) + 1) * (100 - percent) < 100:
        return np.zeros(0, np.uint64)
    band = math.floor(math.log(len(items), BAND) + 1e-9)
    near_next = len(items) * 100 >= percent * BAND ** (band + 1)
    values, by = (items >> np.uint64(32)).astype(np.uint32), factors(percent)[:, None]
    least = np.min([(by * values[top:top + 1024]).min(axis=1) for top in range(0, len(values), 1024)], axis=0).reshape(-1, MINIMA)
    keys = gram_hash(np.column_stack([np.arange(len(least)), least]))
    return np.concatenate([mix64(keys + np.uint64(b)) for b in ((band, band + 1) if near_next else (band,))])


def bitmap(items: np.ndarray) -> bytes:
    """For every place, whether an odd number of items falls on it."""
    bits = min(max(1 << (2 * len(items)).bit_length(), LEAST_BITS), MOST_BITS)
    return np.packbits((np.bincount((items % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).astype(np.uint8)).tobytes()


def even_widths(bitmaps: Iterable[bytes]) -> np.ndarray:
    """Bitmaps as rows of a matrix; wider ones are folded to the narrowest, which keeps parities true."""
    rows = [np.frombuffer(b, np.uint64) for b in bitmaps]
    width = min(map(len, rows))
    return np.stack([r if len(r) == width else np.bitwise_xor.reduce(r.reshape(-1, width), axis=0) for r in rows])


def _describe(length: int, percent: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles, seen = Shingles(length), set()
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["id"], batch["text"]):
                items = shingles(text)
                total = int(np.add.reduce(mix64(items))) if len(items) else 0
                check = int(np.bitwise_xor.reduce(mix64(items + np.uint64(1)))) if len(items) else 0
                # Copies have equal sets, so the first of a task stands for them in the tiles.
                keys = tile_keys(items, percent) if total not in seen else items[:0]
                seen.add(total)
                out.append((doc_id, len(items), _signed(total), _signed(check), bitmap(items), keys.view(np.int64)))
            if len(seen) > KNOWN_SETS:
                seen.clear()
            yield pd.DataFrame(out, columns=["id", "n", "set_hash", "set_check", "bitmap", "keys"])
    return rows


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def _contents(length: int, wanted):
    """Shingles of the documents whose id is in the shared filter."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingles(length)
        for batch in batches:
            batch = batch[passes(wanted.value, batch["place"].to_numpy())]
            if len(batch):
                found = [shingles(t) for t in batch["text"]]
                yield pd.DataFrame({"id": batch["id"], "n": [len(f) for f in found], "items": [f.view(np.int64).tobytes() for f in found]})
    return rows


def possible(differ: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, percent: int) -> np.ndarray:
    """Pairs whose overlap can reach ``percent``: each differing bit stands for at least one differing element."""
    total = n_a + n_b
    return (total - np.maximum(differ, np.abs(n_a - n_b))) * (100 + percent) >= 2 * percent * total


def _tile_links(percent: int):
    def rows(part: pd.DataFrame) -> pd.DataFrame:
        """Links that join two groups, found by comparing the left sets of each tile block with its right ones."""
        part = part.sort_values(["key", "i", "j"], ignore_index=True)
        n, sets, groups, left = (part[c].to_numpy() for c in ("n", "set_hash", "g", "is_left"))
        tile = part[["key", "i", "j"]].to_numpy()
        edges = np.concatenate([[0], np.flatnonzero((tile[1:] != tile[:-1]).any(axis=1)) + 1, [len(part)]])
        out = []
        for start, end in zip(edges[:-1], edges[1:]):
            at, bits, group = np.arange(start, end), even_widths(part["bitmap"].iloc[start:end]), groups[start:end].copy()
            right = at[~left[at]] - start
            for x in at[left[at]] - start:
                near = right[group[right] != group[x]]
                differ = np.bitwise_count(bits[near] ^ bits[x]).sum(axis=1, dtype=np.int64)
                may = possible(differ, n[start + near], n[start + x], percent)
                near = near[may][np.argsort(differ[may], kind="stable")]
                items = np.frombuffer(part["items"].iat[start + x], np.int64)
                while len(near):
                    y, near = near[0], near[1:]
                    shared = len(np.intersect1d(items, np.frombuffer(part["items"].iat[start + y], np.int64), assume_unique=True))
                    if shared * (100 + percent) >= percent * (n[start + x] + n[start + y]):
                        out.append(sorted((sets[start + x], sets[start + y])))
                        group[group == group[y]] = group[x]
                        near = near[group[near] != group[x]]
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64").drop_duplicates()
    return rows


@F.pandas_udf(LongType())
def overlap(a: pd.Series, b: pd.Series) -> pd.Series:
    """Size of the intersection of two sorted arrays of distinct values."""
    return pd.Series([len(np.intersect1d(np.frombuffer(x, np.int64), np.frombuffer(y, np.int64), assume_unique=True)) for x, y in zip(a, b)], dtype="int64")


def _bound(n_a: pd.Series, bits_a: pd.Series, n_b: pd.Series, bits_b: pd.Series, percent: int) -> pd.Series:
    differ = np.array([int(np.bitwise_count(np.bitwise_xor(*even_widths(pair))).sum()) for pair in zip(bits_a, bits_b)], np.int64)
    return pd.Series(possible(differ, n_a.to_numpy(), n_b.to_numpy(), percent))


def _sets(hashes: DataFrame, classes: DataFrame, source: DataFrame, shingle: int) -> DataFrame:
    """The shingles of the classes with the given set hashes: set_hash, n, items."""
    needed = spooled(classes.join(hashes.distinct(), "set_hash").select("set_hash", "id", "n"), "jaccard")
    kind = source.schema["id"].dataType.simpleString()
    contents = source.withColumn("place", filter_place(F.col("id"))).mapInPandas(
        _contents(shingle, shared_filter(needed, "id")), f"id {kind}, n long, items binary")
    # An id repeated with other texts has other sets; the class is the one of this size.
    return spooled(needed.join(contents, ["id", "n"]).select("set_hash", "n", "items"), "jaccard")


def _linked(pairs: DataFrame, classes: DataFrame, source: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set hashes whose similarity reaches ``percent``, by intersecting their sets."""
    sets = _sets(pairs.select(F.col("a").alias("set_hash")).unionByName(pairs.select(F.col("b").alias("set_hash"))), classes, source, shingle)
    a, b = (sets.select(F.col("set_hash").alias(x), F.col("n").alias(f"n_{x}"), F.col("items").alias(f"items_{x}")) for x in "ab")
    # 100 * shared >= percent * (n_a + n_b - shared)
    return spooled(pairs.join(a, "a").join(b, "b").withColumn("shared", overlap("items_a", "items_b")).filter(
        F.col("shared") * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b"), "jaccard")


def _rest_of_tiles(tiles: DataFrame, groups: DataFrame, classes: DataFrame, source: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between the groups that still share a tile.

    The sets outside a tile's largest group (left) are compared with all of its sets (right). Both sides are
    cut into blocks of bounded bytes, and every left block meets every right one.
    """
    grouped = spooled(tiles.join(groups, F.col("set_hash") == F.col("node"), "left").select(
        "key", "set_hash", F.coalesce("component", "set_hash").alias("g")).join(classes.select("set_hash", "n"), "set_hash"), "jaccard")
    per_group = grouped.groupBy("key", "g").agg(F.count(F.lit(1)).alias("sets"), (F.sum("n") * 8).alias("bytes"))
    mixed = spooled(per_group.groupBy("key").agg(
        F.max_by("g", F.struct("sets", "g")).alias("largest"), F.sum("bytes").alias("bytes"),
        (F.sum("bytes") - F.max_by("bytes", F.struct("sets", "g"))).alias("outside"), F.count(F.lit(1)).alias("groups")).filter("groups > 1").select(
        "key", "largest", F.ceil(F.col("outside") / BLOCK_BYTES).cast("int").alias("lefts"), F.ceil(F.col("bytes") / BLOCK_BYTES).cast("int").alias("rights"),
        (F.col("outside") + F.col("bytes")).alias("bytes")), "jaccard")
    met = grouped.join(mixed.drop("bytes"), "key")

    def side(rows: DataFrame, own: str, other: str, left: bool) -> DataFrame:
        """Each set in one block of its own side, once for every block of the other."""
        block = F.pmod(F.xxhash64("set_hash"), F.col(f"{own}s")).cast("int").alias("i" if left else "j")
        return rows.select("key", "set_hash", "g", block, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)).alias("j" if left else "i"),
                           F.lit(left).alias("is_left"))

    both = side(met.filter("g <> largest"), "left", "right", True).unionByName(side(met, "right", "left", False))
    sets = _sets(met.select("set_hash"), classes, source, shingle).join(classes.select("set_hash", "bitmap"), "set_hash")
    size = mixed.agg(F.sum(F.col("bytes") * F.greatest("lefts", "rights"))).first()[0] or 0
    tasks = size // TASK_BYTES + 2 * int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return spooled(both.join(sets, "set_hash").groupBy(F.pmod(F.xxhash64("key", "i", "j"), F.lit(tasks)).alias("task")).applyInPandas(
        _tile_links(percent), "a long, b long").distinct(), "jaccard")


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: id, n_shingles, component_id (smallest id reachable by links).

    Words are cut at ASCII white space and A to Z lower-cased. Documents link when their shingle sets
    share ``percent`` of their union. A text shorter than a shingle is one shingle as a whole; NULL and
    wordless texts have none and link with nothing. Rows without an id, like those of ids repeated with
    other texts, keep their own sets; an empty table gives no rows.
    """
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    described = spooled(source.mapInPandas(
        _describe(shingle, percent), f"id {kind}, n long, set_hash long, set_check long, bitmap binary, keys array<long>"), "jaccard")
    # Documents with equal sets are one class, led by the smallest id.
    classes = spooled(described.filter("n > 0").groupBy("set_hash", "set_check").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("bitmap").alias("bitmap")), "jaccard")

    tiles = described.select("set_hash", F.explode("keys").alias("key"))
    tiles = tiles.distinct()
    sizes = tiles.groupBy("key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    tiles = spooled(tiles.join(sizes, "key"), "jaccard")
    company = tiles.groupBy("set_hash").agg(F.sum("size").alias("company"))
    leaders = tiles.join(company, "set_hash").groupBy("key").agg(F.max_by("set_hash", F.struct("company", "set_hash")).alias("leader"))
    met = tiles.join(leaders, "key").filter("set_hash <> leader").groupBy("set_hash", "leader").agg(F.count(F.lit(1)).alias("tiles"))
    best = met.groupBy(F.col("set_hash").alias("a")).agg(F.max_by("leader", F.struct("tiles", "leader")).alias("b"))
    def side(name: str) -> DataFrame:
        return classes.select(F.col("set_hash").alias(name), F.col("n").alias(f"n_{name}"), F.col("bitmap").alias(f"bits_{name}"))

    bound = F.pandas_udf(lambda n_a, x, n_b, y: _bound(n_a, x, n_b, y, percent), BooleanType())
    likely = spooled(best.join(side("a"), "a").join(side("b"), "b").filter(bound("n_a", "bits_a", "n_b", "bits_b")).select("a", "b"), "jaccard")
    links = _linked(likely, classes, source, shingle, percent)

    links = links.unionByName(_rest_of_tiles(tiles, components_of_pairs(links), classes, source, shingle, percent))

    # From set hashes to the ids of their classes, then to the smallest id of a component.
    ids = classes.select(F.col("set_hash").alias("node"), F.col("id"))
    linked = links.join(ids.select(F.col("node").alias("a"), F.col("id").alias("x")), "a").join(
        ids.select(F.col("node").alias("b"), F.col("id").alias("y")), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
    components = components_of_pairs(linked)
    led = spooled(classes.join(components, F.col("id") == F.col("node"), "left").select(
        "set_hash", "set_check", F.coalesce("component", "id").alias("component_id")), "jaccard")
    return described.select("id", "n", "set_hash", "set_check").join(led, ["set_hash", "set_check"], "left").select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def drop_similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each group, the smallest id, with all its columns; wordless texts all stay."""
    dropped = spooled(similar_documents(docs, doc_id, text, **options).filter(F.col(doc_id) != F.col("component_id")).select(
        F.col(doc_id).alias("id")), "jaccard")
    wanted = shared_filter(dropped, "id")
    listed = F.pandas_udf(lambda places: pd.Series(passes(wanted.value, places.to_numpy())), BooleanType())
    rows = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("row_id")).withColumn("listed", listed(filter_place(F.col("row_id"))))
    # Only documents that the filter lists are shuffled, to be looked up exactly; the others stay where they are.
    looked_up = rows.filter("listed").join(dropped, F.col("row_id") == F.col("id"), "left_anti")
    return rows.filter("NOT listed").select("doc.*").unionByName(looked_up.select("doc.*"))


def run_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` that share 85 % of their four-word shingles."""
    small_batches(spark)
    return similar_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]), shingle=4, percent=85)
