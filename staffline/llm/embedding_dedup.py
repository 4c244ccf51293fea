"""Near-duplicate embeddings by tiled comparison in principal-component order.

Vectors are rotated onto their principal components, so the first few hold most of their length. Tiles
of vectors are multiplied on the leading components alone; what the others can still add is at most the
product of the two remaining lengths. A pair whose bound stays below the threshold is settled there, and
only the few others are multiplied out in full. Unit vectors close enough to link also lie close on the first
component, so tiles cut along it only meet their neighbours.

A tile pair returns link counts and a spanning forest of its links, never the links themselves, and equal
vectors are compared once, so a large group of copies stays small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.operators.graph import components_of_pairs
from staffline.sources.tables import read_table
from staffline.workspace import spooled


#: Vectors in a tile, components multiplied at a time, and tile rows compared at a time.
TILE, STEP, ROWS = 1024, 16, 128


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_list()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # keeps squares of very large or small components in range
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of products of components over a task's vectors, per vector length."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for dim, rows in batch.groupby("dim"):
            x = _unit(rows["x"])
            sums[dim] = sums.get(dim, 0) + x.T @ x
    for dim, m in sums.items():
        i, j = np.indices(m.shape)
        yield pd.DataFrame({"dim": dim, "i": i.ravel(), "j": j.ravel(), "v": m.ravel()})


def _rotations(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Per vector length, the rotation onto principal components, longest first."""
    cells = vectors.mapInPandas(_moments, "dim int, i int, j int, v double").groupBy("dim", "i", "j").agg(F.sum("v").alias("v")).toArrow().to_pandas()
    out = {}
    for dim, m in cells.groupby("dim"):
        square = np.zeros((dim, dim))
        square[m["i"], m["j"]] = m["v"]
        out[int(dim)] = np.linalg.eigh(square)[1][:, ::-1]
    return out


def linked(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` have a product of at least ``threshold``.

    Products grow by ``STEP`` components at a time; a pair is dropped once its product so far plus the
    product of the lengths that remain stays below the threshold.
    """
    out = np.zeros((len(a), len(b)), dtype=bool)
    ends = [*range(STEP, a.shape[1], STEP), a.shape[1]]
    rest_a, rest_b = (np.stack([np.sqrt((x[:, e:] ** 2).sum(axis=1)) for e in ends]) for x in (a, b))
    for top in range(0, len(a), ROWS):
        part = a[top:top + ROWS]
        product = part[:, :ends[0]] @ b[:, :ends[0]].T
        i, j = np.nonzero(product + np.outer(rest_a[0, top:top + ROWS], rest_b[0]) >= threshold - 1e-9)
        value = product[i, j]
        for k in range(1, len(ends)):
            value = value + np.einsum("nd,nd->n", part[i, ends[k - 1]:ends[k]], b[j, ends[k - 1]:ends[k]])
            open_ = value + rest_a[k, top + i] * rest_b[k, j] >= threshold - (1e-9 if k < len(ends) - 1 else 1e-15)
            i, j, value = i[open_], j[open_], value[open_]
        keep = value >= threshold - 1e-15
        out[top + i[keep], j[keep]] = True
    return out


def _forest(links: np.ndarray) -> list[tuple[int, int]]:
    """Links (row, column) that hold together what all links of the matrix do."""
    rows_left, columns_left = links.any(axis=1), links.any(axis=0)
    out = []
    for root in np.flatnonzero(rows_left):
        if not rows_left[root]:
            continue
        rows_left[root], rows = False, [root]
        while rows:
            row = rows.pop()
            for column in np.flatnonzero(links[row] & columns_left):
                columns_left[column] = False
                out.append((row, column))
                new = np.flatnonzero(links[:, column] & rows_left)
                rows_left[new] = False
                out.extend((r, column) for r in new)
                rows.extend(new)
    return out


def _compare(threshold: float):
    def rows(tiles: pd.DataFrame) -> pd.DataFrame:
        a, b = tiles[tiles["side"] == 0], tiles[tiles["side"] == 1]
        same = not len(b)
        b = a if same else b
        if not len(a):
            return pd.DataFrame({"a": [], "b": [], "n": []})
        links = linked(np.stack(a["y"].to_list()), np.stack(b["y"].to_list()), threshold)
        if same:
            np.fill_diagonal(links, False)
        ids_a, ids_b = a["id"].to_numpy(), b["id"].to_numpy()
        counts = [(ids_a, links @ b["copies"].to_numpy())] + ([] if same else [(ids_b, links.T @ a["copies"].to_numpy())])
        found = [pd.DataFrame({"a": i, "b": i, "n": n})[n > 0] for i, n in counts]
        edges = _forest(links)
        if edges:
            i, j = np.array(edges).T
            found.append(pd.DataFrame({"a": ids_a[i], "b": ids_b[j], "n": 0}))
        return pd.concat(found)
    return rows


def similar_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
                    threshold: float = 0.93) -> DataFrame:
    """One row per vector: id, n_links (others linked directly), component_id (smallest id reachable), kept.

    Vectors link when their labels are equal and their cosine is at least ``threshold`` (above 0). Those with a
    NULL label, and those that are NULL, empty, zero or hold a NULL or non-finite component, link with nothing.
    Vectors of different lengths do not compare. An empty table gives no rows.
    """
    x = F.col("x")
    sound = (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(label).alias("label"), F.col(embedding).cast("array<double>").alias("x"))
    # Equal vectors are one class, compared once and counted as often as they occur.
    classes = spooled(rows.filter(F.col("label").isNotNull() & F.coalesce(sound, F.lit(False))).groupBy("label", "x").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).withColumn("dim", F.size("x")), "embedding_dedup")
    rotation = vectors.sparkSession.sparkContext.broadcast(_rotations(classes.select("dim", "x")))
    width = math.sqrt(2 - 2 * threshold) + 1e-9
    kind, label_kind = rows.schema["id"].dataType.simpleString(), rows.schema["label"].dataType.simpleString()

    def rotated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, part in batch.groupby("dim"):
                y = _unit(part["x"]) @ rotation.value[dim]
                yield part[["label", "dim", "id", "copies"]].assign(band=np.floor(y[:, 0] / width).astype(int), y=list(y))

    placed = spooled(classes.mapInPandas(rotated, f"label {label_kind}, dim int, id {kind}, copies long, band int, y array<double>"), "embedding_dedup")
    # Bands with many vectors are dealt into several tiles; tiles meet inside a band and in the next one.
    key = ["label", "dim", "band"]
    sizes = spooled(placed.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / TILE).alias("tiles")), "embedding_dedup")
    tiles = sizes.withColumn("tile", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))).drop("tiles")
    other = tiles.withColumnsRenamed({"band": "band_b", "tile": "tile_b"})
    meetings = tiles.withColumn("band_b", F.explode(F.array("band", F.col("band") + 1))).join(other, ["label", "dim", "band_b"]).filter(
        (F.col("band_b") > F.col("band")) | (F.col("tile_b") >= F.col("tile"))).withColumn(
        "meeting", F.concat_ws("/", "label", "dim", "band", "tile", "band_b", "tile_b"))
    first = meetings.select(*key, "tile", "meeting", F.lit(0).alias("side"))
    second = meetings.filter((F.col("band_b") > F.col("band")) | (F.col("tile_b") > F.col("tile"))).select(
        "label", "dim", F.col("band_b").alias("band"), F.col("tile_b").alias("tile"), "meeting", F.lit(1).alias("side"))
    seats = placed.join(sizes, key).withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles"))).join(
        first.unionByName(second), [*key, "tile"]).select("meeting", "side", "id", "copies", "y")
    found = spooled(seats.groupBy("meeting").applyInPandas(_compare(threshold), f"a {kind}, b {kind}, n long"), "embedding_dedup")

    components = components_of_pairs(found.filter("a <> b").select("a", "b"))
    counts = found.filter("a = b").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("links"))
    done = spooled(classes.join(counts, "id", "left").join(components, F.col("id") == F.col("node"), "left").select(
        "label", "x", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")), "embedding_dedup")
    component = F.coalesce("component_id", "id")
    return rows.join(done, ["label", "x"], "left").select(
        F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def run_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among ``embeddings``."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))
