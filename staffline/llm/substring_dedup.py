"""Removal of passages that an earlier document already has, found by difference-cover anchors.

Anchors are short word windows at positions whose remainder modulo the period lies in a difference
cover: for any two positions there is a shift, below the period, that moves both onto the cover. So two
equal passages, wherever they start in their documents, share an anchor at the same place inside. Only
anchors that several documents have need a closer look: around them, full windows are hashed and
extended to the exact decision, which is whether a document with a smaller id has the same window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.common import filter_place, hash_passes, passes, shared_filter, window_hashes, word_hashes, words
from staffline.sources.tables import read_table
from staffline.workspace import spooled

PERIOD, COVER = 7, (0, 1, 3)  # every difference modulo 7 is one of two elements of the cover


def anchors(symbols: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions on the cover and the hashes of the anchor windows there."""
    hashes = window_hashes(symbols, window - PERIOD + 1)
    at = (np.arange(0, len(hashes), PERIOD)[:, None] + COVER).ravel()
    at = at[at < len(hashes)]
    return at, hashes[at]


def _anchor_rows(window: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(anchors(word_hashes(t), window)[1]) for t in batch["text"]]
            yield pd.DataFrame({"anchor": np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)})
    return rows


def _window_rows(window: int, shared, repeated=None):
    """Windows that hold an anchor of several documents; given ``repeated``, only those that may repeat whole."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["id"], batch["text"]):
                symbols = word_hashes(text)
                if len(symbols) < window:
                    continue
                at, hashes = anchors(symbols, window)
                at = at[hash_passes(shared.value, hashes)]
                reach = np.zeros(len(symbols) + 1, np.int64)
                np.add.at(reach, np.maximum(at - PERIOD + 1, 0), 1)
                np.add.at(reach, at + 1, -1)
                start = np.flatnonzero(np.cumsum(reach)[:len(symbols) - window + 1])
                found = window_hashes(symbols, window)[start]
                if repeated is not None:
                    again = hash_passes(repeated.value, found)
                    start, found = start[again], found[again]
                out.append((np.repeat(doc_id, len(start)), start, found.view(np.int64)))
            if out:
                ids, at, hashes = (np.concatenate(x) for x in zip(*out))
                yield pd.DataFrame({"id": ids, "at": at, "hash": hashes})
    return rows


def _digest(found: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(found)).hexdigest()


def _untouched(repeating):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[~passes(repeating.value, batch["place"].to_numpy())]
            found = [words(t) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"].to_numpy(), "n_words": [len(w) for w in found], "n_removed": [0] * len(found),
                                "kept_text": [b" ".join(w).decode("utf-8", "surrogatepass") for w in found],
                                "kept_sha256": [_digest(w) for w in found]}, dtype=object)
    return rows


def _cut(window: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, starts in zip(batch["id"], batch["text"], batch["starts"]):
                found = words(text)
                covered = np.zeros(len(found) + 1, np.int64)
                if starts is not None:
                    starts = starts[starts + window <= len(found)]
                    np.add.at(covered, starts, 1)
                    np.add.at(covered, starts + window, -1)
                kept = [w for w, c in zip(found, np.cumsum(covered)) if not c]
                out.append((doc_id, len(found), len(found) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass"), _digest(kept)))
            yield pd.DataFrame(out, columns=["id", "n_words", "n_removed", "kept_text", "kept_sha256"], dtype=object)
    return rows


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """One row per document: id, n_words, n_removed, kept_text, kept_sha256.

    A word goes when it is inside a run of ``window`` words that also starts in a document with a smaller
    id; runs are judged on the input. Words are cut at ASCII white space and kept unchanged, joined by one
    space. NULL and empty texts have no words. Documents without an id lose nothing and take nothing from
    others; rows that repeat an id count as one document. An empty table gives no rows.
    """
    if window < 2 * PERIOD - 1:
        raise ValueError(f"window must be at least {2 * PERIOD - 1} words")
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    named = source.filter(F.col("id").isNotNull())
    kind = source.schema["id"].dataType.simpleString()
    shared = named.mapInPandas(_anchor_rows(window), "anchor long").groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = shared_filter(shared, "anchor", hashed=True)
    rows = f"id {kind}, at int, hash long"
    windows = named.mapInPandas(_window_rows(window, shared), rows)
    first = spooled(windows.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter(
        "first <> last").drop("last"), "substring_dedup")
    # Reading the texts again is cheaper than keeping all those windows.
    windows = named.mapInPandas(_window_rows(window, shared, shared_filter(first, "hash", hashed=True)), rows)
    starts = spooled(windows.join(first, "hash").filter("id > first").groupBy("id").agg(
        F.collect_set("at").alias("starts")), "substring_dedup")

    # Only documents that lose words meet their window starts in a join; the others never leave their task.
    repeating = shared_filter(starts, "id")
    placed = source.withColumn("place", filter_place(F.col("id")))
    schema = f"id {kind}, n_words long, n_removed long, kept_text string, kept_sha256 string"

    def touched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[passes(repeating.value, batch["place"].to_numpy())]
            yield pd.DataFrame({"id": batch["id"], "text": batch["text"].to_numpy(dtype=object)}, dtype=object)

    cut = placed.mapInPandas(touched, f"id {kind}, text string").join(starts, "id", "left").mapInPandas(_cut(window), schema)
    return placed.mapInPandas(_untouched(repeating), schema).unionByName(cut).withColumnRenamed("id", doc_id)


def run_drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of 13 words among ``documents``."""
    kept = drop_repeated_passages(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return kept.select("doc_id", "n_words", "n_removed", "kept_sha256")
