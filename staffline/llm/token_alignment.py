"""How two tokenizers cut the same texts: which of their tokens end together, and how often.

Each text is encoded by a byte-level vocabulary (A) and by a piece vocabulary (B). Where a token of either
ends at the same byte, the two are linked. The links are kept inverted: for each pair of tokens, a
compressed bitmap of the documents that hold it, and further bitmaps with the binary digits of how often
beyond once (multiplicity planes). The bits set in all of a pair's bitmaps give its documents and links in
the corpus, and going through the bitmaps again returns these counts to the documents.

Texts are encoded once, in blocks of documents; a bitmap covers one block. Blocks share no document, so the
bits of a pair's merged bitmap are the sum over its blocks.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from staffline.llm.common import small_batches
from staffline.sources.tables import read_table
from staffline.workspace import spooled

#: How byte-level vocabularies cut a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A word with the spaces before it, or the spaces at the end.
STRETCH = re.compile(" +[^ ]+| +")
#: A block ends after so many bytes of text or documents; a document's place in it takes two bytes.
BLOCK_BYTES, BLOCK_DOCS = 16 << 20, 1 << 16
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
POSTING = "block long, a int, b int, weight int, dense boolean, docs binary"


class Stretches(dict):
    """Piece ids by stretch of text, a word with the spaces before it, remembered up to ``limit`` of them.

    No piece goes on into a space after a letter, so stretches can be encoded apart. One whose pieces don't
    give its bytes back has the id -1.
    """

    def __init__(self, model: sentencepiece.SentencePieceProcessor, pieces: list[bytes], limit: int = 400_000):
        super().__init__()
        self.model, self.pieces, self.limit = model, pieces, limit

    def __missing__(self, stretch: str) -> tuple[int, ...]:
        # The model puts a space in front, but not before nothing.
        ids = tuple(self.model.encode(stretch[1:])) or (self.model.PieceToId("▁"),)
        if b"".join(map(self.pieces.__getitem__, ids)) != stretch.encode("utf-8", "surrogatepass"):
            ids = (-1,)
        if len(stretch) <= 40:
            if len(self) >= self.limit:
                self.clear()
            self[stretch] = ids
        return ids


class Tokenizers:
    """Both tokenizers with the bytes of every token."""

    def __init__(self, ranks: bytes, model: bytes):
        tokens = {base64.b64decode(t): int(n) for t, n in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=tokens, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_bytes = [b""] * (max(tokens.values()) + 1)
        for token, n in tokens.items():
            self.a_bytes[n] = token
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.IsByte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.IdToPiece, range(self.b.GetPieceSize())))]
        if any(" " in p.decode("utf-8", "replace").lstrip(" ") for p in self.b_bytes):
            raise ValueError("the piece model joins words, so texts can't be cut at spaces")
        self.stretches = Stretches(self.b, self.b_bytes)
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes))
        # Every token as text before each sign that may follow it: "," within a side, "|" and ";" at its end.
        self.written = np.array([f"{i}{sign}" for n, end in ((len(self.a_bytes), "|"), (len(self.b_bytes), ";"))
                                 for sign in (",", end) for i in range(n)], dtype=object)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
        """Token ids of both, or None if the text is empty or either does not give its bytes back."""
        if not text:
            return None
        spaced = " " + text
        a = np.array(self.a.encode_ordinary(spaced))
        b = np.array(list(chain.from_iterable(map(self.stretches.__getitem__, STRETCH.findall(spaced)))))
        # Byte-level tokens always spell the text itself, so their length tells whether all of it is there.
        if b.min() < 0 or self.a_sizes[a].sum() != self.b_sizes[b].sum():
            return None
        return a, b

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, str]:
        """Places of the A and B tokens that end together, and all tokens written in groups between such ends."""
        ends_a, ends_b = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        marks = np.zeros(ends_a[-1] + 1, np.int8)
        marks[ends_a] = 1
        marks[ends_b] += 1
        last_a, last_b = marks[ends_a] == 2, marks[ends_b] == 2
        at_a, at_b = np.flatnonzero(last_a), np.flatnonzero(last_b)
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        # A group's A tokens follow the B tokens of earlier groups; its B tokens follow its A tokens.
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.concatenate(([0], at_b + 1))[group_a]] = a + last_a * len(self.a_bytes)
        order[np.arange(len(b)) + at_a[group_b] + 1] = b + last_b * len(self.b_bytes) + 2 * len(self.a_bytes)
        return at_a, at_b, "".join(self.written[order].tolist())[:-1]


_loaded: dict[int, Tokenizers] = {}


def _bitmaps(block: int, docs: int, places: np.ndarray, a: np.ndarray, b: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A block's links as compressed bitmaps: sorted places for rare pairs, plain bits for frequent ones."""
    entries, times = np.unique((a.astype(np.uint64) << np.uint64(40)) | (b.astype(np.uint64) << np.uint64(16)) | places.astype(np.uint64),
                               return_counts=True)
    digits = int(times.max() - 1).bit_length() if len(times) else 0
    for plane in range(digits + 1 if len(times) else 0):
        held = entries if plane == 0 else entries[(times - 1) >> (plane - 1) & 1 == 1]
        if not len(held):
            continue
        pair, place = held >> np.uint64(16), (held & np.uint64(0xFFFF)).astype("<u2")
        starts = np.flatnonzero(np.concatenate(([True], pair[1:] != pair[:-1])))
        ends = np.append(starts[1:], len(pair))
        frequent = (ends - starts) * 16 > docs
        weight = 1 << max(0, plane - 1)
        rare = np.repeat(~frequent, ends - starts)
        bits = []
        for s, e in zip(starts[frequent], ends[frequent]):
            row = np.zeros(docs, np.uint8)
            row[place[s:e]] = 1
            bits.append(np.packbits(row, bitorder="little").tobytes())
        lists = pa.Array.from_buffers(pa.binary(), int((~frequent).sum()), [None, pa.py_buffer(
            np.concatenate(([0], np.cumsum(2 * (ends - starts)[~frequent]))).astype(np.int32)), pa.py_buffer(place[rare].tobytes())])
        for kind, packed in ((~frequent, lists), (frequent, pa.array(bits, pa.binary()))):
            keys, n = pair[starts[kind]], len(packed)
            if n:
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(n, block)), pa.array((keys >> np.uint64(24)).astype(np.int32)),
                    pa.array((keys & np.uint64(0xFFFFFF)).astype(np.int32)), pa.array(np.full(n, weight if plane else 0, np.int32)),
                    pa.array(np.full(n, packed is not lists)), packed], names=["block", "a", "b", "weight", "dense", "docs"])


def encoded_blocks(docs: DataFrame, doc_id: str, text: str, ranks: bytes, model: bytes) -> DataFrame:
    """Encode every text once. Rows with a ``place`` are documents, the others bitmaps of their block."""
    files = docs.sparkSession.sparkContext.broadcast((ranks, model))  # two vocabulary files, a megabyte each
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    schema = StructType([rows.schema["id"], *docs.sparkSession.createDataFrame(
        [], f"place int, {', '.join(f'{c} long' for c in COUNTS)}, groups_sha256 string, {POSTING}").schema.fields])
    schema = StructType([StructField(f.name, f.dataType) for f in schema])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _loaded.get(0) or _loaded.setdefault(0, Tokenizers(*files.value))
        full = None

        def padded(batch: pa.RecordBatch) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([batch.column(f.name).cast(f.type) if f.name in batch.schema.names
                                               else pa.nulls(len(batch), f.type) for f in full], schema=full)

        block, place, size, found = TaskContext.get().partitionId() << 32, 0, 0, []
        for batch in batches:
            if full is None:
                from pyspark.sql.pandas.types import to_arrow_schema
                full = pa.schema([pa.field("id", batch.schema.field("id").type), *list(to_arrow_schema(schema))[1:]])
            start, out = 0, []
            for n, words in enumerate(batch.column("text")):
                words = words.as_py()
                ids = tokenizers.encode(words)
                if ids is None:
                    out.append((place, 0, 0, 0, 0, ""))
                else:
                    at_a, at_b, written = tokenizers.align(*ids)
                    out.append((place, len(ids[0]), len(ids[1]), len(at_a), len(at_a), hashlib.sha256(written.encode()).hexdigest()))
                    found.append((np.full(len(at_a), place, np.uint16), ids[0][at_a].astype(np.int32), ids[1][at_b].astype(np.int32)))
                place, size = place + 1, size + len(words or "")
                if size >= BLOCK_BYTES or place == BLOCK_DOCS or n == len(batch) - 1:
                    named = dict(zip(("place", *COUNTS, "groups_sha256"), zip(*out)))
                    yield padded(pa.RecordBatch.from_pydict({"id": batch.column("id").slice(start, len(out)), **{k: pa.array(v) for k, v in named.items()},
                                                             "block": pa.array([block] * len(out))}))
                    start, out = n + 1, []
                if size >= BLOCK_BYTES or place == BLOCK_DOCS:
                    yield from map(padded, _bitmaps(block, place, *map(np.concatenate, zip(*found))) if found else ())
                    block, place, size, found = block + 1, 0, 0, []
        if found:
            yield from map(padded, _bitmaps(block, place, *map(np.concatenate, zip(*found))))

    return rows.mapInArrow(encode, schema)


def pair_counts(postings: DataFrame) -> DataFrame:
    """Per pair of tokens (a, b): documents that hold it linked, and links in all of them."""
    bits = F.when(F.col("dense"), F.bitmap_count("docs")).otherwise(F.octet_length("docs") / 2).cast("long")
    return postings.select("a", "b", "weight", bits.alias("bits")).groupBy("a", "b").agg(
        F.sum(F.when(F.col("weight") == 0, F.col("bits")).otherwise(0)).alias("documents"),
        F.sum(F.col("bits") * F.greatest("weight", F.lit(1))).alias("links"))


def _returned(table: pa.Table) -> pa.Table:
    """Add up the counts that a block's bitmaps bring to its documents."""
    columns = [table.column(c).to_numpy() for c in ("weight", "links", "best")]
    packed, dense = table.column("docs").to_pylist(), table.column("dense").to_numpy()
    held = [np.flatnonzero(np.unpackbits(np.frombuffer(d, np.uint8), bitorder="little")) if plain else np.frombuffer(d, "<u2")
            for d, plain in zip(packed, dense)]
    lengths, places = np.array([len(h) for h in held]), np.concatenate(held).astype(np.int64)
    weight, links, best = (np.repeat(c, lengths) for c in (np.maximum(columns[0], 1), columns[1], columns[2].astype(np.int64)))
    sums = np.zeros((2, places.max() + 1), np.int64)
    np.add.at(sums[0], places, weight * best)
    np.add.at(sums[1], places, weight * links)
    found = np.unique(places)
    return pa.table({"at_block": pa.array(np.full(len(found), table.column("block")[0].as_py())), "at_place": pa.array(found.astype(np.int32)),
                     "n_best": pa.array(sums[0][found]), "count_sum": pa.array(sums[1][found])})


def align_tokenizers(docs: DataFrame, ranks: bytes, model: bytes, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Per document and per pair of tokens, how two tokenizers agree on the corpus.

    ``ranks`` is a byte-level vocabulary (a line of base64 token and id each), ``model`` a piece model. Documents:
    id, n_a, n_b (tokens), n_groups (stretches between common ends), n_links, n_best (links whose pair is the
    most frequent of its B token, ties included), count_sum (the pairs' links added over the document's links)
    and groups_sha256. Pairs: a, b, documents, links. NULL and empty texts, and those a tokenizer does not give
    back byte by byte, have zeros. Repeated rows count as documents of their own; an empty table gives no rows.
    """
    rows = spooled(encoded_blocks(docs, doc_id, text, ranks, model), "alignment")
    postings = rows.filter("place IS NULL").select("block", "a", "b", "weight", "dense", "docs")
    pairs = spooled(pair_counts(postings), "alignment_pairs")
    highest = pairs.groupBy(F.col("b").alias("of")).agg(F.max("links").alias("most"))
    scores = pairs.join(highest, F.col("b") == F.col("of")).select("a", "b", "links", (F.col("links") == F.col("most")).alias("best"))
    sums = postings.join(scores, ["a", "b"]).select("block", "weight", "dense", "docs", "links", "best").groupBy("block").applyInArrow(
        _returned, "at_block long, at_place int, n_best long, count_sum long")
    documents = rows.filter("place IS NOT NULL").join(sums, (F.col("block") == F.col("at_block")) & (F.col("place") == F.col("at_place")), "left")
    return documents.select(F.col("id").alias(doc_id), *COUNTS, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")],
                            "groups_sha256"), pairs


def run_align_tokenizers(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the byte-level and the piece vocabulary of ``tokenizer_dir`` (default: $TOKENIZER_DIR) over ``documents``."""
    small_batches(spark)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = []
    for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"):
        with open(f"{folder}/{name}", "rb") as f:
            files.append(f.read())
    return align_tokenizers(read_table(spark, data_dir, "documents", ["doc_id", "text"]), *files)[0]
