"""Helpers shared by the text operators."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def fold(doc_id: Column | str, folds: int) -> Column:
    """A document's fold for held-out splits: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(doc_id) if isinstance(doc_id, str) else doc_id, F.lit("")).cast("string")) % folds


def uniform(*parts: Column) -> Column:
    """A reproducible number in [0, 1) hashed from the given values."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0 ** -53)


def small_batches(spark: SparkSession, rows: int = 1500) -> None:
    """Hand texts to Python in batches of ``rows`` for the rest of the session, unless it has a limit of its own.

    Spark's standard of 10,000 rows is meant for numbers; so many texts fill tens of megabytes, several times over.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key) == "10000":
        spark.conf.set(key, rows)


def words(text: str | None, lower: bool = False) -> list[bytes]:
    """A text's words as UTF-8, on request with A to Z lower-cased.

    On bytes, ``split`` cuts at ASCII white space alone, as ``WORD`` does, and ``lower`` leaves other letters.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    return (raw.lower() if lower else raw).split()


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly (the finaliser of splitmix64)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


SPACE_BYTES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: A 64-bit number for each byte, and the factor between neighbouring places (odd, so it has an inverse).
BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
FACTOR = 0xD1342543DE82EF95
_powers: dict[int, np.ndarray] = {}


def _powers_of(factor: int, count: int) -> np.ndarray:
    """The first powers of a factor modulo 2**64, remembered for texts up to a megabyte."""
    known = _powers.get(factor)
    if known is None or len(known) < count:
        steps = np.full(max(count, 1 << 16), factor, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if count <= 1 << 20:
            _powers[factor] = known
    return known[:count]


def word_hashes(text: str | None, lower: bool = False) -> np.ndarray:
    """64-bit hashes of a text's words, as ``words`` cuts them, in order.

    A word's hash is a polynomial of its bytes, read off running sums over the whole text, so no word
    becomes an object of its own.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    data = np.frombuffer(raw.lower() if lower else raw, np.uint8)
    edges = np.flatnonzero(np.diff(SPACE_BYTES[data], prepend=True, append=True))
    start, end = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _powers_of(FACTOR, len(data)), out=sums[1:])
    return mix64((sums[end] - sums[start]) * _powers_of(pow(FACTOR, -1, 1 << 64), len(data))[start])


class WordHashes(dict):
    """64-bit hashes of words; hashes of known words are remembered, up to ``limit`` of them."""

    def __init__(self, limit: int = 300_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, found: list[bytes]) -> np.ndarray:
        if len(self) > self.limit:
            self.clear()
        return np.fromiter(map(self.__getitem__, found), np.uint64, len(found))


def window_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive symbols; different lengths hash differently."""
    count = len(symbols) - length + 1
    out = np.full(max(count, 0), length, np.uint64)
    factor = 1
    for k in range(length if count > 0 else 0):
        factor = factor * 0x9E3779B97F4A7C15 % (1 << 64)
        out += symbols[k:count + k] * np.uint64(factor)
    return mix64(out)


FILTER_BITS = 1 << 27


def filter_place(value: Column) -> Column:
    """A value's place in the shared filters."""
    return F.pmod(F.xxhash64(value), F.lit(FILTER_BITS))


def shared_filter(values: DataFrame, column: str, hashed: bool = False) -> Broadcast:
    """A bitmap of hashed values, 16 megabytes for any number of them, for every task to test against.

    It spares rows that cannot match a shuffle. A false hit costs time only, so callers decide exactly later.
    Values that are hashes already take two places, given by their bits.
    """
    value = F.col(column)
    if hashed:
        value = F.explode(F.array(value, F.shiftrightunsigned(value, 27)))
        places = values.select(value.alias("place")).select(F.col("place").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("place"))
    else:
        places = values.select(filter_place(value).alias("place"))
    spots = places.groupBy(F.floor(F.col("place") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(FILTER_BITS >> 6, np.int64)
    bitmap[spots["word"].to_numpy()] = spots["bits"].to_numpy()
    return values.sparkSession.sparkContext.broadcast(bitmap)


def passes(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which places are set."""
    return (bitmap[places >> 6] >> (places & 63)) & 1 == 1


def hash_passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have both their places set."""
    last = np.uint64(FILTER_BITS - 1)
    return passes(bitmap, (hashes & last).astype(np.int64)) & passes(bitmap, ((hashes >> np.uint64(27)) & last).astype(np.int64))
