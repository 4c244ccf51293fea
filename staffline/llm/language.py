"""Language identification with Kneser-Ney character models.

Every language has an interpolated Kneser-Ney model of the letters inside words. A text goes to the
language whose model needs the fewest bits per letter. A text that needs more bits than the
calibration texts of its length did is rejected: it is in none of the languages learned.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import chain, count, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.common import fold, uniform
from staffline.llm.ngram_models import ClassModels, count_grams
from staffline.sources.tables import read_table

LETTERS = re.compile(r"[^\W\d_]+")
START, END = "\x02", "\x03"
UNKNOWN = "und"
#: Texts are scored a slice at a time, and known words are forgotten beyond this many, to bound memory.
SLICE_CHARS, KNOWN_WORDS = 2_000_000, 300_000
#: Words whose grams are counted at once when learning.
SLICE_WORDS = 50_000


@cache
def _letter_table() -> np.ndarray:
    """For every code point, whether ``LETTERS`` takes it."""
    table = np.zeros(0x110000, dtype=bool)
    for run in LETTERS.finditer("".join(map(chr, range(len(table))))):
        table[run.start():run.end()] = True
    return table


def letter_grams(words: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The grams that predict each letter and the end of every run of letters, and the word each belongs to.

    Runs are cut from all words at once, so that no word or run becomes an object of its own.
    """
    codes = np.frombuffer("\n".join(words).lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letter_table()[codes]
    edges = np.flatnonzero(np.diff(letter, prepend=False, append=False))
    start, length = edges[::2], edges[1::2] - edges[::2]
    if not len(start):
        return np.zeros((0, order), np.uint32), np.zeros(0, np.int64)
    # Every run gets its start marks before it and one end mark behind it.
    symbols = np.full(length.sum() + order * len(start), ord(START), np.uint32)
    run = np.repeat(np.arange(len(start)), length)
    symbols[np.arange(len(run)) + order * run + order - 1] = codes[letter]
    symbols[np.cumsum(length + order) - 1] = ord(END)
    grams = np.lib.stride_tricks.sliding_window_view(symbols, order)
    word = np.cumsum(codes == ord("\n"))[start]
    return grams[grams[:, -1] != ord(START)], np.repeat(word, length + 1)


class LanguageModel:
    """Character models of the learned languages and the bits per letter above which texts are rejected."""

    def __init__(self, languages: list[str], words: pd.DataFrame, order: int):
        classes = words["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy()
        self.languages, self.order = languages, order
        # Words hold many more grams than distinct ones, so they are counted a slice at a time.
        parts = []
        for top in range(0, len(words), SLICE_WORDS):
            grams, word = letter_grams(list(words["word"].iloc[top:top + SLICE_WORDS]), order)
            parts.append(count_grams(grams, classes[top + word], words["n"].to_numpy()[top + word], len(languages)))
        self.models = ClassModels(*map(np.concatenate, zip(*parts)), len(languages), 0x110000)
        self.limits: dict[int, float] = {}

    def score_words(self, words: list[str]) -> np.ndarray:
        """Per word: bits needed in each language, then the number of symbols."""
        grams, word = letter_grams(words, self.order)
        bits = -self.models.log_probability(grams) / np.log(2)
        return np.column_stack([np.bincount(word, b, len(words)) for b in (*bits.T, np.ones(len(word)))])

    def score(self, texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        """Per text: language, score, bits per letter, letters (0 when it has none)."""
        index = defaultdict(count().__next__)  # numbers words as they come
        table = np.zeros((0, len(self.languages) + 1))
        for batch in texts:
            sums = []
            for part in slices(batch):
                split = [t.split() for t in part]
                flat = list(chain.from_iterable(split))
                if len(index) > KNOWN_WORDS:
                    index, table = defaultdict(count().__next__), table[:0]
                known = len(index)
                places = np.fromiter(map(index.__getitem__, flat), np.int64, len(flat))
                if len(index) > known:
                    table = np.concatenate([table, self.score_words(list(islice(index, known, None)))])
                rows = table[places]
                ends = np.cumsum([0] + [len(s) for s in split])
                running = np.concatenate([np.zeros((1, table.shape[1])), np.cumsum(rows, axis=0)])
                sums.append(running[ends[1:]] - running[ends[:-1]])
            yield self._decide(np.concatenate(sums) if sums else np.zeros((0, len(self.languages) + 1)))

    def _decide(self, sums: np.ndarray) -> pd.DataFrame:
        letters = sums[:, -1]
        bits = sums[:, :-1] / np.maximum(letters, 1)[:, None]
        best = bits.argmin(axis=1)
        # Odds of the languages from the difference in bits, for at most 40 letters: longer texts are all but certain.
        odds = np.exp2((bits.min(axis=1)[:, None] - bits) * np.minimum(letters, 40)[:, None]).sum(axis=1)
        found = letters > 0
        return pd.DataFrame({
            "lang_pred": np.where(found, np.array(self.languages, dtype=object)[best], UNKNOWN),
            "score": np.where(found, 1 / odds, 0.0), "bits": np.where(found, bits.min(axis=1), 0.0),
            "letters": letters.astype(np.int64)})


def slices(batch: pd.Series) -> Iterator[list[str]]:
    """Cut a batch of texts into lists of about ``SLICE_CHARS`` characters, NULL as empty."""
    part, size = [], 0
    for text in batch:
        part.append(text or "")
        size += len(part[-1])
        if size >= SLICE_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: dict[str, Counter] = {}
        for lang, text in zip(batch["lang"], batch["text"]):
            counts.setdefault(lang, Counter()).update(text.split())
        rows = [(lang, w, n) for lang, c in counts.items() for token, n in c.items() for w in LETTERS.findall(token.lower())]
        yield pd.DataFrame(rows, columns=["lang", "word", "n"])


def length_class(letters):
    """Texts of a similar number of letters share a rejection limit; from 512 letters on, all do."""
    return F.least(F.floor(F.log2(F.greatest(letters, F.lit(1)))), F.lit(9)).cast("int")


def learn_languages(labelled: DataFrame, order: int = 5, max_chars: int = 6_000_000, calibration: float = 0.25,
                    kept: float = 0.999, margin: float = 1.15) -> LanguageModel | None:
    """Fit the models on (id, text, lang) rows; None when no row has a language and letters.

    At most about ``max_chars`` characters are read per language, from documents drawn by a hash of
    their id, which also bounds the size of the model sent to the executors. The share ``calibration``
    of them sets the rejection limits instead: per length, the bits per letter that the share ``kept``
    of true texts stay below, times ``margin``. Every language with letters is learned, from one text if it has no more.
    """
    rows = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    draw = uniform(F.col("id"), F.lit("calibration"))
    # The text with the highest draw is always learned from, so that no language is left without any.
    totals = {r.lang: r for r in rows.groupBy("lang").agg(
        F.sum(F.length("text")).alias("n"), F.max(F.when(F.col("text").rlike(r"\p{L}"), draw)).alias("top")).collect() if r.top is not None}
    if not totals:
        return None

    def per_language(value) -> Column:
        return F.element_at(F.create_map(*[F.lit(x) for k, r in totals.items() for x in (k, value(r))]), F.col("lang"))

    top = per_language(lambda r: r.top)
    sample = rows.filter((uniform(F.col("id"), F.lit("sample")) < per_language(lambda r: min(1.0, max_chars / r.n))) | (draw == top))
    calibrates = (draw < calibration) & (draw < top)
    words = sample.filter(~calibrates).select("lang", "text").mapInPandas(_word_counts, "lang string, word string, n long").groupBy(
        "lang", "word").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    if not len(words):
        return None
    words = words.sort_values(["lang", "word"], ignore_index=True)
    model = LanguageModel(sorted(words["lang"].unique()), words, order)
    tested = identify(sample.filter(calibrates), model, "id").filter("letters > 0")
    limits = {r.k: r.bits for r in tested.groupBy(length_class(F.col("letters")).alias("k")).agg(
        F.percentile_approx("bits", kept, 10_000).alias("bits")).collect()}
    highest = 0.0
    for k in range(9, -1, -1):  # a shorter text varies more, so its limit is never the lower one
        highest = max(highest, limits.get(k, 0.0))
        model.limits[k] = highest * margin if highest else float("inf")
    return model


def identify(docs: DataFrame, model: LanguageModel | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, lang_pred, score, bits, letters, rejected.

    NULL texts and texts without a letter get ``und``, a score of 0 and are rejected, as is every
    text when nothing was learned. Of languages that fit equally well, the first by code point is taken.
    Rows that repeat an id are judged each; an empty table gives no rows.
    """
    if model is None:
        return docs.select(doc_id, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("bits"),
                           F.lit(0).cast("long").alias("letters"), F.lit(True).alias("rejected"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, bits double, letters long")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        yield from shared.value.score(texts)

    limits = F.create_map(*[F.lit(x) for k, v in model.limits.items() for x in (k, float(v))]) if model.limits else None
    # A filter on the result would move below it and score every text a second time, in Python workers of its own,
    # if Spark took the scores to be repeatable.
    out = docs.select(doc_id, scored.asNondeterministic()(F.col(text)).alias("s")).select(doc_id, "s.*")
    above = F.col("bits") > F.element_at(limits, length_class(F.col("letters"))) if limits is not None else F.lit(False)
    return out.withColumn("rejected", (F.col("letters") == 0) | above)


def keep_known_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", **options) -> DataFrame:
    """The documents that are in a learned language, with all their columns; rejected ones go."""
    model = learn_languages(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")), **options)
    # The text is scored beside the row's own columns, so no join is needed to filter it.
    rows = docs.select(F.struct("*").alias("doc"), F.col(text).alias("text"))
    return identify(rows, model, "doc").filter(~F.col("rejected")).select("doc.*")


def run_identify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of ``documents``, learned from three of their four folds."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    held_out = fold("doc_id", 4) == 2
    model = learn_languages(docs.filter(~held_out).withColumnRenamed("doc_id", "id"))
    return identify(docs, model).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "bits", "letters", "rejected")
