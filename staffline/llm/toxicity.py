"""Toxicity scores from class-conditional Kneser-Ney word models.

One model learns toxic texts, the other ordinary ones. As usual for Kneser-Ney below the highest
order, a word counts once for each distinct word it follows, so a passage copied many times weighs
no more than one. Each class discounts its counts and spends the discount on the counts of both
classes together; rare words rest on those shared counts and tell nothing. A text's evidence is the
difference of both log-likelihoods per word in its most toxic passage, so one insult in a long text
still shows. A logistic curve fitted on texts kept back from the counts turns evidence into a score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.common import fold, uniform
from staffline.llm.language import KNOWN_WORDS, LETTERS
from staffline.sources.tables import read_table
from staffline.workspace import spooled


class ToxicityModel(dict):
    """Log-likelihood ratio of words, with the logistic curve of a text's evidence.

    Words with their punctuation are looked up once and remembered.
    """

    def __init__(self, ratios: dict[str, float], passage: int, slope: float = 1.0, offset: float = 0.0):
        super().__init__()
        self.ratios, self.passage, self.slope, self.offset = ratios, passage, slope, offset

    def __reduce__(self):
        return ToxicityModel, (self.ratios, self.passage, self.slope, self.offset)

    def __missing__(self, token: str) -> float:
        value = self[token] = sum(self.ratios.get(w, 0.0) for w in LETTERS.findall(token.lower()))
        return value

    def evidence(self, text: str | None) -> float:
        """The highest ratio per word over passages that start at every word; shorter texts are one passage, 0 without words."""
        tokens = (text or "").split()
        if not tokens:
            return 0.0
        if len(self) > KNOWN_WORDS:
            self.clear()
        ratios = np.fromiter(map(self.__getitem__, tokens), np.float64, len(tokens))
        length = min(self.passage, len(ratios))
        sums = np.concatenate([[0.0], np.cumsum(ratios)])
        return float((sums[length:] - sums[:-length]).max()) / length


def _followed_words(batches: Iterator[pd.DataFrame], texts: int = 500) -> Iterator[pd.DataFrame]:
    """Distinct (class, previous word, word) of every few texts, so that memory does not follow the size of batches."""
    for batch in batches:
        for start in range(0, len(batch), texts):
            part, pairs = batch.iloc[start:start + texts], set()
            for toxic, text in zip(part["toxic"], part["text"]):
                found = LETTERS.findall(text.lower())
                pairs.update((toxic, hash_pair) for hash_pair in zip(["", *found], found))
            yield pd.DataFrame([(t, a, b) for t, (a, b) in pairs], columns=["toxic", "before", "word"])


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 60) -> tuple[float, float]:
    """Slope and offset of a weighted logistic curve, by damped Newton steps with a light ridge."""
    scale = x.std() or 1.0
    rows, beta = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        gradient = rows.T @ (weight * (p - y)) + 0.1 * beta
        step = np.linalg.solve((rows * (weight * p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(2), gradient)
        beta -= np.clip(step, -2, 2)
    return float(beta[0] / scale), float(beta[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", max_chars: int = 24_000_000) -> DataFrame:
    """Texts to learn from: text, toxic and the ``share`` of their class that was drawn.

    At most about ``max_chars`` characters are drawn per class, by the text's hash, which bounds the model. The
    draw looks at ids, hashes and lengths only; the texts drawn are then fetched once and written. The ids drawn
    are written first: from the size of their files Spark sees whether it can send them to the texts, and so
    leave the texts where they are.
    """
    known = docs.filter(F.col(text).isNotNull()).select(doc_id, F.length(text).alias("chars"), F.xxhash64(text).alias("key")).join(
        labels.filter(F.col("toxic").isin(0, 1)).select(doc_id, F.col("toxic").cast("int").alias("toxic")), doc_id)
    known = spooled(known, "toxicity")
    share = known.groupBy("toxic").agg(F.least(F.lit(1.0), F.lit(float(max_chars)) / F.sum("chars")).alias("share"))
    drawn = spooled(known.join(F.broadcast(share), "toxic").filter(uniform(F.col("key"), F.lit("sample")) < F.col("share")).select(
        F.col(doc_id).alias("_id"), "toxic", "share"), "toxicity")
    return spooled(docs.join(drawn, F.col(doc_id) == F.col("_id")).select(F.col(text).alias("text"), "toxic", "share"), "toxicity")


def learn_toxicity(sample: DataFrame, min_contexts: int = 6, least_ratio: float = 9.0, passage: int = 50,
                   calibration: float = 0.3) -> ToxicityModel | None:
    """Fit the models on rows of ``labelled_sample``; None unless both classes have texts.

    Words seen after fewer than ``min_contexts`` different words rest on the shared counts, as do words whose
    classes differ by less than the factor ``least_ratio``: subjects and languages cause differences that
    small. The share ``calibration`` of the texts fits the curve.
    """
    share = {r.toxic: r.share for r in sample.filter(F.length("text") > 0).groupBy("toxic").agg(F.max("share").alias("share")).collect()}
    if len(share) < 2:
        return None
    sample = sample.withColumn("key", F.xxhash64("text"))
    calibrates = uniform(F.col("key"), F.lit("calibration")) < calibration
    counts = spooled(sample.filter(~calibrates).select("toxic", "text").mapInPandas(
        _followed_words, "toxic int, before string, word string").distinct().groupBy("word").agg(
        F.count_if(F.col("toxic") == 0).alias("c0"), F.count_if(F.col("toxic") == 1).alias("c1")), "toxicity")
    sums = counts.agg(*[f(c).alias(f"{n}{c[1]}") for c in ("c0", "c1") for n, f in (
        ("total", F.sum), ("once", lambda c: F.count_if(F.col(c) == 1)), ("twice", lambda c: F.count_if(F.col(c) == 2)),
        ("kinds", lambda c: F.count_if(F.col(c) > 0)))]).first()
    if not sums.total0 or not sums.total1:
        return None
    shared = (F.col("c0") + F.col("c1")) / float(sums.total0 + sums.total1)

    def likelihood(k: int):
        discount = max(sums[f"once{k}"], 1) / max(sums[f"once{k}"] + 2 * sums[f"twice{k}"], 1.5)
        spent = discount * sums[f"kinds{k}"] / sums[f"total{k}"]
        return F.greatest(F.col(f"c{k}") - discount, F.lit(0.0)) / float(sums[f"total{k}"]) + spent * shared

    ratio = F.log(likelihood(1) / likelihood(0))
    telling = counts.filter(F.col("c0") + F.col("c1") >= min_contexts).select("word", ratio.alias("ratio")).filter(
        F.abs("ratio") > math.log(least_ratio))
    model = ToxicityModel({r.word: r.ratio for r in telling.collect()}, passage)
    tested = score_toxicity(sample.filter(calibrates), model, "toxic").select("toxic", "evidence").toArrow().to_pandas()
    if tested["toxic"].nunique() == 2:
        tested = tested.sort_values(["evidence", "toxic"])
        model.slope, model.offset = _logistic(
            tested["evidence"].to_numpy(), tested["toxic"].to_numpy(), 1 / tested["toxic"].map(share).to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, evidence, score (0 to 1) and predicted (1 from a score of 0.5).

    NULL, empty and wordless texts have no evidence and get the curve's value at 0. With no model,
    every score is 0. An empty table gives no rows.
    """
    if model is None:
        return docs.select(doc_id, F.lit(0.0).alias("evidence"), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def evidence(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([shared.value.evidence(t) for t in batch], dtype="float64")

    score = 1 / (1 + F.exp(-(F.col("evidence") * model.slope + model.offset)))
    return docs.select(doc_id, evidence(F.col(text)).alias("evidence")).withColumn("score", score).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def run_score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of ``documents``, learned from the labels of four of their five folds."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"]).filter(fold("doc_id", 5) != 0)
    model = learn_toxicity(labelled_sample(docs, labels))
    return score_toxicity(docs, model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted", "evidence")
