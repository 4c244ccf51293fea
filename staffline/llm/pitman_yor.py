"""Language-model scores from a hierarchical Pitman-Yor process.

Every word seen in training has a restaurant whose customers are the tokens that follow it. All restaurants
share one parent, which rests on a uniform distribution over the vocabulary. Gibbs sweeps reseat every
word's customers by the Chinese restaurant rule, given the sizes of all restaurants after the sweep before.
Predictive probabilities are averaged over several seatings.

The model covers every training token and is never gathered in one place. Pairs of a word and the one before
it are dealt to parts by the word's hash, so a word's customers in all restaurants lie together; the few words
that would overload a part are dealt by the pair instead, and only their sums are known everywhere. After a
sweep, parts tell each other the tables of the restaurants they have customers in.

To score, each batch of documents sends every part the pairs that lie there and gets back sums per document.
A pair's log-probability is the weight its restaurant gives the parent plus a rest that depends on the pair.
Every token is followed by one other, if the closing symbol is taken to precede a text, so the part that holds
a token also adds the weight of that token's own restaurant, and one question per pair is enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm.common import fold, mix64, small_batches, uniform, word_hashes
from staffline.sources.tables import read_table
from staffline.workspace import run_database, spooled

#: The closing symbol, a number like those of words.
END = np.array([0x9E3779B97F4A7C15], np.uint64)
CHUNK_CHARS, CHUNK_DOCS, PART_TOKENS = 6_000_000, 60_000, 1_500_000
#: The share of documents that shows which words are frequent; this decides where pairs lie, not what is counted.
LAYOUT_SHARE = 1 / 16
PAIRS = "part int, words binary, runs binary, contexts binary, counts binary"
SIZES = "part int, sender int, tables binary, sums array<double>"
#: What a part answers for a document: known tokens and both log-probabilities of the tokens that lie there.
ANSWER = np.dtype([("known", "<u4"), ("base", "<f8"), ("score", "<f4")])
#: Words are known by 48 bits of their hash: of a hundred million words, about twenty pairs share one.
KEPT_BITS = np.uint64(0xFFFF_FFFF_FFFF_0000)


def packed(hashes: np.ndarray) -> bytes:
    """Six bytes for each word hash."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def chunks(batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per chunk of documents: ids, tokens of each document, word hashes with a closing symbol after each document."""
    found: list[np.ndarray] = []
    first = chars = 0
    ids = batch["id"].to_numpy()
    for at, text in enumerate(batch["text"]):
        found += word_hashes(text, lower=True), END
        chars += len(text or "")
        if chars >= CHUNK_CHARS or at + 1 - first == CHUNK_DOCS or at + 1 == len(batch):
            yield ids[first:at + 1], np.array([len(f) + 1 for f in found[::2]]), np.concatenate(found) & KEPT_BITS
            found, first, chars = [], at + 1, 0


def pair_keys(word: np.ndarray, context: np.ndarray) -> np.ndarray:
    return mix64(word + context * np.uint64(0x9E3779B97F4A7C15))


def _find(sorted_values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value is, and whether it is there."""
    if not len(sorted_values):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return at, sorted_values[at] == wanted


@dataclass
class Layout:
    """Which part holds a pair: by its word, or by the whole pair for the sorted hashes in ``frequent``."""

    parts: int
    frequent: np.ndarray

    def part(self, keys: np.ndarray) -> np.ndarray:
        return (((keys >> np.uint64(32)) * np.uint64(self.parts)) >> np.uint64(32)).astype(np.int64)

    def cuts(self, part: np.ndarray) -> list[tuple[int, slice]]:
        """Slices of sorted part numbers."""
        edges = np.searchsorted(part, np.arange(self.parts + 1))
        return [(p, slice(edges[p], edges[p + 1])) for p in range(self.parts) if edges[p] < edges[p + 1]]

    def deal(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[int, slice]]]:
        """A chunk's distinct pairs in order of parts, as words and contexts; the pair of each token; the parts' slices."""
        known, at = np.unique(symbols, return_inverse=True)
        pairs, pair = np.unique(at * len(known) + np.roll(at, 1), return_inverse=True)  # a chunk ends with the closing symbol
        word, context = known[pairs // len(known)], known[pairs % len(known)]
        spread = _find(self.frequent, known)[1][pairs // len(known)]
        part = self.part(np.where(spread, pair_keys(word, context), word))
        order = np.argsort(part, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        return word[order], context[order], place[pair], self.cuts(part[order])


def _runs(values: np.ndarray) -> tuple[bytes, bytes]:
    """Neighbouring equal values once each, and how often they stand there."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
    return packed(values[starts]), np.diff(np.append(starts, len(values))).astype(np.uint32).tobytes()


def _unpack(values: bytes, runs: bytes) -> np.ndarray:
    return np.repeat(unpacked(values), np.frombuffer(runs, np.uint32))


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, _, symbols in chunks(batch):
            found, n = np.unique(symbols, return_counts=True)
            yield pd.DataFrame({"word": found.view(np.int64), "n": n})


def _counts(layout: Layout):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, _, symbols in chunks(batch):
                word, context, pair, cuts = layout.deal(symbols)
                n = np.bincount(pair).astype(np.uint32)
                yield pd.DataFrame([(p, *_runs(word[s]), packed(context[s]), n[s].tobytes()) for p, s in cuts],
                                   columns=["part", "words", "runs", "contexts", "counts"])
    return rows


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    word = np.concatenate([_unpack(w, r) for w, r in zip(rows["words"], rows["runs"])])
    context, n = unpacked(b"".join(rows["contexts"])), np.frombuffer(b"".join(rows["counts"]), np.uint32)
    order = np.lexsort((context, word))
    word, context, n = word[order], context[order], n[order].astype(np.int64)
    if len(word):
        first = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (context[1:] != context[:-1])]))
        word, context, n = word[first], context[first], np.add.reduceat(n, first)
    found, runs = _runs(word)
    return pd.DataFrame({"part": rows["part"].iloc[:1], "words": [found], "runs": [runs], "contexts": [packed(context)], "counts": [n.tobytes()]})


@dataclass
class Sizes:
    """What all parts know: totals, the parent's customers and tables, and sums of the frequent words."""

    vocabulary: int
    tokens: int
    discount: tuple[float, float]
    customers: float
    tables: float
    totals: np.ndarray
    parents: np.ndarray
    strength: float = 1.0
    seed: int = 0

    @property
    def spread(self) -> float:
        """Weight of a new table in the parent for any one word."""
        return (self.strength + self.discount[0] * self.tables) / (self.vocabulary + 1)

    def parent(self, sent: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Seat words' customers in the parent: their tables and the words' probabilities."""
        low = self.discount[0]
        own = seat(sent, np.full(len(sent), self.spread), low, rng)
        return own, (sent - low * own + self.spread) / (self.strength + self.customers)


def seat(customers: np.ndarray, new: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables taken by each word's customers, seated one after another.

    ``new`` is the weight of an empty table; occupied ones weigh their customers less the discount. Past 32
    customers they are seated in groups of three percent, within which the odds barely move.
    """
    tables = (customers > 0).astype(np.float64)
    seated, waiting = 1, np.flatnonzero(customers > 1)
    while len(waiting):
        group = max(1, seated // 32)
        odds = new[waiting] / (new[waiting] + seated - discount * tables[waiting])
        tables[waiting] += rng.binomial(np.minimum(group, customers[waiting] - seated), np.clip(odds, 0, 1))
        seated += group
        waiting = waiting[customers[waiting] > seated]
    return tables


class Part:
    """The pairs of one part with their counts, and the tables of the restaurants they sit in."""

    def __init__(self, row, layout: Layout, heard: pd.DataFrame | None = None):
        self.part, self.n, self.contexts = int(row.part), np.frombuffer(row.counts, np.int64), unpacked(row.contexts)
        self.words = np.union1d(unpacked(row.words), layout.frequent)
        self.word = np.repeat(np.searchsorted(self.words, unpacked(row.words)).astype(np.int32), np.frombuffer(row.runs, np.uint32))
        self.total = np.bincount(self.word, self.n, len(self.words)).astype(np.int64)
        self.shared = np.searchsorted(self.words, layout.frequent)
        self.alone = np.ones(len(self.words), bool)
        self.alone[self.shared] = False
        # Restaurants that matter here: those of the pairs, and those of the words themselves.
        self.restaurants = np.union1d(self.contexts, self.words)
        self.context, self.own = (np.searchsorted(self.restaurants, w).astype(np.int32) for w in (self.contexts, self.words))
        if heard is not None:
            self.tables = np.frombuffer(b"".join(heard.sort_values("sender")["tables"]), np.uint32).astype(np.float64)

    def seatings(self, sizes: Sizes, draws: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Gibbs draws: tables of the pairs, customers and tables of words in the parent, parent probabilities."""
        rng = np.random.default_rng([sizes.seed, self.part])
        high, parent = sizes.discount[1], self.total / sizes.tokens
        parent[self.shared] = sizes.parents
        weight = sizes.strength + high * self.tables[self.context]
        for _ in range(draws):
            tables = seat(self.n, weight * parent[self.word], high, rng)
            sent = np.bincount(self.word, tables, len(self.words)).astype(np.int64)
            own, parent = sizes.parent(sent, rng)
            parent[self.shared] = sizes.parents
            yield tables, sent, own, parent

    def asks(self, layout: Layout) -> pd.DataFrame:
        """The restaurants that matter here, for the parts that add up their tables."""
        out = [(p, self.part, packed(self.restaurants[s])) for p, s in layout.cuts(layout.part(self.restaurants))]
        return pd.DataFrame(out, columns=["to", "part", "restaurants"])

    def told(self, layout: Layout, tables: np.ndarray, sent: np.ndarray, own: np.ndarray) -> pd.DataFrame:
        """Tables of these restaurants, in the order of ``asks``, and sums for all."""
        here = np.bincount(self.context, tables, len(self.restaurants)).astype(np.uint32)
        kinds = np.bincount(self.word, minlength=len(self.words))[self.alone]
        sums = [self.alone.sum(), self.n.sum(), (kinds == 1).sum(), (kinds == 2).sum(), (self.n == 1).sum(), (self.n == 2).sum(),
                sent[self.alone].sum(), own[self.alone].sum(), *sent[self.shared], *self.total[self.shared]]
        out = [(p, self.part, here[s].tobytes(), None) for p, s in layout.cuts(layout.part(self.restaurants))]
        return pd.DataFrame([*out, (self.part, self.part, None, np.array(sums, np.float64))], columns=["to", "part", "tables", "sums"])

    def predict(self, sizes: Sizes, draws: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log10 of: words' probabilities in the parent, pairs' probabilities over the parent's weight, and words' weights of the parent."""
        parents, inside = np.zeros(len(self.words)), np.zeros(len(self.n))
        for tables, _, _, parent in self.seatings(sizes, draws):
            parents += parent / draws
            inside += (self.n - sizes.discount[1] * tables) / draws
        weight = sizes.strength + sizes.discount[1] * self.tables
        total = self.total.copy()
        total[self.shared] = sizes.totals
        return np.log10(parents), np.log10(inside / weight[self.context] + parents[self.word]), np.log10(weight[self.own] / (sizes.strength + total))


def _add_up(key, asked: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
    """Total tables of each restaurant, sent back to every part that asked."""
    out = told.loc[told["sums"].notna(), ["part", "sums"]].assign(sender=key[0], tables=None)
    if len(asked):
        asked, told = asked.sort_values("part"), told[told["sums"].isna()].sort_values("part")
        _, place = np.unique(unpacked(b"".join(asked["restaurants"])), return_inverse=True)
        tables = np.bincount(place, np.frombuffer(b"".join(told["tables"]), np.uint32)).astype(np.uint32)[place]
        ends = np.cumsum([len(t) // 4 for t in told["tables"]])
        back = pd.DataFrame({"part": told["part"], "sums": None, "sender": key[0], "tables": [t.tobytes() for t in np.split(tables, ends[:-1])]})
        out = pd.concat([out, back]) if len(out) else back
    return out[["part", "sender", "tables", "sums"]]


@dataclass
class PitmanYor:
    """A trained model: pairs by part, the tables of their restaurants, and what all parts know."""

    layout: Layout
    sizes: Sizes
    pairs: DataFrame
    tables: DataFrame


def learn(texts: DataFrame, sweeps: int = 3, seed: int = 1) -> PitmanYor | None:
    """Seat every token of the (id, text) rows; None when there are no rows."""
    if texts.isEmpty():
        return None
    spark = texts.sparkSession
    sample = spooled(texts.filter(uniform(F.col("id"), F.lit("layout")) < LAYOUT_SHARE).mapInPandas(_word_counts, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n")), "pitman_yor")
    seen = sample.agg(F.sum("n")).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(seen / LAYOUT_SHARE / PART_TOKENS))
    frequent = [r.word for r in sample.filter(F.col("n") * 4 * parts >= seen).collect()] if seen >= 100 * parts else []
    layout = Layout(parts, np.sort(np.array(frequent, np.int64).view(np.uint64)))

    # Bucketed tables stay where they are in every sweep.
    database = run_database(spark, "pitman_yor")

    def bucketed(rows: DataFrame, by: str, name: str) -> DataFrame:
        rows.write.bucketBy(parts, by).saveAsTable(f"{database}.{name}")
        return spark.table(f"{database}.{name}")

    def each(make, schema: str) -> DataFrame:
        def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for row in batch.itertuples():
                    yield make(Part(row, layout))
        return pairs.mapInPandas(rows, schema)

    empty = spark.range(parts).select(F.col("id").cast("int").alias("part"), *[F.lit(b"").alias(c) for c in ("words", "runs", "contexts", "counts")])
    pairs = bucketed(texts.mapInPandas(_counts(layout), PAIRS).unionByName(empty).repartition(parts, "part").groupBy("part").applyInPandas(
        _merge, PAIRS), "part", "pairs")
    asked = bucketed(each(lambda part: part.asks(layout), "to int, part int, restaurants binary").repartition(parts, "to"), "to", "restaurants")

    def exchanged(told: DataFrame) -> tuple[DataFrame, np.ndarray]:
        heard = spooled(asked.groupBy("to").cogroup(told.groupBy("to")).applyInPandas(_add_up, SIZES), "pitman_yor")
        sums = heard.select(F.posexplode("sums").alias("k", "x")).groupBy("k").agg(F.sum("x").alias("x")).orderBy("k").collect()
        return heard.filter("sums IS NULL").select("part", "sender", "tables"), np.array([r.x for r in sums])

    def start(part: Part) -> pd.DataFrame:
        return part.told(layout, np.ones(len(part.n)), np.bincount(part.word, minlength=len(part.words)), np.ones(len(part.words)))

    told = "to int, part int, tables binary, sums array<double>"
    tables, sums = exchanged(each(start, told))
    count = len(layout.frequent)
    discount = tuple(min(max(once / max(once + 2 * twice, 1), 0.1), 0.95) for once, twice in (sums[2:4], sums[4:6]))
    sizes = Sizes(int(sums[0]) + count, int(sums[1]), discount, 0, 0, sums[8 + count:], np.zeros(count), seed=seed)

    def settle(sums: np.ndarray) -> None:
        """Take over the sums of a sweep, and seat the frequent words' customers in the parent."""
        sent = sums[8:8 + count].astype(np.int64)
        sizes.customers, sizes.tables = sums[6] + sent.sum(), sizes.tables or sums[7] + count
        own, sizes.parents = sizes.parent(sent, np.random.default_rng([sizes.seed, parts]))
        sizes.tables = sums[7] + own.sum()

    settle(sums)
    for sweep in range(sweeps):
        sizes.seed = seed + sweep

        def reseat(key, here: pd.DataFrame, heard: pd.DataFrame) -> pd.DataFrame:
            part = Part(next(here.itertuples()), layout, heard)
            *_, (seated, sent, own, _) = part.seatings(sizes, 2)
            return part.told(layout, seated, sent, own)

        tables, sums = exchanged(pairs.groupBy("part").cogroup(tables.groupBy("part")).applyInPandas(reseat, told))
        settle(sums)
    return PitmanYor(layout, sizes, pairs, tables)


def _questions(layout: Layout):
    """What each chunk of documents asks of every part; one more row has its ids and lengths."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, task = 0, TaskContext.get().partitionId()
        for batch in batches:
            for ids, lengths, symbols in chunks(batch):
                word, context, pair, cuts = layout.deal(symbols)
                doc = np.repeat(np.arange(len(ids), dtype=np.uint16), lengths)[np.argsort(pair, kind="stable")]
                n = np.bincount(pair).astype(np.uint32)
                ends = np.concatenate([[0], np.cumsum(n, dtype=np.int64)])
                chunk, number = task * (1 << 32) + number, number + 1
                out = [(p, chunk, *_runs(word[s]), packed(context[s]), n[s].tobytes(), doc[ends[s.start]:ends[s.stop]].tobytes(), None, None) for p, s in cuts]
                out.append((chunk % layout.parts, chunk, b"", b"", b"", b"", b"", ids, lengths))
                yield pd.DataFrame(out, columns=["part", "chunk", "words", "runs", "contexts", "counts", "docs", "ids", "lengths"])
    return rows


def _answers(layout: Layout, sizes: Sizes):
    def rows(key, here: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        heard, asked = asked[asked["chunk"].isna()], asked[asked["chunk"].notna()]
        part = Part(next(here.itertuples()), layout, heard)
        parents, found, weights = part.predict(sizes)
        keys = pair_keys(part.words[part.word], part.contexts)
        order = np.argsort(keys)
        keys, found = keys[order], found[order]
        total = part.total.copy()
        total[part.shared] = sizes.totals
        unseen = math.log10(sizes.spread / (sizes.strength + sizes.customers))
        docs, sums = [], []
        for q in asked.itertuples():
            word, n = _unpack(q.words, q.runs), np.frombuffer(q.counts, np.uint32)
            at, known = _find(part.words, word)
            pair, met = _find(keys, pair_keys(word, unpacked(q.contexts)))
            value = np.zeros((len(word), 3))
            if len(part.words):
                value[:, 0], value[:, 1] = known, np.where(known, total[at], 0)
                value[:, 2] = np.where(known, parents[at] + weights[at], unseen)
                value[met, 2] = found[pair[met]] + weights[at[met]]
            else:
                value[:, 2] = unseen
            value[:, 1] = np.log10((value[:, 1] + 0.5) / (sizes.tokens + 0.5 * (sizes.vocabulary + 1)))
            present, place = np.unique(np.frombuffer(q.docs, np.uint16), return_inverse=True)
            docs.append(present.tobytes())
            answer = np.zeros(len(present), ANSWER)
            for name, v in zip(ANSWER.names, value.T):
                answer[name] = np.bincount(place, np.repeat(v, n), len(present))
            sums.append(answer.tobytes())
        return asked[["chunk", "ids", "lengths"]].assign(docs=docs, sums=sums)
    return rows


def _totals(rows: pd.DataFrame) -> pd.DataFrame:
    head = rows[rows["ids"].notna()].iloc[0]
    sums = {name: np.zeros(len(head["ids"])) for name in ANSWER.names}
    for docs, more in zip(rows["docs"], rows["sums"]):
        at, more = np.frombuffer(docs, np.uint16), np.frombuffer(more, ANSWER)
        for name, total in sums.items():
            total[at] += more[name]
    return pd.DataFrame({"id": head["ids"], "n_tokens": head["lengths"], "n_known": sums["known"].astype(np.int64),
                         "base_score": sums["base"], "score": sums["score"]})


def score(docs: DataFrame, model: PitmanYor | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, n_tokens, n_known, train_tokens, base_score, score, perplexity.

    Words are cut at ASCII white space with A to Z lower-cased; an end token closes every document, so NULL and
    empty texts have one token. ``score`` is the text's log10 probability, ``base_score`` that of add-half
    single-word counts. With no model, scores are NULL. Rows that repeat an id are scored each; an empty table
    gives no rows.
    """
    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    if model is None:
        none = F.lit(None).cast("double")
        return source.select(F.col("id").alias(doc_id), F.lit(None).cast("long").alias("n_tokens"), F.lit(0).cast("long").alias("n_known"),
                             F.lit(0).cast("long").alias("train_tokens"), none.alias("base_score"), none.alias("score"), none.alias("perplexity"))
    asked = source.mapInPandas(
        _questions(model.layout),
        f"part int, chunk long, words binary, runs binary, contexts binary, counts binary, docs binary, ids array<{kind}>, lengths array<long>")
    asked = asked.unionByName(model.tables, allowMissingColumns=True)
    answered = model.pairs.groupBy("part").cogroup(asked.groupBy("part")).applyInPandas(
        _answers(model.layout, model.sizes), f"chunk long, ids array<{kind}>, lengths array<long>, docs binary, sums binary")
    scored = answered.groupBy("chunk").applyInPandas(_totals, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(doc_id), "n_tokens", "n_known", F.lit(model.sizes.tokens).cast("long").alias("train_tokens"),
                         "base_score", "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))


def run_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score ``documents`` with a model of four of their five folds."""
    small_batches(spark)
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    model = learn(docs.filter(fold("doc_id", 5) != 1).withColumnRenamed("doc_id", "id"))
    return score(docs, model).withColumn("held_out", fold("doc_id", 5) == 1).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")
