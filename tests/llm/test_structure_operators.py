"""Alignment, sharding and conversation repair on small invented rows, against brute force."""

import hashlib
import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staffline.llm import conversation_repair as repair
from staffline.llm import sharding, token_alignment

DOCS = "doc_id long, text string, id long, block int, shard int"  # further columns share names used inside
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def docs(spark, texts):
    return spark.createDataFrame([(i, t, 7, 7, 7) for i, t in enumerate(texts)], DOCS)


def vocabularies():
    return [open(f"{TOKENIZERS}/{name}", "rb").read() for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def test_alignment_equals_brute_force(spark):
    rng = random.Random(4)
    common = ["alignment", "naïve", "日本語", "the", "  ", "x1\n", "<|endoftext|>", "won't", "\U0001f600", "..."]
    texts = [" ".join(rng.choice(common) for _ in range(rng.randrange(1, 40))) for _ in range(60)]
    texts += [None, "", " ", "holds ▁ itself", "the " * 5000, texts[0], texts[0]]
    a = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")
    sizes = token_alignment.Tokenizers(*vocabularies())
    links, want = [], []
    for text in texts:
        ids = ([], []) if not text or "▁" in text else (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text))
        ends = [dict(zip(itertools.accumulate(len(table[t]) for t in side), side)) for side, table in zip(ids, (sizes.a_bytes, sizes.b_bytes))]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = ["|".join(",".join(str(t) for at, t in e.items() if low < at <= high) for e in ends) for low, high in zip([0, *cuts], cuts)]
        links.append([(ends[0][c], ends[1][c]) for c in cuts])
        want.append((len(ids[0]), len(ids[1]), len(cuts), len(cuts), hashlib.sha256(";".join(groups).encode()).hexdigest() if cuts else ""))
    count = Counter(pair for found in links for pair in found)
    best = {q: max(n for (_, other), n in count.items() if other == q) for _, q in count}
    found, pairs = token_alignment.align_tokenizers(docs(spark, texts), *vocabularies())
    got = {r.doc_id: r for r in found.collect()}
    for i, (counts, own) in enumerate(zip(want, links)):
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) == counts
        assert (r.n_best, r.count_sum) == (sum(count[p] == best[p[1]] for p in own), sum(count[p] for p in own))
    held = Counter(p for found in links for p in set(found))
    assert {(r.a, r.b): (r.documents, r.links) for r in pairs.collect()} == {p: (held[p], n) for p, n in count.items()}
    assert token_alignment.align_tokenizers(docs(spark, texts).limit(0), *vocabularies())[0].count() == 0


def test_shards_are_even_and_move_little(spark, scratch):
    rng = random.Random(2)
    texts = [None, "", "é" * 3, *["copy"] * 900, *["x" * rng.randrange(2000) for _ in range(900)]]
    frame = docs(spark, texts)
    first = {r.doc_id: r for r in sharding.shard_documents(frame, f"{scratch}/map", 6).collect()}
    assert [first[i].size for i in range(4)] == [8, 8, 14, 12] and first[0].text_crc32 == 0
    for placed, shards in ((first, 6), ({r.doc_id: r for r in sharding.shard_documents(frame, f"{scratch}/map", 8).collect()}, 8)):
        loads, places = np.zeros(shards), [[] for _ in range(shards)]
        for r in placed.values():
            loads[r.shard] += r.size
            places[r.shard].append(r.slot)
        assert loads.max() - loads.min() < 0.02 * loads.mean()
        assert all(sorted(p) == list(range(len(p))) for p in places)
    moved = sum(r.size for i, r in placed.items() if r.shard != first[i].shard)
    assert moved < 0.35 * loads.sum()  # a quarter belongs to the two new shards
    assert sharding.last_version(spark, f"{scratch}/map") == 2 and sharding.read_map(spark, f"{scratch}/map", 1).count() > 900
    assert sharding.shard_documents(frame.limit(0), f"{scratch}/none", 3).count() == 0
    assert sharding.shard_documents(frame.unionByName(frame).withColumn("doc_id", F.lit(None).cast("long")), f"{scratch}/odd", 3).count() == 2 * len(texts)


def cheapest(turns):
    """The least cost and edits by trying every sequence of edits."""
    best = None

    def go(at, state, cost, edits, made):
        nonlocal best
        if best and cost > best[0]:
            return
        if at == len(turns) and state in "-a" and (best is None or (cost, edits) < best[:2]):
            best = (cost, edits, made)
        following = "a" if state == "u" else "u"
        if not edits.endswith("II"):
            go(at, following, cost + 2, edits + "I", [*made, (repair.ROLES[following], "")])
        if at < len(turns):
            role, text, fault = turns[at]
            go(at + 1, state, cost + 3, edits + "D", made)
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                if (state, role[:1]) in repair.MOVES:
                    go(at + 1, role[0], cost + extra, edits + "K", [*made, (role, text)])
                go(at + 1, following, cost + 2 + extra, edits + "R", [*made, (repair.ROLES[following], text)])

    go(0, "-", 0, "", [])
    return best


@pytest.mark.parametrize("stretch", [1, 3, 512])
def test_repair_equals_brute_force(spark, monkeypatch, stretch):
    """Invented turns: short and long stretches give the same repair as trying everything."""
    rng, rows = random.Random(stretch), []
    for conversation in [None, *range(60)]:
        for turn in range(rng.randrange(1, 7)):
            rows.append((conversation, rng.choice([None, turn, turn, 2 * turn]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]),
                         rng.choice(["Yes.", "No!", "Well", " ", None, "Why?", f"So {turn}."])))
    want = {}
    for conversation, own in itertools.groupby(rows, lambda r: r[0]):
        own = sorted(((t is not None, t or 0, t, r or " ", " " if x is None else x) for _, t, r, x in own), key=lambda r: (*r[:2], *r[3:]))
        turns, seen = [], set()
        for *_, role, text in own:
            turns.append((role, text, repair.fault_of(text, (role, text) in seen)))
            seen.add((role, text))
        dated = [r[2] for r in own if r[2] is not None]
        gaps = max(dated) - min(dated) + 1 - len(set(dated)) if dated else 0
        illegal = sum((a[0][0] + b[0][0]) not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
        cost, edits, made = cheapest(turns)
        faults = Counter(t[2] for t in turns)
        want[conversation] = (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, edits, "\n".join(f"{r}:{t}" for r, t in made))
    # Workers import the module anew, so the bound is set where they read it.
    source = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    if stretch < 512:
        sorted_rows = _as_sorted(rows)
        monkeypatch.setattr(repair, "STRETCH_TURNS", stretch)
        for conversation, own in itertools.groupby(sorted_rows, lambda r: r[0]):
            pieces = list(repair._repair_sorted(own, 0))
            joined = repair._join(pieces)
            text = [f"{t['role']}:{t['text']}" for p, j in zip(pieces, joined)
                    for t in repair.repaired([tuple(x.values()) for x in p["turns"]], j["own"], j["state"])]
            head = joined[0]
            assert (head["gaps"], *[head[c] for c in repair.COUNTS], head["cost"], head["audit"], "\n".join(text)) == want[conversation]
        return
    got = repair.repaired_text(repair.repair_conversations(source))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want
    assert repair.repair_conversations(source.limit(0)).count() == 0


def _as_sorted(rows):
    """Rows as the repair gets them: copies counted, in order, and whether role and text came at an earlier turn."""
    counted = Counter((c, t, r or " ", " " if x is None else x) for c, t, r, x in rows)
    order = sorted(counted, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2], r[3]))
    seen: dict = {}
    for c, t, r, x in order:
        yield c, t, r, x, counted[c, t, r, x], seen.setdefault((c, r, x), t) != t


def test_one_conversation_longer_than_a_stretch(spark):
    """Made-up turns: a single conversation over many partitions, with one turn repeated a thousand times."""
    turns = [(1, n, "user" if n % 2 == 0 else "assistant", f"Turn {n}.") for n in range(3000)] + [(1, 5, "assistant", "Turn 5.")] * 1000
    rows = repair.repair_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(8))
    assert rows.count() > 5
    got = repair.repaired_text(rows).first()
    assert (got.cost, got.duplicate, got.audit.count("K"), got.audit.count("D"), got.gaps) == (3000, 1000, 3000, 1000, 0)
    assert got.repaired_text.split("\n")[2999] == "assistant:Turn 2999."
