"""Text operators on small invented documents, against brute force or hand-worked results."""

import hashlib
import itertools
import random
import time
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from staffline.llm import embedding_dedup, exact_dedup, html_text, jaccard_join, language, mixing, packing, pitman_yor, substring_dedup, toxicity
from staffline.llm.ngram_models import ClassModels

SCHEMA = "doc_id long, text string, lang string, source string, digest string, n long"


def docs(spark, texts, langs=None, sources=None):
    """Documents with extra columns whose names the operators also use inside."""
    langs, sources = langs or [None] * len(texts), sources or [None] * len(texts)
    return spark.createDataFrame([(i, t, a, s, "x", 1) for i, (t, a, s) in enumerate(zip(texts, langs, sources))], SCHEMA)


def invented(seed, n, words=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


ODD = [None, "", "  \n", "one", "one", "a" * 50_000, "é ü zwei", invented(1, 30_000)]


def test_exact_dedup(spark):
    frame = docs(spark, ["a  b", "c", "a\nb", None, "", " "] + ["hot"] * 40)
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(frame).collect()}
    assert [got[i].keep_id for i in range(6)] == [0, 1, 0, 3, 3, 5]
    assert got[2].group_size == 2 and not got[2].kept and got[45].keep_id == 6 and got[45].group_size == 40
    assert got[2].text_sha256 == hashlib.sha256(b"a b").hexdigest()
    kept = exact_dedup.drop_exact_duplicates(frame.unionByName(frame))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 5, 6] and kept.columns == frame.columns


def test_mixing_meets_targets(spark):
    rng = random.Random(5)
    texts = [invented(i, rng.randrange(1, 60)) for i in range(600)] + [None]
    frame = docs(spark, texts, sources=[["a", "b", None][i % 3] if i % 10 else "b" for i in range(601)])
    rows = mixing.mix_sources(frame).collect()
    assert len(rows) == 601 and all(r.taken <= 3 * r.size for r in rows)
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size and abs(sum(r.taken for r in own) - own[0].target) <= 60
    again = mixing.mix_sources(frame.repartition(7)).collect()
    assert {(r.doc_id, r.taken) for r in rows} == {(r.doc_id, r.taken) for r in again}
    assert mixing.repeat_to_mix(frame).count() == sum(r.copies for r in rows)


def test_one_long_document_does_not_push_a_source_off_its_target(spark):
    texts = [invented(i, 5 + i % 20) for i in range(900)] + [invented(1, 4_000), invented(2, 3_000)]
    rows = mixing.mix_sources(docs(spark, texts, sources=["abc"[i % 3] for i in range(902)])).collect()
    for source in "abc":
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 40


def test_repeated_passages_match_brute_force(spark):
    shared = [invented(90 + k, 15 + k) for k in range(4)]
    texts = [" ".join([invented(i, i % 23), shared[i % 4], invented(i + 50, 9)]) for i in range(40)] + [None, "few words"]
    got = {r.doc_id: r for r in substring_dedup.drop_repeated_passages(docs(spark, texts)).collect()}
    first = {}
    for i, text in enumerate(texts):
        words, gone = (text or "").split(), set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k:k + 13]), i) < i:
                gone.update(range(k, k + 13))
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(gone))
        assert got[i].kept_text == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_similar_documents_match_brute_force(spark):
    rng, texts = random.Random(3), []
    for group in range(12):
        base = invented(group, 20 + 25 * group).split()
        for _ in range(8):  # copies with a few words changed, some below the threshold
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += [None, "", "short", "Short"]
    sets = [{tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if (w := (t or "").lower().split()) else set() for t in texts]
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    got = {r.doc_id: r for r in jaccard_join.similar_documents(docs(spark, texts), shingle=4, percent=85).collect()}
    assert [got[i].component_id for i in range(len(texts))] == label
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_similar_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(12, 40))
    x = np.concatenate([base + rng.normal(size=base.shape) * s for s in (0, 0, 0.2, 0.3, 0.4)])
    labels = [i % 2 for i in range(len(x))]
    odd = [(100, None, 0), (101, [0.0] * 40, 0), (102, [float("nan")] * 40, 0), (103, [1.0, None], 0), (104, x[0].tolist(), None), (105, [], 1)]
    frame = spark.createDataFrame([(i, v.tolist(), k) for i, (v, k) in enumerate(zip(x, labels))] + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in embedding_dedup.similar_vectors(frame).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93) & np.equal.outer(labels, labels) & ~np.eye(len(x), dtype=bool)
    label = np.arange(len(x))
    for _ in range(len(x)):
        label = np.array([min(label[i], label[links[i]].min(initial=999)) for i in range(len(x))])
    assert [got[i].n_links for i in range(len(x))] == links.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(len(x))] == label.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i, *_ in odd)


def test_packing_keeps_to_the_budget_and_bucket_lengths_are_best(spark):
    rows = packing.pack(docs(spark, [invented(i, i % 70) for i in range(300)] + ODD), buckets=4, token_budget=256).collect()
    assert len(rows) == 308 and all(r.n_tokens <= r.bucket_length for r in rows)
    batches = {b: [r for r in rows if r.batch_id == b] for b in {r.batch_id for r in rows}}
    assert all(len(b) == 1 or len(b) * b[0].bucket_length <= 256 or b[0].bucket_length <= 1 for b in batches.values())
    lengths, counts = np.array([1, 3, 4, 9, 10, 30]), np.array([5, 2, 8, 1, 4, 1])

    def padded(ends):
        return sum(n * min(e for e in ends if e >= length) for length, n in zip(lengths, counts))

    best = min(padded([*cut, 30]) for cut in itertools.combinations(lengths[:-1], 2))
    assert padded(packing.bucket_lengths(lengths, counts, 3)) == best


def test_language_toxicity_and_model_scores_on_held_out_texts(spark):
    rng = random.Random(8)
    syllables = {"xx": ["ba", "do", "ki"], "yy": ["zul", "vro", "pex"]}
    def text(lang, extra=()):
        return " ".join(["".join(rng.choices(syllables[lang], k=3)) for _ in range(40)] + list(extra))
    langs = [rng.choice(["xx", "yy"]) for _ in range(300)]
    toxic = [i % 4 == 0 for i in range(300)]
    texts = [text(a, ["vileword"] * 2 if t else ()) for a, t in zip(langs, toxic)]  # "vileword" is made up for the test
    frame = docs(spark, texts, langs).withColumnRenamed("doc_id", "id")
    model = language.learn_languages(frame.filter("id < 200"))
    got = {r.id: r for r in language.identify(frame.filter("id >= 200"), model, "id").collect()}
    assert all(got[i].lang_pred == langs[i] and not got[i].rejected for i in got)
    odd = language.identify(docs(spark, [None, "", "12 !!", "ωψχ φθξ λσρ"]), model).collect()
    assert [r.lang_pred for r in odd[:3]] == ["und"] * 3 and all(r.rejected for r in odd)
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "id long, toxic int")
    judge = toxicity.learn_toxicity(toxicity.labelled_sample(frame.filter("id < 200"), labels, "id"))
    found = {r.id: r.predicted for r in toxicity.score_toxicity(frame.filter("id >= 200"), judge, "id").collect()}
    assert all(found[i] == toxic[i] for i in found)
    scored = pitman_yor.score(frame, pitman_yor.learn(frame.filter("id < 200")), "id").filter("id >= 200").collect()
    assert sum(r.score for r in scored) > sum(r.base_score for r in scored) and all(r.n_tokens == len(texts[r.id].split()) + 1 for r in scored)


def test_texts_to_learn_toxicity_from_are_drawn_without_moving_the_others(spark, monkeypatch):
    plans, write = [], toxicity.spooled

    def noted(frame, job):
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return write(frame, job)

    monkeypatch.setattr(toxicity, "spooled", noted)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    try:
        labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
        assert toxicity.labelled_sample(docs(spark, [invented(i, 20) for i in range(400)]), labels).count() == 200
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plans[-1] and "hashpartitioning" not in plans[-1]


def test_labelled_texts_with_repeated_and_missing_ids(spark):
    frame = spark.createDataFrame([(1, "a b"), (1, "c"), (2, None), (3, ""), (4, "d"), (None, "e"), (6, "f")], "id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (4, 0), (4, 0), (4, None), (None, 1), (5, 1), (6, 2)], "id long, toxic int")
    rows = toxicity.labelled_sample(frame, labels, "id").collect()
    assert sorted((r.text, r.toxic) for r in rows) == [("", 0), ("a b", 1), ("a b", 1), ("c", 1), ("c", 1), ("d", 0), ("d", 0)]
    assert {r.share for r in rows} == {1.0}


def test_words_of_toxic_and_other_texts_are_counted_once(spark, monkeypatch):
    read, count = spark.sparkContext.accumulator(0), toxicity._followed_words

    def noted(batches):
        for batch in batches:
            read.add(len(batch))
            yield from count([batch])

    monkeypatch.setattr(toxicity, "_followed_words", noted)
    sample = spark.createDataFrame([(invented(i, 20), i % 2, 1.0) for i in range(200)], "text string, toxic int, share double")
    assert toxicity.learn_toxicity(sample, calibration=0.0) is not None and read.value == 200


def test_toxic_passages_start_at_every_word():
    model = toxicity.ToxicityModel({"vileword": 4.0}, passage=10)  # "vileword" is made up for the test
    across = ["w"] * 8 + ["vileword", "w", "w", "vileword"] + ["w"] * 9
    assert model.evidence(" ".join(across)) == pytest.approx(0.8)
    assert model.evidence("w vileword") == pytest.approx(2.0) and model.evidence(None) == 0


def test_model_scores_follow_rare_words_and_not_the_partitions(spark):
    rng = random.Random(4)
    texts = [" ".join(f"first{k} then{k}" for k in rng.choices(range(600), k=60)) for _ in range(300)]
    texts += ["first7 then7 first9 then9", "first7 then9 first9 then7"]
    frame = docs(spark, texts).withColumnRenamed("doc_id", "id")
    scores = []
    for parts in (1, 7):
        model = pitman_yor.learn(frame.filter("id < 300").repartition(parts))
        scores.append({r.id: r.score for r in pitman_yor.score(frame, model, "id").collect()})
    assert scores[0][300] > scores[0][301] + 2  # each word is one token in 1,200, and its follower is certain
    assert all(abs(scores[0][i] - scores[1][i]) < 1e-3 for i in scores[0])


def test_page_text_layout():
    html = ("<title>no</title><h1>A  B</h1><p>one<p>two<br>three<ul><li>x<li>y</ul><div style='display: none'>no</div>"
            "<table><tr><th>Name<th>Qty<tr><td>apple<td>10</table><script>no()</script>end &amp; done")
    assert html_text.page_text(html) == "A B\n\none\n\ntwo\nthree\n\n- x\n- y\n\nName   Qty\napple  10\n\nend & done"
    assert html_text.page_text(None) == "" and html_text.page_text("<div>" * 20_000 + "deep") == "deep"


def test_page_text_of_drawings_veiled_parts_spans_and_numbers():
    assert html_text.page_text("<p>a<svg><title>no</title><defs>no</defs><text>one</text><text>two</text></svg>b") == "a\none\ntwo\nb"
    assert html_text.page_text("<div style='visibility:hidden'>no<b style='visibility: visible'>yes</b>no</div>") == "yes"
    assert html_text.page_text("<div hidden>no<b style='visibility: visible'>no</b></div><p hidden style='display: block'>yes") == "yes"
    assert html_text.page_text("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e</table>") == "a  b  c\n   d  e"
    assert html_text.page_text(f"<ol start=5><li>x<li value=9>y<li>z</ol><table><td colspan={'9' * 5000}>w") == "5. x\n9. y\n10. z\n\nw"


@pytest.mark.parametrize("piece, count", [("<b>x</i>", 100_000), ("<font>x", 100_000), ("<div>x", 50_000), ("<blockquote>x", 20_000), ("<table><td>x", 20_000)])
def test_page_text_takes_time_in_proportion_to_unclosed_tags(piece, count):
    start = time.process_time()
    assert html_text.page_text(piece * count).count("x") == count
    assert time.process_time() - start < 30  # comparing every tag with all open ones takes many minutes


def test_pages_without_rows_and_with_clashing_columns(spark):
    pages = spark.createDataFrame([(1, "<p>a", "x"), (1, None, "y"), (None, "", "z")], "page_id long, html string, text string")
    assert sorted(r.text for r in html_text.extract_text(pages).collect()) == ["", "", "a"]
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_learning_languages_takes_little_memory():
    """Memory follows the distinct letter grams, not all the words they are counted in."""
    rng = np.random.default_rng(3)
    # Words made up for the test, from syllables that repeat.
    syllables = np.array([a + b for a in "bdklmnrst" for b in "aeiou"])
    made_up = sorted({"".join(w) for w in syllables[rng.integers(0, 12, (300_000, 6))]})
    words = pd.DataFrame({"lang": ["aa", "bb"] * (len(made_up) // 2), "word": made_up[:len(made_up) // 2 * 2], "n": 1})
    tracemalloc.start()
    try:
        model = language.LanguageModel(["aa", "bb"], words, 5)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 150e6
    # The same model from all grams at once.
    every, word = language.letter_grams(list(words["word"]), 5)
    whole = ClassModels(every, (words["lang"] == "bb").to_numpy().astype(int)[word], words["n"].to_numpy()[word], 2, 0x110000)
    grams = language.letter_grams(made_up[:2000], 5)[0]
    assert np.array_equal(model.models.log_probability(grams), whole.log_probability(grams))


def test_languages_of_one_text_are_learned(spark):
    texts = [invented(i, 30) for i in range(40)]
    rare = ["ωψχ φθξ λσρ", "жщю бвг дзк", "אבג דהו זחט", "กขค งจฉ ชซฌ", "漢字 仮名 交文", "12 34"]
    langs = ["xx"] * 40 + ["r0", "r1", "r2", "r3", "r4", "none"]
    frame = docs(spark, texts + rare, langs).withColumnRenamed("doc_id", "id")
    model = language.learn_languages(frame, calibration=0.9, max_chars=200)
    assert model.languages == ["r0", "r1", "r2", "r3", "r4", "xx"]
    got = {r.id: r.lang_pred for r in language.identify(frame, model, "id").collect()}
    assert [got[i] for i in range(40, 46)] == ["r0", "r1", "r2", "r3", "r4", "und"] and got[0] == "xx"


def test_texts_are_scored_once_when_the_result_is_filtered(spark):
    frame = docs(spark, [invented(i, 30) for i in range(20)] + ["12 34"], ["xx"] * 21).withColumnRenamed("doc_id", "id")
    scored = language.identify(frame, language.learn_languages(frame), "id").filter("letters > 0")
    totals = scored.groupBy("letters").agg(F.max("bits").alias("bits"))
    assert totals._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert scored.count() == 20


@pytest.mark.parametrize("run", [
    exact_dedup.exact_duplicates, exact_dedup.drop_exact_duplicates, mixing.mix_sources, mixing.repeat_to_mix, packing.pack,
    substring_dedup.drop_repeated_passages, jaccard_join.similar_documents, jaccard_join.drop_similar_documents, language.keep_known_languages,
    lambda d: pitman_yor.score(d, pitman_yor.learn(d.withColumnRenamed("doc_id", "id")))])
def test_empty_and_odd_documents(spark, run):
    assert run(docs(spark, ODD).limit(0)).count() == 0
    run(docs(spark, ODD, ["xx"] * len(ODD)).unionByName(docs(spark, ODD))).count()


def test_word_hashes_follow_words():
    from staffline.llm.common import word_hashes, words

    texts = [None, "", " \t", "a", "ab ba\tab\x0bA", "é\xa0x é", " lead trail ", "x" * 70_000 + " x"]
    for lower in (False, True):
        hashes = {}
        for text in texts:
            found, values = words(text, lower), word_hashes(text, lower).tolist()
            assert len(found) == len(values)
            assert all(hashes.setdefault(w, v) == v for w, v in zip(found, values))
        assert len(set(hashes.values())) == len(hashes)
