"""What each stage of the corpus pipeline keeps. The texts are random words made up for the tests."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def vocabulary(letters: str, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(150)]


@pytest.fixture(scope="module")
def texts() -> dict[int, tuple[str | None, str | None]]:
    rng = random.Random(5)
    languages = {"aa": vocabulary("aeioulmnrst", 1), "bb": vocabulary("ykwzxjgqvö", 2)}
    out = {i: (" ".join(rng.choices(languages[lang], k=80)), lang) for i in range(60) for lang in [("aa", "bb")[i % 2]]}
    edited = out[2][0].split()
    edited[40] = "edited"
    return out | {100: (out[1][0].replace(" ", "  "), "bb"), 101: (" ".join(edited), "aa"), 102: ("12 345 !!", None), 103: (None, None), 104: ("", "aa")}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, lang, ("web", "books", None)[i % 3], len(t or "")) for i, (t, lang) in texts.items()], SCHEMA)


def ids(df) -> list[int]:
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_language_stage_drops_only_texts_without_a_language(spark, docs, texts):
    kept = STAGES["known_languages"](spark, docs, "")
    assert kept.columns == docs.columns
    assert ids(kept) == sorted(set(texts) - {102, 103, 104})


def test_exact_copies_keep_the_smallest_id(spark, docs, texts):
    kept = STAGES["exact_copies"](spark, docs, "")
    assert kept.columns == docs.columns
    assert ids(kept) == sorted(set(texts) - {100, 104})  # NULL counts as empty


def test_one_near_copy_of_a_group_stays(spark, docs, texts):
    kept = STAGES["near_copies"](spark, docs.filter("doc_id <> 100"), "")
    assert kept.columns == docs.columns
    left = ids(kept)
    assert len({2, 101} & set(left)) == 1
    assert set(texts) - {2, 100, 101} == set(left) - {2, 101}


def test_documents_without_near_copies_are_not_shuffled(spark, docs, scratch):
    docs.filter("doc_id <> 100").write.parquet(f"{scratch}/docs")
    kept = STAGES["near_copies"](spark, spark.read.parquet(f"{scratch}/docs"), "")
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("Union") and plan.count("Join LeftAnti") == 1
    # A repeated id goes with all its rows, and one that is NULL stays.
    twice = docs.filter("doc_id IN (2, 101)").unionByName(docs.filter("doc_id = 101")).unionByName(
        docs.filter("doc_id = 5").withColumn("doc_id", F.lit(None).cast("long")))
    assert [r.doc_id for r in STAGES["near_copies"](spark, twice, "").orderBy("doc_id").collect()] == [None, 2]


def test_mix_repeats_documents_unchanged_and_all_are_packed(spark, docs, texts):
    mixed = STAGES["source_mix"](spark, docs, "")
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert rows and all(r.text == texts[r.doc_id][0] for r in rows)
    assert max(ids(mixed).count(i) for i in texts) <= 3
    assert STAGES["packed_batches"](spark, mixed, "").count() == len(rows)


@pytest.mark.parametrize("stage", STAGES)
def test_stages_take_an_empty_table(spark, docs, stage):
    assert STAGES[stage](spark, docs.limit(0), "").count() == 0


@pytest.mark.parametrize("stage", ["known_languages", "near_copies"])
def test_stages_hand_few_documents_to_python_at_once(spark, docs, stage):
    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(limit)
    spark.conf.unset(limit)
    try:
        STAGES[stage](spark, docs, "")
        sizes = spark.range(0, 3000, numPartitions=1).mapInPandas(
            lambda batches: (pd.DataFrame({"n": [len(b)]}) for b in batches), "n long").collect()
    finally:
        spark.conf.set(limit, before)
    assert sum(r.n for r in sizes) == 3000 and max(r.n for r in sizes) <= corpus_pipeline.BATCH_ROWS
