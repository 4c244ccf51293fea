"""A training corpus from raw documents: known languages, no copies, balanced sources, packed batches.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it kept. All
stages but the last return documents with their columns; the last returns their places in batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffline.llm.common import small_batches
from staffline.llm.exact_dedup import drop_exact_duplicates
from staffline.llm.jaccard_join import drop_similar_documents
from staffline.llm.language import keep_known_languages
from staffline.llm.mixing import repeat_to_mix
from staffline.llm.packing import pack
from staffline.sources.tables import read_table
from staffline.workspace import spooled

#: Rows handed to Python at once. They carry whole documents, or the shingles of two, so a batch is kept to a few megabytes.
BATCH_ROWS = 500


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters or in none of the corpus's languages."""
    small_batches(spark, BATCH_ROWS)
    return keep_known_languages(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    small_batches(spark, BATCH_ROWS)
    return drop_similar_documents(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents until sources have their target shares."""
    return repeat_to_mix(docs)


def packed_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place documents in padded batches."""
    return pack(docs)


STAGES = [
    ("known_languages", known_languages),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("source_mix", source_mix),
    ("packed_batches", packed_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each stage's result before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = spooled(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
