"""Preparation of a training corpus from the ``documents`` table, stage by stage.

Each stage reads what the one before wrote: documents that fail the quality rules go, and
boilerplate lines of the others, then repeated passages, then near copies; the rest is mixed to
target shares of domains and encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nutrispark.llm import line_windows, ngram_join, quality_rules, source_mixing, word_bpe
from nutrispark.llm.tables import read
from nutrispark.llm.token_files import vocabulary_text
from nutrispark.sources.store import materialize


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules, without their host's frequent lines."""
    return quality_rules.keep_good_documents(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts without passages that an earlier text or place already holds."""
    return line_windows.replace_texts(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return ngram_join.keep_one_per_group(docs)


def mixed_to_targets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the target shares of the domains ask for."""
    return source_mixing.mix(docs, read(spark, root, "labels"))


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document."""
    return word_bpe.encode_documents(docs, vocabulary_text(word_bpe.VOCABULARY))


STAGES = [
    ("quality_rules", good_documents),
    ("line_dedup", without_repeated_passages),
    ("ngram_join", without_near_copies),
    ("source_mixing", mixed_to_targets),
    ("word_bpe", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name)
    return docs
