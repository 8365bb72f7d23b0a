"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the documents that the stage before kept, does its work on
all of them, and leaves a table that the next stage reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.llm import jaccard_forest, quality_rules, secret_ledger, source_mixing, window_packing
from clickpulse.llm.queries import word_tokenizer
from clickpulse.llm.store import settle
from clickpulse.plans.common import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules learned from the labels."""
    return quality_rules.keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return jaccard_forest.keep_one_of_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with found secrets replaced by a mark."""
    return secret_ledger.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources have their target weights."""
    return source_mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens: one row per piece of a document."""
    return window_packing.pack_documents(docs, word_tokenizer())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's table lies in the cluster's shared folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
