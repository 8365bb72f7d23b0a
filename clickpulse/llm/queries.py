"""The corpus operators applied to a folder of Parquet tables; each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import (
    byte_quality,
    hard_negatives,
    jaccard_forest,
    license_scan,
    perspectives,
    quality_rules,
    repeat_anchors,
    secret_ledger,
    source_divergence,
    source_mixing,
    toxicity_chain,
    vantage_search,
    window_packing,
)
from clickpulse.llm.store import settle
from clickpulse.plans.common import read_table


def learned_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts, whether it fails the fixed limits, the learned rule it meets, and the verdict."""
    docs = read_table(spark, data_dir, "documents")
    rules = quality_rules.learn_rules(docs, read_table(spark, data_dir, "labels"))
    rows = quality_rules.judge(docs.select("doc_id", "text"), rules)
    return rows.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: findings of each base kind, a digest of their spans, and all spans as text."""
    rows = secret_ledger.scan_documents(read_table(spark, data_dir, "documents"), columns=["doc_id"])
    say = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*secret_ledger.BASE_KINDS))
    counts = [_count_kind(kind).alias(f"n_{kind}") for kind in secret_ledger.BASE_KINDS]
    return rows.select("row.doc_id", *counts, F.sha2(say(base), 256).alias("base_sha256"), say(F.col("spans")).alias("spans"))


def _count_kind(kind: str):
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it."""
    rows = source_mixing.plan_mix(read_table(spark, data_dir, "documents"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int"))).alias("repeat"))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def word_tokenizer() -> str:
    """Path of the lower-casing word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens: one row per piece."""
    return window_packing.pack_documents(read_table(spark, data_dir, "documents"), word_tokenizer())


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return jaccard_forest.join_similar(read_table(spark, data_dir, "documents")).drop("id", "root")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: places of license names, the licenses named or noticed, and the best match's score."""
    rows = license_scan.scan_licenses(read_table(spark, data_dir, "documents"))
    said = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform("named", lambda s: s["first_word"])
    every = F.concat("named", "noticed")
    score = F.coalesce(F.array_max(F.transform(every, lambda s: s["score"])), F.lit(0.0))
    places = F.size("named").cast("long").alias("n_base")
    ends = F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word")
    return rows.select("doc_id", "n_words", places, *ends, said(F.col("named")).alias("base_labels"), said(every).alias("labels"), score.alias("score"), "noticed")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vantage_search.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def byte_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of good quality and whether it reaches 0.7."""
    docs = read_table(spark, data_dir, "documents")
    net = byte_quality.learn_quality(docs, read_table(spark, data_dir, "labels"))
    rows = byte_quality.score_quality(docs, net)
    return rows.select("doc_id", byte_quality.held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability for each toxicity category and the verdict."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity_chain.score_toxicity(docs, toxicity_chain.learn_toxicity(docs, read_table(spark, data_dir, "labels")))


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dialogue written from each participant's point of view, with loss masks."""
    return perspectives.rotate(read_table(spark, data_dir, "conversations"))


def hard_negatives_of_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every vector whose id is divisible by 50; each seventh id has its label moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = settle(hard_negatives.whole_vectors(read_table(spark, data_dir, "embeddings"), "embedding", moved, 256), "whole-vectors")
    return hard_negatives.mine_negatives(rows, rows.where("vec_id % 50 = 0"))


def source_divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that mark each source."""
    return source_divergence.audit_sources(read_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, how many lie in passages of 35 words that repeat, and a digest of the others."""
    return repeat_anchors.remove_repeats(read_table(spark, data_dir, "documents")).drop("kept")
