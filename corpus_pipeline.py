"""Prepares a text corpus for training: filter, deduplicate, redact, mix and encode.

``STAGES`` names the steps in order. Each takes (spark, docs, data_dir) and returns the documents it leaves, with the columns
they came with; the last returns their tokens. The mix repeats documents on purpose, so doc_id is no key after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.llm import frames, mixing, personal_data, pieces, quality_rules, simhash


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.keep_one_of_each(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return personal_data.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pieces.encode_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mixing", mix_sources),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs all stages over the documents table, each from what the one before has stored."""
    docs = frames.read_documents(spark, data_dir)
    for _, stage in STAGES[:-1]:
        docs = frames.checkpointed(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
