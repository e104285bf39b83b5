"""Training-corpus pipeline: filter, deduplicate, clean, mix and encode documents.

Each stage takes the documents that the previous one kept and returns the same
columns; the last returns piece ids. Stages are written as Parquet and read
again, so a failed run costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from caredock.llm import disclosure, host_quality, mixing, near_duplicates, pieces
from caredock.llm.tables import read_table, stored


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a failing host."""
    return host_quality.keep_good_documents(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates (5-word shingles, 80% alike)."""
    return near_duplicates.keep_one_of_each(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and the terms that disclose it."""
    return disclosure.sanitise(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents from each source up to its target share."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by the ids of its vocabulary pieces."""
    return pieces.encode(docs, pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)))


STAGES = [
    ("quality_rules", quality),
    ("near_dedup", near_dedup),
    ("personal_data", personal_data),
    ("source_mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
