"""A training corpus from raw documents: filter, deduplicate, mix and pack.

Each stage is a function of (spark, docs, root); its result is written as
Parquet and read back as the next stage's ``docs``.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from forgepulse.llm.digest_runs import drop_copies
from forgepulse.llm.line_labels import keep_content, train_field
from forgepulse.llm.near_copies import drop_near_copies
from forgepulse.llm.sequence_packing import pack
from forgepulse.llm.shared_files import new_folder
from forgepulse.llm.source_mix import apply_mix
from forgepulse.session import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the base rules and are mostly content."""
    field = train_field(spark.read.parquet(table_path(root, "documents")), spark.read.parquet(table_path(root, "labels")))
    return keep_content(docs, field)


def exact_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(spark, docs)


def near_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return drop_near_copies(spark, docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out to meet the target weights of their sources."""
    return apply_mix(spark, docs)


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces with their place in sequences of fixed length."""
    return pack(spark, docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix", mix),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; the last one's result."""
    docs = spark.read.parquet(table_path(root, "documents"))
    folder = new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
