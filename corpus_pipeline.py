"""The training corpus pipeline: from raw documents to packed sequences of token ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.llm.jaccard_join import one_per_group
from farebox.llm.language import in_a_known_language
from farebox.llm.line_runs import without_repeated_runs
from farebox.llm.mixing import flattened_weights, repeat_to_weights
from farebox.llm.packing import pack_documents
from farebox.session import new_run_dir, read_table


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language."""
    return in_a_known_language(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep long runs of lines only where they come first."""
    return without_repeated_runs(spark, docs, new_run_dir(spark, "line_dedup"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_per_group(spark, docs, new_run_dir(spark, "near_dedup"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents until sources have their target weights, in random order."""
    return repeat_to_weights(docs, flattened_weights(docs))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into sequences of 2048 ids."""
    return pack_documents(docs)


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents``; each writes a table that the next one reads."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
