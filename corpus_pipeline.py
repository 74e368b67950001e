"""The corpus pipeline: from raw documents to a deduplicated, decontaminated training mix.

Each stage takes ``(spark, docs, tables_dir)``, works on everything its
predecessor kept and returns the documents that stay; ``run`` writes every
stage's result as Parquet and hands the written table to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import decontaminate, exact_copies, line_quality, mixing, near_copies
from marquee.session import fresh_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the line classifier rejects; it learns from the labelled documents among them."""
    return line_quality.drop_low_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of equal texts keep the document with the smallest id."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group linked by near-equal shingle sets keep the document with the smallest id."""
    return near_copies.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw the training mix; documents used in several epochs appear once for each."""
    return mixing.mix_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_to_target_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; stage results go to a new folder under the shared one."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = fresh_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
