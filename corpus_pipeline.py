"""From raw documents to token ids: clean, rank, deduplicate, decontaminate, encode.

Each stage reads what the one before has written. All but the last return
documents in their original columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.llm.byte_bpe import checked_ids, ranks_file
from postsieve.llm.contamination import without_benchmark_items
from postsieve.llm.line_rules import clean_documents
from postsieve.llm.near_duplicates import keep_one_per_group
from postsieve.llm.quality_ranking import CUT_SCORE, learn_quality, quality_score
from postsieve.operators.stored import store


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that are not prose, and documents that are short, repetitive or lose too much."""
    return clean_documents(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that rank below the cut learned from the labelled documents of the corpus."""
    model = learn_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(F.col("text"), model) >= CUT_SCORE)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return without_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def byte_bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts, and check that the ids decode to them."""
    return checked_ids(docs, ranks_file())


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("byte-level BPE", byte_bpe),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
