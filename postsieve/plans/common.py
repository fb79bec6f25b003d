"""Shared inputs of the jobs: landed tables, lexicons and the fixed model."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from postsieve.operators.records import decode_records, with_payload_check
from postsieve.sources.lexicons import (Lexicons, build_lexicons, lexicon_rows, lexicons_from_rows, load_slang,
                                        load_stopwords)
from postsieve.sources.model import LinearTextModel, model_rows
from postsieve.sources.tables import read_table


# Tables whose rows carry post text; cleaning and scoring them is CPU-heavy.
TEXT_TABLES = {"tweets", "submissions", "comments", "raw_messages", "labelled_posts", "stored_posts"}


def spread(df: DataFrame) -> DataFrame:
    """Spread a text table over all task slots when its scan yields fewer partitions.

    A file with one Parquet row group is read by a single task; text cleaning
    and scoring are CPU-bound, so such an input is dealt round-robin over the
    cluster's slots first. Inputs that already scan into enough partitions
    (any large table) are left as they are, with no shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


class Inputs:
    """Landed tables of one folder, with the lexicons and model loaded once per job."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def text_table(self, name: str) -> DataFrame:
        """A table read for CPU-heavy text work: spread over all slots when narrow."""
        df = self.table(name)
        return spread(df) if name in TEXT_TABLES else df

    @cached_property
    def lexicons(self) -> Lexicons:
        return build_lexicons(self.table("slang_lines"), self.table("stop_words"))

    @cached_property
    def model(self) -> LinearTextModel:
        return LinearTextModel.from_table(self.table("model_terms"))

    def load_lexicons_and_model(self) -> None:
        """Load both lexicons and the model with one Spark job."""
        if "lexicons" in self.__dict__ and "model" in self.__dict__:
            return
        slang_df, stop_df = load_slang(self.table("slang_lines")), load_stopwords(self.table("stop_words"))
        rows = (lexicon_rows(slang_df, stop_df)
                .unionByName(model_rows(self.table("model_terms")))).collect()
        self.__dict__["lexicons"] = lexicons_from_rows(rows, slang_df, stop_df)
        self.__dict__["model"] = LinearTextModel.from_rows(self.spark, rows)

    def good_records(self, keep: list[str] | None = None) -> DataFrame:
        """Good records of the landed raw topic."""
        return decode_records(self.text_table("raw_messages"), keep=keep)

    def checked_messages(self) -> DataFrame:
        return with_payload_check(self.text_table("raw_messages"))
