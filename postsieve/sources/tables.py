"""Landed tables, read in batch or as a file stream with declared schemas.

A tables folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``
(a file or a directory of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postsieve.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of a landed table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table read as a stream of files, with its declared schema.

    The table may be one file or a directory of files. Files already processed
    are recorded in the query's checkpoint, so a restart takes only new ones.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern, because a stream accepts a single file only as the match of one.
    return reader.parquet(f"{folder.rstrip('/')}/{name}[.]parquet")
