"""The post table sink: a named SQL table, a folder of files, or a JDBC table.

Each micro-batch (or batch job) is one commit. For file-backed SQL tables, a
batch either lands whole or not at all; a failed batch fails the job, and the
streaming checkpoint replays it. JDBC appends are at-least-once and use
statement batches of ``batch_size`` rows (no database is reachable here, so
that path is untested).
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.schemas import TABLE_COLUMNS, TABLE_TYPES

POST_TABLE_DDL = ", ".join(f"`{c}` {TABLE_TYPES[c]}" for c in TABLE_COLUMNS)


def ensure_post_table(spark: SparkSession, table: str, location: str | None = None) -> None:
    """Create the post table if absent (Parquet; at ``location`` when given)."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({POST_TABLE_DDL}) USING parquet{loc}")


def table_folder(spark: SparkSession, table: str) -> str:
    """Where the files of a SQL table lie."""
    details = spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'")
    return details.first()["data_type"]


def read_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The post table in a folder of files, without the messages quarantined beside it."""
    return spark.read.schema(f"{POST_TABLE_DDL}, quarantined boolean").parquet(folder).where(
        "quarantined IS NOT TRUE").drop("quarantined")


def append_to_table(rows: DataFrame, table: str) -> None:
    """Append rows of the 12 columns to a named SQL table: one commit."""
    rows.select(*TABLE_COLUMNS).write.insertInto(table)


def append_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 100, num_partitions: int | None = None) -> None:
    """Append rows to a database table over JDBC, ``batch_size`` rows per statement batch."""
    w = rows.select(*TABLE_COLUMNS).write.mode("append").option("batchsize", batch_size)
    if num_partitions:
        w = w.option("numPartitions", num_partitions)
    w.jdbc(url, table, properties=properties or {})


def write_version(rows: DataFrame, folder: str, partition_by: list[str]) -> str:
    """Write ``rows`` as a new version of a folder dataset; return the version name.

    The data goes to a fresh ``<folder>/<version>`` (partitioned by
    ``partition_by``); only after it is complete is the version appended to
    ``<folder>/_versions``. Readers take the newest logged version, so a
    re-run replaces what they see without duplicating it, a failed run is
    never visible, and no earlier file is removed.
    """
    now = dt.datetime.now(dt.timezone.utc)
    version = f"v{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{folder}/{version}")
    spark = rows.sparkSession
    spark.createDataFrame([(version,)], "version string").coalesce(1) \
        .write.mode("append").parquet(f"{folder}/_versions")
    return version


def read_latest_version(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The newest complete version of a folder dataset written by ``write_version``."""
    latest = spark.read.schema("version string").parquet(f"{folder}/_versions") \
        .agg(F.max("version")).first()[0]
    return spark.read.schema(schema).parquet(f"{folder}/{latest}")


@dataclass
class Trigger:
    """How a streaming query runs: drain and stop, or every ``interval``."""

    available_now: bool = True
    interval: str = "2 seconds"

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


def file_sink(df: DataFrame, path: str, checkpoint: str, trigger: Trigger, name: str | None = None,
              partition_by: list[str] | None = None):
    w = (df.writeStream.format("parquet").option("path", path)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    if partition_by:
        w = w.partitionBy(*partition_by)
    if name:
        w = w.queryName(name)
    return trigger.apply(w).start()
