"""Alerts for hateful posts, from the post table as it grows.

The stages write every record to the post table exactly once. Alerts read that
table as a stream, so a post is always stored before anybody is told of it, and
a failure at any point leaves it to be read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.sources.sinks import POST_TABLE_DDL, Trigger
from postsieve.streaming.stages import start_callback

ALERT = "alert_id string, author string, link string, text string, created_at timestamp"


def stream_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The post table in a folder of files as a stream, without the messages quarantined beside it."""
    rows = spark.readStream.schema(f"{POST_TABLE_DDL}, quarantined boolean").parquet(folder)
    return rows.where("quarantined IS NOT TRUE").drop("quarantined")


def hateful_posts(posts: DataFrame) -> DataFrame:
    """One row for each different flagged post, with an ``alert_id`` that is the same in every run.

    Posts that agree in author, link, text and time are one, however late a
    copy arrives, so on a stream the state keeps one id for every post.
    """
    flagged = posts.where(F.get_json_object("extras", "$.is_hate_speech") == "true")
    identity = F.to_json(F.struct("author", "link", "text", F.unix_micros("created_at").alias("at")))
    return flagged.select(F.sha2(identity, 256).alias("alert_id"), "author", "link", "text", "created_at").dropDuplicates(
        ["alert_id"])


def start_alerts(posts: DataFrame, send, checkpoint: str, trigger: Trigger = Trigger()):
    """Call ``send(alerts, batch_id)`` for each batch of new hateful posts. Returns the started query.

    If a call fails or is cut off, its alerts are sent again with the same
    ``alert_id``, by which a receiver can drop them.
    """
    return start_callback(hateful_posts(posts), send, checkpoint, trigger)
