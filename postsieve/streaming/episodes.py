"""Runs of hateful posts by one account, followed while they grow.

A stream keeps each flagged post once, in a folder that can be read at any
time. What is read back is small: author and time. Posts of one author within
one hour of the clock are always less than an hour apart, so each such hour is
summed up first, and only these sums are put in order. An author with very
many posts therefore brings no more rows than there were hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsieve.streaming.stages import Trigger, file_sink

FLAGGED_POST = "author string, created_at timestamp"
HOUR = 3_600_000_000


def start_flagged_posts(scored: DataFrame, out_folder: str, checkpoint: str, trigger: Trigger = Trigger()):
    """Append author and time of each post flagged as hate speech, once per post. Returns the started query.

    Records that agree in author, link, text and time are one post, however
    late a copy arrives, so the state keeps one digest for every post.
    """
    posts = scored.where("is_hate_speech AND author IS NOT NULL AND created_at IS NOT NULL")
    identity = F.to_json(F.struct("author", "link", "text", F.unix_micros("created_at").alias("at")))
    distinct = posts.select("author", "created_at", F.sha2(identity, 256).alias("post")).dropDuplicates(["post"])
    return file_sink(distinct.select("author", "created_at"), out_folder, checkpoint, trigger)


def episodes(posts: DataFrame) -> DataFrame:
    """Longest runs of an author's posts with less than 60 minutes from each to the next.

    Returns ``author``, ``started_at``, ``ended_at`` and ``n_posts``; a single
    post is a run too.
    """
    hours = posts.groupBy("author", F.floor(F.unix_micros("created_at") / F.lit(HOUR)).alias("hour")).agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.count("*").alias("n"))
    in_order = Window.partitionBy("author").orderBy("hour")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    runs = hours.withColumn("is_new", F.coalesce(gap >= HOUR, F.lit(True)).cast("int"))
    return (runs.withColumn("run", F.sum("is_new").over(in_order)).groupBy("author", "run")
            .agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("n_posts"))
            .drop("run"))
