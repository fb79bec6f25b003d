"""Stream reports: consumer progress, hourly flag rates, and landed-file ingest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.operators import ingest as I
from postsieve.operators.records import encode_records
from postsieve.sources import topics
from postsieve.streaming.stages import Trigger, file_sink

def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(1).collect()
        return df
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def start_counting(counts: DataFrame, checkpoint: str, trigger: Trigger = Trigger()):
    """Keep a streaming aggregation up to date in its state, from which ``counted`` reads it at any time.

    The state is committed with each micro-batch, so counts survive restarts, and
    a batch writes only what it changed. Late records count as well: without a
    watermark nothing is dropped.
    """
    writer = counts.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def counted(spark: SparkSession, checkpoint: str, keys: str, values: str) -> DataFrame:
    """The groups and counts that ``start_counting`` keeps, as of its last micro-batch.

    ``keys`` and ``values`` give their names and types, in order.
    """
    state = spark.read.format("statestore").load(checkpoint)
    # The state names its columns by function, so two counts have one name: they go by position.
    named = [F.col(side).cast(f"struct<{columns}>").alias(side) for side, columns in (("key", keys), ("value", values)) if columns]
    named = state.select(*named)
    return named.select(*[f"{side}.*" for side in named.columns])


def start_count_progress(source: DataFrame, checkpoint: str, trigger: Trigger = Trigger()):
    """Count the records that a consumer group reads."""
    return start_counting(source.groupBy().count(), checkpoint, trigger)


def progress_reports(spark: SparkSession, checkpoint: str, group_id: str, every: int = 100) -> DataFrame:
    """One row for each multiple of ``every`` that the running count has reached."""
    total = counted(spark, checkpoint, "", "total: long").where(F.col("total") >= every)
    reached = F.explode(F.sequence(F.lit(1), F.floor(F.col("total") / every)))
    return total.select(reached.alias("k")).select(
        F.lit(group_id).alias("group_id"), (F.col("k") * every).cast("long").alias("reported_count"))


def count_flags(scored: DataFrame, window: str = "1 hour") -> DataFrame:
    """Posts and flagged posts per event-time window and platform."""
    return (scored.where(F.col("created_at").isNotNull())
            .groupBy(F.window("created_at", window).alias("window"), "social_media")
            .agg(F.count(F.lit(1)).alias("n_posts"), F.count_if(F.col("is_hate_speech")).alias("n_flagged")))


def reddit_file_records(submissions: DataFrame, comments: DataFrame, subreddit: str = "indonesia") -> DataFrame:
    """Landed Reddit rows of one subreddit as post records, no cursor (late rows included)."""
    subs = I.normalize_submissions(submissions.where(F.col("subreddit") == subreddit))
    coms = I.normalize_comments(comments.where(F.col("subreddit") == subreddit))
    cols = ["text", "author", "link", "created_at", "social_media", "type", "extras"]
    return subs.select(cols).unionByName(coms.select(cols))


def start_reddit_file_stream(submissions: DataFrame, comments: DataFrame, raw_topic: str,
                             checkpoint: str, subreddit: str = "indonesia", trigger: Trigger = Trigger()):
    """Publish each selected landed Reddit row once to the raw topic, stamped at write time."""
    posts = reddit_file_records(submissions, comments, subreddit)
    posts = (posts.withColumn("injected_to_raw_at", F.current_timestamp())
             .withColumn("msg_id", F.lit(None).cast("long")))
    rows = topics.as_topic_rows(posts, encode_records(posts))
    return file_sink(rows, raw_topic, checkpoint, trigger)


def only_new_files(stream: DataFrame, start: dt.datetime) -> DataFrame:
    """Rows from files modified at or after ``start`` (a 'latest' start for file topics)."""
    return stream.where(F.col("_metadata.file_modification_time") >= F.lit(start))
