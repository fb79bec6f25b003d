"""Texts that several accounts post within minutes of each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def find_bursts(tweets: DataFrame, minutes: int = 10, min_authors: int = 3) -> DataFrame:
    """Texts posted verbatim by at least ``min_authors`` accounts within any span of ``minutes``.

    The span may begin at any moment. It is reported by the clock slot (also
    ``minutes`` long) in which it ends: per text and slot one row, for the span
    with the most accounts, then tweets, then the earliest. Copies of a tweet
    count once. Columns: content_key, text, window_start (the span's end less
    ``minutes``), n_tweets, n_authors.

    A tweet counts for ``minutes`` after it was posted, and its author until
    the author's next tweet takes over, so a running sum over these times gives
    both numbers. Each slot is summed up by itself, which spreads a text that
    very many accounts post.
    """
    span = minutes * 60_000_000
    rows = (tweets.where("renderedContent != '' AND username IS NOT NULL AND date IS NOT NULL")
            .select(F.sha2("renderedContent", 256).alias("hash"), F.col("renderedContent").alias("text"), "id", "username",
                    F.unix_micros("date").alias("at")))
    texts = (rows.groupBy("hash").agg(F.any_value("text").alias("text"), F.count_distinct("username").alias("n"))
             .where(F.col("n") >= min_authors).drop("n"))
    following = F.lead("at").over(Window.partitionBy("hash", "username").orderBy("at"))
    posts = (rows.drop("text").distinct().join(texts.select("hash"), "hash", "left_semi")
             .withColumn("gone", F.col("at") + span)
             .withColumn("replaced", F.least(F.coalesce(following, F.col("gone")), F.col("gone")))
             .withColumn("slot", F.floor(F.col("at") / F.lit(span))))
    next_slot = (F.col("slot") + 1) * span

    def change(slot, at, tweets_by, authors_by, posted=False):
        return F.struct(slot.alias("slot"), at.alias("at"), F.lit(tweets_by).alias("tweets"),
                        F.lit(authors_by).alias("authors"), F.lit(posted).alias("posted"))

    here, there = F.col("slot"), F.col("slot") + 1
    lasts = F.col("replaced") > next_slot
    changes = posts.select("hash", F.inline(F.array_compact(F.array(
        change(here, F.col("at"), 1, 1, True),
        F.when(~lasts, change(here, F.col("replaced"), 0, -1)),
        change(there, next_slot, 1, 0), change(there, F.col("gone"), -1, 0),
        F.when(lasts, change(there, next_slot, 0, 1)), F.when(lasts, change(there, F.col("replaced"), 0, -1))))))
    so_far = Window.partitionBy("hash", "slot").orderBy("at")
    peaks = (changes.withColumn("n_tweets", F.sum("tweets").over(so_far))
             .withColumn("n_authors", F.sum("authors").over(so_far))
             .where(F.col("posted") & (F.col("n_authors") >= min_authors)).groupBy("hash", "slot")
             .agg(F.max(F.struct("n_authors", "n_tweets", (-F.col("at")).alias("before"))).alias("peak")))
    return peaks.join(texts, "hash").select(
        F.substring("hash", 1, 16).alias("content_key"), "text",
        F.timestamp_micros(-F.col("peak.before") - span).alias("window_start"), "peak.n_tweets", "peak.n_authors")
