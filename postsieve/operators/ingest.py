"""Landed platform records -> common post records.

Selections are plain filters on landed columns, so Catalyst pushes them into
the Parquet scan (row groups outside the cursor or the language are skipped).
A page is everything up to one moment, which is found by counting rows in
ranges of time, so no task ever gets more than counts from the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsieve.functions.timefmt import SECONDS_FORMAT, parse_utc

REDDIT_HOST = "https://reddit.com"
KINDS = ("submission", "comment")
PAGE_RANGE = 1 << 16
POST_COLUMNS = ["text", "author", "link", "created_at", "social_media", "type", "extras"]


def select_tweets(tweets: DataFrame, lang: str = "id") -> DataFrame:
    """Tweets in one language (exact match) that are not retweets; nulls drop the row."""
    return tweets.where((F.col("lang") == F.lit(lang)) & (F.col("is_retweet") == F.lit(False)))


def recent_posts(tweets: DataFrame, as_of: dt.datetime, lookback: dt.timedelta) -> DataFrame:
    """Tweets posted at or after ``as_of - lookback`` (no upper bound)."""
    start = as_of - lookback
    return tweets.where(F.col("date") >= F.lit(start))


def normalize_tweets(tweets: DataFrame) -> DataFrame:
    """Tweets as post records; the time is cut to whole seconds. Carries ``id``."""
    return tweets.select(
        F.col("id"),
        F.col("renderedContent").alias("text"),
        F.col("username").alias("author"),
        F.col("url").alias("link"),
        F.date_trunc("second", F.col("date")).alias("created_at"),
        F.lit("twitter").alias("social_media"),
        F.lit("twitter-tweet").alias("type"),
        F.lit("{}").alias("extras"))


def _reddit_time():
    return parse_utc(F.col("utc_datetime_str"), SECONDS_FORMAT).alias("created_at")


def normalize_submissions(submissions: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Submissions as post records: text ``[title] selftext``, a null part printing as ``None``."""
    carry = carry or []
    text = F.concat(F.lit("["), F.coalesce("title", F.lit("None")), F.lit("] "),
                    F.coalesce("selftext", F.lit("None")))
    return submissions.select(
        F.col("id"), *carry, text.alias("text"), F.col("author"),
        F.concat(F.lit(REDDIT_HOST), F.coalesce("permalink", F.lit("/"))).alias("link"),
        _reddit_time(), F.lit("reddit").alias("social_media"),
        F.lit("reddit-submission").alias("type"), F.lit("{}").alias("extras"))


def normalize_comments(comments: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Comments as post records: text is the body; a null permalink prints as ``None``."""
    carry = carry or []
    return comments.select(
        F.col("id"), *carry, F.col("body").alias("text"), F.col("author"),
        F.concat(F.lit(REDDIT_HOST), F.coalesce("permalink", F.lit("None"))).alias("link"),
        _reddit_time(), F.lit("reddit").alias("social_media"),
        F.lit("reddit-comment").alias("type"), F.lit("{}").alias("extras"))


def cursor_values(cursors: DataFrame, kinds=KINDS) -> dict[str, int]:
    """Cursor of each of ``kinds`` from a cursor table (one row per kind); a missing one is 0."""
    rows = cursors.where(F.col("kind").isin(*kinds)).groupBy("kind").agg(F.max("created_utc").alias("created_utc")).collect()
    return dict.fromkeys(kinds, 0) | {r["kind"]: int(r["created_utc"]) for r in rows if r["created_utc"] is not None}


def select_reddit(posts: DataFrame, cursor: int, subreddit: str = "indonesia") -> DataFrame:
    """Posts of one subreddit (exact) strictly newer than the cursor."""
    return posts.where((F.col("subreddit") == F.lit(subreddit))
                       & (F.col("created_utc") > F.lit(int(cursor))))


def page_ends(selected: DataFrame, size: int = 500) -> dict[str, int]:
    """Per kind, the ``created_utc`` of its ``size``-th oldest row; kinds with fewer rows are left out.

    The first count is by ranges of some eighteen hours. It tells which range
    holds the wanted row and how many are older; the second count is by second,
    within that range only.
    """
    def reached(counts: DataFrame, wanted: Column) -> DataFrame:
        """The first range of each kind with which ``wanted`` rows are reached, and the rows before it."""
        older = F.sum("n").over(Window.partitionBy("kind").orderBy("at")) - F.col("n")
        return counts.withColumn("older", older).where((F.col("older") < wanted) & (F.col("older") + F.col("n") >= wanted))

    at = F.floor(F.col("created_utc") / PAGE_RANGE)
    ranges = reached(selected.groupBy("kind", at.alias("at")).agg(F.count("*").alias("n")), F.lit(size)).collect()
    if not ranges:
        return {}
    inside = F.lit(False)
    still = F.lit(size)
    for r in ranges:
        inside |= (F.col("kind") == r["kind"]) & F.col("created_utc").between(r["at"] * PAGE_RANGE, (r["at"] + 1) * PAGE_RANGE - 1)
        still = F.when(F.col("kind") == r["kind"], size - r["older"]).otherwise(still)
    seconds = selected.where(inside).groupBy("kind", F.col("created_utc").alias("at")).agg(F.count("*").alias("n"))
    return {r["kind"]: r["at"] for r in reached(seconds, still).collect()}


def next_page(selected: DataFrame, size: int = 500) -> DataFrame:
    """Per kind, rows with fewer than ``size`` rows strictly older: the page, ties kept."""
    later = F.lit(False)
    for kind, end in page_ends(selected.select("kind", "created_utc"), size).items():
        later |= (F.col("kind") == kind) & (F.col("created_utc") > end)
    return selected.where(~later)


def advance_cursor(cursors: DataFrame, page: DataFrame, kinds=KINDS) -> DataFrame:
    """New cursor per kind: largest created_utc in its page, else the old value; never decreases."""
    spark = cursors.sparkSession
    base = spark.createDataFrame([(k, 0) for k in kinds], "kind string, created_utc long")
    old = (cursors.select("kind", "created_utc").unionByName(base)
           .groupBy("kind").agg(F.max("created_utc").alias("old")))
    seen = cursors.select("kind").unionByName(base.select("kind")).distinct()
    old = old.join(seen, "kind")
    newest = page.groupBy("kind").agg(F.max("created_utc").alias("newest"))
    return (old.join(newest, "kind", "left")
            .select("kind", F.greatest(F.coalesce("newest", "old"), "old").alias("created_utc")))


def merge_sources(tweets: DataFrame, submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """UNION ALL of the three sources as post records with a ``source_id``."""
    t = normalize_tweets(tweets).withColumn("source_id", F.col("id").cast("string"))
    s = normalize_submissions(submissions).withColumn("source_id", F.col("id"))
    c = normalize_comments(comments).withColumn("source_id", F.col("id"))
    cols = ["source_id"] + POST_COLUMNS
    return t.select(cols).unionByName(s.select(cols)).unionByName(c.select(cols))


# Order in which competing rows for one tweet id win: latest date, then the
# greatest text by code point (null lowest), then the remaining columns.
_TWEET_ORDER = ["date", "renderedContent", "username", "url", "lang", "is_retweet"]


def tweet_winners(tweets: DataFrame) -> DataFrame:
    """One row per tweet id: the winning version of that tweet."""
    best = F.max(F.struct(*[F.col(c) for c in _TWEET_ORDER])).alias("w")
    return (tweets.groupBy("id").agg(best)
            .select("id", *[F.col("w." + c).alias(c) for c in _TWEET_ORDER])
            .select("id", "renderedContent", "username", "url", "date", "lang", "is_retweet"))


def merge_tweets(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Rows of ``batch`` to append to a tweet table so that its winners become the upsert.

    Only versions that are new for their id, or that beat the stored winner,
    are returned; appending them and resolving winners gives the same table
    whatever the batch split or order, and re-running a batch appends nothing.
    """
    incoming = tweet_winners(batch)
    if existing is None:
        return incoming
    current = tweet_winners(existing)
    key_new = F.struct(*[F.col("n." + c) for c in _TWEET_ORDER])
    key_old = F.struct(*[F.col("o." + c) for c in _TWEET_ORDER])
    joined = incoming.alias("n").join(current.alias("o"), F.col("n.id") == F.col("o.id"), "left")
    return joined.where(F.col("o.id").isNull() | (key_new > key_old)).select("n.*")
