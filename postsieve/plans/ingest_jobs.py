"""Ingest jobs: landed tweets and Reddit posts -> post records and the raw topic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postsieve.operators import ingest as I
from postsieve.operators.cleaning import with_preprocessed
from postsieve.operators.records import decode_published, encode_records
from postsieve.operators.scoring import with_score
from postsieve.plans.common import Inputs
from postsieve.schemas import TWEETS
from postsieve.session import job_folder
from postsieve.sources import topics

# Defaults of the batch tweet ingest: the landed history is judged against a
# fixed moment and a one-week window (a live scraper uses now and one minute).
TWEETS_AS_OF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
TWEETS_LOOKBACK = dt.timedelta(days=7)
PAGE_SIZE = 500


def select_tweets(spark: SparkSession, folder: str, lang: str = "id") -> DataFrame:
    """Landed tweets in one language that are not retweets."""
    return I.select_tweets(Inputs(spark, folder).table("tweets"), lang)


def recent_posts(spark: SparkSession, folder: str, as_of: dt.datetime = TWEETS_AS_OF,
                 lookback: dt.timedelta = TWEETS_LOOKBACK) -> DataFrame:
    """Landed tweets posted at or after ``as_of - lookback``."""
    return I.recent_posts(Inputs(spark, folder).table("tweets"), as_of, lookback)


def normalize_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """Landed tweets as post records."""
    return I.normalize_tweets(Inputs(spark, folder).table("tweets"))


def normalize_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Landed Reddit submissions as post records."""
    return I.normalize_submissions(Inputs(spark, folder).table("submissions"))


def normalize_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Landed Reddit comments as post records."""
    return I.normalize_comments(Inputs(spark, folder).table("comments"))


def merge_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All landed tweets, submissions and comments as one set of post records."""
    inputs = Inputs(spark, folder)
    return I.merge_sources(inputs.table("tweets"), inputs.table("submissions"), inputs.table("comments"))


def _reddit_selected(inputs: Inputs, cursors: dict[str, int], subreddit: str = "indonesia") -> DataFrame:
    subs = I.select_reddit(inputs.table("submissions"), cursors["submission"], subreddit)
    coms = I.select_reddit(inputs.table("comments"), cursors["comment"], subreddit)
    return (subs.select(F.lit("submission").alias("kind"), "id", "created_utc")
            .unionByName(coms.select(F.lit("comment").alias("kind"), "id", "created_utc")))


def select_reddit(spark: SparkSession, folder: str, subreddit: str = "indonesia") -> DataFrame:
    """Reddit posts of one subreddit newer than their kind's saved cursor."""
    inputs = Inputs(spark, folder)
    return _reddit_selected(inputs, I.cursor_values(inputs.table("fetch_cursors")), subreddit)


def next_page(spark: SparkSession, folder: str, size: int = PAGE_SIZE) -> DataFrame:
    """Per kind, the oldest ``size`` posts past the cursor, ties with the last kept."""
    inputs = Inputs(spark, folder)
    selected = _reddit_selected(inputs, I.cursor_values(inputs.table("fetch_cursors")))
    return I.next_page(selected, size)


def advance_cursor(spark: SparkSession, folder: str, size: int = PAGE_SIZE) -> DataFrame:
    """Cursor per kind after fetching the next page."""
    inputs = Inputs(spark, folder)
    cursors = inputs.table("fetch_cursors")
    page = I.next_page(_reddit_selected(inputs, I.cursor_values(cursors)), size)
    return I.advance_cursor(cursors, page)


def reddit_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per kind: the cursor, how many posts wait past it, and how far behind it is."""
    inputs = Inputs(spark, folder)
    cursors = I.cursor_values(inputs.table("fetch_cursors"))
    selected = _reddit_selected(inputs, cursors)
    kinds = spark.createDataFrame([(k, cursors[k]) for k in I.KINDS], "kind string, cursor long")
    stats = selected.groupBy("kind").agg(F.count(F.lit(1)).alias("n_pending"),
                                         F.min("created_utc").alias("oldest"),
                                         F.max("created_utc").alias("newest"))
    return (kinds.join(stats, "kind", "left")
            .select("kind", "cursor", F.coalesce("n_pending", F.lit(0)).alias("n_pending"),
                    "oldest", "newest", (F.col("newest") - F.col("cursor")).alias("lag_seconds")))


def publish_posts(posts: DataFrame, topic_folder: str) -> None:
    """Stamp post records with injected_to_raw_at and append them to a topic folder."""
    stamped = posts.withColumn("injected_to_raw_at", F.current_timestamp())
    if "msg_id" not in stamped.columns:
        stamped = stamped.withColumn("msg_id", F.lit(None).cast("long"))
    value = encode_records(stamped.select("msg_id", "text", "author", "link", "created_at",
                                          "social_media", "type", "extras", "injected_to_raw_at"))
    topics.append_to_folder(topics.as_topic_rows(stamped, value), topic_folder)


def read_published(spark: SparkSession, topic_folder: str) -> DataFrame:
    return decode_published(topics.read_folder(spark, topic_folder))


def ingest_tweets(spark: SparkSession, folder: str, as_of: dt.datetime = TWEETS_AS_OF,
                  lookback: dt.timedelta = TWEETS_LOOKBACK, lang: str = "id",
                  topic_folder: str | None = None) -> DataFrame:
    """Publish recent, non-retweet tweets of one language to the raw topic; return what was published."""
    topic_folder = topic_folder or job_folder(spark, "raw-topic")
    tweets = spark.read.schema(TWEETS).parquet(f"{folder.rstrip('/')}/tweets.parquet")
    kept = I.recent_posts(I.select_tweets(tweets, lang), as_of, lookback)
    publish_posts(I.normalize_tweets(kept), topic_folder)
    return (read_published(spark, topic_folder)
            .select("text", "author", "link", "created_at", "social_media", "type", "extras",
                    "injected_to_raw_at"))


class CursorTable:
    """Saved Reddit cursors: one Parquet partition per run, the latest run wins.

    A run appends its cursors under a new ``run=`` partition only after its
    records are written, so a crash before that point replays the same page
    and a restart resumes from the last completed run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def latest(self, initial: DataFrame) -> tuple[int, DataFrame]:
        try:
            saved = self.spark.read.parquet(self.path)
            last = saved.agg(F.max("run")).first()[0]
        except Exception as err:  # no run saved yet
            if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
            return 0, initial.select("kind", "created_utc")
        return int(last), saved.where(F.col("run") == last).select("kind", "created_utc")

    def save(self, run: int, cursors: DataFrame) -> None:
        (cursors.select("kind", "created_utc").withColumn("run", F.lit(run))
         .coalesce(1).write.mode("append").partitionBy("run").parquet(self.path))


def _normalized_page(inputs: Inputs, cursors: dict[str, int], size: int | None) -> DataFrame:
    subs = I.select_reddit(inputs.table("submissions"), cursors["submission"])
    coms = I.select_reddit(inputs.table("comments"), cursors["comment"])
    both = (I.normalize_submissions(subs, carry=["created_utc"]).withColumn("kind", F.lit("submission"))
            .unionByName(I.normalize_comments(coms, carry=["created_utc"]).withColumn("kind", F.lit("comment"))))
    return both if size is None else I.next_page(both, size)


def run_incremental(spark: SparkSession, folder: str, topic_folder: str, cursor_path: str,
                    size: int | None = PAGE_SIZE, cursors: dict[str, int] | None = None,
                    run: int | None = None) -> tuple[int, dict[str, int], int]:
    """One incremental Reddit run; returns (records published, new cursors, run number).

    Reads the saved cursors (first run: the landed cursor table, 0 for a
    missing kind) unless the caller passes the ones it just saved, takes the
    next page per kind (without a ``size``, everything past the cursor),
    publishes it to the raw topic, then saves the advanced cursors.
    """
    inputs = Inputs(spark, folder)
    if cursors is None or run is None:
        table = CursorTable(spark, cursor_path)
        run, cursors_df = table.latest(inputs.table("fetch_cursors"))
        cursors = I.cursor_values(cursors_df)
    page = _normalized_page(inputs, cursors, size)
    # Page size and newest time per kind are observed while the page is
    # written, so a run is one publish job plus the cursor write.
    observation = Observation("page")
    metrics = []
    for kind in I.KINDS:
        is_kind = F.col("kind") == kind
        metrics += [F.count_if(is_kind).alias(f"n_{kind}"),
                    F.max(F.when(is_kind, F.col("created_utc"))).alias(f"newest_{kind}")]
    observed = page.observe(observation, *metrics)
    publish_posts(observed.drop("id", "created_utc", "kind"), topic_folder)
    got = observation.get
    stats = {k: (got[f"n_{k}"], got[f"newest_{k}"]) for k in I.KINDS if got[f"n_{k}"]}
    published = sum(n for n, _ in stats.values())
    new = dict(cursors)
    for kind, (_, newest) in stats.items():
        new[kind] = max(int(newest), new.get(kind, 0))
    saved = spark.createDataFrame(sorted(new.items()), "kind string, created_utc long")
    CursorTable(spark, cursor_path).save(run + 1, saved)
    return published, new, run + 1


def published_with_kind(spark: SparkSession, topic_folder: str) -> DataFrame:
    kind = F.when(F.col("type") == "reddit-submission", F.lit("submission")).when(
        F.col("type") == "reddit-comment", F.lit("comment"))
    try:
        rec = read_published(spark, topic_folder)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], "kind string, text string, author string, link string, "
                                         "created_at timestamp, social_media string, type string, "
                                         "extras string, injected_to_raw_at timestamp")
    return rec.select(kind.alias("kind"), "text", "author", "link", "created_at", "social_media",
                      "type", "extras", "injected_to_raw_at")


def ingest_incremental(spark: SparkSession, folder: str, size: int = PAGE_SIZE,
                       state: str | None = None) -> DataFrame:
    """One incremental Reddit run; returns all records published so far.

    The raw topic and the cursors are kept in ``state``, and the next run with
    the same folder goes on from there. Without it a run starts afresh.
    """
    base = state or job_folder(spark, "reddit-ingest")
    run_incremental(spark, folder, f"{base}/raw", f"{base}/cursors", size)
    return published_with_kind(spark, f"{base}/raw")


def backfill_reddit(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Publish everything past the cursors, whatever its amount; returns all published records.

    Posts that land meanwhile are taken by further runs, until one finds
    nothing. ``state`` is as in ``ingest_incremental``, and can be shared with it.
    """
    base = state or job_folder(spark, "reddit-backfill")
    cursors, run, published = None, None, 1
    while published:
        published, cursors, run = run_incremental(spark, folder, f"{base}/raw", f"{base}/cursors",
                                                  None, cursors, run)
    return published_with_kind(spark, f"{base}/raw")


def flag_rate_by_subreddit(spark: SparkSession, folder: str) -> DataFrame:
    """Score every landed Reddit post; count posts, unscored and flagged per subreddit and type."""
    inputs = Inputs(spark, folder)
    inputs.load_lexicons_and_model()
    posts = (I.normalize_submissions(inputs.text_table("submissions"), carry=["subreddit"])
             .unionByName(I.normalize_comments(inputs.text_table("comments"), carry=["subreddit"])))
    scored = with_score(with_preprocessed(posts.select("subreddit", "type", "text"), inputs.lexicons),
                        inputs.model)
    return (scored.groupBy("subreddit", "type")
            .agg(F.count(F.lit(1)).alias("n_posts"),
                 F.count_if(F.col("text").isNull()).alias("n_unscored"),
                 F.count_if(F.col("is_hate_speech")).alias("n_flagged")))


def score_tweets_batch(spark: SparkSession, folder: str, lang: str = "id",
                       output: str | None = None) -> DataFrame:
    """Clean and score every landed non-retweet tweet of one language; write and return the table."""
    inputs = Inputs(spark, folder)
    inputs.load_lexicons_and_model()
    output = output or job_folder(spark, "scored-tweets")
    kept = I.select_tweets(inputs.text_table("tweets"), lang)
    scored = with_score(with_preprocessed(kept, inputs.lexicons, "renderedContent"), inputs.model)
    (scored.select("id", "username", "date", "preprocessed_text", "is_hate_speech")
     .write.mode("errorifexists").parquet(output))
    return spark.read.parquet(output)


def merge_landed_tweets(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Upsert all landed tweets into a tweet table keyed by id; return the resolved table."""
    table_path = table_path or job_folder(spark, "tweet-table")
    merge_into_tweet_table(spark, Inputs(spark, folder).table("tweets"), table_path)
    return read_tweet_table(spark, table_path)


def merge_into_tweet_table(spark: SparkSession, batch: DataFrame, table_path: str) -> None:
    """Append to the tweet table only the versions that are new or beat the stored winner."""
    try:
        existing = spark.read.schema(TWEETS).parquet(table_path)
        existing.limit(1).collect()
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        existing = None
    I.merge_tweets(existing, batch).write.mode("append").parquet(table_path)


def read_tweet_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The tweet table: one row per id, the winning version."""
    return I.tweet_winners(spark.read.schema(TWEETS).parquet(table_path))



# DuckDB SQL stating what the ingest jobs return, over the landed tables.
SELECT_TWEETS_SQL = """
SELECT id, renderedContent, username, url, date, lang, is_retweet
FROM tweets WHERE lang = 'id' AND is_retweet = false
"""

RECENT_POSTS_SQL = """
SELECT id, renderedContent, username, url, date, lang, is_retweet
FROM tweets WHERE date >= TIMESTAMPTZ '2024-03-25 00:00:00+00'
"""

NORMALIZE_TWEETS_SQL = """
SELECT id, renderedContent AS text, username AS author, url AS link,
       date_trunc('second', date) AS created_at, 'twitter' AS social_media,
       'twitter-tweet' AS type, '{}' AS extras
FROM tweets
"""

NORMALIZE_SUBMISSIONS_SQL = """
SELECT id, '[' || coalesce(title, 'None') || '] ' || coalesce(selftext, 'None') AS text, author,
       'https://reddit.com' || coalesce(permalink, '/') AS link,
       try_strptime(utc_datetime_str, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' AS created_at,
       'reddit' AS social_media, 'reddit-submission' AS type, '{}' AS extras
FROM submissions
"""

NORMALIZE_COMMENTS_SQL = """
SELECT id, body AS text, author, 'https://reddit.com' || coalesce(permalink, 'None') AS link,
       try_strptime(utc_datetime_str, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' AS created_at,
       'reddit' AS social_media, 'reddit-comment' AS type, '{}' AS extras
FROM comments
"""

_CURSORS_SQL = """
cur AS (
  SELECT coalesce(max(CASE WHEN kind = 'submission' THEN created_utc END), 0) AS sub_cursor,
         coalesce(max(CASE WHEN kind = 'comment' THEN created_utc END), 0) AS com_cursor
  FROM fetch_cursors),
selected AS (
  SELECT 'submission' AS kind, id, created_utc FROM submissions, cur
  WHERE subreddit = 'indonesia' AND created_utc > cur.sub_cursor
  UNION ALL
  SELECT 'comment' AS kind, id, created_utc FROM comments, cur
  WHERE subreddit = 'indonesia' AND created_utc > cur.com_cursor)
"""

SELECT_REDDIT_SQL = "WITH " + _CURSORS_SQL + "SELECT kind, id, created_utc FROM selected"

NEXT_PAGE_SQL = "WITH " + _CURSORS_SQL + """,
ranked AS (SELECT *, rank() OVER (PARTITION BY kind ORDER BY created_utc) AS r FROM selected)
SELECT kind, id, created_utc FROM ranked WHERE r <= 500
"""

ADVANCE_CURSOR_SQL = "WITH " + _CURSORS_SQL + """,
ranked AS (SELECT *, rank() OVER (PARTITION BY kind ORDER BY created_utc) AS r FROM selected),
newest AS (SELECT kind, max(created_utc) AS newest FROM ranked WHERE r <= 500 GROUP BY kind),
old AS (
  SELECT kind, max(created_utc) AS old FROM (
    SELECT kind, created_utc FROM fetch_cursors
    UNION ALL SELECT 'submission', 0 UNION ALL SELECT 'comment', 0) GROUP BY kind)
SELECT old.kind, greatest(coalesce(newest.newest, old.old), old.old) AS created_utc
FROM old LEFT JOIN newest ON old.kind = newest.kind
"""

REDDIT_BACKLOG_SQL = "WITH " + _CURSORS_SQL + """,
kinds AS (SELECT 'submission' AS kind, sub_cursor AS cursor FROM cur
          UNION ALL SELECT 'comment', com_cursor FROM cur),
stats AS (SELECT kind, count(*) AS n_pending, min(created_utc) AS oldest, max(created_utc) AS newest
          FROM selected GROUP BY kind)
SELECT kinds.kind, kinds.cursor, coalesce(n_pending, 0) AS n_pending, oldest, newest,
       newest - kinds.cursor AS lag_seconds
FROM kinds LEFT JOIN stats ON kinds.kind = stats.kind
"""

MERGE_SOURCES_SQL = """
SELECT CAST(id AS VARCHAR) AS source_id, renderedContent AS text, username AS author, url AS link,
       date_trunc('second', date) AS created_at, 'twitter' AS social_media, 'twitter-tweet' AS type,
       '{}' AS extras FROM tweets
UNION ALL
SELECT id, '[' || coalesce(title, 'None') || '] ' || coalesce(selftext, 'None'), author,
       'https://reddit.com' || coalesce(permalink, '/'),
       try_strptime(utc_datetime_str, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC',
       'reddit', 'reddit-submission', '{}' FROM submissions
UNION ALL
SELECT id, body, author, 'https://reddit.com' || coalesce(permalink, 'None'),
       try_strptime(utc_datetime_str, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC',
       'reddit', 'reddit-comment', '{}' FROM comments
"""

MERGE_LANDED_TWEETS_SQL = """
SELECT id, renderedContent, username, url, date, lang, is_retweet FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY date DESC, renderedContent DESC NULLS LAST, username DESC NULLS LAST,
    url DESC NULLS LAST, lang DESC NULLS LAST, is_retweet DESC NULLS LAST) AS rn
  FROM tweets) WHERE rn = 1
"""
