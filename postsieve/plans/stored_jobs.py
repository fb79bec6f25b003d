"""Jobs over the stored post table: real posts without copies, rescoring, and how the stages keep up."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsieve.functions.pseudonyms import pseudonym, with_pseudonymous_mentions
from postsieve.functions.records import as_object, boolean_value, set_key
from postsieve.functions.text import NON_SPACE
from postsieve.functions.timefmt import utc_minute
from postsieve.operators import ingest as I
from postsieve.operators.cleaning import with_preprocessed
from postsieve.operators.quantiles import exact_percentiles
from postsieve.operators.records import keep_last_of_repeated_keys, project_columns
from postsieve.operators.scoring import with_score
from postsieve.operators.stored import store
from postsieve.plans.common import Inputs
from postsieve.schemas import TABLE_COLUMNS
from postsieve.session import job_folder
from postsieve.sources.sinks import POST_TABLE_DDL, read_latest_version, write_version

POST_IDENTITY = ["author", "link", "social_media", "type", "text", "created_at"]
STAGES = ["raw", "preprocessed", "result", "db"]


def distinct_posts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write one row per real post of the stored table to a new folder; return the table.

    Rows that agree in author, link, platform, type, text and time of posting
    are copies of one post, made by load tests and repeated deliveries. The
    cleaned text and the flag are those of the copy stored last.
    """
    keep_last_of_repeated_keys(spark)
    output = output or job_folder(spark, "distinct-posts")
    extras = as_object(F.col("extras"))
    rows = Inputs(spark, folder).table("stored_posts").select(
        *POST_IDENTITY, "injected_to_db_at",
        F.struct("injected_to_db_at", "preprocessed_text",
                 boolean_value(extras["is_hate_speech"]).alias("is_hate_speech")).alias("version"),
        F.coalesce(F.map_contains_key(extras, F.lit("attempt")), F.lit(False)).alias("load_test"))
    posts = rows.groupBy(*POST_IDENTITY).agg(
        F.max("version").alias("last"), F.min("injected_to_db_at").alias("first_stored_at"),
        F.count("*").alias("n_copies"), F.bool_and("load_test").alias("only_load_test"))
    posts = posts.select(*POST_IDENTITY, "last.preprocessed_text", "last.is_hate_speech", "first_stored_at",
                         "n_copies", "only_load_test")
    posts.write.parquet(output)
    return spark.read.schema(posts.schema).parquet(output)


def rescore_stored_posts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Clean and score the whole stored table again; return it with each row's old and new flag.

    The table goes to ``output`` as a new version, which readers see once it
    is complete (see ``sources.sinks``), so a failed run leaves the old one.
    """
    keep_last_of_repeated_keys(spark)
    inputs = Inputs(spark, folder)
    inputs.load_lexicons_and_model()
    posts = inputs.text_table("stored_posts").withColumn(
        "old_flag", boolean_value(as_object(F.col("extras"))["is_hate_speech"]))
    scored = with_score(with_preprocessed(posts, inputs.lexicons), inputs.model, out_col="new_flag")
    scored = scored.withColumn("extras", set_key(F.col("extras"), "is_hate_speech", F.col("new_flag")))
    scored = store(scored.select(*TABLE_COLUMNS, "old_flag", "new_flag"), "rescored-posts")
    write_version(scored.select(*TABLE_COLUMNS), output or job_folder(spark, "post-table"), [])
    return scored


def rebuild_post_table(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Build the post table from all landed tweets and Reddit posts, without the topics; return it.

    Rows that landed more than once count once. The table is a new version in
    ``output``, so a failed run leaves the old one, and a second run replaces it.
    Stamps of stages that a post never passed are null.
    """
    inputs = Inputs(spark, folder)
    inputs.load_lexicons_and_model()
    reddit = [inputs.text_table(name).where("subreddit = 'indonesia'").distinct() for name in ("submissions", "comments")]
    posts = I.merge_sources(I.select_tweets(inputs.text_table("tweets")).distinct(), *reddit).drop("source_id")
    posts = with_score(with_preprocessed(posts.where("text IS NOT NULL"), inputs.lexicons), inputs.model)
    rows = project_columns(posts).withColumn("injected_to_db_at", F.current_timestamp())
    output = output or job_folder(spark, "post-table")
    write_version(rows, output, [])
    return read_latest_version(spark, output, POST_TABLE_DDL)


def share_posts(spark: SparkSession, folder: str, secret: str | None = None, output: str | None = None) -> DataFrame:
    """Write the stored posts as a dataset without names and links; return it.

    Accounts get pseudonyms that depend on ``secret``: with the same one, a later
    dataset has the same pseudonyms, and without it they tell nothing. If none is
    given, a new one is made up and forgotten.
    """
    secret, output = secret or secrets.token_hex(32), output or job_folder(spark, "shared-posts")
    posts, platform = distinct_posts(spark, folder), F.col("social_media")
    author = F.when(F.col("author") != "[deleted]", pseudonym(platform, F.col("author"), secret))
    without_links = F.regexp_replace("text", "(?i:http)" + NON_SPACE + "+", " ")
    shared = posts.select(
        author.alias("author_id"), "social_media", "type",
        with_pseudonymous_mentions(without_links, platform, secret).alias("text"),
        F.date_from_unix_date(F.floor(F.unix_micros("created_at") / 86_400_000_000).cast("int")).alias("posted_on"), "is_hate_speech")
    shared.write.parquet(output)
    return spark.read.schema(shared.schema).parquet(output)


def _stage_times(posts: DataFrame, pair_name: str) -> DataFrame:
    """One row per post and pair of neighbouring stages, with the time it left the first and the second."""
    def pair(first: str, second: str) -> Column:
        return F.struct(F.lit(pair_name.format(first, second)).alias("pair"),
                        F.col(f"injected_to_{first}_at").alias("start"), F.col(f"injected_to_{second}_at").alias("end"))
    return (posts.select(F.inline(F.array(*map(pair, STAGES, STAGES[1:]))))
            .where("start IS NOT NULL AND end IS NOT NULL"))


def stage_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair of stages and minute: records that entered, left, and wait at the minute's end.

    Counts are per minute before they are added up in order, so the last step
    grows with the time that the table spans, not with its rows.
    """
    times = _stage_times(Inputs(spark, folder).table("stored_posts"), "{}-{}")
    moves = times.select(F.col("pair").alias("stage_pair"), F.inline(F.array(
        F.struct(utc_minute(F.col("start")).alias("minute"), F.lit(1).alias("entered"), F.lit(0).alias("left")),
        F.struct(utc_minute(F.greatest("start", "end")).alias("minute"), F.lit(0).alias("entered"),
                 F.lit(1).alias("left")))))
    per_minute = moves.groupBy("stage_pair", "minute").agg(F.sum("entered").alias("n_entered"),
                                                           F.sum("left").alias("n_left"))
    so_far = Window.partitionBy("stage_pair").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    return per_minute.withColumn("n_waiting", F.sum(F.col("n_entered") - F.col("n_left")).over(so_far))


def stage_latency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair of stages: stored records and the exact percentiles of the delay between their stamps."""
    delays = _stage_times(Inputs(spark, folder).table("stored_posts"), "{}_to_{}").select(
        F.col("pair").alias("stage"), ((F.unix_micros("end") - F.unix_micros("start")) / 1000.0).alias("delay_ms"))
    counts = delays.groupBy("stage").agg(F.count("*").alias("n_rows"))
    return counts.join(exact_percentiles(delays, ["stage"], "delay_ms", [0.5, 0.95, 0.99], "delay_ms"), "stage").select(
        "stage", "n_rows", "delay_ms_p50", "delay_ms_p95", "delay_ms_p99")


# DuckDB SQL stating what two of the jobs return.
DISTINCT_POSTS_SQL = """
WITH rows AS (
  SELECT *, CASE WHEN json_valid(extras) AND json_type(extras) = 'OBJECT' THEN extras ELSE '{}' END AS x FROM stored_posts),
copies AS (
  SELECT *, CASE WHEN json_type(x, '$.is_hate_speech') = 'BOOLEAN'
                 THEN CAST(json_extract_string(x, '$.is_hate_speech') AS BOOLEAN) END AS flag,
         list_contains(json_keys(x), 'attempt') AS load_test,
         row_number() OVER (PARTITION BY author, link, social_media, type, text, created_at
                            ORDER BY injected_to_db_at DESC NULLS LAST, preprocessed_text DESC NULLS LAST,
                                     flag DESC NULLS LAST) AS place
  FROM rows)
SELECT author, link, social_media, type, text, created_at,
       max(preprocessed_text) FILTER (place = 1) AS preprocessed_text,
       bool_or(flag) FILTER (place = 1) AS is_hate_speech,
       min(injected_to_db_at) AS first_stored_at, count(*) AS n_copies, bool_and(load_test) AS only_load_test
FROM copies GROUP BY ALL
"""

STAGE_BACKLOG_SQL = """
WITH times AS (
  SELECT 'raw-preprocessed' AS stage_pair, injected_to_raw_at AS a, injected_to_preprocessed_at AS b FROM stored_posts
  UNION ALL SELECT 'preprocessed-result', injected_to_preprocessed_at, injected_to_result_at FROM stored_posts
  UNION ALL SELECT 'result-db', injected_to_result_at, injected_to_db_at FROM stored_posts),
moves AS (
  SELECT stage_pair, date_trunc('minute', a) AS minute, 1 AS entered, 0 AS gone FROM times
  WHERE a IS NOT NULL AND b IS NOT NULL
  UNION ALL SELECT stage_pair, date_trunc('minute', greatest(a, b)), 0, 1 FROM times
  WHERE a IS NOT NULL AND b IS NOT NULL),
per_minute AS (
  SELECT stage_pair, minute, sum(entered)::BIGINT AS n_entered, sum(gone)::BIGINT AS n_left FROM moves GROUP BY ALL)
SELECT *, (sum(n_entered - n_left) OVER (PARTITION BY stage_pair ORDER BY minute))::BIGINT AS n_waiting FROM per_minute
"""
