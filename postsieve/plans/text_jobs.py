"""Text jobs: each cleaning step alone over landed tweets, and text reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.functions import text as T
from postsieve.functions.timefmt import utc_date
from postsieve.operators.bursts import find_bursts
from postsieve.operators.cleaning import expand_slang as _expand, remove_stopwords as _remove
from postsieve.operators.cleaning import preprocess as _preprocess
from postsieve.plans.common import Inputs
from postsieve.sources.lexicons import load_slang as _load_slang, load_stopwords as _load_stop
from postsieve.sources.model import load_model_terms


def _per_tweet(spark: SparkSession, folder: str, fn, name: str = "result", heavy: bool = False) -> DataFrame:
    inputs = Inputs(spark, folder)
    tweets = inputs.text_table("tweets") if heavy else inputs.table("tweets")
    return tweets.select("id", fn(F.col("renderedContent")).alias(name))


def lowercase(spark: SparkSession, folder: str) -> DataFrame:
    """Tweet text lower-cased with full Unicode rules."""
    return _per_tweet(spark, folder, T.lowercase)


def strip_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Tweet text with each link ('http' and the run after it) replaced by a space."""
    return _per_tweet(spark, folder, T.strip_urls)


def strip_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Tweet text with each hashtag (and attached punctuation) replaced by a space."""
    return _per_tweet(spark, folder, T.strip_hashtags)


def strip_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Tweet text with each '@handle' replaced by a space."""
    return _per_tweet(spark, folder, T.strip_mentions)


def strip_retweet_marker(spark: SparkSession, folder: str) -> DataFrame:
    """Tweet text with each upper-case 'RT' plus one white-space character replaced."""
    return _per_tweet(spark, folder, T.strip_retweet_marker)


def strip_non_alphanumeric(spark: SparkSession, folder: str) -> DataFrame:
    """Tweet text with every character but ASCII letters and digits blanked."""
    return _per_tweet(spark, folder, T.strip_non_alphanumeric)


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Tweet text split on white-space runs."""
    return _per_tweet(spark, folder, T.tokenize, "tokens")


def content_key(spark: SparkSession, folder: str) -> DataFrame:
    """Stable 16-hex-digit key of each tweet's text."""
    return _per_tweet(spark, folder, T.content_key, "content_key")


def expand_slang(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned tweet tokens with slang expanded (one pass, in order)."""
    lex = Inputs(spark, folder).lexicons
    return _per_tweet(spark, folder, lambda c: _expand(T.cleaned_tokens(c), lex), "tokens", heavy=True)


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Expanded tweet tokens without stop words."""
    lex = Inputs(spark, folder).lexicons
    return _per_tweet(spark, folder,
                      lambda c: _remove(_expand(T.cleaned_tokens(c), lex), lex), "tokens", heavy=True)


def load_slang(spark: SparkSession, folder: str) -> DataFrame:
    """The slang lexicon parsed from its raw lines: from_word, to_word."""
    return _load_slang(Inputs(spark, folder).table("slang_lines"))


def load_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """The stop list as distinct words."""
    return _load_stop(Inputs(spark, folder).table("stop_words"))


def load_model(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed linear model: term, idf, weight; the null term holds the intercept."""
    return load_model_terms(Inputs(spark, folder).table("model_terms"))


def hashtag_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and hashtag, the number of distinct tweets that carry it."""
    tweets = Inputs(spark, folder).table("tweets")
    tags = tweets.select("id", utc_date(F.col("date")).alias("day"),
                         F.explode(F.array_distinct(T.hashtags(F.col("renderedContent")))).alias("hashtag"))
    return tags.groupBy("day", "hashtag").agg(F.count_distinct("id").alias("n_tweets"))


def repeated_texts(spark: SparkSession, folder: str, min_authors: int = 3) -> DataFrame:
    """Texts posted verbatim by at least ``min_authors`` accounts.

    Texts are grouped by their full SHA-256, so the shuffles carry a short
    key instead of texts of up to tens of thousands of characters; the text
    itself travels once per key and task. The two distinct counts are
    planned with an Expand: rows are reduced to distinct (key, id) and
    (key, username) pairs with map-side partial aggregation, so re-scraped
    copies count once and a hot text is spread over many shuffle partitions
    before the final per-text count.
    """
    tweets = Inputs(spark, folder).table("tweets")
    rows = tweets.where(F.col("renderedContent").isNotNull() & (F.col("renderedContent") != ""))
    per_text = (rows.groupBy(F.sha2(F.col("renderedContent"), 256).alias("_h"))
                .agg(F.any_value("renderedContent").alias("text"),
                     F.count_distinct("id").alias("n_tweets"),
                     F.count_distinct("username").alias("n_authors")))
    return (per_text.where(F.col("n_authors") >= min_authors)
            .select(F.substring("_h", 1, 16).alias("content_key"), "text", "n_tweets", "n_authors"))


def approx_top_terms(spark: SparkSession, folder: str, support: float = 0.01) -> DataFrame:
    """Cleaned terms of all landed tweets whose count is at least ``support`` of all terms.

    Counts are exact: a partial (map-side) count per task, one shuffle of
    distinct terms, then a filter against the total. Exact counts meet any
    heavy-hitter error bound.
    """
    inputs = Inputs(spark, folder)
    lex = inputs.lexicons
    tweets = inputs.text_table("tweets")
    words = tweets.select(F.explode(F.split(_preprocess(F.col("renderedContent"), lex), " ")).alias("term"))
    words = words.where(F.col("term") != "")
    # The per-term counts feed both the total and the filter; keep them so the
    # texts are cleaned once (a lost block is recomputed from the scan).
    counts = words.groupBy("term").agg(F.count(F.lit(1)).alias("est_count")).persist()
    total = counts.agg(F.sum("est_count")).first()[0] or 0
    return counts.where(F.col("est_count") >= F.lit(support * total))


def coordinated_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Texts that at least three accounts posted within ten minutes (see ``operators.bursts``)."""
    return find_bursts(Inputs(spark, folder).table("tweets"))


# DuckDB SQL stating what the text jobs return. The white-space class is the
# one of ``functions.text`` (RE2 accepts the same syntax).
_NON_SPACE_SQL = T.NON_SPACE

STRIP_URLS_SQL = f"""
SELECT id, regexp_replace(renderedContent, 'http{_NON_SPACE_SQL}+', ' ', 'g') AS result FROM tweets
"""

STRIP_HASHTAGS_SQL = f"""
SELECT id, regexp_replace(renderedContent, '#{_NON_SPACE_SQL}+', ' ', 'g') AS result FROM tweets
"""

STRIP_MENTIONS_SQL = """
SELECT id, regexp_replace(renderedContent, '@[a-zA-Z0-9_]+', ' ', 'g') AS result FROM tweets
"""

STRIP_RETWEET_MARKER_SQL = f"""
SELECT id, regexp_replace(renderedContent, 'RT[{T.WHITESPACE_CLASS}]', ' ', 'g') AS result FROM tweets
"""

STRIP_NON_ALPHANUMERIC_SQL = """
SELECT id, regexp_replace(renderedContent, '[^a-zA-Z0-9]', ' ', 'g') AS result FROM tweets
"""

TOKENIZE_SQL = f"""
SELECT id, regexp_extract_all(renderedContent, '{_NON_SPACE_SQL}+') AS tokens FROM tweets
"""

CONTENT_KEY_SQL = """
SELECT id, substr(sha256(renderedContent), 1, 16) AS content_key FROM tweets
"""

LOAD_SLANG_SQL = f"""
WITH parts AS (
  SELECT line_no, string_split(line, ',') AS f FROM slang_lines WHERE line IS NOT NULL),
kept AS (
  SELECT line_no,
         regexp_replace(f[1], '^[{T.WHITESPACE_CLASS}]+|[{T.WHITESPACE_CLASS}]+$', '', 'g') AS from_word,
         regexp_replace(f[2], '^[{T.WHITESPACE_CLASS}]+|[{T.WHITESPACE_CLASS}]+$', '', 'g') AS to_word
  FROM parts WHERE len(f) >= 2)
SELECT from_word, arg_max(to_word, line_no) AS to_word FROM kept GROUP BY from_word
"""

LOAD_STOPWORDS_SQL = "SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL"

LOAD_MODEL_SQL = "SELECT DISTINCT term, idf, weight FROM model_terms"

REPEATED_TEXTS_SQL = """
SELECT substr(sha256(renderedContent), 1, 16) AS content_key, renderedContent AS text,
       count(DISTINCT id) AS n_tweets, count(DISTINCT username) AS n_authors
FROM tweets WHERE renderedContent IS NOT NULL AND renderedContent <> ''
GROUP BY renderedContent HAVING count(DISTINCT username) >= 3
"""
