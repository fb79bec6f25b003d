"""Jobs over the landed raw topic: decoding, cleaning, scoring and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsieve.functions.records import as_object, string_value
from postsieve.functions.text import cleaned_tokens
from postsieve.functions.timefmt import utc_date
from postsieve.operators import records as R
from postsieve.operators.quantiles import exact_percentiles
from postsieve.operators.cleaning import expand_slang, remove_stopwords, slang_tokens, with_preprocessed
from postsieve.operators.scoring import tfidf_transform as _tfidf, with_score
from postsieve.plans.common import Inputs
from postsieve.session import job_folder

STAMP_CLOCK = dt.datetime(2024, 4, 2, 0, 0, 0, 123456, tzinfo=dt.timezone.utc)


def result_records(inputs: Inputs) -> DataFrame:
    """Good raw records, cleaned, scored and stamped as the preprocess and analyze stages do."""
    inputs.load_lexicons_and_model()
    rec = with_preprocessed(inputs.good_records(), inputs.lexicons)
    rec = R.stamp_stage(rec, "preprocessed")
    rec = with_score(rec, inputs.model)
    return R.stamp_stage(rec, "result")


def scored_records(inputs: Inputs) -> DataFrame:
    """Good raw records with cleaned text and is_hate_speech."""
    inputs.load_lexicons_and_model()
    return with_score(with_preprocessed(inputs.good_records(), inputs.lexicons), inputs.model)


def decode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Good raw messages as typed post records, unknown keys kept in ``overflow``."""
    return Inputs(spark, folder).good_records()


def route_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Raw messages that are not valid records, with payload and the first failing check."""
    return R.route_errors(Inputs(spark, folder).table("raw_messages"))


def encode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Good raw records encoded back into JSON payloads."""
    rec = Inputs(spark, folder).good_records()
    return rec.select("msg_id", R.encode_records(rec).alias("value"))


def stamp_stage(spark: SparkSession, folder: str, stage: str = "raw",
                clock: dt.datetime = STAMP_CLOCK) -> DataFrame:
    """Good raw records restamped with a fixed clock; the stamp and its wire text."""
    rec = R.stamp_stage(Inputs(spark, folder).good_records(), stage, F.lit(clock))
    col = f"injected_to_{stage}_at"
    return rec.select("msg_id", col, R.stamp_text(F.col(col)).alias("stamp_text"))


def tag_attempt(spark: SparkSession, folder: str, tag: str = "load-07") -> DataFrame:
    """Good raw records with ``extras.attempt`` set to a load-test tag."""
    return R.tag_attempt(Inputs(spark, folder).good_records(), tag).select("msg_id", "extras")


def preprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned text of every good raw record."""
    inputs = Inputs(spark, folder)
    return with_preprocessed(inputs.good_records(), inputs.lexicons).select("msg_id", "preprocessed_text")


def tfidf_transform(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF vector entries (msg_id, term, value) of every good raw record."""
    inputs = Inputs(spark, folder)
    cleaned = with_preprocessed(inputs.good_records(), inputs.lexicons)
    return _tfidf(cleaned, inputs.model, "msg_id")


def classify(spark: SparkSession, folder: str) -> DataFrame:
    """is_hate_speech of every good raw record under the fixed model."""
    return scored_records(Inputs(spark, folder)).select("msg_id", "is_hate_speech")


def fold_extras(spark: SparkSession, folder: str) -> DataFrame:
    """Result records' extras with is_hate_speech and unknown keys folded in."""
    rec = result_records(Inputs(spark, folder))
    return rec.select("msg_id", R.fold_extras(rec).alias("extras"))


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Result records projected to the 12 post-table columns (msg_id carried first)."""
    return R.project_columns(result_records(Inputs(spark, folder)), carry=["msg_id"])


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: messages in, good, quarantined, and the offset range."""
    checked = Inputs(spark, folder).checked_messages()
    return (checked.groupBy("partition")
            .agg(F.count(F.lit(1)).alias("n_in"),
                 F.count_if(F.col("reason").isNull()).alias("n_good"),
                 F.count_if(F.col("reason").isNotNull()).alias("n_quarantined"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset")))


def flagged_counts_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per post type: good records and those flagged as hate speech."""
    scored = scored_records(Inputs(spark, folder))
    return (scored.groupBy("type")
            .agg(F.count(F.lit(1)).alias("n_posts"),
                 F.count_if(F.col("is_hate_speech")).alias("n_flagged")))


def top_flagged_authors(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` authors with the most flagged posts (ties: more posts, then name)."""
    scored = scored_records(Inputs(spark, folder)).where(F.col("author").isNotNull())
    per_author = (scored.groupBy("author")
                  .agg(F.count(F.lit(1)).alias("n_posts"),
                       F.count_if(F.col("is_hate_speech")).alias("n_flagged")))
    order = [F.col("n_flagged").desc(), F.col("n_posts").desc(), F.col("author").asc()]
    top = per_author.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "author", "n_posts", "n_flagged").orderBy("rank")


def _occurrences(df: DataFrame, words: Column, group: list[str] | None = None) -> DataFrame:
    """Per term: all occurrences and the posts containing it, with one shuffle.

    Each row emits (term, 1, 0) per word and (term, 0, 1) per distinct word
    from one generator; a partial sum per task and one exchange by term give
    both counts without grouping by post first.
    """
    group = group or []
    per_word = F.transform(words, lambda w: F.struct(w.alias("term"), F.lit(1).alias("occ"),
                                                     F.lit(0).alias("post")))
    per_post = F.transform(F.array_distinct(words), lambda w: F.struct(
        w.alias("term"), F.lit(0).alias("occ"), F.lit(1).alias("post")))
    marks = df.select(*group, F.inline(F.concat(per_word, per_post)))
    return marks.groupBy(*group, "term").agg(F.sum("occ").alias("n_occurrences"),
                                             F.sum("post").alias("n_posts"))


def top_terms_flagged(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The ``k`` most frequent cleaned terms of flagged posts."""
    scored = scored_records(Inputs(spark, folder)).where(F.col("is_hate_speech"))
    words = F.filter(F.split("preprocessed_text", " "), lambda w: w != "")
    per_term = _occurrences(scored, words)
    order = [F.col("n_occurrences").desc(), F.col("term").asc()]
    top = per_term.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "term", "n_occurrences", "n_posts").orderBy("rank")


def slang_usage(spark: SparkSession, folder: str) -> DataFrame:
    """How often each slang entry fires on good raw records: tokens and posts."""
    inputs = Inputs(spark, folder)
    lex = inputs.lexicons
    fired = inputs.good_records().select(slang_tokens(cleaned_tokens(F.col("text")), lex).alias("fired"))
    counts = _occurrences(fired, F.col("fired"))
    hits = counts.withColumnRenamed("term", "from_word").join(lex.slang_df, "from_word")
    return hits.select("from_word", "to_word", F.col("n_occurrences").alias("n_tokens"), "n_posts")


def cleaning_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per post type: posts, empty results, tokens in, expanded, dropped and out."""
    inputs = Inputs(spark, folder)
    lex = inputs.lexicons
    rec = inputs.good_records().select("type", "text", cleaned_tokens(F.col("text")).alias("toks"))
    rec = rec.select("type", "toks", F.size(slang_tokens(F.col("toks"), lex)).alias("n_exp"),
                     expand_slang(F.col("toks"), lex).alias("expanded"))
    rec = rec.withColumn("kept", remove_stopwords(F.col("expanded"), lex))
    per_row = rec.select(
        "type", F.size("toks").alias("n_in"), "n_exp",
        (F.size("expanded") - F.size("kept")).alias("n_drop"), F.size("kept").alias("n_out"),
        (F.trim(F.array_join("kept", " ")) == "").alias("empty"))
    return (per_row.groupBy("type")
            .agg(F.count(F.lit(1)).alias("n_posts"), F.count_if("empty").alias("n_empty"),
                 F.sum("n_in").alias("n_tokens_in"), F.sum("n_exp").alias("n_expanded"),
                 F.sum("n_drop").alias("n_dropped"), F.sum("n_out").alias("n_tokens_out")))


def _attempt(extras_col: str = "extras"):
    return string_value(as_object(F.col(extras_col))["attempt"])


def _micros(c):
    return F.unix_micros(F.col(c))


def latency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per load-test attempt: records, exact delay percentiles and rows per second.

    publish_ms is broker append time minus the raw stamp; ingest_s is the raw
    stamp minus the post time. Percentiles interpolate linearly between ranks
    and are computed with ``exact_percentiles``, which stays distributed when
    one attempt (usually the untagged one) holds most of the rows.
    """
    rec = Inputs(spark, folder).good_records(keep=["timestamp"])
    rec = rec.select(
        _attempt().alias("attempt"), "timestamp",
        ((_micros("timestamp") - _micros("injected_to_raw_at")) / 1000.0).alias("publish_ms"),
        ((_micros("injected_to_raw_at") - _micros("created_at")) / 1_000_000.0).alias("ingest_s")).persist()
    ps = [0.5, 0.95, 0.99]
    counts = rec.groupBy("attempt").agg(
        F.count(F.lit(1)).alias("n_records"),
        ((F.max(_micros("timestamp")) - F.min(_micros("timestamp"))) / 1_000_000.0).alias("span"))
    # Both delays in one pass: one (attempt, metric, value) row per delay.
    stacked = rec.select("attempt", F.inline(F.array(
        F.struct(F.lit("publish_ms").alias("metric"), F.col("publish_ms").alias("value")),
        F.struct(F.lit("ingest_s").alias("metric"), F.col("ingest_s").alias("value")))))
    pct = exact_percentiles(stacked, ["attempt", "metric"], "value", ps, "v")
    names = [f"p{int(p * 100)}" for p in ps]
    wide = pct.groupBy("attempt").agg(*[
        F.max(F.when(F.col("metric") == m, F.col(f"v_{n}"))).alias(f"{m}_{n}")
        for m in ("publish_ms", "ingest_s") for n in names])
    out = counts.join(wide, counts["attempt"].eqNullSafe(wide["attempt"])).drop(wide["attempt"])
    return out.select(
        "attempt", "n_records",
        *[f"publish_ms_{n}" for n in names], *[f"ingest_s_{n}" for n in names],
        F.when(F.col("span") > 0, F.col("n_records") / F.col("span")).alias("rows_per_second"))


def approx_latency_percentiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per attempt and type: publish-delay percentiles from a bounded-memory quantile sketch.

    The rank of each returned value is within ``1/accuracy`` of the exact rank.
    """
    rec = Inputs(spark, folder).good_records(keep=["timestamp"])
    rec = rec.select(_attempt().alias("attempt"), "type",
                     ((_micros("timestamp") - _micros("injected_to_raw_at")) / 1000.0).alias("publish_ms"))
    agg = rec.groupBy("attempt", "type").agg(
        F.count("publish_ms").alias("n_values"),
        F.percentile_approx("publish_ms", [0.5, 0.95, 0.99], accuracy).alias("q"))
    return agg.select("attempt", "type", "n_values", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def approx_distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and platform: the number of distinct authors.

    The count is exact, which meets any error bound. Authors are made distinct
    before they are counted, so a busy day is spread by author.
    """
    posts = Inputs(spark, folder).good_records().where("author IS NOT NULL AND created_at IS NOT NULL")
    authors = posts.select(utc_date(F.col("created_at")).alias("day"), "social_media", "author").distinct()
    return authors.groupBy("day", "social_media").agg(F.count("*").alias("n_authors"))


def export_flagged_posts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write flagged records to a review folder partitioned by UTC posting day; read it back.

    Each run writes a new version of the folder (see ``sources.sinks``), so
    re-running replaces what reviewers see instead of adding copies.
    """
    from postsieve.sources.sinks import read_latest_version, write_version
    output = output or job_folder(spark, "flagged-review")
    flagged = scored_records(Inputs(spark, folder)).where(F.col("is_hate_speech"))
    out = flagged.select("msg_id", "author", "link", "type", "text", "preprocessed_text", "extras",
                         utc_date(F.col("created_at")).alias("day"))
    # Range partitioning on (day, msg_id) splits a busy day over several tasks
    # while keeping each task's files within few day partitions.
    write_version(out.repartitionByRange("day", "msg_id"), output, ["day"])
    back = read_latest_version(spark, output, "msg_id long, author string, link string, type string, "
                                              "text string, preprocessed_text string, extras string, day date")
    return back.select("msg_id", "day", "author", "link", "type", "text", "preprocessed_text", "extras")


def flag_rate_by_author_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per author and UTC posting day: posts, flagged posts and the flagged share.

    Good raw records with an author and a parseable post time; copies and
    re-deliveries count. A jump in an account's daily share points reviewers
    at it. Counts are partial per task before the one shuffle, so a very
    active account does not load a single task.
    """
    scored = scored_records(Inputs(spark, folder)).where(
        F.col("author").isNotNull() & F.col("created_at").isNotNull())
    per = (scored.groupBy("author", utc_date(F.col("created_at")).alias("day"))
           .agg(F.count(F.lit(1)).alias("n_posts"), F.count_if(F.col("is_hate_speech")).alias("n_flagged")))
    return per.withColumn("flag_rate", F.col("n_flagged") / F.col("n_posts"))
