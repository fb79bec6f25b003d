"""Streaming jobs over the landed topic and landed files.

Each job reads landed data as a stream, runs its queries until the available
input is drained (``availableNow``), and returns what it wrote, read back.
Checkpoints and outputs live in a fresh folder under the session's shared
checkpoint folder, so a job can be stopped and restarted against the same
folder (see the ``start_*`` functions in ``postsieve.streaming``).

Jobs that take ``state`` keep topics, tables and checkpoints in that folder:
called again with the same one, they process only what has landed since.
Without it every call starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.functions.text import content_key
from postsieve.operators import records as R
from postsieve.operators.cleaning import with_preprocessed
from postsieve.plans.common import Inputs
from postsieve.plans.ingest_jobs import published_with_kind
from postsieve.session import job_folder, small_batches
from postsieve.sources import topics
from postsieve.plans.record_jobs import result_records
from postsieve.sources.sinks import append_to_table, ensure_post_table, read_posts
from postsieve.sources.tables import stream_table
from postsieve.streaming import reports as S
from postsieve.streaming import stages as G
from postsieve.streaming.alerts import ALERT, start_alerts, stream_posts
from postsieve.streaming.episodes import FLAGGED_POST, episodes, start_flagged_posts
from postsieve.streaming.keyed import BATCH_ROWS, PARTITIONS, in_key_order

TOPIC_EARLIEST, TOPIC_LATEST = "earliest", "latest"


def _raw_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "raw_messages")


def _spread(stream: DataFrame, folder: str) -> DataFrame:
    """Deal a landed topic over all task slots, as ``plans.common.spread`` does for tables, if its files are few."""
    slots = stream.sparkSession.sparkContext.defaultParallelism
    landed = Inputs(stream.sparkSession, folder).table("raw_messages")
    return stream.repartition(slots) if landed.rdd.getNumPartitions() < slots else stream


def open_topic(spark: SparkSession, folder: str, checkpoint: str, starting: str = TOPIC_LATEST) -> DataFrame:
    """The landed raw topic as a stream, from the earliest or the latest record.

    'latest' on landed files means files that land after the query first
    started; that start time is kept beside the checkpoint so a restart
    keeps the same start.
    """
    stream = _raw_stream(spark, folder)
    if starting == TOPIC_EARLIEST:
        return stream
    start_path = f"{checkpoint}/_start"
    saved = S.read_if_exists(spark, start_path, "start timestamp")
    if saved is None:
        spark.range(1).select(F.current_timestamp().alias("start")).write.parquet(start_path)
        saved = spark.read.parquet(start_path)
    start = saved.first()["start"]
    return S.only_new_files(stream, start)


def read_topic(spark: SparkSession, folder: str, starting: str = TOPIC_EARLIEST,
               state: str | None = None) -> DataFrame:
    """Read the raw topic as a stream into a folder; return the records as read."""
    base = state or job_folder(spark, "read-topic")
    stream = open_topic(spark, folder, f"{base}/checkpoint", starting)
    rows = stream.select("msg_id", "partition", "offset", "timestamp", "value")
    q = G.file_sink(rows, f"{base}/out", f"{base}/checkpoint", G.Trigger())
    q.awaitTermination()
    return spark.read.schema("msg_id long, partition int, offset long, timestamp timestamp, value binary") \
        .parquet(f"{base}/out")


def write_topic(spark: SparkSession, folder: str, topic: str = "preprocessed",
                state: str | None = None) -> DataFrame:
    """Stamp and encode the good raw records and append them to a topic; return the topic read back."""
    base = state or job_folder(spark, f"topic-{topic}")
    rec = R.decode_records(_raw_stream(spark, folder))
    value = R.encode_records(rec, stage={"injected_to_preprocessed_at": F.current_timestamp()})
    q = G.file_sink(topics.as_topic_rows(rec, value), f"{base}/{topic}", f"{base}/checkpoint", G.Trigger())
    q.awaitTermination()
    return topics.read_folder(spark, f"{base}/{topic}").select(
        "msg_id", F.decode("value", "UTF-8").alias("value"))


def _run_preprocess(spark: SparkSession, folder: str, base: str, inputs: Inputs) -> None:
    G.start_preprocess_stage(_spread(_raw_stream(spark, folder), folder), inputs.lexicons, f"{base}/preprocessed",
                             f"{base}/checkpoints").awaitTermination()


def _run_analyze(spark: SparkSession, base: str, inputs: Inputs) -> None:
    G.start_analyze_stage(topics.stream_folder(spark, f"{base}/preprocessed"), inputs.model,
                          f"{base}/result", f"{base}/checkpoints").awaitTermination()


def _run_materialize(spark: SparkSession, base: str) -> None:
    G.start_materialize_stream(topics.stream_folder(spark, f"{base}/result"), f"{base}/posts",
                               f"{base}/checkpoints").awaitTermination()


def _decoded_topic(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    return G.decode_topic(topics.read_folder(spark, path), keys)


def preprocess_stage(spark: SparkSession, folder: str,
                     state: str | None = None) -> DataFrame:
    """Stream raw -> preprocessed (bad records quarantined); return the preprocessed topic decoded."""
    inputs = Inputs(spark, folder)
    base = state or job_folder(spark, "preprocess-stage")
    _run_preprocess(spark, folder, base, inputs)
    return _decoded_topic(spark, f"{base}/preprocessed", G.PREPROCESSED_KEYS)


def analyze_stage(spark: SparkSession, folder: str,
                  state: str | None = None) -> DataFrame:
    """Stream preprocessed -> result after the preprocess stage; return the result topic decoded."""
    inputs = Inputs(spark, folder)
    inputs.load_lexicons_and_model()
    base = state or job_folder(spark, "analyze-stage")
    _run_preprocess(spark, folder, base, inputs)
    _run_analyze(spark, base, inputs)
    return _decoded_topic(spark, f"{base}/result", G.RESULT_KEYS)


def materialize_stream(spark: SparkSession, folder: str, state: str | None = None,
                       table: str | None = None) -> DataFrame:
    """Stream the result topic into the post table; return the table.

    The table is a folder below ``state``, or the SQL table that ``table`` names.
    """
    inputs = Inputs(spark, folder)
    inputs.load_lexicons_and_model()
    base = state or job_folder(spark, "materialize")
    _run_preprocess(spark, folder, base, inputs)
    _run_analyze(spark, base, inputs)
    if table:
        G.start_materialize_table(topics.stream_folder(spark, f"{base}/result"), table).awaitTermination()
        return spark.table(table)
    _run_materialize(spark, base)
    return read_posts(spark, f"{base}/posts")


def run_all_stages(spark: SparkSession, folder: str, fused: bool = True,
                   starting: str = TOPIC_EARLIEST,
                   state: str | None = None) -> DataFrame:
    """Raw topic -> post table, fused into one query (or one query per stage); return the table.

    The fused form cleans, scores, folds and writes in one narrow plan; the staged form chains one query per stage through topic folders.
    Both give the same rows apart from stamps.
    """
    inputs = Inputs(spark, folder)
    inputs.load_lexicons_and_model()
    base = state or job_folder(spark, "pipeline")
    raw = _spread(open_topic(spark, folder, f"{base}/checkpoints/raw", starting), folder)
    if fused:
        G.start_fused(raw, inputs.lexicons, inputs.model, f"{base}/posts", f"{base}/checkpoints").awaitTermination()
    else:
        G.start_preprocess_stage(raw, inputs.lexicons, f"{base}/preprocessed", f"{base}/checkpoints").awaitTermination()
        _run_analyze(spark, base, inputs)
        _run_materialize(spark, base)
    return read_posts(spark, f"{base}/posts")


def write_table(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Append the post-table rows of all good raw records to a SQL table; return the table.

    ``table`` names it; it is created if absent, and rows already there stay.
    Without a name the rows go to a new table.
    """
    if table is None:
        location = job_folder(spark, "posts")
        table = location.rpartition("/")[2].replace("-", "_")
        ensure_post_table(spark, table, location)
    else:
        ensure_post_table(spark, table)
    append_to_table(G.table_rows(result_records(Inputs(spark, folder))), table)
    return spark.table(table)


def run_stage(spark: SparkSession, folder: str,
              state: str | None = None) -> DataFrame:
    """Run a record transform (here: the cleaning step) from the raw topic to another topic.

    Shows the hooks: the default decoder and encoder, the transform, and a
    callback that logs the size of each batch once it is written.
    """
    inputs = Inputs(spark, folder)
    base = state or job_folder(spark, "user-stage")

    def transform(records: DataFrame) -> DataFrame:
        return R.stamp_stage(with_preprocessed(records, inputs.lexicons), "preprocessed")

    def callback(batch_df: DataFrame, batch_id: int) -> None:
        spark.createDataFrame([(batch_id, batch_df.count())], "batch_id long, n long") \
            .write.mode("append").parquet(f"{base}/written")

    G.start_stage(_raw_stream(spark, folder), transform, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    G.start_callback(topics.stream_folder(spark, f"{base}/out"), callback, f"{base}/callback-checkpoint").awaitTermination()
    return _decoded_topic(spark, f"{base}/out", G.PREPROCESSED_KEYS)


def count_progress(spark: SparkSession, folder: str, group_id: str = "multiplier-1",
                   every: int = 100,
                   state: str | None = None) -> DataFrame:
    """Running count of raw messages read by a consumer group, one report per ``every`` records."""
    base = state or job_folder(spark, "progress")
    S.start_count_progress(_raw_stream(spark, folder), f"{base}/checkpoint").awaitTermination()
    return S.progress_reports(spark, f"{base}/checkpoint", group_id, every)


def windowed_flag_rate(spark: SparkSession, folder: str,
                       state: str | None = None) -> DataFrame:
    """Hourly posts and flagged posts per platform, from the raw topic read as a stream."""
    inputs = Inputs(spark, folder)
    inputs.load_lexicons_and_model()
    base = state or job_folder(spark, "windowed-flags")
    raw = _spread(_raw_stream(spark, folder), folder)
    rec = G.result_records(G.preprocessed_records(raw, inputs.lexicons), inputs.model)
    S.start_counting(S.count_flags(rec), f"{base}/checkpoint").awaitTermination()
    windows = S.counted(spark, f"{base}/checkpoint", "window: struct<start: timestamp, end: timestamp>, social_media: string",
                        "n_posts: long, n_flagged: long")
    return windows.select(F.col("window.start").alias("window_start"), "social_media", "n_posts", "n_flagged")


def stream_reddit_files(spark: SparkSession, folder: str,
                        state: str | None = None) -> DataFrame:
    """Publish landed Reddit rows of r/indonesia to the raw topic as a file stream; return them."""
    base = state or job_folder(spark, "reddit-files")
    S.start_reddit_file_stream(stream_table(spark, folder, "submissions"),
                               stream_table(spark, folder, "comments"),
                               f"{base}/raw", f"{base}/checkpoint").awaitTermination()
    return published_with_kind(spark, f"{base}/raw")


def replay(spark: SparkSession, folder: str, copies: int = 3, tag: str = "load-07",
           state: str | None = None) -> DataFrame:
    """Re-publish every good raw record ``copies`` times, tagged and restamped, to a replay topic.

    The consumer group's progress over the raw topic is counted beside it.
    """
    base = state or job_folder(spark, "replay")
    raw = _raw_stream(spark, folder)
    rec = R.decode_records(raw)
    rec = rec.withColumn("copy_no", F.explode(F.sequence(F.lit(1), F.lit(copies))))
    rec = R.stamp_stage(R.tag_attempt(rec, tag), "raw")
    rows = topics.as_topic_rows(rec, R.encode_records(rec), headers={"copy_no": F.col("copy_no")})
    q1 = G.file_sink(rows, f"{base}/replayed", f"{base}/checkpoint", G.Trigger())
    q2 = S.start_count_progress(raw, f"{base}/progress-checkpoint")
    q1.awaitTermination()
    q2.awaitTermination()
    back = topics.read_folder(spark, f"{base}/replayed")
    dec = R.decode_records(back.withColumn("copy_no", topics.header("copy_no").cast("int")), keep=["copy_no"])
    return dec.select("msg_id", "copy_no", "text", "author", "link", "created_at", "type", "extras",
                      "injected_to_raw_at")


def abuse_episodes(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Accounts that post hateful posts in quick succession: one row per run of posts.

    The runs can be read from the state folder at any time while the stream
    goes on (see ``streaming.episodes``).
    """
    inputs = Inputs(spark, folder)
    inputs.load_lexicons_and_model()
    base = state or job_folder(spark, "abuse-episodes")
    scored = G.result_records(G.preprocessed_records(_raw_stream(spark, folder), inputs.lexicons), inputs.model)
    start_flagged_posts(scored, f"{base}/posts", f"{base}/checkpoint").awaitTermination()
    return episodes(spark.read.schema(FLAGGED_POST).parquet(f"{base}/posts"))


def alert_moderators(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Store every good record of the raw topic, then alert to each hateful post once; return the alerts.

    Here an alert is a row in ``<state>/alerts``. Another receiver is a function
    given to ``streaming.alerts.start_alerts``.
    """
    inputs = Inputs(spark, folder)
    inputs.load_lexicons_and_model()
    base = state or job_folder(spark, "alerts")

    def send(alerts: DataFrame, batch_id: int) -> None:
        alerts.write.mode("append").parquet(f"{base}/alerts")

    G.start_fused(_spread(_raw_stream(spark, folder), folder), inputs.lexicons, inputs.model, f"{base}/posts",
                  f"{base}/checkpoints").awaitTermination()
    start_alerts(stream_posts(spark, f"{base}/posts"), send, f"{base}/checkpoints/alerts").awaitTermination()
    return spark.read.schema(ALERT).parquet(f"{base}/alerts").dropDuplicates(["alert_id"])


def relay_keyed_posts(spark: SparkSession, folder: str, key: str = "text", partitions: int = PARTITIONS,
                      state: str | None = None) -> DataFrame:
    """Clean and score the raw topic with a key on every message; return where each ended in the result topic.

    Posts equal in ``key``, ``text`` or ``author``, stay in one partition and in
    the order of their arrival, through both topics.
    """
    inputs = Inputs(spark, folder)
    inputs.load_lexicons_and_model()
    base = state or job_folder(spark, "keyed-posts")
    cleaned = G.publish_checked(G.checked_and_cleaned(_raw_stream(spark, folder), inputs.lexicons, keep=["timestamp"]),
                                content_key(key), carry=[F.unix_micros("timestamp").alias("at")])
    with small_batches(spark, BATCH_ROWS):
        topics.topic_sink(in_key_order(cleaned, partitions), f"{base}/preprocessed", f"{base}/checkpoints/preprocess",
                          G.Trigger()).awaitTermination()
    messages = topics.stream_folder(spark, f"{base}/preprocessed")
    scored = G.result_records(R.decode_records(messages, ["key", "offset"], G.PREPROCESSED_KEYS), inputs.model)
    rows = topics.as_topic_rows(scored, R.encode_records(scored), key=F.col("key"), carry=[F.col("offset").alias("at")])
    with small_batches(spark, BATCH_ROWS):
        topics.topic_sink(in_key_order(rows, partitions), f"{base}/result", f"{base}/checkpoints/analyze",
                          G.Trigger()).awaitTermination()
    result = R.decode_records(topics.read_folder(spark, f"{base}/result"), ["key", "partition", "offset"], G.RESULT_KEYS)
    return result.select("msg_id", F.decode("key", "UTF-8").alias("message_key"), "partition", "offset", "is_hate_speech")
