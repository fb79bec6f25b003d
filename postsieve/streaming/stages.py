"""The streaming stages: raw -> preprocessed -> result -> post table.

Each stage is a streaming query from one topic to the next with its own
checkpoint, so it can run alone and resume from its own position. The first one
reads and parses every payload once: records go on, and what is no record goes
to a partition of the same sink, with its payload and the reason. All sinks are
Spark file sinks: a micro-batch is committed once, so a restart from the
checkpoint neither loses nor repeats records.

Run with ``available_now=True`` to drain what is there and stop, or with a
processing-time trigger (every 2 seconds by default, the post table's flush
interval) to keep running.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.operators import records as R
from postsieve.operators.cleaning import with_preprocessed
from postsieve.operators.scoring import with_flag
from postsieve.sources import topics
from postsieve.sources.lexicons import Lexicons
from postsieve.sources.model import TextModel
from postsieve.sources.sinks import Trigger, append_jdbc, ensure_post_table, file_sink, table_folder

PREPROCESSED_KEYS = ["preprocessed_text", "injected_to_preprocessed_at"]
RESULT_KEYS = PREPROCESSED_KEYS + ["is_hate_speech", "injected_to_result_at"]


def preprocessed_records(messages: DataFrame, lex: Lexicons, clock: Column | None = None) -> DataFrame:
    """Good records with cleaned text and the preprocess stamp."""
    rec = R.decode_records(messages)
    rec = with_preprocessed(rec, lex)
    return R.stamp_stage(rec, "preprocessed", clock)


def result_records(preprocessed: DataFrame, model: TextModel, clock: Column | None = None) -> DataFrame:
    """Preprocessed records with is_hate_speech and the result stamp."""
    return R.stamp_stage(with_flag(preprocessed, model), "result", clock)


def table_rows(results: DataFrame, clock: Column | None = None, carry: list[str] | None = None) -> DataFrame:
    """Result records as post-table rows, extras folded and stamped when handed to the sink."""
    rows = R.project_columns(results, carry)
    return rows.withColumn("injected_to_db_at", clock if clock is not None else F.current_timestamp())


def decode_topic(messages: DataFrame, stage_keys: list[str]) -> DataFrame:
    return R.decode_records(messages, stage_keys=stage_keys)


def publish_rows(records: DataFrame) -> DataFrame:
    return topics.as_topic_rows(records, R.encode_records(records))


def checked_and_cleaned(raw: DataFrame, lex: Lexicons, keep: list[str] | None = None) -> DataFrame:
    """``preprocessed_records``, with the messages that are no records still among them (see ``checked_records``)."""
    return R.stamp_stage(with_preprocessed(R.checked_records(raw, keep), lex), "preprocessed")


def publish_checked(records: DataFrame, key: Column | None = None, carry: list[Column] | None = None) -> DataFrame:
    """Topic rows of records; messages that are none keep their payload, place and reason, and have no key."""
    good = F.col("reason").isNull()
    value = F.when(good, F.encode(R.encode_records(records), "UTF-8")).otherwise(F.col("value"))
    return records.select("msg_id", (F.lit(None) if key is None else F.when(good, key)).cast("binary").alias("key"),
                          value.alias("value"), F.current_timestamp().alias("timestamp"),
                          F.lit(None).cast(topics.HEADERS_TYPE).alias("headers"), "partition", "offset", "reason",
                          (~good).alias("quarantined"), *(carry or []))


def start_preprocess_stage(raw: DataFrame, lex: Lexicons, out_topic: str, checkpoint_root: str,
                           trigger: Trigger = Trigger()):
    """raw topic -> preprocessed topic, with what is no record in its quarantine. Returns the started query."""
    return topics.topic_sink(publish_checked(checked_and_cleaned(raw, lex)), out_topic, f"{checkpoint_root}/preprocess",
                             trigger)


def start_analyze_stage(preprocessed: DataFrame, model: TextModel, out_topic: str,
                        checkpoint_root: str, trigger: Trigger = Trigger()):
    """preprocessed topic -> result topic. Returns the started query."""
    rec = result_records(decode_topic(preprocessed, PREPROCESSED_KEYS), model)
    return file_sink(publish_rows(rec), out_topic, f"{checkpoint_root}/analyze", trigger)


def start_materialize_stream(results: DataFrame, table_folder: str, checkpoint_root: str,
                             trigger: Trigger = Trigger(), carry: list[str] | None = None):
    """result topic -> post table folder. Returns the started query.

    Each micro-batch is one commit of the file sink; the table is the folder,
    which can be registered as a SQL table (``sources.sinks``). ``carry`` names
    record columns to keep before those of the table.
    """
    rows = table_rows(decode_topic(results, RESULT_KEYS), carry=carry)
    return file_sink(rows, table_folder, f"{checkpoint_root}/materialize", trigger)


def start_materialize_table(results: DataFrame, table: str, trigger: Trigger = Trigger()):
    """result topic -> a named SQL table over files, each row exactly once. Returns the started query.

    The table is created if absent. Its folder keeps the query's checkpoint and
    the list of committed batches, so a repeated batch adds nothing, and readers
    see only committed rows. Only this function may append to such a table.
    """
    spark = results.sparkSession
    ensure_post_table(spark, table)
    folder = table_folder(spark, table)
    return file_sink(table_rows(decode_topic(results, RESULT_KEYS)), folder, f"{folder}/_checkpoint", trigger)


def start_materialize_jdbc(results: DataFrame, url: str, table: str, checkpoint_root: str,
                           properties: dict | None = None, batch_size: int = 100,
                           trigger: Trigger = Trigger(available_now=False)):
    """result topic -> a database table over JDBC, one append per micro-batch.

    Rows go out in statement batches of ``batch_size`` (100 by default); a
    failed batch fails the micro-batch and is
    retried from the checkpoint, so delivery is at least once.
    """
    rows = table_rows(decode_topic(results, RESULT_KEYS))

    def each_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_jdbc(batch_df, url, table, properties, batch_size)

    w = rows.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{checkpoint_root}/jdbc")
    return trigger.apply(w).start()


def start_fused(raw: DataFrame, lex: Lexicons, model: TextModel, table_folder: str, checkpoint_root: str,
                trigger: Trigger = Trigger()):
    """raw topic -> post table in one query, with what is no record in the table's quarantine. Returns the query."""
    rec = result_records(checked_and_cleaned(raw, lex), model)
    rec = rec.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    rows = table_rows(rec, carry=["msg_id", "partition", "offset", "value", "reason"])
    return file_sink(rows.withColumn("quarantined", F.col("reason").isNotNull()), table_folder, f"{checkpoint_root}/fused",
                     trigger, partition_by=["quarantined"])


def start_stage(source: DataFrame, transform, out_topic: str, checkpoint: str,
                decoder=None, encoder=None, trigger: Trigger = Trigger()):
    """Run a user's record transform between two topics, each record exactly once.

    ``decoder(messages) -> records`` (default: the post-record decoder),
    ``transform(records) -> records``, ``encoder(records) -> Column`` with the
    payload text (default: the post-record encoder).
    """
    decoder = decoder or R.decode_records
    encoder = encoder or R.encode_records
    records = transform(decoder(source))
    return file_sink(topics.as_topic_rows(records, encoder(records)), out_topic, checkpoint, trigger)


def start_callback(written: DataFrame, callback, checkpoint: str, trigger: Trigger = Trigger()):
    """Hand what another query has written to ``callback(rows, batch_id)``, batch by batch.

    ``written`` is that query's output, read as a stream. So nothing is computed
    twice, rows are stored before the callback sees them, and a failure in
    between neither repeats rows nor skips a call. A batch whose call did not
    return is handed over again, with the same rows and the same ``batch_id``.
    """
    writer = written.writeStream.foreachBatch(callback).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()
