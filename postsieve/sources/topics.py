"""Topics: append-only message logs, as Kafka topics or as folders of files.

A topic folder is a Parquet dataset laid out like a Kafka record: ``msg_id``
(the id of the landed message a record descends from, as a header would carry
it), ``key`` (null unless a job sends one), ``value`` (the UTF-8 JSON payload)
and ``timestamp`` (append time). Streaming writes into a folder go through
Spark's file sink, which commits each micro-batch once, so a restart from the
checkpoint never writes a batch twice. Messages that are no valid records can be
written in the same pass: they lie in a partition of the folder, ``quarantined``,
which readers of the topic do not see.

The Kafka forms build the reader and writer options for a broker; no broker is
reachable here, so they are untested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from postsieve.schemas import REJECTED, TOPIC
from postsieve.sources.sinks import Trigger, file_sink

EARLIEST, LATEST = "earliest", "latest"


HEADERS_TYPE = "array<struct<key:string,value:binary>>"
LOG = StructType(TOPIC.fields + REJECTED)


def as_topic_rows(df: DataFrame, value: Column, clock: Column | None = None,
                  headers: dict[str, Column] | None = None, key: Column | None = None,
                  carry: list[Column] | None = None) -> DataFrame:
    """Shape records for a topic: msg_id, key (text, or none), value bytes, timestamp, headers, then ``carry``."""
    clock = clock if clock is not None else F.current_timestamp()
    if headers:
        hdr = F.array(*[F.struct(F.lit(k).alias("key"), F.encode(c.cast("string"), "UTF-8").alias("value"))
                        for k, c in headers.items()])
    else:
        hdr = F.lit(None).cast(HEADERS_TYPE)
    return df.select(F.col("msg_id"), (F.lit(None) if key is None else key).cast("binary").alias("key"),
                     F.encode(value, "UTF-8").alias("value"), clock.alias("timestamp"),
                     hdr.alias("headers"), *(carry or []))


def header(name: str) -> Column:
    """A header's value as text (null when absent)."""
    found = F.filter(F.col("headers"), lambda h: h["key"] == name)
    return F.decode(F.try_element_at(found, F.lit(1))["value"], "UTF-8")


def append_to_folder(rows: DataFrame, folder: str) -> None:
    """Batch append of topic rows to a topic folder."""
    rows.select([f.name for f in TOPIC.fields]).write.mode("append").parquet(folder)


def _records_only(log: DataFrame) -> DataFrame:
    return log.where("quarantined IS NOT TRUE").drop("reason", "quarantined")


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    return _records_only(spark.read.schema(LOG).parquet(folder))


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """What was rejected on the way to a topic or post table: its place, payload and reason, and when that was."""
    rows = spark.read.schema(StructType([*LOG.fields, StructField("injected_to_db_at", TimestampType())])).parquet(folder).where("quarantined")
    return rows.select("msg_id", "partition", "offset", "value", "reason",
                       F.coalesce("timestamp", "injected_to_db_at").alias("quarantined_at"))


def stream_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _records_only(reader.parquet(folder))


def kafka_reader_options(bootstrap_servers: str, topic: str, starting: str = LATEST,
                         options: dict | None = None) -> dict:
    """Options for ``readStream.format('kafka')``; caller options override the defaults."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic,
            "startingOffsets": starting, "failOnDataLoss": "true", "includeHeaders": "true"}
    opts.update(options or {})
    return opts


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, starting: str = LATEST,
               options: dict | None = None) -> DataFrame:
    """A Kafka topic as a stream: key, value, topic, partition, offset, timestamp, headers."""
    return (spark.readStream.format("kafka")
            .options(**kafka_reader_options(bootstrap_servers, topic, starting, options)).load())


def kafka_messages(kafka: DataFrame) -> DataFrame:
    """A Kafka source's rows in the landed topic layout the stages read.

    msg_id comes from the ``msg_id`` header that ``write_kafka`` sends (null
    for records published without it); the Kafka columns keep their names.
    """
    return kafka.select(header("msg_id").cast("long").alias("msg_id"), "topic", "partition", "offset",
                        "timestamp", "key", "value")


def write_kafka(rows: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str,
                options: dict | None = None, trigger: Trigger = Trigger()):
    """Append topic rows to a Kafka topic with their keys, msg_id as a header.

    Rejected messages among them go to the topic ``<topic>-quarantine``.
    """
    name = F.lit(topic)
    if "quarantined" in rows.columns:
        name = F.when(F.col("quarantined"), f"{topic}-quarantine").otherwise(name)
    out = rows.select(name.alias("topic"), F.col("key"), F.col("value"),
                      F.array(F.struct(F.lit("msg_id").alias("key"),
                                       F.col("msg_id").cast("string").cast("binary").alias("value")))
                      .alias("headers"))
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "checkpointLocation": checkpoint}
    opts.update(options or {})
    return trigger.apply(out.writeStream.format("kafka").options(**opts)).start()


def held_back(rows: int, delay: str) -> dict:
    """Kafka source options that start a micro-batch at ``rows`` new messages or after ``delay``, whichever is first."""
    return {"minOffsetsPerTrigger": rows, "maxTriggerDelay": delay}


def topic_sink(rows: DataFrame, folder: str, checkpoint: str, trigger: Trigger):
    """Append topic rows to a folder, rejected messages in their own partition."""
    return file_sink(rows, folder, checkpoint, trigger,
                     partition_by=["quarantined"] if "quarantined" in rows.columns else None)


class FolderTopics:
    """Topics kept as folders below one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def read(self, topic: str) -> DataFrame:
        return stream_folder(self.spark, f"{self.root}/{topic}")

    def read_in_batches(self, topic: str, rows: int, delay: str) -> tuple[DataFrame, Trigger]:
        """A topic and the trigger to flush it by. A folder cannot hold files back, so only the delay counts."""
        return self.read(topic), Trigger(available_now=False, interval=delay)

    def write(self, rows: DataFrame, topic: str, checkpoint: str, trigger: Trigger):
        path = f"{self.root}/{topic}"
        # A stream can only be read from a folder that exists.
        self.spark.createDataFrame([], TOPIC).write.mode("ignore").parquet(path)
        return topic_sink(rows, path, checkpoint, trigger)


class KafkaTopics:
    """Topics of a Kafka broker, read from their start when first used."""

    def __init__(self, spark: SparkSession, bootstrap_servers: str, options: dict | None = None):
        self.spark, self.servers, self.options = spark, bootstrap_servers, options

    def read(self, topic: str, options: dict | None = None) -> DataFrame:
        return kafka_messages(read_kafka(self.spark, self.servers, topic, EARLIEST, {**(self.options or {}), **(options or {})}))

    def read_in_batches(self, topic: str, rows: int, delay: str) -> tuple[DataFrame, Trigger]:
        """A topic and the trigger to flush it by: at ``rows`` messages or after ``delay``, whichever is first."""
        return self.read(topic, held_back(rows, delay)), Trigger(available_now=False, interval="0 seconds")

    def write(self, rows: DataFrame, topic: str, checkpoint: str, trigger: Trigger):
        return write_kafka(rows, self.servers, topic, checkpoint, self.options, trigger)
