"""The stages as continuous jobs that are started and stopped together.

``preprocess`` reads the raw topic, ``analyze`` the preprocessed one, and
``materialize`` fills the post table. Each is a streaming query with its own
checkpoint in the state folder, so a later start with the same folder goes on
where the last one stopped.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postsieve.sources.lexicons import Lexicons
from postsieve.sources.model import TextModel
from postsieve.sources.topics import FolderTopics, KafkaTopics, read_quarantine
from postsieve.streaming import stages as G

CONTINUOUS = G.Trigger(available_now=False)
FLUSH_ROWS, FLUSH_DELAY = 100, "2 seconds"


@dataclass
class Deployment:
    """Running stages, in the order in which records pass them."""

    stages: list[StreamingQuery]

    def drain(self) -> None:
        """Wait until all that has landed is in the post table or the quarantine."""
        for query in self.stages:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop taking records, carry those already taken to the end, then stop every stage."""
        for position, query in enumerate(self.stages):
            if position:
                query.processAllAvailable()
            while query.isActive and query.status["isTriggerActive"]:
                time.sleep(0.05)
            query.stop()


def start_deployment(raw: DataFrame, lexicons: Lexicons, model: TextModel, state: str,
                     topics: FolderTopics | KafkaTopics | None = None, database: dict | None = None,
                     trigger: G.Trigger = CONTINUOUS) -> Deployment:
    """Start all stages over a stream of raw messages.

    Topics are folders in ``state`` unless given. The post table is
    ``<state>/posts``, with ``msg_id`` before its columns, or the database
    table that ``database`` describes (``url``, ``table``, ``properties``). It is
    written after 100 rows or 2 seconds, whichever is first (from folders: after 2
    seconds). What is no record goes to the quarantine of the preprocessed
    topic, with payload and reason. The time of each start is kept in
    ``<state>/starts``.
    """
    spark, checkpoints = raw.sparkSession, f"{state}/checkpoints"
    topics = topics or FolderTopics(spark, state)
    spark.range(1).select(F.current_timestamp().alias("started_at")).write.mode("append").parquet(f"{state}/starts")
    preprocess = topics.write(G.publish_checked(G.checked_and_cleaned(raw, lexicons)), "preprocessed",
                              f"{checkpoints}/preprocess", trigger)
    results = G.result_records(G.decode_topic(topics.read("preprocessed"), G.PREPROCESSED_KEYS), model)
    analyze = topics.write(G.publish_rows(results), "result", f"{checkpoints}/analyze", trigger)
    scored, flush = topics.read_in_batches("result", FLUSH_ROWS, FLUSH_DELAY)
    if database:
        table = G.start_materialize_jdbc(scored, checkpoint_root=checkpoints, trigger=flush, **database)
    else:
        table = G.start_materialize_stream(scored, f"{state}/posts", checkpoints, flush, ["msg_id"])
    return Deployment([preprocess, analyze, table])


def handled_messages(spark: SparkSession, state: str) -> DataFrame:
    """Every message that a deployment with a post table in files has handled, and in which start.

    Returns ``msg_id``, ``start_no`` (from 1), ``quarantined``, and the cleaned
    text, flag and stamps of its row in the post table.
    """
    posts = spark.read.parquet(f"{state}/posts").select(
        "msg_id", F.lit(False).alias("quarantined"), "preprocessed_text",
        F.get_json_object("extras", "$.is_hate_speech").cast("boolean").alias("is_hate_speech"),
        "injected_to_preprocessed_at", "injected_to_result_at", "injected_to_db_at",
        F.col("injected_to_preprocessed_at").alias("taken_at"))
    bad = read_quarantine(spark, f"{state}/preprocessed").select(
        "msg_id", F.lit(True).alias("quarantined"), F.col("quarantined_at").alias("taken_at"))
    starts = [row.started_at for row in spark.read.parquet(f"{state}/starts").collect()]
    start_no = sum((F.col("taken_at") >= F.lit(at)).cast("int") for at in starts)
    return posts.unionByName(bad, allowMissingColumns=True).select(
        "msg_id", start_no.alias("start_no"), *posts.columns[1:-1])
