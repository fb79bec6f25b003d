"""Jobs go on where their last call with the same state folder stopped."""

import os
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from postsieve.plans import ingest_jobs, record_jobs, stream_jobs
from postsieve.plans.common import Inputs
from postsieve.sources import topics
from postsieve.sources.sinks import table_folder
from postsieve.streaming import stages


def copy_in_two_parts(spark, source, target, name, condition):
    """Write the rows that meet a condition as a directory table; return a function that adds the rest."""
    table, path = spark.read.parquet(f"{source}/{name}.parquet"), f"{target}/{name}.parquet"
    table.where(condition).write.parquet(path)
    return lambda: table.where(~condition).write.mode("append").parquet(path)


def raw_topic_in_two_parts(spark, source, target, condition="msg_id % 2 = 0"):
    for name in ("slang_lines", "stop_words", "model_terms"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")
    return copy_in_two_parts(spark, source, target, "raw_messages", F.expr(condition))


def forget_last_commit(checkpoint):
    """Make a query believe that it failed after its last micro-batch was written."""
    last = max(int(name) for name in os.listdir(f"{checkpoint}/commits") if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{checkpoint}/commits/{name}")


def test_stages_take_only_new_files(spark, tiny, tmp_path):
    add_rest = raw_topic_in_two_parts(spark, tiny, tmp_path)
    state = f"{tmp_path}/state"
    first = stream_jobs.run_all_stages(spark, str(tmp_path), state=state).count()
    assert stream_jobs.run_all_stages(spark, str(tmp_path), state=state).count() == first > 0
    add_rest()
    again = stream_jobs.run_all_stages(spark, str(tmp_path), state=state)
    whole = stream_jobs.run_all_stages(spark, tiny)
    counts = [Counter((r.text, r.link, r.extras) for r in t.collect()) for t in (again, whole)]
    assert counts[0] == counts[1]


def test_ingest_resumes_from_its_cursors(spark, tiny, tmp_path):
    state, seen = f"{tmp_path}/state", []
    for _ in range(2):
        rows = ingest_jobs.ingest_incremental(spark, tiny, size=5, state=state).collect()
        seen.append(Counter((r.kind, r.link, r.text, r.created_at) for r in rows))
    assert seen[0] < seen[1]
    rest = ingest_jobs.backfill_reddit(spark, tiny, state=state).collect()
    whole = ingest_jobs.backfill_reddit(spark, tiny).collect()
    assert Counter(r.text for r in rest) == Counter(r.text for r in whole)


def test_backfill_publishes_every_selected_post_once(spark, tiny):
    cursors = {r.kind: r.created_utc for r in spark.read.parquet(f"{tiny}/fetch_cursors.parquet").collect()}
    expected = Counter()
    for kind, name in (("submission", "submissions"), ("comment", "comments")):
        posts = spark.read.parquet(f"{tiny}/{name}.parquet").where("subreddit = 'indonesia'")
        expected[kind] = posts.where(F.col("created_utc") > cursors.get(kind, 0)).count()
    assert Counter(r.kind for r in ingest_jobs.backfill_reddit(spark, tiny).collect()) == expected


def test_named_table_keeps_its_rows(spark, tiny):
    n = record_jobs.decode_records(spark, tiny).count()
    assert stream_jobs.write_table(spark, tiny).count() == n
    spark.sql("DROP TABLE IF EXISTS posts_kept_twice")
    assert stream_jobs.write_table(spark, tiny, "posts_kept_twice").count() == n
    assert stream_jobs.write_table(spark, tiny, "posts_kept_twice").count() == 2 * n
    spark.sql("DROP TABLE posts_kept_twice")


def test_counts_by_type(spark, tiny):
    flags = record_jobs.classify(spark, tiny).join(record_jobs.decode_records(spark, tiny), "msg_id").collect()
    expected = {t: (n, sum(r.is_hate_speech for r in flags if r.type == t)) for t, n in Counter(r.type for r in flags).items()}
    assert {r.type: (r.n_posts, r.n_flagged) for r in record_jobs.flagged_counts_by_type(spark, tiny).collect()} == expected


def test_repeated_batch_adds_nothing_to_a_sql_table(spark, tiny, tmp_path):
    spark.sql("DROP TABLE IF EXISTS posts_once")
    first = stream_jobs.materialize_stream(spark, tiny, state=f"{tmp_path}/state", table="posts_once").count()
    forget_last_commit(table_folder(spark, "posts_once").removeprefix("file:") + "/_checkpoint")
    again = stream_jobs.materialize_stream(spark, tiny, state=f"{tmp_path}/state", table="posts_once").count()
    assert first == again == record_jobs.decode_records(spark, tiny).count()
    spark.sql("DROP TABLE posts_once")


def test_failed_callback_is_called_again_with_the_same_rows(spark, tiny, tmp_path):
    source, out = Inputs(spark, tiny), f"{tmp_path}/out"
    stages.start_stage(stream_jobs.open_topic(spark, tiny, "", "earliest"), lambda records: records, out,
                       f"{tmp_path}/checkpoint").awaitTermination()
    calls = []

    def callback(rows, batch_id):
        calls.append((batch_id, sorted(r.msg_id for r in rows.collect())))
        if len(calls) == 1:
            raise ConnectionError("made up for the test")

    def hand_over():
        stages.start_callback(topics.stream_folder(spark, out), callback, f"{tmp_path}/callback").awaitTermination()

    with pytest.raises(StreamingQueryException):
        hand_over()
    hand_over()
    hand_over()
    assert calls == [(0, sorted(r.msg_id for r in source.good_records().collect()))] * 2


def test_late_copies_raise_no_second_alert(spark, tiny, tmp_path):
    add_rest = raw_topic_in_two_parts(spark, tiny, tmp_path)
    state = f"{tmp_path}/state"
    first = {r.alert_id for r in stream_jobs.alert_moderators(spark, str(tmp_path), state=state).collect()}
    forget_last_commit(f"{state}/checkpoints/alerts")
    add_rest()
    alerts = stream_jobs.alert_moderators(spark, str(tmp_path), state=state).collect()
    whole = record_jobs.scored_records(Inputs(spark, tiny)).where("is_hate_speech")
    posts = {(r.author, r.link, r.text, r.created_at) for r in whole.collect()}
    assert len(alerts) == len(posts) and {tuple(r)[1:] for r in alerts} == posts
    assert first < {r.alert_id for r in alerts} == {r.alert_id for r in stream_jobs.alert_moderators(spark, tiny).collect()}


@pytest.mark.parametrize("key", ["text", "author"])
def test_equal_keys_keep_their_partition_and_order(spark, tiny, tmp_path, key):
    add_rest = raw_topic_in_two_parts(spark, tiny, tmp_path, "timestamp < '2024-03-15'")
    state = f"{tmp_path}/state"
    before = {tuple(r) for r in stream_jobs.relay_keyed_posts(spark, str(tmp_path), key, state=state).collect()}
    add_rest()
    rows = stream_jobs.relay_keyed_posts(spark, str(tmp_path), key, state=state).collect()
    assert before < {tuple(r) for r in rows}
    arrived = {r.msg_id: r.timestamp for r in spark.read.parquet(f"{tiny}/raw_messages.parquet").collect()}
    named = {r.msg_id: r[key] for r in record_jobs.decode_records(spark, tiny).collect()}
    assert sorted(r.msg_id for r in rows) == sorted(named)
    assert len({(r.partition, r.offset) for r in rows}) == len(rows)
    places = {}
    for r in sorted(rows, key=lambda r: (r.partition, r.offset)):
        partition, last = places.get(named[r.msg_id], (r.partition, arrived[r.msg_id]))
        assert r.partition == partition and last <= arrived[r.msg_id]
        places[named[r.msg_id]] = (partition, arrived[r.msg_id])


def test_progress_survives_a_restart(spark, tiny, tmp_path):
    add_rest = raw_topic_in_two_parts(spark, tiny, tmp_path)
    first = stream_jobs.count_progress(spark, str(tmp_path), every=7, state=f"{tmp_path}/state").count()
    add_rest()
    again = stream_jobs.count_progress(spark, str(tmp_path), every=7, state=f"{tmp_path}/state").count()
    n = spark.read.parquet(f"{tiny}/raw_messages.parquet").count()
    assert 0 < first < again == n // 7


def test_a_broker_flushes_by_rows_or_delay():
    assert topics.held_back(100, "2 seconds") == {"minOffsetsPerTrigger": 100, "maxTriggerDelay": "2 seconds"}
