"""Streams: restart loses and repeats nothing; fused equals staged; stream equals batch."""

import pytest
from pyspark.sql import functions as F

from postsieve.plans import record_jobs, stream_jobs
from postsieve.plans.common import Inputs
from postsieve.schemas import RAW_MESSAGES
from postsieve.sources import topics
from postsieve.streaming import stages as G

STAMPS = ["injected_to_preprocessed_at", "injected_to_result_at", "injected_to_db_at"]


def test_restart_takes_only_new_files(spark, tiny, tmp_path):
    inputs = Inputs(spark, tiny)
    raw = spark.read.parquet(f"{tiny}/raw_messages.parquet")
    landing = str(tmp_path / "landing")
    first, second = raw.where(F.col("msg_id") % 2 == 0), raw.where(F.col("msg_id") % 2 == 1)
    first.write.parquet(f"{landing}/batch=1")
    out, ck = str(tmp_path / "pre"), str(tmp_path / "ck")

    def run():
        stream = spark.readStream.schema(RAW_MESSAGES).option("recursiveFileLookup", "true").parquet(landing)
        G.start_preprocess_stage(stream, inputs.lexicons, out, ck).awaitTermination()

    run()
    n_first = topics.read_folder(spark, out).count()
    run()
    assert topics.read_folder(spark, out).count() == n_first
    second.write.parquet(f"{landing}/batch=2")
    run()
    good = topics.read_folder(spark, out).groupBy("msg_id").count()
    bad = topics.read_quarantine(spark, out)
    assert good.where(F.col("count") > 1).count() == 0
    assert good.count() + bad.count() == raw.count()
    columns = ["msg_id", "partition", "offset", "value", "reason"]
    expected = record_jobs.route_errors(spark, tiny).select(columns)
    assert bad.select(columns).exceptAll(expected).count() == expected.exceptAll(bad.select(columns)).count() == 0


def test_fused_stages_quarantine_the_same_messages(spark, tiny, tmp_path):
    stream_jobs.run_all_stages(spark, tiny, state=str(tmp_path))
    bad = topics.read_quarantine(spark, f"{tmp_path}/posts").drop("quarantined_at")
    expected = record_jobs.route_errors(spark, tiny).select(bad.columns)
    assert bad.exceptAll(expected).count() == expected.exceptAll(bad).count() == 0 < bad.count()


def test_fused_equals_staged(spark, tiny):
    staged = stream_jobs.run_all_stages(spark, tiny, fused=False).drop(*STAMPS)
    fused = stream_jobs.run_all_stages(spark, tiny, fused=True).drop(*STAMPS)
    assert staged.count() == fused.count() > 0
    assert staged.exceptAll(fused).count() == 0 and fused.exceptAll(staged).count() == 0


def test_stream_equals_batch(spark, tiny):
    streamed = stream_jobs.analyze_stage(spark, tiny).select("msg_id", "preprocessed_text", "is_hate_speech")
    batch = record_jobs.scored_records(Inputs(spark, tiny)).select("msg_id", "preprocessed_text", "is_hate_speech")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_stamps_never_decrease(spark, tiny):
    table = stream_jobs.run_all_stages(spark, tiny, fused=False)
    bad = table.where((F.col("injected_to_preprocessed_at") < F.col("injected_to_raw_at"))
                      | (F.col("injected_to_result_at") < F.col("injected_to_preprocessed_at"))
                      | (F.col("injected_to_db_at") < F.col("injected_to_result_at")))
    # Raw stamps of landed records can lie in the future of the test clock only if
    # the landed data says so; the later stages must still be ordered.
    later = table.where((F.col("injected_to_result_at") < F.col("injected_to_preprocessed_at"))
                        | (F.col("injected_to_db_at") < F.col("injected_to_result_at")))
    assert later.count() == 0
    assert bad.count() == 0


def test_progress_reports(spark, tiny):
    got = [r.reported_count for r in stream_jobs.count_progress(spark, tiny).orderBy("reported_count").collect()]
    n = spark.read.parquet(f"{tiny}/raw_messages.parquet").count()
    assert got == list(range(100, n // 100 * 100 + 1, 100))


def test_windowed_counts_equal_batch(spark, tiny):
    from postsieve.streaming.reports import count_flags
    streamed = stream_jobs.windowed_flag_rate(spark, tiny)
    batch = count_flags(record_jobs.scored_records(Inputs(spark, tiny))).select(
        F.col("window.start").alias("window_start"), "social_media", "n_posts", "n_flagged")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


@pytest.mark.parametrize("copies", [3])
def test_replay_copies(spark, tiny, copies):
    out = stream_jobs.replay(spark, tiny, copies=copies)
    good = Inputs(spark, tiny).good_records().count()
    assert out.count() == copies * good
    assert out.where(F.get_json_object("extras", "$.attempt") != "load-07").count() == 0


def test_export_rerun_replaces_instead_of_duplicating(spark, tiny, tmp_path):
    out = str(tmp_path / "review")
    first = record_jobs.export_flagged_posts(spark, tiny, output=out).count()
    again = record_jobs.export_flagged_posts(spark, tiny, output=out).count()
    assert first == again > 0


def test_latest_start_sees_nothing_on_a_static_topic(spark, tiny):
    assert stream_jobs.read_topic(spark, tiny, starting="latest").count() == 0
    assert stream_jobs.read_topic(spark, tiny, starting="earliest").count() == \
        spark.read.parquet(f"{tiny}/raw_messages.parquet").count()
