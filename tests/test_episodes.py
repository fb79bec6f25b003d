"""Runs of hateful posts against plain Python, from one stream and from a resumed one."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from postsieve.plans import record_jobs, stream_jobs
from postsieve.plans.common import Inputs
from postsieve.streaming.episodes import FLAGGED_POST, episodes
from tests.test_resuming import copy_in_two_parts


def expected(posts):
    times, rows = defaultdict(list), []
    for author, at in posts:
        times[author].append(at)
    for author, all_times in times.items():
        run = []
        for at in sorted(all_times):
            if run and at - run[-1] >= dt.timedelta(hours=1):
                rows.append((author, run[0], run[-1], len(run)))
                run = []
            run.append(at)
        rows.append((author, run[0], run[-1], len(run)))
    return sorted(rows)


def test_gap_of_just_under_an_hour_joins(spark):
    start = dt.datetime(2024, 3, 1, 9, 30)
    steps = [0, 3600, 7199, 7199, 10800, 14398, 50000]
    posts = [(a, start + dt.timedelta(seconds=s)) for a in ("a", "A") for s in steps]
    assert sorted(map(tuple, episodes(spark.createDataFrame(posts, FLAGGED_POST)).collect())) == expected(posts)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_resumed_stream_gives_the_same_runs(spark, data_root, tmp_path, scale):
    folder = f"{data_root}/{scale}"
    flagged = record_jobs.scored_records(Inputs(spark, folder)).where(
        "is_hate_speech AND author IS NOT NULL AND created_at IS NOT NULL")
    posts = {(r.author, r.link, r.text, r.created_at) for r in flagged.collect()}
    want = expected([(author, at) for author, _, _, at in posts])
    for name in ("slang_lines", "stop_words", "model_terms"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    add_rest = copy_in_two_parts(spark, folder, tmp_path, "raw_messages", F.col("msg_id") % 2 == 0)
    state = f"{tmp_path}/state"
    stream_jobs.abuse_episodes(spark, str(tmp_path), state)
    add_rest()
    assert sorted(map(tuple, stream_jobs.abuse_episodes(spark, str(tmp_path), state).collect())) == want and want
