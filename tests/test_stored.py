"""Jobs over the stored post table that plain SQL does not state."""

import json
from collections import Counter

import numpy as np
import pytest

from postsieve.plans import stored_jobs
from postsieve.schemas import TABLE_COLUMNS
from postsieve.sources.sinks import POST_TABLE_DDL, read_latest_version


def as_rows(table):
    return Counter(tuple(json.dumps(json.loads(r[c]), sort_keys=True) if c == "extras" and r[c] else r[c]
                         for c in TABLE_COLUMNS) for r in table.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rescoring_twice_changes_nothing(spark, data_root, tmp_path, scale):
    folder, output = f"{data_root}/{scale}", f"{tmp_path}/table"
    before = spark.read.parquet(f"{folder}/stored_posts.parquet")
    once = stored_jobs.rescore_stored_posts(spark, folder, output)
    kept = [c for c in TABLE_COLUMNS if c not in ("preprocessed_text", "extras")]
    assert Counter(map(tuple, once.select(*kept).collect())) == Counter(map(tuple, before.select(*kept).collect()))
    for r in once.collect():
        assert json.loads(r.extras)["is_hate_speech"] is r.new_flag
    stored = read_latest_version(spark, output, POST_TABLE_DDL)
    assert as_rows(stored) == as_rows(once)
    for name in ("slang_lines", "stop_words", "model_terms"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    stored.write.parquet(f"{tmp_path}/stored_posts.parquet")
    twice = stored_jobs.rescore_stored_posts(spark, str(tmp_path))
    assert as_rows(twice) == as_rows(once) and twice.where("NOT old_flag <=> new_flag").count() == 0


def test_stage_latency_report(spark, tiny):
    posts = spark.read.parquet(f"{tiny}/stored_posts.parquet").collect()
    got = {r.stage: r for r in stored_jobs.stage_latency_report(spark, tiny).collect()}
    assert set(got) == {"raw_to_preprocessed", "preprocessed_to_result", "result_to_db"}
    for stage, r in got.items():
        a, b = (f"injected_to_{s}_at" for s in stage.split("_to_"))
        delays = [(p[b] - p[a]).total_seconds() * 1000 for p in posts if p[a] and p[b]]
        assert r.n_rows == len(delays)
        assert [r.delay_ms_p50, r.delay_ms_p95, r.delay_ms_p99] == pytest.approx(np.percentile(delays, [50, 95, 99]))
