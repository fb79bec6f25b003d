"""Inputs that must not stop a job or change its result: directory tables and unusual payloads."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from postsieve.functions.timefmt import MICROS_FORMAT, format_utc
from postsieve.operators.records import decode_records, encode_records, fold_extras, project_columns, route_errors
from postsieve.plans import stream_jobs

# Made-up payloads: id, JSON text, whether it is a good record.
PAYLOADS = [
    (1, '{"text":"a","is_hate_speech":true,"k":1}', True), (2, '{"text":"a"} x', False),
    (3, '{"text":"a"}{"text":"b"}', False), (4, '{"text":"a"},{"text":"b"}', False), (5, '{"text":"a"},"~end~"', False),
    (6, '{"text":"a","text":"b"}', True), (7, ' {"text":"a"}\n', True), (8, '[{"text":"a"}]', False),
    (9, '{"text":"a","injected_to_raw_at":"2024-03-01 00:00:00.5"}', True), (10, '{"text":"a"', False)]


@pytest.fixture
def messages(spark):
    rows = [(i, 0, i, p.encode()) for i, p, _ in PAYLOADS]
    return spark.createDataFrame(rows, "msg_id long, partition int, offset long, value binary")


def test_only_one_whole_json_object_is_a_record(messages):
    good = {r.msg_id: r for r in decode_records(messages).collect()}
    assert set(good) == {i for i, _, ok in PAYLOADS if ok}
    assert {r.msg_id for r in route_errors(messages).collect()} == {i for i, _, ok in PAYLOADS if not ok}
    assert good[6].text == "b" and good[9].injected_to_raw_at is None


def test_a_payload_may_bring_its_own_flag(messages):
    scored = decode_records(messages.where("msg_id = 1")).withColumn("is_hate_speech", F.lit(False))
    assert json.loads(project_columns(scored).first().extras) == {"is_hate_speech": False, "k": 1}


def test_values_stay_as_written(spark):
    # Made-up payload: a plain parser would turn 1.0 into 1 and round the long number.
    long = "123456789012345678901234567890123456789012"
    payload = '{"text":"a","k":1.0,"n":%s,"s":"1.0","o":{"x":[1.0,null,"é\\""]},"extras":{"v":2.0,"z":null}}' % long
    rec = decode_records(spark.createDataFrame([(1, payload.encode())], "msg_id long, value binary"))
    rec = rec.withColumn("again", encode_records(rec)).withColumn("is_hate_speech", F.lit(True))
    row = rec.withColumn("folded", fold_extras(rec.drop("again"))).first()
    rest = {"k": "1.0", "n": long, "s": "1.0", "o": {"x": ["1.0", None, 'é"']}}

    def read(text):  # numbers as their text
        return json.loads(text, parse_int=str, parse_float=str)

    assert read(row.extras) == {"v": "2.0", "z": None}
    assert read(row.overflow) == rest and '"s":"1.0"' in row.overflow and '"k":1.0' in row.overflow
    again = read(row.again)
    assert {k: again[k] for k in rest} == rest and again["extras"] == {"v": "2.0", "z": None}
    assert read(row.folded) == {"v": "2.0", "z": None, "is_hate_speech": True, **rest}


def test_streams_read_tables_stored_as_directories(spark, tiny, tmp_path):
    for name in ("raw_messages", "slang_lines", "stop_words", "model_terms"):
        table = spark.read.parquet(f"{tiny}/{name}.parquet")
        table.repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    read = [sorted(r.msg_id for r in stream_jobs.read_topic(spark, str(d)).collect()) for d in (tiny, tmp_path)]
    assert read[0] == read[1] and read[0]
    posts = [sorted((r.text, r.preprocessed_text, r.extras) for r in stream_jobs.run_all_stages(spark, str(d)).collect())
             for d in (tiny, tmp_path)]
    assert posts[0] == posts[1] and posts[0]


def test_wire_time_ignores_clock_changes(spark):
    times = [dt.datetime(2024, 3, 10, 2, 30, tzinfo=dt.timezone.utc), dt.datetime(1969, 12, 31, 23, 59, 59, 5, dt.timezone.utc)]
    table = spark.createDataFrame([(t,) for t in times], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in table.select(format_utc(F.col("t"), MICROS_FORMAT)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2024-03-10 02:30:00.000000", "1969-12-31 23:59:59.000005"]
