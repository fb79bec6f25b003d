"""Decoding, quarantine, encoding and the record reshaping steps."""

import json

import pytest
from pyspark.sql import functions as F

from postsieve.operators import records as R

# Made-up payloads for the tests, including deliberately broken ones.
GOOD = {"text": "Macet BGT", "author": "user1", "link": "https://example.com/1",
        "created_at": "2024-01-01 00:00:07", "social_media": "twitter", "type": "twitter-tweet",
        "extras": {"k": 1, "j": [2]}, "injected_to_raw_at": "2024-01-01 00:00:08.250000",
        "lang": "id", "meta": {"a": True}, "attempt": "top"}
PAYLOADS = [
    (1, json.dumps(GOOD).encode()),
    (2, b"nope"),
    (3, b"[1]"),
    (4, b'{"text":null}'),
    (5, b'{"text":5}'),
    (6, b"\xff\xfe"),
    (7, None),
    (8, b""),
    (9, b"{'text':'x'}"),
    (10, b'"just text"'),
    (11, b'{"text":"ok","created_at":"2024-01-01T00:00:07Z","extras":null}'),
    (12, '{"text":"caf\\u00e9 ✓"}'.encode()),
]
REASONS = {2: "not_json", 3: "not_object", 4: "bad_text", 5: "bad_text", 6: "invalid_utf8",
           7: "null_payload", 8: "not_json", 9: "not_json", 10: "not_object"}


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(i, 0, i, v) for i, v in PAYLOADS]
    return spark.createDataFrame(rows, "msg_id long, partition int, offset long, value binary")


def test_good_and_quarantined_partition_input(raw):
    good, bad = R.split_records(raw)
    reasons = {r.msg_id: r.reason for r in bad.collect()}
    assert reasons == REASONS
    assert good.count() + bad.count() == raw.count()
    assert {r.msg_id for r in good.collect()} == {1, 11, 12}


def test_decoded_fields(raw):
    rec = {r.msg_id: r for r in R.decode_records(raw).collect()}
    one = rec[1]
    assert one.text == "Macet BGT" and one.author == "user1"
    assert one.created_at.isoformat().startswith("2024-01-01T00:00:07")
    assert json.loads(one.extras) == {"k": 1, "j": [2]}
    assert json.loads(one.overflow) == {"lang": "id", "meta": {"a": True}, "attempt": "top"}
    assert rec[11].created_at is None and rec[11].extras is None and json.loads(rec[11].overflow) == {}
    assert rec[12].text == "café ✓" and rec[12].author is None


def test_encode_round_trip(spark, raw):
    rec = R.decode_records(raw)
    enc = rec.select("msg_id", R.encode_records(rec).alias("value"))
    payload = {r.msg_id: json.loads(r.value) for r in enc.collect()}
    want = dict(GOOD)
    assert payload[1] == want
    assert payload[12]["author"] is None and "author" in payload[12]
    again = R.decode_records(enc.select("msg_id", F.encode("value", "UTF-8").alias("value")))
    cols = ["msg_id", "text", "author", "link", "created_at", "social_media", "type",
            "injected_to_raw_at"]
    assert sorted(again.select(cols).collect()) == sorted(rec.select(cols).collect())


def test_tag_attempt_and_fold_extras(spark):
    rec = spark.createDataFrame(
        [(1, '{"attempt":"a","k":1}', "{}", True), (2, None, "{}", True),
         (3, '{"k":1,"j":[2]}', '{"k":"x"}', False)],
        "msg_id long, extras string, overflow string, is_hate_speech boolean")
    tagged = {r.msg_id: json.loads(r.extras) for r in R.tag_attempt(rec, "b").collect()}
    assert tagged[1] == {"attempt": "b", "k": 1} and tagged[2] == {"attempt": "b"}
    folded = {r.msg_id: json.loads(r.x) for r in rec.select("msg_id", R.fold_extras(rec).alias("x")).collect()}
    assert folded[2] == {"is_hate_speech": True}
    assert folded[3] == {"j": [2], "k": "x", "is_hate_speech": False}


def test_project_columns_fills_missing(spark):
    rec = spark.createDataFrame([(1, "t", None)], "msg_id long, text string, extras string")
    out = R.project_columns(rec, carry=["msg_id"])
    assert out.columns[1:] == ["author", "link", "social_media", "type", "text", "preprocessed_text",
                               "extras", "created_at", "injected_to_raw_at", "injected_to_preprocessed_at",
                               "injected_to_result_at", "injected_to_db_at"]
    row = out.first()
    assert row.author is None and row.text == "t" and row.extras == "{}"


def test_stamp_text_has_six_digits(spark):
    import datetime as dt
    df = spark.createDataFrame([(1,)], "msg_id long")
    clock = dt.datetime(2024, 4, 2, 0, 0, 0, 123456, tzinfo=dt.timezone.utc)
    out = R.stamp_stage(df, "raw", F.lit(clock)).select(R.stamp_text(F.col("injected_to_raw_at")).alias("s"))
    assert out.first().s == "2024-04-02 00:00:00.123456"


def _python_decode(value):
    """Independent reading of the record rules with the json module."""
    import datetime as dt
    if value is None:
        return "null_payload", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None
    try:
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    if not isinstance(obj.get("text"), str):
        return "bad_text", None

    def s(k):
        v = obj.get(k)
        return v if isinstance(v, str) else None

    def t(k, fmt):
        v = s(k)
        try:
            return dt.datetime.strptime(v, fmt).replace(tzinfo=dt.timezone.utc) if v else None
        except ValueError:
            return None

    known = {"text", "author", "link", "created_at", "social_media", "type", "extras", "injected_to_raw_at"}
    return None, {
        "text": obj["text"], "author": s("author"), "link": s("link"), "social_media": s("social_media"),
        "type": s("type"), "created_at": t("created_at", "%Y-%m-%d %H:%M:%S"),
        "injected_to_raw_at": t("injected_to_raw_at", "%Y-%m-%d %H:%M:%S.%f"),
        "extras": obj.get("extras"), "overflow": {k: v for k, v in obj.items() if k not in known}}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_python_on_landed_topic(spark, data_root, scale):
    import datetime as dt
    raw = spark.read.parquet(f"{data_root}/{scale}/raw_messages.parquet")
    want = {r.msg_id: _python_decode(r.value) for r in raw.select("msg_id", "value").collect()}
    good, bad = R.split_records(raw)
    got_bad = {r.msg_id: r.reason for r in bad.collect()}
    assert got_bad == {k: v[0] for k, v in want.items() if v[0] is not None}
    for r in good.collect():
        w = want[r.msg_id][1]
        for k in ("text", "author", "link", "social_media", "type"):
            assert getattr(r, k) == w[k], (r.msg_id, k)
        for k in ("created_at", "injected_to_raw_at"):
            got = getattr(r, k)
            got = got.replace(tzinfo=dt.timezone.utc) if got is not None else None
            assert got == w[k], (r.msg_id, k)
        assert (json.loads(r.extras) if r.extras is not None else None) == w["extras"]
        assert json.loads(r.overflow) == w["overflow"]


def test_kafka_shaped_rows_decode(spark):
    import datetime as dt
    from postsieve.sources.topics import kafka_messages
    # Made-up records in the column layout of Spark's Kafka source.
    ts = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(None, json.dumps(GOOD).encode(), "raw", 3, 10, ts, 0, [("msg_id", b"42")]),
            (None, b"nope", "raw", 3, 11, ts, 0, None)]
    kafka = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                        "timestamp timestamp, timestampType int, "
                                        "headers array<struct<key:string,value:binary>>")
    messages = kafka_messages(kafka)
    good, bad = R.split_records(messages)
    assert [r.msg_id for r in good.collect()] == [42]
    assert [(r.offset, r.reason) for r in bad.collect()] == [(11, "not_json")]
