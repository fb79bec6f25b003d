"""Ingest steps on rows built here: lookback, Reddit mapping, paging and cursors, upsert."""

import datetime as dt
import random

from pyspark.sql import functions as F

from postsieve.operators import ingest as I

UTC = dt.timezone.utc


def test_recent_posts_boundary(spark):
    as_of = dt.datetime(2024, 1, 1, 0, 1, 0, tzinfo=UTC)
    rows = [(i, as_of - dt.timedelta(seconds=s)) for i, s in enumerate([59, 60, 61])]
    df = spark.createDataFrame(rows, "id long, date timestamp")
    kept = sorted(r.id for r in I.recent_posts(df, as_of, dt.timedelta(minutes=1)).collect())
    assert kept == [0, 1]


def test_reddit_mapping(spark):
    subs = spark.createDataFrame(
        [("s1", "T", "B", "u", "/r/x/1", "2024-01-01 00:00:07", 1, "indonesia"),
         ("s2", "T", None, None, None, "2024-01-01T00:00:07Z", 2, "indonesia")],
        "id string, title string, selftext string, author string, permalink string, "
        "utc_datetime_str string, created_utc long, subreddit string")
    out = {r.id: r for r in I.normalize_submissions(subs).collect()}
    assert out["s1"].text == "[T] B" and out["s1"].link == "https://reddit.com/r/x/1"
    assert out["s2"].text == "[T] None" and out["s2"].link == "https://reddit.com/"
    assert out["s1"].created_at is not None and out["s2"].created_at is None
    coms = spark.createDataFrame([("c1", None, "u", None, None, 1, "indonesia")],
                                 "id string, body string, author string, permalink string, "
                                 "utc_datetime_str string, created_utc long, subreddit string")
    c = I.normalize_comments(coms).first()
    assert c.link == "https://reddit.comNone" and c.text is None


def test_page_keeps_ties_and_cursor_advances(spark):
    rows = [("submission", f"p{i}", t) for i, t in enumerate([10, 11, 12, 12, 13])]
    df = spark.createDataFrame(rows, "kind string, id string, created_utc long")
    selected = df.where(F.col("created_utc") > 10)
    page = I.next_page(selected, size=2)
    assert sorted(r.created_utc for r in page.collect()) == [11, 12, 12]
    cursors = spark.createDataFrame([("submission", 10)], "kind string, created_utc long")
    new = {r.kind: r.created_utc for r in I.advance_cursor(cursors, page).collect()}
    assert new == {"submission": 12, "comment": 0}
    empty = I.advance_cursor(cursors, page.where(F.lit(False)))
    assert {r.kind: r.created_utc for r in empty.collect()} == {"submission": 10, "comment": 0}


def test_consecutive_pages_cover_selection_once(spark):
    times = [5, 6, 6, 7, 8, 8, 8, 9, 10, 10, 11]
    df = spark.createDataFrame([("comment", f"c{i}", t) for i, t in enumerate(times)],
                               "kind string, id string, created_utc long")
    cursor, seen = 0, []
    while True:
        page = I.next_page(df.where(F.col("created_utc") > cursor), size=3).collect()
        if not page:
            break
        seen += [r.id for r in page]
        cursor = max(r.created_utc for r in page)
    assert sorted(seen) == sorted(f"c{i}" for i in range(len(times)))


def test_page_equals_a_rank_over_all_rows(spark):
    draw = random.Random(4)
    rows = [(kind, f"{kind}{i}", draw.choice([draw.randrange(2**31), 70_000 + draw.randrange(5), 65_535, 65_536]))
            for kind, n in (("submission", 300), ("comment", 90), ("poll", 3)) for i in range(n)]
    table = spark.createDataFrame(rows, "kind string, id string, created_utc long")
    for size in (1, 3, 50, 100, 1000):
        expected = {r for r in rows if sum(o[0] == r[0] and o[2] < r[2] for o in rows) < size}
        page = I.next_page(table, size).collect()
        assert len(page) == len(expected) and set(map(tuple, page)) == expected


def test_any_number_of_cursors(spark):
    rows = [(f"kind{i}", i) for i in range(1000)] + [("submission", 5)]
    cursors = spark.createDataFrame(rows, "kind string, created_utc long")
    assert I.cursor_values(cursors) == {"submission": 5, "comment": 0}
    page = spark.createDataFrame([("submission", 9)], "kind string, created_utc long")
    new = {r.kind: r.created_utc for r in I.advance_cursor(cursors, page).collect()}
    assert new == dict(rows) | {"submission": 9, "comment": 0}


def test_merge_is_idempotent_and_order_free(spark, tmp_path):
    from postsieve.plans.ingest_jobs import merge_into_tweet_table, read_tweet_table
    d = dt.datetime(2024, 3, 1, tzinfo=UTC)
    rows = [(1, "a", "u", "x", d, "id", False), (1, "a", "u", "x", d, "id", False),
            (1, "b", "u", "x", d, "id", False), (2, None, "v", "y", d, "id", True),
            (2, "z", "v", "y", d - dt.timedelta(days=1), "id", True), (3, "q", "w", "z", d, None, None)]
    schema = "id long, renderedContent string, username string, url string, date timestamp, lang string, is_retweet boolean"
    whole = spark.createDataFrame(rows, schema)
    path_a, path_b = str(tmp_path / "a"), str(tmp_path / "b")
    merge_into_tweet_table(spark, whole, path_a)
    merge_into_tweet_table(spark, whole, path_a)
    for part in (rows[4:], rows[:2], rows[2:4]):
        merge_into_tweet_table(spark, spark.createDataFrame(part, schema), path_b)
    a = sorted(read_tweet_table(spark, path_a).collect())
    b = sorted(read_tweet_table(spark, path_b).collect())
    assert a == b
    assert {r.id: r.renderedContent for r in a} == {1: "b", 2: None, 3: "q"}
    assert spark.read.parquet(path_a).count() == 3


def test_published_posts_keep_null_text(spark, tmp_path):
    from postsieve.plans.ingest_jobs import publish_posts, read_published
    posts = spark.createDataFrame(
        [("a", "u1", "l1", None, "reddit", "reddit-comment", "{}"),
         (None, "u2", "l2", None, "reddit", "reddit-comment", "{}")],
        "text string, author string, link string, created_at timestamp, social_media string, "
        "type string, extras string")
    folder = str(tmp_path / "raw")
    publish_posts(posts, folder)
    back = read_published(spark, folder)
    assert back.count() == 2 and back.where("text is null").count() == 1


def test_file_stream_publishes_every_selected_row(spark, sf001):
    from postsieve.plans.stream_jobs import stream_reddit_files
    subs = spark.read.parquet(f"{sf001}/submissions.parquet").where("subreddit = 'indonesia'").count()
    coms = spark.read.parquet(f"{sf001}/comments.parquet").where("subreddit = 'indonesia'").count()
    out = stream_reddit_files(spark, sf001)
    assert out.count() == subs + coms
    assert out.groupBy("kind").count().count() == 2


def test_incremental_runs_resume_and_never_repeat(spark, sf001, tmp_path):
    from postsieve.plans.ingest_jobs import published_with_kind, run_incremental
    topic, cursors = str(tmp_path / "raw"), str(tmp_path / "cursors")
    n1, c1, _ = run_incremental(spark, sf001, topic, cursors)
    # A second run reads the saved cursors itself, as after a restart.
    n2, c2, _ = run_incremental(spark, sf001, topic, cursors)
    assert n1 > 0 and all(c2[k] >= c1[k] for k in c1)
    out = published_with_kind(spark, topic)
    assert out.count() == n1 + n2
    start = {r.kind: r.created_utc for r in spark.read.parquet(f"{sf001}/fetch_cursors.parquet").collect()}
    expected = 0
    for kind, table in (("submission", "submissions"), ("comment", "comments")):
        rows = spark.read.parquet(f"{sf001}/{table}.parquet").where(
            (F.col("subreddit") == "indonesia") & (F.col("created_utc") > start.get(kind, 0))
            & (F.col("created_utc") <= c2[kind]))
        expected += rows.count()
    assert n1 + n2 == expected
