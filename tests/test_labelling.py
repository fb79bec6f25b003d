"""Texts to label next and doubtful labels, and datasets for others, on the landed tables."""

import hashlib
import hmac
import json
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from postsieve.operators.cleaning import with_preprocessed
from postsieve.plans import ingest_jobs, labelling_jobs, stored_jobs
from postsieve.plans.common import Inputs


def test_least_certain_texts_without_a_label(spark, tiny):
    inputs = Inputs(spark, tiny)
    labelled = {r.preprocessed_text for r in with_preprocessed(
        inputs.table("labelled_posts").where("label IS NOT NULL"), inputs.lexicons).collect()}
    tweets = defaultdict(set)
    kept = with_preprocessed(ingest_jobs.select_tweets(spark, tiny), inputs.lexicons, "renderedContent")
    for r in kept.collect():
        if r.preprocessed_text and r.preprocessed_text not in labelled:
            tweets[r.preprocessed_text].add((r.id, r.renderedContent))
    picked = labelling_jobs.pick_posts_to_label(spark, tiny, size=40).orderBy("rank").collect()
    every = labelling_jobs.pick_posts_to_label(spark, tiny, size=10**6).collect()
    assert {r.preprocessed_text for r in every} == set(tweets)
    first = sorted(every, key=lambda r: (round(abs(r.score), 6), r.preprocessed_text))[:40]
    assert [tuple(r) for r in picked] == [
        (n, r.preprocessed_text, r.score, min(t for _, t in tweets[r.preprocessed_text]),
         len({i for i, _ in tweets[r.preprocessed_text]})) for n, r in enumerate(first, 1)]


def test_labels_do_not_vouch_for_themselves(spark, tiny):
    rows = labelling_jobs.check_labels(spark, tiny).collect()
    posts = with_preprocessed(Inputs(spark, tiny).table("labelled_posts"), Inputs(spark, tiny).lexicons).collect()
    text = {r.post_id: r.preprocessed_text for r in posts if r.label is not None}
    assert Counter(r.post_id for r in rows) == Counter(text.keys())
    assert len({(text[r.post_id], r.p_hate) for r in rows}) == len(set(text.values()))
    assert all(r.suspect == ((r.p_hate >= 0.5) != (r.label == 1)) for r in rows)
    assert 0 < sum(r.suspect for r in rows) <= 0.1 * len(rows)


def test_rebuilt_table_counts_landed_rows_once(spark, tiny, tmp_path):
    first = stored_jobs.rebuild_post_table(spark, tiny, output=str(tmp_path)).drop("injected_to_db_at").collect()
    again = stored_jobs.rebuild_post_table(spark, tiny, output=str(tmp_path)).drop("injected_to_db_at").collect()
    assert Counter(first) == Counter(again)
    tweets = {tuple(r) for r in ingest_jobs.select_tweets(spark, tiny).where("renderedContent IS NOT NULL").collect()}
    assert sum(r.social_media == "twitter" for r in first) == len(tweets)
    assert {tuple(json.loads(r.extras)) for r in first} == {("is_hate_speech",)}


def test_shared_posts_hide_accounts_and_links(spark, tiny, tmp_path):
    secret = "made up for the test"
    # Made-up mentions and links, as the stored posts of this folder have few.
    posts = spark.read.parquet(f"{tiny}/stored_posts.parquet").withColumn("text", F.concat(
        "text", F.when(F.length("text") % 2 == 0, F.concat(F.lit("@Ani_1, hi@"), F.coalesce("author", F.lit("")), F.lit(" Https://a.b/@c x")))
        .otherwise("")))
    posts.write.parquet(f"{tmp_path}/stored_posts.parquet")

    def hidden(platform, name):
        account = {k: v for k, v in (("p", platform), ("n", name.lower())) if v is not None}
        message = json.dumps(account, separators=(",", ":"), ensure_ascii=False).encode()
        return hmac.new(secret.encode(), message, hashlib.sha256).hexdigest()[:16]

    expected = Counter()
    for r in stored_jobs.distinct_posts(spark, str(tmp_path)).collect():
        author = None if r.author in (None, "[deleted]") else hidden(r.social_media, r.author)
        text = re.sub(r"@([a-zA-Z0-9_]+)", lambda m: "@" + hidden(r.social_media, m[1]), re.sub(r"(?i:http)\S+", " ", r.text))
        expected[author, r.social_media, r.type, text, r.created_at and r.created_at.date(), r.is_hate_speech] += 1
    assert Counter(map(tuple, stored_jobs.share_posts(spark, str(tmp_path), secret=secret).collect())) == expected
    assert any("@" in key[3] for key in expected)
