"""Account jobs against plain Python over the same rows."""

import re
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from postsieve.functions.text import HASHTAG_PATTERN, URL_PATTERN
from postsieve.operators.accounts import coordinated_accounts
from postsieve.operators.cleaning import preprocess
from postsieve.plans import account_jobs, ingest_jobs
from postsieve.plans.common import Inputs


def expected_groups(posts):
    texts = defaultdict(set)
    for name, text in posts:
        if name is not None and text:
            texts[name].add(text)
    links = defaultdict(set)
    for a, b in combinations(texts, 2):
        if len(texts[a] & texts[b]) >= 2:
            links[a].add(b)
            links[b].add(a)
    rows = set()
    for name in links:
        group, todo = set(), [name]
        while todo:
            one = todo.pop()
            if one not in group:
                group.add(one)
                todo += links[one]
        rows.add((name, min(group), len(group), len(links[name])))
    return rows


def test_groups_of_built_accounts(spark):
    posts = [(None, "a"), ("nobody", None), ("nobody", ""), ("one", "hot"), ("a", "hot"), ("a", "x"), ("b", "hot"), ("b", "x")]
    posts += [(f"ring{i}", t) for i in range(6) for t in ("hot", "warm", "x")]          # one set of texts
    posts += [(f"chain{i}", f"t{j}") for i in range(8) for j in (i, i + 1, i + 2)]       # linked through others
    posts += [(f"odd{i}", t) for i in range(5) for t in ("hot", f"own{i}", f"own{i + 1}", f"only{i}")]
    posts += [("Ring0", "hot"), ("Ring0", "warm"), ("ring0", "hot")]
    got = coordinated_accounts(spark.createDataFrame(posts, "username string, text string"))
    assert {tuple(r) for r in got.collect()} == expected_groups(posts)
    assert coordinated_accounts(spark.createDataFrame([], "username string, text string")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_groups_of_landed_tweets(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    posts = [(r.username, r.renderedContent) for r in ingest_jobs.select_tweets(spark, folder).collect()]
    got = account_jobs.coordinated_accounts(spark, folder).collect()
    assert len(got) == len({r.username for r in got}) and {tuple(r) for r in got} == expected_groups(posts)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_targets_and_terms(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    scored = ingest_jobs.score_tweets_batch(spark, folder).collect()
    flag = {r.preprocessed_text: r.is_hate_speech for r in scored if r.preprocessed_text}
    flags_by_row = {(r.id, r.username, r.date, r.preprocessed_text): r.is_hate_speech for r in scored}
    known = {r.term for r in spark.read.parquet(f"{folder}/model_terms.parquet").collect()}
    terms = defaultdict(list)
    for text, is_hate in flag.items():
        for term in {w for w in text.split(" ") if len(w) >= 2} - known:
            terms[term].append(is_hate)
    share = sum(flag.values()) / len(flag)
    got = {r.term: r for r in account_jobs.suggest_model_terms(spark, folder).collect()}
    assert got.keys() == terms.keys() and terms
    for term, flags in terms.items():
        assert (got[term].n_texts, got[term].n_flagged) == (len(flags), sum(flags))
        assert got[term].lift == pytest.approx(sum(flags) / len(flags) / share)

    # Handles per text in plain Python; flags from the scored table.
    tweets, hateful, senders = defaultdict(set), defaultdict(set), defaultdict(set)
    with_text = (ingest_jobs.select_tweets(spark, folder)
                 .select("id", "username", "date", "renderedContent", F.lower("renderedContent").alias("low")))
    cleaned = with_text.withColumn("clean", preprocess(F.col("renderedContent"), Inputs(spark, folder).lexicons))
    url, tag = (p.replace(r"\x{", r"\u").replace("}", "") for p in (URL_PATTERN, HASHTAG_PATTERN))
    for r in cleaned.where("low IS NOT NULL").collect():
        for handle in re.findall(r"@([a-zA-Z0-9_]+)", re.sub(tag, " ", re.sub(url, " ", r.low))):
            tweets[handle].add(r.id)
            if flags_by_row[r.id, r.username, r.date, r.clean]:
                hateful[handle].add(r.id)
                senders[handle].add(r.username)
    got = {tuple(r) for r in account_jobs.targeted_accounts(spark, folder).collect()}
    assert got == {(h, len(tweets[h]), len(hateful[h]), len(senders[h])) for h in tweets} and got
