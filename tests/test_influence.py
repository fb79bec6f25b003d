"""PageRank against plain Python, on built links and on landed retweets."""

import re

import pytest
from pyspark.sql import functions as F

from postsieve.operators import influence
from postsieve.operators.cleaning import with_preprocessed
from postsieve.operators.influence import account_influence
from postsieve.operators.scoring import with_score
from postsieve.plans import account_jobs
from postsieve.plans.common import Inputs


def expected(links, precision=1e-7):
    links = {(a, b) for a, b in links if a is not None and b is not None and a != b}
    names = {name for link in links for name in link}
    sources = {n: [b for a, b in links if a == n] for n in names}
    rank = dict.fromkeys(names, 1 / len(names)) if names else {}
    for _ in range(200):
        idle = sum(rank[n] for n in names if not sources[n])
        new = {n: (0.15 + 0.85 * idle) / len(names) for n in names}
        for n in names:
            for source in sources[n]:
                new[source] += 0.85 * rank[n] / len(sources[n])
        rank = new
    return {n: (sum(b == n for _, b in links), pytest.approx(rank[n], rel=precision)) for n in names}


@pytest.mark.parametrize("links", [
    [],
    [("a", "a"), (None, "b"), ("b", None)],
    [("a", "b"), ("a", "b"), ("b", "c"), ("c", "a"), ("d", "a"), ("e", "e")],
    [(f"fan{i}", "star") for i in range(40)] + [("star", "moon"), ("fan1", "moon")],
])
def test_built_links(spark, monkeypatch, links):
    monkeypatch.setattr(influence, "TOLERANCE", 1e-3)  # in a ring, each step brings only 15 % more precision
    rows = account_influence(spark.createDataFrame(links, "sender string, source string")).collect()
    assert {r.account: (r.n_senders, r.influence) for r in rows} == expected(links, 1e-2)
    assert len({r.account for r in rows}) == len(rows) and (not rows or sum(r.influence for r in rows) == pytest.approx(1))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_landed_retweets(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    inputs = Inputs(spark, folder)
    tweets = inputs.table("tweets").where((F.col("lang") == "id") & F.col("is_retweet"))
    scored = with_score(with_preprocessed(tweets, inputs.lexicons, "renderedContent"), inputs.model)
    links = [(r.username.lower(), found[1].lower()) for r in scored.where("is_hate_speech").collect()
             if (found := re.search("RT @([a-zA-Z0-9_]+)", r.renderedContent))]
    got = {r.account: (r.n_senders, r.influence) for r in account_jobs.hate_spreaders(spark, folder).collect()}
    assert got == expected(links) and got
