"""Rankings against scoring every document."""

import math
import random
import re
from collections import Counter

import pytest

from postsieve.llm import lexical_search
from postsieve.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in TERM.findall(text or "")]


def expected(documents, items, size):
    counts = [(i, Counter(terms(text))) for i, text in documents]
    n_documents, n_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    ranked = set()
    for item, text in items:
        scores = []
        for i, found in counts:
            m = 100 - 75 + 75 * sum(found.values()) * n_documents // max(n_terms, 1)
            scores.append((-sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held[t] + 1)))
                                * (10**9 * found[t] // (1000 * found[t] + 8 * m)) for t in terms(text)), i is None, i))
        ranked |= {(item, n, i, -s) for n, (s, _, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:size], 1)}
    return ranked


def made_up_texts(draw, count):
    words = [f"w{n}" for n in range(300)] + ["Ünder", "ünder", "don't", "A", "a", "x y"]
    return [" ".join(draw.choice(words) if draw.random() < 0.6 else f"w{draw.randrange(8)}" for _ in range(draw.choice([1, 9, 60])))
            for _ in range(count)]


@pytest.mark.parametrize("block_bytes, depth, few", [(12 << 20, 128, 64), (400, 2, 3)])
def test_same_ranking_as_scoring_everything(spark, monkeypatch, block_bytes, depth, few):
    for name, value in (("BLOCK_BYTES", block_bytes), ("FIRST_DEPTH", depth), ("FEW", few)):
        monkeypatch.setattr(lexical_search, name, value)
    draw = random.Random(depth)
    texts = made_up_texts(draw, 400)
    documents = list(enumerate(texts + texts[:60] + [None, "", " .,", "w1 " * 50_000])) + [(None, "w1 w2 Ünder")]
    items = list(enumerate(made_up_texts(draw, 20) + ["", None, "nowhere", texts[3], "w5 w5 w5 w6"]))
    draw.shuffle(documents)
    got = rank_documents(spark.createDataFrame(documents, "doc_id long, text string"),
                         spark.createDataFrame(items + items[:3], "item_id long, text string"), size=10).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == expected(documents, items, 10)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id string, text string")
    one = spark.createDataFrame([(1, "a", "some text")], none.schema)
    assert rank_documents(none, one).count() == rank_documents(one, none).count() == 0
