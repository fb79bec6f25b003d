"""Scores against plain Python, probabilities that sum to one, and gains over single words."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from postsieve.llm import class_model
from postsieve.llm.class_model import count_words, exchange_classes, fit_class_model, score_texts, split_words
from postsieve.operators.stored import store
from postsieve.llm.words import hash_words


def made_up_texts(seed, n):
    """Texts in one of two vocabularies, with names that occur once."""
    draw = random.Random(seed)
    rows = [None, "", " \n", "ONE Unseen\x0bword", "one"] if seed else []
    for i in range(n):
        language = draw.choice("ab")
        rows.append(" ".join(f"{language}{draw.randrange(30)}" if draw.random() < 0.9 else f"x{seed}{i}{language}{language}"
                             for _ in range(draw.randrange(5, 60))))
    return [(i, t) for i, t in enumerate(rows)]


def split(spark, texts):
    return split_words(spark.createDataFrame(texts, "doc_id long, text string"))


def fit(texts):
    return fit_class_model(texts, store(count_words(texts), "counts"))


@pytest.mark.parametrize("shared_counts", [500_000, 20])
def test_scores(spark, monkeypatch, shared_counts):
    monkeypatch.setattr(class_model, "MAX_SHARED_COUNTS", shared_counts)
    texts, unseen = made_up_texts(0, 300), made_up_texts(1, 80)
    model = fit(split(spark, texts))
    scored = score_texts(split(spark, unseen), model).collect()

    tokens = lambda t: [*bytes(t or "", "utf-8").lower().split(), b""]
    known = Counter(w for _, t in texts for w in tokens(t))
    total = sum(known.values())
    assert (model.tokens, model.types, len(scored)) == (total, len(known), len(unseen))
    for r in scored:
        words = tokens(unseen[r.doc_id][1])
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in known for w in words))
        base = sum(math.log10((known[w] + 0.5) / (total + 0.5 * (len(known) + 1))) for w in words)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    assert sum(r.score for r in scored) > sum(r.base_score for r in scored)


@pytest.mark.parametrize("shared_counts, own_units", [(500_000, 768), (500_000, 20), (30, 20)])
def test_probabilities_sum_to_one(spark, monkeypatch, shared_counts, own_units):
    """Over all words of a class, with one unseen word for each ending, and over all classes."""
    monkeypatch.setattr(class_model, "MAX_SHARED_COUNTS", shared_counts)
    monkeypatch.setattr(class_model, "UNITS", class_model.ENDINGS + own_units)
    texts = split(spark, made_up_texts(0, 100))
    model = fit(texts)
    assert np.allclose((10 ** model.transition).sum(axis=1), 1)
    frequent = dict(zip(model.frequent.classes.keys.view(np.int64).tolist(), model.frequent.classes.values.tolist()))
    rare = {r.word: r["class"] for r in model.rare_words.collect()}
    assert not set(frequent) & set(rare)
    total = np.bincount(model.frequent.ending_classes, minlength=class_model.CLASSES) * 0.5
    for r in count_words(texts).collect():
        total[(frequent | rare)[r.word]] += r.n + 0.5
    assert np.allclose(total, model.class_total)


@pytest.mark.parametrize("shared_counts", [500_000, 9])
def test_rare_words_are_classed_by_their_neighbours(spark, monkeypatch, shared_counts):
    """Words that end alike and are equally frequent, but stand in different places."""
    monkeypatch.setattr(class_model, "MAX_SHARED_COUNTS", shared_counts)
    monkeypatch.setattr(class_model, "UNITS", class_model.ENDINGS + 7)
    texts = ["the dog barks", "they run home"] * 100 + [f"the n{i}xx barks" for i in range(40)] + [f"they v{i}xx home" for i in range(40)]
    model = fit(split(spark, list(enumerate(texts))))
    wanted = ["the n1xx barks", "the v1xx barks", "they v1xx home", "they n1xx home", "the n1xx n2xx barks", "the v1xx n2xx barks"]
    score = {r.doc_id: r.score for r in score_texts(split(spark, list(enumerate(wanted))), model).collect()}
    assert score[0] > score[1] + 1 and score[2] > score[3] + 1 and score[4] > score[5]


def test_exchange_finds_alternating_groups():
    pairs = np.zeros((40, 40))
    pairs[np.ix_(range(0, 40, 2), range(1, 40, 2))] = 5
    pairs[np.ix_(range(1, 40, 2), range(0, 40, 2))] = 5
    classes = exchange_classes(pairs, classes=2)
    assert len(set(classes[::2])) == len(set(classes[1::2])) == 1 and classes[0] != classes[1]


def test_nothing_to_learn_from(spark):
    none = split(spark, [])
    model = fit(none)
    row = score_texts(split(spark, [(1, "a b")]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0) and row.score < 0
    assert score_texts(none, model).count() == 0
    assert len(hash_words([])) == 0
