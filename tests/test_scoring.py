"""TF-IDF values and linear scores against a brute-force computation."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postsieve.operators.scoring import tfidf_transform, with_score
from postsieve.sources.model import LinearTextModel

# A made-up model for the tests.
TERMS = [("macet", 1.5, 0.4), ("tolol", 3.0, 4.0), ("jalan", 1.1, -0.5), ("goblok", 3.2, 3.5),
         ("ab", 2.0, 0.1), ("hilang", None, 2.0), (None, None, -0.6)]
TEXTS = ["macet jalan jalan", "tolol macet", "", "a b c", "ab ab ab tolol goblok goblok x",
         "jalan", "zz yy", None, "tolol tolol tolol tolol jalan jalan jalan jalan macet",
         "hilang tolol hilang", "hilang", "tolol macet"]


def brute(text):
    if text is None:
        return None, {}
    vocab = {t: (i, w) for t, i, w in TERMS if t}
    counts = Counter(w for w in text.split(" ") if len(w) >= 2 and w in vocab)
    # A term with a null idf has a null value and adds nothing, as in SQL.
    raw = {t: (None if vocab[t][0] is None else n * vocab[t][0]) for t, n in counts.items()}
    norm = math.sqrt(sum(v * v for v in raw.values() if v is not None))
    values = {t: (v / norm if norm and v is not None else None) for t, v in raw.items()}
    score = -0.6 + sum(values[t] * vocab[t][1] for t in values if values[t] is not None)
    return score, values


@pytest.fixture(scope="module")
def frames(spark):
    model_df = spark.createDataFrame(TERMS, "term string, idf double, weight double")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "k long, preprocessed_text string")
    return model_df, docs


def test_scores_match_brute_force(frames):
    model_df, docs = frames
    model = LinearTextModel.from_table(model_df)
    got = {r.k: r for r in with_score(docs, model, keep_score=True).collect()}
    for k, text in enumerate(TEXTS):
        score, _ = brute(text)
        if score is None:
            assert got[k]._score is None and got[k].is_hate_speech is None
        else:
            assert got[k]._score == pytest.approx(score, abs=1e-12)
            assert got[k].is_hate_speech == (score > 0)


def test_tfidf_rows_match_brute_force(frames):
    model_df, docs = frames
    model = LinearTextModel.from_table(model_df)
    rows = tfidf_transform(docs, model, "k").collect()
    got = {(r.k, r.term): r.value for r in rows}
    want = {(k, t): v for k, text in enumerate(TEXTS) for t, v in brute(text)[1].items()}
    assert set(got) == set(want)
    for key, v in want.items():
        assert (got[key] is None) if v is None else got[key] == pytest.approx(v, abs=1e-12)
    per_doc = {}
    for (k, _), v in got.items():
        if v is not None:
            per_doc[k] = per_doc.get(k, 0.0) + v * v
    assert all(s == pytest.approx(1.0) for s in per_doc.values())


def test_empty_text_scores_the_intercept(frames):
    model_df, docs = frames
    model = LinearTextModel.from_table(model_df)
    got = with_score(docs.where(F.col("k") == 2), model, keep_score=True).first()
    assert got._score == pytest.approx(-0.6) and got.is_hate_speech is False


def test_fixed_model_scores_landed_records(spark, sf001):
    from postsieve.plans import record_jobs
    flagged = record_jobs.classify(spark, sf001)
    counts = flagged.groupBy("is_hate_speech").count().collect()
    assert {r.is_hate_speech for r in counts} == {True, False}
