"""Document quality learned from preference pairs (Bradley-Terry model).

Every document has a strength, a weighted sum of what its characters look
like. The chance that one document is preferred to another is the logistic
function of the difference of their strengths, so the weights come from
logistic regression on feature differences of good and bad documents. The
cut between both is the quantile of the learned strengths that leaves the
labelled share of bad documents below it.

All labelled documents are learned from. They are dealt over panels of bounded
size, pairs are drawn within each, and every step of the regression sums over
all panels in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from math import ceil
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.operators.quantiles import exact_percentiles
from postsieve.operators.stored import store

CUT_SCORE = 0.7
N_FEATURES = 133
PANEL_SIZE = 1_000

_RIDGE = 1e-3
_PAIRINGS = 4
_OPPONENTS = 100


def text_features(text: bytes | None) -> np.ndarray:
    """What a text looks like: its characters, its lengths and how much it repeats itself.

    Square roots of the shares of each ASCII character and of other bytes,
    then text length, word length, share of words equal to the one before, and
    variety of words.
    """
    text = text or b""
    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    words = text.split()
    size, n_words = max(len(text), 1), len(words)
    repeats = sum(map(eq, words, islice(words, 1, None))) / max(n_words, 1)
    variety = np.log1p(len(set(words))) / np.log1p(max(n_words, 1))
    return np.concatenate([np.sqrt(counts[:128] / size), [
        np.sqrt(counts[128:].sum() / size), np.log1p(size) / 10, np.log1p(size / max(n_words, 1)),
        np.sqrt(repeats), variety]])


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features and the strength at which a document counts as good."""

    weights: np.ndarray
    cut: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; the cut lies at ``CUT_SCORE``."""
        return 1 / (1 + np.exp(-np.clip(features @ self.weights - self.cut, -500, 500)) * (1 - CUT_SCORE) / CUT_SCORE)


def preference_sums(good: np.ndarray, bad: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sums over pairs of a good and a bad document, each document in at least four pairs.

    The number of pairs, then slope and curve of their log-likelihood at ``weights``.
    """
    draw = np.random.default_rng(0)
    size = max(len(good), len(bad))
    ahead, behind = (np.concatenate([np.resize(draw.permutation(len(x)), size) for _ in range(_PAIRINGS)])
                     for x in (good, bad))
    differences = good[ahead] - bad[behind]
    chance = 1 / (1 + np.exp(-np.clip(differences @ weights, -500, 500)))
    curve = (differences.T * (chance * (1 - chance))) @ differences
    return np.concatenate([[len(differences)], differences.T @ (1 - chance), curve.ravel()])


def _matrix(rows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(rows)).reshape(-1, N_FEATURES)


def deal_panels(labelled: DataFrame, good: int, bad: int) -> DataFrame:
    """Panels of about ``PANEL_SIZE`` documents of the more frequent label, with the features of ``good`` and ``bad`` ones.

    Where one label is so rare that a panel could miss it, its documents sit on several panels.
    """
    panels = ceil(max(good, bad) / PANEL_SIZE)
    seats = [min(panels, ceil(_OPPONENTS * panels / size)) for size in (bad, good)]
    seat = F.explode(F.sequence(F.lit(1), F.when(F.col("label") == 1, seats[1]).otherwise(seats[0])))
    dealt = labelled.select("doc_id", "label", "features", seat.alias("seat"))
    return dealt.groupBy(F.pmod(F.xxhash64("doc_id") + F.col("seat"), F.lit(panels)).alias("panel")).agg(*[
        F.sort_array(F.collect_list(F.when(F.col("label") == label, F.struct("doc_id", "features"))))["features"].alias(name)
        for label, name in ((1, "good"), (0, "bad"))])


def fit_preferences(panels: DataFrame) -> np.ndarray:
    """Weights of the features by Newton's method, each step over the pairs of all panels."""
    weights = np.zeros(N_FEATURES)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [preference_sums(_matrix(good.as_py()), _matrix(bad.as_py()), weights)
                for batch in batches for good, bad in zip(batch["good"], batch["bad"])]
        if sums:
            yield pa.record_batch([pa.array([np.sum(sums, axis=0).tobytes()])], names=["sums"])

    for _ in range(25):
        parts = panels.select("good", "bad").mapInArrow(add_up, "sums binary").collect()
        pairs, slope, curve = np.split(np.sum([np.frombuffer(part.sums) for part in parts], axis=0), [1, 1 + N_FEATURES])
        curve = curve.reshape(N_FEATURES, N_FEATURES) / pairs + _RIDGE * np.eye(N_FEATURES)
        step = np.linalg.solve(curve, slope / pairs - _RIDGE * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights.round(9)  # the same on every run, in whatever order the sums were added


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def labelled_features(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``label`` and ``features`` of every document with a ``quality`` label that is not held out."""

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t).tobytes() for t in texts.cast(pa.binary()).to_pylist()], pa.binary())

    usable = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("label"))
    # Features are smaller than texts, so they are what is joined.
    return documents.where(~held_out(F.col("doc_id"))).select("doc_id", features(F.col("text")).alias("features")).join(usable, "doc_id")


def learn_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all documents with a ``quality`` label, except those held out.

    Without documents of both kinds there is no preference: every document
    then scores exactly the cut and counts as good.
    """
    labelled = store(labelled_features(documents, labels), "labelled-features")
    sizes = dict(labelled.groupBy("label").count().collect())
    good, bad = sizes.get(1, 0), sizes.get(0, 0)
    if not good or not bad:
        return QualityModel(np.zeros(N_FEATURES), 0.0)
    weights = fit_preferences(store(deal_panels(labelled, good, bad), "preference-panels"))

    @F.arrow_udf("double")
    def strength(features: pa.Array) -> pa.Array:
        return pa.array(_matrix(features.to_pylist()) @ weights)

    # Halfway between the last of as many documents as are bad, and the next.
    share = (bad - 0.5) / (good + bad - 1)
    cut = exact_percentiles(labelled.select(strength("features").alias("strength")), [], "strength", [share], "cut")
    return QualityModel(weights, cut.first()[-1])


def quality_score(text: Column, model: QualityModel) -> Column:
    """The model's score of a text; null texts score like empty ones."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features = [text_features(t) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(model.score(np.array(features).reshape(-1, N_FEATURES)))

    return score(text)


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of a corpus by what its labelled documents teach."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_quality(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                              quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUT_SCORE).cast("int"))
