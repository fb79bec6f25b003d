"""Text models: a linear one in table form, or decision trees.

The linear model is a table of (term, idf, weight); one row with null term holds
the intercept in its weight. It is read once per job and broadcast to all tasks
as arrays in order of the terms. Trees are a fitted pipeline from tokens to a prediction.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.schemas import MODEL_TERMS


def load_model_terms(model_terms: DataFrame) -> DataFrame:
    """Model rows as stored, one per term (rows equal in term are copies)."""
    return model_terms.select("term", "idf", "weight").distinct()


@dataclass
class LinearTextModel:
    """The intercept, and the vocabulary, broadcast: sorted terms with arrays of ``idf`` and ``weight`` (NaN for null).

    Terms of one character are left out, as no token is that short.
    """

    terms: Broadcast
    intercept: float

    @classmethod
    def from_table(cls, model_terms: DataFrame) -> "LinearTextModel":
        return cls.from_rows(model_terms.sparkSession, model_rows(model_terms).collect())

    @classmethod
    def from_rows(cls, spark: SparkSession, rows) -> "LinearTextModel":
        """Build from collected ``model_rows``."""
        intercept = next((r["weight"] for r in rows if r["kind"] == "icpt"), None)
        vocabulary = {r["k"]: r for r in rows if r["kind"] == "vocab" and len(r["k"]) >= 2}
        terms = sorted(vocabulary)
        numbers = {name: np.array([vocabulary[t][name] for t in terms], dtype=float) for name in ("idf", "weight")}
        return cls(spark.sparkContext.broadcast({"term": pa.array(terms, pa.string()), **numbers}), float(intercept or 0.0))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearTextModel":
        return cls.from_table(spark.read.schema(MODEL_TERMS).parquet(path))


def model_rows(model_terms: DataFrame) -> DataFrame:
    """The intercept row and the vocabulary, in the shared layout of small assets."""
    rows = load_model_terms(model_terms)
    no_text = F.lit(None).cast("string")
    icpt = (rows.where(F.col("term").isNull()).groupBy().agg(F.max("weight").alias("weight"))
            .select(F.lit("icpt").alias("kind"), no_text.alias("k"), no_text.alias("v"),
                    F.lit(None).cast("double").alias("idf"), "weight"))
    vocab = (rows.where(F.col("term").isNotNull())
             .select(F.lit("vocab").alias("kind"), F.col("term").alias("k"), no_text.alias("v"), "idf", "weight"))
    return icpt.unionByName(vocab)


def save_model(model_rows: DataFrame, path: str) -> None:
    """Write a model in table form so that a later job loads and scores the same."""
    model_rows.select("term", "idf", "weight").coalesce(1).write.mode("errorifexists").parquet(path)


@dataclass
class TreeTextModel:
    """Decision trees over TF-IDF values: a pipeline from ``_tokens`` to ``_prediction``."""

    pipeline: PipelineModel

    def save(self, path: str) -> None:
        """Write the model to a new folder, for ``load`` in a later job."""
        self.pipeline.write().save(path)

    @classmethod
    def load(cls, path: str) -> "TreeTextModel":
        return cls(PipelineModel.load(path))


TextModel = LinearTextModel | TreeTextModel
