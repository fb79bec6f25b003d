"""TF-IDF vectors and linear scores of cleaned text.

For a cleaned text, tokens are its space-separated words of two or more
characters. For each vocabulary term t occurring c_t times,
``raw_t = c_t * idf_t`` and the vector value is ``raw_t / ||raw||_2``. The
score is ``intercept + sum_t value_t * weight_t``; a text flags as hate speech
when the score is above zero. A text with no vocabulary word scores the
intercept. A term without idf or weight adds nothing.

Both are Arrow functions that look up all tokens of a batch at once: a narrow
projection without a shuffle, on batches and streams alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.functions.text import model_tokens
from postsieve.operators.fence import fence
from postsieve.sources.model import LinearTextModel, TextModel, TreeTextModel


def _values(texts: pa.Array, model: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term number and value of each vocabulary term in each text, in order of row and term.

    A term without idf has no value (NaN) and no part in the others' norm.
    """
    words = pc.split_pattern(texts, " ")
    rows = np.repeat(np.arange(len(texts)), words.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    terms = pc.index_in(words.flatten(), model["term"])
    known = terms.is_valid().to_numpy(zero_copy_only=False)
    size = max(len(model["term"]), 1)
    found, counts = np.unique(rows[known] * size + terms.drop_null().to_numpy(), return_counts=True)
    rows, terms = found // size, found % size
    raw = counts * model["idf"][terms]
    norms = np.sqrt(np.bincount(rows, np.nan_to_num(raw) ** 2, len(texts)))[rows]
    return rows, terms, np.divide(raw, norms, out=np.full(len(raw), np.nan), where=norms > 0)


def score(text: Column, model: LinearTextModel) -> Column:
    """Linear score of a cleaned text; null for null text."""
    terms, intercept = model.terms, model.intercept

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        rows, found, values = _values(texts, terms.value)
        sums = np.bincount(rows, np.nan_to_num(values * terms.value["weight"][found]), len(texts))
        return pa.array(intercept + sums, pa.float64(), mask=texts.is_null().to_numpy(zero_copy_only=False))

    return scores(text)


def with_score(df: DataFrame, model: LinearTextModel, text_col: str = "preprocessed_text",
               out_col: str = "is_hate_speech", keep_score: bool = False) -> DataFrame:
    """Add the boolean flag (score > 0), and the score itself as ``_score`` if wanted."""
    if keep_score:
        df = df.withColumn("_score", score(F.col(text_col), model))
        return fence(df.withColumn(out_col, F.col("_score") > 0), "_score", out_col)
    return fence(df.withColumn(out_col, score(F.col(text_col), model) > 0), out_col)


def with_flag(df: DataFrame, model: TextModel) -> DataFrame:
    """Add ``is_hate_speech`` for ``preprocessed_text``, by either kind of model; null for null text."""
    if not isinstance(model, TreeTextModel):
        return with_score(df, model)
    predicted = model.pipeline.transform(df.withColumn("_tokens", model_tokens(F.coalesce("preprocessed_text", F.lit("")))))
    flag = F.when(F.col("preprocessed_text").isNotNull(), F.col("_prediction") > 0)
    return fence(predicted.select(*[c for c in df.columns if c != "is_hate_speech"], flag.alias("is_hate_speech")),
                 "is_hate_speech")


def tfidf_transform(df: DataFrame, model: LinearTextModel, key: str,
                    text_col: str = "preprocessed_text") -> DataFrame:
    """One row per (key, vocabulary term occurring in the text): key, term, value."""
    terms = model.terms

    @F.arrow_udf("array<struct<term:string, value:double>>")
    def vectors(texts: pa.Array) -> pa.Array:
        rows, found, values = _values(texts, terms.value)
        pairs = pa.StructArray.from_arrays([terms.value["term"].take(pa.array(found)), pa.array(values, mask=np.isnan(values))],
                                           names=["term", "value"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)), pa.int32()), pairs)

    return df.select(key, F.inline(vectors(F.col(text_col))))
