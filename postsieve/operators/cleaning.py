"""The text-cleaning chain: tokens, slang expansion, stop-word removal, join.

Regular expressions are SQL functions. The two lexicon steps look up all tokens of
a batch at once, in Arrow. The chain is a narrow projection, so it runs alike on
batches and streams.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsieve.functions.text import cleaned_tokens
from postsieve.sources.lexicons import Lexicons


def _regroup(rows: pa.ListArray, words: pa.Array, kept: pa.Array | None = None) -> pa.ListArray:
    """``words``, one for each element of ``rows``, in the same lists; only those ``kept``, if given."""
    ends = np.cumsum(np.append(0, rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
    if kept is not None:
        ends = np.cumsum(np.append(0, kept.to_numpy(zero_copy_only=False)))[ends]
        words = words.filter(kept)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words, mask=rows.is_null())


def expand_slang(tokens: Column, lex: Lexicons) -> Column:
    """Replace each token found in the slang lexicon by its expansion, once, in order."""
    slang = lex.slang

    @F.arrow_udf("array<string>")
    def expand(rows: pa.Array) -> pa.Array:
        words = rows.flatten()
        return _regroup(rows, pc.coalesce(slang.value["to"].take(pc.index_in(words, slang.value["from"])), words))

    return expand(tokens)


def slang_tokens(tokens: Column, lex: Lexicons) -> Column:
    """The tokens that slang expansion replaces."""
    slang = lex.slang

    @F.arrow_udf("array<string>")
    def find(rows: pa.Array) -> pa.Array:
        words = rows.flatten()
        return _regroup(rows, words, pc.is_in(words, slang.value["from"]))

    return find(tokens)


def remove_stopwords(tokens: Column, lex: Lexicons) -> Column:
    """Drop tokens that are stop words; keep order and repeats of the rest."""
    stop = lex.stop

    @F.arrow_udf("array<string>")
    def remove(rows: pa.Array) -> pa.Array:
        words = rows.flatten()
        return _regroup(rows, words, pc.invert(pc.is_in(words, stop.value)))

    return remove(tokens)


def join_words(tokens: Column) -> Column:
    """The words as one text, without spaces at its ends."""
    @F.arrow_udf("string")
    def join(rows: pa.Array) -> pa.Array:
        return pc.utf8_trim(pc.binary_join(rows, " "), " ")

    return join(tokens)


def preprocess(text: Column, lex: Lexicons) -> Column:
    """Cleaned text: the full chain joined with single spaces; null text stays null."""
    return join_words(remove_stopwords(expand_slang(cleaned_tokens(text), lex), lex))


def with_preprocessed(df: DataFrame, lex: Lexicons, text_col: str = "text",
                      out_col: str = "preprocessed_text") -> DataFrame:
    """Add the cleaned text column."""
    return df.withColumn(out_col, preprocess(F.col(text_col), lex))
