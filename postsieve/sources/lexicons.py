"""Slang and stop-word lexicons.

Both are word lists kept by hand. They are loaded with DataFrame operations
(split, trim, ``max_by`` for the last duplicate) and broadcast to all tasks as
Arrow arrays, in which a whole batch of words is looked up at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.functions.text import trim_whitespace


def load_slang(slang_lines: DataFrame) -> DataFrame:
    """Parse raw ``from,to`` lines into a from_word -> to_word table.

    Lines with fewer than two comma-separated fields are skipped; further
    fields are ignored; both fields are trimmed of white space; when a
    from_word repeats, the line with the largest line_no wins. Case is kept.
    """
    fields = F.split(trim_whitespace(F.col("line")), ",")
    parsed = (slang_lines
              .where(F.col("line").isNotNull())
              .select("line_no", fields.alias("f"))
              .where(F.size("f") >= 2)
              .select("line_no",
                      trim_whitespace(F.col("f")[0]).alias("from_word"),
                      trim_whitespace(F.col("f")[1]).alias("to_word")))
    return (parsed.groupBy("from_word")
            .agg(F.max_by("to_word", "line_no").alias("to_word")))


def load_stopwords(stop_words: DataFrame) -> DataFrame:
    """Distinct stop words, exactly as stored (no trimming or case folding)."""
    return stop_words.where(F.col("word").isNotNull()).select("word").distinct()


@dataclass
class Lexicons:
    """The slang (arrays ``from`` and ``to``) and the stop words, broadcast, beside the tables they come from."""

    slang: Broadcast
    stop: Broadcast
    slang_df: DataFrame
    stop_df: DataFrame


def lexicon_rows(slang_df: DataFrame, stop_df: DataFrame) -> DataFrame:
    """All entries of both lexicons, in the shared layout of small assets."""
    nothing = [F.lit(None).cast("double").alias(c) for c in ("idf", "weight")]
    return (slang_df.select(F.lit("slang").alias("kind"), F.col("from_word").alias("k"),
                            F.col("to_word").alias("v"), *nothing)
            .unionByName(stop_df.select(F.lit("stop").alias("kind"), F.col("word").alias("k"),
                                        F.lit(None).cast("string").alias("v"), *nothing)))


def lexicons_from_rows(rows, slang_df: DataFrame, stop_df: DataFrame) -> Lexicons:
    context = slang_df.sparkSession.sparkContext
    words = {kind: {r["k"]: r["v"] for r in rows if r["kind"] == kind} for kind in ("slang", "stop")}
    slang = {"from": pa.array(words["slang"], pa.string()), "to": pa.array(words["slang"].values(), pa.string())}
    return Lexicons(context.broadcast(slang), context.broadcast(pa.array(words["stop"], pa.string())), slang_df, stop_df)


def build_lexicons(slang_lines: DataFrame, stop_words: DataFrame) -> Lexicons:
    """Load both lexicons in one job."""
    slang_df, stop_df = load_slang(slang_lines), load_stopwords(stop_words)
    return lexicons_from_rows(lexicon_rows(slang_df, stop_df).collect(), slang_df, stop_df)
