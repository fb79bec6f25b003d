"""Token counts of whole texts, computed in Arrow functions that return lengths only.

The ids never leave the Python worker. Each Arrow batch is cut into
batches of equal bytes, long texts are split at safe spaces, and every
distinct piece is encoded once per batch of the tokenizer.
"""

from __future__ import annotations

import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.llm.pieces import PieceEncoder, segments, split_before_spaces


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a JSON file, loaded once per worker, without its own threads."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=4)
def _length_encoder(path: str) -> PieceEncoder:
    tokenizer = load_tokenizer(path)

    def lengths(pieces: list[str]) -> list[int]:
        return list(map(len, tokenizer.encode_batch_fast(pieces, add_special_tokens=False)))

    return PieceEncoder(split_before_spaces, lengths)


def token_lengths(texts: list[str | None], tokenizer_path: str) -> list[int]:
    """Tokens of each text, with a bounded number of characters in the tokenizer at a time."""
    encoder = _length_encoder(tokenizer_path)
    totals = [0] * len(texts)
    for batch in segments(texts):
        for row, counts in encoder.values(batch):
            totals[row] += sum(counts)
    return totals


def count_tokens(text: Column, tokenizer_path: str) -> Column:
    """Tokens of a byte-level BPE text, without added special tokens.

    A null or empty text has none. Special strings inside a text count as the
    tokenizer file defines them.
    """

    @F.arrow_udf("long")
    def lengths(texts: pa.Array) -> pa.Array:
        return pa.array(token_lengths(texts.to_pylist(), tokenizer_path), pa.int64())

    return lengths(text)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_folder: str | None = None,
                          max_tokens: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``max_tokens``."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    counted = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(F.col("text"), path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)
