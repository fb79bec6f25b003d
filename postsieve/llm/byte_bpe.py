"""Byte-level BPE: texts to token ids and back to the exact bytes.

Ids come from tiktoken with a local rank file. Long texts are cut where the
split pattern always starts a new match, so a text's ids do not depend on how
it was cut.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.llm.pieces import PieceEncoder, pack, parts, segments, split_before_spaces

# The split pattern the rank files were made for.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# Runs of white space (as the split pattern sees it) too long for the pattern's look-ahead.
LONG_GAP_CHARS = 10_000
_LONG_GAP = re.compile(r"[^\S\x1c-\x1f]{%d,}" % LONG_GAP_CHARS)


@lru_cache(maxsize=8)
def load_encoding(ranks_path: str, pattern: str = SPLIT_PATTERN):
    """The tiktoken encoding of a rank file, loaded once per worker."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_path), pat_str=pattern,
                             mergeable_ranks=ranks, special_tokens={})


def encode_any(text: str, ranks_path: str) -> list[int]:
    """Ids of a text that may hold white space of any length.

    The split pattern matches all of a run at the end of the text, and all but
    the last character of one that something follows.
    """
    encoding, gaps = load_encoding(ranks_path), load_encoding(ranks_path, r"\s+")
    ids, start = [], 0
    for gap in _LONG_GAP.finditer(text):
        end = gap.end() if gap.end() == len(text) else gap.end() - 1
        ids += encoding.encode_ordinary(text[start:gap.start()])
        ids += gaps.encode_ordinary(text[gap.start():end])
        start = end
    return ids + encoding.encode_ordinary(text[start:])


def _id_encoder(ranks_path: str) -> PieceEncoder:
    encoding = load_encoding(ranks_path)

    def ids(pieces: list[str]) -> list[bytes]:
        if max(map(len, pieces), default=0) >= LONG_GAP_CHARS:
            return pack([encode_any(piece, ranks_path) for piece in pieces], "<i4")
        return pack(list(map(encoding.encode_ordinary, pieces)), "<i4")

    return PieceEncoder(split_before_spaces, ids)


def encode_batches(batches: Iterator[pa.Array], ranks_path: str) -> Iterator[pa.Array]:
    """Token ids of batches of texts, part by part.

    Pieces are remembered until the batches end, so that a worker that waits
    for its next task holds none.
    """
    encoder = _id_encoder(ranks_path)
    for texts in parts(batches):
        found: list[bytes] = []
        sizes = np.zeros(len(texts) + 1, dtype=np.int64)
        for batch in segments(texts.to_pylist()):
            for row, ids in encoder.values(batch):
                found.append(b"".join(ids))
                sizes[row + 1] += len(found[-1]) // 4
        yield pa.ListArray.from_arrays(pa.array(sizes.cumsum(), pa.int32()),
                                       pa.array(np.frombuffer(b"".join(found), dtype=np.int32)))


def encode_text(text: Column, ranks_path: str) -> Column:
    """Token ids of a text as an array; a null or empty text gives an empty one."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return encode_batches(batches, ranks_path)

    return encode(text)


def decode_ids(ids: Column, ranks_path: str) -> Column:
    """The bytes that token ids stand for; null ids give null."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        to_bytes = load_encoding(ranks_path).decode_bytes
        for rows in parts(batches):
            yield pa.array([None if row is None else to_bytes(row.tolist()) for row in _arrays(rows)], pa.binary())

    return decode(ids)


def _arrays(rows: pa.ListArray):
    """Each list as a NumPy array, or None where it is null."""
    values = rows.values.to_numpy(zero_copy_only=False)
    offsets = rows.offsets.to_numpy()
    valid = rows.is_valid().to_numpy(zero_copy_only=False)
    for ok, start, end in zip(valid, offsets[:-1], offsets[1:]):
        yield values[start:end] if ok else None


def encoded_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Per document its ids and the bytes decoded from them: ``doc_id``, ``ids``, ``decoded``."""
    encoded = documents.select("doc_id", encode_text(F.col("text"), ranks_path).alias("ids"))
    return encoded.withColumn("decoded", decode_ids(F.col("ids"), ranks_path))


def checked_ids(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Training input: ``doc_id``, ``ids``, ``n_tokens`` and whether the ids decode to exactly the text."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    encoded = documents.select("doc_id", text.alias("text_bytes"), encode_text(F.col("text"), ranks_path).alias("ids"))
    return encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                          (decode_ids(F.col("ids"), ranks_path) == F.col("text_bytes")).alias("lossless"))


def id_digests(encoded: DataFrame) -> DataFrame:
    """Counts and digests of ids and decoded bytes, to compare two encodings of a corpus."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def ranks_file(tokenizer_folder: str | None = None) -> str:
    return os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests show that the round trip is exact."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return id_digests(encoded_documents(documents, ranks_file()))
