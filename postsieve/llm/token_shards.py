"""Token shards: one long id array per file, with compact document boundaries.

A shard holds the ids of its documents end to end, then a footer with the
document ids and the boundaries, both Elias-Fano coded, and last the
footer's length. Shards follow each other in ascending document id.

    ids | footer: JSON line, boundaries, document ids | footer length (8 bytes)
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsieve.llm.elias_fano import EliasFano
from postsieve.llm.pieces import segments
from postsieve.llm.shared_files import new_file, open_random
from postsieve.llm.token_counts import load_tokenizer
from postsieve.session import job_folder

MAX_SHARD_IDS = 1 << 28
DOCUMENTS_PER_READ = 256
REMEMBERED_BYTES = 64 << 20
WORD_BYTES = 128


class ShardWriter:
    """Appends documents to one shard; only ids and boundaries of the shard stay in memory."""

    def __init__(self, folder: str, id_type: str):
        self.uri, self._stream = new_file(folder, ".tokens")
        self._id_type = np.dtype(id_type)
        self._doc_ids: list[int | None] = []
        self._ends = [0]

    def append(self, doc_id: int | None, ids: bytes) -> None:
        self._stream.write(ids)
        self._doc_ids.append(doc_id)
        self._ends.append(self._ends[-1] + len(ids) // self._id_type.itemsize)

    @property
    def n_ids(self) -> int:
        return self._ends[-1]

    def close(self) -> tuple:
        """Write the footer; return the shard's row for the manifest."""
        known = np.array([d for d in self._doc_ids if d is not None], dtype=np.int64)
        first = int(known[0]) if len(known) else 0
        boundaries = EliasFano.encode(np.array(self._ends)).to_bytes()
        about = {"id_type": self._id_type.str, "documents": len(self._doc_ids), "first_doc_id": first,
                 "null_doc_ids": len(self._doc_ids) - len(known), "boundary_bytes": len(boundaries)}
        footer = json.dumps(about).encode() + b"\n" + boundaries + EliasFano.encode(known - first).to_bytes()
        self._stream.write(footer + len(footer).to_bytes(8, "little"))
        self._stream.close()
        return self.uri, self._doc_ids[0], len(self._doc_ids), self.n_ids


def read_shard(uri: str) -> Iterator[tuple[list[int | None], np.ndarray, list[bytes]]]:
    """(document ids, positions in the shard, ids as little-endian 32-bit integers), some documents at a time."""
    with open_random(uri) as file:
        size = file.size()
        footer_size = int.from_bytes(file.read_at(8, size - 8), "little")
        line, footer = file.read_at(footer_size, size - 8 - footer_size).split(b"\n", 1)
        about = json.loads(line)
        boundaries = EliasFano.from_bytes(footer[:about["boundary_bytes"]])
        doc_ids = EliasFano.from_bytes(footer[about["boundary_bytes"]:])
        nulls, width = about["null_doc_ids"], np.dtype(about["id_type"]).itemsize
        for first in range(0, about["documents"], DOCUMENTS_PER_READ):
            last = min(first + DOCUMENTS_PER_READ, about["documents"])
            ends = boundaries.select(np.arange(first, last + 1))
            ids = np.frombuffer(file.read_at(int(ends[-1] - ends[0]) * width, int(ends[0]) * width), about["id_type"])
            known = doc_ids.select(np.arange(max(first, nulls), max(last, nulls)) - nulls) + about["first_doc_id"]
            names = [None] * (last - first - len(known)) + known.tolist()
            yield names, ends[:-1], [part.astype("<u4").tobytes() for part in np.split(ids, ends[1:-1] - ends[0])]


class WordEncoder:
    """Ids of whole batches of texts, with each distinct word encoded once.

    The tokenizer must drop white space and mark the last token of each word,
    as word-level BPE does. New words of letters only are then encoded together
    as one text and told apart by those marks. What is known of words is
    forgotten when it exceeds ``REMEMBERED_BYTES``.
    """

    def __init__(self, tokenizer):
        self._tokenizer = tokenizer
        vocabulary, mark = tokenizer.get_vocab(), tokenizer.model.end_of_word_suffix or "\0"
        self._is_last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._is_last[[i for token, i in vocabulary.items() if token.endswith(mark)]] = True
        self._forget()

    def _forget(self) -> None:
        self._slots, self._size = {"": 0}, 0
        self._ids, self._lengths = [np.empty(0, np.int64)], [np.zeros(1, np.int64)]

    def _learn(self, words: list[str], together: bool) -> None:
        ids, ends = np.empty(0, np.int64), []
        if together:
            ids = np.array(self._tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.int64)
            ends = np.flatnonzero(self._is_last[ids]) + 1
        if len(ends) != len(words):
            each = [encoding.ids for encoding in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            ids, ends = np.fromiter(chain.from_iterable(each), np.int64), np.cumsum([*map(len, each)])
        self._ids.append(ids)
        self._lengths.append(np.diff(ends, prepend=0))
        self._slots.update(zip(words, range(len(self._slots), len(self._slots) + len(words))))
        self._size += sum(map(len, words)) + WORD_BYTES * len(words)

    def _find(self, words: pa.Array, together: bool) -> np.ndarray:
        """The slot of each word, after learning those that are new."""
        words = words.to_pylist()
        new = [*filterfalse(self._slots.__contains__, words)]
        for start in range(0, len(new), 5000):
            self._learn(new[start:start + 5000], together)
        return np.fromiter(map(self._slots.__getitem__, words), np.int64, len(words))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text begins, with the end of the last."""
        if self._size > REMEMBERED_BYTES:
            self._forget()
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        pieces = coded.dictionary
        # Words that differ in capitals or in marks at their end are one word and an end.
        words = pc.utf8_rtrim(pieces, ".,")
        plain = pc.match_substring_regex(words, r"^\p{L}+$")
        marked = pc.and_(plain, pc.not_equal(pc.binary_length(words), pc.binary_length(pieces)))
        is_plain, is_marked = (mask.to_numpy(zero_copy_only=False) for mask in (plain, marked))
        lower = pc.ascii_lower(words.filter(plain)).dictionary_encode()
        ends = pc.replace_substring_regex(pieces.filter(marked), r"^\p{L}+", "").dictionary_encode()
        parts = np.zeros((len(pieces), 2), np.int64)
        parts[is_plain, 0] = self._find(lower.dictionary, True)[lower.indices.to_numpy()]
        parts[is_marked, 1] = self._find(ends.dictionary, False)[ends.indices.to_numpy()]
        parts[~is_plain, 0] = self._find(pieces.filter(pc.invert(plain)), False)

        self._ids, self._lengths = [np.concatenate(self._ids)], [np.concatenate(self._lengths)]
        lengths = self._lengths[0]
        starts = np.cumsum(lengths) - lengths
        used = parts[coded.indices.to_numpy()].ravel()
        after = np.append(0, np.cumsum(lengths[used]))
        ids = self._ids[0][np.repeat(starts[used] - after[:-1], lengths[used]) + np.arange(after[-1])]
        return ids, after[2 * np.append(0, np.cumsum(split.value_lengths().to_numpy()))]


@lru_cache(maxsize=4)
def _word_encoder(path: str) -> WordEncoder:
    return WordEncoder(load_tokenizer(path))


def write_token_shards(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode documents (``doc_id``, ``text``) into shards under ``folder``; return the manifest.

    The tokenizer must lower the case, drop white space and part words from
    punctuation (see ``WordEncoder``). A null text holds only the end id;
    documents without a ``doc_id`` come first, repeated ones stay side by side.
    """
    id_type = "<u2" if max(load_tokenizer(tokenizer_path).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    end = np.array([end_id], dtype=id_type).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, closed = _word_encoder(tokenizer_path), None, []
        for rows in batches:
            parts: list[list[bytes]] = [[] for _ in range(rows.num_rows)]
            for batch in segments(rows["text"].to_pylist()):
                ids, bounds = encoder(pa.array([segment for _, segment in batch], pa.string()))
                ids = ids.astype(id_type)
                for (row, _), start, stop in zip(batch, bounds, bounds[1:]):
                    parts[row].append(ids[start:stop].tobytes())
            for doc_id, ids in zip(rows["doc_id"].to_pylist(), parts):
                shard = shard or ShardWriter(folder, id_type)
                shard.append(doc_id, b"".join(ids) + end)
                if shard.n_ids >= MAX_SHARD_IDS:
                    closed.append(shard.close())
                    shard = None
        if shard:
            closed.append(shard.close())
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("path", "first_doc_id", "n_documents", "n_ids"), row)) for row in closed],
            schema=pa.schema([("path", "string"), ("first_doc_id", "int64"), ("n_documents", "int64"),
                              ("n_ids", "int64")]))

    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    manifest = f"{folder}/manifest"
    (ordered.mapInArrow(write, "path string, first_doc_id long, n_documents long, n_ids long")
     .write.parquet(manifest))
    return documents.sparkSession.read.parquet(manifest)


def read_token_shards(manifest: DataFrame) -> DataFrame:
    """Every document of the shards: ``doc_id``, ``start`` over all shards, ``ids`` (32-bit integers as bytes)."""
    order = Window.orderBy(F.col("first_doc_id").asc_nulls_first(), "path")
    before = F.coalesce(F.sum("n_ids").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = manifest.select("path", before.alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for shard in rows.to_pylist():
                for doc_ids, starts, ids in read_shard(shard["path"]):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids, pa.int64()), pa.array(starts + shard["start"]), pa.array(ids, pa.binary())],
                        names=["doc_id", "start", "ids"])

    slots = max(manifest.count(), 1)
    return shards.repartition(slots).mapInArrow(read, "doc_id long, start long, ids binary")


def archive_corpus(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Write every document to token shards, read them back, and report position, length and checksum."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    manifest = write_token_shards(documents, job_folder(spark, "token-shards"), path, end_id=2)
    return read_token_shards(manifest).select(
        "doc_id", "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
