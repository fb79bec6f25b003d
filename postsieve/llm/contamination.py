"""Benchmark items that occur in training text, found through spaced seeds.

A seed mask fixes some word positions of a short window and ignores the rest.
Windows of documents and items that agree on the fixed words are hits; around
each hit the whole item is laid against the document and compared word by
word. The masks together hit every item of seven words or more of which four
fifths of the words stand in place, wherever the replaced words are.

Where that is not enough, the words around the hit are compared in order, so
that inserted and missing words do no harm, and the stretch of the item that
is quoted there is judged by itself.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from postsieve.llm.words import hash_words, mix
from postsieve.operators.stored import store

MASKS = ("11111", "111011", "1101011", "1111001")
MIN_ITEM_WORDS = 5
MIN_EQUAL_PERCENT = 80
MIN_QUOTED_WORDS = 13
BLOCK_BYTES = 4_000_000
_FILTER_BITS = 22

_PUNCTUATION = string.punctuation.encode()

# UTF-8 of characters written without spaces between words: Thai and Lao, Tibetan, Burmese, Khmer, and Chinese and
# Japanese (U+0E00-0FFF, U+1000-109F, U+1780-17FF, U+3000-9FFF and U+20000-3FFFF).
_UNSPACED = re.compile(rb"\xe0[\xb8-\xbf].|\xe1[\x80-\x82\x9e\x9f].|[\xe3-\xe9]..|\xf0[\xa0-\xbf]..", re.DOTALL)


def _words(text: bytes | None) -> np.ndarray:
    """Hashes of the words without ASCII case and punctuation; in scripts without spaces, each character is a word."""
    text = (text or b"").lower().translate(None, _PUNCTUATION)
    return hash_words((text if text.isascii() else _UNSPACED.sub(rb" \g<0> ", text)).split())


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """One hash per window, of the words at the mask's fixed positions."""
    count = max(len(words) - len(mask) + 1, 0)
    total = np.full(count, int(mask, 2), dtype=np.uint64)
    for k, fixed in enumerate(mask):
        if fixed == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[k:k + count]
    return mix(total)


def _equal_in_order(expected: np.ndarray, passage: np.ndarray) -> int:
    """The length of the longest common subsequence, with one bit for each expected word."""
    places: dict[int, int] = {}
    for k, word in enumerate(expected.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    every = row = (1 << len(expected)) - 1
    for word in passage.tolist():
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & every
    return len(expected) - row.bit_count()


def _in_place(words: np.ndarray, expected: np.ndarray, start: int) -> np.ndarray:
    """Which expected words the text has in place if the first one stands at ``start``."""
    equal = np.zeros(len(expected), dtype=bool)
    skipped = max(-start, 0)
    inside = words[max(start, 0):start + len(expected)]
    equal[skipped:skipped + len(inside)] = inside == expected[skipped:skipped + len(inside)]
    return equal


def _longest_stretch(equal: np.ndarray) -> tuple[int, int]:
    """Begin and end of the longest stretch with enough equal words."""
    surplus = np.append(0, np.cumsum(100 * equal.astype(np.int64) - MIN_EQUAL_PERCENT))
    begins = np.searchsorted(-np.minimum.accumulate(surplus), -surplus)
    end = int((np.arange(len(surplus)) - begins).argmax())
    return int(begins[end]), end


def _quoted(words: np.ndarray, expected: np.ndarray, starts: list[int]) -> tuple[int, int]:
    """Equal words of an edited or partly quoted item, and where it begins; no words if too few are.

    Places up to a fifth of the item apart belong together: words were inserted
    or are missing between them.
    """
    best, slack = (0, 0), len(expected) // 5
    stretches = [(start, *_longest_stretch(_in_place(words, expected, start))) for start in starts]
    for start, begin, end in stretches:
        near = [s for s in stretches if abs(s[0] - start) <= slack]
        first, last = min(b for _, b, _ in near), max(e for *_, e in near)
        passages = [(0, len(expected), start - slack, start + len(expected) + slack),
                    (begin, end, start + begin, start + end),
                    (first, last, min(s + b for s, b, _ in near), max(s + e for s, _, e in near))]
        for number, (low, high, text_low, text_high) in enumerate(passages):
            equal = _equal_in_order(expected[low:high], words[max(text_low, 0):max(text_high, 0)])
            if number and equal < MIN_QUOTED_WORDS:
                continue
            if 100 * equal >= MIN_EQUAL_PERCENT * (high - low) and equal > best[0]:
                best = equal, start
    return best


class SeedIndex:
    """The seeds of a block of benchmark items, sorted by hash."""

    def __init__(self, items: list[tuple]):
        items = [(item_id, words) for item_id, text in items if len(words := _words(text)) >= MIN_ITEM_WORDS]
        self.items = items
        parts = [(_seeds(words, mask), number) for number, (_, words) in enumerate(items) for mask in MASKS]
        hashes = np.concatenate([np.empty(0, np.uint64), *(h for h, _ in parts)])
        order = hashes.argsort(kind="stable")
        self._hashes = hashes[order]
        self._item = np.repeat([n for _, n in parts], [len(h) for h, _ in parts]).astype(np.int32)[order]
        self._offset = np.concatenate([np.empty(0, np.int64), *(np.arange(len(h)) for h, _ in parts)]).astype(np.int32)[order]
        self._filter = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self._filter[hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def _placements(self, words: np.ndarray) -> set[tuple[int, int]]:
        """(item, document position of its first word) of every hit."""
        found = set()
        for mask in MASKS:
            seeds = _seeds(words, mask)
            at = np.flatnonzero(self._filter[seeds >> np.uint64(64 - _FILTER_BITS)])
            first, last = (np.searchsorted(self._hashes, seeds[at], side) for side in ("left", "right"))
            for position, low, high in zip(at[last > first], first[last > first], last[last > first]):
                found.update(zip(self._item[low:high].tolist(), (position - self._offset[low:high]).tolist()))
        return found

    def overlaps(self, text: bytes | None) -> list[dict]:
        """The items the text contains, each at the place where most of its words are equal."""
        words, found = _words(text), []
        for item, places in groupby(sorted(self._placements(words)), key=itemgetter(0)):
            item_id, expected = self.items[item]
            starts = [start for _, start in places]
            equal, start = max(((int(_in_place(words, expected, s).sum()), s) for s in starts), key=itemgetter(0))
            if 100 * equal < MIN_EQUAL_PERCENT * len(expected):
                equal, start = _quoted(words, expected, starts)
            if equal:
                found.append({"item_id": item_id, "first_word": start, "item_words": len(expected), "equal_words": equal})
        return found


def _overlaps(text: Column, index, item_type: DataType) -> Column:
    """The overlaps of a text with the items of a broadcast index."""
    found = f"struct<item_id:{item_type.simpleString()}, first_word:long, item_words:long, equal_words:long>"
    kind = pa.list_(pa.struct([("item_id", to_arrow_type(item_type)), ("first_word", pa.int64()),
                               ("item_words", pa.int64()), ("equal_words", pa.int64())]))

    @F.arrow_udf(f"array<{found}>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([index.value.overlaps(t) for t in texts.cast(pa.binary()).to_pylist()], kind)

    return find(text)


def _index_blocks(benchmark: DataFrame) -> Iterator:
    """Broadcast indexes over the items, each made from about ``BLOCK_BYTES`` of text."""
    items = benchmark.select("item_id", F.col("text").cast("binary").alias("text")).where("text is not null")
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == block).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(SeedIndex([(r.item_id, bytes(r.text)) for r in rows]))


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item (``item_id``, ``text``) found in a document (``doc_id``, ``text``).

    Returns ``doc_id``, ``item_id``, ``first_word`` (where the item begins,
    counted in words from 0; negative if its first words are cut off),
    ``item_words`` and ``equal_words``. An item counts as found if four fifths
    of its words stand in place, or in order with few words between them, or if
    that holds for a stretch of it with ``MIN_QUOTED_WORDS`` such words. Items under five words, which ordinary
    sentences contain, and null texts are never found. The documents are read
    once per block of items.
    """
    item_type = benchmark.schema["item_id"].dataType
    found = None
    for index in _index_blocks(benchmark):
        part = documents.select("doc_id", F.inline(_overlaps(F.col("text"), index, item_type)))
        found = part if found is None else store(found, "overlaps").union(part)
    if found is None:
        found = documents.limit(0).select(
            "doc_id", F.lit(None).cast(item_type).alias("item_id"),
            *(F.lit(0).cast("long").alias(c) for c in ("first_word", "item_words", "equal_words")))
    return found


def without_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    item_type = benchmark.schema["item_id"].dataType
    for number, index in enumerate(_index_blocks(benchmark)):
        documents = store(documents, "clean") if number else documents
        documents = documents.where(F.size(_overlaps(F.col("text"), index, item_type)) == 0)
    return documents


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items found in the documents of a corpus."""
    return benchmark_overlaps(spark.read.parquet(f"{folder}/documents.parquet"),
                              spark.read.parquet(f"{folder}/benchmark.parquet"))
