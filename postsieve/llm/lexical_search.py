"""The best documents for each of a set of queries, by a BM25-like score over exact terms.

The texts are read once: every document becomes a row of the query terms it
holds with their counts. Each task then turns its rows into posting lists
sorted by impact and answers all queries from them by NRA, the "no random
access" form of threshold search. The lists of a query are read from the top, all
to the same depth. What a document has scored so far is the lower end of its
interval; the upper end adds, for each list in which it has not been seen, the
score at which that list now stands. Once few documents can still reach the
best ten, the rest of each list is read for these only, which closes their
intervals: scores are exact, and ties go by document id.

Queries are handled in blocks of a bounded size, as the terms of a block are
broadcast. Only the terms that queries hold are kept of a document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsieve.operators.stored import store

BLOCK_BYTES = 12 << 20
FIRST_DEPTH = 128
FEW = 64
NO_ID = np.iinfo(np.int64).max

#: A-Z become a-z, and all other ASCII characters but letters and digits become spaces.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII."""
    return (text or b"").translate(FOLD).split()


def index_documents(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n_terms``, and the ``terms`` (by number) with their ``counts`` for every row of ``documents``."""
    known = documents.sparkSession.sparkContext.broadcast(numbers)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"]:
                words = terms_of(text.as_py())
                found = Counter(map(number, words))
                found.pop(None, None)
                sizes.append(len(words))
                terms.append(list(found))
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], names=["doc_id", "n_terms", "terms", "counts"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        index, "doc_id long, n_terms long, terms array<int>, counts array<long>")


class PostingLists:
    """Impact-sorted postings of one batch of indexed documents."""

    def __init__(self, batch: pa.RecordBatch, n_documents: int, n_terms: int):
        self.ids = batch["doc_id"].fill_null(NO_ID).to_numpy(zero_copy_only=False)
        lengths = [100 - 75 + 75 * n * n_documents // n_terms if n_terms else 0 for n in batch["n_terms"].to_pylist()]
        held = batch["terms"].value_lengths().to_numpy(zero_copy_only=False)
        rows = np.repeat(np.arange(len(held)), held)
        terms, counts = (batch[name].flatten().to_numpy(zero_copy_only=False) for name in ("terms", "counts"))
        impacts = 1_000_000_000 * counts // (1000 * counts + 8 * np.array(lengths, dtype=np.int64)[rows])
        order = np.lexsort((-impacts, terms))
        self.terms, self.rows, self.impacts = terms[order], rows[order], impacts[order]

    def of(self, query: dict[int, int]) -> list[tuple[np.ndarray, np.ndarray]]:
        """(documents, scores) of each term of a query, best first; ``query`` has a factor for each term."""
        wanted = np.fromiter(query, dtype=self.terms.dtype, count=len(query))
        starts, ends = (np.searchsorted(self.terms, wanted, side) for side in ("left", "right"))
        return [(self.rows[a:b], self.impacts[a:b] * factor)
                for a, b, factor in zip(starts, ends, query.values()) if a < b]


def best_of_lists(lists: list[tuple[np.ndarray, np.ndarray]], n_documents: int, size: int,
                  least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``size`` best, with exact scores; all with at least ``least`` are examined."""
    lower = np.zeros(n_documents, dtype=np.int64)
    depth, step = 0, FIRST_DEPTH
    longest = max((len(rows) for rows, _ in lists), default=0)
    open_rows = np.arange(n_documents)
    while depth < longest:
        heads = [int(scores[depth]) if depth < len(scores) else 0 for _, scores in lists]
        upper = lower + sum(heads)
        for (rows, _), head in zip(lists, heads):
            upper[rows[:depth]] -= head
        bar = max(least, int(np.partition(lower, -size)[-size]) if n_documents > size else 0, 1)
        open_rows = np.flatnonzero(upper >= bar)
        if len(open_rows) <= FEW:
            break
        for rows, scores in lists:
            lower[rows[depth:depth + step]] += scores[depth:depth + step]
        depth, step = depth + step, step * 4
    if depth < longest and len(open_rows):
        is_open = np.zeros(n_documents, dtype=bool)
        is_open[open_rows] = True
        for rows, scores in lists:
            hits = is_open[rows[depth:]]
            lower[rows[depth:][hits]] += scores[depth:][hits]
    found = open_rows[lower[open_rows] > 0]
    return found, lower[found]


def _best(ids: np.ndarray, scores: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    first = np.lexsort((ids, -scores))[:size]
    return ids[first], scores[first]


def search_index(index: DataFrame, queries: list[tuple[object, dict[int, int]]], key: str, n_documents: int,
                 n_terms: int, size: int) -> DataFrame:
    """The ``size`` best documents of each task for each query: ``position`` of the query, ``doc_id`` and ``score``."""
    shared = index.sparkSession.sparkContext.broadcast([factors for _, factors in queries])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(shared.value)
        for batch in batches:
            lists = PostingLists(batch, n_documents, n_terms)
            for position, factors in enumerate(shared.value):
                ids, scores = best[position]
                rows, more = best_of_lists(lists.of(factors), len(lists.ids), size, int(scores[-1]) if len(scores) == size else 0)
                best[position] = _best(np.append(ids, lists.ids[rows]), np.append(scores, more), size)
        positions = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        ids, scores = (np.concatenate([pair[k] for pair in best] or [np.empty(0, np.int64)]) for k in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(positions, pa.int64()), pa.array(ids, mask=ids == NO_ID), pa.array(scores)],
                                         names=["position", "doc_id", "score"])

    found = index.mapInArrow(search, "position long, doc_id long, score long")
    names = index.sparkSession.createDataFrame(
        [(position, name) for position, (name, _) in enumerate(queries)], f"position long, {key}")
    return found.join(names, "position").drop("position")


def rank_documents(documents: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``size`` best documents for each row of ``items``.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. Repeated rows of ``items`` count once, and different texts under
    one id are one query. A null text has no terms, and documents without a
    common term with a query are not returned, so an item may have fewer rows
    or none. Every row of ``documents`` is ranked by itself; of equal scores,
    the smaller ``doc_id`` comes first and a null one last.
    """
    spark = documents.sparkSession
    key = f"item_id {items.schema['item_id'].dataType.simpleString()}"
    texts = items.select("item_id", "text").distinct().groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text"))
    so_far = F.sum(F.octet_length("text").cast("long")).over(Window.partitionBy(F.lit(0)).orderBy("item_id", "text"))
    blocks = store(texts.withColumn("block", F.floor(so_far / BLOCK_BYTES)), "search-queries")
    found = [spark.createDataFrame([], f"{key}, doc_id long, score long")]
    for block in sorted(row.block for row in blocks.select("block").distinct().collect()):
        queries = [(row.item_id, Counter(terms_of(row.text.encode())))
                   for row in blocks.where(F.col("block") == block).collect()]
        numbers = {term: n for n, term in enumerate(dict.fromkeys(t for _, terms in queries for t in terms))}
        index = store(index_documents(documents, numbers), "search-index")
        n_documents, n_terms = index.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        held = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weight = {n: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for n, df in held.items()}
        factors = [(name, {numbers[t]: count * weight[numbers[t]] for t, count in terms.items() if weight.get(numbers[t])})
                   for name, terms in queries]
        found.append(search_index(index, factors, key, n_documents, n_terms, size))
    every = found[0]
    for part in found[1:]:
        every = every.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).select(
        "item_id", "rank", "doc_id", "score")


def search_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best documents for every benchmark item: where to look for its source or its copies."""
    return rank_documents(spark.read.parquet(f"{tables}/documents.parquet"),
                          spark.read.parquet(f"{tables}/benchmark.parquet"))
