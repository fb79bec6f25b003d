"""A class-based bigram language model and the scores it gives to texts.

Every word of the training texts has a class of its own finding, and a word's
probability is

    P(class | class before) * P(word | class)

1. The most frequent words, and groups of the others by their last letters,
   are put into classes by exchange clustering, so that a class predicts the
   next one well.
2. Every other training word then goes to the class that fits the classes
   around all its occurrences best. Only words never seen in training keep the
   class of their ending.
3. Transitions are counted again with the final classes of all words.

The driver only holds the pair counts of the fixed number of units to start
from, and counts and classes of a fixed number of frequent words; the table of
all words stays with Spark, and rarer words are looked up there by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.llm.words import hash_words
from postsieve.operators.stored import store
from postsieve.session import small_batches

ENDINGS = 256
UNITS = 1024
CLASSES = 48
ROUNDS = 12
MAX_SHARED_COUNTS = 500_000
BATCH_TEXTS = 500
_BACK_OFF = 20.0

END_OF_TEXT = hash_words([b""])


def _endings(words: list[bytes]) -> np.ndarray:
    """The shared unit of each word, from its last two letters."""
    return (hash_words([w.rstrip(b".,;:!?")[-2:] for w in words]) % np.uint64(ENDINGS)).astype(np.uint8)


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, lengths.cumsum()), pa.int32()), pa.array(values))


def _binaries(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    ends = lengths.cumsum()
    return pa.array([values[end - n:end].tobytes() for end, n in zip(ends, lengths)], pa.binary())


def _pieces(batches: Iterator[pa.RecordBatch], size: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of a few texts, which bounds the memory for what is computed of all their words."""
    for rows in batches:
        for start in range(0, rows.num_rows, size):
            yield rows.slice(start, size)


def split_words(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``words`` and ``endings`` (a byte each) of every ``text``.

    Words are hashes of what stands between ASCII white space, with A-Z in
    lower case. An empty word marks the end of each text, null ones included.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _pieces(batches):
            texts = [[*(text or b"").lower().split(), b""] for text in rows["text"].cast(pa.binary()).to_pylist()]
            words = [w for text in texts for w in text]
            hashes, lengths = hash_words(words), np.array([len(text) for text in texts])
            _, first, same = np.unique(hashes, return_index=True, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], _lists(hashes.view(np.int64), lengths),
                 _binaries(_endings([words[i] for i in first])[same], lengths)], names=["doc_id", "words", "endings"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        split, "doc_id long, words array<long>, endings binary")


def _bytes_of(column: pa.Array) -> np.ndarray:
    """The bytes of all values in a row, free to be changed."""
    return np.frombuffer(bytearray(b"".join(column.to_pylist())), np.uint8)


def _flat(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and endings of all texts in a row, and the number of words of each text."""
    return (rows["words"].flatten().to_numpy().view(np.uint64), _bytes_of(rows["endings"]),
            rows["words"].value_lengths().to_numpy())


def _before(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The value before each one in its text; a text begins after an end of text."""
    ends = lengths.cumsum()
    before = np.roll(values, 1)
    before[ends - lengths] = values[ends - 1]
    return before


def _after(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The value after each one in its text; after the end, the text begins."""
    ends = lengths.cumsum()
    after = np.roll(values, -1)
    after[ends - 1] = values[ends - lengths]
    return after


def count_words(texts: DataFrame) -> DataFrame:
    """``word``, ``ending`` and ``n`` for every word of the split texts, ends of texts included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _pieces(batches, 2500):
            words, endings, _ = _flat(rows)
            found, first, n = np.unique(words, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(endings[first].astype(np.int64)), pa.array(n)],
                names=["word", "ending", "n"])

    return (texts.select("words", "endings").mapInArrow(count, "word long, ending long, n long")
            .groupBy("word", "ending").agg(F.sum("n").alias("n")))


@dataclass(frozen=True)
class Lookup:
    """Sorted hashes with a value each."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> Lookup:
        order = keys.argsort()
        return cls(keys[order], values[order])

    def __call__(self, wanted: np.ndarray, default: int) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(wanted), default, dtype=np.int64)
        at = np.minimum(self.keys.searchsorted(wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.values[at], default)


def _units(words: np.ndarray, endings: np.ndarray, own_units: Lookup) -> np.ndarray:
    """The unit of each word: its own, or that of its ending."""
    units = own_units(words, -1)
    return np.where(units < 0, endings, units)


def _count_pairs(rows: DataFrame, pairs_of, size: int) -> np.ndarray:
    """How often each of ``size`` values follows each other one; ``pairs_of`` gives a batch's ``before * size + value``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size * size, np.int64)
        for piece in _pieces(batches):
            counts += np.bincount(pairs_of(piece), minlength=size * size)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["pair", "n"])

    found = rows.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size * size)
    counts[found["pair"].to_numpy()] = found["n"].to_numpy()
    return counts.reshape(size, size)


def count_unit_pairs(texts: DataFrame, own_units) -> np.ndarray:
    """How often each unit follows each other one in the split texts."""

    def pairs(rows: pa.RecordBatch) -> np.ndarray:
        words, endings, lengths = _flat(rows)
        units = _units(words, endings, own_units.value)
        return _before(units, lengths) * UNITS + units

    return _count_pairs(texts.select("words", "endings"), pairs, UNITS)


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, rounds: int = ROUNDS) -> np.ndarray:
    """The class of each unit, found by moving one unit at a time to where the pairs become likeliest."""

    def gain(before: np.ndarray, added: np.ndarray) -> np.ndarray:
        return _x_log_x(before + added) - _x_log_x(before)

    order = np.argsort(-pairs.sum(axis=0), kind="stable")
    class_of = np.empty(len(pairs), dtype=np.int64)
    class_of[order] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[class_of]
    together = member.T @ pairs @ member
    every = np.arange(classes)
    for _ in range(rounds):
        moved = 0
        for unit in order:
            old = class_of[unit]
            own = pairs[unit, unit]
            after = np.bincount(class_of, pairs[unit], classes)
            before = np.bincount(class_of, pairs[:, unit], classes)
            after[old] -= own
            before[old] -= own
            together[old] -= after
            together[:, old] -= before
            together[old, old] -= own
            change = gain(together, after).sum(axis=1) + gain(together, before[:, None]).sum(axis=0)
            inner = together[every, every]
            change += gain(inner, after + before + own) - gain(inner, after) - gain(inner, before)
            change -= gain(together.sum(axis=1), after.sum() + own) + gain(together.sum(axis=0), before.sum() + own)
            new = int(change.argmax()) if change.max() > change[old] + 1e-6 else old
            together[new] += after
            together[:, new] += before
            together[new, new] += own
            class_of[unit] = new
            moved += new != old
        if not moved:
            break
    return class_of


def _x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def _transition(together: np.ndarray) -> np.ndarray:
    """P(class | class before) from pair counts, smoothed by how frequent the classes are."""
    prior = (together.sum(axis=0) + 0.5) / (together.sum(axis=0) + 0.5).sum()
    return (together + _BACK_OFF * prior) / (together.sum(axis=1, keepdims=True) + _BACK_OFF)


def class_other_words(texts: DataFrame, own_units, class_of: np.ndarray, pairs: np.ndarray) -> DataFrame:
    """``word``, ``n`` and ``class`` of every word of the split texts that has no unit of its own.

    A word's class is the one that makes the classes before and after all its
    occurrences likeliest. Occurrences between the same classes are counted
    first, so a word brings a bounded number of rows, however frequent it is.
    """
    member = np.eye(CLASSES)[class_of]
    together = member.T @ pairs @ member
    log = np.log(_transition(together))
    # By class before and class after: how well each class fits in between.
    fit = (log[:, None, :] + log.T[None, :, :] - np.log(together.sum(axis=0) + 0.5)).reshape(-1, CLASSES)

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _pieces(batches):
            words, endings, lengths = _flat(rows)
            units = _units(words, endings, own_units.value)
            classes, other = class_of[units], units < ENDINGS
            around = _before(classes, lengths) * CLASSES + _after(classes, lengths)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words[other].view(np.int64)), pa.array(around[other].astype(np.int32))], names=["word", "around"])

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, n, total = np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, CLASSES))
        for rows in batches:
            if not rows.num_rows:
                continue
            words = rows["word"].to_numpy()
            first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
            times = rows["n"].to_numpy()
            counts = np.add.reduceat(times, first)
            totals = np.add.reduceat(fit[rows["around"].to_numpy()] * times[:, None], first, axis=0)
            if len(word) and word[0] == words[0]:
                counts[0] += n[0]
                totals[0] += total[0]
                word, n, total = word[:0], n[:0], total[:0]
            word, n, total = np.append(word, words[first]), np.append(n, counts), np.concatenate([total, totals])
            yield classed(word[:-1], n[:-1], total[:-1])
            word, n, total = word[-1:], n[-1:], total[-1:]  # may go on in the next batch
        yield classed(word, n, total)

    def classed(word: np.ndarray, n: np.ndarray, total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(word), pa.array(n), pa.array(total.argmax(axis=1))],
                                          names=["word", "n", "class"])

    return (texts.select("words", "endings").mapInArrow(surroundings, "word long, around int")
            .groupBy("word", "around").agg(F.count("*").alias("n"))
            .repartition("word").sortWithinPartitions("word").mapInArrow(best, "word long, n long, class long"))


@dataclass(frozen=True)
class FrequentWords:
    """What every task needs to know of words."""

    counts: Lookup               # hash of a frequent word -> its count
    classes: Lookup              # hash of a frequent word -> its class
    ending_classes: np.ndarray   # by ending, for words never seen


def find_classes(texts: DataFrame, frequent: FrequentWords, rare_words: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``log_counts`` and ``classes`` (a byte a word) of split texts.

    ``log_counts`` is the sum of log10(count + 0.5) over all words.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for rows in _pieces(batches):
            words, endings, lengths = _flat(rows)
            counts, classes = shared.value.counts(words, 0), shared.value.classes(words, -1)
            missing = classes < 0
            classes = np.where(missing, shared.value.ending_classes[endings], classes).astype(np.uint8)
            first = lengths.cumsum() - lengths
            at = np.arange(len(words)) - np.repeat(first, lengths)
            n_missing = np.add.reduceat(missing.astype(np.int64), first)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(lengths))), rows["doc_id"], pa.array(lengths.astype(np.int64)),
                 pa.array(lengths - n_missing), pa.array(np.add.reduceat(np.log10(counts + 0.5), first)),
                 _binaries(classes, lengths), _lists(words[missing].view(np.int64), n_missing),
                 _lists(at[missing].astype(np.int32), n_missing)],
                names=["row", "doc_id", "n_tokens", "n_known", "log_counts", "classes", "rare", "at"])
            row += len(lengths)

    partial = store(texts.select("doc_id", "words", "endings").mapInArrow(
        look_up, "row long, doc_id long, n_tokens long, n_known long, log_counts double, classes binary, "
                 "rare array<long>, at array<int>"), "classes")
    rare = partial.select("row", F.inline(F.arrays_zip(F.col("rare").alias("word"), F.col("at").alias("at"))))
    found = rare.join(rare_words, "word").groupBy("row").agg(
        F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 0.5) - F.log10(F.lit(0.5))).alias("rest"),
        F.collect_list(F.struct("at", "class")).alias("found"))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _pieces(batches):
            classes, lengths = _bytes_of(rows["classes"]), rows["n_tokens"].to_numpy()
            found = rows["found"].flatten()
            first = np.repeat(lengths.cumsum() - lengths, rows["found"].value_lengths().fill_null(0).to_numpy())
            classes[first + found.field("at").to_numpy()] = found.field("class").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [*(rows[c] for c in ("doc_id", "n_tokens", "n_known", "log_counts")), _binaries(classes, lengths)],
                names=["doc_id", "n_tokens", "n_known", "log_counts", "classes"])

    return partial.join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("log_counts") + F.coalesce("rest", F.lit(0.0))).alias("log_counts"), "classes", "found",
    ).mapInArrow(fill, "doc_id long, n_tokens long, n_known long, log_counts double, classes binary")


@dataclass(frozen=True)
class ClassModel:
    """The learned classes and probabilities."""

    frequent: FrequentWords
    rare_words: DataFrame    # word, n and class of all other training words
    transition: np.ndarray   # log10 P(class | class before)
    class_total: np.ndarray  # by class: what count + 0.5 of a word is divided by for P(word | class)
    tokens: int
    types: int


def fit_class_model(texts: DataFrame, word_counts: DataFrame) -> ClassModel:
    """Learn from split texts; ``word_counts`` is the stored result of ``count_words`` on them."""
    context = texts.sparkSession.sparkContext
    tokens, types = word_counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The smallest count that no more than the allowed number of words reach.
    by_count = word_counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toArrow()
    within = by_count["words"].to_numpy().cumsum() <= MAX_SHARED_COUNTS
    least = int(by_count["n"].to_numpy()[within].min() if within.any() else tokens + 1)

    is_end = F.col("word") == int(END_OF_TEXT.view(np.int64)[0])
    first = word_counts.orderBy(F.desc(is_end), F.desc("n"), "word").limit(UNITS - ENDINGS).toArrow()
    hashes, n = first["word"].to_numpy().view(np.uint64), first["n"].to_numpy()
    own_units = context.broadcast(Lookup.of(hashes, np.arange(len(hashes)) + ENDINGS))
    pairs = count_unit_pairs(texts, own_units)
    class_of = exchange_classes(pairs)

    others = store(class_other_words(texts, own_units, class_of, pairs), "word-classes")
    shared = others.where(F.col("n") >= least).toArrow()
    hashes = np.append(hashes, shared["word"].to_numpy().view(np.uint64))
    classes = np.append(class_of[ENDINGS:ENDINGS + len(n)], shared["class"].to_numpy())
    frequent = FrequentWords(Lookup.of(hashes, np.append(n, shared["n"].to_numpy())), Lookup.of(hashes, classes),
                             class_of[:ENDINGS])
    rare_words = others.where(F.col("n") < least)

    def pairs_of(rows: pa.RecordBatch) -> np.ndarray:
        found = _bytes_of(rows["classes"]).astype(np.int64)
        return _before(found, rows["n_tokens"].to_numpy()) * CLASSES + found

    together = _count_pairs(find_classes(texts, frequent, rare_words), pairs_of, CLASSES)
    # Each word has half a count added, and each ending stands for one word never seen.
    sizes = np.bincount(class_of[:ENDINGS + len(n)], minlength=CLASSES).astype(float)
    by_class = others.groupBy("class").agg(F.count("*").alias("words")).toArrow()
    sizes[by_class["class"].to_numpy()] += by_class["words"].to_numpy()
    return ClassModel(frequent, rare_words, np.log10(_transition(together)), together.sum(axis=0) + 0.5 * sizes, tokens, types)


def score_texts(texts: DataFrame, model: ClassModel) -> DataFrame:
    """Score every split text.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` (unigram
    model with half a count added) and ``score``, both log10 probabilities.
    Null and empty texts hold the end of text alone.
    """
    log_total = float(np.log10(model.tokens + 0.5 * (model.types + 1)))
    step = model.transition - np.log10(np.maximum(model.class_total, 0.5))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _pieces(batches):
            classes, lengths = _bytes_of(rows["classes"]), rows["n_tokens"].to_numpy()
            log_counts = rows["log_counts"].to_numpy()
            steps = np.add.reduceat(step[_before(classes, lengths), classes], lengths.cumsum() - lengths)
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], rows["n_tokens"], rows["n_known"], pa.array(log_counts - lengths * log_total),
                 pa.array(log_counts + steps)], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return find_classes(texts, model.frequent, model.rare_words).mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the ids, never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Learn a class model from four fifths of the documents and score all of them."""
    with small_batches(spark, BATCH_TEXTS):
        texts = store(split_words(spark.read.parquet(f"{folder}/documents.parquet")), "words")
        training = texts.where(~held_out(F.col("doc_id")))
        model = fit_class_model(training, store(count_words(training), "word-counts"))
        scores = store(score_texts(texts, model), "class-model-scores")
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
