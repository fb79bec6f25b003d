"""Groups of near-duplicate documents, found with SuperMinHash signatures.

1. Each text becomes a set of word shingles. Texts with equal sets form a
   class that goes on as one document, so copies cost nothing further.
2. SuperMinHash gives every set a signature: each shingle visits the slots in
   a random order of its own and leaves its visit number plus a random
   fraction; a slot keeps the least. Visits end once none can lower a slot.
3. Signatures are cut into bands. Classes that agree on a band are compared
   with the most central one there, on full texts, and united by union-find.
   The most central one meets most others over all bands: in a family of
   edited copies that is the original, which is closest to every copy.
4. Where a band still joins classes of different groups, those outside its
   largest group are searched for in an index of all classes there, block by
   block, so that no link is lost and no pairs are written out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.llm.words import mix, shingles
from postsieve.operators.components import connected_components
from postsieve.operators.stored import store


BLOCK_DOCUMENTS = 500


@dataclass(frozen=True)
class Similarity:
    """Texts are near duplicates if their shingle sets overlap by ``percent`` of their union.

    With 40 bands of 6 slots, two texts at exactly 80 % share no band, and are
    missed, once in 190,000 pairs; more similar texts far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_slots: int = 6


def super_min_hash(elements: np.ndarray, slots: int) -> np.ndarray:
    """The signature of a set of 64-bit hashes; equal slots estimate the Jaccard similarity."""
    least = np.full(slots, np.iinfo(np.uint64).max, dtype=np.uint64)
    rows, order = np.arange(len(elements)), None
    for visit in range(slots):
        random = mix(elements + np.uint64((visit + 1) * 0xD1B54A32D192ED03 & 0xFFFFFFFFFFFFFFFF))
        pick = (visit + ((random >> np.uint64(32)) * np.uint64(slots - visit) >> np.uint64(32))).astype(np.int64)
        if visit == 0:
            slot, first = pick, pick
        else:
            if order is None:  # most sets end after the first visit and need no full permutation
                order = np.tile(np.arange(slots, dtype=np.int16), (len(elements), 1))
                order[rows, first], order[:, 0] = 0, first
            slot = order[rows, pick]
            order[rows, pick] = order[:, visit]
            order[:, visit] = slot
        np.minimum.at(least, slot, (random & np.uint64(0xFFFFFFFF)) + np.uint64(visit << 32))
        if int(least.max()) < (visit + 1) << 32:
            break
    return least


def _band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    keys = np.arange(bands, dtype=np.uint64)
    for column in signature.reshape(bands, -1).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def sketch(documents: DataFrame, like: Similarity) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_digest`` and ``bands`` per document; the last two are null without words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            sizes, digests, bands = [], [], []
            for text in rows["text"].cast(pa.binary()).to_pylist():
                elements = shingles(text, like.shingle_words)
                sizes.append(len(elements))
                digests.append(hashlib.blake2b(elements.tobytes(), digest_size=16).digest() if sizes[-1] else None)
                bands.append(_band_keys(super_min_hash(elements, like.bands * like.band_slots), like.bands)
                             if sizes[-1] else None)
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "set_digest", "bands"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(read, "doc_id long, n_shingles long, set_digest binary, bands array<long>"))


def similar(text: Column, other: Column, like: Similarity) -> Column:
    """Whether two texts are near duplicates, by their full shingle sets."""

    @F.arrow_udf("boolean")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        known: dict[bytes, np.ndarray] = {}

        def elements(value: bytes) -> np.ndarray:
            if value not in known:
                if len(known) >= 64:
                    known.clear()
                known[value] = shingles(value, like.shingle_words)
            return known[value]

        found = []
        for a, b in zip(left.cast(pa.binary()).to_pylist(), right.cast(pa.binary()).to_pylist()):
            a, b = elements(a), elements(b)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            found.append(shared > 0 and 100 * shared >= like.percent * (len(a) + len(b) - shared))
        return pa.array(found, pa.bool_())

    return compare(text, other)


def _texts_of(ids: DataFrame, documents: DataFrame) -> DataFrame:
    """The texts to join with ``ids`` (column ``doc_id``), most others left out before they are shuffled.

    Ids are matched by a hash of 20 bits, so the table sent to all tasks has
    at most a million rows; the few texts that pass by chance meet no id later.
    """
    short = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("short", short)
    return texts.join(F.broadcast(ids.select(short.alias("short")).distinct()), "short", "left_semi").drop("short")


def _links(pairs: DataFrame, documents: DataFrame, like: Similarity) -> DataFrame:
    """Those of the pairs (``low``, ``high``) whose texts are similar."""
    ids = pairs.select(F.explode(F.array("low", "high")).alias("doc_id"))
    texts = _texts_of(ids, documents)
    return (pairs.join(texts.toDF("low", "low_text"), "low").join(texts.toDF("high", "high_text"), "high")
            .where(similar(F.col("low_text"), F.col("high_text"), like)).select("low", "high"))


def _central_pairs(members: DataFrame) -> DataFrame:
    """Each document with the most central one of every band it shares (``band``, ``doc_id``, ``n`` in the band)."""
    reach = members.groupBy("doc_id").agg(F.sum("n").alias("reach"))
    central = (members.join(reach, "doc_id").groupBy("band")
               .agg(F.max(F.struct("reach", (-F.col("doc_id")).alias("id"))).alias("most")))
    return (members.join(central.select("band", (-F.col("most.id")).alias("central")), "band")
            .where("doc_id != central")
            .select(F.least("doc_id", "central").alias("low"), F.greatest("doc_id", "central").alias("high")).distinct())


def _split_families(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Documents that share bands but are in different groups, by the largest group of the band.

    Returns ``family``, ``doc_id``, ``root`` (of its group) and ``outside``:
    whether it is not in the family's own group. Bands of two documents are
    left out, as these were compared with each other.
    """
    grouped = (members.where("n > 2").join(groups.toDF("doc_id", "root"), "doc_id", "left")
               .select("band", "doc_id", F.coalesce("root", "doc_id").alias("root")))
    largest = (grouped.groupBy("band", "root").count().groupBy("band")
               .agg(F.max_by("root", F.struct("count", "root")).alias("family"), F.count("*").alias("n_groups"))
               .where("n_groups > 1").select("band", "family"))
    return (grouped.join(largest, "band").select("family", "doc_id", "root", (F.col("root") != F.col("family")).alias("outside"))
            .distinct())


def _links_across_groups(families: DataFrame, documents: DataFrame, like: Similarity) -> DataFrame:
    """A link (``low``, ``high``) from each outside document to each other group of its family that it is similar to.

    The documents of a family are dealt to blocks of about ``BLOCK_DOCUMENTS``;
    each block of outside documents meets each block of all of them in one task.
    """
    sizes = families.groupBy("family").agg(
        F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("blocks"),
        F.ceil(F.count_if("outside") / BLOCK_DOCUMENTS).alias("outside_blocks"))
    dealt = families.join(sizes, "family")
    own, first = F.xxhash64("doc_id"), F.lit(0).cast("long")
    indexed = dealt.select("family", "doc_id", "root", F.lit(False).alias("wanted"), F.pmod(own, "blocks").alias("block"),
                           F.explode(F.sequence(first, F.col("outside_blocks") - 1)).alias("outside_block"))
    wanted = dealt.where("outside").select(
        "family", "doc_id", "root", F.lit(True).alias("wanted"),
        F.explode(F.sequence(first, F.col("blocks") - 1)).alias("block"),
        F.pmod(own, "outside_blocks").alias("outside_block"))

    def search(rows: pa.Table) -> pa.Table:
        is_wanted = rows["wanted"].to_numpy()
        ids, roots = rows["doc_id"].to_numpy(), rows["root"].to_numpy()
        sets = [shingles(text, like.shingle_words) for text in rows["text"].cast(pa.binary()).to_pylist()]
        index = np.flatnonzero(~is_wanted)
        sizes = np.array([len(s) for s in sets])
        elements = np.concatenate([np.empty(0, np.uint64), *(sets[i] for i in index)])
        order = elements.argsort(kind="stable")
        elements, owners = elements[order], np.repeat(index, sizes[index])[order]
        found = set()
        for i in np.flatnonzero(is_wanted):
            first, last = (elements.searchsorted(sets[i], side) for side in ("left", "right"))
            steps = np.arange((last - first).sum()) + np.repeat(first - np.append(0, (last - first).cumsum()[:-1]), last - first)
            shared = np.bincount(owners[steps], minlength=len(sets))
            for j in np.flatnonzero((shared > 0) & (100 * shared >= like.percent * (sizes + sizes[i] - shared))):
                if roots[j] != roots[i]:
                    found.add((min(ids[i], roots[j]), max(ids[i], roots[j])))
        low, high = zip(*found) if found else ((), ())
        return pa.table({"low": pa.array(low, pa.int64()), "high": pa.array(high, pa.int64())})

    return (indexed.union(wanted).join(_texts_of(families, documents), "doc_id").groupBy("family", "block", "outside_block")
            .applyInArrow(search, "low long, high long").distinct())


def near_duplicate_groups(documents: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """Group documents (``doc_id``, ``text``) linked by similarity, directly or through others.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of the
    group) and ``kept``, true for the document that bears it. Texts that are
    null or hold no word are in no group but their own. Rows that repeat an id
    each get a row. Ids must not be null.
    """
    sketches = store(sketch(documents, like), "sketches")
    classes = (sketches.where("set_digest is not null").groupBy("set_digest")
               .agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"), F.first("bands").alias("bands")))
    bands = classes.select(F.explode("bands").alias("band"), F.col("class_id").alias("doc_id"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = store(bands.join(shared, "band"), "bands")
    compared = store(_central_pairs(members), "pairs")
    links = store(_links(compared, documents, like), "links")
    groups = connected_components(links)
    families = store(_split_families(members, groups), "families")
    if not families.isEmpty():
        groups = connected_components(links.union(_links_across_groups(families, documents, like)))

    named = (classes.select("set_digest", "class_id", "copies").join(groups.toDF("class_id", "root"), "class_id", "left")
             .where("copies > 1 or root is not null")
             .select("set_digest", F.coalesce("root", "class_id").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles", "set_digest").join(named, "set_digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def keep_one_per_group(documents: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest id, all columns kept.

    Ids may be null or repeated: what tells rows apart is a hash of id and
    text. Rows with neither an id nor a word all stay.
    """
    nameless = F.col("doc_id").isNull() & ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    rows = documents.where(~nameless).select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("document"))
    groups = near_duplicate_groups(rows.select(F.col("key").alias("doc_id"), "document.text"), like)
    first = F.struct(F.col("document.doc_id").isNull(), F.col("document.doc_id").cast("long"), "key")
    kept = (rows.select("key", first.alias("first")).join(groups.select(F.col("doc_id").alias("key"), "component_id").distinct(), "key")
            .groupBy("component_id").agg(F.min("first").alias("first")).select("first.key"))
    return rows.join(kept, "key").dropDuplicates(["key"]).select("document.*").union(documents.where(nameless))


def corpus_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the corpus on two-word shingles, which also link short, reordered texts."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), Similarity(shingle_words=2))
