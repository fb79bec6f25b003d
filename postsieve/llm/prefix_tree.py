"""A tree of conversation beginnings: which turns conversations share, and what computing them once would save.

Each distinct sequence of first turns is a node, known by a digest that is
computed from its parent's digest and its own last turn, so a conversation is
read once, turn by turn. Nodes are counted by SQL. What must be added up from the
leaves to the root is added up in flat arrays: a minimal perfect hash table gives
every node of a shard a slot, checked against the whole digest, and counts go from
slot to parent slot, deepest nodes first.

A shard holds families: the nodes below one that few conversations share. The
nodes above, which many share, are few by that rule, so they are one more shard
that takes the families' sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsieve.llm.words import mix
from postsieve.operators.stored import store

ROOT = bytes(16)
FAMILY_CONVERSATIONS = 1_000
MOST_SHARED_NODES = 100_000
SHARD_ROWS = 200_000

STEP = "conv_id long, depth int, node binary, parent binary, chars long, ends boolean"
COUNTED = ("node binary, parent binary, depth int, conv_id long, parent_conv_id long, n_convs long, "
           "n_children long, n_leaves long, saved_tokens long")


def _follow_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each node that a conversation passes; the rows of a conversation must come in order, first one without a turn."""
    names, last = STEP.replace(",", "").split()[::2], None
    for batch in batches:
        rows = [last] if last else []
        for conversation, turn, chars in zip(*(batch[name].to_pylist() for name in ("conv_id", "turn", "chars"))):
            if turn is None:
                last = [conversation, 0, ROOT, None, 0, True]
            else:
                last[5] = False
                last = [conversation, last[1] + 1, hashlib.sha256(last[2] + turn).digest()[:16], last[2], chars, True]
            rows.append(last)
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows[:-1]), _TYPES)] if rows[1:] else
                [pa.array([], kind) for kind in _TYPES], names=names)
    if last:
        yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(last, _TYPES)], names=names)


_TYPES = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined conversations of each node; the rows of a node must come together and in order."""
    node = digest = None
    for batch in batches:
        done = []
        for other, conversation in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
            if other == node:
                digest.update(b",%d" % conversation)
            else:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = other, hashlib.sha256(b"%d" % conversation)
        yield _ends(done)
    if digest:
        yield _ends([(node, digest.hexdigest())])


def _ends(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                      names=["node", "ends_sha256"])


def _keys(digests: list[bytes | None]) -> np.ndarray:
    """Digests as rows of two 64-bit integers; null becomes one that no node has."""
    return np.frombuffer(b"".join(d or b"\xff" * 16 for d in digests), dtype=np.uint64).reshape(-1, 2)


class SlotTable:
    """A minimal perfect hash: n different keys get the slots 0 to n-1, and a key that is not among them gets -1.

    Keys are thrown into about as many cells as there are keys. Those that are
    alone get the next slots, the others are thrown again with another seed.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, left, used = [], np.arange(len(keys)), 0
        self.keys = np.empty_like(keys)
        while len(left):
            cells = self._cells(keys[left], len(self.levels), len(left))
            single = np.bincount(cells, minlength=len(left)) == 1
            slots = np.where(single, used + np.cumsum(single) - 1, -1)
            self.levels.append(slots)
            alone = single[cells]
            self.keys[slots[cells[alone]]] = keys[left[alone]]
            left, used = left[~alone], used + int(single.sum())

    @staticmethod
    def _cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys[:, 0] ^ mix(keys[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1)
        for level, slots in enumerate(self.levels):
            open_keys = np.flatnonzero(found < 0)
            found[open_keys] = slots[self._cells(keys[open_keys], level, len(slots))]
        found[found >= 0] = np.where((self.keys[found[found >= 0]] == keys[found >= 0]).all(axis=1), found[found >= 0], -1)
        return found


def _add_up(nodes: pa.Table) -> pa.Table:
    """Children, leaves and savings of every node of a shard, with what ``below_*`` brings from other shards."""
    keys, parents = _keys(nodes["node"].to_pylist()), _keys(nodes["parent"].to_pylist())
    table = SlotTable(keys)
    slot, above = table.find(keys), table.find(parents)

    def scattered(values: np.ndarray) -> np.ndarray:
        flat = np.empty(len(slot), dtype=np.int64)
        flat[slot] = values
        return flat

    column = {name: scattered(nodes[name].to_numpy()) for name in
              ("conv_id", "depth", "n_convs", "chars", "below_children", "below_leaves", "below_saved")}
    parent = scattered(above)
    children, leaves = column["below_children"], column["below_leaves"]
    saved = column["below_saved"] + (column["n_convs"] - 1) * column["chars"]
    np.add.at(children, parent[parent >= 0], 1)
    leaves[children == 0] = 1
    order = np.argsort(-column["depth"], kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(column["depth"][order])) + 1):
        level = level[parent[level] >= 0]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saved, parent[level], saved[level])
    return pa.table({
        "node": nodes["node"], "parent": nodes["parent"], "depth": nodes["depth"], "conv_id": nodes["conv_id"],
        "parent_conv_id": pa.array(column["conv_id"][above], mask=above < 0), "n_convs": nodes["n_convs"],
        "n_children": children[slot], "n_leaves": leaves[slot], "saved_tokens": saved[slot]})


def prefix_tree(turns: DataFrame) -> DataFrame:
    """One row per node of the tree of all conversations in ``turns``.

    ``turns`` has ``conv_id``, ``at`` (null in one row for each conversation,
    which says that it exists), ``turn`` (a digest of what is said; null in
    that row) and ``chars``, its length. Returns ``conv_id`` (the smallest that
    begins so), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` (characters that need no second reading in the
    node's subtree) and ``ends_sha256`` (of the conversations that end there).
    Without conversations there is no node, not even the root.
    """
    spark = turns.sparkSession
    steps = store(turns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("at").asc_nulls_first())
                  .select("conv_id", "turn", "chars").mapInArrow(_follow_turns, STEP), "conversation-steps")
    n_steps = steps.count()
    few = max(FAMILY_CONVERSATIONS, n_steps // MOST_SHARED_NODES)
    # Each conversation passes a node once, so at most n_steps / few nodes are shared by more.
    shared = store(steps.groupBy("node").count().where(F.col("count") > few).select("node", F.lit(True).alias("shared")),
                   "shared-beginnings")
    path = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    family = F.first(F.when(F.col("shared").isNull(), F.col("node")), ignorenulls=True).over(path)
    nodes = store(steps.join(F.broadcast(shared), "node", "left").withColumn("family", family)
                  .groupBy("family", "node", "parent", "depth", "chars")
                  .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")), "conversation-nodes")

    nothing = {f"below_{name}": F.lit(0).cast("long") for name in ("children", "leaves", "saved")}
    shard = F.pmod(F.xxhash64("family"), F.lit(n_steps // SHARD_ROWS + spark.sparkContext.defaultParallelism))
    families = store(nodes.where("family is not null").withColumns(nothing).groupBy(shard.alias("shard"))
                     .applyInArrow(_add_up, COUNTED), "conversation-families")
    below = families.where("parent_conv_id is null").groupBy("parent").agg(
        F.count("*").alias("below_children"), F.sum("n_leaves").alias("below_leaves"), F.sum("saved_tokens").alias("below_saved"))
    top = store(nodes.where("family is null").join(below.withColumnRenamed("parent", "node"), "node", "left")
                .fillna(0, list(nothing)).groupBy(F.lit(0).alias("shard")).applyInArrow(_add_up, COUNTED), "conversation-top")
    above = top.select(F.col("node").alias("parent"), F.col("conv_id").alias("_above"))
    joined = families.join(F.broadcast(above), "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "_above")).drop("_above").unionByName(top)

    ends = (steps.where("ends").select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInArrow(_hash_ends, "node binary, ends_sha256 string"))
    return joined.join(ends, "node", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``at`` (from 1), ``turn`` (a digest of role and text) and ``chars`` (length of the text).

    Turns follow their number, those without one first; ties follow role and
    text. A null role or text is empty, and rows without ``conv_id`` are left out.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    numbered = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text")).withColumn("at", F.row_number().over(order))
    said = F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text")
    return numbered.select("conv_id", "at", F.unhex(F.sha2(said, 256)).alias("turn"), F.length("text").cast("long").alias("chars"))


def branched_turns(turns: DataFrame, family: int = 100, most: int = 5) -> DataFrame:
    """Let conversations share beginnings: each takes its first turns from the first conversation of its hundred.

    How many, 0 to ``most``, follows from a checksum of its id; they replace
    its own. The result has one more row for each conversation, without a turn.
    """
    taken = F.crc32(F.col("conv_id").cast("string")) % (most + 1)
    conversations = turns.where("at = 1").select("conv_id", (F.col("conv_id") - F.col("conv_id") % family).alias("first"))
    starts = turns.where((F.col("conv_id") % family == 0) & (F.col("at") <= most)).withColumnRenamed("conv_id", "first")
    copied = conversations.join(starts, "first").where(F.col("at") <= taken).select(turns.columns)
    return turns.where(F.col("at") > taken).unionByName(copied).unionByName(
        conversations.select("conv_id"), allowMissingColumns=True)


def conversation_tree(spark: SparkSession, tables: str) -> DataFrame:
    """The tree of all conversations after they were made to share beginnings."""
    turns = store(numbered_turns(spark.read.parquet(f"{tables}/conversations.parquet")), "conversation-turns")
    return prefix_tree(branched_turns(turns))
