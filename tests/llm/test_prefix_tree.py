"""Tree nodes against a tree built from whole conversations."""

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from postsieve.llm import prefix_tree
from postsieve.llm.prefix_tree import SlotTable, branched_turns, numbered_turns

MESSAGE = "conv_id long, turn long, role string, text string, chars string"


def expected_nodes(rows):
    turns = defaultdict(list)
    for conversation, turn, role, text, _ in rows:
        if conversation is not None:
            turns[conversation].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(said)] for c, said in turns.items()}
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list)
    for c, own in turns.items():
        taken = zlib.crc32(str(c).encode()) % 6
        path = tuple(turns.get(c - c % 100, [])[:taken] + own[taken:])
        ends[path].append(c)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved, nodes = {}, {}, set()
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path]) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0)
        said = ",".join(map(str, sorted(ends[path])))
        nodes.add((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
                   len(children[path]), leaves[path], saved[path], hashlib.sha256(said.encode()).hexdigest()))
    return nodes


def made_up_conversations(seed):
    draw, rows = random.Random(seed), []
    for c in draw.sample(range(600), 250) + [100, 200]:
        for turn in range(draw.choice([1, 2, 3, 8])):
            rows.append((c, turn, draw.choice(["user", "assistant"]), draw.choice(["hi", "ok", "é😀", "", None]), "x"))
    rows += [(300, turn, "user", "long" * 500, "x") for turn in range(700)]
    rows += [(c, None, None, None, "x") for c in (1, 2, 100)] + [(None, 1, "user", "no id", "x"), rows[0], rows[0]]
    return rows


@pytest.mark.parametrize("few, batch", [(1000, 10_000), (4, 7)])
def test_same_nodes_as_from_whole_conversations(spark, monkeypatch, few, batch):
    monkeypatch.setattr(prefix_tree, "FAMILY_CONVERSATIONS", few)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        rows = made_up_conversations(few)
        turns = numbered_turns(spark.createDataFrame(rows, MESSAGE))
        got = prefix_tree.prefix_tree(branched_turns(turns)).collect()
        assert len(got) == len(set(got)) and set(map(tuple, got)) == expected_nodes(rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_conversations(spark):
    turns = numbered_turns(spark.createDataFrame([], MESSAGE))
    assert prefix_tree.prefix_tree(branched_turns(turns)).count() == 0


def test_slots_are_distinct_and_checked():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    table = SlotTable(keys[:4000])
    assert sorted(table.find(keys[:4000])) == list(range(4000))
    assert (table.find(keys[4000:]) == -1).all()
