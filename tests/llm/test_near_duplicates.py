"""Groups against a comparison of all pairs."""

import random

import numpy as np
import pytest

from postsieve.llm import near_duplicates
from postsieve.operators.components import connected_components
from postsieve.llm.near_duplicates import Similarity, keep_one_per_group, near_duplicate_groups, super_min_hash
from postsieve.llm.words import mix


def shingle_set(text, size):
    words = bytes(text or "", "utf-8").lower().split()
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size, 0) + 1)} if words else set()


def expected_groups(rows, size):
    sets = {i: shingle_set(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def find(x):
        return x if root[x] == x else find(root[x])

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def made_up_corpus(seed):
    """Families of texts that differ in a few words, chains of edits, copies, and odd rows."""
    draw = random.Random(seed)
    rows = [None, "", " \n\t", "One", "one", "ONE two", "one two", "É é", "é é", "a\x0bb", "a b"]
    for _ in range(8):
        text = [f"w{draw.randrange(500)}" for _ in range(draw.choice([5, 30, 120]))]
        for _ in range(draw.choice([2, 5, 25])):
            rows.append(" ".join(text))
            changed = text if draw.random() < 0.5 else list(text)
            for _ in range(max(1, len(text) // 25)):
                changed[draw.randrange(len(text))] = f"w{draw.randrange(500)}"
            rows.append(" ".join(changed))
    ids = draw.sample(range(10_000), len(rows))
    return list(zip(ids, rows))


@pytest.mark.parametrize("size", [2, 5])
def test_same_groups_as_all_pairs(spark, size, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 7)
    rows = made_up_corpus(size)
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicate_groups(documents, Similarity(shingle_words=size)).collect()}
    assert got == expected_groups(rows, size)


def test_links_to_edges_of_a_family_are_found(spark):
    """Copies with many edits, some of which only resemble a copy that shares its edits."""
    draw = random.Random(9)
    original = [f"w{i}" for i in range(200)]
    rows = [(500, " ".join(original))]
    for k in range(60):
        copy = list(original)
        for at in draw.sample(range(200), draw.choice([4, 9, 13])):
            copy[at] = f"x{k}-{at}"
        rows.append((k, " ".join(copy)))
        for at in draw.sample(range(200), 5):
            copy[at] = f"y{k}-{at}"
        rows.append((1000 + k, " ".join(copy)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicate_groups(documents, Similarity(shingle_words=2)).collect()}
    assert got == expected_groups(rows, 2)


def test_keep_one_keeps_columns(spark):
    documents = spark.createDataFrame(
        [(3, "a b c d e f", 1), (1, "A b c d e f", 2), (1, "A b c d e f", 2), (7, None, 3), (8, "", 4)],
        "doc_id int, text string, component_id long")
    assert sorted(map(tuple, keep_one_per_group(documents).collect())) == [
        (1, "A b c d e f", 2), (7, None, 3), (8, "", 4)]
    assert keep_one_per_group(documents.limit(0)).count() == 0


def test_keep_one_with_null_and_repeated_ids(spark):
    rows = [(None, "a b c d e f", 1), (None, "g h i j k l", 2), (5, "A b c d e f", 3), (6, "m n o p q r", 4),
            (6, "s t u v w x", 5), (None, None, 6), (None, None, 7), (None, " ", 8), (None, "G h i j k l", 9)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, number int")
    kept = {r.number for r in keep_one_per_group(documents).collect()}
    assert kept in ({2, 3, 4, 5, 6, 7, 8}, {9, 3, 4, 5, 6, 7, 8})


@pytest.mark.parametrize("size", [3, 50, 3000])
def test_signatures_estimate_similarity(size):
    elements = mix(np.arange(2 * size, dtype=np.uint64))
    slots = np.array([super_min_hash(elements[a:a + size], 240) for a in (0, size // 3)])
    exact = (size - size // 3) / (size + size // 3)
    assert abs((slots[0] == slots[1]).mean() - exact) < 0.15
    assert slots.max() < 240 << 32


def test_components_of_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 90), (90, 80), (80, 100), (5, 5), (200, 200), (100, 90)]
    frame = spark.createDataFrame(links, "a long, b long").repartition(7)
    got = {r.node: r.root for r in connected_components(frame).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 90: 80, 100: 80}
    assert connected_components(frame.limit(0)).count() == 0
