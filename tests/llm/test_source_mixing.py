"""Words taken from each source, against targets worked out one step at a time."""

import random
from collections import Counter, defaultdict

import pytest

from postsieve.llm import source_mixing
from postsieve.llm.source_mixing import alternating_weights, apportion, mix_sources

DOCUMENT = "doc_id long, source string, text string, size string"


def expected_targets(sizes, weights, share):
    """Give out the words in small steps, and stop at each source that is full."""
    target, left = dict.fromkeys(sizes, 0.0), sum(sizes.values()) * share
    while left > 1e-6:
        free = [s for s in sizes if target[s] < 2 * sizes[s] - 1e-9]
        step = min([left / sum(weights[s] for s in free)] + [(2 * sizes[s] - target[s]) / weights[s] for s in free])
        for s in free:
            target[s] += weights[s] * step
        left -= step * sum(weights[s] for s in free)
    return target


def made_up_documents(spark):
    draw = random.Random(5)
    rows = [(i, draw.choice(["b", "b", "b", "b", "a", "é", "Z", None]), " ".join(["w"] * draw.randrange(400)), "x")
            for i in range(300)]
    rows += [(300, "a", None, "x"), (301, "b", "", "x"), (302, "b", " \n\t\x0b", "x"), (303, "b", "w w " * 9000, "x"),
             (None, "b", "w w", "x"), (304, "empty", "", "x"), (7, "Z", "w w w", "x"), (7, "Z", "w w w", "x")]
    return spark.createDataFrame(rows, DOCUMENT), rows


def test_sources_come_near_their_targets(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "SHARD_DOCUMENTS", 40)
    documents, rows = made_up_documents(spark)
    sizes = defaultdict(int)
    for _, source, text, _ in rows:
        sizes[source] += len((text or "").replace(" ", "_").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target = expected_targets(sizes, weights, 1.5)
    mixed = mix_sources(documents, alternating_weights(documents)).collect()
    assert Counter(r.doc_id for r in mixed) == Counter(r[0] for r in rows)
    taken = Counter()
    for r in mixed:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 0.005 * target[s] + 10 for s in sizes)
    assert sorted(map(str, mixed)) == sorted(map(str, mix_sources(documents.repartition(3), alternating_weights(documents)).collect()))


def test_no_documents(spark):
    documents = spark.createDataFrame([], DOCUMENT)
    assert mix_sources(documents, alternating_weights(documents)).count() == 0


def test_seats_go_to_the_highest_quotients(spark):
    draw = random.Random(3)
    rows = [(group, name, draw.choice([0, 1, 5, 5, 70, 2000]) + draw.randrange(3), seats)
            for group, seats in ((0, 1), (1, 7), (2, 400), (3, 0)) for name in range(draw.randrange(2, 9))]
    got = {(r.g, r.name): r.quota for r in apportion(spark.createDataFrame(rows, "g int, name int, votes long, seats long"),
                                                    "votes", "seats", ["g"]).collect()}
    for group in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == group and r[2]]
        won = Counter()
        for _ in range(mine[0][3]):
            won[max(mine, key=lambda r: (r[2] / (2 * won[r[1]] + 1), -r[1], ))[1]] += 1
        assert sum(won.values()) == sum(got[group, r[1]] for r in mine)
        # Equal quotients may go to either.
        assert sorted((r[2], won[r[1]]) for r in mine) == sorted((r[2], got[group, r[1]]) for r in mine)
