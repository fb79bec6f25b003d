"""Overlaps against a comparison of every item at every place."""

import random
import re

import numpy as np

from postsieve.llm import contamination
from postsieve.llm.contamination import benchmark_overlaps, without_benchmark_items


def words(text):
    return re.sub(r"[!-/:-@\[-`{-~]", "", text or "").lower().split()


def expected(documents, items):
    found = set()
    for doc_id, text in documents:
        have = words(text)
        for item_id, item in items:
            want = words(item)
            if len(want) < 5:
                continue
            equal = max((sum(0 <= s + k < len(have) and have[s + k] == w for k, w in enumerate(want))
                         for s in range(-len(want), len(have))), default=0)
            if 100 * equal >= 80 * len(want):
                found.add((doc_id, item_id, len(want), equal))
    return found


def expected_quotes(documents, items):
    """Pairs where four fifths of a stretch of the item stand in place, and these are 13 words or more."""
    found = set()
    for doc_id, text in documents:
        have = np.array(words(text) or [""])
        for item_id, item in items:
            want = np.array(words(item) or [""])
            for start in range(-len(want), len(have)):
                at = np.arange(len(want)) + start
                equal = (have[at.clip(0, len(have) - 1)] == want) & (at >= 0) & (at < len(have))
                total = np.append(0, equal.cumsum())
                if total[-1] >= 13 and any((total[n:] - total[:-n] >= max(13, 0.8 * n)).any() for n in range(13, len(want) + 1)):
                    found.add((doc_id, item_id))
    return found


def made_up_tables():
    """Documents with items planted whole, with replaced words, cut short, or not at all."""
    draw = random.Random(3)
    text = lambda n: [f"w{draw.randrange(60)}" for _ in range(n)]
    items = [(f"item{k}", " ".join(text(n))) for k, n in enumerate([3, 7, 8, 12, 15, 20, 40, 59])]
    items += [("none", None), ("empty", ""), ("copy", items[4][1])]
    documents = [(0, None), (1, ""), (2, "a b")]
    for _, item in items[:8]:
        for replaced in (0, 10, 20, 30):
            passage = item.upper().split()
            for at in draw.sample(range(len(passage)), len(passage) * replaced // 100):
                passage[at] = "other"
            around = text(30)
            documents.append((len(documents), " ".join(around[:9]) + "\n" + ", ".join(passage) + ". " + " ".join(around)))
        documents.append((len(documents), " ".join(item.split()[len(item.split()) // 6:])))
        documents.append((len(documents), item + " " + " ".join(text(5)) + " " + item))
    return documents, items


def test_finds_what_a_full_comparison_finds(spark, monkeypatch):
    documents, items = made_up_tables()
    docs = spark.createDataFrame(documents, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block in (4_000_000, 300):
        monkeypatch.setattr(contamination, "BLOCK_BYTES", block)
        rows = benchmark_overlaps(docs, benchmark).collect()
        got = {(r.doc_id, r.item_id, r.item_words, r.equal_words) for r in rows}
        whole = expected(documents, items)
        assert whole <= got and len(rows) == len(got)
        assert {g[:2] for g in got} == {w[:2] for w in whole} | expected_quotes(documents, items)
        clean = {r.doc_id for r in without_benchmark_items(docs, benchmark).collect()}
        assert clean == {d for d, _ in documents} - {d for d, *_ in got}


def test_edited_and_partly_quoted_items(spark):
    item = [f"w{k}" for k in range(59)]
    around = [f"x{k}" for k in range(40)]
    short = item[:12]
    quotes = [item[7:52], item[:30] + ["new"] + item[30:], item[:30] + item[31:], item[:12] + ["new"] + item[12:24],
              short[:6] + ["new"] + short[6:], item[20:32], item[::2]]
    docs = spark.createDataFrame([(k, " ".join(around + q + around)) for k, q in enumerate(quotes)], "doc_id long, text string")
    benchmark = spark.createDataFrame([("long", " ".join(item)), ("short", " ".join(short))], "item_id string, text string")
    got = {(r.doc_id, r.item_id): r.equal_words for r in benchmark_overlaps(docs, benchmark).collect()}
    assert got == {(0, "long"): 45, (1, "long"): 59, (2, "long"): 58, (3, "long"): 24, (1, "short"): 12, (2, "short"): 12,
                   (3, "short"): 12, (4, "short"): 12}
    assert {r.doc_id for r in without_benchmark_items(docs, benchmark).collect()} == {5, 6}


def test_items_without_spaces(spark):
    items = ["水在标准大气压下的沸点是多少摄氏度", "พืชใช้แสงอาทิตย์สร้างอาหาร", "富士山の高さは何メートルですか"]
    other = "昨天下午我们一起去公园散步,天气非常好。Après-midi café."
    docs = [*(other + item + other for item in items), other, items[0].replace("标准", "正常"), items[0][:6] + other]
    overlaps = benchmark_overlaps(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                                  spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.item_words - r.equal_words) for r in overlaps.collect()} == {
        (0, 0, 0), (1, 1, 0), (2, 2, 0), (4, 0, 2)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", "x")], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert [tuple(r) for r in benchmark_overlaps(docs, benchmark).collect()] == [(1, 1, 0, 6, 6)]
    assert benchmark_overlaps(docs, benchmark.limit(0)).collect() == []
    assert benchmark_overlaps(docs.limit(0), benchmark).collect() == []
    assert without_benchmark_items(docs, benchmark.limit(0)).columns == docs.columns
