"""The ranking on made-up documents: held-out accuracy, missing labels and odd texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from postsieve.llm.quality_ranking import CUT_SCORE, deal_panels, held_out, learn_quality, quality_score


def corpus(spark, n=400):
    draw = random.Random(5)
    rows = []
    for i in range(n):
        words = [draw.choice(["river", "Stone", "light", "over", "and", "the"]) for _ in range(draw.randrange(5, 200))]
        good = i % 4 > 0
        rows.append((i, " ".join(words) + "." if good else "!! ".join(words).upper(), int(good)))
    documents = spark.createDataFrame([r[:2] for r in rows] + [(-1, None), (-2, "")], "doc_id long, text string")
    return documents, spark.createDataFrame([r[::2] for r in rows] + [(-1, None)], "doc_id long, quality int")


def scores(documents, model):
    return {r.doc_id: r.s for r in documents.select("doc_id", quality_score(documents.text, model).alias("s")).collect()}


def test_held_out_accuracy(spark):
    documents, labels = corpus(spark)
    found = scores(documents, learn_quality(documents, labels))
    assert all(0 <= s <= 1 for s in found.values()) and found[-1] == found[-2]
    unseen = labels.where(held_out(labels.doc_id)).where("quality is not null").collect()
    right = [(found[r.doc_id] >= CUT_SCORE) == r.quality for r in unseen]
    assert len(right) > 50 and np.mean(right) > 0.97


def test_without_preferences_all_documents_count_as_good(spark):
    documents, labels = corpus(spark, 20)
    for given in (labels.where("quality = 1"), labels.limit(0)):
        assert min(scores(documents, learn_quality(documents, given)).values()) >= CUT_SCORE


def test_cut_leaves_the_share_of_all_bad_labels_below(spark):
    documents = spark.range(40_000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    labels = documents.select("doc_id", (F.crc32(F.reverse("text").cast("binary")) % 4 > 0).cast("int").alias("quality"))
    learned = labels.where(~held_out(labels.doc_id))
    low = F.avg((quality_score(F.col("text"), learn_quality(documents, labels)) < CUT_SCORE).cast("int"))
    found = documents.join(learned, "doc_id").select(low, F.avg(1 - F.col("quality"))).first()
    assert abs(found[0] - found[1]) < 1e-4


def test_every_panel_has_documents_of_both_kinds(spark):
    labelled = spark.range(5_000).selectExpr("id AS doc_id", "int(id > 2) AS label", "encode(string(id), 'UTF-8') AS features")
    panels = deal_panels(labelled, 4_997, 3).collect()
    assert len(panels) == 5 and sorted(int(x) for p in panels for x in p.good) == list(range(3, 5_000))
    assert all(sorted(map(int, p.bad)) == [0, 1, 2] for p in panels)
