"""Training: vocabulary, held-out accuracy, and a saved model that scores the same."""

from pyspark.sql import functions as F

from postsieve.operators.cleaning import with_preprocessed
from postsieve.operators.scoring import with_flag, with_score
from postsieve.plans import model_jobs
from postsieve.plans.common import Inputs
from postsieve.sources.model import LinearTextModel, TreeTextModel
from postsieve.sources.sinks import read_posts


def test_document_frequency_formula(spark):
    docs = spark.createDataFrame([("aa bb aa",), ("bb c",), ("",)], "preprocessed_text string")
    got = {r.term: (r.df, r.idf) for r in model_jobs.document_frequency(docs).collect()}
    import math
    assert got == {"aa": (1, math.log(4 / 2) + 1), "bb": (2, math.log(4 / 3) + 1)}


def test_fit_reaches_the_bar_and_reloads(spark, sf001, tmp_path):
    out = str(tmp_path / "model")
    rows = model_jobs.fit_model(spark, sf001, output=out)
    assert rows.where(F.col("term").isNull()).count() == 1
    report = spark.read.parquet(f"{out}/heldout").first()
    assert report.accuracy >= 0.90
    inputs = Inputs(spark, sf001)
    held = model_jobs.heldout_rows(inputs)
    a = with_score(held, LinearTextModel.from_table(rows)).select("post_id", "is_hate_speech")
    b = with_score(held, LinearTextModel.load(spark, f"{out}/model")).select("post_id", "is_hate_speech")
    assert a.exceptAll(b).count() == 0


def test_fixed_model_evaluation(spark, sf001):
    r = model_jobs.evaluate_model(spark, sf001).first()
    assert r.n == r.tp + r.fp + r.tn + r.fn > 0


def test_trees_flag_alike_when_reloaded_and_in_a_stream(spark, tiny, tmp_path):
    out, inputs = str(tmp_path / "trees"), Inputs(spark, tiny)
    flagged = model_jobs.train_tree_model(spark, tiny, output=out).collect()
    report = spark.read.parquet(f"{out}/heldout").first()
    labelled = [r for r in flagged if r.label is not None]
    agree = sum(r.is_hate_speech == (r.label == 1) for r in labelled)
    assert all(r.is_hate_speech is not None for r in flagged) and len(flagged) > len(labelled) == report.n
    assert report.accuracy == agree / report.n >= 0.9
    saved = TreeTextModel.load(f"{out}/model")
    again = with_flag(model_jobs.heldout_rows(inputs), saved).collect()
    assert {r.post_id: r.is_hate_speech for r in again}.items() <= {r.post_id: r.is_hate_speech for r in flagged}.items()
    batch = with_flag(with_preprocessed(inputs.good_records(), inputs.lexicons), saved).select("text", "is_hate_speech")
    stream = read_posts(spark, f"{out}/posts").select(
        "text", F.get_json_object("extras", "$.is_hate_speech").cast("boolean").alias("is_hate_speech"))
    assert stream.exceptAll(batch).count() == batch.exceptAll(stream).count() == 0 < stream.where("is_hate_speech").count()
    odd = spark.createDataFrame([("",), ("unheardof",), (None,)], "preprocessed_text string")
    assert [r.is_hate_speech is None for r in with_flag(odd, saved).collect()] == [False, False, True]
