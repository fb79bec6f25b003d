"""Model jobs: document frequencies, fitting, and held-out evaluation.

Training texts are cleaned with the same chain as the stream. The vocabulary
and smoothed idf come from one aggregation over distinct (document, term)
pairs; features are built with MLlib (term counts from the fixed vocabulary,
times idf, L2-normalized) and a logistic regression learns one weight per
term. The result is saved in table form (term, idf, weight, plus an
intercept row), which the scorer reads, so training and scoring agree. Boosted
trees learn from the same features and are saved as a pipeline.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.functions.text import model_tokens
from postsieve.operators.cleaning import with_preprocessed
from postsieve.operators.scoring import with_flag, with_score
from postsieve.plans.common import Inputs
from postsieve.schemas import MODEL_TERMS
from postsieve.session import job_folder
from postsieve.sources.model import LinearTextModel, TreeTextModel, save_model
from postsieve.sources.tables import stream_table
from postsieve.streaming.stages import start_fused

HOLDOUT_MOD = 5


def _labelled(inputs: Inputs) -> DataFrame:
    return inputs.text_table("labelled_posts").where(F.col("label").isNotNull())


def training_rows(inputs: Inputs) -> DataFrame:
    rows = _labelled(inputs).where(F.col("post_id") % HOLDOUT_MOD != 0)
    return with_preprocessed(rows, inputs.lexicons)


def heldout_rows(inputs: Inputs) -> DataFrame:
    rows = _labelled(inputs).where(F.col("post_id") % HOLDOUT_MOD == 0)
    return with_preprocessed(rows, inputs.lexicons)


def document_frequency(docs: DataFrame, text_col: str = "preprocessed_text") -> DataFrame:
    """term, df, idf = ln((1 + n) / (1 + df)) + 1 over the documents of ``docs``."""
    n = docs.count()
    terms = docs.select(F.explode(F.array_distinct(model_tokens(F.col(text_col)))).alias("term"))
    df = terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return df.withColumn("idf", F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("df"))) + 1.0)


def term_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Document frequency and smoothed idf of every cleaned term of the training posts."""
    return document_frequency(training_rows(Inputs(spark, folder)))


def tfidf_features(vocabulary: DataFrame) -> PipelineModel:
    """From ``_tokens`` to L2-normalized TF-IDF ``_features``, for terms with their ``idf`` in order of the terms.

    The terms are held in memory, as the fitted model is when it scores. They
    come from posts labelled by hand.
    """
    rows = vocabulary.orderBy("term").collect()
    counts = CountVectorizerModel.from_vocabulary([r["term"] for r in rows], inputCol="_tokens", outputCol="_counts")
    weighted = ElementwiseProduct(scalingVec=Vectors.dense([r["idf"] for r in rows]), inputCol="_counts", outputCol="_tfidf")
    return PipelineModel([counts, weighted, Normalizer(p=2.0, inputCol="_tfidf", outputCol="_features")])


def fit_tree_model(train: DataFrame, vocabulary: DataFrame, trees: int = 20, depth: int = 5,
                   step: float = 0.3) -> TreeTextModel:
    """Boost decision trees on the TF-IDF values of ``preprocessed_text`` for ``label`` 0 or 1."""
    features = tfidf_features(vocabulary)
    examples = features.transform(train.select(model_tokens(F.col("preprocessed_text")).alias("_tokens"),
                                               F.col("label").cast("double").alias("label"))).select("_features", "label")
    boosting = GBTClassifier(featuresCol="_features", labelCol="label", predictionCol="_prediction", maxIter=trees,
                             maxDepth=depth, stepSize=step, seed=0)
    boosting.setRawPredictionCol("_raw").setProbabilityCol("_probability")
    return TreeTextModel(PipelineModel([*features.stages, boosting.fit(examples)]))


def fit_linear_model(train: DataFrame, vocabulary: DataFrame, reg_param: float = 1e-4,
                     max_iter: int = 200) -> DataFrame:
    """Fit a logistic regression on L2-normalized TF-IDF features; return the model table."""
    features = tfidf_features(vocabulary)
    examples = features.transform(train.select(model_tokens(F.col("preprocessed_text")).alias("_tokens"),
                                               F.col("label").cast("double").alias("label"))).select("_features", "label")
    regression = LogisticRegression(featuresCol="_features", regParam=reg_param, elasticNetParam=0.0, maxIter=max_iter,
                                    standardization=False, fitIntercept=True)
    fitted = regression.fit(examples)
    counts, weighted, _ = features.stages
    rows = list(zip(counts.vocabulary, weighted.getScalingVec().toArray().tolist(), fitted.coefficients.toArray().tolist()))
    return train.sparkSession.createDataFrame([*rows, (None, None, float(fitted.intercept))], MODEL_TERMS)


def confusion(scored: DataFrame) -> DataFrame:
    """n, tp, fp, tn, fn, precision, recall and accuracy of ``is_hate_speech`` against ``label``."""
    pred, pos = F.col("is_hate_speech"), F.col("label") == 1
    c = scored.agg(F.count(F.lit(1)).alias("n"),
                   F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
                   F.count_if(~pred & ~pos).alias("tn"), F.count_if(~pred & pos).alias("fn"))

    def ratio(a, b):
        return F.when(b != 0, a / b)

    return c.select("n", "tp", "fp", "tn", "fn",
                    ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                    ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
                    ratio(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"))


def evaluate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out precision, recall and accuracy of the fixed model on the labelled posts."""
    inputs = Inputs(spark, folder)
    inputs.load_lexicons_and_model()
    return confusion(with_score(heldout_rows(inputs), inputs.model))


def fit_model(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Train the TF-IDF linear model on four fifths of the labelled posts; save and return it.

    The held-out fifth is scored with the saved model and its confusion
    counts, precision and recall are written beside it (``<output>/heldout``).
    """
    inputs = Inputs(spark, folder)
    output = output or job_folder(spark, "fitted-model")
    train = training_rows(inputs).cache()
    model_rows = fit_linear_model(train, document_frequency(train))
    save_model(model_rows, f"{output}/model")
    train.unpersist()
    saved = LinearTextModel.load(spark, f"{output}/model")
    report = confusion(with_score(heldout_rows(inputs), saved))
    report.write.mode("errorifexists").parquet(f"{output}/heldout")
    return spark.read.schema(MODEL_TERMS).parquet(f"{output}/model")


def train_tree_model(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Train boosted trees on four fifths of the labelled posts, and flag the others and the raw topic with them.

    Both are flagged by the model as a later job would load it from
    ``<output>/model``. Precision and recall on the held-out fifth are written
    to ``<output>/heldout``, the flagged topic to the post table ``<output>/posts``.
    Returns ``post_id``, ``label`` and ``is_hate_speech`` of the held-out posts,
    those without a label included.
    """
    inputs, output = Inputs(spark, folder), output or job_folder(spark, "tree-model")
    train = training_rows(inputs).cache()
    fit_tree_model(train, document_frequency(train)).save(f"{output}/model")
    train.unpersist()
    saved = TreeTextModel.load(f"{output}/model")
    heldout = inputs.text_table("labelled_posts").where(F.col("post_id") % HOLDOUT_MOD == 0)
    flagged = with_flag(with_preprocessed(heldout, inputs.lexicons), saved).select("post_id", "label", "is_hate_speech")
    confusion(flagged.where("label IS NOT NULL")).write.mode("errorifexists").parquet(f"{output}/heldout")
    start_fused(stream_table(spark, folder, "raw_messages"), inputs.lexicons, saved, f"{output}/posts",
                f"{output}/checkpoints").awaitTermination()
    return flagged
