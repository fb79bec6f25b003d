"""Jobs for the people who label posts: what to label next, and which labels to look at again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsieve.operators import ingest as I
from postsieve.operators.cleaning import with_preprocessed
from postsieve.operators.scoring import score
from postsieve.operators.stored import store
from postsieve.plans.common import Inputs
from postsieve.plans.model_jobs import document_frequency, fit_linear_model
from postsieve.sources.model import LinearTextModel

FOLDS = 5


def pick_posts_to_label(spark: SparkSession, folder: str, size: int = 500) -> DataFrame:
    """The cleaned tweet texts that the model is least sure about and nobody has labelled.

    Per text: its ``rank``, the model's ``score``, an original ``text`` to show, and
    the number of tweets that say the same.
    """
    inputs = Inputs(spark, folder)
    inputs.load_lexicons_and_model()
    tweets = with_preprocessed(I.select_tweets(inputs.text_table("tweets")), inputs.lexicons, "renderedContent")
    tweets = store(tweets.where("preprocessed_text != ''").select("id", F.col("renderedContent").alias("text"), "preprocessed_text"),
                   "clean-tweets")
    labelled = with_preprocessed(inputs.text_table("labelled_posts").where("label IS NOT NULL"), inputs.lexicons)
    open_texts = tweets.select("preprocessed_text").distinct().join(labelled, "preprocessed_text", "left_anti")
    scored = open_texts.withColumn("score", score(F.col("preprocessed_text"), inputs.model))
    order = [F.round(F.abs("score"), 6), F.col("preprocessed_text")]
    chosen = store(scored.orderBy(*order).limit(size), "texts-to-label")
    said = tweets.join(F.broadcast(chosen), "preprocessed_text").groupBy("preprocessed_text", "score").agg(
        F.min("text").alias("text"), F.countDistinct("id").alias("n_tweets"))
    return said.select(F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).alias("rank"),
                       "preprocessed_text", "score", "text", "n_tweets")


def check_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every labelled post with the probability that it is hate speech, and whether its label is ``suspect``.

    Posts are dealt to folds by their cleaned text, and each fold is judged by a
    model that learned from the others. So neither a post nor its copies
    vouch for its label.
    """
    inputs = Inputs(spark, folder)
    posts = with_preprocessed(inputs.text_table("labelled_posts").where("label IS NOT NULL"), inputs.lexicons)
    posts = store(posts.select("post_id", "label", "preprocessed_text", F.pmod(F.xxhash64("preprocessed_text"), F.lit(FOLDS)).alias("fold")),
                  "labelled-folds")
    judged = []
    for fold in range(FOLDS):
        others = posts.where(F.col("fold") != fold)
        model = LinearTextModel.from_table(fit_linear_model(others, document_frequency(others), max_iter=50))
        judged.append(posts.where(F.col("fold") == fold).withColumn(
            "p_hate", 1 / (1 + F.exp(-score(F.col("preprocessed_text"), model)))))
    every = judged[0]
    for part in judged[1:]:
        every = every.unionByName(part)
    return every.select("post_id", "label", "p_hate", ((F.col("p_hate") >= 0.5) != (F.col("label") == 1)).alias("suspect"))
