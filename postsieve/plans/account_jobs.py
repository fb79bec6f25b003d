"""Jobs over landed tweets that look for rings, spreaders, their targets and their vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.functions.text import MENTION_PATTERN, lowercase, mentions, model_tokens
from postsieve.operators import accounts
from postsieve.operators.cleaning import preprocess, with_preprocessed
from postsieve.operators.influence import account_influence
from postsieve.operators.ingest import select_tweets
from postsieve.operators.scoring import with_score
from postsieve.operators.stored import store
from postsieve.plans.common import Inputs


def coordinated_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of accounts that keep posting the same texts (see ``operators.accounts``)."""
    tweets = select_tweets(Inputs(spark, folder).table("tweets"))
    return accounts.coordinated_accounts(tweets.select("username", F.col("renderedContent").alias("text")))


def targeted_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Per mentioned handle: tweets, hateful tweets, and the number of accounts that sent those.

    Handles are in lower case; those inside links and hashtags do not count.
    """
    inputs = Inputs(spark, folder)
    inputs.load_lexicons_and_model()
    tweets = select_tweets(inputs.text_table("tweets")).withColumn(
        "handles", F.array_distinct(mentions("renderedContent"))).where(F.size("handles") > 0)
    scored = with_score(with_preprocessed(tweets, inputs.lexicons, "renderedContent"), inputs.model)
    flagged = F.col("is_hate_speech")
    return (scored.select(F.explode("handles").alias("handle"), "id", "username", "is_hate_speech")
            .groupBy("handle").agg(F.count_distinct("id").alias("n_tweets"),
                                   F.count_distinct(F.when(flagged, F.col("id"))).alias("n_flagged"),
                                   F.count_distinct(F.when(flagged, F.col("username"))).alias("n_senders")))


def hate_spreaders(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts by how far their hateful tweets spread, directly and through accounts that are retweeted themselves.

    A retweet names its source in ``RT @source``; only the first one counts.
    Returns each account's name in lower case, how many accounts retweeted it,
    and its ``influence`` (see ``operators.influence``).
    """
    inputs = Inputs(spark, folder)
    inputs.load_lexicons_and_model()
    source = F.regexp_extract("renderedContent", f"RT ({MENTION_PATTERN})", 1)
    retweets = inputs.text_table("tweets").where("lang = 'id' AND is_retweet").where(source != "").select(
        lowercase("username").alias("sender"), lowercase(F.substring(source, 2, 2**31 - 1)).alias("source"), "renderedContent")
    scored = with_score(with_preprocessed(retweets, inputs.lexicons, "renderedContent"), inputs.model)
    return account_influence(scored.where("is_hate_speech").select("sender", "source"))


def suggest_model_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Words unknown to the model, with how much more often they stand in hateful tweets than others.

    Each different cleaned text counts once. ``lift`` is the flagged share of
    the texts with the term over the flagged share of all texts; it is null
    if no text is flagged.
    """
    inputs = Inputs(spark, folder)
    inputs.load_lexicons_and_model()
    tweets = select_tweets(inputs.text_table("tweets"))
    texts = (tweets.select(preprocess(F.col("renderedContent"), inputs.lexicons).alias("preprocessed_text"))
             .where("preprocessed_text != ''").distinct())
    texts = store(with_score(texts, inputs.model), "distinct-texts")
    share = texts.agg(F.count_if("is_hate_speech") / F.nullif(F.count("*"), F.lit(0))).first()[0]
    known = inputs.table("model_terms").where("term IS NOT NULL").select("term").distinct()
    terms = (texts.select(F.explode(F.array_distinct(model_tokens("preprocessed_text"))).alias("term"), "is_hate_speech")
             .groupBy("term").agg(F.count("*").alias("n_texts"), F.count_if("is_hate_speech").alias("n_flagged"))
             .join(known, "term", "left_anti"))
    return terms.withColumn("lift", F.col("n_flagged") / F.col("n_texts") / F.lit(share or None).cast("double"))
