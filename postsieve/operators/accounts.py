"""Accounts that post the same texts, and the groups they form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.operators.components import connected_components
from postsieve.operators.stored import store

TEXT_SET = ["n_texts", "set_a", "set_b"]


def _linked_classes(texts: DataFrame) -> DataFrame:
    """Pairs (``a`` < ``b``) of accounts with two texts in common.

    ``texts`` has one row per account (``name``) and text, and with it the
    account's most common text (``top``). Two accounts that share two texts
    share one that is not the top text of either, because the top text comes
    last in one order for all. So top texts, which very many accounts may
    have posted, bring no pairs together; they only confirm pairs that have a
    single other text in common.
    """
    rare = texts.where("text != top")
    met = (rare.select("text", F.col("name").alias("a"), F.col("top").alias("top_a"))
           .join(rare.select("text", F.col("name").alias("b"), F.col("top").alias("top_b")), "text")
           .where("a < b").groupBy("a", "b", "top_a", "top_b").agg(F.count("*").alias("n")))
    met = store(met, "account-pairs")
    checks = met.where("n = 1").select("a", "b", F.inline(F.array(
        F.struct(F.col("b").alias("name"), F.col("top_a").alias("text")),
        F.struct(F.col("a").alias("name"), F.col("top_b").alias("text")))))
    confirmed = checks.join(texts, ["name", "text"], "left_semi").select("a", "b").distinct()
    return store(met.where("n > 1").select("a", "b").union(confirmed), "account-links")


def coordinated_accounts(posts: DataFrame) -> DataFrame:
    """Groups of accounts linked by at least two texts that both posted.

    ``posts`` has ``username`` and ``text``; rows without either, or with an
    empty text, count for nothing. Returns, for each account with a link,
    ``username``, ``group_name`` (the smallest name of all accounts reached
    over links), ``group_size`` and ``n_links``. Accounts with the same set of
    texts are compared as one, so a ring that posts in step costs no more
    than one account.
    """
    posted = (posts.where("username IS NOT NULL AND text != ''")
              .select("username", F.sha2("text", 256).alias("text")).distinct())
    # Small tables are stored before a join, so that Spark sees their size and can split a hot key on the other side.
    shared = store(posted.groupBy("text").agg(F.count("*").alias("n_accounts")).where("n_accounts > 1"), "shared-texts")
    posted = store(posted.join(shared, "text"), "shared-posts")
    accounts = posted.groupBy("username").agg(
        F.count("*").alias("n_texts"), F.bit_xor(F.xxhash64("text")).alias("set_a"),
        F.bit_xor(F.xxhash64(F.lit(1), "text")).alias("set_b"),
        F.max(F.struct("n_accounts", "text"))["text"].alias("top")).where("n_texts > 1")
    accounts = store(accounts, "accounts")
    classes = store(accounts.groupBy(*TEXT_SET).agg(F.min("username").alias("name"), F.count("*").alias("size"),
                                                    F.min("top").alias("top")), "account-classes")
    texts = store(posted.withColumnRenamed("username", "name").join(classes.select("name", "top"), "name")
                  .select("name", "text", "top"), "class-texts")
    links = _linked_classes(texts)

    ends = links.select(F.inline(F.array(F.struct(F.col("a").alias("name"), F.col("b").alias("other")),
                                         F.struct(F.col("b").alias("name"), F.col("a").alias("other")))))
    linked = (ends.join(classes.select(F.col("name").alias("other"), "size"), "other")
              .groupBy("name").agg(F.sum("size").alias("n_others")))
    roots = connected_components(links).withColumnRenamed("node", "name")
    grouped = store(classes.join(linked, "name", "left").join(roots, "name", "left").select(
        *TEXT_SET, "size", F.coalesce("root", "name").alias("group_name"),
        (F.col("size") - 1 + F.coalesce("n_others", F.lit(0))).alias("n_links")).where("n_links > 0"), "account-groups")
    sizes = store(grouped.groupBy("group_name").agg(F.sum("size").alias("group_size")), "group-sizes")
    return (accounts.join(grouped.join(sizes, "group_name"), TEXT_SET)
            .select("username", "group_name", "group_size", "n_links"))
