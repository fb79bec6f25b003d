"""How many words a training mix takes from every document, so that its sources come near their weights.

A mix is made of blocks of equally many words. Sources get their blocks by
Sainte-Laguë apportionment: the next block always goes to the source with the
highest quotient of target / (2 * blocks so far + 1). In the same way each
source deals its blocks to its shards, groups of some ten thousand documents. A
shard lays its documents end to end in an order that the seed fixes, and its
quota of blocks is read from that row of words, from the start again where it
ends. So a document is repeated only once all others of its shard are taken,
and at most two documents of a shard are cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postsieve.operators.stored import store

WORD = r"[^\x20\x09-\x0D]+"
SHARD_DOCUMENTS = 10_000
BLOCK_WORDS = 1024
LEAST_BLOCKS = 1000


def apportion(voters: DataFrame, votes: str, seats: str, within: list[str]) -> DataFrame:
    """Add ``quota``: how many of its group's ``seats`` a row gets for its ``votes`` under Sainte-Laguë.

    Rounding all votes to seats at a slightly low rate gives seats that are
    safe, and at a slightly high rate all that may follow. Only those between
    are ranked by their quotients, about two for each row of a group.
    """
    group = Window.partitionBy(*within)
    half, rate = F.count("*").over(group) / 2, F.col(votes) / F.sum(votes).over(group)

    def rounded(total: Column) -> Column:
        return F.greatest(F.coalesce(F.floor(rate * total + 0.5), F.lit(0)), F.lit(0))

    bounds = voters.where(F.col(votes) > 0).withColumn("_safe", rounded(F.col(seats) - half)).withColumn(
        "_most", F.greatest(rounded(F.col(seats) + half), "_safe"))
    open_seats = bounds.withColumn("_open", F.col(seats) - F.sum("_safe").over(group))
    # The first number of each row stands for its safe seats and is no candidate itself.
    numbered = open_seats.withColumn("_seat", F.explode(F.sequence("_safe", "_most")))
    quotient = F.when(F.col("_seat") > F.col("_safe"), F.col(votes) / (2 * F.col("_seat") - 1))
    place = F.row_number().over(group.orderBy(quotient.desc_nulls_last(), *voters.columns))
    won = numbered.withColumn("_place", place).where((F.col("_seat") == F.col("_safe")) | (F.col("_place") <= F.col("_open")))
    return won.groupBy(*voters.columns).agg(F.max("_seat").alias("quota"))


def source_targets(sources: DataFrame, share: float, most_repeats: float) -> DataFrame:
    """Add ``target`` to ``source_size`` and ``weight``: each source's words in a mix of ``share`` times all words.

    No target is above ``most_repeats`` times its source; what is over goes to
    the others by weight. Sources are sorted by how soon they are full, so one
    pass finds the level up to which all others fill.
    """
    limit = F.col("source_size") * most_repeats
    soonest = Window.partitionBy(F.lit(0)).orderBy(limit / F.col("weight"), "source")
    everything = Window.partitionBy(F.lit(0))
    left = (F.sum("source_size").over(everything) * share
            - F.coalesce(F.sum(limit).over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    weight_left = F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    level = sources.where("weight > 0").withColumn("_level", left / weight_left)
    return level.withColumn("target", F.least(limit, F.col("weight") * F.max("_level").over(everything))).drop("_level")


def mix_sources(documents: DataFrame, weights: DataFrame, share: float = 1.5, most_repeats: int = 2,
                block_words: int | None = None, seed: int = 0) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` for every row of ``documents``.

    ``documents`` has ``doc_id``, ``source`` and ``text``, ``weights`` one row
    for each ``source`` with its ``weight``. ``size`` counts the words of the
    text (null or empty: 0), ``taken`` those that the mix takes, repeats
    included. A null source is a source like any other; one without a weight
    gives nothing. Rows that are equal in id, source and size may swap their
    results. Without ``block_words``, a block has 1,024 words, or fewer if the
    smallest target would else hold under a thousand blocks.
    """
    sizes = store(documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                                   .cast("long").alias("size")), "document-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_documents"))
    weighed = totals.alias("t").join(weights.alias("w"), F.col("t.source").eqNullSafe(F.col("w.source"))).select(
        "t.*", F.col("weight").cast("double").alias("weight"))
    everything = Window.partitionBy(F.lit(0))
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(everything)
    block = F.lit(block_words) if block_words else F.greatest(
        F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(smallest / LEAST_BLOCKS)))
    targets = (source_targets(weighed, share, most_repeats)
               .withColumn("_block", F.coalesce(block, F.lit(1)).cast("long"))
               .withColumn("_seats", F.floor(F.sum("target").over(everything) / F.col("_block"))))
    sources = store(apportion(targets, "target", "_seats", ["_seats"]).withColumnRenamed("quota", "_source_quota"),
                    "source-quotas")

    order = F.xxhash64(F.lit(seed), "doc_id")
    found = sizes.alias("d").join(totals.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))).join(
        sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")), "left")
    dealt = found.select(
        "d.*", "t.source_size", F.coalesce("target", F.lit(0.0)).alias("target"), "_source_quota", "_block",
        F.pmod(order, F.ceil(F.col("t._documents") / SHARD_DOCUMENTS)).alias("_shard"), order.alias("_order"))
    shards = dealt.groupBy("source", "_shard", "_source_quota", "_block").agg(F.sum("size").alias("_words"))
    quotas = apportion(shards.where("_source_quota > 0"), "_words", "_source_quota", ["source"])
    row = Window.partitionBy("d.source", "d._shard").orderBy("_order", "doc_id", "size")
    placed = dealt.alias("d").join(
        quotas.alias("q"), F.col("d.source").eqNullSafe(F.col("q.source")) & (F.col("d._shard") == F.col("q._shard")), "left"
    ).select("d.*", "q._words", "q.quota", F.sum("size").over(row.rowsBetween(Window.unboundedPreceding, 0)).alias("_end"))
    wanted = F.least("quota", F.floor(F.col("_words") * most_repeats / F.col("_block"))) * F.col("_block")
    rest = F.least("_end", wanted % F.col("_words")) - (F.col("_end") - F.col("size"))
    taken = F.floor(wanted / F.col("_words")) * F.col("size") + F.greatest(rest, F.lit(0))
    return placed.select("doc_id", "source", "size", "source_size", "target",
                         F.coalesce(taken, F.lit(0)).cast("long").alias("taken"))


def alternating_weights(documents: DataFrame, weights: tuple = (5, 2, 1)) -> DataFrame:
    """Give the sources, by code point and null last, the ``weights`` in turn."""
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) - 1
    return documents.select("source").distinct().select(
        "source", F.get(F.array(*map(F.lit, weights)), place % len(weights)).alias("weight"))


def mix_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Mix all documents: sources weigh 5, 2, 1 in turn, and the mix has one and a half times their words."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return mix_sources(documents, alternating_weights(documents)).drop("source")
