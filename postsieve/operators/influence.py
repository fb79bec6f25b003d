"""How far posts spread over a network of accounts: PageRank on a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.operators.stored import store

DAMPING = 0.85
TOLERANCE = 1e-11


def account_influence(links: DataFrame) -> DataFrame:
    """PageRank of all accounts in ``links`` (``sender``, ``source``), where senders pass their influence on to sources.

    Repeated links count once; links of an account with itself and those with a
    null end count for nothing. Accounts that send nothing spread their
    influence over all accounts, so it always adds up to 1. Returns
    ``account``, ``n_senders`` and ``influence``. Steps are repeated until the
    influence that moves in one of them is below ``TOLERANCE``.
    """
    links = store(links.where("sender != source").distinct(), "links")
    ends = links.select(F.inline(F.array(
        F.struct(F.col("sender").alias("account"), F.lit(1).alias("sources"), F.lit(0).alias("senders")),
        F.struct(F.col("source").alias("account"), F.lit(0).alias("sources"), F.lit(1).alias("senders")))))
    accounts = store(ends.groupBy("account").agg(
        F.sum("sources").alias("n_sources"), F.sum("senders").alias("n_senders")), "linked-accounts")
    total = accounts.count()
    ranks = accounts.withColumns({"influence": F.lit(1 / max(total, 1)), "moved": F.lit(1.0)})
    while total:
        idle, moved = ranks.agg(F.sum(F.when(F.col("n_sources") == 0, F.col("influence")).otherwise(0.0)), F.sum("moved")).first()
        if moved < TOLERANCE:
            break
        shares = ranks.where("n_sources > 0").select(
            F.col("account").alias("sender"), (F.col("influence") / F.col("n_sources")).alias("share"))
        received = (links.join(shares, "sender").groupBy(F.col("source").alias("account"))
                    .agg(F.sum("share").alias("received")))
        new = (1 - DAMPING + DAMPING * idle) / total + DAMPING * F.coalesce("received", F.lit(0.0))
        ranks = store(ranks.join(received, "account", "left").select(
            "account", "n_sources", "n_senders", new.alias("influence"), F.abs(new - F.col("influence")).alias("moved")),
            "influence")
    return ranks.select("account", "n_senders", "influence")
