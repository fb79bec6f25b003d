"""Exact percentiles that stay distributed when one group holds most rows.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so a group with a third of all rows lands in one task.
Here the values are first counted per (group, value) with map-side partial
aggregation, the histogram is range-partitioned on (group, value) so a large
group spans many tasks, each task numbers its rows, and a small table of
per-partition totals turns local positions into global ranks. Only the rows
at the wanted ranks are joined back. The result equals ``percentile``:
linear interpolation at position ``p * (m - 1)`` of the ``m`` non-null
values in ascending order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsieve.session import shared_folder


def exact_percentiles(df: DataFrame, group: list[str], value: str, ps: list[float],
                      prefix: str) -> DataFrame:
    """Per group: ``<prefix>_p<100p>`` for each p; null when the group has no value."""
    vals = df.where(F.col(value).isNotNull()).select(*group, F.col(value).alias("_v"))
    gkey = F.struct(*[F.col(g) for g in group]).alias("_g") if group else F.lit(0).alias("_g")
    hist = vals.groupBy(gkey, "_v").agg(F.count(F.lit(1)).alias("_c"))
    slots = df.sparkSession.sparkContext.defaultParallelism
    # The range partition of each histogram row must be the same in every
    # branch below (local ranks, per-partition totals); a recomputation could
    # sample other range bounds. The assignment is therefore written once to
    # the shared checkpoint folder, which also cuts the lineage.
    shared_folder(df.sparkSession)
    ordered = (hist.repartitionByRange(max(slots, 1), "_g", "_v")
               .withColumn("_part", F.spark_partition_id())
               .checkpoint(eager=True))
    w_local = Window.partitionBy("_part", "_g").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    local = ordered.withColumn("_upto", F.sum("_c").over(w_local))
    totals = ordered.groupBy("_g", "_part").agg(F.sum("_c").alias("_n"))
    w_parts = Window.partitionBy("_g").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (totals.withColumn("_before", F.coalesce(F.sum("_n").over(w_parts), F.lit(0)))
               .withColumn("_m", F.sum("_n").over(Window.partitionBy("_g"))))
    bounds = offsets.select("_g", "_part", "_before", "_n", "_m")
    ranked = (local.join(bounds, ["_g", "_part"])
              .select("_g", "_part", "_v", (F.col("_before") + F.col("_upto") - F.col("_c")).alias("_lo"),
                      (F.col("_before") + F.col("_upto")).alias("_hi")))
    # 0-based ranks needed: floor(p*(m-1)) and the one after it, located in
    # their range partition through the small per-partition table.
    groups = bounds.select("_g", "_m").distinct()
    wanted = groups.select("_g", "_m", F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), (F.lit(p) * (F.col("_m") - 1)).alias("pos")) for i, p in enumerate(ps)]))
        .alias("w")).select("_g", "_m", "w.i", "w.pos", F.floor("w.pos").cast("long").alias("k"))
    need = wanted.select("_g", "i", "pos", "k",
                         F.explode(F.array(F.col("k"), F.least(F.col("k") + 1, F.col("_m") - 1))).alias("r"))
    located = (need.join(bounds.select("_g", "_part", "_before", "_n"), "_g")
               .where((F.col("r") >= F.col("_before")) & (F.col("r") < F.col("_before") + F.col("_n")))
               .select("_g", "_part", "i", "pos", "k", "r"))
    hit = (located.join(ranked, ["_g", "_part"])
           .where((F.col("r") >= F.col("_lo")) & (F.col("r") < F.col("_hi")))
           .select("_g", "i", "pos", "k", "r", "_v"))
    pieces = hit.groupBy("_g", "i").agg(
        F.max("pos").alias("pos"), F.max("k").alias("k"),
        F.min("_v").alias("lo_v"), F.max("_v").alias("hi_v"))
    interp = F.col("lo_v") + (F.col("pos") - F.col("k")) * (F.col("hi_v") - F.col("lo_v"))
    wide = pieces.groupBy("_g").agg(*[F.max(F.when(F.col("i") == i, interp)).alias(f"{prefix}_p{int(round(p * 100))}")
                                      for i, p in enumerate(ps)])
    all_groups = df.select(gkey).distinct()
    out = all_groups.join(wide, "_g", "left")
    if group:
        out = out.select(*[F.col("_g." + g).alias(g) for g in group], *[c for c in wide.columns if c != "_g"])
    return out
