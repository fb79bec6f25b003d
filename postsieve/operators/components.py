"""Connected components of a link table too large for one machine.

Union-find first shrinks each partition to one star per local component.
Then stars are joined across partitions: every node's neighbours move to the
smallest node it knows, until only stars around each component's smallest
node are left. The number of steps grows with the logarithm of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.operators.stored import store


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict = {}

    def find(x):
        root = x
        while parent.setdefault(root, root) != root:
            root = parent[root]
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    kind = None
    for rows in batches:
        kind = rows[0].type
        for a, b in zip(rows[0].to_pylist(), rows[1].to_pylist()):
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    if kind is not None:
        nodes = [x for x in parent if find(x) != x]
        yield pa.RecordBatch.from_arrays([pa.array(nodes, kind), pa.array([parent[x] for x in nodes], kind)],
                                         names=["node", "root"])


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """One step: nodes above each node, then those below it, are tied to the smallest neighbour."""
    both = edges.union(edges.select("root", "node"))
    lowest = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
    above = (both.where("root > node").join(lowest, "node")
             .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
    lowest = above.groupBy("node").agg(F.min("root").alias("least"))
    below = above.join(lowest, "node").where("root != least").select(F.col("root").alias("node"), "least")
    return below.union(lowest).distinct().toDF("node", "root")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all nodes but the roots.

    ``links`` has two columns of one type, whole numbers or strings; links
    from a node to itself and repeated ones change nothing.
    """
    kind = links.schema[0].dataType.simpleString()
    edges = store(links.mapInArrow(_local_stars, f"node {kind}, root {kind}").distinct(), "components")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        edges = store(_towards_smallest(edges), "components")
