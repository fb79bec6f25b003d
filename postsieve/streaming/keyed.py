"""Topics in folders whose messages keep their order by key.

A message goes to the partition that its key names, and gets the next offset
there. The next offset of each partition is kept in the query's state, so a
restart goes on counting, and rows and offsets are committed together. A broker
does the same by itself for messages that carry a key.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from tempfile import TemporaryFile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

PARTITIONS = 20
BATCH_ROWS = 2_000


def _append(log: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Number the rows in order. Only their times and ids stay in memory; the rows wait in a temporary file."""
    start = state.get[0] if state.exists else 0
    with TemporaryFile() as waiting:
        arrivals = []
        for batch in batches:
            arrivals.append(batch[["at", "msg_id"]].copy())
            pickle.dump(batch.drop(columns="at"), waiting)
        order = pd.concat(arrivals, ignore_index=True).sort_values(["at", "msg_id"]).index
        offsets = np.empty(len(order), dtype=np.int64)
        offsets[order] = np.arange(start, start + len(order))
        state.update((start + len(order),))
        waiting.seek(0)
        for part in np.split(offsets, np.cumsum([len(a) for a in arrivals])[:-1]):
            yield pickle.load(waiting).assign(offset=part)


def in_key_order(messages: DataFrame, partitions: int = PARTITIONS) -> DataFrame:
    """Number topic rows by partition and offset, in order of their column ``at`` within each micro-batch.

    Rows with equal keys share a partition. Rejected messages, which have no
    key, get a partition of their own, -1. One task numbers a partition's share of
    a micro-batch, with the times and ids of its rows in memory. Start the query
    within ``small_batches`` of ``BATCH_ROWS``: Spark keeps dozens of a group's
    batches in memory.
    """
    log = F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int")
    if "quarantined" in messages.columns:
        log = F.when(F.col("quarantined"), -1).otherwise(log)
    rows = messages.drop("partition", "offset", "headers").withColumn("log", log)
    schema = [f"{name} {kind}" for name, kind in rows.drop("at").dtypes]
    return rows.groupBy("log").applyInPandasWithState(
        _append, ", ".join([*schema, "offset long"]), "next_offset long", "append", GroupStateTimeout.NoTimeout
    ).withColumnRenamed("log", "partition")
