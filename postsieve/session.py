"""Session and workspace helpers.

Jobs that write intermediate or output data (topics, checkpoints, cursor
tables, review folders) place it under the session's shared checkpoint folder,
``spark.checkpoint.dir``. On a cluster that setting names a shared file system;
only when it is unset (a laptop or a test) is a fresh local folder created.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "postsieve", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    Times are handled in UTC, adaptive execution is on so shuffle partitions
    are coalesced and skewed partitions split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, creating a local one only if unset."""
    sc = spark.sparkContext
    base = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not base and sc.master.partition("[")[0] != "local":
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    if not base:
        # The setting cannot change on a running session; the context's
        # checkpoint folder can, and later calls find it there.
        base = tempfile.mkdtemp(prefix="postsieve-")
    if not sc.getCheckpointDir():
        # DataFrame.checkpoint() writes to the context's folder: use the same one.
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def job_folder(spark: SparkSession, job_name: str) -> str:
    """A new, unique folder for one run of a job, under the shared folder.

    Every run gets its own folder, so a run never removes or overwrites what
    another run wrote.
    """
    return f"{shared_folder(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def small_batches(spark: SparkSession, rows: int):
    """Hand rows to Python a few at a time, in the jobs that run within; the session's setting comes back after."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)
