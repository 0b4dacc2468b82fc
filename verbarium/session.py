"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


#: Paths of the intermediate tables that this process has stored.
_stored: list[str] = []


def build_session(app_name: str = "verbarium", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, quarantines and stream state below it.  On a
    local master with no setting, a fresh temporary folder is created and set
    as the checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    base = tempfile.mkdtemp(prefix="verbarium-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path below the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str = "stage"):
    """Write ``df`` as Parquet below the shared folder and continue from the stored copy.

    Used for intermediate tables that several later branches read (the term
    table of a corpus, a per-query top-k): they are computed once, the plan
    behind them is cut off, and the copy survives the loss of executors.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    _stored.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables stored within a ``with`` block when it ends.

    Results are computed from them, so write or collect a result inside the block::

        with temporary_tables(spark):
            similar_documents(spark, folder).write.parquet(output)

    Only tables that :func:`materialize` wrote in the block are deleted.  Use one block at a time in a process.
    """
    before = len(_stored)
    try:
        yield
    finally:
        for path in _stored[before:]:
            place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
        del _stored[before:]


def target_partitions(spark: SparkSession) -> int:
    """Partitions for an explicit repartition: the shuffle setting, at least one per core.

    Used where adaptive execution must not merge partitions by size, such as
    before CPU-heavy tokenising; on a cluster the shuffle setting should be
    sized for the data.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)
