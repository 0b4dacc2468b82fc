"""Idempotent per-batch tables for streaming outputs.

Every micro-batch writes its rows to its own ``batch=<id>`` folder with
overwrite, so a batch replayed after a failure or a restart replaces its
own earlier attempt instead of adding to it.  Together with the stream's
checkpoint (offsets and aggregation state) this gives exactly-once results.

A *changelog* table holds, per batch, the rows whose values changed; the
current table is the newest row of every key.  Every :data:`COMPACT_EVERY`
batches it stores all current rows, and reads start at the newest such batch.
A *snapshot* table holds a complete table per batch; the current table is the
newest batch.

A missing or unreadable earlier batch is an error: going on without it would
publish counts that start from zero again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Batches between two complete copies of a changelog; must stay the same for the life of a table.
COMPACT_EVERY = 20


def batch_path(base: str, batch_id: int) -> str:
    return f"{base.rstrip('/')}/batch={batch_id}"


def write_batch(rows: DataFrame, base: str, batch_id: int) -> None:
    """Write one batch's rows to its own folder, replacing an earlier attempt."""
    rows.write.mode("overwrite").parquet(batch_path(base, batch_id))


def read_batch(spark: SparkSession, base: str, batch_id: int) -> DataFrame:
    """The rows that one batch wrote."""
    return spark.read.parquet(batch_path(base, batch_id))


def _newest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.desc("batch"))
    return log.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch")


def write_changes(changed: DataFrame, base: str, keys: list[str], batch_id: int, every: int = COMPACT_EVERY) -> None:
    """Add one batch's changed rows to a changelog; every ``every``-th batch stores all current rows."""
    if batch_id and batch_id % every == 0:
        earlier = [batch_path(base, b) for b in range(batch_id - every, batch_id)]
        log = changed.sparkSession.read.option("basePath", base).parquet(*earlier)
        changed = _newest_rows(log.unionByName(changed.withColumn("batch", F.lit(batch_id))), keys)
    write_batch(changed, base, batch_id)


def _newest_batch(table: DataFrame) -> int:
    return table.agg(F.max("batch")).first()[0] or 0


def newest_batch(spark: SparkSession, base: str) -> int:
    """The number of the newest batch of a table."""
    return _newest_batch(spark.read.parquet(base))


def latest_by_key(spark: SparkSession, base: str, keys: list[str], every: int = COMPACT_EVERY, before: int | None = None) -> DataFrame:
    """Current rows of a changelog: the row of the newest batch for every key.

    With ``before``, the rows as they were when that batch began, also if it has been written by an earlier attempt.
    """
    log = spark.read.parquet(base)
    if before is not None:
        read_batch(spark, base, before - 1)  # a missing batch is an error
        log = log.where(F.col("batch") < before)
    newest = _newest_batch(log) if before is None else before - 1
    return _newest_rows(log.where(F.col("batch") >= newest - newest % every), keys)


def latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The newest complete snapshot of a snapshot table."""
    return read_batch(spark, base, _newest_batch(spark.read.parquet(base)))


def run_until_caught_up(query) -> None:
    """Wait for an ``availableNow`` query to process everything and stop; re-raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
