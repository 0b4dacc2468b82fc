"""Approximate summaries: distinct counts, heavy hitters and quantiles.

Distinct counts use HyperLogLog sketches and quantiles Greenwald-Khanna
summaries (``percentile_approx``); both merge partial sketches per task, so no
value list ever gathers in one place.
Heavy hitters are found with a partial-aggregate count per key followed by
a threshold on the total: the map-side combine sends at most one row per
key and task, which is as cheap as a frequency sketch and exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verbarium.session import materialize


def approx_distinct_per_key(table: DataFrame, key: str, value: str, rsd: float = 0.01) -> DataFrame:
    """``(key, est)``: estimated distinct ``value`` count of every non-null key.

    The sketch of a key with few values is a short list of them, which only grows
    to its full size for keys with many.  ``rsd`` is the relative standard deviation wanted.
    """
    size = math.ceil(2 * math.log2(1.04 / rsd))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(value, size))
    return table.where(F.col(key).isNotNull()).groupBy(key).agg(estimate.cast("bigint").alias("est"))


def approx_distinct(table: DataFrame, value: str, rsd: float = 0.005) -> DataFrame:
    """One row ``(est)``: estimated distinct values of a column."""
    return table.agg(F.approx_count_distinct(value, rsd).cast("bigint").alias("est"))


def heavy_hitters(table: DataFrame, key: str, share: float) -> DataFrame:
    """``(key, n)`` for every non-null key holding at least ``share`` of the non-null rows.

    Counts are stored once in the shared folder, so the total doesn't read ``table`` again.
    """
    counts = materialize(table.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")), "key-counts")
    return counts.where(F.col("n") >= F.lit(share) * counts.select(F.sum("n")).scalar())


def approx_quantiles(values: DataFrame, column: str, quantiles: list[float], accuracy: int = 10000) -> DataFrame:
    """``(quantile, value)``: approximate quantiles, each a value that occurs in the column."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = values.agg(F.percentile_approx(column, qs, accuracy).alias("_v"))
    return est.select(F.posexplode("_v").alias("_i", "value")).select(
        F.element_at(qs, F.col("_i") + 1).alias("quantile"), "value"
    )
