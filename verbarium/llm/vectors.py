"""Embedding vectors as whole numbers, so that sums and comparisons are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Components up to this size keep every distance and product within 64 bits.
LARGEST = 1 << 26


def is_usable(vector: Column) -> Column:
    """Whether a vector is there and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long integer arrays as one row per vector."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if len(flat) % max(1, len(column)):
        raise ValueError("vectors differ in length")
    if len(flat) and max(flat.max(), -int(flat.min())) > LARGEST:
        raise ValueError(f"components beyond {LARGEST} aren't supported")
    return flat.reshape(len(column), -1)
