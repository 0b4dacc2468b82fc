"""Short codes for embedding vectors: each part of a vector becomes the index of its nearest codebook entry.

Codebooks are learned by ball k-means.  The vector parts of an entry form a ball.
Another entry can only be nearer to a part, or as near, if it lies within twice
the part's distance from its own entry.  So an entry's radius tells which others
are its neighbours, parts close to the centre stay without further work, and every
other part is compared with the neighbours of its ring alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verbarium.llm.vectors import matrix, whole_numbers

SCALE = 4096


def nearest(points: np.ndarray, entries: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` to every point and the squared distance; the lower index wins ties.

    ``held`` is each point's entry so far.  A good guess saves work, any guess gives the right result.
    """
    best, away = held.copy(), ((points - entries[held]) ** 2).sum(axis=1)
    between = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    for entry in np.unique(held):
        ball = np.flatnonzero(held == entry)
        reach = 4 * away[ball]
        others = np.delete(np.arange(len(entries)), entry)
        others = others[between[entry, others] <= reach.max()]  # neighbours, by the ball's radius
        others = others[np.argsort(between[entry, others], kind="stable")]
        for other in others:  # rings from the outside of the stable core
            ring = ball[reach >= between[entry, other]]
            distance = ((points[ring] - entries[other]) ** 2).sum(axis=1)
            closer = (distance < away[ring]) | ((distance == away[ring]) & (other < best[ring]))
            best[ring[closer]], away[ring[closer]] = other, distance[closer]
    return best, away


def split(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Vectors as ``part, vector, component``."""
    if vectors.shape[1] % parts:
        raise ValueError(f"vectors of {vectors.shape[1]} components can't be cut into {parts} equal parts")
    return vectors.astype(np.int64).reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def _reassign(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points, held = split(matrix(batch.column("whole")), len(books)), matrix(batch.column("held")).T
                codes = np.stack([nearest(p, book, h)[0] for p, book, h in zip(points, books, held)], axis=1).astype(np.int32)
                held = pa.ListArray.from_arrays(pa.array(np.arange(0, codes.size + 1, len(books)), pa.int32()), codes.ravel())
                yield pa.RecordBatch.from_arrays([batch.column("whole"), held], ["whole", "held"])

    return run


def _sums(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task, the number and sum of the vector parts of every entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = books.shape
        totals, counts = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            if batch.num_rows:
                for k, (points, held) in enumerate(zip(split(matrix(batch.column("whole")), parts), matrix(batch.column("held")).T)):
                    counts[k] += np.bincount(held, minlength=entries)
                    np.add.at(totals[k], held, points)
        part, entry = np.indices((parts, entries)).reshape(2, -1).astype(np.int32)
        columns = {"part": part, "entry": entry, "n": counts.ravel()} | {f"s{j}": totals[:, :, j].ravel() for j in range(width)}
        yield pa.RecordBatch.from_pydict(columns)

    return run


def learn_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = SCALE) -> np.ndarray:
    """Codebooks (part, entry, component) of ``vectors`` (``id, vector``, without null or infinite components).

    They start as the vectors with the smallest ids; fewer vectors give fewer entries.  Each round assigns every vector part to its
    nearest entry and moves the entry to the floor of their mean; entries without parts stay.
    What a round assigned is kept on the executors' disks for the next one, and recomputed where an executor is lost.
    """
    whole = vectors.select("id", whole_numbers(F.col("vector"), scale).alias("whole"))
    first = [r["whole"] for r in whole.orderBy("id", "whole").limit(entries).collect()]
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = split(np.array(first), parts)
    width = books.shape[2]
    state = whole.select("whole", F.array_repeat(F.lit(0), parts).alias("held"))
    kept = None
    for _ in range(rounds):
        state = state.mapInArrow(_reassign(books), "whole array<int>, held array<int>").persist(StorageLevel.DISK_ONLY)
        names = ["n", *(f"s{j}" for j in range(width))]
        partial = state.mapInArrow(_sums(books), "part int, entry int, " + ", ".join(f"{x} long" for x in names))
        moved = books.copy()
        for row in partial.groupBy("part", "entry").agg(*(F.sum(x).alias(x) for x in names)).where("n > 0").collect():
            moved[row["part"], row["entry"]] = [row[f"s{j}"] // row["n"] for j in range(width)]
        books = moved
        if kept is not None:
            kept.unpersist()
        kept = state
    if kept is not None:
        kept.unpersist()
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, scale: int = SCALE) -> DataFrame:
    """All columns of ``vectors`` but ``vector``, plus ``code`` (a byte per part) and ``error`` (the squared distance).

    Columns of ``vectors`` named ``code`` or ``error`` are replaced.  Equally near entries give the lower index.
    """
    rest = vectors.drop("vector", "code", "error")
    names = [*rest.columns, "code", "error"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = split(matrix(batch.column(batch.num_columns - 1)), len(books))
                found = [nearest(p, book, np.zeros(len(p), np.int64)) for p, book in zip(points, books)]
                codes = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
                columns = [*batch.columns[:-1], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(sum(away for _, away in found))]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = T.StructType([*rest.schema.fields, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    return vectors.select(*rest.columns, whole_numbers(F.col("vector"), scale).alias("vector")).mapInArrow(run, schema)
