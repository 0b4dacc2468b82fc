"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

All vectors are sorted along a Hilbert curve and stored in blocks, so a block
covers a small region, and the least and greatest component of every dimension form its zone map.
Interval arithmetic on a zone map bounds the score of all rows of the block, which
tells for every anchor which blocks its score windows have to read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verbarium.llm.vectors import is_usable, matrix, whole_numbers
from verbarium.operators.reviews import top_k_per_group
from verbarium.session import materialize

#: Bits per dimension of a position on the Hilbert curve.
CURVE_BITS = 4
#: Rows of a block from which on more rows give more blocks, and the most blocks there are; their zone maps are sent to every worker.
BLOCK_ROWS, MOST_BLOCKS = 1 << 16, 1 << 12
#: Anchors that one task compares with a block, and scores that are held at a time.
VISITORS, TOGETHER = 1 << 16, 1 << 22
LOWEST, HIGHEST = -(2**62), 2**62


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Positions on the Hilbert curve, as strings that sort like it, of points with coordinates below ``2 ** bits``.

    The coordinates are turned cell by cell from the coarsest level down, so that the curve enters each
    cell where it left the one before; the Gray rank of the result is the position.
    """
    x = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in x:
            flip = (axis >> level) & 1 == 1
            swap = np.where(flip, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(flip, below, swap)
            axis ^= swap
    np.bitwise_xor.accumulate(x, axis=0, out=x)
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    planes = (x.T[:, None, :] >> np.arange(bits - 1, -1, -1)[None, :, None]) & 1
    return [k.tobytes() for k in np.packbits(planes.reshape(len(cells), -1).astype(np.uint8), axis=1)]


def zone_maps(rows: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The blocks of ``rows`` (``block, whole``) with their least and greatest components."""

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                blocks, x = batch.column("block").to_numpy(), matrix(batch.column("whole"))
                for block in np.unique(blocks):
                    own = x[blocks == block]
                    yield pa.RecordBatch.from_pydict({"block": np.full(x.shape[1], block), "axis": np.arange(x.shape[1], dtype=np.int32), "lo": own.min(axis=0), "hi": own.max(axis=0)})

    parts = rows.select("block", "whole").mapInArrow(bound, "block int, axis int, lo int, hi int")
    zones = parts.groupBy("block", "axis").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).orderBy("block", "axis").toPandas()
    blocks = np.unique(zones["block"].to_numpy(np.int32))
    lo, hi = (zones[x].to_numpy(np.float64).reshape(len(blocks), -1) if len(blocks) else np.zeros((0, 0)) for x in ("lo", "hi"))
    return blocks, lo, hi


def curve_blocks(rows: DataFrame) -> DataFrame:
    """``block, id, label, whole``: the rows in blocks of near-equal size along the Hilbert curve.

    Equal vectors are told apart by id, so a very common one is spread over as many blocks as it fills.
    """
    count = rows.count()
    _, lo, hi = zone_maps(rows.withColumn("block", F.lit(0)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                share = (matrix(batch.column("whole")) - lo) / np.maximum(hi - lo, 1)
                cells = np.minimum(share * (1 << CURVE_BITS), (1 << CURVE_BITS) - 1).astype(np.int64)
                yield batch.append_column("key", pa.array(hilbert_keys(cells, CURVE_BITS), pa.binary()))

    keyed = rows.select("id", "label", "whole").mapInArrow(place, f"id long, label {rows.schema['label'].dataType.simpleString()}, whole array<int>, key binary")
    blocks = min(MOST_BLOCKS, max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // BLOCK_ROWS)))
    dealt = keyed.repartitionByRange(blocks, "key", "id").sortWithinPartitions("key", "id")
    return materialize(dealt.select(F.spark_partition_id().alias("block"), "id", "label", "whole"), "curve-blocks")


def best_in_windows(blocks: DataFrame, zones: tuple, anchors: DataFrame, same_label: bool, k: int, own_block: bool = False) -> DataFrame:
    """``anchor, slot, id, score``: for every anchor and score window, the ``k`` best rows of every block that is read.

    ``anchors`` has ``block, id, label, whole`` and ``windows``, an array of ``low, high`` whose places are the slots.  Rows must have the anchor's
    label, or another one.  An anchor reads the blocks whose score bounds meet one of its windows, or only its own.
    """
    shared = blocks.sparkSession.sparkContext.broadcast(zones)
    label = blocks.schema["label"].dataType.simpleString()

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, lo, hi = shared.value
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column("whole")).astype(np.float64)
                up, down = np.maximum(x, 0), np.minimum(x, 0)
                greatest, least = up @ hi.T + down @ lo.T, up @ lo.T + down @ hi.T
                windows = batch.column("windows")
                of, flat = np.repeat(np.arange(len(x)), windows.value_lengths().to_numpy()), windows.flatten()
                low, high = (flat.field(c).to_numpy()[:, None] for c in ("low", "high"))
                read = np.zeros(greatest.shape, bool)
                np.logical_or.at(read, of, (greatest[of] >= low) & (least[of] <= high) & (low <= high))
                if own_block:
                    read = names == batch.column("block").to_numpy()[:, None]
                row, block = np.nonzero(read)
                yield pa.RecordBatch.from_arrays([pa.array(names[block]), *batch.select(["id", "label", "whole", "windows"]).take(pa.array(row)).columns], ["block", "id", "label", "whole", "windows"])

    anchors = anchors.select("block", "id", "label", "whole", "windows")
    visits = anchors.mapInArrow(route, f"block int, id long, label {label}, whole array<int>, windows array<struct<low: long, high: long>>")
    # Beyond a number of anchors, blocks are read by several tasks.
    parts = -(-anchors.count() // VISITORS) or 1
    visits = visits.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    members = blocks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def search(_, members: pa.Table, visitors: pa.Table) -> pa.Table:
        found: dict[str, list] = {"anchor": [np.zeros(0, np.int64)], "slot": [np.zeros(0, np.int32)], "id": [np.zeros(0, np.int64)], "score": [np.zeros(0, np.int64)]}
        members = members.sort_by("id").combine_chunks()
        visitors = visitors.combine_chunks()
        if members.num_rows and visitors.num_rows:
            ids, labels = members.column("id").to_numpy(), members.column("label").to_numpy()
            rows = matrix(members.column("whole").combine_chunks()).T.astype(np.float64)
            preference = np.arange(len(ids) - 1, -1, -1)  # among equal scores the smaller id comes first
            step = max(1, TOGETHER // len(ids))
            for start in range(0, visitors.num_rows, step):
                part = visitors.slice(start, step)
                anchor, of_label = part.column("id").to_numpy(), part.column("label").to_numpy()
                scores = (matrix(part.column("whole").combine_chunks()).astype(np.float64) @ rows).astype(np.int64)
                fits = ((labels == of_label[:, None]) == same_label) & (ids != anchor[:, None])
                windows = part.column("windows").to_pylist()
                for slot in range(max(map(len, windows))):
                    low, high = (np.array([w[slot][c] if slot < len(w) else -other for w in windows])[:, None] for c, other in (("low", LOWEST), ("high", HIGHEST)))
                    order = np.where(fits & (scores >= low) & (scores <= high), scores * len(ids) + preference, LOWEST)
                    first = np.argpartition(order, -k, axis=1)[:, -k:] if k < len(ids) else np.broadcast_to(np.arange(len(ids)), order.shape)
                    row, place = np.nonzero(np.take_along_axis(order, first, 1) > LOWEST)
                    at = first[row, place]
                    for name, values in (("anchor", anchor[row]), ("slot", np.full(len(row), slot, np.int32)), ("id", ids[at]), ("score", scores[row, at])):
                        found[name].append(values)
        return pa.table({name: np.concatenate(values) for name, values in found.items()})

    grouped = members.groupBy("block", "part").cogroup(visits.groupBy("block", "part"))
    return grouped.applyInArrow(search, "anchor long, slot int, id long, score long")


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``id`` (unique), ``label`` and ``vector``; ``is_anchor`` is a condition on them.  Scores are inner products of the
    components' ``floor(scale * x)``.  An anchor's positives are the best rows of its label.  For each of them,
    the best rows of other labels that score ``low`` to ``high`` percent of the positive are its hard negatives.

    Ties go to the smaller id.  Rows with a null id or label, a null vector or null or infinite components take no part; other columns aren't
    read.  Anchors without positives, and positives without negatives, give no rows.
    """
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & is_usable(F.col("vector")))
    blocks = curve_blocks(usable.select("id", "label", whole_numbers(F.col("vector"), scale).alias("whole")))
    zones = zone_maps(blocks)
    anchors = blocks.where(is_anchor)
    window = lambda least, most: F.struct(least.cast("long").alias("low"), most.cast("long").alias("high"))
    order = [F.desc("score"), F.asc("id")]

    # The anchor's own block gives a score that its positives have to reach.
    near = best_in_windows(blocks, zones, anchors.withColumn("windows", F.array(window(F.lit(LOWEST), F.lit(HIGHEST)))), True, positives, own_block=True)
    reached = near.groupBy("anchor").agg(F.when(F.count("*") >= positives, F.min("score")).alias("least"))
    asking = anchors.join(reached.withColumnRenamed("anchor", "id"), "id", "left")
    asking = asking.withColumn("windows", F.array(window(F.coalesce("least", F.lit(LOWEST)), F.lit(HIGHEST))))
    best = materialize(top_k_per_group(best_in_windows(blocks, zones, asking, True, positives), ["anchor"], order, positives), "positives")

    by_rank = F.sort_array(F.collect_list(F.struct("rank", "score")))
    bounds = F.transform(by_rank, lambda p: window(F.ceil(p["score"] * low / 100), F.floor(p["score"] * high / 100)))
    asking = anchors.join(best.groupBy(F.col("anchor").alias("id")).agg(bounds.alias("windows")), "id")
    found = top_k_per_group(best_in_windows(blocks, zones, asking, False, negatives), ["anchor", "slot"], order, negatives)
    chosen = best.select("anchor", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(chosen, ["anchor", "slot"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
