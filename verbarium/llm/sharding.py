"""Splitting a table into shards of near-equal bytes with a K-d tree over its metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verbarium.operators.tfidf import ordered_index
from verbarium.session import materialize

#: Histogram cells per tree node and pass.
CELLS = 4096
#: Share of a node's bytes that the cell at its median may hold; a cell with more is divided again.
CELL_SHARE = 1e-3


def category(value: Column) -> Column:
    """A number for a categorical value, so that rows of one category lie together on an axis."""
    return F.pmod(F.xxhash64(value), F.lit(4096)).cast("double")


def tree_depth(total_bytes: int, leaf_bytes: int) -> int:
    """Halvings after which no leaf holds much more than ``leaf_bytes``."""
    return (max(1, -(-total_bytes // leaf_bytes)) - 1).bit_length()


def _on_axis() -> Column:
    return F.get("axes", F.col("axis"))


def _medians(points: DataFrame, whole: dict, axes: int) -> DataFrame:
    """``node, axis, cut, cut_right`` per tree node: its widest axis and the weighted median there.

    Rows beyond ``cut`` go right, those at ``cut`` too if ``cut_right`` is set.
    Each pass sums every node's bytes per histogram cell, takes the cell in which
    half of the bytes is reached and divides it again, from its smallest to its largest value, so that far-off
    values cost a pass and no precision.  It ends when the cell holds next to nothing
    or one value only; the cell then goes to the side that leaves both nearer to half.
    Rows aren't shuffled, only sums.
    """
    ends = [f(F.get("axes", F.lit(k))).alias(f"{f.__name__}{k}") for f in (F.min, F.max) for k in range(axes)]
    widths = F.array(*((F.col(f"max{k}") - F.col(f"min{k}")) / F.lit(max(whole[f"max{k}"] - whole[f"min{k}"], 1e-9)) for k in range(axes)))
    nodes = points.groupBy("node").agg(F.sum("size").cast("double").alias("total"), *ends).withColumn("axis", F.array_position(widths, F.array_max(widths)).cast("int") - 1)
    low, high = (F.get(F.array(*(F.col(f"{f}{k}") for k in range(axes))), F.col("axis")).alias(name) for f, name in (("min", "low"), ("max", "high")))
    state = ("node", "axis", "total", "low", "high", "below", "bytes")
    cuts = materialize(nodes.select("node", "axis", "total", low, high, F.lit(0.0).alias("below"), F.col("total").alias("bytes")).coalesce(1), "nodes")
    width = (F.col("high") - F.col("low")) / CELLS
    coarse = F.coalesce((F.col("bytes") > F.col("total") * CELL_SHARE) & (width > 0), F.lit(False))
    while not cuts.where(coarse).isEmpty():
        wide = cuts.where(coarse)
        inside = points.join(F.broadcast(wide), "node").where(_on_axis().between(F.col("low"), F.col("high")))
        cell = F.least(F.lit(CELLS - 1), F.floor((_on_axis() - F.col("low")) / width))
        sums = inside.groupBy("node", cell.alias("cell")).agg(F.sum("size").cast("double").alias("bytes"), F.min(_on_axis()).alias("low"), F.max(_on_axis()).alias("high"))
        upto = F.sum("bytes").over(Window.partitionBy("node").orderBy("cell"))
        reached = sums.withColumn("upto", upto).join(wide.select("node", "axis", "total", F.col("below").alias("before")), "node").where(F.col("before") + F.col("upto") >= F.col("total") / 2)
        divided = reached.withColumn("below", F.col("before") + F.col("upto") - F.col("bytes")).groupBy("node").agg(F.min_by(F.struct(*state[1:]), "cell").alias("hit"))
        cuts = materialize(cuts.where(~coarse).unionByName(divided.select("node", "hit.*")).coalesce(1), "cuts")
    right = F.col("total") / 2 - F.col("below") < F.col("below") + F.col("bytes") - F.col("total") / 2
    return cuts.select("node", "axis", F.when(right, F.col("low")).otherwise(F.col("high")).alias("cut"), right.alias("cut_right"))


def kd_shards(rows: DataFrame, axes: list[Column], leaf_bytes: int) -> DataFrame:
    """Add ``shard``, from 0, to ``rows`` (with ``id`` and ``size``); shards hold about ``leaf_bytes`` at most.

    All rows start in one node.  Each level cuts every node at the weighted median
    of ``size`` along its widest axis, measured as a share of the whole table's
    width.  Halves are near equal, so all nodes reach ``leaf_bytes`` at the same
    level (see :func:`tree_depth`), and shards are a power of two.  A row larger than that has a shard of its own at best.
    A column of ``rows`` named ``shard`` is replaced; other names are free.

    Axes are numeric; null counts as -1.  Ties, such as one source with a third of all rows,
    are spread by a fraction derived from the id, so that a cut can pass through them;
    rows equal in id and axes stay together.  An empty table gives an empty result.
    The node tables have one row per shard at most, and nothing else is broadcast.
    """
    fraction = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    places = F.array(*(F.coalesce(a.cast("double"), F.lit(-1.0)) + fraction for a in axes))
    rows = rows.drop("shard")
    points = materialize(rows.select(F.struct("*").alias("row"), F.col("size"), places.alias("axes"), F.lit(1).cast("long").alias("node")), "points")
    whole = points.agg(F.sum("size").alias("bytes"), *(f(F.get("axes", F.lit(k))).alias(f"{f.__name__}{k}") for f in (F.min, F.max) for k in range(len(axes)))).first().asDict()
    whole = {name: value or 0.0 for name, value in whole.items()}
    depth = tree_depth(int(whole["bytes"]), leaf_bytes)
    for _ in range(depth):
        cuts = _medians(points, whole, len(axes))
        right = F.coalesce(((_on_axis() > F.col("cut")) | (F.col("cut_right") & (_on_axis() == F.col("cut")))).cast("int"), F.lit(0))
        points = points.join(F.broadcast(cuts), "node", "left").withColumn("node", F.col("node") * 2 + right).drop("axis", "cut", "cut_right")
    return points.select("row.*", (F.col("node") - (1 << depth)).cast("int").alias("shard"))


def shard_slots(sharded: DataFrame) -> DataFrame:
    """Add ``slot``: each row's place within its shard, from 0 without gaps, in id order."""
    numbered = ordered_index(sharded.withColumn("place", F.struct("shard", "id")), "place", "at")
    starts = numbered.groupBy("shard").agg(F.min("at").alias("start"))
    return numbered.join(F.broadcast(starts), "shard").select(*sharded.columns, (F.col("at") - F.col("start")).alias("slot"))
