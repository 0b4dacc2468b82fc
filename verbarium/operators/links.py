"""Link analysis: how central every node of a directed network is."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verbarium.operators.tfidf import ordered_index
from verbarium.session import materialize

#: Steps along the links that are planned together before their result is stored.
STEPS = 6
#: Targets in one list, about; a node with more links has several lists.
TARGETS = 1000


def link_rank(links: DataFrame, nodes: DataFrame, follow: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """``(node, n_links_in, score)``: the share of visits that each node gets from an endless random walk.

    At every step the walker follows one of the node's ``links`` (``source, target``) with probability ``follow`` and otherwise, or where a node has
    none, goes to any of ``nodes`` (``node``).  Repeated links count once, links from a node to itself don't count.

    Every node sends out one unit, of which ``follow`` is passed on along the links, again and again; what doesn't find a link is lost.
    Scaling the sums to 1 afterwards gives the walk's scores.  The walk stops when what is still on its way can't change
    any sum by more than ``tolerance`` of it.
    """
    links = links.where(F.col("source") != F.col("target")).select("source", "target").distinct()
    ends = F.explode(F.array("source", "target")).alias("node")
    known = nodes.select("node", F.lit(True).alias("given")).unionByName(links.select(ends, F.lit(False).alias("given")))
    # Numbers and lists of targets keep small what every step moves.
    numbers = materialize(ordered_index(known.groupBy("node").agg(F.max("given").alias("given")), "node", "number"), "nodes")
    for end in ("source", "target"):
        links = links.join(numbers.select(F.col("node").alias(end), F.col("number").alias(f"{end}_number")), end)
    links = links.select(F.col("source_number").alias("source"), F.col("target_number").alias("target"))
    out = links.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    part = F.pmod(F.xxhash64("target"), F.ceil(F.col("n") / TARGETS))
    lists = links.join(out, "source").groupBy("source", (F.lit(follow) / F.col("n")).alias("share"), part.alias("part")).agg(F.collect_list("target").alias("targets"))
    shares = materialize(lists.drop("part"), "links")
    state = materialize(numbers.where("given").select(F.col("number").alias("node"), F.lit(1.0).alias("total"), F.lit(1.0).alias("moving")), "ranks")
    still_moving = not state.isEmpty()
    while still_moving:
        moving = state.select("node", F.col("moving").alias("amount"))
        parts = [state.select("node", F.col("total").alias("amount"), F.lit(0).alias("step")), moving.withColumn("step", F.lit(-1))]
        for step in range(1, STEPS + 1):
            sent = shares.join(moving, F.col("source") == F.col("node")).select(F.explode("targets").alias("node"), (F.col("share") * F.col("amount")).alias("amount"))
            moving = sent.groupBy("node").agg(F.sum("amount").alias("amount"))
            parts.append(moving.withColumn("step", F.lit(step)))
        of = lambda steps: F.coalesce(F.sum(F.when(steps, F.col("amount"))), F.lit(0.0))
        step = F.col("step")
        state = reduce(DataFrame.unionByName, parts).groupBy("node").agg(
            of(step >= 0).alias("total"), of(step == STEPS).alias("moving"), of(step > 0).alias("gained"), of(step == -1).alias("before")
        )
        state = materialize(state, "ranks")
        shrinks, gained, left = state.agg(F.max(F.try_divide("moving", "before")), F.max(F.col("gained") / F.col("total")), F.sum("moving")).first()
        # If no node has more than a share of what it had STEPS ago, the same holds for all that follows.
        settled = shrinks is None or shrinks < 1 and gained * shrinks / (1 - shrinks) <= tolerance
        still_moving = not settled and left * follow / (1 - follow) > tolerance
    arriving = shares.select(F.explode("targets").alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("n_links_in"))
    score = F.col("total") / state.select(F.sum("total")).scalar()
    scored = state.join(arriving, "node", "left").select(F.col("node").alias("number"), F.coalesce("n_links_in", F.lit(0)).cast("bigint").alias("n_links_in"), score.alias("score"))
    return scored.join(numbers, "number").select("node", "n_links_in", "score")
