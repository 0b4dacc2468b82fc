"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verbarium.session import materialize


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Point every neighbour of ``u`` (and ``u`` itself) at the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label the nodes of undirected ``links`` with their component's smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest one, then its smaller ones.  Both keep the
    components and the number of rows, and stars replace chains after a number of
    passes that grows with the logarithm of the longest chain.  Each pass is a
    grouped minimum and a join, so a node with very many links is combined
    before the shuffle and its join can be split.  Passes are stored in the
    shared folder; only a row count and a checksum reach the driver.

    Returns ``node, component`` for nodes with a link to another node; links
    with a null end and links to itself are ignored.
    """
    stars = materialize(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links"
    )
    seen = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u != v").distinct()
        small = _to_smallest(large)
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(small.select("u", F.col("m").alias("v")))
        stars = materialize(small.where("u != v").distinct(), "stars")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
