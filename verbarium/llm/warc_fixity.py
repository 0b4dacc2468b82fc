"""Fixity audit of WARC archives: hash trees over two replicas, compared from the root down.

Records are hashed and put in order of their offset.  A leaf of an archive's tree covers one range of
offsets; every higher node covers a fixed number of neighbours.  Equal roots prove equal archives.
Where roots differ, only the differing branches are followed down to the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verbarium.session import materialize

#: Bytes of an archive under one leaf, and children under one node.
RANGE_BYTES, FAN_OUT = 1 << 18, 16


def warc_record(uri: Column, payload: Column, date: Column) -> Column:
    """One WARC 1.1 ``resource`` record as bytes: header, payload and closing line ends."""
    body = F.coalesce(payload.cast("binary"), F.lit(b""))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(uri, F.lit("")),
        F.lit("\r\nWARC-Date: "), date, F.lit("\r\nWARC-Block-Digest: sha256:"), F.sha2(body, 256),
        F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.concat(header.cast("binary"), body, F.lit(b"\r\n\r\n"))


def record_hashes(records: DataFrame) -> DataFrame:
    """``archive, offset, length, hash`` of ``records`` (``archive, offset, record``).  A null record counts as an empty one."""
    record = F.coalesce("record", F.lit(b""))
    return records.select("archive", "offset", F.octet_length(record).cast("long").alias("length"), F.sha2(record, 256).alias("hash"))


def _combined(*order: str) -> Column:
    """One hash for the children of a node, in order, with the places they cover."""
    children = F.sort_array(F.collect_list(F.struct(*order, "hash")))
    return F.sha2(F.array_join(F.transform(children, lambda c: F.concat_ws(":", *(c[x] for x in order), c["hash"])), ","), 256)


def hash_tree(hashes: DataFrame, height: int) -> list[DataFrame]:
    """The levels of every archive's tree, leaves first: ``archive, node, hash``.

    A group holds one range's records or at most ``FAN_OUT`` nodes, whatever an archive's size.
    """
    leaf = F.floor(F.col("offset") / RANGE_BYTES)
    levels = [materialize(hashes.groupBy("archive", leaf.alias("node")).agg(_combined("offset", "length").alias("hash")), "tree")]
    for _ in range(height):
        parents = levels[-1].groupBy("archive", F.floor(F.col("node") / FAN_OUT).alias("parent")).agg(_combined("node").alias("hash"))
        levels.append(materialize(parents.withColumnRenamed("parent", "node"), "tree"))
    return levels


def _differing(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of two tables whose hashes differ under equal keys, or that one table lacks."""
    both = a.withColumnRenamed("hash", "hash_a").join(b.withColumnRenamed("hash", "hash_b"), keys, "full")
    return both.where(~F.col("hash_a").eqNullSafe(F.col("hash_b")))


def audit_replicas(a: DataFrame, b: DataFrame) -> DataFrame:
    """Locate the records in which replica ``b`` differs from ``a``, each ``archive, offset, record``.

    Returns ``archive, offset, finding, hash_a, hash_b``: ``changed``, ``missing`` (only
    in ``a``) or ``added`` (only in ``b``).  Equal replicas and empty tables give no rows.
    Repeated rows are one record; two different records at one offset of one replica count as a change.
    Rows with a null archive or offset can't be placed and are left out.

    Records are read once to hash them.  Below the root, a level is read only for
    nodes whose parents differ, so finding damage costs little beyond the hashing.
    """
    stored = [materialize(record_hashes(x.where("archive is not null and offset is not null")).distinct(), "record-hashes") for x in (a, b)]
    end = max(x.agg(F.max("offset")).first()[0] or 0 for x in stored)
    height = 0
    while end // RANGE_BYTES >= FAN_OUT**height:
        height += 1
    trees = [hash_tree(x, height) for x in stored]
    damaged = _differing(trees[0][height], trees[1][height], ["archive", "node"]).select("archive", "node")
    for level in reversed(range(height)):
        parents = materialize(damaged.withColumnRenamed("node", "parent"), "damaged")
        below = [t[level].withColumn("parent", F.floor(F.col("node") / FAN_OUT)).join(parents, ["archive", "parent"], "left_semi").drop("parent") for t in trees]
        damaged = _differing(*below, ["archive", "node"]).select("archive", "node")
    leaves = materialize(damaged, "damaged")
    records = [
        x.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES)).join(leaves, ["archive", "node"], "left_semi")
        .groupBy("archive", "offset").agg(F.array_join(F.sort_array(F.collect_set("hash")), ",").alias("hash"))
        for x in stored
    ]
    finding = F.when(F.col("hash_b").isNull(), "missing").when(F.col("hash_a").isNull(), "added").otherwise("changed")
    return _differing(*records, ["archive", "offset"]).select("archive", "offset", finding.alias("finding"), "hash_a", "hash_b")
