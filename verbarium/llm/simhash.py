"""Near-duplicate texts by SimHash: fingerprints that differ in few bits are linked.

Distinct fingerprints are sorted by Gray rank, so neighbours share most of their
bits, and cut into blocks.  An upper node holds the bits that all fingerprints
below it share.  A search adds up the differences from the top down and leaves a
whole group as soon as there are too many.  The top of the tree decides which
blocks a fingerprint has to be compared with; the rest is built where a block is searched.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verbarium.llm.texts import row_slices
from verbarium.operators.components import connected_components
from verbarium.session import materialize

SEED = 42
#: Bytes of one text whose shingles are built at a time.
PIECE = 1_000_000
BLANK = re.compile(rb"[ \t-\r]")
#: Children of a tree node.
FAN = 8
#: Documents of a block from which on more documents give more blocks, and the fewest and most blocks there are.
#: The blocks that a fingerprint visits grow with the square of their number's logarithm.  Their shared bits (two integers each) are sent to every worker.
BLOCK_DOCUMENTS, FEWEST_BLOCKS, MOST_BLOCKS = 1 << 18, 128, 1 << 16
#: Fingerprints that one task compares with a block.
VISITORS = 1 << 20
#: Fingerprints that go down the tree together, and links that are put together before they are resolved.
TOGETHER, PENDING = 512, 1_000_000
ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingles(text: str, n: int) -> Iterator[list[bytes]]:
    """All runs of ``n`` words, repeats included, in lists of bounded size.

    Words lie between ASCII blanks; A-Z are lower-cased.  A text of fewer words is one run, one without words has none.
    """
    raw, start, words = text.encode("utf-8", "replace").lower(), 0, []
    some = False
    while start < len(raw):
        cut = BLANK.search(raw, start + PIECE)
        end = cut.start() if cut else len(raw)
        words += raw[start:end].split()
        if len(words) >= n:
            some = True
            yield [*map(b" ".join, zip(*(words[k:] for k in range(n))))]
            words = words[len(words) - n + 1 :]
        start = end
    if words and not some:
        yield [b" ".join(words)]


def fingerprint(text: str | None, n: int) -> np.uint64:
    """A bit is set if it is set in more than half of the shingles' hashes; without words no bit is."""
    total, ones = 0, np.zeros(64, np.int64)
    for part in shingles(text or "", n):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, part, repeat(SEED)), "<u8", len(part))
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
        total += len(part)
    return np.packbits(2 * ones > total, bitorder="little").view("<u8")[0]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of 64-bit codes in Gray order, where each code differs from the next in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayTree:
    """Search tree over bit patterns in Gray order; ``masks`` has the bits that each pattern fixes."""

    def __init__(self, patterns: np.ndarray, masks: np.ndarray):
        levels = [(patterns & masks, masks)]
        while len(levels[-1][0]) > FAN:
            fixed, mask = levels[-1]
            starts = np.arange(0, len(fixed), FAN)
            all_set, any_set = np.bitwise_and.reduceat(fixed, starts), np.bitwise_or.reduceat(fixed, starts)
            shared = np.bitwise_and.reduceat(mask, starts) & ~(all_set ^ any_set)
            levels.append((all_set & shared, shared))
        self.levels = []
        for (fixed, mask), above in zip(levels, [*levels[1:], None]):
            # A node keeps the bits that its parent doesn't have.
            own = mask if above is None else mask & ~np.repeat(above[1], FAN)[: len(mask)]
            self.levels.insert(0, (fixed & own, own))

    def search(self, wanted: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``wanted`` and of the patterns that differ from it in at most ``distance`` fixed bits."""
        which, node = np.arange(len(wanted)), np.zeros(len(wanted), np.int64)
        differing = np.zeros(len(wanted), np.uint8)
        for fixed, own in self.levels:
            which, differing = np.repeat(which, FAN), np.repeat(differing, FAN)
            node = (node[:, None] * FAN + np.arange(FAN)).ravel()
            inside = node < len(fixed)
            which, node, differing = which[inside], node[inside], differing[inside]
            differing = differing + np.bitwise_count((wanted[which] ^ fixed[node]) & own[node])
            near = differing <= distance
            which, node, differing = which[near], node[near], differing[near]
        return which, node


def join_up(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the ends of every pair ``a, b`` the same root, the smallest of those they had."""
    while len(a):
        of_a, of_b = root[a], root[b]
        apart = of_a != of_b
        a, b, of_a, of_b = a[apart], b[apart], of_a[apart], of_b[apart]
        low = np.minimum(of_a, of_b)
        np.minimum.at(root, of_a, low)
        np.minimum.at(root, of_b, low)
        while (root[root] != root).any():
            root[:] = root[root]


def sign_texts(docs: DataFrame, n: int) -> DataFrame:
    """``id, fingerprint, rank`` for every row of ``docs`` (``id, text``); ranks are in Gray order."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch):
                codes = np.fromiter((fingerprint(x, n) for x in part.column("text").to_pylist()), np.uint64, part.num_rows)
                ranks = gray_rank(codes) ^ np.uint64(1 << 63)  # so that signed integers have the order
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(codes.view(np.int64)), pa.array(ranks.view(np.int64))], ["id", "fingerprint", "rank"])

    return docs.select("id", "text").mapInArrow(sign, "id long, fingerprint long, rank long")


def block_visits(ordered: DataFrame, distance: int) -> DataFrame:
    """``block, id, fingerprint``: the blocks, its own and later ones, that may hold fingerprints near to each."""
    nodes = ordered.groupBy("block").agg(F.bit_and("fingerprint").alias("all"), F.bit_or("fingerprint").alias("any")).orderBy("block").toPandas()
    all_set, any_set = (nodes[x].to_numpy(np.int64).view(np.uint64) for x in ("all", "any"))
    blocks = nodes["block"].to_numpy(np.int32)
    top = ordered.sparkSession.sparkContext.broadcast((blocks, all_set, ~(all_set ^ any_set)))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, patterns, masks = top.value
        tree = GrayTree(patterns, masks)
        for batch in batches:
            for start in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(start, TOGETHER)
                which, node = tree.search(part.column("fingerprint").to_numpy().view(np.uint64), distance)
                later = blocks[node] >= part.column("block").to_numpy()[which]
                rows = part.select(["id", "fingerprint"]).take(pa.array(which[later]))
                yield pa.RecordBatch.from_arrays([pa.array(blocks[node[later]]), *rows.columns], ["block", "id", "fingerprint"])

    return ordered.select("block", "id", "fingerprint").mapInArrow(route, "block int, id long, fingerprint long")


def near_links(ordered: DataFrame, distance: int) -> DataFrame:
    """``a, b``: links that connect all fingerprints of ``ordered`` (``block, id, fingerprint``) within ``distance``.

    Each task resolves what it finds and returns one link per fingerprint at most, so a dense family doesn't give all its pairs.
    """
    visits = materialize(block_visits(ordered, distance), "visits")
    # A block with many visitors is searched in several tasks.
    parts = visits.groupBy("block").agg(F.ceil(F.count("*") / VISITORS).cast("int").alias("parts"))
    visitors = visits.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    members = ordered.join(parts, "block").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def search(_, members: pa.Table, visitors: pa.Table) -> pa.Table:
        codes, wanted = (t.column("fingerprint").to_numpy().view(np.uint64) for t in (members, visitors))
        order = np.argsort(gray_rank(codes))
        ids, place = np.unique(np.concatenate([members.column("id").to_numpy()[order], visitors.column("id").to_numpy()]), return_inverse=True)
        tree, root, found, waiting = GrayTree(codes[order], np.full(len(codes), ALL_BITS)), np.arange(len(ids)), [], 0
        for start in range(0, len(wanted), TOGETHER):
            which, node = tree.search(wanted[start : start + TOGETHER], distance)
            found.append((place[len(codes) + start + which], place[node]))
            waiting += len(which)
            if waiting > PENDING or start + TOGETHER >= len(wanted):
                join_up(root, *(np.concatenate(x) for x in zip(*found)))
                found, waiting = [], 0
        linked = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"a": ids[linked], "b": ids[root[linked]]})

    columns = ("block", "part", "id", "fingerprint")
    grouped = members.select(*columns).groupBy("block", "part").cogroup(visitors.select(*columns).groupBy("block", "part"))
    return grouped.applyInArrow(search, "a long, b long")


def simhash_classes(docs: DataFrame, n: int = 5, distance: int = 2) -> DataFrame:
    """``id, fingerprint, component`` for every row of ``docs`` (``id, text``).

    ``component`` is the smallest id that can be reached over fingerprints that differ in at most ``distance`` bits.
    Equal fingerprints are compared as one.  Null and blank texts have fingerprint 0, which is linked like any other.
    Texts of any length are hashed whole, a piece at a time.  Rows with a null id have a null component and link
    nothing.  Other columns of ``docs`` aren't read.
    """
    signed = materialize(sign_texts(docs, n), "fingerprints")
    distinct = signed.where(F.col("id").isNotNull()).groupBy("fingerprint", "rank").agg(F.min("id").alias("id"))
    blocks = min(MOST_BLOCKS, max(FEWEST_BLOCKS, signed.count() // BLOCK_DOCUMENTS))
    ordered = materialize(distinct.repartitionByRange(blocks, "rank").select(F.spark_partition_id().alias("block"), "id", "fingerprint"), "gray-order")
    classes = connected_components(near_links(ordered, distance)).withColumnRenamed("node", "id")
    component = ordered.join(classes, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component"))
    return signed.join(component, "fingerprint", "left").select("id", "fingerprint", F.when(F.col("id").isNotNull(), F.col("component")).alias("component"))
