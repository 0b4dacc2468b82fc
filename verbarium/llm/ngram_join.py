"""Similarity join of texts on word n-grams, by Jaccard similarity.

Two texts are linked when their sets of n-grams share at least a given
percentage of their union.  Every text's n-grams are put in one order, rarest first, so two
linked texts must share one of the first few (the prefix).  Joining on those
alone, with filters on set length, on the position of the shared n-gram and
on the rest of the sets, leaves few pairs, and each is verified once on the
whole sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verbarium.llm.texts import blank_separated_hashes, filter_bits, hash_filter, may_contain, mix, ngram_hashes, row_slices, without_ids
from verbarium.operators.components import connected_components
from verbarium.session import materialize

#: Buckets of the table that ranks n-grams by frequency; 4 MB at any corpus size.
FREQUENCY_BUCKETS = 1 << 20
BLOCK = 1 << 16
#: Entries of one n-gram on either side of a join key.
SIDE = 1000
#: Bits of the filter for prefix n-grams that occur twice; 16 MB at any corpus size.
SHARED_BITS = 1 << 27
#: Fewest 64-bit words of parities per set; longer sets have a bit per n-gram or more.
PARITY_WORDS = 4


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct n-gram hashes; a text of fewer than ``n`` words is one n-gram, one without words has none."""
    words = blank_separated_hashes(text)
    return np.unique(ngram_hashes(words, min(n, len(words)))) if len(words) else words


def ngram_frequencies(docs: DataFrame, n: int) -> np.ndarray:
    """How many documents' n-grams fall into each of a fixed number of hash buckets.

    Any fixed order of n-grams gives right results, so sharing a bucket costs
    only some speed.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENCY_BUCKETS, np.uint32)
        for batch in batches:
            for part in row_slices(batch):
                grams = np.concatenate([ngram_set(x, n) for x in part.column("text").to_pylist()])
                total += np.bincount((grams % np.uint64(FREQUENCY_BUCKETS)).view(np.int64), minlength=FREQUENCY_BUCKETS).astype(np.uint32)
        blocks = total.reshape(-1, BLOCK)
        yield pa.RecordBatch.from_pydict({"block": pa.array(range(len(blocks)), pa.int32()), "counts": [x.tobytes() for x in blocks]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts.as_buffer(), np.uint32).astype(np.uint64)
        if sums:
            tops = [np.minimum(x, 0xFFFFFFFF).astype(np.uint32).tobytes() for x in sums.values()]
            yield pa.RecordBatch.from_pydict({"block": pa.array(list(sums), pa.int32()), "counts": tops})

    schema = "block int, counts binary"
    blocks = docs.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).toPandas()
    frequencies = np.zeros((FREQUENCY_BUCKETS // BLOCK, BLOCK), np.uint32)
    for block, counts in zip(blocks["block"], blocks["counts"]):
        frequencies[block] = np.frombuffer(counts, np.uint32)
    return frequencies.reshape(-1)


def prefix_length(size: int, percent: int) -> int:
    """N-grams, rarest first, of which two linked sets must share one."""
    return size - -(-size * percent // 100) + 1


def parities(grams: np.ndarray) -> np.ndarray:
    """Whether a set has an odd number of n-grams in each part of the n-gram space, 64 parts per integer.

    The number of parts is a power of two and at least that of the n-grams, so that long sets can be told apart too.
    """
    parts = 64 * max(PARITY_WORDS, 1 << max(0, -(-len(grams) // 64) - 1).bit_length())
    odd = np.bincount((mix(grams) % np.uint64(parts)).view(np.int64), minlength=parts) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def signatures(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``id, size, same, parity, prefix`` per document: what the join needs of its n-gram set.

    ``same`` is equal for equal sets; ``parity`` is described at :func:`parities`.
    """
    frequencies = docs.sparkSession.sparkContext.broadcast(ngram_frequencies(docs, n))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch):
                rows: dict[str, list] = {"size": [], "same": [], "parity": [], "prefix": []}
                for text in part.column("text").to_pylist():
                    grams = ngram_set(text, n)
                    rank = frequencies.value[grams % np.uint64(FREQUENCY_BUCKETS)]
                    first = np.lexsort((grams, rank))[: prefix_length(len(grams), percent) if len(grams) else 0]
                    rows["size"].append(len(grams))
                    rows["same"].append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
                    rows["parity"].append(parities(grams))
                    rows["prefix"].append(grams[first].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(rows["size"], pa.int64()), pa.array(rows["same"], pa.binary()), pa.array(rows["parity"], pa.list_(pa.int64())), pa.array(rows["prefix"], pa.list_(pa.int64()))],
                    ["id", *rows],
                )

    return docs.select("id", "text").mapInArrow(sign, "id long, size long, same binary, parity array<long>, prefix array<long>")


def shared_prefixes(signed: DataFrame) -> DataFrame:
    """``gram, id, size, at``: the prefix entries whose n-gram probably occurs in another prefix.

    Most prefix n-grams occur once.  They are counted as bare hashes and filtered
    out before ids and positions are shuffled; those that slip through match nothing later.
    """
    twice = signed.select(F.explode("prefix").alias("gram")).groupBy("gram").count().where("count > 1")
    known = signed.sparkSession.sparkContext.broadcast(hash_filter(twice, "gram", SHARED_BITS))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix = batch.column("prefix")
            grams, of = prefix.flatten(), pc.list_parent_indices(prefix).to_numpy()
            at = np.arange(len(of)) - np.searchsorted(of, of)
            keep = np.flatnonzero(may_contain(known.value, grams.to_numpy()))
            yield pa.RecordBatch.from_arrays(
                [grams.take(pa.array(keep)), batch.column("id").take(pa.array(of[keep])), batch.column("size").take(pa.array(of[keep])), pa.array(at[keep], pa.int32())],
                ["gram", "id", "size", "at"],
            )

    return signed.select("id", "size", "prefix").mapInArrow(spread, "gram long, id long, size long, at int")


def _least_overlap(percent: int) -> Column:
    """The smallest intersection of linked sets of ``size_a`` and ``size_b``."""
    return F.ceil(F.lit(percent) * (F.col("size_a") + F.col("size_b")) / F.lit(100 + percent) - F.lit(1e-9))


def _may_link(percent: int) -> Column:
    """Length filter and positional filter: what stands behind the shared n-gram must suffice."""
    small, large = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    rest = F.least(F.col("size_a") - F.col("at_a"), F.col("size_b") - F.col("at_b"))
    # N-grams before the shared one can be shared too, but then the pair is found at the first of them.
    return (small * 100 >= large * percent) & (rest >= _least_overlap(percent))


def _rest_may_match(percent: int) -> Column:
    """Suffix filter: each part of the n-gram space whose parities differ holds an n-gram that only one set has.

    Where one set has more parts, those that make up one part of the other are put together.
    """
    a, b = F.col("parity_a"), F.col("parity_b")
    words = F.least(F.size(a), F.size(b))

    def folded(parity: Column, k: Column) -> Column:
        return F.aggregate(F.sequence(k, F.size(parity) - 1, words), F.lit(0).cast("long"), lambda x, at: x.bitwiseXOR(F.get(parity, at)))

    differing = F.aggregate(F.sequence(F.lit(0), words - 1), F.lit(0), lambda total, k: total + F.bit_count(folded(a, k).bitwiseXOR(folded(b, k))))
    return differing <= F.col("size_a") + F.col("size_b") - 2 * _least_overlap(percent)


def verified(docs: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """Those ``a, b`` of ``pairs`` whose whole n-gram sets are similar enough.

    Sets are built only for documents that occur in a pair.
    """
    pairs = materialize(pairs, "pairs")
    ends = materialize(pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct(), "ends")
    wanted = docs.sparkSession.sparkContext.broadcast(hash_filter(ends.select(F.xxhash64("id").alias("h")), "h", filter_bits(ends.count())))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_contain(wanted.value, batch.column("h").to_numpy(zero_copy_only=False))))
            for part in row_slices(batch) if batch.num_rows else ():
                grams = [ngram_set(x, n).tobytes() for x in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(grams, pa.binary())], ["id", "grams"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("grams_a"), batch.column("grams_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    built = docs.select("id", "text", F.xxhash64("id").alias("h")).mapInArrow(sets, "id long, grams binary")
    built = materialize(built.join(ends, "id", "left_semi"), "ngram-sets")
    of_a, of_b = (built.select(F.col("id").alias(x), F.col("grams").alias(f"grams_{x}")) for x in "ab")
    return pairs.select("a", "b").join(of_a, "a").join(of_b, "b").mapInArrow(compare, "a long, b long")


def pairs_across(placed: DataFrame, side: int = SIDE) -> DataFrame:
    """Pairs of entries (``gram, id, size, at, component``) with one n-gram in different components, as ``id_a``, ``id_b`` and so on.

    Entries outside an n-gram's largest component are joined with all others.  A family of
    near copies so isn't compared with itself, however large it is.  Both sides are cut into blocks of about ``side`` entries, each two of which are a key of their own.
    """
    grouped = placed.groupBy("gram", "component").agg(F.count("*").alias("n")).groupBy("gram")
    spread = grouped.agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("n").alias("all"), F.max("n").alias("most")).where("all > most")
    blocks = lambda n: F.ceil(n / side).cast("int")
    entries = placed.join(spread.select("gram", "largest", blocks(F.col("all") - F.col("most")).alias("blocks_a"), blocks(F.col("all")).alias("blocks_b")), "gram")

    def one(x: str, other: str) -> DataFrame:
        own = F.pmod(F.xxhash64("id"), F.col(f"blocks_{x}")).cast("int").alias(f"block_{x}")
        each = F.explode(F.sequence(F.lit(0), F.col(f"blocks_{other}") - 1)).alias(f"block_{other}")
        return entries.select("gram", own, each, *(F.col(c).alias(f"{c}_{x}") for c in ("id", "size", "at", "component")), (F.col("component") == F.col("largest")).alias(f"in_{x}"))

    joined = one("a", "b").where("not in_a").join(one("b", "a"), ["gram", "block_a", "block_b"])
    return joined.where("component_a != component_b and (in_b or id_a < id_b)")


def similar_text_classes(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents connected by links: ``id, size, component`` for every row of ``docs`` (``id, text``).

    ``size`` counts the distinct n-grams, ``component`` is the smallest id that
    links reach.  Equal sets are joined as one, so copies make no pairs.
    Links are sought in two steps.  Of the documents with one prefix n-gram, the one with the fewest
    rarer n-grams is the likeliest original of a group of near copies.  First, every document is
    compared with the original that it shares most prefix n-grams with.  That takes one pair per
    document and connects most groups.  Then every remaining pair of documents that share
    a prefix n-gram and aren't connected yet is checked, so no link
    between components is missed.

    Null and blank texts have no n-grams, size 0 and stand alone.  Rows with
    a null id keep a null component.  Repeated rows with one id are one document.
    """
    signed = materialize(signatures(docs, n, percent), "signatures")
    named = signed.where((F.col("size") > 0) & F.col("id").isNotNull())
    first = named.groupBy("same").agg(F.min("id").alias("first"))

    # One document stands for all with its set, so the n-grams of a group of copies count once.
    copies = materialize(named.select("id").join(first.select(F.col("first").alias("id")), "id", "left_anti"), "copies")
    entries = materialize(shared_prefixes(without_ids(named, copies, "id")), "prefixes")
    hubs = entries.groupBy("gram").agg(F.min(F.struct("at", "id", "size")).alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = materialize(entries.join(hubs, "gram"), "shared")

    near_hub = shared.where(F.col("id") != F.col("hub.id")).select(
        F.col("id").alias("a"), F.col("hub.id").alias("b"), F.col("size").alias("size_a"), F.col("hub.size").alias("size_b"), F.col("at").alias("at_a"), F.col("hub.at").alias("at_b")
    )
    likeliest = near_hub.where(_may_link(percent)).groupBy("a", "b").count().groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))

    def candidates(found: DataFrame) -> DataFrame:
        """Each pair once, without those that the suffix filter rules out."""
        once = found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        of_a, of_b = (named.select(F.col("id").alias(x), F.col("size").alias(f"size_{x}"), F.col("parity").alias(f"parity_{x}")) for x in "ab")
        return once.join(of_a, "a").join(of_b, "b").where(_rest_may_match(percent)).select("a", "b")

    links = materialize(verified(docs, candidates(likeliest), n, percent), "links")
    known = connected_components(links)

    placed = shared.select("gram", "id", "size", "at").join(known.withColumnRenamed("node", "id"), "id", "left")
    placed = materialize(placed.withColumn("component", F.coalesce("component", "id")), "placed")
    across = pairs_across(placed).where(_may_link(percent))
    more = verified(docs, candidates(across.select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))), n, percent)
    classes = connected_components(links.unionByName(more))

    joined = first.join(classes.withColumnRenamed("node", "first"), "first", "left").select("same", F.coalesce("component", "first").alias("component"))
    return signed.join(joined, "same", "left").select("id", "size", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component"))
