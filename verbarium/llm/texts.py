"""Text helpers shared by the corpus operators: words, word hashes and bounded batches."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = " \t\n\x0b\f\r"
#: Characters of text that a Python worker turns into objects at a time.
CHUNK_CHARS = 2_000_000
#: Bytes of words and results that a worker remembers before it starts afresh.
REMEMBERED_BYTES = 48_000_000
#: Bytes of a table entry besides those of its word and result.
ENTRY_BYTES = 110


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; texts of ASCII only take the fast built-in path."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def row_slices(batch: pa.RecordBatch, column: str = "text", limit: int = CHUNK_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of text, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // limit
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(starts, starts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


class WordTable(dict):
    """Results by word that hold about ``limit`` bytes at most, however long the words are.

    A full table is emptied before more is added, so it goes beyond the limit only by what is added at once.
    """

    def __init__(self, limit: int = REMEMBERED_BYTES):
        super().__init__()
        self.limit, self.used = limit, 0

    def clear(self) -> None:
        super().clear()
        self.used = 0

    def make_room(self) -> None:
        if self.used > self.limit:
            self.clear()

    def add(self, word: str, result) -> None:
        self[word] = result
        self.used += ENTRY_BYTES + sys.getsizeof(word) + sys.getsizeof(result)


def give_back(table: WordTable) -> None:
    """Free what a finished task remembered, as its Python worker lives on for other work."""
    table.clear()
    pa.default_memory_pool().release_unused()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of words."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def blank_separated_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words between ASCII blanks, with A-Z lower-cased."""
    return hashes((text or "").encode("utf-8", "replace").lower().split())


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` words; shorter texts have none."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = mix(out + words[k : k + count] + np.uint64(0x9E3779B97F4A7C15))
    return out


def filter_bits(count: int) -> int:
    """Bits of a filter for ``count`` hashes: 16 for each, so that few others pass, within 128 KB and 128 MB."""
    return 1 << min(30, max(20, (16 * count).bit_length()))


def hash_filter(values: DataFrame, column: str, bits: int) -> np.ndarray:
    """A bit per hash bucket that ``values[column]`` (64-bit hashes) reaches.

    The table has ``bits`` bits (see :func:`filter_bits`), so it can be sent to every
    worker.  It only spares later joins rows that can't match: a set bit
    proves nothing, a clear one proves absence.
    """
    bucket = F.pmod(F.col(column), F.lit(bits))
    words = (
        values.groupBy((bucket / 64).cast("int").alias("word"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bucket % 64).cast("int"))).alias("mask"))
        .toArrow()
    )
    table = np.zeros(bits // 64, np.int64)
    table[words["word"].to_numpy()] = words["mask"].to_numpy()
    return table.view(np.uint64)


def may_contain(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each 64-bit hash, whether its bucket's bit is set in ``table``."""
    bucket = np.mod(values.view(np.int64), np.int64(len(table) * 64)).view(np.uint64)
    return (table[bucket >> np.uint64(6)] >> (bucket & np.uint64(63))) & np.uint64(1) != 0


def set_aside(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` and ``others``, a struct of all columns but the text, so that no name of theirs meets a result's."""
    return docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("others"))


def put_back(changed: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` that :func:`set_aside` packed, with the text as it is now."""
    return changed.select(*(F.col("text") if c == "text" else F.col("others").getField(c).alias(c) for c in columns))


def without_ids(docs: DataFrame, dropped: DataFrame, column: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id isn't in ``dropped``, a stored table of ids alone; null ids stay.

    A filter sized by the dropped ids tells for most rows that they stay, so they aren't
    shuffled.  Only the others meet ``dropped`` in a join.
    """
    table = docs.sparkSession.sparkContext.broadcast(hash_filter(dropped.select(F.xxhash64(column).alias("h")), "h", filter_bits(dropped.count())))

    @F.pandas_udf("boolean")
    def may_go(ids: pd.Series) -> pd.Series:
        return pd.Series(may_contain(table.value, ids.to_numpy()))

    unsure = may_go(F.xxhash64(column))
    return docs.where(~unsure).unionByName(docs.where(unsure).join(dropped, column, "left_anti"))
