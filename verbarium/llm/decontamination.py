"""Finding benchmark passages in documents by winnowed fingerprints."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verbarium.llm.texts import filter_bits, hash_filter, hashes, may_contain, ngram_hashes, row_slices
from verbarium.session import materialize

#: Words are runs of ASCII letters, digits and all characters beyond ASCII (bytes from 0x80 in UTF-8).
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

PRINT_TYPE = "print: long, place: long, length: int, before: array<long>, after: array<long>"
PRINT_COLUMNS = ("print", "place", "length", "before", "after")
ARROW_TYPES = (pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()))


def passage_words(text: str | None) -> np.ndarray:
    """Hashes of a text's words, A-Z lower-cased."""
    return hashes(WORD.findall((text or "").encode("utf-8", "replace").lower()))


def winnow(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of a text and their places: the smallest k-gram hash of each run of ``length`` words, once per place.

    k is half of ``length``, rounded up.  Equal runs have the same smallest k-gram (the first of equals) wherever they
    stand, so a shared run always shares a fingerprint, though only some places are kept.
    """
    k = (length + 1) // 2
    grams = ngram_hashes(words, k)
    if len(words) < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(grams, length - k + 1)
    at = np.unique(np.arange(len(views)) + views.argmin(axis=1))
    return grams[at], at


def with_context(words: np.ndarray, prints: np.ndarray, places: np.ndarray, length: int) -> list[dict]:
    """Fingerprints with the words before them, nearest first, and after them, as far as a run of ``length`` words can reach."""
    k = (length + 1) // 2
    words, reach = words.view(np.int64), length - k
    return [
        {"print": p, "place": at, "length": length, "before": words[max(0, at - reach) : at][::-1].tolist(), "after": words[at + k : at + length].tolist()}
        for p, at in zip(prints.view(np.int64).tolist(), places.tolist())
    ]


def benchmark_prints(items: DataFrame, length: int) -> DataFrame:
    """The fingerprints of ``items`` (``item_id, text``) for runs of ``length`` words; a shorter item is one run."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch):
                for item, text in zip(part.column("item_id").to_pylist(), part.column("text").to_pylist()):
                    words = passage_words(text)
                    if n := min(length, len(words)):
                        rows = with_context(words, *winnow(words, n), n)
                        columns = [pa.array([item] * len(rows), pa.string()), *(pa.array([r[c] for r in rows], t) for c, t in zip(PRINT_COLUMNS, ARROW_TYPES))]
                        yield pa.RecordBatch.from_arrays(columns, ["item_id", *PRINT_COLUMNS])

    return items.select(F.col("item_id").cast("string"), "text").mapInArrow(cut, f"item_id string, {PRINT_TYPE}")


def _agreeing(a: Column, b: Column) -> Column:
    """How many leading elements of two arrays are equal."""
    longest = F.least(F.size(a), F.size(b))
    first_other = F.array_position(F.zip_with(F.slice(a, 1, longest), F.slice(b, 1, longest), lambda x, y: x == y), False)
    return F.when(first_other > 0, first_other - 1).otherwise(longest)


def find_passages(docs: DataFrame, items: DataFrame, length: int = 10) -> tuple[DataFrame, DataFrame]:
    """Find the passages of at least ``length`` words that ``docs`` (``doc_id, text``) share with items.

    Returns two tables: ``doc_id, n_words`` for every row of ``docs``, and the hits
    ``doc_id, start, length, item_id``.  An item of fewer words, but not none, is
    sought as a whole.  A long passage gives several hits that overlap.  Null texts have no words; items with a null id are left out.

    Documents are read once.  Only fingerprints that may belong to an item leave the workers
    (a filter tells), each with the few words around it.  They are joined with the items'
    fingerprints, and each match is extended to both sides as far as the words agree.
    """
    prints = materialize(benchmark_prints(items.where("item_id is not null"), length), "benchmark-prints")
    lengths = sorted(row[0] for row in prints.select("length").distinct().collect())
    known = docs.sparkSession.sparkContext.broadcast(hash_filter(prints.select("print"), "print", filter_bits(prints.count())))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch):
                counts, found = [], []
                for text in part.column("text").to_pylist():
                    words = passage_words(text)
                    counts.append(len(words))
                    near = []
                    for n in lengths:
                        own, places = winnow(words, n)
                        if len(own) and (likely := may_contain(known.value, own)).any():
                            near += with_context(words, own[likely], places[likely], n)
                    found.append(near)
                kind = pa.list_(pa.struct(list(zip(PRINT_COLUMNS, ARROW_TYPES))))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(found, kind)], ["doc_id", "n_words", "near"])

    read = materialize(docs.select("doc_id", "text").mapInArrow(look, f"doc_id long, n_words long, near array<struct<{PRINT_TYPE}>>"), "fingerprints")
    of_items = prints.select("item_id", "print", "length", F.col("before").alias("item_before"), F.col("after").alias("item_after")).distinct()
    met = read.select("doc_id", F.inline("near")).join(of_items, ["print", "length"])
    back, ahead = _agreeing(F.col("before"), F.col("item_before")), _agreeing(F.col("after"), F.col("item_after"))
    extended = met.select("doc_id", (F.col("place") - back).alias("start"), (back + F.ceil(F.col("length") / 2) + ahead).cast("int").alias("found"), "length", "item_id")
    hits = extended.where("found >= length").select("doc_id", "start", F.col("found").alias("length"), "item_id")
    return read.select("doc_id", "n_words"), hits


def contamination(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids`` for every row of ``docs``.

    ``n_hit`` counts the document's words inside any found run, ``item_ids`` lists the
    distinct items found, in string order (empty if none).  Rows that repeat a
    ``doc_id`` share their hits.
    """
    read, hits = find_passages(docs, items, length)
    hits = materialize(hits, "passages")
    runs = hits.select("doc_id", "start", (F.col("start") + F.col("length")).alias("end")).distinct()
    before = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest(F.col("start"), F.coalesce(F.max("end").over(before), F.lit(0))))
    words = runs.select("doc_id", fresh.alias("fresh")).groupBy("doc_id").agg(F.sum("fresh").alias("n_hit"))
    items_of = hits.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    return read.join(words, "doc_id", "left").join(items_of, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")
    )
