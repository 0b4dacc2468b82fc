"""Search tokens of documents and lines.

A search token is a lower-cased word token with ASCII apostrophes deleted,
at least two characters long, that equals no stopword.  Stopwords are removed
with an anti-join; the stopword table is tiny, so Spark's size check makes it
a broadcast and the token stream keeps its partitioning by document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verbarium.functions.text import physical_lines, search_tokens, word_runs


def _drop_stopwords(tokens: DataFrame, stopwords: DataFrame | None) -> DataFrame:
    if stopwords is None:
        return tokens
    return tokens.join(stopwords.select("term"), "term", "left_anti")


def line_tokens(docs: DataFrame, stopwords: DataFrame | None) -> DataFrame:
    """``(doc_id, line_no, k, term)``: kept tokens with their line and in-line position."""
    lines = docs.select("doc_id", F.posexplode(physical_lines(F.coalesce(F.col("text"), F.lit("")))).alias("line_no", "line"))
    toks = lines.select("doc_id", "line_no", F.posexplode(search_tokens(F.col("line"))).alias("k", "term"))
    return _drop_stopwords(toks.where(F.length("term") >= 2), stopwords)


def document_terms(docs: DataFrame, stopwords: DataFrame | None, once: bool = False) -> DataFrame:
    """``(doc_id, term)``: kept tokens of every document, one row per use, or with ``once`` one per row of ``docs``.

    Tokens never span a line end, so the whole text is tokenised at once
    without cutting it into lines first.
    """
    found = search_tokens(F.coalesce(F.col("text"), F.lit("")))
    toks = docs.select("doc_id", F.explode(F.array_distinct(found) if once else found).alias("term"))
    return _drop_stopwords(toks.where(F.length("term") >= 2), stopwords)


def document_tokens(docs: DataFrame, stopwords: DataFrame | None) -> DataFrame:
    """``(doc_id, line_no, pos, term)`` with ``pos`` counting kept tokens from 0."""
    toks = line_tokens(docs, stopwords)
    w = Window.partitionBy("doc_id").orderBy("line_no", "k")
    return toks.select("doc_id", "line_no", (F.row_number().over(w) - 1).cast("int").alias("pos"), "term")


def body_terms(bodies: DataFrame, stopwords: DataFrame | None, id_col: str = "doc_id", body_col: str = "body") -> DataFrame:
    """``(doc_id, term)``: word runs of every body, stopwords removed, one row per use."""
    toks = bodies.select(F.col(id_col).alias("doc_id"), F.explode(word_runs(F.col(body_col))).alias("term"))
    return _drop_stopwords(toks, stopwords)


def ordered_token_arrays(ids: DataFrame, tokens: DataFrame, stopwords: DataFrame | None) -> DataFrame:
    """``(doc_id, tokens)`` from ``(doc_id, k, term)`` rows: kept terms in ``k`` order.

    Every id of ``ids`` gets a row; an id without kept terms gets an empty
    array.  Each array holds one document's tokens, so it is bounded by the
    document's own size.
    """
    kept = _drop_stopwords(tokens, stopwords)
    packed = kept.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("k", "term"))).alias("_t"))
    return (
        ids.select("doc_id")
        .join(packed, "doc_id", "left")
        .select("doc_id", F.coalesce(F.col("_t.term"), F.array().cast("array<string>")).alias("tokens"))
    )


def body_token_arrays(bodies: DataFrame, stopwords: DataFrame | None) -> DataFrame:
    """``(doc_id, tokens)``: every body's kept word runs in order, an empty array if none."""
    toks = bodies.select("doc_id", F.posexplode(word_runs(F.col("body"))).alias("k", "term"))
    return ordered_token_arrays(bodies, toks, stopwords)
