"""Cosine relevance of sparse TF-IDF vectors to keyword queries, and ranking.

``score = sum over query terms q of w(unit, q) / (sqrt(|Q|) * |unit|)``.
The dot product only needs the units' weights for query terms, so it is a
join of the (small) query-vector table to the weights on ``term``; the vector
length needs all of a unit's weights and is a grouped sum.  Units that share
no term with a query score 0 and are never materialised, except where a
result asks for every (query, unit) pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verbarium.operators.reviews import top_k_per_group
from verbarium.operators.tfidf import safe_ratio


def query_vectors(query_terms: DataFrame) -> DataFrame:
    """``(query_id, term, qtf, qn)`` of list-mode queries, one small table.

    ``qtf`` counts a term's repeats in the query and ``qn`` is the query's
    length, unknown terms and repeats included.
    """
    qtf = query_terms.groupBy("query_id", "term").agg(F.count(F.lit(1)).alias("qtf"))
    return qtf.withColumn("qn", F.sum("qtf").over(Window.partitionBy("query_id")))


def onehot_query_vectors(query_terms: DataFrame, vocab_terms: DataFrame) -> DataFrame:
    """The one-hot form: distinct query terms that are in the vocabulary, each once."""
    known = query_terms.select("query_id", "term").distinct().join(vocab_terms.select("term"), "term")
    return known.select(
        "query_id", "term", F.lit(1).cast("bigint").alias("qtf"),
        F.count(F.lit(1)).over(Window.partitionBy("query_id")).alias("qn"),
    )


def sparse_cosine(
    weights: DataFrame,
    queries: DataFrame,
    unit: list[str],
    pairs: list[str] | None = None,
) -> DataFrame:
    """``(query_id, *unit, score)`` for units sharing at least one term with a query.

    ``queries`` is a query-vector table ``(query_id, term, qtf, qn)``;
    ``pairs`` names extra columns of it that must also match the weights
    (for line scoring, the document each query is restricted to).  The dot
    product and the query size come out of one aggregation over the matching
    weights; vector lengths are a hash aggregate over all weights (one row
    per unit and task before the shuffle) joined to the scored units only.
    """
    keys = ["term"] + (pairs or [])
    dots = (
        weights.join(queries, keys)
        .groupBy("query_id", *unit)
        .agg(F.sum(F.col("weight") * F.col("qtf")).alias("_dot"), F.max("qn").alias("_qn"))
    )
    norms = weights.groupBy(*unit).agg(F.sum(F.col("weight") * F.col("weight")).alias("_norm2"))
    score = safe_ratio(F.col("_dot"), F.sqrt(F.col("_qn").cast("double")) * F.sqrt("_norm2"))
    return dots.join(norms, unit).select("query_id", *unit, score.alias("score"))


def index_cosine(tf: DataFrame, idf: DataFrame, queries: DataFrame, unit: list[str]) -> DataFrame:
    """``(query_id, *unit, score)`` from a term table ``tf`` and an IDF table.

    Scores equal :func:`sparse_cosine` over ``tfidf_weights(tf, idf)``, but
    the dot product joins the small query table to the term table first, so
    only the query terms meet the IDF table.  The full weight table is built
    once, for the vector lengths.
    """
    from verbarium.operators.tfidf import log_tf, tfidf_weights

    matched = tf.join(queries, "term").join(idf.select("term", "idf"), "term")
    dots = matched.groupBy("query_id", *unit).agg(
        F.sum(log_tf(F.col("tf")) * F.col("idf") * F.col("qtf")).alias("_dot"), F.max("qn").alias("_qn")
    )
    norms = tfidf_weights(tf, idf).groupBy(*unit).agg(F.sum(F.col("weight") * F.col("weight")).alias("_norm2"))
    score = safe_ratio(F.col("_dot"), F.sqrt(F.col("_qn").cast("double")) * F.sqrt("_norm2"))
    return dots.join(norms, unit).select("query_id", *unit, score.alias("score"))


def full_score_grid(scores: DataFrame, queries: DataFrame, units: DataFrame, unit: list[str]) -> DataFrame:
    """Every (query, unit) pair with its score, 0.0 for pairs without one.

    The result holds ``|queries| x |units|`` rows by definition, so only use it
    where every pair is asked for; rankings use :func:`top_k_with_fallback`.
    """
    grid = queries.select("query_id").crossJoin(units.select(*unit))
    return grid.join(scores, ["query_id", *unit], "left").select(
        "query_id", *unit, F.coalesce("score", F.lit(0.0)).alias("score")
    )


def top_k_with_fallback(
    scores: DataFrame, queries: DataFrame, units: DataFrame, k: int = 10, unit: str = "doc_id", digits: int = 6
) -> DataFrame:
    """``(query_id, rank, unit, score)``: the ``k`` best units of every query.

    Scores are rounded to ``digits`` before ranking and ties go to the smaller
    id.  Units without a score rank with 0.0, so when fewer than ``k`` units
    score, the smallest ids fill the list.  Only the ``k`` smallest ids can
    ever fill a slot, so those ``k`` (a bounded list) are the only zero-score
    candidates added; the full grid of pairs is never built.

    A unit can appear twice among the candidates (scored and as a filler),
    so the first ``2k`` rows of each query are kept, de-duplicated and
    ranked again; those steps reuse the partitioning by query.
    """
    order = [F.desc("score"), F.asc(unit)]
    rounded = scores.select("query_id", unit, F.round("score", digits).alias("score"))
    smallest = units.select(unit).orderBy(unit).limit(k).select(F.collect_list(unit)).scalar()
    fallback = queries.select("query_id", F.explode(smallest).alias(unit), F.lit(0.0).alias("score"))
    head = top_k_per_group(rounded.unionByName(fallback), ["query_id"], order, 2 * k)
    distinct = head.groupBy("query_id", unit).agg(F.max("score").alias("score"))
    ranked = top_k_per_group(distinct, ["query_id"], order, k)
    return ranked.select("query_id", "rank", unit, "score")


def best_line(
    line_scores: DataFrame, pairs: DataFrame, lines: DataFrame, digits: int = 6
) -> DataFrame:
    """``(query_id, doc_id, line_no, line, line_score)`` for every (query, doc) in ``pairs``.

    The best line has the highest rounded score, the earliest on ties.  Lines
    without a score rank with 0.0, so when no line scores above 0 the first
    line (``line_no`` 0, present in every document) is chosen.
    """
    rounded = line_scores.select(
        "query_id", "doc_id", "line_no", F.round("score", digits).alias("line_score")
    ).where(F.col("line_score") > 0)
    top = top_k_per_group(rounded, ["query_id", "doc_id"], [F.desc("line_score"), F.asc("line_no")], 1).drop("rank")
    chosen = pairs.select("query_id", "doc_id").join(top, ["query_id", "doc_id"], "left").select(
        "query_id",
        "doc_id",
        F.coalesce("line_no", F.lit(0)).alias("line_no"),
        F.coalesce("line_score", F.lit(0.0)).alias("line_score"),
    )
    return chosen.join(lines.select("doc_id", "line_no", "line"), ["doc_id", "line_no"]).select(
        "query_id", "doc_id", "line_no", "line", "line_score"
    )
