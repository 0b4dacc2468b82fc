"""Words that stand together in the news corpus: typical phrases, and passages that answer a query."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verbarium.functions.text import physical_lines
from verbarium.operators.reviews import top_k_per_group, top_k_ranked
from verbarium.operators.tokens import document_terms, document_tokens, line_tokens
from verbarium.session import materialize
from verbarium.sources.corpus import news_corpus
from verbarium.sources.lists import query_terms, stopword_terms
from verbarium.sources.tables import Tables


def _log_likelihood(n: Column, first: Column, second: Column, total: Column) -> Column:
    """How surely two words attract each other: the log-likelihood ratio of their table of joint and separate uses."""
    cells = [
        (n, first * second), (first - n, first * (total - second)),
        (second - n, (total - first) * second), (total - first - second + n, (total - first) * (total - second)),
    ]
    parts = [F.when(cell > 0, cell * F.ln(cell / (expected / total))).otherwise(0.0) for cell, expected in cells]
    return 2 * reduce(lambda a, b: a + b, parts)


def typical_phrases(docs: DataFrame, stopwords: DataFrame, k: int = 100) -> DataFrame:
    """``(rank, first_term, second_term, n, score)``: the pairs of neighbouring terms that occur most clearly more often than by chance.

    Neighbours are search tokens of one line with nothing but stopwords between them.
    """
    following = F.lead("term").over(Window.partitionBy("doc_id", "line_no").orderBy("k"))
    pairs = line_tokens(docs, stopwords).select(F.col("term").alias("first_term"), following.alias("second_term")).where("second_term IS NOT NULL")
    counts = materialize(pairs.groupBy("first_term", "second_term").agg(F.count(F.lit(1)).alias("n")), "phrases")
    uses = lambda term, name: counts.groupBy(term).agg(F.sum("n").cast("double").alias(name))
    both = counts.join(uses("first_term", "a"), "first_term").join(uses("second_term", "b"), "second_term")
    both = both.withColumn("total", counts.select(F.sum("n").cast("double")).scalar())
    attracted = both.where(F.col("n") > F.col("a") * F.col("b") / F.col("total"))
    score = F.round(_log_likelihood(F.col("n"), F.col("a"), F.col("b"), F.col("total")), 3)
    scored = attracted.select("first_term", "second_term", "n", score.alias("score"))
    return top_k_ranked(scored, [F.desc("score"), F.asc("first_term"), F.asc("second_term")], k)


def closest_passages(docs: DataFrame, stopwords: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, doc_id, n_tokens, first_line, last_line, text)``: the ``k`` documents with the shortest passages that hold all terms.

    A document offers its shortest passage, the earliest on ties.  Only documents that hold all terms of a query are
    given token positions.
    """
    terms = query_terms(queries).select("query_id", "term").distinct()
    wanted = materialize(terms.join(terms.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_terms")), "query_id"), "wanted")
    holding = document_terms(docs, stopwords, once=True).join(wanted, "term").groupBy("query_id", "doc_id", "n_terms").agg(F.count(F.lit(1)).alias("n"))
    holding = materialize(holding.where("n = n_terms").select("query_id", "doc_id"), "holding")
    inside = docs.join(holding.select("doc_id").distinct(), "doc_id", "left_semi")
    hits = document_tokens(inside, stopwords).join(wanted, "term").join(holding, ["query_id", "doc_id"])

    # A passage that ends at a hit starts at the earliest of the last places of all terms up to there.
    place = F.struct("pos", "line_no")
    up_to_here = Window.partitionBy("query_id", "doc_id", "other").orderBy("pos")
    last = F.max(F.when(F.col("term") == F.col("other"), place)).over(up_to_here)
    ends = hits.join(wanted.select("query_id", F.col("term").alias("other")), "query_id").withColumn("last", last)
    passages = ends.groupBy("query_id", "doc_id", "n_terms", place.alias("end")).agg(F.min("last").alias("start"), F.count("last").alias("n"))
    length = (F.col("end.pos") - F.col("start.pos") + 1).alias("n_tokens")
    shortest = passages.where("n = n_terms").groupBy("query_id", "doc_id").agg(F.min(F.struct(length, "start", "end")).alias("p"))
    offered = shortest.select("query_id", "doc_id", "p.n_tokens", F.col("p.start.line_no").alias("first_line"), F.col("p.end.line_no").alias("last_line"))
    top = materialize(top_k_per_group(offered, ["query_id"], [F.asc("n_tokens"), F.asc("doc_id")], k), "passages")
    lines = F.slice(physical_lines(F.col("text")), F.col("first_line") + 1, F.col("last_line") - F.col("first_line") + 1)
    return docs.join(top, "doc_id").select("query_id", "rank", "doc_id", "n_tokens", "first_line", "last_line", F.array_join(lines, "\n").alias("text"))


# Jobs over a folder of tables -------------------------------------------------


def news_phrases(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The hundred two-word phrases that are most typical of the news corpus."""
    tables = Tables(spark, folder)
    return typical_phrases(news_corpus(tables.news_files()), stopword_terms(tables.stop_terms(), "default"), k)


def proximity_search(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every query, the ten news files in which all its terms stand closest together, with the passage."""
    tables = Tables(spark, folder)
    return closest_passages(news_corpus(tables.news_files()), stopword_terms(tables.stop_terms(), "default"), tables.search_queries(), k)
