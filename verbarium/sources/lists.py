"""Stopword lists and keyword queries, from raw lines to tidy tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verbarium.functions.text import query_line, strip_punctuation, whitespace_terms


def stopword_terms(stop_terms: DataFrame, list_name: str = "default") -> DataFrame:
    """Stopwords of one list, repeats kept: each raw line minus one trailing ``\\r``.

    Nothing else changes: case, leading spaces and apostrophes stay, and a
    blank line makes the empty string a stopword.  Anti-joins against this
    table need no de-duplication, which saves a shuffle per use.
    """
    return stop_terms.where(F.col("list_name") == F.lit(list_name)).select(
        F.regexp_replace("line", r"\r\z", "").alias("term")
    )


def stopword_set(stop_terms: DataFrame, list_name: str = "default") -> DataFrame:
    """Distinct stopwords of one list, as :func:`stopword_terms`.  Output ``(term)``."""
    return stopword_terms(stop_terms, list_name).distinct()


def stopword_terms_stripped(stop_terms: DataFrame, list_name: str = "default") -> DataFrame:
    """Stopwords of one list with punctuation deleted from each entry, repeats kept."""
    return stopword_terms(stop_terms, list_name).select(strip_punctuation(F.col("term")).alias("term"))


def stopword_set_stripped(stop_terms: DataFrame, list_name: str = "default") -> DataFrame:
    """Distinct stopwords of one list with punctuation deleted from each entry."""
    return stopword_terms_stripped(stop_terms, list_name).distinct()


def read_stopword_file(spark, path: str) -> DataFrame:
    """Stopwords from a text file with one entry per line (``\\r\\n`` or ``\\n``)."""
    lines = spark.read.text(path).select(F.lit("file").alias("list_name"), F.col("value").alias("line"))
    return stopword_terms(lines, "file")


def query_terms(search_queries: DataFrame) -> DataFrame:
    """Terms of each query's first line, in order: ``(query_id, pos, term)``.

    The query is the text up to its first line end, split at whitespace runs.
    Terms keep their case, punctuation and repeats; empty and blank queries
    give no rows.
    """
    return search_queries.select(
        "query_id", F.posexplode(whitespace_terms(query_line(F.col("query_text")))).alias("pos", "term")
    )


def read_query_file(spark, path: str, query_id: int = 0) -> DataFrame:
    """A one-query table ``(query_id, query_text)`` from a query file."""
    return spark.read.text(path, wholetext=True).select(
        F.lit(query_id).cast("bigint").alias("query_id"), F.col("value").alias("query_text")
    )
