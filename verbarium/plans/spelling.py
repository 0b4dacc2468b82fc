"""Spelling suggestions for query terms that the corpus doesn't know."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verbarium.operators.reviews import top_k_per_group
from verbarium.plans.corpus import document_frequency
from verbarium.sources.lists import query_terms, stopword_terms
from verbarium.sources.tables import Tables

#: Query terms of at least this many characters may differ from a suggestion in two characters, shorter ones in one.
LONG_TERM = 6


def _part(text: Column, shift: Column) -> Column:
    """Part ``part`` of ``edits + 1`` even parts of a term of ``length`` characters, taken ``shift`` characters later."""
    start, end = (F.floor((F.col("part") + k) * F.col("length") / (F.col("edits") + 1)).cast("int") for k in (0, 1))
    return F.substring(text, start + shift + 1, end - start)


def suggest_terms(terms: DataFrame, known: DataFrame, k: int = 5) -> DataFrame:
    """``(term, rank, suggestion, distance, df)``: up to ``k`` known terms that a few edits make of each lower-cased term.

    ``known`` has ``term`` and ``df``.  Closer suggestions come first, then more frequent ones.  If ``e`` edits turn one term into
    another and this one is cut into ``e + 1`` parts, one part is left whole and has moved by at most ``e`` characters.  So a known term
    has five keys, its halves and thirds, and is only compared with query terms that hold one of them in its place.
    """
    edits = F.when(F.char_length("term") >= LONG_TERM, 2).otherwise(1)
    size = F.char_length("lower")
    sought = (
        terms.select("term", F.lower("term").alias("lower"), edits.alias("edits"))
        .withColumn("length", F.explode(F.sequence(F.greatest(size - F.col("edits"), F.lit(1)), size + F.col("edits"))))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("edits"))))
        .withColumn("shift", F.explode(F.sequence(-F.col("edits"), F.col("edits"))))
        .select("term", "lower", "edits", "length", "part", _part(F.col("lower"), F.col("shift")).alias("piece"))
        .distinct()
    )
    keys = (
        known.select(F.col("term").alias("suggestion"), "df", F.char_length("term").alias("length"), F.explode(F.array(F.lit(1), F.lit(2))).alias("edits"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("edits"))))
        .withColumn("piece", _part(F.col("suggestion"), F.lit(0)))
    )
    distance = F.levenshtein("lower", "suggestion")
    near = sought.join(keys, ["edits", "length", "part", "piece"]).where(distance <= F.col("edits"))
    near = near.select("term", "suggestion", distance.alias("distance"), "df").distinct()
    ranked = top_k_per_group(near, ["term"], [F.asc("distance"), F.desc("df"), F.asc("suggestion")], k)
    return ranked.select("term", "rank", "suggestion", "distance", "df")


def query_spelling_suggestions(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Known search terms for query terms that no news file contains, such as misspelt or capitalised ones."""
    tables = Tables(spark, folder)
    known, stop = document_frequency(spark, folder).select("term", "df"), stopword_terms(tables.stop_terms(), "default")
    terms = query_terms(tables.search_queries()).select("term").distinct().join(known, "term", "left_anti")
    unknown = terms.withColumn("lower", F.lower("term")).join(stop.withColumnRenamed("term", "lower"), "lower", "left_anti")
    return suggest_terms(unknown.select("term"), known, k)
