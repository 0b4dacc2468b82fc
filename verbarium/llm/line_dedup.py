"""Removing lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verbarium.llm.texts import BLANKS, ascii_lower, bind, set_aside
from verbarium.session import materialize


def lines_of(text: Column) -> Column:
    """The lines of a text between line feeds; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_keys(text: Column) -> Column:
    """Per line, a 128-bit hash of the line without blanks at its ends and without A-Z case; null for blank lines."""
    keys = F.split(ascii_lower(F.coalesce(text, F.lit(""))), "\n")
    return F.transform(keys, lambda line: bind(F.btrim(line, F.lit(BLANKS)), lambda key: F.when(key != "", F.unhex(F.md5(key)))))


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_docs`` documents.

    Returns all columns of ``docs`` (with ``doc_id`` and ``text``) with the remaining lines
    joined in their old order as ``text``, plus ``n_lines`` (before dropping) and
    ``n_dropped``; columns of ``docs`` with those two names are replaced.  With
    ``keep_first`` the document with the smallest ``doc_id`` keeps the shared line.

    Every row counts as one document, repeated rows too.  A line that a
    document repeats counts once for it and is dropped everywhere in it.  Blank lines
    stay.  A null text becomes an empty text of one line.

    Lines travel as hashes, counted before the shuffle, so a line found in a
    third of all documents is no burden.  The shared keys are stored once: Spark
    then knows their size, and sends them to the lines if they are few or splits hot keys if not.
    Texts are shuffled at most once, to meet their list of dropped positions.
    """
    docs = docs.drop("n_lines", "n_dropped")
    # Rows that agree in both need the same lines dropped, so together they name a document.
    name = F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))
    keyed = docs.select("doc_id", name.alias("doc"), line_keys(F.col("text")).alias("keys"))
    shared = (
        keyed.select("doc_id", F.explode(F.array_distinct("keys")).alias("key"))
        .where("key is not null")
        .groupBy("key")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
        .where(F.col("n") >= min_docs)
        .drop("n")
    )
    shared = materialize(shared, "shared-lines")
    lines = keyed.select("doc_id", "doc", F.posexplode("keys").alias("at", "key")).where("key is not null")
    dropped = lines.join(shared, "key")
    if keep_first:
        dropped = dropped.where(~F.col("doc_id").eqNullSafe(F.col("first")))
    dropped = dropped.groupBy("doc").agg(F.collect_set("at").alias("dropped"))

    lines, gone = lines_of(F.col("text")), F.coalesce("dropped", F.array().cast("array<int>"))
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    text = bind(lines, lambda all_lines: F.array_join(F.transform(stay, lambda at: all_lines[at]), "\n"))
    joined = set_aside(docs).withColumn("doc", name).join(dropped.withColumnRenamed("doc", "of"), F.col("doc").eqNullSafe(F.col("of")), "left")
    left = F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(text)
    return joined.select(
        *(left.alias("text") if c == "text" else F.col("others").getField(c).alias(c) for c in docs.columns),
        F.size(lines).cast("long").alias("n_lines"),
        F.size(gone).cast("long").alias("n_dropped"),
    )
