"""Term statistics and TF-IDF weights over a sparse ``(unit, term, tf)`` table.

Weights are kept sparse: a document has one row per term it contains and an
absent term has weight 0.  The same functions serve documents (unit
``doc_id``) and lines (unit ``doc_id, line_no`` with the document as the
corpus), so weighting is written once.

The corpus size ``N`` enters as a scalar subquery: Spark evaluates it once
and inlines the value, with no join and no collection on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def term_frequency(terms: DataFrame, unit: list[str]) -> DataFrame:
    """``(*unit, term, tf)``: uses of every term in every unit."""
    return terms.groupBy(*unit, "term").agg(F.count(F.lit(1)).alias("tf"))


def document_frequency(tf: DataFrame) -> DataFrame:
    """``(term, df)``: units containing each term.

    A partial count per task precedes the shuffle on ``term``, so a term found
    in a third of all documents still sends one row per task.
    """
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def row_count(table: DataFrame) -> Column:
    """The number of rows of ``table`` as a scalar-subquery column."""
    return table.select(F.count(F.lit(1))).scalar()


def idf_table(df: DataFrame, n_units: Column) -> DataFrame:
    """``(term, df, idf)`` with the unsmoothed ``idf = log10(N / df)``."""
    return df.select("term", "df", F.log10(n_units / F.col("df")).alias("idf"))


def log_tf(tf: Column) -> Column:
    """Sublinear term frequency ``1 + log10(tf)``."""
    return F.lit(1.0) + F.log10(tf)


def tfidf_weights(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """``tf`` joined to ``idf`` on the term, with ``weight = (1 + log10 tf) * idf``.

    The IDF table grows with the vocabulary, so the join is left to Spark's
    planner and adaptive execution (skewed terms are split at run time).
    """
    return tf.join(idf.select("term", "idf"), "term").withColumn("weight", log_tf(F.col("tf")) * F.col("idf"))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, 0.0 where the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def normalize_weights(weights: DataFrame, unit: list[str], norm: str | None = "l2") -> DataFrame:
    """Scale each unit's weights: ``'l2'`` to unit length, ``'sumsq'`` by the sum of squares.

    ``norm=None`` returns the weights unchanged.  A unit whose weights are all
    0 keeps weights of 0.0.
    """
    if norm is None:
        return weights
    if norm not in ("l2", "sumsq"):
        raise ValueError(f"unknown norm {norm!r}")
    # A window holds one unit's terms, and the weights are computed once.
    squares = F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy(*unit))
    return weights.withColumn("weight", safe_ratio(F.col("weight"), F.sqrt(squares) if norm == "l2" else squares))


def ordered_index(values: DataFrame, column: str, name: str) -> DataFrame:
    """Give every row its 0-based position in ascending order of ``column``.

    Values must be distinct.  Rows are range-partitioned and sorted, each
    partition numbers its rows locally, and a table of per-partition counts
    (one row per partition, hence small) supplies each partition's offset.
    No step moves all rows into one task.  The locally numbered rows are
    stored once in the shared folder, so the counts and the numbering always
    come from the same partitioning, whatever is recomputed later.
    """
    from verbarium.session import materialize, target_partitions

    ranged = materialize(
        values.repartitionByRange(target_partitions(values.sparkSession), column)
        .sortWithinPartitions(column)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", 33)),
        "ordered",
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    local = F.col("_mid") - F.shiftleft(F.col("_part"), 33)
    return ranged.join(F.broadcast(offsets), "_part").select(
        *values.columns, (F.col("_offset") + local).cast("bigint").alias(name)
    )


def vocabulary_index(terms: DataFrame) -> DataFrame:
    """``(term, term_idx)``: distinct terms numbered in code-point order from 0."""
    return ordered_index(terms.select("term").distinct(), "term", "term_idx")


def term_count_map(tf: DataFrame, units: DataFrame, unit: str = "doc_id") -> DataFrame:
    """``(doc_id, counts)``: each unit's term counts as a map; empty for a unit without terms."""
    maps = tf.groupBy(unit).agg(F.map_from_entries(F.collect_list(F.struct("term", "tf"))).alias("counts"))
    empty = F.create_map().cast("map<string,bigint>")
    return units.select(unit).join(maps, unit, "left").select(unit, F.coalesce("counts", empty).alias("counts"))


def sparse_vectors(weights: DataFrame, vocab: DataFrame, units: DataFrame) -> DataFrame:
    """``(doc_id, size, indices, values)``: each unit's weights as a sparse vector in vocabulary order.

    ``size`` is the vocabulary width; indices ascend.  A unit without terms
    gets empty arrays.  Each row holds one unit's own terms only.
    """
    entries = (
        weights.join(vocab, "term")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("term_idx", "weight"))).alias("_e"))
    )
    return units.select("doc_id").join(entries, "doc_id", "left").select(
        "doc_id",
        row_count(vocab).alias("size"),
        F.coalesce(F.col("_e.term_idx"), F.array().cast("array<bigint>")).alias("indices"),
        F.coalesce(F.col("_e.weight"), F.array().cast("array<double>")).alias("values"),
    )


def dense_vectors(weights: DataFrame, vocab: DataFrame, units: DataFrame) -> DataFrame:
    """``(doc_id, vector)``: weights laid out in vocabulary order, zero-filled.

    Every vector has the vocabulary's width ``V``; a unit without terms gets
    ``V`` zeros.  Dense output costs ``V`` doubles per unit; :func:`sparse_vectors` doesn't.
    Vectors are laid out one by one, so a task never holds a batch of them.
    """
    zeros = lambda n: F.array_repeat(F.lit(0.0), n.cast("int"))
    last = F.coalesce(F.get("indices", F.size("indices") - 1), F.lit(-1))
    # Every weight follows the zeros between the place before it and its own.
    before = lambda k: F.coalesce(F.get("indices", k - 1), F.lit(-1))
    filled = F.transform("values", lambda value, k: F.concat(zeros(F.get("indices", k) - before(k) - 1), F.array(value)))
    vector = F.concat(F.flatten(filled), zeros(F.col("size") - last - 1))
    return sparse_vectors(weights, vocab, units).select("doc_id", vector.alias("vector"))
