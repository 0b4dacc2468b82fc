"""Text and table sinks.

Text outputs are lines of Python tuple literals, so any reader can load them
with ``ast.literal_eval``.  Every sink refuses to overwrite an existing path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verbarium.functions.text import python_number_literal, python_str_literal


def tuple_line(*parts: Column) -> Column:
    """``(a, b, ...)`` from already rendered parts."""
    pieces: list[Column] = [F.lit("(")]
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(", "))
        pieces.append(part)
    pieces.append(F.lit(")"))
    return F.concat(*pieces)


def write_text_parts(lines: DataFrame, path: str, column: str = "value") -> None:
    """Write one line per row as text part files, one per partition."""
    lines.select(column).write.mode("errorifexists").text(path)


def write_single_text_file(lines: DataFrame, path: str, order: list[str], column: str = "value") -> None:
    """Write a small ranked result as exactly one text file, in ``order``.

    The rows are brought into one task, so use this only for bounded outputs
    such as a top-k report.
    """
    lines.repartition(1).sortWithinPartitions(*order).select(column).write.mode("errorifexists").text(path)


def write_text_file_per_group(lines: DataFrame, path: str, group: str, order: list[str], column: str = "value") -> None:
    """Write one text file per value of ``group`` (a ``group=value`` folder each).

    Each group's rows go to one task, so use this for groups of bounded size.
    """
    from verbarium.session import target_partitions

    (
        lines.repartition(target_partitions(lines.sparkSession), group)
        .sortWithinPartitions(group, *order)
        .select(group, column)
        .write.mode("errorifexists")
        .partitionBy(group)
        .text(path)
    )


def read_text_lines(spark, path: str) -> DataFrame:
    """Read back the lines of a written text folder, in file order, numbered from 1.

    Meant for the bounded single-file outputs above: the numbering runs in
    one task.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_name").alias("_f"), F.monotonically_increasing_id().alias("_i")
    )
    from pyspark.sql import Window

    return lines.select(
        F.row_number().over(Window.orderBy("_f", "_i")).cast("int").alias("rank"), "line"
    )


def word_count_lines(counts: DataFrame) -> DataFrame:
    """``(word, n)`` tuple text of every word-count row."""
    return counts.select(tuple_line(python_str_literal(F.col("word")), python_number_literal(F.col("n"))).alias("value"))
