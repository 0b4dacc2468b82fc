"""Word counting with the classic splitting rules.

Texts are cut into physical lines first and every line into pieces at runs of
non-word characters.  Empty pieces are counted, as the original line-based
word count does: a line that starts or ends with a separator, or is empty,
adds an empty word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verbarium.functions.text import physical_lines, word_pieces


def text_lines(texts: DataFrame, text_col: str) -> DataFrame:
    """``(line)`` for every physical line of every non-null text."""
    return texts.where(F.col(text_col).isNotNull()).select(F.explode(physical_lines(F.col(text_col))).alias("line"))


def words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(word)`` for every piece of every line, empty pieces included."""
    return lines.select(F.explode(word_pieces(F.col(line_col))).alias("word"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(word, n)``: occurrences of every distinct piece, case-sensitive.

    Counting is a partial aggregate per task followed by one shuffle on the
    word, so a very common word costs one row per task, not one per use.
    """
    return words(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def text_word_count(texts: DataFrame, text_col: str) -> DataFrame:
    """Word count over all texts of a column; null texts add nothing."""
    return word_count(text_lines(texts, text_col))


def piece_lengths(texts: DataFrame, text_col: str) -> DataFrame:
    """``(length)``: non-empty pieces per non-null text, computed row by row."""
    pieces = F.flatten(F.transform(physical_lines(F.col(text_col)), lambda line: word_pieces(line)))
    return texts.where(F.col(text_col).isNotNull()).select(
        F.size(F.filter(pieces, lambda p: p != F.lit(""))).cast("bigint").alias("length")
    )
