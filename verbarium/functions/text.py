"""Column expressions for text: lines, word pieces, search tokens, bodies.

Every function maps Columns to a Column built from Spark's own expressions,
so it stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from verbarium.functions.patterns import (
    BODY_DROP,
    EOL,
    FINAL_EOL,
    FIRST_LINE,
    NONSPACE,
    NONWORD,
    PUNCT,
    TOKEN,
    WORD_RUN,
)


def physical_lines(text: Column) -> Column:
    """Array of the physical lines of ``text``.

    Lines end at ``\\r\\n``, ``\\r`` or ``\\n``; the ends are not kept.  One line
    end at the very end of the text adds no line, and an empty text is a
    single empty line.  A null text gives null.
    """
    return F.split(F.regexp_replace(text, FINAL_EOL, ""), EOL, -1)


def word_pieces(line: Column) -> Column:
    """Array of the pieces of a line cut at every run of non-word characters.

    Empty pieces are kept: a leading or trailing separator run yields an empty
    piece and an empty line is one empty piece.  Case is kept.
    """
    return F.split(line, NONWORD, -1)


def normalize_for_search(text: Column) -> Column:
    """Lower-case and delete ASCII apostrophes; curly apostrophes stay."""
    return F.replace(F.lower(text), F.lit("'"), F.lit(""))


def search_tokens(line: Column) -> Column:
    """Array of the search tokens of a line, in reading order.

    The line is lower-cased, ASCII apostrophes are deleted, and tokens are the
    left-to-right maximal matches of the search-token pattern.
    """
    return F.regexp_extract_all(normalize_for_search(line), F.lit(TOKEN), 0)


def word_runs(text: Column) -> Column:
    """Array of the maximal runs of word characters of ``text``."""
    return F.regexp_extract_all(text, F.lit(WORD_RUN), 0)


def query_line(text: Column) -> Column:
    """The text up to its first ``\\r`` or ``\\n``."""
    return F.regexp_extract(text, FIRST_LINE, 0)


def whitespace_terms(text: Column) -> Column:
    """Array of the whitespace-separated pieces of ``text``, empties dropped."""
    return F.regexp_extract_all(text, F.lit(NONSPACE), 0)


def strip_punctuation(text: Column) -> Column:
    """Delete every character but word characters and whitespace."""
    return F.regexp_replace(text, PUNCT, "")


def strip_symbols(text: Column) -> Column:
    """Delete every character but word characters, whitespace and ``|``."""
    return F.regexp_replace(text, BODY_DROP, "")


def body_text(text: Column, head: int = 1, tail: int = 1, skip: int = 9) -> Column:
    """Lower-cased body of a labelled news item, symbols removed.

    The text is cut into lines that keep their line end as ``\\n`` (the last
    line may have none; an empty text has no lines).  The first ``head`` and
    last ``tail`` lines are dropped, the rest are joined with one space,
    the first ``skip`` characters are dropped and symbols are deleted.  A text
    with ``head + tail`` lines or fewer has an empty body.
    """
    lines = physical_lines(text)
    n_lines = F.when(text == F.lit(""), F.lit(0)).otherwise(F.size(lines))
    keep = n_lines - F.lit(head + tail)
    middle = F.slice(lines, F.lit(head + 1), F.greatest(keep, F.lit(0)))
    # Every middle line is followed by another line, so each had a line end.
    joined = F.array_join(F.transform(middle, lambda x: F.concat(F.lower(x), F.lit("\n"))), " ")
    body = F.when(keep > 0, F.substring(joined, skip + 1, 2147483647)).otherwise(F.lit(""))
    return strip_symbols(body)


def python_str_literal(s: Column) -> Column:
    """Render a string the way a Python ``repr`` writes it.

    Single quotes are used unless the string holds a single quote and no
    double quote.  Backslashes, the active quote and line-control
    characters are escaped, so the literal always reads back equal.  A null
    renders as ``None``.
    """
    escaped = F.replace(s, F.lit("\\"), F.lit("\\\\"))
    for raw, esc in (("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")):
        escaped = F.replace(escaped, F.lit(raw), F.lit(esc))
    use_double = s.contains("'") & ~s.contains('"')
    return (
        F.when(s.isNull(), F.lit("None"))
        .when(use_double, F.concat(F.lit('"'), escaped, F.lit('"')))
        .otherwise(F.concat(F.lit("'"), F.replace(escaped, F.lit("'"), F.lit("\\'")), F.lit("'")))
    )


def python_number_literal(x: Column) -> Column:
    """Render a number as a Python literal; a null renders as ``None``.

    Doubles keep a decimal point or exponent, so they read back as floats.
    """
    return F.coalesce(x.cast("string"), F.lit("None"))
