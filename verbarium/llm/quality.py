"""Quality rules over texts: measures and a table of thresholds, compiled into one projection."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verbarium.llm.texts import BLANKS, bind

SYMBOLS = "[#*$%&|<>]"
WINDOW = 8

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was on with as be at by this have from or an are not which "
    "der die und das den von zu mit ist im nicht ein eine auf dem des sich auch "
    "le la les de et des un une du en que est pour dans qui sur pas au "
    "el los las y que en una por con del se para su al lo como no es"
).split()

#: measure, least and greatest accepted value (null: no limit).  Ratios are per word or per line.
RULES = (
    ("n_words", 20, None),
    ("mean_word_chars", 2, 20),
    ("symbols_per_word", None, 0.1),
    ("stop_words_per_word", 0.02, None),
    ("dup_lines_per_line", None, 0.5),
)


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))


def _repeated_words(words: Column) -> Column:
    """Words inside runs of 8 words that occur twice or more in the text.

    Runs are compared by 64-bit hashes.  Most texts repeat none, which one
    hash set tells; the others sort their runs to find the repeated positions.
    """

    def covered(runs: Column) -> Column:
        by_hash = F.array_sort(F.transform(runs, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        repeated = bind(
            by_hash,
            lambda s: F.filter(
                s,
                lambda x, k: ((k > 0) & (F.get(s, k - 1)["h"] == x["h"])) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)),
            ),
        )
        places = F.sort_array(F.transform(repeated, lambda x: x["at"]))
        steps = bind(places, lambda p: F.transform(p, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - at, F.lit(WINDOW)))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def runs_of(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda at: F.xxhash64(*(F.get(hashes, at + k) for k in range(WINDOW))))

    def repeated_in(hashes: Column) -> Column:
        count = bind(runs_of(hashes), lambda runs: F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(covered(runs)))
        return F.when(F.size(hashes) < WINDOW, 0).otherwise(count)

    return bind(F.transform(words, lambda w: F.xxhash64(w)), repeated_in)


def text_measures(text: Column) -> Column:
    """A struct of counts over one text, made of built-in expressions only.

    ``n_words`` and ``word_chars`` (words stand between ASCII blanks),
    ``n_symbols``, ``n_lines`` and ``n_dup_lines`` (lines with a word; equal to an
    earlier one), ``n_repeat_words`` (words in repeated runs of 8) and
    ``n_stop_words``.  A null text counts as an empty one: all counts are 0.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")

    def measures(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        )

    return bind(_words(text), lambda words: bind(lines, lambda lines: measures(words, lines)))


def base_failed(m: Column) -> Column:
    """Too short, or more than 30 % of the words in repeated runs."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def passes(m: Column, rules=RULES) -> Column:
    """Whether measures ``m`` keep every threshold of ``rules``; a ratio without words or lines is 0."""
    per = lambda part, whole: F.when(m[whole] > 0, m[part] / m[whole]).otherwise(0.0)
    values = {
        "n_words": m["n_words"],
        "mean_word_chars": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "stop_words_per_word": per("n_stop_words", "n_words"),
        "dup_lines_per_line": per("n_dup_lines", "n_lines"),
    }
    checks = [values[name] >= low for name, low, _ in rules if low is not None]
    checks += [values[name] <= high for name, _, high in rules if high is not None]
    return reduce(lambda a, b: a & b, checks, F.lit(True))


def judge_quality(docs: DataFrame, rules=RULES) -> DataFrame:
    """All columns of ``docs`` (with ``text``) plus ``quality``: measures, ``base_failed`` and ``kept``.

    One projection over each row, without a shuffle; a column of ``docs``
    named ``quality`` is replaced.  Null, empty and blank texts are not kept.
    """
    measured = docs.withColumn("quality", text_measures(F.col("text")))
    m = F.col("quality")
    failed = base_failed(m)
    return measured.withColumn("quality", F.struct("quality.*", failed.alias("base_failed"), (~failed & passes(m, rules)).alias("kept")))
