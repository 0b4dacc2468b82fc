"""News corpus sources: the file table, a folder of files, numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verbarium.functions.text import physical_lines


def news_corpus(news_files: DataFrame) -> DataFrame:
    """``(doc_id, text)`` with ``doc_id`` the file name.

    Texts are tokenised in the tasks that read them; only terms are shuffled.
    """
    return news_files.select(F.col("file_name").alias("doc_id"), F.col("content").alias("text"))


def read_document_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file of ``folder`` as one document: ``(doc_id, text)``.

    ``doc_id`` is the exact file name without its folder and ``text`` the whole
    content, line ends included.  Empty files and names starting with ``.``
    or ``_`` give no row.
    """
    raw = spark.read.text(folder, wholetext=True)
    # The metadata column holds the URL-encoded name; a literal '+' must
    # survive the decoding.
    encoded = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    named = raw.select(F.url_decode(encoded).alias("doc_id"), F.col("value").alias("text"))
    # Spark's own listing lets through names such as "_a=b.txt".
    return named.where(~F.col("doc_id").startswith("_") & (F.col("text") != ""))


def numbered_lines(docs: DataFrame) -> DataFrame:
    """Physical lines of every document: ``(doc_id, line_no, line)``.

    Lines are numbered from 0; ends are removed, blank lines kept, one final
    line end adds no line and an empty text is one empty line.
    """
    return docs.select("doc_id", F.posexplode(physical_lines(F.coalesce(F.col("text"), F.lit("")))).alias("line_no", "line"))


def lines_per_document(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_lines)`` counted from the text, without exploding it."""
    return docs.select("doc_id", F.size(physical_lines(F.coalesce(F.col("text"), F.lit("")))).cast("bigint").alias("n_lines"))


def read_text_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files read as one row per line: ``(line)``; line ends are not kept."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def write_token_corpus(tokens: DataFrame, path: str) -> None:
    """Save ``(doc_id, tokens)`` as a token corpus: one Parquet row per document, tokens joined by spaces."""
    tokens.select("doc_id", F.array_join("tokens", " ").alias("token_text")).write.mode("errorifexists").parquet(path)


def read_token_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Load a saved token corpus: ``(doc_id, k, term)`` for every whitespace-separated token."""
    from verbarium.functions.text import whitespace_terms

    saved = spark.read.parquet(path)
    return saved.select("doc_id", F.posexplode(whitespace_terms(F.col("token_text"))).alias("k", "term"))
