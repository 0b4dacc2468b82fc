"""News-corpus jobs: lines, tokens, term statistics and TF-IDF weights.

Each job takes a session and the folder holding the input tables and returns
a lazy DataFrame.  The building blocks are shared through
:class:`CorpusStats`, so one term table feeds every statistic derived from it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verbarium.functions.text import body_text
from verbarium.operators import tfidf as tw
from verbarium.operators.reviews import top_k_ranked
from verbarium.operators.tokens import document_terms, document_tokens, line_tokens
from verbarium.operators.wordcount import text_word_count
from verbarium.session import fresh_path, materialize
from verbarium.sources import corpus as src
from verbarium.sources.lists import query_terms, stopword_set, stopword_set_stripped, stopword_terms
from verbarium.sources.sinks import word_count_lines, write_text_parts
from verbarium.sources.tables import Tables


class CorpusStats:
    """Search-term statistics of a news corpus with one stopword list.

    Texts are tokenised where they are read, and only their terms are shuffled.
    """

    def __init__(self, news_files: DataFrame, stopwords: DataFrame):
        self.files = news_files
        self.docs = src.news_corpus(news_files)
        self.stopwords = stopwords

    @classmethod
    def from_tables(cls, tables: Tables, list_name: str = "default") -> "CorpusStats":
        return cls(tables.news_files(), stopword_terms(tables.stop_terms(), list_name))

    @cached_property
    def n_docs(self):
        return tw.row_count(self.files)

    @cached_property
    def terms(self) -> DataFrame:
        return document_terms(self.docs, self.stopwords)

    @cached_property
    def tf(self) -> DataFrame:
        """The term table ``(doc_id, term, tf)``, stored once in the shared folder.

        Document frequencies, weights and vector lengths all read it, so the
        tokenising pass runs once instead of once per use.
        """
        return materialize(tw.term_frequency(self.terms, ["doc_id"]), "terms")

    @cached_property
    def df(self) -> DataFrame:
        return tw.document_frequency(self.tf)

    @cached_property
    def idf(self) -> DataFrame:
        return tw.idf_table(self.df, self.n_docs)

    @cached_property
    def weights(self) -> DataFrame:
        return tw.tfidf_weights(self.tf, self.idf)

    @cached_property
    def vocabulary(self) -> DataFrame:
        return tw.ordered_index(self.df.select("term"), "term", "term_idx")


def line_term_counts(docs: DataFrame, stopwords: DataFrame, max_lines=None) -> DataFrame:
    """``(doc_id, line_no, term, tf)``; with ``max_lines`` only lines numbered below it."""
    toks = line_tokens(docs, stopwords)
    if max_lines is not None:
        toks = toks.where(F.col("line_no") < max_lines)
    return tw.term_frequency(toks, ["doc_id", "line_no"])


def local_idf(ltf: DataFrame, docs: DataFrame) -> DataFrame:
    """``(doc_id, term, n_lines, df, idf)``: IDF with each document's lines as the corpus.

    ``n_lines`` counts all lines of the document and ``df`` its lines (among
    those in ``ltf``) containing the term.
    """
    ldf = ltf.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("df"))
    return ldf.join(src.lines_per_document(docs), "doc_id").select(
        "doc_id", "term", "n_lines", "df", F.log10(F.col("n_lines") / F.col("df")).alias("idf")
    )


def line_statistics(docs: DataFrame, stopwords: DataFrame, max_lines=None) -> DataFrame:
    """``(doc_id, line_no, term, tf, idf, weight)`` with document-local IDF.

    With ``max_lines`` only lines numbered below it are scored and counted in
    ``df``, while the IDF numerator stays the document's full line count.
    Term counts are stored once, so lines are tokenised once however often the weights are read.
    """
    ltf = materialize(line_term_counts(docs, stopwords, max_lines), "line-terms")
    lidf = local_idf(ltf, docs)
    return ltf.join(lidf.select("doc_id", "term", "idf"), ["doc_id", "term"]).withColumn(
        "weight", tw.log_tf(F.col("tf")) * F.col("idf")
    )


# Jobs over a folder of tables -------------------------------------------------


def word_count(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Case-sensitive word count of every news file, empty pieces included.

    The counts are also written to ``output`` (a fresh folder under the shared
    folder by default) as ``(word, n)`` tuple lines in text part files; an
    existing output folder is an error.  The counts are stored once and both
    the text and the returned table read the stored copy.
    """
    counts = materialize(text_word_count(Tables(spark, folder).news_files(), "content"), "word-count")
    write_text_parts(word_count_lines(counts), output or fresh_path(spark, "word-count-text"))
    return counts


def word_count_files(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Word count of text files read line by line; writes ``(word, n)`` part files."""
    from verbarium.operators.wordcount import word_count as count_words

    counts = count_words(src.read_text_file_lines(spark, input_path))
    write_text_parts(word_count_lines(counts), output)
    return counts


def review_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word count of every review text, repeated rows included."""
    return text_word_count(Tables(spark, folder).reviews(), "review_text")


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every physical line of every news file, numbered from 0."""
    return src.numbered_lines(src.news_corpus(Tables(spark, folder).news_files()))


def lines_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """Line count of every news file."""
    return src.lines_per_document(src.news_corpus(Tables(spark, folder).news_files()))


def corpus_size(spark: SparkSession, folder: str) -> DataFrame:
    """One row: documents and physical lines of the corpus."""
    per_doc = lines_per_document(spark, folder)
    return per_doc.agg(F.count(F.lit(1)).alias("n_documents"), F.sum("n_lines").cast("bigint").alias("n_lines"))


def body_text_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased body text of every news file, symbols removed."""
    files = Tables(spark, folder).news_files()
    return files.select(F.col("file_name").alias("doc_id"), body_text(F.col("content")).alias("body"))


def stopword_list(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    """The distinct stopwords of one list."""
    return stopword_set(Tables(spark, folder).stop_terms(), list_name)


def stopword_list_stripped(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    """The distinct stopwords of one list with punctuation deleted."""
    return stopword_set_stripped(Tables(spark, folder).stop_terms(), list_name)


def query_term_list(spark: SparkSession, folder: str) -> DataFrame:
    """The terms of every query's first line, in order."""
    return query_terms(Tables(spark, folder).search_queries())


def tokens_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered search terms of every news file."""
    stats = CorpusStats.from_tables(Tables(spark, folder))
    return document_tokens(stats.docs, stats.stopwords)


def distinct_terms_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """The set of search terms of every news file."""
    return CorpusStats.from_tables(Tables(spark, folder)).tf.select("doc_id", "term")


def term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Uses of every search term in every news file."""
    return CorpusStats.from_tables(Tables(spark, folder)).tf


def line_term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Uses of every search term in every line of every news file."""
    stats = CorpusStats.from_tables(Tables(spark, folder))
    return line_term_counts(stats.docs, stats.stopwords)


def term_count_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each news file's term counts packed into one map."""
    stats = CorpusStats.from_tables(Tables(spark, folder))
    return tw.term_count_map(stats.tf, stats.docs)


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """News files containing each search term."""
    return CorpusStats.from_tables(Tables(spark, folder)).df


def vocabulary_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct search term with its vector position in code-point order."""
    return CorpusStats.from_tables(Tables(spark, folder)).vocabulary


def idf_table(spark: SparkSession, folder: str) -> DataFrame:
    """Unsmoothed inverse document frequency of every search term."""
    return CorpusStats.from_tables(Tables(spark, folder)).idf


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Sublinear TF times IDF for every term of every news file."""
    return CorpusStats.from_tables(Tables(spark, folder)).weights.select("doc_id", "term", "tf", "idf", "weight")


def tfidf_sumsq_weights(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF weights divided by each file's sum of squared weights."""
    weights = CorpusStats.from_tables(Tables(spark, folder)).weights
    return tw.normalize_weights(weights, ["doc_id"], "sumsq").select("doc_id", "term", "weight")


def dense_tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Unit TF-IDF weights of every news file as a zero-filled vocabulary-wide vector."""
    stats = CorpusStats.from_tables(Tables(spark, folder))
    unit = tw.normalize_weights(stats.weights, ["doc_id"], "l2")
    return tw.dense_vectors(unit, stats.vocabulary, stats.docs)


def sparse_tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Unit TF-IDF weights of every news file as a sparse vector: vocabulary width, term positions and their weights."""
    stats = CorpusStats.from_tables(Tables(spark, folder))
    return tw.sparse_vectors(tw.normalize_weights(stats.weights, ["doc_id"], "l2"), stats.vocabulary, stats.docs)


def top_document_frequency_terms(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` search terms found in the most news files."""
    df = CorpusStats.from_tables(Tables(spark, folder)).df
    return top_k_ranked(df, [F.desc("df"), F.asc("term")], k).select("rank", "term", "df")


def query_term_document_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Document frequency of every distinct term of every query, 0 if unknown."""
    tables = Tables(spark, folder)
    df = CorpusStats.from_tables(tables).df
    terms = query_terms(tables.search_queries()).select("query_id", "term").distinct()
    return terms.join(df, "term", "left").select(
        "query_id", "term", F.coalesce("df", F.lit(0)).cast("bigint").alias("df")
    )


def line_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Inverse document frequency inside each news file, its lines being the corpus."""
    stats = CorpusStats.from_tables(Tables(spark, folder))
    return local_idf(line_term_counts(stats.docs, stats.stopwords), stats.docs)
