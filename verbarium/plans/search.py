"""Keyword search over the news corpus.

Two scorers share one plan shape.  The line search ranks documents by cosine
between their TF-IDF vectors (search terms, ``default`` stopwords) and the
query list, then scores the lines of the winning documents with
document-local IDF and reports the best line.  The body search uses unit
TF-IDF vectors of the cleaned body text and a one-hot query.

The number of Spark jobs does not depend on the number of documents, lines
or queries: every query is scored in the same joins and aggregations, and
line analysis runs only for the winners (a semi-join before the explode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verbarium.functions.text import body_text, strip_punctuation
from verbarium.operators import tfidf as tw
from verbarium.operators.reviews import top_k_per_group
from verbarium.operators.scoring import (
    best_line,
    full_score_grid,
    index_cosine,
    onehot_query_vectors,
    query_vectors,
    sparse_cosine,
    top_k_with_fallback,
)
from verbarium.operators.tokens import body_terms
from verbarium.plans.corpus import CorpusStats, line_statistics
from verbarium.session import fresh_path, materialize
from verbarium.sources import corpus as src
from verbarium.sources.lists import query_terms, stopword_terms_stripped
from verbarium.sources.sinks import tuple_line, write_text_file_per_group
from verbarium.functions.text import python_number_literal, python_str_literal
from verbarium.sources.tables import Tables


def first_query(queries: DataFrame) -> DataFrame:
    """The query with the smallest id."""
    return queries.where(F.col("query_id") == queries.select(F.min("query_id")).scalar())


def document_scores(stats: CorpusStats, queries: DataFrame) -> DataFrame:
    """``(query_id, doc_id, score)`` in list mode, for documents sharing a query term."""
    return index_cosine(stats.tf, stats.idf, query_vectors(query_terms(queries)), ["doc_id"])


def line_scores(docs: DataFrame, stopwords: DataFrame, queries: DataFrame, pairs: DataFrame, max_lines=None) -> DataFrame:
    """``(query_id, doc_id, line_no, score)`` for lines sharing a term with the query.

    ``pairs`` lists the ``(query_id, doc_id)`` combinations to score; only the
    documents named there are tokenised.
    """
    wanted = docs.join(pairs.select("doc_id").distinct(), "doc_id", "left_semi")
    weights = line_statistics(wanted, stopwords, max_lines)
    vectors = query_vectors(query_terms(queries)).join(pairs.select("query_id", "doc_id"), "query_id")
    return sparse_cosine(weights, vectors, ["doc_id", "line_no"], pairs=["doc_id"])


def rank_with_best_line(
    stats: CorpusStats, queries: DataFrame, k: int = 10, max_lines=None
) -> DataFrame:
    """For every query, the ``k`` best documents, each with its best line."""
    top = materialize(top_k_with_fallback(document_scores(stats, queries), queries, stats.docs, k), "top")
    # Only the winners are read again, straight from the files (a broadcast
    # semi-join on at most k ids per query), then spread by document.
    files = stats.files.join(top.select(F.col("doc_id").alias("file_name")).distinct(), "file_name", "left_semi")
    winners = src.news_corpus(files)
    scores = line_scores(winners, stats.stopwords, queries, top, max_lines)
    best = best_line(scores, top, src.numbered_lines(winners))
    return top.join(best, ["query_id", "doc_id"]).select(
        "query_id", "rank", "doc_id", "score", "line_no", "line", "line_score"
    )


def result_lines(ranked: DataFrame) -> DataFrame:
    """``(query_id, rank, value)`` with ``value`` the tuple text ``(doc_id, score, line, line_score)``."""
    return ranked.select(
        "query_id",
        "rank",
        tuple_line(
            python_str_literal(F.col("doc_id")),
            python_number_literal(F.col("score")),
            python_str_literal(F.col("line")),
            python_number_literal(F.col("line_score")),
        ).alias("value"),
    )


def search_files(spark: SparkSession, corpus_dir: str, stopword_file: str, query_file: str, output: str, k: int = 10) -> DataFrame:
    """Search a folder of news files with a stopword file and a query file.

    Writes the ranked rows as tuple lines, one text file per query, and
    returns them.
    """
    from verbarium.sources.lists import read_query_file, read_stopword_file

    docs = src.read_document_folder(spark, corpus_dir).withColumnRenamed("doc_id", "file_name").withColumnRenamed("text", "content")
    stats = CorpusStats(docs, read_stopword_file(spark, stopword_file))
    ranked = materialize(rank_with_best_line(stats, read_query_file(spark, query_file), k), "ranked")
    write_text_file_per_group(result_lines(ranked), output, "query_id", ["rank"])
    return ranked


def body_vectors_of_files(spark: SparkSession, corpus_dir: str, stopword_file: str) -> "BodyVectors":
    """Unit TF-IDF vectors of the bodies of a folder of news files."""
    from verbarium.sources.lists import read_stopword_file

    files = src.read_document_folder(spark, corpus_dir).withColumnRenamed("doc_id", "file_name").withColumnRenamed("text", "content")
    return BodyVectors.from_files(files, read_stopword_file(spark, stopword_file).select(strip_punctuation(F.col("term")).alias("term")))


def search_body_files(spark: SparkSession, corpus_dir: str, stopword_file: str, query_file: str, output: str, k: int = 10) -> DataFrame:
    """Search the bodies of a folder of news files; writes ``(doc_id, score)`` tuple lines in rank order and returns the ranking."""
    from verbarium.sources.lists import read_query_file

    ranked = materialize(body_vectors_of_files(spark, corpus_dir, stopword_file).search(read_query_file(spark, query_file), k), "ranked")
    line = tuple_line(python_str_literal(F.col("doc_id")), python_number_literal(F.col("score")))
    write_text_file_per_group(ranked.select("query_id", "rank", line.alias("value")), output, "query_id", ["rank"])
    return ranked


def vectorize_files(spark: SparkSession, corpus_dir: str, stopword_file: str, output: str) -> None:
    """Write the unit body vectors of a folder of news files and their IDF table as Parquet below ``output``."""
    body_vectors_of_files(spark, corpus_dir, stopword_file).write(output)


# Jobs over a folder of tables -------------------------------------------------


def search_with_best_line(spark: SparkSession, folder: str, k: int = 10, output: str | None = None) -> DataFrame:
    """Ten closest news files per query by TF-IDF cosine, each with its best line.

    The ranked rows are written as ``(doc_id, score, line, line_score)`` tuple
    lines, one text file per query, below ``output`` (a fresh folder under the
    shared folder by default).
    """
    tables = Tables(spark, folder)
    ranked = materialize(rank_with_best_line(CorpusStats.from_tables(tables), tables.search_queries(), k), "ranked")
    write_text_file_per_group(result_lines(ranked), output or fresh_path(spark, "search"), "query_id", ["rank"])
    return ranked


def search_with_best_line_capped(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The best-line search scoring only each document's first ``N`` lines (``N`` documents)."""
    tables = Tables(spark, folder)
    stats = CorpusStats.from_tables(tables)
    return rank_with_best_line(stats, tables.search_queries(), k, max_lines=stats.n_docs)


def batch_search_top_documents(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Ten closest news files per query by TF-IDF cosine, without line analysis."""
    tables = Tables(spark, folder)
    stats = CorpusStats.from_tables(tables)
    queries = tables.search_queries()
    return top_k_with_fallback(document_scores(stats, queries), queries, stats.docs, k)


def cosine_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """List-mode cosine score of every news file for every query (0.0 if nothing matches)."""
    tables = Tables(spark, folder)
    stats = CorpusStats.from_tables(tables)
    queries = tables.search_queries()
    return full_score_grid(document_scores(stats, queries), queries, stats.docs, ["doc_id"])


def matching_documents(spark: SparkSession, folder: str) -> DataFrame:
    """List-mode and one-hot cosine scores of the news files that share a term with a query.

    The sparse form of :func:`cosine_relevance` and :func:`cosine_onehot_relevance`: every pair
    it leaves out scores 0.0 in both, so its size is that of the matches.
    """
    tables = Tables(spark, folder)
    stats = CorpusStats.from_tables(tables)
    terms = query_terms(tables.search_queries())
    onehot = index_cosine(stats.tf, stats.idf, onehot_query_vectors(terms, stats.df), ["doc_id"])
    return index_cosine(stats.tf, stats.idf, query_vectors(terms), ["doc_id"]).join(
        onehot.withColumnRenamed("score", "onehot_score"), ["query_id", "doc_id"]
    )


def cosine_onehot_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot cosine score of every news file for every query."""
    tables = Tables(spark, folder)
    stats = CorpusStats.from_tables(tables)
    queries = tables.search_queries()
    scores = index_cosine(stats.tf, stats.idf, onehot_query_vectors(query_terms(queries), stats.df), ["doc_id"])
    return full_score_grid(scores, queries, stats.docs, ["doc_id"])


def query_onehot(spark: SparkSession, folder: str) -> DataFrame:
    """For every query and vocabulary term, 1 if the query holds the term, else 0."""
    tables = Tables(spark, folder)
    stats = CorpusStats.from_tables(tables)
    queries = tables.search_queries()
    hits = query_terms(queries).select("query_id", "term").distinct().withColumn("flag", F.lit(1))
    grid = queries.select("query_id").crossJoin(stats.vocabulary)
    return grid.join(hits, ["query_id", "term"], "left").select(
        "query_id", "term", "term_idx", F.coalesce("flag", F.lit(0)).cast("int").alias("flag")
    )


def query_vocabulary_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The vocabulary terms that each query holds: the rows of :func:`query_onehot` whose flag is 1."""
    tables = Tables(spark, folder)
    vocabulary = CorpusStats.from_tables(tables).vocabulary
    return query_terms(tables.search_queries()).select("query_id", "term").distinct().join(vocabulary, "term").select("query_id", "term", "term_idx")


def line_relevance(spark: SparkSession, folder: str, query_id: int | None = None) -> DataFrame:
    """Cosine score of every line of every news file for one query (default: the first)."""
    tables = Tables(spark, folder)
    stats = CorpusStats.from_tables(tables)
    queries = tables.search_queries()
    one = first_query(queries) if query_id is None else queries.where(F.col("query_id") == query_id)
    weights = line_statistics(stats.docs, stats.stopwords)
    scores = sparse_cosine(weights, query_vectors(query_terms(one)), ["doc_id", "line_no"])
    lines = src.numbered_lines(stats.docs)
    return lines.join(scores, ["doc_id", "line_no"], "left").select(
        "doc_id", "line_no", F.coalesce("score", F.lit(0.0)).alias("score")
    )


def best_line_per_document(spark: SparkSession, folder: str, query_id: int | None = None) -> DataFrame:
    """For one query (default: the first), the best line of every news file."""
    tables = Tables(spark, folder)
    stats = CorpusStats.from_tables(tables)
    queries = tables.search_queries()
    one = first_query(queries) if query_id is None else queries.where(F.col("query_id") == query_id)
    weights = line_statistics(stats.docs, stats.stopwords)
    scores = sparse_cosine(weights, query_vectors(query_terms(one)), ["doc_id", "line_no"])
    pairs = stats.docs.select("doc_id", one.select(F.min("query_id")).scalar().alias("query_id"))
    best = best_line(scores, pairs, src.numbered_lines(stats.docs))
    return best.select("doc_id", "line_no", "line", "line_score")


# Body-text search ---------------------------------------------------------------


class BodyVectors:
    """Unit TF-IDF vectors of the cleaned body text of a news corpus.

    Body tokens are the word runs of the body, with the punctuation-stripped
    stopword list removed; one-letter tokens count.  ``docs`` has one row per
    document (``doc_id``) and ``terms`` one per use of a token (``doc_id, term``).
    """

    def __init__(self, docs: DataFrame, terms: DataFrame):
        self.docs = docs
        self.tf = materialize(tw.term_frequency(terms, ["doc_id"]), "body-terms")
        self.df = tw.document_frequency(self.tf)
        self.idf = tw.idf_table(self.df, tw.row_count(docs))
        self.weights = tw.normalize_weights(tw.tfidf_weights(self.tf, self.idf), ["doc_id"], "l2")

    @classmethod
    def from_files(cls, news_files: DataFrame, stopwords: DataFrame) -> "BodyVectors":
        docs = src.news_corpus(news_files)
        return cls(docs, body_terms(docs.select("doc_id", body_text(F.col("text")).alias("body")), stopwords))

    @classmethod
    def from_tables(cls, tables: Tables, list_name: str = "default") -> "BodyVectors":
        return cls.from_files(tables.news_files(), stopword_terms_stripped(tables.stop_terms(), list_name))

    @classmethod
    def from_token_corpus(cls, spark: SparkSession, path: str) -> "BodyVectors":
        """Vectors of a corpus that :func:`save_token_corpus` wrote; no news file is read again."""
        return cls(spark.read.parquet(path).select("doc_id"), src.read_token_corpus(spark, path))

    def vectors(self) -> DataFrame:
        """``(doc_id, term, term_idx, tf, weight)`` with ``term_idx`` in code-point order."""
        vocab = tw.ordered_index(self.df.select("term"), "term", "term_idx")
        return self.weights.join(vocab, "term").select("doc_id", "term", "term_idx", "tf", "weight")

    def write(self, output: str) -> None:
        """Write the tables ``idf`` and ``vectors`` below ``output``."""
        self.idf.write.mode("errorifexists").parquet(f"{output}/idf")
        self.vectors().write.mode("errorifexists").parquet(f"{output}/vectors")

    def scores(self, queries: DataFrame) -> DataFrame:
        """``(query_id, doc_id, score)`` against the one-hot query of known terms."""
        # Summing unit weights equals dividing the raw dot product by the
        # vector length, so the scorer works from the term and IDF tables.
        vectors = onehot_query_vectors(query_terms(queries), self.df)
        return index_cosine(self.tf, self.idf, vectors, ["doc_id"])

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        return top_k_with_fallback(self.scores(queries), queries, self.docs, k)


def search_body_text(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Ten best news files per query by unit body TF-IDF and a one-hot query."""
    tables = Tables(spark, folder)
    return BodyVectors.from_tables(tables).search(tables.search_queries(), k)


def search_document_subset(spark: SparkSession, folder: str, names: DataFrame | None = None, k: int = 10) -> DataFrame:
    """The body search on the news files named in ``names`` (a ``file_name`` column).

    Statistics, vocabulary and candidates come from the subset only; unknown
    names are ignored and repeats count once.  With no ``names`` every file
    is listed.
    """
    tables = Tables(spark, folder)
    files = tables.news_files()
    if names is None:
        names = files.select("file_name")
    subset = files.join(names.select("file_name").distinct(), "file_name", "left_semi")
    body = BodyVectors.from_files(subset, stopword_terms_stripped(tables.stop_terms(), "default"))
    return body.search(tables.search_queries(), k)


def tfidf_vectorize(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Unit body TF-IDF vectors of every news file with vocabulary index and IDF table.

    Writes the IDF table and the vectors table below ``output`` (a fresh
    folder under the shared folder by default) and returns the vectors read
    back from storage.
    """
    body = BodyVectors.from_tables(Tables(spark, folder))
    base = output or fresh_path(spark, "tfidf")
    body.write(base)
    return spark.read.parquet(f"{base}/vectors")


def search_token_corpus(spark: SparkSession, corpus_path: str, queries: DataFrame, output: str, k: int = 10) -> DataFrame:
    """Vectorise and search a corpus that :func:`save_token_corpus` wrote; no news file is read.

    Writes the unit ``vectors``, the ``idf`` table and the ``ranking`` below ``output`` and returns the ranking read back.
    """
    body = BodyVectors.from_token_corpus(spark, corpus_path)
    body.write(output)
    body.search(queries, k).write.mode("errorifexists").parquet(f"{output}/ranking")
    return spark.read.parquet(f"{output}/ranking")


def search_saved_token_corpus(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Save the news files as a token corpus, then run the body-text search on the saved corpus alone."""
    path = fresh_path(spark, "token-corpus")
    save_token_corpus(spark, folder, path)
    return search_token_corpus(spark, path, Tables(spark, folder).search_queries(), fresh_path(spark, "token-search"), k)


def document_keywords(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` highest unit TF-IDF terms of every news file."""
    stats = CorpusStats.from_tables(Tables(spark, folder))
    unit = tw.normalize_weights(stats.weights, ["doc_id"], "l2").where(F.col("weight") > 0)
    top = top_k_per_group(unit, ["doc_id"], [F.desc("weight"), F.asc("term")], k)
    return top.select("doc_id", "rank", "term", "weight")


def save_token_corpus(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Clean every news file to body tokens, save them as a token corpus and reload it.

    The corpus ``(doc_id, token_text)`` is written as Parquet below ``output``
    (a fresh folder under the shared folder by default).  Reloading splits
    ``token_text`` at whitespace and drops the stripped stopwords again; the
    reloaded tokens are compared with the originals and any difference is an
    error.  Returns the reloaded corpus.
    """
    from verbarium.operators.tokens import body_token_arrays, ordered_token_arrays

    tables = Tables(spark, folder)
    stop = stopword_terms_stripped(tables.stop_terms(), "default")
    bodies = src.news_corpus(tables.news_files()).select("doc_id", body_text(F.col("text")).alias("body"))
    tokens = materialize(body_token_arrays(bodies, stop), "body-tokens")
    path = output or fresh_path(spark, "token-corpus")
    src.write_token_corpus(tokens, path)
    saved = spark.read.parquet(path)
    reloaded = ordered_token_arrays(saved, src.read_token_corpus(spark, path), stop).withColumnRenamed("tokens", "reloaded")
    bad = tokens.join(reloaded, "doc_id", "full_outer").where(
        F.col("tokens").isNull() | F.col("reloaded").isNull() | (F.col("tokens") != F.col("reloaded"))
    )
    n_bad = bad.count()
    if n_bad:
        raise ValueError(f"{n_bad} documents changed their tokens in the saved corpus")
    return saved
