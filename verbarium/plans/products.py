"""Review and product jobs: statistics, the priced ranking and its export.

Reviews are aggregated per product before any join, so joins see one row per
product; the metadata is parsed in parallel with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verbarium.functions.literals import literal_to_json
from verbarium.functions.text import python_number_literal, python_str_literal
from verbarium.operators import reviews as rv
from verbarium.session import fresh_path, materialize
from verbarium.sources.products import (
    parse_product_records,
    priced_products,
    read_json_lines,
    read_product_meta_json,
    split_product_records,
)
from verbarium.sources.reviews import split_reviews
from verbarium.sources.sinks import read_text_lines, tuple_line, write_single_text_file
from verbarium.sources.tables import REVIEWS_SCHEMA, Tables


def priced_stats(reviews: DataFrame, product_records: DataFrame) -> DataFrame:
    """Review statistics joined to every priced metadata line of the product."""
    stats = rv.review_stats_by_product(reviews)
    return rv.join_stats_to_prices(stats, priced_products(parse_product_records(product_records)))


def ranking_lines(ranked: DataFrame) -> DataFrame:
    """``(rank, value)`` with ``value`` the tuple text ``(asin, ((n_reviews, avg_rating), price))``."""
    inner = F.concat(
        F.lit("(("),
        python_number_literal(F.col("n_reviews")),
        F.lit(", "),
        python_number_literal(F.col("avg_rating")),
        F.lit("), "),
        python_number_literal(F.col("price")),
        F.lit(")"),
    )
    return ranked.select("rank", tuple_line(python_str_literal(F.col("asin")), inner).alias("value"))


def rank_products_files(spark: SparkSession, metadata_path: str, reviews_path: str, output: str, k: int = 10) -> DataFrame:
    """Rank priced products from JSON Lines files (plain or gzip) and write one text file.

    Reads the metadata and the reviews with declared schemas, writes the top
    ``k`` as tuple lines in rank order to ``output`` (which must not exist)
    and returns the ranked rows.
    """
    reviews = read_json_lines(spark, reviews_path, REVIEWS_SCHEMA)
    prices = priced_products(read_product_meta_json(spark, metadata_path))
    ranked = materialize(rv.top_reviewed_products(rv.join_stats_to_prices(rv.review_stats_by_product(reviews), prices), k), "ranked")
    write_single_text_file(ranking_lines(ranked), output, ["rank"])
    return ranked


# Jobs over a folder of tables -------------------------------------------------


def review_stats_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Review count and mean rating of every reviewed product."""
    return rv.review_stats_by_product(Tables(spark, folder).reviews())


def priced_review_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Review statistics of every product joined to each of its priced metadata lines."""
    tables = Tables(spark, folder)
    return priced_stats(tables.reviews(), tables.product_meta())


def top_reviewed_products(spark: SparkSession, folder: str, k: int = 10, output: str | None = None) -> DataFrame:
    """The ``k`` most-reviewed priced products with review count, mean rating and price.

    The ranking is also written to ``output`` (a fresh folder under the shared
    folder by default) as one text file of tuple lines in rank order.
    """
    tables = Tables(spark, folder)
    ranked = materialize(rv.top_reviewed_products(priced_stats(tables.reviews(), tables.product_meta()), k), "ranked")
    write_single_text_file(ranking_lines(ranked), output or fresh_path(spark, "ranking"), ["rank"])
    return ranked


def export_ranked_products_text(spark: SparkSession, folder: str, k: int = 10, output: str | None = None) -> DataFrame:
    """Write the product ranking as one text file and return its lines, numbered from 1."""
    tables = Tables(spark, folder)
    ranked = rv.top_reviewed_products(priced_stats(tables.reviews(), tables.product_meta()), k)
    path = output or fresh_path(spark, "ranking")
    write_single_text_file(ranking_lines(ranked), path, ["rank"])
    return read_text_lines(spark, path)


def product_rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews of every product per star rating."""
    return rv.rating_histogram(Tables(spark, folder).reviews())


def review_stats_by_reviewer(spark: SparkSession, folder: str) -> DataFrame:
    """Every reviewer's reviews, products, mean rating and first and last review time."""
    return rv.review_stats_by_reviewer(Tables(spark, folder).reviews())


def top_reviewed_products_by_category(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most-reviewed priced products within every category string."""
    tables = Tables(spark, folder)
    products = parse_product_records(tables.product_meta())
    stats = rv.review_stats_by_product(tables.reviews())
    lines = products.where(F.col("price").isNotNull()).select("line_id", "asin", "price")
    rows = stats.join(lines, "asin").join(rv.categories_of(products), "line_id")
    top = rv.top_k_per_group(rows, ["category"], rv.product_order(), k)
    return top.select("category", "rank", "asin", "n_reviews", "avg_rating", "price")


def ingest_product_meta(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Parse raw metadata lines into a typed product table and a quarantine.

    Writes ``products`` and ``quarantine`` (``line_id`` and the raw record of
    every line that gives no product) below ``output`` and returns the
    products read back.
    """
    products, quarantine = split_product_records(Tables(spark, folder).product_meta())
    base = output or fresh_path(spark, "products")
    quarantine.write.mode("errorifexists").parquet(f"{base}/quarantine")
    products.write.mode("errorifexists").parquet(f"{base}/products")
    return spark.read.parquet(f"{base}/products")


def recover_product_meta(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Recover products from metadata lines that aren't JSON but complete dictionary literals, such as lines with ``None``.

    Takes the lines that :func:`ingest_product_meta` sets aside.  Writes ``products`` and, with ``line_id`` and the raw record, the lines that
    remain ``unreadable`` below ``output`` and returns the products read back.  Nothing is guessed: a line cut short stays unreadable.
    """
    _, quarantine = split_product_records(Tables(spark, folder).product_meta())
    rewritten = materialize(quarantine.withColumn("json", literal_to_json("record")), "literals")
    products, unreadable = split_product_records(rewritten, record_col="json", raw_col="record")
    base = output or fresh_path(spark, "recovered")
    unreadable.write.mode("errorifexists").parquet(f"{base}/unreadable")
    products.write.mode("errorifexists").parquet(f"{base}/products")
    return spark.read.parquet(f"{base}/products")


def load_product_meta_files(spark: SparkSession, input_dir: str, output: str | None = None) -> DataFrame:
    """Load every plain and gzip JSON Lines file of ``input_dir`` into a typed product table.

    Writes ``products`` and ``quarantine`` (the raw lines that give no product, blank ones included) below
    ``output`` and returns the products read back.  A line that occurs twice gives two products.
    """
    lines = spark.read.text(input_dir).select(F.lit(None).cast("bigint").alias("line_id"), F.col("value").alias("record"))
    products, quarantine = split_product_records(lines)
    base = output or fresh_path(spark, "products")
    quarantine.select("record").write.mode("errorifexists").parquet(f"{base}/quarantine")
    products.drop("line_id").write.mode("errorifexists").parquet(f"{base}/products")
    return spark.read.parquet(f"{base}/products")


def ingest_reviews(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Validate the review feed into a clean table and a quarantine of unusable rows.

    Writes ``reviews`` and ``quarantine`` below ``output`` and returns the clean
    table read back.
    """
    clean, quarantine = split_reviews(Tables(spark, folder).reviews())
    base = output or fresh_path(spark, "reviews")
    quarantine.write.mode("errorifexists").parquet(f"{base}/quarantine")
    clean.write.mode("errorifexists").parquet(f"{base}/reviews")
    return spark.read.parquet(f"{base}/reviews")


# Review-text search over products ----------------------------------------------


class ProductReviewIndex:
    """TF-IDF over products, each product's document being all its review texts.

    Every distinct non-null asin is a document (repeated reviews count again,
    null texts add nothing); tokens are search tokens with the ``default``
    stopwords removed.  The per-product term table is stored once; the hot
    product that holds a large share of all reviews is combined map-side.
    """

    def __init__(self, reviews: DataFrame, stopwords: DataFrame):
        from verbarium.operators import tfidf as tw
        from verbarium.operators.tokens import document_terms

        texts = reviews.where(F.col("asin").isNotNull()).select(F.col("asin").alias("doc_id"), F.col("review_text").alias("text"))
        self.products = reviews.where(F.col("asin").isNotNull()).select(F.col("asin").alias("doc_id")).distinct()
        self.n_docs = tw.row_count(self.products)
        terms = document_terms(texts.where(F.col("text").isNotNull()), stopwords)
        self.tf = materialize(tw.term_frequency(terms, ["doc_id"]), "product-terms")
        self.df = tw.document_frequency(self.tf)
        self.idf = tw.idf_table(self.df, self.n_docs)
        self.weights = tw.tfidf_weights(self.tf, self.idf)

    @classmethod
    def from_tables(cls, tables: Tables, list_name: str = "default") -> "ProductReviewIndex":
        from verbarium.sources.lists import stopword_terms

        return cls(tables.reviews(), stopword_terms(tables.stop_terms(), list_name))


def product_review_search(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Ten best products per query by cosine over the text of all their reviews."""
    from verbarium.operators.scoring import index_cosine, query_vectors, top_k_with_fallback
    from verbarium.sources.lists import query_terms

    tables = Tables(spark, folder)
    index = ProductReviewIndex.from_tables(tables)
    queries = tables.search_queries()
    scores = index_cosine(index.tf, index.idf, query_vectors(query_terms(queries)), ["doc_id"])
    top = top_k_with_fallback(scores, queries, index.products, k)
    return top.select("query_id", "rank", F.col("doc_id").alias("asin"), "score")


def product_review_keywords(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most distinctive review terms of every product by TF-IDF weight."""
    index = ProductReviewIndex.from_tables(Tables(spark, folder))
    ranked = rv.top_k_per_group(index.weights.where(F.col("weight") > 0), ["doc_id"], [F.desc("weight"), F.asc("term")], k)
    return ranked.select(F.col("doc_id").alias("asin"), "rank", "term", "tf", "weight")


def review_helpfulness_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Helpful and total votes of every product's reviews and the helpful share."""
    return rv.helpfulness_by_product(Tables(spark, folder).reviews())
