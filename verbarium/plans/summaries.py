"""Approximate summaries of the review feed and the news corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verbarium.operators import sketches as sk
from verbarium.operators.tokens import document_terms
from verbarium.operators.wordcount import piece_lengths, text_lines, words
from verbarium.plans.corpus import CorpusStats
from verbarium.sources.lists import stopword_terms
from verbarium.sources.tables import Tables


def review_documents(reviews: DataFrame) -> DataFrame:
    """Review texts as ``(doc_id, text)`` documents, one per row (repeats kept)."""
    return reviews.select(F.col("asin").alias("doc_id"), F.col("review_text").alias("text")).where(
        F.col("text").isNotNull()
    )


def approx_distinct_reviewers_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reviewers of every product."""
    est = sk.approx_distinct_per_key(Tables(spark, folder).reviews(), "asin", "reviewer_id", 0.01)
    return est.withColumnRenamed("est", "est_reviewers")


def approx_top_products(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all reviews, with their review counts."""
    hits = sk.heavy_hitters(Tables(spark, folder).reviews(), "asin", share)
    return hits.select("asin", F.col("n").alias("est_reviews"))


def approx_frequent_words(spark: SparkSession, folder: str, share: float = 0.001) -> DataFrame:
    """Word-count pieces making up at least ``share`` of all pieces, with their counts."""
    pieces = words(text_lines(Tables(spark, folder).news_files(), "content"))
    hits = sk.heavy_hitters(pieces, "word", share)
    return hits.select("word", F.col("n").alias("est_n"))


def approx_distinct_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated vocabulary size of the news corpus and of the review texts."""
    tables = Tables(spark, folder)
    stats = CorpusStats.from_tables(tables)
    stop = stopword_terms(tables.stop_terms(), "default")
    news = sk.approx_distinct(document_terms(stats.docs, stats.stopwords), "term").select(
        F.lit("news").alias("source"), F.col("est").alias("est_terms")
    )
    reviews = sk.approx_distinct(document_terms(review_documents(tables.reviews()), stop), "term").select(
        F.lit("reviews").alias("source"), F.col("est").alias("est_terms")
    )
    return news.unionByName(reviews)


def approx_review_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of review length in words."""
    lengths = piece_lengths(Tables(spark, folder).reviews(), "review_text")
    est = sk.approx_quantiles(lengths, "length", [0.5, 0.9, 0.99])
    return est.select("quantile", F.col("value").cast("bigint").alias("length"))
