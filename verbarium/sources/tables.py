"""Declared schemas of the input tables and readers for them.

Tables are read with their schema declared, never inferred, so no inference
pass runs and a drifting source fails loudly instead of changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REVIEWS_SCHEMA = (
    "reviewer_id string, asin string, reviewer_name string, helpful array<bigint>, "
    "review_text string, overall double, summary string, unix_review_time bigint, review_time string"
)
PRODUCT_META_SCHEMA = "line_id bigint, record string"
NEWS_FILES_SCHEMA = "file_name string, content string, modified_at timestamp"
NEWS_SOURCES_SCHEMA = "file_name string, source string, category string"
STOP_TERMS_SCHEMA = "list_name string, line string"
SEARCH_QUERIES_SCHEMA = "query_id bigint, query_text string, submitted_at timestamp"

SCHEMAS = {
    "reviews": REVIEWS_SCHEMA,
    "product_meta": PRODUCT_META_SCHEMA,
    "news_files": NEWS_FILES_SCHEMA,
    "news_sources": NEWS_SOURCES_SCHEMA,
    "stop_terms": STOP_TERMS_SCHEMA,
    "search_queries": SEARCH_QUERIES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known tables from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """The input tables of one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def reviews(self) -> DataFrame:
        return read_table(self.spark, self.folder, "reviews")

    def product_meta(self) -> DataFrame:
        return read_table(self.spark, self.folder, "product_meta")

    def news_files(self) -> DataFrame:
        return read_table(self.spark, self.folder, "news_files")

    def news_sources(self) -> DataFrame:
        return read_table(self.spark, self.folder, "news_sources")

    def stop_terms(self) -> DataFrame:
        return read_table(self.spark, self.folder, "stop_terms")

    def search_queries(self) -> DataFrame:
        return read_table(self.spark, self.folder, "search_queries")
