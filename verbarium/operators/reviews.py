"""Review statistics: per product, per reviewer, per rating, and the ranking.

Aggregations are written before joins, so every join sees one row per product
instead of one per review; Spark's partial aggregation does the map-side
combine, which also defuses products that hold a large share of all reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verbarium.sources.reviews import VALID_RATINGS


def review_stats_by_product(reviews: DataFrame, key: str = "asin", rating: str = "overall") -> DataFrame:
    """``(asin, n_reviews, avg_rating)`` for every non-null product id.

    Every row counts, repeats and null ratings included; the mean skips null
    ratings and is null when there are none.
    """
    return (
        reviews.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg(rating).alias("avg_rating"))
    )


def join_stats_to_prices(stats: DataFrame, prices: DataFrame, key: str = "asin") -> DataFrame:
    """Inner join of product statistics to priced product lines on the exact id.

    A product on two priced lines gives two rows; null ids never match.
    """
    return stats.join(prices, key, "inner").select(key, "n_reviews", "avg_rating", "price")


def top_k_ranked(table: DataFrame, order: list, k: int = 10) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` from 1.

    The sort is a bounded top-k (each task keeps ``k`` rows), and the rank is
    numbered over those ``k`` rows only.
    """
    top = table.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *table.columns)


def product_order() -> list:
    """Ranking order of priced products: most reviews, then smaller asin, then lower price."""
    return [F.desc("n_reviews"), F.asc("asin"), F.asc("price")]


def top_reviewed_products(stats_with_price: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, asin, n_reviews, avg_rating, price)`` of the ``k`` most-reviewed priced products.

    Ties go to the smaller asin, then the lower price.
    """
    return top_k_ranked(stats_with_price, product_order(), k)


def top_k_per_group(table: DataFrame, group: list[str], order: list, k: int) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, with ``rank`` from 1.

    Spark plans this as a partial per-task limit before the shuffle and a final
    one after it, so a huge group sends at most ``k`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return table.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def rating_histogram(reviews: DataFrame, key: str = "asin", rating: str = "overall") -> DataFrame:
    """Per product, rows per star rating, other ratings and null ratings."""
    r = F.col(rating)
    counts = [F.count(F.when(r == F.lit(v), 1)).alias(f"n_{int(v)}") for v in VALID_RATINGS]
    counts.append(F.count(F.when(r.isNotNull() & ~r.isin(VALID_RATINGS), 1)).alias("n_other"))
    counts.append(F.count(F.when(r.isNull(), 1)).alias("n_null"))
    return reviews.where(F.col(key).isNotNull()).groupBy(key).agg(*counts)


def review_stats_by_reviewer(reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews, distinct products, mean rating, first and last review time."""
    return reviews.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.countDistinct("asin").alias("n_products"),
        F.avg("overall").alias("avg_rating"),
        F.min("unix_review_time").alias("first_review_time"),
        F.max("unix_review_time").alias("last_review_time"),
    )


def categories_of(products: DataFrame, key: str = "line_id") -> DataFrame:
    """``(key, category)``: every distinct string of a line's category paths."""
    paths = F.filter(F.col("categories"), lambda path: path.isNotNull())
    names = F.filter(F.flatten(paths), lambda name: name.isNotNull())
    return products.select(key, F.explode(F.array_distinct(names)).alias("category"))


def helpfulness_by_product(reviews: DataFrame, key: str = "asin") -> DataFrame:
    """Per product: reviews, helpful votes, total votes and the helpful share.

    ``helpful`` holds ``[helpful votes, total votes]`` per review; missing
    elements count as 0.  The share is null when a product has no votes.
    """
    helpful = F.coalesce(F.get(F.col("helpful"), 0), F.lit(0))
    total = F.coalesce(F.get(F.col("helpful"), 1), F.lit(0))
    sums = (
        reviews.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.sum(helpful).cast("bigint").alias("helpful_votes"),
            F.sum(total).cast("bigint").alias("total_votes"),
        )
    )
    return sums.withColumn("helpful_share", F.try_divide(F.col("helpful_votes"), F.col("total_votes")))
