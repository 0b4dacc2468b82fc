"""What reviews say about each other: history features for models, and reviewers who act together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verbarium.operators.components import connected_components
from verbarium.operators.similarity import BLOCK, shared_terms
from verbarium.session import materialize
from verbarium.sources.reviews import split_reviews
from verbarium.sources.tables import Tables

DAY = 86_400


def earlier_reviews(reviews: DataFrame, key: str, name: str) -> DataFrame:
    """``(key, unix_review_time, {name}_n, {name}_avg)``: number and mean rating of the key's reviews before each of its review times.

    Reviews are summed up per time first, so the running totals of a product with very many reviews
    only pass over its distinct times.
    """
    times = reviews.where(F.col(key).isNotNull()).groupBy(key, "unix_review_time").agg(
        F.count(F.lit(1)).alias("n"), F.count("overall").alias("rated"), F.sum("overall").alias("stars")
    )
    before = Window.partitionBy(key).orderBy("unix_review_time").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda column: F.sum(column).over(before)
    return times.select(
        key, "unix_review_time", F.coalesce(total("n"), F.lit(0)).alias(f"{name}_n"), F.try_divide(total("stars"), total("rated")).alias(f"{name}_avg")
    )


def with_history(reviews: DataFrame) -> DataFrame:
    """Every review with the number and mean rating of its product's and its reviewer's earlier reviews.

    Only reviews with a smaller time count, so a feature never knows anything of its own day or later.  A
    review without a product has null product features.
    """
    rows = reviews.select("reviewer_id", "asin", "unix_review_time", "overall")
    of_product = earlier_reviews(rows, "asin", "product")
    of_reviewer = earlier_reviews(rows, "reviewer_id", "reviewer")
    return (
        rows.join(of_product, ["asin", "unix_review_time"], "left")
        .join(of_reviewer, ["reviewer_id", "unix_review_time"], "left")
        .select(*rows.columns, "product_n", "product_avg", "reviewer_n", "reviewer_avg")
    )


def agreeing_reviewers(reviews: DataFrame, days: int = 7, min_products: int = 2, block: int = BLOCK) -> DataFrame:
    """``(a, b)``, ``a < b``: reviewers who gave ``min_products`` products the same stars at most ``days`` days apart.

    Two such reviewers also agree on a product that isn't among the ``min_products - 1`` most reviewed ones of either.  So
    these are left out when pairs are sought, and a product with a large share of all reviews hardly ever forms any.  The
    pairs found are then checked on all their products.
    """
    rows = materialize(reviews.select("reviewer_id", "asin", "overall", F.col("unix_review_time").alias("time")).distinct(), "ratings")
    reviewed = rows.select("reviewer_id", "asin").distinct()
    popular = reviewed.groupBy("asin").agg(F.count(F.lit(1)).alias("n"))
    most_reviewed = Window.partitionBy("reviewer_id").orderBy(F.desc("n"), F.desc("asin"))
    rare = reviewed.join(popular, "asin").withColumn("place", F.row_number().over(most_reviewed)).where(F.col("place") >= min_products)

    # Times at most one period apart lie in the same period or in neighbouring ones.
    period = F.floor(F.col("time") / (days * DAY))
    periods = rows.join(rare.select("reviewer_id", "asin"), ["reviewer_id", "asin"]).withColumn("period", F.explode(F.array(period, period + 1)))
    entries = periods.select(F.col("reviewer_id").alias("doc_id"), F.struct("asin", "overall", "period").alias("term"), F.col("time").alias("weight"))
    found = shared_terms(entries, block).where(F.abs(F.col("wa") - F.col("wb")) <= days * DAY).select("doc_a", "doc_b").distinct()
    if min_products > 1:
        of = lambda who, time: rows.select(F.col("reviewer_id").alias(who), "asin", "overall", F.col("time").alias(time))
        same = found.join(of("doc_a", "ta"), "doc_a").join(of("doc_b", "tb"), ["doc_b", "asin", "overall"]).where(F.abs(F.col("ta") - F.col("tb")) <= days * DAY)
        found = same.groupBy("doc_a", "doc_b").agg(F.count_distinct("asin").alias("n")).where(F.col("n") >= min_products)
    return found.select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b"))


def reviewer_groups(links: DataFrame) -> DataFrame:
    """``(group_id, reviewer_id, n_linked)``: reviewers connected by links ``(a, b)``, named after the smallest id of their group."""
    links = materialize(links, "agreeing")
    linked = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("n_linked"))
    groups = connected_components(links)
    return groups.join(linked, "node").select(F.col("component").alias("group_id"), F.col("node").alias("reviewer_id"), "n_linked")


# Jobs over a folder of tables -------------------------------------------------


def review_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every review with features from its product's and its reviewer's earlier reviews."""
    return with_history(Tables(spark, folder).reviews())


def coordinated_reviewers(spark: SparkSession, folder: str, days: int = 7, min_products: int = 2) -> DataFrame:
    """Groups of reviewers who repeatedly rate the same products alike within days, to check the ranking for manipulation."""
    clean, _ = split_reviews(Tables(spark, folder).reviews())
    return reviewer_groups(agreeing_reviewers(clean.where(F.col("overall").isNotNull()), days, min_products))
