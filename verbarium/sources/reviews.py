"""Review feed: validation into a clean table and a quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALID_RATINGS = [1.0, 2.0, 3.0, 4.0, 5.0]


def review_date(unix_seconds: Column) -> Column:
    """UTC calendar date of a Unix time in seconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(unix_seconds / F.lit(86400)).cast("int"))


def usable_review(reviews_asin: Column, overall: Column) -> Column:
    """True for a row with a non-empty asin and a null or whole 1-5 rating."""
    ok = reviews_asin.isNotNull() & (reviews_asin != F.lit("")) & (overall.isNull() | overall.isin(VALID_RATINGS))
    return F.coalesce(ok, F.lit(False))


def split_reviews(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)`` of the review feed.

    Clean rows keep every column unchanged, repeats included, and gain
    ``review_date``; every other row goes to the quarantine as delivered.
    """
    flagged = reviews.withColumn("_ok", usable_review(F.col("asin"), F.col("overall")))
    clean = flagged.where("_ok").drop("_ok").withColumn("review_date", review_date(F.col("unix_review_time")))
    quarantine = flagged.where(~F.col("_ok")).drop("_ok")
    return clean, quarantine
