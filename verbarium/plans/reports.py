"""Reports for editors and shop managers: categories, trending terms, the query log and where search results come from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verbarium.operators.reviews import categories_of, top_k_per_group
from verbarium.operators.tokens import document_terms
from verbarium.plans.search import batch_search_top_documents
from verbarium.session import materialize
from verbarium.sources.lists import query_terms, stopword_terms
from verbarium.sources.products import parse_product_records
from verbarium.sources.tables import Tables


def utc_date(time: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


def path_categories(paths: Column) -> Column:
    """Every distinct category of a line's paths: the first one, two and more entries of each, up to its first null."""
    def prefixes(path: Column) -> Column:
        null_at = F.array_position(F.transform(path, lambda x: x.isNull()), True)
        length = F.when(null_at > 0, null_at - 1).otherwise(F.size(path)).cast("int")
        return F.when(length > 0, F.transform(F.sequence(F.lit(1), F.greatest(length, F.lit(1))), lambda n: F.slice(path, 1, n))).otherwise(F.array().cast("array<array<string>>"))

    return F.array_distinct(F.flatten(F.transform(F.filter(paths, lambda p: p.isNotNull()), prefixes)))


def summarise_categories(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """``(category, n_products, n_reviews, avg_rating, avg_price)`` for every level of the category tree.

    Reviews are summed up per product first, and a product on several lines of a category counts once there.
    """
    stats = reviews.where(F.col("asin").isNotNull()).groupBy("asin").agg(F.count(F.lit(1)).alias("n"), F.sum("overall").alias("stars"), F.count("overall").alias("rated"))
    lines = products.select("asin", "price", F.explode(path_categories(F.col("categories"))).alias("category"))
    members = lines.groupBy("category", "asin").agg(F.sum("price").alias("prices"), F.count("price").alias("priced"))
    return (
        members.join(stats, "asin", "left")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("n_products"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_reviews"),
            F.try_divide(F.sum("stars"), F.sum("rated")).alias("avg_rating"), F.try_divide(F.sum("prices"), F.sum("priced")).alias("avg_price"),
        )
    )


def rising_terms(files: DataFrame, stopwords: DataFrame, k: int = 20) -> DataFrame:
    """``(month, rank, term, df, rise)``: the terms whose share of a month's files grew most since the calendar month before.

    A term's share there is 0 if it is absent.  A month after one without files has no rows.
    """
    dated = files.select(F.trunc(utc_date(F.col("modified_at")), "month").alias("month"), "file_name", "content")
    months = dated.groupBy("month").agg(F.count(F.lit(1)).alias("n"))
    # The month is part of the document's id, so no join is needed to find it again.
    docs = dated.select(F.struct("month", "file_name").alias("doc_id"), F.col("content").alias("text"))
    counts = document_terms(docs, stopwords).distinct().groupBy(F.col("doc_id.month").alias("month"), "term").agg(F.count(F.lit(1)).alias("df"))
    shares = materialize(counts.join(months, "month").select("month", "term", "df", (F.col("df") / F.col("n")).alias("share")), "month-terms")
    next_month = F.add_months("month", 1).alias("month")
    before = shares.select(next_month, "term", F.col("share").alias("earlier"))
    rise = F.round(F.col("share") - F.coalesce("earlier", F.lit(0.0)), 6)
    comparable = shares.join(months.select(next_month), "month", "left_semi")
    rising = comparable.join(before, ["month", "term"], "left").withColumn("rise", rise).where("rise > 0")
    return top_k_per_group(rising, ["month"], [F.desc("rise"), F.asc("term")], k).select("month", "rank", "term", "df", "rise")


def complaint_terms(reviews: DataFrame, products: DataFrame, stopwords: DataFrame, k: int = 20) -> DataFrame:
    """``(category, rank, term, n_low, excess)``: the terms that a category's reviews of one or two stars use far more than those of four or five.

    ``excess`` is the difference between the shares of both groups' reviews that contain the term.  Uses are counted per product before
    they meet its categories, so a review isn't repeated for each of them.
    """
    low, high = F.col("overall").isin(1.0, 2.0), F.col("overall").isin(4.0, 5.0)
    rated = reviews.where(F.col("asin").isNotNull() & (low | high)).select(F.struct("asin", low.alias("low")).alias("doc_id"), F.col("review_text").alias("text"))
    members = materialize(categories_of(products, "asin").distinct(), "members")
    is_low = F.col("doc_id.low")
    counted = [F.count_if(is_low).alias("n_low"), F.count_if(~is_low).alias("n_high")]
    asin = F.col("doc_id.asin").alias("asin")
    sizes = rated.groupBy(asin).agg(*counted).join(members, "asin").groupBy("category").agg(F.sum("n_low").alias("all_low"), F.sum("n_high").alias("all_high"))
    uses = document_terms(rated, stopwords, once=True).groupBy(asin, "term").agg(*counted).join(members, "asin")
    uses = uses.groupBy("category", "term").agg(F.sum("n_low").alias("n_low"), F.sum("n_high").alias("n_high")).where("n_low > 0")
    share = lambda n, of: F.coalesce(F.try_divide(n, of), F.lit(0.0))
    scored = uses.join(sizes, "category").withColumn("excess", F.round(share("n_low", "all_low") - share("n_high", "all_high"), 6)).where("excess > 0")
    return top_k_per_group(scored, ["category"], [F.desc("excess"), F.asc("term")], k).select("category", "rank", "term", "n_low", "excess")


def hits_by_source(files: DataFrame, sources: DataFrame, hits: DataFrame) -> DataFrame:
    """``(facet, value, n_documents, n_hits, n_queries, best_rank)`` per publisher and per section; null is a value.

    ``files`` has ``file_name``, ``sources`` its ``source`` and ``category`` where known, and ``hits`` has ``query_id, rank, doc_id``.
    Files and hits are counted together in one aggregation.
    """
    found = hits.select(F.col("doc_id").alias("file_name"), "query_id", "rank", F.lit(True).alias("hit"))
    rows = found.unionByName(files.select("file_name", F.lit(False).alias("hit")), allowMissingColumns=True)
    facets = F.explode(F.array(*(F.struct(F.lit(x).alias("facet"), F.col(x).alias("value")) for x in ("source", "category"))))
    return (
        rows.join(sources.select("file_name", "source", "category"), "file_name", "left")
        .select("query_id", "rank", "hit", facets.alias("of"))
        .groupBy("of.facet", "of.value")
        .agg(
            F.count_if(~F.col("hit")).alias("n_documents"), F.count_if("hit").alias("n_hits"),
            F.count_distinct("query_id").alias("n_queries"), F.min("rank").alias("best_rank"),
        )
    )


# Jobs over a folder of tables -------------------------------------------------


def category_report(spark: SparkSession, folder: str) -> DataFrame:
    """Products, reviews, mean rating and mean price at every level of the category tree."""
    tables = Tables(spark, folder)
    return summarise_categories(parse_product_records(tables.product_meta()), tables.reviews())


def complaint_terms_by_category(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """What buyers complain about in every product category."""
    tables = Tables(spark, folder)
    return complaint_terms(tables.reviews(), parse_product_records(tables.product_meta()), stopword_terms(tables.stop_terms(), "default"), k)


def trending_news_terms(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The 20 terms of every month whose share of the news rose most since the month before."""
    tables = Tables(spark, folder)
    return rising_terms(tables.news_files(), stopword_terms(tables.stop_terms(), "default"), k)


def search_results_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """From which publishers and sections the top ten results of all queries come."""
    tables = Tables(spark, folder)
    hits = batch_search_top_documents(spark, folder).where("score > 0")
    return hits_by_source(tables.news_files(), tables.news_sources(), hits)


def query_log_terms_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """How often each query term was submitted per UTC day, repeats within a query included."""
    queries = Tables(spark, folder).search_queries()
    days = queries.select("query_id", utc_date(F.col("submitted_at")).alias("day"))
    return query_terms(queries).join(days, "query_id").groupBy("day", "term").agg(F.count(F.lit(1)).alias("n"))
