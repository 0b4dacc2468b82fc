"""Streaming jobs over files arriving in a folder.

Each job reads its source folder as a stream of Parquet files with a
declared schema, processes whatever has arrived in micro-batches
(``availableNow``), keeps its state in ``work_dir/checkpoint`` and its
results in ``work_dir/output``.  Running a job again with the same
``work_dir`` resumes from the saved offsets and state: rows already counted
are not counted again and none are skipped.

A batch takes all files that have arrived, or ``files_per_batch`` at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verbarium.operators import tfidf as tw
from verbarium.operators.reviews import product_order, top_k_ranked
from verbarium.operators.tokens import document_terms
from verbarium.plans.stored_index import StoredIndex, add_files
from verbarium.operators.wordcount import text_lines, words
from verbarium.session import materialize
from verbarium.sources.corpus import news_corpus
from verbarium.sources.lists import query_terms
from verbarium.sources.products import split_product_records
from verbarium.sources.reviews import review_date
from verbarium.sources.tables import NEWS_FILES_SCHEMA, PRODUCT_META_SCHEMA, REVIEWS_SCHEMA
from verbarium.streaming.tables import latest_by_key, latest_snapshot, read_batch, run_until_caught_up, write_batch, write_changes


def read_stream(spark: SparkSession, source_dir: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(frame: DataFrame, work_dir: str, handler, output_mode: str = "update") -> None:
    query = (
        frame.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


def _keep_current(spark: SparkSession, frame: DataFrame, work_dir: str, keys: list[str]) -> DataFrame:
    """Upsert the changed rows of every batch into a table and return its current rows."""
    output = f"{work_dir}/output"
    _run(frame, work_dir, lambda batch, batch_id: write_changes(batch, output, keys, batch_id))
    return latest_by_key(spark, output, keys)


def streaming_word_count(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep word counts of arriving news files current; returns the counts so far.

    Counts live in the stream's aggregation state; each batch upserts the
    words whose counts changed into the counts table.
    """
    files = read_stream(spark, source_dir, NEWS_FILES_SCHEMA, files_per_batch)
    counts = words(text_lines(files, "content")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return _keep_current(spark, counts, work_dir, ["word"]).select("word", "n")


def _review_stats(reviews: DataFrame, keys: list) -> DataFrame:
    return reviews.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("overall").alias("avg_rating"))


def streaming_review_stats(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep every product's review count and mean rating current as reviews arrive.

    Late and repeated rows count like any other; nothing is dropped.
    """
    reviews = read_stream(spark, source_dir, REVIEWS_SCHEMA, files_per_batch).where(F.col("asin").isNotNull())
    return _keep_current(spark, _review_stats(reviews, ["asin"]), work_dir, ["asin"]).select("asin", "n_reviews", "avg_rating")


def windowed_review_counts(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Reviews and mean rating per product and calendar month of the review date.

    The month is the event-time window; a late review updates its own month
    however late it arrives, so no watermark drops it.
    """
    reviews = read_stream(spark, source_dir, REVIEWS_SCHEMA, files_per_batch).where(F.col("asin").isNotNull())
    keys = ["asin", "month"]
    monthly = reviews.withColumn("month", F.trunc(review_date(F.col("unix_review_time")), "month"))
    return _keep_current(spark, _review_stats(monthly, keys), work_dir, keys).select(*keys, "n_reviews", "avg_rating")


def streaming_top_reviewed_products(
    spark: SparkSession, source_dir: str, priced_lines: DataFrame, work_dir: str, k: int = 10, files_per_batch: int | None = None
) -> DataFrame:
    """Keep the top ``k`` reviewed priced products current as reviews arrive.

    ``priced_lines`` is the fixed ``(line_id, asin, price)`` table of priced
    metadata lines, computed once before the stream starts.  Review counts only
    grow, so a line outside the previous
    top ``k`` whose product did not change cannot enter it: each batch ranks
    only the previous top ``k`` together with the lines of the products that
    changed, and publishes the new ranking as that batch's snapshot.
    """
    reviews = read_stream(spark, source_dir, REVIEWS_SCHEMA, files_per_batch).where(F.col("asin").isNotNull())
    published = f"{work_dir}/output"
    lines = materialize(priced_lines.select("line_id", "asin", "price"), "priced-lines")

    def handle(changed: DataFrame, batch_id: int) -> None:
        changed.persist()
        fresh = changed.join(lines, "asin")
        if batch_id:
            kept = read_batch(spark, published, batch_id - 1).join(changed.select("asin"), "asin", "left_anti")
            fresh = fresh.unionByName(kept.select(*fresh.columns))
        write_batch(top_k_ranked(fresh, product_order(), k), published, batch_id)
        changed.unpersist()

    _run(_review_stats(reviews, ["asin"]), work_dir, handle)
    current = latest_snapshot(spark, published)
    return current.select("rank", "asin", "n_reviews", "avg_rating", "price")


def incremental_search_index(
    spark: SparkSession, source_dir: str, stopwords: DataFrame, work_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Maintain the search index below ``work_dir`` as news files arrive; returns its current IDF table.

    ``StoredIndex(spark, work_dir)`` searches it.  Each batch adds its files' term counts and merges their
    document frequencies and number into those of the index.
    """
    files = read_stream(spark, source_dir, NEWS_FILES_SCHEMA, files_per_batch)
    _run(files, work_dir, lambda batch, batch_id: add_files(batch, stopwords, work_dir, batch_id), output_mode="append")
    return StoredIndex(spark, work_dir).idf


def live_product_catalog(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep one entry per product while metadata lines arrive: ``asin, line_id, title, brand, price, categories, n_lines``.

    The line with the highest ``line_id`` is a product's current one, also if an older line arrives after it;
    ``n_lines`` counts all its lines.  Each batch updates the products that it names in ``work_dir/output`` and writes lines that don't
    parse to ``work_dir/quarantine``.
    """
    lines = read_stream(spark, source_dir, PRODUCT_META_SCHEMA, files_per_batch)
    output = f"{work_dir}/output"
    entry = F.struct("line_id", "title", "brand", "price", "categories")

    def handle(batch: DataFrame, batch_id: int) -> None:
        products, unreadable = split_product_records(batch)
        write_batch(unreadable, f"{work_dir}/quarantine", batch_id)
        changed = products.groupBy("asin").agg(F.max_by(entry, "line_id").alias("entry"), F.count(F.lit(1)).alias("n_lines"))
        if batch_id:
            known = latest_by_key(spark, output, ["asin"], before=batch_id).select("asin", F.col("entry").alias("old"), F.col("n_lines").alias("n_old"))
            newer = F.when(F.col("old.line_id") > F.col("entry.line_id"), F.col("old")).otherwise(F.col("entry"))
            changed = changed.join(known, "asin", "left").select("asin", newer.alias("entry"), (F.col("n_lines") + F.coalesce("n_old", F.lit(0))).alias("n_lines"))
        write_changes(changed, output, ["asin"], batch_id)

    _run(lines, work_dir, handle, output_mode="append")
    return latest_by_key(spark, output, ["asin"]).select("asin", "entry.*", "n_lines")


def unique_reviews(spark: SparkSession, source_dir: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep one row per distinct review, with the number of its deliveries in ``n_deliveries``, while reviews arrive.

    Reviews are the same if all their columns are.  Each batch adds the reviews that are new to ``work_dir/reviews`` and updates
    ``work_dir/deliveries``, which knows reviews by a SHA-256 fingerprint only.  So a copy is found however late it
    arrives, and no text is read or kept in memory for it.
    """
    reviews = read_stream(spark, source_dir, REVIEWS_SCHEMA, files_per_batch)
    stored, deliveries = f"{work_dir}/reviews", f"{work_dir}/deliveries"

    def handle(batch: DataFrame, batch_id: int) -> None:
        content = F.sha2(F.to_json(F.struct(*reviews.columns)), 256)
        rows = batch.withColumn("fingerprint", content)
        changed = rows.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n_deliveries"))
        if batch_id:
            known = latest_by_key(spark, deliveries, ["fingerprint"], before=batch_id)
            rows = rows.join(known, "fingerprint", "left_anti")
            earlier = known.withColumnRenamed("n_deliveries", "n")
            changed = changed.join(earlier, "fingerprint", "left").select("fingerprint", (F.col("n_deliveries") + F.coalesce("n", F.lit(0))).alias("n_deliveries"))
        write_batch(rows.dropDuplicates(["fingerprint"]), stored, batch_id)
        write_changes(changed, deliveries, ["fingerprint"], batch_id)

    _run(reviews, work_dir, handle, output_mode="append")
    return spark.read.parquet(stored).join(latest_by_key(spark, deliveries, ["fingerprint"]), "fingerprint").select(*reviews.columns, "n_deliveries")


def news_alerts(
    spark: SparkSession, source_dir: str, stopwords: DataFrame, queries: DataFrame, work_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Report every arriving news file that contains all terms of a stored query: ``query_id, doc_id, n_hits``.

    The queries are indexed by term, so a batch's terms find the queries that they answer, not the other way
    round.  ``n_hits`` counts the file's uses of the query's terms.  Each batch adds its alerts to ``work_dir/output``.
    """
    files = read_stream(spark, source_dir, NEWS_FILES_SCHEMA, files_per_batch)
    terms = query_terms(queries).select("query_id", "term").distinct()
    wanted = materialize(terms.join(terms.groupBy("query_id").agg(F.count(F.lit(1)).alias("n_terms")), "query_id"), "query-index")
    output = f"{work_dir}/output"

    def handle(batch: DataFrame, batch_id: int) -> None:
        tf = tw.term_frequency(document_terms(news_corpus(batch), stopwords), ["doc_id"])
        found = tf.join(wanted, "term").groupBy("query_id", "doc_id", "n_terms").agg(F.count(F.lit(1)).alias("n_found"), F.sum("tf").alias("n_hits"))
        write_batch(found.where("n_found = n_terms").select("query_id", "doc_id", "n_hits"), output, batch_id)

    _run(files, work_dir, handle, output_mode="append")
    return spark.read.parquet(output).select("query_id", "doc_id", "n_hits")
