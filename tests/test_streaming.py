"""Streaming jobs resume after a stop without losing or double-counting rows."""

import collections
import os
import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from verbarium.operators.reviews import review_stats_by_product
from verbarium.streaming import jobs, tables

ROWS = [("r1", "P", 5.0, 100), ("r2", "P", 3.0, 50), ("r3", "Q", None, 10), ("r4", None, 1.0, 5), ("r2", "P", 3.0, 50)]


def reviews(spark, rows):
    cols = "reviewer_id string, asin string, overall double, unix_review_time long"
    df = spark.createDataFrame(rows, cols)
    for name in ["reviewer_name", "review_text", "summary", "review_time"]:
        df = df.withColumn(name, F.lit(None).cast("string"))
    return df.withColumn("helpful", F.array().cast("array<bigint>"))


def test_review_stats_resume(spark, scratch):
    source, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    reviews(spark, ROWS[:2]).write.parquet(source, mode="append")
    reviews(spark, ROWS[2:3]).write.parquet(source, mode="append")
    first = {r.asin: (r.n_reviews, r.avg_rating) for r in jobs.streaming_review_stats(spark, source, work).collect()}
    assert first == {"P": (2, 4.0), "Q": (1, None)}
    reviews(spark, ROWS[3:]).write.parquet(source, mode="append")
    final = {r.asin: (r.n_reviews, r.avg_rating) for r in jobs.streaming_review_stats(spark, source, work).collect()}
    batch = {r.asin: (r.n_reviews, r.avg_rating) for r in review_stats_by_product(reviews(spark, ROWS)).collect()}
    assert final == batch == {"P": (3, 11.0 / 3), "Q": (1, None)}


def test_monthly_windows_take_late_rows(spark, scratch):
    source, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    day = 86400
    reviews(spark, [("a", "P", 4.0, 40 * day)]).write.parquet(source, mode="append")
    jobs.windowed_review_counts(spark, source, work)
    reviews(spark, [("b", "P", 2.0, 3 * day)]).write.parquet(source, mode="append")
    got = sorted((str(r.month), r.n_reviews, r.avg_rating) for r in jobs.windowed_review_counts(spark, source, work).collect())
    assert got == [("1970-01-01", 1, 2.0), ("1970-02-01", 1, 4.0)]


def test_changelog_is_compacted(spark, scratch):
    base = os.path.join(scratch, "log")
    for batch in range(6):
        changed = spark.createDataFrame([("all", batch), (f"only{batch}", batch), (None, batch)], "key string, n int")
        tables.write_changes(changed, base, ["key"], batch, every=2)
    want = {"all": 5, None: 5, **{f"only{b}": b for b in range(6)}}
    assert {r.key: r.n for r in tables.latest_by_key(spark, base, ["key"], every=2).collect()} == want
    assert tables.read_batch(spark, base, 4).count() == 7
    assert tables.read_batch(spark, base, 5).count() == 3


def test_missing_earlier_output_is_an_error(spark, scratch):
    source, work, other = (os.path.join(scratch, name) for name in ("in", "work", "other"))
    stopwords = spark.createDataFrame([("the",)], "term string")
    files = lambda name: spark.createDataFrame([(name, "text of the file")], "file_name string, content string")
    files("a").write.parquet(source, mode="append")
    jobs.incremental_search_index(spark, source, stopwords, work)
    # The progress is there but the counts so far aren't.
    shutil.copytree(os.path.join(work, "checkpoint"), os.path.join(other, "checkpoint"))
    files("b").write.parquet(source, mode="append")
    with pytest.raises(StreamingQueryException):
        jobs.incremental_search_index(spark, source, stopwords, other)
    index = jobs.incremental_search_index(spark, source, stopwords, work)
    assert {r.term: r.df for r in index.collect()} == {"text": 2, "of": 2, "file": 2}


def test_catalogue_keeps_the_newest_line_whatever_arrives_last(spark, scratch):
    source, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    lines = lambda *rows: spark.createDataFrame(rows, "line_id long, record string").coalesce(1).write.parquet(source, mode="append")
    lines((5, "{'asin': 'A', 'title': 'new', 'categories': [['x', 'y']]}"), (6, "{'asin': 'B', 'price': 3}"), (7, "cut sho"))
    jobs.live_product_catalog(spark, source, work)
    lines((2, "{'asin': 'A', 'title': 'old', 'price': 9.5}"), (9, "{'asin': 'B', 'brand': 'z'}"), (8, "{'asin': 'B', 'price': 4}"), (1, ""))
    lines((3, "{'asin': 'C'}"), (4, "{'asin': 'C'}"))
    catalogue = jobs.live_product_catalog(spark, source, work, files_per_batch=1)
    again = jobs.live_product_catalog(spark, source, work)
    want = {("A", 5, "new", None, None, (("x", "y"),), 2), ("B", 9, None, "z", None, None, 3), ("C", 4, None, None, None, None, 2)}
    for table in (catalogue, again):
        rows = {(r.asin, r.line_id, r.title, r.brand, r.price, r.categories and tuple(map(tuple, r.categories)), r.n_lines) for r in table.collect()}
        assert rows == want and table.columns == ["asin", "line_id", "title", "brand", "price", "categories", "n_lines"]
    assert sorted(r.line_id for r in spark.read.parquet(os.path.join(work, "quarantine")).collect()) == [1, 7]


def test_a_repeated_batch_starts_from_the_rows_before_it(spark, scratch):
    base = os.path.join(scratch, "log")
    rows = lambda *r: spark.createDataFrame(r, "key string, n int")
    tables.write_changes(rows(("a", 1), ("b", 1)), base, ["key"], 0)
    tables.write_changes(rows(("a", 2)), base, ["key"], 1)
    assert {r.key: r.n for r in tables.latest_by_key(spark, base, ["key"], before=1).collect()} == {"a": 1, "b": 1}
    assert {r.key: r.n for r in tables.latest_by_key(spark, base, ["key"]).collect()} == {"a": 2, "b": 1}


def test_alerts_resume_without_loss_or_repeats(spark, scratch):
    source, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    stopwords = spark.createDataFrame([("the",)], "term string")
    texts = ["storm at sea\nstorm", "quiet harbour", "the sea storm", "Storm over a harbour", "sea"]
    queries = spark.createDataFrame([(1, "storm sea storm"), (2, "sea  storm"), (3, "Storm"), (4, "the sea"), (5, ""), (6, "harbour\nsea")], "query_id long, query_text string")
    files = lambda rows: spark.createDataFrame(rows, "file_name string, content string").write.parquet(source, mode="append")
    files([(f"f{k}", t) for k, t in enumerate(texts[:2])])
    first = jobs.news_alerts(spark, source, stopwords, queries, work)
    assert {tuple(r) for r in first.collect()} == {(1, "f0", 3), (2, "f0", 3), (6, "f1", 1)}
    files([(f"f{k + 2}", t) for k, t in enumerate(texts[2:])])
    for _ in range(2):
        alerts = [tuple(r) for r in jobs.news_alerts(spark, source, stopwords, queries, work).collect()]
        assert sorted(alerts) == [(1, "f0", 3), (1, "f2", 2), (2, "f0", 3), (2, "f2", 2), (6, "f1", 1), (6, "f3", 1)]


def test_copies_are_found_however_late_they_arrive(spark, scratch):
    source, work = os.path.join(scratch, "in"), os.path.join(scratch, "work")
    odd = [("r2", "P", 3.0, 51), ("R2", "P", 3.0, 50), ("r3", None, None, 10)]
    for rows in (ROWS, ROWS[:1], odd, ROWS[2:4] + odd):
        reviews(spark, rows).write.parquet(source, mode="append")
        found = jobs.unique_reviews(spark, source, work, files_per_batch=2)
    want = collections.Counter(ROWS + ROWS[:1] + odd + ROWS[2:4] + odd)
    assert found.columns[-1] == "n_deliveries" and len(found.columns) == 10
    assert {(r.reviewer_id, r.asin, r.overall, r.unix_review_time): r.n_deliveries for r in found.collect()} == want
    assert found.count() == len(want)
