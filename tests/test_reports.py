"""Category, trend, query-log and source reports against plain Python on small tables with odd rows."""

import datetime

from pyspark.sql import functions as F

from verbarium.plans import reports


def test_categories_count_products_once(spark):
    lines = [
        ("P1", 4.0, [["Music", "Strings"], ["Music", "Gear", None, "Lost"], None, []]),
        ("P1", 8.0, [["Music"], ["Music"]]),
        ("P2", None, [["Music", "Strings"]]),
        ("P3", 1.0, [["Other"], [None, "x"]]),
        ("P4", 5.0, None),
    ]
    products = spark.createDataFrame(lines, "asin string, price double, categories array<array<string>>")
    reviews = spark.createDataFrame([("P1", 5.0), ("P1", 5.0), ("P1", None), ("P2", 2.0), (None, 1.0), ("P4", 1.0)], "asin string, overall double")
    got = {tuple(r["category"]): tuple(r)[1:] for r in reports.summarise_categories(products, reviews).collect()}
    assert got == {
        ("Music",): (2, 4, 4.0, 6.0), ("Music", "Strings"): (2, 4, 4.0, 4.0), ("Music", "Gear"): (1, 3, 5.0, 4.0), ("Other",): (1, 0, None, 1.0),
    }


def test_terms_that_rise(spark):
    day = lambda month, d=1: datetime.datetime(2021, month, d, 23, 30)
    rows = [
        ("a", "storm storm rain", day(1)), ("b", "rain", day(1, 31)), ("c", "storm", day(2)), ("d", "storm wind", day(2, 28)),
        ("e", "storm wind", day(4)), ("f", "", day(5)), ("g", "wind", day(5)), ("h", "wind", day(6)),
    ]
    files = spark.createDataFrame(rows, "file_name string, content string, modified_at timestamp")
    stop = spark.createDataFrame([("the",)], "term string")
    got = [(r["month"].month, r["rank"], r["term"], r["df"], r["rise"]) for r in reports.rising_terms(files, stop).orderBy("month", "rank").collect()]
    # January has nothing before it, April follows a gap, and no share rises in May.
    assert got == [(2, 1, "storm", 2, 0.5), (2, 2, "wind", 1, 0.5), (6, 1, "wind", 1, 0.5)]
    assert reports.rising_terms(files, stop, k=1).count() == 2


def test_dates_are_utc_in_any_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        times = spark.createDataFrame([(1612137600,), (-1,)], "s long").select(reports.utc_date(F.timestamp_seconds("s")).alias("d"))
        assert [r["d"] for r in times.collect()] == [datetime.date(2021, 2, 1), datetime.date(1969, 12, 31)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_facets_add_up(spark):
    files = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "file_name string")
    sources = spark.createDataFrame([("a", "Daily", "sport"), ("b", "Daily", None), ("c", None, "sport"), ("gone", "Daily", "x")], "file_name string, source string, category string")
    hits = spark.createDataFrame([(1, 1, "a"), (1, 2, "d"), (2, 3, "a"), (2, 5, "c")], "query_id long, rank int, doc_id string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in reports.hits_by_source(files, sources, hits).collect()}
    assert got == {
        ("source", "Daily"): (2, 2, 2, 1), ("source", None): (2, 2, 2, 2),
        ("category", "sport"): (2, 3, 2, 1), ("category", None): (2, 1, 1, 2),
    }


def test_facets_of_the_news_corpus(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    report = reports.search_results_by_source(spark, folder).groupBy("facet").agg(F.sum("n_documents").alias("d"), F.sum("n_hits").alias("h")).collect()
    n_files = spark.read.parquet(f"{folder}/news_files.parquet").count()
    n_hits = reports.batch_search_top_documents(spark, folder).where("score > 0").count()
    assert {(r["facet"], r["d"], r["h"]) for r in report} == {("source", n_files, n_hits), ("category", n_files, n_hits)}


def test_complaints_of_a_category(spark):
    products = spark.createDataFrame(
        [("P1", [["Music", "Strings"], ["Music", None], None]), ("P1", [["Music"]]), ("P2", [["Music", "Gear"]]), ("P3", None)],
        "asin string, categories array<array<string>>",
    )
    rows = [
        ("P1", 1.0, "broken, broken string"), ("P1", 2.0, "broken the sound"), ("P1", 5.0, "lovely sound"), ("P1", 3.0, "middling"), ("P1", None, "unrated"),
        ("P2", 1.0, None), ("P2", 4.0, "sound broken"), ("P2", 4.0, ""), ("P3", 1.0, "lost"), (None, 1.0, "lost"), ("P9", 1.0, "lost"),
    ]
    reviews = spark.createDataFrame(rows, "asin string, overall double, review_text string")
    found = reports.complaint_terms(reviews, products, spark.createDataFrame([("the",)], "term string"), k=2)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("Music", 1, "broken", 2, 0.333333), ("Music", 2, "string", 1, 0.333333), ("Strings", 1, "broken", 2, 1.0), ("Strings", 2, "string", 1, 0.5),
    ]
