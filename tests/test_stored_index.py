"""The stored search index: batches, replays and equality with a search over the texts."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from verbarium.plans.search import batch_search_top_documents
from verbarium.plans.stored_index import StoredIndex, add_files
from verbarium.sources.lists import stopword_terms
from verbarium.sources.tables import Tables


@pytest.mark.parametrize("batches", [1, 4])
def test_any_batches_equal_the_search_over_texts(spark, data_dir, scratch, batches):
    folder = f"{data_dir}/sf0.01"
    tables = Tables(spark, folder)
    stop = stopword_terms(tables.stop_terms(), "default")
    for k in range(batches):
        add_files(tables.news_files().where(F.pmod(F.hash("file_name"), F.lit(batches)) == k), stop, scratch, k)
    found = StoredIndex(spark, scratch).search(tables.search_queries())
    assert_same_rows(found.toPandas(), batch_search_top_documents(spark, folder).toPandas())


def test_batches_change_weights_and_can_be_repeated(spark, scratch):
    files = lambda *rows: spark.createDataFrame(rows, "file_name string, content string")
    stop = spark.createDataFrame([("the",)], "term string")
    queries = spark.createDataFrame([(1, "harbour the"), (2, ""), (3, None)], "query_id long, query_text string")
    ranking = lambda: [(r["doc_id"], r["score"]) for r in StoredIndex(spark, scratch).search(queries).where("query_id = 1").orderBy("rank").collect()]
    add_files(files(("a", "harbour lights"), ("b", "the harbour")), stop, scratch, 0)
    assert ranking() == [("a", 0.0), ("b", 0.0)]  # every file holds the term
    add_files(files(("c", ""), ("d", None), ("e", "lights")), stop, scratch, 1)
    later = ranking()
    assert [d for d, _ in later] == ["b", "a", "c", "d", "e"] and later[0][1] == pytest.approx(0.707107)
    add_files(files(("c", ""), ("d", None), ("e", "lights")), stop, scratch, 1)
    assert ranking() == later
    # A batch that was cut short before its number of files was written isn't searched.
    files(("f", "harbour")).select(F.col("file_name").alias("doc_id")).write.parquet(os.path.join(scratch, "docs", "batch=2"))
    assert ranking() == later
