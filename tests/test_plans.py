"""Plan shape: no Python evaluation in the search plans, bounded top-k operators."""

import os

import pytest

from verbarium.plans import products, search
from verbarium.plans.corpus import CorpusStats
from verbarium.sources.tables import Tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_search_stays_in_the_jvm(spark, folder):
    tables = Tables(spark, folder)
    ranked = search.rank_with_best_line(CorpusStats.from_tables(tables), tables.search_queries())
    text = plan_text(ranked)
    assert "PythonEval" not in text and "ArrowEval" not in text and "PythonUDF" not in text


def test_ranking_is_a_bounded_top_k(spark, folder):
    from verbarium.operators.reviews import top_reviewed_products

    tables = Tables(spark, folder)
    ranked = top_reviewed_products(products.priced_stats(tables.reviews(), tables.product_meta()), 10)
    assert "TakeOrderedAndProject" in plan_text(ranked)


def test_per_query_top_k_limits_before_the_shuffle(spark, folder):
    ranked = search.batch_search_top_documents(spark, folder)
    ranked.collect()
    text = ranked._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_scan_prunes_columns(spark, folder):
    stats = products.review_stats_by_product(spark, folder)
    text = plan_text(stats)
    assert "ReadSchema: struct<asin:string,overall:double>" in text


@pytest.mark.parametrize("job", ["term_frequency", "word_count"])
def test_raw_text_is_not_shuffled(spark, folder, job):
    from verbarium.plans import corpus

    text = plan_text(CorpusStats.from_tables(Tables(spark, folder)).terms) if job == "term_frequency" else plan_text(corpus.word_count(spark, folder))
    assert "REPARTITION" not in text


def test_dense_vectors_are_laid_out_one_by_one(spark, folder):
    from verbarium.plans import corpus

    # A batch of vocabulary-wide vectors in a Python worker grows with the vocabulary.
    text = plan_text(corpus.dense_tfidf_vectors(spark, folder))
    assert "PythonEval" not in text and "ArrowEval" not in text
