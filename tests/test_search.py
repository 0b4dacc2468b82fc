"""Best-line search on small documents and the fallback top-k against brute force."""

import os
import random

import pytest
from pyspark.sql import functions as F

from verbarium.operators.scoring import best_line, top_k_with_fallback
from verbarium.plans import corpus, search
from verbarium.plans.search import BodyVectors, line_scores, save_token_corpus
from verbarium.sources.corpus import numbered_lines
from verbarium.sources.tables import Tables

# In the second line, "tar" and "gull" weigh log10(3) each and "rope" log10(1.5).
TOY = "rope harbour\nrope tar gull\nlantern"


def best(spark, text, query, max_lines=None):
    docs = spark.createDataFrame([("d", text)], "doc_id string, text string")
    queries = spark.createDataFrame([(0, query)], "query_id long, query_text string")
    pairs = spark.createDataFrame([(0, "d")], "query_id long, doc_id string")
    scores = line_scores(docs, None, queries, pairs, max_lines)
    row = best_line(scores, pairs, numbered_lines(docs)).first()
    return row.line_no, row.line_score


@pytest.mark.parametrize(
    "text, query, max_lines, expected",
    [
        (TOY, "tar gull rope", None, (1, (2 * 0.477121 + 0.176091) / (3 * (2 * 0.477121**2 + 0.176091**2)) ** 0.5)),
        (TOY, "lantern", None, (2, 1.0)),
        (TOY, "lantern", 2, (0, 0.0)),
        ("tar gull", "gull", None, (0, 0.0)),
        ("rope\n\ntar", "tar", None, (2, 1.0)),
    ],
)
def test_best_line(spark, text, query, max_lines, expected):
    line_no, score = best(spark, text, query, max_lines)
    assert line_no == expected[0]
    assert score == pytest.approx(expected[1], abs=1e-6)


def test_top_k_with_fallback_matches_full_ranking(spark):
    rng = random.Random(3)
    docs = [f"d{i:03d}" for i in range(40)]
    queries = [1, 2, 3, 4]
    # Query 1 scores many documents, query 2 only three, query 3 none and
    # query 4 has ties, including a score that rounds to zero.
    rows = [(1, d, rng.random()) for d in docs[5:35]]
    rows += [(2, "d039", 0.5), (2, "d020", 0.25), (2, "d002", 0.25)]
    rows += [(4, d, 0.1) for d in docs[10:30]] + [(4, "d001", 1e-9)]
    scores = spark.createDataFrame(rows, "query_id long, doc_id string, score double")
    qdf = spark.createDataFrame([(q,) for q in queries], "query_id long")
    ddf = spark.createDataFrame([(d,) for d in docs], "doc_id string")
    got = {(r.query_id, r.rank): (r.doc_id, r.score) for r in top_k_with_fallback(scores, qdf, ddf, 10).collect()}
    for q in queries:
        full = {d: 0.0 for d in docs}
        full.update({d: round(s, 6) for qq, d, s in rows if qq == q})
        ranked = sorted(full.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        assert [got[(q, r)] for r in range(1, 11)] == [(d, s) for d, s in ranked]


def test_saved_token_corpus_is_searchable(spark, data_dir, scratch):
    folder, path = os.path.join(data_dir, "sf0.001"), os.path.join(scratch, "tokens")
    save_token_corpus(spark, folder, path)
    tables = Tables(spark, folder)
    fresh, saved = BodyVectors.from_tables(tables), BodyVectors.from_token_corpus(spark, path)
    found = [sorted(map(tuple, v.search(tables.search_queries()).collect())) for v in (fresh, saved)]
    assert found[0] == found[1]
    weights = [{(r.doc_id, r.term, r.term_idx, r.tf): r.weight for r in v.vectors().collect()} for v in (fresh, saved)]
    assert weights[0] == pytest.approx(weights[1])


def test_sparse_forms_hold_all_that_is_not_zero(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = lambda frame, *columns: {tuple(r[c] for c in columns) for r in frame.collect()}
    found = search.matching_documents(spark, folder).withColumns({c: F.round(c, 9) for c in ("score", "onehot_score")})
    for column, job in (("score", search.cosine_relevance), ("onehot_score", search.cosine_onehot_relevance)):
        full = job(spark, folder).withColumn("score", F.round("score", 9)).where("score > 0")
        assert rows(found.where(f"{column} > 0"), "query_id", "doc_id", column) == rows(full, "query_id", "doc_id", "score")
    terms = ("query_id", "term", "term_idx")
    assert rows(search.query_vocabulary_terms(spark, folder), *terms) == rows(search.query_onehot(spark, folder).where("flag = 1"), *terms)
    sparse = {r.doc_id: r for r in corpus.sparse_tfidf_vectors(spark, folder).collect()}
    for r in corpus.dense_tfidf_vectors(spark, folder).collect():
        own = sparse.pop(r.doc_id)
        values = dict(zip(own["indices"], own["values"]))
        assert own["size"] == len(r.vector) and r.vector == pytest.approx([values.get(k, 0.0) for k in range(len(r.vector))])
    assert not sparse
