"""TF-IDF weighting and scoring on three small documents, against the formulas in plain Python."""

import math

import pytest
from pyspark.sql import functions as F

from verbarium.operators import tfidf as tw
from verbarium.operators.scoring import onehot_query_vectors, query_vectors, sparse_cosine

TOY = [(1, ["rope", "gull", "harbour", "gull"]), (2, ["tar", "rope", "tar", "tar"]), (3, ["harbour", "lantern"])]
TERMS = sorted({t for _, tokens in TOY for t in tokens})
WEIGHTS = {
    (d, t): (1 + math.log10(tokens.count(t))) * math.log10(3 / sum(t in other for _, other in TOY)) for d, tokens in TOY for t in {*tokens}
}
SQUARES = {d: sum(w * w for (of, _), w in WEIGHTS.items() if of == d) for d, _ in TOY}


@pytest.fixture()
def toy(spark):
    docs = spark.createDataFrame(TOY, "doc_id long, tokens array<string>")
    terms = docs.select("doc_id", F.explode("tokens").alias("term"))
    tf = tw.term_frequency(terms, ["doc_id"])
    idf = tw.idf_table(tw.document_frequency(tf), tw.row_count(docs))
    return docs, tw.tfidf_weights(tf, idf)


def weights_of(df):
    return {(r.doc_id, r.term): r.weight for r in df.collect()}


def test_weights(toy):
    assert weights_of(toy[1]) == pytest.approx(WEIGHTS)


def test_normalisations(toy):
    _, w = toy
    assert weights_of(tw.normalize_weights(w, ["doc_id"], "l2")) == pytest.approx({(d, t): x / SQUARES[d] ** 0.5 for (d, t), x in WEIGHTS.items()})
    assert weights_of(tw.normalize_weights(w, ["doc_id"], "sumsq")) == pytest.approx({(d, t): x / SQUARES[d] for (d, t), x in WEIGHTS.items()})


def scores(spark, w, query, mode):
    q = spark.createDataFrame([(0, i, t) for i, t in enumerate(query)], "query_id long, pos int, term string")
    if mode == "list":
        vectors = query_vectors(q)
    else:
        vectors = onehot_query_vectors(q, w.select("term").distinct())
    got = {r.doc_id: r.score for r in sparse_cosine(w, vectors, ["doc_id"]).collect()}
    return [got.get(d, 0.0) for d in (1, 2, 3)]


@pytest.mark.parametrize("query", [["gull", "tar", "lantern"], ["tar", "zebra"], ["tar", "tar"], ["Tar"]])
def test_query_modes(spark, toy, query):
    known = {t for t in query if t in TERMS}
    for mode, terms in (("list", query), ("onehot", known)):
        expected = [sum(WEIGHTS.get((d, t), 0) for t in terms) / math.sqrt((len(terms) or 1) * SQUARES[d]) for d, _ in TOY]
        assert scores(spark, toy[1], query, mode) == pytest.approx(expected)


def test_scores_do_not_depend_on_normalisation(spark, toy):
    _, w = toy
    q = ["gull", "tar", "lantern"]
    base = scores(spark, w, q, "list")
    for norm in ("l2", "sumsq"):
        assert scores(spark, tw.normalize_weights(w, ["doc_id"], norm), q, "list") == pytest.approx(base)


def test_ordered_index_over_many_partitions(spark):
    words = [f"w{i:04d}" for i in range(500)] + ["Z", "é", "a"]
    df = spark.createDataFrame([(w,) for w in words], "term string").repartition(7)
    got = {r.term: r.term_idx for r in tw.ordered_index(df, "term", "term_idx").collect()}
    assert [t for t, _ in sorted(got.items(), key=lambda kv: kv[1])] == sorted(words)
    assert sorted(got.values()) == list(range(len(words)))


def test_dense_vectors(spark, toy):
    docs, w = toy
    unit = tw.normalize_weights(w, ["doc_id"], "l2")
    vocab = tw.vocabulary_index(w.select("term"))
    extra = docs.select("doc_id").unionByName(spark.createDataFrame([(4,)], "doc_id long"))
    got = {r.doc_id: r.vector for r in tw.dense_vectors(unit, vocab, extra).collect()}
    assert all(len(v) == len(TERMS) for v in got.values())
    assert got[4] == [0.0] * len(TERMS)
    assert got[3] == pytest.approx([WEIGHTS.get((3, t), 0) / SQUARES[3] ** 0.5 for t in TERMS])
    assert math.fsum(x * x for x in got[1]) == pytest.approx(1.0)


def test_term_count_map(spark, toy):
    docs, _ = toy
    terms = docs.select("doc_id", F.explode("tokens").alias("term"))
    tf = tw.term_frequency(terms, ["doc_id"])
    extra = docs.select("doc_id").unionByName(spark.createDataFrame([(4,)], "doc_id long"))
    got = {r.doc_id: r.counts for r in tw.term_count_map(tf, extra).collect()}
    assert got[2] == {"tar": 3, "rope": 1}
    assert got[4] == {}


def test_sparse_vectors(spark, toy):
    docs, w = toy
    unit = tw.normalize_weights(w, ["doc_id"], "l2")
    vocab = tw.vocabulary_index(w.select("term"))
    got = {r.doc_id: r for r in tw.sparse_vectors(unit, vocab, docs).collect()}
    assert got[3].size == len(TERMS) and [TERMS[k] for k in got[3].indices] == ["harbour", "lantern"]
    assert got[3].values == pytest.approx([WEIGHTS[3, t] / SQUARES[3] ** 0.5 for t in ("harbour", "lantern")])
