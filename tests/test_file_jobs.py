"""The file-based jobs: word count, product ranking and search over a folder."""

import ast
import json
import os

import pytest

from verbarium.plans.corpus import word_count_files
from verbarium.plans.products import rank_products_files
from verbarium.plans.search import search_body_files, search_files, vectorize_files
from verbarium.session import materialize, temporary_tables


def write(path, text):
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def read_parts(folder):
    lines = []
    for root, _, files in os.walk(folder):
        for name in sorted(files):
            if name.startswith("part-"):
                lines += open(os.path.join(root, name)).read().splitlines()
    return lines


def test_word_count_files(spark, scratch):
    src = write(os.path.join(scratch, "in.txt"), "a b, a.\nB\n")
    out = os.path.join(scratch, "out")
    word_count_files(spark, src, out)
    got = dict(ast.literal_eval(line) for line in read_parts(out))
    assert got == {"a": 2, "b": 1, "": 1, "B": 1}
    with pytest.raises(Exception):
        word_count_files(spark, src, out)


def test_rank_products_files(spark, scratch):
    meta = write(os.path.join(scratch, "meta.json"), "{'asin': 'P1', 'price': 2}\n{'asin': 'P2', 'price': None}\n")
    reviews = os.path.join(scratch, "reviews.json")
    write(reviews, "\n".join(json.dumps({"asin": a, "overall": o}) for a, o in [("P1", 5.0), ("P1", 4.0), ("P2", 1.0)]))
    out = os.path.join(scratch, "ranked")
    rank_products_files(spark, meta, reviews, out)
    assert [ast.literal_eval(x) for x in read_parts(out)] == [("P1", ((2, 4.5), 2.0))]


def test_search_files(spark, scratch):
    # Made-up news files, stopwords and query for the test.
    corpus = os.path.join(scratch, "corpus")
    os.makedirs(corpus)
    write(os.path.join(corpus, "1.txt"), "excerpt  harbour\r\nharbour lantern\r\ncomment  x\r\n")
    write(os.path.join(corpus, "2.txt"), "excerpt  glacier\nquiet valley\ncomment  y\n")
    stop = write(os.path.join(scratch, "stop.txt"), "the\r\nexcerpt\r\ncomment\r\n")
    query = write(os.path.join(scratch, "query.txt"), "harbour lantern\nignored line")
    out = os.path.join(scratch, "result")
    ranked = search_files(spark, corpus, stop, query, out).orderBy("rank").collect()
    assert [r.doc_id for r in ranked] == ["1.txt", "2.txt"]
    assert ranked[0].line == "harbour lantern" and ranked[1].score == 0.0
    lines = [ast.literal_eval(x) for x in read_parts(out)]
    assert lines[0][0] == "1.txt" and lines[0][2] == "harbour lantern"


def test_body_search_and_vectors_of_files(spark, scratch):
    # Made-up news files, stopwords and query for the test.
    corpus = os.path.join(scratch, "corpus")
    os.makedirs(corpus)
    write(os.path.join(corpus, "1.txt"), "excerpt  x\ntext     Lantern, lantern the quay\ncomment  glacier\n")
    write(os.path.join(corpus, "2.txt"), "excerpt  lantern\ntext     glacier the quay\ncomment  y\n")
    stop = write(os.path.join(scratch, "stop.txt"), "the\r\n")
    query = write(os.path.join(scratch, "query.txt"), "lantern")
    search_body_files(spark, corpus, stop, query, os.path.join(scratch, "found"))
    assert [ast.literal_eval(x) for x in read_parts(os.path.join(scratch, "found"))] == [("1.txt", 1.0), ("2.txt", 0.0)]
    vectorize_files(spark, corpus, stop, os.path.join(scratch, "vectors"))
    vectors = spark.read.parquet(os.path.join(scratch, "vectors", "vectors")).where("weight > 0").collect()
    assert {(r.doc_id, r.term, r.weight) for r in vectors} == {("1.txt", "lantern", 1.0), ("2.txt", "glacier", 1.0)}


def test_intermediate_tables_go_with_their_block(spark):
    before = materialize(spark.range(3), "before")
    with temporary_tables(spark):
        within = materialize(before, "within")
        (path,) = {os.path.dirname(f.removeprefix("file://")) for f in within.inputFiles()}
        assert within.count() == 3 and os.path.exists(path)
    assert not os.path.exists(path) and before.count() == 3
