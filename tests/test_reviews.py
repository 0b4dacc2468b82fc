"""Product ranking, review validation and metadata parsing edge cases."""

import ast
import gzip
import os

import pytest

from verbarium.operators import reviews as rv
from verbarium.plans.products import priced_stats, ranking_lines
from verbarium.sources.products import parse_product_records, read_json_lines, split_product_records
from verbarium.sources.reviews import split_reviews
from verbarium.sources.sinks import write_single_text_file

# Made-up reviews and metadata lines for the test; several lines are broken on purpose
# (a None literal, a \x escape, a cut-short line, a blank line, a numeric asin).
REVIEWS = [("A", 5.0)] * 4 + [("0012", 5.0), ("0012", 4.0), ("0012", 3.0), ("B", 1.0), ("B", 2.0)]
REVIEWS += [("C", 4.0), ("C", None), ("D", 3.0), ("E", 5.0), (None, 5.0)]
RECORDS = [
    (1, "{'asin': 'A', 'price': None}"),
    (2, "{'asin': '0012', 'price': 10.0, 'title': \"it's\"}"),
    (3, '{"asin": "B", "price": 0.0}'),
    (4, "{'asin': 'C', 'price': 7.5}"),
    (5, "{'asin': 'D', 'price': 1}"),
    (6, "{'asin': 'D', 'price': 2.0}"),
    (7, "{'asin': 'F', 'price': 3.0}"),
    (8, "{'price': 9.0}"),
    (9, "{'asin': 'G', 'title': 'bad \\x41 escape'}"),
    (10, "{'asin': 'H', 'pri"),
    (11, ""),
    (12, "{'asin': 12, 'price': 1.0}"),
]


@pytest.fixture()
def inputs(spark):
    reviews = spark.createDataFrame(REVIEWS, "asin string, overall double")
    records = spark.createDataFrame(RECORDS, "line_id long, record string")
    return reviews, records


def test_ranking_edge_cases(inputs):
    reviews, records = inputs
    ranked = rv.top_reviewed_products(priced_stats(reviews, records), 10).collect()
    got = [(r.rank, r.asin, r.n_reviews, r.avg_rating, r.price) for r in ranked]
    assert got == [
        (1, "0012", 3, 4.0, 10.0),
        (2, "B", 2, 1.5, 0.0),
        (3, "C", 2, 4.0, 7.5),
        (4, "D", 1, 3.0, 1.0),
        (5, "D", 1, 3.0, 2.0),
    ]


def test_metadata_quarantine(inputs):
    _, records = inputs
    products, quarantine = split_product_records(records)
    assert sorted(r.line_id for r in products.collect()) == [2, 3, 4, 5, 6, 7]
    assert sorted(r.line_id for r in quarantine.collect()) == [1, 8, 9, 10, 11, 12]
    row = products.where("line_id = 2").first()
    assert row.title == "it's" and row.price == 10.0


def test_ranking_text_file(spark, inputs, scratch):
    reviews, records = inputs
    ranked = rv.top_reviewed_products(priced_stats(reviews, records), 10)
    path = os.path.join(scratch, "out")
    write_single_text_file(ranking_lines(ranked), path, ["rank"])
    parts = [p for p in os.listdir(path) if p.startswith("part-")]
    assert len(parts) == 1
    lines = open(os.path.join(path, parts[0])).read().splitlines()
    assert ast.literal_eval(lines[0]) == ("0012", ((3, 4.0), 10.0))
    assert len(lines) == 5
    with pytest.raises(Exception):
        write_single_text_file(ranking_lines(ranked), path, ["rank"])


def test_json_lines_gzip(spark, scratch):
    path = os.path.join(scratch, "meta.json.gz")
    # Made-up metadata for the test, with one line that is deliberately not JSON.
    with gzip.open(path, "wt") as f:
        f.write("{'asin': 'X', 'price': 3}\n{\"asin\": \"Y\"}\nnot json\n")
    rows = read_json_lines(spark, path).collect()
    assert [(r.asin, r.price) for r in rows] == [("X", 3.0), ("Y", None), (None, None)]


def test_review_validation(spark):
    rows = [("a", "P1", 5.0, 86400 * 365), ("b", "", 4.0, 0), ("c", None, 4.0, 0), ("d", "P2", 4.5, 0), ("e", "P3", None, 0)]
    df = spark.createDataFrame(rows, "reviewer_id string, asin string, overall double, unix_review_time long")
    clean, quarantine = split_reviews(df)
    assert sorted(r.reviewer_id for r in clean.collect()) == ["a", "e"]
    assert sorted(r.reviewer_id for r in quarantine.collect()) == ["b", "c", "d"]
    assert str(clean.where("reviewer_id = 'a'").first().review_date) == "1971-01-01"


def test_histogram_adds_up(spark):
    rows = [("P", 1.0), ("P", 5.0), ("P", 5.0), ("P", 2.5), ("P", None), ("Q", 3.0)]
    df = spark.createDataFrame(rows, "asin string, overall double")
    h = {r.asin: r for r in rv.rating_histogram(df).collect()}
    assert (h["P"].n_1, h["P"].n_5, h["P"].n_other, h["P"].n_null) == (1, 2, 1, 1)


def test_categories(spark):
    rec = [(1, "{'asin': 'P', 'categories': [['Instruments', 'Guitars'], ['Instruments'], ['Bass']]}")]
    products = parse_product_records(spark.createDataFrame(rec, "line_id long, record string"))
    assert sorted(r.category for r in rv.categories_of(products).collect()) == ["Bass", "Guitars", "Instruments"]
