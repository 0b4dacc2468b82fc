"""Metadata lines that are dictionary literals but not JSON."""

import ast
import json

import pytest

from verbarium.functions.literals import dictionary_as_json
from verbarium.plans import products
from verbarium.sources.tables import read_table


@pytest.mark.parametrize(
    "text, value",
    [
        (r" {'asin': 'A', 'price': None, 'title': 'caf\xe9 \'n\' bar'} ", {"asin": "A", "price": None, "title": "café 'n' bar"}),
        ("{'asin': 'A', 'asin': 'B', 'x': [True, -1, +2.5, 1e999, {}]}", {"asin": "B", "x": [True, -1, 2.5, None, {}]}),
        (r"""{'asin': 'a\d', 'y': "two'\x20" 'words'}""", {"asin": r"a\d", "y": "two' words"}),
    ],
)
def test_literals_become_json(text, value):
    assert json.loads(dictionary_as_json(text)) == value


# Lines damaged on purpose, and expressions that aren't plain literals.
@pytest.mark.parametrize(
    "text",
    [None, "", "  ", "{", "{'asin': 'A'", "{'asin': 'A'} x", "{'asin': 'A'} # }", "({'asin': 'A'})", "{'asin': ('A',)}", "{'asin': b'A'}", "{'a': 1 + 1}", "{'a': 2j}",
     "{'a'}", "{**{}}", "{'a': f'{1}'}", "{'a': open('x')}", "{'a': name}", r"{'a': '\ud800'}", "{'a': " + "[" * 5000 + "]" * 5000 + "}", "{[1]: 2}", "{'a': '\0'}"],
)
def test_anything_else_is_left_alone(text):
    assert dictionary_as_json(text) is None


def test_recovered_lines(spark, data_dir, scratch):
    folder, output = f"{data_dir}/sf0.01", f"{scratch}/out"
    raw = {r["line_id"]: r["record"] for r in read_table(spark, folder, "product_meta").collect()}
    known = {r["line_id"] for r in products.ingest_product_meta(spark, folder).select("line_id").collect()}
    want = {}
    for line_id in raw.keys() - known:
        try:
            record = ast.literal_eval(raw[line_id].strip())
            want[line_id] = (record["asin"], record.get("title"), record.get("price"), record.get("description"), record.get("categories"))
        except (SyntaxError, ValueError):
            pass
    found = {r["line_id"]: tuple(r)[1:] for r in products.recover_product_meta(spark, folder, output).select("line_id", "asin", "title", "price", "description", "categories").collect()}
    assert found and found == want
    unreadable = {r["line_id"]: r["record"] for r in spark.read.parquet(f"{output}/unreadable").collect()}
    assert unreadable == {line_id: raw[line_id] for line_id in raw.keys() - known - want.keys()}
