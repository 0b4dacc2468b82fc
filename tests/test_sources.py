"""Reading a folder of files as a corpus."""

import os

from verbarium.sources.corpus import numbered_lines, read_document_folder


def test_document_folder(spark, scratch):
    files = {
        "1.txt": "excerpt  a\r\ntext     b\nc\n",
        "with space+plus (1).txt": "x",
        "empty.txt": "",
        ".hidden.txt": "h",
    }
    for name, content in files.items():
        with open(os.path.join(scratch, name), "w", newline="") as f:
            f.write(content)
    docs = read_document_folder(spark, scratch)
    got = {r.doc_id: r.text for r in docs.collect()}
    assert got == {"1.txt": files["1.txt"], "with space+plus (1).txt": "x"}
    lines = sorted((r.doc_id, r.line_no, r.line) for r in numbered_lines(docs).collect())
    assert lines[:3] == [("1.txt", 0, "excerpt  a"), ("1.txt", 1, "text     b"), ("1.txt", 2, "c")]


def test_only_complete_objects_with_a_string_asin_parse(spark):
    from verbarium.sources.products import split_product_records

    good = ["{'asin': 'A', 'price': 3}", '{"asin": "123", "price": "NaN"}', "{'asin': '-1', 'price': 'Infinity', 'x': 1} ", '{"asin": "true story"}', "{'asin': 'true'}", "{'asin': '[x]'}", "{'asin': '{}'}", '{"asin": "5"}']
    bad = ['{"asin":"A"} trailing', '{"asin":"A"}{"asin":"B"}', '{"asin":"A"}}', "{'asin': 5, 'title': \"'asin': '\"}", r"{'asin': 'A\'s'}", '{"asin":"A","price":NaN}', "[]", "", '{"asin":null}', '{"asin":"A"', "{'asin':'A2'},'b':2", "{'asin':'A'},{'asin':'B'}", '{"asin":true}', '{"asin":["x"]}', '{"asin":{"x":1}}', '[{"asin":"A"}]', '{"asin":1e3}']
    lines = spark.createDataFrame(list(enumerate(good + bad)), "line_id long, record string")
    products, quarantine = split_product_records(lines)
    assert {r.line_id: r.price for r in products.collect()} == {0: 3.0, **{k: None for k in range(1, len(good))}}
    assert {r.line_id for r in quarantine.collect()} == {*range(len(good), len(good + bad))}
