"""Line, word and token rules on small hand-built inputs."""

from pyspark.sql import functions as F

from verbarium.functions.text import body_text, physical_lines, python_str_literal, search_tokens, word_pieces
from verbarium.operators.wordcount import text_word_count, word_count
from verbarium.sources.lists import query_terms, stopword_set, stopword_set_stripped


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("r")).first().r


def test_word_count_keeps_empty_pieces(spark):
    df = spark.createDataFrame([("gulls, ropes and gulls. ",), ("",), (" Gulls -- tar",)], "line string")
    got = {r.word: r.n for r in word_count(df).collect()}
    assert got == {"gulls": 2, "ropes": 1, "and": 1, "Gulls": 1, "tar": 1, "": 3}


def test_token_of_very_many_parts_stays_whole(spark):
    token = "a-" * 100_000 + "a"
    assert one(spark, search_tokens, f"x1 {token}.") == ["x1", token]


def test_word_pieces_are_unicode_wide(spark):
    assert one(spark, word_pieces, "Für Élise.") == ["Für", "Élise", ""]
    assert one(spark, word_pieces, "café ½ x_y") == ["café", "½", "x_y"]
    assert one(spark, word_pieces, "") == [""]


def test_physical_lines(spark):
    assert one(spark, physical_lines, "a\r\nb\rc\nd\n") == ["a", "b", "c", "d"]
    assert one(spark, physical_lines, "a\n\n") == ["a", ""]
    assert one(spark, physical_lines, "") == [""]
    assert one(spark, physical_lines, "a\n\r") == ["a", ""]


def test_text_word_count_splits_lines_first(spark):
    df = spark.createDataFrame([("x\ny",), (None,), ("",)], "t string")
    got = {r.word: r.n for r in text_word_count(df, "t").collect()}
    assert got == {"x": 1, "y": 1, "": 1}


def test_search_tokens(spark):
    got = one(spark, search_tokens, "The well-known firm's $1.3 fee, at 9:30 1,200")
    assert got == ["the", "well-known", "firms", "1.3", "fee", "at", "9:30", "1,200"]
    # Curly apostrophes are kept as separators.
    assert one(spark, search_tokens, "It’s") == ["it", "s"]


def test_body_text(spark):
    doc = "excerpt  x\ntext     Well-known 1.3\ncomment  y"
    assert one(spark, body_text, doc) == "wellknown 13\n"
    assert one(spark, body_text, "one\ntwo\n") == ""
    assert one(spark, body_text, "") == ""


def test_query_terms(spark):
    q = spark.createDataFrame(
        [(1, "  Milk\tmilk zebra,\nsecond line"), (2, ""), (3, "   ")], "query_id long, query_text string"
    )
    rows = sorted((r.query_id, r.pos, r.term) for r in query_terms(q).collect())
    assert rows == [(1, 0, "Milk"), (1, 1, "milk"), (1, 2, "zebra,")]


def test_stopword_lists(spark):
    raw = spark.createDataFrame(
        [("d", "the\r"), ("d", "don't\r"), ("d", "it’s\r"), ("d", "\r"), ("d", "  and\r"), ("d", "the\r"), ("o", "x")],
        "list_name string, line string",
    )
    assert {r.term for r in stopword_set(raw, "d").collect()} == {"the", "don't", "it’s", "", "  and"}
    assert {r.term for r in stopword_set_stripped(raw, "d").collect()} == {"the", "dont", "its", "", "  and"}


def test_python_literals_read_back(spark):
    import ast

    values = ["plain", "it's", "both ' and \"", "back\\slash", "line\nend"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rendered = [r.r for r in df.select(python_str_literal(F.col("s")).alias("r")).collect()]
    assert [ast.literal_eval(x) for x in rendered] == values
    assert rendered[1] == '"it\'s"'
