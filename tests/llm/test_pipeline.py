"""Every pipeline stage acts on what it is given and keeps the columns of documents."""

import plain
import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    common = "the house of the rising sun and the sea is near to it"
    passage = "zebras quietly measure eleven copper lanterns behind seventeen windy harbours tonight"
    unique = lambda k: " ".join(f"the w{k}q{j} of" for j in range(30))
    texts = [None, "", "short", "### $$$ %%% " * 20] + [unique(k) for k in range(6)] + [unique(2)] * 12 + [unique(7) + " tail", unique(7), unique(8) + " " + passage]
    texts += [f"{common} {k}\n{unique(20 + k)}\n{common}" for k in range(11)]
    rows = [(k, t, "en", None, len(t or "")) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    # The second item is one word that most documents hold.
    spark.createDataFrame([(1, passage), (2, "the")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda frame: {r["doc_id"] for r in frame.select("doc_id").collect()}
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, folder).cache()
        if name != "encoding":
            assert after.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        seen[name], docs = ids(after), after
    assert seen["quality_rules"] == {*range(4, 36)}
    assert seen["line_dedup"] == {*range(4, 10), *range(22, 36)}  # copies of document 6 hold nothing new
    assert seen["near_duplicates"] == seen["line_dedup"] - {23}
    assert seen["decontamination"] == seen["near_duplicates"] - {24}
    assert seen["encoding"] == seen["decontamination"] == ids(corpus_pipeline.run(spark, folder))


def test_texts_lose_only_repeated_lines(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id >= 25")
    texts = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_repeated_lines(spark, docs, folder).collect()}
    lines = [line for text in texts.values() for line in text.split("\n")]
    assert lines.count("the house of the rising sun and the sea is near to it") == 1
    assert plain.sha(texts[30]) == plain.sha(f"the house of the rising sun and the sea is near to it 5\n{' '.join(f'the w25q{j} of' for j in range(30))}")


def test_extra_columns_pass_all_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names = ["quality", "n_lines", "n_dropped", "doc", "of", "dropped", "others", "component"]
    docs = docs.withColumns({x: F.lit("old") for x in names})
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        assert {tuple(r[x] for x in names) for r in docs.collect()} == {("old",) * len(names)}
