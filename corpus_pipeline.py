"""From raw documents to token ids: quality rules, line dedup, near-duplicates, decontamination, encoding.

Every stage takes ``(spark, docs, sf_dir)`` and works on all documents that the stage before kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verbarium.llm import bpe, queries
from verbarium.llm.decontamination import find_passages
from verbarium.llm.line_dedup import drop_shared_lines
from verbarium.llm.ngram_join import similar_text_classes
from verbarium.llm.quality import judge_quality
from verbarium.llm.texts import put_back, set_aside, without_ids
from verbarium.session import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule."""
    return put_back(judge_quality(set_aside(docs)).where("quality.kept"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave a line found in 10 or more documents only in the first of them.

    One copy stays, so that a group of equal documents keeps one of them whole.  Documents without a word left are dropped.
    """
    kept = drop_shared_lines(set_aside(docs), min_docs=10, keep_first=True).where(F.col("text").rlike(r"[^ \t-\r]"))
    return put_back(kept, docs.columns).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its 5-word runs."""
    classes = similar_text_classes(docs.select(F.col("doc_id").alias("id"), "text"), n=5, percent=80)
    copies = materialize(classes.where("id != component").select(F.col("id").alias("doc_id")), "copies")
    return without_ids(docs, copies).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold 10 consecutive words of a benchmark item.

    Shorter items, such as a one-word answer, say nothing about where a document comes from.
    """
    _, hits = find_passages(docs, queries.benchmark_items(spark, sf_dir), length=10)
    found = hits.where("length >= 10").select("doc_id").distinct()
    return without_ids(docs, materialize(found, "contaminated")).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace texts by token ids (little-endian unsigned 32-bit integers) and their number."""
    encoded = bpe.encode_texts(docs, queries.tokenizer_file("byte_bpe_50k.json").decode())
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")).drop("text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
