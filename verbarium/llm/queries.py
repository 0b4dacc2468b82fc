"""Corpus jobs over a folder of tables.  Each takes a session and the folder and returns one row per document."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verbarium.llm import bpe, language_id, line_dedup, ngram_join, quality, secret_scan, sharding, simhash, token_counts, vector_codes
from verbarium.llm.decontamination import contamination
from verbarium.llm.vectors import is_usable
from verbarium.session import materialize


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/benchmark.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer file, read where the job is started; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def shards_by_bytes(spark: SparkSession, sf_dir: str, shards: int = 8) -> DataFrame:
    """Put all documents into 8 shards of near-equal bytes and number them within their shard."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, sf_dir).select(
        F.col("doc_id").alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.length(text).alias("chars"), "source", "lang",
    )
    rows = materialize(rows, "document-sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    axes = [F.col("id"), F.col("chars"), sharding.category(F.col("source")), sharding.category(F.col("lang"))]
    sharded = sharding.kd_shards(rows, axes, max(1, -(-total // shards))).select("id", "size", "text_crc32", "shard")
    return sharding.shard_slots(sharded).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class every document with those it shares 90 % of its 3-word runs with, directly or through others."""
    docs = documents(spark, sf_dir).select(F.col("doc_id").alias("id"), "text")
    found = ngram_join.similar_text_classes(docs, n=3, percent=90)
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def bpe_round_trip(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document to token ids, decode them again, and give digests of both."""
    vocabulary = tokenizer_file("byte_bpe_50k.json", tokenizer_dir).decode()
    encoded = bpe.encode_texts(documents(spark, sf_dir).select("doc_id", "text"), vocabulary).drop("text")
    return bpe.decode_tokens(encoded, vocabulary).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the documents that hold 10 consecutive words of a benchmark item."""
    found = contamination(documents(spark, sf_dir), benchmark_items(spark, sf_dir))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure every document and say whether it passes the quality rules."""
    judged = quality.judge_quality(documents(spark, sf_dir).select("doc_id", "text"))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *(f"quality.{m}" for m in measures))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find credentials in every document; the character models learn from random keys and the words of the documents."""
    docs = documents(spark, sf_dir)
    found = secret_scan.find_secrets(docs, secret_scan.train(secret_scan.labelled_strings(docs)))
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *(F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(_listed(of_kind("assign", "access", "hex")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
    )


def shared_line_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines found in 10 or more documents, and give a digest of what stays."""
    kept = line_dedup.drop_shared_lines(documents(spark, sf_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn languages from four fifths of the labelled documents and predict that of every document."""
    docs = documents(spark, sf_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language_id.train(docs.where(~held_out))
    return language_id.identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def compressed_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn codebooks from all embeddings, code every embedding in 8 bytes and report the error of each and of its label."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").where(is_usable(F.col("embedding")))
    vectors = rows.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    books = vector_codes.learn_codebooks(vectors)
    coded = materialize(vector_codes.encode_vectors(vectors, books), "codes")
    of_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint every document by its 3-word runs and class those that are at most 2 bits apart, directly or through others."""
    found = simhash.simhash_classes(documents(spark, sf_dir).select(F.col("doc_id").alias("id"), "text"), n=3, distance=2)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def unigram_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count the unigram tokens of every document."""
    return token_counts.count_tokens(documents(spark, sf_dir), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
