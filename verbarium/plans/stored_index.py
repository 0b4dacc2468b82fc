"""A search index that is stored as tables, grows by batches of files and is searched without their texts.

An index folder holds, per batch, the term counts (``terms``) and the names (``docs``) of the files that it
added, and the document frequencies (``df``) and number of files (``n``) of the whole index so far.  ``n`` is written last, so a
batch that was cut short isn't searched, and adding it again replaces what it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verbarium.operators import tfidf as tw
from verbarium.operators.scoring import index_cosine, query_vectors, top_k_with_fallback
from verbarium.operators.tokens import document_terms
from verbarium.sources.corpus import news_corpus
from verbarium.sources.lists import query_terms
from verbarium.streaming.tables import latest_snapshot, newest_batch, read_batch, write_batch


def add_files(files: DataFrame, stopwords: DataFrame, index_dir: str, batch_id: int) -> None:
    """Add news files (``file_name, content``) to the index as batch ``batch_id``: 0 for the first, then one more each time.

    File names must be new to the index.  Only the new files are tokenised.
    """
    spark = files.sparkSession
    terms_dir, docs_dir, df_dir, n_dir = (f"{index_dir}/{name}" for name in ("terms", "docs", "df", "n"))
    docs = news_corpus(files)
    write_batch(tw.term_frequency(document_terms(docs, stopwords), ["doc_id"]), terms_dir, batch_id)
    write_batch(docs.select("doc_id"), docs_dir, batch_id)
    df = tw.document_frequency(read_batch(spark, terms_dir, batch_id))
    n = read_batch(spark, docs_dir, batch_id).agg(F.count(F.lit(1)).alias("n"))
    if batch_id:
        df = df.unionByName(read_batch(spark, df_dir, batch_id - 1)).groupBy("term").agg(F.sum("df").alias("df"))
        n = n.unionByName(read_batch(spark, n_dir, batch_id - 1)).agg(F.sum("n").alias("n"))
    write_batch(df, df_dir, batch_id)
    write_batch(n, n_dir, batch_id)


class StoredIndex:
    """The complete batches of an index folder, ready to be searched."""

    def __init__(self, spark: SparkSession, index_dir: str):
        newest = newest_batch(spark, f"{index_dir}/n")
        self.docs, self.tf = (spark.read.parquet(f"{index_dir}/{name}").where(F.col("batch") <= newest).drop("batch") for name in ("docs", "terms"))
        n = latest_snapshot(spark, f"{index_dir}/n").select(F.first("n")).scalar()
        self.idf = tw.idf_table(read_batch(spark, f"{index_dir}/df", newest), n)

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """``(query_id, rank, doc_id, score)``: the ``k`` closest files to every query by TF-IDF cosine, zero scores included.

        Vector lengths are computed only for files that share a term with a query.
        """
        vectors = query_vectors(query_terms(queries))
        matching = self.tf.join(vectors.select("term").distinct(), "term", "left_semi").select("doc_id").distinct()
        scores = index_cosine(self.tf.join(matching, "doc_id", "left_semi"), self.idf, vectors, ["doc_id"])
        return top_k_with_fallback(scores, queries, self.docs, k)
