"""Command-line front end for the file-based jobs.

    python -m verbarium.cli wordcount INPUT OUTPUT
    python -m verbarium.cli rank-products METADATA REVIEWS OUTPUT [--k 10]
    python -m verbarium.cli search CORPUS_DIR STOPWORDS QUERY OUTPUT [--k 10]
    python -m verbarium.cli search-body CORPUS_DIR STOPWORDS QUERY OUTPUT [--k 10]
    python -m verbarium.cli vectorize CORPUS_DIR STOPWORDS OUTPUT

Inputs may be local or cluster paths; outputs must not exist yet.  The
session takes its master and settings from ``spark-submit`` or the
environment; set ``spark.checkpoint.dir`` to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse

from verbarium.session import build_session, temporary_tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="verbarium")
    sub = parser.add_subparsers(dest="command", required=True)

    wc = sub.add_parser("wordcount", help="count words of text files, empty pieces included")
    wc.add_argument("input")
    wc.add_argument("output")

    rank = sub.add_parser("rank-products", help="top priced products by review count from JSON Lines")
    rank.add_argument("metadata")
    rank.add_argument("reviews")
    rank.add_argument("output")
    rank.add_argument("--k", type=int, default=10)

    searches = {"search": "closest news files to a keyword query, with best lines", "search-body": "closest news files by their cleaned bodies"}
    for name, purpose in searches.items():
        search = sub.add_parser(name, help=purpose)
        search.add_argument("corpus_dir")
        search.add_argument("stopwords")
        search.add_argument("query")
        search.add_argument("output")
        search.add_argument("--k", type=int, default=10)

    vectors = sub.add_parser("vectorize", help="unit TF-IDF vectors of news files and their IDF table, as Parquet")
    vectors.add_argument("corpus_dir")
    vectors.add_argument("stopwords")
    vectors.add_argument("output")

    args = parser.parse_args(argv)
    spark = build_session("verbarium")
    try:
        with temporary_tables(spark):
            if args.command == "wordcount":
                from verbarium.plans.corpus import word_count_files

                word_count_files(spark, args.input, args.output)
            elif args.command == "rank-products":
                from verbarium.plans.products import rank_products_files

                rank_products_files(spark, args.metadata, args.reviews, args.output, args.k)
            elif args.command == "vectorize":
                from verbarium.plans.search import vectorize_files

                vectorize_files(spark, args.corpus_dir, args.stopwords, args.output)
            else:
                from verbarium.plans.search import search_body_files, search_files

                job = search_files if args.command == "search" else search_body_files
                job(spark, args.corpus_dir, args.stopwords, args.query, args.output, args.k)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
