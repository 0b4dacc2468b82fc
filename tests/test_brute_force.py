"""Jobs without a SQL statement, checked against plain-Python computations on sf0.01."""

import ast
import collections
import json
import math
import os

import duckdb
import pytest

from compare import assert_same_rows
from verbarium.plans import corpus, products, search, summaries


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def table(folder, name, columns="*"):
    return duckdb.connect().execute(f"SELECT {columns} FROM read_parquet('{folder}/{name}.parquet')").fetchall()


def loose_json(text):
    """Parse JSON whose strings may be single-quoted; only JSON escapes are accepted."""
    out, i, n = [], 0, len(text)
    while i < n:
        c = text[i]
        if c in "'\"":
            j, buf = i + 1, []
            while True:
                if j >= n:
                    raise ValueError("unterminated string")
                d = text[j]
                if d == "\\":
                    e = text[j + 1 : j + 2]
                    if e not in ('"', "\\", "/", "b", "f", "n", "r", "t", "u"):
                        raise ValueError("bad escape")
                    buf.append("\\" + e)
                    j += 2
                    continue
                if d == c:
                    break
                buf.append('\\"' if d == '"' else d)
                j += 1
            out.append('"' + "".join(buf) + '"')
            i = j + 1
        else:
            out.append(c)
            i += 1
    return json.loads("".join(out))


def parsed_products(folder):
    rows = {}
    for line_id, record in table(folder, "product_meta", "line_id, record"):
        try:
            obj = loose_json(record)
        except ValueError:
            continue
        if isinstance(obj, dict) and isinstance(obj.get("asin"), str):
            rows[line_id] = obj
    return rows


def review_stats(folder):
    n, total, rated = collections.Counter(), collections.Counter(), collections.Counter()
    for asin, overall in table(folder, "reviews", "asin, overall"):
        if asin is None:
            continue
        n[asin] += 1
        if overall is not None:
            total[asin] += overall
            rated[asin] += 1
    return {a: (n[a], total[a] / rated[a] if rated[a] else None) for a in n}


def test_metadata_parsing(spark, folder):
    want = parsed_products(folder)
    got = {r.line_id: r for r in products.ingest_product_meta(spark, folder).collect()}
    assert set(got) == set(want)
    for line_id, obj in want.items():
        row = got[line_id]
        price = obj.get("price")
        assert row.asin == obj["asin"] and row.title == obj.get("title")
        assert row.price == (None if price is None else float(price))
        assert row.categories == obj.get("categories")
        assert (row.sales_rank or None) == (obj.get("salesRank") or None)
        assert row.also_bought == (obj.get("related") or {}).get("also_bought")


def ranked_rows(folder, k=10):
    stats = review_stats(folder)
    lines = [(o["asin"], float(o["price"])) for o in parsed_products(folder).values() if o.get("price") is not None]
    rows = [(a, stats[a][0], stats[a][1], p) for a, p in lines if a in stats]
    return sorted(rows, key=lambda r: (-r[1], r[0], r[3]))[:k]


def test_top_reviewed_products(spark, folder):
    got = [(r.asin, r.n_reviews, r.avg_rating, r.price) for r in products.top_reviewed_products(spark, folder).orderBy("rank").collect()]
    want = ranked_rows(folder)
    assert [(a, n, p) for a, n, _, p in got] == [(a, n, p) for a, n, _, p in want]
    assert all(math.isclose(g[2], w[2]) for g, w in zip(got, want) if w[2] is not None)


def test_export_reads_back(spark, folder):
    lines = products.export_ranked_products_text(spark, folder).orderBy("rank").collect()
    parsed = [ast.literal_eval(r.line) for r in lines]
    want = ranked_rows(folder)
    assert [(a, n, p) for a, ((n, _), p) in parsed] == [(a, n, p) for a, n, _, p in want]
    assert [r.rank for r in lines] == list(range(1, len(want) + 1))


def test_top_by_category(spark, folder):
    stats = review_stats(folder)
    by_cat = collections.defaultdict(list)
    for obj in parsed_products(folder).values():
        if obj.get("price") is None or obj["asin"] not in stats:
            continue
        names = {c for path in obj.get("categories") or [] for c in path or [] if c is not None}
        for c in names:
            by_cat[c].append((obj["asin"], stats[obj["asin"]][0], float(obj["price"])))
    want = {(c, i + 1, a, n, p) for c, rows in by_cat.items() for i, (a, n, p) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0], r[2]))[:10])}
    got = {(r.category, r.rank, r.asin, r.n_reviews, r.price) for r in products.top_reviewed_products_by_category(spark, folder).collect()}
    assert got == want


def test_priced_review_stats(spark, folder):
    stats = review_stats(folder)
    want = sorted((o["asin"], stats[o["asin"]][0], float(o["price"])) for o in parsed_products(folder).values() if o.get("price") is not None and o["asin"] in stats)
    got = sorted((r.asin, r.n_reviews, r.price) for r in products.priced_review_stats(spark, folder).collect())
    assert got == want


def test_approx_distinct_reviewers(spark, folder):
    exact = collections.defaultdict(set)
    for asin, reviewer in table(folder, "reviews", "asin, reviewer_id"):
        if asin is not None:
            exact[asin].add(reviewer)
    got = {r.asin: r.est_reviewers for r in summaries.approx_distinct_reviewers_per_product(spark, folder).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[a] - len(s)) <= 0.05 * len(s) for a, s in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(got[a] - len(s)) <= max(0.15 * len(s), 2) for a, s in exact.items())


def test_approx_top_products(spark, folder):
    counts = collections.Counter(a for (a,) in table(folder, "reviews", "asin") if a is not None)
    total = sum(counts.values())
    got = {r.asin: r.est_reviews for r in summaries.approx_top_products(spark, folder).collect()}
    assert all(a in got for a, c in counts.items() if c >= 0.01 * total)
    assert all(counts[a] >= 0.005 * total and abs(v - counts[a]) <= 0.001 * total for a, v in got.items())


def test_approx_frequent_words(spark, folder):
    counts = {r.word: r.n for r in corpus.word_count(spark, folder).collect()}
    total = sum(counts.values())
    got = {r.word: r.est_n for r in summaries.approx_frequent_words(spark, folder).collect()}
    assert all(w in got for w, c in counts.items() if c >= 0.001 * total)
    assert all(counts[w] >= 0.0005 * total and abs(v - counts[w]) <= 0.0001 * total for w, v in got.items())


def test_approx_review_length_quantiles(spark, folder):
    from verbarium.functions.text import physical_lines

    df = spark.read.parquet(f"{folder}/reviews.parquet").where("review_text IS NOT NULL")
    pieces = df.select(physical_lines(df.review_text).alias("ls")).collect()
    lengths = []
    for r in pieces:
        n = 0
        for line in r.ls:
            n += sum(1 for p in spark_split(line) if p != "")
        lengths.append(n)
    lengths.sort()
    got = {r.quantile: r.length for r in summaries.approx_review_length_quantiles(spark, folder).collect()}

    def frac_at_most(x):
        return sum(1 for v in lengths if v <= x) / len(lengths)

    for q in (0.5, 0.9, 0.99):
        v = got[q]
        assert v in lengths
        assert frac_at_most(v) >= q - 0.01 and frac_at_most(v - 1) <= q + 0.01


def spark_split(line):
    import regex

    return regex.split(r"[^\p{L}\p{N}_]+", line)


def test_subset_search_with_every_name_equals_body_search(spark, folder):
    got = search.search_document_subset(spark, folder).toPandas()
    want = search.search_body_text(spark, folder).toPandas()
    assert_same_rows(got, want)


def test_subset_search_uses_subset_statistics(spark, folder):
    names = spark.read.parquet(f"{folder}/news_files.parquet").select("file_name").orderBy("file_name").limit(20)
    extra = spark.createDataFrame([("no-such-file.txt",)], "file_name string")
    ranked = search.search_document_subset(spark, folder, names.unionByName(extra).unionByName(names)).collect()
    allowed = {r.file_name for r in names.collect()}
    assert {r.doc_id for r in ranked} <= allowed
    assert len(ranked) == 10 * spark.read.parquet(f"{folder}/search_queries.parquet").count()


def test_dense_vectors_match_weights(spark, folder):
    vocab = {r.term: r.term_idx for r in corpus.vocabulary_index(spark, folder).collect()}
    weights = collections.defaultdict(dict)
    for r in corpus.tfidf_weights(spark, folder).collect():
        weights[r.doc_id][r.term] = r.weight
    dense = {r.doc_id: r.vector for r in corpus.dense_tfidf_vectors(spark, folder).collect()}
    assert len(dense) == len(table(folder, "news_files", "file_name"))
    for doc, vec in dense.items():
        assert len(vec) == len(vocab)
        norm = math.sqrt(sum(w * w for w in weights[doc].values()))
        for term, w in weights[doc].items():
            assert vec[vocab[term]] == pytest.approx(w / norm if norm else 0.0)
        assert sum(x * x for x in vec) == pytest.approx(1.0 if norm else 0.0)


def test_term_count_map(spark, folder):
    tf = collections.defaultdict(dict)
    for r in corpus.term_frequency(spark, folder).collect():
        tf[r.doc_id][r.term] = r.tf
    got = {r.doc_id: r.counts for r in corpus.term_count_map(spark, folder).collect()}
    assert len(got) == len(table(folder, "news_files", "file_name"))
    assert all(got[d] == tf.get(d, {}) for d in got)
