"""Phrases, closest passages and spelling suggestions against plain Python over the news corpus."""

import collections
import math

import pytest
from pyspark.sql import functions as F

from verbarium.plans import corpus, passages, spelling
from verbarium.sources.corpus import news_corpus, numbered_lines
from verbarium.sources.lists import query_terms, stopword_set
from verbarium.sources.tables import Tables


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def tokens(spark, folder):
    """Per file its ``(line_no, term)`` in order."""
    files = collections.defaultdict(list)
    for r in corpus.tokens_of_documents(spark, folder).orderBy("doc_id", "pos").collect():
        files[r["doc_id"]].append((r["line_no"], r["term"]))
    return files


def test_phrases(spark, folder, tokens):
    pairs = collections.Counter()
    for words in tokens.values():
        pairs.update((a, b) for (la, a), (lb, b) in zip(words, words[1:]) if la == lb)
    total, first, second = sum(pairs.values()), collections.Counter(), collections.Counter()
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    scored = []
    for (a, b), n in pairs.items():
        x, y = first[a], second[b]
        if n * total > x * y:
            cells = [(n, x * y), (x - n, x * (total - y)), (y - n, (total - x) * y), (total - x - y + n, (total - x) * (total - y))]
            scored.append((-round(2 * sum(c * math.log(c * total / e) for c, e in cells if c), 3), a, b, n))
    found = [tuple(r) for r in passages.news_phrases(spark, folder).orderBy("rank").collect()]
    want = [(k + 1, a, b, n, -score) for k, (score, a, b, n) in enumerate(sorted(scored)[:100])]
    assert [r[:4] for r in found] == [r[:4] for r in want]
    assert all(abs(f[4] - w[4]) < 0.0011 for f, w in zip(found, want))


def plain_passages(tokens, lines, queries, k=10):
    out = {}
    for query, terms in queries.items():
        offers = []
        for doc, words in tokens.items():
            last, best = {}, None
            for pos, (_, term) in enumerate(words):
                if term in terms:
                    last[term] = pos
                    start = min(last.values())
                    if len(last) == len(terms) and (best is None or pos - start + 1 < best[0]):
                        best = (pos - start + 1, doc, words[start][0], words[pos][0])
            offers += [best] if best else []
        for rank, (n, doc, a, b) in enumerate(sorted(offers)[:k], 1):
            out[query, rank] = (doc, n, a, b, "\n".join(lines[doc][a : b + 1]))
    return out


def test_closest_passages(spark, folder, tokens):
    tables = Tables(spark, folder)
    docs = news_corpus(tables.news_files())
    lines = collections.defaultdict(list)
    for r in numbered_lines(docs).orderBy("doc_id", "line_no").collect():
        lines[r["doc_id"]].append(r["line"])
    common = [t for t, _ in collections.Counter(t for words in tokens.values() for _, t in words).most_common(6)]
    made = [(9001, " ".join(common[:3])), (9002, " ".join(common[2:6] + common[2:3])), (9003, common[0]), (9004, common[0] + " the"), (9005, "  ")]
    queries = tables.search_queries().select("query_id", "query_text").unionByName(spark.createDataFrame(made, "query_id bigint, query_text string"))
    terms = collections.defaultdict(set)
    for r in query_terms(queries).collect():
        terms[r["query_id"]].add(r["term"])
    found = passages.closest_passages(docs, stopword_set(tables.stop_terms()), queries)
    got = {(r["query_id"], r["rank"]): tuple(r)[2:] for r in found.collect()}
    assert got == plain_passages(tokens, lines, terms)
    assert {9001, 9002, 9003} <= {q for q, _ in got} and not {9004, 9005} & {q for q, _ in got}
    registered = {(r["query_id"], r["rank"]): tuple(r)[2:] for r in passages.proximity_search(spark, folder).collect()}
    assert registered == {key: row for key, row in got.items() if key[0] < 9000}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, old[j] + 1, old[j - 1] + (x != y)))
    return row[-1]


def plain_suggestions(terms, known, k=5):
    out = {}
    for term in terms:
        near = sorted((edits(term.lower(), t), -df, t) for t, df in known.items() if abs(len(t) - len(term)) < 3)
        near = [x for x in near if x[0] <= (2 if len(term) >= 6 else 1)]
        out |= {(term, rank): (t, d, -df) for rank, (d, df, t) in enumerate(near[:k], 1)}
    return out


def test_suggestions_for_misspelt_terms(spark):
    known = {"storm": 9, "storms": 4, "stork": 9, "harbour": 3, "harbor": 5, "rain": 2, "ab": 1, "a1": 7, "été": 2, "x😀y": 1, "abcdefgh": 1}
    # Words misspelt for the test, with edits at every place.
    terms = ["Storm", "strom", "stom", "harbuor", "harbr", "HARBOUR", "arbour", "a", "b", "rian", "raain", "ete", "x😀", "xabcdefghy", "bcdefg", "abcdXYgh", "badcfehg", "nothing"]
    found = spelling.suggest_terms(spark.createDataFrame([(t,) for t in terms], "term string"), spark.createDataFrame([*known.items()], "term string, df bigint"))
    assert {(r["term"], r["rank"]): tuple(r)[2:] for r in found.collect()} == plain_suggestions(terms, known)


def test_suggestions_for_the_query_log(spark, folder):
    tables = Tables(spark, folder)
    known = {r["term"]: r["df"] for r in corpus.document_frequency(spark, folder).collect()}
    stop = {r["term"] for r in stopword_set(tables.stop_terms()).collect()}
    terms = {r["term"] for r in query_terms(tables.search_queries()).where(F.col("term") != "").collect()}
    unknown = [t for t in terms if t not in known and t.lower() not in stop]
    found = {(r["term"], r["rank"]): tuple(r)[2:] for r in spelling.query_spelling_suggestions(spark, folder).collect()}
    assert found and found == plain_suggestions(unknown, known)
