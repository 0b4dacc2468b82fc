"""Products related by reviewers and by links, against plain Python on small tables."""

import math
import random

import numpy as np
import pytest

from verbarium.operators.links import link_rank


def plain_related(pairs, k=10):
    readers = {}
    for reviewer, asin in pairs:
        readers.setdefault(asin, set()).add(reviewer)
    out = {}
    for a, ra in readers.items():
        scored = [(-round(len(ra & rb) / math.sqrt(len(ra) * len(rb)), 6), b, len(ra & rb)) for b, rb in readers.items() if a != b and ra & rb]
        out[a] = [(b, n, -s) for s, b, n in sorted(scored)[:k]]
    return out


def plain_recommendations(pairs, related, k=10):
    own = {}
    for reviewer, asin in pairs:
        own.setdefault(reviewer, set()).add(asin)
    out = {}
    for reviewer, asins in own.items():
        scores = {}
        for a in asins:
            for b, _, similarity in related[a]:
                if b not in asins:
                    scores[b] = scores.get(b, 0) + round(similarity * 10**6)
        if scores:
            out[reviewer] = [(b, s / 10**6) for b, s in sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k]]
    return out


@pytest.fixture(scope="module")
def pairs():
    draw = random.Random(4)
    # One reviewer of every product, one product that most people reviewed, and reviewers and products on their own.
    rows = [("everything", f"P{k}") for k in range(150)] + [(f"r{k}", "P0") for k in range(60)]
    rows += [(f"r{draw.randrange(80)}", f"P{draw.randrange(150)}") for _ in range(500)] + [("alone", "ONLY")]
    return rows + rows[:40] + [("r1", None)]


def solved(nodes, links, follow=0.85):
    """Scores from the linear equations."""
    at = {n: k for k, n in enumerate(nodes)}
    links = {(a, b) for a, b in links if a != b}
    out = {a: sum(x == a for x, _ in links) for a in nodes}
    step = np.full((len(nodes), len(nodes)), 0.0)
    for a, b in links:
        step[at[b], at[a]] = 1 / out[a]
    for a in nodes:
        if not out[a]:
            step[:, at[a]] = 1 / len(nodes)
    scores = np.linalg.solve(np.eye(len(nodes)) - follow * step, np.full(len(nodes), (1 - follow) / len(nodes)))
    return {n: (sum(b == n for _, b in links), scores[k]) for n, k in at.items()}


@pytest.mark.parametrize("kind", ["random", "cycle", "chain", "hub"])
def test_link_rank_solves_the_equations(spark, kind):
    draw = random.Random(2)
    nodes = [f"n{k}" for k in range(40)]
    links = {
        "random": [(draw.choice(nodes[:25]), draw.choice(nodes)) for _ in range(120)] * 2,
        "cycle": [(nodes[k], nodes[(k + 1) % 3]) for k in range(3)] + [("n5", "n0")],
        "chain": list(zip(nodes, nodes[1:])),
        "hub": [(n, "n0") for n in nodes] + [("n0", n) for n in nodes],
    }[kind]
    found = link_rank(spark.createDataFrame(links, "source string, target string"), spark.createDataFrame([(n,) for n in nodes], "node string"))
    want = solved(nodes, links)
    got = {r["node"]: (r["n_links_in"], r["score"]) for r in found.collect()}
    assert got.keys() == want.keys() and all(got[n][0] == want[n][0] and abs(got[n][1] / want[n][1] - 1) < 1e-4 for n in nodes)
    assert abs(sum(s for _, s in got.values()) - 1) < 1e-9


def test_link_rank_without_links_or_nodes(spark):
    links, nodes = spark.createDataFrame([("a", "a")], "source string, target string"), spark.createDataFrame([("a",), ("b",)], "node string")
    assert {tuple(r) for r in link_rank(links, nodes).collect()} == {("a", 0, 0.5), ("b", 0, 0.5)}
    assert link_rank(links, nodes.limit(0)).count() == 0


def test_link_rank_moves_lists_of_targets(spark, monkeypatch):
    from verbarium.operators import links as module

    rows, store = [], module.materialize
    monkeypatch.setattr(module, "materialize", lambda table, name: rows.append((name, store(table, name))) or rows[-1][1])
    nodes = [f"n{k}" for k in range(20)]
    links = [("n0", n) for n in nodes[1:]] + [("n1", "n0")]
    found = link_rank(spark.createDataFrame(links, "source string, target string"), spark.createDataFrame([(n,) for n in nodes], "node string"))
    want = solved(nodes, links)
    assert all(abs(r["score"] / want[r["node"]][1] - 1) < 1e-4 for r in found.collect())
    assert next(table for name, table in rows if name == "links").count() == 2  # one row for each source, not for each link
