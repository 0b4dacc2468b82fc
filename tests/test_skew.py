"""Hot keys: one product, word or group holding a third of all rows."""

import collections
import random

from pyspark.sql import functions as F

from verbarium.operators import reviews as rv
from verbarium.operators.wordcount import word_count


def test_hot_product(spark):
    rng = random.Random(1)
    rows = [("HOT", float(rng.randint(1, 5))) for _ in range(3000)]
    rows += [(f"P{rng.randint(0, 500)}", float(rng.randint(1, 5))) for _ in range(6000)]
    df = spark.createDataFrame(rows, "asin string, overall double").repartition(16)
    stats = rv.review_stats_by_product(df)
    got = {r.asin: (r.n_reviews, r.avg_rating) for r in stats.collect()}
    counts = collections.Counter(a for a, _ in rows)
    sums = collections.Counter()
    for a, o in rows:
        sums[a] += o
    assert got["HOT"][0] == 3000
    assert all(got[a][0] == n and abs(got[a][1] - sums[a] / n) < 1e-9 for a, n in counts.items())
    plan = stats._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


def test_hot_word(spark):
    lines = [("the the x",)] * 2000 + [(f"w{i} y",) for i in range(2000)]
    df = spark.createDataFrame(lines, "line string").repartition(16)
    got = {r.word: r.n for r in word_count(df).collect()}
    assert got["the"] == 4000 and got["x"] == 2000 and got["y"] == 2000


def test_top_k_in_a_hot_group(spark):
    rows = [("big", i, float(i % 97)) for i in range(5000)] + [("small", i, float(i)) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, id long, v double").repartition(16)
    top = rv.top_k_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 3).collect()
    got = sorted((r.g, r.rank, r.id) for r in top)
    want_big = sorted(((v, i) for _, i, v in rows[:5000]), key=lambda t: (-t[0], t[1]))[:3]
    assert got == sorted([("big", r + 1, i) for r, (_, i) in enumerate(want_big)] + [("small", 1, 2), ("small", 2, 1), ("small", 3, 0)])
