"""History features and coordinated reviewers against plain Python."""

import collections
import itertools
import math
import random

import pytest

from verbarium.plans import reviewers
from verbarium.sources.tables import read_table

DAY = 86_400
COLUMNS = "reviewer_id string, asin string, unix_review_time bigint, overall double"


def plain_history(rows):
    def before(column, row):
        if row[column] is None:
            return None, None
        earlier = [r[3] for r in rows if r[column] == row[column] and r[2] < row[2]]
        stars = [s for s in earlier if s is not None]
        return len(earlier), sum(stars) / len(stars) if stars else None

    return collections.Counter((*row, *before(1, row), *before(0, row)) for row in rows)


def test_history_looks_back_only(spark):
    draw = random.Random(3)
    rows = [(f"r{draw.randrange(6)}", draw.choice(["P", "P", "Q", "", None]), draw.randrange(12) * DAY, draw.choice([1.0, 4.0, 5.0, None])) for _ in range(150)]
    rows += rows[:20]
    found = reviewers.with_history(spark.createDataFrame(rows, COLUMNS))
    assert collections.Counter(tuple(r) for r in found.collect()) == plain_history(rows)
    assert reviewers.with_history(spark.createDataFrame([], COLUMNS)).count() == 0


def plain_groups(rows, days, min_products):
    by_key = collections.defaultdict(set)
    for reviewer, asin, time, stars in rows:
        by_key[asin, stars].add((reviewer, time))
    agreed = collections.defaultdict(set)
    for (asin, _), given in by_key.items():
        for (a, ta), (b, tb) in itertools.combinations(sorted(given), 2):
            if a != b and abs(ta - tb) <= days * DAY:
                agreed[a, b].add(asin)
    links = [pair for pair, asins in agreed.items() if len(asins) >= min_products]
    group = {r: r for pair in links for r in pair}
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {r: (g, sum(r in pair for pair in links)) for r, g in group.items()}


@pytest.mark.parametrize("min_products", [1, 2, 3])
def test_coordinated_reviewers(spark, min_products):
    draw = random.Random(min_products)
    # A third of the reviews go to one product; a chain of reviewers shares its products pair by pair.
    rows = [(f"r{draw.randrange(60)}", "HOT" if draw.random() < 0.33 else f"P{draw.randrange(25)}", draw.randrange(60) * DAY, float(draw.randrange(4, 6))) for _ in range(500)]
    rows += [(f"chain{k + side}", f"C{k}-{n}", (100 + 7 * side) * DAY, 5.0) for k in range(12) for side in (0, 1) for n in range(3)]
    rows += [("late", "C0-0", 108 * DAY, 5.0), ("late", "C0-1", 108 * DAY, 5.0), ("late", "C0-2", 108 * DAY, 1.0)] + rows[:50]
    links = reviewers.agreeing_reviewers(spark.createDataFrame(rows, COLUMNS), 7, min_products, block=15)
    found = {r["reviewer_id"]: (r["group_id"], r["n_linked"]) for r in reviewers.reviewer_groups(links).collect()}
    assert found == plain_groups(rows, 7, min_products) and "chain12" in found


def test_groups_of_the_review_table(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = [tuple(r) for r in read_table(spark, folder, "reviews").select("reviewer_id", "asin", "unix_review_time", "overall").collect()]
    usable = [r for r in rows if r[1] and r[3] in (1.0, 2.0, 3.0, 4.0, 5.0)]
    found = {r["reviewer_id"]: (r["group_id"], r["n_linked"]) for r in reviewers.coordinated_reviewers(spark, folder).collect()}
    assert found == plain_groups(usable, 7, 2)


def test_history_of_the_review_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = [tuple(r) for r in read_table(spark, folder, "reviews").select("reviewer_id", "asin", "unix_review_time", "overall").collect()]
    found = reviewers.review_history_features(spark, folder).collect()
    assert collections.Counter(tuple(r) for r in found) == plain_history(rows)
    assert all(r["product_avg"] is None or math.isfinite(r["product_avg"]) for r in found)
