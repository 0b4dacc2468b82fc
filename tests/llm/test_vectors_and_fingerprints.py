"""Vector codes, hard negatives and SimHash classes against plain Python over small tables with odd rows."""

import random

import numpy as np
import plain
import pytest
from pyspark.sql import functions as F

from verbarium.llm import hard_negatives, queries, simhash, vector_codes
from verbarium.llm.vectors import is_usable


def vectors(rows=260, width=16, seed=3):
    """(id, label, vector): clusters, repeated vectors, ties, and rows that can't be used."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(6, width))
    out = [(k, k % 4, (centres[k % 6] * 0.4 + draw.normal(size=width) * 0.1).round(3).tolist()) for k in range(rows)]
    out += [(rows + k, k % 3, out[5][2]) for k in range(40)]
    odd = [None, [None] * width, [float("nan")] + [0.0] * (width - 1), [float("inf")] + [0.0] * (width - 1)]
    return out + [(rows + 100 + k, 1, x) for k, x in enumerate(odd)] + [(rows + 200, None, out[0][2])]


def frame(spark, rows):
    return spark.createDataFrame(rows, "id long, label int, vector array<float>").withColumns({x: F.lit("old") for x in ("code", "error", "block", "score", "whole")})


def usable(rows):
    return [(i, label, np.array(x, np.float32).astype(float)) for i, label, x in rows if x and None not in x and np.isfinite(x).all()]


def test_codes_equal_plain_rounds(spark):
    rows = vectors()
    kept = frame(spark, rows).where(is_usable(F.col("vector")))
    books = vector_codes.learn_codebooks(kept, parts=4, entries=5, rounds=3)
    points = np.array([np.floor(x * 4096) for _, _, x in sorted(usable(rows), key=lambda r: r[0])]).astype(np.int64).reshape(-1, 4, 4)
    want = points[:5].copy()
    nearest = lambda: ((points[:, None] - want[None]) ** 2).sum(axis=3)  # row, entry, part
    for _ in range(3):
        code = nearest().argmin(axis=1)
        for part in range(4):
            for entry in range(5):
                if (mine := points[code[:, part] == entry, part]).size:
                    want[entry, part] = mine.sum(axis=0) // len(mine)
    assert (books == want.transpose(1, 0, 2)).all()
    coded = vector_codes.encode_vectors(kept, books)
    assert coded.columns == ["id", "label", "block", "score", "whole", "code", "error"]
    got = {r["id"]: (list(r["code"]), r["error"]) for r in coded.collect()}
    ids = sorted(i for i, *_ in usable(rows))
    assert got == {i: (c.tolist(), e) for i, c, e in zip(ids, nearest().argmin(axis=1), nearest().min(axis=1).sum(axis=1))}


def test_any_first_guess_finds_the_nearest_entry():
    draw = np.random.default_rng(1)
    points, entries = draw.integers(-9, 9, (500, 3)), draw.integers(-9, 9, (16, 3))
    away = ((points[:, None] - entries) ** 2).sum(axis=2)
    for held in (np.zeros(500, np.int64), draw.integers(0, 16, 500)):
        best, distance = vector_codes.nearest(points, entries, held)
        assert (best == away.argmin(axis=1)).all() and (distance == away.min(axis=1)).all()


def test_hilbert_neighbours_differ_by_one_step():
    for width, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.indices((1 << bits,) * width).reshape(width, -1).T
        keys = hard_negatives.hilbert_keys(cells, bits)
        path = cells[sorted(range(len(keys)), key=keys.__getitem__)]
        assert len(set(keys)) == len(keys) and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def plain_negatives(rows, step):
    whole = [(i, label, np.floor(x * 256).astype(int)) for i, label, x in usable(rows) if label is not None]
    out = set()
    for a, label, x in whole:
        if a % step == 0:
            ranked = sorted((-int(x @ y), i, l) for i, l, y in whole if i != a)
            for s, p, _ in [r for r in ranked if r[2] == label][:5]:
                fitting = [(i, -t) for t, i, l in ranked if l != label and -50 * s <= -100 * t <= -95 * s][:3]
                out |= {(a, p, k + 1, n, -s, t) for k, (n, t) in enumerate(fitting)}
    return out


def test_negatives_equal_all_scores(spark, monkeypatch):
    rows = vectors()
    want = plain_negatives(rows, 5)
    got = [tuple(r) for r in hard_negatives.mine_hard_negatives(frame(spark, rows), F.col("id") % 5 == 0).collect()]
    assert len(got) == len(want) > 100 and {*got} == want
    # Several tasks per block, few scores at a time.
    monkeypatch.setattr(hard_negatives, "VISITORS", 20)
    monkeypatch.setattr(hard_negatives, "TOGETHER", 50)
    assert {tuple(r) for r in hard_negatives.mine_hard_negatives(frame(spark, rows), F.col("id") % 5 == 0).collect()} == want


def plain_fingerprint(text, n):
    import xxhash

    words = plain.WORDS.findall(plain.lower(text))
    runs = [" ".join(words[k : k + n]) for k in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_classes(codes, distance):
    smallest = dict(codes)
    least = {i: i for i in smallest}
    for _ in codes:
        for a, x in codes:
            least[a] = min(least[b] for b, y in codes if (x ^ y).bit_count() <= distance)
    return least


def test_simhash_classes_equal_all_pairs(spark):
    rows = [(i, t) for i, t, *_ in plain.odd_documents()]
    docs = spark.createDataFrame(rows + [(None, "a b c"), (None, None)], "id long, text string").withColumns({x: F.lit("old") for x in ("fingerprint", "rank", "block")})
    found = simhash.simhash_classes(docs, n=3).collect()
    codes = [(i, plain_fingerprint(t, 3)) for i, t in rows]
    assert {r["id"]: r["fingerprint"] % 2**64 for r in found if r["id"] is not None} == dict(codes)
    assert {r["id"]: r["component"] for r in found} == plain_classes(codes, 2) | {None: None} and len(found) == len(rows) + 2


def test_long_texts_are_hashed_whole(monkeypatch):
    text = plain.base_text(3) + "  \n" + "é b " * 300
    whole = simhash.fingerprint(text, 3)
    monkeypatch.setattr(simhash, "PIECE", 7)
    assert simhash.fingerprint(text, 3) == whole == plain_fingerprint(text, 3)


@pytest.mark.parametrize("distance", [0, 2, 3])
def test_near_fingerprints_are_connected(spark, monkeypatch, distance):
    draw = random.Random(7)
    family, far = draw.getrandbits(64), [draw.getrandbits(64) for _ in range(150)]
    codes = {*far, 0, 2**64 - 1}
    for start in (family, far[0], far[1]):  # a dense family and chains of small steps
        at = start
        for _ in range(120):
            codes.add(at)
            at = (start if start == family else at) ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64))
    rows = [(k, x) for k, x in enumerate(codes)]
    signed = [(k, x - 2**64 if x >> 63 else x, int(simhash.gray_rank(np.array([x], np.uint64))[0]) - 2**63) for k, x in rows]
    monkeypatch.setattr(simhash, "VISITORS", 50)
    frame = spark.createDataFrame(signed, "id long, fingerprint long, rank long")
    ordered = frame.repartitionByRange(13, "rank").select(F.spark_partition_id().alias("block"), "id", "fingerprint")
    from verbarium.operators.components import connected_components

    got = {r["node"]: r["component"] for r in connected_components(simhash.near_links(ordered.checkpoint(), distance)).collect()}
    want = plain_classes(rows, distance)
    assert {k: got.get(k, k) for k, _ in rows} == want


def test_empty_tables(spark):
    none = frame(spark, vectors()[:1]).where("id < 0")
    books = vector_codes.learn_codebooks(none)
    assert vector_codes.encode_vectors(none, books).count() == 0
    assert hard_negatives.mine_hard_negatives(none, F.col("id") % 5 == 0).count() == 0
    assert simhash.simhash_classes(none.select("id", F.lit("x").alias("text"))).count() == 0


def test_reported_codes_and_digest(spark, data_dir):
    import hashlib

    folder = f"{data_dir}/sf0.001"
    rows = sorted((r["vec_id"], r["label"], r["embedding"]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect())
    points = np.floor(np.array([x for *_, x in rows]) * 4096).astype(np.int64).reshape(len(rows), 8, -1)
    books = points[:16].copy()
    away = lambda: ((points[:, None] - books[None]) ** 2).sum(axis=3)
    for _ in range(6):
        code = away().argmin(axis=1)
        for part, entry in np.ndindex(8, 16):
            if (mine := points[code[:, part] == entry, part]).size:
                books[entry, part] = mine.sum(axis=0) // len(mine)
    digest = hashlib.sha256(",".join(str(x) for x in books.transpose(1, 0, 2).ravel()).encode()).hexdigest()
    errors = away().min(axis=1).sum(axis=1)
    of_label = {label: sum(int(e) for e, (_, l, _) in zip(errors, rows) if l == label) for _, label, _ in rows}
    want = {(i, bytes(c.tolist()).hex(), int(e), of_label[label], digest) for (i, label, _), c, e in zip(rows, away().argmin(axis=1), errors)}
    assert {tuple(r) for r in queries.compressed_embeddings(spark, folder).collect()} == want


def test_reported_fingerprints(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    codes = [(r["doc_id"], plain_fingerprint(r["text"], 3)) for r in queries.documents(spark, folder).collect()]
    classes = plain_classes(codes, 2)
    found = queries.simhash_near_duplicates(spark, folder)
    assert {tuple(r) for r in found.collect()} == {(i, f"{x:016x}", classes[i]) for i, x in codes}
