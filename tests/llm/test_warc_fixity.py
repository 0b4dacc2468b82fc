"""The fixity audit against a comparison of all records."""

from verbarium.llm import warc_fixity


def test_damage_is_located(spark, monkeypatch):
    monkeypatch.setattr(warc_fixity, "RANGE_BYTES", 64)
    monkeypatch.setattr(warc_fixity, "FAN_OUT", 2)
    # Records made up for this test; some are damaged, missing or added in the copy.
    original = [(f"archive{a}", 20 * k, f"record {a} {k}".encode()) for a in range(3) for k in range(100)] + [("null", 0, None), (None, 1, b"x"), ("a", None, b"y")]
    copy = [(a, at, b"damaged" if (a, at) == ("archive1", 400) else r) for a, at, r in original if (a, at) != ("archive2", 0)]
    copy += [("archive2", 5000, b"late"), copy[3]]
    frames = [spark.createDataFrame(x, "archive string, offset long, record binary") for x in (original, copy)]
    found = {(r["archive"], r["offset"]): r["finding"] for r in warc_fixity.audit_replicas(*frames).collect()}
    assert found == {("archive1", 400): "changed", ("archive2", 0): "missing", ("archive2", 5000): "added"}
    assert warc_fixity.audit_replicas(frames[0], frames[0]).count() == 0
    assert warc_fixity.audit_replicas(frames[0].limit(0), frames[0].limit(0)).count() == 0
