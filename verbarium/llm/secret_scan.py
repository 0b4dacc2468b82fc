"""Finding credentials in texts: three patterns, and character models for random strings without a telling context.

Two Markov models are trained from labelled strings, one on random keys in the usual
alphabets and one on ordinary words.  A string is reported when the first explains it much better.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verbarium.llm.texts import row_slices

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "random")
#: Strings that the models judge: long runs of the characters that keys are made of.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: What keys are written in: base62, base64 in both forms, base32, base36 in both cases, and upper-case hex.
KEY_ALPHABETS = (
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
    string.digits + "ABCDEF",
)
#: Random keys to learn from, per alphabet, and their length.
KEYS, KEY_CHARS = 2000, 40
#: Least log-likelihood ratio over a string's distinct transitions, in total and on average, and the fewest of them.
#: Set so that nearly all keys that weren't learned from are found, and next to no identifiers of prose or program code.
MIN_RATIO, MIN_MEAN_RATIO, MIN_TRANSITIONS = 10.0, 0.6, 10
_IN_KEYS = np.array([CANDIDATE.fullmatch(chr(c) * 16) is not None for c in range(128)])


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of every match of the three patterns, in order; kinds are places in ``KINDS``."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def transitions(text: str) -> np.ndarray:
    """Each key character of a text with its predecessor, as one number; the first of a run follows character 0."""
    codes = np.frombuffer(b"\0" + text.encode("ascii", "replace"), np.uint8).astype(np.int64)
    codes[~_IN_KEYS[codes]] = 0
    return (codes[:-1] * 128 + codes[1:])[codes[1:] > 0]


def random_key(seed: int, alphabet: str, length: int = KEY_CHARS) -> str:
    """A key of up to 80 characters that looks random and is the same for the same seed."""
    number, chars = int.from_bytes(hashlib.sha512(f"{seed} {alphabet}".encode()).digest(), "big"), []
    for _ in range(length):
        number, at = divmod(number, len(alphabet))
        chars.append(alphabet[at])
    return "".join(chars)


def labelled_strings(docs: DataFrame) -> DataFrame:
    """``string, is_secret``: random keys in every alphabet as secrets, the words of ``docs`` (``text``) as ordinary.

    Long strings and pattern matches are left out of the words, as any of them may be a key.
    """

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch):
                kept = []
                for text in part.column("text").to_pylist():
                    pieces, at = [], 0
                    for start, _, end in pattern_spans(text or ""):
                        pieces.append((text or "")[at:start])
                        at = max(at, end)
                    pieces.append((text or "")[at:])
                    kept.append(CANDIDATE.sub(" ", " ".join(pieces)).encode("ascii", "replace").decode())
                yield pa.RecordBatch.from_pydict({"string": pa.array(kept, pa.string()), "is_secret": pa.array([False] * len(kept), pa.bool_())})

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [random_key(seed, alphabet) for seed in batch.column("id").to_pylist() for alphabet in KEY_ALPHABETS]
            yield pa.RecordBatch.from_pydict({"string": pa.array(made, pa.string()), "is_secret": pa.array([True] * len(made), pa.bool_())})

    schema = "string string, is_secret boolean"
    return docs.select("text").mapInArrow(words, schema).unionByName(docs.sparkSession.range(KEYS).mapInArrow(keys, schema))


def train(samples: DataFrame) -> np.ndarray:
    """The log-likelihood ratio of each character transition, from ``samples`` (``string, is_secret``).

    Every sample counts; one may hold several strings with blanks between them.  Ordinary strings also count in
    capitals, so that headings aren't taken for keys.  Transitions are counted on the workers and added up
    by Spark; 2 x 128 x 128 numbers reach the driver at most.  Unseen transitions count half.  Without
    samples of both kinds every ratio is 0 and nothing is reported.  Null and non-ASCII strings are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 128 * 128), np.int64)
        for batch in batches:
            for part in row_slices(batch, "string"):
                labelled = [*zip(part.column("string").to_pylist(), part.column("is_secret").to_pylist())]
                for secret in (False, True):
                    strings = " ".join(x for x, label in labelled if x and label is secret and x.isascii())
                    seen[int(secret)] += np.bincount(transitions(strings), minlength=128 * 128)
        of, step = np.nonzero(seen)
        yield pa.RecordBatch.from_pydict({"of": pa.array(of, pa.int32()), "step": pa.array(step, pa.int32()), "n": pa.array(seen[of, step], pa.int64())})

    counted = samples.select("string", "is_secret").mapInArrow(count, "of int, step int, n long")
    rows = counted.groupBy("of", "step").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros((2, 128, 128))
    seen.reshape(2, -1)[rows["of"], rows["step"]] = rows["n"]
    if not seen.any(axis=(1, 2)).all():
        return np.zeros(128 * 128)
    capital = np.array([ord(chr(c).upper()) for c in range(128)])
    ordinary = seen[0].copy()
    np.add.at(seen[0], (capital[:, None], capital), ordinary)
    seen += 0.5
    share = np.log(seen / seen[:, :, _IN_KEYS].sum(axis=2, keepdims=True))
    return (share[1] - share[0]).reshape(-1)


def find_secrets(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs`` (``doc_id, text``).

    ``spans`` lists ``kind, start, stop`` (code points, ``stop`` exclusive) in order of start and kind: all pattern matches, and
    strings of kind ``random`` that the models call secrets and no pattern touches.
    Null and empty texts have none.
    """
    model = docs.sparkSession.sparkContext.broadcast(ratios)

    def spans_of(text: str) -> list[dict]:
        spans = pattern_spans(text)
        covered = [(start, end) for start, _, end in spans]
        for m in CANDIDATE.finditer(text):
            # A repeated transition tells nothing new, so a ruled line isn't a key.
            steps = np.unique(transitions(m[0]))
            likely = len(steps) >= MIN_TRANSITIONS and model.value[steps].sum() >= max(MIN_RATIO, MIN_MEAN_RATIO * len(steps))
            if likely and not any(start < m.end() and m.start() < end for start, end in covered):
                spans.append((m.start(), 3, m.end()))
        return [{"kind": KINDS[kind], "start": start, "stop": end} for start, kind, end in sorted(spans)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "stop": pa.int32()}))
        for batch in batches:
            for part in row_slices(batch):
                found = [spans_of(x or "") for x in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, spans array<struct<kind:string,start:int,stop:int>>")
