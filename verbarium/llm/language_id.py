"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verbarium.llm.texts import mix, row_slices

BUCKETS = 1 << 15
LENGTHS = (1, 2, 3)
UNKNOWN = "und"
#: Code points of one text that are hashed at a time.
STRIDE = 1 << 20
#: Texts that are scored at once.
SCORED = 256


class LanguageModel(NamedTuple):
    """``weights[k, bucket]``: log-probability of a bucket's n-grams in ``languages[k]``; ``prior``: log share of its documents."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hash buckets of a text's character n-grams (lower case, all lengths), and how often each occurs."""
    total = np.zeros(BUCKETS, np.int64)
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    for start in range(0, len(codes), STRIDE):
        for n in LENGTHS:
            part = codes[start : start + STRIDE + n - 1]
            if len(part) >= n:
                gram = np.full(len(part) - n + 1, n, np.uint64)
                for k in range(n):
                    gram = gram * np.uint64(0x110000) + part[k : k + len(gram)]
                total += np.bincount((mix(gram) % np.uint64(BUCKETS)).view(np.int64), minlength=BUCKETS)
    seen = np.flatnonzero(total)
    return seen, total[seen]


def score_languages(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The index of each text's likeliest language and its posterior probability; texts aren't empty.

    The texts' n-gram counts form a sparse matrix, row after row, that is multiplied with the weights at once.
    """
    rows = [ngram_counts(text) for text in texts]
    buckets, n = (np.concatenate(part) for part in zip(*rows))
    starts = np.cumsum([0, *(len(seen) for seen, _ in rows[:-1])])
    logs = model.prior[:, None] + np.add.reduceat(model.weights[:, buckets] * n, starts, axis=1)
    shares = np.exp(logs - logs.max(axis=0))
    return shares.argmax(axis=0), shares.max(axis=0) / shares.sum(axis=0)


def train(samples: DataFrame) -> LanguageModel:
    """Count n-grams per language over all rows of ``samples`` (``text, lang``).

    Rows with a null text or language are left out.  Workers send one sum per bucket and language, and the model that
    reaches the driver has a fixed size per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in row_slices(batch):
                for text, lang in zip(part.column("text").to_pylist(), part.column("lang").to_pylist()):
                    own = sums.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
                    seen, n = ngram_counts(text)
                    own[seen] += n
                    own[BUCKETS] += 1  # documents
        for lang, own in sums.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(seen), "bucket": pa.array(seen, pa.int32()), "n": pa.array(own[seen], pa.int64())})

    counted = samples.where("text is not null and lang is not null").select("text", "lang").mapInArrow(count, "lang string, bucket int, n long")
    rows = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS + 1))
    counts[np.searchsorted(languages, rows["lang"]) if languages else [], rows["bucket"]] = rows["n"]
    grams, documents = counts[:, :BUCKETS] + 0.5, counts[:, BUCKETS]
    return LanguageModel(languages, np.log(documents / max(documents.sum(), 1)), np.log(grams / grams.sum(axis=1, keepdims=True)))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id, text``).

    ``score`` is the predicted language's posterior probability.  A text without a
    letter, a null text, and any text under a model without languages give ``und`` and 0.
    Of equally likely languages the first by name is given.  Texts count whole: long ones are hashed
    in parts, and a batch holds a bounded number of them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = shared.value.languages
        for batch in batches:
            for part in row_slices(batch):
                texts = part.column("text").to_pylist()
                found, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
                known = [k for k, text in enumerate(texts) if languages and text and any(map(str.isalpha, text))]
                for start in range(0, len(known), SCORED):
                    at = known[start : start + SCORED]
                    best, scores[at] = score_languages([texts[k] for k in at], shared.value)
                    for k, language in zip(at, best):
                        found[k] = languages[language]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
