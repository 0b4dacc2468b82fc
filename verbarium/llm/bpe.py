"""Byte-level BPE: text to token ids and back, with the exact result of merge-by-merge encoding.

For each distinct word a greedy longest match proposes tokens.  A
proposal is the true encoding exactly when no two neighbouring tokens would have
merged across their border, which is tested for all pairs at once with array
operations.  Only words that fail are merged step by step.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from verbarium.llm.texts import WordTable, give_back, row_slices

#: How byte-level BPE vocabularies split text into words: contractions, letters, digits, other signs, white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
#: Characters of one text that are split into words at a time.
SEGMENT = 250_000
#: New words that are matched with the vocabulary at a time.
MATCHED = 10_000
#: Bytes up to which words are merged together, in rows of equal width.
USUAL_WORD = 32
#: Stands between words that are matched together; no token holds it.
SEPARATOR = "\u0100"
NEVER = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves, all others follow from U+0100.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + k): b for k, b in enumerate(rest)}


class ByteBpe:
    """Encoder and decoder for one tokenizer file (JSON with ``vocab``, ``merges`` and ``added_tokens``)."""

    def __init__(self, specification: str):
        spec = json.loads(specification)
        letters = byte_letters()
        vocab = {bytes(letters[c] for c in token): k for token, k in spec["model"]["vocab"].items() if all(c in letters for c in token)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.bytes_of: list[bytes] = [b""] * size
        for token, k in vocab.items():
            self.bytes_of[k] = token
        for token, k in self.special.items():
            self.bytes_of[k] = token.encode()
        # For a token made by a merge: its rank and its two parts.  Single bytes have rank -1.
        self.rank, self.left, self.right = np.full(size, -1), np.arange(size), np.arange(size)
        self.merged: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = (vocab[bytes(letters[c] for c in part)] for part in (pair.split(" ") if isinstance(pair, str) else pair))
            whole = vocab[self.bytes_of[a] + self.bytes_of[b]]
            self.merged[a, b] = rank, whole
            self.rank[whole], self.left[whole], self.right[whole] = rank, a, b
        pairs = np.array([a << 32 | b for a, b in self.merged])
        order = np.argsort(pairs)
        self.pairs, self.pair_ranks = pairs[order], np.array([r for r, _ in self.merged.values()])[order]
        self.whole = np.array([whole for _, whole in self.merged.values()])
        self.single = {self.bytes_of[k][0]: k for k in vocab.values() if len(self.bytes_of[k]) == 1}
        self.lengths = np.array([len(x) for x in self.bytes_of])
        self.single_ids = np.array([self.single[b] for b in range(256)])
        self.splitter = regex.compile(WORDS)
        self.between_words = regex.compile(r"(?<=[\p{L}\p{N}]) (?=[\p{L}\p{N}])")
        self.specials = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.known = WordTable()
        self.matcher = ahocorasick.Automaton()
        usable = self._own_encoding()
        for token, k in vocab.items():
            if usable[k]:
                self.matcher.add_word(token.decode("latin-1"), k)
        self.matcher.make_automaton()

    def _pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        wanted = a << 32 | b
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.pair_ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """For each pair of neighbouring tokens: does no merge across their border come before their own merges?

        Walks back through the pieces that met at the border while the tokens were
        built.  Two pieces would have merged if their pair's rank comes before the merge that
        used up either of them; at equal rank the pair further left wins.
        """
        fine = np.ones(len(a), bool)
        live = np.arange(len(a))
        a, b = a.copy(), b.copy()
        gone_a, gone_b = (np.broadcast_to(np.asarray(until), a.shape).copy() for _ in "ab")
        while len(live):
            rank = self._pair_rank(a, b)
            clash = (rank < gone_a) & (rank <= gone_b) & (rank < NEVER)
            fine[live[clash]] = False
            undo_b = self.rank[b] >= self.rank[a]
            more = ~clash & (np.maximum(self.rank[a], self.rank[b]) >= 0)
            gone_a, gone_b = np.where(undo_b, gone_a, self.rank[a]), np.where(undo_b, self.rank[b], gone_b)
            a, b = np.where(undo_b, a, self.right[a]), np.where(undo_b, self.left[b], b)
            live, a, b, gone_a, gone_b = (x[more] for x in (live, a, b, gone_a, gone_b))
        return fine

    def _own_encoding(self) -> np.ndarray:
        """Which tokens are the encoding of their own bytes; the others can never occur."""
        made = np.flatnonzero(self.rank >= 0)
        ok = np.ones(len(self.rank), bool)
        # The last merge itself has the limiting rank and must not count against the token.
        ok[made] = self.compatible(self.left[made], self.right[made], self.rank[made] - 1)
        while True:
            now = ok & ok[self.left] & ok[self.right]
            if (now == ok).all():
                return ok
            ok = now

    def merge(self, word: bytes) -> np.ndarray:
        """Encode one word merge by merge: the lowest rank first, further left first among equals.

        Possible merges wait in a heap, so a very long word takes little more than linear time.
        """
        ids, after = [self.single[b] for b in word], [*range(1, len(word) + 1)]
        before = [*range(-1, len(word) - 1)]
        waiting = [(self.merged[p][0], k, p) for k, p in enumerate(zip(ids, ids[1:])) if p in self.merged]
        heapq.heapify(waiting)
        while waiting:
            _, k, pair = heapq.heappop(waiting)
            other = after[k]
            if other >= len(ids) or (ids[k], ids[other]) != pair:
                continue  # one of the two was merged meanwhile
            ids[k], ids[other], after[k] = self.merged[pair][1], -1, after[other]
            if after[k] < len(ids):
                before[after[k]] = k
            for left in (before[k], k):
                right = after[left] if left >= 0 else len(ids)
                if right < len(ids) and (pair := (ids[left], ids[right])) in self.merged:
                    heapq.heappush(waiting, (self.merged[pair][0], left, pair))
        return np.array([x for x in ids if x >= 0], "<u4")

    def merge_rows(self, words: list[bytes]) -> list[np.ndarray]:
        """Encode many words merge by merge, one merge in every word at a time."""
        width = max(map(len, words)) + 1
        ids = np.full((len(words), width), -1)
        ids[np.arange(width) < np.array([len(w) for w in words])[:, None]] = self.single_ids[np.frombuffer(b"".join(words), np.uint8)]
        ranks, rows = self._pair_rank(ids[:, :-1], ids[:, 1:]), np.arange(len(words))
        done: list[np.ndarray] = [None] * len(words)
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            for k in np.flatnonzero(best == NEVER):
                done[rows[k]] = ids[k][ids[k] >= 0].astype("<u4")
            live = best < NEVER
            rows, ids, ranks, at, best = (x[live] for x in (rows, ids, ranks, at, best))
            if not len(rows):
                break
            each, columns = np.arange(len(rows)), np.arange(ids.shape[1] - 1)
            ids[each, at] = self.whole[best]
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), 1)
            ranks = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] >= at[:, None]), 1)
            for place in (at - 1, at):
                inside = np.flatnonzero((place >= 0) & (place < ranks.shape[1]))
                ranks[inside, place[inside]] = self._pair_rank(ids[inside, place[inside]], ids[inside, place[inside] + 1])
        return done

    def learn(self, words: list[str]) -> None:
        """Encode distinct words and remember them as packed ids."""
        raw = [w.encode("utf-8", "replace") for w in words]
        ends = np.cumsum([len(w) + 1 for w in raw])
        joined = SEPARATOR.join(w.decode("latin-1") for w in raw)
        found = np.array([*self.matcher.iter_long(joined)], np.int64).reshape(-1, 2)
        ids, word = found[:, 1], np.searchsorted(ends, found[:, 0], "right")
        firsts = np.searchsorted(word, np.arange(len(words) + 1))
        neighbours = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(ids[neighbours] << 32 | ids[neighbours + 1], return_inverse=True)
        good = self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)
        failed = np.zeros(len(words), bool)
        failed[word[neighbours[~good[which]]]] = True
        failed |= np.bincount(word, self.lengths[ids], len(words)) != np.array([len(w) for w in raw])
        packed = ids.astype("<u4").tobytes()
        again = np.flatnonzero(failed)
        usual = [k for k in again if len(raw[k]) <= USUAL_WORD]
        exact = dict(zip(usual, self.merge_rows([raw[k] for k in usual]))) if usual else {}
        exact |= {k: self.merge(raw[k]) for k in again if k not in exact}
        for k, text in enumerate(words):
            self.known.add(text, exact[k].tobytes() if k in exact else packed[4 * firsts[k] : 4 * firsts[k + 1]])

    def segments(self, text: str) -> Iterator[str]:
        """Cut a long text before single spaces between words, where no word is cut."""
        start = 0
        while len(text) - start > SEGMENT:
            cut = self.between_words.search(text, start + SEGMENT)
            if cut is None:
                break
            yield text[start : cut.start()]
            start = cut.start()
        yield text[start:]

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers.  Special tokens' strings become those tokens."""
        packed = []
        for k, part in enumerate(self.specials.split(text) if self.specials else [text]):
            if k % 2:
                packed.append(self.special[part].to_bytes(4, "little"))
                continue
            for segment in self.segments(part):
                words = self.splitter.findall(segment)
                self.prepare(words)
                packed.append(b"".join([self.known[w] for w in words]))
        return b"".join(packed)

    def prepare(self, words: list[str]) -> None:
        """Learn those of ``words`` that aren't remembered."""
        self.known.make_room()
        new = [w for w in {*words} if w not in self.known]
        for start in range(0, len(new), MATCHED):
            self.learn(new[start : start + MATCHED])

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Encode many texts; the words of short ones are learned together."""
        short = [k for k, x in enumerate(texts) if len(x) <= SEGMENT and not (self.specials and self.specials.search(x))]
        split = {k: self.splitter.findall(texts[k]) for k in short}
        self.prepare([w for words in split.values() for w in words])
        packed = {k: b"".join([self.known[w] for w in words]) for k, words in split.items()}
        return [packed[k] if k in packed else self.encode(x) for k, x in enumerate(texts)]

    def decode(self, packed: bytes) -> str:
        """The text of packed token ids, special tokens included; broken UTF-8 becomes U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(packed, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load(specification: str) -> ByteBpe:
    """The codec of a tokenizer file's content, built once per worker."""
    return ByteBpe(specification)


def encode_texts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """All columns of ``docs`` (with ``text``) plus ``token_ids``: ids packed as little-endian unsigned 32-bit integers.

    ``tokenizer_json`` is the content of the tokenizer file.  A null text is encoded as an empty one:
    no ids.  A column of ``docs`` named ``token_ids`` is replaced.
    """
    docs = docs.drop("token_ids")
    specification = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load(specification.value)
        for batch in batches:
            for part in row_slices(batch, limit=2 * SEGMENT):
                ids = codec.encode_all([x or "" for x in part.column("text").to_pylist()])
                yield part.append_column("token_ids", pa.array(ids, pa.binary()))
        give_back(codec.known)

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("token_ids", T.BinaryType())]))


def decode_tokens(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """All columns of ``encoded`` (with ``token_ids``) plus ``decoded``: the text of the ids; null ids give an empty text."""
    encoded = encoded.drop("decoded")
    specification = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load(specification.value)
        for batch in batches:
            for part in row_slices(batch, "token_ids"):
                texts = [codec.decode(x or b"") for x in part.column("token_ids").to_pylist()]
                yield part.append_column("decoded", pa.array(texts, pa.string()))

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())]))
