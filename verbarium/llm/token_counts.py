"""Counting the tokens that a unigram tokenizer would produce, without building them.

The best segmentation of a word maximises the sum of its pieces' scores.
An Aho-Corasick automaton lists every vocabulary piece that ends at each
character, and dynamic programming carries only the best score and its number of pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from verbarium.llm.texts import WordTable, give_back, row_slices

SPACE = "▁"
#: How far below the lowest piece score a character without a piece lies.
UNKNOWN_PENALTY = 10.0


def vocabulary(model: bytes) -> list[tuple[str, float]]:
    """``piece, score`` of every ordinary piece of a piece model, without control, unknown and byte pieces."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [(pieces.id_to_piece(k), pieces.get_score(k)) for k in range(len(pieces)) if not (pieces.is_control(k) or pieces.is_unknown(k) or pieces.is_byte(k))]


class PieceCounter:
    """Counts best-scoring pieces.  A character that no piece covers counts one token per UTF-8 byte.

    Text is split before every space, which is written as part of the next word, as is
    one space put before a text that doesn't begin with one.  Pieces never reach across such a border.
    """

    def __init__(self, pieces: list[tuple[str, float]]):
        self.matcher = ahocorasick.Automaton()
        for piece, score in pieces:
            self.matcher.add_word(piece, (len(piece), score))
        self.matcher.make_automaton()
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY
        self.letters = {piece for piece, _ in pieces if len(piece) == 1}
        self.known = WordTable()

    def count_word(self, word: str) -> int:
        """Pieces of the best segmentation.  Among equal scores the one whose last piece is longest wins, at every place."""
        if not self.letters.issuperset(word):
            return self._count_with_unknown(word)
        scores, counts = [0.0], [0]
        for end, (length, score) in self.matcher.iter(word):  # at each end the longest piece comes first
            start = end + 1 - length
            total = scores[start] + score
            if end + 1 == len(scores):
                scores.append(total)
                counts.append(counts[start] + 1)
            elif total > scores[-1]:
                scores[-1], counts[-1] = total, counts[start] + 1
        return counts[-1]

    def _count_with_unknown(self, word: str) -> int:
        ends: dict[int, list[tuple[int, float, int]]] = {}
        for end, (length, score) in self.matcher.iter(word):
            ends.setdefault(end, []).append((length, score, 1))
        scores, counts = [0.0], [0]
        for end, letter in enumerate(word):
            pieces = ends.get(end, [])
            if letter not in self.letters:
                pieces.append((1, self.unknown, len(letter.encode("utf-8", "replace"))))
            # max() keeps the first of equals.
            length, score, n = max(pieces, key=lambda p: scores[end + 1 - p[0]] + p[1])
            scores.append(scores[end + 1 - length] + score)
            counts.append(counts[end + 1 - length] + n)
        return counts[-1]

    def count(self, text: str) -> int:
        """Tokens of a text; an empty one has none."""
        total = 0
        text = text.replace(SPACE, " ")
        for word in text.removeprefix(" ").split(" ") if text else ():
            n = self.known.get(word)
            if n is None:
                self.known.make_room()
                n = self.count_word(SPACE + word)
                self.known.add(word, n)
            total += n
        return total


@lru_cache(maxsize=2)
def counter(model: bytes) -> PieceCounter:
    return PieceCounter(vocabulary(model))


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, n_tokens`` for every row of ``docs`` (``doc_id, text``); null and empty texts have 0.

    ``model`` is the content of a piece model file; its pieces and scores serve as the unigram vocabulary.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = counter(shared.value)
        for batch in batches:
            for part in row_slices(batch):
                counts = [pieces.count(x or "") for x in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])
        give_back(pieces.known)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long")
