"""Count greedy word pieces in time linear in the text.

The vocabulary becomes a trie.  Where no piece goes on, a node's failure link
leads to the node for what remains after the longest matches so far have been
popped, and the number of popped pieces is stored with the link.  A word's
count is the sum of those numbers; no piece is ever cut out.

A null or empty text has no words.  A word that the vocabulary cannot cover
counts as one unknown piece.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

# Marks the start of a word in the vocabulary.
MARK = "Ġ"
CACHED_WORDS = 500_000


class PieceCounter:
    """Longest-match automaton over a vocabulary of pieces."""

    def __init__(self, pieces: Iterable[str]):
        self.steps: list[dict[str, int]] = [{}]
        final = {0: False}
        for piece in pieces:
            node = 0
            for char in piece:
                following = self.steps[node].get(char)
                if following is None:
                    following = len(self.steps)
                    self.steps[node][char] = following
                    self.steps.append({})
                node = following
            final[node] = True
        self.failure = [-1] * len(self.steps)
        self.popped = [0] * len(self.steps)
        level = [0]
        while level:
            below = []
            for node in level:
                for char, child in self.steps[node].items():
                    below.append(child)
                    if final.get(child):
                        self.failure[child], self.popped[child] = 0, 1
                    else:
                        self._link(node, char, child)
            level = below

    def _link(self, node: int, char: str, child: int) -> None:
        count, state = self.popped[node], self.failure[node]
        while state >= 0 and char not in self.steps[state]:
            count += self.popped[state]
            state = self.failure[state]
        if state >= 0:
            self.failure[child], self.popped[child] = self.steps[state][char], count

    def count(self, word: str) -> int:
        """Pieces of one word, or 1 if the vocabulary cannot cover it."""
        node, total = 0, 0
        for char in word:
            while (following := self.steps[node].get(char)) is None:
                total += self.popped[node]
                node = self.failure[node]
                if node < 0 or (node == 0 and char not in self.steps[0]):
                    return 1
            node = following
        while node > 0:
            total += self.popped[node]
            node = self.failure[node]
        return total if node == 0 else 1


@functools.lru_cache(maxsize=1)
def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = (b for b in range(256) if b not in set(plain))
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(shifted)}


@functools.lru_cache(maxsize=2)
def _counter(path: str) -> PieceCounter:
    with open(path, encoding="utf-8") as file:
        return PieceCounter(json.load(file)["model"]["vocab"])


def count_pieces(column: Column, vocabulary_path: str) -> Column:
    """A struct of ``n_words`` and ``n_pieces`` for each whole text.

    ``vocabulary_path`` is a byte-level tokenizer file that every worker can read.
    """

    @F.pandas_udf(StructType().add("n_words", LongType()).add("n_pieces", LongType()))
    def counted(texts: pd.Series) -> pd.DataFrame:
        counter = _counter(vocabulary_path)
        alphabet = {b: ord(c) for b, c in byte_alphabet().items()}
        known: dict[bytes, int] = {}
        rows = []
        for text in texts:
            words = (text or "").encode("utf-8", "surrogatepass").split()
            total = 0
            for word in words:
                pieces = known.get(word)
                if pieces is None:
                    if len(known) >= CACHED_WORDS:
                        known.clear()
                    marked = MARK + word.decode("latin-1").translate(alphabet)
                    pieces = known[word] = counter.count(marked)
                total += pieces
            rows.append((len(words), total))
        return pd.DataFrame(rows, columns=["n_words", "n_pieces"])

    return counted(column)
