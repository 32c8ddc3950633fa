"""Encode text into vocabulary pieces and back, sharing work between words.

Distinct marked words of a batch are sorted, which is a depth-first walk of
their trie: the best scores up to a common prefix are kept from one word to the
next and only the rest is computed.  Pieces score by their rank in the
vocabulary, as word frequencies do, so frequent and long pieces win.  What no
piece covers is encoded byte by byte, so decoding gives back the exact text.

A null or empty text has no ids and decodes to an empty text.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from revlens.llm.pieces import Runs, encode_distinct, text_batches

MARK = "▁"
# Characters whose words are encoded together; more share more work and take more memory.
BATCH_CHARS = 4_000_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with ids and scores, and the ids that stand for single bytes."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    byte_score: float

    @functools.cached_property
    def endings(self) -> dict[str, float]:
        """The trie of reversed pieces: every ending of a piece, with its score if it is a piece itself."""
        ends = {piece[at:]: -math.inf for piece in self.pieces for at in range(len(piece))}
        return ends | {piece: score for piece, (_, score) in self.pieces.items()}

    @functools.cached_property
    def names(self) -> Runs:
        """The bytes that each id stands for."""
        texts = {i: p.replace(MARK, " ").encode() for p, (i, _) in self.pieces.items()}
        texts |= {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        return Runs.of([texts.get(i, b"") for i in range(max(texts) + 1)], np.uint8)


@functools.lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model with byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    ids = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = {model.id_to_piece(i): (i, -math.log(10.0 + rank)) for rank, i in enumerate(ids)}
    bytes_ = tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256))
    return Vocabulary(pieces, bytes_, -2 * math.log(10.0 + size))


def encode_words(words: set[str], vocabulary: Vocabulary) -> dict[str, list[int]]:
    """Ids of the best segmentation of every word; a space counts as the word mark."""
    encoded = {}
    scores, cuts = [0.0], [0]
    before = ""
    pieces, endings = vocabulary.pieces, vocabulary.endings
    for word in sorted(words):
        shared = 0
        for a, b in zip(before, word):
            if a != b:
                break
            shared += 1
        del scores[shared + 1 :], cuts[shared + 1 :]
        # A mark that the text itself holds must not turn into a space.
        marked = word.replace(MARK, "\0").replace(" ", MARK)
        for end in range(shared + 1, len(word) + 1):
            char = word[end - 1]
            char_bytes = 1 if char < "\x80" else len(char.encode("utf-8", "surrogatepass"))
            best, cut = scores[end - 1] + vocabulary.byte_score * char_bytes, -1
            # Back from the end, as far as some piece still ends like this.
            for start in range(end - 1, -1, -1):
                score = endings.get(marked[start:end])
                if score is None:
                    break
                if scores[start] + score >= best:
                    best, cut = scores[start] + score, start
            scores.append(best)
            cuts.append(cut)
        ids, end = [], len(word)
        while end:
            if cuts[end] < 0:
                char = word[end - 1].encode("utf-8", "surrogatepass")
                ids += [vocabulary.byte_ids[b] for b in reversed(char)]
                end -= 1
            else:
                ids.append(pieces[marked[cuts[end] : end]][0])
                end = cuts[end]
        encoded[word] = ids[::-1]
        before = word
    return encoded


def encode_texts(texts: list[str | None], vocabulary: Vocabulary) -> list[np.ndarray]:
    """Ids of whole texts; each distinct word is segmented once."""

    def encode(words: list[str]) -> Runs:
        known = encode_words(set(words), vocabulary)
        return Runs.of([known[word] for word in words], np.int32)

    # A word starts with the space before it.
    return encode_distinct([text or "" for text in texts], lambda data: data[1:] == 32, encode)


def decode_ids(ids, vocabulary: Vocabulary) -> str:
    """The exact text that was encoded."""
    letters, _ = vocabulary.names.gather(np.asarray(ids, dtype=np.int64))
    return letters.tobytes().decode("utf-8", "surrogatepass")


def decode_many(rows: list[np.ndarray], vocabulary: Vocabulary) -> list[str]:
    """The exact texts of many rows of ids."""
    if not rows:
        return []
    letters, ends = vocabulary.names.gather(np.concatenate(rows).astype(np.int64))
    last = np.concatenate([[0], ends])[np.cumsum([len(row) for row in rows])]
    edges = [0, *last.tolist()]
    joined = letters.tobytes()
    return [joined[a:b].decode("utf-8", "surrogatepass") for a, b in zip(edges, edges[1:])]


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Piece ids of ``docs`` (``doc_id``, ``text``), and whether they decode to the ``exact`` text.

    Every worker must be able to read ``model_path``.  Each text is encoded
    once, and results leave a task in parts of bounded size.
    """

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = load_vocabulary(model_path)
        for batch in batches:
            at = 0
            for texts in text_batches(batch["text"].tolist(), BATCH_CHARS):
                ids = encode_texts(texts, vocabulary)
                exact = []
                for i in range(0, len(texts), 200):
                    back = decode_many(ids[i : i + 200], vocabulary)
                    exact += [a == b for a, b in zip(texts[i : i + 200], back)]
                doc_ids = batch["doc_id"].iloc[at : at + len(texts)].astype("Int64").array
                yield pd.DataFrame({"doc_id": doc_ids, "ids": ids, "exact": exact})
                at += len(texts)

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(encoded, "doc_id long, ids array<int>, exact boolean")


def decode(ids: Column, model_path: str) -> Column:
    """Texts of a column of piece ids; null ids give an empty text."""

    @F.pandas_udf(StringType())
    def decoded(rows: pd.Series) -> pd.Series:
        vocabulary = load_vocabulary(model_path)
        return pd.Series(decode_many([[] if r is None else r for r in rows], vocabulary), dtype=object)

    return decoded(ids)
