"""Document fingerprints that can be updated paragraph by paragraph.

Every paragraph (line) is hashed to a wide vector, and a document's fingerprint
is the sum of its paragraphs' vectors, lane by lane modulo a power of two.  So
the order of paragraphs does not matter, and a fingerprint follows an inserted
or deleted paragraph by one addition or subtraction, without the other text.

The vector has two parts.  Eight lanes of 64 bits come from a cryptographic
hash of the paragraph: they tell different documents apart.  Further lanes of
32 bits count the paragraph's short word sequences, each with a random sign in
one lane: their inner products estimate how much two documents share.

A null text counts as empty.  An empty text has one empty paragraph.  Equal
texts have equal fingerprints, repeated rows included.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

HASH_LANES = 8
COUNT_LANES = 256
# A word sequence is what stands from a word's start on, up to this many bytes of its paragraph.
SEQUENCE_BYTES = 16
_CUT = 8 * HASH_LANES
_NEW_LINE = 10

# Odd 64-bit factors that mix the two halves of a sequence.
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def _sequence_counts(data: bytes) -> np.ndarray:
    """Signed counts of the word sequences of a text; no sequence passes the end of its line."""
    padded = np.frombuffer(data + b"\n" * SEQUENCE_BYTES, dtype=np.uint8)
    letter = padded > 32
    starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    if letter[0]:
        starts = np.concatenate([[0], starts])
    counts = np.zeros(2 * COUNT_LANES, dtype=np.int64)
    # In parts, so that a very long text needs little memory.
    for at in range(0, len(starts), 1 << 16):
        seen = np.lib.stride_tricks.sliding_window_view(padded, SEQUENCE_BYTES)[starts[at : at + (1 << 16)]]
        inside = np.logical_and.accumulate(seen != _NEW_LINE, axis=1)
        halves = np.ascontiguousarray(seen * inside).view("<u8")
        mixed = (halves[:, 0] * _FACTORS[0]) ^ ((halves[:, 1] + _FACTORS[2]) * _FACTORS[1])
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _FACTORS[2]
        lanes = (mixed >> np.uint64(32)) % np.uint64(2 * COUNT_LANES)
        counts += np.bincount(lanes.astype(np.int64), minlength=2 * COUNT_LANES)
    return counts[:COUNT_LANES] - counts[COUNT_LANES:]


def fingerprint_text(text: str | None) -> bytes:
    """The fingerprint of a text: the sum of its paragraphs' vectors."""
    data = (text or "").encode("utf-8", "surrogatepass")
    digests = b"".join([hashlib.blake2b(line).digest() for line in data.split(b"\n")])
    hashes = np.frombuffer(digests, dtype="<u8").reshape(-1, HASH_LANES).sum(axis=0, dtype=np.uint64)
    return hashes.astype("<u8").tobytes() + _sequence_counts(data).astype("<i4").tobytes()


def combine(first: bytes, second: bytes, sign: int = 1) -> bytes:
    """Add the paragraphs of one fingerprint to another, or take them out with ``sign=-1``."""
    hashes = [np.frombuffer(f[:_CUT], dtype="<u8") for f in (first, second)]
    counts = [np.frombuffer(f[_CUT:], dtype="<i4") for f in (first, second)]
    if sign < 0:
        return (hashes[0] - hashes[1]).tobytes() + (counts[0] - counts[1]).tobytes()
    return (hashes[0] + hashes[1]).tobytes() + (counts[0] + counts[1]).tobytes()


def compare(first: bytes, second: bytes) -> float:
    """Likeness from 0 to 1: about the share of word sequences that both documents hold."""
    if first == second:
        return 1.0
    a, b = (np.frombuffer(f[_CUT:], dtype="<i4").astype(np.float64) for f in (first, second))
    size = np.sqrt((a @ a) * (b @ b))
    return float(min(1.0, max(0.0, a @ b / size))) if size else 0.0


@F.pandas_udf(BinaryType())
def _fingerprint(texts: pd.Series) -> pd.Series:
    return texts.map(fingerprint_text)


@F.pandas_udf(BinaryType())
def _combined(first: pd.Series, second: pd.Series, sign: pd.Series) -> pd.Series:
    return pd.Series([combine(*row) for row in zip(first, second, sign)], dtype=object)


@F.pandas_udf(DoubleType())
def _likeness(first: pd.Series, second: pd.Series) -> pd.Series:
    return pd.Series([compare(a, b) for a, b in zip(first, second)], dtype=float)


def fingerprint(text: Column) -> Column:
    """Fingerprints of a text column, as binary values of equal length."""
    return _fingerprint(F.coalesce(text, F.lit("")))


def with_paragraphs(document: Column, paragraphs: Column) -> Column:
    """Fingerprint of a document after inserting the paragraphs of another fingerprint."""
    return _combined(document, paragraphs, F.lit(1))


def without_paragraphs(document: Column, paragraphs: Column) -> Column:
    """Fingerprint of a document after deleting the paragraphs of another fingerprint."""
    return _combined(document, paragraphs, F.lit(-1))


def likeness(first: Column, second: Column) -> Column:
    """Likeness of two fingerprint columns, from 0 to 1; equal fingerprints give 1."""
    return _likeness(first, second)
