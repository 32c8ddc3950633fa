"""Do the work for each distinct piece of text once, and put the results in order.

Texts repeat most of their pieces.  A batch of texts is cut into pieces,
distinct pieces are encoded once, and the ids of whole texts are gathered from
those of their pieces.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa

BATCH_CHARS = 16_000_000


def text_batches(texts: list[str], chars: int = BATCH_CHARS) -> Iterator[list[str]]:
    """Texts in order, in lists of at most ``chars`` characters; a longer text stands alone."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > chars:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


@dataclass(frozen=True)
class Runs:
    """Short runs of values, kept in one array."""

    values: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, lists: list, dtype) -> Runs:
        lengths = np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))
        values = np.fromiter(chain.from_iterable(lists), dtype=dtype, count=lengths.sum())
        return cls(values, np.cumsum(lengths) - lengths, lengths)

    def gather(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The runs in the given order, one after another, and where each ends."""
        taken = self.lengths[order]
        ends = np.cumsum(taken)
        at = np.repeat(self.starts[order] - (ends - taken), taken)
        at += np.arange(len(at))
        return self.values[at], ends


def encode_distinct(
    texts: list[str],
    starts_piece: Callable[[np.ndarray], np.ndarray],
    encode: Callable[[list[str]], Runs],
) -> list[np.ndarray]:
    """Ids of every text, as the ids of its pieces one after another.

    ``starts_piece`` tells for each byte but the first whether a piece starts
    there; a text always starts one.  ``encode`` gives the ids of distinct pieces.
    """
    data = [text.encode("utf-8", "surrogatepass") for text in texts]
    edges = np.concatenate([[0], np.cumsum([len(d) for d in data])]).astype(np.int64)
    joined = b"".join(data)
    if not joined:
        return [np.zeros(0, dtype=np.int32) for _ in texts]
    cut = np.concatenate([[True], starts_piece(np.frombuffer(joined, dtype=np.uint8)), [True]])
    cut[edges] = True
    offsets = np.flatnonzero(cut)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined)]
    coded = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).dictionary_encode()
    distinct = [piece.decode("utf-8", "surrogatepass") for piece in coded.dictionary.to_pylist()]
    ids, ends = encode(distinct).gather(coded.indices.to_numpy())
    ends = np.concatenate([[0], ends])[np.searchsorted(offsets, edges)]
    return [ids[a:b] for a, b in zip(ends, ends[1:])]
