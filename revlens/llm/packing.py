"""Pack tokenized documents into fixed training windows with little padding.

Each document is tokenized once and closed with an end id.  Whole windows are
cut from its front; the rest is cut into pieces of at most a quarter window.
Karmarkar-Karp multiway differencing then spreads the pieces of a block over
near-equal windows, merging partial partitions so that the large sums of one
meet the small sums of the other.  Where a window would exceed the capacity,
the block gets one more window and is partitioned again.

A null text counts as empty and still yields its end id.  Repeated document
ids are packed as separate documents.  An empty table gives an empty result.
"""

from __future__ import annotations

import functools
import heapq
import os
import zlib
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.pieces import Runs, encode_distinct, text_batches
from revlens.sources.storage import new_run_dir, write_and_reload

WINDOW = 1024
END_ID = 0
PIECES_PER_BLOCK = 800
# Characters of text that a task encodes at a time, which bounds its memory.
TEXT_CHARS = 4_000_000

# Kinds of bytes that decide where a text can be cut.
_PLAIN, _MARK = 1, 2
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = _PLAIN
_KIND[list(b".,;:!?\n")] = _MARK
# First bytes of characters that are surely not white space.
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[33:127] = True
_VISIBLE[0xC3:0xF5] = True
_VISIBLE[[0xE1, 0xE2, 0xE3]] = False

PIECE_TYPE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


@functools.lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def cut_points(n_tokens: int, window: int) -> list[tuple[int, int]]:
    """(start, length) of each piece: whole windows, then the rest in near-equal small pieces."""
    whole = n_tokens // window
    pieces = [(i * window, window) for i in range(whole)]
    rest = n_tokens - whole * window
    parts = -(-rest // max(1, window // 4))
    edges = [whole * window + rest * i // parts for i in range(parts + 1)] if parts else []
    return pieces + [(a, b - a) for a, b in zip(edges, edges[1:])]


def partition(lengths: list[int], windows: int) -> list[list[int]]:
    """Karmarkar-Karp: spread items over ``windows`` groups with near-equal sums.

    Returns the item positions of each group.  A partial partition holds only
    its non-zero sums, largest first; the others are zero.
    """
    heap = [(-n, i, [n], [[i]]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    serial = len(heap)
    while len(heap) > 1:
        _, _, sums_a, items_a = heapq.heappop(heap)
        _, _, sums_b, items_b = heapq.heappop(heap)
        free = windows - len(sums_a)
        # The largest sums of b fill the empty groups of a, the rest meet a's smallest sums.
        merged = list(zip(sums_a, items_a)) + list(zip(sums_b[:free], items_b[:free]))
        for k, (total, items) in enumerate(zip(sums_b[free:], items_b[free:])):
            at = len(sums_a) - 1 - k
            merged[at] = (merged[at][0] + total, merged[at][1] + items)
        merged.sort(key=itemgetter(0), reverse=True)
        if len(merged) == windows:
            least = merged[-1][0]
            merged = [(total - least, items) for total, items in merged]
        sums = [g[0] for g in merged]
        heapq.heappush(heap, (-(sums[0] - (sums[-1] if len(sums) == windows else 0)), serial, sums, [g[1] for g in merged]))
        serial += 1
    return heap[0][3] if heap else []


def fill_windows(lengths: list[int], window: int) -> list[list[int]]:
    """Groups of item positions whose lengths sum to at most ``window`` each."""
    count = max(1, -(-sum(lengths) // window))
    while True:
        groups = partition(lengths, count)
        if all(sum(lengths[i] for i in g) <= window for g in groups):
            return groups
        count += 1


def starts_token(data: np.ndarray) -> np.ndarray:
    """Places where the tokenizer's own pattern always starts a new word, so texts can be cut there.

    These are a space before a word, a mark or line end after an ASCII letter
    or digit, and such a character after a single line end.
    """
    before, here = data[:-1], data[1:]
    kind, last_kind = _KIND[here], _KIND[before]
    found = (kind == _MARK) & (last_kind == _PLAIN)
    found[1:] |= (kind[1:] == _PLAIN) & (before[1:] == 10) & (data[:-2] > 32) & (data[:-2] < 127)
    found[:-1] |= (here[:-1] == 32) & _VISIBLE[here[1:]]
    return found


@functools.lru_cache(maxsize=2)
def _token_bytes(path: str) -> np.ndarray:
    """How many bytes of text each id stands for; the vocabulary writes a byte as one character."""
    vocabulary = _tokenizer(path).get_vocab(with_added_tokens=True)
    sizes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
    for token, i in vocabulary.items():
        sizes[i] = len(token)
    return sizes


def encode_pieces(path: str, pieces: list[str]) -> Runs:
    """Ids of many short pieces of text.

    Pieces that start with a space and a letter are encoded as one text, which
    the tokenizer cuts between them anyway, and its ids are dealt out by length.
    """
    tokenizer = _tokenizer(path)
    joins = np.fromiter((p[0] == " " and "!" <= p[1:2] <= "~" for p in pieces), dtype=bool, count=len(pieces))
    words = [piece for piece, joined in zip(pieces, joins) if joined]
    others = [piece for piece, joined in zip(pieces, joins) if not joined]
    encoded = tokenizer.encode_batch_fast(others, add_special_tokens=False)
    rest = Runs.of([one.ids for one in encoded], np.int32)
    parts, lengths = [rest.values], []
    for at in range(0, len(words), 20_000):
        texts = words[at : at + 20_000]
        ids = np.array(tokenizer.encode_batch_fast(["".join(texts)], add_special_tokens=False)[0].ids, dtype=np.int32)
        ends = np.cumsum([len(text.encode()) for text in texts])
        cuts = np.searchsorted(np.cumsum(_token_bytes(path)[ids]), ends) + 1
        parts.append(ids)
        lengths.append(np.diff(cuts, prepend=0))
    sizes = np.concatenate([rest.lengths, *lengths])
    starts = np.cumsum(sizes) - sizes
    place = np.empty(len(pieces), dtype=np.int64)
    place[~joins] = np.arange(len(others))
    place[joins] = np.arange(len(others), len(pieces))
    return Runs(np.concatenate(parts), starts[place], sizes[place])


def _tokenize(path: str, window: int):
    encode = functools.partial(encode_pieces, path)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            doc_ids = iter(batch["doc_id"])
            for texts in text_batches(batch["text"].tolist(), TEXT_CHARS):
                for found in encode_distinct(texts, starts_token, encode):
                    doc_id, ids = next(doc_ids), np.append(found, END_ID).astype("<u4")
                    for start, length in cut_points(len(ids), window):
                        crc = zlib.crc32(ids[start : start + length].tobytes())
                        rows.append((doc_id, start, length, crc, len(ids)))
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
            yield out.astype({"doc_id": "Int64"})

    return pieces


def _pack_block(window: int):
    def pack(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("piece").reset_index(drop=True)
        whole = block.index[block["length"] == window].tolist()
        small = block.index[block["length"] < window].tolist()
        groups = [[i] for i in whole]
        if small:
            lengths = block.loc[small, "length"].tolist()
            groups += [[small[i] for i in g] for g in fill_windows(lengths, window)]
        order = np.concatenate([np.array(g, dtype=int) for g in groups])
        number = np.repeat(np.arange(len(groups)), [len(g) for g in groups])
        packed = block.loc[order].reset_index(drop=True)
        packed["sequence_id"] = packed["block"] * (1 << 24) + number
        packed["offset"] = packed.groupby("sequence_id")["length"].cumsum() - packed["length"]
        return packed.drop(columns=["block", "piece"])

    return pack


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW) -> DataFrame:
    """One row per piece: its place in the document and in its window.

    ``tokenizer_path`` is a tokenizer file that every worker can read.  Only
    piece lengths are shuffled, in blocks of about :data:`PIECES_PER_BLOCK`.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    pieces = texts.mapInPandas(_tokenize(tokenizer_path, window), PIECE_TYPE)
    stored = write_and_reload(
        pieces.withColumn("piece", F.monotonically_increasing_id()), new_run_dir(spark, "pieces")
    )
    blocks = max(1, -(-stored.count() // PIECES_PER_BLOCK))
    placed = stored.withColumn("block", F.pmod(F.xxhash64("piece"), F.lit(blocks)))
    return placed.groupBy("block").applyInPandas(
        _pack_block(window), PIECE_TYPE + ", sequence_id long, offset long"
    )
