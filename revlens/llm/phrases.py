"""Find phrases whose words stand together more often than apart, per language.

Words are ranked by frequency over the whole corpus.  With ranks as ids, nearly
all pairs of neighbouring words fall into few square tiles of the id plane:
a full tile is counted by direct address, the rest as sorted coordinates.
Frequent pairs are ranked in turn and count as the first half of a pair with
the word that follows, so longer phrases come from the same step.

Texts are cut into chunks once.  A chunk keeps its word sequence as numbers and
a dictionary of its own words; only dictionary entries are joined with the
corpus ranks, so no task ever holds the corpus vocabulary.  Which phrases are
frequent enough to grow is told to the tasks by a bit filter of fixed size.  It
never misses one; what it lets through by chance falls to the final count.

Null texts count as empty, null languages as ``und``.  Repeated rows count each
time.  A table without frequent phrases gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.pieces import text_batches
from revlens.operators.ranking import top_n_per_group, with_global_position
from revlens.sources.storage import new_run_dir, write_and_reload

LONGEST = 4
LEAST_COUNT = 30
PHRASES_PER_LANGUAGE = 2000

# Characters of text per chunk, which bounds what a task holds at a time.
CHUNK_CHARS = 4_000_000
TILE = 1024
# Tiles on each side of the frequent corner of the id plane, where full tiles can lie.
GRID = 64
# A tile with this many pairs is cheaper to count by direct address than by sorting.
FULL_TILE = TILE * TILE // 16

CHUNK_TYPE = "chunk long, lang string, word string, local int, n long, tokens binary"
# Bits of the filter that tells tasks which phrases are frequent.
FILTER_BITS = 1 << 27
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

# What each byte does: 0 belongs to a word, 1 ends a word, 2 ends a piece of text.
_ROLE = np.zeros(256, dtype=np.uint8)
_ROLE[list(b" \t")] = 1
_ROLE[list(b".,;:!?\n\x0b\x0c\r")] = 2
_LOWER = bytes(range(256)).lower()


def split_words(data: bytes) -> tuple[pa.Array, np.ndarray]:
    """All words of a text, and which of them start a piece."""
    letters = np.frombuffer(data.translate(_LOWER), dtype=np.uint8)
    role = _ROLE[letters]
    inside = np.concatenate([[False], role == 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    piece = np.cumsum(role == 2, dtype=np.int32)[starts] if len(starts) else np.zeros(0, dtype=np.int32)
    first = np.concatenate([[True], piece[1:] != piece[:-1]])[: len(starts)]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(letters[role == 0].tobytes())]
    return pa.Array.from_buffers(pa.large_string(), len(starts), buffers), first


def _number_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per chunk one row for each of its words and one for its word sequence; -1 ends a piece."""
    chunk = TaskContext.get().partitionId() << 32
    for batch in batches:
        for lang, rows in batch.groupby("lang", sort=False):
            for texts in text_batches(rows["text"].tolist(), CHUNK_CHARS):
                words, first = split_words("\n".join(texts).encode("utf-8", "surrogatepass"))
                coded = words.dictionary_encode()
                local = coded.indices.to_numpy()
                entries = pd.DataFrame({"word": coded.dictionary.to_pandas()})
                entries["local"] = np.arange(len(entries), dtype=np.int32)
                entries["n"] = np.bincount(local, minlength=len(entries))
                tokens = np.insert(local, np.flatnonzero(first), -1).astype("<i4").tobytes()
                sequence = pd.DataFrame({"tokens": [tokens]})
                yield pd.concat([entries, sequence]).assign(chunk=chunk, lang=lang)[
                    ["chunk", "lang", "word", "local", "n", "tokens"]
                ].astype({"local": "Int32", "n": "Int64"})
                chunk += 1


def _use_ranks(chunk: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
    """A chunk's word sequence in corpus ranks; rare words end a piece."""
    ranked = []
    for tokens in chunk["tokens"]:
        local = np.frombuffer(tokens, dtype="<i4")
        ranks = np.full(local.max(initial=-1) + 2, -1, dtype=np.int64)
        ranks[entries["local"].to_numpy()] = entries["id"].to_numpy()
        ids = ranks[local]
        gap = ids < 0
        ranked.append(ids[~gap | ~np.concatenate([[False], gap[:-1]])].astype("<i4").tobytes())
    return pd.DataFrame({"chunk": chunk["chunk"], "tokens": ranked})


def count_pairs(first: np.ndarray, second: np.ndarray, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs, as ``first << shift | second``, and how often each occurs."""
    corner = (first < GRID * TILE) & (second < GRID * TILE)
    tiles = np.where(corner, first // TILE * GRID + second // TILE, GRID * GRID).astype(np.int16)
    sizes = np.bincount(tiles, minlength=GRID * GRID + 1)[:-1]
    codes, counts = [], []
    for tile in np.flatnonzero(sizes >= FULL_TILE):
        at = tiles == tile
        held = np.bincount(first[at] % TILE * TILE + second[at] % TILE)
        cells = np.flatnonzero(held)
        row, column = tile // GRID * TILE + cells // TILE, tile % GRID * TILE + cells % TILE
        codes.append(row << shift | column)
        counts.append(held[cells])
    sparse = np.concatenate([sizes < FULL_TILE, [True]])[tiles]
    coordinates, found = np.unique(first[sparse] << shift | second[sparse], return_counts=True)
    return np.concatenate([*codes, coordinates]), np.concatenate([*counts, found])


def rank_pairs(first: np.ndarray, second: np.ndarray, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """Number pairs by falling frequency: the pair of each number, and the number at each place."""
    codes, place, counts = np.unique(first << shift | second, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return codes[order], rank[place]


def _filter_places(words: list[np.ndarray]) -> np.ndarray:
    """The filter bit of each phrase, given its first words, second words and so on."""
    mixed = np.zeros(len(words[0]), dtype=np.uint64)
    for word in words:
        mixed = (mixed ^ word.astype(np.uint64)) * _FACTOR
        mixed ^= mixed >> np.uint64(32)
    return (mixed % np.uint64(FILTER_BITS)).astype(np.int64)


def _growing(ids: np.ndarray, size: int, frequent: np.ndarray | None) -> np.ndarray:
    """Places where a phrase of ``size`` words may be frequent: both phrases one word shorter are."""
    places = max(0, len(ids) - size + 2)
    words = [ids[k : k + places] for k in range(size - 1)]
    known = np.logical_and.reduce([word >= 0 for word in words])
    if frequent is not None:
        bits = _filter_places(words)
        known &= (frequent[bits >> 3] >> (bits & 7)) & 1 == 1
    return np.flatnonzero(known[:-1] & known[1:])


def _count_phrases(size: int, shift: int, frequent: np.ndarray | None):
    """Per chunk, its distinct phrases of ``size`` words as columns of word ranks, and their counts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = (1 << shift) - 1
        for batch in batches:
            for tokens in batch["tokens"]:
                ids = np.frombuffer(tokens, dtype="<i4").astype(np.int64)
                at = _growing(ids, size, frequent)
                prefix, steps = ids[at], []
                for k in range(1, size - 1):
                    pairs, prefix = rank_pairs(prefix, ids[at + k], shift)
                    steps.append(pairs)
                codes, counts = count_pairs(prefix, ids[at + size - 1], shift)
                columns = {"n": counts}
                for k in range(size - 1, 0, -1):
                    columns[f"w{k}"] = codes & last
                    codes = codes >> shift
                    if k > 1:
                        codes = steps[k - 2][codes]
                yield pd.DataFrame(columns | {"w0": codes})[[*_columns(size), "n"]]

    return count


def _columns(size: int) -> list[str]:
    return [f"w{k}" for k in range(size)]


def _frequent_filter(phrases: DataFrame, size: int) -> np.ndarray:
    """A bit filter of phrases: :data:`FILTER_BITS` bits, however many phrases there are."""

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = _filter_places([batch[c].to_numpy() for c in _columns(size)])
            yield pd.DataFrame({"at": bits >> 6, "bits": np.left_shift(np.int64(1), bits & 63)})

    found = phrases.select(*_columns(size)).mapInPandas(places, "at long, bits long")
    found = found.groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas()
    bits = np.zeros(FILTER_BITS // 64, dtype="<i8")
    bits[found["at"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64)
    return bits.view(np.uint8)


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times, and the words per language.

    Returns ``(lang, phrase, size, a)`` with the number of occurrences ``a``,
    and ``(lang, n)``.
    """
    run_dir = new_run_dir(docs.sparkSession, "phrases")
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text")
    )
    chunks = write_and_reload(texts.mapInPandas(_number_words, CHUNK_TYPE), f"{run_dir}/chunks")
    entries = chunks.where("word IS NOT NULL").select("chunk", "lang", "word", "local", "n")
    counted = write_and_reload(entries.groupBy("lang", "word").agg(F.sum("n").alias("a")), f"{run_dir}/words")
    totals = counted.groupBy("lang").agg(F.sum("a").alias("n"))
    ranked = with_global_position(counted.where(F.col("a") >= least), [F.desc("a"), F.asc("lang"), F.asc("word")], "id")
    words = write_and_reload(ranked.withColumnRenamed("word", "phrase"), f"{run_dir}/phrases1")
    shift = max(1, words.count().bit_length())

    local_ids = entries.join(words.select("lang", F.col("phrase").alias("word"), "id"), ["lang", "word"])
    sequences = chunks.where("tokens IS NOT NULL").select("chunk", "tokens").toDF("chunk", "tokens")
    tokens = write_and_reload(
        sequences.groupBy("chunk")
        .cogroup(local_ids.select("chunk", "local", "id").groupBy("chunk"))
        .applyInPandas(_use_ranks, "chunk long, tokens binary"),
        f"{run_dir}/tokens",
    )

    words = words.withColumn("w0", F.col("id"))
    levels, frequent = [words], None
    for size in range(2, longest + 1):
        columns = _columns(size)
        result_type = ", ".join(f"{c} long" for c in [*columns, "n"])
        counted = tokens.mapInPandas(_count_phrases(size, shift, frequent), result_type)
        counted = counted.groupBy(*columns).agg(F.sum("n").alias("a")).where(F.col("a") >= least)
        found = write_and_reload(counted, f"{run_dir}/counts{size}")
        heads = levels[-1].select("lang", F.col("phrase").alias("head"), *columns[:-1])
        tails = words.select(F.col("id").alias(columns[-1]), F.col("phrase").alias("tail"))
        named = found.join(heads, columns[:-1]).join(tails, columns[-1])
        named = named.withColumn("phrase", F.concat_ws(" ", "head", "tail")).drop("head", "tail")
        levels.append(write_and_reload(named, f"{run_dir}/phrases{size}"))
        if size < longest:
            frequent = _frequent_filter(found, size)

    phrases = None
    for size, level in enumerate(levels, start=1):
        part = level.select("lang", "phrase", F.lit(size).alias("size"), "a")
        phrases = part if phrases is None else phrases.unionByName(part)
    return phrases, totals


def score_phrases(phrases: DataFrame) -> DataFrame:
    """Score every phrase of two words or more by its weakest cut.

    A cut compares the phrase with its two parts: twice the share of the parts'
    occurrences that stand together, in millionths.  Ties go to the earliest cut.
    Returns ``(lang, phrase, size, a, l, r, score)``.
    """
    words = F.split("phrase", " ")
    cuts = phrases.where("size > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("left", F.concat_ws(" ", F.slice(words, F.lit(1), F.col("k")))).withColumn(
        "right", F.concat_ws(" ", F.slice(words, F.col("k") + 1, F.col("size") - F.col("k")))
    )
    left = phrases.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
    # Decimals, since the product may pass 64 bits.
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (l + r)")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "size", "a", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "cut.size", "cut.a", "cut.l", "cut.r", "cut.score")


def without_fragments(phrases: DataFrame) -> DataFrame:
    """Drop phrases that mostly occur inside one longer phrase: four times in five or more."""
    words = F.split("phrase", " ")
    spans = F.expr(
        "flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), i -> struct(i, n))))"
    )
    parts = (
        phrases.where("size > 2")
        .select("lang", "a", words.alias("words"), F.explode(spans).alias("span"))
        .select("lang", F.array_join(F.slice("words", F.col("span.i"), F.col("span.n")), " ").alias("phrase"), "a")
    )
    inside = parts.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    joined = phrases.join(inside, ["lang", "phrase"], "left")
    return joined.where("longer IS NULL OR 5 * longer < 4 * a").drop("longer")


def find_collocations(docs: DataFrame, count: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The ``count`` best phrases of each language of ``docs`` (``lang``, ``text``).

    Returns ``(lang, rank, phrase, a, l, r, n, score)``: occurrences of the
    phrase and of the two parts of its weakest cut, words in the language, and
    the score.  Ties go to the more frequent phrase, then to byte order.
    """
    phrases, totals = frequent_phrases(docs)
    scored = without_fragments(score_phrases(phrases)).join(totals, "lang")
    best = top_n_per_group(scored, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], count)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
