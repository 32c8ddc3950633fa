"""Mine hard negatives for contrastive training, with exact integer scores.

Components are scaled and rounded down to integers, and every vector is packed
into bit planes: one byte holds the same bit of eight dimensions.  For each
group of eight dimensions an anchor has a table of its 256 subset sums, so a
candidate's byte looks up that group's share of the inner product.  Looked-up
shares are shifted by the place of their bit and added; the sign bit counts
negatively.  The sums are the full inner products, not estimates.

An anchor's positives are its best other rows of the same label.  Its
negatives have another label and score within a band below the positive: near
enough to be hard, far enough not to be unlabelled positives.

Rows with a null id or label, and vectors that are null or hold a null or
non-finite component, take no part.  Shorter vectors count as filled up with
zeros.  Identical rows count once; an anchor never meets a row with its own id.
Fewer candidates than asked for give fewer rows; an empty table gives an empty
result.  Vectors whose scores might pass 64 bits are refused with an error.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.ranking import top_n_per_group
from revlens.sources.storage import new_run_dir, write_and_reload

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# Percentages of the positive's score between which a negative's score lies.
BAND = (30, 90)

GROUP = 8
ROWS_PER_BLOCK = 16384
ANCHORS_PER_BLOCK = 2048
# Rows and anchors scored at a time, so that their scores stay in the processor's cache.
CHUNK_ROWS, CHUNK_ANCHORS = 2048, 256

RESULT_TYPE = (
    "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
)


def matrix(vectors, width: int) -> np.ndarray:
    """Integer vectors as rows, filled up with zeros to a width of whole groups."""
    rows = np.zeros((len(vectors), -(-width // GROUP) * GROUP), dtype=np.int64)
    for row, vector in zip(rows, vectors):
        row[: len(vector)] = vector
    return rows


def pack_planes(rows: np.ndarray, bits: int) -> np.ndarray:
    """Bit planes of two's complement integers: (row, group of eight dimensions, bit) bytes."""
    planes = [np.packbits((rows >> bit) & 1 == 1, axis=1, bitorder="little") for bit in range(bits)]
    return np.stack(planes, axis=2)


def subset_sums(values: np.ndarray) -> np.ndarray:
    """Sums of every subset of eight dimensions, for each anchor: (subset, anchor)."""
    sums = np.zeros((1, len(values)), dtype=np.int64)
    for value in values.T:
        sums = np.concatenate([sums, sums + value])
    return sums


def inner_products(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Exact inner products of all anchors and packed rows: (row, anchor)."""
    count, groups, bits = planes.shape
    scores = np.zeros((count, len(anchors)), dtype=np.int64)
    for left in range(0, len(anchors), CHUNK_ANCHORS):
        part = anchors[left : left + CHUNK_ANCHORS]
        tables = [subset_sums(part[:, g * GROUP : (g + 1) * GROUP]) for g in range(groups)]
        for top in range(0, count, CHUNK_ROWS):
            rows = planes[top : top + CHUNK_ROWS]
            total = scores[top : top + CHUNK_ROWS, left : left + CHUNK_ANCHORS]
            for g, table in enumerate(tables):
                for bit in range(bits - 1):
                    total += (table << bit)[rows[:, g, bit]]
                total -= (table << (bits - 1))[rows[:, g, bits - 1]]
    return scores


def best_rows(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` best allowed rows, ties to the smaller id."""
    at = np.flatnonzero(allowed)
    if len(at) > count:
        least = np.partition(scores[at], len(at) - count)[len(at) - count]
        at = at[scores[at] >= least]
    return at[np.lexsort((ids[at], -scores[at]))[:count]]


def _pack(bits: int):
    def pack(batches):
        for batch in batches:
            if len(batch):
                planes = pack_planes(matrix(batch["vec"], batch["vec"].map(len).max()), bits)
                yield batch[["vec_id", "label"]].assign(planes=[p.tobytes() for p in planes])

    return pack


def _scored(anchors: pd.DataFrame, rows: pd.DataFrame, bits: int):
    """Each anchor of a block with the scores of all rows of a block."""
    vectors = matrix(anchors["vec"], anchors["vec"].map(len).max())
    size = vectors.shape[1] // GROUP * bits
    packed = b"".join(p[:size].ljust(size, b"\0") for p in rows["planes"])
    planes = np.frombuffer(packed, dtype=np.uint8).reshape(len(rows), -1, bits)
    for at in range(0, len(anchors), CHUNK_ANCHORS):
        scores = inner_products(vectors[at : at + CHUNK_ANCHORS], planes)
        yield from zip(anchors.iloc[at : at + CHUNK_ANCHORS].itertuples(index=False), scores.T)


def _find_positives(bits: int, count: int):
    def find(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(rows):
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            for anchor, scores in _scored(anchors, rows, bits):
                allowed = (labels == anchor.label) & (ids != anchor.vec_id)
                found += [(anchor.vec_id, ids[i], scores[i]) for i in best_rows(scores, ids, allowed, count)]
        return pd.DataFrame(found, columns=["vec_id", "positive_id", "positive_score"])

    return find


def _find_negatives(bits: int, count: int, band: tuple[int, int]):
    def find(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(rows):
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            for anchor, scores in _scored(anchors, rows, bits):
                other = (labels != anchor.label) & (ids != anchor.vec_id)
                for positive in anchor.positives:
                    score = positive["positive_score"]
                    # Whole-number bounds of the band: a quotient rounded up, and one rounded down.
                    within = (scores >= -(-band[0] * score // 100)) & (scores <= band[1] * score // 100)
                    for i in best_rows(scores, ids, other & within, count):
                        found.append((anchor.vec_id, positive["positive_id"], ids[i], score, scores[i]))
        columns = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
        return pd.DataFrame(found, columns=columns)

    return find


def _in_blocks(anchors: DataFrame, rows: DataFrame, find, result_type: str) -> DataFrame:
    """Let every block of anchors meet every block of rows."""
    row_blocks = max(1, -(-rows.count() // ROWS_PER_BLOCK))
    anchor_blocks = max(1, -(-anchors.count() // ANCHORS_PER_BLOCK))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        met = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(other, met)

    keys = ["anchor_block", "row_block"]
    left = dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks)
    right = dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks)
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(find, result_type)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: str,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    band: tuple[int, int] = BAND,
    scale: int = SCALE,
) -> DataFrame:
    """Hard negatives for each anchor and each of its positives, best first.

    ``vectors`` has ``vec_id``, ``embedding`` and an integer ``label``;
    ``is_anchor`` is a SQL condition on ``vec_id``.  A score is the inner
    product of the vectors after each component x became floor(scale * x).  A
    negative's score lies between the two percentages ``band`` of the
    positive's.  Packed vectors are stored once and read for both searches.
    """
    spark = vectors.sparkSession
    run_dir = new_run_dir(spark, "hard_negatives")
    sound = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("vec")
    ).where(
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    scaled = sound.withColumn("vec", F.transform("vec", lambda x: F.floor(x * scale))).dropDuplicates()
    rows = write_and_reload(scaled, f"{run_dir}/integers")
    range_ = rows.agg(
        F.min(F.array_min("vec")).alias("low"), F.max(F.array_max("vec")).alias("high"), F.max(F.size("vec")).alias("width")
    ).first()
    if range_["low"] is None:
        return spark.createDataFrame([], RESULT_TYPE)
    bits = max(range_["high"].bit_length(), (-range_["low"]).bit_length()) + 1
    if 2 * bits + range_["width"].bit_length() > 64:
        raise ValueError("inner products of these vectors may pass 64 bits; lower the scale")

    packed = write_and_reload(rows.mapInPandas(_pack(bits), "vec_id long, label long, planes binary"), f"{run_dir}/planes")
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vec")).alias("row"))
    anchors = anchors.select("vec_id", "row.*")

    near = _in_blocks(
        anchors, packed, _find_positives(bits, positives), "vec_id long, positive_id long, positive_score long"
    )
    order = [F.desc("positive_score"), F.asc("positive_id")]
    chosen = top_n_per_group(near, ["vec_id"], order, positives)
    listed = chosen.groupBy("vec_id").agg(F.collect_set(F.struct("positive_id", "positive_score")).alias("positives"))
    with_positives = write_and_reload(anchors.join(listed, "vec_id"), f"{run_dir}/anchors")

    hard = _in_blocks(
        with_positives,
        packed,
        _find_negatives(bits, negatives, band),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    order = [F.desc("negative_score"), F.asc("negative_id")]
    ranked = top_n_per_group(hard, ["anchor_id", "positive_id", "positive_score"], order, negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
