"""Approximate nearest neighbours by inner product with an inverted multi-index.

The two halves of each vector are quantised separately, so a pair of centroids
names a cell.  A query walks the cells by summed distance, nearest first, with
a heap, until the cells it has met hold its share of all rows; the entries of
those cells are then ranked on the original vectors in double precision.

Null, empty, zero and non-finite vectors, and vectors of another length than the
most frequent one, take no part.  Repeated identical rows count once.  Fewer candidates than asked
for give fewer rows; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.sources.storage import new_run_dir, write_and_reload

NEIGHBOURS = 20
CENTROIDS = 16
# Bound on the vectors the codebooks are fitted on; every vector is indexed.
MAX_TRAINING_VECTORS = 20000
# Finds over nine in ten of the true neighbours even where vectors barely cluster.
SEARCHED_SHARE = 0.65
BLOCK_ROWS = 4096

RESULT_TYPE = "query_id long, vec_id long, score double"


def fit_codebook(points: np.ndarray, count: int, seed: int = 3, steps: int = 15) -> np.ndarray:
    """Centroids of a half space by Lloyd's algorithm."""
    rng = np.random.default_rng(seed)
    centres = points[rng.choice(len(points), min(count, len(points)), replace=False)].copy()
    for _ in range(steps):
        nearest = _distances(points, centres).argmin(axis=1)
        for k in range(len(centres)):
            members = points[nearest == k]
            if len(members):
                centres[k] = members.mean(axis=0)
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres**2).sum(axis=1) - 2 * points @ centres.T + (points**2).sum(axis=1)[:, None]


def visit_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
    """Cells by summed distance until they hold ``wanted`` rows or none are left."""
    order_a, order_b = first.argsort(), second.argsort()
    heap = [(first[order_a[0]] + second[order_b[0]], 0, 0)]
    cells, rows = [], 0
    while heap and rows < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(order_a[i] * len(second) + order_b[j])
        if sizes[cell]:
            cells.append(cell)
            rows += sizes[cell]
        if j + 1 < len(second):
            heapq.heappush(heap, (first[order_a[i]] + second[order_b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(heap, (first[order_a[i + 1]] + second[order_b[0]], i + 1, 0))
    return cells


def _assign(books: tuple[np.ndarray, np.ndarray]):
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                points = np.stack(batch["vec"])
                half = books[0].shape[1]
                a = _distances(points[:, :half], books[0]).argmin(axis=1)
                b = _distances(points[:, half:], books[1]).argmin(axis=1)
                yield batch.assign(cell=a * len(books[1]) + b)

    return assign


def _route(books: tuple[np.ndarray, np.ndarray], sizes: np.ndarray, wanted: int):
    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                points = np.stack(batch["vec"])
                half = books[0].shape[1]
                first = _distances(points[:, :half], books[0])
                second = _distances(points[:, half:], books[1])
                cells = [visit_cells(a, b, sizes, wanted) for a, b in zip(first, second)]
                yield batch.assign(cells=cells)

    return route


def _rank_block(count: int):
    def rank(queries: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(entries):
            ids, points = entries["vec_id"].to_numpy(), np.stack(entries["vec"])
            for at in range(0, len(queries), 256):
                part = queries.iloc[at : at + 256]
                wanted = np.stack(part["vec"])
                rough = wanted @ points.T
                rough[part["vec_id"].to_numpy()[:, None] == ids] = -np.inf
                for query_id, query, scores in zip(part["vec_id"], wanted, rough):
                    kept = min(count, len(scores))
                    limit = np.partition(scores, len(scores) - kept)[len(scores) - kept]
                    slack = 1e-12 * max(1.0, abs(limit)) if np.isfinite(limit) else 0.0
                    near = np.flatnonzero((scores >= limit - slack) & np.isfinite(scores))
                    # Summed row by row, so that equal vectors get equal scores.
                    exact = (points[near] * query).sum(axis=1)
                    best = np.lexsort((ids[near], -exact))[:count]
                    found += [(query_id, ids[near[i]], exact[i]) for i in best]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return rank


def nearest_neighbours(
    vectors: DataFrame,
    is_query: str,
    count: int = NEIGHBOURS,
    searched_share: float = SEARCHED_SHARE,
) -> DataFrame:
    """The ``count`` nearest other rows of every row for which ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a SQL
    condition on ``vec_id``.  Returns ``query_id``, ``rank``, ``vec_id`` and
    ``score``, ties going to the smaller id.
    """
    spark = vectors.sparkSession
    run_dir = new_run_dir(spark, "neighbours")
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vec")
    ).where("vec_id IS NOT NULL")
    sound = rows.where(
        F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vec", lambda x: x != 0)
    )
    lengths = sound.groupBy(F.size("vec").alias("length")).agg(F.count("*").alias("n"))
    most = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    if most is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length = most["length"]
    sound = sound.where(F.size("vec") == length).dropDuplicates(["vec_id", "vec"])
    sample = sound.orderBy(F.xxhash64("vec_id"), "vec_id").limit(MAX_TRAINING_VECTORS).toPandas()
    points = np.stack(sample["vec"])
    half = length // 2
    books = tuple(fit_codebook(part, CENTROIDS) for part in (points[:, :half], points[:, half:]))

    index = write_and_reload(
        sound.mapInPandas(_assign(books), "vec_id long, vec array<double>, cell long"), f"{run_dir}/index"
    )
    sizes = np.zeros(len(books[0]) * len(books[1]), dtype=np.int64)
    for row in index.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]
    wanted = max(int(searched_share * sizes.sum()) + 1, 50 * count)

    queries = index.where(is_query).select("vec_id", "vec")
    query_blocks = max(1, -(-queries.count() // BLOCK_ROWS))
    blocks = F.array(*(F.lit(int(-(-n // BLOCK_ROWS))) for n in sizes))
    routed = (
        queries.mapInPandas(
            _route(books, sizes, wanted), "vec_id long, vec array<double>, cells array<long>"
        )
        .withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)))
        .select("vec_id", "vec", "query_block", F.explode("cells").alias("cell"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.get(blocks, F.col("cell").cast("int")) - 1)))
    )
    held = F.get(blocks, F.col("cell").cast("int"))
    entries = index.withColumn("block", F.pmod(F.xxhash64("vec_id"), held).cast("int")).withColumn(
        "query_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long")))
    )
    keys = ["cell", "block", "query_block"]
    found = (
        routed.groupBy(*keys)
        .cogroup(entries.groupBy(*keys))
        .applyInPandas(_rank_block(count), RESULT_TYPE)
    )
    order = F.struct((-F.col("score")).alias("far"), "vec_id", "score")
    best = found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_set(order)), 1, count).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score"
    )
