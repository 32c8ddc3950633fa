"""Scoring with factor tables and exact top-n recommendation.

A factor table has one row per id: ``(id int, features array<float|double>)``,
the layout of an ALS model's user and item factors.  A score is the dot
product of a user's and an item's features; a pair without both factors has
no score.

Top-n over all items per requested user (``top_items``) is exact: the order is
score descending, then item id ascending, and items in the user's history can
be excluded.  It is computed in blocks, the way MLlib ranks all items:

1. requested users are cut into blocks of at most ``block_size`` rows, each
   with the users' features and history; items are cut into blocks in order of
   falling length of their feature vectors, equal vectors side by side;
2. every user block is paired with every item block -- a product of *blocks*,
   never of (user, item) rows;
3. a task goes through at most ``BLOCKS_PER_TASK`` item blocks for one user
   block and keeps each user's best ``k`` items so far.  No score in a group of
   items exceeds a bound from the group's largest length and from its least and
   greatest features; users whose ``k``-th best is above it skip the group.
   Items of a group with equal features have one score, so a user whose
   ``k``-th best ties with it skips the group unless it has smaller ids;
4. a per-user window keeps the best ``k`` over all tasks.

The shuffled volume is the factor blocks plus ``k`` candidates per user and
item partition; no all-pairs table is materialized.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.ranking import top_n_per_group, with_global_position

# The task-side helpers below travel with the job by value, so executors need
# not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_BLOCK = 2048
# Item blocks hold this many groups of items, and a task at most so many item blocks: they reach it in one batch.
GROUPS_PER_BLOCK = 4
BLOCKS_PER_TASK = 64
# The best items of a user are kept between item blocks up to this number.
LONGEST_KEPT = 256
CANDIDATE_SCHEMA = "user_id int, k int, item_id int, score double"


def dot(a: str, b: str) -> F.Column:
    """Dot product of two equal-length numeric array columns, as double."""
    products = F.zip_with(F.col(a), F.col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)


def score_pairs(
    pairs: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    user_col: str = "user_id",
    item_col: str = "item_id",
    out_col: str = "prediction",
    keep_unscored: bool = False,
) -> DataFrame:
    """Add ``out_col``: the factor score of each ``(user_col, item_col)`` row.

    Rows whose user or item has no factor are dropped, or kept with a NULL
    score when ``keep_unscored``.  Both factor joins are equi-joins; adaptive
    execution broadcasts a factor table only when its measured size is small
    and splits skewed partitions otherwise.
    """
    how = "left" if keep_unscored else "inner"
    uf = user_factors.select(F.col("id").alias("_uid"), F.col("features").alias("_uf"))
    vf = item_factors.select(F.col("id").alias("_iid"), F.col("features").alias("_vf"))
    joined = pairs.join(uf, F.col(user_col) == F.col("_uid"), how).join(
        vf, F.col(item_col) == F.col("_iid"), how
    )
    score = F.when(F.col("_uf").isNotNull() & F.col("_vf").isNotNull(), dot("_uf", "_vf"))
    return joined.withColumn(out_col, score).drop("_uid", "_uf", "_iid", "_vf")


def first_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Marks the best ``k`` columns of each row; ties go to the earlier column."""
    if k >= scores.shape[1]:
        return np.ones(scores.shape, dtype=bool)
    kth = np.partition(scores, scores.shape[1] - k, axis=1)[:, [scores.shape[1] - k]]
    above, level = scores > kth, scores == kth
    return above | (level & (np.cumsum(level, axis=1) <= k - above.sum(axis=1, keepdims=True)))


class _UserBlock:
    """A block of users with the best items found for them so far."""

    def __init__(self, row) -> None:
        k = np.asarray(row.u_k, dtype=np.int64)
        order = np.argsort(row.u_ids)
        self.number, self.ids, self.k = row.ublock, np.asarray(row.u_ids)[order], k[order]
        self.features = np.asarray(row.u_feat, dtype=np.float64).reshape(len(k), -1)[order]
        self.lengths = np.sqrt((self.features**2).sum(axis=1))
        self.positive, self.negative = np.maximum(self.features, 0.0), np.minimum(self.features, 0.0)
        seen = np.asarray([] if row.h_items is None else row.h_items, dtype=np.int64)
        users = np.asarray([] if row.h_users is None else row.h_users, dtype=np.int64)
        by_item = np.argsort(seen, kind="stable")
        self.seen, self.seen_by = seen[by_item], np.searchsorted(self.ids, users[by_item])
        # Of items with one score a user takes the smallest ids, and so many hold k that the user has not seen.
        self.enough = int(k.max()) + int(np.bincount(self.seen_by).max(initial=0))
        # Longer lists are not kept here; their candidates leave with each group of items.
        self.long = self.k > LONGEST_KEPT
        self.width = int(self.k[~self.long].max(initial=1))
        self.scores = np.full((len(k), self.width), -np.inf)
        self.items = np.full((len(k), self.width), np.iinfo(np.int64).max)
        self.last = np.minimum(self.k, self.width) - 1

    def _scores(self, users: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Scores of some users for a group of items; what can't be recommended has minus infinity."""
        first = np.searchsorted(self.seen, ids)
        counts = np.searchsorted(self.seen, ids, side="right") - first
        if counts.any():
            at = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            place = np.full(len(self.ids), -1)
            place[users] = np.arange(len(users))
            rows, columns = place[self.seen_by[at]], np.repeat(np.arange(len(ids)), counts)
            scores[rows[rows >= 0], columns[rows >= 0]] = -np.inf
        if not np.isfinite(scores.max(axis=1)).all():
            scores[~np.isfinite(scores)] = -np.inf
        return scores

    def meet(self, ids: np.ndarray, features: np.ndarray) -> pd.DataFrame | None:
        """Take the best of a group of items, given by ascending id; return candidates of long lists."""
        everyone = np.arange(len(self.ids))
        least, last = self.scores[everyone, self.last], self.items[everyone, self.last]
        greatest, smallest = features.max(axis=0), features.min(axis=0)
        equal = bool((greatest == smallest).all())
        if equal:
            ids = ids[: self.enough]
            only = self.features @ greatest
            wins = (only > least) | ((only == least) & (ids[0] < last)) | ~np.isfinite(only)
        else:
            longest = self.lengths * np.sqrt((features**2).sum(axis=1).max())
            bound = np.minimum(longest, self.positive @ greatest + self.negative @ smallest)
            # The margin covers rounding.
            wins = ~(bound + 1e-9 * longest < least)
        users = np.flatnonzero(wins | self.long)
        if not len(users):
            return None
        scores = np.repeat(only[users, None], len(ids), axis=1) if equal else self.features[users] @ features.T
        scores, found = self._scores(users, ids, scores), None
        long = self.long[users]
        if long.any():
            best = first_columns(scores[long], int(self.k.max())) & (scores[long] > -np.inf)
            rows, columns = np.nonzero(best)
            found = self._table(users[long][rows], ids[columns], scores[long][rows, columns])
        top = scores.max(axis=1)
        hit = ~long & ((top > least[users]) | ((top == least[users]) & (ids[0] < last[users]) & (top > -np.inf)))
        if hit.any():
            users, scores = users[hit], scores[hit]
            kth, kth_id = least[users, None], last[users, None]
            better = (scores > kth) | ((scores == kth) & (ids < kth_id) & (scores > -np.inf))
            if better.sum() > 4 * self.width * len(users):
                better &= first_columns(scores, self.width)
            self._merge(users, better, ids, scores)
        return found

    def _merge(self, users: np.ndarray, better: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        rows, columns = np.nonzero(better)
        owner = np.concatenate([np.repeat(np.arange(len(users)), self.width), rows])
        score = np.concatenate([self.scores[users].ravel(), scores[rows, columns]])
        item = np.concatenate([self.items[users].ravel(), ids[columns]])
        order = np.lexsort((item, -score, owner))
        starts = np.searchsorted(owner[order], np.arange(len(users)))
        kept = order[starts[:, None] + np.arange(self.width)]
        self.scores[users], self.items[users] = score[kept], item[kept]

    def _table(self, rows: np.ndarray, items: np.ndarray, scores: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({
            "user_id": self.ids[rows].astype(np.int32), "k": self.k[rows].astype(np.int32),
            "item_id": items.astype(np.int32), "score": scores,
        })

    def best(self) -> pd.DataFrame:
        rows, columns = np.nonzero((self.scores > -np.inf) & (np.arange(self.width) <= self.last[:, None]))
        return self._table(rows, self.items[rows, columns], self.scores[rows, columns])


def _best_items(block_size: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each row is a user block with an item block; rows of one user block follow each other."""
        users = None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if users is None or users.number != row.ublock:
                    if users is not None:
                        yield users.best()
                    users = _UserBlock(row)
                ids = np.asarray(row.i_ids, dtype=np.int64)
                features = np.asarray(row.i_feat, dtype=np.float64).reshape(len(ids), -1)
                in_order = np.argsort(row.i_pos)
                for at in range(0, len(ids), block_size):
                    group = in_order[at : at + block_size]
                    group = group[np.argsort(ids[group])]
                    found = users.meet(ids[group], features[group])
                    if found is not None:
                        yield found
        if users is not None:
            yield users.best()

    return search


def paired_blocks(user_blocks: DataFrame, item_blocks: DataFrame, user_parts: int, item_parts: int) -> DataFrame:
    """Every user block (``ublock``) with every item block (``iblock``), in ``user_parts * item_parts`` tasks.

    A task gets all item blocks of its part for one user block after another.
    """
    # Dealt last and by number: blocks are few and small in bytes, and would otherwise be put together into few tasks.
    user_blocks = user_blocks.repartitionById(user_parts, F.col("ublock").cast("int"))
    item_blocks = item_blocks.repartitionById(item_parts, (F.col("iblock") % item_parts).cast("int"))
    # This kind of join goes through all item blocks of a partition for one user block after another.
    return user_blocks.hint("shuffle_replicate_nl").crossJoin(item_blocks.sortWithinPartitions("iblock")).drop("iblock")


def top_items(
    wanted: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    history: DataFrame | None = None,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Best ``k`` items per requested user: ``(user_id, rank, item_id, score)``.

    ``wanted`` has one row per user: ``(user_id, k)``.  Users without a factor
    get no rows; items without a factor are never candidates; ``history``
    ``(user_id, item_id)`` pairs are excluded.  Order: score descending, then
    item id ascending; ranks run from 1 without gaps.
    """
    users = wanted.join(
        user_factors.select(F.col("id").alias("user_id"), "features"), "user_id"
    ).where(F.col("k") > 0)
    numbered = with_global_position(users, [F.col("user_id").asc()], "_upos")
    numbered = numbered.withColumn("ublock", (F.col("_upos") / block_size).cast("bigint"))
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    items = item_factors.select(F.col("id").alias("item_id"), "features", length.alias("_length"))
    placed = with_global_position(items, [F.desc("_length"), F.asc("features"), F.asc("item_id")], "_ipos")
    placed = placed.withColumn("iblock", (F.col("_ipos") / (GROUPS_PER_BLOCK * block_size)).cast("bigint"))

    # Tasks are pairs of partitions: enough for the cluster, and each with one user block and few item blocks.
    tasks = 3 * wanted.sparkSession.sparkContext.defaultParallelism
    user_parts = -(-numbered.count() // block_size) or 1
    item_blocks_n = -(-placed.count() // (GROUPS_PER_BLOCK * block_size)) or 1
    item_parts = min(item_blocks_n, max(-(-tasks // user_parts), -(-item_blocks_n // BLOCKS_PER_TASK)))
    user_blocks = numbered.groupBy("ublock").agg(
        F.collect_list("user_id").alias("u_ids"),
        F.collect_list("k").alias("u_k"),
        F.flatten(F.collect_list("features")).alias("u_feat"),
    )
    if history is not None:
        seen = history.join(numbered.select("user_id", "ublock"), "user_id").groupBy("ublock").agg(
            F.collect_list("user_id").alias("h_users"), F.collect_list("item_id").alias("h_items")
        )
        user_blocks = user_blocks.join(seen, "ublock", "left")
    else:
        nothing = F.lit(None).cast("array<int>")
        user_blocks = user_blocks.withColumn("h_users", nothing).withColumn("h_items", nothing)
    item_blocks = placed.groupBy("iblock").agg(
        F.collect_list("item_id").alias("i_ids"),
        F.collect_list("_ipos").alias("i_pos"),
        F.flatten(F.collect_list("features")).alias("i_feat"),
    )
    pairs = paired_blocks(user_blocks, item_blocks, user_parts, item_parts)
    candidates = pairs.mapInPandas(_best_items(block_size), CANDIDATE_SCHEMA)
    ranked = top_n_per_group(
        candidates, ["user_id"], [F.col("score").desc(), F.col("item_id").asc()], F.col("k")
    )
    return ranked.select("user_id", "rank", "item_id", "score")


def first_unseen_candidates(
    users: DataFrame,
    history: DataFrame,
    items: DataFrame,
    pool_size: int = 1000,
    max_candidates: int = 100,
) -> DataFrame:
    """Per user, the ``max_candidates`` smallest item ids below ``pool_size`` not in the history.

    ``users`` has ``user_id``; ``history`` has ``(user_id, item_id)``; ``items``
    is the item dictionary.  The pool is the items with id below
    ``pool_size`` (ids rank items by popularity), folded into one row of at
    most ``pool_size`` ids and broadcast; each user filters it against the
    user's own pool history, so no table of all pairs exists.  Returns
    ``(user_id, item_id)``.
    """
    pool = items.where(F.col("item_id") < pool_size).agg(
        F.array_sort(F.collect_list(F.col("item_id").cast("int"))).alias("_pool")
    )
    pool_hist = (
        history.where(F.col("item_id") < pool_size)
        .groupBy("user_id")
        .agg(F.collect_set("item_id").alias("_seen"))
    )
    per_user = users.select("user_id").distinct().join(pool_hist, "user_id", "left")
    per_user = per_user.crossJoin(F.broadcast(pool))
    seen = F.coalesce(F.col("_seen"), F.array().cast("array<int>"))
    unseen = F.filter(F.col("_pool"), lambda x: ~F.array_contains(seen, x))
    return per_user.select(
        "user_id", F.explode_outer(F.slice(unseen, 1, max_candidates)).alias("item_id")
    ).where(F.col("item_id").isNotNull())
