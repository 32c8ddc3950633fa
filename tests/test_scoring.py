"""Exact top-N and bounded candidates against brute force on small factor tables."""

import random
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from revlens.operators import ranking, reports, scoring


def _factors(spark, ids, rank, rng, levels):
    rows = [(i, [float(rng.choice(levels)) for _ in range(rank)]) for i in ids]
    return spark.createDataFrame(rows, "id int, features array<double>"), dict(rows)


def _brute(uf, vf, wanted, history):
    out = {}
    for u, k in wanted.items():
        if u not in uf:
            continue
        cands = [(sum(a * b for a, b in zip(uf[u], vf[i])), i) for i in vf if (u, i) not in history]
        cands.sort(key=lambda t: (-t[0], t[1]))
        out[u] = [(i, s) for s, i in cands[:k]]
    return out


@pytest.mark.parametrize("block", [3, 16, 2048])
def test_top_items_equals_brute_force(spark, block):
    rng = random.Random(block)
    # Coarse factor values force many tied scores.
    uf_df, uf = _factors(spark, range(0, 40, 2), 3, rng, [0.0, 0.5, 1.0])
    vf_df, vf = _factors(spark, [i for i in range(50) if i % 7 != 3], 3, rng, [0.0, 0.5, 1.0])
    wanted = {u: rng.choice([0, 1, 3, 10, 60]) for u in range(0, 44, 2)}
    history = {(u, i) for u in wanted for i in range(50) if rng.random() < 0.2}
    wanted_df = spark.createDataFrame(list(wanted.items()), "user_id int, k int")
    hist_df = spark.createDataFrame(sorted(history) + sorted(history)[:5], "user_id int, item_id int")
    got = scoring.top_items(wanted_df, uf_df, vf_df, hist_df, block_size=block).collect()
    by_user = {}
    for r in sorted(got, key=lambda r: (r["user_id"], r["rank"])):
        by_user.setdefault(r["user_id"], []).append((r["item_id"], r["score"]))
        assert r["rank"] == len(by_user[r["user_id"]])
    expect = {u: v for u, v in _brute(uf, vf, wanted, history).items() if v}
    assert by_user == expect


def test_first_unseen_candidates(spark):
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id int")
    history = spark.createDataFrame([(1, 0), (1, 2), (1, 2), (2, 7), (3, 50)], "user_id int, item_id int")
    items = spark.createDataFrame([(f"P{i}", i) for i in range(12)], "asin string, item_id int")
    got = scoring.first_unseen_candidates(users, history, items, pool_size=10, max_candidates=4).collect()
    by_user = {}
    for r in got:
        by_user.setdefault(r["user_id"], set()).add(r["item_id"])
    assert by_user == {1: {1, 3, 4, 5}, 2: {0, 1, 2, 3}, 3: {0, 1, 2, 3}}


def test_global_position_matches_row_number(spark):
    rng = random.Random(5)
    rows = [(f"k{i:04d}", rng.randint(1, 6)) for i in range(500)]
    df = spark.createDataFrame(rows, "key string, n bigint").repartition(9)
    order = [F.col("n").desc(), F.col("key").asc()]
    got = {r["key"]: r["pos"] for r in ranking.with_global_position(df, order, "pos").collect()}
    expect = {k: i for i, (k, _) in enumerate(sorted(rows, key=lambda t: (-t[1], t[0])))}
    assert got == expect


def test_top_n_limits_and_ranks(spark):
    df = spark.createDataFrame([(f"a{i}", i % 3) for i in range(20)], "k string, v int")
    ranked = ranking.top_n(df, [F.col("v").desc(), F.col("k").asc()], 4).collect()
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4]
    assert [r["k"] for r in sorted(ranked, key=lambda r: r["rank"])] == ["a11", "a14", "a17", "a2"]
    everything = ranking.top_n(df, [F.col("v").desc(), F.col("k").asc()], None).collect()
    assert sorted(r["rank"] for r in everything) == list(range(1, 21))


def test_top_n_report_sorts_either_way_with_nulls_last(spark):
    df = spark.createDataFrame([("a", 3), ("b", None), ("c", 1), ("d", 3), ("e", 2)], "k string, v int")
    up = reports.top_n_report(df, 4, "v", ascending=True, tie_key="k").collect()
    assert [r["k"] for r in sorted(up, key=lambda r: r["rank"])] == ["c", "e", "a", "d"]
    down = reports.top_n_report(df, None, "v", ascending=False, tie_key="k").collect()
    assert [r["k"] for r in sorted(down, key=lambda r: r["rank"])] == ["a", "d", "e", "c", "b"]


def test_global_position_of_empty_input(spark):
    empty = spark.createDataFrame([], "key string, n bigint")
    assert ranking.with_global_position(empty, [F.col("key").asc()], "pos").count() == 0
    assert ranking.top_n(empty, [F.col("key").asc()], None).count() == 0


def test_top_items_groups_that_cannot_matter_are_skipped():
    rng = np.random.default_rng(3)
    users, items = rng.random((50, 6)), rng.random((4000, 6)) * np.linspace(2, 0.01, 4000)[:, None]
    row = SimpleNamespace(ublock=0, u_ids=np.arange(50), u_k=np.full(50, 5), u_feat=users.ravel(),
                          h_users=np.arange(50), h_items=np.arange(50))
    block, scored = scoring._UserBlock(row), []
    plain = block._scores
    block._scores = lambda who, ids, features: scored.append(len(who) * len(ids)) or plain(who, ids, features)
    for at in range(0, 4000, 100):
        block.meet(np.arange(at, at + 100), items[at : at + 100])
    expected = users @ items.T
    expected[np.arange(50), np.arange(50)] = -np.inf
    assert (block.items == np.argsort(-expected, axis=1, kind="stable")[:, :5]).all()
    assert sum(scored) < expected.size / 4


def test_top_items_spread_user_blocks_over_tasks_of_bounded_size(spark, monkeypatch):
    def tasks(_):
        def count(batches):
            number = TaskContext.get().partitionId()
            yield pd.DataFrame({"user_id": [number], "k": [1], "item_id": [sum(map(len, batches))], "score": [0.0]})

        return count

    monkeypatch.setattr(scoring, "_best_items", tasks)
    monkeypatch.setattr(scoring, "BLOCKS_PER_TASK", 5)
    factors = spark.range(160).select(F.col("id").cast("int"), F.array(F.col("id").cast("float")).alias("features"))
    wanted = factors.select(F.col("id").alias("user_id"), F.lit(1).alias("k"))
    history = wanted.select("user_id", F.col("user_id").alias("item_id"))
    got = scoring.top_items(wanted, factors, factors, history, block_size=4).collect()
    # 40 user blocks meet 10 item blocks.
    assert sum(r["item_id"] for r in got) == 400
    assert len(got) >= 80 and max(r["item_id"] for r in got) <= 5


def test_top_items_with_equal_features_are_scored_once():
    row = SimpleNamespace(ublock=0, u_ids=np.arange(50), u_k=np.full(50, 5), u_feat=np.ones(100),
                          h_users=np.repeat(np.arange(50), 2), h_items=np.tile([0, 3], 50))
    block, scored = scoring._UserBlock(row), []
    plain = block._scores
    block._scores = lambda who, ids, scores: scored.append(len(who) * len(ids)) or plain(who, ids, scores)
    for at in [*range(100, 4000, 100), 0]:
        block.meet(np.arange(at, at + 100), np.full((100, 2), 0.3))
    assert (block.items == [1, 2, 4, 5, 6]).all()
    assert sum(scored) <= 2 * 50 * 7


def test_top_items_of_long_lists(spark):
    items = spark.range(700).select(F.col("id").cast("int"), F.array((F.col("id") % 9).cast("float")).alias("features"))
    users = spark.createDataFrame([(1, [1.0]), (2, [2.0])], "id int, features array<float>")
    wanted = spark.createDataFrame([(1, 1_000_000_000), (2, 3)], "user_id int, k int")
    got = scoring.top_items(wanted, users, items, None, block_size=64).orderBy("user_id", "rank").collect()
    order = sorted(range(700), key=lambda i: (-(i % 9), i))
    assert [r["item_id"] for r in got] == order + order[:3]
