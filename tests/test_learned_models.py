"""Tendencies, text liking and A/B comparison against plain Python."""

import math
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from revlens.operators import experiments, liking
from revlens.plans import liking as liking_plan
from revlens.plans import prepare
from revlens.plans.serve import labelled_rows
from revlens.sources.storage import new_run_dir


def solved(rows, shrinkage):
    """Tendencies by the normal equations of all users and items at once."""
    mean = math.fsum(r[2] for r in rows) / len(rows)
    users, items = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    at = {("u", u): i for i, u in enumerate(users)} | {("i", v): len(users) + i for i, v in enumerate(items)}
    left, right = np.eye(len(at)) * shrinkage, np.zeros(len(at))
    for u, v, label in rows:
        both = [at["u", u], at["i", v]]
        left[np.ix_(both, both)] += 1
        right[both] += label - mean
    values = np.linalg.solve(left, right)
    return mean, {k: values[i] for k, i in at.items()}


def test_score_quality_equals_all_pairs(spark):
    rng = random.Random(4)
    rows = [(f"u{i}", "p", int(rng.random() < 0.6), rng.choice([0.0, 0.0, 0.5, -1.0]), rng.random()) for i in range(200)]
    table = spark.createDataFrame(rows, "reviewerID string, asin string, liked int, coarse double, fine double")
    found = {r.method: r for r in liking.score_quality(table, ["coarse", "fine"]).collect()}
    for at, name in ((3, "coarse"), (4, "fine")):
        pairs = [(a[at] > b[at]) + (a[at] == b[at]) / 2 for a in rows for b in rows if a[2] > b[2]]
        assert math.isclose(found[name].auc, sum(pairs) / len(pairs))
        assert (found[name].test_rows, found[name].liked_rows) == (200, sum(r[2] for r in rows))
    for few in (table.where("liked = 1"), table.limit(0)):
        assert [r.auc for r in liking.score_quality(few, ["coarse", "fine"]).collect()] == [None, None]


def test_learned_liking_beats_the_word_lists(spark, sf001):
    found = {r.method: r.auc for r in liking_plan.sentiment_model_job(spark, sf001).collect()}
    assert found["learned"] > max(found["substring"], found["lexicon"]) > 0.5


def test_a_reloaded_liking_model_scores_alike(spark, sf0001):
    clean = prepare.clean_reviews(spark, sf0001)
    path = new_run_dir(spark, "liking")
    liking_plan.train_liking_model(clean, path)
    first, second = (
        liking.with_liking(clean.select("reviewText"), PipelineModel.load(path)).agg(F.sum("learned")).first()[0]
        for _ in range(2))
    assert first == second


def test_arms_are_compared(spark):
    # Made-up users: 40 of 100 convert in one arm, 60 of 120 in the other.
    rows = [("control", i < 40) for i in range(100)] + [("treatment", i < 60) for i in range(120)]
    table = spark.createDataFrame(rows, "arm string, converted boolean")
    control, treatment = sorted(experiments.compare_arms(table).collect())
    assert (control.users, control.converted, control.rate, control.lift) == (100, 40, 0.4, None)
    margin = 1.96 * math.sqrt(0.4 * 0.6 / 100 + 0.5 * 0.5 / 120)
    pooled = 100 / 220
    assert treatment.lift == pytest.approx(0.1)
    assert (treatment.ci_low, treatment.ci_high) == (pytest.approx(0.1 - margin), pytest.approx(0.1 + margin))
    assert treatment.z == pytest.approx(0.1 / math.sqrt(pooled * (1 - pooled) * (1 / 100 + 1 / 120)))
    alone = sorted(experiments.compare_arms(table.where("arm = 'control'")).collect())
    assert alone[1].users == 0 and alone[1].rate is alone[1].lift is alone[1].z is None


def test_users_convert_by_what_their_own_arm_saw(spark):
    users = spark.createDataFrame([("a", "control"), ("b", "treatment"), ("c", "control")], "reviewerID string, arm string")
    shown = spark.createDataFrame([("control", "x"), ("treatment", "y")], "arm string, asin string")
    taken = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "x"), ("d", "x")], "reviewerID string, asin string")
    found = experiments.with_conversions(users, shown, taken).collect()
    assert sorted(tuple(r) for r in found) == [("a", "control", True), ("b", "treatment", False), ("c", "control", False)]
