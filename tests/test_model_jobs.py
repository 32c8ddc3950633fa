"""Laws of the jobs whose results depend on a fitted model or a sketch."""

import math

import pytest
from revlens.plans import describe, prepare, serve, train


def test_approx_summary_within_five_percent(spark, sf001):
    approx = describe.approx_dataset_summary(spark, sf001).first()
    exact = describe.dataset_summary(spark, sf001).first()
    assert abs(approx["approx_users"] - exact["total_users"]) <= 0.05 * exact["total_users"]
    assert abs(approx["approx_items"] - exact["total_items"]) <= 0.05 * exact["total_items"]
    assert approx["total_ratings"] == exact["total_ratings"]
    assert math.isclose(approx["avg_rating"], exact["avg_rating"], rel_tol=1e-12)


def test_train_job_reports_a_grid_point(spark, sf0001):
    settings = [(4, 0.1, 3), (8, 0.1, 3)]
    row = train.train_job(spark, sf0001, settings=settings, parallelism=2).first()
    assert (row["rank"], row["reg_param"], row["max_iter"]) in settings
    assert row["cv_rmse"] > 0 and row["test_mae"] <= row["test_rmse"]
    assert 0 <= row["high_rating_share"] <= 1 and 0 < row["coverage"] <= 1


@pytest.mark.parametrize("name", ["als_fit", "model_round_trip"])
def test_trained_predictions_cover_seen_pairs(spark, sf0001, name):
    rows = getattr(train, name)(spark, sf0001).collect()
    assert rows
    if name == "model_round_trip":
        assert all(r["prediction_saved"] == r["prediction_loaded"] for r in rows)
    else:
        assert all(r["prediction"] >= 0 for r in rows)


def test_round_trip_scores_exactly_the_seen_pairs(spark, sf0001):
    rows = train.model_round_trip(spark, sf0001).collect()
    tables = prepare.split_frame_tables(spark, sf0001)
    frame = tables["split_frame"]
    train_rows = serve.labelled_rows(frame, "train").collect()
    seen_users = {r["user_id"] for r in train_rows}
    seen_items = {r["item_id"] for r in train_rows}
    test_rows = serve.labelled_rows(frame, "test").collect()
    expected = sorted((r["user_id"], r["item_id"]) for r in test_rows
                      if r["user_id"] in seen_users and r["item_id"] in seen_items)
    assert sorted((r["user_id"], r["item_id"]) for r in rows) == expected
