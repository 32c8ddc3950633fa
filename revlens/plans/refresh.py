"""Retraining on newer reviews: keep the stored model or publish the new one.

A model's bundle holds the reviews it was trained on, so serving it needs no
training.  The models are compared on the latest reviews, which neither has seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import features, metrics, training
from revlens.operators.scoring import score_pairs
from revlens.plans.prepare import cleaned, store_model_frame
from revlens.plans.serve import labelled_rows, store_bundle
from revlens.sources.bundle import Bundle, load_bundle
from revlens.sources.publication import publish, published_path
from revlens.sources.storage import new_run_dir, write_and_reload

LIVE_BEFORE = "2018-01-01"
NEW_BEFORE = "2018-07-01"


def dated_reviews(clean: DataFrame) -> DataFrame:
    """Cleaned reviews with user, rating and date, without their text."""
    rows = clean.select(*features.MODELLING_COLUMNS, "review_date")
    return rows.dropna(subset=["reviewerID", "asin", "rating", "review_date"])


def train_before(spark: SparkSession, reviews: DataFrame, before: str, path: str) -> str:
    """Fit the default factor model on the reviews dated before a day; store its bundle at ``path``."""
    past = reviews.where(F.col("review_date") < F.to_date(F.lit(before)))
    tables = store_model_frame(past, path, label=lambda frame: frame.withColumn("split", F.lit("train")))
    rows = labelled_rows(tables["split_frame"], "train").select("user_id", "item_id", "label")
    model = training.fit_als(rows)
    settings = {"rank": training.DEFAULT_RANK, "reg_param": training.DEFAULT_REG,
                "max_iter": training.DEFAULT_ITER, "trained_before": before, "train_rows": rows.count()}
    return store_bundle(spark, tables, *training.factor_tables(model), settings, model)


def score_reviews(bundle: Bundle, reviews: DataFrame, out_col: str = "prediction") -> DataFrame:
    """Add a stored model's prediction to ``(reviewerID, asin)`` rows; NULL where it knows user or product not."""
    users = bundle.users.join(bundle.user_factors, F.col("user_id") == F.col("id"))
    items = bundle.items.join(bundle.item_factors, F.col("item_id") == F.col("id"))
    return score_pairs(
        reviews, users.select(F.col("reviewerID").alias("id"), "features"),
        items.select(F.col("asin").alias("id"), "features"), "reviewerID", "asin", out_col, keep_unscored=True,
    )


def compare_models(spark: SparkSession, live: Bundle, new: Bundle, latest: DataFrame) -> DataFrame:
    """One row each for the 'live' and the 'new' model over the latest reviews.

    Errors are taken over the rows that both models score.  The model with
    the lower error is marked as ``published``; the new one if none is lower.
    """
    scored = score_reviews(new, score_reviews(live, latest, "live"), "new")
    both = F.col("live").isNotNull() & F.col("new").isNotNull()

    def error(model: str):
        return F.sqrt(F.avg(F.when(both, (F.col(model) - F.col("weighted_rating")) ** 2)))

    found = scored.agg(
        F.count(F.lit(1)).alias("test_rows"), F.count_if(both).alias("common_rows"),
        *[F.count(m).alias(f"scored_{m}") for m in ("live", "new")],
        *[error(m).alias(f"rmse_{m}") for m in ("live", "new")],
    ).first()
    keep_live = found["rmse_live"] is not None and found["rmse_live"] < found["rmse_new"]
    rows = [
        (name, bundle.settings["trained_before"], bundle.settings["train_rows"], found["test_rows"],
         found[f"scored_{name}"], found[f"scored_{name}"] / max(found["test_rows"], 1), found["common_rows"],
         found[f"rmse_{name}"], keep_live == (name == "live"))
        for name, bundle in (("live", live), ("new", new))
    ]
    table = spark.createDataFrame(
        rows, "model string, trained_before string, train_rows bigint, test_rows bigint, scored_rows bigint, "
              "coverage double, common_rows bigint, rmse double, published boolean")
    return table.withColumn("trained_before", F.to_date("trained_before"))


def refresh_model(spark: SparkSession, reviews: DataFrame, store: str, new_path: str,
                  before: str = NEW_BEFORE) -> DataFrame:
    """Train a model at ``new_path``, compare it with the one published in ``store``, publish the better one.

    It learns from the reviews dated before a day; the later ones decide.
    The live model is loaded as stored, and both models remain.
    """
    live_path = published_path(spark, store)
    train_before(spark, reviews, before, new_path)
    latest = reviews.where(F.col("review_date") >= F.to_date(F.lit(before)))
    report = compare_models(spark, load_bundle(spark, live_path), load_bundle(spark, new_path), latest)
    better = report.where("published").first()["model"]
    publish(spark, store, {"live": live_path, "new": new_path}[better])
    return report


def evaluate_published(spark: SparkSession, store: str, reviews: DataFrame) -> DataFrame:
    """Metrics of the published model over reviews, overall and by activity, without training."""
    scored = score_reviews(load_bundle(spark, published_path(spark, store)), reviews)
    return metrics.metrics_by_group(scored, "reviewerID", "weighted_rating")


def refresh_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a model of the reviews before 2018, then refresh it with those up to July 2018."""
    base = new_run_dir(spark, "refresh_model")
    reviews = write_and_reload(dated_reviews(cleaned(spark, data_dir)), f"{base}/reviews")
    publish(spark, f"{base}/published", train_before(spark, reviews, LIVE_BEFORE, f"{base}/live"))
    return refresh_model(spark, reviews, f"{base}/published", f"{base}/new")
