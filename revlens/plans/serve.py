"""Serving and evaluation jobs over a stored model bundle, plus request jobs over a data folder.

``recommend_job`` and ``evaluate_job`` read everything from a bundle (see
:mod:`revlens.sources.bundle`): dictionaries, the split-labelled model frame
and the factor tables, so serving never re-derives ids and evaluation never
re-splits the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import metrics, recommend
from revlens.operators.scoring import score_pairs
from revlens.plans.prepare import model_frame_tables, split_frame_tables
from revlens.sources.bundle import Bundle, load_bundle, save_model_parts
from revlens.sources.readers import read_requests, table_path
from revlens.sources.storage import write_and_reload


def requests_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommendation requests of a data folder."""
    return read_requests(spark, table_path(data_dir, "rec_requests"))


def resolve_request_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request mapped to a known user index, or marked unresolved."""
    users = model_frame_tables(spark, data_dir)["users"]
    return recommend.resolve_requests(requests_table(spark, data_dir), users)


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-frame rows of the users named in requests."""
    tables = model_frame_tables(spark, data_dir)
    resolved = recommend.resolve_requests(requests_table(spark, data_dir), tables["users"])
    return recommend.user_history(tables["model_frame"], resolved)


def activity_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Light, medium or heavy user by the number of its test rows."""
    frame = split_frame_tables(spark, data_dir)["split_frame"]
    test = frame.where(F.col("split") == "test")
    return metrics.activity_levels(test, "userId")


def labelled_rows(frame: DataFrame, split: str) -> DataFrame:
    """Rows of one split as ``(user_id, item_id, reviewerID, asin, label)``."""
    return frame.where(F.col("split") == split).select(
        F.col("userId").alias("user_id"),
        F.col("itemId").alias("item_id"),
        "reviewerID",
        "asin",
        F.col("weighted_rating").alias("label"),
    )


def scored_test_rows(bundle: Bundle, keep_unscored: bool) -> DataFrame:
    """Test rows of the bundle with the factor score as ``prediction``."""
    test = labelled_rows(bundle.frame, "test")
    return score_pairs(test, bundle.user_factors, bundle.item_factors, keep_unscored=keep_unscored)


def recommend_job(spark: SparkSession, bundle_path: str, requests: DataFrame) -> DataFrame:
    """Answer requests from a stored bundle: unseen items by factor score, decoded to product keys."""
    b = load_bundle(spark, bundle_path)
    return recommend.recommend_for_requests(
        requests, b.users, b.items, b.frame, b.user_factors, b.item_factors
    )


def evaluate_job(spark: SparkSession, bundle_path: str) -> DataFrame:
    """Error, coverage and high-rating share of a stored bundle, overall and per activity level."""
    b = load_bundle(spark, bundle_path)
    return metrics.metrics_by_group(scored_test_rows(b, keep_unscored=True))


def store_bundle(spark: SparkSession, tables: dict, user_factors: DataFrame, item_factors: DataFrame,
                 settings: dict, model=None) -> str:
    """Turn a prepared model-frame folder into a bundle by adding the model parts; return its path.

    The dictionaries and the split-labelled frame already lie in that folder
    (see :func:`revlens.plans.prepare.split_frame_tables`), so only factors,
    settings and model are written.
    """
    path = tables["path"]
    save_model_parts(path, user_factors, item_factors, settings, model)
    return path


def summary_report(dataset_figures: DataFrame, evaluation: DataFrame, path: str) -> DataFrame:
    """One row of dataset figures beside the 'all' metrics of an evaluation, written to ``path``."""
    overall = evaluation.where(F.col("grp") == "all").select(
        "rmse", "mae", "coverage", "high_rating_share"
    )
    return write_and_reload(dataset_figures.crossJoin(overall), path)
