"""Descriptive jobs over a data folder: statistics, distributions, trends and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import related, reports, stats
from revlens.plans.prepare import cleaned, model_frame_tables
from revlens.sources.storage import new_run_dir, write_and_reload


def item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product rating count, mean and sample deviation of the cleaned reviews."""
    return stats.item_stats(cleaned(spark, data_dir))


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user rating count, mean and sample deviation of the cleaned reviews."""
    return stats.user_stats(cleaned(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews per star rating value."""
    return stats.rating_distribution(cleaned(spark, data_dir))


def item_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews per product and star rating value."""
    return stats.item_rating_distribution(cleaned(spark, data_dir))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and rating count per calendar month."""
    return stats.monthly_trends(cleaned(spark, data_dir))


def monthly_sentiment_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean rating and mean substring sentiment per calendar month."""
    return stats.monthly_sentiment_trends(cleaned(spark, data_dir))


def rating_by_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating of verified, unverified and unknown-status reviews."""
    return stats.rating_by_verified(cleaned(spark, data_dir))


def item_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product rows, mean rating and substring sentiment of its cleaned reviews."""
    return stats.item_sentiment_summary(cleaned(spark, data_dir))


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bin histogram of cleaned review lengths."""
    return stats.length_histogram(cleaned(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact headline figures of the model frame."""
    return stats.dataset_summary(model_frame_tables(spark, data_dir)["model_frame"])


def approx_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the model frame with sketched distinct counts."""
    return stats.approx_dataset_summary(model_frame_tables(spark, data_dir)["model_frame"])


def repeated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-product pairs reviewed more than once."""
    return stats.repeated_pairs(model_frame_tables(spark, data_dir)["model_frame"])


def most_reviewed_items(spark: SparkSession, data_dir: str, n: int | None = 10) -> DataFrame:
    """Store and return the most-reviewed products report."""
    report = reports.most_reviewed_items(cleaned(spark, data_dir), n)
    return write_and_reload(report, new_run_dir(spark, "most_reviewed_items"))


def top_rated_items(spark: SparkSession, data_dir: str, n: int | None = 10) -> DataFrame:
    """Store and return the best-rated products report (more than ten ratings)."""
    report = reports.top_rated_items(cleaned(spark, data_dir), n)
    return write_and_reload(report, new_run_dir(spark, "top_rated_items"))


def top_n_items(
    spark: SparkSession, data_dir: str, n: int | None = 10,
    sort_col: str = "review_count", ascending: bool = False,
) -> DataFrame:
    """Store and return the first ``n`` products of the item statistics by ``sort_col``."""
    report = reports.top_n_items(cleaned(spark, data_dir), n, sort_col, ascending)
    return write_and_reload(report, new_run_dir(spark, "top_n_items"))


def cold_start_items(spark: SparkSession, data_dir: str, n: int | None = 10) -> DataFrame:
    """Best mean weighted rating among products with more than five ratings."""
    return reports.cold_start_items(model_frame_tables(spark, data_dir)["model_frame"], n)


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five users with the most ratings."""
    return reports.most_active_users(model_frame_tables(spark, data_dir)["model_frame"])


def seasonal_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which calendar months each product is reviewed more or less than the site as a whole."""
    return stats.seasonal_patterns(cleaned(spark, data_dir))


def also_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the ten products most often reviewed by the same users."""
    return related.also_reviewed(model_frame_tables(spark, data_dir)["model_frame"])


def rating_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date since which each product is rated differently than before."""
    return stats.rating_shifts(cleaned(spark, data_dir))
