"""Ranked product and user reports.

Every ordering ends with the entity key so that ties rank the same way on
every run and partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.ranking import top_n
from revlens.operators.stats import item_stats

REPORT_COLUMNS = ["rank", "asin", "review_count", "avg_rating"]

# Weighted ratings are ratings times 1.2 or 0.8; as decimals their means are
# exact, so equal means rank as ties instead of by floating-point noise.
EXACT_RATING = "decimal(20,6)"


def _product_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy("asin").agg(
        F.count("rating").alias("review_count"), F.avg("rating").alias("avg_rating")
    )


def most_reviewed_items(clean: DataFrame, n: int | None = 10, min_count: int = 5) -> DataFrame:
    """Products with more than ``min_count`` ratings, most rated first (``n=None``: all)."""
    counts = _product_counts(clean).where(F.col("review_count") > min_count)
    order = [F.col("review_count").desc(), F.col("asin").asc()]
    return top_n(counts, order, n).select(*REPORT_COLUMNS)


def top_rated_items(clean: DataFrame, n: int | None = 10, min_count: int = 10) -> DataFrame:
    """Products with more than ``min_count`` ratings by mean rating, then count, both descending."""
    counts = _product_counts(clean).where(F.col("review_count") > min_count)
    order = [F.col("avg_rating").desc(), F.col("review_count").desc(), F.col("asin").asc()]
    return top_n(counts, order, n).select(*REPORT_COLUMNS)


def top_n_items(
    clean: DataFrame, n: int | None = 10, sort_col: str = "review_count", ascending: bool = False
) -> DataFrame:
    """First ``n`` rows of the product statistics by any column and direction, NULLs last."""
    ranked = top_n_report(item_stats(clean), n, sort_col, ascending, "asin")
    return ranked.select("rank", "asin", "review_count", "avg_rating", "rating_stddev")


def top_n_report(
    df: DataFrame, n: int | None, sort_col: str, ascending: bool = False, tie_key: str | None = None
) -> DataFrame:
    """First ``n`` rows of any frame by ``sort_col`` in either direction, NULLs last, with a rank.

    ``tie_key`` (a unique column) makes the ranking repeatable when sort
    values tie.
    """
    c = F.col(sort_col)
    order = [c.asc_nulls_last() if ascending else c.desc_nulls_last()]
    if tie_key:
        order.append(F.col(tie_key).asc())
    return top_n(df, order, n)


def cold_start_items(model_frame: DataFrame, n: int | None = 10, min_count: int = 5) -> DataFrame:
    """Best mean weighted rating among products with more than ``min_count`` ratings.

    The list shown to users without history.  Ranking uses the exact decimal
    mean, so products with equal means are ordered by ``item_id``.
    """
    per_item = model_frame.groupBy(F.col("itemId").alias("item_id"), "asin").agg(
        F.avg("weighted_rating").alias("avg_rating"),
        F.count("rating").alias("count"),
        F.avg(F.col("weighted_rating").cast(EXACT_RATING)).alias("_exact_avg"),
    )
    kept = per_item.where(F.col("count") > min_count)
    ranked = top_n(kept, [F.col("_exact_avg").desc(), F.col("item_id").asc()], n)
    return ranked.select("rank", "item_id", "asin", "avg_rating", "count")


def most_active_users(model_frame: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` users with the most ratings, ties by key."""
    per_user = model_frame.groupBy("reviewerID", F.col("userId").alias("user_id")).agg(
        F.count("rating").alias("review_count")
    )
    ranked = top_n(per_user, [F.col("review_count").desc(), F.col("reviewerID").asc()], n)
    return ranked.select("rank", "reviewerID", "user_id", "review_count")
