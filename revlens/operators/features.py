"""The model frame: per-item and per-user statistics, z-score, engagement and dense ids.

Plan shape: two aggregations of the cleaned rows (by product, by user), two
dictionary builds over those small per-key tables, and two joins of the
per-key tables back onto the review rows.  Statistics and dictionary of one
key side are joined at key level first, so the review rows meet each side
once.  Adaptive execution turns a join into a broadcast only when the
measured per-key table is small, and splits a skewed product partition
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.features import engagement_score, split_fraction, split_label, zscore
from revlens.operators.ranking import dense_index

MODEL_FRAME_COLUMNS = [
    "userId",
    "itemId",
    "rating",
    "weighted_rating",
    "sentiment_score",
    "engagement_score",
    "user_zscore",
    "review_count",
    "user_review_count",
    "reviewerID",
    "asin",
]

SPLIT_SEED = 42


MODELLING_COLUMNS = [
    "reviewerID", "asin", "rating", "weighted_rating", "sentiment_score", "review_length", "recency",
]


def modelling_rows(clean: DataFrame) -> DataFrame:
    """The columns of cleaned reviews that statistics and the model frame read (no text).

    Storing this slim table once lets the per-key statistics, the
    dictionaries and the model frame read it instead of re-reading the
    review text for each of them.
    """
    return clean.select(*MODELLING_COLUMNS)


def _modelable() -> F.Column:
    return F.col("reviewerID").isNotNull() & F.col("asin").isNotNull() & F.col("rating").isNotNull()


def user_key_table(clean: DataFrame) -> DataFrame:
    """Per user: statistics over all cleaned rows and the rows usable for training."""
    return clean.where(F.col("reviewerID").isNotNull()).groupBy("reviewerID").agg(
        F.count("rating").alias("user_review_count"),
        F.avg("rating").alias("user_avg_rating"),
        F.stddev_samp("rating").alias("user_rating_stddev"),
        F.count_if(_modelable()).alias("review_rows"),
    )


def item_key_table(clean: DataFrame) -> DataFrame:
    """Per product: statistics over all cleaned rows and the rows usable for training."""
    return clean.where(F.col("asin").isNotNull()).groupBy("asin").agg(
        F.count("rating").alias("review_count"),
        F.avg("rating").alias("item_avg_rating"),
        F.count_if(_modelable()).alias("review_rows"),
    )


def index_users(clean: DataFrame) -> DataFrame:
    """User dictionary ``(reviewerID, user_id, review_rows)``: most active first, ties by key."""
    keys = user_key_table(clean).where(F.col("review_rows") > 0).select("reviewerID", "review_rows")
    return dense_index(keys, "reviewerID", "review_rows", "user_id")


def index_items(clean: DataFrame) -> DataFrame:
    """Product dictionary ``(asin, item_id, review_rows)``: most reviewed first, ties by key."""
    keys = item_key_table(clean).where(F.col("review_rows") > 0).select("asin", "review_rows")
    return dense_index(keys, "asin", "review_rows", "item_id")


def review_features(
    clean: DataFrame,
    user_dict: DataFrame | None = None,
    item_dict: DataFrame | None = None,
) -> DataFrame:
    """Build the model frame from cleaned reviews.

    Statistics are taken over all cleaned rows; rows without user, product or
    rating are then dropped, and the remaining rows get dense ``userId`` and
    ``itemId`` from the dictionaries (built here when not given).
    """
    users = user_key_table(clean)
    items = item_key_table(clean)
    if user_dict is None:
        user_dict = dense_index(
            users.where(F.col("review_rows") > 0).select("reviewerID", "review_rows"),
            "reviewerID", "review_rows", "user_id",
        )
    if item_dict is None:
        item_dict = dense_index(
            items.where(F.col("review_rows") > 0).select("asin", "review_rows"),
            "asin", "review_rows", "item_id",
        )
    user_side = users.join(user_dict.select("reviewerID", "user_id"), "reviewerID")
    item_side = items.join(item_dict.select("asin", "item_id"), "asin")
    rows = clean.where(_modelable()).select(
        "reviewerID", "asin", "rating", "weighted_rating", "sentiment_score",
        "review_length", "recency",
    )
    joined = rows.join(item_side, "asin").join(user_side, "reviewerID")
    return joined.select(
        F.col("user_id").alias("userId"),
        F.col("item_id").alias("itemId"),
        "rating",
        "weighted_rating",
        F.coalesce("sentiment_score", F.lit(0.0)).alias("sentiment_score"),
        engagement_score().alias("engagement_score"),
        zscore("rating", "user_avg_rating", "user_rating_stddev").alias("user_zscore"),
        "review_count",
        "user_review_count",
        "reviewerID",
        "asin",
    )


def split_dataset(
    model_frame: DataFrame, seed: int = SPLIT_SEED, train: float = 0.7, validation: float = 0.15
) -> DataFrame:
    """Label every model-frame row 'train', 'validation' or 'test' from a hash of its pair."""
    fraction = split_fraction(seed, "reviewerID", "asin")
    return model_frame.withColumn("split", split_label(fraction, train, validation))


def _before_each_day(reviews: DataFrame, key: str, prefix: str) -> DataFrame:
    """Per key and day with reviews: rating statistics and last day of the days before."""
    rating = F.col("rating")
    days = reviews.groupBy(key, "review_date").agg(
        F.count(rating).alias("n"), F.sum(rating).alias("total"), F.sum(rating * rating).alias("squares")
    )
    earlier = Window.partitionBy(key).orderBy("review_date").rowsBetween(Window.unboundedPreceding, -1)
    n, total, squares = (F.sum(c).over(earlier) for c in ("n", "total", "squares"))
    known = days.select(key, "review_date", F.coalesce(n, F.lit(0)).alias("n"), total.alias("total"),
                        squares.alias("squares"), F.max("review_date").over(earlier).alias(f"{prefix}_last"))
    spread = F.greatest(F.col("squares") - F.col("total") * F.col("total") / F.col("n"), F.lit(0.0))
    return known.select(
        key, "review_date", F.col("n").alias(f"{prefix}_count"),
        F.try_divide("total", "n").alias(f"{prefix}_avg"),
        F.when(F.col("n") > 1, F.sqrt(spread / (F.col("n") - 1))).otherwise(0.0).alias(f"{prefix}_stddev"),
        f"{prefix}_last",
    )


def point_in_time_features(clean: DataFrame) -> DataFrame:
    """Each review with the rating statistics of its product and its user before its day.

    Reviews of one day never count for each other, so a model trained on these
    features sees nothing from the future.  Rows without user, rating or date
    are left out.  Running sums go over one row per key and day, so a product
    with very many reviews needs no large window.
    """
    rows = clean.select("reviewerID", "asin", "review_date", "rating", "weighted_rating").dropna(
        subset=["reviewerID", "asin", "rating", "review_date"])
    items, users = _before_each_day(rows, "asin", "item"), _before_each_day(rows, "reviewerID", "user")
    joined = rows.join(items, ["asin", "review_date"]).join(users, ["reviewerID", "review_date"])
    return joined.select(
        *rows.columns, "item_count", "item_avg", "item_stddev", "user_count", "user_avg", "user_stddev",
        F.datediff("review_date", "user_last").alias("days_since_last"),
    )
