"""Projection, cleaning and quarantine of raw review records."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.features import utc_date, verified_weight
from revlens.functions.text import substring_sentiment

DEFAULT_AS_OF = "2018-10-01"
MIN_TEXT_LENGTH = 5

PROJECTED_COLUMNS = [
    "reviewerID",
    "asin",
    "rating",
    "reviewText",
    "summary",
    "unixReviewTime",
    "verified",
]


def project_reviews(raw: DataFrame) -> DataFrame:
    """Keep the seven fields the jobs use; ``overall`` becomes ``rating`` (double).

    Text is neither trimmed nor re-cased, and repeated rows stay.
    """
    return raw.select(
        F.col("reviewerID").cast("string").alias("reviewerID"),
        F.col("asin").cast("string").alias("asin"),
        F.col("overall").try_cast("double").alias("rating"),
        F.col("reviewText").cast("string").alias("reviewText"),
        F.col("summary").cast("string").alias("summary"),
        F.col("unixReviewTime").try_cast("bigint").alias("unixReviewTime"),
        F.col("verified").try_cast("boolean").alias("verified"),
    )


def _as_of_date(as_of) -> F.Column:
    if isinstance(as_of, (_dt.date, _dt.datetime)):
        as_of = as_of.strftime("%Y-%m-%d")
    return F.to_date(F.lit(as_of))


def keep_text(df: DataFrame, min_length: int = MIN_TEXT_LENGTH) -> DataFrame:
    """Rows whose text is not NULL and longer than ``min_length`` code points (untrimmed)."""
    return df.where(F.col("reviewText").isNotNull() & (F.length("reviewText") > min_length))


def enrich_reviews(projected: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Add date, recency, verification weight, weighted rating, length and sentiment."""
    review_date = utc_date("unixReviewTime")
    weight = verified_weight("verified")
    return projected.select(
        *PROJECTED_COLUMNS,
        review_date.alias("review_date"),
        F.datediff(_as_of_date(as_of), review_date).alias("recency"),
        weight.alias("verified_weight"),
        (F.col("rating") * weight).alias("weighted_rating"),
        F.length("reviewText").alias("review_length"),
        substring_sentiment("reviewText").alias("sentiment_score"),
    )


def clean_reviews(raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cleaned review rows: project, drop missing or short text, add derived columns.

    ``recency`` counts days from the review date to ``as_of``; it is fixed by
    the caller so that results do not change with the day a job runs.
    """
    return enrich_reviews(keep_text(project_reviews(raw)), as_of)


def quarantine_reason(min_length: int = MIN_TEXT_LENGTH) -> F.Column:
    """First problem of a projected row that cleaning or training would drop, else NULL."""
    text = F.col("reviewText")
    return (
        F.when(text.isNull(), "no_text")
        .when(F.length(text) <= min_length, "short_text")
        .when(F.col("reviewerID").isNull(), "no_user")
        .when(F.col("rating").isNull(), "no_rating")
    )


def quarantine_reviews(raw: DataFrame) -> DataFrame:
    """Raw rows that would be dropped, with the first reason that applies.

    Reasons, in order: ``no_text``, ``short_text``, ``no_user``, ``no_rating``.
    """
    projected = project_reviews(raw)
    return projected.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())


CURRENT_FIELDS = ["review_date", "rating", "weighted_rating", "reviewText"]


def merge_reviews(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """One current review per user and product of both tables, with its ``change``.

    The current review has the latest date, then the highest rating, then the
    highest weighted rating, then the greatest text; missing values come last.
    So neither the order of deliveries nor a repeated one matters.  ``change``
    is 'new' for a pair that was not stored, 'replaced' where the delivery
    holds a later review, else 'kept'.  Rows without a user are left out.
    """
    review = F.struct(*CURRENT_FIELDS).alias("review")
    rows = stored.select("reviewerID", "asin", review, F.lit(True).alias("was_stored")).unionByName(
        delivery.select("reviewerID", "asin", review, F.lit(False).alias("was_stored")))
    merged = rows.where("reviewerID IS NOT NULL").groupBy("reviewerID", "asin").agg(
        F.max("review").alias("review"), F.max(F.when(F.col("was_stored"), F.col("review"))).alias("before"))
    change = (
        F.when(F.col("before").isNull(), "new")
        .when(F.col("review").eqNullSafe(F.col("before")), "kept")
        .otherwise("replaced")
    )
    return merged.select("reviewerID", "asin", "review.*", change.alias("change"))
