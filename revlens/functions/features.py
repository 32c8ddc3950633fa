"""Column expressions for review features and the deterministic split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of a verified and of an unverified (or unknown) purchase.
VERIFIED_WEIGHT = 1.2
UNVERIFIED_WEIGHT = 0.8
SECONDS_PER_DAY = 86400


def utc_date(epoch_seconds) -> Column:
    """Calendar date in UTC of an epoch-seconds column, independent of the session time zone.

    A value whose day number does not fit a date gives NULL instead of failing the job.
    """
    c = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return F.date_from_unix_date(F.floor(c / SECONDS_PER_DAY).try_cast("int"))


def verified_weight(verified="verified") -> Column:
    """1.2 for a verified purchase, 0.8 for unverified or unknown."""
    v = F.col(verified) if isinstance(verified, str) else verified
    return F.when(v, F.lit(VERIFIED_WEIGHT)).otherwise(F.lit(UNVERIFIED_WEIGHT))


def engagement_score(review_length="review_length", user_review_count="user_review_count",
                     recency="recency") -> Column:
    """0.3*length/100 + 0.3*user reviews/10 + 0.4*(1 - recency/365), unclipped; 0.5 if a part is NULL."""
    score = (
        F.col(review_length) / 100 * 0.3
        + F.col(user_review_count) / 10 * 0.3
        + (1 - F.col(recency) / 365) * 0.4
    )
    return F.coalesce(score, F.lit(0.5))


def zscore(value="rating", mean="user_avg_rating", stddev="user_rating_stddev") -> Column:
    """(value - mean) / stddev, dividing by 1 when the deviation is NULL or 0."""
    sd = F.col(stddev)
    divisor = F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd)
    return (F.col(value) - F.col(mean)) / divisor


def split_fraction(seed: int, *keys: str) -> Column:
    """Uniform number in [0, 1) from the MD5 of ``"<seed>|key1|key2"``.

    The first 8 hexadecimal digits are read as an unsigned 32-bit number.  It
    depends only on the keys, so all rows of one pair fall on the same side and
    the split does not change with row order or partitioning.
    """
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), *[F.col(k) for k in keys]))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return head / F.lit(4294967296.0)


def split_label(fraction: Column, train: float = 0.7, validation: float = 0.15) -> Column:
    """'train' below ``train``, 'validation' below ``train + validation``, else 'test'."""
    return (
        F.when(fraction < train, "train")
        .when(fraction < train + validation, "validation")
        .otherwise("test")
    )
