"""A/B tests: who is in which arm, who took up what they saw, and whether the arms differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Standard deviations on either side of the lift that hold it with 95% confidence.
CONFIDENCE = 1.96


def assign_arms(users: DataFrame, test: str) -> DataFrame:
    """Add ``arm``: half of the users are 'control', the others 'treatment'.

    The arm follows from the names of test and user, so it is the same on every
    run, and the arms of different tests are independent.
    """
    digit = F.substring(F.md5(F.concat(F.lit(f"{test}|"), F.col("reviewerID"))), 1, 1)
    return users.withColumn("arm", F.when(digit < "8", "control").otherwise("treatment"))


def with_conversions(assigned: DataFrame, shown: DataFrame, taken: DataFrame) -> DataFrame:
    """Add ``converted``: whether the user took a product that their arm was shown.

    ``assigned`` has one row per user with its ``arm``, ``shown`` the products
    (``asin``) of each arm, ``taken`` a user and a product per row.
    """
    hits = taken.join(assigned.select("reviewerID", "arm"), "reviewerID").join(shown, ["arm", "asin"], "left_semi")
    converted = hits.select("reviewerID", F.lit(True).alias("converted")).distinct()
    return assigned.join(converted, "reviewerID", "left").fillna(False, ["converted"])


def compare_arms(users: DataFrame) -> DataFrame:
    """One row per arm: users, conversions and their rate; for the treatment also its lift.

    ``ci_low`` and ``ci_high`` bound the lift with 95% confidence, and ``z`` is the
    statistic of the pooled two-proportion test.  A figure that would need a
    division by zero, as in an arm without users, is NULL.
    """
    counts = []
    for arm in ("control", "treatment"):
        inside = F.col("arm") == arm
        counts += [F.count_if(inside).alias(f"{arm}_users"),
                   F.count_if(inside & F.col("converted")).alias(f"{arm}_converted")]
    totals = users.agg(*counts)
    for arm in ("control", "treatment"):
        rate = F.try_divide(F.col(f"{arm}_converted").cast("double"), F.col(f"{arm}_users").cast("double"))
        totals = totals.withColumn(f"{arm}_rate", rate).withColumn(
            f"{arm}_variance", F.try_divide(rate * (1 - rate), F.col(f"{arm}_users")))
    all_users = F.col("control_users") + F.col("treatment_users")
    pooled = F.try_divide((F.col("control_converted") + F.col("treatment_converted")).cast("double"), all_users)
    per_user = F.try_divide(F.lit(1.0), "control_users") + F.try_divide(F.lit(1.0), "treatment_users")
    lift = F.col("treatment_rate") - F.col("control_rate")
    margin = CONFIDENCE * F.sqrt(F.col("control_variance") + F.col("treatment_variance"))
    figures = {"lift": lift, "ci_low": lift - margin, "ci_high": lift + margin,
               "z": F.try_divide(lift, F.sqrt(pooled * (1 - pooled) * per_user))}
    rows = [
        F.struct(F.lit(arm).alias("arm"), *[F.col(f"{arm}_{c}").alias(c) for c in ("users", "converted", "rate")],
                 *[(value if arm == "treatment" else F.lit(None).cast("double")).alias(name)
                   for name, value in figures.items()])
        for arm in ("control", "treatment")
    ]
    return totals.select(F.inline(F.array(*rows)))
