"""Aggregates over cleaned reviews and the model frame.

Every grouping here is a hash aggregate with a partial (map-side) step, so a
product or user holding a large share of the rows is first reduced inside each
task and never reaches one reducer as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTOGRAM_BINS = 50


def _stddev0(c: str) -> F.Column:
    return F.coalesce(F.stddev_samp(c), F.lit(0.0))


def item_stats(clean: DataFrame) -> DataFrame:
    """Per product: count of non-NULL ratings, their mean and sample deviation (0 if undefined)."""
    return clean.groupBy("asin").agg(
        F.count("rating").alias("review_count"),
        F.avg("rating").alias("avg_rating"),
        _stddev0("rating").alias("rating_stddev"),
    )


def user_stats(clean: DataFrame) -> DataFrame:
    """Per user (NULL users form one group): rating count, mean and sample deviation."""
    return clean.groupBy("reviewerID").agg(
        F.count("rating").alias("user_review_count"),
        F.avg("rating").alias("user_avg_rating"),
        _stddev0("rating").alias("user_rating_stddev"),
    )


def rating_distribution(clean: DataFrame) -> DataFrame:
    """Rows per rating value, NULL being its own value."""
    return clean.groupBy("rating").agg(F.count(F.lit(1)).alias("row_count"))


def item_rating_distribution(clean: DataFrame) -> DataFrame:
    """Rows per (product, rating value)."""
    return clean.groupBy("asin", "rating").agg(F.count(F.lit(1)).alias("row_count"))


def monthly_trends(clean: DataFrame) -> DataFrame:
    """Mean rating and rating count per calendar month of the review date.

    Rows without a date form one group with NULL year, month and month start.
    Months without rows are absent.
    """
    month_start = F.trunc("review_date", "month")
    grouped = clean.groupBy(month_start.alias("month_start")).agg(
        F.avg("rating").alias("avg_rating"),
        F.count("rating").alias("review_count"),
    )
    return grouped.select(
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        "month_start",
        "avg_rating",
        "review_count",
    )


def monthly_sentiment_trends(clean: DataFrame) -> DataFrame:
    """Rows, mean rating and mean substring sentiment per calendar month."""
    month_start = F.trunc("review_date", "month")
    grouped = clean.groupBy(month_start.alias("month_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("rating").alias("avg_rating"),
        F.avg("sentiment_score").alias("avg_sentiment"),
    )
    return grouped.select(
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        "rows",
        "avg_rating",
        "avg_sentiment",
    )


def rating_by_verified(clean: DataFrame) -> DataFrame:
    """Mean rating and rows per verification status; NULL status is its own group."""
    return clean.groupBy("verified").agg(
        F.avg("rating").alias("avg_rating"),
        F.count(F.lit(1)).alias("row_count"),
    )


def item_sentiment_summary(clean: DataFrame) -> DataFrame:
    """Per product: rows, mean rating, mean sentiment, positive and negative rows."""
    s = F.col("sentiment_score")
    return clean.groupBy("asin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("rating").alias("avg_rating"),
        F.avg(s).alias("avg_sentiment"),
        F.count_if(s > 0).alias("positive_rows"),
        F.count_if(s < 0).alias("negative_rows"),
    )


def length_histogram(clean: DataFrame, bins: int = HISTOGRAM_BINS, col: str = "review_length") -> DataFrame:
    """Equal-width histogram of ``col`` between its minimum and maximum.

    Bin ``b`` holds values in ``[lo + b*w, lo + (b+1)*w)``; the last bin also
    holds the maximum.  A constant column is spread over ``lo - 0.5`` to
    ``hi + 0.5``.  Empty bins are kept; an empty input gives no rows.  The
    bounds are one aggregated row, joined to every row as a broadcast of
    exactly one row; bins are computed with integer arithmetic, so a value on
    a bin edge always falls in the upper bin.
    """
    spark = clean.sparkSession
    bounds = clean.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi")).where(
        F.col("_lo").isNotNull()
    )
    constant = F.col("_hi") == F.col("_lo")
    exact_bin = F.expr(f"((CAST({col} AS BIGINT) - _lo) * {bins}) div (_hi - _lo)")
    bin_of = F.when(constant, F.lit(bins // 2)).otherwise(F.least(exact_bin, F.lit(bins - 1)))
    counts = (
        clean.select(col)
        .where(F.col(col).isNotNull())
        .crossJoin(F.broadcast(bounds))
        .groupBy(bin_of.cast("int").alias("bin"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    lo = F.when(constant, F.col("_lo") - 0.5).otherwise(F.col("_lo").cast("double"))
    hi = F.when(constant, F.col("_hi") + 0.5).otherwise(F.col("_hi").cast("double"))
    width = (hi - lo) / bins
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    frame = all_bins.crossJoin(F.broadcast(bounds)).select(
        "bin",
        (lo + F.col("bin") * width).alias("lower"),
        (lo + (F.col("bin") + 1) * width).alias("upper"),
    )
    return frame.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


def dataset_summary(model_frame: DataFrame) -> DataFrame:
    """Exact distinct users and products, rating rows and mean rating of the model frame."""
    return model_frame.agg(
        F.count_distinct("userId").alias("total_users"),
        F.count_distinct("itemId").alias("total_items"),
        F.count(F.lit(1)).alias("total_ratings"),
        F.avg("rating").alias("avg_rating"),
    )


def approx_dataset_summary(model_frame: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As :func:`dataset_summary` with HyperLogLog++ distinct counts (relative error ``rsd``).

    The sketch keeps a fixed-size state per partition, so no shuffle of the
    keys is needed at any scale.
    """
    return model_frame.agg(
        F.approx_count_distinct("userId", rsd).alias("approx_users"),
        F.approx_count_distinct("itemId", rsd).alias("approx_items"),
        F.count(F.lit(1)).alias("total_ratings"),
        F.avg("rating").alias("avg_rating"),
    )


def repeated_pairs(model_frame: DataFrame) -> DataFrame:
    """User-product pairs with two or more rows, with their rating spread."""
    grouped = model_frame.groupBy("reviewerID", "asin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("rating").alias("distinct_ratings"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    return grouped.where(F.col("rows") >= 2)


def seasonal_patterns(clean: DataFrame, min_ratings: int = 10) -> DataFrame:
    """Twelve months per product with more than ``min_ratings`` dated ratings, against the whole site.

    ``seasonal_index`` is the month's share of the product's ratings over the
    month's share of all ratings.  Reviews are counted once per product and
    month; everything after that reads those counts.
    """
    dated = clean.where(F.col("rating").isNotNull() & F.col("review_date").isNotNull())
    cells = dated.groupBy("asin", F.month("review_date").alias("month")).agg(
        F.count("rating").alias("n"), F.sum("rating").alias("total")
    )
    # One row of twelve site-wide counts.
    months = range(1, 13)
    site = cells.agg(F.array(*[F.sum(F.when(F.col("month") == m, F.col("n"))) for m in months]).alias("site"),
                     F.sum("n").alias("site_n"))
    held = F.map_from_entries(F.collect_list(F.struct("month", F.struct("n", "total").alias("cell"))))
    products = cells.groupBy("asin").agg(F.sum("n").alias("product_n"), held.alias("held"))
    grid = products.where(F.col("product_n") > min_ratings).crossJoin(F.broadcast(site)).withColumn(
        "month", F.explode(F.array(*[F.lit(m) for m in months]))
    )
    cell = F.try_element_at("held", F.col("month"))
    count = F.coalesce(cell["n"], F.lit(0))
    share = count / F.col("product_n")
    return grid.select(
        "asin", "month", count.cast("bigint").alias("review_count"), (cell["total"] / cell["n"]).alias("avg_rating"),
        (share / (F.get("site", F.col("month") - 1) / F.col("site_n"))).alias("seasonal_index"),
    )


MIN_PART_REVIEWS = 6


def rating_shifts(clean: DataFrame, least: int = MIN_PART_REVIEWS) -> DataFrame:
    """The date since which each product is rated most differently than before.

    ``explained`` is the share of the ratings' squared deviation that the split
    at that date accounts for; the earliest of equal dates counts.  Both parts
    need ``least`` dated ratings; products rated always alike have no row.
    Sums run over one row per product and day.
    """
    rating = F.col("rating")
    days = clean.where("rating IS NOT NULL AND review_date IS NOT NULL").groupBy("asin", "review_date").agg(
        F.count(rating).alias("n"), F.sum(rating).alias("total"), F.sum(rating * rating).alias("squares"),
        F.min(rating).alias("low"), F.max(rating).alias("high"))
    whole = Window.partitionBy("asin")
    earlier = whole.orderBy("review_date").rowsBetween(Window.unboundedPreceding, -1)
    splits = days.select(
        "asin", "review_date", F.sum("n").over(earlier).alias("rows_before"), F.sum("total").over(earlier).alias("sum_before"),
        F.sum("n").over(whole).alias("n"), F.sum("total").over(whole).alias("total"),
        F.sum("squares").over(whole).alias("squares"), (F.min("low").over(whole) < F.max("high").over(whole)).alias("varies"),
    ).withColumn("rows_after", F.col("n") - F.col("rows_before"))
    splits = splits.where((F.col("rows_before") >= least) & (F.col("rows_after") >= least) & F.col("varies"))
    means = splits.withColumn("avg_before", F.col("sum_before") / F.col("rows_before")).withColumn(
        "avg_after", (F.col("total") - F.col("sum_before")) / F.col("rows_after"))
    between = F.col("rows_before") * F.col("rows_after") / F.col("n") * (F.col("avg_before") - F.col("avg_after")) ** 2
    explained = F.round(between / (F.col("squares") - F.col("total") * F.col("total") / F.col("n")), 9)
    found = means.withColumn("explained", F.least(explained, F.lit(1.0)))
    best = found.groupBy("asin").agg(F.min(F.struct(
        (-F.col("explained")).alias("order"), F.col("review_date").alias("shift_date"),
        "rows_before", "rows_after", "avg_before", "avg_after", "explained")).alias("best"))
    return best.select("asin", *[f"best.{c}" for c in (
        "shift_date", "rows_before", "rows_after", "avg_before", "avg_after", "explained")])
