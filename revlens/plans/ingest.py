"""Load reviews delivered as JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import cleaning
from revlens.plans.prepare import cleaned
from revlens.sources.publication import publish, published_path
from revlens.sources.schemas import REVIEW_FIELDS_SCHEMA
from revlens.sources.storage import new_run_dir, write_and_reload

CORRUPT = "_corrupt"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines of ``value`` against the declared review fields: ``(value, malformed, row)``.

    A line is malformed if it holds no JSON object or a field of another type.
    Missing fields and JSON nulls are NULL, unknown fields are ignored.
    """
    schema = REVIEW_FIELDS_SCHEMA.simpleString()[:-1] + f",{CORRUPT}:string>"
    row = F.from_json("value", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    parsed = lines.select("value", row.alias("row"))
    malformed = F.col("row").isNull() | F.col(f"row.{CORRUPT}").isNotNull()
    return parsed.select("value", malformed.alias("malformed"), "row")


def ingest_json(spark: SparkSession, path: str, as_of=cleaning.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Clean the reviews of JSON lines under ``path``; set malformed lines aside unchanged.

    Stores and returns the ``reviews`` table of cleaned rows and the
    ``quarantine`` table, which holds each malformed line as ``value``.
    """
    base = new_run_dir(spark, "ingest_json")
    # Only a line feed ends a line, so a stray carriage return stays with its line.
    parsed = parse_lines(spark.read.text(path, lineSep="\n"))
    aside = write_and_reload(parsed.where("malformed").select("value"), f"{base}/quarantine")
    raw = parsed.where("NOT malformed").select(*[f"row.{name}" for name in REVIEW_FIELDS_SCHEMA.names])
    reviews = write_and_reload(cleaning.clean_reviews(raw, as_of), f"{base}/reviews")
    return {"reviews": reviews, "quarantine": aside}


def merge_delivery(spark: SparkSession, store: str, delivery: DataFrame) -> DataFrame:
    """Merge cleaned reviews into the table published in ``store``; return it with each pair's ``change``.

    The merged table is written beside the old one and published when it is
    complete, so a run that fails leaves the old table in use.
    """
    stored = spark.read.parquet(published_path(spark, store))
    path = new_run_dir(spark, "reviews")
    merged = write_and_reload(cleaning.merge_reviews(stored, delivery), path)
    publish(spark, store, path)
    return merged


def merge_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the reviews before 2018, then merge a delivery of those since 2017; undated ones are in both."""
    store = new_run_dir(spark, "published_reviews")
    clean = cleaned(spark, data_dir).select("reviewerID", "asin", *cleaning.CURRENT_FIELDS)
    undated = F.col("review_date").isNull()
    first = clean.where(undated | (F.col("review_date") < "2018-01-01"))
    path = new_run_dir(spark, "reviews")
    write_and_reload(cleaning.merge_reviews(first.limit(0), first), path)
    publish(spark, store, path)
    return merge_delivery(spark, store, clean.where(undated | (F.col("review_date") >= "2017-01-01")))
