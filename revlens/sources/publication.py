"""Which stored version of a model or table is in use: a log of publications, of which the newest counts.

A publication appends one file with one row, so readers see either the version
before or the one after it, and every earlier version can be published again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version bigint, path string"


def _log(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(store)


def publish(spark: SparkSession, store: str, path: str) -> None:
    """Make what is stored at ``path`` the published version of ``store``; the first call creates the store."""
    spark.createDataFrame([], LOG_SCHEMA).write.mode("ignore").parquet(store)
    newest = _log(spark, store).agg(F.coalesce(F.max("version"), F.lit(0)).alias("version"))
    row = newest.select((F.col("version") + 1).alias("version"), F.lit(path).alias("path"))
    row.coalesce(1).write.mode("append").parquet(store)


def published_path(spark: SparkSession, store: str) -> str:
    """Path of the version published last."""
    path = _log(spark, store).agg(F.max_by("path", "version").alias("path")).first()["path"]
    if path is None:
        raise LookupError(f"nothing is published in {store}")
    return path
