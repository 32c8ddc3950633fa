"""Batch readers for reviews, recommendation requests and the opinion lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.sources.schemas import (
    LEXICON_SCHEMA,
    REQUEST_SCHEMA,
    REVIEW_FIELDS_SCHEMA,
)

SCAN_PARTITIONS = "spark.revlens.scan.partitions"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_reviews(
    spark: SparkSession, path: str, fmt: str = "parquet", schema=REVIEW_FIELDS_SCHEMA
) -> DataFrame:
    """Read review records with a declared schema (Parquet or JSON lines).

    Only the columns of ``schema`` are read; with Parquet the others are never
    decoded.  JSON input is parsed against the same schema, so a record with a
    missing field yields NULL instead of a different inferred type.
    """
    return spark.read.schema(schema).format(fmt).load(path)


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan over the number of tasks named by ``spark.revlens.scan.partitions``.

    Unset, as it should be for inputs of many files or row groups, the scan
    stays as it is and adds no shuffle.  Set it for a file with one large row
    group, which a single task would otherwise read and process alone.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def read_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read recommendation requests with a declared schema."""
    return spark.read.schema(REQUEST_SCHEMA).format(fmt).load(path)


def read_lexicon(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read an opinion lexicon of ``(word, polarity)`` rows."""
    return spark.read.schema(LEXICON_SCHEMA).format(fmt).load(path)
