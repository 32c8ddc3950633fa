"""From raw documents to packed training windows.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
stored as Parquet before the next stage reads it.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import language, neardup, packing, pii, quality
from revlens.sources.storage import new_run_dir, write_and_reload

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no known language; ``lang`` becomes the language found."""
    model = language.fit_languages(docs)
    found = language.identify_languages(
        docs.select(*COLUMNS), model, F.col("text"), host=F.col("source"), declared=F.col("lang")
    )
    kept = found.where(F.col("language") != language.UNKNOWN)
    return kept.select("row.doc_id", "row.text", F.col("language").alias("lang"), "row.source", "row.n_chars")


def _with_key(docs: DataFrame) -> DataFrame:
    """The columns of documents and a key of the row's content, since ids may be missing or repeated."""
    return docs.select(*COLUMNS, F.xxhash64(*COLUMNS, *(F.isnull(c) for c in COLUMNS)).alias("key"))


def _by_key(keyed: DataFrame) -> DataFrame:
    """The rows with their key in place of the id, for operators that give a verdict per id."""
    return keyed.withColumn("doc_id", F.col("key")).drop("key")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    keyed = _with_key(docs)
    kept = quality.quality_verdicts(_by_key(keyed)).where("kept").select(F.col("doc_id").alias("key"))
    return keyed.join(kept, "key", "left_semi").select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; missing ids come last."""
    keyed = _with_key(docs)
    groups = neardup.near_duplicates(_by_key(keyed)).select(F.col("doc_id").alias("key"), "component_id")
    order = F.struct(F.isnull("doc_id"), "doc_id", "key")
    first = groups.distinct().join(keyed.select("key", "doc_id"), "key").groupBy("component_id")
    kept = first.agg(F.min_by("key", order).alias("key")).select("key")
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select(*COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by placeholders."""
    masked = docs.select(*COLUMNS).withColumn("text", pii.mask_personal_data(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training windows."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_personal_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    run_dir = new_run_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, data_dir), f"{run_dir}/{name}")
    return docs
