"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from revlens.llm import (
    html_text,
    language,
    neardup,
    neighbours,
    packing,
    phrases,
    pii,
    quality,
    subwords,
    token_counts,
    toxicity,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document, to budget a training run."""
    docs = _table(spark, data_dir, "documents")
    counted = token_counts.count_pieces(F.col("text"), _tokenizer_file("byte_bpe_50k.json"))
    return docs.select("doc_id", counted.alias("counted")).select("doc_id", "counted.*")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = _table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", html_text.extract_main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, from its text, markup, address and host."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    model = language.fit_languages(_table(spark, data_dir, "documents"))
    host = F.regexp_extract("url", r"^[a-z]+://([^/:?#]+)", 1)
    found = language.identify_languages(
        pages,
        model,
        text=html_text.extract_main_text(F.col("html")),
        host=host,
        declared=F.nullif(F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([a-z]+)", 1), F.lit("")),
        suffix=F.regexp_extract(host, r"\.([a-z]+)$", 1),
    )
    return found.select("row.page_id", "row.url", "language", "probability")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    return quality.quality_verdicts(_table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return pii.personal_data_digest(_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from the fit."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, data_dir, "labels").where(~held_out)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth embedding."""
    return neighbours.nearest_neighbours(_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


def document_subwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document and whether they decode to its exact text."""
    model = _tokenizer_file("piece_bpe_32k.model")
    encoded = subwords.encode_documents(_table(spark, data_dir, "documents"), model)
    return encoded.select("doc_id", F.size("ids").cast(LongType()).alias("n_ids"), "ids", "exact")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 1024 tokens."""
    docs = _table(spark, data_dir, "documents")
    return packing.pack_documents(docs, _tokenizer_file("byte_bpe_50k.json"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return neardup.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4)


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best multi-word phrases of each language."""
    return phrases.find_collocations(_table(spark, data_dir, "documents"))
