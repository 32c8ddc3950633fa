"""Text jobs over the reviews of a data folder.

Per-review measures keep one output row per input row, repeated rows
included, with ``reviewerID``, ``asin`` and ``unixReviewTime`` copied so a
result can be traced back to its review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import text as tx
from revlens.operators import text as ops
from revlens.plans.prepare import cleaned, raw_reviews
from revlens.sources.readers import read_lexicon, table_path

ID_COLUMNS = ["reviewerID", "asin", "unixReviewTime"]


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_reviews(spark, data_dir).select(*ID_COLUMNS, "reviewText")


def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lexicon(spark, table_path(data_dir, "opinion_lexicon"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character length and white-space piece count of each review."""
    t = F.col("reviewText")
    return _docs(spark, data_dir).select(
        *ID_COLUMNS, tx.text_length(t).alias("text_length"), tx.word_count(t).alias("word_count")
    )


def avg_word_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean length of the Unicode words of each review."""
    return _docs(spark, data_dir).select(
        *ID_COLUMNS, tx.avg_word_length(F.col("reviewText")).alias("avg_word_length")
    )


def sentence_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces between sentence marks of each review."""
    return _docs(spark, data_dir).select(
        *ID_COLUMNS, tx.sentence_count(F.col("reviewText")).alias("sentence_count")
    )


def punctuation_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentence marks per word of each review."""
    return _docs(spark, data_dir).select(
        *ID_COLUMNS, tx.punctuation_ratio(F.col("reviewText")).alias("punctuation_ratio")
    )


def readability_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flesch-Kincaid grade of each review."""
    return _docs(spark, data_dir).select(
        *ID_COLUMNS, tx.readability_grade(F.col("reviewText")).alias("readability_grade")
    )


def substring_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Built-in-word substring sentiment of each review."""
    return _docs(spark, data_dir).select(
        *ID_COLUMNS, "reviewText", tx.substring_sentiment(F.col("reviewText")).alias("sentiment_score")
    )


def lexicon_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct positive and negative lexicon words of each review."""
    return ops.with_lexicon_counts(_docs(spark, data_dir), _lexicon(spark, data_dir)).select(
        *ID_COLUMNS, "reviewText", "pos_count", "neg_count"
    )


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon sentiment score of each review."""
    scored = ops.with_lexicon_sentiment(_docs(spark, data_dir), _lexicon(spark, data_dir))
    return scored.select(*ID_COLUMNS, "pos_count", "neg_count", "lexicon_sentiment")


def sentiment_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive, negative or neutral label of each review from its lexicon score."""
    scored = ops.with_lexicon_sentiment(_docs(spark, data_dir), _lexicon(spark, data_dir))
    return scored.select(*ID_COLUMNS, "lexicon_sentiment", "sentiment_category")


def rating_sentiment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews per (star rating, lexicon sentiment category)."""
    clean = cleaned(spark, data_dir).select("rating", "reviewText")
    labelled = ops.with_lexicon_sentiment(clean, _lexicon(spark, data_dir))
    return labelled.groupBy("rating", "sentiment_category").agg(F.count(F.lit(1)).alias("row_count"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased word tokens of each review."""
    return ops.with_tokens(_docs(spark, data_dir)).select(*ID_COLUMNS, "tokens")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each review without English stop words."""
    return ops.with_terms(_docs(spark, data_dir)).select(*ID_COLUMNS, "terms")


def term_vocabulary(spark: SparkSession, data_dir: str,
                    vocab_size: int | None = ops.DEFAULT_VOCAB_SIZE) -> DataFrame:
    """The corpus vocabulary with index, total count and document frequency."""
    return ops.term_vocabulary(ops.with_terms(_docs(spark, data_dir)), "terms", vocab_size)


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary terms of each review with term frequency and TF-IDF weight."""
    scored, _ = ops.corpus_term_stats(_docs(spark, data_dir))
    return scored.select(*ID_COLUMNS, ops.tfidf_terms().alias("terms"))


def keywords(spark: SparkSession, data_dir: str, n: int = ops.DEFAULT_KEYWORDS) -> DataFrame:
    """Top keywords of each review by raw term count."""
    scored, _ = ops.corpus_term_stats(_docs(spark, data_dir))
    return scored.select(*ID_COLUMNS, ops.keywords_by_count(n=n).alias("keywords"))


def keywords_by_tfidf(spark: SparkSession, data_dir: str, n: int = ops.DEFAULT_KEYWORDS) -> DataFrame:
    """Top keywords of each review by TF-IDF weight."""
    scored, _ = ops.corpus_term_stats(_docs(spark, data_dir))
    return scored.select(*ID_COLUMNS, ops.keywords_by_tfidf(n=n).alias("keywords"))


def item_top_terms(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten most frequent review terms of each product."""
    return ops.item_top_terms(cleaned(spark, data_dir), n)


def praise_and_complaints(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per product, the terms of satisfied buyers and those of the others."""
    return ops.praise_and_complaints(cleaned(spark, data_dir), n)


def text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text measure of each review in one row."""
    docs = _docs(spark, data_dir)
    scored, _ = ops.corpus_term_stats(docs, tokens_col="_tokens")
    scored = ops.with_lexicon_sentiment(scored, _lexicon(spark, data_dir), tokens_col="_tokens")
    scored = ops.with_text_measures(scored.withColumn("keywords", ops.keywords_by_count()))
    return scored.select(
        *ID_COLUMNS, "reviewText", "pos_count", "neg_count", "lexicon_sentiment",
        "sentiment_category", "keywords", "text_length", "word_count", "avg_word_length",
        "sentence_count", "punctuation_ratio", "readability_grade",
    )
