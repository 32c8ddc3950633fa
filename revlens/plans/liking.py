"""A text model of liking, measured against the two word lists."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.features import split_fraction, split_label
from revlens.operators import liking
from revlens.operators.features import SPLIT_SEED
from revlens.operators.text import with_lexicon_sentiment
from revlens.plans.prepare import cleaned
from revlens.sources.readers import read_lexicon, table_path
from revlens.sources.storage import new_run_dir, write_and_reload

METHODS = ["learned", "substring", "lexicon"]


def train_liking_model(clean: DataFrame, path: str) -> None:
    """Fit on the training rows of cleaned reviews and store the model at ``path``."""
    known = clean.dropna(subset=["reviewerID", "rating"])
    train = known.where(split_label(split_fraction(SPLIT_SEED, "reviewerID", "asin")) == "train")
    liked = (F.col("rating") >= liking.LIKED_RATING).cast("int").alias("liked")
    liking.fit_liking(train.select("reviewText", liked)).save(path)


def sentiment_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model, store its score of every cleaned review, and compare all methods on the test rows."""
    base = new_run_dir(spark, "sentiment_model")
    clean = cleaned(spark, data_dir)
    train_liking_model(clean, f"{base}/model")
    scored = liking.with_liking(
        with_lexicon_sentiment(clean, read_lexicon(spark, table_path(data_dir, "opinion_lexicon"))),
        PipelineModel.load(f"{base}/model"))
    stored = write_and_reload(
        scored.select("reviewerID", "asin", "rating", "learned", F.col("sentiment_score").alias("substring"),
                      F.col("lexicon_sentiment").alias("lexicon")), f"{base}/scores")
    known = stored.dropna(subset=["reviewerID", "rating"]).withColumn(
        "liked", (F.col("rating") >= liking.LIKED_RATING).cast("int"))
    test = known.where(split_label(split_fraction(SPLIT_SEED, "reviewerID", "asin")) == "test")
    return liking.score_quality(test, METHODS)
