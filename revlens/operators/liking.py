"""Learn from star ratings which texts express a liking, and compare ways to score texts."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.ranking import with_global_position

LIKED_RATING = 4.0
# Weights that the model holds, whatever the number of different words.
WORD_BUCKETS = 1 << 18


def fit_liking(reviews: DataFrame) -> PipelineModel:
    """Fit a logistic regression over the words of ``reviewText`` to ``liked`` (0 or 1)."""
    words = RegexTokenizer(inputCol="reviewText", outputCol="_words", pattern=r"[^\p{L}\p{N}']+")
    hashed = HashingTF(inputCol="_words", outputCol="_counts", numFeatures=WORD_BUCKETS, binary=True)
    curve = LogisticRegression(
        featuresCol="_counts", labelCol="liked", probabilityCol="_probability", rawPredictionCol="_raw",
        predictionCol="_liked", regParam=0.1, maxIter=50, standardization=False)
    return Pipeline(stages=[words, hashed, curve]).fit(reviews.select("reviewText", "liked"))


def with_liking(reviews: DataFrame, model: PipelineModel, out_col: str = "learned") -> DataFrame:
    """Add the model's probability that the text comes with a liking."""
    scored = model.transform(reviews)
    return scored.select(*reviews.columns, vector_to_array("_probability")[1].alias(out_col))


def score_quality(reviews: DataFrame, methods: list[str]) -> DataFrame:
    """``(method, test_rows, liked_rows, auc)`` of several score columns against ``liked``.

    ``auc`` is the share of all pairs of a liked and another review in which the
    liked one scores higher; equal scores count half.  It follows from positions
    in the order of scores, so no pairs are built.  Without such pairs it is NULL.
    """
    scores = F.explode(F.create_map(*[c for m in methods for c in (F.lit(m), F.col(m))])).alias("method", "score")
    # Equal scores are spread by a hash, so that a frequent score does not fill one task.
    spread = F.xxhash64("reviewerID", "asin").alias("spread")
    placed = with_global_position(
        reviews.select("liked", spread, scores), [F.asc("method"), F.asc("score"), F.asc("spread")], "position")
    groups = placed.groupBy("method", "score").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("liked").cast("long")).alias("liked"),
        F.min("position").alias("first"), F.avg("position").alias("place"))
    liked, others = F.col("liked_rows"), F.col("test_rows") - F.col("liked_rows")
    sums = groups.groupBy("method").agg(
        F.sum("n").alias("test_rows"), F.sum("liked").alias("liked_rows"), F.min("first").alias("first"),
        F.sum(F.col("liked") * F.col("place")).alias("places"))
    below = F.col("places") - liked * F.col("first") - liked * (liked - 1) / 2
    names = reviews.sparkSession.createDataFrame([(m,) for m in methods], "method string")
    return names.join(sums, "method", "left").select(
        "method", F.coalesce("test_rows", F.lit(0)).alias("test_rows"),
        F.coalesce("liked_rows", F.lit(0)).alias("liked_rows"),
        F.try_divide(below, (liked * others).cast("double")).alias("auc"))
