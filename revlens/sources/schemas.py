"""Declared schemas of the input tables.

Reading with a declared schema avoids a scan to infer types, keeps JSON and
Parquet inputs on the same types, and lets the Parquet reader prune every
column a job does not name.
"""

from pyspark.sql import types as T

STYLE_TYPE = T.StructType(
    [
        T.StructField("size", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("scent", T.StringType()),
    ]
)

# Every field a review record may carry.
RAW_REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("reviewerID", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("reviewText", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("unixReviewTime", T.LongType()),
        T.StructField("reviewTime", T.StringType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("reviewerName", T.StringType()),
        T.StructField("vote", T.StringType()),
        T.StructField("style", STYLE_TYPE),
        T.StructField("image", T.ArrayType(T.StringType())),
    ]
)

# The seven fields the jobs read; a narrower read schema prunes the rest at the scan.
REVIEW_FIELDS_SCHEMA = T.StructType(
    [
        T.StructField("reviewerID", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("reviewText", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("unixReviewTime", T.LongType()),
        T.StructField("verified", T.BooleanType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_ref", T.StringType()),
        T.StructField("num_recs", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

LEXICON_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("polarity", T.StringType()),
    ]
)
