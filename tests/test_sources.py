"""Readers with declared schemas: JSON lines and Parquet give the same projected rows."""

import json
import os
import tempfile

from revlens.operators import cleaning
from revlens.sources.readers import SCAN_PARTITIONS, read_reviews, spread


def test_json_lines_with_missing_and_extra_fields(spark):
    folder = tempfile.mkdtemp(prefix="revlens-json-")
    # Made-up review records; one lacks fields, one carries an unknown field.
    records = [
        {"reviewerID": "A1", "asin": "0001", "overall": 5.0, "reviewText": "Lovely soap, great",
         "summary": "ok", "unixReviewTime": 1514764800, "verified": True, "extra": [1, 2]},
        {"reviewerID": "A2", "asin": "B0X", "overall": 2, "reviewText": "Too small for me"},
        {"asin": "B0X", "reviewText": "short"},
    ]
    with open(os.path.join(folder, "reviews.json"), "w") as f:
        for r in records:
            f.write(json.dumps(r) + "\n")
    raw = read_reviews(spark, folder, fmt="json")
    assert raw.columns == ["reviewerID", "asin", "overall", "reviewText", "summary", "unixReviewTime", "verified"]
    rows = {r["reviewerID"]: r for r in cleaning.project_reviews(raw).collect()}
    assert rows["A1"]["rating"] == 5.0 and rows["A1"]["asin"] == "0001"
    assert rows["A2"]["rating"] == 2.0 and rows["A2"]["verified"] is None
    clean = cleaning.clean_reviews(raw).collect()
    assert sorted(r["reviewerID"] for r in clean) == ["A1", "A2"]


def test_reading_adds_no_shuffle_unless_asked(spark, sf0001):
    rows = read_reviews(spark, os.path.join(sf0001, "reviews.parquet"))
    before = spark.conf.get(SCAN_PARTITIONS, None)
    try:
        spark.conf.unset(SCAN_PARTITIONS)
        assert spread(rows) is rows
        spark.conf.set(SCAN_PARTITIONS, "4")
        assert spread(rows).rdd.getNumPartitions() == 4
    finally:
        if before is None:
            spark.conf.unset(SCAN_PARTITIONS)
        else:
            spark.conf.set(SCAN_PARTITIONS, before)
