"""Reviews that arrive over time: JSON lines, streams of tables in part files, renewed recommendations."""

import json
import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest

from revlens.operators import cleaning
from revlens.plans import ingest, prepare
from revlens.sources.publication import publish
from revlens.sources.storage import new_run_dir
from tests.oracle import _norm


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def test_malformed_lines_are_set_aside_unchanged(spark):
    text = 'Tabs\t, "quotes"\nand \U0001f600 survive '
    good = [
        {"reviewerID": "U1", "asin": "P1", "overall": 4.0, "reviewText": text, "unixReviewTime": 0, "new": [1]},
        {"asin": "P2", "reviewText": "no user, no rating", "overall": None},
    ]
    bad = ['{"asin": "P3", "reviewText": "cut off', "not json at all\r", '{"overall": "five", "asin": "P4"}']
    path = tempfile.mkdtemp(prefix="revlens-lines-")
    with open(os.path.join(path, "lines.json"), "w", newline="") as out:
        out.write("\n".join([json.dumps(good[0]), *bad, json.dumps(good[1]), json.dumps(good[0])]) + "\n")
    tables = ingest.ingest_json(spark, path)
    assert sorted(r.value for r in tables["quarantine"].collect()) == sorted(bad)
    rows = sorted(tables["reviews"].collect(), key=lambda r: r.asin)
    assert [(r.asin, r.rating, r.reviewText) for r in rows] == [("P1", 4.0, text)] * 2 + [("P2", None, good[1]["reviewText"])]


@pytest.fixture(scope="module")
def in_part_files(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="revlens-parts-")
    for name in ("reviews", "rec_requests"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_merged_reviews_do_not_depend_on_deliveries(spark, sf0001):
    clean = prepare.cleaned(spark, sf0001).select("reviewerID", "asin", *cleaning.CURRENT_FIELDS)
    pieces = [clean.where(f"pmod(xxhash64(reviewText), 3) = {k}") for k in range(3)]
    expected = _rows(cleaning.merge_reviews(clean.limit(0), clean).drop("change"))
    for order in ((0, 1, 2), (2, 0, 2, 1)):
        store, first = (new_run_dir(spark, "test_merge") for _ in range(2))
        clean.limit(0).write.parquet(first)
        publish(spark, store, first)
        for k in order:
            merged = ingest.merge_delivery(spark, store, pieces[k])
        assert _rows(merged.drop("change")) == expected
    again = ingest.merge_delivery(spark, store, clean)
    assert [r.change for r in again.select("change").distinct().collect()] == ["kept"]
