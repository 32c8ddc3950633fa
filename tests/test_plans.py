"""Physical plans: no Python in cleaning, pruned scans, no single-partition window over review rows."""

import re

import pytest
from pyspark.sql import functions as F

from revlens.functions import text as tx
from revlens.operators import features
from revlens.plans import describe, prepare


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_stays_in_the_jvm(spark, sf001):
    plan = _plan(prepare.cleaned(spark, sf001))
    assert "Python" not in plan


def test_scan_reads_only_the_used_columns(spark, sf001):
    plan = _plan(describe.item_stats(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "reviewerName" not in scan and "image" not in scan and "style" not in scan


def test_model_frame_has_no_unpartitioned_window(spark, sf001):
    rows = features.modelling_rows(prepare.cleaned(spark, sf001))
    frame = features.review_features(rows)
    plan = _plan(frame)
    for line in plan.splitlines():
        if "Window [" in line:
            assert "windowspecdefinition(" not in line or "PARTITION" in line.upper() or "_rl_part" in line


@pytest.mark.parametrize("measure, step, times", [
    (tx.substring_sentiment, r"lower\(", 1),
    (tx.avg_word_length, r"regexp_\w+\(", 2),
    (tx.punctuation_ratio, r"regexp_\w+\(", 2),
    (tx.readability_grade, r"regexp_\w+\(", 4),
])
def test_text_measures_compute_each_count_once(spark, measure, step, times):
    plan = _plan(spark.range(1).select(measure(F.col("id").cast("string")).alias("found")))
    project = next(line for line in plan.splitlines() if "AS found" in line)
    assert len(re.findall(step, project)) == times
