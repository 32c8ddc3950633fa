"""Results do not depend on how the input is partitioned."""

import os

from pyspark.sql import functions as F

from revlens.operators import cleaning, features, reports, stats
from revlens.sources.readers import read_reviews


def _sorted(df):
    """Rows in order, floats rounded: sums taken in a different order differ in the last bits."""
    def norm(v):
        return round(v, 9) if isinstance(v, float) else v
    return sorted(tuple(norm(v) for v in r) for r in df.collect())


def test_dictionaries_and_frame_ignore_input_partitioning(spark, sf001):
    raw = read_reviews(spark, os.path.join(sf001, "reviews.parquet"))
    results = []
    for layout in (raw.coalesce(1), raw.repartition(7), raw.repartition(3, F.col("asin"))):
        clean = cleaning.clean_reviews(layout)
        users = features.index_users(clean)
        items = features.index_items(clean)
        frame = features.review_features(clean, users, items)
        results.append((
            _sorted(users), _sorted(items), _sorted(frame),
            _sorted(stats.item_stats(clean)), _sorted(reports.cold_start_items(frame, None)),
        ))
    assert results[0] == results[1] == results[2]
