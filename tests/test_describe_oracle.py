"""Cleaning, statistics, model frame and reports against their reference SQL."""

import os

import pytest

from revlens.plans import describe, ingest, prepare
from revlens.plans import sql as ref
from tests.oracle import assert_same_rows

CASES = [
    (prepare.project_reviews, ref.PROJECT_REVIEWS_SQL),
    (prepare.clean_reviews, ref.CLEAN_REVIEWS_SQL),
    (prepare.quarantine_reviews, ref.QUARANTINE_REVIEWS_SQL),
    (prepare.table_round_trip, ref.CLEAN_REVIEWS_SQL),
    (describe.item_stats, ref.ITEM_STATS_SQL),
    (describe.user_stats, ref.USER_STATS_SQL),
    (describe.rating_distribution, ref.RATING_DISTRIBUTION_SQL),
    (describe.item_rating_distribution, ref.ITEM_RATING_DISTRIBUTION_SQL),
    (describe.monthly_trends, ref.MONTHLY_TRENDS_SQL),
    (describe.monthly_sentiment_trends, ref.MONTHLY_SENTIMENT_TRENDS_SQL),
    (describe.rating_by_verified, ref.RATING_BY_VERIFIED_SQL),
    (describe.item_sentiment_summary, ref.ITEM_SENTIMENT_SUMMARY_SQL),
    (describe.length_histogram, ref.LENGTH_HISTOGRAM_SQL),
    (prepare.review_features, ref.REVIEW_FEATURES_SQL),
    (prepare.index_users, ref.INDEX_USERS_SQL),
    (prepare.index_items, ref.INDEX_ITEMS_SQL),
    (prepare.split_dataset, ref.SPLIT_DATASET_SQL),
    (describe.dataset_summary, ref.DATASET_SUMMARY_SQL),
    (describe.repeated_pairs, ref.REPEATED_PAIRS_SQL),
    (describe.most_reviewed_items, ref.MOST_REVIEWED_ITEMS_SQL),
    (describe.top_rated_items, ref.TOP_RATED_ITEMS_SQL),
    (describe.top_n_items, ref.TOP_N_ITEMS_SQL),
    (describe.cold_start_items, ref.COLD_START_ITEMS_SQL),
    (describe.most_active_users, ref.MOST_ACTIVE_USERS_SQL),
    (describe.seasonal_patterns, ref.SEASONAL_PATTERNS_SQL),
    (describe.also_reviewed_products, ref.ALSO_REVIEWED_PRODUCTS_SQL),
    (prepare.point_in_time_features, ref.POINT_IN_TIME_FEATURES_SQL),
    (describe.rating_shifts, ref.RATING_SHIFTS_SQL),
    (ingest.merge_reviews_job, ref.MERGE_REVIEWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert assert_same_rows(job(spark, sf001), sql, sf001) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables")
    assert_same_rows(job(spark, odd), sql, odd)
