"""Hand-computed rows: cleaning, features, text measures, metrics and scaling."""

import math

import pytest
from pyspark.sql import functions as F

from revlens.functions import text as tx
from revlens.operators import cleaning, features
from revlens.operators import text as ops

RAW = ("reviewerID string, asin string, overall double, reviewText string, summary string, "
       "unixReviewTime bigint, verified boolean")

# Made-up reviews for the test; as_of is 2018-01-01.
ROWS = [
    ("U1", "P1", 5.0, "Great, great soap!", "s", 1514764800, True),
    ("U1", "P2", 3.0, "Good but poor, bad cap", "s", 1483228800, False),
    ("U2", "P1", 4.0, "Whatever", "s", 1514678400, None),
    ("U3", "P1", 5.0, "A glove.", "s", None, True),
    ("U3", "P3", 5.0, "Plain.", "s", 1451606400, False),
    ("U4", "P1", 1.0, "Awful", "s", 1514764800, True),
    ("U4", "P2", 2.0, None, "s", 1514764800, True),
]


@pytest.fixture(scope="module")
def clean(spark):
    raw = spark.createDataFrame(ROWS, RAW)
    return cleaning.clean_reviews(raw, "2018-01-01")


def test_cleaning_rows(clean):
    got = {(r["reviewerID"], r["asin"]): r for r in clean.collect()}
    assert set(got) == {("U1", "P1"), ("U1", "P2"), ("U2", "P1"), ("U3", "P1"), ("U3", "P3")}
    expect = {
        ("U1", "P1"): (0, 6.0, 18, 1.0),
        ("U1", "P2"): (365, 2.4, 22, -1 / 3),
        ("U2", "P1"): (1, 3.2, 8, -1.0),
        ("U3", "P1"): (None, 6.0, 8, 1.0),
        ("U3", "P3"): (731, 4.0, 6, 0.0),
    }
    for key, (recency, weighted, length, sentiment) in expect.items():
        r = got[key]
        assert r["recency"] == recency
        assert math.isclose(r["weighted_rating"], weighted, rel_tol=1e-12)
        assert r["review_length"] == length
        assert math.isclose(r["sentiment_score"], sentiment, abs_tol=1e-12)
    assert got[("U2", "P1")]["verified_weight"] == 0.8


def test_model_frame_rows(spark, clean):
    users = features.index_users(clean)
    items = features.index_items(clean)
    assert {r["reviewerID"]: r["user_id"] for r in users.collect()} == {"U1": 0, "U3": 1, "U2": 2}
    assert {r["asin"]: r["item_id"] for r in items.collect()} == {"P1": 0, "P2": 1, "P3": 2}
    frame = {(r["reviewerID"], r["asin"]): r for r in features.review_features(clean, users, items).collect()}
    expect = {
        ("U1", "P1"): (0.707107, 0.514),
        ("U1", "P2"): (-0.707107, 0.126),
        ("U2", "P1"): (0.0, 0.452904),
        ("U3", "P1"): (0.0, 0.5),
        ("U3", "P3"): (0.0, -0.323096),
    }
    for key, (z, engagement) in expect.items():
        assert math.isclose(frame[key]["user_zscore"], z, abs_tol=1e-6)
        assert math.isclose(frame[key]["engagement_score"], engagement, abs_tol=1e-6)


def test_quarantine_reasons(spark):
    # Made-up rows, one per reason plus a clean one.
    rows = [
        ("U1", "P1", 4.0, None, "s", 1, True),
        ("U1", "P1", 4.0, "short", "s", 1, True),
        (None, "P1", 4.0, "long enough text", "s", 1, True),
        ("U1", "P1", None, "long enough text", "s", 1, True),
        ("U1", "P1", 0.0, "      ", "s", 1, True),
    ]
    got = [r["reason"] for r in cleaning.quarantine_reviews(spark.createDataFrame(rows, RAW)).collect()]
    assert sorted(got) == ["no_rating", "no_text", "no_user", "short_text"]


@pytest.mark.parametrize("text,length,words,avg,sentences,ratio", [
    ("Nice soap. Bad cap!", 19, 4, 3.5, 3, 0.5),
    ("Café bon...", 11, 2, 3.5, 4, 1.5),
    (" a b ", 5, 4, 1.0, 1, 0.0),
    ("", 0, 1, 0.0, 1, 0.0),
    (None, None, None, 0.0, None, 0.0),
])
def test_text_measures(spark, text, length, words, avg, sentences, ratio):
    df = spark.createDataFrame([(text,)], "t string")
    r = df.select(
        tx.text_length("t").alias("l"), tx.word_count("t").alias("w"), tx.avg_word_length("t").alias("a"),
        tx.sentence_count("t").alias("s"), tx.punctuation_ratio("t").alias("p"),
    ).first()
    assert (r["l"], r["w"], r["s"]) == (length, words, sentences)
    assert math.isclose(r["a"], avg) and math.isclose(r["p"], ratio)


def test_readability_and_tokens(spark):
    df = spark.createDataFrame([("The cat sat.",), ("Great, GREAT soap!",), ("...",), (None,)], "t string")
    rows = df.select(tx.readability_grade("t").alias("g"), tx.tokens("t").alias("k")).collect()
    assert math.isclose(rows[0]["g"], -2.62, abs_tol=1e-9)
    assert rows[1]["k"] == ["great", "great", "soap"]
    assert rows[2]["g"] is None and rows[2]["k"] == []
    assert rows[3]["g"] is None and rows[3]["k"] == []


def test_split_survives_repartitioning(spark, clean):
    users = features.index_users(clean)
    items = features.index_items(clean)
    frame = features.review_features(clean, users, items)
    a = {(r["reviewerID"], r["asin"], r["split"]) for r in features.split_dataset(frame).collect()}
    b = {(r["reviewerID"], r["asin"], r["split"])
         for r in features.split_dataset(frame.repartition(7, F.rand(3))).collect()}
    assert a == b


def test_lexicon_counts_of_made_up_reviews(spark):
    # Made-up reviews and lexicon entries for the test.
    docs = spark.createDataFrame(
        [("Good, GOOD and bad soap",), ("nothing here",), (None,), ("awful-bad well-made good",), ("Good",)],
        "reviewText string",
    )
    lexicon = spark.createDataFrame(
        [("good", "positive"), (" Good ", "positive"), ("bad", "negative"), ("awful", "negative"),
         ("fine", "positive"), ("fine", "negative"), ("well-made", "positive"), ("  ", "positive")],
        "word string, polarity string",
    )
    small = ops.with_lexicon_counts(docs, lexicon).collect()
    key = lambda r: (r["reviewText"] or "", r["pos_count"], r["neg_count"])
    assert sorted(map(key, small)) == [("", 0, 0), ("Good", 1, 0), ("Good, GOOD and bad soap", 1, 1),
                                       ("awful-bad well-made good", 1, 2), ("nothing here", 0, 0)]


def test_equal_tfidf_weights_rank_by_vocabulary_index(spark):
    # The second weight differs from the first only in the last bit.
    weight = 3 * math.log(5)
    rows = [([("common", 0, 3, weight), ("rare", 1, 1, math.nextafter(weight, 9)), ("none", 2, 1, 0.0)],)]
    df = spark.createDataFrame(rows, "_term_stats " + ops.TERM_STATS_TYPE)
    assert df.select(ops.keywords_by_tfidf().alias("k")).first()["k"] == ["common", "rare", "none"]


def test_absurd_epoch_gives_null_date(spark):
    # Made-up rows with out-of-range review times.
    rows = [("U1", "P1", 4.0, "long enough text", "s", 10 ** 15, True),
            ("U1", "P2", 4.0, "long enough text", "s", 0, True)]
    got = cleaning.clean_reviews(spark.createDataFrame(rows, RAW)).orderBy("asin").collect()
    assert got[0]["review_date"] is None and got[0]["recency"] is None
    assert str(got[1]["review_date"]) == "1970-01-01"


def test_term_stats_without_any_terms(spark):
    docs = ops.with_terms(spark.createDataFrame([(None,), ("the and of",), ("...",)], "reviewText string"))
    vocab = ops.term_vocabulary(docs)
    assert vocab.count() == 0
    rows = ops.with_term_stats(docs, vocab, 3).select(ops.keywords_by_count().alias("k")).collect()
    assert [r["k"] for r in rows] == [[], [], []]
