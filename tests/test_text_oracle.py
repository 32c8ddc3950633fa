"""Text jobs against their reference SQL, and hand-computed text measures."""

import os

import pytest

from revlens.plans import text
from revlens.plans import text_sql as ref
from tests.oracle import assert_same_rows

CASES = [
    (text.word_count, ref.WORD_COUNT_SQL),
    (text.avg_word_length, ref.AVG_WORD_LENGTH_SQL),
    (text.sentence_count, ref.SENTENCE_COUNT_SQL),
    (text.punctuation_ratio, ref.PUNCTUATION_RATIO_SQL),
    (text.readability_grade, ref.READABILITY_GRADE_SQL),
    (text.substring_sentiment, ref.SUBSTRING_SENTIMENT_SQL),
    (text.tokenize, ref.TOKENIZE_SQL),
    (text.remove_stop_words, ref.REMOVE_STOP_WORDS_SQL),
    (text.lexicon_counts, ref.LEXICON_COUNTS_SQL),
    (text.lexicon_sentiment, ref.LEXICON_SENTIMENT_SQL),
    (text.sentiment_category, ref.SENTIMENT_CATEGORY_SQL),
    (text.rating_sentiment_agreement, ref.RATING_SENTIMENT_AGREEMENT_SQL),
    (text.term_vocabulary, ref.TERM_VOCABULARY_SQL),
    (text.tfidf, ref.TFIDF_SQL),
    (text.keywords, ref.KEYWORDS_SQL),
    (text.keywords_by_tfidf, ref.KEYWORDS_BY_TFIDF_SQL),
    (text.item_top_terms, ref.ITEM_TOP_TERMS_SQL),
    (text.text_profile, ref.TEXT_PROFILE_SQL),
    (text.praise_and_complaints, ref.PRAISE_AND_COMPLAINTS_SQL),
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
