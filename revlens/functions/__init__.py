"""Column expressions: sentiment, tokens, text measures and feature formulas."""

from revlens.functions.features import (
    engagement_score,
    split_fraction,
    split_label,
    utc_date,
    verified_weight,
    zscore,
)
from revlens.functions.text import (
    NEGATIVE_WORDS,
    POSITIVE_WORDS,
    avg_word_length,
    punctuation_ratio,
    readability_grade,
    sentence_count,
    substring_sentiment,
    text_length,
    tokens,
    word_count,
)

__all__ = [
    "NEGATIVE_WORDS",
    "POSITIVE_WORDS",
    "avg_word_length",
    "engagement_score",
    "punctuation_ratio",
    "readability_grade",
    "sentence_count",
    "split_fraction",
    "split_label",
    "substring_sentiment",
    "text_length",
    "tokens",
    "utc_date",
    "verified_weight",
    "word_count",
    "zscore",
]
