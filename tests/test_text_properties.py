"""Text measures against direct Python implementations of their definitions, on generated text."""

import math

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from revlens.functions import text as tx

# Characters with stable Unicode properties: ASCII letters and digits, underscore,
# sentence marks, every kind of white space the measures distinguish, accented and
# decomposed letters, full-width letters, non-ASCII digits, a dotted capital I,
# a fraction, an emoji and a sentiment word inside a longer one.
PIECES = list("aAeEiIoOuUyYbcdxz019_.!?,;-'") + [
    " ", "\t", "\n", "\x0b", "\x0c", "\r", " ", "　", "\x1c", "\x85",
    "é", "é", "ß", "Ｇ", "ｏ", "٣", "½", "İ", "\U0001f600", "glove", "whatever", "GOOD",
]
TEXT = st.lists(st.sampled_from(PIECES), max_size=40).map("".join)
WORD = r"[\p{L}\p{N}_]+"


def expected(t):
    if t is None:
        return None
    words = regex.findall(WORD, t)
    marks = sum(c in ".!?" for c in t)
    ws_words = regex.findall(r"[^\p{Zs}\t-\r\x1c-\x1f\x85]+", t)
    sentences = [p for p in regex.split(r"[.!?]+", t) if regex.search(r"[\p{L}\p{N}_]", p)]
    syllables = sum(max(1, len(regex.findall(r"[aeiouy]+", w.lower()))) for w in words)
    lowered = t.lower()
    pos = sum(w in lowered for w in tx.POSITIVE_WORDS)
    neg = sum(w in lowered for w in tx.NEGATIVE_WORDS)
    return {
        "tokens": regex.findall(r"[a-zA-Z0-9_]+", lowered),
        "length": len(t),
        "words": len(regex.split(r"[ \t\n\x0b\f\r]+", t)),
        "sentences": len(regex.split(r"[.!?]", t)),
        "avg": sum(map(len, words)) / len(words) if words else 0.0,
        "ratio": marks / len(ws_words) if ws_words else 0.0,
        "grade": (0.39 * (len(words) / len(sentences)) + 11.8 * (syllables / len(words)) - 15.59)
        if words else None,
        "sentiment": (pos - neg) / (pos + neg) if pos + neg else 0.0,
    }


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(TEXT, min_size=5, max_size=40))
def test_measures_match_their_definitions(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(
        "t",
        tx.tokens("t").alias("tokens"), tx.text_length("t").alias("length"),
        tx.word_count("t").alias("words"), tx.sentence_count("t").alias("sentences"),
        tx.avg_word_length("t").alias("avg"), tx.punctuation_ratio("t").alias("ratio"),
        tx.readability_grade("t").alias("grade"), tx.substring_sentiment("t").alias("sentiment"),
    ).collect()
    for r in rows:
        want = expected(r["t"])
        for key in ("tokens", "length", "words", "sentences"):
            assert r[key] == want[key], (r["t"], key, r[key], want[key])
        for key in ("avg", "ratio", "sentiment"):
            assert math.isclose(r[key], want[key], abs_tol=1e-12), (r["t"], key)
        if want["grade"] is None:
            assert r["grade"] is None, r["t"]
        else:
            assert math.isclose(r["grade"], want["grade"], abs_tol=1e-9), (r["t"], r["grade"], want["grade"])
