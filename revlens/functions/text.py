"""Column expressions over review text.

All of them are Spark built-ins (string, regex and higher-order array
functions), so they run inside the JVM and, where the expression allows it,
inside whole-stage generated code.  None calls back into Python.

Regex dialect: Spark uses Java regular expressions.  ``[^a-zA-Z0-9_]`` is the
ASCII word-character complement, so ``"café"`` tokenizes to ``"caf"``; word
runs for text measures use the Unicode classes ``\\p{L}`` and ``\\p{N}``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Built-in sentiment words, matched as substrings of the lower-cased text.
POSITIVE_WORDS = ("great", "good", "excellent", "amazing", "love", "perfect", "best")
NEGATIVE_WORDS = ("bad", "poor", "terrible", "worst", "hate", "disappointing", "awful")

# Spark's default English stop words (StopWordsRemover, "english"), 181 words in file order.
ENGLISH_STOP_WORDS = tuple(
    """
    i me my myself we our ours ourselves you your yours yourself yourselves he him his
    himself she her hers herself it its itself they them their theirs themselves what which
    who whom this that these those am is are was were be been being have has had having do
    does did doing a an the and but if or because as until while of at by for with about
    against between into through during before after above below to from up down in out on
    off over under again further then once here there when where why how all any both each
    few more most other some such no nor not only own same so than too very s t can will
    just don should now i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd
    they'd i'm you're he's she's it's we're they're i've we've you've they've isn't aren't
    wasn't weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't
    shouldn't mustn't can't couldn't cannot could here's how's let's ought that's there's
    what's when's where's who's why's would
    """.split()
)

# A token of a lower-cased text: a run of ASCII letters, digits and underscore.
TOKEN_RUN = r"[a-zA-Z0-9_]+"
# A word for text measures: a run of Unicode letters, digits and underscore.
WORD_RUN = r"[\p{L}\p{N}_]+"
# White space that separates words for the punctuation ratio: Unicode space
# separators, tab to carriage return, U+001C to U+001F and U+0085.
NON_SPACE_RUN = r"[^\p{Zs}\t-\r\x{1c}-\x{1f}\x{85}]+"
ASCII_SPACE_RUN = r"[ \t\n\x{0B}\f\r]+"
SENTENCE_MARK = r"[.!?]"
# From the first word of a sentence to its end.
SENTENCE_WITH_WORD = r"[\p{L}\p{N}_][^.!?]*+"
VOWEL_RUN = r"[aeiouy]+"
# A whole word run without a character whose lower-case form has a vowel (U+0130 becomes an i with a dot).
WORD_WITHOUT_VOWEL = r"(?<![\p{L}\p{N}_])[\p{L}\p{N}_&&[^aeiouyAEIOUY\x{130}]]++(?![\p{L}\p{N}_])"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _once(value: Column, formula) -> Column:
    """``formula`` of ``value``, with ``value`` computed a single time.

    A column named several times in an expression is otherwise computed
    again for each branch that names it.
    """
    return F.transform(F.array(value), formula)[0]


def _ratio(part: Column, whole: Column) -> Column:
    """``part / whole`` as double; 0.0 if ``whole`` is 0 or either is NULL."""
    return _once(
        F.struct(part.cast("double").alias("part"), whole.cast("double").alias("whole")),
        lambda x: F.coalesce(F.try_divide(x["part"], x["whole"]), F.lit(0.0)),
    )


def _hits(lowered: Column, words) -> Column:
    """Number of ``words`` that occur at least once as a substring."""
    total = F.lit(0)
    for w in words:
        total = total + F.contains(lowered, F.lit(w)).cast("int")
    return total


def substring_sentiment(text) -> Column:
    """(p - n) / (p + n) over the built-in words found as substrings; 0 if none or NULL.

    Each word counts once however often it occurs, and substrings count, so
    ``"whatever"`` contains ``hate`` and ``"glove"`` contains ``love``.
    """
    hits = _once(F.lower(_col(text)), lambda lowered: F.struct(
        _hits(lowered, POSITIVE_WORDS).alias("p"), _hits(lowered, NEGATIVE_WORDS).alias("n")
    ))
    return _once(hits, lambda x: _ratio(x["p"] - x["n"], x["p"] + x["n"]))


def tokens(text) -> Column:
    """Lower-cased ASCII word tokens in order, repeats kept; ``[]`` for NULL text.

    The pieces between runs of non-word characters, empty ones dropped, are
    exactly the maximal runs of word characters, so the runs are extracted
    directly (one regex pass, no filtering of empty pieces).
    """
    t = _col(text)
    runs = F.regexp_extract_all(F.lower(t), F.lit("(" + TOKEN_RUN + ")"), 1)
    return F.coalesce(runs, F.array().cast("array<string>"))


def text_length(text) -> Column:
    """Characters (code points) of the text."""
    return F.length(_col(text))


def word_count(text) -> Column:
    """Pieces after splitting at runs of ASCII white space, empty pieces included."""
    return F.size(F.split(_col(text), ASCII_SPACE_RUN, -1))


def sentence_count(text) -> Column:
    """Pieces after splitting at every single '.', '!' or '?': marks + 1."""
    return F.size(F.split(_col(text), SENTENCE_MARK, -1))


def avg_word_length(text) -> Column:
    """Mean code-point length of Unicode word runs; 0.0 if none or NULL."""
    t = _col(text)
    letters = F.length(F.regexp_replace(t, r"[^\p{L}\p{N}_]+", ""))
    return _ratio(letters, F.regexp_count(t, F.lit(WORD_RUN)))


def punctuation_ratio(text) -> Column:
    """Count of '.', '!', '?' per white-space separated word; 0.0 if none or NULL."""
    t = _col(text)
    return _ratio(F.regexp_count(t, F.lit(SENTENCE_MARK)), F.regexp_count(t, F.lit(NON_SPACE_RUN)))


def readability_grade(text) -> Column:
    """Flesch-Kincaid grade level with syllables estimated from vowel groups.

    ``0.39 * words/sentences + 11.8 * syllables/words - 15.59`` over the whole
    text, where words are Unicode word runs, sentences are the pieces between
    runs of '.', '!', '?' that hold a word, and a word has as many syllables as
    runs of a, e, i, o, u, y in its lower-cased form, at least one.  NULL when
    the text is NULL or has no words.
    """
    t = _col(text)
    # No vowel run crosses words, so runs are counted over the text; words without a vowel count one more each.
    counts = F.struct(
        F.regexp_count(t, F.lit(WORD_RUN)).cast("double").alias("words"),
        F.regexp_count(t, F.lit(SENTENCE_WITH_WORD)).alias("sentences"),
        (F.regexp_count(F.lower(t), F.lit(VOWEL_RUN)) + F.regexp_count(t, F.lit(WORD_WITHOUT_VOWEL))).alias("syllables"),
    )
    return _once(counts, lambda x: F.when(x["words"] > 0, (
        F.lit(0.39) * (x["words"] / x["sentences"])
        + F.lit(11.8) * (x["syllables"].cast("double") / x["words"])
        - F.lit(15.59)
    )))
