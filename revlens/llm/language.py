"""Language identification by Bayesian fusion of text, markup, address and host.

The text's likelihood under each language comes from hashed byte trigrams.  The
declared language and the address suffix multiply in as witnesses of known
reliability.  The prior of a host is the average text verdict of its rows,
smoothed towards its domain, which is smoothed towards the whole table.

Texts that fit no known language better than noise, and null, empty or
letterless texts, get :data:`UNKNOWN`.  Missing witnesses say nothing, and an
equal score goes to the language that sorts last.  An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from revlens.sources.storage import new_run_dir, write_and_reload

UNKNOWN = "und"
# Bound on the different labelled texts of each language the trigram model is fitted on.
MAX_TRAINING_TEXTS = 2000
# The draw of a language is dealt over so many slices, each short enough for Spark to limit it before the shuffle.
DRAW_SLICES = 4
BUCKETS = 1 << 16
# Neighbouring trigrams repeat each other's evidence, so a text counts as at most this many.
MAX_EVIDENCE = 60
DECLARED_RELIABILITY = 0.9
SUFFIX_RELIABILITY = 0.7
HOST_SMOOTHING = 20.0
SUFFIX_LANGUAGES = {
    "de": ["de", "at"],
    "en": ["uk", "us", "ie", "au", "nz"],
    "es": ["es", "mx", "ar", "cl", "co", "pe"],
    "fr": ["fr"],
    "it": ["it"],
    "nl": ["nl"],
    "pt": ["pt", "br"],
}


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of trigram buckets, one row per language."""

    languages: tuple[str, ...]
    weights: np.ndarray


def _trigrams(text: str | None) -> np.ndarray:
    """Buckets of the byte trigrams of a whole text; empty without any letter."""
    if not text or not any(c.isalpha() for c in text):
        return np.empty(0, dtype=np.int64)
    joined = " ".join(["", *text.lower().split(), ""])
    codes = np.frombuffer(joined.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    mixed = (codes[:-2] * 65599 + codes[1:-1]) * np.uint32(65599) + codes[2:]
    return ((mixed * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64)


def _count_trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            counts = sum((np.bincount(_trigrams(t), minlength=BUCKETS) for t in texts), np.zeros(BUCKETS))
            seen = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": counts[seen].astype(np.int64)})


def training_texts(labelled: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> DataFrame:
    """About ``max_texts`` different texts of every language at most, drawn by hash.

    Every language has its own draw, and copies of a text count once, so neither
    a large language nor an often repeated text takes the place of others.
    """
    rows = labelled.select("text", "lang", F.xxhash64("text").alias("draw")).where(
        "text IS NOT NULL AND lang IS NOT NULL"
    )
    order = Window.partitionBy("lang", F.pmod("draw", F.lit(DRAW_SLICES))).orderBy("draw")
    places = rows.select("lang", "draw").distinct().withColumn("place", F.row_number().over(order))
    drawn = places.where(F.col("place") <= -(-max_texts // DRAW_SLICES)).select("lang", "draw")
    # A bounded number of hashes per language: small enough for every executor.
    return rows.join(F.broadcast(drawn), ["lang", "draw"]).dropDuplicates(["lang", "draw"]).select("text", "lang")


def fit_languages(labelled: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> LanguageModel:
    """Fit on the :func:`training_texts` of ``labelled``, which has ``text`` and ``lang``."""
    counted = training_texts(labelled, max_texts).mapInPandas(_count_trigrams, "lang string, bucket long, n long")
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(table["lang"].unique()))
    counts = np.full((len(languages), BUCKETS), 0.05)
    counts[table["lang"].map(languages.index).astype(int), table["bucket"]] += table["n"]
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)))


def _likelihoods(text: Column, model: LanguageModel) -> Column:
    """Log likelihood of the text for every language, then for noise."""

    @F.pandas_udf(ArrayType(DoubleType()))
    def weigh(texts: pd.Series) -> pd.Series:
        found = []
        for text in texts:
            grams = _trigrams(text)
            if len(grams):
                fit = model.weights[:, grams].mean(axis=1)
                scores = np.append(fit, -np.log(BUCKETS)) * min(len(grams), MAX_EVIDENCE)
            else:
                scores = np.append(np.full(len(model.languages), -50.0), 0.0)
            found.append(scores - scores.max())
        return pd.Series(found, dtype=object)

    return weigh(text)


def _host_priors(scored: DataFrame, names: list[str], run_dir: str) -> DataFrame:
    """Smoothed language shares of every host."""
    odds = [F.exp(F.col("fit")[i]) for i in range(len(names))]
    total = sum(odds[1:], odds[0])
    votes = [F.sum(o / total).alias(f"v{i}") for i, o in enumerate(odds)]
    hosts = scored.groupBy("host").agg(F.count("*").alias("n"), *votes)
    hosts = write_and_reload(
        hosts.withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)), f"{run_dir}/hosts"
    )
    sums = [F.sum(f"v{i}").alias(f"v{i}") for i in range(len(names))]
    domains = hosts.groupBy("domain").agg(F.sum("n").alias("n"), *sums)
    whole = hosts.agg(F.sum("n").alias("n"), *sums).first()
    overall = [((whole[f"v{i}"] or 0.0) + 1.0) / ((whole["n"] or 0) + len(names)) for i in range(len(names))]

    def smoothed(i: int, wider: Column) -> Column:
        return (F.col(f"v{i}") + HOST_SMOOTHING * wider) / (F.col("n") + HOST_SMOOTHING)

    shares = [smoothed(i, F.lit(p)).alias(f"d{i}") for i, p in enumerate(overall)]
    joined = hosts.join(domains.select("domain", *shares), "domain")
    prior = F.array(*(smoothed(i, F.col(f"d{i}")) for i in range(len(names))))
    return write_and_reload(joined.select("host", prior.alias("prior")), f"{run_dir}/priors")


def identify_languages(
    rows: DataFrame,
    model: LanguageModel,
    text: Column,
    host: Column,
    declared: Column | None = None,
    suffix: Column | None = None,
) -> DataFrame:
    """``row`` (all input columns as a struct), ``language`` and its ``probability``."""
    names = [*model.languages, UNKNOWN]
    nothing = F.lit(None).cast("string")
    scored = rows.select(
        F.struct("*").alias("row"),
        F.coalesce(host, F.lit("")).alias("host"),
        F.lower(F.substring(declared if declared is not None else nothing, 1, 2)).alias("declared"),
        F.lower(suffix if suffix is not None else nothing).alias("suffix"),
        _likelihoods(text, model).alias("fit"),
    )
    priors = _host_priors(scored, names, new_run_dir(rows.sparkSession, "languages"))
    others = max(len(model.languages) - 1, 1)

    def witness(says: Column, known: Column, reliability: float) -> Column:
        odds = F.when(says, F.lit(reliability)).otherwise(F.lit((1 - reliability) / others))
        return F.when(known, F.log(odds)).otherwise(0.0)

    every_suffix = [s for name in model.languages for s in SUFFIX_LANGUAGES.get(name, [])]
    scores = []
    for i, name in enumerate(names):
        score = F.col("fit")[i] + F.log(F.col("prior")[i])
        if name == UNKNOWN:
            # A witness for some language says nothing about noise.
            score = score + F.when(F.col("declared").isin(*model.languages), F.log(F.lit(1 / (others + 1)))).otherwise(0.0)
        else:
            score = score + witness(
                F.col("declared") == name, F.col("declared").isin(*model.languages), DECLARED_RELIABILITY
            )
            score = score + witness(
                F.col("suffix").isin(*SUFFIX_LANGUAGES.get(name, [""])),
                F.col("suffix").isin(*every_suffix),
                SUFFIX_RELIABILITY,
            )
        scores.append(F.struct(score.alias("score"), F.lit(name).alias("language")))
    judged = scored.join(priors, "host").select("row", F.array(*scores).alias("scores"))
    best = F.array_max("scores")
    mass = F.aggregate(
        F.transform("scores", lambda s: F.exp(s["score"] - F.array_max("scores")["score"])),
        F.lit(0.0),
        lambda total, x: total + x,
    )
    return judged.select("row", best["language"].alias("language"), (1 / mass).alias("probability"))
