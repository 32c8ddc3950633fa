"""Score texts for toxicity with a grammar of composed weighted transducers.

Every clause of a text is read word by word.  The first transducer turns words
into symbols: insults, with weights learned from labelled documents, threatening
verbs, targets, negations and reporting verbs.  Four more pass these symbols on,
each with its own rule and weight:

* negation cancels a later threat of the clause and weakens a later insult;
* reported speech weakens both;
* a threatening verb and a target make a threat, in either order;
* an insult weighs more once its clause has a target.

Composed, they are one machine.  A clause matches if the machine writes an
insult or a threat, and scores the weight of its path.  A logistic curve, fitted on
the same labelled documents, turns the sum over all clauses into a probability.

A null or empty text has no matched clause and gets the lowest score.
"""

from __future__ import annotations

import functools
import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from revlens.sources.storage import new_run_dir, write_and_reload

# Bound on the labelled documents the model is fitted on.
MAX_LABELLED = 6000
MIN_TOXIC_DOCS = 5
MIN_WEIGHT = 3.0
STEM = 5

# Function words of English, German, French and Spanish.
NEGATION = frozenset("not never no nicht kein keine nie pas jamais nunca".split())
REPORTED = frozenset("said says wrote quoted sagte schrieb dit écrit dijo escribió".split())
TARGET = frozenset("you your he she they du ihr dich tu vous toi tú usted ustedes".split())
THREAT = frozenset("kill hurt destroy beat töten schlagen tuer frapper matar golpear".split())

_SYMBOLS = {
    word: symbol
    for symbol, words in (("negation", NEGATION), ("report", REPORTED), ("target", TARGET), ("threat", THREAT))
    for word in words
}

# Transducers: (state, symbol read) to (next state, symbol written, weight).  They start in state 0.
# A symbol without an arc is passed on at no weight, and the state stays.
Arcs = dict[tuple[int, str], tuple[int, str, float]]
DENIAL: Arcs = {
    (0, "negation"): (1, "other", 0.0),
    (1, "threat"): (1, "other", 0.0),
    (1, "insult"): (1, "insult", -2.0),
}
QUOTATION: Arcs = {
    (0, "report"): (1, "other", 0.0),
    (1, "threat"): (1, "threat", -1.5),
    (1, "insult"): (1, "insult", -1.5),
}
# State 1 waits for the target of a threatening verb, state 2 has a target.
MENACE: Arcs = {
    (0, "threat"): (1, "other", 0.0),
    (0, "target"): (2, "target", 0.0),
    (1, "target"): (2, "menace", MIN_WEIGHT),
    (2, "threat"): (2, "menace", MIN_WEIGHT),
}
# State 1 has a target, state 2 an insult without one; state 3 has both.
AIM: Arcs = {
    (0, "target"): (1, "other", 0.0),
    (0, "menace"): (1, "menace", 0.0),
    (0, "insult"): (2, "insult", 0.0),
    (1, "insult"): (3, "insult", 1.0),
    (2, "target"): (3, "other", 1.0),
    (2, "menace"): (3, "menace", 1.0),
}
MATCHES = ("insult", "menace")

_CLAUSE = re.compile(r"[.!?;:,\n]+")
_WORD = re.compile(r"\w+")


def compose(first: Arcs, second: Arcs) -> Arcs:
    """One transducer that passes what ``first`` writes through ``second``."""
    symbols = {symbol for _, symbol in (*first, *second)}
    numbers, waiting, arcs = {(0, 0): 0}, [(0, 0)], {}
    while waiting:
        left, right = state = waiting.pop()
        for symbol in symbols:
            next_left, passed, weight = first.get((left, symbol), (left, symbol, 0.0))
            next_right, written, more = second.get((right, passed), (right, passed, 0.0))
            reached = next_left, next_right
            if reached not in numbers:
                numbers[reached] = len(numbers)
                waiting.append(reached)
            arcs[numbers[state], symbol] = numbers[reached], written, weight + more
    return arcs


GRAMMAR = functools.reduce(compose, (DENIAL, QUOTATION, MENACE, AIM))


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of insult words and stems, and the logistic curve over the clause sum."""

    weights: dict[str, float]
    slope: float = 1.0
    intercept: float = -1.0


def _insult(word: str, weights: dict[str, float]) -> float:
    weight = weights.get(word, 0.0)
    if len(word) > STEM:
        weight = max(weight, weights.get(word[:STEM] + "*", 0.0))
    return weight


def clause_score(words: list[str], weights: dict[str, float]) -> float:
    """Weight of the path that a clause takes through the grammar; 0 unless the clause matches."""
    state, total, matched = 0, 0.0, False
    for word in words:
        symbol, weight = _SYMBOLS.get(word), 0.0
        if symbol is None:
            weight = _insult(word, weights)
            if not weight:
                continue
            symbol = "insult"
        state, written, more = GRAMMAR[state, symbol]
        total += weight + more
        matched = matched or written in MATCHES
    return max(total, 0.0) if matched else 0.0


def text_score(text: str | None, weights: dict[str, float]) -> float:
    """Damped sum of the clause scores of a whole text."""
    clauses = _CLAUSE.split((text or "").lower())
    return math.log1p(sum(clause_score(_WORD.findall(c), weights) for c in clauses))


def _fit_curve(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly regularised logistic regression, by Newton steps."""
    design = np.column_stack([scores, np.ones(len(scores))])
    beta = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (labels - p) - 0.1 * beta
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        beta += np.linalg.solve(hessian, gradient)
    return float(beta[0]), float(beta[1])


def _scores(weights: dict[str, float]):
    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: text_score(t, weights)).astype(float)

    return score


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit on at most ``max_labelled`` rows of ``labels`` (``doc_id``, ``toxic``), drawn by hash.

    Without any toxic label, the model knows only the threats of the grammar.
    """
    run_dir = new_run_dir(docs.sparkSession, "toxicity")
    drawn = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
    chosen = write_and_reload(
        drawn.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled),
        f"{run_dir}/labels",
    )
    # At most max_labelled ids: small enough for every executor.
    texts = write_and_reload(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"),
        f"{run_dir}/texts",
    )
    sizes = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)(\w+)")))
    stems = F.transform(
        F.filter(words, lambda w: F.length(w) > STEM), lambda w: F.concat(w.substr(1, STEM), F.lit("*"))
    )
    terms = texts.select("toxic", F.explode(F.array_union(words, stems)).alias("term"))
    odds = F.log((F.col("hits") + 0.5) / (sizes.get(1, 0) + 1.0)) - F.log(
        (F.col("others") + 0.5) / (sizes.get(0, 0) + 1.0)
    )
    counted = terms.groupBy("term").agg(
        F.sum(F.col("toxic").cast("long")).alias("hits"),
        F.sum((1 - F.col("toxic")).cast("long")).alias("others"),
    )
    known = counted.where(F.col("hits") >= MIN_TOXIC_DOCS).withColumn("weight", odds)
    found = known.where(F.col("weight") >= MIN_WEIGHT)
    # The labelled sample is bounded, and so are its terms.
    weights = {r["term"]: r["weight"] for r in found.select("term", "weight").collect()}
    fitted = texts.select(_scores(weights)("text").alias("score"), "toxic").toPandas()
    if fitted["toxic"].nunique() < 2:
        return ToxicityModel(weights)
    slope, intercept = _fit_curve(fitted["score"].to_numpy(), fitted["toxic"].to_numpy(float))
    return ToxicityModel(weights, slope, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``predicted`` (1 from a score of 0.5 on)."""
    raw = _scores(model.weights)("text")
    score = 1 / (1 + F.exp(-(F.lit(model.slope) * raw + F.lit(model.intercept))))
    return docs.select("doc_id", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
