"""Quality rules: base limits, and robust multivariate outliers per language and source.

Each document gets a vector of transformed text statistics.  For every
(language, source) group a minimum-covariance-determinant estimate is reached
by repeated concentration steps: take the half of the documents nearest to the
current centre, and re-estimate centre and covariance from it.  Documents far
from the centre by Mahalanobis distance are rejected.  Equal vectors count once
in the estimate, so that copies of one text cannot narrow it; every document is
judged.  Everything is built from column expressions.

A group of fewer than :data:`MIN_GROUP` distinct vectors is too small for an estimate
of its own, so its documents are judged by that of their language, or of the
whole table where the language is small too.  Only a table that is itself that
small rejects by the base limits alone.

A null text has no words and fails the base limits.  Null languages and sources
form groups of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.sources.storage import new_run_dir, write_and_reload

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_GROUP = 30
CONCENTRATION_STEPS = 3
# Squared distance beyond which a document is an outlier; wide, since text statistics have heavy tails.
MAX_DISTANCE = 250.0
# Variance added to every statistic, so that constant ones do not make small deviations infinite.
RIDGE = (0.01, 0.01, 0.0004, 0.0004)
# Half of a normal sample in four dimensions has this share of the full variance.
HALF_SAMPLE_SHARE = 0.45

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_DIMS = range(4)
# Groups by width: language and source (0), language (1), whole table (2).
WHOLE_TABLE = 2
GROUP = ("level", "lang_key", "source_key")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def _bound(value: Column, body) -> Column:
    """Evaluate ``body`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(hashes: Column) -> Column:
    """Words covered by three-word windows that occur twice or more."""
    windows = F.transform(
        F.arrays_zip(
            hashes.alias("a"),
            F.slice(hashes, F.lit(2), F.size(hashes)).alias("b"),
            F.slice(hashes, F.lit(3), F.size(hashes)).alias("c"),
        ),
        lambda w, i: F.struct(F.xxhash64(w["a"], w["b"], w["c"]).alias("h"), i.alias("at")),
    )
    whole = F.slice(windows, F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0)))

    def repeated(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda w, i: F.coalesce(w["h"] == F.get(ordered, i - 1)["h"], F.lit(False))
            | F.coalesce(w["h"] == F.get(ordered, i + 1)["h"], F.lit(False)),
        )

    def covered(places: Column) -> Column:
        steps = F.transform(
            places, lambda p, i: F.least(F.coalesce(F.get(places, i + 1) - p, F.lit(3)), F.lit(3))
        )
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    places = _bound(F.sort_array(whole), repeated)["at"]
    return _bound(F.sort_array(places), covered)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, plus the columns of :data:`STATS`."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def measures(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _bound(F.transform(words, lambda w: F.xxhash64(w)), _repeat_words).alias(
                "n_repeat_words"
            ),
        )

    repeated_lines = _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return docs.select(
        "doc_id",
        "lang",
        "source",
        _bound(_words(text), measures).alias("measured"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        repeated_lines.cast("long").alias("n_dup_lines"),
    ).select("doc_id", "lang", "source", "measured.*", "n_symbols", "n_dup_lines")


def _vector() -> list[Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [
        F.log(words.cast("double")),
        F.col("word_chars") / words,
        F.sqrt(F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))),
        F.col("n_repeat_words") / words,
    ]


def _whitened(root: list[list[Column]]) -> list[tuple[str, Column]]:
    """Deviations without scale or correlation, by forward substitution with the Cholesky root."""
    solved = []
    for i in _DIMS:
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for j in range(i):
            rest = rest - root[i][j] * F.col(f"s{j}")
        solved.append((f"s{i}", rest / root[i][i]))
    return solved


def _in_groups(rows: DataFrame) -> DataFrame:
    """Every row three times: in its own group, its language and the whole table."""
    every = F.lit(None).cast("string")
    keys = [(F.col("lang"), F.col("source")), (F.col("lang"), every), (every, every)]
    groups = F.array(
        *(
            F.struct(F.lit(level).alias("level"), lang.alias("lang_key"), source.alias("source_key"))
            for level, (lang, source) in enumerate(keys)
        )
    )
    return rows.select("*", F.explode(groups).alias("group")).select(*rows.columns, "group.*")


def _join_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the columns of their group; null keys match."""
    theirs = {key: f"{key}_of_group" for key in GROUP}
    on = [F.col(key).eqNullSafe(F.col(other)) for key, other in theirs.items()]
    return rows.join(groups.withColumnsRenamed(theirs), on).drop(*theirs.values())


def _with_distance(rows: DataFrame, shape: DataFrame) -> DataFrame:
    """``rows`` with the squared distance ``d2`` from their group's centre."""
    joined = _join_groups(rows, shape)
    root = [[F.col(f"l{i}{j}") for j in range(i + 1)] for i in _DIMS]
    for name, value in _whitened(root):
        joined = joined.withColumn(name, value)
    squares = sum((F.col(f"s{i}") * F.col(f"s{i}") for i in _DIMS), F.lit(0.0))
    spare = [c for c in shape.columns if c not in (*GROUP, "n")]
    return joined.withColumn("d2", squares).drop(*spare, *(f"s{i}" for i in _DIMS))


def _cholesky(stats: DataFrame) -> DataFrame:
    """Add the Cholesky root ``l**`` of the covariance ``v**``."""
    for i in _DIMS:
        for j in range(i + 1):
            rest = F.col(f"v{i}{j}")
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            value = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l{j}{j}")
            stats = stats.withColumn(f"l{i}{j}", value)
    return stats.drop(*(f"v{i}{j}" for i in _DIMS for j in range(i + 1)))


def _start(rows: DataFrame) -> DataFrame:
    """Coordinate-wise medians and quartile spreads of every group."""
    quartiles = [
        F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in _DIMS
    ]
    stats = rows.groupBy(*GROUP).agg(F.count("*").alias("n"), *quartiles)
    values = [F.col(f"q{i}")[1].alias(f"m{i}") for i in _DIMS]
    for i in _DIMS:
        spread = (F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349
        values += [F.lit(0.0).alias(f"v{i}{j}") for j in range(i)]
        values.append((spread * spread + RIDGE[i]).alias(f"v{i}{i}"))
    return _cholesky(stats.select(*GROUP, "n", *values))


def _concentrate(rows: DataFrame, shape: DataFrame, halves_path: str) -> DataFrame:
    """Centre and covariance of the half of each group nearest to the current centre."""
    near = _with_distance(rows, shape).drop("n")
    halves = near.groupBy(*GROUP).agg(
        F.count("*").alias("n"), F.percentile_approx("d2", 0.5, 1000).alias("middle")
    )
    # Stored, so that its small size is known and the rows of a large group need not meet in one task.
    half = _join_groups(near, write_and_reload(halves, halves_path))
    means = [F.avg(f"x{i}").alias(f"m{i}") for i in _DIMS]
    spreads = [
        (F.covar_pop(f"x{i}", f"x{j}") / HALF_SAMPLE_SHARE + (RIDGE[i] if i == j else 0.0)).alias(f"v{i}{j}")
        for i in _DIMS
        for j in range(i + 1)
    ]
    stats = half.where("d2 <= middle").groupBy(*GROUP)
    return _cholesky(stats.agg(F.first("n").alias("n"), *means, *spreads))


def _narrowest(shape: DataFrame) -> DataFrame:
    """For every language and source the narrowest shape that rests on enough documents."""
    own = shape.where("level = 0").select(F.col("lang_key").alias("lang"), F.col("source_key").alias("source"))
    usable = shape.where((F.col("n") >= MIN_GROUP) | (F.col("level") == WHOLE_TABLE))
    values = F.struct(*(c for c in shape.columns if c not in GROUP))
    found = _join_groups(_in_groups(own), usable).groupBy("lang", "source")
    return found.agg(F.min_by(values, "level").alias("best")).select(
        F.lit(0).alias("level"), F.col("lang").alias("lang_key"), F.col("source").alias("source_key"), "best.*"
    )


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, :data:`STATS`, ``base_failed``, ``distance`` and ``kept``."""
    run_dir = new_run_dir(docs.sparkSession, "quality")
    stored = write_and_reload(text_statistics(docs), f"{run_dir}/statistics")
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    rows = stored.select(
        "doc_id",
        *STATS,
        F.lit(0).alias("level"),
        F.col("lang").alias("lang_key"),
        F.col("source").alias("source_key"),
        base_failed.alias("base_failed"),
        *(value.cast("double").alias(f"x{i}") for i, value in enumerate(_vector())),
    )
    sound = rows.where("NOT base_failed")
    vectors = sound.select(
        F.col("lang_key").alias("lang"), F.col("source_key").alias("source"), *(f"x{i}" for i in _DIMS)
    )
    # Copies go before the rows are tripled, and again where sources of a language share a vector.
    distinct = _in_groups(vectors.distinct()).drop("lang", "source").distinct()
    grouped = write_and_reload(distinct, f"{run_dir}/vectors")
    shape = write_and_reload(_start(grouped), f"{run_dir}/shape-0")
    for step in range(1, CONCENTRATION_STEPS + 1):
        shape = write_and_reload(
            _concentrate(grouped, shape, f"{run_dir}/halves-{step}"), f"{run_dir}/shape-{step}"
        )
    judged = _with_distance(sound, write_and_reload(_narrowest(shape), f"{run_dir}/narrowest"))
    inside = (F.col("n") < MIN_GROUP) | (F.col("d2") <= MAX_DISTANCE)
    columns = ["doc_id", *STATS, "base_failed"]
    return judged.select(*columns, F.col("d2").alias("distance"), inside.alias("kept")).union(
        rows.where("base_failed").select(
            *columns, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept")
        )
    )
