"""Near-duplicate groups of documents by circulant MinHash.

A document's set holds its distinct word shingles.  One fixed permutation
scatters the shingles, a second one, shifted by one place per coordinate,
gives all signature coordinates.  Documents with the same set form one class;
classes that share a band of their signatures are compared on their full sets,
and linked classes are joined into components.  In large buckets a few centers
meet all members first; members that are then still in different components
are compared with each other, so no bucket is cut short.

Documents without words have an empty set and link with nothing.  Null ids are
kept and never name a component that has another id.  An empty table gives an
empty result.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from revlens.sources.storage import new_run_dir, write_and_reload

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 25
ROWS = 5
SMALL_BUCKET = 24
CENTERS = 4
BLOCK_MEMBERS = 1024
# A pair at the threshold falls this far below it in the signature estimate with odds under 1e-6.
ESTIMATE_SLACK = 0.2
# A longer signature estimates closely enough for a smaller allowance at the same odds.
LONG_SIGNATURE = 640
LONG_SLACK = 0.08

_UNIVERSE = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


@functools.lru_cache(maxsize=16)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


@functools.lru_cache(maxsize=2)
def _shifted_permutations(size: int) -> np.ndarray:
    """Row s holds the second permutation's values at s, s+1, ... for every coordinate."""
    values = np.random.default_rng(7).permutation(_UNIVERSE).astype(np.int32)
    wrapped = np.concatenate([values, values[: size - 1]])
    return np.lib.stride_tricks.sliding_window_view(wrapped, size)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of a text.

    Only A-Z are lower-cased and only ASCII white space parts words.  A text
    with fewer than ``width`` words has its whole word sequence as one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    width = min(width, len(words))
    joined = np.frombuffer(b" ".join(words), dtype=np.uint8).astype(np.uint64)
    size = 1 << max(16, len(joined).bit_length())
    sums = np.zeros(len(joined) + 1, dtype=np.uint64)
    np.cumsum((joined + np.uint64(1)) * _powers(_BASE, size)[: len(joined)], out=sums[1:])
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - width + 1]
    ends = ends[width - 1 :]
    hashes = (sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts]
    return np.unique(_mix(hashes + (ends - starts).astype(np.uint64)))


def signature(shingles: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """Minimum of every shifted permutation over a non-empty set."""
    places = (shingles & np.uint64(_UNIVERSE - 1)).astype(np.int64)
    table = _shifted_permutations(size)
    parts = [table[places[i : i + 4096]].min(axis=0) for i in range(0, len(places), 4096)]
    return np.minimum.reduce(parts)


def _band_keys(sig: np.ndarray) -> np.ndarray:
    key = np.arange(BANDS, dtype=np.uint64)
    for column in sig.reshape(BANDS, ROWS).T:
        key = _mix(key * np.uint64(_BASE) + column.astype(np.uint64))
    return key.view(np.int64)


def set_hash(shingles: np.ndarray) -> int:
    """One 64-bit value that stands for a whole set."""
    return int(_mix(shingles * np.uint64(_BASE)).sum(dtype=np.uint64).view(np.int64))


def _sign(width: int):
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = shingle_set(text, width)
                if len(found):
                    sig = signature(found)
                    # The low bytes tell coordinates apart well enough to estimate a similarity.
                    low = sig.astype(np.uint8).tobytes()
                    rows.append((doc_id, len(found), set_hash(found), _band_keys(sig), low))
                else:
                    rows.append((doc_id, 0, None, None, None))
            out = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "node", "bands", "sig"])
            yield out.astype({"doc_id": "Int64", "node": "Int64"})

    return sign


def _candidate_pairs(classes: DataFrame) -> DataFrame:
    """Distinct pairs of classes that share a band.

    Small buckets give all their pairs.  In larger ones every member meets
    several centers, drawn by different hashes, so pairs grow with the rows;
    :func:`_open_links` finds what these leave open.
    """
    entries = classes.select("node", F.explode("bands").alias("band"))
    draws = [
        F.min(F.struct(F.xxhash64("node", F.lit(i)).alias("draw"), "node")).alias(f"c{i}")
        for i in range(CENTERS)
    ]
    buckets = entries.groupBy("band").agg(F.count("*").alias("n"), *draws).where("n > 1")
    centers = F.array(*(F.col(f"c{i}.node") for i in range(CENTERS)))
    joined = entries.join(buckets.select("band", "n", centers.alias("centers")), "band")
    large = joined.where(F.col("n") > SMALL_BUCKET).select(
        "node", F.explode("centers").alias("other")
    )
    small = joined.where(F.col("n") <= SMALL_BUCKET).groupBy("band").agg(
        F.collect_list("node").alias("members")
    )
    paired = small.select("members", F.explode("members").alias("node")).select(
        "node", F.explode("members").alias("other")
    )
    return (
        large.union(paired)
        .where("node <> other")
        .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
        .distinct()
    )


def shared_hashes(a: np.ndarray, b: np.ndarray) -> int:
    """Number of hashes that two sorted sets share."""
    at = np.minimum(np.searchsorted(a, b), len(a) - 1)
    return int((a[at] == b).sum())


def _compare_blocks(similarity: float):
    percent = round(100 * similarity)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """Pairs of different components that are similar: first by signature, then by full set."""
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        nodes, roots, blocks = (group[c].to_numpy() for c in ("node", "root", "block"))
        sigs = np.frombuffer(b"".join(group["sig"]), np.uint8).reshape(len(group), -1)
        within = group["i"].iat[0] == group["j"].iat[0]
        names, counts = np.unique(roots, return_counts=True)
        largest = roots == names[counts.argmax()]
        found = []
        for k in np.flatnonzero(~largest):
            others = (roots != roots[k]) & (largest | (np.arange(len(group)) > k))
            if not within:
                others &= blocks != blocks[k]
            others = np.flatnonzero(others)
            agreement = (sigs[others] == sigs[k]).mean(axis=1)
            for n in others[agreement >= similarity - LONG_SLACK]:
                shared = shared_hashes(sets[k], sets[n])
                if 100 * shared >= percent * (len(sets[k]) + len(sets[n]) - shared):
                    found.append((min(nodes[k], nodes[n]), max(nodes[k], nodes[n])))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return compare


def _open_members(classes: DataFrame, roots: DataFrame) -> DataFrame:
    """Members (node, root, band, parts) of large buckets that hold several components."""
    entries = classes.join(roots, "node", "left").select(
        "node", F.coalesce("root", "node").alias("root"), F.explode("bands").alias("band")
    )
    buckets = entries.groupBy("band").agg(
        F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high")
    )
    unsettled = buckets.where((F.col("n") > SMALL_BUCKET) & (F.col("low") < F.col("high")))
    parts = F.ceil(F.col("n") / BLOCK_MEMBERS).alias("parts")
    return entries.join(unsettled.select("band", parts), "band")


def _open_links(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between different components within the buckets of ``members``.

    Buckets are cut into blocks of bounded size, and every two blocks of a
    bucket meet in a group of their own, which gives only confirmed links.
    """
    return (
        members.join(sets, "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumn("i", F.least("block", "other"))
        .withColumn("j", F.greatest("block", "other"))
        .groupBy("band", "i", "j")
        .applyInPandas(_compare_blocks(similarity), "a long, b long")
        .distinct()
    )


@F.pandas_udf(DoubleType())
def _agreement(left: pd.Series, right: pd.Series) -> pd.Series:
    pairs = zip(left, right)
    return pd.Series(
        [np.mean(np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8)) for a, b in pairs],
        dtype=float,
    )


@F.pandas_udf(LongType())
def _shared(left: pd.Series, right: pd.Series) -> pd.Series:
    pairs = zip(left, right)
    return pd.Series(
        [shared_hashes(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) for a, b in pairs],
        dtype="int64",
    )


def _both_sides(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    left = table.select(F.col("node").alias("a"), F.col(column).alias("left"))
    right = table.select(F.col("node").alias("b"), F.col(column).alias("right"))
    return pairs.join(left, "a").join(right, "b")


def connected_components(edges: DataFrame, run_dir: str) -> DataFrame:
    """(node, root) for every node of the undirected edges (a, b); the root is the smallest node.

    Alternates two star steps, each stored under ``run_dir``, until every edge
    leads straight to its root.
    """
    step, before = 0, None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        down = hung.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        large = write_and_reload(down.distinct(), f"{run_dir}/large-{step}")
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        joined = large.join(least, "a")
        small = joined.select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            least.select("a", F.col("root").alias("b"))
        )
        edges = write_and_reload(small.where("a <> b").distinct(), f"{run_dir}/small-{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        step, before = step + 1, now


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Sets with a Jaccard similarity of at least ``similarity`` are linked;
    ``component_id`` is the smallest id reachable over links, and the document
    that bears it is kept.
    """
    spark = docs.sparkSession
    run_dir = new_run_dir(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signed = write_and_reload(
        texts.mapInPandas(
            _sign(shingle_words),
            "doc_id long, n_shingles long, node long, bands array<long>, sig binary",
        ),
        f"{run_dir}/signed",
    )
    per_class = signed.where("node IS NOT NULL").groupBy("node")
    ids = write_and_reload(
        per_class.agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size")),
        f"{run_dir}/classes",
    )
    # Any document of a class has the class's signature; the smallest id stands for it.
    chosen = signed.join(
        ids.select("node", F.col("first_id").alias("doc_id")), ["node", "doc_id"]
    ).dropDuplicates(["node"])
    classes = write_and_reload(
        chosen.select("node", "doc_id", "n_shingles", "bands", "sig"), f"{run_dir}/representatives"
    )
    percent = round(100 * similarity)

    @F.pandas_udf("shingles binary, sig binary")
    def full_set(nodes: pd.Series, column: pd.Series, size: pd.Series) -> pd.DataFrame:
        rows = []
        for node, text, length in zip(nodes, column, size):
            found = shingle_set(text, shingle_words)
            # A repeated id may bear another text too, whose set is not the one asked for.
            if set_hash(found) != node:
                rows.append((None, None))
            else:
                sig = signature(found, length).astype(np.uint8).tobytes() if length else None
                rows.append((found.tobytes(), sig))
        return pd.DataFrame(rows, columns=["shingles", "sig"], dtype=object)

    def full_sets(nodes: DataFrame, signature_size: int, name: str) -> DataFrame:
        """The whole set of every class in ``nodes``, and a signature unless its size is 0."""
        wanted = classes.join(nodes.distinct(), "node").select("node", "doc_id")
        found = full_set("node", "text", F.lit(signature_size)).alias("found")
        sets = texts.join(wanted, "doc_id").select("node", found).select("node", "found.*")
        return write_and_reload(
            sets.where("shingles IS NOT NULL").dropDuplicates(["node"]), f"{run_dir}/{name}-sets"
        )

    near = _both_sides(_candidate_pairs(classes.select("node", "bands")), classes, "sig").where(
        _agreement("left", "right") >= similarity - ESTIMATE_SLACK
    )
    pairs = write_and_reload(near.select("a", "b"), f"{run_dir}/first-pairs")
    sides = pairs.select(F.col("a").alias("node")).union(pairs.select("b"))
    compared = _both_sides(pairs, full_sets(sides, 0, "first"), "shingles").select(
        "a",
        "b",
        _shared("left", "right").alias("shared"),
        ((F.length("left") + F.length("right")) / 8).alias("total"),
    )
    similar = 100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))
    links = write_and_reload(compared.where(similar).select("a", "b"), f"{run_dir}/first-links")
    roots = connected_components(links, f"{run_dir}/first")

    members = write_and_reload(_open_members(classes, roots), f"{run_dir}/open-members")
    if not members.isEmpty():
        sets = full_sets(members.select("node"), LONG_SIGNATURE, "open")
        more = write_and_reload(_open_links(members, sets, similarity), f"{run_dir}/open-links")
        roots = connected_components(links.union(more), f"{run_dir}/all")
    rooted = ids.join(roots, "node", "left").select(
        "node", "first_id", F.coalesce("root", "node").alias("root")
    )
    names = rooted.groupBy("root").agg(F.min("first_id").alias("component"))
    named = write_and_reload(
        rooted.join(names, "root").select("node", "component"), f"{run_dir}/named"
    )
    component = F.coalesce("component", "doc_id")
    return signed.join(named, "node", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )
