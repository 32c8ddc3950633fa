"""Hard negatives, phrases and fingerprints against brute force on made-up rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import fingerprints, hard_negatives, phrases

VECTORS = "vec_id long, embedding array<float>, label int, planes string"
DOCS = "doc_id long, text string, lang string, chunk string, n long"


def test_looked_up_scores_are_inner_products():
    rng = np.random.default_rng(1)
    rows = hard_negatives.matrix(list(rng.integers(-300, 300, (70, 13))), 13)
    anchors = hard_negatives.matrix(list(rng.integers(-300, 300, (9, 13))), 13)
    planes = hard_negatives.pack_planes(rows, 10)
    assert (hard_negatives.inner_products(anchors, planes) == rows @ anchors.T).all()


def brute_negatives(rows):
    kept = {(i, tuple(v), l) for i, v, l, _ in rows if None not in (i, v, l) and None not in v and np.isfinite(v).all()}
    kept = [(i, np.floor(np.float32(v).astype(float) * 256).astype(int), l) for i, v, l in kept]
    found = set()
    for i, anchor, label in kept:
        if i % 5:
            continue
        scored = sorted((-int(v @ anchor), j, l) for j, v, l in kept if j != i)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            band = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p]
            found |= {(i, positive, r, j, -p, -s) for r, (s, j, _) in enumerate(band[:10], 1)}
    return found


def test_hard_negatives_equal_brute_force_on_odd_rows(spark):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=10)
    rows = [(i, (centre + rng.normal(size=10)).round(1).tolist(), int(rng.integers(3)), "x") for i in range(120)]
    rows += [(200 + i, rows[3][1], i % 3, "x") for i in range(30)]  # ties
    rows += [rows[5], rows[7]]
    rows += [(300, None, 1, "x"), (305, [float("nan")] * 10, 1, "x"), (310, [None] * 10, 1, "x")]
    rows += [(315, rows[0][1], None, "x"), (None, rows[0][1], 1, "x"), (320, [0.0] * 10, 1, "x")]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, VECTORS), "vec_id % 5 = 0")
    expected = brute_negatives(rows)
    assert len(expected) > 500
    assert {tuple(r) for r in found.collect()} == expected


def test_hard_negatives_of_empty_and_of_huge_vectors(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], VECTORS), "true").count() == 0
    huge = spark.createDataFrame([(1, [1e12], 1, "x"), (2, [1e12], 1, "x")], VECTORS)
    with pytest.raises(ValueError, match="64 bits"):
        hard_negatives.mine_hard_negatives(huge, "true")


def brute_phrases(rows, count):
    counts, words = {}, Counter()
    for _, text, lang, _, _ in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            found = re.findall(r"[^ \t]+", piece)
            words[lang] += len(found)
            held = counts.setdefault(lang, Counter())
            held.update(tuple(found[i : i + n]) for n in range(1, 5) for i in range(len(found) - n + 1))
    result = set()
    for lang, held in counts.items():
        candidates = {p: a for p, a in held.items() if len(p) > 1 and a >= 30}
        rows = []
        for p, a in candidates.items():
            longer = [q for q in candidates if len(q) > len(p) and f" {' '.join(p)} " in f" {' '.join(q)} "]
            if all(100 * candidates[q] < 80 * a for q in longer):
                parts = [(held[p[:k]], held[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min((2000000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(parts))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:count], 1):
            result.add((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return result


def test_phrases_equal_brute_force_on_odd_rows(spark):
    rng = random.Random(3)
    words = ["New", "york", "city", "été", "a b", "x", "of", "the", "hall", "town"]
    rows = []
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n"]) for _ in range(40))
        rows.append((i, text + "New York City hall", rng.choice(["en", "en", "en", None]), "c", 1))
    rows += [(1, None, "en", "c", 1), (2, "", "en", "c", 1), (3, " \n.", "de", "c", 1), rows[0], rows[0]]
    rows.append((4, "one two three four five " * 20_000, "long", "c", 1))
    found = phrases.find_collocations(spark.createDataFrame(rows, DOCS), 40)
    expected = brute_phrases(rows, 40)
    assert len(expected) > 40
    assert {tuple(r) for r in found.collect()} == expected


def test_phrases_of_a_table_without_text(spark):
    assert phrases.find_collocations(spark.createDataFrame([], DOCS)).count() == 0
    assert phrases.find_collocations(spark.createDataFrame([(1, None, None, "c", 1)], DOCS)).count() == 0


def test_full_tiles_and_sorted_coordinates_count_alike(monkeypatch):
    rng = np.random.default_rng(4)
    first, second = (rng.geometric(0.001, 50_000) * 30 - 30 for _ in range(2))
    expected = Counter(zip(first.tolist(), second.tolist()))
    for full in (1, 10**9):
        monkeypatch.setattr(phrases, "FULL_TILE", full)
        codes, counts = phrases.count_pairs(first, second, 20)
        assert {(c >> 20, c & 0xFFFFF): n for c, n in zip(codes.tolist(), counts.tolist())} == expected


def test_scores_stay_exact_beyond_64_bits(spark):
    a, left, right = 9_000_000_000_001, 9_000_000_000_007, 9_100_000_000_003
    rows = [("en", "x y", 2, a), ("en", "x", 1, left), ("en", "y", 1, right)]
    scored = phrases.score_phrases(spark.createDataFrame(rows, "lang string, phrase string, size int, a long"))
    assert scored.first()["score"] == 2_000_000 * a // (left + right)


def test_fingerprints_follow_paragraphs():
    rng = random.Random(5)
    lines = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(30)) for _ in range(40)]
    whole = fingerprints.fingerprint_text("\n".join(lines))
    assert whole == fingerprints.fingerprint_text("\n".join(reversed(lines)))
    some, rest = (fingerprints.fingerprint_text("\n".join(part)) for part in (lines[:10], lines[10:]))
    assert fingerprints.combine(some, rest) == whole
    assert fingerprints.combine(whole, some, -1) == rest
    assert 0.75 < fingerprints.compare(whole, rest) < 0.98
    assert fingerprints.compare(some, rest) < 0.3


def test_fingerprints_of_odd_texts(spark):
    texts = [None, "", "\n", "one", "one ", "ü\U0001f600", "same line\n" * 100_000, "same line\n" * 50_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(1)
    found = rows.withColumn("f", fingerprints.fingerprint(F.col("text")))
    found = found.withColumn("twice", fingerprints.with_paragraphs(F.col("f"), F.col("f")))
    found = found.withColumn("f2", fingerprints.without_paragraphs(F.col("twice"), F.col("f")))
    found = {r.doc_id: r for r in found.withColumn("own", fingerprints.likeness(F.col("f"), F.col("f2"))).collect()}
    assert all(r.f == r.f2 and r.own == 1.0 for r in found.values())
    assert found[0].f == found[1].f
    assert len({r.f for r in found.values()}) == len(texts) - 1
