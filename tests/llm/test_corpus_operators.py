"""The corpus operators against brute force, exact round trips and odd rows.

All texts, pages and personal data here are made up for the tests.
"""

import os
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from revlens.llm import (
    html_text,
    language,
    neardup,
    neighbours,
    packing,
    pii,
    quality,
    subwords,
    token_counts,
    toxicity,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    base = prose(1, 200)
    rows = [
        (1, base, "en", "a", 1),
        (2, base, "en", "a", 1),
        (2, base, "en", "a", 1),
        (3, base.upper() + " tail", None, None, None),
        (4, prose(2, 200), "en", "a", 1),
        (5, None, "en", "a", 0),
        (6, "", "en", "a", 0),
        (7, " \n\t ", "en", "a", 3),
        (8, "two words", "en", "a", 9),
        (None, prose(3, 80), "en", "a", 1),
        (9, "x" * 50_000, "en", "a", 50_000),
    ]
    return spark.createDataFrame(rows, DOCS)


def test_piece_counts_equal_greedy_longest_match():
    pieces = ["a", "ab", "abc", "b", "c", "bcd", "d", "cda"]
    counter = token_counts.PieceCounter(pieces)
    rng = random.Random(5)
    for _ in range(500):
        word = "".join(rng.choices("abcd", k=rng.randint(1, 12)))
        rest, expected = word, 0
        while rest:
            rest = rest[max(n for n in range(1, 4) if rest[:n] in pieces) :]
            expected += 1
        assert counter.count(word) == expected
    assert counter.count("abx") == 1


def test_piece_counts_of_odd_rows(odd_docs):
    counted = token_counts.count_pieces(F.col("text"), tokenizer_file("byte_bpe_50k.json"))
    rows = {r.doc_id: r.c for r in odd_docs.select("doc_id", counted.alias("c")).collect()}
    assert rows[5].n_pieces == rows[6].n_pieces == rows[7].n_pieces == 0
    assert rows[8].n_words == 2 and rows[8].n_pieces == 2


def test_subwords_round_trip():
    vocabulary = subwords.load_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    texts = ["", None, " ", "  two  spaces ", "naïve café\n\tline", "▁ mark", "日本 🙂", "a" * 3000]
    for text, ids in zip(texts, subwords.encode_texts(texts, vocabulary)):
        assert subwords.decode_ids(ids, vocabulary) == (text or "")


def test_shared_prefixes_do_not_change_the_segmentation():
    vocabulary = subwords.load_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    words = {" " + w for w in prose(4, 300).split()} | {" inter", " internal", " international"}
    together = subwords.encode_words(words, vocabulary)
    assert all(subwords.encode_words({w}, vocabulary)[w] == ids for w, ids in together.items())


def test_main_text_leaves_out_boilerplate():
    page = (
        "<html><body><nav><a href='/'>Home</a></nav><div class='ad'>Buy now</div><article>"
        "<h1>Title &amp; more</h1><p>First   part<br>goes <b>on</b>.<p>Second.</article>"
        "<div id='comments'><p>Reader says hello</p></div><script>var t='</p>';</script>"
        "<footer>&copy; site</footer></body></html>"
    )
    assert html_text.main_text(page) == "Title & more\nFirst part goes on.\nSecond."
    body = "<p>A long first paragraph of the text.</p><p>And a second one, also long enough.</p>"
    plain = f"<body><ul><li><a href='/'>Home</a></li></ul><div>{body}</div></body>"
    assert html_text.main_text(plain).count("\n") == 1
    assert "Home" not in html_text.main_text(plain)
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p>") == ""
    assert html_text.main_text("<div>" * 5000 + "deep") == "deep"


def test_main_text_has_all_sections_of_a_page_without_article():
    texts = [f"Paragraph {i} " + "tells a part of the story. " * (2 + i % 4) for i in range(10)]
    parts = ["".join(f"<p>{t}</p>" for t in texts[at : at + 5]) for at in (0, 5)]
    sections = f"<h1>Title</h1><div>{parts[0]}</div> <h2>More</h2> <div>{parts[1]}</div>"
    menu = "<ul><li><a href='/'>Home</a></li><li><a href='/b'>Blog</a></li></ul>"
    expected = ["Title", *(t.strip() for t in texts[:5]), "More", *(t.strip() for t in texts[5:])]
    for page in (sections, f"<div><div>{sections}</div></div>"):
        html = f"<html><body>{menu}{page}{menu}<div>Site 2020</div></body></html>"
        assert html_text.main_text(html).split("\n") == expected


def test_main_text_survives_names_and_forms_around_it():
    text = "".join(f"<p>Sentence {i} of a long article that goes on, and on.</p>" for i in range(6))
    title, menu = "<h1>The title</h1>", "<div class='site-header'><a href='/'>Home</a></div>"
    answers = "<div class='comment-list'><p>First reader says a thing.</p></div>"
    search = "<form action='/find'>Search this site <input name='q'></form>"
    expected = ["The title", *(f"Sentence {i} of a long article that goes on, and on." for i in range(6))]
    for page in (
        f"{menu}<div class='content has-sidebar'><article>{title}{text}</article></div>{answers}",
        f"{menu}<div class='comments-closed'><article>{title}{text}{answers}</article></div>",
        f"{menu}<article>{title}" + text.replace("<p>", "<div class='elementor-widget-container'><p>").replace(
            "</p>", "</p></div>") + "</article>",
        f"{menu}<article><div class='post-header'>{title}</div>{text}{search}</article>",
        f"<form id='page'>{menu}<article>{title}{text}</article>{answers}</form>",
        f"{search}<form id='page'>{menu}<div>{title}{text}</div>{answers}</form>",
    ):
        assert html_text.main_text(f"<html><body>{page}</body></html>").split("\n") == expected, page


def test_main_text_of_pages_that_leave_the_head_open():
    text = "<p>A paragraph of the text.</p><p>And a second one.</p>"
    for start in ("<body>", "", "<body class='x'><div>"):
        page = f"<html><head><meta charset='utf-8'><title>Name</title>\n{start}<article>{text}</article>"
        assert html_text.main_text(page) == "A paragraph of the text.\nAnd a second one."
    assert html_text.main_text("<head><title>Name</title>Bare text") == "Bare text"


def test_personal_data_is_confirmed_by_validators():
    text = "mail a.b@c.org, _d@e.fr; card 4111 1111 1111 1111 or 4111 1111 1111 1112; 1.2.3.4 1.2.3.400 +44 20 7946 0000"
    kinds = [(k, text[a:b]) for k, a, b, _ in pii.find_spans(text)]
    assert kinds == [
        ("email", "a.b@c.org"),
        ("email", "_d@e.fr"),
        ("ip", "1.2.3.4"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+44 20 7946 0000"),
    ]
    assert [k for k, *_ in pii.find_spans("GB82 WEST 1234 5698 7654 32")] == ["iban"]
    assert pii.mask_spans(text, pii.find_spans(text)).startswith("mail [EMAIL], [EMAIL];")
    assert pii.find_spans(None) == pii.find_spans("") == []


def test_emails_equal_the_plain_pattern():
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(6)
    for _ in range(3000):
        text = "".join(rng.choices("ab@.._ -", k=25))
        found = [(a, b) for k, a, b, _ in pii.find_spans(text) if k == "email"]
        assert found == [m.span() for m in plain.finditer(text)]


def test_quality_statistics_and_verdicts(odd_docs):
    rows = {r.doc_id: r for r in quality.quality_verdicts(odd_docs).collect()}
    assert rows[5].base_failed and rows[8].base_failed and not rows[5].kept
    assert rows[4].n_words == 200 and rows[4].kept
    assert quality.quality_verdicts(odd_docs.limit(0)).count() == 0


def test_quality_rejects_outliers(spark):
    rows = [(i, prose(i, 100 + i), "en", "a", 1) for i in range(60)]
    rows.append((60, prose(60, 120).replace(" ", "### "), "en", "a", 1))
    verdicts = quality.quality_verdicts(spark.createDataFrame(rows, DOCS)).collect()
    assert [r.doc_id for r in verdicts if not r.kept] == [60]


def test_quality_judges_small_groups_by_a_wider_one(spark):
    rows = [(i, prose(i, 100 + i), ("en", "de")[i % 2], f"s{i % 20}", 1) for i in range(100)]
    rows.append((100, prose(100, 120).replace(" ", "### "), "en", "s0", 1))
    rows.append((101, prose(101, 120).replace(" ", "### "), "fr", None, 1))
    verdicts = quality.quality_verdicts(spark.createDataFrame(rows, DOCS)).collect()
    assert len(verdicts) == 102
    assert sorted(r.doc_id for r in verdicts if not r.kept) == [100, 101]


def test_copies_do_not_make_other_documents_outliers(spark):
    rows = [(i, prose(i, 60 + 25 * i), "en", "a", 1) for i in range(60)]
    rows += [(i, rows[0][1], "en", "a", 1) for i in range(60, 180)]
    verdicts = quality.quality_verdicts(spark.createDataFrame(rows, DOCS)).collect()
    assert len(verdicts) == 180 and all(r.kept for r in verdicts)


def test_toxicity_learns_insults(spark):
    rows = [(i, prose(i, 40) + (" you blorf." if i % 4 == 0 else ""), None, None, None) for i in range(80)]
    rows.append((80, None, None, None, None))
    docs = spark.createDataFrame(rows, DOCS)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).where("doc_id < 60")
    model = toxicity.fit_toxicity(docs, labels)
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, model).collect()}
    assert all(found[i] == (i % 4 == 0) for i in range(60, 80)) and found[80] == 0
    assert toxicity.clause_score(["not", "blorf"], {"blorf": 4.0}) < toxicity.clause_score(["blorf"], {"blorf": 4.0})


def test_clauses_are_scored_by_the_composed_grammar():
    def score(clause):
        return toxicity.clause_score(clause.split(), {"blorf": 4.0})

    assert score("you blorf") == score("blorf you") > score("blorf") > score("he said blorf") - 1 > 0
    assert score("blorf") > score("not blorf") > 0
    assert score("kill you") == score("you will kill") > score("she said kill you") > 0
    assert score("kill") == score("you") == score("never kill you") == score("") == 0


def test_the_composed_grammar_equals_its_parts_in_turn():
    parts = (toxicity.DENIAL, toxicity.QUOTATION, toxicity.MENACE, toxicity.AIM)
    rng = random.Random(9)
    for _ in range(500):
        states, state = [0] * len(parts), 0
        for symbol in rng.choices(["negation", "report", "target", "threat", "insult"], k=8):
            state, written, weight = toxicity.GRAMMAR[state, symbol]
            total = 0.0
            for i, part in enumerate(parts):
                states[i], symbol, more = part.get((states[i], symbol), (states[i], symbol, 0.0))
                total += more
            assert (written, weight) == (symbol, total)


def test_neighbours_against_brute_force(spark):
    points = np.random.default_rng(1).normal(size=(600, 16))
    points[100:160] = points[100]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [1.0, None] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, "vec_id % 20 = 0", count=10, searched_share=1.0).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(by_query) == list(range(0, 600, 20))
    for query, ids in by_query.items():
        scores = (points * points[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(600), -scores)) if i != query]
        assert ids == order[:10]
    assert neighbours.nearest_neighbours(table.limit(0), "true").count() == 0


def test_a_longer_stray_vector_leaves_the_others_in(spark):
    points = np.random.default_rng(2).normal(size=(40, 8))
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(40, [1.0] * 9)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, "true", count=3, searched_share=1.0).collect()
    assert len(found) == 120 and all(r.query_id < 40 and r.vec_id < 40 for r in found)


def test_packing_places_every_id_once(spark, odd_docs):
    rows = packing.pack_documents(odd_docs, tokenizer_file("byte_bpe_50k.json"), window=64).collect()
    assert len({r.doc_id for r in rows}) == 10
    windows = {}
    for r in rows:
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in windows.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64
    long = sorted((r.start, r.length) for r in rows if r.doc_id == 4)
    assert sum(n for _, n in long) == next(r.doc_tokens for r in rows if r.doc_id == 4)


def test_near_duplicates_of_odd_rows(odd_docs):
    rows = neardup.near_duplicates(odd_docs).collect()
    groups = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == 11 and groups[1] == groups[2] == groups[3] == 1
    assert all(groups[i] == i for i in (4, 5, 6, 7, 8, 9))
    assert neardup.near_duplicates(odd_docs.limit(0)).count() == 0


def test_languages_fuse_text_and_declaration(spark):
    words = {"en": "the and of house with where", "de": "der und von haus mit straße"}
    rows = []
    for i in range(60):
        lang = ("en", "de")[i % 2]
        rows.append((i, " ".join(random.Random(i).choices(words[lang].split(), k=40)), lang, "h", 1))
    docs = spark.createDataFrame(rows + [(60, None, "en", None, 0), (61, "12 34 %%", "de", "h", 8)], DOCS)
    model = language.fit_languages(docs)
    found = language.identify_languages(docs, model, F.col("text"), F.col("source"), declared=F.lit("en"))
    by_id = {r.row.doc_id: r.language for r in found.collect()}
    assert all(by_id[i] == ("en", "de")[i % 2] for i in range(60))
    assert by_id[60] == by_id[61] == language.UNKNOWN


def test_every_language_has_a_place_among_the_training_texts(spark):
    rows = [(prose(i, 20), "en") for i in range(300)] + [(prose(1, 20), "en")] * 300
    rows += [(prose(i, 20), "es") for i in range(400, 405)]
    table = spark.createDataFrame(rows, "text string, lang string")
    drawn = [tuple(r) for r in language.training_texts(table, max_texts=40).collect()]
    assert len(drawn) == len(set(drawn)) == 45
    assert sum(lang == "es" for _, lang in drawn) == 5
    assert language.fit_languages(table, max_texts=40).languages == ("en", "es")


def test_large_buckets_lose_no_link(spark):
    words = prose(8, 1500).split()
    texts = [" ".join(words[30 * i : 30 * i + 400]) for i in range(36)]
    texts += [" ".join(words[:300] + prose(i, 40).split()) for i in range(100, 136)]
    sets = [set(neardup.shingle_set(t, 5).tolist()) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r.component_id for r in neardup.near_duplicates(docs).collect()}
    assert [found[i] for i in range(len(texts))] == group


def test_blocks_of_a_bucket_meet_in_pairs(spark):
    members = spark.createDataFrame([(i, i, 1, 8) for i in range(30)], "node long, root long, band long, parts long")
    rows = [(i, np.array([i // 2 + 1], np.uint64).tobytes(), bytes([i // 2] * 20)) for i in range(30)]
    table = spark.createDataFrame(rows, "node long, shingles binary, sig binary")
    pairs = {tuple(r) for r in neardup._open_links(members, table, 0.8).collect()}
    assert pairs == {(i, i + 1) for i in range(0, 30, 2)}


def test_packing_encodes_a_bounded_amount_of_text_at_a_time(monkeypatch):
    sizes = []

    def encode(texts, *_):
        sizes.append(sum(map(len, texts)))
        return [np.zeros(1, dtype=np.int32) for _ in texts]

    monkeypatch.setattr(packing, "encode_distinct", encode)
    docs = pd.DataFrame({"doc_id": range(5), "text": ["a" * 1_500_000] * 5})
    found = pd.concat(packing._tokenize("unused", 1024)(iter([docs])))
    assert list(found["doc_id"]) == list(range(5))
    assert max(sizes) <= 4_000_000
