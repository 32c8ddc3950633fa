"""The stages from raw documents to packed windows.  All texts are made up for the tests."""

import pytest

import corpus_pipeline
from tests.llm.test_corpus_operators import DOCS, prose


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 200)
    rows = [(i, prose(i, 100 + i), "en", "a", 1) for i in range(10, 70)]
    rows += [
        (3, base, "en", "a", 1),
        (2, base + " tail", "en", "a", 1),
        (None, base + " end", "en", "a", 1),
        (10, prose(100, 150), "en", "a", 1),
        (None, prose(101, 150), "en", "a", 1),
        (None, prose(102, 150), None, "a", 1),
        (11, prose(11, 111), "en", "a", 1),
        (5, "too short", "en", "a", 1),
        (6, None, "en", "a", None),
        (7, "", None, None, 0),
    ]
    return spark.createDataFrame(rows, DOCS)


def texts(frame):
    return sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in frame.collect())


def test_quality_keeps_rows_without_an_id_of_their_own(spark, docs):
    kept = corpus_pipeline.keep_good_quality(spark, docs, "")
    assert kept.columns == docs.columns
    assert texts(kept) == texts(docs.where("length(text) > 20"))


def test_one_document_of_each_group_stays(spark, docs):
    long = docs.where("length(text) > 20")
    kept = corpus_pipeline.keep_one_of_each_group(spark, long, "")
    base = prose(1, 200)
    expected = [t for t in dict.fromkeys(texts(long)) if t[2] not in (base, base + " end")]
    assert kept.columns == docs.columns
    assert texts(kept) == expected


def test_the_pipeline_packs_every_clean_document(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {None, 2, *range(10, 70)}
    assert sum(r.length for r in packed if r.doc_id == 12) == next(r.doc_tokens for r in packed if r.doc_id == 12)


def test_empty_documents_give_no_windows(spark, docs, tmp_path):
    docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
