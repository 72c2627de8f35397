"""Stages of the corpus pipeline on small rows, made up for the tests, with odd ones among them."""

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
NOTICE = "this notice stands below every page of the site"
PASSAGE = "which of these seven rivers flows north through the old harbour town before it meets the sea"


@pytest.fixture()
def documents(spark):
    return lambda *rows: spark.createDataFrame([(k, text, "en", None, len(text or "")) for k, text in rows], COLUMNS)


def kept(docs):
    return sorted((r.doc_id, r.text) for r in docs.collect())


def test_repeated_lines_go_with_the_documents_they_leave_blank(spark, documents):
    docs = documents((1, f"first words of one page\n{NOTICE}"), (2, f"{NOTICE}\n \t\n{NOTICE}"), (3, f"something else entirely here\n{NOTICE}"), (4, ""))
    got = pipeline.drop_repeated_lines(spark, docs, "")
    assert got.columns == docs.columns
    assert kept(got) == [(1, f"first words of one page\n{NOTICE}"), (3, "something else entirely here"), (4, "")]
    assert {r.doc_id: r.n_chars for r in got.collect()}[3] == 28


def test_one_of_each_group_of_near_duplicates_stays(spark, documents):
    text = " ".join(f"word{k}" for k in range(60))
    docs = documents((5, text), (3, text), (4, f"{text} more"), (6, "an unlike text of its own with some words"), (7, None), (8, ""), (9, ""))
    got = pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(r.doc_id for r in got.collect()) == [3, 6, 7, 8, 9]


def test_documents_with_benchmark_passages_go(spark, documents, tmp_path):
    spark.createDataFrame([(1, PASSAGE), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents((1, f"They asked: {PASSAGE.upper()}?"), (2, " ".join(PASSAGE.split()[:9])), (3, None), (4, ""), (5, "clean"), (5, "clean"))
    got = pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert got.columns == docs.columns
    assert sorted(r.doc_id for r in got.collect()) == [2, 3, 4, 5, 5]
