"""Each stage of the pipeline drops what it should, and nothing else, from a table with odd rows."""

import os

import pytest

import corpus_pipeline as pipeline

COPY, LEAK, NO_LETTERS, NO_TEXT, EMPTY = range(900_001, 900_006)


@pytest.fixture(scope="module")
def docs(spark):
    """Recorded documents, and made-up ones: a copy, one with a benchmark item, and three without words."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    table = spark.read.parquet(f"{folder}/documents.parquet")
    item = spark.read.parquet(f"{folder}/benchmark.parquet").where("length(text) > 100").orderBy("item_id").first()["text"]
    source = table.where("lang = 'en' and length(text) > 500").orderBy("doc_id").first()
    texts = {COPY: source["text"], LEAK: f"{source['text'][:300]}\n{item}\n", NO_LETTERS: "12 - ½ ² 7", NO_TEXT: None, EMPTY: ""}
    odd = spark.createDataFrame([(i, t, None, None, None) for i, t in texts.items()], table.schema)
    return table.unionByName(odd), folder


def ids(df):
    return {r["doc_id"] for r in df.select("doc_id").collect()}


def left_by(spark, docs, name):
    table, folder = docs
    kept = dict(pipeline.STAGES)[name](spark, table, folder)
    assert kept.columns == table.columns
    found, everything = ids(kept), ids(table)
    assert found <= everything
    return found, everything


def test_language_drops_texts_without_letters(spark, docs):
    found, everything = left_by(spark, docs, "language")
    assert not found & {NO_LETTERS, NO_TEXT, EMPTY} and COPY in found
    assert len(found) > 0.9 * len(everything)


def test_one_of_each_group_of_copies_stays(spark, docs):
    found, _ = left_by(spark, docs, "near_duplicates")
    texts = [(r["doc_id"], r["text"] or "") for r in docs[0].collect()]
    first = {}
    for i, text in sorted(texts):
        first.setdefault(text, i)
    assert found <= set(first.values()) and COPY not in found
    assert len(found & {NO_LETTERS, NO_TEXT, EMPTY}) >= 1
    assert len(found) > 0.8 * len(first)


def test_documents_with_benchmark_items_go(spark, docs):
    found, everything = left_by(spark, docs, "benchmarks")
    assert LEAK not in found and {COPY, NO_LETTERS, NO_TEXT, EMPTY} <= found
    assert len(found) > 0.8 * len(everything)


def test_mixing_keeps_its_share(spark, docs):
    found, everything = left_by(spark, docs, "mixing")
    assert 0.5 * len(everything) < len(found) < 0.95 * len(everything) and not found & {NO_TEXT, EMPTY}


def test_token_files_hold_every_document_in_order(spark, docs):
    table, folder = docs
    rows = dict(pipeline.STAGES)["token_files"](spark, table, folder).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in rows] == sorted(ids(table))
    start = 0
    for r in rows:
        assert r["start"] == start
        start += r["n_tokens"]
    assert {r["doc_id"]: r["n_tokens"] for r in rows}[EMPTY] == 1
