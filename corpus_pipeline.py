"""From raw documents to token files for training, in five stages.

Each stage takes ``(spark, docs, data_dir)``, works on all documents that the one
before it kept, and returns the same columns; the last returns a description of
the token files. ``run`` writes every stage's result to shared storage and
starts the next one from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm.contamination import contained_items
from eventide.llm.language import fit_languages, identify_languages
from eventide.llm.queries import mix_documents, pack_documents, training_half
from eventide.llm.simhash import near_duplicates
from eventide.llm.tables import read_corpus, stored


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but those whose doc_id is in ``dropped``; documents without an id stay."""
    return docs.join(stored(dropped.select("doc_id").distinct()), "doc_id", "left_anti").select(*docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no learned language: without letters, or far from all of them."""
    return _without(docs, identify_languages(docs, fit_languages(training_half(docs))).where("rejected"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document, by doc_id, of each group of near-duplicates."""
    return _without(docs, near_duplicates(docs).where("doc_id <> component_id"))


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return _without(docs, contained_items(docs, read_corpus(spark, data_dir, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics reach their target shares."""
    return _without(docs, mix_documents(docs).where("not sampled"))


def token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents' token ids and describe them: start, count and checksum of each."""
    return pack_documents(spark, docs)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", distinct_documents),
    ("benchmarks", clean_of_benchmarks),
    ("mixing", mixed),
    ("token_files", token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_corpus(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
