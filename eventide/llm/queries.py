"""Each corpus operator applied to the tables of a data folder.

Every function takes ``(spark, data_dir)`` and works on whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .contamination import contained_items
from .exact_copies import exact_copies
from .language import fit_languages, identify_languages
from .licenses import scan_licenses
from .line_quality import fit_line_quality, score_quality
from .lines import drop_repeated_lines
from .mixing import mix, topic, word_tokens
from .prefix_tree import end_digests, prefix_tree
from .repeats import repeated_passages
from .simhash import near_duplicates
from .tables import read_corpus, shared_path
from .token_counts import count_tokens
from .token_files import read_token_counts, write_token_files
from .whitening import fit_whitening, grid_vectors, whiten

#: Ends each document in token files made with the byte-level BPE tokenizer.
END_ID = 2
#: Share of a corpus's tokens that mixing keeps.
MIXED_SHARE = 0.75
#: Documents with at least this score count as good.
GOOD_SCORE = 0.3
WHITENED_COLUMNS = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
                    "identity_error double")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def training_half(docs: DataFrame) -> DataFrame:
    """Documents that language identification learns from: all but a third, chosen by doc_id."""
    return docs.where(~held_out())


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_corpus(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; ``held_out`` marks those not learned from."""
    docs = read_corpus(spark, data_dir, "documents")
    found = identify_languages(docs, fit_languages(training_half(docs)))
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return contained_items(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence that every document states; no document is a licence file, so none speaks for others of its source."""
    docs = read_corpus(spark, data_dir, "documents")
    files = docs.select(F.concat_ws("/", "source", F.coalesce(F.col("doc_id").cast("string"), F.lit("unnamed"))).alias("path"), "text")
    return scan_licenses(files).select(F.regexp_extract("path", r"(?:^|/)(\d+)$", 1).try_cast("long").alias("doc_id"), "*")


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines that resemble earlier lines of the corpus."""
    return drop_repeated_lines(read_corpus(spark, data_dir, "documents"))


def unrepeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier documents, and a digest of the rest."""
    removed = F.aggregate(F.zip_with("ends", "starts", lambda e, s: e - s), F.lit(0).cast("long"), lambda n, x: n + x)
    return (repeated_passages(read_corpus(spark, data_dir, "documents"))
            .select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("starts").cast("long").alias("n_spans"),
                    F.sha2("kept", 256).alias("kept_sha256")))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token files and describe what the files hold."""
    return pack_documents(spark, read_corpus(spark, data_dir, "documents"))


def pack_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write ``docs`` as packed token files to shared storage and describe what they hold."""
    path = shared_path(spark)
    write_token_files(docs, path, _tokenizer("byte_bpe_50k.json"), END_ID)
    return read_token_counts(spark, path)


def repeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of identical texts."""
    return exact_copies(read_corpus(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary."""
    return count_tokens(read_corpus(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"))


def mixed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling decision for every document, flattening sources, languages and topics."""
    return mix_documents(read_corpus(spark, data_dir, "documents"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """:func:`~.mixing.mix` by source, language and topic."""
    traits = docs.select("doc_id", "source", "lang", topic(F.col("text")).alias("topic"),
                         word_tokens(F.col("text")).alias("tokens"))
    return mix(traits, ["source", "lang", "topic"], keep=MIXED_SHARE)


def shared_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every opening that conversations share, with a digest of those that end there."""
    tree = prefix_tree(turns, conversations)
    return (tree.nodes.join(end_digests(tree.ends), "key", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))


def whitened_embeddings(spark: SparkSession, data_dir: str, components: int = 16) -> DataFrame:
    """Every usable embedding along the strongest uncorrelated directions, a row per component."""
    vectors = grid_vectors(read_corpus(spark, data_dir, "embeddings"))
    fitted = fit_whitening(vectors, components)
    if fitted is None:
        return spark.createDataFrame([], WHITENED_COLUMNS)
    explained = F.array(*[F.lit(float(x)) for x in fitted.explained]).cast("array<double>")
    return (whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
                    "whitened", explained[F.col("place")].alias("explained"), F.lit(fitted.identity_error).alias("identity_error")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; ``held_out`` marks those whose labels are not learned from."""
    docs = read_corpus(spark, data_dir, "documents")
    unseen = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_corpus(spark, data_dir, "labels").where(~unseen).select("doc_id", F.col("quality").alias("good"))
    return (score_quality(docs, fit_line_quality(docs, labels))
            .select("doc_id", unseen.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")))
