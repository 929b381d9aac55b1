"""Language identification by nearest centroid over TF-IDF n-gram vectors.

A text becomes a vector of its byte trigrams: letters only, in lower case, runs
of anything else read as one space, hashed into ``DIMENSIONS`` places, damped by
a logarithm, weighted by inverse document frequency and scaled to length one.
Each language is described by several centroids, found by clustering its
training vectors, so that different kinds of text of one language need not
share one centre. The language of the most similar centroid (by cosine) wins.
How similar a text must be is learned per language and text length, from labelled
texts that the centroids have not seen: short texts resemble any centre less.

Training is done once on a sample of labelled rows whose size is a parameter
and does not depend on the corpus; every text is then classified where it lies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored

DIMENSIONS = 8192
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
NOT_LETTERS = re.compile(r"[\W\d_]+")
PIECE = 1 << 20  # characters of a very long text that are counted at a time
LENGTHS = 40  # classes of text length, each twice as long as the one before
LEAST_COSINE = 0.05  # below it, a text is in no language, however short


def trigram_counts(text: str) -> np.ndarray:
    """How often each hashed byte trigram occurs in a text."""
    counts = np.zeros(DIMENSIONS, dtype=np.int64)
    for start in range(0, len(text), PIECE):
        piece = f" {NOT_LETTERS.sub(' ', text[start:start + PIECE + 2].lower()).strip()} "
        b = np.frombuffer(piece.encode("utf-8", "ignore"), dtype=np.uint8).astype(np.uint32)
        codes = ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(19)
        counts += np.bincount(codes, minlength=DIMENSIONS)
    return counts


@dataclass
class LanguageModel:
    """Centroids of unit length, the language of each, and the weights of the trigrams.

    ``limits`` has the least cosine of a text in the language, by centroid and class of length.
    """

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    limits: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts) * self.weights
        return (weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)).astype(np.float32)

    def closest(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the most similar centroid, the cosine, and the class of length, for each text."""
        counts = np.stack([trigram_counts(t) for t in texts])
        cosines = self.vectors(counts) @ self.centroids.T
        best = cosines.argmax(axis=1)
        lengths = np.minimum(np.log2(np.maximum(counts.sum(axis=1), 1)).astype(int), LENGTHS - 1)
        return best, np.clip(cosines[np.arange(len(texts)), best], 0, 1), lengths


def _cluster(vectors: np.ndarray, k: int, rounds: int = 20) -> np.ndarray:
    """Centres of at most ``k`` clusters of unit vectors, by cosine; starts from far-apart vectors."""
    chosen = [0]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int((vectors @ vectors[chosen].T).max(axis=1).argmin()))
    centres = vectors[chosen]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == c].sum(axis=0) for c in range(len(centres)) if (nearest == c).any()])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def _learn_limits(model: LanguageModel, unseen: DataFrame, missed: float) -> np.ndarray:
    """Cosines that all but a share ``missed`` of the ``unseen`` texts reach, by centroid and class of length.

    Each text is also judged by its beginnings of 8, 16, 32... characters, so that every length
    is covered. Where a language has too few texts of a length to tell such a share, its limit for
    shorter texts holds, which is looser; without any, that of all languages together.
    """
    shared = unseen.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["text"]:
                starts = [text[:8 << k] for k in range(LENGTHS) if 8 << k < len(text)] + [text]
                best, cosines, lengths = shared.value.closest([t for t in starts if LETTER.search(t)])
                yield pd.DataFrame({"lang": [shared.value.languages[b] for b in best], "length": lengths, "cosine": cosines})

    judged = unseen.select("text").mapInPandas(judge, "lang string, length int, cosine double").toPandas()
    limits, common = np.full((len(model.languages), LENGTHS), np.nan), np.full(LENGTHS, np.nan)
    for length, group in judged.groupby("length"):
        common[length] = group["cosine"].quantile(missed)
        for lang, own in group.groupby("lang"):
            if len(own) * missed >= 1:
                limits[np.array(model.languages) == lang, length] = own["cosine"].quantile(missed)
    limits, common = pd.DataFrame(limits).ffill(axis=1), pd.Series(common).ffill().fillna(LEAST_COSINE)
    return np.maximum(limits.fillna(common).to_numpy(), LEAST_COSINE)


def fit_languages(labelled: DataFrame, texts_per_language: int = 300, clusters: int = 4, missed: float = 0.01) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``texts_per_language`` rows of each language.

    Half as many more set the limits of similarity, such that a share ``missed`` of the texts in
    a learned language is rejected. The sample is spread evenly over the rows by a hash of the
    text, so it is the same in every run. Rows without a language or without a letter are left out. Without any
    labelled text, the model has no language, and every text is in none.
    """
    usable = labelled.select("text", "lang").where("lang is not null and text rlike '\\\\p{L}'")
    per_language = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not per_language:
        return LanguageModel([], np.empty((0, DIMENSIONS)), np.ones(DIMENSIONS), np.empty((0, LENGTHS)))
    share = F.create_map(*[F.lit(x) for lang, n in per_language.items() for x in (lang, 1.5 * texts_per_language / n)])
    sample = stored(usable.where(F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)) / 1_000_000 < share[F.col("lang")]))
    unseen = F.pmod(F.xxhash64("text", F.lit("unseen")), F.lit(3)) == 0

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "counts": [
                np.minimum(trigram_counts(t), 65535).astype("<u2").tobytes() for t in batch["text"]]})

    rows = sorted((r["lang"], bytes(r["counts"])) for r in sample.where(~unseen).mapInPandas(count, "lang string, counts binary").collect())
    if missing := set(per_language) - {lang for lang, _ in rows}:  # rare languages may be missed by the hash
        few = usable.where(F.col("lang").isin(*missing)).withColumn("n", F.lit(1)).dropDuplicates(["lang"])
        rows += [(r["lang"], bytes(r["counts"])) for r in few.select("text", "lang").mapInPandas(count, "lang string, counts binary").collect()]
    langs = np.array([lang for lang, _ in rows])
    counts = np.stack([np.frombuffer(c, dtype="<u2") for _, c in rows])
    weights = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))) + 1
    model = LanguageModel([], np.empty((0, DIMENSIONS)), weights, np.empty((0, LENGTHS)))
    vectors, centroids = model.vectors(counts), []
    for lang in sorted(set(langs)):
        centres = _cluster(vectors[langs == lang], clusters)
        centroids.append(centres)
        model.languages += [str(lang)] * len(centres)
    model.centroids = np.concatenate(centroids).astype(np.float32)
    model.limits = _learn_limits(model, sample.where(unseen), missed)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predicted language of every document, from its text alone.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``lang_pred`` (a learned language, or ``und`` for a null text,
    one without a letter, or a model without languages), ``score`` (cosine with the nearest centroid, 0 to 1) and
    ``rejected``: true for ``und`` and for texts less similar to the nearest centroid than
    texts of their length in its language are, which are in none of the learned languages.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.iloc[start:start + 256]
                known = np.array([bool(shared.value.languages and t and LETTER.search(t)) for t in part["text"]], dtype=bool)
                langs, scores, far = np.full(len(part), UNKNOWN, dtype=object), np.zeros(len(part)), ~known
                if known.any():
                    best, scores[known], lengths = shared.value.closest(list(part["text"][known]))
                    far[known] = scores[known] < shared.value.limits[best, lengths]
                    langs[known] = np.array(shared.value.languages, dtype=object)[best]
                yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64"), "lang_pred": langs, "score": scores, "rejected": far})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInPandas(predict, "doc_id long, lang_pred string, score double, rejected boolean"))
