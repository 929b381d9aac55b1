"""Whitening of embeddings: uncorrelated directions of unit variance.

Vectors are rounded to a grid of 1/64, and each distinct one counts once, so that copies do
not bend the directions. Every task reduces its centred vectors to one small triangular
matrix by QR, block by block, and these are reduced again in the same way until one is left. Its
singular vectors (:mod:`.bidiagonal`) are the directions. Squares of the data are never
summed, which would cost half of the digits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bidiagonal import leading_right_vectors
from .tables import stored

GRID = 64
OFFSET = 1_000_000
FARTHEST = float(1 << 40)  # entries beyond it, in steps of the grid, count as this far
BLOCK = 4096  # vectors in a QR reduction
MERGERS = 32  # triangular matrices that reach the driver


@dataclass
class Whitening:
    """What was learned from ``n`` distinct vectors: their mean, whole part and rest, and the directions.

    ``directions`` has one column per component, scaled to unit variance; ``explained`` is each
    component's share of the total variance, and ``identity_error`` the largest absolute difference
    between the covariance of the whitened distinct vectors and the identity.
    """

    n: int
    sums: list[int]
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def __post_init__(self) -> None:
        self.centre = np.array([s // self.n for s in self.sums], dtype=np.int64)
        self.rest = [s % self.n for s in self.sums]
        self.fraction = np.array([r / self.n for r in self.rest])

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre) - self.fraction

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """Exact sum of the squares of ``n * x - sums``."""
        away = vectors - self.centre
        largest = self.n * (int(np.abs(away).max(initial=0)) + 1)
        whole = np.int64 if len(self.rest) * largest ** 2 < 1 << 63 else object
        return ((self.n * away.astype(whole) - np.array(self.rest, dtype=whole)) ** 2).sum(axis=1)


def grid_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``: the vectors in steps of the grid, from ``OFFSET`` up.

    Rows whose vector is null or empty, or holds a null or an entry that is not finite, are left
    out, and so are vectors of another length than most have.
    """
    vectors = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(
        F.forall("v", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))) & (F.size("v") > 0))
    sizes = vectors.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    steps = F.transform("v", lambda c: F.floor(F.least(F.greatest(c * GRID, F.lit(-FARTHEST)), F.lit(FARTHEST))).cast("long") + OFFSET)
    return vectors.where(F.size("v") == (sizes[0]["size"] if sizes else 0)).select("vec_id", steps.alias("x"))


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK):
            yield np.stack(batch["x"].iloc[start:start + BLOCK].to_numpy())


def _totals(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sum of ``measure`` over all blocks of vectors, place by place, added up by Spark."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(measure(block) for block in _blocks(batches))
        if not np.isscalar(total):
            yield pd.DataFrame({"place": range(len(total)), "value": [str(v) for v in total]})

    rows = (vectors.select("x").mapInPandas(add, "place int, value string")
            .groupBy("place").agg(F.sum(F.col("value").cast(kind)).alias("value")).collect())
    return [r["value"] for r in sorted(rows, key=lambda r: r["place"])]


def _triangle(blocks: Iterator[np.ndarray]) -> Iterator[pd.DataFrame]:
    """R of the QR factorisation of all rows in ``blocks``, one block at a time."""
    r = None
    for block in blocks:
        r = np.linalg.qr(block if r is None else np.concatenate([r, block]), mode="r")
    if r is not None:
        yield pd.DataFrame({"r": [r.tobytes()]})


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Learn from the distinct ``x`` of :func:`grid_vectors`; None if there is no vector.

    There are fewer components than asked for if the vectors vary in fewer directions.
    """
    distinct = stored(vectors.select("x").distinct())
    found = _totals(distinct, lambda x: np.append(x.sum(axis=0), len(x)).astype(object), "decimal(38,0)")
    if not found:
        return None
    *sums, n = map(int, found)
    size = len(sums)
    fitted = Whitening(n, sums, np.zeros((size, 0)), np.zeros(0))

    def reduce_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _triangle(fitted.centred(b) for b in _blocks(batches))

    def reduce_again(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _triangle(np.frombuffer(r).reshape(-1, size) for batch in batches for r in batch["r"])

    triangles = distinct.mapInPandas(reduce_vectors, "r binary").repartition(MERGERS).mapInPandas(reduce_again, "r binary").collect()
    r = np.linalg.qr(np.concatenate([np.zeros((size, size)), *[np.frombuffer(t["r"]).reshape(-1, size) for t in triangles]]), mode="r")
    values, directions = leading_right_vectors(r, components)
    fitted.directions, fitted.explained = directions * np.sqrt(n / values), values / (r ** 2).sum() if len(values) else values

    def products(x: np.ndarray) -> np.ndarray:
        y = fitted.centred(x) @ fitted.directions
        return (y.T @ y).ravel()

    if len(values):
        covariance = np.array(_totals(distinct, products, "double")).reshape(len(values), -1) / n
        fitted.identity_error = float(np.abs(covariance - np.eye(len(values))).max())
    return fitted


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """Each row of :func:`grid_vectors` along the directions of ``fitted``.

    Returns ``vec_id``, ``whitened`` (array, strongest component first) and ``deviation``: the exact squared distance
    from the mean times ``n * n``, in steps of the grid.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(fitted)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for x in _blocks([batch]):
                yield pd.DataFrame({"vec_id": batch["vec_id"].iloc[done:done + len(x)].astype("Int64").to_numpy(),
                                    "whitened": list(shared.value.centred(x) @ shared.value.directions),
                                    "deviation": [str(v) for v in shared.value.deviations(x)]})
                done += len(x)

    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInPandas(project, "vec_id long, whitened array<double>, deviation string")
            .withColumn("deviation", F.col("deviation").try_cast("decimal(38,0)")))
