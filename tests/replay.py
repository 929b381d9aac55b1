"""Replay a small table as a stream: ordered Parquet files, one micro-batch each."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def write_pieces(df: DataFrame, order: list[str], folder: str, pieces: int, start: int = 0,
                 stop: int | None = None) -> list[str]:
    """Write rows of ``df`` sorted by ``order`` as ``pieces`` files in ``folder``.

    Only pieces ``start`` to ``stop`` are written, so a test can deliver the
    rest later. Types are kept exactly (the rows travel as Arrow).
    """
    os.makedirs(folder, exist_ok=True)
    table = df.orderBy(*order).coalesce(1).toArrow()
    n = table.num_rows
    bounds = [round(i * n / pieces) for i in range(pieces + 1)]
    paths = []
    for i in range(start, pieces if stop is None else stop):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        paths.append(path)
        time.sleep(0.02)
    return paths
