"""Word jobs over text lines and the word feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import space_tokens
from ..functions.time import MICROS_PER_SECOND, floor_micros


def split_words(lines: DataFrame) -> DataFrame:
    """One row per token of every line: (arrived_at, position from 1, token)."""
    return lines.select("arrived_at", F.posexplode(space_tokens("line")).alias("_pos", "token")).select(
        "arrived_at", (F.col("_pos") + 1).cast("int").alias("position"), "token")


def word_totals(lines: DataFrame) -> DataFrame:
    """Occurrences of each token over all lines."""
    return (lines.select(F.explode(space_tokens("line")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def window_word_count(lines: DataFrame, window_seconds: int = 5) -> DataFrame:
    """Token counts per epoch-aligned window of arrival time."""
    size = window_seconds * MICROS_PER_SECOND
    start = floor_micros("arrived_at", size)
    tokens = lines.select(start.alias("_w"), F.explode(space_tokens("line")).alias("word"))
    return (tokens.groupBy("_w", "word").agg(F.count(F.lit(1)).alias("count"))
            .select(F.timestamp_micros("_w").alias("window_start"),
                    F.timestamp_micros(F.col("_w") + F.lit(size)).alias("window_end"),
                    "word", "count"))


def word_heavy_hitters(words: DataFrame, share: float = 0.01) -> DataFrame:
    """Words making up at least ``share`` of the non-null word feed, with counts.

    Counts are exact (a combined-per-partition count), which satisfies any
    error bound a sketch would; the total comes from a scalar subquery, so no
    row ever meets a cross join.
    """
    present = words.where(F.col("word").isNotNull())
    total = present.select(F.count(F.lit(1))).scalar()
    counts = present.groupBy("word").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.where(F.col("approx_count") >= F.lit(share) * total)
