"""Blocked running aggregates equal plain per-key windows, also when keys are split."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators import sequence
from eventide.operators.sequence import neighbors, plan_blocks, running_aggregates


def _data(spark):
    # One hot key (k=0) with most rows, a few small keys, repeated order values and nulls.
    rows = []
    for i in range(600):
        rows.append((0, i // 3, i * 7 % 101))
    for i in range(40):
        rows.append((1 + i % 4, i, i % 9))
    rows.append((None, 5, 1))
    rows.append((None, 6, None))
    return spark.createDataFrame(rows, "k int, o int, v int")


@pytest.mark.parametrize("rows_per_block", [50, 10_000])
def test_running_rows_frame(spark, rows_per_block):
    df = _data(spark).withColumn("t", F.monotonically_increasing_id())
    got = running_aggregates(df, ["k"], ["o", "t"], {"c": ("count", None), "m": ("max", F.col("v")),
                                                     "s": ("sum", F.col("v"))},
                             rows_per_block=rows_per_block)
    w = Window.partitionBy("k").orderBy("o", "t").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("*", F.count(F.lit(1)).over(w).alias("c"), F.max("v").over(w).alias("m"),
                     F.sum("v").over(w).alias("s"))
    cols = ["k", "o", "t", "v", "c", "m", "s"]
    assert got.select(cols).exceptAll(want.select(cols)).count() == 0
    assert got.count() == want.count()


@pytest.mark.parametrize("rows_per_block", [50, 10_000])
def test_running_range_frame_and_exclusive(spark, rows_per_block):
    df = _data(spark)
    got = running_aggregates(df, ["k"], ["o"], {"m": ("max", F.col("v"))}, frame="range",
                             rows_per_block=rows_per_block)
    w = Window.partitionBy("k").orderBy("o")
    want = df.select("*", F.max("v").over(w).alias("m"))
    assert got.select("k", "o", "v", "m").exceptAll(want.select("k", "o", "v", "m")).count() == 0

    df2 = df.withColumn("t", F.monotonically_increasing_id())
    got2 = running_aggregates(df2, ["k"], ["o", "t"], {"p": ("max", F.col("v"))}, exclusive=True,
                              rows_per_block=rows_per_block)
    w2 = Window.partitionBy("k").orderBy("o", "t").rowsBetween(Window.unboundedPreceding, -1)
    want2 = df2.select("*", F.max("v").over(w2).alias("p"))
    cols = ["k", "o", "t", "v", "p"]
    assert got2.select(cols).exceptAll(want2.select(cols)).count() == 0


@pytest.mark.parametrize("rows_per_block", [50, 10_000])
def test_neighbors(spark, rows_per_block):
    df = _data(spark).withColumn("t", F.monotonically_increasing_id())
    got = neighbors(df, ["k"], ["o", "t"], ["t", "v"], previous="p", following="n",
                    rows_per_block=rows_per_block)
    w = Window.partitionBy("k").orderBy("o", "t")
    rec = F.struct("t", "v")
    want = df.select("*", F.lag(rec).over(w).alias("p"), F.lead(rec).over(w).alias("n"))
    cols = ["k", "o", "t", "v", "p", "n"]
    assert got.select(cols).exceptAll(want.select(cols)).count() == 0


def test_global_order_without_keys(spark):
    df = spark.range(0, 500).select(F.col("id").alias("o"), (F.col("id") * 13 % 97).alias("v"))
    got = running_aggregates(df, [], ["o"], {"m": ("max", F.col("v"))}, exclusive=True, rows_per_block=60)
    w = Window.orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("*", F.max("v").over(w).alias("m"))
    assert got.select("o", "v", "m").exceptAll(want.select("o", "v", "m")).count() == 0


def test_boundaries_are_bounded(spark, monkeypatch):
    """Keys get as many blocks as their own rows need, and the driver holds a bounded number of boundaries."""
    sizes = {1: 4000, 2: 1500, 3: 600, 4: 101, **{k: 90 for k in range(10, 40)}}
    rows = spark.createDataFrame([(k, i) for k, n in sizes.items() for i in range(n)], "k int, o int")

    def blocks(limit):
        tagged = plan_blocks(rows, ["k"], ["o"], limit).df
        return {r["k"]: (r["blocks"], r["most"]) for r in tagged.groupBy("k", "_blk").count().groupBy("k").agg(
            F.count("*").alias("blocks"), F.max("count").alias("most")).collect()}

    found = blocks(100)
    assert sum(n - 1 for n, _ in found.values()) <= sum(sizes.values()) / 100
    assert max(most for _, most in found.values()) <= 160 and found[4][0] == 2 and found[10][0] == 1
    monkeypatch.setattr(sequence, "MOST_BOUNDARIES", 10)
    assert sum(n - 1 for n, _ in blocks(100).values()) <= 10
