"""Groups of linked items: connected components over an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def components(links: DataFrame, max_rounds: int = 200) -> DataFrame:
    """The smallest id reachable from each linked id, itself included.

    ``links`` has bigint columns ``a`` and ``b``; direction, repeats and loops
    do not matter. Returns one row per id that occurs: ``node``, ``root``.

    Every round a node takes the least root among its neighbours and then the
    root of that root, so long chains settle in a number of rounds that grows
    with the logarithm of their length. Only a count of changes reaches the
    driver.
    """
    both = stored(links.where("a <> b").select("a", "b")
                  .union(links.where("a <> b").select(F.col("b"), F.col("a"))).distinct())
    roots = stored(both.groupBy(F.col("a").alias("node"))
                   .agg(F.least(F.min("b"), F.first("a")).alias("root")))
    for _ in range(max_rounds):
        offers = (both.join(roots, both.b == roots.node).groupBy(F.col("a").alias("node"))
                  .agg(F.min("root").alias("offer")))
        nearer = stored(roots.join(offers, "node")
                        .select("node", F.least("root", "offer").alias("root"), F.col("root").alias("old")))
        via = nearer.select(F.col("node").alias("root"), F.col("root").alias("further"))
        moved = stored(nearer.join(via, "root", "left")
                       .select("node", F.coalesce("further", "root").alias("root"), "old"))
        roots = moved.select("node", "root")
        if moved.where("root <> old").isEmpty():
            return roots
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
