"""Graph jobs as iterated DataFrame joins: connected components and PageRank.

Iterations run as Spark jobs over distributed edge tables; only one or two
numbers per round (a change count, a probability mass) reach the driver.
Lineage is cut with reliable checkpoints in the session's checkpoint folder.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import grid_cell
from ..session import checkpoint_dir
from .rides import finished_city_rides

#: Links of a graph that one task holds as arrays, about; 24 bytes each.
LINKS_PER_BLOCK = 250_000


def _cut(df: DataFrame, round_no: int) -> DataFrame:
    """Materialise a round's table in the checkpoint folder, cutting its lineage.

    Each round refers to the previous one more than once, so without the cut
    the query plan would multiply with every round.
    """
    return df.checkpoint(eager=True)


def driver_taxi_components(rides: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Connected components of the graph linking each driver to each taxi they drove.

    Min-label propagation over the distinct (driver, taxi) edges: every round a
    taxi takes the least label among its drivers and a driver the least label
    among its taxis. Labels start as driver ids, so a component's final label
    is its least driver id. Each round also jumps pointers: a driver takes the
    label of the driver its label names, which is never larger and lies in
    the same component, so long chains of shared taxis settle in a number of
    rounds that grows with the logarithm of their length rather than with it.
    The aggregations combine map-side, so a driver with a great many taxis
    does not concentrate work.

    Returns one row per driver: driver_id, group_id, group_drivers, group_taxis.
    """
    checkpoint_dir(rides.sparkSession)
    edges = rides.select("driver_id", "taxi_id").distinct()
    edges = edges.checkpoint(eager=True)
    labels = edges.select("driver_id").distinct().withColumn("label", F.col("driver_id"))
    labels = labels.checkpoint(eager=True)
    for round_no in range(1, max_rounds + 1):
        taxi_labels = (edges.join(labels, "driver_id").groupBy("taxi_id")
                       .agg(F.min("label").alias("label")))
        offered = (edges.join(taxi_labels, "taxi_id").groupBy("driver_id")
                   .agg(F.min("label").alias("offer")))
        spread = (labels.join(offered, "driver_id", "left")
                  .select("driver_id", F.least("label", "offer").alias("label"),
                          F.col("label").alias("_old")))
        spread = _cut(spread, round_no)
        pointers = spread.select(F.col("driver_id").alias("label"), F.col("label").alias("_via"))
        updated = (spread.join(pointers, "label", "left")
                   .select("driver_id", F.least("label", "_via").alias("label"),
                           (F.least("label", "_via") < F.col("_old")).alias("_changed")))
        updated = _cut(updated, round_no)
        changed = updated.where(F.col("_changed")).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    taxi_groups = edges.join(labels, "driver_id").select("taxi_id", "label").distinct()
    sizes_d = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_drivers"))
    sizes_t = taxi_groups.groupBy("label").agg(F.count(F.lit(1)).alias("group_taxis"))
    return (labels.join(sizes_d, "label").join(sizes_t, "label")
            .select("driver_id", F.col("label").alias("group_id"), "group_drivers", "group_taxis"))


def cell_flow_graph(rides: DataFrame) -> DataFrame:
    """Weighted cell-to-cell edges: distinct finished in-city rides from a to b."""
    return (finished_city_rides(rides)
            .select(grid_cell("start_lon", "start_lat").alias("src"),
                    grid_cell("end_lon", "end_lat").alias("dst"), "ride_id")
            .groupBy("src", "dst").agg(F.count_distinct("ride_id").alias("w")))


def _blocks(edges: DataFrame, parts: int) -> RDD:
    """The links of ``edges`` as arrays, one block for each of ``parts`` groups of source nodes.

    A block has its nodes, sorted; for each link the place of its source, its share of the
    source's weight and the place of its target among ``targets``; and where the targets of
    each block begin. Nodes are dealt to blocks by their id.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst, w = (column.to_numpy() for column in batch.columns)
            for block in range(parts):
                mine = src % parts == block
                named = np.unique(dst[dst % parts == block])
                yield pa.RecordBatch.from_pydict({"block": [block], "src": [src[mine].tobytes()], "dst": [dst[mine].tobytes()],
                                                  "w": [w[mine].tobytes()], "named": [named.tobytes()]})

    def build(pieces: Iterable[tuple]) -> tuple:
        src, dst, w, named = (np.frombuffer(b"".join(x), kind) for x, kind in zip(zip(*pieces), (np.int64, np.int64, float, np.int64)))
        nodes = np.unique(np.concatenate([src, named]))
        source = np.searchsorted(nodes, src)
        total = np.bincount(source, w, len(nodes))[source]
        share = np.divide(w, total, out=np.zeros(len(w)), where=total > 0)
        targets, target = np.unique(dst, return_inverse=True)
        order = np.argsort(targets % parts, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        borders = np.searchsorted(targets[order] % parts, np.arange(parts + 1))
        return nodes, source, share, place[target], targets[order], borders

    return (edges.mapInArrow(deal, "block long, src binary, dst binary, w binary, named binary").rdd
            .map(lambda row: (row[0], tuple(row[1:]))).groupByKey(parts).map(lambda block: (block[0], build(block[1]))).partitionBy(parts))


def _combination(products: np.ndarray) -> np.ndarray | None:
    """Weights, summing to 1, under which successive changes cancel best; ``products`` are their dot products."""
    scale = 1.0 / np.sqrt(np.diag(products))
    weights = np.linalg.lstsq(products * np.outer(scale, scale), scale, rcond=1e-13)[0] * scale
    return weights / weights.sum() if weights.sum() > 0 else None


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_rounds: int = 5000, rounds_per_check: int = 5) -> DataFrame:
    """PageRank of a weighted directed graph with dangling nodes.

    ``edges`` has ``src``, ``dst`` and weight ``w``. Nodes are the ids
    occurring as src or dst; links with a null end are left out. The result solves ``rank(b) = (1-d)/N + d *
    (sum_a rank(a) w(a,b)/W(a) + dangling/N)``, where ``dangling`` is the rank
    held by nodes without out-edges, and sums to 1.

    With a uniform teleport and dangling mass spread uniformly, that solution
    is proportional to the solution of ``x = (1-d)/N + d * P^T x`` in which
    dangling mass is simply dropped (Langville and Meyer, "Deeper inside
    PageRank", 2004). So a round only needs the links and ``x``. Both are kept as
    arrays in blocks of nodes, as many as the number of links asks for; the links
    stay where they are, and a round is one shuffle of partial sums by
    destination. ``rounds_per_check`` rounds run as one job. The next ones start
    from the combination of their results whose changes cancel best (reduced rank
    extrapolation), which saves rounds. The run stops when the L1 change of a
    plain round is below ``tol`` relative to the total of ``x`` -- a bound on the
    error that holds whatever vector the round started from -- and the ranks are
    ``x`` scaled to sum 1.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    edges = (edges.where("src is not null and dst is not null")
             .select(F.col("src").cast("long"), F.col("dst").cast("long"), F.coalesce(F.col("w").cast("double"), F.lit(0.0)).alias("w"))
             .checkpoint(eager=True))
    parts = edges.count() // LINKS_PER_BLOCK + 1
    links = _blocks(edges, parts).persist(StorageLevel.MEMORY_AND_DISK)
    n = links.map(lambda block: len(block[1][0])).sum()
    teleport = (1.0 - damping) / max(n, 1)

    def received(records: Iterable[tuple], started: bool) -> Iterator[tuple]:
        """Each block with its links and its ``x`` after every round so far."""
        blocks, held, sums = {}, {}, defaultdict(list)
        for block, value in records:
            if len(value) == 6:
                blocks[block] = value
            elif len(value) == 1:
                held[block] = value[0]
            else:
                sums[block].append(value)
        for block, value in blocks.items():
            x = held[block] if held else np.full((1, len(value[0])), 1.0 / n)
            if started:
                inflow = np.zeros(len(value[0]))
                for targets, flow in sums[block]:
                    inflow[np.searchsorted(value[0], targets)] += flow
                x = np.vstack([x, teleport + damping * inflow])
            yield block, value, x

    def send(started: bool):
        def run(records: Iterable[tuple]) -> Iterator[tuple]:
            for block, (_, source, share, target, targets, borders), x in received(records, started):
                yield block, (x,)
                flow = np.bincount(target, x[-1][source] * share, len(targets))
                for to in np.flatnonzero(np.diff(borders)).tolist():
                    part = slice(borders[to], borders[to + 1])
                    yield to, (targets[part], flow[part])
        return run

    def changes(block: tuple) -> np.ndarray:
        """The dot products of the rounds' changes, then the last change and the total of ``x``."""
        x = block[1][0]
        change = np.diff(x, axis=0)
        return np.append(change @ change.T, [np.abs(change[-1]).sum(), x[-1].sum()])

    done, last_delta, x, start = 0, np.inf, None, links
    while True:
        for i in range(rounds_per_check):
            sent = start.mapPartitions(send(i > 0)).partitionBy(parts)
            start = links.union(sent)
        previous, x = x, start.mapPartitions(lambda records: ((block, (x,)) for block, _, x in received(records, True)), True)
        x.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
        *products, delta, total = x.map(changes).fold(np.zeros(rounds_per_check ** 2 + 2), np.add)
        if previous:
            previous.unpersist()
        done += rounds_per_check
        if delta <= tol * total:
            logging.getLogger(__name__).info("PageRank settled after %d rounds", done)
            break
        if done >= max_rounds:
            raise RuntimeError(f"PageRank did not converge within {max_rounds} rounds")
        # The stopping test above is always made on a plain round, so it bounds the error whatever the start.
        weights = _combination(np.reshape(products, (rounds_per_check, -1))) if delta < last_delta else None
        if weights is None:
            weights = np.eye(rounds_per_check)[-1]
        # Dealt anew, though to the same places: links and shuffled records unite without another pass over the links.
        start = links.union(x.map(lambda block, weights=weights: (block[0], ((weights @ block[1][0][1:])[None],))).partitionBy(parts))
        last_delta = delta

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for nodes, x in zip(*(column.to_pylist() for column in batch.columns)):
                yield pa.RecordBatch.from_pydict({"node": np.frombuffer(nodes, np.int64), "rank": np.frombuffer(x) / total})

    packed = links.join(x, parts).map(lambda block: (block[1][0][0].tobytes(), block[1][1][0][-1].tobytes()))
    ranks = spark.createDataFrame(packed, "nodes binary, x binary").mapInArrow(rows, "node long, rank double").checkpoint(eager=True)
    x.unpersist()
    links.unpersist()
    return ranks


def cell_flow_rank(rides: DataFrame) -> DataFrame:
    """Stationary rank of the cell-to-cell ride graph: where traffic settles."""
    ranks = pagerank(cell_flow_graph(rides))
    return ranks.select(F.col("node").cast("int").alias("cell"), "rank")
