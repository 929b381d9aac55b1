"""Graph jobs against brute-force solutions."""

import os

import numpy as np
from pyspark.sql import functions as F

from eventide.operators import graph
from eventide.operators.graph import driver_taxi_components, pagerank
from eventide.plans import graphs
from tests.oracle import duck


def numpy_pagerank(src, dst, w, d=0.85, rounds=400):
    ids = sorted(set(src) | set(dst))
    pos = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    out = np.zeros(n)
    for a, x in zip(src, w):
        out[pos[a]] += x
    r = np.full(n, 1.0 / n)
    s_idx = np.array([pos[a] for a in src])
    d_idx = np.array([pos[b] for b in dst])
    wt = np.array(w, dtype=float)
    for _ in range(rounds):
        contrib = np.zeros(n)
        np.add.at(contrib, d_idx, r[s_idx] * wt / out[s_idx])
        dangling = r[out == 0].sum()
        r = (1 - d) / n + d * (contrib + dangling / n)
    return dict(zip(ids, r))


def test_pagerank_small_graph_with_dangling_nodes(spark):
    edges = [(1, 2, 3), (2, 1, 1), (2, 3, 1), (3, 3, 2), (3, 4, 1), (5, 1, 1), (1, 6, 1)]
    df = spark.createDataFrame(edges, "src long, dst long, w long")
    got = {r["node"]: r["rank"] for r in pagerank(df).collect()}
    want = numpy_pagerank(*zip(*edges))
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_pagerank_over_many_blocks_runs_few_jobs(spark, monkeypatch):
    """Made-up links, some repeated, in seven blocks; jobs may not grow with the rounds."""
    rng = np.random.default_rng(4)
    edges = [(int(a), int(b), int(w)) for a, b, w in zip(rng.integers(-50, 300, 900), rng.integers(0, 400, 900), rng.integers(1, 5, 900))]
    monkeypatch.setattr(graph, "LINKS_PER_BLOCK", 150)
    df = spark.createDataFrame(edges + [(1, None, 1)], "src long, dst long, w long")
    spark.sparkContext.setJobGroup("many-blocks", "")
    got = {r["node"]: r["rank"] for r in pagerank(df).collect()}
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("many-blocks")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    want = numpy_pagerank(*zip(*edges))
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) / want[k] for k in want) < 1e-7
    assert len(jobs) < 40


def test_pagerank_without_links(spark):
    assert pagerank(spark.createDataFrame([], "src long, dst long, w long")).collect() == []


def test_cell_flow_rank_matches_numpy(spark, sf01):
    con = duck(sf01)
    from eventide.plans.rides import CELL_TO_CELL_FLOWS_SQL
    rows = con.execute(CELL_TO_CELL_FLOWS_SQL).fetchall()
    want = numpy_pagerank([r[0] for r in rows], [r[1] for r in rows], [r[2] for r in rows])
    got = {r["cell"]: r["rank"] for r in graphs.cell_flow_rank(spark, sf01).collect()}
    assert set(got) == set(want)
    worst = max(abs(got[k] - want[k]) / want[k] for k in want)
    assert worst < 1e-6


def union_find_groups(pairs):
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for d, t in pairs:
        ra, rb = find(("d", d)), find(("t", t))
        if ra != rb:
            parent[ra] = rb
    comps = {}
    for d, t in pairs:
        comps.setdefault(find(("d", d)), set()).update({("d", d), ("t", t)})
    out = {}
    for members in comps.values():
        drivers = sorted(v for k, v in members if k == "d")
        taxis = [v for k, v in members if k == "t"]
        for dv in drivers:
            out[dv] = (drivers[0], len(drivers), len(taxis))
    return out


def test_components_on_small_graph(spark):
    # Made-up edges: two components joined through a shared taxi, one lone pair, a repeated row.
    pairs = [(10, 100), (11, 100), (11, 101), (12, 101), (20, 200), (20, 200), (30, 300), (31, 301),
             (30, 301)]
    df = spark.createDataFrame(pairs, "driver_id long, taxi_id long")
    got = {r["driver_id"]: (r["group_id"], r["group_drivers"], r["group_taxis"])
           for r in driver_taxi_components(df).collect()}
    assert got == union_find_groups(pairs)


def test_components_on_tables(spark, sf01):
    rides = spark.read.parquet(os.path.join(sf01, "taxi_rides.parquet"))
    pairs = [(r[0], r[1]) for r in rides.select("driver_id", "taxi_id").distinct().collect()]
    got = {r["driver_id"]: (r["group_id"], r["group_drivers"], r["group_taxis"])
           for r in graphs.taxi_sharing_groups(spark, sf01).collect()}
    assert got == union_find_groups(pairs)


def test_components_on_a_long_chain(spark):
    # Made-up chain: driver i shares taxi i with driver i + 1, numbered against the chain's direction.
    n = 64
    pairs = [(1000 - i, 5000 + i) for i in range(n)] + [(1000 - i - 1, 5000 + i) for i in range(n)]
    pairs += [(7, 9000)]
    import eventide.operators.graph as G
    rounds = []
    original = G._cut

    def counting(df, round_no):
        rounds.append(round_no)
        return original(df, round_no)

    G._cut = counting
    try:
        df = spark.createDataFrame(pairs, "driver_id long, taxi_id long")
        got = {r["driver_id"]: (r["group_id"], r["group_drivers"], r["group_taxis"])
               for r in driver_taxi_components(df).collect()}
    finally:
        G._cut = original
    assert got == union_find_groups(pairs)
    assert max(rounds) <= 16
