"""Matched rides equal a plain greedy pass over all pairs."""

import datetime as dt
import math
import random

from eventide.operators.pooling import pool_rides
from eventide.sources import RIDE_SCHEMA, read_table

DAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def greedy(rows, max_gap_s=600, max_km=1.0):
    latest = {}
    for r in sorted(rows, key=lambda r: r.ingest_time):
        places = (r.start_lon, r.start_lat, r.end_lon, r.end_lat)
        if r.is_start and None not in places and all(-74.05 <= x <= -73.7 for x in places[::2]) and all(40.5 <= y <= 41 for y in places[1::2]):
            latest[r.ride_id] = (r.start_time, *places)
    rides = sorted((v, k) for k, v in latest.items())

    def km(a, b, i):
        return 110.25 * math.sqrt((a[i + 1] - b[i + 1]) ** 2 + (0.7576 * (a[i] - b[i])) ** 2)

    fits = []
    for n, (a, i) in enumerate(rides):
        for b, j in rides[n + 1:]:
            gap = (b[0] - a[0]).total_seconds()
            if gap > max_gap_s:
                break
            if km(a, b, 1) <= max_km and km(a, b, 3) <= max_km:
                fits.append((gap, min(i, j), max(i, j)))
    taken, pairs = set(), []
    for gap, i, j in sorted(fits):
        if not {i, j} & taken:
            taken |= {i, j}
            pairs.append((i, j, gap))
    return sorted(pairs)


def test_crowded_rides(spark):
    """Made-up rides between a few places, many at the same second, across all borders of the boxes."""
    rng = random.Random(5)

    def near(lon, lat, far):
        return lon + rng.uniform(-far, far), lat + rng.uniform(-far, far)

    rows = []
    for n in range(700):
        start = DAY + dt.timedelta(seconds=rng.randrange(7200))
        far = rng.choice([0.002, 0.02])
        rows.append((n, True, start, None, *near(-73.98, 40.75, far), *near(-73.9, 40.7, far), 1, 7, 8, start))
    rows += rows[:50] + [(1000, True, DAY, None, -73.98, None, -73.9, 40.7, 1, 7, 8, DAY), (1001, True, DAY, None, 0.0, 0.0, -73.9, 40.7, 1, 7, 8, DAY)]
    table = spark.createDataFrame(rows, RIDE_SCHEMA)
    want = greedy(table.collect())
    assert len(want) > 200
    assert sorted(map(tuple, pool_rides(table).collect())) == want


def test_recorded_rides(spark, sf01):
    rides = read_table(spark, sf01, "taxi_rides")
    found = sorted(map(tuple, pool_rides(rides, 1800, 2.0).collect()))
    assert found and found == greedy(rides.collect(), 1800, 2.0)


def test_no_rides(spark):
    assert pool_rides(spark.createDataFrame([], RIDE_SCHEMA)).collect() == []
