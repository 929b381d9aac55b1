"""The trip table merged batch by batch equals one merge; days change hands and reruns change nothing."""

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventide.operators.trip_facts import merge_batch, read_set_aside, read_trips
from eventide.sources import FARE_SCHEMA, RIDE_SCHEMA, read_table

DAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def same_rows(got, want):
    return got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_batches_by_arrival_equal_one_merge(spark, sf001, scratch_dir):
    rides, fares = read_table(spark, sf001, "taxi_rides"), read_table(spark, sf001, "taxi_fares")
    whole, parts = os.path.join(scratch_dir, "whole"), os.path.join(scratch_dir, "parts")
    merge_batch(rides, fares, whole, 0)
    cuts = [F.lit("2026-03-10").cast("timestamp"), F.lit("2026-03-20").cast("timestamp")]
    for n, (low, high) in enumerate(((None, cuts[0]), (cuts[0], cuts[1]), (cuts[1], None))):
        arrived = F.lit(True) if low is None else F.col("ingest_time") >= low
        arrived = arrived if high is None else arrived & (F.col("ingest_time") < high)
        merge_batch(rides.where(arrived), fares.where(arrived), parts, n)
    assert read_trips(spark, whole).count() > 500
    assert same_rows(read_trips(spark, parts), read_trips(spark, whole))
    assert same_rows(read_set_aside(spark, parts), read_set_aside(spark, whole))


def ride(ride_id, is_start, start, end=None, arrived=None, lon=-73.98, lat=40.75):
    times = [None if h is None else DAY + dt.timedelta(hours=h) for h in (start, end, arrived)]
    return (ride_id, is_start, times[0], times[1], lon, lat, lon, lat, 1, 7, 8, times[2])


def fare(ride_id, tip, arrived):
    return (ride_id, 7, 8, DAY, " card ", tip, 0.0, 9.0, DAY + dt.timedelta(hours=arrived))


def test_updates_move_days_and_touch_no_other(spark, scratch_dir):
    """Made-up events: ride 1 is corrected to the day before, ride 2 ends later, ride 3 stays as it is."""
    table = os.path.join(scratch_dir, "trips")

    def merge(n, rides, fares):
        merge_batch(spark.createDataFrame(rides, RIDE_SCHEMA), spark.createDataFrame(fares, FARE_SCHEMA), table, n)

    def found():
        trips = {r["ride_id"]: (r["day"].day, r["minutes"], r["tip"], r["payment_type"]) for r in read_trips(spark, table).collect()}
        return trips, {r["ride_id"]: r["reason"] for r in read_set_aside(spark, table).collect()}

    merge(0, [ride(1, True, 1, arrived=1), ride(1, False, 1, 2, 2), ride(2, True, 30, arrived=30), ride(3, True, 60, arrived=60),
              ride(3, False, 60, 61, 61), ride(4, False, 60, 61, 61), ride(5, True, 60, arrived=60, lon=None), ride(5, False, 60, 61, 61),
              ride(6, True, 60, arrived=60), ride(6, False, 60, 59, 61), ride(7, True, 60, arrived=60, lon=0.0), ride(7, False, 60, 61, 61)], [fare(1, 1.0, 1)])
    aside = {4: "no start", 5: "no place", 6: "ends before it starts"}
    assert found() == ({1: (2, 60, 1.0, "CARD"), 3: (4, 60, None, None)}, aside | {2: "no end"})
    untouched = os.path.join(table, "trips", "day=2026-03-04")
    before = sorted(os.listdir(untouched))
    update = ([ride(1, True, -1, arrived=90), ride(2, False, 30, 32, 91)], [fare(1, 5.0, 92), fare(9, 1.0, 92)])
    after = ({1: (1, 180, 5.0, "CARD"), 2: (3, 120, None, None), 3: (4, 60, None, None)}, aside)
    for _ in range(2):  # a rerun leaves the same table
        merge(1, *update)
        assert found() == after
    assert sorted(os.listdir(untouched)) == before
    assert sum(pq.read_table(os.path.join(table, "trips", "day=2026-03-02")).column("ride_id").is_valid().to_pylist()) == 0
