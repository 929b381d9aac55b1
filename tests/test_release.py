"""Rare trips are published with less detail or withheld, and each counts once."""

import datetime as dt

from eventide.operators.release import city_trips, release_trips
from eventide.sources import RIDE_SCHEMA, read_table

DAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def trip(ride_id, driver, day=0, end_lon=-73.98, start_lon=-73.98):
    start = DAY + dt.timedelta(days=day)
    return (ride_id, False, start, start + dt.timedelta(minutes=ride_id), start_lon, 40.75, end_lon, 40.75, 1, 7, driver, start)


def test_levels(spark):
    """Made-up trips. With three drivers a group: one day is public, two others only together, and so on."""
    daily = [trip(1, 1), trip(2, 2), trip(3, 3), trip(4, 3)]
    by_route = [trip(5, 1, 1), trip(6, 2, 1), trip(7, 3, 2), trip(7, 3, 2)]
    by_start = [trip(8, 4, end_lon=-73.9), trip(9, 5, end_lon=-73.85), trip(10, 6, end_lon=-73.8)]
    withheld = [trip(n, 7, start_lon=-73.8) for n in range(20, 60)] + [trip(60, 8, start_lon=-73.8)]
    published, held_back = release_trips(spark.createDataFrame(daily + by_route + by_start + withheld, RIDE_SCHEMA), 3)
    found = sorted((r["level"], r["trips"], r["avg_minutes"], r["end_zone"] is None, r["day"] and r["day"].day) for r in published.collect())
    assert found == [(1, 4, 2.5, False, 2), (2, 3, 6.0, False, None), (3, 3, 9.0, True, None)]
    assert held_back == 41


def test_every_trip_counts_once(spark, sf001):
    rides = read_table(spark, sf001, "taxi_rides")
    published, held_back = release_trips(rides)
    assert published.agg({"trips": "sum"}).first()[0] + held_back == city_trips(rides).count()
    empty, none = release_trips(spark.createDataFrame([], RIDE_SCHEMA))
    assert (empty.count(), none) == (0, 0)
