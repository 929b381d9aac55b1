"""The demand forecast on the rides of the week it predicts, and on hand-made ones."""

import datetime as dt

from pyspark.sql import functions as F

from eventide.operators.forecast import FIRST_HOUR, demand_forecast, zone_pickups
from eventide.sources import RIDE_SCHEMA, read_table


def test_beats_last_week_by_far(spark, sf01):
    rides = read_table(spark, sf01, "taxi_rides").where("is_start")
    found = {(r["zone"], int(r["hour_start"].timestamp()) // 3600): r["predicted_pickups"] for r in demand_forecast(rides).collect()}
    true = {(r["zone"], r["hour"]): r["pickups"] for r in zone_pickups(rides).collect()}
    start = int(FIRST_HOUR.timestamp()) // 3600
    zones = {z for z, h in true if h < start}
    assert found.keys() == {(z, start + h) for z in zones for h in range(168)} and min(found.values()) >= 0
    ours = sum((p - true.get(k, 0)) ** 2 for k, p in found.items())
    last_week = sum((true.get((z, h - 168), 0) - true.get((z, h), 0)) ** 2 for z, h in found)
    assert ours <= 0.6 * last_week


def test_steady_rides_are_forecast_exactly(spark):
    """Made-up rides: two every Monday at noon in one place, for four weeks."""
    monday = dt.datetime(2026, 2, 23, 12, tzinfo=dt.timezone.utc)
    rows = [(week * 2 + n, True, monday + dt.timedelta(weeks=week, minutes=n), None, -73.98, 40.75, -73.98, 40.75, 1, 1, 1, monday)
            for week in range(5) for n in range(2)]
    found = demand_forecast(spark.createDataFrame(rows + rows, RIDE_SCHEMA), first_hour=dt.datetime(2026, 3, 23, tzinfo=dt.timezone.utc))
    busy = found.where(F.col("predicted_pickups") > 0).collect()
    assert found.count() == 168 and [(r["hour_start"].day, round(r["predicted_pickups"], 9)) for r in busy] == [(23, 2.0)]


def test_no_rides(spark):
    assert demand_forecast(spark.createDataFrame([], RIDE_SCHEMA)).count() == 0
