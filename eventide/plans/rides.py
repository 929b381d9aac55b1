"""Ride-event jobs over a data folder."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import approx, export, forecast, matching, occupancy, pooling, release, rides as ops, timelines
from ..session import checkpoint_dir
from ..sources import read_fares, read_rides
from .sql_fragments import (RIDE_IN_BOX, cell, d, event_time, hour_start, in_box, utc_date, valid,
                            whole_minutes, whole_seconds, zone)


def ride_cleansing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose pick-up and drop-off both lie in the city box, unchanged."""
    return ops.cleanse_rides(read_rides(spark, data_dir))


def enrich_ride_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its pick-up and drop-off grid cells."""
    return ops.with_cells(read_rides(spark, data_dir))


def city_rides_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-city events with their cells (see ``write_city_rides_by_cell`` to store them)."""
    return ops.city_rides_with_cells(read_rides(spark, data_dir))


def ride_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick-up cell and whole minutes of every in-city finished ride event."""
    return ops.ride_durations(read_rides(spark, data_dir))


def longest_ride_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest in-city ride (whole minutes) per pick-up cell."""
    return ops.longest_ride_by_cell(read_rides(spark, data_dir))


def cell_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-city finished rides with cell, minutes and the cell's longest ride so far."""
    return timelines.running_longest_ride(read_rides(spark, data_dir))


def geofence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts by pick-up inside / drop-off inside the city box."""
    return ops.geofence_summary(read_rides(spark, data_dir))


def pickups_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick-ups per grid cell of the city."""
    return ops.pickups_by_cell(read_rides(spark, data_dir))


def cell_pickup_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick-ups per cell with the cell centre's coordinates."""
    return ops.cell_pickup_map(read_rides(spark, data_dir))


def cell_to_cell_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct finished in-city rides between each pair of cells."""
    return ops.cell_to_cell_flows(read_rides(spark, data_dir))


def ride_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of every finished trip by the legacy planar formula."""
    return ops.ride_distances(read_rides(spark, data_dir))


def rides_near_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events within 1 km of (-73.9855, 40.758), by pick-up or drop-off."""
    return ops.rides_near_point(read_rides(spark, data_dir))


def ride_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished in-city rides per whole-degree heading."""
    return ops.ride_directions(read_rides(spark, data_dir))


def hourly_city_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-city pick-ups per hour with the mean passenger count."""
    return ops.hourly_city_demand(read_rides(spark, data_dir))


def implausible_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished rides with impossible speed or movement in no time."""
    return ops.implausible_rides(read_rides(spark, data_dir))


def driver_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride events per driver, START and END both counting."""
    return (read_rides(spark, data_dir).groupBy("driver_id")
            .agg(F.count(F.lit(1)).alias("events")))


def ride_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of each driver's events, one row per event."""
    return timelines.running_event_counts(read_rides(spark, data_dir)).select(
        "driver_id", "event_count")


def ride_event_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's events numbered in event-time order, START first on ties."""
    return timelines.ride_event_order(read_rides(spark, data_dir))


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's shifts: rides separated by breaks of more than 30 minutes."""
    return timelines.driver_shifts(read_rides(spark, data_dir))


def unmatched_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event the start/end matcher still holds per ride."""
    return matching.unmatched_ride_events(read_rides(spark, data_dir))


def upsert_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One merged trip row per ride."""
    return matching.upsert_trips(read_rides(spark, data_dir))


def long_ride_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides with a START but no END within two hours of it."""
    return matching.long_ride_alerts(read_rides(spark, data_dir))


def long_rides_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-ride alerts per driver."""
    return matching.long_rides_by_driver(read_rides(spark, data_dir))


def export_ride_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride events as comma-separated lines."""
    return export.ride_lines(read_rides(spark, data_dir))


def approx_drivers_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct drivers picking up per city cell."""
    return approx.approx_drivers_by_cell(read_rides(spark, data_dir))


def approx_taxis_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct taxis starting a ride per hour."""
    return approx.approx_taxis_per_hour(read_rides(spark, data_dir))


def ride_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ride-duration percentiles by hour of day."""
    return approx.ride_duration_quantiles(read_rides(spark, data_dir))


def feed_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate arrival-delay percentiles of both taxi feeds per day."""
    return approx.feed_delay_quantiles(read_rides(spark, data_dir), read_fares(spark, data_dir))


def write_city_rides_by_cell(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write in-city events as a Parquet table with one folder per pick-up cell.

    Rows are first clustered by cell so each task writes few files per folder; a busy
    cell is split over several tasks.
    """
    city_rides_by_cell(spark, data_dir).hint("rebalance", "start_cell").write.partitionBy(
        "start_cell").mode("errorifexists").parquet(out_path)


def double_booked_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides whose taxi was on other rides at the same time, a sign of cloned or placeholder ids."""
    return occupancy.double_booked_taxis(read_rides(spark, data_dir))


def demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected pick-ups per city zone and hour of the coming week."""
    return forecast.demand_forecast(read_rides(spark, data_dir))


def ride_pooling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of rides that could have shared one taxi, each ride in one pair at most."""
    return pooling.pool_rides(read_rides(spark, data_dir))


def trip_release_job(spark: SparkSession, data_dir: str, min_drivers: int = 5, path: str | None = None) -> DataFrame:
    """Trips as open data, coarsened until each published row rests on several drivers.

    The release is written to ``path`` (a new folder by default) and read back; the number of trips
    withheld is logged.
    """
    path = path or f"{checkpoint_dir(spark)}/trip-release-{uuid.uuid4().hex}"
    published, withheld = release.release_trips(read_rides(spark, data_dir), min_drivers)
    published.write.parquet(path)
    logging.getLogger(__name__).warning("trips withheld: %d", withheld)
    return spark.read.schema(published.schema).parquet(path)


def fleet_occupancy_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupied time, taxis in use and the most rides at once, hour by hour."""
    return occupancy.fleet_occupancy_hourly(read_rides(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the feeds), used as test oracles.

_RIDE_COLS = ("ride_id, is_start, start_time, end_time, start_lon, start_lat, end_lon, end_lat, "
              "passenger_cnt, taxi_id, driver_id, ingest_time")
_CITY_ENDS = f"SELECT * FROM taxi_rides WHERE NOT is_start AND {RIDE_IN_BOX}"

RIDE_CLEANSING_SQL = f"SELECT {_RIDE_COLS} FROM taxi_rides WHERE {RIDE_IN_BOX}"

RIDE_CELLS_SQL = (f"SELECT {_RIDE_COLS}, {cell('start_lon', 'start_lat')} AS start_cell, "
                  f"{cell('end_lon', 'end_lat')} AS end_cell FROM taxi_rides")

CITY_RIDE_CELLS_SQL = RIDE_CELLS_SQL + f" WHERE {RIDE_IN_BOX}"

RIDE_DURATIONS_SQL = (f"SELECT ride_id, {cell('start_lon', 'start_lat')} AS start_cell, "
                      f"{whole_minutes('start_time', 'end_time')} AS minutes FROM ({_CITY_ENDS})")

LONGEST_RIDE_BY_CELL_SQL = (f"SELECT start_cell, max(minutes) AS max_minutes FROM ({RIDE_DURATIONS_SQL}) "
                            "GROUP BY start_cell")

RUNNING_LONGEST_RIDE_SQL = f"""
SELECT ride_id, start_cell, minutes,
       max(minutes) OVER (PARTITION BY start_cell ORDER BY ingest_time, ride_id
                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS longest_so_far
FROM (SELECT ride_id, ingest_time, {cell('start_lon', 'start_lat')} AS start_cell,
             {whole_minutes('start_time', 'end_time')} AS minutes FROM ({_CITY_ENDS}))
"""

GEOFENCE_SUMMARY_SQL = f"""
SELECT {in_box('start_lon', 'start_lat')} AS start_inside, {in_box('end_lon', 'end_lat')} AS end_inside,
       count(*) AS events FROM taxi_rides GROUP BY 1, 2
"""

_CITY_PICKUPS = f"SELECT *, {cell('start_lon', 'start_lat')} AS cell FROM taxi_rides " \
                f"WHERE is_start AND {in_box('start_lon', 'start_lat')}"

PICKUPS_BY_CELL_SQL = f"SELECT cell, count(*) AS pickups FROM ({_CITY_PICKUPS}) GROUP BY cell"

CELL_PICKUP_MAP_SQL = f"""
SELECT cell,
       CAST(-(74.05::DOUBLE - CAST(cell % 250 AS DOUBLE) * 0.0014::DOUBLE - 0.0007::DOUBLE) AS FLOAT) AS center_lon,
       CAST(41.0::DOUBLE - CAST((cell - cell % 250) // 250 AS DOUBLE) * 0.00125::DOUBLE - 0.000625::DOUBLE AS FLOAT)
         AS center_lat,
       pickups
FROM ({PICKUPS_BY_CELL_SQL})
"""

CELL_TO_CELL_FLOWS_SQL = f"""
SELECT {cell('start_lon', 'start_lat')} AS start_cell, {cell('end_lon', 'end_lat')} AS end_cell,
       count(DISTINCT ride_id) AS rides
FROM ({_CITY_ENDS}) GROUP BY 1, 2
"""

RIDE_DISTANCES_SQL = f"""
SELECT ride_id, driver_id,
       110.25 * sqrt(pow(CAST(start_lat - end_lat AS DOUBLE), 2)
                     + pow(CAST(start_lon - end_lon AS DOUBLE) * cos({d('end_lat')}), 2)) AS distance_km
FROM taxi_rides
WHERE NOT is_start AND {valid('start_lon')} AND {valid('start_lat')} AND {valid('end_lon')} AND {valid('end_lat')}
"""

RIDES_NEAR_POINT_SQL = f"""
SELECT ride_id, is_start, driver_id, distance_km FROM (
  SELECT ride_id, is_start, driver_id,
         110.25 * sqrt(pow(CAST(CAST(40.758 AS FLOAT) - plat AS DOUBLE), 2)
                       + pow(CAST(CAST(-73.9855 AS FLOAT) - plon AS DOUBLE) * cos({d('plat')}), 2)) AS distance_km
  FROM (SELECT *, CASE WHEN is_start THEN start_lon ELSE end_lon END AS plon,
                  CASE WHEN is_start THEN start_lat ELSE end_lat END AS plat FROM taxi_rides)
  WHERE {valid('plon')} AND {valid('plat')})
WHERE distance_km <= 1.0
"""

RIDE_DIRECTIONS_SQL = f"""
SELECT heading, count(*) AS rides FROM (
  SELECT CASE WHEN dlat = 0 AND dlon = 0 THEN 359
              ELSE CAST(trunc(degrees(atan2(dlat, dlon * cos({d('start_lat')})))) AS INTEGER) + 179 END AS heading
  FROM (SELECT *, CAST(end_lat - start_lat AS DOUBLE) AS dlat, CAST(end_lon - start_lon AS DOUBLE) AS dlon
        FROM ({_CITY_ENDS})))
GROUP BY heading
"""

HOURLY_CITY_DEMAND_SQL = f"""
SELECT {hour_start('start_time')} AS hour_start, count(DISTINCT ride_id) AS rides,
       avg(CAST(passenger_cnt AS DOUBLE)) AS avg_passengers
FROM (SELECT DISTINCT {_RIDE_COLS} FROM taxi_rides WHERE is_start AND {in_box('start_lon', 'start_lat')})
GROUP BY 1
"""

IMPLAUSIBLE_RIDES_SQL = f"""
SELECT ride_id, driver_id, duration_s, distance_km FROM (
  SELECT ride_id, driver_id, {whole_seconds('start_time', 'end_time')} AS duration_s,
         110.25 * sqrt(pow({d('start_lat')} - {d('end_lat')}, 2)
                       + pow(({d('start_lon')} - {d('end_lon')}) * cos(radians({d('end_lat')})), 2)) AS distance_km
  FROM (SELECT DISTINCT {_RIDE_COLS} FROM taxi_rides
        WHERE NOT is_start AND {valid('start_lon')} AND {valid('start_lat')} AND {valid('end_lon')}
              AND {valid('end_lat')}))
WHERE (duration_s <= 0 AND distance_km > 0.1) OR (duration_s > 0 AND distance_km / (duration_s / 3600.0) > 120)
"""

DRIVER_EVENT_COUNTS_SQL = "SELECT driver_id, count(*) AS events FROM taxi_rides GROUP BY driver_id"

RIDE_COUNT_SQL = """
SELECT driver_id, row_number() OVER (PARTITION BY driver_id ORDER BY ingest_time) AS event_count
FROM taxi_rides
"""

RIDE_EVENT_ORDER_SQL = f"""
SELECT driver_id,
       row_number() OVER (PARTITION BY driver_id ORDER BY event_time, is_start DESC, ride_id) AS position,
       ride_id, is_start, event_time
FROM (SELECT driver_id, ride_id, is_start, {event_time()} AS event_time FROM taxi_rides)
WHERE event_time IS NOT NULL
"""

DRIVER_SHIFTS_SQL = """
WITH ends AS (
  SELECT ride_id, driver_id, start_time, end_time FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY ingest_time DESC, driver_id DESC,
                                 start_time DESC, end_time DESC) AS rn
    FROM taxi_rides WHERE NOT is_start AND end_time IS NOT NULL) WHERE rn = 1),
flagged AS (
  SELECT *, max(end_time) OVER (PARTITION BY driver_id ORDER BY start_time, ride_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM ends),
numbered AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR epoch_us(start_time) > epoch_us(prev_end) + 1800000000
                     THEN 1 ELSE 0 END)
              OVER (PARTITION BY driver_id ORDER BY start_time, ride_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS shift
  FROM flagged)
SELECT driver_id, min(start_time) AS shift_start, max(end_time) AS shift_end, count(*) AS rides
FROM numbered GROUP BY driver_id, shift
"""

UNMATCHED_RIDE_EVENTS_SQL = f"""
SELECT {_RIDE_COLS} FROM (
  SELECT *, count(*) OVER (PARTITION BY ride_id) AS n,
         row_number() OVER (PARTITION BY ride_id ORDER BY ingest_time DESC, is_start DESC NULLS LAST,
                            start_time DESC NULLS LAST, end_time DESC NULLS LAST, start_lon DESC NULLS LAST,
                            start_lat DESC NULLS LAST, end_lon DESC NULLS LAST, end_lat DESC NULLS LAST,
                            passenger_cnt DESC NULLS LAST, taxi_id DESC NULLS LAST,
                            driver_id DESC NULLS LAST) AS rn
  FROM taxi_rides)
WHERE n % 2 = 1 AND rn = 1
"""

UPSERT_TRIPS_SQL = """
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY ingest_time DESC, start_time DESC NULLS LAST,
                                 end_time DESC NULLS LAST, start_lon DESC NULLS LAST, start_lat DESC NULLS LAST,
                                 end_lon DESC NULLS LAST, end_lat DESC NULLS LAST, passenger_cnt DESC NULLS LAST,
                                 driver_id DESC NULLS LAST, taxi_id DESC NULLS LAST) rn
                          FROM taxi_rides WHERE is_start) WHERE rn = 1),
     e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY ingest_time DESC, start_time DESC NULLS LAST,
                                 end_time DESC NULLS LAST, start_lon DESC NULLS LAST, start_lat DESC NULLS LAST,
                                 end_lon DESC NULLS LAST, end_lat DESC NULLS LAST, passenger_cnt DESC NULLS LAST,
                                 driver_id DESC NULLS LAST, taxi_id DESC NULLS LAST) rn
                          FROM taxi_rides WHERE NOT is_start) WHERE rn = 1),
     ids AS (SELECT DISTINCT ride_id FROM taxi_rides)
SELECT ids.ride_id,
       coalesce(s.driver_id, e.driver_id) AS driver_id, coalesce(s.taxi_id, e.taxi_id) AS taxi_id,
       CASE WHEN s.ride_id IS NOT NULL THEN s.start_time ELSE e.start_time END AS start_time,
       e.end_time AS end_time,
       CASE WHEN s.ride_id IS NOT NULL THEN s.start_lon ELSE e.start_lon END AS start_lon,
       CASE WHEN s.ride_id IS NOT NULL THEN s.start_lat ELSE e.start_lat END AS start_lat,
       CASE WHEN e.ride_id IS NOT NULL THEN e.end_lon ELSE s.end_lon END AS end_lon,
       CASE WHEN e.ride_id IS NOT NULL THEN e.end_lat ELSE s.end_lat END AS end_lat,
       CASE WHEN s.ride_id IS NOT NULL THEN s.passenger_cnt ELSE e.passenger_cnt END AS passenger_cnt,
       s.ride_id IS NOT NULL AS has_start, e.ride_id IS NOT NULL AS has_end
FROM ids LEFT JOIN s ON ids.ride_id = s.ride_id LEFT JOIN e ON ids.ride_id = e.ride_id
"""

LONG_RIDE_ALERTS_SQL = """
WITH first_start AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY ingest_time) AS rn
                 FROM taxi_rides WHERE is_start) WHERE rn = 1)
SELECT f.ride_id, f.driver_id, f.taxi_id, f.start_time FROM first_start f
WHERE NOT EXISTS (SELECT 1 FROM taxi_rides e WHERE e.ride_id = f.ride_id AND NOT e.is_start
                  AND e.end_time IS NOT NULL AND epoch_us(e.end_time) <= epoch_us(f.start_time) + 7200000000)
"""

LONG_RIDES_BY_DRIVER_SQL = f"SELECT driver_id, count(*) AS alerts FROM ({LONG_RIDE_ALERTS_SQL}) GROUP BY driver_id"


def ride_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """START events only: the ride side of every ride/fare join."""
    return read_rides(spark, data_dir).where(F.col("is_start"))


RIDE_STARTS_SQL = f"SELECT {_RIDE_COLS} FROM taxi_rides WHERE is_start"

_FINISHED_RIDES = """
WITH r AS (SELECT * FROM (
  SELECT DISTINCT ON (ride_id) ride_id, taxi_id, driver_id, start_time, end_time FROM taxi_rides
  WHERE NOT is_start AND end_time IS NOT NULL
  ORDER BY ride_id, ingest_time DESC, taxi_id DESC NULLS LAST, driver_id DESC NULLS LAST, start_time DESC NULLS LAST, end_time DESC)
  WHERE end_time > start_time)
"""

def _released(level: int, source: str, told: str) -> str:
    """One level of the release, and the trips that it leaves for the next."""
    return f"""
g{level} AS (SELECT {told}, count(DISTINCT driver_id) AS drivers, count(*) AS trips, avg(minutes) AS avg_minutes FROM {source} GROUP BY {told}),
left{level} AS (SELECT * FROM {source} SEMI JOIN (FROM g{level} WHERE drivers < 5) USING ({told}))"""


TRIP_RELEASE_SQL = f"""
WITH ends AS (
  SELECT ride_id, ingest_time, start_time, end_time, {zone('start_lon', 'start_lat')} AS start_zone, {zone('end_lon', 'end_lat')} AS end_zone, driver_id
  FROM taxi_rides WHERE NOT is_start AND end_time IS NOT NULL AND {RIDE_IN_BOX}),
trips AS (
  SELECT DISTINCT ON (ride_id) *, {utc_date('start_time')} AS day, (epoch_us(end_time) - epoch_us(start_time)) / 60000000 AS minutes
  FROM ends ORDER BY ride_id, ingest_time DESC, start_time DESC, end_time DESC, start_zone DESC, end_zone DESC, driver_id DESC),
{_released(1, 'trips', 'start_zone, end_zone, day')}, {_released(2, 'left1', 'start_zone, end_zone')}, {_released(3, 'left2', 'start_zone')}
SELECT 1 AS level, start_zone, end_zone, day, trips, avg_minutes FROM g1 WHERE drivers >= 5
UNION ALL SELECT 2, start_zone, end_zone, NULL, trips, avg_minutes FROM g2 WHERE drivers >= 5
UNION ALL SELECT 3, start_zone, NULL, NULL, trips, avg_minutes FROM g3 WHERE drivers >= 5
"""

#: Each event falls into three half hours.
ZONE_BALANCE_SQL = f"""
WITH seen AS (
  SELECT ride_id, is_start, {event_time()} AS happened, CASE WHEN is_start THEN start_lon ELSE end_lon END AS lon,
         CASE WHEN is_start THEN start_lat ELSE end_lat END AS lat FROM taxi_rides),
held AS (
  SELECT ride_id, is_start, {zone('lon', 'lat')} AS zone, make_timestamp((epoch_us(happened) // 600000000 - back) * 600000000) AS window_start
  FROM seen, (VALUES (0), (1), (2)) AS steps(back) WHERE happened IS NOT NULL AND {in_box('lon', 'lat')})
SELECT window_start, zone, count(DISTINCT ride_id) FILTER (WHERE is_start) AS pickups, count(DISTINCT ride_id) FILTER (WHERE NOT is_start) AS dropoffs
FROM held GROUP BY window_start, zone
"""

DOUBLE_BOOKED_TAXIS_SQL = _FINISHED_RIDES + """
SELECT a.ride_id, a.taxi_id, a.driver_id, a.start_time, a.end_time, count(*) AS overlaps
FROM r a JOIN r b ON a.taxi_id IS NOT DISTINCT FROM b.taxi_id AND a.ride_id IS DISTINCT FROM b.ride_id
  AND a.start_time < b.end_time AND b.start_time < a.end_time
GROUP BY ALL
"""

FLEET_OCCUPANCY_HOURLY_SQL = _FINISHED_RIDES + """,
p AS (SELECT h, taxi_id, greatest(start_time, h) AS s, least(end_time, h + INTERVAL 1 HOUR) AS e
      FROM (SELECT *, unnest(generate_series(date_trunc('hour', start_time), end_time - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h FROM r))
SELECT a.h AS hour_start, count(*) AS rides, count(DISTINCT a.taxi_id) AS taxis,
       sum(epoch_us(a.e) - epoch_us(a.s)) / 1e6 AS busy_s, max(a.open) AS peak_rides
FROM (SELECT p.*, (SELECT count(*) FROM p q WHERE q.h = p.h AND q.s <= p.s AND q.e > p.s) AS open FROM p) a GROUP BY a.h
"""
