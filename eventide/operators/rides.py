"""Ride-event jobs: city cleansing, grid enrichment, durations, geography.

Inputs are ride-event tables in the declared ride schema (START and END rows
sharing a ride id). Every function returns a DataFrame and leaves execution to
the caller, so filters and column selections reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import (ALL_COORDS, CITY_BOX, Box, cell_center_lat,
                             cell_center_lon, coords_valid, grid_cell,
                             heading, in_box, in_box_flag, planar_distance_km,
                             ride_in_box)
from ..functions.time import (hour_start, utc_hour_of_day,
                              whole_minutes_between, whole_seconds_between)


def cleanse_rides(rides: DataFrame, box: Box = CITY_BOX) -> DataFrame:
    """Keep, unchanged, the events whose pick-up and drop-off both lie in ``box``.

    Each event is judged on its own coordinates, so a START and its END may
    differ in outcome. Repeated rows stay repeated.
    """
    return rides.where(ride_in_box(box))


def with_cells(rides: DataFrame) -> DataFrame:
    """Add ``start_cell`` and ``end_cell`` grid ids to every row (no bounds check)."""
    return rides.withColumns({
        "start_cell": grid_cell("start_lon", "start_lat"),
        "end_cell": grid_cell("end_lon", "end_lat"),
    })


def city_rides_with_cells(rides: DataFrame, box: Box = CITY_BOX) -> DataFrame:
    """In-city events with both grid cells, ready to be written by pick-up cell."""
    return with_cells(cleanse_rides(rides, box))


def finished_city_rides(rides: DataFrame, box: Box = CITY_BOX) -> DataFrame:
    """END events whose four coordinates lie in ``box``."""
    return rides.where(~F.col("is_start") & ride_in_box(box))


def ride_durations(rides: DataFrame) -> DataFrame:
    """Per in-city END event: its pick-up cell and its whole minutes (truncated)."""
    return finished_city_rides(rides).select(
        "ride_id",
        grid_cell("start_lon", "start_lat").alias("start_cell"),
        whole_minutes_between("start_time", "end_time").alias("minutes"))


def longest_ride_by_cell(rides: DataFrame) -> DataFrame:
    """Longest finished in-city ride, in whole minutes, per pick-up cell."""
    return (ride_durations(rides).groupBy("start_cell")
            .agg(F.max("minutes").alias("max_minutes")))


def geofence_summary(rides: DataFrame, box: Box = CITY_BOX) -> DataFrame:
    """Event counts by whether pick-up and drop-off lie inside the box."""
    return (rides.select(in_box_flag("start_lon", "start_lat", box).alias("start_inside"),
                         in_box_flag("end_lon", "end_lat", box).alias("end_inside"))
            .groupBy("start_inside", "end_inside").agg(F.count(F.lit(1)).alias("events")))


def city_pickups(rides: DataFrame, box: Box = CITY_BOX) -> DataFrame:
    """START events whose pick-up point lies in the box, with its cell as ``cell``."""
    return (rides.where(F.col("is_start") & in_box("start_lon", "start_lat", box))
            .withColumn("cell", grid_cell("start_lon", "start_lat")))


def pickups_by_cell(rides: DataFrame) -> DataFrame:
    """Number of pick-ups (every START row counting) in each grid cell."""
    return city_pickups(rides).groupBy("cell").agg(F.count(F.lit(1)).alias("pickups"))


def cell_pickup_map(rides: DataFrame) -> DataFrame:
    """Pick-up counts per cell placed at each cell's centre coordinates."""
    return pickups_by_cell(rides).select(
        "cell", cell_center_lon("cell").alias("center_lon"),
        cell_center_lat("cell").alias("center_lat"), "pickups")


def cell_to_cell_flows(rides: DataFrame) -> DataFrame:
    """Distinct finished in-city rides per (pick-up cell, drop-off cell)."""
    return (finished_city_rides(rides)
            .select(grid_cell("start_lon", "start_lat").alias("start_cell"),
                    grid_cell("end_lon", "end_lat").alias("end_cell"), "ride_id")
            .groupBy("start_cell", "end_cell")
            .agg(F.count_distinct("ride_id").alias("rides")))


def ride_distances(rides: DataFrame, radians: bool = False) -> DataFrame:
    """Length of every finished trip by the planar distance formula.

    With the default ``radians=False`` the legacy formula is kept, which is not
    true kilometres (see :func:`planar_distance_km`).
    """
    return (rides.where(~F.col("is_start") & coords_valid(*ALL_COORDS))
            .select("ride_id", "driver_id",
                    planar_distance_km("start_lon", "start_lat", "end_lon", "end_lat",
                                       radians=radians).alias("distance_km")))


def rides_near_point(rides: DataFrame, lon: float = -73.9855, lat: float = 40.758,
                     radius_km: float = 1.0) -> DataFrame:
    """Events whose place lies within ``radius_km`` of a point.

    The place is the pick-up for START events and the drop-off for END events;
    the point is rounded to float and the legacy distance formula is used.
    """
    point_lon, point_lat = F.lit(lon).cast("float"), F.lit(lat).cast("float")
    placed = rides.withColumns({
        "_lon": F.when(F.col("is_start"), F.col("start_lon")).otherwise(F.col("end_lon")),
        "_lat": F.when(F.col("is_start"), F.col("start_lat")).otherwise(F.col("end_lat")),
    })
    return (placed.where(coords_valid("_lon", "_lat"))
            .select("ride_id", "is_start", "driver_id",
                    planar_distance_km(point_lon, point_lat, "_lon", "_lat").alias("distance_km"))
            .where(F.col("distance_km") <= F.lit(float(radius_km))))


def ride_directions(rides: DataFrame) -> DataFrame:
    """Finished in-city rides per whole-degree heading (legacy direction formula)."""
    return (finished_city_rides(rides)
            .select(heading("start_lon", "start_lat", "end_lon", "end_lat").alias("heading"))
            .groupBy("heading").agg(F.count(F.lit(1)).alias("rides")))


def hourly_city_demand(rides: DataFrame) -> DataFrame:
    """In-city pick-ups per UTC hour: distinct rides and mean passenger count.

    The mean is over distinct rows, so exact copies count once while a START
    re-sent with another passenger count counts again.
    """
    distinct_rows = city_pickups(rides).drop("cell").distinct()
    return (distinct_rows.groupBy(hour_start("start_time").alias("hour_start"))
            .agg(F.count_distinct("ride_id").alias("rides"),
                 F.avg(F.col("passenger_cnt").cast("double")).alias("avg_passengers")))


def implausible_rides(rides: DataFrame, max_kmh: float = 120.0,
                      min_move_km: float = 0.1) -> DataFrame:
    """Finished rides whose distance and duration cannot both be right.

    Distinct END rows with valid coordinates are flagged when they take no
    time yet move more than ``min_move_km``, or imply more than ``max_kmh``.
    Distances here are true planar kilometres (latitude in radians).
    """
    ends = rides.where(~F.col("is_start") & coords_valid(*ALL_COORDS)).distinct()
    measured = ends.select(
        "ride_id", "driver_id",
        whole_seconds_between("start_time", "end_time").alias("duration_s"),
        planar_distance_km("start_lon", "start_lat", "end_lon", "end_lat",
                           radians=True).alias("distance_km"))
    dur, dist = F.col("duration_s"), F.col("distance_km")
    flagged = (((dur <= 0) & (dist > F.lit(min_move_km)))
               | ((dur > 0) & (dist / (dur / F.lit(3600.0)) > F.lit(max_kmh))))
    return measured.where(flagged)


def ride_duration_hours(rides: DataFrame) -> DataFrame:
    """Distinct END rows with an end time, as (hour_of_day, duration_s)."""
    ends = rides.where(~F.col("is_start") & F.col("end_time").isNotNull()).distinct()
    return ends.select(utc_hour_of_day("start_time").alias("hour_of_day"),
                       ((F.unix_micros("end_time") - F.unix_micros("start_time"))
                        / F.lit(1e6)).alias("duration_s"))
