"""Sketch-based summaries: distinct counts and quantiles, merged map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import event_time, hour_start, utc_date
from .rides import city_pickups, ride_duration_hours


def approx_drivers_by_cell(rides: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct drivers picking up in each city cell (HyperLogLog++)."""
    return (city_pickups(rides).groupBy(F.col("cell"))
            .agg(F.approx_count_distinct("driver_id", rsd).alias("drivers")))


def approx_taxis_per_hour(rides: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct taxis starting a ride in each UTC hour."""
    return (rides.where(F.col("is_start"))
            .groupBy(hour_start("start_time").alias("hour_start"))
            .agg(F.approx_count_distinct("taxi_id", rsd).alias("taxis")))


def ride_duration_quantiles(rides: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Approximate p50/p90/p99 ride duration (seconds) by UTC hour of day."""
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    return (ride_duration_hours(rides).groupBy("hour_of_day")
            .agg(F.count(F.lit(1)).alias("rides"), q.alias("_q"))
            .select("hour_of_day", "rides", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def feed_delays(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Arrival delay (seconds, may be negative) of every ride event and fare."""
    r = rides.select(F.lit("ride").alias("source"), event_time().alias("event_time"), "ingest_time")
    f = fares.select(F.lit("fare").alias("source"), F.col("start_time").alias("event_time"), "ingest_time")
    both = r.unionByName(f).where(F.col("event_time").isNotNull())
    return both.select("source", utc_date("event_time").alias("day"),
                       ((F.unix_micros("ingest_time") - F.unix_micros("event_time")) / F.lit(1e6))
                       .alias("delay_s"))


def feed_delay_quantiles(rides: DataFrame, fares: DataFrame, accuracy: int = 20000) -> DataFrame:
    """Approximate p50/p95/p99 arrival delay per feed and UTC day of event time."""
    q = F.percentile_approx("delay_s", [0.5, 0.95, 0.99], accuracy)
    return (feed_delays(rides, fares).groupBy("source", "day")
            .agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
            .select("source", "day", "events", F.col("_q")[0].alias("p50_s"),
                    F.col("_q")[1].alias("p95_s"), F.col("_q")[2].alias("p99_s")))
