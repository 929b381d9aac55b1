"""Forecast of pick-ups per city zone and hour from the weekly rhythm of past rides."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import city_zone
from ..functions.time import MICROS_PER_HOUR
from .rides import city_pickups

WEEK = 7 * 24
FIRST_HOUR = dt.datetime(2026, 3, 24, tzinfo=dt.timezone.utc)


def zone_pickups(rides: DataFrame) -> DataFrame:
    """Distinct rides picked up per ``zone`` (10 x 10 grid cells) and ``hour`` (since the epoch)."""
    return (city_pickups(rides).select(city_zone("cell").alias("zone"), F.floor(F.unix_micros("start_time") / MICROS_PER_HOUR).alias("hour"), "ride_id")
            .distinct().groupBy("zone", "hour").agg(F.count("ride_id").alias("pickups")))


def demand_forecast(rides: DataFrame, first_hour: dt.datetime = FIRST_HOUR, hours: int = WEEK, caution: float = 12.0) -> DataFrame:
    """Expected pick-ups of every zone seen before ``first_hour``, for each of the next ``hours`` hours.

    A zone first gets its share of what the city has at that hour of the week. Its own average at
    that hour is then mixed in, with a weight that grows with the weeks observed: ``caution`` is
    how many weeks it takes to count as much as the city's rhythm. Rides from ``first_hour`` on are never read.
    """
    start = int(first_hour.timestamp()) // 3600
    past = zone_pickups(rides.where(F.col("start_time") < F.lit(first_hour)))
    of_week = F.pmod(F.col("hour"), F.lit(WEEK)).alias("of_week")
    own = past.groupBy("zone", of_week).agg(F.sum("pickups").alias("own"))
    zones = past.groupBy("zone").agg(F.sum("pickups").alias("zone_total"))
    span = past.agg(F.min("hour").alias("since"), F.sum("pickups").alias("all")).select(
        F.explode(F.sequence(F.lit(0), F.lit(WEEK - 1))).alias("of_week"), "since", "all")
    rhythm = (span.join(past.groupBy(of_week).agg(F.sum("pickups").alias("city")), "of_week", "left")
              # Hours of this place in the week between the first pick-up and the forecast.
              .withColumn("seen", F.floor((start - 1 - F.col("of_week")) / WEEK) - F.floor((F.col("since") - 1 - F.col("of_week")) / WEEK))
              .select("of_week", "seen", "all", (F.coalesce("city", F.lit(0)) / F.greatest("seen", F.lit(1))).alias("city_level")))
    wanted = zones.select("zone", "zone_total", F.explode(F.sequence(*[F.lit(h).cast("long") for h in (start, start + hours - 1)])).alias("hour")).withColumn("of_week", of_week)
    expected = F.col("zone_total") / F.col("all") * F.col("city_level")
    return (wanted.join(F.broadcast(rhythm), "of_week").join(own, ["zone", "of_week"], "left")
            .select("zone", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
                    ((F.coalesce("own", F.lit(0)) + caution * expected) / (F.col("seen") + caution)).alias("predicted_pickups")))
