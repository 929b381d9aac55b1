"""Trips as open data: coarse enough that every published row rests on several drivers.

Trips are first grouped finely. Groups with too few drivers are not published but grouped anew with less
detail, and what is still too rare at the coarsest level is withheld.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import city_zone, grid_cell, ride_in_box
from ..functions.time import utc_date
from ..session import checkpoint_dir
from .fares import latest_by

#: What a published row tells, from the finest level to the coarsest.
LEVELS = (("start_zone", "end_zone", "day"), ("start_zone", "end_zone"), ("start_zone",))


def city_trips(rides: DataFrame) -> DataFrame:
    """One row per finished ride in the city, from its last arrived END."""
    ends = rides.where(~F.col("is_start") & F.col("end_time").isNotNull() & ride_in_box()).select(
        "ride_id", "ingest_time", "start_time", "end_time", city_zone(grid_cell("start_lon", "start_lat")).alias("start_zone"),
        city_zone(grid_cell("end_lon", "end_lat")).alias("end_zone"), "driver_id")
    return latest_by(ends, "ride_id", "ingest_time", ends.columns)


def release_trips(rides: DataFrame, min_drivers: int = 5) -> tuple[DataFrame, int]:
    """Published groups of trips, each of at least ``min_drivers`` drivers, and the number of trips withheld.

    Every trip counts in one group or is withheld. Trips are counted per driver first, so later steps handle
    neither single trips nor, in a busy group, more than a row per driver.
    """
    checkpoint_dir(rides.sparkSession)
    took = F.unix_micros("end_time") - F.unix_micros("start_time")
    left = city_trips(rides).select("start_zone", "end_zone", utc_date("start_time").alias("day"), "driver_id", F.lit(1).alias("trips"), took.alias("micros"))
    published = []
    for level, told in enumerate(LEVELS, 1):
        left = left.groupBy(*told, "driver_id").agg(F.sum("trips").alias("trips"), F.sum("micros").alias("micros")).checkpoint()
        groups = left.groupBy(*told).agg(F.count("driver_id").alias("drivers"), F.sum("trips").alias("trips"), F.sum("micros").alias("micros"))
        enough = F.col("drivers") >= min_drivers
        published.append(groups.where(enough).select(
            F.lit(level).alias("level"), *[F.col(c) if c in told else F.lit(None).cast(t).alias(c) for c, t in zip(LEVELS[0], ("int", "int", "date"))],
            "trips", (F.col("micros") / F.col("trips") / 60_000_000).alias("avg_minutes")))
        left = left.join(groups.where(~enough).select(*told), list(told), "left_semi")
    return reduce(DataFrame.union, published), left.agg(F.sum("trips")).first()[0] or 0
