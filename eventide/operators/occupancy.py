"""Taxis under way: rides that overlap on one taxi, and how busy the fleet is per hour.

Overlaps are counted, never listed: a running count over the starts and ends of
rides in order of time tells how many rides are open, so a taxi with very many overlapping
rides costs no more than others, and a busy taxi or hour is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_HOUR
from .fares import latest_by
from .sequence import running_aggregates


def finished_rides(rides: DataFrame) -> DataFrame:
    """Each ride's last reported END with an end time, where that is after the start."""
    ends = rides.where(~F.col("is_start") & F.col("end_time").isNotNull())
    return (latest_by(ends, "ride_id", "ingest_time", ["ride_id", "ingest_time", "taxi_id", "driver_id", "start_time", "end_time"])
            .drop("ingest_time").where(F.col("end_time") > F.col("start_time")))


def double_booked_taxis(rides: DataFrame) -> DataFrame:
    """Rides that overlap other rides of their taxi, with the number of those.

    A ride overlaps all rides that start before its end, less those that have ended by its
    start, less itself. Rides that only touch don't overlap.
    """
    trips = finished_rides(rides)
    fields = ["taxi_id", "ride_id", "driver_id", "start_time", "end_time"]
    moments = trips.select(*fields, F.inline(F.array(F.struct(F.col("start_time").alias("at"), F.lit(1).alias("opens")),
                                                     F.struct(F.col("end_time").alias("at"), F.lit(0).alias("opens")))))
    counted = running_aggregates(moments, ["taxi_id"], ["at", "opens", "ride_id"],  # ends before starts of the same time
                                 {"begun": ("sum", F.col("opens")), "over": ("sum", 1 - F.col("opens"))})
    overlaps = F.sum(F.when(F.col("opens") == 0, F.col("begun")).otherwise(-F.col("over"))) - 1
    return (counted.groupBy("ride_id").agg(*[F.first(c).alias(c) for c in fields if c != "ride_id"], overlaps.alias("overlaps"))
            .where(F.col("overlaps") > 0)
            .select("ride_id", "taxi_id", "driver_id", "start_time", "end_time", "overlaps"))


def fleet_occupancy_hourly(rides: DataFrame) -> DataFrame:
    """Per UTC hour: rides under way, their taxis, occupied seconds, and the most rides at one moment.

    A ride is cut into one piece per hour that it is under way in. The level of an hour then needs
    no earlier hour: a ride begun before counts from the hour's first moment.
    """
    start, end = F.unix_micros("start_time"), F.unix_micros("end_time")
    hours = F.sequence(F.floor(start / MICROS_PER_HOUR), F.floor((end - 1) / MICROS_PER_HOUR))
    pieces = (finished_rides(rides).select("taxi_id", start.alias("start"), end.alias("end"), F.explode(hours).alias("hour"))
              .select("hour", "taxi_id", F.greatest("start", F.col("hour") * MICROS_PER_HOUR).alias("start"),
                      F.least("end", (F.col("hour") + 1) * MICROS_PER_HOUR).alias("end")))
    totals = (pieces.groupBy("hour", "taxi_id").agg(F.count(F.lit(1)).alias("rides"), F.sum(F.col("end") - F.col("start")).alias("busy"))
              .groupBy("hour").agg(F.sum("rides").alias("rides"), F.count("taxi_id").alias("taxis"), F.sum("busy").alias("busy")))
    changes = (pieces.select("hour", F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                                                      F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))))
               .groupBy("hour", "at").agg(F.sum("change").alias("change")))
    peaks = (running_aggregates(changes, ["hour"], ["at"], {"level": ("sum", F.col("change"))})
             .groupBy("hour").agg(F.max("level").alias("peak_rides")))
    return totals.join(peaks, "hour").select(
        F.timestamp_micros(F.col("hour") * MICROS_PER_HOUR).alias("hour_start"), "rides", "taxis",
        (F.col("busy") / 1_000_000).alias("busy_s"), "peak_rides")
