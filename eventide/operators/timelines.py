"""Running, per-key sequences over ride events: counts, positions, maxima, shifts.

All of them go through :mod:`eventide.operators.sequence`, so a driver or a
cell holding a large share of the events is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import event_time, whole_minutes_between
from .fares import latest_by
from .rides import finished_city_rides, with_cells
from .sequence import arrival_tiebreak, running_aggregates


def running_event_counts(rides: DataFrame) -> DataFrame:
    """Each event with its driver's running event count in arrival order.

    START and END both count, so a finished ride counts twice. Arrival order
    is ingest time; events arriving at the same instant are numbered in any
    order, which gives the same counts 1..n per driver.
    """
    tagged = rides.withColumn("_arrival", arrival_tiebreak())
    counted = running_aggregates(
        tagged, ["driver_id"], ["ingest_time", "_arrival"],
        {"event_count": ("count", None)})
    return counted.drop("_arrival")


def ride_event_order(rides: DataFrame) -> DataFrame:
    """Number each driver's events in event-time order, START before END on ties."""
    events = (rides.withColumn("event_time", event_time())
              .where(F.col("event_time").isNotNull())
              .select("driver_id", "ride_id", "is_start", "event_time")
              .withColumn("_arrival", arrival_tiebreak()))
    order = ["event_time", ~F.col("is_start"), "ride_id", "_arrival"]
    numbered = running_aggregates(events, ["driver_id"], order, {"position": ("count", None)})
    return numbered.select("driver_id", "position", "ride_id", "is_start", "event_time")


def running_longest_ride(rides: DataFrame) -> DataFrame:
    """For in-city finished rides: pick-up cell, whole minutes, and the longest
    ride so far in that cell, by ingest time then ride id (equal keys together)."""
    ends = with_cells(finished_city_rides(rides)).withColumn(
        "minutes", whole_minutes_between("start_time", "end_time"))
    running = running_aggregates(
        ends.select("ride_id", "start_cell", "minutes", "ingest_time"), ["start_cell"],
        ["ingest_time", "ride_id"],
        {"longest_so_far": ("max", F.col("minutes"))}, frame="range")
    return running.select("ride_id", "start_cell", "minutes", "longest_so_far")


def driver_shifts(rides: DataFrame, gap_seconds: int = 30 * 60) -> DataFrame:
    """Split each driver's finished rides into shifts separated by breaks.

    A ride opens a new shift when it starts more than ``gap_seconds`` after the
    latest end of all the driver's earlier rides (by start time). Each ride is
    its latest END event with an end time.
    """
    ends = rides.where(~F.col("is_start") & F.col("end_time").isNotNull())
    trips = latest_by(ends, "ride_id", "ingest_time",
                      ["ride_id", "ingest_time", "driver_id", "start_time", "end_time"])
    order = ["start_time", "ride_id"]
    with_prev = running_aggregates(trips, ["driver_id"], order,
                                   {"_prev_end": ("max", F.col("end_time"))},
                                   exclusive=True, keep_blocks=True)
    opens = (F.col("_prev_end").isNull()
             | (F.unix_micros("start_time") > F.unix_micros("_prev_end") + F.lit(gap_seconds * 1_000_000)))
    numbered = running_aggregates(with_prev.withColumn("_opens", F.when(opens, 1).otherwise(0)),
                                  ["driver_id"], order, {"_shift": ("sum", F.col("_opens"))})
    return (numbered.groupBy("driver_id", "_shift")
            .agg(F.min("start_time").alias("shift_start"), F.max("end_time").alias("shift_end"),
                 F.count(F.lit(1)).alias("rides"))
            .select("driver_id", "shift_start", "shift_end", "rides"))
