"""What an event-time stream of fares drops as late, computed exactly on a table.

A stream's watermark when a fare arrives is the largest start time among
fares that arrived strictly earlier, minus ``delay``. A fare is late when the
end of its UTC hour is at or before that watermark.

Rather than a running maximum in arrival order (a global ordering), the test
is turned around: a fare ``f`` is late exactly when some fare ``g`` arrived
before it with ``start_g - delay >= end_f``. Since hour ends are hour-aligned,
that is ``hour_floor(start_g - delay) >= end_f``. So one small table keyed by
hour -- the earliest arrival among fares per shifted hour, with a suffix
minimum over hours -- decides lateness with one equi-join. Its size is the
number of distinct hours the fares span, not the number of fares, and the
suffix minimum runs as a blocked scan, so even a very long span stays spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import MICROS_PER_HOUR
from .fares import best_per_group, hourly_tips
from .sequence import running_aggregates


def _hour_floor(micros):
    return micros - F.pmod(micros, F.lit(MICROS_PER_HOUR))


def flag_late_fares(fares: DataFrame, delay_seconds: int = 0) -> DataFrame:
    """Add ``window_end_us`` (end of the fare's UTC hour) and ``is_late``."""
    delay_us = int(delay_seconds) * 1_000_000
    base = fares.withColumns({
        "window_end_us": _hour_floor(F.unix_micros("start_time")) + F.lit(MICROS_PER_HOUR),
        "_shifted_hour": _hour_floor(F.unix_micros("start_time") - F.lit(delay_us)),
    })
    arrivals = base.groupBy(F.col("_shifted_hour").alias("_hour")).agg(
        F.min("ingest_time").alias("_first_ingest"))
    probes = base.select(F.col("window_end_us").alias("_hour")).distinct().select(
        "_hour", F.lit(None).cast("timestamp").alias("_first_ingest"))
    hours = arrivals.unionByName(probes).groupBy("_hour").agg(
        F.min("_first_ingest").alias("_first_ingest"))
    # Suffix minimum over hours, as a running minimum in descending hour order; the
    # blocked scan keeps it distributed however many hours the fares span.
    suffix = running_aggregates(hours.withColumn("_desc", -F.col("_hour")), [], ["_desc"],
                                {"_earliest_after": ("min", F.col("_first_ingest"))})
    earliest_after = suffix.select(F.col("_hour").alias("window_end_us"), "_earliest_after")
    flagged = base.join(earliest_after, "window_end_us", "left")
    late = F.coalesce(F.col("_earliest_after") < F.col("ingest_time"), F.lit(False))
    return flagged.withColumn("is_late", late).drop("_shifted_hour", "_earliest_after")


def on_time_fares(fares: DataFrame, delay_seconds: int = 0) -> DataFrame:
    return (flag_late_fares(fares, delay_seconds).where(~F.col("is_late"))
            .drop("is_late", "window_end_us"))


def stream_hourly_tips(fares: DataFrame, delay_seconds: int = 0) -> DataFrame:
    """Hourly tips per driver as an event-time stream reports them (late fares dropped)."""
    return hourly_tips(on_time_fares(fares, delay_seconds))


def stream_hourly_max_tips(fares: DataFrame, delay_seconds: int = 0) -> DataFrame:
    """Each hour's winner over the stream's closed driver-hour totals."""
    return best_per_group(stream_hourly_tips(fares, delay_seconds), "window_end_ms", "tip_sum",
                          "driver_id")


def late_fares(fares: DataFrame, delay_seconds: int = 0) -> DataFrame:
    """The fares an hourly event-time stream drops, with the watermark they met."""
    flagged = flag_late_fares(fares, delay_seconds)
    late = flagged.where(F.col("is_late"))
    by_arrival = fares.groupBy("ingest_time").agg(F.max("start_time").alias("_latest_start"))
    wanted = by_arrival.join(late.select("ingest_time").distinct(), "ingest_time", "left_semi")
    marks = running_aggregates(by_arrival, [], ["ingest_time"],
                               {"_mark": ("max", F.col("_latest_start"))}, exclusive=True)
    marks = marks.join(wanted.select("ingest_time"), "ingest_time", "left_semi")
    delay_us = int(delay_seconds) * 1_000_000
    return late.join(marks, "ingest_time").select(
        "ride_id", "driver_id", "start_time", "ingest_time",
        (F.col("window_end_us") / F.lit(1000)).cast("long").alias("window_end_ms"),
        F.timestamp_micros(F.unix_micros("_mark") - F.lit(delay_us)).alias("watermark"))
