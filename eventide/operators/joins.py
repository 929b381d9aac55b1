"""Ride/fare joins, the control-stream filter and feed reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import grid_cell, ride_in_box
from ..functions.time import hour_start
from .fares import latest_fares, merged_latest, money_sum

RIDE_FIELDS = ["start_time", "start_lon", "start_lat", "end_lon", "end_lat",
               "passenger_cnt", "taxi_id", "driver_id"]
FARE_FIELDS = ["payment_type", "tip", "tolls", "total_fare"]
JOINED_COLUMNS = (["ride_id"] + RIDE_FIELDS + ["ride_ingest_time", "fare_start_time"]
                  + FARE_FIELDS + ["fare_ingest_time"])


def ride_side(rides: DataFrame) -> DataFrame:
    """START events in the layout of the ride half of a joined row."""
    return rides.where(F.col("is_start")).select(
        "ride_id", *RIDE_FIELDS, F.col("ingest_time").alias("ride_ingest_time"))


def fare_side(fares: DataFrame) -> DataFrame:
    """Fares in the layout of the fare half of a joined row."""
    return fares.select("ride_id", F.col("start_time").alias("fare_start_time"), *FARE_FIELDS,
                        F.col("ingest_time").alias("fare_ingest_time"))


def rides_with_fares(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Inner equi-join of START events with fares on ride id; repeats multiply.

    Spark picks the strategy at run time: a broadcast when one side turns out
    small, otherwise a sort-merge join whose skewed partitions adaptive
    execution splits.
    """
    return ride_side(rides).join(fare_side(fares), "ride_id").select(*JOINED_COLUMNS)


def _items(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """START events and fares as one ordered item stream per ride id.

    Exact copies are collapsed first (a map-side combined count) and at most two
    of each are kept: copies sit next to each other in the order, and of a run
    of equal items only the first and the last can ever take part in a pair, so
    the result is unchanged while a flood of copies cannot swamp one key.
    """
    ride_items = ride_side(rides).select(
        "ride_id", F.lit(0).alias("kind"), F.col("ride_ingest_time").alias("ingest_time"),
        F.struct(*RIDE_FIELDS, "ride_ingest_time").alias("ride"),
        F.lit(None).cast("struct<fare_start_time:timestamp,payment_type:string,tip:float,"
                         "tolls:float,total_fare:float,fare_ingest_time:timestamp,"
                         "fare_driver_id:bigint>").alias("fare"))
    fare_items = fares.select(
        "ride_id", F.lit(1).alias("kind"), F.col("ingest_time"),
        F.lit(None).cast(ride_items.schema["ride"].dataType).alias("ride"),
        F.struct(F.col("start_time").alias("fare_start_time"), *FARE_FIELDS,
                 F.col("ingest_time").alias("fare_ingest_time"),
                 F.col("driver_id").alias("fare_driver_id")).alias("fare"))
    items = ride_items.unionByName(fare_items)
    counted = items.groupBy("ride_id", "kind", "ingest_time", "ride", "fare").agg(
        F.count(F.lit(1)).alias("_n"))
    return (counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.least(F.col("_n"), F.lit(2)))))
            .drop("_n"))


def _paired_sequence(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Items with their pairing state, following a one-slot-per-side matcher.

    Per ride id, items are ordered by ingest time, rides before fares on equal
    times, and differing items of one kind arriving at the same instant by
    their field values (nulls first), so re-runs agree. An item waits if the slot was empty or it is of the same kind as the
    item before; otherwise it completes a pair with the waiting item. Within a
    run of alternating kinds the items therefore pair 1-2, 3-4, ...
    """
    w = Window.partitionBy("ride_id").orderBy("ingest_time", "kind", "ride", "fare", "_copy")
    seq = _items(rides, fares).select(
        "*",
        F.row_number().over(w).alias("_pos"),
        F.lag("kind").over(w).alias("_prev_kind"),
        F.lead(F.struct("kind", "ride", "fare")).over(w).alias("_next"))
    seq = seq.withColumn("_run_start", F.col("_prev_kind").isNull() | (F.col("_prev_kind") == F.col("kind")))
    w_run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seq = seq.withColumn("_start_pos", F.max(F.when(F.col("_run_start"), F.col("_pos"))).over(w_run))
    return seq.withColumn("_waiting", F.pmod(F.col("_pos") - F.col("_start_pos"), F.lit(2)) == 0)


def pair_rides_fares(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Pair each ride's START with its fare, either may come first.

    One slot per side and key: a new item of the same kind replaces the waiting
    one, an item of the other kind completes the pair. So ``R1 R2 F1 F2`` gives
    only ``(R2, F1)`` and ``R1 F1 F2 R2`` gives ``(R1, F1)`` and ``(R2, F2)``.
    """
    seq = _paired_sequence(rides, fares)
    heads = seq.where(F.col("_waiting") & F.col("_next").isNotNull()
                      & (F.col("_next.kind") != F.col("kind")))
    ride = F.when(F.col("kind") == 0, F.col("ride")).otherwise(F.col("_next.ride"))
    fare = F.when(F.col("kind") == 1, F.col("fare")).otherwise(F.col("_next.fare"))
    return heads.select("ride_id", ride.alias("r"), fare.alias("f")).select(
        "ride_id", *[F.col(f"r.{c}").alias(c) for c in RIDE_FIELDS + ["ride_ingest_time"]],
        *[F.col(f"f.{c}").alias(c) for c in ["fare_start_time"] + FARE_FIELDS + ["fare_ingest_time"]])


def pending_pairs(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """The ride or fare still waiting for a partner per ride id after both feeds."""
    seq = _paired_sequence(rides, fares)
    last = seq.where(F.col("_next").isNull() & F.col("_waiting"))
    is_ride = F.col("kind") == 0
    return last.select(
        "ride_id",
        F.when(is_ride, F.lit("ride")).otherwise(F.lit("fare")).alias("side"),
        F.col("ingest_time"),
        F.when(is_ride, F.col("ride.driver_id")).otherwise(F.col("fare.fare_driver_id")).alias("driver_id"),
        F.when(is_ride, F.col("ride.start_time")).otherwise(F.col("fare.fare_start_time")).alias("start_time"))


def control_stream_filter(words: DataFrame, control: DataFrame) -> DataFrame:
    """Words pass until a control entry for the same word has arrived (by seq).

    Only the earliest control entry per word matters, so control is reduced to
    one row per word before it meets the word feed. Null words are never
    blocked; equality is exact (case, spaces and Unicode matter).
    """
    first = control.where(F.col("word").isNotNull()).groupBy("word").agg(
        F.min("seq").alias("_blocked_from"))
    return (words.join(first, "word", "left")
            .where(F.col("_blocked_from").isNull() | (F.col("_blocked_from") > F.col("seq")))
            .select("seq", "ts", "word"))


def blocklist_filter(words: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Words that equal no blocklist entry, with the whole blocklist known first."""
    entries = blocklist.select("word").where(F.col("word").isNotNull()).distinct()
    return words.join(entries, "word", "left_anti").select("seq", "ts", "word")


def blocked_word_hourly_counts(words: DataFrame, control: DataFrame) -> DataFrame:
    """Hourly counts per word after the control-stream filter."""
    passed = control_stream_filter(words, control).where(F.col("word").isNotNull())
    return (passed.groupBy(hour_start("ts").alias("hour_start"), "word")
            .agg(F.count(F.lit(1)).alias("count")))


def ride_fare_gaps(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Ride ids present in only one feed: ``missing`` names the absent one."""
    ids = (rides.select("ride_id", F.lit(1).alias("_r"), F.lit(0).alias("_f"))
           .unionByName(fares.select("ride_id", F.lit(0).alias("_r"), F.lit(1).alias("_f"))))
    seen = ids.groupBy("ride_id").agg(F.max("_r").alias("_r"), F.max("_f").alias("_f"))
    return (seen.where(F.col("_r") + F.col("_f") == 1)
            .select("ride_id", F.when(F.col("_r") == 1, F.lit("fare")).otherwise(F.lit("ride")).alias("missing")))


def fare_ride_mismatches(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Distinct fares whose driver, taxi or start time disagree with the ride's first START."""
    first_start = (rides.where(F.col("is_start")).groupBy("ride_id")
                   .agg(F.min(F.struct("ingest_time", "driver_id", "taxi_id", "start_time")).alias("s")))
    distinct_fares = fares.distinct()
    j = distinct_fares.join(first_start, "ride_id")
    flags = j.select(
        "ride_id", F.col("ingest_time").alias("fare_ingest_time"),
        (~F.col("driver_id").eqNullSafe(F.col("s.driver_id"))).alias("driver_differs"),
        (~F.col("taxi_id").eqNullSafe(F.col("s.taxi_id"))).alias("taxi_differs"),
        (~F.col("start_time").eqNullSafe(F.col("s.start_time"))).alias("start_differs"))
    return flags.where(F.col("driver_differs") | F.col("taxi_differs") | F.col("start_differs"))


def tips_by_pickup_cell(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Tips per pick-up cell for in-city rides, each ride once with its current fare.

    A ride is its earliest-arriving START; rides without a fare are left out.
    """
    first_start = (rides.where(F.col("is_start")).groupBy("ride_id")
                   .agg(F.min(F.struct("ingest_time", "start_lon", "start_lat", "end_lon", "end_lat"))
                        .alias("s"))
                   .select("ride_id", "s.start_lon", "s.start_lat", "s.end_lon", "s.end_lat"))
    city = first_start.where(ride_in_box()).select(
        "ride_id", grid_cell("start_lon", "start_lat").alias("start_cell"))
    current = latest_fares(fares).select("ride_id", "tip")
    return (city.join(current, "ride_id").groupBy("start_cell")
            .agg(F.count(F.lit(1)).alias("rides"), money_sum("tip").alias("tip_sum"),
                 F.avg(F.col("tip").cast("double")).alias("avg_tip")))


def fare_at_ride_end(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """The fare known for each ride when its first END arrived, before any later correction.

    Rides whose fare came later are listed without one. Both feeds are shuffled once, by ride: the
    fare in force is an aggregate over the join's own partitions.
    """
    ends = rides.where(~F.col("is_start")).groupBy("ride_id").agg(F.min("ingest_time").alias("end_arrived"))
    known = fares.select("ride_id", F.col("ingest_time").alias("fare_arrived"), *FARE_FIELDS)
    in_time = (ends["ride_id"] == known["ride_id"]) & (known["fare_arrived"] <= ends["end_arrived"])
    return (ends.join(known, in_time, "left").drop(known["ride_id"]).groupBy("ride_id")
            .agg(F.first("end_arrived").alias("end_arrived"), F.max("fare_arrived").alias("_latest"), *merged_latest("fare_arrived", FARE_FIELDS))
            .select("ride_id", "end_arrived", F.col("_latest").alias("fare_arrived"), *FARE_FIELDS))
