"""The trip table that reports start from: one row per finished ride in the city, kept up to date.

Events arrive in batches, late and corrected ones included. Each batch first adds what it knows of its rides to
a log, which is the durable truth; then it rewrites the days that those rides are on or were on, and no others.
Repeating a batch, also after a failure half-way, leaves the same table.

Folders under the table's path: ``log/batch=N`` (latest START, END and fare of each ride
in the batch) and ``trips/day=D`` (trips, and rides set aside with a reason).
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import grid_cell, in_box
from ..functions.time import utc_date, whole_minutes_between
from ..session import checkpoint_dir
from .fares import clean_payment_type

TRIP_COLUMNS = ["ride_id", "day", "driver_id", "taxi_id", "start_time", "end_time", "minutes", "start_cell", "end_cell",
                "passenger_cnt", "payment_type", "tip", "tolls", "total_fare"]
_START = ["ingest_time", "start_time", "start_lon", "start_lat", "passenger_cnt", "driver_id", "taxi_id"]
_END = ["ingest_time", "start_time", "end_time", "end_lon", "end_lat"]
_FARE = ["ingest_time", "payment_type", "tip", "tolls", "total_fare"]


def latest_versions(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Per ride, the last arrived START, END and fare, from one shuffle of both feeds."""
    events = rides.select("ride_id", F.when(F.col("is_start"), F.struct(*_START)).alias("start"), F.when(~F.col("is_start"), F.struct(*_END)).alias("end"))
    return newest(events.unionByName(fares.select("ride_id", F.struct(*_FARE).alias("fare")), allowMissingColumns=True))


def newest(versions: DataFrame) -> DataFrame:
    """Merge rows of :func:`latest_versions`; merging the same rows twice changes nothing."""
    return versions.groupBy("ride_id").agg(*[F.max(c).alias(c) for c in ("start", "end", "fare")])


def trips(versions: DataFrame) -> DataFrame:
    """Trips in the city, and rides set aside with a ``reason``, from :func:`latest_versions`.

    Rides set aside are on the day of their START, or else of the start that their END names.
    Finished rides outside the city, and fares of unknown rides, give no row.
    """
    start, end, fare = F.col("start"), F.col("end"), F.col("fare")
    places = [start["start_lon"], start["start_lat"], end["end_lon"], end["end_lat"]]
    reason = (F.when(start.isNull(), "no start").when(end.isNull(), "no end").when(end["end_time"].isNull(), "no end time")
              .when(sum(p.isNull().cast("int") for p in places) > 0, "no place").when(end["end_time"] < start["start_time"], "ends before it starts"))
    known = versions.where(start.isNotNull() | end.isNotNull()).withColumn("reason", reason)
    known = known.where(F.col("reason").isNotNull() | (in_box(*places[:2]) & in_box(*places[2:])))
    begun = F.coalesce(start["start_time"], end["start_time"])
    fact = F.col("reason").isNull()
    return known.select(
        "ride_id", utc_date(begun).alias("day"), start["driver_id"].alias("driver_id"), start["taxi_id"].alias("taxi_id"), begun.alias("start_time"),
        end["end_time"].alias("end_time"), whole_minutes_between(begun, end["end_time"]).cast("long").alias("minutes"),
        F.when(fact, grid_cell(*places[:2])).alias("start_cell"), F.when(fact, grid_cell(*places[2:])).alias("end_cell"),
        start["passenger_cnt"].alias("passenger_cnt"), clean_payment_type(fare["payment_type"]).alias("payment_type"),
        *[fare[c].alias(c) for c in ("tip", "tolls", "total_fare")], "reason")


def _stored_trips(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    try:
        return spark.read.schema(like.schema).parquet(f"{path}/trips")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], like.schema)


def merge_batch(rides: DataFrame, fares: DataFrame, path: str, batch: int) -> None:
    """Merge a batch of events and fares into the trip table at ``path``.

    ``batch`` numbers the batch; the same number with the same rows may be merged again.
    """
    spark = rides.sparkSession
    latest_versions(rides, fares).write.mode("overwrite").parquet(f"{path}/log/batch={int(batch)}")
    log = spark.read.parquet(f"{path}/log")
    touched = log.where(F.col("batch") == batch).select("ride_id")
    fresh = trips(newest(log.drop("batch").join(touched, "ride_id", "left_semi")))
    old = _stored_trips(spark, path, fresh)
    # Days that a ride has left are rewritten too. A marker without a ride keeps a day that becomes empty.
    days = fresh.select("day").union(old.join(touched, "ride_id", "left_semi").select("day")).distinct()
    kept = old.join(days, "day", "left_semi").where("ride_id is not null").join(touched, "ride_id", "left_anti")
    rows = kept.unionByName(fresh).unionByName(days, allowMissingColumns=True)
    scratch = f"{checkpoint_dir(spark)}/trip-days-{uuid.uuid4().hex}"
    rows.write.parquet(scratch)  # the days are read before they are replaced
    (spark.read.schema(rows.schema).parquet(scratch).hint("rebalance", "day").write.partitionBy("day").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(f"{path}/trips"))


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """The trips at ``path``."""
    return spark.read.parquet(f"{path}/trips").where("ride_id is not null and reason is null").select(*TRIP_COLUMNS)


def read_set_aside(spark: SparkSession, path: str) -> DataFrame:
    """Unfinished and invalid rides at ``path`` with the ``reason``."""
    return spark.read.parquet(f"{path}/trips").where("ride_id is not null and reason is not null").select("ride_id", "day", "reason")
