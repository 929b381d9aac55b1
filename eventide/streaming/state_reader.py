"""Read the waiting rows of a running (or stopped) pairing query from its checkpoint.

Spark's state data source exposes the state store of a stateful operator as a
table; for the ride/fare pairing that state is exactly the item waiting per
ride id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def pending_from_checkpoint(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """Rides and fares waiting for a partner, as held by the pairing query's state.

    Columns: ride_id, side ('ride' or 'fare'), ingest_time, driver_id, start_time.
    ``batch_id`` reads the state as of that committed micro-batch (default: latest).
    """
    reader = spark.read.format("statestore")
    if batch_id is not None:
        reader = reader.option("batchId", batch_id)
    state = reader.load(checkpoint).select(F.col("key.ride_id").alias("ride_id"), F.col("value.groupState").alias("s"))
    is_ride = F.col("s.kind") == 0
    return state.select(
        "ride_id", F.when(is_ride, F.lit("ride")).otherwise(F.lit("fare")).alias("side"),
        F.col("s.ingest_time").alias("ingest_time"),
        F.when(is_ride, F.col("s.driver_id")).otherwise(F.col("s.fare_driver_id")).alias("driver_id"),
        F.when(is_ride, F.col("s.start_time")).otherwise(F.col("s.fare_start_time")).alias("start_time"))
