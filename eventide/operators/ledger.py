"""A ledger of fare revenue, in which closed days never change.

A fare may be sent again with another total, hours or days later. The ledger books the first total of a
ride on the day it arrived, and each later one as the difference it makes, on the day that it arrived. So the
entries up to any moment add up to what was known then.

Folders under the ledger's path: ``entries/batch=N/booked_day=D`` and ``set_aside/batch=N``, fares without a total.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import utc_date
from .sequence import running_aggregates

ENTRIES = "ride_id bigint, entry int, booked_at timestamp, cents bigint, total_cents bigint, batch int, booked_day date"


def _entries(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(ENTRIES).parquet(f"{path}/entries")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ENTRIES)


def totals(fares: DataFrame) -> DataFrame:
    """Each total of a ride as it arrived: of fares that arrived at once, the largest."""
    return (fares.groupBy("ride_id", F.col("ingest_time").alias("booked_at"))
            .agg(F.round(F.max("total_fare").cast("double") * 100).cast("long").alias("total_cents")))


def book(fares: DataFrame, path: str, batch: int) -> None:
    """Book a batch of fares in the ledger at ``path``.

    ``batch`` numbers the batches in order of arrival. Fares that earlier batches have booked add nothing, and
    a batch that failed half-way may be booked again under its number.
    """
    spark, batch = fares.sparkSession, int(batch)
    known = F.col("total_fare").isNotNull() & ~F.isnan("total_fare")
    fares.where(~known).write.mode("overwrite").parquet(f"{path}/set_aside/batch={batch}")
    arrived = totals(fares.where(known))
    last = (_entries(spark, path).where(F.col("batch") < batch).join(arrived.select("ride_id"), "ride_id", "left_semi")
            .groupBy("ride_id").agg(F.max(F.struct("booked_at", "total_cents", "entry")).alias("last")))
    new = arrived.join(last, "ride_id", "left").where("last is null or booked_at > last.booked_at")
    told = running_aggregates(new, ["ride_id"], ["booked_at"], {
        "earlier": ("count", None), "previous": ("max", F.struct("booked_at", "total_cents"))}, exclusive=True)
    before = F.coalesce(F.col("previous.total_cents"), F.col("last.total_cents"), F.lit(0))
    (told.select("ride_id", (F.coalesce("last.entry", F.lit(0)) + F.col("earlier") + 1).cast("int").alias("entry"), "booked_at",
                 (F.col("total_cents") - before).alias("cents"), "total_cents", utc_date("booked_at").alias("booked_day"))
     .hint("rebalance", "booked_day").write.partitionBy("booked_day").mode("overwrite").parquet(f"{path}/entries/batch={batch}"))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """All entries at ``path``, with amounts in dollars."""
    return _entries(spark, path).select("ride_id", "entry", "booked_at", "booked_day", (F.col("cents") / 100).alias("amount"))
