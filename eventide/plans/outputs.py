"""Jobs that write their results: text exports, clean tables with quarantines, merges.

Writers take explicit output paths; they never delete anything they did not
write in the same call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ..operators import export, quality
from ..operators.fares import latest_fares
from ..sources import read_fares, read_persons, read_rides, read_txns


def write_adult_lines(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write ``<name>: age <age>`` for every person aged 18 or older, as text files."""
    export.write_lines(export.adults(read_persons(spark, data_dir)), out_path)


def write_ride_lines(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write every ride event as a comma-separated line."""
    export.write_lines(export.ride_lines(read_rides(spark, data_dir)), out_path)


def write_fare_lines(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write every fare as a comma-separated line."""
    export.write_lines(export.fare_lines(read_fares(spark, data_dir)), out_path)


def _write_split(clean: DataFrame, quarantine: DataFrame, clean_path: str, quarantine_path: str,
                 order: list[str]) -> None:
    # Sorting within partitions by the full row makes a rerun over the same input
    # write the same files' contents.
    clean.sortWithinPartitions(*order).write.mode("overwrite").parquet(clean_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)


def ingest_rides(spark: SparkSession, data_dir: str, clean_path: str, quarantine_path: str) -> None:
    """Write distinct valid ride events to ``clean_path`` and invalid ones, with a reason, aside."""
    clean, bad = quality.split_rides(read_rides(spark, data_dir))
    _write_split(clean.repartition("ride_id"), bad, clean_path, quarantine_path, clean.columns)


def ingest_fares(spark: SparkSession, data_dir: str, clean_path: str, quarantine_path: str) -> None:
    """Write distinct valid fares (payment type normalised) and the quarantine."""
    clean, bad = quality.split_fares(read_fares(spark, data_dir))
    _write_split(clean.repartition("ride_id"), bad, clean_path, quarantine_path, clean.columns)


def merge_by_key(spark: SparkSession, incoming: DataFrame, table_path: str, out_path: str,
                 key: str, prefer: str | None = None) -> DataFrame:
    """Merge ``incoming`` into the table at ``table_path`` by ``key``, writing ``out_path``.

    Rows of an existing key are replaced by the incoming row (or, with
    ``prefer``, by whichever has the greater ``prefer`` value); new keys are
    inserted. Re-delivered rows never add rows. The merged table is written
    to a new location, since a Parquet folder cannot be rewritten in place
    while it is being read.
    """
    try:
        current = spark.read.schema(incoming.schema).parquet(table_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        current = incoming.limit(0)
    rest = [c for c in incoming.columns if c != key]
    rank = F.col(prefer) if prefer else F.lit(0)
    tagged = (current.select(key, F.struct(rank.alias("_rank"), F.lit(0).alias("_new"), *rest).alias("_r"))
              .unionByName(incoming.select(key, F.struct(rank.alias("_rank"), F.lit(1).alias("_new"), *rest)
                                           .alias("_r"))))
    merged = tagged.groupBy(key).agg(F.max("_r").alias("_r")).select(key, *[F.col(f"_r.{c}").alias(c) for c in rest])
    merged.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def ingest_txns(spark: SparkSession, data_dir: str, table_path: str, out_path: str,
                quarantine_path: str) -> DataFrame:
    """Merge clean transactions into the table by txn_id and set aside rows without amount."""
    clean, bad = quality.split_txns(read_txns(spark, data_dir))
    bad.write.mode("overwrite").parquet(quarantine_path)
    return merge_by_key(spark, clean, table_path, out_path, "txn_id")


def upsert_fares(spark: SparkSession, data_dir: str, table_path: str, out_path: str) -> DataFrame:
    """Upsert the current fare of every ride into a fare table keyed by ride_id."""
    return merge_by_key(spark, latest_fares(read_fares(spark, data_dir)), table_path, out_path,
                        "ride_id", prefer="ingest_time")
