"""Plain-text record formats: rides, fares and people, one line per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import csv_line, instant_text, null_text


def ride_lines(rides: DataFrame) -> DataFrame:
    """Ride events as 11 comma-separated fields; ingest time is not exported."""
    flag = F.when(F.col("is_start"), F.lit("START")).when(~F.col("is_start"), F.lit("END"))
    return rides.select(csv_line(
        null_text("ride_id"), F.coalesce(flag, F.lit("null")), instant_text("start_time"),
        instant_text("end_time"), null_text("start_lon"), null_text("start_lat"),
        null_text("end_lon"), null_text("end_lat"), null_text("passenger_cnt"),
        null_text("taxi_id"), null_text("driver_id")).alias("line"))


def fare_lines(fares: DataFrame) -> DataFrame:
    """Fares as 8 comma-separated fields; payment type printed as stored."""
    return fares.select(csv_line(
        null_text("ride_id"), null_text("taxi_id"), null_text("driver_id"),
        instant_text("start_time"), null_text("payment_type"), null_text("tip"),
        null_text("tolls"), null_text("total_fare")).alias("line"))


def adults(persons: DataFrame, min_age: int = 18) -> DataFrame:
    """People aged ``min_age`` or more, each with the line ``<name>: age <age>``."""
    return persons.where(F.col("age") >= min_age).select(
        "name", "age",
        F.concat(null_text("name"), F.lit(": age "), F.col("age").cast("string")).alias("line"))


def write_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the ``line`` column as text files under ``path``."""
    df.select("line").write.mode(mode).text(path)
