"""Readers for the feeds, as tables or as streams, always with declared schemas.

Every feed is one Parquet dataset (a file or a folder of files) named after the
table inside a data folder, e.g. ``<data_dir>/taxi_rides.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .schemas import (FARE_SCHEMA, LINE_SCHEMA, PERSON_SCHEMA, RIDE_SCHEMA,
                      TXN_SCHEMA, WORD_SCHEMA)

RIDES = "taxi_rides"
FARES = "taxi_fares"
TXNS = "account_txns"
WORDS = "word_events"
CONTROL = "control_words"
LINES = "text_lines"
PERSONS = "persons"

SCHEMAS: dict[str, StructType] = {
    RIDES: RIDE_SCHEMA,
    FARES: FARE_SCHEMA,
    TXNS: TXN_SCHEMA,
    WORDS: WORD_SCHEMA,
    CONTROL: WORD_SCHEMA,
    LINES: LINE_SCHEMA,
    PERSONS: PERSON_SCHEMA,
}


def table_path(data_dir: str, table: str) -> str:
    """Location of ``table`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one feed as a batch table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def stream_table(spark: SparkSession, path: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of one feed as a stream.

    New files dropped into ``path`` become new micro-batches; with
    ``max_files_per_trigger`` set, files are replayed in modification order, a
    few at a time, which keeps a recorded feed in arrival order.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def feed_stream(spark: SparkSession, data_dir: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed ``<table>.parquet`` of ``data_dir``, a single file or a folder.

    A folder is streamed as it is, so new files dropped into it become new
    micro-batches. A single file is picked out of ``data_dir`` by a name
    filter, since a stream source reads folders.
    """
    path = table_path(data_dir, table)
    files = spark.read.schema(SCHEMAS[table]).parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{table}.parquet")
    if not single_file:
        return stream_table(spark, path, table, max_files_per_trigger)
    reader = spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", f"{table}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(data_dir)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines read from a TCP socket, stamped with their arrival time.

    Meant for demonstrations: a socket source cannot replay input after a
    failure, so production feeds should land as files (:func:`stream_table`).
    """
    raw = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return raw.select(F.current_timestamp().alias("arrived_at"), F.col("value").alias("line"))


def read_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RIDES)


def read_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FARES)


def read_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TXNS)


def read_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WORDS)


def read_control(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CONTROL)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINES)


def read_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PERSONS)
