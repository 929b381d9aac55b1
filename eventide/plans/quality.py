"""Ingestion jobs: clean tables and quarantines over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality
from ..sources import read_fares, read_rides, read_txns


def ingest_taxi_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid ride events (invalid ones go to the quarantine)."""
    return quality.split_rides(read_rides(spark, data_dir))[0]


def ingest_taxi_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid fares with normalised payment type."""
    return quality.split_fares(read_fares(spark, data_dir))[0]


def ingest_account_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per transaction id with an amount."""
    return quality.split_txns(read_txns(spark, data_dir))[0]


# Reference SQL (DuckDB, over views named after the feeds), used as test oracles.
INGEST_TAXI_RIDES_SQL = """
SELECT DISTINCT * FROM taxi_rides
WHERE start_lon IS NOT NULL AND start_lat IS NOT NULL AND end_lon IS NOT NULL AND end_lat IS NOT NULL
  AND passenger_cnt IS NOT NULL
  AND NOT (NOT is_start AND (end_time IS NULL OR end_time < start_time))
"""

INGEST_TAXI_FARES_SQL = """
SELECT DISTINCT ride_id, taxi_id, driver_id, start_time, upper(regexp_replace(payment_type, '^\\s+|\\s+$', '', 'g')) AS payment_type, tip, tolls,
       total_fare, ingest_time
FROM taxi_fares
WHERE upper(regexp_replace(payment_type, '^\\s+|\\s+$', '', 'g')) IN ('CARD', 'CASH', 'NO_CHARGE', 'DISPUTE', 'UNKNOWN')
  AND tip IS NOT NULL AND total_fare IS NOT NULL
"""

INGEST_ACCOUNT_TXNS_SQL = """
SELECT txn_id, account_id, ts, amount FROM (SELECT DISTINCT ON (txn_id) * FROM account_txns ORDER BY txn_id)
WHERE amount IS NOT NULL
"""
