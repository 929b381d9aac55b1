"""Fare jobs over a data folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..operators import fares as ops, ledger
from ..session import checkpoint_dir
from ..sources import read_fares
from .sql_fragments import utc_date, valid


def hourly_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip total per driver per UTC hour, labelled by the hour's end in epoch ms."""
    return ops.hourly_tips(read_fares(spark, data_dir))


def hourly_tips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hour, the driver with the most tips, with the hour's end and the total."""
    return ops.hourly_max_tips(read_fares(spark, data_dir))


def earnings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earnings by day, payment type and driver with every subtotal and the grand total."""
    return ops.earnings_report(read_fares(spark, data_dir))


def fare_ledger_job(spark: SparkSession, data_dir: str, path: str | None = None, batch: int = 0) -> DataFrame:
    """Book all fares and corrections on the day they arrived, in the ledger at ``path`` (a new one by default), and read it."""
    path = path or f"{checkpoint_dir(spark)}/fare-ledger-{uuid.uuid4().hex}"
    ledger.book(read_fares(spark, data_dir), path, batch)
    return ledger.read_ledger(spark, path)


def running_hourly_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every driver-hour total with the hour's leader so far in driver-id order."""
    return ops.running_hourly_leader(read_fares(spark, data_dir))


def latest_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current fare of every ride (the latest re-sent version wins)."""
    return ops.latest_fares(read_fares(spark, data_dir))


def corrected_hourly_max_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly best-tipped driver from each ride's current fare."""
    return ops.corrected_hourly_max_tips(read_fares(spark, data_dir))


def daily_top_tip_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three drivers with the most tips on each UTC day."""
    return ops.daily_top_tip_drivers(read_fares(spark, data_dir))


def driver_daily_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and day: fare count and money sums over current fares."""
    return ops.driver_daily_earnings(read_fares(spark, data_dir))


def payment_mix_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares and total value per hour and cleaned payment type."""
    return ops.payment_mix_hourly(read_fares(spark, data_dir))


# Reference SQL (DuckDB, over views named after the tables) used as a test oracle.
HOURLY_TIPS_SQL = """
SELECT (epoch_us(start_time) // 3600000000 + 1) * 3600000 AS window_end_ms, driver_id,
       round(sum(CAST(tip AS DOUBLE)), 2) AS tip_sum
FROM taxi_fares WHERE tip IS NOT NULL GROUP BY 1, 2
"""

HOURLY_MAX_TIPS_SQL = f"""
SELECT window_end_ms, driver_id, tip_sum FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY tip_sum DESC, driver_id) AS rn
  FROM ({HOURLY_TIPS_SQL}) h) WHERE rn = 1
"""

LATEST_FARES_SQL = """
SELECT ride_id, taxi_id, driver_id, start_time, payment_type, tip, tolls, total_fare, ingest_time FROM (
  SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY ingest_time DESC, taxi_id DESC NULLS LAST,
         driver_id DESC NULLS LAST, start_time DESC NULLS LAST, payment_type DESC NULLS LAST,
         tip DESC NULLS LAST, tolls DESC NULLS LAST, total_fare DESC NULLS LAST) AS rn
  FROM taxi_fares) WHERE rn = 1
"""

RUNNING_HOURLY_LEADER_SQL = f"""
SELECT window_end_ms, driver_id, tip_sum,
       -arg_max(-driver_id, (tip_sum, -driver_id)) OVER w AS leader_driver_id,
       max(tip_sum) OVER w AS leader_tip_sum
FROM ({HOURLY_TIPS_SQL})
WINDOW w AS (PARTITION BY window_end_ms ORDER BY driver_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CORRECTED_HOURLY_MAX_TIPS_SQL = HOURLY_MAX_TIPS_SQL.replace(
    "FROM taxi_fares", f"FROM ({LATEST_FARES_SQL})")

DAILY_TOP_TIP_DRIVERS_SQL = """
SELECT day, CAST(rank AS INTEGER) AS rank, driver_id, tip_sum FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY tip_sum DESC, driver_id) AS rank FROM (
    SELECT CAST(make_timestamp(epoch_us(start_time)) AS DATE) AS day, driver_id,
           round(sum(CAST(tip AS DOUBLE)), 2) AS tip_sum
    FROM taxi_fares WHERE tip IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
"""

DRIVER_DAILY_EARNINGS_SQL = f"""
SELECT driver_id, CAST(make_timestamp(epoch_us(start_time)) AS DATE) AS day, count(*) AS fares,
       round(sum(CAST(tip AS DOUBLE)), 2) AS tip_sum, round(sum(CAST(tolls AS DOUBLE)), 2) AS tolls_sum,
       round(sum(CAST(total_fare AS DOUBLE)), 2) AS total_sum
FROM ({LATEST_FARES_SQL}) GROUP BY 1, 2
"""

PAYMENT_MIX_HOURLY_SQL = """
SELECT make_timestamp(epoch_us(start_time) // 3600000000 * 3600000000) AS hour_start,
       upper(regexp_replace(payment_type, '^\\s+|\\s+$', '', 'g')) AS payment_type, count(*) AS fares,
       round(sum(CAST(total_fare AS DOUBLE)), 2) AS total
FROM taxi_fares GROUP BY 1, 2
"""

FARE_LEDGER_SQL = f"""
SELECT ride_id, CAST(row_number() OVER w AS INTEGER) AS entry, booked_at, {utc_date('booked_at')} AS booked_day,
       (cents - coalesce(lag(cents) OVER w, 0)) / 100::DOUBLE AS amount
FROM (SELECT ride_id, ingest_time AS booked_at, CAST(round(max(CAST(total_fare AS DOUBLE)) * 100) AS BIGINT) AS cents
      FROM taxi_fares WHERE {valid('total_fare')} GROUP BY ride_id, ingest_time)
WINDOW w AS (PARTITION BY ride_id ORDER BY booked_at)
"""

EARNINGS_REPORT_SQL = """
WITH v AS (SELECT *, rank() OVER (PARTITION BY ride_id ORDER BY ingest_time DESC) AS version FROM taxi_fares),
f AS (SELECT ride_id, CAST(make_timestamp(epoch_us(max(start_time))) AS DATE) AS day, max(driver_id) AS driver_id,
             upper(regexp_replace(max(payment_type), '^\\s+|\\s+$', '', 'g')) AS payment_type,
             CAST(round(CAST(max(tip) AS DOUBLE), 2) AS DECIMAL(18, 2)) AS tip,
             CAST(round(CAST(max(total_fare) AS DOUBLE), 2) AS DECIMAL(18, 2)) AS total
      FROM v WHERE version = 1 GROUP BY ride_id)
SELECT grouping(day) = 0 AS by_day, grouping(payment_type) = 0 AS by_payment_type, grouping(driver_id) = 0 AS by_driver,
       day, payment_type, driver_id, count(*) AS fares, CAST(sum(tip) AS DOUBLE) AS tip_sum, CAST(sum(total) AS DOUBLE) AS total_sum
FROM f GROUP BY CUBE (day, payment_type, driver_id)
"""
