"""Ingestion checks: split each feed into a clean table and a quarantine.

Every quarantined row carries ``reason``, the first rule it failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .fares import PAYMENT_TYPES, clean_payment_type
from .payments import unique_txns


def _first_failure(rules: list[tuple[Column, str]]) -> Column:
    expr = None
    for failed, reason in rules:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def ride_failures(rides: DataFrame) -> Column:
    coords = ["start_lon", "start_lat", "end_lon", "end_lat"]
    is_end = ~F.col("is_start")
    return _first_failure([
        (F.greatest(*[F.col(c).isNull() for c in coords]), "null_coordinate"),
        (F.col("passenger_cnt").isNull(), "null_passenger_cnt"),
        (is_end & (F.col("end_time").isNull() | (F.col("end_time") < F.col("start_time"))),
         "end_missing_or_before_start"),
    ])


def split_rides(rides: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) ride events; clean holds each distinct valid row once."""
    tagged = rides.withColumn("reason", ride_failures(rides))
    clean = tagged.where(F.col("reason").isNull()).drop("reason").distinct()
    return clean, tagged.where(F.col("reason").isNotNull())


def split_fares(fares: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) fares with payment type trimmed and upper-cased."""
    norm = fares.withColumn("payment_type", clean_payment_type())
    pt = F.col("payment_type")
    reason = _first_failure([
        (pt.isNull() | ~pt.isin(*PAYMENT_TYPES), "bad_payment_type"),
        (F.col("tip").isNull(), "null_tip"),
        (F.col("total_fare").isNull(), "null_total_fare"),
    ])
    tagged = norm.withColumn("reason", reason)
    clean = tagged.where(F.col("reason").isNull()).drop("reason").distinct()
    return clean, tagged.where(F.col("reason").isNotNull())


def split_txns(txns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) transactions, one row per txn_id."""
    unique = unique_txns(txns)
    tagged = unique.withColumn("reason", F.when(F.col("amount").isNull(), F.lit("null_amount")))
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    return clean.select("txn_id", "account_id", "ts", "amount"), tagged.where(F.col("reason").isNotNull())
