"""Fare jobs: current fares, tips per hour and day, payment mix, earnings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import hour_end_ms, hour_start, utc_date
from ..sources.schemas import FARE_COLUMNS
from .sequence import running_aggregates

PAYMENT_TYPES = ("CARD", "CASH", "NO_CHARGE", "DISPUTE", "UNKNOWN")


def cents(total: Column) -> Column:
    """Round a money sum to cents."""
    return F.round(total, 2)


def money_sum(col: str) -> Column:
    """Sum of a float money column taken exactly in double, rounded to cents."""
    return cents(F.sum(F.col(col).cast("double")))


def clean_payment_type(col: str | Column = "payment_type") -> Column:
    """Payment type without surrounding white space of any kind, upper-cased; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def latest_by(df: DataFrame, key: str, version: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    A plain aggregate of ``max(struct(version, ...))``: it combines map-side,
    so repeated keys (copies, corrections) never pile up in one task, and ties
    are broken by the remaining column values, so re-runs agree.
    """
    rest = [c for c in columns if c not in (key, version)]
    best = F.max(F.struct(F.col(version), *[F.col(c) for c in rest])).alias("_best")
    return (df.groupBy(key).agg(best)
            .select(key, *[F.col(f"_best.{c}").alias(c) for c in columns if c != key])
            .select(*columns))


def latest_fares(fares: DataFrame) -> DataFrame:
    """The current fare per ride: the row with the greatest ingest time."""
    return latest_by(fares, "ride_id", "ingest_time", FARE_COLUMNS)


def hourly_tips(fares: DataFrame) -> DataFrame:
    """Tip total per driver per UTC hour, labelled by the hour's end (epoch ms)."""
    return (fares.where(F.col("tip").isNotNull())
            .groupBy(hour_end_ms("start_time").alias("window_end_ms"), "driver_id")
            .agg(money_sum("tip").alias("tip_sum")))


def best_per_group(df: DataFrame, group: str, score: str, ident: str) -> DataFrame:
    """Per ``group`` the row with the largest ``score``; ties to the lowest ``ident``.

    A ``max(struct(score, -ident))`` aggregate: partial per partition, then
    one row per group, so a group's size never matters.
    """
    best = F.max(F.struct(F.col(score), (-F.col(ident)).alias("neg"))).alias("_best")
    return df.groupBy(group).agg(best).select(
        group, (-F.col("_best.neg")).alias(ident), F.col(f"_best.{score}").alias(score))


def hourly_max_tips(fares: DataFrame) -> DataFrame:
    """Each hour's best-tipped driver: (window_end_ms, driver_id, tip_sum)."""
    return best_per_group(hourly_tips(fares), "window_end_ms", "tip_sum", "driver_id")


def corrected_hourly_max_tips(fares: DataFrame) -> DataFrame:
    """Hourly best-tipped driver over each ride's current fare only."""
    return hourly_max_tips(latest_fares(fares))


def running_hourly_leader(fares: DataFrame) -> DataFrame:
    """For every driver-hour total, the hour's leader among drivers so far.

    Drivers of an hour are taken in ascending id; the leader is the largest
    total so far, ties to the lowest id. The last row of an hour names its
    winner.
    """
    hourly = hourly_tips(fares)
    ranked = running_aggregates(
        hourly, ["window_end_ms"], ["driver_id"],
        {"_lead": ("max", F.struct(F.col("tip_sum"), (-F.col("driver_id")).alias("neg")))})
    return ranked.select("window_end_ms", "driver_id", "tip_sum",
                         (-F.col("_lead.neg")).alias("leader_driver_id"),
                         F.col("_lead.tip_sum").alias("leader_tip_sum"))


def daily_top_tip_drivers(fares: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` drivers by tips on each UTC day, ranked 1..top.

    ``row_number() <= top`` lets Spark keep only a partial top-k per
    partition before the shuffle, so a day's driver count never lands in one
    task.
    """
    daily = (fares.where(F.col("tip").isNotNull())
             .groupBy(utc_date("start_time").alias("day"), "driver_id")
             .agg(money_sum("tip").alias("tip_sum")))
    w = Window.partitionBy("day").orderBy(F.col("tip_sum").desc(), F.col("driver_id").asc())
    return (daily.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top)
            .select("day", F.col("rank").cast("int").alias("rank"), "driver_id", "tip_sum"))


def driver_daily_earnings(fares: DataFrame) -> DataFrame:
    """Per driver and UTC day over current fares: count and money sums."""
    return (latest_fares(fares)
            .groupBy("driver_id", utc_date("start_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("fares"), money_sum("tip").alias("tip_sum"),
                 money_sum("tolls").alias("tolls_sum"), money_sum("total_fare").alias("total_sum")))


def payment_mix_hourly(fares: DataFrame) -> DataFrame:
    """Fares and their total value per UTC hour and cleaned payment type."""
    return (fares.groupBy(hour_start("start_time").alias("hour_start"),
                          clean_payment_type().alias("payment_type"))
            .agg(F.count(F.lit(1)).alias("fares"), money_sum("total_fare").alias("total")))


def merged_latest(version: str, columns: list[str]) -> list[Column]:
    """Aggregates that give each of ``columns`` as of the rows with the greatest ``version``.

    Where several rows share it, each column takes its greatest value that is not null.
    """
    return [F.max(F.struct(version, c))[c].alias(c) for c in columns]


def earnings_report(fares: DataFrame) -> DataFrame:
    """Earnings from current fares by day, payment type and driver, with all subtotals and the grand total.

    ``by_day``, ``by_payment_type`` and ``by_driver`` say what a row is broken down by, which tells fares
    without a payment type from a total over all types. Money is summed in whole cents. Fares are added up once at the finest
    level, and all subtotals come from those sums.
    """
    current = fares.groupBy("ride_id").agg(*merged_latest("ingest_time", ["start_time", "payment_type", "driver_id", "tip", "total_fare"]))
    whole = {c: F.round(F.col(c).cast("double"), 2).cast("decimal(18,2)") for c in ("tip", "total_fare")}
    finest = (current.groupBy(utc_date("start_time").alias("day"), clean_payment_type().alias("payment_type"), "driver_id")
              .agg(F.count(F.lit(1)).alias("fares"), F.sum(whole["tip"]).alias("tips"), F.sum(whole["total_fare"]).alias("totals")))
    return (finest.cube("day", "payment_type", "driver_id")
            .agg((F.grouping("day") == 0).alias("by_day"), (F.grouping("payment_type") == 0).alias("by_payment_type"),
                 (F.grouping("driver_id") == 0).alias("by_driver"), F.sum("fares").alias("fares"),
                 F.sum("tips").cast("double").alias("tip_sum"), F.sum("totals").cast("double").alias("total_sum"))
            .select("by_day", "by_payment_type", "by_driver", "day", "payment_type", "driver_id", "fares", "tip_sum", "total_sum"))
