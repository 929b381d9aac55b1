"""Card-payment jobs: de-duplication, fraud alerts and daily spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import utc_date
from .sequence import neighbors, running_aggregates


def unique_txns(txns: DataFrame) -> DataFrame:
    """One row per txn_id; rows sharing a txn_id are re-deliveries of one payment."""
    return txns.dropDuplicates(["txn_id"])


def fraud_alerts(txns: DataFrame, small: float = 1.0, large: float = 500.0,
                 within_seconds: float | None = None) -> DataFrame:
    """Alert when, per account in txn_id order, an amount above ``large``
    directly follows one below ``small`` (both strict).

    Any row clears the flag, a null amount included, so only the directly
    preceding transaction matters. With ``within_seconds`` the large payment
    must also come less than that long after the small one (an exactly equal
    gap has expired). Accounts are split into balanced blocks, so a very busy
    account never lands in a single task.
    """
    seq = neighbors(unique_txns(txns), ["account_id"], ["txn_id"],
                    ["txn_id", "ts", "amount"], previous="_prev")
    cond = (F.col("_prev.amount") < F.lit(small)) & (F.col("amount") > F.lit(large))
    if within_seconds is not None:
        cond = cond & (F.unix_micros("ts") < F.unix_micros("_prev.ts")
                       + F.lit(int(round(within_seconds * 1_000_000))))
    cols = ["account_id", "txn_id", "ts", "amount"]
    if within_seconds is not None:
        cols.append(F.col("_prev.txn_id").alias("prev_txn_id"))
    return seq.where(cond).select(*cols)


def alerts_per_account(alerts: DataFrame) -> DataFrame:
    """Alert count per account with the first and last alert time."""
    return alerts.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("alerts"), F.min("ts").alias("first_alert_ts"),
        F.max("ts").alias("last_alert_ts"))


def account_daily_spend(txns: DataFrame) -> DataFrame:
    """Per account and UTC day: transactions, net amount and largest charge."""
    return (unique_txns(txns)
            .groupBy("account_id", utc_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("txns"),
                 F.round(F.sum("amount"), 2).alias("net_amount"),
                 F.max("amount").alias("max_amount")))


def card_velocity_features(txns: DataFrame, window_seconds: int = 24 * 3600) -> DataFrame:
    """Each transaction with what its account did in the ``window_seconds`` before it.

    Transactions at the same time don't count for each other. Instead of looking back from every
    transaction, each one enters a running total at its time and leaves it when the window has passed, so
    the work does not grow with the activity inside a window, and a busy account is spread over many tasks.
    """
    window_us = int(window_seconds) * 1_000_000
    at = F.unix_micros("ts")
    fields = ["txn_id", "account_id", "ts", "amount"]
    spend = F.coalesce(F.col("amount").try_cast("decimal(28,6)"), F.lit(0).cast("decimal(28,6)"))
    tiny = F.coalesce((F.col("amount") < 1).cast("long"), F.lit(0))

    def step(place: int, time, sign: int, seen=F.lit(None).cast("long")):
        """Order at equal times: transactions look before any enters or leaves."""
        return F.struct(F.lit(place).alias("place"), time.alias("at"), F.lit(sign).cast("long").alias("txns"), (spend * sign).alias("spend"),
                        (tiny * sign).alias("tiny"), seen.alias("seen"))

    steps = unique_txns(txns).select(*fields, F.inline(F.array(step(0, at, 0), step(1, at, 1, at), step(2, at + window_us, -1))))
    known = running_aggregates(steps, ["account_id"], ["at", "place", "txn_id"], {
        "prior_txns": ("sum", F.col("txns")), "prior_spend": ("sum", F.col("spend")), "prior_tiny": ("sum", F.col("tiny")),
        "last_seen": ("max", F.col("seen"))})
    return known.where(F.col("place") == 0).select(
        *fields, "prior_txns", F.round("prior_spend", 2).cast("double").alias("prior_spend"), "prior_tiny",
        ((at - F.col("last_seen")) / 1_000_000).alias("since_prev_s"))
