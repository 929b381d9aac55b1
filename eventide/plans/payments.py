"""Card-payment jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import payments as ops
from ..sources import read_txns


def fraud_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments above 500 directly after one below 1 on the same account."""
    return ops.fraud_alerts(read_txns(spark, data_dir))


def fraud_alerts_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """As fraud_detection_job, with the small payment expiring after one minute."""
    return ops.fraud_alerts(read_txns(spark, data_dir), within_seconds=60)


def alerts_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud alerts per account with first and last alert times."""
    return ops.alerts_per_account(ops.fraud_alerts(read_txns(spark, data_dir)))


def account_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and day: transactions, net amount, largest charge."""
    return ops.account_daily_spend(read_txns(spark, data_dir))


def card_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with its account's activity in the 24 hours before it."""
    return ops.card_velocity_features(read_txns(spark, data_dir))


# Reference SQL (DuckDB, over views named after the feeds), used as test oracles.
_SEQUENCED_TXNS = """
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM account_txns ORDER BY txn_id),
s AS (SELECT *, lag(amount) OVER w AS prev_amount, lag(ts) OVER w AS prev_ts,
             lag(txn_id) OVER w AS prev_txn_id, row_number() OVER w > 1 AS has_prev
      FROM t WINDOW w AS (PARTITION BY account_id ORDER BY txn_id))
"""

FRAUD_ALERTS_SQL = _SEQUENCED_TXNS + """
SELECT account_id, txn_id, ts, amount FROM s WHERE has_prev AND prev_amount < 1 AND amount > 500
"""

FRAUD_ALERTS_WITHIN_SQL = _SEQUENCED_TXNS + """
SELECT account_id, txn_id, ts, amount, prev_txn_id FROM s
WHERE has_prev AND prev_amount < 1 AND amount > 500 AND epoch_us(ts) < epoch_us(prev_ts) + 60000000
"""

ALERTS_PER_ACCOUNT_SQL = f"""
SELECT account_id, count(*) AS alerts, min(ts) AS first_alert_ts, max(ts) AS last_alert_ts
FROM ({FRAUD_ALERTS_SQL}) GROUP BY account_id
"""

ACCOUNT_DAILY_SPEND_SQL = """
SELECT account_id, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day, count(*) AS txns,
       round(sum(amount), 2) AS net_amount, max(amount) AS max_amount
FROM (SELECT DISTINCT ON (txn_id) * FROM account_txns ORDER BY txn_id) GROUP BY 1, 2
"""

CARD_VELOCITY_FEATURES_SQL = """
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM account_txns ORDER BY txn_id)
SELECT txn_id, account_id, ts, amount, count(p.id) AS prior_txns,
       CAST(coalesce(sum(CAST(p.paid AS DECIMAL(28, 6))), 0) AS DOUBLE) AS prior_spend, count(*) FILTER (p.paid < 1) AS prior_tiny,
       (SELECT (epoch_us(t.ts) - max(epoch_us(q.ts))) / 1e6 FROM t q WHERE q.account_id = t.account_id AND q.ts < t.ts) AS since_prev_s
FROM t LEFT JOIN (SELECT txn_id AS id, account_id AS account, ts AS paid_at, amount AS paid FROM t) p
  ON account = account_id AND paid_at < ts AND paid_at >= ts - INTERVAL 24 HOURS
GROUP BY txn_id, account_id, ts, amount
"""

STREAM_CARD_VELOCITY_SQL = """
WITH t AS (SELECT DISTINCT ON (txn_id) * FROM account_txns ORDER BY txn_id)
SELECT t.txn_id, t.account_id, t.ts, t.amount, count(p.txn_id) AS prior_txns,
       CAST(coalesce(sum(CAST(p.amount AS DECIMAL(28, 6))), 0) AS DOUBLE) AS prior_spend, count(*) FILTER (p.amount < 1) AS prior_tiny
FROM t LEFT JOIN t p ON p.account_id = t.account_id AND p.txn_id < t.txn_id AND p.ts < t.ts AND p.ts >= t.ts - INTERVAL 24 HOURS
GROUP BY ALL
"""
