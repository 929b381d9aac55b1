"""Payment, text and ingestion jobs against their reference SQL."""

import os

import pytest

from eventide.plans import payments, quality, text
from tests.conftest import data_root
from tests.oracle import assert_same_rows, duck

CASES = [
    (payments.card_velocity_features, payments.CARD_VELOCITY_FEATURES_SQL),
    (payments.fraud_detection_job, payments.FRAUD_ALERTS_SQL),
    (payments.fraud_alerts_within, payments.FRAUD_ALERTS_WITHIN_SQL),
    (payments.alerts_per_account, payments.ALERTS_PER_ACCOUNT_SQL),
    (payments.account_daily_spend, payments.ACCOUNT_DAILY_SPEND_SQL),
    (text.split_words, text.SPLIT_WORDS_SQL),
    (text.word_totals, text.WORD_TOTALS_SQL),
    (text.window_word_count_job, text.WINDOW_WORD_COUNT_SQL),
    (text.word_heavy_hitters, text.WORD_HEAVY_HITTERS_SQL),
    (text.control_stream_filter, text.CONTROL_STREAM_FILTER_SQL),
    (text.word_blocklist_job, text.WORD_BLOCKLIST_SQL),
    (text.blocked_word_hourly_counts, text.BLOCKED_WORD_HOURLY_COUNTS_SQL),
    (text.adult_filter_job, text.ADULT_FILTER_SQL),
    (quality.ingest_taxi_rides, quality.INGEST_TAXI_RIDES_SQL),
    (quality.ingest_taxi_fares, quality.INGEST_TAXI_FARES_SQL),
    (quality.ingest_account_txns, quality.INGEST_ACCOUNT_TXNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), duck(sf01), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, job, sql):
    odd = os.path.join(data_root(), "odd")
    assert_same_rows(job(spark, odd), duck(odd), sql)
