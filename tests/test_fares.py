import pytest

from eventide.plans import fares as plans
from tests.oracle import assert_same_rows, duck

CASES = [
    (plans.fare_ledger_job, plans.FARE_LEDGER_SQL),
    (plans.earnings_report, plans.EARNINGS_REPORT_SQL),
    (plans.hourly_tips, plans.HOURLY_TIPS_SQL),
    (plans.hourly_tips_job, plans.HOURLY_MAX_TIPS_SQL),
    (plans.latest_fares, plans.LATEST_FARES_SQL),
    (plans.running_hourly_leader, plans.RUNNING_HOURLY_LEADER_SQL),
    (plans.corrected_hourly_max_tips, plans.CORRECTED_HOURLY_MAX_TIPS_SQL),
    (plans.daily_top_tip_drivers, plans.DAILY_TOP_TIP_DRIVERS_SQL),
    (plans.driver_daily_earnings, plans.DRIVER_DAILY_EARNINGS_SQL),
    (plans.payment_mix_hourly, plans.PAYMENT_MIX_HOURLY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_fare_job_matches_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01), duck(sf01), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_fare_job_matches_sql_on_odd_rows(spark, job, sql):
    import os
    from tests.conftest import data_root
    odd = os.path.join(data_root(), "odd")
    assert_same_rows(job(spark, odd), duck(odd), sql)


def test_hourly_tips_worked_case(spark):
    # Fares on 2020-01-01 as (driver, time, tip); hours end 13:00 and 14:00.
    rows = [(1, 1, "2020-01-01 12:00:00", 2.0), (2, 1, "2020-01-01 12:59:59", 5.0),
            (3, 2, "2020-01-01 12:30:00", 7.0), (4, 2, "2020-01-01 13:00:00", 4.0)]
    from pyspark.sql import functions as F
    from eventide.operators.fares import hourly_max_tips, hourly_tips
    fares = spark.createDataFrame(rows, "ride_id long, driver_id long, t string, tip float").select(
        "ride_id", "driver_id", F.to_timestamp("t").alias("start_time"), "tip")
    got = sorted(tuple(r) for r in hourly_tips(fares).collect())
    assert got == [(1577883600000, 1, 7.0), (1577883600000, 2, 7.0), (1577887200000, 2, 4.0)]
    best = sorted(tuple(r) for r in hourly_max_tips(fares).collect())
    assert best == [(1577883600000, 1, 7.0), (1577887200000, 2, 4.0)]
