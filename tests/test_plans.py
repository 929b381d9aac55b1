"""Physical plans of the batch jobs: no cross products, no row-at-a-time Python, pruned scans."""

import inspect

import pytest

from eventide.plans import fares, payments, quality, rides, taxi, text

MODULES = [fares, payments, quality, rides, taxi, text]
JOBS = [(m.__name__.rsplit(".", 1)[1], name, fn) for m in MODULES
        for name, fn in inspect.getmembers(m, inspect.isfunction)
        if fn.__module__ == m.__name__ and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name,job", JOBS, ids=[f"{m}.{n}" for m, n, _ in JOBS])
def test_plan_shape(spark, sf001, module, name, job):
    plan = _plan(job(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_scans_read_only_needed_columns_and_push_filters(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        tips = fares.hourly_tips(spark, sf001)._jdf.queryExecution().toString()
        assert "ReadSchema: struct<driver_id:bigint,start_time:timestamp,tip:float>" in tips
        pickups = rides.pickups_by_cell(spark, sf001)._jdf.queryExecution().toString()
        assert "ReadSchema: struct<is_start:boolean,start_lon:float,start_lat:float>" in pickups
        assert "GreaterThanOrEqual(start_lon" in pickups and "LessThanOrEqual(start_lat" in pickups
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_split_keys_window_by_key_and_block(spark, sf01):
    from eventide.operators.sequence import ROWS_PER_BLOCK_CONF
    spark.conf.set(ROWS_PER_BLOCK_CONF, "100")
    try:
        # Every window names the block: the ones over the data partition by it, and
        # the one over the per-block summary (at most a few rows per block) orders by it.
        for job in (rides.ride_count_job, payments.fraud_detection_job, taxi.stream_late_fares):
            plan = _plan(job(spark, sf01))
            windows = [line for line in plan.splitlines() if "Window [" in line]
            assert windows and all("_blk" in line for line in windows), job.__name__
    finally:
        spark.conf.unset(ROWS_PER_BLOCK_CONF)
