"""Writers: text lines, clean tables with quarantines, merges by key."""

import os

from pyspark.sql import functions as F

from eventide.operators import export, quality
from eventide.plans import outputs
from eventide.sources import read_table


def test_adult_lines_written_as_text(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "adults")
    outputs.write_adult_lines(spark, sf001, out)
    lines = sorted(r[0] for r in spark.read.text(out).collect())
    want = sorted(r[0] for r in export.adults(read_table(spark, sf001, "persons")).select("line").collect())
    assert lines == want and len(lines) > 0


def test_adults_worked_case(spark):
    # Made-up people for the test, including a null name and a null age.
    rows = [("Ada North", 41), ("Ben", 63), ("Cleo", 5), (None, 40), ("Dov", None), (" Eli ", 18), ("X", 17)]
    got = [r["line"] for r in export.adults(spark.createDataFrame(rows, "name string, age int")).collect()]
    assert got == ["Ada North: age 41", "Ben: age 63", "null: age 40", " Eli : age 18"]


def test_ingest_rides_split_and_rerun(spark, sf001, scratch_dir):
    clean1, bad1 = (os.path.join(scratch_dir, d) for d in ("clean1", "bad1"))
    outputs.ingest_rides(spark, sf001, clean1, bad1)
    rides = read_table(spark, sf001, "taxi_rides")
    clean, _ = quality.split_rides(rides)
    got = spark.read.parquet(clean1)
    assert got.count() == clean.count() == got.distinct().count()
    bad = spark.read.parquet(bad1)
    assert bad.count() + rides.where(
        F.col("start_lon").isNotNull() & F.col("start_lat").isNotNull() & F.col("end_lon").isNotNull()
        & F.col("end_lat").isNotNull() & F.col("passenger_cnt").isNotNull()
        & (F.col("is_start") | (F.col("end_time").isNotNull() & (F.col("end_time") >= F.col("start_time"))))
    ).count() == rides.count()
    assert set(r[0] for r in bad.select("reason").distinct().collect()) <= {
        "null_coordinate", "null_passenger_cnt", "end_missing_or_before_start"}
    clean2, bad2 = (os.path.join(scratch_dir, d) for d in ("clean2", "bad2"))
    outputs.ingest_rides(spark, sf001, clean2, bad2)
    again = spark.read.parquet(clean2)
    assert again.exceptAll(got).count() == 0 and got.exceptAll(again).count() == 0


def test_fare_quarantine_reasons_in_rule_order(spark):
    import datetime as dt
    t = dt.datetime(2026, 3, 1)
    # Made-up fares: a misspelt payment type with a null tip is reported for the payment type.
    rows = [(1, 1, 1, t, " card", 1.0, 0.0, 5.0, t), (2, 1, 1, t, "CSH", None, 0.0, 5.0, t),
            (3, 1, 1, t, "CASH", None, 0.0, 5.0, t), (4, 1, 1, t, "CASH", 1.0, 0.0, None, t),
            (5, 1, 1, t, None, 1.0, 0.0, 5.0, t), (1, 1, 1, t, "CARD", 1.0, 0.0, 5.0, t)]
    from eventide.sources.schemas import FARE_SCHEMA
    clean, bad = quality.split_fares(spark.createDataFrame(rows, FARE_SCHEMA))
    assert [r["payment_type"] for r in clean.collect()] == ["CARD"]
    reasons = {r["ride_id"]: r["reason"] for r in bad.collect()}
    assert reasons == {2: "bad_payment_type", 3: "null_tip", 4: "null_total_fare", 5: "bad_payment_type"}


def test_txn_merge_never_adds_rows_for_redeliveries(spark, sf001, scratch_dir):
    table0 = os.path.join(scratch_dir, "none")
    first, second = os.path.join(scratch_dir, "t1"), os.path.join(scratch_dir, "t2")
    quarantine = os.path.join(scratch_dir, "q")
    merged = outputs.ingest_txns(spark, sf001, table0, first, quarantine)
    n = merged.count()
    assert n == merged.select("txn_id").distinct().count()
    again = outputs.ingest_txns(spark, sf001, first, second, quarantine)
    assert again.count() == n
    assert spark.read.parquet(quarantine).where(F.col("amount").isNotNull()).count() == 0


def test_fare_upsert_keeps_latest(spark, sf001, scratch_dir):
    t1 = outputs.upsert_fares(spark, sf001, os.path.join(scratch_dir, "none"), os.path.join(scratch_dir, "f1"))
    t2 = outputs.upsert_fares(spark, sf001, os.path.join(scratch_dir, "f1"), os.path.join(scratch_dir, "f2"))
    assert t1.count() == t2.count() == t1.select("ride_id").distinct().count()
    assert t2.exceptAll(t1.select(*t2.columns)).count() == 0


def test_city_rides_written_by_cell(spark, sf001, scratch_dir):
    from eventide.plans.rides import city_rides_by_cell, write_city_rides_by_cell
    out = os.path.join(scratch_dir, "cells")
    write_city_rides_by_cell(spark, sf001, out)
    folders = [d for d in os.listdir(out) if d.startswith("start_cell=")]
    want = city_rides_by_cell(spark, sf001)
    assert len(folders) == want.select("start_cell").distinct().count()
    got = spark.read.parquet(out)
    assert got.count() == want.count()
