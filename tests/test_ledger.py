"""Entries of closed days stay; later fares add entries, and known ones add nothing."""

import datetime as dt

from pyspark.sql import functions as F

from eventide.operators.ledger import book, read_ledger
from eventide.sources import FARE_SCHEMA, read_table

DAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def fare(ride_id, total, hour):
    return (ride_id, 7, 8, DAY, "CARD", 1.0, 0.0, total, DAY + dt.timedelta(hours=hour))


def entries(spark, path):
    return sorted((r["ride_id"], r["entry"], r["booked_day"].day, r["amount"]) for r in read_ledger(spark, path).collect())


def test_corrections_are_booked_when_they_arrive(spark, scratch_dir):
    """Made-up fares: ride 1 is corrected twice, ride 2 refunded, ride 3 has no total at first."""
    path = f"{scratch_dir}/ledger"
    first = spark.createDataFrame([fare(1, 10.1, 1), fare(1, 10.1, 1), fare(1, 9.0, 1), fare(1, 12.35, 5), fare(2, -3.5, 2), fare(3, None, 2)], FARE_SCHEMA)
    second = spark.createDataFrame([fare(1, 12.35, 5), fare(1, 11.0, 30), fare(2, -3.5, 31), fare(3, 4.2, 40)], FARE_SCHEMA)
    book(first, path, 0)
    day_one = [(1, 1, 2, 10.1), (1, 2, 2, 2.25), (2, 1, 2, -3.5)]
    assert entries(spark, path) == day_one
    book(second, path, 1)
    want = sorted(day_one + [(1, 3, 3, -1.35), (2, 2, 3, 0.0), (3, 1, 3, 4.2)])
    assert entries(spark, path) == want
    for fares, batch in ((first, 0), (second, 1), (first, 2), (second, 3)):  # repeated under the same number and as new batches
        book(fares, path, batch)
        assert entries(spark, path) == want
    assert spark.read.parquet(f"{path}/set_aside").where("batch = 0").count() == 1


def test_batches_by_arrival_equal_one_batch(spark, sf001, scratch_dir):
    fares = read_table(spark, sf001, "taxi_fares")
    book(fares, f"{scratch_dir}/whole", 0)
    cut = F.lit("2026-03-15").cast("timestamp")
    book(fares.where(F.col("ingest_time") < cut), f"{scratch_dir}/parts", 0)
    book(fares.where(F.col("ingest_time") >= cut), f"{scratch_dir}/parts", 1)
    whole = entries(spark, f"{scratch_dir}/whole")
    assert len(whole) > 500 and entries(spark, f"{scratch_dir}/parts") == whole
