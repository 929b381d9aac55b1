"""Learning jobs: k-means fixed point and held-out accuracy against a median baseline."""

from datetime import datetime

import duckdb
import numpy as np
from pyspark.sql import functions as F

from eventide.operators import learning
from eventide.plans import graphs
from eventide.sources import read_fares, read_rides
from eventide.sources.schemas import FARE_SCHEMA, RIDE_SCHEMA


def test_hotspots_are_a_kmeans_fixed_point(spark, sf01):
    out = sorted((r["cluster"], r["center_lon"], r["center_lat"], r["points"])
                 for r in graphs.pickup_hotspots(spark, sf01).collect())
    assert [c for c, *_ in out] == list(range(1, 13))
    assert [lon for _, lon, _, _ in out] == sorted(lon for _, lon, _, _ in out)
    pts = np.array([(r["x"], r["y"]) for r in learning.first_pickups(read_rides(spark, sf01)).collect()])
    centers = np.array([(lon, lat) for _, lon, lat, _ in out])
    d = ((pts[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    nearest = d.argmin(axis=1)
    for i, (_, lon, lat, n) in enumerate(out):
        mine = pts[nearest == i]
        assert len(mine) == n > 0
        assert abs(mine[:, 0].mean() - lon) < 1e-6 and abs(mine[:, 1].mean() - lat) < 1e-6


def test_every_held_out_card_fare_gets_a_tip(spark, sf01):
    wanted = duckdb.sql(f"""
        SELECT ride_id FROM (SELECT DISTINCT ON (ride_id) * FROM '{sf01}/taxi_fares.parquet' ORDER BY ride_id, ingest_time DESC)
        WHERE upper(trim(payment_type)) = 'CARD' AND tip IS NOT NULL AND ride_id % 10 = 0""").fetchall()
    assert sorted(r["ride_id"] for r in graphs.tip_prediction(spark, sf01).collect()) == sorted(i for i, in wanted)


def test_missing_fares_are_kept(spark):
    fares = spark.createDataFrame(
        [(10, 1, 1, datetime(2026, 3, 1), "\tcard\n", 1.0, None, None, datetime(2026, 3, 1))], FARE_SCHEMA)
    rides = spark.createDataFrame([], RIDE_SCHEMA)
    assert [(r.ride_id, r.net_fare, r.fare_missing) for r in learning.tip_rows(rides, fares).collect()] == [(10, 0.0, 1.0)]


def test_tip_prediction_beats_median(spark, sf01):
    pred = graphs.tip_prediction(spark, sf01)
    rows = learning.tip_rows(read_rides(spark, sf01), read_fares(spark, sf01))
    median = rows.where(~learning.held_out()).approxQuantile("tip", [0.5], 0.0)[0]
    test = rows.where(learning.held_out())
    assert pred.count() == test.count() == pred.select("ride_id").distinct().count()
    model_mae, base_mae = test.join(pred, "ride_id").agg(
        F.avg(F.abs(F.col("tip") - F.col("predicted_tip"))), F.avg(F.abs(F.col("tip") - F.lit(median)))).first()
    assert model_mae <= 0.8 * base_mae


def test_duration_prediction_beats_median(spark, sf01):
    pred = graphs.trip_duration_prediction(spark, sf01)
    rows = learning.trip_rows(read_rides(spark, sf01))
    median = rows.where(~learning.held_out()).approxQuantile("duration_s", [0.5], 0.0)[0]
    test = rows.where(learning.held_out())
    assert pred.count() == test.count()
    model_mae, base_mae = test.join(pred, "ride_id").agg(
        F.avg(F.abs(F.col("duration_s") - F.col("predicted_s"))),
        F.avg(F.abs(F.col("duration_s") - F.lit(median)))).first()
    assert model_mae <= 0.8 * base_mae
