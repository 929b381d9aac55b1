"""Column functions on hand-worked cases, including edge and odd values."""

import datetime as dt
import math

from eventide.functions import geo, text, time as tf


def _one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_box_edges_nan_and_null(spark):
    rows = [(-73.9, 40.5), (-73.9, 41.0), (-73.7, 40.75), (-74.05, 40.75), (float("nan"), 40.7),
            (None, 40.7), (-73.9, float("nan")), (0.0, 0.0)]
    schema = "lon float, lat float"
    assert _one(spark, geo.in_box_flag("lon", "lat"), schema, rows) == [
        True, True, False, False, False, False, False, False]
    assert _one(spark, geo.in_box("lon", "lat", float_input=False), schema, rows)[:4] == [True, True, False, False]
    kept = spark.createDataFrame(rows, schema).where(geo.in_box("lon", "lat")).count()
    assert kept == 2


def test_float_bounds_agree_with_widening():
    import numpy as np
    lo, hi = geo.float_bounds(-74.05, -73.7)
    assert float(np.float32(lo)) >= -74.05 and float(np.nextafter(np.float32(lo), np.float32(-np.inf))) < -74.05
    assert float(np.float32(hi)) <= -73.7 and float(np.nextafter(np.float32(hi), np.float32(np.inf))) > -73.7


def test_grid_cell_and_centre(spark):
    cells = _one(spark, geo.grid_cell("lon", "lat"), "lon float, lat float",
                 [(-73.9855, 40.758), (-73.9, 40.5), (None, 40.0), (float("nan"), 40.0)])
    assert cells[0] == 48296
    assert cells[1] == (math.floor((74.05 - 73.9) / 0.0014) + 250 * 400)
    assert cells[2] is None and cells[3] is None
    centre = spark.createDataFrame([(48296,)], "cell int").select(
        geo.cell_center_lon("cell"), geo.cell_center_lat("cell")).first()
    assert abs(centre[0] - (-73.9849)) < 1e-4 and abs(centre[1] - 40.758125) < 1e-5


def test_distance_and_heading(spark):
    d = _one(spark, geo.planar_distance_km("a", "b", "c", "d"), "a float, b float, c float, d float",
             [(-74.0, 40.5, -74.0, 41.0)])
    assert abs(d[0] - 55.125) < 1e-9
    start = (-73.875, 40.75)
    moves = [(-73.8, 40.75), (-73.875, 40.7), (-73.9, 40.75), (-73.875, 40.8), start]
    rows = [(start[0], start[1], lon, lat) for lon, lat in moves]
    got = _one(spark, geo.heading("a", "b", "c", "d"), "a float, b float, c float, d float", rows)
    assert got == [359, 89, 179, 269, 359]


def test_space_tokens(spark):
    rows = [("a b",), (" a  b  ",), ("",), ("  ",), ("x\tb, C",)]
    got = _one(spark, text.space_tokens("line"), "line string", rows)
    assert got == [["a", "b"], ["", "a", "", "b"], [""], [], ["x\tb,", "C"]]


def test_iso_instant_and_time_buckets(spark):
    rows = [(dt.datetime(2026, 3, 1, 12, 0, 0),), (dt.datetime(2026, 3, 1, 12, 0, 0, 250000),),
            (dt.datetime(2026, 3, 1, 12, 0, 0, 250),), (dt.datetime(1970, 1, 1),), (None,)]
    df = spark.createDataFrame(rows, "t timestamp")
    got = [r[0] for r in df.select(tf.iso_instant("t")).collect()]
    assert got == ["2026-03-01T12:00:00Z", "2026-03-01T12:00:00.250Z", "2026-03-01T12:00:00.000250Z",
                   "1970-01-01T00:00:00Z", None]
    r = spark.createDataFrame([(dt.datetime(2020, 1, 1, 12, 59, 59),)], "t timestamp").select(
        tf.hour_end_ms("t"), tf.epoch_millis("t"), tf.utc_date("t"), tf.utc_hour_of_day("t")).first()
    assert r[0] == 1577883600000 and r[1] == 1577883599000
    assert r[2] == dt.date(2020, 1, 1) and r[3] == 12


def test_minutes_truncate_toward_zero(spark):
    rows = [(dt.datetime(2026, 3, 1, 12, 0, 0), dt.datetime(2026, 3, 1, 12, 0, 59)),
            (dt.datetime(2026, 3, 1, 12, 0, 0), dt.datetime(2026, 3, 1, 11, 58, 30))]
    got = spark.createDataFrame(rows, "a timestamp, b timestamp").select(
        tf.whole_minutes_between("a", "b")).collect()
    assert [r[0] for r in got] == [0, -1]
