"""Sketch-based jobs within their error bounds, and text exports in their exact format."""

import math

import numpy as np

from eventide.plans import rides as ride_plans
from eventide.plans import taxi as taxi_plans
from eventide.plans import text as text_plans
from tests.oracle import duck


def test_approx_drivers_by_cell(spark, sf01):
    got = {r["cell"]: r["drivers"] for r in ride_plans.approx_drivers_by_cell(spark, sf01).collect()}
    from eventide.plans.sql_fragments import cell, in_box
    exact = dict(duck(sf01).execute(
        f"SELECT {cell('start_lon', 'start_lat')}, count(DISTINCT driver_id) FROM taxi_rides "
        f"WHERE is_start AND {in_box('start_lon', 'start_lat')} GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[c] - exact[c]) <= max(1, 0.05 * exact[c]) for c in exact)


def test_approx_taxis_per_hour(spark, sf01):
    got = {int(r["hour_start"].timestamp()): r["taxis"] for r in ride_plans.approx_taxis_per_hour(spark, sf01).collect()}
    exact = dict(duck(sf01).execute(
        "SELECT epoch_us(start_time) // 3600000000 * 3600, count(DISTINCT taxi_id) FROM taxi_rides "
        "WHERE is_start GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[h] - exact[h]) <= max(1, 0.05 * exact[h]) for h in exact)


def _rank_ok(values, v, q, slack):
    values = np.asarray(values)
    n = len(values)
    return (values < v).sum() <= (q + slack) * n and (values <= v).sum() >= (q - slack) * n


def test_ride_duration_quantiles(spark, sf01):
    got = ride_plans.ride_duration_quantiles(spark, sf01).collect()
    rows = duck(sf01).execute(
        "SELECT hour(make_timestamp(epoch_us(start_time))), (epoch_us(end_time) - epoch_us(start_time)) / 1e6 "
        "FROM (SELECT DISTINCT * FROM taxi_rides WHERE NOT is_start AND end_time IS NOT NULL)").fetchall()
    by_hour = {}
    for h, d in rows:
        by_hour.setdefault(h, []).append(d)
    assert {r["hour_of_day"] for r in got} == set(by_hour)
    for r in got:
        vals = by_hour[r["hour_of_day"]]
        assert r["rides"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, r[col], q, 0.01)


def test_feed_delay_quantiles(spark, sf01):
    got = ride_plans.feed_delay_quantiles(spark, sf01).collect()
    rows = duck(sf01).execute("""
        SELECT 'ride', CAST(make_timestamp(epoch_us(e)) AS DATE), (epoch_us(ingest_time) - epoch_us(e)) / 1e6
        FROM (SELECT CASE WHEN is_start THEN start_time ELSE end_time END AS e, ingest_time FROM taxi_rides)
        WHERE e IS NOT NULL
        UNION ALL
        SELECT 'fare', CAST(make_timestamp(epoch_us(start_time)) AS DATE),
               (epoch_us(ingest_time) - epoch_us(start_time)) / 1e6 FROM taxi_fares""").fetchall()
    groups = {}
    for s, d, v in rows:
        groups.setdefault((s, d), []).append(v)
    assert {(r["source"], r["day"]) for r in got} == set(groups)
    for r in got:
        vals = groups[(r["source"], r["day"])]
        assert r["events"] == len(vals)
        for q, col in ((0.5, "p50_s"), (0.95, "p95_s"), (0.99, "p99_s")):
            assert _rank_ok(vals, r[col], q, 0.002)


def test_heavy_hitters_bounds(spark, sf01):
    got = {r["word"]: r["approx_count"] for r in text_plans.word_heavy_hitters(spark, sf01).collect()}
    counts = dict(duck(sf01).execute(
        "SELECT word, count(*) FROM word_events WHERE word IS NOT NULL GROUP BY word").fetchall())
    n = sum(counts.values())
    assert all(w in got for w, c in counts.items() if c >= 0.01 * n)
    assert all(counts[w] >= 0.009 * n and abs(got[w] - counts[w]) <= 0.001 * n for w in got)


def _java_float(x):
    """Shortest text that reads back as the same float, in plain notation with one decimal at least."""
    if x is None:
        return "null"
    if math.isnan(x):
        return "NaN"
    f = np.float32(x)
    text = np.format_float_positional(f, unique=True, trim="0")
    if 1e-3 <= abs(float(f)) < 1e7 or f == 0:
        return text if "." in text and not text.endswith(".") else text.rstrip(".") + ".0"
    return None


def test_export_fare_lines_format(spark, sf01):
    lines = [r["line"] for r in taxi_plans.export_fare_lines(spark, sf01).limit(2000).collect()]
    fares = duck(sf01).execute("SELECT COUNT(*) FROM taxi_fares").fetchall()[0][0]
    assert taxi_plans.export_fare_lines(spark, sf01).count() == fares
    for line in lines:
        parts = line.split(",")
        assert len(parts) >= 8
        ts = parts[3]
        assert ts == "null" or (ts.endswith("Z") and "T" in ts and len(ts) in (20, 24, 27))
        for v in parts[-3:]:
            if v != "null":
                f = float(v)
                expected = _java_float(f)
                assert expected is None or v == expected, (v, expected)


def test_export_ride_lines_format(spark, sf001):
    df = ride_plans.export_ride_lines(spark, sf001)
    lines = [r["line"] for r in df.collect()]
    assert all(len(line.split(",")) == 11 for line in lines)
    flags = {line.split(",")[1] for line in lines}
    assert flags <= {"START", "END"}
    assert any(",1970-01-01T00:00:00Z," in line for line in lines)
