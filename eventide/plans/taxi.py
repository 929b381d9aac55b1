"""Jobs that read both taxi feeds."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import epoch_millis, event_time
from ..operators import export, joins, lateness, trip_facts
from ..session import checkpoint_dir
from ..sources import read_fares, read_rides
from .sql_fragments import cell, in_box


def rides_with_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every START event joined with every fare of the same ride."""
    return joins.rides_with_fares(read_rides(spark, data_dir), read_fares(spark, data_dir))


def fare_at_ride_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fare each passenger was charged: the one known when the ride's end was reported."""
    return joins.fare_at_ride_end(read_rides(spark, data_dir), read_fares(spark, data_dir))


def trip_facts_job(spark: SparkSession, data_dir: str, table: str | None = None, batch: int = 0) -> DataFrame:
    """Merge both feeds into the trip table at ``table`` (a new one by default) and read it.

    Rides that are unfinished or invalid are set aside there with a reason.
    """
    table = table or f"{checkpoint_dir(spark)}/trip-facts-{uuid.uuid4().hex}"
    trip_facts.merge_batch(read_rides(spark, data_dir), read_fares(spark, data_dir), table, batch)
    return trip_facts.read_trips(spark, table)


def rides_and_fares_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ride's START paired with its fare, one waiting slot per side."""
    return joins.pair_rides_fares(read_rides(spark, data_dir), read_fares(spark, data_dir))


def pending_join_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and fares still waiting for a partner after both feeds."""
    return joins.pending_pairs(read_rides(spark, data_dir), read_fares(spark, data_dir))


def ride_fare_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride ids present in only one of the two feeds."""
    return joins.ride_fare_gaps(read_rides(spark, data_dir), read_fares(spark, data_dir))


def fare_ride_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares disagreeing with their ride's first START."""
    return joins.fare_ride_mismatches(read_rides(spark, data_dir), read_fares(spark, data_dir))


def tips_by_pickup_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips per pick-up cell of in-city rides, current fares only."""
    return joins.tips_by_pickup_cell(read_rides(spark, data_dir), read_fares(spark, data_dir))


def assign_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ride event and fare with its event time."""
    r = read_rides(spark, data_dir).select(
        F.lit("ride").alias("source"), "ride_id", "is_start", event_time().alias("event_time"))
    f = read_fares(spark, data_dir).select(
        F.lit("fare").alias("source"), "ride_id", F.lit(None).cast("boolean").alias("is_start"),
        F.col("start_time").alias("event_time"))
    return r.unionByName(f).withColumn("event_time_ms", epoch_millis("event_time"))


def stream_hourly_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly driver tips as the fare stream reports them, late fares dropped."""
    return lateness.stream_hourly_tips(read_fares(spark, data_dir))


def stream_hourly_max_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly winner over the stream's closed driver-hour totals."""
    return lateness.stream_hourly_max_tips(read_fares(spark, data_dir))


def stream_late_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares the hourly tip stream drops, with the watermark each one met."""
    return lateness.late_fares(read_fares(spark, data_dir))


def export_fare_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares as comma-separated lines."""
    return export.fare_lines(read_fares(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the feeds), used as test oracles.

_JOINED = """r.ride_id, r.start_time, r.start_lon, r.start_lat, r.end_lon, r.end_lat, r.passenger_cnt,
  r.taxi_id, r.driver_id, r.ingest_time AS ride_ingest_time, f.start_time AS fare_start_time,
  f.payment_type, f.tip, f.tolls, f.total_fare, f.ingest_time AS fare_ingest_time"""

RIDES_WITH_FARES_SQL = f"""
SELECT {_JOINED} FROM taxi_rides r JOIN taxi_fares f ON r.ride_id = f.ride_id WHERE r.is_start
"""

STREAM_RIDES_WITH_FARES_SQL = f"""
SELECT {_JOINED} FROM taxi_rides r JOIN taxi_fares f ON r.ride_id = f.ride_id
WHERE r.is_start AND abs(epoch_us(r.start_time) - epoch_us(f.start_time)) <= 120000000
"""

_PAIR_SEQUENCE = """
WITH items AS (
  SELECT ride_id, 0 AS kind, ingest_time, start_time, start_lon, start_lat, end_lon, end_lat,
         passenger_cnt, taxi_id, driver_id, NULL::TIMESTAMPTZ AS f_start, NULL::VARCHAR AS payment_type,
         NULL::FLOAT AS tip, NULL::FLOAT AS tolls, NULL::FLOAT AS total_fare, NULL::BIGINT AS f_driver
  FROM taxi_rides WHERE is_start
  UNION ALL
  SELECT ride_id, 1, ingest_time, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
         start_time, payment_type, tip, tolls, total_fare, driver_id
  FROM taxi_fares),
seq AS (
  SELECT *, row_number() OVER w AS pos, lag(kind) OVER w AS prev_kind, lead(kind) OVER w AS next_kind
  FROM items
  WINDOW w AS (PARTITION BY ride_id ORDER BY ingest_time, kind, start_time NULLS FIRST, start_lon NULLS FIRST,
               start_lat NULLS FIRST, end_lon NULLS FIRST, end_lat NULLS FIRST, passenger_cnt NULLS FIRST,
               taxi_id NULLS FIRST, driver_id NULLS FIRST, f_start NULLS FIRST, payment_type NULLS FIRST,
               tip NULLS FIRST, tolls NULLS FIRST, total_fare NULLS FIRST)),
runs AS (
  SELECT *, max(CASE WHEN prev_kind IS NULL OR prev_kind = kind THEN pos END)
              OVER (PARTITION BY ride_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS run_start
  FROM seq),
marked AS (SELECT *, (pos - run_start) % 2 = 0 AS waiting FROM runs)
"""

RIDES_AND_FARES_SQL = _PAIR_SEQUENCE + """
SELECT h.ride_id,
       CASE WHEN h.kind = 0 THEN h.start_time ELSE n.start_time END AS start_time,
       CASE WHEN h.kind = 0 THEN h.start_lon ELSE n.start_lon END AS start_lon,
       CASE WHEN h.kind = 0 THEN h.start_lat ELSE n.start_lat END AS start_lat,
       CASE WHEN h.kind = 0 THEN h.end_lon ELSE n.end_lon END AS end_lon,
       CASE WHEN h.kind = 0 THEN h.end_lat ELSE n.end_lat END AS end_lat,
       CASE WHEN h.kind = 0 THEN h.passenger_cnt ELSE n.passenger_cnt END AS passenger_cnt,
       CASE WHEN h.kind = 0 THEN h.taxi_id ELSE n.taxi_id END AS taxi_id,
       CASE WHEN h.kind = 0 THEN h.driver_id ELSE n.driver_id END AS driver_id,
       CASE WHEN h.kind = 0 THEN h.ingest_time ELSE n.ingest_time END AS ride_ingest_time,
       CASE WHEN h.kind = 1 THEN h.f_start ELSE n.f_start END AS fare_start_time,
       CASE WHEN h.kind = 1 THEN h.payment_type ELSE n.payment_type END AS payment_type,
       CASE WHEN h.kind = 1 THEN h.tip ELSE n.tip END AS tip,
       CASE WHEN h.kind = 1 THEN h.tolls ELSE n.tolls END AS tolls,
       CASE WHEN h.kind = 1 THEN h.total_fare ELSE n.total_fare END AS total_fare,
       CASE WHEN h.kind = 1 THEN h.ingest_time ELSE n.ingest_time END AS fare_ingest_time
FROM marked h JOIN marked n ON n.ride_id = h.ride_id AND n.pos = h.pos + 1
WHERE h.waiting AND n.kind <> h.kind
"""

PENDING_JOIN_STATE_SQL = _PAIR_SEQUENCE + """
SELECT ride_id, CASE WHEN kind = 0 THEN 'ride' ELSE 'fare' END AS side, ingest_time,
       CASE WHEN kind = 0 THEN driver_id ELSE f_driver END AS driver_id,
       CASE WHEN kind = 0 THEN start_time ELSE f_start END AS start_time
FROM marked WHERE next_kind IS NULL AND waiting
"""

RIDE_FARE_GAPS_SQL = """
SELECT coalesce(r.ride_id, f.ride_id) AS ride_id, CASE WHEN f.ride_id IS NULL THEN 'fare' ELSE 'ride' END AS missing
FROM (SELECT DISTINCT ride_id FROM taxi_rides) r FULL OUTER JOIN (SELECT DISTINCT ride_id FROM taxi_fares) f
  ON r.ride_id = f.ride_id
WHERE r.ride_id IS NULL OR f.ride_id IS NULL
"""

FARE_RIDE_MISMATCHES_SQL = """
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY ingest_time, driver_id,
                                 taxi_id, start_time) AS rn FROM taxi_rides WHERE is_start) WHERE rn = 1),
     f AS (SELECT DISTINCT * FROM taxi_fares)
SELECT f.ride_id, f.ingest_time AS fare_ingest_time, f.driver_id IS DISTINCT FROM s.driver_id AS driver_differs,
       f.taxi_id IS DISTINCT FROM s.taxi_id AS taxi_differs,
       f.start_time IS DISTINCT FROM s.start_time AS start_differs
FROM f JOIN s ON f.ride_id = s.ride_id
WHERE f.driver_id IS DISTINCT FROM s.driver_id OR f.taxi_id IS DISTINCT FROM s.taxi_id
   OR f.start_time IS DISTINCT FROM s.start_time
"""

TIPS_BY_PICKUP_CELL_SQL = f"""
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY ingest_time,
                                 start_lon NULLS FIRST, start_lat NULLS FIRST, end_lon NULLS FIRST,
                                 end_lat NULLS FIRST) AS rn FROM taxi_rides WHERE is_start) WHERE rn = 1),
     f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY ingest_time DESC,
                                 taxi_id DESC NULLS LAST, driver_id DESC NULLS LAST, start_time DESC NULLS LAST,
                                 payment_type DESC NULLS LAST, tip DESC NULLS LAST, tolls DESC NULLS LAST,
                                 total_fare DESC NULLS LAST) AS rn FROM taxi_fares) WHERE rn = 1)
SELECT {cell('s.start_lon', 's.start_lat')} AS start_cell, count(*) AS rides,
       round(sum(CAST(f.tip AS DOUBLE)), 2) AS tip_sum, avg(CAST(f.tip AS DOUBLE)) AS avg_tip
FROM s JOIN f ON s.ride_id = f.ride_id
WHERE {in_box('s.start_lon', 's.start_lat')} AND {in_box('s.end_lon', 's.end_lat')}
GROUP BY 1
"""

ASSIGN_EVENT_TIME_SQL = """
SELECT source, ride_id, is_start, event_time,
       (epoch_us(event_time) - ((epoch_us(event_time) % 1000) + 1000) % 1000) // 1000 AS event_time_ms
FROM (SELECT 'ride' AS source, ride_id, is_start,
             CASE WHEN is_start THEN start_time ELSE end_time END AS event_time FROM taxi_rides
      UNION ALL
      SELECT 'fare', ride_id, NULL::BOOLEAN, start_time FROM taxi_fares)
"""

_LATE_FLAGS = """
WITH by_arrival AS (SELECT ingest_time, max(start_time) AS latest FROM taxi_fares GROUP BY ingest_time),
marks AS (SELECT ingest_time, max(latest) OVER (ORDER BY ingest_time
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
          FROM by_arrival),
flagged AS (
  SELECT f.*, m.watermark, (epoch_us(f.start_time) // 3600000000 + 1) * 3600000000 AS window_end_us,
         coalesce((epoch_us(f.start_time) // 3600000000 + 1) * 3600000000 <= epoch_us(m.watermark), false) AS late
  FROM taxi_fares f JOIN marks m ON f.ingest_time = m.ingest_time)
"""

STREAM_HOURLY_TIPS_SQL = _LATE_FLAGS + """
SELECT window_end_us // 1000 AS window_end_ms, driver_id, round(sum(CAST(tip AS DOUBLE)), 2) AS tip_sum
FROM flagged WHERE NOT late AND tip IS NOT NULL GROUP BY 1, 2
"""

STREAM_HOURLY_MAX_TIPS_SQL = f"""
SELECT window_end_ms, driver_id, tip_sum FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY tip_sum DESC, driver_id) AS rn
  FROM ({STREAM_HOURLY_TIPS_SQL})) WHERE rn = 1
"""

STREAM_LATE_FARES_SQL = _LATE_FLAGS + """
SELECT ride_id, driver_id, start_time, ingest_time, window_end_us // 1000 AS window_end_ms, watermark
FROM flagged WHERE late
"""

FARE_AT_RIDE_END_SQL = """
WITH e AS (SELECT ride_id, min(ingest_time) AS end_arrived FROM taxi_rides WHERE NOT is_start GROUP BY ride_id),
f AS (SELECT e.ride_id, e.end_arrived, a.* EXCLUDE (ride_id), rank() OVER (PARTITION BY e.ride_id ORDER BY a.ingest_time DESC NULLS LAST) AS place
      FROM e LEFT JOIN taxi_fares a ON a.ride_id = e.ride_id AND a.ingest_time <= e.end_arrived)
SELECT ride_id, any_value(end_arrived) AS end_arrived, max(ingest_time) AS fare_arrived, max(payment_type) AS payment_type,
       max(tip) AS tip, max(tolls) AS tolls, max(total_fare) AS total_fare
FROM f WHERE place = 1 GROUP BY ride_id
"""

TRIP_FACTS_SQL = f"""
WITH s AS (SELECT DISTINCT ON (ride_id) * FROM taxi_rides WHERE is_start
           ORDER BY ride_id, ingest_time DESC, start_time DESC, start_lon DESC NULLS LAST, start_lat DESC NULLS LAST, passenger_cnt DESC NULLS LAST),
e AS (SELECT DISTINCT ON (ride_id) * FROM taxi_rides WHERE NOT is_start
      ORDER BY ride_id, ingest_time DESC, start_time DESC, end_time DESC NULLS LAST, end_lon DESC NULLS LAST),
f AS (SELECT DISTINCT ON (ride_id) * FROM taxi_fares
      ORDER BY ride_id, ingest_time DESC, payment_type DESC NULLS LAST, tip DESC NULLS LAST, tolls DESC, total_fare DESC NULLS LAST),
t AS (SELECT s.ride_id, s.driver_id, s.taxi_id, s.start_time, e.end_time, s.start_lon, s.start_lat, e.end_lon, e.end_lat, s.passenger_cnt
      FROM s JOIN e USING (ride_id))
SELECT t.ride_id, CAST(make_timestamp(epoch_us(start_time)) AS DATE) AS day, t.driver_id, t.taxi_id, start_time, end_time,
       (epoch_us(end_time) - epoch_us(start_time)) // 60000000 AS minutes, {cell('start_lon', 'start_lat')} AS start_cell,
       {cell('end_lon', 'end_lat')} AS end_cell, passenger_cnt,
       upper(regexp_replace(f.payment_type, '^\\s+|\\s+$', '', 'g')) AS payment_type, f.tip, f.tolls, f.total_fare
FROM t LEFT JOIN (SELECT ride_id, payment_type, tip, tolls, total_fare FROM f) f USING (ride_id)
WHERE end_time >= start_time AND {in_box('start_lon', 'start_lat')} AND {in_box('end_lon', 'end_lat')}
"""
