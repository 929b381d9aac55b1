"""Declared schemas of the feeds. Readers never infer types from data."""

from pyspark.sql import types as T

RIDE_SCHEMA = T.StructType([
    T.StructField("ride_id", T.LongType()),
    T.StructField("is_start", T.BooleanType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("start_lon", T.FloatType()),
    T.StructField("start_lat", T.FloatType()),
    T.StructField("end_lon", T.FloatType()),
    T.StructField("end_lat", T.FloatType()),
    T.StructField("passenger_cnt", T.ShortType()),
    T.StructField("taxi_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("ingest_time", T.TimestampType()),
])

FARE_SCHEMA = T.StructType([
    T.StructField("ride_id", T.LongType()),
    T.StructField("taxi_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("tip", T.FloatType()),
    T.StructField("tolls", T.FloatType()),
    T.StructField("total_fare", T.FloatType()),
    T.StructField("ingest_time", T.TimestampType()),
])

TXN_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("amount", T.DoubleType()),
])

# word_events and control_words share one layout: seq is the common arrival order.
WORD_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("word", T.StringType()),
])

LINE_SCHEMA = T.StructType([
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

PERSON_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
])

RIDE_COLUMNS = RIDE_SCHEMA.fieldNames()
FARE_COLUMNS = FARE_SCHEMA.fieldNames()
