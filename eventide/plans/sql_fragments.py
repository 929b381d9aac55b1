"""Building blocks for the reference SQL (DuckDB dialect) kept beside the jobs.

The reference queries are test oracles: a second, independent statement of
what each job returns, run by DuckDB over the same Parquet tables exposed as
views named after the feeds. Times are handled as epoch microseconds so the
statements do not depend on the SQL session's time zone.
"""


def d(col: str) -> str:
    """A float column widened to double."""
    return f"CAST({col} AS DOUBLE)"


def valid(col: str) -> str:
    return f"({col} IS NOT NULL AND NOT isnan({d(col)}))"


def in_box(lon: str, lat: str) -> str:
    """The inclusive city-box test on widened floats; null or NaN is false."""
    return (f"coalesce({valid(lon)} AND {valid(lat)} AND {d(lon)} BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE "
            f"AND {d(lat)} BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE, false)")


RIDE_IN_BOX = f"({in_box('start_lon', 'start_lat')} AND {in_box('end_lon', 'end_lat')})"


def cell(lon: str, lat: str) -> str:
    """Grid cell id in double arithmetic; null or NaN coordinates give null."""
    return (f"CASE WHEN {valid(lon)} AND {valid(lat)} THEN CAST("
            f"floor((74.05::DOUBLE - abs({d(lon)})) / 0.0014::DOUBLE) + "
            f"250 * floor((41.0::DOUBLE - {d(lat)}) / 0.00125::DOUBLE) AS INTEGER) END")


def zone(lon: str, lat: str) -> str:
    """Zone of a point in the city: 10 x 10 grid cells."""
    return (f"CAST(floor(floor((74.05::DOUBLE - abs({d(lon)})) / 0.0014::DOUBLE) / 10) + "
            f"25 * floor(floor((41.0::DOUBLE - {d(lat)}) / 0.00125::DOUBLE) / 10) AS INTEGER)")


def hour_start(ts: str) -> str:
    return f"make_timestamp(epoch_us({ts}) - (epoch_us({ts}) % 3600000000 + 3600000000) % 3600000000)"


def hour_end_ms(ts: str) -> str:
    return f"((epoch_us({ts}) - (epoch_us({ts}) % 3600000000 + 3600000000) % 3600000000) // 1000 + 3600000)"


def utc_date(ts: str) -> str:
    return f"CAST(make_timestamp(epoch_us({ts})) AS DATE)"


def whole_minutes(start: str, end: str) -> str:
    return f"CAST(trunc((epoch_us({end}) - epoch_us({start})) / 60000000.0) AS BIGINT)"


def whole_seconds(start: str, end: str) -> str:
    return f"CAST(trunc((epoch_us({end}) - epoch_us({start})) / 1000000.0) AS BIGINT)"


def event_time() -> str:
    return "CASE WHEN is_start THEN start_time ELSE end_time END"
