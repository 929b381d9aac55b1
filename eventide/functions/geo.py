"""Column expressions for the city box, the grid, distances and headings.

All inputs are float coordinate columns in degrees. They are widened to
double before any comparison or arithmetic unless a docstring says otherwise,
so results agree with an engine that compares a float with a double bound.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Box:
    """An inclusive longitude/latitude rectangle."""

    lon_min: float
    lon_max: float
    lat_min: float
    lat_max: float


# The city box, in degrees: longitude -74.05 to -73.7, latitude 40.5 to 41.0.
CITY_BOX = Box(lon_min=-74.05, lon_max=-73.7, lat_min=40.5, lat_max=41.0)

# The grid: 250 columns of 0.0014 degrees of longitude measured westwards from
# 74.05 W, and 400 rows of 0.00125 degrees of latitude measured southwards from 41.0 N.
GRID_WEST_LON = 74.05
GRID_NORTH_LAT = 41.0
CELL_LON_DEG = 0.0014
CELL_LAT_DEG = 0.00125
GRID_COLUMNS = 250

# Kilometres per degree in the planar distance formula.
KM_PER_DEGREE = 110.25

_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _d(col: str | Column) -> Column:
    return _c(col).cast("double")


def _valid(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x)


def float_bounds(low: float, high: float) -> tuple[float, float]:
    """The float range holding exactly the floats whose double value lies in [low, high].

    Comparing a float column with these float bounds gives the same answer as
    widening it to double and comparing with the decimal bounds, but keeps the
    comparison on the stored type, so Parquet can skip row groups with it.
    """
    lo = np.float32(low)
    if float(lo) < low:
        lo = np.nextafter(lo, np.float32(np.inf))
    hi = np.float32(high)
    if float(hi) > high:
        hi = np.nextafter(hi, np.float32(-np.inf))
    return float(lo), float(hi)


def in_box(lon: str | Column, lat: str | Column, box: Box = CITY_BOX, float_input: bool = True) -> Column:
    """True when the point lies in ``box`` (bounds inclusive); null or NaN gives false.

    The test is that of the float widened to double against the decimal
    bounds, so the floats written -74.05 and -73.7 fall just outside the city
    box while 40.5 and 41.0 are inside. For float columns (the default) it is
    evaluated against the equivalent float bounds (:func:`float_bounds`),
    which Parquet can push down; NaN fails both ways since it compares above
    every bound. A null coordinate gives null, which a filter drops; use
    :func:`in_box_flag` for a never-null column.
    """
    if float_input:
        lon_lo, lon_hi = float_bounds(box.lon_min, box.lon_max)
        lat_lo, lat_hi = float_bounds(box.lat_min, box.lat_max)
        lon_c, lat_c = _c(lon), _c(lat)
        inside = (lon_c.between(F.lit(lon_lo).cast("float"), F.lit(lon_hi).cast("float"))
                  & lat_c.between(F.lit(lat_lo).cast("float"), F.lit(lat_hi).cast("float")))
    else:
        lon_d, lat_d = _d(lon), _d(lat)
        inside = (_valid(lon_d) & _valid(lat_d)
                  & lon_d.between(F.lit(box.lon_min), F.lit(box.lon_max))
                  & lat_d.between(F.lit(box.lat_min), F.lit(box.lat_max)))
    return inside


def in_box_flag(lon: str | Column, lat: str | Column, box: Box = CITY_BOX) -> Column:
    """:func:`in_box` as a never-null boolean (null or NaN coordinates give false)."""
    return F.coalesce(in_box(lon, lat, box), F.lit(False))


def ride_in_box(box: Box = CITY_BOX) -> Column:
    """True when both the pick-up and the drop-off of a ride row lie in ``box``."""
    return in_box("start_lon", "start_lat", box) & in_box("end_lon", "end_lat", box)


def coords_valid(*cols: str) -> Column:
    """True when every named coordinate column is non-null and not NaN."""
    cond = F.lit(True)
    for name in cols:
        cond = cond & _valid(_d(name))
    return cond


ALL_COORDS = ("start_lon", "start_lat", "end_lon", "end_lat")


def grid_cell(lon: str | Column, lat: str | Column) -> Column:
    """Grid cell id ``x + 250 * y`` of a point, without any bounds check.

    ``x = floor((74.05 - abs(lon)) / 0.0014)`` and
    ``y = floor((41.0 - lat) / 0.00125)``, computed in double. Points outside
    the city give negative, colliding or out-of-grid ids (latitude 40.5 gives
    row 400). Null or NaN coordinates, or ids beyond the int range, give null.
    """
    lon_d, lat_d = _d(lon), _d(lat)
    x = F.floor((F.lit(GRID_WEST_LON) - F.abs(lon_d)) / F.lit(CELL_LON_DEG))
    y = F.floor((F.lit(GRID_NORTH_LAT) - lat_d) / F.lit(CELL_LAT_DEG))
    cell = x.cast("double") + F.lit(float(GRID_COLUMNS)) * y.cast("double")
    ok = _valid(lon_d) & _valid(lat_d) & cell.between(F.lit(float(_INT_MIN)), F.lit(float(_INT_MAX)))
    return F.when(ok, cell.cast("int"))


def city_zone(cell: str | Column) -> Column:
    """Zone of a grid cell in the city: a square of 10 x 10 cells, numbered like the cells."""
    width = GRID_COLUMNS // 10
    return (F.floor(_c(cell) % GRID_COLUMNS / 10) + width * F.floor(_c(cell) / (GRID_COLUMNS * 10))).cast("int")


def cell_center_lon(cell: str | Column) -> Column:
    """Longitude of a cell's centre, as float: ``-(74.05 - x*0.0014 - 0.0007)``."""
    x = (_c(cell) % F.lit(GRID_COLUMNS)).cast("double")
    return (-(F.lit(GRID_WEST_LON) - x * F.lit(CELL_LON_DEG) - F.lit(CELL_LON_DEG / 2))).cast("float")


def cell_center_lat(cell: str | Column) -> Column:
    """Latitude of a cell's centre, as float: ``41.0 - y*0.00125 - 0.000625``."""
    c = _c(cell)
    x = c % F.lit(GRID_COLUMNS)
    y = ((c - x) / F.lit(GRID_COLUMNS)).cast("double")
    return (F.lit(GRID_NORTH_LAT) - y * F.lit(CELL_LAT_DEG) - F.lit(CELL_LAT_DEG / 2)).cast("float")


def planar_distance_km(lon1: str | Column, lat1: str | Column,
                       lon2: str | Column, lat2: str | Column,
                       radians: bool = False) -> Column:
    """Planar distance ``110.25 * sqrt(dlat^2 + (dlon * cos(lat2))^2)``.

    By default this follows the legacy formula exactly: the differences
    ``lat1 - lat2`` and ``lon1 - lon2`` are taken in float and then widened,
    and ``lat2`` in degrees is handed to the cosine as if it were radians, so
    the result is *not* true kilometres (east-west lengths in the city come
    out about 31% long). With ``radians=True`` the coordinates are widened
    first and the latitude is converted, giving true planar kilometres.
    """
    if radians:
        dlat = _d(lat1) - _d(lat2)
        dlon = _d(lon1) - _d(lon2)
        cos_lat = F.cos(F.radians(_d(lat2)))
    else:
        dlat = (_c(lat1) - _c(lat2)).cast("double")
        dlon = (_c(lon1) - _c(lon2)).cast("double")
        cos_lat = F.cos(_d(lat2))
    return F.lit(KM_PER_DEGREE) * F.sqrt(dlat * dlat + (dlon * cos_lat) * (dlon * cos_lat))


def heading(start_lon: str | Column, start_lat: str | Column,
            end_lon: str | Column, end_lat: str | Column) -> Column:
    """Whole-degree heading by the legacy direction formula.

    ``trunc(degrees(atan2(dlat, dlon * cos(start_lat)))) + 179`` with the
    differences taken in float and the degree latitude handed to the cosine as
    radians. In the city due east is 359, south 89, west 179, north 269; a ride
    that does not move is 359.
    """
    dlat = (_c(end_lat) - _c(start_lat)).cast("double")
    dlon = (_c(end_lon) - _c(start_lon)).cast("double")
    angle = F.degrees(F.atan2(dlat, dlon * F.cos(_d(start_lat))))
    raw = F.when(_valid(angle), angle.cast("int") + F.lit(179))
    return F.when((dlat == 0) & (dlon == 0), F.lit(359)).otherwise(raw)
