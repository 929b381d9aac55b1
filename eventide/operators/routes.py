"""Grid cells along a ride's straight path, and traffic per cell.

A path is found column by column. It starts in the western of its two end
cells, and the height of the line at the middle of a column tells through which
rows it passes there. Where the line meets the middle of a cell, to within
``NEAR`` rows, the path leaves that cell diagonally; on falling paths it then
also skips a column, which can skip the end cell.

The shape of a path depends only on how far apart its ends are, so shapes are
computed as offsets from the first cell, for a whole batch of paths at a time.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ..functions.geo import CELL_LAT_DEG, CELL_LON_DEG, GRID_COLUMNS, GRID_NORTH_LAT, GRID_WEST_LON
from .fares import latest_by
from .rides import finished_city_rides

NEAR = 0.05
#: Added to a path's width, so that a path within one column has a slope too.
WIDTH_TERM = 1e-8


def grid_x(lon: str | Column) -> Column:
    c = F.col(lon) if isinstance(lon, str) else lon
    return F.floor((F.lit(GRID_WEST_LON) - F.abs(c.cast("double"))) / F.lit(CELL_LON_DEG)).cast("int")


def grid_y(lat: str | Column) -> Column:
    c = F.col(lat) if isinstance(lat, str) else lat
    return F.floor((F.lit(GRID_NORTH_LAT) - c.cast("double")) / F.lit(CELL_LAT_DEG)).cast("int")


def _before(values: np.ndarray, by: int = 1) -> np.ndarray:
    """Each column's value ``by`` columns earlier, zero at the start."""
    return np.concatenate([np.zeros(by, dtype=values.dtype), values[:-by]])


def path_shapes(width: np.ndarray, rise: np.ndarray) -> list[np.ndarray]:
    """Cells of each path, as offsets from its first cell.

    ``width`` (not negative) and ``rise`` are the columns and rows from a path's first to its last cell.
    """
    if not len(width):
        return []
    columns = width + 2  # one more than the path is wide, as the last column may be skipped
    path = np.repeat(np.arange(len(width)), columns)
    column = np.arange(len(path)) - np.repeat(np.cumsum(columns) - columns, columns)
    last, end_row, falling = width[path], np.abs(rise)[path], rise[path] <= 0

    # Rows count away from the first cell, so rising and falling paths look alike.
    height = (column + 0.5) * (end_row / (last + WIDTH_TERM)) - 0.5
    highest = np.floor(height - NEAR).astype(np.int64) + 1
    onward = np.ceil(height + NEAR).astype(np.int64)  # the row in which the next column is entered
    first = column == 0

    # Cells that a falling path leaves by a skip. A skipped column starts no skip, so of adjacent ones every other counts.
    meets = falling & (column < last) & (onward > highest) & (first | (_before(onward) <= highest))
    place = np.arange(len(path))
    run = place - np.maximum.accumulate(np.where(meets, -1, place))
    skipped = _before(meets & (run % 2 == 1))

    enter = np.where(first, 0, np.where(_before(skipped), _before(onward, 2), _before(onward)))
    leave = np.where(column < last, np.maximum(enter, highest), end_row)
    visited = ~skipped & ((column <= last) | _before(skipped))
    rows = np.where(visited, leave - enter + 1, 0)

    done = np.cumsum(rows)
    row = np.repeat(enter - (done - rows), rows) + np.arange(done[-1])
    cells = np.repeat(column, rows) + GRID_COLUMNS * row * np.repeat(np.where(falling, -1, 1), rows)
    return np.split(cells.astype(np.int32), done[np.cumsum(columns) - 1][:-1])


@functools.cache
def _shapes_udf():
    def shapes(width: pd.Series, rise: pd.Series) -> pd.Series:
        return pd.Series(path_shapes(width.to_numpy(dtype=np.int64), rise.to_numpy(dtype=np.int64)), dtype=object)

    return pandas_udf(shapes, "array<int>")


def route_cells(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Array of the cell ids on the path between (x1, y1) and (x2, y2) on the grid, from west to east."""
    eastward = x1 <= x2
    first_cell = F.when(eastward, x1 + GRID_COLUMNS * y1).otherwise(x2 + GRID_COLUMNS * y2)
    shape = _shapes_udf()(F.abs(x2 - x1), F.when(eastward, y2 - y1).otherwise(y1 - y2))
    return F.transform(shape, lambda offset: first_cell + offset)


def route_cell_traffic(rides: DataFrame) -> DataFrame:
    """Number of in-city rides whose straight path crosses each grid cell.

    Each ride counts once, by its latest-arriving in-city END event. Rides are
    first counted per pair of endpoint cells, so every distinct path is
    followed once however many rides share it.
    """
    ends = finished_city_rides(rides)
    latest = latest_by(ends, "ride_id", "ingest_time",
                       ["ride_id", "ingest_time", "start_lon", "start_lat", "end_lon", "end_lat"])
    pairs = (latest.select(grid_x("start_lon").alias("x1"), grid_y("start_lat").alias("y1"),
                           grid_x("end_lon").alias("x2"), grid_y("end_lat").alias("y2"))
             .groupBy("x1", "y1", "x2", "y2").agg(F.count(F.lit(1)).alias("rides")))
    path = route_cells(*[F.col(c) for c in ("x1", "y1", "x2", "y2")])
    return pairs.select(F.explode(path).alias("cell"), "rides").groupBy("cell").agg(F.sum("rides").alias("rides"))
