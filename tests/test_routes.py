"""Paths over the grid, worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.operators.routes import route_cell_traffic, route_cells
from eventide.sources.schemas import RIDE_SCHEMA

#: End cells (column, row, column, row) and the cells between them; a row of the grid has 250 cells.
PATHS = {
    "one cell": ((3, 3, 3, 3), [753]),
    "along a row": ((0, 0, 2, 0), [0, 1, 2]),
    "westward": ((2, 0, 0, 0), [0, 1, 2]),
    "up a column": ((4, 1, 4, 3), [254, 504, 754]),
    "down a column": ((4, 3, 4, 1), [754, 504, 254]),
    "rising diagonal": ((0, 0, 2, 2), [0, 251, 502]),
    "steeply rising": ((0, 0, 1, 3), [0, 250, 501, 751]),
    "gently rising": ((0, 0, 4, 1), [0, 1, 2, 252, 253, 254]),
    "falling diagonal skips a column": ((0, 2, 2, 0), [500, 252, 2]),
    "falling diagonal skips its end": ((0, 1, 1, 0), [250, 2]),
    "steeply falling": ((0, 3, 1, 0), [750, 500, 252, 2]),
}


@pytest.fixture(scope="module")
def found(spark):
    paths = spark.createDataFrame([(name, *ends) for name, (ends, _) in PATHS.items()], "name string, x1 int, y1 int, x2 int, y2 int")
    cells = route_cells(*[F.col(c) for c in ("x1", "y1", "x2", "y2")])
    return {r["name"]: r["cells"] for r in paths.select("name", cells.alias("cells")).collect()}


@pytest.mark.parametrize("name", PATHS)
def test_path(found, name):
    assert found[name] == PATHS[name][1]


def test_route_cell_traffic_counts_each_ride_once(spark):
    t0 = dt.datetime(2026, 3, 1, 12, 0, 0)
    t1 = dt.datetime(2026, 3, 1, 12, 10, 0)
    # Two rides along the same row of cells, one repeated END copy, one ride out of town.
    end = (1, False, t0, t1, -74.0493, 40.9994, -74.0465, 40.9994, 1, 7, 9, t1)
    rows = [end, end, (2, False, t0, t1, -74.0493, 40.9994, -74.0465, 40.9994, 1, 7, 9, t1),
            (3, False, t0, t1, -75.0, 40.9994, -74.0465, 40.9994, 1, 7, 9, t1)]
    got = {r["cell"]: r["rides"] for r in route_cell_traffic(spark.createDataFrame(rows, RIDE_SCHEMA)).collect()}
    assert got == {0: 2, 1: 2, 2: 2}
