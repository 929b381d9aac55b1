"""Column expressions shared by the jobs."""

from .geo import (ALL_COORDS, CITY_BOX, Box, cell_center_lat, cell_center_lon,
                  coords_valid, grid_cell, heading, in_box, planar_distance_km,
                  ride_in_box)
from .text import csv_line, instant_text, null_text, space_tokens
from .time import (epoch_millis, event_time, floor_time, hour_end_ms,
                   hour_start, iso_instant, seconds_between, utc_date,
                   utc_hour_of_day, whole_minutes_between,
                   whole_seconds_between)

__all__ = [
    "ALL_COORDS", "CITY_BOX", "Box", "cell_center_lat", "cell_center_lon",
    "coords_valid", "grid_cell", "heading", "in_box", "planar_distance_km",
    "ride_in_box", "csv_line", "instant_text", "null_text", "space_tokens",
    "epoch_millis", "event_time", "floor_time", "hour_end_ms", "hour_start",
    "iso_instant", "seconds_between", "utc_date", "utc_hour_of_day",
    "whole_minutes_between", "whole_seconds_between",
]
