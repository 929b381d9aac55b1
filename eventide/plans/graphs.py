"""Graph and learning jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import graph, learning, routes
from ..sources import read_fares, read_rides


def taxi_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers grouped by shared taxis, directly or through other drivers."""
    return graph.driver_taxi_components(read_rides(spark, data_dir))


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stationary rank of grid cells under the cell-to-cell ride graph."""
    return graph.cell_flow_rank(read_rides(spark, data_dir))


def route_cell_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-city rides whose straight path crosses each grid cell."""
    return routes.route_cell_traffic(read_rides(spark, data_dir))


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve pick-up hotspots from k-means over in-city pick-up points."""
    return learning.pickup_hotspots(read_rides(spark, data_dir))


def tip_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted tips of held-out card fares from a model fitted on the rest."""
    return learning.predict_tips(read_rides(spark, data_dir), read_fares(spark, data_dir))


def trip_duration_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted durations of held-out rides from a model fitted on the rest."""
    return learning.predict_durations(read_rides(spark, data_dir))
