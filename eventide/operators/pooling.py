"""Rides that could have shared one taxi: matched in pairs, those closest in time first.

Rides are placed in boxes of time, pick-up and drop-off, twice as wide as two fitting rides may be apart. A ride
near a border is in the boxes on both sides, so rides that fit meet in a box, and only those in one are compared.

Pairs are then accepted in rounds. A pair that is the best of both its rides is one that no other can displace, so
all such pairs are accepted at once. Rides without any partner left drop out, and the others try again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import KM_PER_DEGREE, ride_in_box
from ..session import checkpoint_dir
from .fares import latest_by

#: Length of a degree of longitude in the city, as a share of a degree of latitude.
LON_SHRINK = 0.7576
PLACE = ["start_lon", "start_lat", "end_lon", "end_lat"]


def _km(end: str) -> Column:
    """Distance between the ``end`` points of the rides a and b."""
    lat, lon = [F.col(f"a_{end}_{c}") - F.col(f"b_{end}_{c}") for c in ("lat", "lon")]
    return KM_PER_DEGREE * F.sqrt(lat * lat + (LON_SHRINK * lon) * (LON_SHRINK * lon))


def _in_boxes(rides: DataFrame, reach: dict[str, float]) -> DataFrame:
    """A row for each box that a ride is in; bit i of ``lowest`` is set where that is its lowest in dimension i."""
    placed = rides.withColumn("lowest", F.lit(0))
    for i, (dimension, most) in enumerate(reach.items()):
        first, last = [F.floor((F.col(dimension) + side * 0.501 * most) / (2 * most)) for side in (-1, 1)]
        placed = (placed.withColumn(f"box{i}", F.explode(F.sequence(first, last)))
                  .withColumn("lowest", F.col("lowest") + F.when(F.col(f"box{i}") == first, 1 << i).otherwise(0)))
    return placed


def _best_partners(rides: DataFrame, max_gap_s: float, max_km: float) -> DataFrame:
    """For each ride with a fitting one, the ``best`` pair that it is in: gap, lower and higher ride id."""
    reach = {"at": max_gap_s * 1e6} | {c: max_km / KM_PER_DEGREE / (LON_SHRINK if "lon" in c else 1) for c in PLACE}
    a, b = [_in_boxes(rides, reach).select([F.col(c).alias(f"{side}_{c}") for c in ("ride_id", "at", *PLACE, "lowest", *[f"box{i}" for i in range(5)])])
            for side in "ab"]
    gap = F.abs(F.col("a_at") - F.col("b_at"))
    # Two rides may share several boxes; they are compared in the lowest only.
    first = F.col("a_lowest").bitwiseOR(F.col("b_lowest")) == (1 << 5) - 1
    together = reduce(lambda x, y: x & y, [F.col(f"a_box{i}") == F.col(f"b_box{i}") for i in range(5)])
    pairs = a.join(b, together & (F.col("a_ride_id") < F.col("b_ride_id")) & first & (gap <= max_gap_s * 1e6) & (_km("start") <= max_km) & (_km("end") <= max_km))
    pair = F.struct(gap.alias("gap"), F.col("a_ride_id").alias("low"), F.col("b_ride_id").alias("high"))
    return (pairs.select(pair.alias("pair"), F.explode(F.array("a_ride_id", "b_ride_id")).alias("ride_id"))
            .groupBy("ride_id").agg(F.min("pair").alias("best")))


def pool_rides(rides: DataFrame, max_gap_s: float = 600, max_km: float = 1.0) -> DataFrame:
    """Pairs of rides in the city that start at about the same time and place and end at about the same place.

    Each ride is in one pair at most. Pairs are taken by the time between their starts, then by ride ids; no two
    fitting rides stay alone. Of a ride's repeated STARTs the last arrived counts.
    """
    checkpoint_dir(rides.sparkSession)
    starts = rides.where(F.col("is_start") & ride_in_box()).select("ride_id", "ingest_time", "start_time", *PLACE)
    alone = (latest_by(starts, "ride_id", "ingest_time", starts.columns)
             .select("ride_id", F.unix_micros("start_time").alias("at"), *[F.col(c).cast("double").alias(c) for c in PLACE]).checkpoint())
    accepted = []
    while True:
        best = _best_partners(alone, max_gap_s, max_km).checkpoint()
        pairs = best.groupBy("best").agg(F.count("ride_id").alias("n")).where("n = 2").select("best.*").checkpoint()
        accepted.append(pairs)
        if pairs.isEmpty():
            break
        settled = pairs.select(F.explode(F.array("low", "high")).alias("ride_id"))
        alone = alone.join(best, "ride_id", "left_semi").join(settled, "ride_id", "left_anti").checkpoint()
    return reduce(DataFrame.union, accepted).select(F.col("low").alias("ride_id"), F.col("high").alias("partner_id"), (F.col("gap") / 1e6).alias("gap_s"))
