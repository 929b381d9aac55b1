"""Learning jobs: pick-up hotspots (k-means) and tip and duration models.

Models are fitted with Spark MLlib on the training rows and applied to the
held-out rows; k-means is refined with Lloyd rounds expressed as DataFrame
aggregations until the centres are an exact fixed point.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.feature import QuantileDiscretizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import coords_valid, in_box, planar_distance_km
from ..functions.time import seconds_between, utc_hour_of_day
from .fares import clean_payment_type, latest_by, latest_fares


def first_pickups(rides: DataFrame) -> DataFrame:
    """Per ride, the pick-up point of its earliest-arriving START, kept when in the city."""
    first = (rides.where(F.col("is_start")).groupBy("ride_id")
             .agg(F.min(F.struct("ingest_time", "start_lon", "start_lat")).alias("s"))
             .select("ride_id", "s.start_lon", "s.start_lat"))
    return first.where(in_box("start_lon", "start_lat")).select(
        "ride_id", F.col("start_lon").cast("double").alias("x"), F.col("start_lat").cast("double").alias("y"))


def _nearest_with_distance(centers: list[tuple[float, float]]) -> tuple[Column, Column]:
    """Index of the nearest centre and its squared planar distance; ties to the lower index."""
    dists = [(F.col("x") - F.lit(cx)) ** 2 + (F.col("y") - F.lit(cy)) ** 2 for cx, cy in centers]
    nearest = F.least(*dists) if len(dists) > 1 else dists[0]
    index = (F.array_position(F.array(*dists), nearest) - 1).cast("int")
    return index, nearest


def _nearest(centers: list[tuple[float, float]]) -> Column:
    return _nearest_with_distance(centers)[0]


def kmeans_fixed_point(points: DataFrame, k: int = 12, seed: int = 42,
                       max_rounds: int = 1000, tolerance: float = 1e-8) -> DataFrame:
    """Cluster (x, y) points into ``k`` clusters at a fixed point of Lloyd's algorithm.

    MLlib's k-means (k-means|| start) does the bulk of the Lloyd rounds;
    DataFrame rounds then confirm or finish the fixed point under this module's
    tie rule: the means of the points nearest to each centre (ties to the lower
    index) are within ``tolerance`` of the centres. The centres and counts
    returned belong to the same round. Only the ``k`` centres travel to the
    driver each round.
    Returns cluster (0-based), center_x, center_y, points.
    """
    pts = points.select("x", "y").cache()
    vec = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=max_rounds, tol=tolerance, initMode="k-means||").fit(vec)
    centers = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    for _ in range(max_rounds):
        stats = {r["c"]: r for r in pts.select(_nearest(centers).alias("c"), "x", "y")
                 .groupBy("c").agg(F.avg("x").alias("mx"), F.avg("y").alias("my"),
                                   F.count(F.lit(1)).alias("n")).collect()}
        moved = 0.0
        new = []
        for i, (cx, cy) in enumerate(centers):
            if i in stats:
                mx, my = stats[i]["mx"], stats[i]["my"]
            else:
                # An empty cluster restarts at the point farthest from its nearest centre.
                far = (pts.select("x", "y", _nearest_with_distance(centers)[1].alias("d"))
                       .orderBy(F.col("d").desc(), "x", "y").first())
                mx, my = far["x"], far["y"]
            moved = max(moved, abs(mx - cx), abs(my - cy))
            new.append((mx, my))
        if moved < tolerance and len(stats) == k:
            break
        centers = new
    else:
        raise RuntimeError(f"k-means did not settle within {max_rounds} rounds")
    pts.unpersist()
    return points.sparkSession.createDataFrame(
        [(i, cx, cy, stats[i]["n"]) for i, (cx, cy) in enumerate(centers)],
        "cluster int, center_x double, center_y double, points long")


def pickup_hotspots(rides: DataFrame, k: int = 12) -> DataFrame:
    """Twelve pick-up hotspots, numbered 1..k by ascending centre longitude."""
    clusters = kmeans_fixed_point(first_pickups(rides), k=k)
    by_lon = Window.orderBy("center_x", "center_y")
    return clusters.select(F.row_number().over(by_lon).cast("int").alias("cluster"),
                           F.col("center_x").alias("center_lon"), F.col("center_y").alias("center_lat"),
                           "points")


def held_out(ride_id: str = "ride_id") -> Column:
    """Rows kept aside for evaluation: ride ids divisible by ten."""
    return F.pmod(F.col(ride_id), F.lit(10)) == 0


def tip_rows(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Current card fares with a tip, with fare and ride features (never the tip).

    A missing fare reads as zero and is marked in ``fare_missing``, so no row is lost.
    """
    card = latest_fares(fares).where((clean_payment_type() == "CARD") & F.col("tip").isNotNull())
    ends = latest_by(rides.where(~F.col("is_start")), "ride_id", "ingest_time",
                     ["ride_id", "ingest_time", "start_time", "end_time"])
    durations = ends.select("ride_id", (seconds_between("start_time", "end_time") / 60.0).alias("ride_minutes"))
    return card.join(durations, "ride_id", "left").select(
        "ride_id", F.col("tip").cast("double").alias("tip"),
        F.coalesce(F.col("total_fare").cast("double"), F.lit(0.0)).alias("total_fare"),
        F.col("total_fare").isNull().cast("double").alias("fare_missing"),
        F.coalesce(F.col("tolls").cast("double"), F.lit(0.0)).alias("tolls"),
        F.coalesce(F.col("ride_minutes"), F.lit(-1.0)).alias("ride_minutes"),
        utc_hour_of_day("start_time").cast("double").alias("hour")).withColumn(
        "net_fare", F.when(F.col("fare_missing") == 0, F.col("total_fare") - F.col("tolls")).otherwise(0.0))


TIP_FEATURES = ["net_fare", "total_fare", "fare_missing", "tolls", "ride_minutes", "hour"]


def predict_tips(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """Fit a robust (Huber) linear tip model on training rows; predict held-out rows."""
    rows = tip_rows(rides, fares)
    assembled = VectorAssembler(inputCols=TIP_FEATURES, outputCol="features").transform(rows)
    train = assembled.where(~held_out()).cache()
    model = LinearRegression(featuresCol="features", labelCol="tip", loss="huber", maxIter=100,
                             regParam=0.0).fit(train)
    train.unpersist()
    scored = model.transform(assembled.where(held_out()))
    return scored.select("ride_id", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_tip"))


def trip_rows(rides: DataFrame) -> DataFrame:
    """Per ride its latest END with valid coordinates: the duration label and the
    true planar distance from pick-up to drop-off (never the end time)."""
    ends = latest_by(rides.where(~F.col("is_start")), "ride_id", "ingest_time",
                     ["ride_id", "ingest_time", "start_time", "end_time", "start_lon", "start_lat",
                      "end_lon", "end_lat"])
    ends = ends.where(coords_valid("start_lon", "start_lat", "end_lon", "end_lat"))
    return ends.select(
        "ride_id", seconds_between("start_time", "end_time").alias("duration_s"),
        planar_distance_km("start_lon", "start_lat", "end_lon", "end_lat", radians=True).alias("distance_km"))


def predict_durations(rides: DataFrame, bins: int = 40) -> DataFrame:
    """Predict held-out ride durations with a distance-binned median model.

    The training rides' distances are cut into ``bins`` quantile bins
    (MLlib's QuantileDiscretizer); the prediction for a ride is the median
    duration of training rides in its bin, the value that minimises absolute
    error within the bin. The model is a table of ``bins`` rows, broadcast to
    the held-out rides.
    """
    rows = trip_rows(rides)
    train = rows.where(~held_out())
    disc = QuantileDiscretizer(numBuckets=bins, inputCol="distance_km", outputCol="_bin",
                               relativeError=1e-4, handleInvalid="keep").fit(train)
    medians = (disc.transform(train).groupBy("_bin")
               .agg(F.percentile_approx("duration_s", 0.5, 100_000).cast("double").alias("_median")))
    overall = train.select(F.percentile_approx("duration_s", 0.5, 100_000).cast("double")).scalar()
    scored = disc.transform(rows.where(held_out())).join(F.broadcast(medians), "_bin", "left")
    return scored.select("ride_id", F.coalesce(F.col("_median"), overall).alias("predicted_s"))
