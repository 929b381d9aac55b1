"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "eventide",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    Jobs in this library never create sessions themselves; this helper is for
    command-line use and tests.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there and streaming jobs keep their
    progress under it, so it must be a folder every executor can reach. Where
    the setting is unset, a folder under the session's warehouse directory
    (shared storage on a cluster) is used and recorded in the setting.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if not found:
            warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            found = f"{warehouse}/_eventide_checkpoints"
            logging.getLogger(__name__).warning(
                "spark.checkpoint.dir is not set; using %s", found)
            spark.conf.set("spark.checkpoint.dir", found)
        spark.sparkContext.setCheckpointDir(found)
        found = spark.sparkContext.getCheckpointDir() or found
    return found.rstrip("/")


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size range blocks."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
