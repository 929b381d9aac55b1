"""Reading corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from ..sources import table_path

#: Makes Spark delete a query's shuffle files as soon as it has ended.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One table of the corpus (``documents``, ``benchmark``, ...)."""
    return spark.read.parquet(table_path(data_dir, table))


def shared_path(spark: SparkSession) -> str:
    """A new path in the checkpoint folder, which all executors can reach."""
    return f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"


def stored(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps start from the files, so they neither repeat the work nor
    depend on the executor that did it, and the shuffles behind them are
    deleted at once. Files stay until the checkpoint folder
    is cleaned, since returned results may still read them.
    """
    spark = df.sparkSession
    path = shared_path(spark)
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint if it is stored and has at most ``max_rows`` rows.

    Above the bound it is left as it is, and the join shuffles.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
