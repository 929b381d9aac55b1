"""The alert log, and merges into tables that can't be read."""

import logging

import pytest
from pyspark.errors import AnalysisException

from eventide.plans.outputs import merge_by_key


def test_merge_stops_on_unexpected_errors(spark, scratch_dir):
    rows = spark.createDataFrame([(1, 2)], "id long, v long")
    assert merge_by_key(spark, rows, f"{scratch_dir}/none", f"{scratch_dir}/first", "id").count() == 1
    with pytest.raises(AnalysisException, match="COLUMN_ALREADY_EXISTS"):
        merge_by_key(spark, rows.select("id", "v", "v"), f"{scratch_dir}/first", f"{scratch_dir}/second", "id")
