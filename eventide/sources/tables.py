"""Reading the archived input tables (one Parquet dataset per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    Parquet keeps column pruning and filter pushdown at the scan, so jobs
    only read the columns they use.  Rows stay in the tasks that scan them.
    """
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
