"""Reading line-oriented text files (log shards, CSV exports)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str | list[str], with_file_name: bool = True) -> DataFrame:
    """One row per line of the matching files: ``line`` and optionally ``file_name``.

    Files are split across tasks by Spark's file source; the file name comes
    from the hidden ``_metadata`` column, so no per-file driver work is done.
    """
    df = spark.read.text(path)
    cols = [F.col("value").alias("line")]
    if with_file_name:
        cols.insert(0, F.col("_metadata.file_path").alias("file_name"))
    return df.select(*cols)
