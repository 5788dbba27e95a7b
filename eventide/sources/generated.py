"""Generated text: random printable ASCII strings made in parallel.

Character ``i`` of row ``id`` is ``chr(32 + h % 95)`` where ``h`` is the first
eight hex digits of ``md5("seed:id:i")`` read as an integer.  Each row depends
only on its id and the seed, so the result does not change with the number of
partitions or with task retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _random_char(seed: int, i: int) -> Column:
    key = F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string"), F.lit(str(i)))
    h = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
    return F.chr(F.lit(32) + F.pmod(h, F.lit(95)))


def _strings(ids: DataFrame, length: int, seed: int) -> DataFrame:
    chars = [_random_char(seed, i) for i in range(length)]
    return ids.select(F.col("id"), F.concat(*chars).alias("value"))


def random_strings(
    spark: SparkSession, size: int, length: int = 5, seed: int = 0, partitions: int | None = None
) -> DataFrame:
    """``size`` rows of ``length`` random printable ASCII characters (codes 32-126)."""
    return _strings(spark.range(0, size, 1, partitions), length, seed)


def random_strings_range(
    spark: SparkSession, start: int, end: int, length: int = 5, seed: int = 0, partitions: int | None = None
) -> DataFrame:
    """The same strings over the absolute offset range ``[start, end)``, which can be split freely."""
    return _strings(spark.range(start, end, 1, partitions), length, seed)


def values_source(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A small relation of literal values with a declared schema (lookup lists, test inputs)."""
    return spark.createDataFrame(rows, schema)
