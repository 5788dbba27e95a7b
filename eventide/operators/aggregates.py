"""Grouping operators.

All of them are ``groupBy().agg()`` with built-in aggregates, so Spark plans a
partial aggregate before the shuffle and a final one after it: a hot key
(one user holding a tenth of the rows) is combined map-side and reaches the
shuffle as one row per task, never as a group collected in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_per_element(df: DataFrame, col: str, count_col: str = "count") -> DataFrame:
    """Occurrences of each distinct value of ``col`` (exact, case-sensitive; null is a value)."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))


def byte_statistics(bytes_col: str = "num_bytes") -> list[Column]:
    """Page views (rows) and the sum, maximum and minimum of a byte column.

    Rows are counted with ``count(1)`` so a null key still gets its true count;
    the byte aggregates ignore nulls and are null when all values are.
    A long sum that overflows fails the job rather than wrapping.
    """
    b = F.col(bytes_col)
    return [
        F.count(F.lit(1)).alias("pageviews"),
        F.sum(b).alias("total_bytes"),
        F.max(b).alias("max_num_bytes"),
        F.min(b).alias("min_num_bytes"),
    ]


def group_aggregate(df: DataFrame, keys: list[str], aggregates: list[Column], nested: bool = False) -> DataFrame:
    """Named aggregates per key.

    With ``nested`` the result has two struct columns, ``key`` (the grouping
    fields) and ``value`` (the aggregates), as a grouping step yields them
    before fields are lifted with :func:`lift_nested`.
    """
    out = df.groupBy(*keys).agg(*aggregates)
    if not nested:
        return out
    values = [c for c in out.columns if c not in keys]
    return out.select(
        F.struct(*[F.col(k) for k in keys]).alias("key"),
        F.struct(*[F.col(v) for v in values]).alias("value"),
    )


def lift_nested(df: DataFrame) -> DataFrame:
    """Lift ``key.*`` and ``value.*`` to top-level columns under their leaf names."""
    return df.select("key.*", "value.*")


def count_per_window(df: DataFrame, window_col: str, count_col: str = "pageviews") -> DataFrame:
    """One count per window value; windows with no rows produce no row."""
    return df.groupBy(window_col).agg(F.count(F.lit(1)).alias(count_col))


def distinct_count(df: DataFrame, keys: list[str], value_col: str, out_col: str) -> DataFrame:
    """Exact number of distinct non-null ``value_col`` per key, in two aggregation steps.

    The first step de-duplicates ``(keys, value)`` pairs with a partial
    aggregate on each task; the second counts pairs per key.  Neither step
    holds a whole group, so a key with billions of distinct values is spread
    over the cluster by the hash of the pair.
    """
    pairs = df.where(F.col(value_col).isNotNull()).select(*keys, value_col).distinct()
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias(out_col))


def with_distinct_count(
    df: DataFrame, keys: list[str], value_col: str, out_col: str, aggregates: list[Column]
) -> DataFrame:
    """Per key: ``aggregates`` plus the exact distinct count of ``value_col``.

    Spark rewrites ``count(DISTINCT)`` next to other aggregates into an
    expand-and-aggregate plan that shuffles partial results only, never whole
    groups.
    """
    return df.groupBy(*keys).agg(*aggregates, F.count_distinct(F.col(value_col)).alias(out_col))
