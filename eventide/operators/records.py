"""Row-level operators: projection, added fields, flattening, routing, composition."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_fields(df: DataFrame, *names: str) -> DataFrame:
    """Keep the named fields (column pruning reaches the scan)."""
    return df.select(*names)


def select_nested_fields(df: DataFrame, *paths: str) -> DataFrame:
    """Lift dotted paths such as ``key.user_id`` to top-level columns under their leaf names."""
    return df.select(*[F.col(p).alias(p.rsplit(".", 1)[-1]) for p in paths])


def add_field(df: DataFrame, name: str, kind: str, value: Column | None = None) -> DataFrame:
    """Append a typed field, null unless a value expression is given."""
    return df.withColumn(name, (value if value is not None else F.lit(None)).cast(kind))


def flatten_list(df: DataFrame, list_col: str, out_col: str, position_col: str | None = None) -> DataFrame:
    """One row per element of an array column; none for an empty or null array."""
    others = [c for c in df.columns if c != list_col]
    if position_col:
        return df.select(*others, F.posexplode(list_col).alias(position_col, out_col)).withColumn(
            position_col, F.col(position_col).cast("bigint")
        )
    return df.select(*others, F.explode(list_col).alias(out_col))


def route_by_tag(df: DataFrame, tag: Column, tags: list[str], tag_col: str = "_tag") -> dict[str, DataFrame]:
    """Send each row to the output named by ``tag``; one DataFrame per tag.

    The tag is computed once as a column; each output is a filter on it, so
    all outputs share one scan when they are written in one action or the
    input is persisted.
    """
    tagged = df.withColumn(tag_col, tag)
    return {t: tagged.where(F.col(tag_col) == F.lit(t)).drop(tag_col) for t in tags}


def compose(*steps: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame], DataFrame]:
    """A reusable chain of ``DataFrame -> DataFrame`` steps, applied with ``df.transform``."""

    def run(df: DataFrame) -> DataFrame:
        for step in steps:
            df = df.transform(step)
        return df

    return run


def map_rows(df: DataFrame, fn: Callable, return_type: str, inputs: list[str], out_col: str) -> DataFrame:
    """One output value per row from a vectorised Python function (a ``pandas_udf``).

    ``fn`` takes one ``pandas.Series`` per input column and returns a Series
    of ``return_type``.  Rows travel to Python in Arrow batches; prefer a
    column expression whenever one can say the same thing.
    """
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(out_col, udf(*[F.col(c) for c in inputs]))


def process_rows(df: DataFrame, fn: Callable, schema: str) -> DataFrame:
    """Any number of output rows per input row, from a function over pandas batches.

    ``fn`` takes one ``pandas.DataFrame`` batch and returns a DataFrame with
    ``schema``; it is applied with ``mapInPandas`` on each partition, so it
    never sees more than one batch at a time.  A window is just a column.
    """

    def run(batches):
        for pdf in batches:
            yield fn(pdf)

    return df.mapInPandas(run, schema)


def filter_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Keep the rows where ``condition`` holds (pushed down to the scan when it reads raw columns)."""
    return df.where(condition)
