"""Value conversions and text formats used by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def celsius_to_fahrenheit(c: Column) -> Column:
    """F = C x 1.8 + 32 (4.0 gives 39.2, 7.5 gives 45.5)."""
    return c * F.lit(1.8) + F.lit(32.0)


def json_string(value: Column) -> Column:
    """A string as a JSON string literal (escaped, non-ASCII kept); null as ``null``."""
    one = F.to_json(F.array(value))
    return F.coalesce(F.substring(one, F.lit(2), F.length(one) - 2), F.lit("null"))


def json_number(value: Column) -> Column:
    """A number as JSON number text; null as ``null``."""
    return F.coalesce(value.cast("string"), F.lit("null"))


def format_json_array(*items: tuple[Column, str]) -> Column:
    """Compact JSON array text from ``(column, kind)`` items, kind ``string`` or ``number``.

    For example ``["x",38.3,45.5,0.4]``.
    """
    parts = [json_string(c) if kind == "string" else json_number(c) for c, kind in items]
    return F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))
