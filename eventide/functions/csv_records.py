"""Decoding headerless CSV lines into typed records, with a reason for rejects.

A line is valid when, after a trailing carriage return is removed, it has
exactly as many comma-separated fields as the schema and every numeric field
reads as a decimal number.  Each field is trimmed of surrounding white space
and then of one pair of enclosing double quotes.  Rejected lines carry a
reason: ``blank`` (empty or white space only), ``field_count`` or ``number``.

All of it is column expressions (``split``, ``btrim``, ``try_cast``),
so decoding runs inside the scan stage with no Python and no parser state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
_BLANKS = " \t\n\x0b\f\r"


def clean_field(field: Column) -> Column:
    """Trim surrounding white space, then one pair of enclosing double quotes."""
    trimmed = F.btrim(field, F.lit(_BLANKS))
    quoted = trimmed.startswith('"') & trimmed.endswith('"') & (F.length(trimmed) > 1)
    return F.when(quoted, F.substring(trimmed, F.lit(2), F.length(trimmed) - 2)).otherwise(trimmed)


def decode_csv_records(
    df: DataFrame,
    text_col: str,
    fields: list[tuple[str, str]],
    keep: list[str] | None = None,
    reason_col: str = "reason",
) -> DataFrame:
    """Typed ``fields`` plus ``reason_col`` (null for a valid line).

    Rows are never dropped; typed fields are null on invalid lines.
    """
    keep = list(df.columns) if keep is None else keep
    body = F.regexp_replace(F.col(text_col), r"\r\z", "")
    staged = df.select(
        *[F.col(c) for c in keep],
        (F.btrim(F.col(text_col), F.lit(_BLANKS)) == "").alias("_blank"),
        F.split(body, ",", -1).alias("_parts"),
    )
    n = len(fields)
    cleaned = {name: clean_field(F.col("_parts")[i]) for i, (name, _) in enumerate(fields)}
    typed = {}
    numbers_ok = F.lit(True)
    for name, kind in fields:
        if kind == "double":
            ok = cleaned[name].rlike(DECIMAL_PATTERN)
            numbers_ok = numbers_ok & ok
            typed[name] = F.when(ok, cleaned[name].try_cast("double"))
        else:
            typed[name] = cleaned[name]
    reason = (
        F.when(F.col("_blank"), F.lit("blank"))
        .when(F.size("_parts") != n, F.lit("field_count"))
        .when(~numbers_ok, F.lit("number"))
    )
    record = F.struct(
        *[F.when(reason.isNull(), typed[name]).cast(kind).alias(name) for name, kind in fields],
        reason.alias(reason_col),
    )
    # One-row generator: filters on the reason stay above it, so the line is
    # split and checked once (see ``decode_json_records``).
    return staged.select(*[F.col(c) for c in keep], F.inline(F.array(record)))
