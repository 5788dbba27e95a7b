"""Decoding JSON text into typed records, with an explicit malformed rule.

A payload is **malformed** when it is

* empty or white space only,
* not a single JSON object (an array, a scalar, ``null``),
* cut short or otherwise unparseable (including an unquoted string value),
* a ``bigint`` field holding a fraction, non-numeric text, or a number outside
  the long range, or a ``double`` field holding non-numeric text.

It is **accepted** with missing or unknown keys, explicit nulls, unquoted
keys, text after the closing brace, and longs written as whole-number
strings, blanks around them included, or with a ``.0`` fraction.

How: Spark's JSON reader parses ``bigint`` fields as decimals and every other
field as *text* (nested values keep their JSON text; a fraction in a text field
may be written in another form, ``1.10`` as ``1.1``) in permissive mode with a
corrupt-record column.  The declared types are then applied with ``try_cast``
so the decision above stays in column expressions that run inside the scan
stage, on executors, with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
MALFORMED = "is_malformed"

_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowUnquotedFieldNames": "true",
}

# Longs are read as decimals: exact over the whole range, whole numbers written with ".0" included.
_LONG_TEXT = "decimal(38,18)"


def _text_schema(fields: list[tuple[str, str]]) -> T.StructType:
    kinds = {"bigint": T.DecimalType(38, 18)}
    return T.StructType(
        [T.StructField(name, kinds.get(kind, T.StringType()), True) for name, kind in fields]
        + [T.StructField(CORRUPT, T.StringType(), True)]
    )


def whole_number(text: Column) -> Column:
    """A long from number text, or null when it is not a whole number in range.

    ``"12"``, ``12``, ``12.0`` and ``1e3`` give a long; ``1.5``, ``"12d"`` and
    ``true`` give null.
    """
    value = text.try_cast(_LONG_TEXT)
    return F.when(value.try_cast("bigint") == value, value.try_cast("bigint"))


def typed_value(text: Column, kind: str) -> Column:
    """Apply a declared type to a field read as text (null when it does not fit)."""
    if kind == "bigint":
        return whole_number(text)
    if kind == "double":
        return text.try_cast("double")
    if kind == "string":
        return text
    raise ValueError(f"unsupported field type {kind!r}")


def parse_json_text(df: DataFrame, text_col: str, fields: list[tuple[str, str]], into: str = "_json") -> DataFrame:
    """Add ``into``: the payload parsed with fields as text or decimals.

    One parse per row.  A payload is parsed again, with all fields as text, only if
    the first parse rejects it, as the parser takes no blanks around a quoted number,
    or if a long came out as 0 and may have been a fraction too small for a decimal.
    """
    text = F.col(text_col)
    parsed = F.from_json(text, _text_schema(fields), _JSON_OPTIONS)
    longs = [name for name, kind in fields if kind == "bigint"]
    if not longs:
        return df.withColumn(into, parsed)
    as_text = F.from_json(text, _text_schema([(name, "string") for name, _ in fields]), _JSON_OPTIONS)

    def with_numbers(record: Column) -> Column:
        values = {name: record[name].try_cast(_LONG_TEXT) if name in longs else record[name] for name, _ in fields}
        good = record.isNotNull() & record[CORRUPT].isNull()
        for name in longs:
            exact = F.coalesce(values[name].cast("double") == record[name].try_cast("double"), F.lit(False))
            good = good & (record[name].isNull() | exact)
        return F.struct(*[v.alias(name) for name, v in values.items()], F.when(~good, text).alias(CORRUPT))

    # A one-element array holds the second parse, so that it runs once for all fields.
    again = F.transform(F.array(as_text), with_numbers)[0]
    first = F.col(into)
    doubtful = F.lit(False)
    for name in longs:
        doubtful = doubtful | (first[name] == 0)
    doubtful = first[CORRUPT].isNotNull() | (F.coalesce(doubtful, F.lit(False)) & text.rlike("[eE]-"))
    return df.withColumn(into, parsed).withColumn(into, F.when(doubtful, again).otherwise(first))


def _typed_sql(ref: str, kind: str) -> str:
    """SQL text of :func:`typed_value` for a field reference."""
    if kind == "bigint":
        return f"CASE WHEN try_cast({ref} AS BIGINT) = {ref} THEN try_cast({ref} AS BIGINT) END"
    if kind == "double":
        return f"try_cast({ref} AS DOUBLE)"
    if kind == "string":
        return ref
    raise ValueError(f"unsupported field type {kind!r}")


def decode_json_records(
    df: DataFrame,
    text_col: str,
    fields: list[tuple[str, str]],
    keep: list[str] | None = None,
    malformed_col: str = MALFORMED,
    columns: list[str] | None = None,
) -> DataFrame:
    """Decode a text column into typed fields plus a boolean malformed flag.

    Returns ``keep`` columns, the declared ``fields`` (null on malformed rows)
    and ``malformed_col``.  Rows are never dropped here; callers route them
    with :func:`accepted` / :func:`rejected` or fail with :func:`fail_on_malformed`.

    ``columns`` names the fields to return, all by default.  Text fields left
    out are not built.  Number fields always are, as they help decide whether a
    record is malformed.
    """
    keep = list(df.columns) if keep is None else keep
    columns = [name for name, _ in fields] if columns is None else columns
    fields = [(name, kind) for name, kind in fields if name in columns or kind != "string"]
    parsed = parse_json_text(df, text_col, fields)
    typed = {name: _typed_sql(f"_json.`{name}`", kind) for name, kind in fields}
    bad = " OR ".join(
        ["_json IS NULL", f"_json.`{CORRUPT}` IS NOT NULL"]
        + [f"(_json.`{name}` IS NOT NULL AND {typed[name]} IS NULL)" for name, kind in fields if kind != "string"]
    )
    members = [
        f"'{name}', CAST(CASE WHEN NOT ({bad}) THEN {typed[name]} END AS {kind.upper()})"
        for name, kind in fields
        if name in columns
    ] + [f"'{malformed_col}', {bad}"]
    # The record leaves through a one-row generator: a later filter on the
    # flag cannot be pushed below it, so the JSON is parsed once per row
    # instead of being copied into every pushed-down predicate.  The whole
    # projection is one SQL expression, analysed once.
    record = f"inline(array(named_struct({', '.join(members)})))"
    return parsed.selectExpr(*[f"`{c}`" for c in keep], record)


def fail_on_malformed(df: DataFrame, text_col: str, malformed_col: str = MALFORMED) -> DataFrame:
    """Make the job fail at the first malformed row (the strict default of the jobs)."""
    return df.withColumn(
        malformed_col,
        F.when(
            F.col(malformed_col),
            F.raise_error(F.concat(F.lit("malformed record: "), F.substring(F.col(text_col), 1, 200))),
        ).otherwise(F.lit(False)),
    )


def accepted(df: DataFrame, malformed_col: str = MALFORMED) -> DataFrame:
    """Rows whose payload decoded, without the flag column."""
    return df.where(~F.col(malformed_col)).drop(malformed_col)


def rejected(df: DataFrame, malformed_col: str = MALFORMED) -> DataFrame:
    """Rows whose payload was malformed, without the flag column."""
    return df.where(F.col(malformed_col)).drop(malformed_col)
