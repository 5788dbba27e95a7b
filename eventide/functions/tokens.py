"""Whitespace tokenising with the rules of the word count.

A line is cut at every single white-space character of the class
``[ \\t\\n\\x0B\\f\\r]``.  Empty tokens between adjacent separators and after a
leading separator are kept; trailing empty tokens are dropped.  An empty line
gives one empty token, an all-white-space line gives none.  No-break and other
Unicode spaces are ordinary characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters that separate tokens.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def split_whitespace(line: Column) -> Column:
    """Array of tokens of ``line`` (see the module rules)."""
    trimmed = F.regexp_replace(line, WHITESPACE_CLASS + r"+\z", "")
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, WHITESPACE_CLASS, -1))
    )


def code_points(text: Column) -> Column:
    """Length of ``text`` in Unicode code points."""
    return F.char_length(text)


def format_key_count(key: Column, count: Column) -> Column:
    """``key,count`` with no quoting (a null key is written as the empty text)."""
    return F.concat(F.coalesce(key, F.lit("")), F.lit(","), count.cast("string"))
