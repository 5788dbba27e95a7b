"""Word count and token reports over free text.

Tokens follow :func:`eventide.functions.tokens.split_whitespace`: cut at each
single ASCII white-space character, trailing empty tokens dropped, compared
exactly (case, punctuation and Unicode form matter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.tokens import code_points, format_key_count, split_whitespace
from eventide.operators.aggregates import count_per_element
from eventide.sinks.text import write_text_sharded
from eventide.sources.generated import random_strings
from eventide.sources.tables import read_table


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """``line_id`` and its ``tokens`` array, order kept."""
    return lines.select("line_id", split_whitespace(F.col("line")).alias("tokens"))


def token_rows(lines: DataFrame) -> DataFrame:
    """One row per token occurrence: ``line_id``, 0-based ``pos`` and ``token``."""
    tokens = tokenize_lines(lines)
    return tokens.select("line_id", F.posexplode("tokens").alias("pos", "token")).select(
        "line_id", F.col("pos").cast("bigint").alias("pos"), "token"
    )


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of every token, with its ``word,count`` line."""
    words = lines.select(F.explode(split_whitespace(F.col("line"))).alias("word"))
    counts = count_per_element(words, "word")
    return counts.select("word", "count", format_key_count(F.col("word"), F.col("count")).alias("line"))


def word_count_lines(lines: DataFrame) -> DataFrame:
    """Only the ``word,count`` lines of :func:`word_count`."""
    return word_count(lines).select("line")


def line_token_counts(lines: DataFrame) -> DataFrame:
    """Per line: tokens, empty tokens and characters (code points)."""
    tokens = split_whitespace(F.col("line"))
    return lines.select(
        "line_id",
        F.size(tokens).cast("bigint").alias("tokens"),
        F.size(F.filter(tokens, lambda t: t == F.lit(""))).cast("bigint").alias("empty_tokens"),
        code_points(F.col("line")).cast("bigint").alias("chars"),
    )


def token_length_counts(lines: DataFrame) -> DataFrame:
    """Per token length (code points): occurrences and distinct tokens."""
    toks = lines.select(F.explode(split_whitespace(F.col("line"))).alias("token"))
    per_token = toks.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    per_token = per_token.withColumn("length", code_points(F.col("token")).cast("bigint"))
    return per_token.groupBy("length").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("distinct_tokens")
    )


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens: count descending, then token ascending (code points).

    ``orderBy().limit(k)`` plans as a per-task top-k followed by one merge of
    at most ``k`` rows per task, so the full vocabulary is never sorted in one
    place.  Binary collation orders UTF-8 bytes, which is code-point order.
    """
    counts = word_count(lines).select("word", "count")
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(int(k))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc())))
    return ranked.select(F.col("rank").cast("bigint").alias("rank"), "word", "count")


def length_band(length: Column) -> Column:
    """Band of a token length: ``1-3``, ``4-7`` or ``8+`` (the empty token has none)."""
    return F.when(length >= 8, "8+").when(length >= 4, "4-7").when(length >= 1, "1-3")


def distinct_words(lines: DataFrame) -> DataFrame:
    """Vocabulary size overall (``all``) and per token-length band, with occurrences.

    Each token is first reduced to one row with its count (a partial
    aggregate), so the per-band counts are exact and no band is ever held
    in one place.
    """
    toks = lines.select(F.explode(split_whitespace(F.col("line"))).alias("token"))
    per_token = toks.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    per_token = per_token.withColumn("band", length_band(code_points(F.col("token"))))
    bands = per_token.where(F.col("band").isNotNull()).groupBy("band").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("distinct_words")
    )
    overall = per_token.agg(F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("distinct_words"))
    return overall.select(F.lit("all").alias("band"), "occurrences", "distinct_words").unionByName(bands)


def run_word_count(lines: DataFrame, path: str, shards: int = 1, mode: str = "errorifexists") -> None:
    """Write the ``word,count`` lines into at most ``shards`` text files."""
    write_text_sharded(word_count_lines(lines), path, shards, col="line", mode=mode)


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines").select("line_id", "line")


def word_count_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return word_count(text_lines(spark, folder))


def word_count_export_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return word_count_lines(text_lines(spark, folder))


def tokenize_lines_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return tokenize_lines(text_lines(spark, folder))


def token_rows_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return token_rows(text_lines(spark, folder))


def line_token_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return line_token_counts(text_lines(spark, folder))


def token_length_counts_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return token_length_counts(text_lines(spark, folder))


def top_words_from_tables(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return top_words(text_lines(spark, folder), k)


def distinct_words_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_words(text_lines(spark, folder))


def generate_text_dataset(
    spark: SparkSession, path: str, size: int = 100, shards: int = 1, seed: int = 0, mode: str = "errorifexists"
) -> None:
    """Write ``size`` random five-character strings, one per line, into at most ``shards`` files."""
    strings = random_strings(spark, size, 5, seed)
    write_text_sharded(strings.select("value"), path, shards, col="value", mode=mode)
