"""Weather statistics from headerless CSV lines of daily station readings.

Lines decode by :mod:`eventide.functions.csv_records` into
``loc_id, lat, lng, date, low_temp, high_temp, precip``; invalid lines are
skipped by the reports and kept, with a reason, by :func:`weather_bad_lines`.
Stations are compared exactly (case-sensitive); repeated lines count again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.csv_records import decode_csv_records
from eventide.functions.formats import celsius_to_fahrenheit, format_json_array
from eventide.operators.aggregates import with_distinct_count
from eventide.schemas import WEATHER_FIELDS
from eventide.sinks.tables import write_table_overwrite
from eventide.sinks.text import write_text_sharded
from eventide.sources.tables import read_table

WEATHER_COLUMNS = [name for name, _ in WEATHER_FIELDS]
US_DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{2})\z"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def decode_weather_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed fields and ``reason`` (null when valid)."""
    return decode_csv_records(lines, "line", WEATHER_FIELDS, keep=["line_id", "line"])


def weather_records(lines: DataFrame) -> DataFrame:
    """Valid lines as typed seven-field records with their ``line_id``."""
    return decode_weather_lines(lines).where(F.col("reason").isNull()).select("line_id", *WEATHER_COLUMNS)


def weather_bad_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not decode, unchanged, with the reason."""
    bad = decode_weather_lines(lines).where(F.col("reason").isNotNull())
    return bad.select("line_id", F.col("line").alias("raw"), "reason")


def to_fahrenheit(records: DataFrame) -> DataFrame:
    """Low and high temperatures converted to Fahrenheit; other fields unchanged."""
    return records.withColumn("low_temp", celsius_to_fahrenheit(F.col("low_temp"))).withColumn(
        "high_temp", celsius_to_fahrenheit(F.col("high_temp"))
    )


def location_statistics(records: DataFrame, low: str = "low", high: str = "high") -> DataFrame:
    """Per station: lowest low, highest high, total precipitation and the JSON array of the four."""
    stats = records.groupBy("loc_id").agg(
        F.min("low_temp").alias(low), F.max("high_temp").alias(high), F.sum("precip").alias("precip")
    )
    return stats.withColumn(
        "json",
        format_json_array(
            (F.col("loc_id"), "string"), (F.col(low), "number"), (F.col(high), "number"), (F.col("precip"), "number")
        ),
    )


def weather_statistics(lines: DataFrame) -> DataFrame:
    """Per station in Fahrenheit: ``low_f``, ``high_f``, ``precip`` and the ``json`` array."""
    return location_statistics(to_fahrenheit(weather_records(lines)), "low_f", "high_f")


def weather_location_statistics(lines: DataFrame) -> DataFrame:
    """Per station in Celsius: ``low``, ``high``, ``precip`` and the ``json`` array."""
    return location_statistics(weather_records(lines), "low", "high")


def exact_sum(amount: str) -> Column:
    """A sum of decimals written as doubles that is the same for any order of the rows."""
    return F.sum(F.col(amount).try_cast("decimal(28,10)"))


def daily_statistics(records: DataFrame) -> DataFrame:
    """Per station and date text, of Fahrenheit records: extremes, precipitation and reading count."""
    return records.groupBy("loc_id", "date").agg(
        F.min("low_temp").alias("low_f"),
        F.max("high_temp").alias("high_f"),
        exact_sum("precip").cast("double").alias("precip"),
        F.count(F.lit(1)).alias("readings"),
    )


def weather_daily_statistics(lines: DataFrame) -> DataFrame:
    """Per station and date text: Fahrenheit extremes, precipitation and reading count."""
    return daily_statistics(to_fahrenheit(weather_records(lines)))


def weather_precip_per_date(lines: DataFrame) -> DataFrame:
    """Per date text: total precipitation, distinct stations and readings."""
    aggs = [F.sum("precip").alias("precip"), F.count(F.lit(1)).alias("readings")]
    out = with_distinct_count(weather_records(lines), ["date"], "loc_id", "stations", aggs)
    return out.select("date", "precip", "stations", "readings")


def calendar_day(text: Column) -> Column:
    """A date written as month/day/two-digit year of this century or as YYYY-MM-DD; null for anything else."""
    parts = [F.regexp_extract(text, US_DATE_PATTERN, i) for i in (1, 2, 3)]
    american = F.concat(F.lit("20"), parts[2], F.lit("-"), F.lpad(parts[0], 2, "0"), F.lit("-"), F.lpad(parts[1], 2, "0"))
    iso = F.when(text.rlike(ISO_DATE_PATTERN), text).when(text.rlike(US_DATE_PATTERN), american)
    return iso.try_cast("date")


def weather_rain_week(lines: DataFrame) -> DataFrame:
    """Per station and calendar day: precipitation of the day and of the seven days ending with it.

    ``days_reported`` counts those of the seven days that have a reading.  Both ways to
    write a date mean the same day; readings without an existing date are left out.
    """
    dated = weather_records(lines).withColumn("day", calendar_day(F.col("date"))).where(F.col("day").isNotNull())
    days = dated.groupBy("loc_id", "day").agg(exact_sum("precip").alias("precip"))
    week = Window.partitionBy("loc_id").orderBy(F.unix_date("day")).rangeBetween(-6, Window.currentRow)
    return days.select(
        "loc_id",
        "day",
        F.col("precip").cast("double").alias("precip"),
        F.sum("precip").over(week).cast("double").alias("week_precip"),
        F.count(F.lit(1)).over(week).alias("days_reported"),
    )


def weather_statistics_lines(lines: DataFrame) -> DataFrame:
    """The JSON arrays of :func:`weather_statistics` as text lines."""
    return weather_statistics(lines).select(F.col("json").alias("line"))


def run_weather_statistics_export(lines: DataFrame, path: str, shards: int = 1, mode: str = "errorifexists") -> None:
    """Write the per-station JSON arrays into at most ``shards`` text files."""
    write_text_sharded(weather_statistics_lines(lines), path, shards, col="line", mode=mode)


def weather_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_lines").select("line_id", "line")


def weather_records_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return weather_records(weather_lines(spark, folder))


def weather_fahrenheit_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return to_fahrenheit(weather_records(weather_lines(spark, folder)))


def weather_bad_lines_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return weather_bad_lines(weather_lines(spark, folder))


def weather_statistics_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return weather_statistics(weather_lines(spark, folder))


def weather_location_statistics_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return weather_location_statistics(weather_lines(spark, folder))


def weather_daily_statistics_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return weather_daily_statistics(weather_lines(spark, folder))


def weather_precip_per_date_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return weather_precip_per_date(weather_lines(spark, folder))


def weather_rain_week_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return weather_rain_week(weather_lines(spark, folder))


def weather_statistics_export_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return weather_statistics_lines(weather_lines(spark, folder))


def run_weather_quarantine(lines: DataFrame, table: str) -> None:
    """Write the lines that do not decode, with their reason, to their own table."""
    write_table_overwrite(weather_bad_lines(lines), table)
