"""The traffic reports written as Spark SQL statements over decoded logs.

The statements take the decoded records as a DataFrame argument (``{logs}``),
so the SQL and DataFrame forms share one decoding and one optimised plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.logs import accepted_logs, log_records, with_event_time
from eventide.sinks.tables import write_table_overwrite

# Per user: page views (rows, so the null user keeps its true count) and bytes.
USER_TRAFFIC_SQL = """
SELECT user_id,
       COUNT(*)       AS pageviews,
       SUM(num_bytes) AS total_bytes,
       MAX(num_bytes) AS max_num_bytes,
       MIN(num_bytes) AS min_num_bytes
FROM {logs}
GROUP BY user_id
"""

# Page views per one-minute tumbling window of the typed event-time field.
MINUTE_TRAFFIC_SQL = """
SELECT COUNT(*) AS pageviews, window.start AS minute
FROM {logs}
WHERE event_time IS NOT NULL
GROUP BY window(event_time, '1 minute')
"""


def sql_user_traffic(spark: SparkSession, logs: DataFrame) -> DataFrame:
    """Per-user traffic computed by :data:`USER_TRAFFIC_SQL`."""
    return spark.sql(USER_TRAFFIC_SQL, logs=logs)


def sql_minute_traffic(spark: SparkSession, logs: DataFrame) -> DataFrame:
    """Per-minute page views computed by :data:`MINUTE_TRAFFIC_SQL` after adding a typed event time."""
    return spark.sql(MINUTE_TRAFFIC_SQL, logs=with_event_time(logs))


def run_sql_user_traffic(spark: SparkSession, lines: DataFrame, aggregate_table: str, raw_table: str) -> None:
    """Overwrite the per-user table and a raw table of every accepted record, decoding once.

    The per-user table is computed from the raw table just written.
    """
    write_table_overwrite(log_records(lines, quarantine=True), raw_table)
    write_table_overwrite(sql_user_traffic(spark, spark.table(raw_table)), aggregate_table)


def run_sql_minute_traffic(spark: SparkSession, lines: DataFrame, table: str) -> None:
    """Overwrite the per-minute table from the SQL form."""
    write_table_overwrite(sql_minute_traffic(spark, log_records(lines, quarantine=True)), table)


def sql_user_traffic_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return sql_user_traffic(spark, accepted_logs(spark, folder, "user_id", "num_bytes"))


def sql_minute_traffic_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    out = sql_minute_traffic(spark, accepted_logs(spark, folder, "timestamp"))
    return out.select(F.col("pageviews"), F.col("minute"))
