"""Structured Streaming versions of the jobs and the operators they need."""

from eventide.streaming.archive import read_final_panes
from eventide.streaming.jobs import (
    decode_message_stream,
    exact_watermarks,
    latest_rows,
    latest_user_traffic,
    start_early_firing_panes,
    start_late_traffic_revisions,
    start_processing_time_firings,
    start_ride_silence_alerts,
    start_sql_stream_traffic,
    start_stream_distinct_users,
    start_stream_log_ingest,
    start_stream_ride_ingest,
    start_stream_status_traffic,
    start_stream_traffic,
    start_stream_traffic_late,
    start_stream_user_traffic,
    start_stream_weather_daily_statistics,
    start_stream_weather_statistics,
    start_taxi_passengers,
    start_taxi_pickup_panes,
    start_windowed_event_archive,
)
from eventide.streaming.panes import fire_stream_panes, mark_final_panes, merge_salted_panes

__all__ = [
    "decode_message_stream",
    "exact_watermarks",
    "fire_stream_panes",
    "latest_rows",
    "latest_user_traffic",
    "mark_final_panes",
    "merge_salted_panes",
    "read_final_panes",
    "start_early_firing_panes",
    "start_late_traffic_revisions",
    "start_processing_time_firings",
    "start_ride_silence_alerts",
    "start_sql_stream_traffic",
    "start_stream_distinct_users",
    "start_stream_log_ingest",
    "start_stream_ride_ingest",
    "start_stream_status_traffic",
    "start_stream_traffic",
    "start_stream_traffic_late",
    "start_stream_user_traffic",
    "start_stream_weather_daily_statistics",
    "start_stream_weather_statistics",
    "start_taxi_passengers",
    "start_taxi_pickup_panes",
    "start_windowed_event_archive",
]
