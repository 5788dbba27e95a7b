"""Column expressions: decoding, time parsing, tokens and text formats."""

from eventide.functions.csv_records import clean_field, decode_csv_records
from eventide.functions.formats import celsius_to_fahrenheit, format_json_array, json_number, json_string
from eventide.functions.json_records import (
    MALFORMED,
    accepted,
    decode_json_records,
    fail_on_malformed,
    rejected,
    whole_number,
)
from eventide.functions.times import (
    add_processing_time,
    add_seconds,
    iso_millis_text,
    parse_attribute_time,
    parse_epoch_millis,
    parse_iso_timestamp,
    to_millis,
    window_end,
    window_start,
)
from eventide.functions.tokens import code_points, format_key_count, split_whitespace

__all__ = [
    "MALFORMED",
    "accepted",
    "add_processing_time",
    "add_seconds",
    "celsius_to_fahrenheit",
    "clean_field",
    "code_points",
    "decode_csv_records",
    "decode_json_records",
    "fail_on_malformed",
    "format_json_array",
    "format_key_count",
    "iso_millis_text",
    "json_number",
    "json_string",
    "parse_attribute_time",
    "parse_epoch_millis",
    "parse_iso_timestamp",
    "rejected",
    "split_whitespace",
    "to_millis",
    "whole_number",
    "window_end",
    "window_start",
]
