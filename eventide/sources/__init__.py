"""Readers: archived tables, text files, message streams and generated strings."""

from eventide.sources.generated import random_strings, random_strings_range, values_source
from eventide.sources.messages import messages_from_kafka, read_message_stream, read_text_stream
from eventide.sources.tables import read_table
from eventide.sources.text_files import read_text_lines

__all__ = [
    "messages_from_kafka",
    "random_strings",
    "random_strings_range",
    "read_message_stream",
    "read_table",
    "read_text_lines",
    "read_text_stream",
    "values_source",
]
