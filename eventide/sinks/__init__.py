"""Writers: tables, sharded text files and dead letters."""

from eventide.sinks.tables import write_table_append_stream, write_table_overwrite
from eventide.sinks.text import write_dead_letters_stream, write_text_sharded

__all__ = [
    "write_dead_letters_stream",
    "write_table_append_stream",
    "write_table_overwrite",
    "write_text_sharded",
]
