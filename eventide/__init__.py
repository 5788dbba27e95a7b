"""eventide: batch and streaming event analytics on Spark DataFrames.

The library decodes JSON and CSV records held as text, sets malformed input
aside, aggregates by key and by event-time window, reproduces the panes a
streaming job fires as late data arrives, and writes results to tables and
sharded text files.  Every job is a plain ``DataFrame -> DataFrame`` function
plus a thin writer, so the same code serves batch tables and streams.

Sub-packages:

* ``functions``  column expressions: JSON/CSV decoding, time parsing, tokens, formats
* ``operators``  reusable DataFrame operators: grouping, windows, panes, routing
* ``sources``    readers: tables, text files, message streams, generated strings
* ``sinks``      writers: tables, sharded text, dead letters
* ``plans``      the ready-made jobs over logs, messages, rides, weather and text
* ``streaming``  Structured Streaming versions of the jobs and the pane operator
"""

from eventide.session import checkpoint_root, get_session

__all__ = ["checkpoint_root", "get_session"]
