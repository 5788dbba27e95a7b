"""Reusable DataFrame operators: grouping, records, routing and event-time panes."""

from eventide.operators.aggregates import (
    byte_statistics,
    count_per_element,
    count_per_window,
    distinct_count,
    group_aggregate,
    lift_nested,
    with_distinct_count,
)
from eventide.operators.panes import (
    LATE,
    ON_TIME,
    assign_batches,
    batch_watermarks,
    classify_cells,
    classify_lateness,
    classify_windows,
    fire_panes,
    window_cells,
    with_watermarks,
)
from eventide.operators.records import (
    add_field,
    compose,
    filter_rows,
    flatten_list,
    map_rows,
    process_rows,
    route_by_tag,
    select_fields,
    select_nested_fields,
)

__all__ = [
    "LATE",
    "ON_TIME",
    "add_field",
    "assign_batches",
    "batch_watermarks",
    "byte_statistics",
    "classify_cells",
    "classify_lateness",
    "classify_windows",
    "compose",
    "count_per_element",
    "count_per_window",
    "distinct_count",
    "fire_panes",
    "filter_rows",
    "flatten_list",
    "group_aggregate",
    "lift_nested",
    "map_rows",
    "process_rows",
    "route_by_tag",
    "select_fields",
    "select_nested_fields",
    "with_distinct_count",
    "window_cells",
    "with_watermarks",
]
