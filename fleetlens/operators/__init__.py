"""Reusable DataFrame operators that do not depend on the fleet domain."""

from fleetlens.operators.graph import connected_components
from fleetlens.operators.joins import join_unique
from fleetlens.operators.relational import (
    bind_columns,
    count_present,
    drop_total,
    fill_defaults,
    keep_last,
    preview,
    sort_report,
    superseded_rows,
    trim_edge_rows,
    with_total,
)

__all__ = [
    "bind_columns",
    "connected_components",
    "count_present",
    "drop_total",
    "fill_defaults",
    "join_unique",
    "keep_last",
    "preview",
    "sort_report",
    "superseded_rows",
    "trim_edge_rows",
    "with_total",
]
