"""Column functions: each takes Columns (or names) and returns a Column.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none evaluates Python per row.
"""

from fleetlens.functions.dates import grace_cutoff, month_key, ntz, parse_contract_date
from fleetlens.functions.fleet import (
    end_date,
    has_device,
    net_change,
    not_installed,
    split_delta,
    start_month,
    start_time,
)
from fleetlens.functions.plates import clean_plate
from fleetlens.functions.segments import customer_segment, default_company

__all__ = [
    "clean_plate",
    "customer_segment",
    "default_company",
    "end_date",
    "grace_cutoff",
    "has_device",
    "month_key",
    "net_change",
    "not_installed",
    "ntz",
    "parse_contract_date",
    "split_delta",
    "start_month",
    "start_time",
]
