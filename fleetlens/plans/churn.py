"""Customer status and churn, computed in one aggregation over the lifecycle.

Per customer, a single ``groupBy`` yields the retired and active counts and
the last retirement month, so no sort, pivot or self-join is needed.
Partial (map-side) aggregation keeps the hot customers (the placeholder
company, a dominant customer) from landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators import sort_report, with_total
from fleetlens.plans.lifecycle import installed_only
from fleetlens.rules import SEGMENT_EXTERNAL


def customer_fleet_status(lifecycle: DataFrame) -> DataFrame:
    """Per customer of the installed lifecycle rows: retired/active counts and last end month.

    Columns: company, segment, retired_rows, retired, active, last_end_month.
    ``retired`` and ``active`` count raw plates (null plates do not count);
    ``last_end_month`` is the largest end month of the retired rows, but
    null when any retired row lacks one.
    """
    in_use, plate, end = F.col("in_use"), F.col("plate"), F.col("end_month")
    retired = in_use == 0
    agg = installed_only(lifecycle).groupBy("company", "segment").agg(
        F.count(F.when(retired, 1)).alias("retired_rows"),
        F.count(F.when(retired, plate)).alias("retired"),
        F.count(F.when(in_use == 1, plate)).alias("active"),
        F.count(F.when(retired, end)).alias("_ended"),
        F.max(F.when(retired, end)).alias("_max_end"),
    )
    last_end = F.when(F.col("_ended") == F.col("retired_rows"), F.col("_max_end"))
    return agg.select(
        "company", "segment", "retired_rows", "retired", "active", last_end.alias("last_end_month")
    )


def customer_status(lifecycle: DataFrame) -> DataFrame:
    """Customers with a retired installed vehicle: retired and active counts."""
    return (
        customer_fleet_status(lifecycle)
        .filter(F.col("retired_rows") > 0)
        .select("company", "segment", "retired", "active")
    )


def last_retirement(lifecycle: DataFrame) -> DataFrame:
    """Last retirement month per customer; null when a retired vehicle has none."""
    return (
        customer_fleet_status(lifecycle)
        .filter(F.col("retired_rows") > 0)
        .select("company", "segment", "last_end_month")
    )


def churned_customers(lifecycle: DataFrame) -> DataFrame:
    """External customers whose installed vehicles with a plate are all retired.

    Ordered by last retirement month (unknown last), then name.
    """
    status = customer_fleet_status(lifecycle)
    churned = status.filter(
        (F.col("retired_rows") > 0) & (F.col("segment") == SEGMENT_EXTERNAL) & (F.col("active") == 0)
    )
    rows = churned.select(
        "company",
        F.col("retired").alias("vehicles"),
        "segment",
        F.col("last_end_month").alias("end_month"),
    )
    return sort_report(rows, ["end_month", "company"])


def churn_per_month(churned: DataFrame) -> DataFrame:
    """Churned customers per last retirement month, with a total (unknown months excluded)."""
    rows = churned.filter(F.col("end_month").isNotNull())
    return with_total(rows, ["end_month"], [F.count(F.lit(1)).alias("customers")])


def customer_overview(lifecycle: DataFrame) -> DataFrame:
    """One row per customer: segment, fleet counts, first start, last retirement, churn."""
    in_use, plate, end = F.col("in_use"), F.col("plate"), F.col("end_month")
    installed = ~F.col("not_installed")
    retired = installed & (in_use == 0)
    agg = lifecycle.groupBy("company", "segment").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.count(F.when(installed & (in_use == 1), plate)).alias("active"),
        F.count(F.when(retired, plate)).alias("retired"),
        F.min("start_month").alias("first_start_month"),
        F.count(F.when(retired, 1)).alias("_retired_rows"),
        F.count(F.when(retired, end)).alias("_ended"),
        F.max(F.when(retired, end)).alias("_max_end"),
    )
    has_retired = F.col("_retired_rows") > 0
    return agg.select(
        "company",
        "segment",
        "vehicles",
        "active",
        "retired",
        "first_start_month",
        F.when(has_retired & (F.col("_ended") == F.col("_retired_rows")), F.col("_max_end")).alias("last_end_month"),
        (has_retired & (F.col("segment") == SEGMENT_EXTERNAL) & (F.col("active") == 0)).alias("churned"),
    )
