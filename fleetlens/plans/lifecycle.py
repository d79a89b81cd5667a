"""Vehicle history: one row per registry line with segment, start and end month.

The lifecycle table is a pure projection of the registry (no shuffle): every
registry line, repeated vehicle ids included, becomes one row.  Reports over
it (fleet per customer, churn, ledger) filter to installed rows first:
vehicles registered recently without a device or API link are "not installed"
and excluded from history counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import (
    clean_plate,
    customer_segment,
    default_company,
    end_date,
    has_device,
    month_key,
    not_installed,
    parse_contract_date,
    start_month,
)
from fleetlens.operators import with_total
from fleetlens.rules import LEDGER_SEGMENTS, PLACEHOLDER_COMPANY, PLATE_TOKENS_FULL, SEGMENT_ALL

DEFAULT_AS_OF = dt.date(2024, 8, 1)

LIFECYCLE_COLUMNS = (
    "row_no", "company", "biz_no", "segment", "car_id", "plate_clean", "in_use", "device_id",
    "not_installed", "start_month", "end_month", "created_at", "updated_at", "installed_at",
    "activated_at", "removed_at", "last_ignition_at", "contract_start", "contract_end", "plate", "as_of",
)


def with_contract_dates(registry: DataFrame) -> DataFrame:
    """Add ``contract_start`` and ``contract_end`` parsed from the raw texts."""
    return registry.withColumns(
        {
            "contract_start": parse_contract_date("contract_start_raw"),
            "contract_end": parse_contract_date("contract_end_raw"),
        }
    )


def typed_registry(registry: DataFrame) -> DataFrame:
    """Registry rows with parsed contract dates and a device flag."""
    return with_contract_dates(registry).select(
        "row_no", "source_file", "car_id", "company", "plate", "in_use", "service_type",
        has_device("device_id").alias("has_device"),
        "created_at", "installed_at", "contract_start", "contract_end",
    )


def start_months(registry: DataFrame) -> DataFrame:
    """Per registry row: ``not_installed`` and ``start_month``."""
    flag = not_installed("device_id", "service_type", "created_at")
    return registry.select(
        "row_no",
        flag.alias("not_installed"),
        start_month("created_at", "installed_at", flag).alias("start_month"),
    )


def end_dates(registry: DataFrame) -> DataFrame:
    """Per registry row: retirement time and month (null unless retired)."""
    ended = end_date("in_use", "updated_at", "last_ignition_at", parse_contract_date("contract_end_raw"), "removed_at")
    return registry.select("row_no", ended.alias("ended_at"), month_key(ended).alias("end_month"))


def vehicle_lifecycle(
    registry: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    placeholder: str = PLACEHOLDER_COMPANY,
    plate_tokens: tuple[str, ...] = PLATE_TOKENS_FULL,
    segment_of: Callable[[Column], Column] = customer_segment,
) -> DataFrame:
    """The vehicle history table (see module docstring).

    ``segment_of`` gives a customer name's segment; pass other rules to take
    an operator's own brand names into account.

    ``as_of`` is the extraction date, carried as a label; it filters nothing.
    """
    dated = with_contract_dates(registry)
    company = default_company("company", placeholder)
    flag = not_installed("device_id", "service_type", "created_at")
    ended = end_date("in_use", "updated_at", "last_ignition_at", "contract_end", "removed_at")
    return dated.select(
        "row_no",
        company.alias("company"),
        "biz_no",
        segment_of(company).alias("segment"),
        "car_id",
        clean_plate("plate", plate_tokens).alias("plate_clean"),
        "in_use",
        F.coalesce("device_id", F.lit("0")).alias("device_id"),
        flag.alias("not_installed"),
        start_month("created_at", "installed_at", flag).alias("start_month"),
        month_key(ended).alias("end_month"),
        "created_at", "updated_at", "installed_at", "activated_at", "removed_at", "last_ignition_at",
        "contract_start", "contract_end", "plate",
        F.lit(as_of).alias("as_of"),
    )


def installed_only(lifecycle: DataFrame) -> DataFrame:
    """Drop vehicles not installed yet; an unknown start month stays."""
    return lifecycle.filter(~F.col("not_installed"))


def by_status(lifecycle: DataFrame, active: bool) -> DataFrame:
    """Active (``in_use = 1``) or retired (``in_use = 0``) rows; other values are in neither."""
    return lifecycle.filter(F.col("in_use") == F.lit(1 if active else 0))


def by_segment(lifecycle: DataFrame, segment: str = SEGMENT_ALL) -> DataFrame:
    """Rows of one customer segment; ``all`` keeps every row."""
    if segment not in LEDGER_SEGMENTS:
        raise ValueError(f"segment must be one of {LEDGER_SEGMENTS}, got {segment!r}")
    return lifecycle if segment == SEGMENT_ALL else lifecycle.filter(F.col("segment") == segment)


def customer_segments(registry: DataFrame, placeholder: str = PLACEHOLDER_COMPANY, **rules) -> DataFrame:
    """Every distinct registry customer name (placeholder applied) with its segment."""
    names = registry.select(default_company("company", placeholder).alias("company")).distinct()
    return names.select("company", customer_segment("company", **rules).alias("segment"))


def not_installed_vehicles(lifecycle: DataFrame) -> DataFrame:
    """Lifecycle rows of vehicles not installed yet."""
    return lifecycle.filter(F.col("not_installed")).select("row_no", "car_id", "company", "created_at")


def status_split(lifecycle: DataFrame) -> DataFrame:
    """Installed rows per segment: active, retired and any other status."""
    in_use = F.col("in_use")
    return installed_only(lifecycle).groupBy("segment").agg(
        F.count(F.when(in_use == 1, 1)).alias("active"),
        F.count(F.when(in_use == 0, 1)).alias("retired"),
        F.count(F.when(in_use.isNull() | ~in_use.isin(0, 1), 1)).alias("other"),
    )


def fleet_per_customer(lifecycle: DataFrame, active: bool) -> DataFrame:
    """Installed active (or retired) vehicles per customer by raw plate, with a total."""
    rows = by_status(installed_only(lifecycle), active)
    return with_total(rows, ["company"], [F.count("plate").alias("vehicles")])


def installs_per_month(lifecycle: DataFrame, segment: str = SEGMENT_ALL) -> DataFrame:
    """Vehicles entering service per start month (retired ones included), with a total."""
    rows = by_segment(installed_only(lifecycle), segment).filter(F.col("start_month").isNotNull())
    return with_total(rows, ["start_month"], [F.count("in_use").alias("installs")])


def removals_per_month(lifecycle: DataFrame, segment: str = SEGMENT_ALL) -> DataFrame:
    """Vehicles leaving service per end month, with a total."""
    rows = by_segment(installed_only(lifecycle), segment).filter(F.col("end_month").isNotNull())
    return with_total(rows, ["end_month"], [F.count("in_use").alias("removals")])


def approx_distinct_plates(lifecycle: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct cleaned plates of active installed vehicles per segment.

    HyperLogLog++ sketches merge across partitions, so the count needs no
    shuffle of plates; ``rsd`` is the relative standard deviation.
    """
    rows = by_status(installed_only(lifecycle), active=True)
    return rows.groupBy("segment").agg(
        F.approx_count_distinct("plate_clean", rsd=rsd).cast("double").alias("distinct_plates")
    )


def install_lag_quantiles(lifecycle: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days from creation to install per segment.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    rank error is about ``1 / accuracy`` of the group's rows.
    """
    lag = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("installed_at")) / F.lit(86_400_000_000.0)
    rows = lifecycle.filter(F.col("created_at").isNotNull() & F.col("installed_at").isNotNull())
    q = F.percentile_approx(lag, [0.5, 0.9], accuracy)
    return rows.groupBy("segment").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "segment",
        "rows",
        F.col("_q")[0].alias("p50_lag_days"),
        F.col("_q")[1].alias("p90_lag_days"),
    )


def retention(lifecycle: DataFrame, until: str = "202408") -> DataFrame:
    """Vehicles of each segment and start month still in service after every further month.

    A cohort has one row per whole month from its start to ``until``, also
    where nothing was retired.  Retired vehicles count until the month before
    their end month; rows without the months or status this needs are left out.
    """
    def months(c: str | Column) -> Column:
        return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 5, 2).cast("int")

    known = installed_only(lifecycle).filter(
        F.col("start_month").isNotNull() & ((F.col("in_use") == 1) | ((F.col("in_use") == 0) & F.col("end_month").isNotNull()))
    )
    stay = F.when(F.col("in_use") == 0, F.greatest(months("end_month") - months("start_month"), F.lit(0)))
    counts = known.groupBy("segment", "start_month", stay.alias("age")).agg(F.count(F.lit(1)).alias("gone"))
    cohorts = counts.groupBy("segment", "start_month").agg(F.sum("gone").alias("vehicles"))
    span = months(F.lit(until)) - months("start_month")
    ages = cohorts.filter(span >= 0).withColumn("age", F.explode(F.sequence(F.lit(0), span)))
    so_far = Window.partitionBy("segment", "start_month").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    in_service = F.col("vehicles") - F.sum(F.coalesce("gone", F.lit(0))).over(so_far)
    return ages.join(counts, ["segment", "start_month", "age"], "left").select(
        "segment", "start_month", "age", "vehicles", in_service.alias("in_service")
    ).withColumn("retention", F.col("in_service") / F.col("vehicles"))
