"""Monthly fleet ledger: installs, removals, net change and running fleet size.

The ledger is built in one pass: every installed lifecycle row becomes an
install event in its start month and a removal event in its end month, the
events are aggregated per (segment, month) with map-side combining, and one
aggregate over that small result gives all months and totals.  The running sum is
a window over months (a few hundred rows per segment), never over vehicles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import net_change
from fleetlens.operators import drop_total
from fleetlens.plans.lifecycle import installed_only
from fleetlens.rules import LEDGER_SEGMENTS, SEGMENT_ALL

LEDGER_COLUMNS = ("segment", "month", "installs", "removals", "net", "cumulative", "is_total")
METRICS = ("installs", "removals", "net")


def monthly_flows(lifecycle: DataFrame) -> DataFrame:
    """Per (segment, month): install rows, installs and removals of installed vehicles.

    ``install_rows`` counts rows starting that month even when their status is
    unknown (they count 0 installs but still make the month a ledger month).
    """
    counted = F.when(F.col("in_use").isNotNull(), 1).otherwise(0)
    events = F.array(
        F.struct(
            F.col("start_month").alias("month"),
            F.lit(1).alias("install_rows"),
            counted.alias("installs"),
            F.lit(0).alias("removals"),
        ),
        F.struct(
            F.col("end_month").alias("month"),
            F.lit(0).alias("install_rows"),
            F.lit(0).alias("installs"),
            counted.alias("removals"),
        ),
    )
    exploded = (
        installed_only(lifecycle)
        .select("segment", F.explode(events).alias("e"))
        .select("segment", "e.*")
        .filter(F.col("month").isNotNull())
    )
    return exploded.groupBy("segment", "month").agg(
        F.sum("install_rows").cast("long").alias("install_rows"),
        F.sum("installs").cast("long").alias("installs"),
        F.sum("removals").cast("long").alias("removals"),
    )


def ledger_from_flows(flows: DataFrame, segments: Sequence[str], all_months: bool = False) -> DataFrame:
    """Ledger rows plus one total row per segment.

    Months are those with an install row; with ``all_months`` months with
    only removals are kept too.  The total row counts every install and
    removal (removal-only months included) and has no running size; a segment
    without any rows has one too.

    One aggregate with grouping sets gives the months and totals of every
    segment and of all customers, so the flows are computed once.
    """
    for s in segments:
        if s not in LEDGER_SEGMENTS:
            raise ValueError(f"segment must be one of {LEDGER_SEGMENTS}, got {s!r}")
    columns = ("install_rows", "installs", "removals")
    named = [s for s in segments if s != SEGMENT_ALL]
    if SEGMENT_ALL not in segments:
        flows = flows.filter(F.col("segment").isin(*named))
    # A row without a month for every segment asked for, which only counts in its total.
    asked = flows.sparkSession.createDataFrame(
        [(s, None, 0, 0, 0) for s in segments], f"segment string, month string, {' long, '.join(columns)} long"
    )
    sets = [["segment", "month"], ["segment"]] if named else []
    sets += [["month"], []] if SEGMENT_ALL in segments else []
    groups = (
        flows.select("segment", "month", *columns)
        .unionByName(asked)
        .groupingSets(sets, "segment", "month")
        .agg(
            *[F.sum(c).cast("long").alias(c) for c in columns],
            (F.grouping("month") == 1).alias("is_total"),
            (F.grouping("segment") == 1).alias("_everyone"),
        )
        .withColumn("segment", F.when(F.col("_everyone"), SEGMENT_ALL).otherwise(F.col("segment")))
    )
    wanted = F.col("month").isNotNull() if all_months else F.col("month").isNotNull() & (F.col("install_rows") > 0)
    own_rows = F.col("_everyone") | F.col("segment").isin(*named)
    running = Window.partitionBy("segment", "is_total").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    net = net_change("installs", "removals")
    return groups.filter(own_rows & (F.col("is_total") | wanted)).select(
        "segment", "month", "installs", "removals", net.alias("net"),
        F.when(~F.col("is_total"), F.sum(net).over(running)).cast("long").alias("cumulative"),
        "is_total",
    )


def fleet_ledger(lifecycle: DataFrame, segment: str = SEGMENT_ALL, all_months: bool = False) -> DataFrame:
    """Monthly ledger of one segment (``all`` for every customer)."""
    return ledger_from_flows(monthly_flows(lifecycle), [segment], all_months)


def all_ledgers(lifecycle: DataFrame, all_months: bool = False) -> DataFrame:
    """Ledgers of ``all`` and the three segments, from a single aggregation."""
    return ledger_from_flows(monthly_flows(lifecycle), list(LEDGER_SEGMENTS), all_months)


def trend_slice(ledger: DataFrame, from_year: int, to_year: int, metric: str = "installs") -> DataFrame:
    """Ledger months of a year range with one metric and the stored running size.

    Years are chosen by the month text, not by row position, and the running
    size is kept as stored (not restarted at ``from_year``).
    """
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, got {metric!r}")
    year = F.substring("month", 1, 4).cast("int")
    return drop_total(ledger).filter(year.between(from_year, to_year)).select(
        "month", F.col(metric).alias("value"), "cumulative"
    )


def segment_reconciliation(ledgers: DataFrame) -> DataFrame:
    """Per month of the all-customer ledger: does the sum of the segments match it?"""
    rows = ledgers.filter(~F.col("is_total"))
    is_all = F.col("segment") == SEGMENT_ALL
    per_month = rows.groupBy("month").agg(
        F.count(F.when(is_all, 1)).alias("_in_all"),
        F.sum(F.when(is_all, F.col("installs"))).cast("long").alias("installs_all"),
        F.coalesce(F.sum(F.when(~is_all, F.col("installs"))), F.lit(0)).cast("long").alias("installs_parts"),
        F.sum(F.when(is_all, F.col("removals"))).cast("long").alias("removals_all"),
        F.coalesce(F.sum(F.when(~is_all, F.col("removals"))), F.lit(0)).cast("long").alias("removals_parts"),
    )
    return per_month.filter(F.col("_in_all") > 0).select(
        "month", "installs_all", "installs_parts", "removals_all", "removals_parts",
        ((F.col("installs_all") == F.col("installs_parts")) & (F.col("removals_all") == F.col("removals_parts"))).alias(
            "consistent"
        ),
    )
