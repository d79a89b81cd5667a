"""Weekly jobs: each reads the tables under ``path`` and returns one report.

``path`` is a folder holding the fleet tables as Parquet (see
:mod:`fleetlens.sources.tables`).  Jobs that store a result write it under
the session's shared store (:func:`fleetlens.session.dataset_store`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.plans import weekly as W
from fleetlens.session import dataset_store
from fleetlens.sources import tables
from fleetlens.sources.stored import write_table

PREV_WEEK = dt.date(2024, 7, 22)
CURR_WEEK = dt.date(2024, 7, 29)


def _ingested(spark: SparkSession, path: str) -> DataFrame:
    return W.ingest_exports(tables.weekly_units(spark, path))


def _history(spark: SparkSession, path: str) -> DataFrame:
    return W.movement_history(tables.weekly_units(spark, path))


def _two_weeks(spark: SparkSession, path: str, prev_week: dt.date, curr_week: dt.date):
    # A file reports one week, so other weeks can go before its edge lines are looked for.
    lines = tables.weekly_units(spark, path).filter(F.col("week_start").isin(prev_week, curr_week))
    ing = W.ingest_exports(lines)
    return W.week_rows(ing, curr_week), W.week_rows(ing, prev_week)


def _adjusted(spark: SparkSession, path: str, prev_week: dt.date, curr_week: dt.date) -> DataFrame:
    curr, prev = _two_weeks(spark, path, prev_week, curr_week)
    return W.append_adjustments(W.compare_weeks(curr, prev), tables.manual_units(spark, path))


def _report(spark: SparkSession, path: str, prev_week: dt.date, curr_week: dt.date) -> DataFrame:
    return W.movement_report(_adjusted(spark, path, prev_week, curr_week), tables.sales_channels(spark, path))


def weekly_export_ingest(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Clean the weekly exports (edge lines dropped, columns bound) and store the table."""
    return write_table(_ingested(spark, path), f"{dataset_store(spark, path, store)}/weekly_clean")


def weekly_compare(
    spark: SparkSession, path: str, prev_week: dt.date = PREV_WEEK, curr_week: dt.date = CURR_WEEK
) -> DataFrame:
    """Previous count, installs and removals for every customer of the current week."""
    curr, prev = _two_weeks(spark, path, prev_week, curr_week)
    return W.compare_weeks(curr, prev)


def weekly_compare_vanished(
    spark: SparkSession, path: str, prev_week: dt.date = PREV_WEEK, curr_week: dt.date = CURR_WEEK
) -> DataFrame:
    """Week comparison that also counts vanished customers as removing all units."""
    curr, prev = _two_weeks(spark, path, prev_week, curr_week)
    return W.compare_weeks_with_vanished(curr, prev)


def weekly_with_adjustments(
    spark: SparkSession, path: str, prev_week: dt.date = PREV_WEEK, curr_week: dt.date = CURR_WEEK
) -> DataFrame:
    """Week comparison plus hand-entered unit counts (no movement)."""
    return _adjusted(spark, path, prev_week, curr_week)


def weekly_grand_total(
    spark: SparkSession, path: str, prev_week: dt.date = PREV_WEEK, curr_week: dt.date = CURR_WEEK
) -> DataFrame:
    """Total current and previous units over the adjusted comparison."""
    return W.grand_total(_adjusted(spark, path, prev_week, curr_week))


def weekly_movement_report(
    spark: SparkSession,
    path: str,
    prev_week: dt.date = PREV_WEEK,
    curr_week: dt.date = CURR_WEEK,
    store: str | None = None,
) -> DataFrame:
    """Weekly report with sales channel, owner and lead source; stored and returned."""
    return write_table(_report(spark, path, prev_week, curr_week), f"{dataset_store(spark, path, store)}/weekly_report")


def weekly_new_customers(
    spark: SparkSession, path: str, prev_week: dt.date = PREV_WEEK, curr_week: dt.date = CURR_WEEK
) -> DataFrame:
    """Customers that installed units this week and had none the week before."""
    return W.new_customers(_report(spark, path, prev_week, curr_week))


def weekly_expanded_customers(
    spark: SparkSession, path: str, prev_week: dt.date = PREV_WEEK, curr_week: dt.date = CURR_WEEK
) -> DataFrame:
    """Existing customers that installed more units this week."""
    return W.expanded_customers(_report(spark, path, prev_week, curr_week))


def weekly_contracted_customers(
    spark: SparkSession, path: str, prev_week: dt.date = PREV_WEEK, curr_week: dt.date = CURR_WEEK
) -> DataFrame:
    """Existing customers whose removals exceeded installs this week."""
    return W.contracted_customers(_report(spark, path, prev_week, curr_week))


def weekly_list_counts(
    spark: SparkSession, path: str, prev_week: dt.date = PREV_WEEK, curr_week: dt.date = CURR_WEEK
) -> DataFrame:
    """Numbers of new, expanded and contracted customers this week."""
    return W.list_counts(_report(spark, path, prev_week, curr_week))


def weekly_channel_movement(
    spark: SparkSession, path: str, prev_week: dt.date = PREV_WEEK, curr_week: dt.date = CURR_WEEK
) -> DataFrame:
    """Units, installs and removals per sales channel, with a grand total."""
    return W.channel_movement(_report(spark, path, prev_week, curr_week))


def weekly_unmatched_customers(
    spark: SparkSession, path: str, prev_week: dt.date = PREV_WEEK, curr_week: dt.date = CURR_WEEK
) -> DataFrame:
    """Report rows whose channel fell back to the default."""
    return W.unmatched_customers(_adjusted(spark, path, prev_week, curr_week), tables.sales_channels(spark, path))


def weekly_movement_history(spark: SparkSession, path: str) -> DataFrame:
    """Week-over-week comparison for every consecutive pair of weeks."""
    return _history(spark, path)


def weekly_list_counts_history(spark: SparkSession, path: str) -> DataFrame:
    """New, expanded and contracted customer counts for every week."""
    return W.list_counts_history(_history(spark, path))


def weekly_channel_trend(spark: SparkSession, path: str) -> DataFrame:
    """Installs and removals per sales channel for every week."""
    return W.channel_trend(_history(spark, path), tables.sales_channels(spark, path))


def weekly_duplicate_customers(spark: SparkSession, path: str) -> DataFrame:
    """Customers listed more than once in one week's exports."""
    return W.duplicate_customers(_ingested(spark, path))


def weekly_units_by_service(spark: SparkSession, path: str) -> DataFrame:
    """Weekly totals of units and of every service column."""
    return W.units_by_service(_ingested(spark, path))


def channel_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Customers listed more than once in the sales channel list."""
    return W.channel_duplicates(tables.sales_channels(spark, path))


def weekly_total_check(spark: SparkSession, path: str) -> DataFrame:
    """Whether each weekly export's total line agrees with its customer lines."""
    return W.total_check(tables.weekly_units(spark, path))
