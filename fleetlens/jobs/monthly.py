"""Monthly intake jobs: registry audits and the month's new vehicles.

``path`` is a folder holding the fleet tables as Parquet.  ``start`` is the
first day of the intake month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions import clean_plate
from fleetlens.operators import preview
from fleetlens.plans import intake as I
from fleetlens.plans.lifecycle import typed_registry
from fleetlens.rules import PLATE_TOKENS_FULL, PLATE_TOKENS_SHORT
from fleetlens.session import dataset_store
from fleetlens.sources import tables
from fleetlens.sources.stored import write_table

START = I.DEFAULT_START
INTAKE_STARTS_2024 = tuple(dt.date(2024, m, 1) for m in range(1, 8))


# Columns that tell which vehicles are the month's intake.
_COHORT = ("car_id", "row_no", "created_at", "installed_at")


def _run(
    spark: SparkSession, path: str, start: dt.date, keep: Sequence[str] = (), complete: bool = False
) -> I.MonthlyIntake:
    """The lists of one intake run.

    Jobs that read the flagged vehicles more than once name the columns they
    ``keep``: the vehicles are then flagged once, and only those columns go to
    a reliable checkpoint in the session's shared folder.  With ``complete``,
    the listed vehicles get their other columns from the registry afterwards,
    so that these are not moved with the whole fleet.
    """
    registry = tables.fleet_registry(spark, path).select(*I.INTAKE_COLUMNS)
    latest = I.latest_vehicles(I.link_marks(registry))
    cards = I.card_index(tables.fuel_card_list(spark, path), tables.toll_card_list(spark, path))
    flags = I.flag_fleet(latest, cards, start)
    if keep:
        flags = flags.select(*keep, *I.FLAG_COLUMNS).checkpoint()
    return I.MonthlyIntake(flags, tables.sales_channels(spark, path), start, registry if complete else None)


def registry_ingest(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Typed registry (parsed contract dates, device flag), stored and returned."""
    return write_table(typed_registry(tables.fleet_registry(spark, path)), f"{dataset_store(spark, path, store)}/registry_typed")


def registry_latest(spark: SparkSession, path: str) -> DataFrame:
    """Last row number of every vehicle id."""
    return I.latest_ids(tables.fleet_registry(spark, path))


def registry_duplicate_ids(spark: SparkSession, path: str) -> DataFrame:
    """Rows superseded by a later row of the same vehicle id."""
    return I.duplicate_ids(tables.fleet_registry(spark, path))


def registry_preview(spark: SparkSession, path: str) -> DataFrame:
    """First five registry rows in file order."""
    return preview(tables.fleet_registry(spark, path).select("row_no", "car_id", "company", "plate"))


def _plates(spark: SparkSession, path: str, tokens) -> DataFrame:
    reg = tables.fleet_registry(spark, path)
    return reg.select("row_no", "plate", clean_plate("plate", tokens).alias("plate_clean"))


def plate_clean_short(spark: SparkSession, path: str) -> DataFrame:
    """Plates with one status note removed (monthly token list)."""
    return _plates(spark, path, PLATE_TOKENS_SHORT)


def plate_clean_full(spark: SparkSession, path: str) -> DataFrame:
    """Plates with one status note removed (history token list)."""
    return _plates(spark, path, PLATE_TOKENS_FULL)


def card_list_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Last fuel and toll card of every plate."""
    return I.card_index(tables.fuel_card_list(spark, path), tables.toll_card_list(spark, path))


def vehicle_cards(spark: SparkSession, path: str, start: dt.date = START) -> DataFrame:
    """Latest vehicles with fuel and toll card found by cleaned plate."""
    flags = _run(spark, path, start).flags
    return flags.select("car_id", "row_no", "plate_clean", "fuel_card", "toll_card")


def valid_vehicles(spark: SparkSession, path: str, start: dt.date = START) -> DataFrame:
    """Active vehicles with a device, a maker API link or a qualifying card."""
    return _run(spark, path, start).valid.select("car_id", "row_no")


def vehicles_to_review(spark: SparkSession, path: str, start: dt.date = START) -> DataFrame:
    """Active vehicles without device, API link or card, created before the cutoff."""
    return _run(spark, path, start).to_review.select("car_id", "row_no", "created_at")


def plate_conflicts(spark: SparkSession, path: str, start: dt.date = START) -> DataFrame:
    """Valid vehicles whose cleaned plate clashes and whose raw plate carried a note."""
    return _run(spark, path, start).plate_conflicts.select("car_id", "row_no", "plate", "plate_clean")


def clean_fleet(spark: SparkSession, path: str, start: dt.date = START) -> DataFrame:
    """Valid vehicles without plate conflicts."""
    return _run(spark, path, start).clean.select(
        "car_id", "row_no", "plate_clean", "company", "biz_no", "created_at", "installed_at"
    )


def cohort_anchor(spark: SparkSession, path: str, start: dt.date = START) -> DataFrame:
    """Lowest clean-fleet id created and installed on or after the start date."""
    return _run(spark, path, start).anchor


def intake_cohort(spark: SparkSession, path: str, start: dt.date = START) -> DataFrame:
    """Clean-fleet vehicles at or above the anchor id."""
    return _run(spark, path, start, _COHORT).cohort.select("car_id", "row_no")


def monthly_intake_report(
    spark: SparkSession, path: str, start: dt.date = START, store: str | None = None
) -> DataFrame:
    """Run the monthly intake: store the intake list and its audit lists, return the list."""
    run = _run(spark, path, start, (*_COHORT, "plate", "plate_clean"), complete=True)
    return store_intake(run, f"{dataset_store(spark, path, store)}/intake/{start.isoformat()}")


def store_intake(run: I.MonthlyIntake, out: str) -> DataFrame:
    """Store the intake list and its two audit lists under ``out``; returns the stored intake list."""
    write_table(run.to_review.select("car_id", "row_no", "company", "biz_no", "created_at"), f"{out}/to_review")
    write_table(run.plate_conflicts.select("car_id", "row_no", "plate", "plate_clean"), f"{out}/plate_conflicts")
    return write_table(run.report, f"{out}/report")


def intake_missing_channel(spark: SparkSession, path: str, start: dt.date = START) -> DataFrame:
    """Intake vehicles whose customer has no sales channel on record."""
    return _run(spark, path, start, (*_COHORT, "company", "biz_no")).missing_channel.select("car_id", "company", "biz_no")


def intake_per_channel(spark: SparkSession, path: str, start: dt.date = START) -> DataFrame:
    """Intake vehicles per sales channel, with a total."""
    run = _run(spark, path, start, ("car_id", "created_at", "installed_at", "plate_clean"), complete=True)
    return I.intake_per_channel(run.cohort, run.channels)


def intake_per_customer(spark: SparkSession, path: str, start: dt.date = START) -> DataFrame:
    """Intake vehicles per customer and channel, with one grand total."""
    run = _run(spark, path, start, (*_COHORT, "company", "biz_no", "plate_clean"))
    return I.intake_per_customer(run.cohort, run.channels)


def review_backlog_by_customer(spark: SparkSession, path: str, start: dt.date = START) -> DataFrame:
    """Vehicles awaiting review per customer and business number."""
    return I.review_backlog(_run(spark, path, start).to_review)


def intake_counts_by_start(
    spark: SparkSession, path: str, starts: tuple[dt.date, ...] = INTAKE_STARTS_2024
) -> DataFrame:
    """Anchor id and intake size for each month start (the clean fleet does not depend on it)."""
    return I.intake_counts_by_start(_run(spark, path, starts[0], _COHORT).clean, starts)


def monthly_audit_counts(spark: SparkSession, path: str, start: dt.date = START) -> DataFrame:
    """Headline counts of one intake run, as a single row."""
    run = _run(spark, path, start, (*_COHORT, "biz_no", "plate_clean"))
    return I.audit_counts(tables.fleet_registry(spark, path), run)
