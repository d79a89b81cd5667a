"""Vehicle history jobs: lifecycle table, churn, ledgers and customer views.

``path`` is a folder holding the fleet tables as Parquet.  The lifecycle table
is a projection of the registry, so reports derive it on the fly; the jobs
that store results (lifecycle table, churn list, ledgers) write under the
session's shared store.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.plans import churn as C
from fleetlens.plans import customers as CU
from fleetlens.plans import ledger as L
from fleetlens.plans import lifecycle as LC
from fleetlens.plans import outlook, upkeep
from fleetlens.plans import weekly as W
from fleetlens.plans.billing import service_days
from fleetlens.functions import customer_segment, parse_contract_date
from fleetlens.rules import PLACEHOLDER_COMPANY, SEGMENT_ALL
from fleetlens.plans.renewals import ending_soon
from fleetlens.rules import INTERNAL_KEYWORDS, TEMPORARY_KEYWORDS, TEMPORARY_NAMES
from fleetlens.session import dataset_store
from fleetlens.sources import tables
from fleetlens.sources.stored import (
    NothingStored,
    read_churned,
    read_ledger,
    write_churned,
    write_ledger,
    write_table,
)

AS_OF = LC.DEFAULT_AS_OF
GAP_WEEK = dt.date(2024, 7, 29)


def _lifecycle(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    return LC.vehicle_lifecycle(tables.fleet_registry(spark, path), as_of)


def _brand_rules(internal: tuple[str, ...], temporary: tuple[str, ...], names: tuple[str, ...]) -> dict[str, tuple[str, ...]]:
    """The segment rules with an operator's own brand names added."""
    return {
        "internal_keywords": (*INTERNAL_KEYWORDS, *internal),
        "temporary_keywords": (*TEMPORARY_KEYWORDS, *temporary),
        "temporary_names": (*TEMPORARY_NAMES, *names),
    }


def own_brand_history(
    spark: SparkSession,
    path: str,
    internal_brands: tuple[str, ...] = ("렌터카",),
    temporary_brands: tuple[str, ...] = ("에너지",),
    temporary_names: tuple[str, ...] = ("태솔물류(주)",),
    store: str | None = None,
) -> DataFrame:
    """Ledgers of all segments, and the stored churn list, with an operator's own brand names in the segment rules."""
    rule = partial(customer_segment, **_brand_rules(internal_brands, temporary_brands, temporary_names))
    lifecycle = LC.vehicle_lifecycle(tables.fleet_registry(spark, path), AS_OF, segment_of=rule)
    out = f"{dataset_store(spark, path, store)}/own-brands"
    write_churned(C.churned_customers(lifecycle), f"{out}/churned")
    write_ledger(L.all_ledgers(lifecycle), f"{out}/ledger")
    return read_ledger(spark, f"{out}/ledger")


def fleet_retention(spark: SparkSession, path: str) -> DataFrame:
    """Vehicles of each segment and start month still in service after every further month."""
    return LC.retention(_lifecycle(spark, path))


def contracts_ending_soon(spark: SparkSession, path: str, as_of: dt.date = AS_OF, days: int = 90) -> DataFrame:
    """Customers whose active vehicles have contracts ending soon, with the account owner."""
    return ending_soon(tables.fleet_registry(spark, path), tables.sales_channels(spark, path), as_of, days)


def contract_dates_parsed(spark: SparkSession, path: str) -> DataFrame:
    """Contract start and end dates parsed from the mixed-format texts, per registry line."""
    reg = tables.fleet_registry(spark, path)
    return reg.select(
        "row_no",
        "contract_start_raw",
        parse_contract_date("contract_start_raw").alias("contract_start"),
        "contract_end_raw",
        parse_contract_date("contract_end_raw").alias("contract_end"),
    )


def vehicle_start_month(spark: SparkSession, path: str) -> DataFrame:
    """Per registry line: whether the vehicle awaits installation, and its start month."""
    return LC.start_months(tables.fleet_registry(spark, path))


def vehicle_end_date(spark: SparkSession, path: str) -> DataFrame:
    """Per registry line: retirement time and month of retired vehicles."""
    return LC.end_dates(tables.fleet_registry(spark, path))


def vehicle_lifecycle(spark: SparkSession, path: str, as_of: dt.date = AS_OF, store: str | None = None) -> DataFrame:
    """Derive the vehicle history table, store it and return it."""
    return write_table(_lifecycle(spark, path, as_of), f"{dataset_store(spark, path, store)}/lifecycle")


def customer_segments(
    spark: SparkSession,
    path: str,
    placeholder: str = PLACEHOLDER_COMPANY,
    internal_brands: tuple[str, ...] = (),
    temporary_brands: tuple[str, ...] = (),
    temporary_names: tuple[str, ...] = (),
) -> DataFrame:
    """Every registry customer name (placeholder applied) with its segment; an operator's own brand names can be added."""
    rules = _brand_rules(internal_brands, temporary_brands, temporary_names)
    return LC.customer_segments(tables.fleet_registry(spark, path), placeholder, **rules)


def not_installed_vehicles(spark: SparkSession, path: str) -> DataFrame:
    """Recent vehicles without a device or API link, left out of history counts."""
    return LC.not_installed_vehicles(_lifecycle(spark, path))


def vehicle_status_split(spark: SparkSession, path: str) -> DataFrame:
    """Installed lines per segment: active, retired and other status."""
    return LC.status_split(_lifecycle(spark, path))


def active_fleet_per_customer(spark: SparkSession, path: str) -> DataFrame:
    """Active installed vehicles per customer by raw plate, with a total."""
    return LC.fleet_per_customer(_lifecycle(spark, path), active=True)


def retired_fleet_per_customer(spark: SparkSession, path: str) -> DataFrame:
    """Retired installed vehicles per customer by raw plate, with a total."""
    return LC.fleet_per_customer(_lifecycle(spark, path), active=False)


def customer_status(spark: SparkSession, path: str) -> DataFrame:
    """Retired and active counts for every customer that retired a vehicle."""
    return C.customer_status(_lifecycle(spark, path))


def last_retirement(spark: SparkSession, path: str) -> DataFrame:
    """Last retirement month per customer; unknown when a retired vehicle has none."""
    return C.last_retirement(_lifecycle(spark, path))


def churned_customers(spark: SparkSession, path: str) -> DataFrame:
    """External customers whose installed vehicles with a plate are all retired."""
    return C.churned_customers(_lifecycle(spark, path))


def _churned_path(spark: SparkSession, path: str, store: str | None) -> str:
    return f"{dataset_store(spark, path, store)}/churned"


def churned_customers_build(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Compute the churned-customer list and replace the stored one."""
    out = _churned_path(spark, path, store)
    write_churned(C.churned_customers(_lifecycle(spark, path)), out)
    return read_churned(spark, out)


def churned_list_reload(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Reload the stored churned-customer list; it is built only when this input has none yet."""
    try:
        return read_churned(spark, _churned_path(spark, path, store))
    except NothingStored:
        return churned_customers_build(spark, path, store)


def churn_per_month(spark: SparkSession, path: str) -> DataFrame:
    """Churned customers per last retirement month, with a total."""
    return C.churn_per_month(C.churned_customers(_lifecycle(spark, path)))


def customer_overview(spark: SparkSession, path: str) -> DataFrame:
    """One row per customer: segment, fleet counts, first start, last retirement, churn."""
    return C.customer_overview(_lifecycle(spark, path))


def installs_per_month(spark: SparkSession, path: str, segment: str = SEGMENT_ALL) -> DataFrame:
    """Vehicles entering service per start month for one segment, with a total."""
    return LC.installs_per_month(_lifecycle(spark, path), segment)


def removals_per_month(spark: SparkSession, path: str, segment: str = SEGMENT_ALL) -> DataFrame:
    """Vehicles leaving service per end month for one segment, with a total."""
    return LC.removals_per_month(_lifecycle(spark, path), segment)


def fleet_ledger(spark: SparkSession, path: str, segment: str = SEGMENT_ALL) -> DataFrame:
    """Monthly ledger of one segment (months with installs), with a total row."""
    return L.fleet_ledger(_lifecycle(spark, path), segment)


def fleet_ledger_all_months(spark: SparkSession, path: str, segment: str = SEGMENT_ALL) -> DataFrame:
    """Monthly ledger of one segment including removal-only months."""
    return L.fleet_ledger(_lifecycle(spark, path), segment, all_months=True)


def _ledger_path(spark: SparkSession, path: str, store: str | None) -> str:
    return f"{dataset_store(spark, path, store)}/ledger"


def fleet_ledger_build(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Compute the ledgers of all four segments and store them by segment."""
    out = _ledger_path(spark, path, store)
    write_ledger(L.all_ledgers(_lifecycle(spark, path)), out)
    return read_ledger(spark, out)


def ledger_trend_slice(
    spark: SparkSession,
    path: str,
    segment: str = SEGMENT_ALL,
    from_year: int = 2019,
    to_year: int = 2021,
    metric: str = "installs",
    store: str | None = None,
) -> DataFrame:
    """Year slice of one stored segment ledger; ledgers are built only when this input has none yet."""
    out = _ledger_path(spark, path, store)
    try:
        ledger = read_ledger(spark, out, segment)
    except NothingStored:
        fleet_ledger_build(spark, path, store)
        ledger = read_ledger(spark, out, segment)
    return L.trend_slice(ledger, from_year, to_year, metric)


def segment_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Per month, whether the three segments add up to the all-customer ledger."""
    return L.segment_reconciliation(L.all_ledgers(_lifecycle(spark, path), all_months=True))


def approx_distinct_plates(spark: SparkSession, path: str) -> DataFrame:
    """Approximate distinct cleaned plates of active installed vehicles per segment."""
    return LC.approx_distinct_plates(_lifecycle(spark, path))


def install_lag_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Approximate median and 90th percentile of creation-to-install days per segment."""
    return LC.install_lag_quantiles(_lifecycle(spark, path))


def customer_identity_groups(spark: SparkSession, path: str) -> DataFrame:
    """Customer name variants linked by business numbers across registry, exports and channels."""
    return CU.identity_groups(
        [
            tables.fleet_registry(spark, path),
            W.ingest_exports(tables.weekly_units(spark, path)),
            tables.sales_channels(spark, path),
        ]
    )


def snapshot_registry_gap(spark: SparkSession, path: str, curr_week: dt.date = GAP_WEEK) -> DataFrame:
    """Reported weekly units against active installed vehicles with a plate, per customer."""
    lines = tables.weekly_units(spark, path).filter(F.col("week_start") == curr_week)
    week = W.week_rows(W.ingest_exports(lines), curr_week)
    return CU.snapshot_registry_gap(week, _lifecycle(spark, path))



def silent_devices(spark: SparkSession, path: str, as_of: dt.date = AS_OF, days: int = 30) -> DataFrame:
    """Active vehicles whose device has given no sign for ``days`` days, for the field service to check."""
    return upkeep.silent_devices(tables.fleet_registry(spark, path), as_of, days)


def idle_cards(spark: SparkSession, path: str) -> DataFrame:
    """Fuel and toll cards still issued for plates without an active vehicle, to be cancelled."""
    return upkeep.idle_cards(
        tables.fleet_registry(spark, path), tables.fuel_card_list(spark, path), tables.toll_card_list(spark, path)
    )


def vehicle_handovers(spark: SparkSession, path: str) -> DataFrame:
    """Vehicles that passed from one customer to another."""
    return upkeep.handovers(tables.fleet_registry(spark, path))


def contract_service_days(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Days that the vehicles of each customer contract were in service, per month."""
    return service_days(tables.fleet_registry(spark, path), as_of)


def channel_match_candidates(spark: SparkSession, path: str) -> DataFrame:
    """Sales channel entries probably meant for weekly customers that the list lacks."""
    return CU.channel_candidates(W.ingest_exports(tables.weekly_units(spark, path)), tables.sales_channels(spark, path))


def fleet_forecast(spark: SparkSession, path: str, origins: tuple[str, ...] = ("202212", "202407")) -> DataFrame:
    """Expected installs, removals and fleet of every segment in the twelve months after each origin.

    The first origin lies in the past, so its forecast can be held against what came.
    """
    return outlook.fleet_forecast(L.all_ledgers(_lifecycle(spark, path), all_months=True), origins)


def churn_risk(spark: SparkSession, path: str, dates: tuple[dt.date, ...] = (dt.date(2023, 8, 1), AS_OF)) -> DataFrame:
    """Risk of every external customer to have no vehicle left in six months, for a past date and for today."""
    return outlook.churn_risk(tables.fleet_registry(spark, path), dates)
