"""Lists that keep the fleet's records in order: silent devices, idle cards, vehicles that changed hands."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import clean_plate, end_date, has_device, ntz, parse_contract_date
from fleetlens.operators import keep_last
from fleetlens.plans.lifecycle import vehicle_lifecycle
from fleetlens.rules import PLATE_TOKENS_SHORT


def _without_spaces(text: str) -> Column:
    """``text`` without spaces; null where nothing is left."""
    return F.nullif(F.replace(F.col(text), F.lit(" ")), F.lit(""))


def silent_devices(registry: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Active vehicles whose device has given no sign since ``days`` days before ``as_of``.

    A sign is the last ignition or the installation, whichever is later, so a
    device fitted lately to a vehicle long idle is not silent.
    """
    fields = ("car_id", "company", "biz_no", "plate", "device_id", "data_server")
    latest = keep_last(registry.select(*fields, "row_no", "in_use", "installed_at", "last_ignition_at"), "car_id")
    fitted = latest.filter((F.col("in_use") == 1) & has_device("device_id"))
    signs = fitted.select(*fields, F.greatest("installed_at", "last_ignition_at").alias("last_sign"))
    silent = F.col("last_sign").isNull() | (F.col("last_sign") < ntz(as_of - dt.timedelta(days=days)))
    return signs.filter(silent).withColumn("days_silent", F.datediff(F.lit(as_of), F.col("last_sign").cast("date")))


def idle_cards(registry: DataFrame, fuel_cards: DataFrame, toll_cards: DataFrame) -> DataFrame:
    """Fuel and toll cards of plates without an active vehicle, with the last vehicle that had the plate.

    Plates are compared without spaces, on the vehicles' side without status
    notes too.  Vehicles are aggregated per plate first, so each card meets
    one row.
    """
    ended = end_date("in_use", "updated_at", "last_ignition_at", parse_contract_date("contract_end_raw"), "removed_at")
    vehicles = keep_last(registry, "car_id").select(
        "car_id", "company", "in_use", ended.alias("ended_at"), clean_plate("plate", PLATE_TOKENS_SHORT).alias("plate_clean")
    )
    per_plate = (
        vehicles.groupBy(_without_spaces("plate_clean").alias("_key"))
        .agg(
            F.coalesce(F.bool_or(F.col("in_use") == 1), F.lit(False)).alias("_active"),
            F.max_by(F.struct("car_id", "company", "ended_at"), "car_id").alias("last"),
        )
        .filter("_key is not null")
    )

    def cards(table: DataFrame, name: str) -> DataFrame:
        return table.select(F.lit(name).alias("card_list"), "row_no", "card_no", "plate", F.col(f"{name}_card").alias("card_kind"))

    issued = cards(fuel_cards, "fuel").unionByName(cards(toll_cards, "toll")).withColumn("_plate", _without_spaces("plate"))
    reason = F.when(F.col("_plate").isNull(), "no plate").when(F.col("last").isNotNull(), "inactive").otherwise("unknown")
    return (
        issued.join(per_plate, F.col("_plate") == F.col("_key"), "left")
        .filter(~F.coalesce("_active", F.lit(False)))
        .select(
            "card_list", "row_no", "card_no", "plate", "card_kind", reason.alias("reason"),
            F.col("last.car_id").alias("last_car_id"), F.col("last.company").alias("last_company"),
            F.col("last.ended_at").alias("ended_at"),
        )
    )


def handovers(registry: DataFrame) -> DataFrame:
    """Vehicles that passed from one customer to another, found as registrations with the same plate.

    Registrations follow each other by vehicle id.  The ledger shows such a
    vehicle as a removal and a new install, or counts it twice while both
    registrations are active.
    """
    cars = vehicle_lifecycle(keep_last(registry, "car_id")).select(
        "car_id", "company", "in_use", "start_month", "end_month", _without_spaces("plate_clean").alias("plate")
    )
    before = F.lag(F.struct("car_id", "company", "in_use", "end_month")).over(Window.partitionBy("plate").orderBy("car_id"))
    pairs = cars.filter("plate is not null").withColumn("before", before)
    moved = F.replace("before.company", F.lit(" ")) != F.replace("company", F.lit(" "))
    twice = (F.col("before.in_use") == 1) & (F.col("in_use") == 1)
    return pairs.filter(moved).select(
        "plate",
        F.col("before.car_id").alias("from_car_id"), F.col("car_id").alias("to_car_id"),
        F.col("before.company").alias("from_company"), F.col("company").alias("to_company"),
        F.col("before.end_month").alias("left_month"), F.col("start_month").alias("joined_month"),
        F.coalesce(twice, F.lit(False)).alias("counted_twice"),
    )
