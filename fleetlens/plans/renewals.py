"""Contracts that end soon, for the account owners to call about."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import parse_contract_date
from fleetlens.operators import keep_last


def ending_soon(registry: DataFrame, channels: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Customers with active vehicles whose contract ends from ``as_of`` to ``days`` later.

    One row per company, business number and account owner; a vehicle whose
    business number has several owners counts under each, one without any
    under a null owner.
    """
    end = parse_contract_date("contract_end_raw").cast("date")
    due = (
        keep_last(registry, "car_id")
        .filter("in_use = 1")
        .select("company", "biz_no", end.alias("ends"))
        .filter(F.col("ends").between(as_of, as_of + dt.timedelta(days=days)))
    )
    # Vehicles are counted before owners are attached, so a large customer joins as a few rows.
    customers = due.groupBy("company", "biz_no").agg(F.count(F.lit(1)).alias("vehicles"), F.min("ends").alias("first_end"))
    owners = channels.filter("biz_no is not null and owner is not null").select("biz_no", "owner").distinct()
    return customers.join(owners, "biz_no", "left").select("company", "biz_no", "owner", "vehicles", "first_end")
