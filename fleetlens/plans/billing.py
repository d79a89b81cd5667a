"""Service days per customer contract and month, the basis for invoices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import end_date, month_key, not_installed, parse_contract_date, start_time
from fleetlens.operators import keep_last


def service_days(registry: DataFrame, as_of: dt.date) -> DataFrame:
    """Vehicles and their days in service per ``company``, ``contract_no`` and month, up to ``as_of``.

    A vehicle is in service from its start up to, but not including, its end
    (``as_of`` while active).  Vehicles not installed yet, of unknown status
    or without a start or end are left out.  Only the months in which vehicles
    of a contract enter or leave service are grouped; the months between them
    are listed last, from the vehicles still in service.
    """
    ended = end_date("in_use", "updated_at", "last_ignition_at", parse_contract_date("contract_end_raw"), "removed_at")
    first = start_time("created_at", "installed_at").cast("date")
    last = F.when(F.col("in_use") == 1, F.lit(as_of)).when(F.col("in_use") == 0, F.when(ended.isNotNull(), F.least(ended.cast("date"), F.lit(as_of))))
    served = ~not_installed("device_id", "service_type", "created_at") & (first < last)
    # Each row tells alone when its vehicle served, so no other column moves to find the last row of a vehicle.
    stays = registry.select("car_id", "row_no", "company", "contract_no", first.alias("first"), F.when(served, last).alias("end"))
    spans = keep_last(stays, "car_id").filter(F.col("end").isNotNull())
    until = F.lit(as_of - dt.timedelta(days=1))
    final_day = F.date_sub("end", 1)

    def month_end(day: str | Column) -> Column:
        return F.least(F.last_day(day), until)

    # idle: days of the month before the start, or from the end on
    entry = F.struct(
        F.trunc("first", "month").alias("month"), F.lit(1).alias("entered"), F.lit(0).alias("left"), (F.dayofmonth("first") - 1).alias("idle")
    )
    leaving = F.struct(
        F.trunc(final_day, "month").alias("month"), F.lit(0).alias("entered"), F.lit(1).alias("left"), F.datediff(month_end(final_day), final_day).alias("idle")
    )
    # Vehicles in service up to as_of leave in no month.
    changes = (
        spans.select("company", "contract_no", F.inline(F.array_compact(F.array(entry, F.when(F.col("end") < F.lit(as_of), leaving)))))
        .groupBy("company", "contract_no", "month")
        .agg(*[F.sum(c).alias(c) for c in ("entered", "left", "idle")])
    )
    contract = Window.partitionBy("company", "contract_no").orderBy("month")
    staying = changes.withColumns(
        {"stay": F.sum(F.col("entered") - F.col("left")).over(contract), "next": F.lead("month").over(contract)}
    )
    last_month = F.coalesce(F.add_months("next", -1), F.trunc(until, "month"))
    months = F.when(F.col("stay") > 0, F.sequence("month", last_month, F.expr("interval 1 month"))).otherwise(F.array("month"))
    listed = staying.withColumn("listed", F.explode(months))
    changed = F.col("listed") == F.col("month")
    vehicles = F.col("stay") + F.when(changed, F.col("left")).otherwise(0)
    days = vehicles * F.dayofmonth(month_end("listed")) - F.when(changed, F.col("idle")).otherwise(0)
    return listed.select("company", "contract_no", month_key("listed").alias("month"), vehicles.alias("vehicles"), days.alias("vehicle_days"))
