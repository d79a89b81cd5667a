"""Forecasts and risks against what came afterwards, and the rule that later data has no say."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.jobs import history
from fleetlens.plans import ledger, outlook
from fleetlens.plans.lifecycle import vehicle_lifecycle
from fleetlens.sources import tables

TEST_DAY = dt.date(2023, 8, 1)


@pytest.fixture(scope="module")
def registry(spark, data_root):
    return tables.fleet_registry(spark, f"{data_root}/sf0.1")


def test_forecast_of_a_past_year(spark, data_root, registry):
    ledgers = ledger.all_ledgers(vehicle_lifecycle(registry), all_months=True).checkpoint()
    got = outlook.fleet_forecast(ledgers, ["202212"]).filter("segment = 'all'").orderBy("month").collect()
    actual = {r.month: r for r in ledgers.filter("segment = 'all'").collect()}
    assert [r.month for r in got] == [f"2023{m:02d}" for m in range(1, 13)]
    for kind, allowed in (("installs", 0.15), ("removals", 0.3)):
        assert sum(abs(r[kind] - actual[r.month][kind]) for r in got) <= allowed * sum(actual[r.month][kind] for r in got)
    fleet = actual["202212"].cumulative
    for r in got:
        fleet += r.installs - r.removals
        assert r.fleet == pytest.approx(fleet)


def test_forecast_learns_only_from_months_before(spark):
    rows = [("all", f"{y}{m:02d}", 10 + m, 3, 7 + m, 0, False) for y in (2020, 2021) for m in range(1, 13)]
    later = [("all", "202201", 10**6, 5, 10**6, 0, False), ("all", None, 1, 1, 1, None, True)]
    names = "segment string, month string, installs long, removals long, net long, cumulative long, is_total boolean"
    plain, more = (outlook.fleet_forecast(spark.createDataFrame(x, names), ["202112"]).collect() for x in (rows, rows + later))
    assert sorted(plain) == sorted(more) and len(plain) == 4 * 12
    assert all(r.installs >= 0 and r.removals >= 0 for r in plain)
    assert {(r.installs, r.removals, r.fleet) for r in plain if r.segment == "external"} == {(0.0, 0.0, 0.0)}


def test_customers_that_left_had_the_higher_risk(spark, registry):
    rows = outlook.churn_risk(registry, [TEST_DAY]).collect()
    stayed = {r.company for r in outlook.churn_risk(registry, [dt.date(2024, 2, 1)]).collect()}
    left = [r.risk for r in rows if r.company not in stayed]
    other = [r.risk for r in rows if r.company in stayed]
    assert len(left) >= 30 and all(0 <= x <= 1 for x in left + other)
    assert sum((a > b) + (a == b) / 2 for a in left for b in other) >= 0.75 * len(left) * len(other)


def test_risk_does_not_know_what_comes(spark, data_root):
    odd = tables.fleet_registry(spark, f"{data_root}/odd")
    known = {r.company: (r.vehicles, r.risk) for r in outlook.churn_risk(odd, [TEST_DAY]).collect()}
    # Every vehicle retired later stays in service instead.
    ended = history.vehicle_end_date(spark, f"{data_root}/odd").filter(F.col("ended_at") >= F.lit(TEST_DAY)).select("row_no")
    later = odd.join(ended.withColumn("_later", F.lit(True)), "row_no", "left")
    changed = later.withColumn("in_use", F.when(F.col("_later"), 1).otherwise(F.col("in_use"))).drop("_later")
    assert {r.company: (r.vehicles, r.risk) for r in outlook.churn_risk(changed, [TEST_DAY]).collect()} == known
