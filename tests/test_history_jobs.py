"""Hand-written cases of the history reports: ledgers of empty segments, retention, renewals and stored lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.jobs import history
from fleetlens.plans.ledger import ledger_from_flows
from fleetlens.plans.lifecycle import retention
from fleetlens.plans.renewals import ending_soon
from fleetlens.schemas import FLEET_REGISTRY


def test_ledger_of_a_segment_without_rows_has_its_total(spark):
    flows = spark.createDataFrame([("external", "202401", 1, 1, 0)], "segment string, month string, install_rows long, installs long, removals long")
    got = {(r.segment, r.month): (r.installs, r.cumulative) for r in ledger_from_flows(flows, ["external", "internal"]).collect()}
    assert got == {("external", "202401"): (1, 1), ("external", None): (1, None), ("internal", None): (0, None)}


def test_retention_counts_down_by_month(spark):
    rows = [("external", "202406", 1, None), ("external", "202406", 0, "202407"), ("external", "202406", 0, "202405"), ("external", None, 1, None)]
    table = spark.createDataFrame(rows, "segment string, start_month string, in_use int, end_month string")
    got = retention(table.withColumn("not_installed", F.lit(False))).orderBy("age").collect()
    assert [(r.age, r.vehicles, r.in_service) for r in got] == [(0, 3, 2), (1, 3, 1), (2, 3, 1)]


def test_contracts_ending_soon(spark):
    def vehicle(row_no, car_id, in_use, end, biz_no="b"):
        values = dict(row_no=row_no, car_id=car_id, company="c", biz_no=biz_no, in_use=in_use, contract_end_raw=end)
        return tuple(values.get(f.name) for f in FLEET_REGISTRY.fields)

    rows = [
        vehicle(1, 1, 1, "2024-08-01"), vehicle(2, 2, 1, "20241030"), vehicle(3, 3, 1, "2024-10-31"),
        vehicle(4, 4, 0, "2024-09-01"), vehicle(5, 5, 1, "nan"), vehicle(6, 6, 1, "2024-09-01", None),
    ]
    channels = spark.createDataFrame([("b", "o1"), ("b", "o1"), ("b", "o2"), (None, "o3")], "biz_no string, owner string")
    got = ending_soon(spark.createDataFrame(rows, FLEET_REGISTRY), channels, dt.date(2024, 8, 1), 90).collect()
    first = dt.date(2024, 8, 1)
    assert {tuple(r) for r in got} == {("c", "b", "o1", 2, first), ("c", "b", "o2", 2, first), ("c", None, None, 1, dt.date(2024, 9, 1))}


def test_own_brands_move_customers_between_segments(spark, data_root, store):
    path = f"{data_root}/sf0.001"
    plain = {tuple(r) for r in history.fleet_ledger_build(spark, path, store).collect()}
    same = {tuple(r) for r in history.own_brand_history(spark, path, (), (), (), store).collect()}
    own = {tuple(r) for r in history.own_brand_history(spark, path, ("(주)",), (), (), store).collect()}
    assert same == plain
    assert own != plain
    assert {r for r in own if r[0] == "all"} == {r for r in plain if r[0] == "all"}


def test_customer_segments_take_own_brands(spark, data_root):
    path = f"{data_root}/odd"
    plain = {r.company: r.segment for r in history.customer_segments(spark, path).collect()}
    assert "Unassigned PoC" in plain and any("(주)" in c and s == "external" for c, s in plain.items())
    own = {r.company: r.segment for r in history.customer_segments(spark, path, internal_brands=("(주)",)).collect()}
    assert own == {c: "internal" if "(주)" in c else s for c, s in plain.items()}
