"""One hand-written vehicle per clause of the monthly rules, and the history counts against plain Python.

All vehicles, plates and customers are made up.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlens.jobs import history, monthly
from fleetlens.plans import churn, lifecycle
from fleetlens.schemas import TABLES

OLD, NEW = dt.datetime(2024, 1, 5), dt.datetime(2024, 7, 20)
USUAL_FUEL, CUT_FUEL = "법인(주유교통)", "법인(주유교통"
PLAIN, SIM = "R하이패스(일반)", "R하이패스(SIM)"

# name: (registry fields, fuel card, toll card, valid, to review)
VEHICLES = {
    "device": ({"device_id": "d1"}, None, None, True, False),
    "device zero": ({"device_id": "0"}, None, None, False, True),
    "no device": ({}, None, None, False, True),
    "maker link": ({"service_type": 8}, None, None, True, False),
    "other link": ({"service_type": 7}, None, None, False, True),
    "retired": ({"device_id": "d2", "in_use": 0}, None, None, False, False),
    "unknown status": ({"device_id": "d3", "in_use": None}, None, None, False, False),
    "usual fuel card": ({}, USUAL_FUEL, None, False, False),
    "cut fuel card": ({}, CUT_FUEL, None, True, True),
    "other fuel card": ({}, "기타", None, False, True),
    "plain toll card": ({}, None, PLAIN, True, False),
    "sim toll card": ({}, None, SIM, False, False),
    "created at the cutoff": ({"created_at": dt.datetime(2024, 7, 16)}, None, None, False, False),
    "created before the cutoff": ({"created_at": dt.datetime(2024, 7, 15, 23, 59, 59)}, None, None, False, True),
    "created some time": ({"created_at": None}, None, None, False, False),
}


def write_tables(spark, folder, **tables) -> str:
    """Parquet tables under ``folder`` from dicts of the columns that matter; the others are null."""
    for name in ("fleet_registry", "fuel_card_list", "toll_card_list", "sales_channels"):
        schema = TABLES[name]
        rows = [tuple({"row_no": i, "card_no": str(i), "seq_no": i, "source_file": "f", **row}.get(c) for c in schema.fieldNames()) for i, row in enumerate(tables.get(name, []))]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory):
    registry, fuel, toll = [], [], []
    for car_id, (name, (fields, fuel_card, toll_card, _, _)) in enumerate(VEHICLES.items()):
        registry.append({"car_id": car_id, "plate": f"{name}(삭제)", "in_use": 1, "created_at": OLD, **fields})
        fuel += [{"plate": name, "fuel_card": "before"}, {"plate": name, "fuel_card": fuel_card}] if fuel_card else []
        toll += [{"plate": name, "toll_card": toll_card}] if toll_card else []
    return write_tables(spark, tmp_path_factory.mktemp("fleet"), fleet_registry=registry, fuel_card_list=fuel, toll_card_list=toll)


def _names(df) -> set[str]:
    return {list(VEHICLES)[r.car_id] for r in df.collect()}


def test_valid_and_review_lists(spark, fleet):
    assert _names(monthly.valid_vehicles(spark, fleet)) == {n for n, v in VEHICLES.items() if v[3]}
    assert _names(monthly.vehicles_to_review(spark, fleet)) == {n for n, v in VEHICLES.items() if v[4]}


def test_cards_are_found_by_cleaned_plate(spark, fleet):
    got = {r.plate_clean: (r.fuel_card, r.toll_card) for r in monthly.vehicle_cards(spark, fleet).collect()}
    assert got == {name: (v[1], v[2]) for name, v in VEHICLES.items()}


def test_plate_conflicts_and_clean_fleet(spark, tmp_path):
    # Each vehicle has a device, so its plate alone decides.
    plates = {
        1: ("X", False), 2: ("X(삭제)", True), 3: ("Y(삭제)", True), 4: ("Y(반납)", True), 5: ("Z", False), 6: ("Z", False),
        7: ("V(삭제)", False), 8: (None, True), 9: (None, True), 10: ("W(삭제)", False),
    }
    registry = [{"car_id": i, "plate": p, "in_use": 1, "device_id": "d"} for i, (p, _) in plates.items()]
    registry.append({"car_id": 11, "plate": "W", "in_use": 0, "device_id": "d"})  # not valid, so no clash
    path = write_tables(spark, tmp_path, fleet_registry=registry, fuel_card_list=[{"plate": None, "fuel_card": "x"}])
    assert {r.car_id for r in monthly.plate_conflicts(spark, path).collect()} == {i for i, (_, clash) in plates.items() if clash}
    assert {r.car_id for r in monthly.clean_fleet(spark, path).collect()} == {i for i, (_, clash) in plates.items() if not clash}
    assert {r.car_id for r in monthly.vehicle_cards(spark, path).filter("fuel_card = 'x'").collect()} == {8, 9}


def test_missing_channels(spark, tmp_path):
    registry = [
        {"car_id": i, "plate": f"p{i}", "in_use": 1, "device_id": "d", "created_at": NEW, "installed_at": NEW, "biz_no": b, "company": "c"}
        for i, b in enumerate(["known", "blank", "none", None])
    ]
    channels = [{"biz_no": "known", "channel": "web"}, {"biz_no": "blank"}, {"biz_no": "blank", "channel": "web"}]
    path = write_tables(spark, tmp_path, fleet_registry=registry, sales_channels=channels)
    assert sorted(r.car_id for r in monthly.intake_missing_channel(spark, path).collect()) == [1, 2, 3]
    assert monthly.monthly_audit_counts(spark, path).first().missing_channel == 3


def test_preview_and_extraction_date(spark, tmp_path):
    registry = [{"row_no": n, "car_id": n} for n in (9, 3, 7, 1, 8, 2)]
    path = write_tables(spark, tmp_path, fleet_registry=registry)
    assert [r.row_no for r in monthly.registry_preview(spark, path).collect()] == [1, 2, 3, 7, 8]
    dated = history._lifecycle(spark, path, dt.date(2020, 2, 29))
    assert [tuple(r) for r in dated.select("as_of").distinct().collect()] == [(dt.date(2020, 2, 29),)]
    assert dated.count() == 6


def test_counts_per_customer_and_month(spark):
    dice = random.Random(11)
    segment = {"A": "external", "B": "external", "B ": "internal", "C": "temporary"}
    rows = []
    for _ in range(300):
        company = dice.choice(list(segment))
        status, plate = dice.choice([0, 0, 1, 1, 2, None]), dice.choice(["p", "q", None])
        months = [dice.choice(["202401", "202402", "202312", None]) for _ in range(2)]
        rows.append((company, segment[company], status, plate, *months, dice.random() < 0.1))
    rows.append(("D", "external", 1, "p", None, None, False))
    table = spark.createDataFrame(rows, "company string, segment string, in_use int, plate string, start_month string, end_month string, not_installed boolean")
    installed = [r for r in rows if not r[6]]

    for active in (True, False):
        own = [r for r in installed if r[2] == int(active)]
        want = {(c, False): sum(r[0] == c and r[3] is not None for r in own) for c in {r[0] for r in own}}
        want[None, True] = sum(r[3] is not None for r in own)
        assert {(r.company, r.is_total): r.vehicles for r in lifecycle.fleet_per_customer(table, active).collect()} == want

    for which in ("all", "external", "internal", "temporary"):
        own = [r for r in installed if which in ("all", r[1])]
        for column, count in ((4, lifecycle.installs_per_month), (5, lifecycle.removals_per_month)):
            want = Counter({(m, False): 0 for m in {r[column] for r in own} if m})
            for r in own:
                if r[column]:
                    want[r[column], False] += r[2] is not None
                    want[None, True] += r[2] is not None
            assert {(r[0], r.is_total): r[2] for r in count(table, which).collect()} == dict(want)

    counted = {c: [sum(r[0] == c and r[2] == s and r[3] is not None for r in installed) for s in (0, 1)] for c in [*segment, "D"]}
    retired = {r[0] for r in installed if r[2] == 0}
    got = {r.company: [r.retired, r.active] for r in churn.customer_status(table).collect()}
    assert got == {c: counts for c, counts in counted.items() if c in retired}
    split = {r.segment: (r.active, r.retired, r.other) for r in lifecycle.status_split(table).collect()}
    assert split == {
        s: tuple(sum(r[1] == s and r[2] in wanted for r in installed) for wanted in ([1], [0], [2, None])) for s in {r[1] for r in installed}
    }
    assert lifecycle.by_segment(table, "internal").filter(F.col("segment") != "internal").count() == 0
