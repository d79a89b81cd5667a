"""Laws the reports must satisfy on the sample data, and property tests of the rules."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.functions import clean_plate, parse_contract_date
from fleetlens.jobs import history, monthly, weekly
from fleetlens.plans import churn, lifecycle
from fleetlens.rules import PLATE_TOKENS_FULL, PLATE_TOKENS_SHORT
from fleetlens.sources import tables


def test_installs_minus_removals_is_the_change(spark, data_root):
    rows = weekly.weekly_movement_history(spark, f"{data_root}/sf0.01").filter(F.col("curr_units").isNotNull())
    bad = rows.filter((F.col("installs") - F.col("removals")) != (F.col("curr_units") - F.col("prev_units")))
    assert bad.count() == 0


def test_customer_lists_are_disjoint(spark, data_root):
    path = f"{data_root}/sf0.01"
    counts = weekly.weekly_list_counts(spark, path).first()
    new = weekly.weekly_new_customers(spark, path)
    expanded = weekly.weekly_expanded_customers(spark, path)
    contracted = weekly.weekly_contracted_customers(spark, path)
    assert counts.new_customers == new.count()
    assert counts.expanded_customers == expanded.count()
    assert counts.contracted_customers == contracted.count()
    assert new.intersect(expanded).count() == 0
    assert expanded.intersect(contracted).count() == 0
    assert contracted.filter(F.col("installs") != 0).count() == 0


def test_latest_and_duplicates_partition_the_registry(spark, data_root):
    path = f"{data_root}/odd"
    latest = monthly.registry_latest(spark, path).select("row_no")
    dups = monthly.registry_duplicate_ids(spark, path).select("row_no")
    reg = tables.fleet_registry(spark, path).select("row_no")
    assert latest.count() + dups.count() == reg.count()
    assert latest.unionByName(dups).exceptAll(reg).count() == 0


def test_valid_is_clean_plus_conflicts(spark, data_root):
    path = f"{data_root}/odd"
    valid = monthly.valid_vehicles(spark, path)
    clean = monthly.clean_fleet(spark, path).select("car_id", "row_no")
    conflicts = monthly.plate_conflicts(spark, path).select("car_id", "row_no")
    assert valid.exceptAll(clean.unionByName(conflicts)).count() == 0
    assert clean.unionByName(conflicts).exceptAll(valid).count() == 0


def test_segments_add_up_and_ledger_closes(spark, data_root):
    path = f"{data_root}/sf0.01"
    assert history.segment_reconciliation(spark, path).filter(~F.col("consistent")).count() == 0
    ledger = history.fleet_ledger_all_months(spark, path)
    last = ledger.filter(~F.col("is_total")).orderBy(F.col("month").desc()).first()
    total = ledger.filter(F.col("is_total")).first()
    assert last.cumulative == total.net


def test_status_split_adds_up(spark, data_root):
    path = f"{data_root}/odd"
    split = {r.segment: r.active + r.retired + r.other for r in history.vehicle_status_split(spark, path).collect()}
    lc = lifecycle.installed_only(lifecycle.vehicle_lifecycle(tables.fleet_registry(spark, path)))
    assert split == {r.segment: r["count"] for r in lc.groupBy("segment").count().collect()}


def test_results_do_not_depend_on_partitioning(spark, data_root):
    reg = tables.fleet_registry(spark, f"{data_root}/odd")
    a = churn.churned_customers(lifecycle.vehicle_lifecycle(reg)).collect()
    b = churn.churned_customers(lifecycle.vehicle_lifecycle(reg.repartition(17, "company"))).collect()
    assert a == b


def _strip_first_token(plate, tokens):
    for t in tokens:
        if t in plate:
            return plate.replace(t, "")
    return plate


PIECES = st.sampled_from(list(PLATE_TOKENS_FULL) + ["12가", "3456", " ", "（삭제）", "(", ")", "_", "가"])


@settings(max_examples=20, deadline=None)
@given(st.lists(st.lists(PIECES, max_size=6).map("".join), min_size=1, max_size=40))
def test_clean_plate_matches_a_plain_python_rule(spark, plates):
    df = spark.createDataFrame([(p,) for p in plates], "plate string")
    got = df.select(clean_plate("plate", PLATE_TOKENS_SHORT).alias("s"), clean_plate("plate", PLATE_TOKENS_FULL).alias("f")).collect()
    assert [r.s for r in got] == [_strip_first_token(p, PLATE_TOKENS_SHORT) for p in plates]
    assert [r.f for r in got] == [_strip_first_token(p, PLATE_TOKENS_FULL) for p in plates]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.dates(dt.date(1990, 1, 1), dt.date(2099, 12, 31)), st.integers(0, 4), st.booleans()), min_size=1, max_size=40))
def test_contract_dates_round_trip(spark, cases):
    def fmt(d, style, pad):
        text = [
            d.strftime("%Y-%m-%d"),
            d.strftime("%Y%m%d"),
            f"{d.year}.{d.month}.{d.day}",
            d.strftime("%Y/%m/%d") + " 00:00:00",
            f"{d.month}/{d.day}/{d.year}",
        ][style]
        return f"  {text} " if pad else text

    df = spark.createDataFrame([(fmt(d, s, p),) for d, s, p in cases], "raw string")
    got = [r[0] for r in df.select(parse_contract_date("raw")).collect()]
    assert got == [dt.datetime(d.year, d.month, d.day) for d, _, _ in cases]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approximate_distinct_plates_within_three_percent(spark, data_root, dataset):
    path = f"{data_root}/{dataset}"
    lc = lifecycle.vehicle_lifecycle(tables.fleet_registry(spark, path))
    exact = {
        r.segment: r.n
        for r in lc.filter("in_use = 1 AND NOT not_installed").groupBy("segment").agg(F.countDistinct("plate_clean").alias("n")).collect()
    }
    approx = {r.segment: r.distinct_plates for r in history.approx_distinct_plates(spark, path).collect()}
    assert set(approx) == set(exact)
    for seg, n in exact.items():
        assert abs(approx[seg] - n) <= 0.03 * n


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_lag_quantile_ranks_within_one_percent(spark, data_root, dataset):
    path = f"{data_root}/{dataset}"
    lc = lifecycle.vehicle_lifecycle(tables.fleet_registry(spark, path))
    lag = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("installed_at")) / F.lit(86_400_000_000.0)
    rows = lc.filter("created_at IS NOT NULL AND installed_at IS NOT NULL").select("segment", lag.alias("lag")).collect()
    by_segment: dict[str, list[float]] = {}
    for r in rows:
        by_segment.setdefault(r.segment, []).append(r.lag)
    for r in history.install_lag_quantiles(spark, path).collect():
        values = sorted(by_segment[r.segment])
        n = len(values)
        assert r.rows == n
        for q, got in ((0.5, r.p50_lag_days), (0.9, r.p90_lag_days)):
            ranks = [i for i, v in enumerate(values) if abs(v - got) < 1e-9]
            assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n
