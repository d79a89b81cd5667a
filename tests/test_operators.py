"""Operators and report steps on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.operators import (
    bind_columns,
    connected_components,
    join_unique,
    keep_last,
    superseded_rows,
    trim_edge_rows,
    with_total,
)
from fleetlens.plans import churn, intake, ledger, weekly
from fleetlens.plans.customers import identity_groups
from fleetlens.schemas import TABLES, WEEKLY_UNITS


def test_compare_weeks_and_lists(spark):
    prev = spark.createDataFrame([("A", 5), ("B", 7), ("C", 3), ("D", 4)], "company string, units long")
    curr = spark.createDataFrame([("A", 8), ("B", 2), ("C", 3), ("E", 6)], "company string, units long")
    curr = curr.withColumn("rp_code", F.lit("RP")).withColumn("biz_no", F.lit(None).cast("string"))
    prev = prev.withColumn("rp_code", F.lit("RP")).withColumn("biz_no", F.lit(None).cast("string"))
    diff = weekly.compare_weeks(curr, prev)
    got = {r.company: (r.curr_units, r.prev_units, r.installs, r.removals) for r in diff.collect()}
    assert got == {"A": (8, 5, 3, 0), "B": (2, 7, 0, 5), "C": (3, 3, 0, 0), "E": (6, 0, 6, 0)}
    assert [r.company for r in weekly.new_customers(diff).collect()] == ["E"]
    assert [r.company for r in weekly.expanded_customers(diff).collect()] == ["A"]
    assert [r.company for r in weekly.contracted_customers(diff).collect()] == ["B"]
    total = weekly.grand_total(diff).first()
    assert (total.total_curr_units, total.total_prev_units) == (19, 15)
    vanished = weekly.compare_weeks_with_vanished(curr, prev).filter(F.col("company") == "D").first()
    assert (vanished.curr_units, vanished.prev_units, vanished.installs, vanished.removals) == (0, 4, 0, 4)


def test_compare_weeks_null_names_and_repeats(spark):
    schema = "company string, rp_code string, biz_no string, units long"
    prev = spark.createDataFrame([(None, "r", "b", 2), ("X", "r", "b", 1), ("X", "r", "b", None)], schema)
    curr = spark.createDataFrame([(None, "r", "b", 5), ("X", "r", "b", 4), ("Y", "r", "b", None)], schema)
    rows = sorted(
        (r.company or "", r.prev_units, r.installs, r.removals) for r in weekly.compare_weeks(curr, prev).collect()
    )
    # null matches null; X matches two previous rows (one with a null count); Y has no count.
    assert rows == [("", 2, 3, 0), ("X", 0, 4, 0), ("X", 1, 3, 0), ("Y", 0, 0, 0)]


def test_adjustments_show_no_movement(spark):
    schema = "company string, rp_code string, biz_no string, curr_units long, prev_units long, installs long, removals long"
    diff = spark.createDataFrame([("A", "r", "b", 3, 1, 2, 0)], schema)
    manual = spark.createDataFrame([(1, "M", 10), (2, "M", 10)], "row_no long, company string, units long")
    out = weekly.append_adjustments(diff, manual).filter(F.col("company") == "M").collect()
    assert [(r.rp_code, r.biz_no, r.curr_units, r.prev_units, r.installs, r.removals) for r in out] == [
        ("RP", "111-11-11111", 10, 10, 0, 0)
    ] * 2


def test_channel_attach_by_exact_name(spark):
    schema = "company string, rp_code string, biz_no string, curr_units long, prev_units long, installs long, removals long"
    rows = spark.createDataFrame(
        [("A", None, None, 1, 0, 1, 0), ("A ", "r", "b", 2, 2, 0, 0), (None, "r", "b", 1, 1, 0, 0), ("B", "r", "b", 1, 1, 0, 0)],
        schema,
    )
    channels = spark.createDataFrame(
        [(1, 1, "A", "x", "r", "direct", "o1", "lead"), (2, 2, "A", "x", "r", "agency", "o2", None),
         (3, 3, "B", "x", "r", None, "o3", None)],
        "row_no long, seq_no long, company string, biz_no string, rp_code string, channel string, owner string, lead_source string",
    )
    report = weekly.movement_report(rows, channels).collect()
    got = sorted((r.company, r.rp_code, r.channel, r.owner, r.lead_source, r.seq_no) for r in report)
    assert got == [
        ("-", "r", "일반", "-", "-", 0),
        ("A", "-", "agency", "o2", "-", 2),
        ("A", "-", "direct", "o1", "lead", 1),
        ("A ", "r", "일반", "-", "-", 0),
        ("B", "r", "일반", "o3", "-", 3),
    ]
    unmatched = sorted((r.company, r.matched) for r in weekly.unmatched_customers(rows, channels).collect())
    assert unmatched == [("-", False), ("A ", False), ("B", True)]


def test_channel_movement_total_equals_sum(spark):
    report = spark.createDataFrame(
        [("a", 5, 3, 2, 0), ("a", 1, 2, 0, 1), ("b", 4, None, 4, 0)],
        "channel string, curr_units long, prev_units long, installs long, removals long",
    )
    rows = weekly.channel_movement(report).collect()
    totals = [r for r in rows if r.is_total]
    assert len(totals) == 1 and totals[0].channel is None
    assert (totals[0].curr_units, totals[0].prev_units, totals[0].installs, totals[0].removals) == (10, 5, 6, 1)
    by_channel = {r.channel: r.curr_units for r in rows if not r.is_total}
    assert by_channel == {"a": 6, "b": 4}


def test_trim_edge_rows_and_width(spark):
    df = spark.createDataFrame(
        [(1, "f1"), (2, "f1"), (3, "f1"), (4, "f1"), (5, "f2"), (6, "f2"), (7, "f2"), (8, "f3"), (9, "f3")],
        "row_no long, source_file string",
    )
    assert sorted(r.row_no for r in trim_edge_rows(df).collect()) == [2, 3, 6]
    with pytest.raises(ValueError):
        bind_columns(spark.createDataFrame([(1, "a", "b")], "row_no long, x string, y string"), ["one"], keep=["row_no"])


def test_keep_last_and_superseded_partition_rows(spark):
    df = spark.createDataFrame(
        [(1, None), (2, None), (3, "X"), (4, "X"), (5, "X"), (6, "Y")], "row_no long, plate string"
    )
    last = sorted((r.plate or "", r.row_no) for r in keep_last(df, "plate").collect())
    assert last == [("", 2), ("X", 5), ("Y", 6)]
    dropped = sorted(r.row_no for r in superseded_rows(df, "plate").collect())
    assert dropped == [1, 3, 4]


def test_with_total_has_no_subtotals(spark):
    df = spark.createDataFrame([("c1", "a", "P"), ("c1", "b", None), ("c2", "a", "Q")], "company string, channel string, plate string")
    rows = with_total(df, ["company", "channel"], [F.count("plate").alias("vehicles")]).collect()
    got = sorted((r.company or "", r.channel or "", r.is_total, r.vehicles) for r in rows)
    assert got == [("", "", True, 2), ("c1", "a", False, 1), ("c1", "b", False, 0), ("c2", "a", False, 1)]


def _ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


def test_anchor_and_cohort(spark):
    clean = spark.createDataFrame(
        [(1, _ts("2024-01-02"), _ts("2023-12-20")), (2, _ts("2024-01-03"), _ts("2024-01-04")),
         (3, _ts("2023-11-01"), None), (4, _ts("2024-03-01"), _ts("2024-03-02"))],
        "car_id long, created_at timestamp_ntz, installed_at timestamp_ntz",
    )
    start = dt.date(2024, 1, 1)
    assert intake.cohort_anchor(clean, start).first().anchor_car_id == 2
    assert sorted(r.car_id for r in intake.intake_cohort(clean, start).collect()) == [2, 3, 4]
    late = dt.date(2025, 1, 1)
    assert intake.cohort_anchor(clean, late).first().anchor_car_id is None
    assert intake.intake_cohort(clean, late).count() == 0
    counts = intake.intake_counts_by_start(clean, [start, dt.date(2024, 2, 1), late]).collect()
    assert sorted((r.start, r.anchor_car_id, r.intake) for r in counts) == [
        (start, 2, 3), (dt.date(2024, 2, 1), 4, 1), (late, None, 0),
    ]


def _lifecycle_rows(spark, rows):
    return spark.createDataFrame(
        rows, "company string, segment string, in_use int, plate string, start_month string, end_month string"
    ).withColumn("not_installed", F.lit(False))


def test_churned_customers_order_and_null_month(spark):
    lc = _lifecycle_rows(
        spark,
        [
            ("A", "external", 0, "p1", "202201", "202301"), ("A", "external", 0, "p2", "202201", "202305"),
            ("B", "external", 0, "p3", "202201", "202302"), ("B", "external", 1, "p4", "202201", None),
            ("C", "external", 0, "p5", "202201", "202301"), ("C", "external", 0, "p6", "202201", None),
            ("D", "external", 0, "p7", "202201", "202303"), ("D", "external", 1, None, "202201", None),
            ("E", "internal", 0, "p8", "202201", "202303"),
        ],
    )
    got = [(r.company, r.vehicles, r.end_month) for r in churn.churned_customers(lc).collect()]
    assert got == [("D", 1, "202303"), ("A", 2, "202305"), ("C", 2, None)]
    per_month = sorted((r.end_month or "", r.is_total, r.customers) for r in churn.churn_per_month(churn.churned_customers(lc)).collect())
    assert per_month == [("", True, 2), ("202303", False, 1), ("202305", False, 1)]


def test_ledger_running_size_and_total(spark):
    flows = spark.createDataFrame(
        [("external", "202301", 3, 3, 0), ("external", "202302", 0, 0, 1), ("external", "202303", 2, 2, 1)],
        "segment string, month string, install_rows long, installs long, removals long",
    )
    rows = ledger.ledger_from_flows(flows, ["external"]).collect()
    got = sorted((r.month or "~", r.installs, r.removals, r.net, r.cumulative, r.is_total) for r in rows)
    assert got == [("202301", 3, 0, 3, 3, False), ("202303", 2, 1, 1, 4, False), ("~", 5, 2, 3, None, True)]
    full = ledger.ledger_from_flows(flows, ["external"], all_months=True).filter(~F.col("is_total"))
    assert [r.cumulative for r in full.orderBy("month").collect()] == [3, 2, 3]


def test_columns_taken_from_the_registry_are_those_of_the_last_row(spark):
    # Made-up registry rows: repeated ids, a row that comes twice, null ids and a null business number.
    rows = [(1, 5, "a"), (2, 5, None), (3, 6, "c"), (3, 6, "c"), (4, None, "d"), (5, None, "e"), (6, 7, "f")]
    registry = spark.createDataFrame(rows, "row_no long, car_id long, biz_no string")
    vehicles = spark.createDataFrame([(5, "p"), (6, None), (None, "q")], "car_id long, plate_clean string")
    got = intake.with_registry_columns(vehicles, registry).select("car_id", "plate_clean", "row_no", "biz_no")
    assert sorted(map(tuple, got.collect()), key=repr) == [(5, "p", 2, None), (6, None, 3, "c"), (None, "q", 5, "e")]


def test_lists_are_the_same_with_columns_taken_afterwards(spark):
    # Made-up registry rows: ids repeat or are null, and so may be any other value.
    rng = random.Random(5)
    schema = StructType([f for f in TABLES["fleet_registry"] if f.name in intake.INTAKE_COLUMNS])
    values = {
        "car_id": [None, *range(60)], "plate": [None, "A", "A(삭제)", *map(str, range(40))], "in_use": [1, 1, 1, 0, None],
        "device_id": [None, "0", "0", "x"], "service_type": [None, 1, 2, 8],
        "created_at": [None, dt.datetime(2020, 1, 1), dt.datetime(2024, 7, 2)], "installed_at": [None, dt.datetime(2024, 7, 3)],
    }
    rows = [tuple(n if f.name == "row_no" else rng.choice(values.get(f.name, [None, "1", "2"])) for f in schema) for n in range(150)]
    registry = spark.createDataFrame(rows + rows[-20:], schema)
    cards = spark.createDataFrame([("1", None, "R하이패스(일반)"), ("A", None, "R하이패스(SIM)")], "plate string, fuel_card string, toll_card string")
    channels = spark.createDataFrame([("1", "web", "o", None), (None, "direct", None, "l")], "biz_no string, channel string, owner string, lead_source string")
    whole = intake.MonthlyIntake(intake.flag_fleet(intake.latest_vehicles(registry), cards, intake.DEFAULT_START), channels)
    narrow = intake.flag_fleet(intake.latest_vehicles(intake.link_marks(registry)), cards, intake.DEFAULT_START)
    kept = narrow.select("car_id", "row_no", "created_at", "installed_at", "plate", "plate_clean", *intake.FLAG_COLUMNS)
    later = intake.MonthlyIntake(kept, channels, registry=registry)
    lists = [(run.report, run.to_review.select("car_id", "row_no", "company", "biz_no", "created_at")) for run in (whole, later)]
    for want, got in zip(*lists):
        assert got.columns == want.columns and want.count() > 3
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert None in {r.car_id for r in lists[1][1].collect()}


def test_flags_of_shared_missing_and_unknown_plates(spark):
    # Made-up vehicles: id, plate, in use, device, API link; the removal note "(삭제)" makes a plate clash.
    vehicles = spark.createDataFrame(
        [(1, "A", 1, "x", None), (2, "A(삭제)", 1, "y", None), (3, "B(삭제)", 1, "z", 1), (4, None, 1, "0", 8), (5, None, 1, None, 8),
         (6, "C", 1, None, 2), (7, "D", 1, "0", None), (8, "D(삭제)", 0, "w", 8), (9, "E", None, "v", None)],
        "car_id long, plate string, in_use int, device_id string, service_type int",
    ).withColumn("created_at", F.lit("2020-01-01").cast("timestamp_ntz"))
    cards = spark.createDataFrame([("C", None, "R하이패스(일반)"), (None, "other", None)], "plate string, fuel_card string, toll_card string")
    for rows in (vehicles, intake.link_marks(vehicles)):
        flags = {r.car_id: r for r in intake.flag_fleet(rows, cards, intake.DEFAULT_START).collect()}
        assert {f: [i for i in sorted(flags) if flags[i][f]] for f in intake.FLAG_COLUMNS} == {
            "valid": [1, 2, 3, 4, 5, 6], "to_review": [7], "plate_conflict": [2, 4, 5], "clean": [1, 3, 6],
        }
        assert all(r[f] is not None for r in flags.values() for f in intake.FLAG_COLUMNS)
        assert {i: r.fuel_card for i, r in flags.items() if r.fuel_card} == {4: "other", 5: "other"}


def test_intake_counts_equal_the_joined_rows(spark):
    # Business numbers are made up for the test; null is on both sides.
    cohort = [("A", "1", "p"), ("A", "1", None), ("B", None, "q"), ("B", "9", "r"), (None, None, "s"), ("C", "2", None), ("A", "2", "t")]
    channels = [("1", "direct"), ("1", "direct"), ("1", None), (None, "web"), (None, "web"), (None, None), ("2", "direct"), ("7", "web")]
    joined = [
        (company, channel, plate)
        for company, number, plate in cohort
        for channel in ([c for n, c in channels if n == number] or [None])
    ]
    fleet = spark.createDataFrame(cohort, "company string, biz_no string, plate_clean string")
    entries = spark.createDataFrame(channels, "biz_no string, channel string")
    counts = {r.channel: (r.rows, r.vehicles) for r in intake.channel_counts(fleet, entries).collect()}
    assert counts == {
        c: (sum(x[1] == c for x in joined), sum(x[1] == c and x[2] is not None for x in joined)) for c in {x[1] for x in joined}
    }

    def expected(rows, keys):
        found = Counter({(*k, False): 0 for k in {keys(r) for r in rows}})
        for row in rows:
            found[(*keys(row), False)] += row[2] is not None
        found[(*[None] * len(keys(joined[0])), True)] = sum(r[2] is not None for r in rows)
        return dict(found)

    per_channel = {(r.channel, r.is_total): r.vehicles for r in intake.intake_per_channel(fleet, entries).collect()}
    assert per_channel == expected(joined, lambda r: (r[1] or "일반",))
    named = [r for r in joined if r[0] is not None]
    per_customer = {(r.company, r.channel, r.is_total): r.vehicles for r in intake.intake_per_customer(fleet, entries).collect()}
    assert per_customer == expected(named, lambda r: (r[0], r[1] or "일반"))
    assert [tuple(r) for r in intake.intake_per_channel(fleet.limit(0), entries).collect()] == [(None, True, 0)]


def test_ledgers_of_all_segments_in_one_aggregate(spark):
    rows = [("external", "202301", 2, 2, 0), ("internal", "202301", 1, 0, 0), ("internal", "202302", 0, 0, 1), ("external", "202303", 1, 1, 3)]
    flows = spark.createDataFrame(rows, "segment string, month string, install_rows long, installs long, removals long")
    segments = ["all", "external", "internal", "temporary"]
    for all_months in (False, True):
        want = set()
        for segment in segments:
            own = [r for r in rows if segment in ("all", r[0])]
            size = 0
            for month in sorted({r[1] for r in own}):
                started, ins, out = (sum(r[i] for r in own if r[1] == month) for i in (2, 3, 4))
                if started or all_months:
                    size += ins - out
                    want.add((segment, month, ins, out, ins - out, size, False))
            ins, out = (sum(r[i] for r in own) for i in (3, 4))
            want.add((segment, None, ins, out, ins - out, None, True))
        assert {tuple(r) for r in ledger.ledger_from_flows(flows, segments, all_months).collect()} == want
        for segment in segments:
            got = {tuple(r) for r in ledger.ledger_from_flows(flows, [segment], all_months).collect()}
            assert got == {r for r in want if r[0] == segment}


WEEK = dt.date(2024, 7, 1)
LINES = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 1), st.sampled_from(["A", "B", "A ", None]), st.one_of(st.none(), st.integers(0, 9))), max_size=25)


@settings(max_examples=12, deadline=None)
@given(LINES)
def test_movement_history_matches_plain_python(spark, lines):
    # One file per (week, part) with made-up lines, edge lines included.
    files: dict[tuple[int, int], list] = {}
    for week, part, company, units in lines:
        files.setdefault((week, part), []).append((company, units))
    rows, weeks = [], {}
    for (week, part), found in files.items():
        day = WEEK + dt.timedelta(days=7 * week)
        weeks.setdefault(week, []).extend(found[1:-1])
        for company, units in found:
            rows.append((len(rows), f"{week}-{part}", day, dt.datetime(2024, 8, 1), company, "RP", "1", units, *[None] * 11))
    want = []
    for week in weeks:
        if week - 1 in weeks:
            for company, units in weeks[week]:
                for before in [u or 0 for c, u in weeks[week - 1] if c == company] or [0]:
                    change = 0 if units is None else units - before
                    want.append((WEEK + dt.timedelta(days=7 * week), company, "RP", "1", units, before, max(change, 0), max(-change, 0)))
    got = weekly.movement_history(spark.createDataFrame(rows, WEEKLY_UNITS)).collect()
    assert Counter(map(tuple, got)) == Counter(want)


def test_connected_components_chains(spark):
    chain = [(f"n{i:02d}", f"n{i + 1:02d}") for i in range(40)]
    edges = spark.createDataFrame(chain + [("a", "b"), ("c", "b"), ("x", "x")], "src string, dst string")
    names = sorted({v for e in chain for v in e} | {"a", "b", "c", "x", "lonely"})
    vertices = spark.createDataFrame([(v,) for v in names], "v string")
    labels = {r.v: r.label for r in connected_components(vertices, edges).collect()}
    assert all(labels[v] == "n00" for v in names if v.startswith("n"))
    assert labels["a"] == labels["b"] == labels["c"] == "a"
    assert labels["x"] == "x" and labels["lonely"] == "lonely"


def test_identity_groups(spark):
    # Names and business numbers are made up for the test.
    src1 = spark.createDataFrame([("Alpha", "1"), ("Alpha Co", "1"), ("Beta", "-"), ("Gamma", None)], "company string, biz_no string")
    src2 = spark.createDataFrame([("Alpha Co", "2"), ("Alpha Ltd", "2"), ("Delta", "-"), (None, "2")], "company string, biz_no string")
    got = {r.company: (r.group_name, r.group_size) for r in identity_groups([src1, src2]).collect()}
    assert got == {
        "Alpha": ("Alpha", 3), "Alpha Co": ("Alpha", 3), "Alpha Ltd": ("Alpha", 3),
        "Beta": ("Beta", 1), "Gamma": ("Gamma", 1), "Delta": ("Delta", 1),
    }


def _skewed(spark, n=6000):
    left = spark.range(n).select(
        F.col("id").alias("row_no"),
        F.when(F.col("id") % 3 == 0, F.lit(None))
        .when(F.col("id") % 3 == 1, F.lit("hot"))
        .otherwise((F.col("id") % 500).cast("string"))
        .alias("k"),
    )
    right = spark.createDataFrame(
        [(None, "null-partner"), ("hot", "hot-partner")] + [(str(i), f"p{i}") for i in range(0, 500, 2)],
        "rk string, val string",
    )
    return left, right


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_unique_equals_plain_join(spark, how):
    left, right = _skewed(spark)
    got = join_unique(left, right, "k", "rk", how, spread_by="row_no")
    want = left.join(right, left["k"].eqNullSafe(right["rk"]), how)
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("max_hot", [1, 4, 1000])
def test_join_unique_with_given_counts_equals_plain_join(spark, how, max_hot):
    left, right = _skewed(spark, 700)
    counts = left.groupBy(F.col("k").alias("_k")).count()
    # Only keys that the left side repeats have to be there.
    right = right.join(counts, right["rk"].eqNullSafe(counts["_k"])).drop("_k").filter((F.col("count") > 1) | (F.col("rk") < "3"))
    got = join_unique(left, right, "k", "rk", how, spread_by="row_no", max_hot_keys=max_hot, left_counts="count")
    want = left.join(right, left["k"].eqNullSafe(right["rk"]), how)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_join_unique_spreads_hot_keys(spark):
    left, right = _skewed(spark)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = join_unique(left, right, "k", "rk", "left", spread_by="row_no")
        sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    # Two keys hold a third of the rows each; no partition may hold anything like that.
    assert sum(sizes) == 6000
    assert max(sizes) < 6000 / 4


def test_join_unique_with_tied_keys_below_the_hot_share(spark):
    left = spark.range(4000).select(F.col("id").alias("row_no"), (F.col("id") % 40).cast("string").alias("k"))
    right = spark.createDataFrame([(str(i), f"p{i}") for i in range(0, 40, 3)], "rk string, val string")
    got = join_unique(left, right, "k", "rk", "left", spread_by="row_no", max_hot_keys=7)
    want = left.join(right, left["k"].eqNullSafe(right["rk"]), "left")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


KEYS = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "hot", ""]))


@settings(max_examples=8, deadline=None)
@given(
    st.lists(KEYS, min_size=1, max_size=60),
    st.lists(KEYS, max_size=6, unique=True),
    st.integers(1, 3),
    st.sampled_from(["left", "inner"]),
)
def test_join_unique_matches_plain_join_on_random_keys(spark, left_keys, right_keys, max_hot, how):
    left = spark.createDataFrame(list(enumerate(left_keys)), "row_no long, k string")
    right = spark.createDataFrame([(k, f"v{i}") for i, k in enumerate(right_keys)], "rk string, val string")
    got = join_unique(left, right, "k", "rk", how, spread_by="row_no", max_hot_keys=max_hot)
    want = left.join(right, left["k"].eqNullSafe(right["rk"]), how)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["f1", "f2", "f3"]), st.one_of(st.none(), st.sampled_from(["x", "y", "z"]))), min_size=1, max_size=40))
def test_order_dependent_steps_match_brute_force(spark, rows):
    data = [(i, f, k) for i, (f, k) in enumerate(rows)]
    df = spark.createDataFrame(data, "row_no long, source_file string, k string")
    by_file: dict[str, list[int]] = {}
    for i, f, _ in data:
        by_file.setdefault(f, []).append(i)
    kept = sorted(i for ids in by_file.values() for i in ids if i not in (min(ids), max(ids)))
    assert sorted(r.row_no for r in trim_edge_rows(df).collect()) == kept
    last_of: dict[object, int] = {}
    for i, _, k in data:
        last_of[k] = i
    assert sorted(r.row_no for r in keep_last(df, "k").collect()) == sorted(last_of.values())
    superseded = sorted(i for i, _, k in data if last_of[k] != i)
    assert sorted(r.row_no for r in superseded_rows(df, "k").collect()) == superseded


def test_report_helpers(spark):
    from fleetlens.operators import count_present, drop_total, sort_report

    df = spark.createDataFrame(
        [("b", "202302"), ("a", None), ("c", "202301"), (None, "202301")], "company string, end_month string"
    )
    assert count_present(df, "company").first()[0] == 3
    ordered = [(r.end_month, r.company) for r in sort_report(df, ["end_month", "company"]).collect()]
    assert ordered == [("202301", "c"), ("202301", None), ("202302", "b"), (None, "a")]
    totals = with_total(df, ["end_month"], [F.count("company").alias("n")])
    assert sorted((r.end_month or "", r.n) for r in drop_total(totals).collect()) == [("", 1), ("202301", 1), ("202302", 1)]


def test_connected_components_follow_long_chains_in_any_order(spark):
    falling = [1, *range(200, 1, -1)]
    shuffled = random.Random(3).sample(range(1, 201), 200)
    for chain in (falling, shuffled):
        vertices = spark.createDataFrame([(v,) for v in chain], "v long")
        edges = spark.createDataFrame(list(zip(chain, chain[1:])), "src long, dst long")
        assert {r.label for r in connected_components(vertices, edges).collect()} == {1}


def test_with_total_has_a_total_for_empty_input(spark):
    empty = spark.createDataFrame([], "k string, x long")
    got = with_total(empty, "k", [F.count("x").alias("n"), F.sum("x").alias("s")]).collect()
    assert [tuple(r) for r in got] == [(None, True, 0, None)]
