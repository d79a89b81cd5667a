"""Physical plans: no Python per row, no cartesian products, scans read only what they need."""

from __future__ import annotations

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from fleetlens.jobs import history, monthly, weekly

BATCH_REPORTS = [
    (weekly, "weekly_channel_movement"),
    (weekly, "weekly_movement_history"),
    (weekly, "weekly_channel_trend"),
    (monthly, "monthly_audit_counts"),
    (monthly, "intake_per_customer"),
    (monthly, "intake_counts_by_start"),
    (history, "customer_overview"),
    (history, "segment_reconciliation"),
    (history, "snapshot_registry_gap"),
    (history, "install_lag_quantiles"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", BATCH_REPORTS)
def test_no_python_rows_and_no_cartesian_product(spark, data_root, module, name):
    plan = _plan(getattr(module, name)(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan contains {bad}"


@pytest.mark.parametrize("module,name,table,most", [
    (history, "fleet_ledger", "fleet_registry", 1),
    (history, "fleet_ledger_all_months", "fleet_registry", 1),
    (history, "segment_reconciliation", "fleet_registry", 1),
    (weekly, "weekly_movement_history", "weekly_units", 2),
    (weekly, "weekly_list_counts_history", "weekly_units", 2),
    (weekly, "weekly_channel_trend", "weekly_units", 2),
])
def test_large_tables_are_scanned_no_more_than_needed(spark, data_root, module, name, table, most):
    plan = _plan(getattr(module, name)(spark, f"{data_root}/sf0.001"))
    assert 0 < sum("FileScan parquet" in line and f"{table}.parquet" in line for line in plan.splitlines()) <= most


@pytest.mark.parametrize("name", ["intake_per_channel", "intake_per_customer", "monthly_audit_counts", "intake_cohort"])
def test_intake_counts_write_one_narrow_checkpoint(spark, data_root, monkeypatch, name):
    written = []
    keep = DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df, *args: written.append(df.columns) or keep(df, *args))
    getattr(monthly, name)(spark, f"{data_root}/sf0.001")
    assert len(written) == 1 and len(written[0]) <= 11


@pytest.mark.parametrize("name", ["intake_per_channel", "monthly_intake_report"])
def test_vehicles_are_flagged_without_columns_of_the_lists_alone(spark, data_root, monkeypatch, name):
    plans = []
    keep = DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df, *args: plans.append(_plan(df)) or keep(df, *args))
    getattr(monthly, name)(spark, f"{data_root}/sf0.001")
    scans = [line for line in plans[0].splitlines() if "FileScan parquet" in line and "fleet_registry.parquet" in line]
    assert 0 < len(scans) <= 5
    assert not any(column in scan for scan in scans for column in ("biz_no", "company", "model"))


def test_scan_reads_only_needed_columns(spark, data_root):
    df = monthly.registry_preview(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    read_schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    for col in ("row_no", "car_id", "company", "plate"):
        assert col in read_schema
    for col in ("model", "contract_end_raw", "device_id"):
        assert col not in read_schema


def test_week_filter_reaches_the_scan(spark, data_root):
    plan = _plan(weekly.weekly_compare(spark, f"{data_root}/sf0.001"))
    scans = [line for line in plan.splitlines() if line.startswith("PushedFilters:") or " PushedFilters:" in line]
    assert len(scans) == plan.count("ReadSchema:") > 0
    assert all("In(week_start, [2024-07-22,2024-07-29])" in scan for scan in scans)
    for week in ("2024-07-22", "2024-07-29"):
        assert any(f"EqualTo(week_start,{week})" in scan for scan in scans)


def test_keep_last_is_a_partial_top1(spark, data_root):
    plan = _plan(monthly.vehicle_cards(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_lifecycle_needs_no_shuffle(spark, data_root):
    from fleetlens.plans.lifecycle import vehicle_lifecycle
    from fleetlens.sources import tables

    plan = _plan(vehicle_lifecycle(tables.fleet_registry(spark, f"{data_root}/sf0.001")))
    assert "Exchange" not in plan


def test_hot_business_number_is_split_by_adaptive_skew_join(spark):
    from pyspark.sql import functions as F

    from fleetlens.plans import intake

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # Business numbers are made up for the test; one of them is on a third of the rows.
        hot = F.lit("100-00-00001")
        cohort = spark.range(30000).select(
            F.col("id").alias("car_id"),
            F.when(F.col("id") % 3 == 0, hot).otherwise((F.col("id") % 700).cast("string")).alias("biz_no"),
        ).checkpoint()
        channels = spark.createDataFrame(
            [("100-00-00001", "direct", "o1", "l"), ("100-00-00001", "agency", "o2", None)]
            + [(str(i), "c", "o", "l") for i in range(0, 700, 3)],
            "biz_no string, channel string, owner string, lead_source string",
        )
        out = intake.attach_channel_by_biz_no(cohort, channels)
        assert out.count() == 40000
        out.collect()
        assert "SortMergeJoin(skew=true)" in _plan(out)
    finally:
        for k in settings:
            spark.conf.unset(k)
