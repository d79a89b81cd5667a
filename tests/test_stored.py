"""Stored results: round trips through a fresh folder."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens.jobs import history

LEDGER_DDL = "segment string, month string, installs long, removals long, net long, cumulative long, is_total boolean"


def test_churn_build_then_reload(spark, data_root, store):
    path = f"{data_root}/sf0.001"
    built = history.churned_customers_build(spark, path, store=store).collect()
    assert history.churned_list_reload(spark, path, store=store).collect() == built
    assert built == history.churned_customers(spark, path).collect()


def test_trend_slice_reads_stored_ledger(spark, data_root, store):
    path = f"{data_root}/sf0.001"
    sliced = history.ledger_trend_slice(spark, path, from_year=2019, to_year=2020, metric="net", store=store)
    ledger = history.fleet_ledger(spark, path).filter(~F.col("is_total"))
    expected = sorted(
        (r.month, r.net, r.cumulative) for r in ledger.collect() if "2019" <= r.month[:4] <= "2020"
    )
    assert sorted(tuple(r) for r in sliced.collect()) == expected
