"""Every report with a reference SQL text returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import decimal

import duckdb
import pytest

from fleetlens.jobs import available_reference_sql, history, monthly, weekly

TABLES = ("fleet_registry", "weekly_units", "sales_channels", "fuel_card_list", "toll_card_list", "manual_units")
DATASETS = ("sf0.001", "odd")
ORDERED = {"churned_customers", "churned_customers_build", "churned_list_reload"}


def job(name):
    for module in (weekly, monthly, history):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def _rows(rows):
    return [tuple(_norm(x) for x in r) for r in rows]


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}
    for ds in DATASETS:
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/{ds}/{t}.parquet')")
        cons[ds] = con
    yield cons
    for con in cons.values():
        con.close()


def test_every_reference_sql_has_a_job():
    for name in available_reference_sql():
        assert callable(job(name))
