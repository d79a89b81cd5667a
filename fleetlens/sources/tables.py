"""Readers for the fleet tables stored as Parquet.

Each table lives at ``<path>/<name>.parquet`` (a file or a folder of part
files).  Reads use the declared schema, so Catalyst prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.schemas import TABLES, SchemaMismatch, conform


def table_path(path: str, name: str) -> str:
    """Location of table ``name`` under ``path``."""
    return f"{path.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read table ``name`` under ``path`` and check it against its schema."""
    if name not in TABLES:
        raise KeyError(f"unknown table {name!r}; known: {sorted(TABLES)}")
    return conform(spark.read.parquet(table_path(path, name)), TABLES[name], name)


def fleet_registry(spark: SparkSession, path: str) -> DataFrame:
    """The vehicle registry export."""
    return read_table(spark, path, "fleet_registry")


def weekly_units(spark: SparkSession, path: str) -> DataFrame:
    """The weekly unit-count export lines."""
    found = spark.read.parquet(table_path(path, "weekly_units"))
    extra = set(found.columns) - set(TABLES["weekly_units"].fieldNames())
    if extra:
        raise SchemaMismatch(f"weekly_units: exports are wider than the fifteen report columns: {sorted(extra)}")
    return conform(found, TABLES["weekly_units"], "weekly_units")


def sales_channels(spark: SparkSession, path: str) -> DataFrame:
    """The sales channel list."""
    return read_table(spark, path, "sales_channels")


def fuel_card_list(spark: SparkSession, path: str) -> DataFrame:
    """The fuel card list."""
    return read_table(spark, path, "fuel_card_list")


def toll_card_list(spark: SparkSession, path: str) -> DataFrame:
    """The toll card list."""
    return read_table(spark, path, "toll_card_list")


def manual_units(spark: SparkSession, path: str) -> DataFrame:
    """Unit counts entered by hand."""
    return read_table(spark, path, "manual_units")


def export_workbooks(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Uploaded workbooks of one kind: ``weekly``, ``registry``, ``fuel_card`` or ``toll_card``."""
    return read_table(spark, path, "export_workbooks").filter(F.col("kind") == kind)
