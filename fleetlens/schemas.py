"""Declared schemas of the input tables and a check that inputs carry them.

Inputs are read by name, never by inference, so a renamed or retyped column in
an export fails fast with a clear message instead of surfacing as wrong counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fleetlens.rules import WEEKLY_REPORT_COLUMNS

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
_D = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FLEET_REGISTRY = _struct(
    ("row_no", _L),
    ("source_file", _S),
    ("car_id", _L),
    ("company", _S),
    ("biz_no", _S),
    ("rp_code", _S),
    ("contract_no", _S),
    ("plate", _S),
    ("model", _S),
    ("fuel_type", _S),
    ("service_name", _S),
    ("data_server", _S),
    ("in_use", _I),
    ("device_id", _S),
    ("service_type", _I),
    ("created_at", _TS),
    ("installed_at", _TS),
    ("last_ignition_at", _TS),
    ("updated_at", _TS),
    ("removed_at", _TS),
    ("activated_at", _TS),
    ("contract_start_raw", _S),
    ("contract_end_raw", _S),
)

WEEKLY_UNITS = _struct(
    ("row_no", _L),
    ("source_file", _S),
    ("week_start", _D),
    ("exported_at", _TS),
    *[(c, _S if i < 3 else _L) for i, c in enumerate(WEEKLY_REPORT_COLUMNS)],
)

SALES_CHANNELS = _struct(
    ("row_no", _L),
    ("seq_no", _L),
    ("company", _S),
    ("biz_no", _S),
    ("rp_code", _S),
    ("channel", _S),
    ("owner", _S),
    ("lead_source", _S),
)

FUEL_CARD_LIST = _struct(("row_no", _L), ("card_no", _S), ("plate", _S), ("fuel_card", _S))
TOLL_CARD_LIST = _struct(("row_no", _L), ("card_no", _S), ("plate", _S), ("toll_card", _S))
MANUAL_UNITS = _struct(("row_no", _L), ("company", _S), ("units", _L))
EXPORT_WORKBOOKS = _struct(
    ("file_no", _L), ("kind", _S), ("source_file", _S), ("exported_at", _TS), ("content", T.BinaryType())
)

TABLES: dict[str, T.StructType] = {
    "fleet_registry": FLEET_REGISTRY,
    "export_workbooks": EXPORT_WORKBOOKS,
    "weekly_units": WEEKLY_UNITS,
    "sales_channels": SALES_CHANNELS,
    "fuel_card_list": FUEL_CARD_LIST,
    "toll_card_list": TOLL_CARD_LIST,
    "manual_units": MANUAL_UNITS,
}


class SchemaMismatch(ValueError):
    """An input lacks a declared column or carries it with another type."""


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Check ``df`` against ``schema`` and return the declared columns in order.

    Missing columns raise :class:`SchemaMismatch`.  A column whose type differs
    but can be cast safely (for example ``int`` read where ``long`` is
    declared) is cast; anything else raises.  Extra columns are dropped.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise SchemaMismatch(f"{table}: missing required columns {missing}")
    cols = []
    for f in schema.fields:
        src = have[f.name]
        if src == f.dataType:
            cols.append(df[f.name])
        elif _widening(src, f.dataType):
            cols.append(df[f.name].cast(f.dataType).alias(f.name))
        else:
            raise SchemaMismatch(
                f"{table}.{f.name}: expected {f.dataType.simpleString()}, got {src.simpleString()}"
            )
    return df.select(*cols)


def _widening(src: T.DataType, dst: T.DataType) -> bool:
    ints = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(src, ints) and isinstance(dst, ints):
        return ints.index(type(src)) <= ints.index(type(dst))
    if isinstance(src, T.DateType) and isinstance(dst, T.TimestampNTZType):
        return True
    return isinstance(src, T.NullType)
