"""Generic, order-aware relational steps over DataFrames.

Exports are ordered files, but Spark rows have no order, so every step that
depends on file order takes an explicit ordering column (``row_no``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.joins import join_unique


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def keep_last(df: DataFrame, keys: str | Sequence[str], order_by: str = "row_no") -> DataFrame:
    """Keep the row with the largest ``order_by`` of every key; null keys form one group.

    Written as ``row_number() = 1`` over a window, which Spark turns into a
    partial top-1 (``WindowGroupLimit``) before the shuffle, so a hot key
    (null plates, say) ships one row per map task rather than all its rows.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(F.col(order_by).desc())
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def superseded_rows(df: DataFrame, keys: str | Sequence[str], order_by: str = "row_no") -> DataFrame:
    """Rows of a key that a later row (larger ``order_by``) of the same key replaces.

    Together with :func:`keep_last` this partitions ``df``.  The last
    position per key is a partial (map-side) aggregate joined back on the
    key (null keys match each other), so a key repeated on a large share of
    the rows is never buffered whole in one window partition; such a key
    joins its single aggregate row by broadcast instead.
    """
    k = _cols(keys)
    last_keys = [f"_k{i}" for i in range(len(k))]
    last = df.groupBy(*[F.col(c).alias(n) for c, n in zip(k, last_keys)]).agg(
        F.max(order_by).alias("_last"), F.count(F.lit(1)).alias("_rows")
    )
    joined = join_unique(df, last, k, last_keys, "inner", spread_by=order_by, left_counts="_rows")
    return joined.filter(F.col(order_by) < F.col("_last")).select(*df.columns)


def with_total(
    df: DataFrame,
    keys: str | Sequence[str],
    aggs: Sequence[Column],
    total_flag: str = "is_total",
) -> DataFrame:
    """Aggregate per ``keys`` and add one grand-total row, without subtotals.

    ``aggs`` are counts and sums.  The total is summed from the grouped rows
    and is there for an empty input too, with counts of 0 and null sums.  It
    carries null keys and ``is_total = true``, so a null group is never
    confused with it.  Null keys should be filtered out first when they must
    not count.
    """
    k = _cols(keys)
    groups = df.groupBy(*k).agg(*aggs)
    measures = [f for f in groups.schema.fields if f.name not in k]
    # Only counts can't be null.
    sums = [F.sum(f.name) if f.nullable else F.coalesce(F.sum(f.name), F.lit(0)) for f in measures]
    total = groups.agg(*[s.cast(f.dataType).alias(f.name) for s, f in zip(sums, measures)])
    names = [f.name for f in measures]
    return groups.select(*k, F.lit(False).alias(total_flag), *names).union(
        total.select(*[F.lit(None).cast(groups.schema[c].dataType).alias(c) for c in k], F.lit(True).alias(total_flag), *names)
    )


def trim_edge_rows(df: DataFrame, by: str = "source_file", order_by: str = "row_no") -> DataFrame:
    """Drop the first and last row (by ``order_by``) of every ``by`` group.

    Each export file opens with a blank line and closes with a total line.
    The per-file bounds are a small aggregate (one row per file), joined back
    on the file name; the rows themselves are never gathered per file.
    """
    bounds = df.groupBy(by).agg(F.min(order_by).alias("_first"), F.max(order_by).alias("_last"))
    return (
        df.join(bounds, on=by, how="inner")
        .filter((F.col(order_by) != F.col("_first")) & (F.col(order_by) != F.col("_last")))
        .select(*df.columns)
    )


def bind_columns(df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Name the report columns of ``df`` by position.

    ``keep`` columns (file name, line number...) are carried as they are; the
    remaining columns, in order, take ``names``.  Another width is rejected.
    """
    rest = [c for c in df.columns if c not in keep]
    if len(rest) != len(names):
        raise ValueError(f"expected {len(names)} report columns, found {len(rest)}: {rest}")
    return df.select(*[F.col(c) for c in keep], *[F.col(c).alias(n) for c, n in zip(rest, names)])


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls column by column (``{column: value}``)."""
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c)
            for c in df.columns
        ]
    )


def drop_total(df: DataFrame, total_flag: str = "is_total") -> DataFrame:
    """Remove the grand-total row added by :func:`with_total`."""
    return df.filter(~F.col(total_flag))


def sort_report(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Final report order: ascending by ``keys`` with nulls last (Spark's default puts them first)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in _cols(keys)])


def count_present(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """One row: the number of non-null values of ``column``."""
    return df.agg(F.count(column).alias(alias or f"{column}_count"))


def preview(df: DataFrame, n: int = 5, order_by: str = "row_no") -> DataFrame:
    """First ``n`` rows in file order (a top-k, not a full sort)."""
    return df.orderBy(F.col(order_by)).limit(n)
