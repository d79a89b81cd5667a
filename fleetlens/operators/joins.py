"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A left key is hot when it holds more than one in this many rows.  So there
# are never more hot keys than this, which bounds what is broadcast (the right
# side has one row per key).
MAX_HOT_KEYS = 1000


def _cond(left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str]) -> Column:
    cond = None
    for lk, rk in zip(left_keys, right_keys):
        eq = left[lk].eqNullSafe(right[rk])
        cond = eq if cond is None else cond & eq
    return cond


def join_unique(
    left: DataFrame,
    right: DataFrame,
    left_keys: str | Sequence[str],
    right_keys: str | Sequence[str],
    how: str = "left",
    spread_by: str | Sequence[str] | None = None,
    max_hot_keys: int = MAX_HOT_KEYS,
    left_counts: str | None = None,
) -> DataFrame:
    """Null-safe equi-join of ``left`` to ``right``, which has at most one row per key.

    Equal to ``left.join(right, <keys null-safe>, how)`` for ``how`` in
    ``left`` / ``inner``, but balanced when a key holds a large share of the
    left rows (many vehicles without a plate, a heavily repeated id):

    1. the left rows of every key are counted (combined before they move), so
       the keys that hold more than one in ``max_hot_keys`` of the rows are
       known and their right rows form a table of less than ``max_hot_keys`` rows;
    2. that table is broadcast and attached to the hot left rows where they
       are, without moving them to one task;
    3. one shuffle join attaches the other rows; hot rows take part with a
       spread key derived from ``spread_by`` (default: all left columns),
       so they are scattered evenly and match nothing there.

    ``right`` must not share column names with ``left``.  When ``right``
    already holds, in column ``left_counts``, the number of left rows of its
    key and has a row for every key that ``left`` repeats (it was aggregated
    from ``left``), those counts are used instead of counting again.
    """
    lk = [left_keys] if isinstance(left_keys, str) else list(left_keys)
    rk = [right_keys] if isinstance(right_keys, str) else list(right_keys)
    if how not in ("left", "inner"):
        raise ValueError("join_unique supports 'left' and 'inner' joins")
    overlap = set(left.columns) & set(right.columns)
    if overlap:
        raise ValueError(f"left and right share columns {sorted(overlap)}")
    spread_cols = left.columns if spread_by is None else ([spread_by] if isinstance(spread_by, str) else list(spread_by))

    found = right.withColumn("_found", F.lit(True))
    if left_counts is None:
        keys, left_counts = [f"_k{i}" for i in range(len(lk))], "_left_rows"
        counts = left.groupBy(*[F.col(c).alias(k) for c, k in zip(lk, keys)]).agg(F.count(F.lit(1)).alias("_left_rows"))
        counted = counts.join(found, _cond(counts, found, keys, rk), "left")
    else:
        keys, counted = rk, found
    rows, all_rows = F.col(left_counts), left.agg(F.count(F.lit(1))).scalar()
    is_hot = F.coalesce((rows > 1) & (rows * max_hot_keys > all_rows), F.lit(False))

    # Both uses of the right side keep the same columns, so Spark computes it once.
    hot = counted.filter(is_hot).select(*[F.col(c).alias(f"_b_{c}") for c in counted.columns], F.lit(True).alias("_is_hot"))
    attached = left.join(F.broadcast(hot), _cond(left, hot, lk, [f"_b_{k}" for k in keys]), "left")
    spread = F.when(
        F.col("_is_hot").isNotNull(), F.lit(1) + F.pmod(F.xxhash64(*[F.col(c) for c in spread_cols]), F.lit(2**31))
    ).otherwise(F.lit(0))
    with_spread = attached.withColumn("_spread_l", spread.cast("long"))
    # Right rows of hot keys were attached by broadcast; they get spread -1 so
    # the shuffle join never matches them.  (Derived from data rather than a
    # literal, so the spread stays a shuffle key instead of being folded away.)
    cold = counted.withColumn("_spread_r", F.when(is_hot, F.lit(-1)).otherwise(F.lit(0)).cast("long"))
    cond = _cond(with_spread, cold, lk, keys) & (with_spread["_spread_l"] == cold["_spread_r"])
    joined = with_spread.join(cold, cond, "left")

    out = joined.select(
        *[F.col(c) for c in left.columns],
        *[F.coalesce(F.col(f"_b_{c}"), F.col(c)).alias(c) for c in right.columns],
        F.coalesce(F.col("_b__found"), F.col("_found"), F.lit(False)).alias("_matched"),
    )
    if how == "inner":
        out = out.filter(F.col("_matched"))
    return out.drop("_matched")
