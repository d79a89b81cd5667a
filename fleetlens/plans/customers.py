"""Cross-source customer views: identity groups and reported-versus-registered units."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators import connected_components
from fleetlens.plans.lifecycle import installed_only


def identity_groups(sources: Sequence[DataFrame]) -> DataFrame:
    """Group customer name variants linked through shared business numbers.

    ``sources`` are DataFrames with ``company`` and ``biz_no``.  Names are
    the distinct non-null company texts; two names are linked when rows carry
    them with the same business number (null and ``-`` link nothing).  Each
    business number links its names to the smallest of them (a star, never all
    pairs), and connected components follow links to any depth.  Returns
    company, group_name (smallest name of the group) and group_size.
    """
    pairs = None
    for s in sources:
        p = s.select("company", "biz_no").filter(F.col("company").isNotNull())
        pairs = p if pairs is None else pairs.unionByName(p)
    pairs = pairs.distinct()
    names = pairs.select(F.col("company").alias("v")).distinct()
    linked = pairs.filter(F.col("biz_no").isNotNull() & (F.col("biz_no") != "-"))
    hubs = linked.groupBy("biz_no").agg(F.min("company").alias("hub"))
    edges = linked.join(hubs, "biz_no").select(F.col("company").alias("src"), F.col("hub").alias("dst"))
    labels = connected_components(names, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("v").alias("company"), F.col("label").alias("group_name"), "group_size"
    )


def snapshot_registry_gap(week_rows: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Reported weekly units per customer against active installed vehicles with a plate.

    Both sides are aggregated per name before the full outer join, so the
    join sees one row per customer and a dominant customer costs nothing
    extra.  A missing side counts 0.
    """
    weekly = (
        week_rows.filter(F.col("company").isNotNull())
        .groupBy("company")
        .agg(F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("weekly_units"))
    )
    active = (
        installed_only(lifecycle)
        .filter((F.col("in_use") == 1) & F.col("plate").isNotNull())
        .groupBy("company")
        .agg(F.count(F.lit(1)).alias("registry_active"))
    )
    joined = weekly.join(active, "company", "full")
    wu = F.coalesce("weekly_units", F.lit(0)).cast("long")
    ra = F.coalesce("registry_active", F.lit(0)).cast("long")
    return joined.select("company", wu.alias("weekly_units"), ra.alias("registry_active"), (wu - ra).alias("gap"))


@F.pandas_udf(T.StringType())
def compared_name(names: pd.Series) -> pd.Series:
    """Customer names as they are compared: one Unicode form, lower case, no white space, no legal form."""
    plain = names.map(lambda n: "".join(unicodedata.normalize("NFKC", n).lower().split()), na_action="ignore")
    return plain.str.replace("(주)", "", regex=False).str.replace("주식회사", "", regex=False)


def _one_letter_less(names: DataFrame, name: str) -> DataFrame:
    """Every row once with a hash of its compared name, and once for each letter left out."""
    text, length = F.col(f"_{name}"), F.length(f"_{name}")
    shorter = F.transform(
        F.sequence(F.lit(1), length), lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, length)))
    )
    return names.filter(length > 0).select(name, F.explode(F.array_distinct(F.array_append(shorter, F.xxhash64(text)))).alias("_near"))


def channel_candidates(weekly: DataFrame, channels: DataFrame) -> DataFrame:
    """For customers missing from the sales channel list, the entries probably meant.

    ``weekly`` and ``channels`` hold ``company`` and ``biz_no``.  An entry is
    a candidate if it shares a business number with the customer, or if one
    inserted, deleted or replaced letter at most tells their names apart
    (:func:`compared_name`).  Such names agree once a letter is left out of
    one or both, so they meet in an equi-join instead of comparing all pairs.
    """
    listed = channels.filter("company is not null").select(F.col("company").alias("candidate"), "biz_no").distinct()
    entries = listed.select("candidate").distinct()
    missing = (
        weekly.filter("company is not null").select("company", "biz_no").distinct()
        .join(entries, F.col("company") == F.col("candidate"), "left_anti")
    )
    numbered = "biz_no is not null and biz_no != '-'"
    shared = missing.filter(numbered).join(listed.filter(numbered), "biz_no").select("company", "candidate", F.lit(True).alias("_same"))
    names = missing.select("company").distinct().withColumn("_company", compared_name("company"))
    heads = entries.withColumn("_candidate", compared_name("candidate"))
    close = _one_letter_less(names, "company").join(_one_letter_less(heads, "candidate"), "_near")
    pairs = shared.unionByName(close.select("company", "candidate", F.lit(False).alias("_same")))
    found = pairs.groupBy("company", "candidate").agg(F.bool_or("_same").alias("same_biz_no"))
    measured = found.join(names, "company").join(heads, "candidate").withColumn("distance", F.levenshtein("_company", "_candidate"))
    near = (F.col("distance") <= 1) & (F.col("_company") != "") & (F.col("_candidate") != "")
    return measured.filter(F.col("same_biz_no") | near).select("company", "candidate", "distance", "same_biz_no")
