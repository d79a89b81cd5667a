"""Weekly movement: installs and removals per customer between weekly exports.

A weekly export lists, per customer, the units in service that week.  The
report compares two weeks by customer name, appends hand-entered counts for
customers the exports do not cover, attaches each customer's sales channel
and derives the new, expanded and contracted customer lists and the totals
per channel.  Comparison semantics follow the operator's spreadsheet habits:
customer names match exactly (a trailing space is another customer), null
names match each other, and a name listed twice multiplies rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions import split_delta
from fleetlens.operators import bind_columns, fill_defaults, trim_edge_rows, with_total
from fleetlens.rules import (
    ADJUSTMENT_BIZ_NO,
    ADJUSTMENT_RP_CODE,
    DEFAULT_CHANNEL,
    MISSING_TEXT,
    WEEKLY_REPORT_COLUMNS,
    WEEKLY_SERVICE_COLUMNS,
    WEEKLY_TOTAL_LABEL,
)

EXPORT_META = ("row_no", "source_file", "week_start", "exported_at")
COMPARE_COLUMNS = ("company", "rp_code", "biz_no", "curr_units", "prev_units", "installs", "removals")
REPORT_COLUMNS = COMPARE_COLUMNS + ("seq_no", "channel", "owner", "lead_source")


def ingest_exports(raw: DataFrame) -> DataFrame:
    """Clean weekly export lines: drop each file's first and last line, bind columns.

    The first line of every file is blank and the last one is the total row;
    every other line is kept as read (nulls, zero counts, repeated customers,
    untrimmed names).  The fifteen report columns are bound by position.
    """
    bound = bind_columns(raw, WEEKLY_REPORT_COLUMNS, keep=EXPORT_META)
    return trim_edge_rows(bound, by="source_file", order_by="row_no")


def week_rows(ingested: DataFrame, week: dt.date) -> DataFrame:
    """All export rows of one week, from every file of that week."""
    return ingested.filter(F.col("week_start") == F.lit(week))


def compare_weeks(curr: DataFrame, prev: DataFrame) -> DataFrame:
    """Each current-week row with its previous count, installs and removals.

    A current row matches every previous row of the same name (null matches
    null); unmatched rows get ``prev_units = 0``.  Customers present only in
    the previous week do not appear (see :func:`vanished_customers`).
    """
    c, p = curr.select("company", "rp_code", "biz_no", "units").alias("c"), prev.select("company", "units").alias("p")
    joined = c.join(p, F.col("c.company").eqNullSafe(F.col("p.company")), "left")
    prev_units = F.coalesce(F.col("p.units"), F.lit(0)).cast("long")
    installs, removals = split_delta(F.col("c.units"), prev_units)
    return joined.select(
        F.col("c.company").alias("company"),
        F.col("c.rp_code").alias("rp_code"),
        F.col("c.biz_no").alias("biz_no"),
        F.col("c.units").alias("curr_units"),
        prev_units.alias("prev_units"),
        installs.alias("installs"),
        removals.alias("removals"),
    )


def vanished_customers(curr: DataFrame, prev: DataFrame) -> DataFrame:
    """Previous-week rows whose name is absent this week, as full removals."""
    gone = prev.join(curr.select("company"), prev["company"].eqNullSafe(curr["company"]), "left_anti")
    units = F.coalesce(F.col("units"), F.lit(0)).cast("long")
    return gone.select(
        "company",
        "rp_code",
        "biz_no",
        F.lit(0).cast("long").alias("curr_units"),
        units.alias("prev_units"),
        F.lit(0).cast("long").alias("installs"),
        units.alias("removals"),
    )


def compare_weeks_with_vanished(curr: DataFrame, prev: DataFrame) -> DataFrame:
    """:func:`compare_weeks` plus customers that disappeared, counted as removing all units."""
    return compare_weeks(curr, prev).unionByName(vanished_customers(curr, prev))


def append_adjustments(diff: DataFrame, manual: DataFrame) -> DataFrame:
    """Append hand-entered unit counts as rows with the same count in both weeks.

    They raise the totals but show no movement.
    """
    units = F.col("units").cast("long")
    extra = manual.select(
        F.col("company"),
        F.lit(ADJUSTMENT_RP_CODE).alias("rp_code"),
        F.lit(ADJUSTMENT_BIZ_NO).alias("biz_no"),
        units.alias("curr_units"),
        units.alias("prev_units"),
        F.lit(0).cast("long").alias("installs"),
        F.lit(0).cast("long").alias("removals"),
    )
    return diff.select(*COMPARE_COLUMNS).unionByName(extra)


def grand_total(adjusted: DataFrame) -> DataFrame:
    """Sum of current and previous units over every row (nulls skipped)."""
    return adjusted.agg(
        F.sum("curr_units").cast("long").alias("total_curr_units"),
        F.sum("prev_units").cast("long").alias("total_prev_units"),
    )


def attach_channel_by_name(rows: DataFrame, channels: DataFrame) -> DataFrame:
    """Left-join sales channels on the exact company name.

    Adds ``seq_no``, ``channel``, ``owner``, ``lead_source`` as found (null
    when unmatched) and ``channel_matched`` (a channel row had this name).
    Repeated channel rows multiply report rows.
    """
    ch = channels.select(
        F.col("company").alias("_ch_company"),
        "seq_no",
        "channel",
        "owner",
        "lead_source",
        F.lit(True).alias("channel_matched"),
    )
    out = rows.join(ch, rows["company"] == ch["_ch_company"], "left").drop("_ch_company")
    return out.withColumn("channel_matched", F.coalesce("channel_matched", F.lit(False)))


def report_with_channels(adjusted: DataFrame, channels: DataFrame) -> DataFrame:
    """Weekly report rows with raw channel fields and the match flag (before defaults)."""
    filled = adjusted.select(
        *[
            F.coalesce(F.col(c), F.lit(MISSING_TEXT)).alias(c) if c in ("company", "rp_code", "biz_no") else F.col(c)
            for c in COMPARE_COLUMNS
        ]
    )
    return attach_channel_by_name(filled, channels)


def apply_report_defaults(rows: DataFrame) -> DataFrame:
    """Defaults for customers without a channel: seq 0, channel "일반", "-" elsewhere."""
    defaults = {"seq_no": 0, "channel": DEFAULT_CHANNEL, "owner": MISSING_TEXT, "lead_source": MISSING_TEXT}
    return fill_defaults(rows.select(*REPORT_COLUMNS), defaults)


def movement_report(adjusted: DataFrame, channels: DataFrame) -> DataFrame:
    """Weekly movement report: comparison rows with sales channel, owner and lead source."""
    return apply_report_defaults(report_with_channels(adjusted, channels))


def unmatched_customers(adjusted: DataFrame, channels: DataFrame) -> DataFrame:
    """Report rows whose channel fell back to the default (unmatched or blank)."""
    rows = report_with_channels(adjusted, channels)
    return rows.filter(F.col("channel").isNull()).select(
        "company", "curr_units", F.col("channel_matched").alias("matched")
    )


def new_customers(report: DataFrame) -> DataFrame:
    """Rows with installs this week and no units the week before."""
    return report.filter((F.col("installs") > 0) & (F.col("prev_units") == 0))


def expanded_customers(report: DataFrame) -> DataFrame:
    """Rows with installs this week and units the week before."""
    return report.filter((F.col("installs") > 0) & (F.col("prev_units") > 0))


def contracted_customers(report: DataFrame) -> DataFrame:
    """Rows whose removals exceed installs and that had units the week before."""
    return report.filter((F.col("removals") > F.col("installs")) & (F.col("prev_units") > 0))


def _list_flags() -> tuple[Column, Column, Column]:
    new = (F.col("installs") > 0) & (F.col("prev_units") == 0)
    expanded = (F.col("installs") > 0) & (F.col("prev_units") > 0)
    contracted = (F.col("removals") > F.col("installs")) & (F.col("prev_units") > 0)
    return new, expanded, contracted


def list_counts(report: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Numbers of new, expanded and contracted rows (optionally per ``by``), in one pass."""
    new, expanded, contracted = _list_flags()
    named = F.col("company").isNotNull()
    aggs = [
        F.count(F.when(named & new, 1)).alias("new_customers"),
        F.count(F.when(named & expanded, 1)).alias("expanded_customers"),
        F.count(F.when(named & contracted, 1)).alias("contracted_customers"),
    ]
    return report.groupBy(*by).agg(*aggs) if by else report.agg(*aggs)


def channel_movement(report: DataFrame) -> DataFrame:
    """Units, installs and removals summed per sales channel, with a grand total."""
    sums = [F.sum(c).cast("long").alias(c) for c in ("curr_units", "prev_units", "installs", "removals")]
    return with_total(report, ["channel"], sums)


def _weeks_of_files(lines: DataFrame) -> DataFrame:
    """Per export file and week: first and last line, and whether any file has the week before."""
    files = lines.groupBy("source_file").agg(
        F.min("row_no").alias("first"), F.max("row_no").alias("last"), F.collect_set("week_start").alias("weeks")
    )
    dated = files.select("source_file", "first", "last", F.explode("weeks").alias("week"))
    # Each file tells its own week about itself, and the next week that it is there.
    told = dated.select(
        F.explode(
            F.array(
                F.struct("week", F.struct("source_file", "first", "last").alias("file")),
                F.struct(F.date_add("week", 7).alias("week"), F.lit(None).alias("file")),
            )
        ).alias("t")
    ).select("t.*")
    weeks = told.groupBy("week").agg(F.collect_list("file").alias("files"), F.bool_or(F.col("file").isNull()).alias("has_previous"))
    return weeks.select("week", "has_previous", F.inline("files"))


def movement_history(exported: DataFrame) -> DataFrame:
    """Week-over-week comparison for every week whose previous week is present, from export lines as read.

    A week is present when any line of it was exported, even if only the
    blank first or the total line.

    Every line is sent once to its own week and once, with its count only, to
    the next.  Both meet in one shuffle by week and customer, so the lines are
    read twice: for the edges of each file and for their counts.
    """
    lines = bind_columns(exported, WEEKLY_REPORT_COLUMNS, keep=EXPORT_META)
    files = _weeks_of_files(lines).select(F.col("source_file").alias("_file"), F.col("week").alias("_week"), "first", "last", "has_previous")
    inner = lines.join(files, (F.col("source_file") == F.col("_file")) & (F.col("week_start") == F.col("_week"))).filter(
        (F.col("row_no") != F.col("first")) & (F.col("row_no") != F.col("last"))
    )
    sides = F.array(
        F.struct("week_start", F.lit(True).alias("current"), "rp_code", "biz_no", "units"),
        F.struct(
            F.date_add("week_start", 7).alias("week_start"), F.lit(False).alias("current"),
            F.lit(None).cast("string").alias("rp_code"), F.lit(None).cast("string").alias("biz_no"),
            F.coalesce("units", F.lit(0)).alias("units"),
        ),
    )
    sent = inner.select("company", "has_previous", F.explode(sides).alias("s")).filter(~F.col("s.current") | F.col("has_previous"))
    before = F.collect_list(F.when(~F.col("current"), F.col("units"))).over(Window.partitionBy("week_start", "company"))
    met = sent.select("company", "s.*").withColumn("_before", before).filter("current")
    paired = met.select("*", F.explode_outer("_before").alias("_prev")).withColumn("prev_units", F.coalesce("_prev", F.lit(0)).cast("long"))
    installs, removals = split_delta("units", "prev_units")
    return paired.select(
        "week_start", "company", "rp_code", "biz_no", F.col("units").alias("curr_units"), "prev_units",
        installs.alias("installs"), removals.alias("removals"),
    )


def list_counts_history(history: DataFrame) -> DataFrame:
    """New, expanded and contracted customer counts per week."""
    named = history.withColumn("company", F.coalesce("company", F.lit(MISSING_TEXT)))
    return list_counts(named, by=("week_start",))


def channel_trend(history: DataFrame, channels: DataFrame) -> DataFrame:
    """Installs and removals per (week, sales channel) across all weeks."""
    named = history.withColumn("company", F.coalesce("company", F.lit(MISSING_TEXT)))
    rows = attach_channel_by_name(named, channels).withColumn(
        "channel", F.coalesce("channel", F.lit(DEFAULT_CHANNEL))
    )
    return rows.groupBy("week_start", "channel").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("curr_units", "prev_units", "installs", "removals")]
    )


def duplicate_customers(ingested: DataFrame) -> DataFrame:
    """Customers listed more than once in the same week (exact names)."""
    return (
        ingested.filter(F.col("company").isNotNull())
        .groupBy("week_start", "company")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("units").cast("long").alias("units_sum"))
        .filter(F.col("rows") > 1)
    )


def units_by_service(ingested: DataFrame) -> DataFrame:
    """Per week, the total of units and of every service column."""
    cols = ("units",) + WEEKLY_SERVICE_COLUMNS
    return ingested.groupBy("week_start").agg(*[F.sum(c).cast("long").alias(c) for c in cols])


def channel_duplicates(channels: DataFrame) -> DataFrame:
    """Customers listed more than once in the sales channel list."""
    return (
        channels.filter(F.col("company").isNotNull())
        .groupBy("company")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("channel").alias("channels"))
        .filter(F.col("rows") > 1)
    )


def total_check(exported: DataFrame) -> DataFrame:
    """Per export file, whether its total line agrees with its customer lines.

    The total line is the last one, the first is blank; what lies between are
    customer lines.  Their sums are those of the whole file less its first and
    last line, so one aggregate reads every line once.  Null counts are 0.
    """
    counts = ("units", *WEEKLY_SERVICE_COLUMNS)
    lines = bind_columns(exported, WEEKLY_REPORT_COLUMNS, keep=EXPORT_META)
    line = F.struct("week_start", "company", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
    files = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(line, "row_no").alias("first"),
        F.max_by(line, "row_no").alias("last"),
        *[F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in counts],
    )
    inner = {c: F.when(F.col("n") > 2, F.col(c) - F.col(f"first.{c}") - F.col(f"last.{c}")).otherwise(0) for c in counts}
    wrong = sum((F.when(inner[c] != F.col(f"last.{c}"), 1).otherwise(0) for c in counts), F.lit(0))
    return files.select(
        "source_file",
        F.col("last.week_start").alias("week_start"),
        F.greatest(F.col("n") - 2, F.lit(0)).cast("long").alias("customer_lines"),
        F.coalesce(F.col("last.company") == WEEKLY_TOTAL_LABEL, F.lit(False)).alias("labelled"),
        F.col("last.units").alias("total_units"),
        inner["units"].cast("long").alias("sum_units"),
        wrong.cast("int").alias("wrong_columns"),
    ).withColumn("trusted", F.col("labelled") & (F.col("wrong_columns") == 0))
