"""Monthly intake: the month's new vehicles, with audits of the registry.

Steps, in order: keep the last registry row of every vehicle id; keep the
last card of every plate in each card list; attach cards to vehicles by
cleaned plate; split active vehicles into valid ones and ones to review;
remove valid vehicles whose cleaned plate clashes with another; find the
month's anchor id and take every clean vehicle at or above it; attach the
sales channel by business number.

Deduplication happens before the card joins, so no join multiplies rows
that a later "keep last" would have to remove.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import clean_plate, grace_cutoff, has_device, ntz
from fleetlens.operators import join_unique, keep_last, superseded_rows, with_total
from fleetlens.rules import (
    API_SERVICE_TYPE,
    DEFAULT_CHANNEL,
    MISSING_TEXT,
    PLATE_TOKENS_SHORT,
    REVIEW_EXEMPT_FUEL_CARDS,
    REVIEW_EXEMPT_TOLL_CARDS,
    REVIEW_GRACE_DAYS,
    VALID_FUEL_CARDS,
    VALID_TOLL_CARDS,
)

DEFAULT_START = dt.date(2024, 7, 1)

# The registry columns that the intake and its audits use.
INTAKE_COLUMNS = (
    "row_no", "car_id", "company", "biz_no", "rp_code", "contract_no", "plate", "model", "fuel_type",
    "service_name", "data_server", "in_use", "device_id", "service_type", "created_at", "installed_at",
)

FLAG_COLUMNS = ("valid", "to_review", "plate_conflict", "clean")

REPORT_COLUMNS = (
    "company", "biz_no", "rp_code", "contract_no", "car_id", "plate", "model", "fuel_type",
    "created_at", "installed_at", "device_id", "service_name", "data_server", "channel", "owner", "lead_source",
)


def latest_ids(registry: DataFrame) -> DataFrame:
    """The last row number of every vehicle id (a plain aggregate)."""
    return registry.groupBy("car_id").agg(F.max("row_no").alias("row_no"))


def latest_vehicles(registry: DataFrame) -> DataFrame:
    """Full registry row of the last line of every vehicle id."""
    return keep_last(registry, "car_id", "row_no")


def link_marks(registry: DataFrame) -> DataFrame:
    """Registry rows that only tell whether a device ("1") and an API link are recorded, else null.

    The flags need no more, and serials hardly compress when the rows are moved.
    """
    return registry.withColumns({
        "device_id": F.when(has_device("device_id"), F.lit("1")),
        "service_type": F.when(F.col("service_type") == API_SERVICE_TYPE, F.col("service_type")),
    })


def duplicate_ids(registry: DataFrame) -> DataFrame:
    """Registry rows superseded by a later row with the same vehicle id."""
    return superseded_rows(registry.select("car_id", "row_no"), "car_id", "row_no")


def card_index(fuel_cards: DataFrame, toll_cards: DataFrame) -> DataFrame:
    """One row per plate of either card list with its last fuel and toll card.

    Plates compare as exact text and null plates form one group.
    """
    fuel = keep_last(fuel_cards.select("plate", "fuel_card", "row_no"), "plate").drop("row_no")
    toll = keep_last(toll_cards.select("plate", "toll_card", "row_no"), "plate").drop("row_no")
    f, t = fuel.alias("f"), toll.alias("t")
    joined = f.join(t, F.col("f.plate").eqNullSafe(F.col("t.plate")), "full")
    return joined.select(
        F.coalesce(F.col("f.plate"), F.col("t.plate")).alias("plate"),
        F.col("f.fuel_card").alias("fuel_card"),
        F.col("t.toll_card").alias("toll_card"),
    )


def _is(col: str, values: Sequence[str]):
    return F.coalesce(F.col(col).isin(*values), F.lit(False)) if values else F.lit(False)


def is_valid(
    fuel_values: Sequence[str] = VALID_FUEL_CARDS, toll_values: Sequence[str] = VALID_TOLL_CARDS
):
    """Active and with a device, a maker API link or a qualifying card (null tests are false)."""
    linked = (
        has_device("device_id")
        | F.coalesce(F.col("service_type") == API_SERVICE_TYPE, F.lit(False))
        | _is("fuel_card", fuel_values)
        | _is("toll_card", toll_values)
    )
    return F.coalesce(F.col("in_use") == 1, F.lit(False)) & linked


def needs_review(
    start: dt.date,
    grace_days: int = REVIEW_GRACE_DAYS,
    exempt_fuel: Sequence[str] = REVIEW_EXEMPT_FUEL_CARDS,
    exempt_toll: Sequence[str] = REVIEW_EXEMPT_TOLL_CARDS,
):
    """Active, with no device, API link or exempting card, created before the cutoff."""
    return (
        F.coalesce(F.col("in_use") == 1, F.lit(False))
        & ~has_device("device_id")
        & ~F.coalesce(F.col("service_type") == API_SERVICE_TYPE, F.lit(False))
        & F.coalesce(F.col("created_at") < grace_cutoff(start, grace_days), F.lit(False))
        & ~_is("fuel_card", exempt_fuel)
        & ~_is("toll_card", exempt_toll)
    )


def flag_fleet(
    vehicles: DataFrame,
    cards: DataFrame,
    start: dt.date,
    tokens: Sequence[str] = PLATE_TOKENS_SHORT,
    fuel_values: Sequence[str] = VALID_FUEL_CARDS,
    toll_values: Sequence[str] = VALID_TOLL_CARDS,
) -> DataFrame:
    """One row per latest vehicle with its cards and the monthly audit flags.

    Adds ``plate_clean``, ``fuel_card``, ``toll_card``, ``valid``,
    ``to_review``, ``plate_conflict`` (valid and clashing) and ``clean``
    (valid and not clashing).  Every audit list is a filter of this table.
    ``fuel_values`` and ``toll_values`` are the card kinds that make a vehicle valid.

    Cards are found by cleaned plate, so a vehicle's cards, and with them
    whether its cards make it valid, depend only on its cleaned plate.  The
    vehicles are therefore aggregated per cleaned plate once (rows, active
    rows, active rows with a device or API link), that small table is joined
    to the card index, which gives the number of valid vehicles sharing each
    plate, and a single join brings cards and that number back to the
    vehicles.  The per-plate row counts double as the hot-key statistics of
    that join, so a hot plate value (vehicles without a plate) is spread.
    """
    v = vehicles.withColumn("plate_clean", clean_plate("plate", tokens))
    v = v.withColumn("_noted", ~F.coalesce(F.col("plate") == F.col("plate_clean"), F.lit(False)))
    active = F.coalesce(F.col("in_use") == 1, F.lit(False))
    self_linked = has_device("device_id") | F.coalesce(F.col("service_type") == API_SERVICE_TYPE, F.lit(False))
    per_plate = v.groupBy(F.col("plate_clean").alias("_pk")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(active, 1)).alias("_active"),
        F.count(F.when(active & self_linked, 1)).alias("_active_linked"),
    )
    c = cards.select(F.col("plate").alias("_card_plate"), "fuel_card", "toll_card")
    keyed = per_plate.join(c, per_plate["_pk"].eqNullSafe(c["_card_plate"]), "left")
    card_ok = _is("fuel_card", fuel_values) | _is("toll_card", toll_values)
    keyed = keyed.select(
        "_pk", "_rows", "fuel_card", "toll_card",
        F.when(card_ok, F.col("_active")).otherwise(F.col("_active_linked")).alias("_shared"),
    ).filter((F.col("_rows") > 1) | F.col("fuel_card").isNotNull() | F.col("toll_card").isNotNull())
    joined = join_unique(v, keyed, "plate_clean", "_pk", "left", spread_by="car_id", left_counts="_rows")
    with_flags = joined.withColumns({"valid": is_valid(fuel_values, toll_values), "to_review": needs_review(start)})
    conflict = F.col("valid") & F.coalesce(F.col("_shared") > 1, F.lit(False)) & F.col("_noted")
    return (
        with_flags.withColumn("plate_conflict", conflict)
        .withColumn("clean", F.col("valid") & ~F.col("plate_conflict"))
        .drop("_noted", "_pk", "_rows", "_shared")
    )


def cohort_anchor(clean: DataFrame, start: dt.date) -> DataFrame:
    """One row: the lowest clean-fleet id created and installed on or after ``start`` (null if none)."""
    s = ntz(start)
    return clean.filter((F.col("created_at") >= s) & (F.col("installed_at") >= s)).agg(
        F.min("car_id").alias("anchor_car_id")
    )


def intake_cohort(clean: DataFrame, start: dt.date) -> DataFrame:
    """Clean-fleet vehicles whose id is at or above the anchor (an id threshold, no upper bound).

    The anchor is a scalar subquery, so Spark computes it first and filters
    with it as a constant; no row is joined to it.
    """
    return clean.filter(F.col("car_id") >= cohort_anchor(clean, start).scalar())


def with_registry_columns(vehicles: DataFrame, registry: DataFrame) -> DataFrame:
    """Vehicles with the columns of their last row in ``registry`` that they lack (null ids match each other)."""
    lacking = [c for c in registry.columns if c not in vehicles.columns]
    rows = latest_vehicles(registry).select(F.col("car_id").alias("_row_id"), *lacking)
    return vehicles.join(rows, vehicles["car_id"].eqNullSafe(rows["_row_id"])).drop("_row_id")


def attach_channel_by_biz_no(rows: DataFrame, channels: DataFrame) -> DataFrame:
    """Left-join every sales channel row with an equal business number (null matches null)."""
    ch = channels.select(F.col("biz_no").alias("_ch_biz_no"), "channel", "owner", "lead_source")
    return rows.join(ch, rows["biz_no"].eqNullSafe(ch["_ch_biz_no"]), "left").drop("_ch_biz_no")


def channel_counts(vehicles: DataFrame, channels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """What :func:`attach_channel_by_biz_no` would give, counted per ``by`` and channel without building its rows.

    Vehicles and channel rows are each counted per business number first
    (null is one too), and the counts are multiplied where they meet.  The
    many vehicles and channel rows without a business number are therefore
    two counts, not all their pairs.  ``rows`` counts report rows and
    ``vehicles`` those with a plate; ``channel`` is null where none is on record.
    """
    fleet = vehicles.groupBy("biz_no", *by).agg(F.count(F.lit(1)).alias("_rows"), F.count("plate_clean").alias("_plates"))
    entries = channels.groupBy(F.col("biz_no").alias("_ch_biz_no"), "channel").agg(F.count(F.lit(1)).alias("_entries"))
    met = fleet.join(entries, fleet["biz_no"].eqNullSafe(entries["_ch_biz_no"]), "left")
    times = F.coalesce("_entries", F.lit(1))
    return met.groupBy(*by, "channel").agg(F.sum(F.col("_rows") * times).alias("rows"), F.sum(F.col("_plates") * times).alias("vehicles"))


def intake_report(cohort_with_channel: DataFrame) -> DataFrame:
    """Report columns with defaults: device "0", service "-", channel "일반", lead "-"."""
    return cohort_with_channel.select(
        "company", "biz_no", "rp_code", "contract_no", "car_id",
        F.col("plate_clean").alias("plate"),
        "model", "fuel_type", "created_at", "installed_at",
        F.coalesce("device_id", F.lit("0")).alias("device_id"),
        F.coalesce("service_name", F.lit(MISSING_TEXT)).alias("service_name"),
        "data_server",
        F.coalesce("channel", F.lit(DEFAULT_CHANNEL)).alias("channel"),
        "owner",
        F.coalesce("lead_source", F.lit(MISSING_TEXT)).alias("lead_source"),
    )


@dataclass(frozen=True)
class MonthlyIntake:
    """Every list of one monthly intake run, derived on use from one flagged vehicle table.

    ``flags`` comes from :func:`flag_fleet` with the same ``start``.  It needs
    only the columns of the lists that are used.  Callers that read it more
    than once (several lists, or the anchor and the vehicles from it on)
    checkpoint it first.  With ``registry``, the vehicles of the intake and
    those to review take the columns that ``flags`` lacks from its rows.
    """

    flags: DataFrame
    channels: DataFrame
    start: dt.date = DEFAULT_START
    registry: DataFrame | None = None

    def _flagged(self, flag: str) -> DataFrame:
        return self.flags.filter(F.col(flag)).drop(*FLAG_COLUMNS)

    @property
    def valid(self) -> DataFrame:
        return self._flagged("valid")

    @property
    def to_review(self) -> DataFrame:
        found = self._flagged("to_review")
        if self.registry is None:
            return found
        # All that a card does is to excuse a vehicle, so the other tests hold for the registry rows too.
        return with_registry_columns(found, self.registry.filter(needs_review(self.start, exempt_fuel=(), exempt_toll=())))

    @property
    def plate_conflicts(self) -> DataFrame:
        return self._flagged("plate_conflict")

    @property
    def clean(self) -> DataFrame:
        return self._flagged("clean")

    @property
    def anchor(self) -> DataFrame:
        return cohort_anchor(self.clean, self.start)

    @property
    def cohort(self) -> DataFrame:
        found = intake_cohort(self.clean, self.start)
        if self.registry is None:
            return found
        # Rows below the anchor belong to older vehicles and stay where they are.
        return with_registry_columns(found, self.registry.filter(F.col("car_id") >= self.anchor.scalar()))

    @property
    def with_channel(self) -> DataFrame:
        return attach_channel_by_biz_no(self.cohort, self.channels)

    @property
    def missing_channel(self) -> DataFrame:
        return self.with_channel.filter(F.col("channel").isNull())

    @property
    def report(self) -> DataFrame:
        return intake_report(self.with_channel)


def audit_counts(registry: DataFrame, run: MonthlyIntake) -> DataFrame:
    """Headline counts of one intake run in a single row.

    One aggregation over the flagged vehicles gives the list sizes; the
    registry size, the intake size and the missing-channel count join it as
    scalar subqueries.  Superseded registry rows are the registry rows minus
    the latest ones (exactly one row per vehicle id is the latest).
    """
    registry_rows = registry.agg(F.count(F.lit(1))).scalar()
    cohort = run.cohort
    intake = cohort.agg(F.count(F.lit(1))).scalar()
    unmatched = channel_counts(cohort, run.channels).filter(F.col("channel").isNull())
    missing = unmatched.agg(F.coalesce(F.sum("rows"), F.lit(0))).scalar()
    flag_counts = run.flags.agg(
        F.count(F.lit(1)).alias("_latest"),
        F.count(F.when(F.col("valid"), 1)).alias("valid"),
        F.count(F.when(F.col("to_review"), 1)).alias("to_review"),
        F.count(F.when(F.col("plate_conflict"), 1)).alias("plate_conflicts"),
        F.count(F.when(F.col("clean"), 1)).alias("clean"),
    )
    return flag_counts.select(
        registry_rows.alias("registry_rows"),
        (registry_rows - F.col("_latest")).alias("duplicate_ids"),
        "valid",
        "to_review",
        "plate_conflicts",
        "clean",
        intake.alias("intake"),
        missing.alias("missing_channel"),
    )


def _vehicles_with_total(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    named = counts.withColumn("channel", F.coalesce("channel", F.lit(DEFAULT_CHANNEL)))
    return with_total(named, keys, [F.coalesce(F.sum("vehicles"), F.lit(0)).alias("vehicles")])


def intake_per_channel(cohort: DataFrame, channels: DataFrame) -> DataFrame:
    """Intake vehicles with a plate per sales channel, with a total."""
    return _vehicles_with_total(channel_counts(cohort, channels), ["channel"])


def intake_per_customer(cohort: DataFrame, channels: DataFrame) -> DataFrame:
    """Intake vehicles with a plate per (customer, channel), with one grand total and no subtotals."""
    named = cohort.filter(F.col("company").isNotNull())
    return _vehicles_with_total(channel_counts(named, channels, ["company"]), ["company", "channel"])


def review_backlog(to_review: DataFrame) -> DataFrame:
    """Vehicles awaiting review per (customer, business number), oldest creation first seen."""
    return to_review.groupBy("company", "biz_no").agg(
        F.count(F.lit(1)).alias("vehicles"), F.min("created_at").alias("oldest_created_at")
    )


def intake_counts_by_start(clean: DataFrame, starts: Sequence[dt.date]) -> DataFrame:
    """Anchor id and intake size for several start dates, in two passes over the clean fleet.

    Each vehicle qualifies as an anchor candidate for every start at or
    before both its creation and install time; the per-start minimum is the
    anchor.  The anchors (one per start, so bounded by ``starts``) travel as a
    scalar array, and each vehicle counts towards every start whose anchor it
    reaches.  No per-start job and no join with a range condition.
    """
    spark = clean.sparkSession
    dates = F.array(*[F.lit(s) for s in starts])
    created, installed = F.col("created_at"), F.col("installed_at")
    candidates = clean.select(
        "car_id",
        F.explode(
            F.filter(dates, lambda s: (created >= s.cast("timestamp_ntz")) & (installed >= s.cast("timestamp_ntz")))
        ).alias("start"),
    )
    anchors = candidates.groupBy("start").agg(F.min("car_id").alias("anchor_car_id"))
    anchor_list = anchors.agg(F.collect_list(F.struct("start", "anchor_car_id")).alias("a")).scalar()
    counts = (
        clean.select("car_id", anchor_list.alias("_anchors"))
        .select(F.explode(F.filter("_anchors", lambda a: a["anchor_car_id"] <= F.col("car_id"))).alias("a"))
        .groupBy(F.col("a.start").alias("start"))
        .agg(F.count(F.lit(1)).alias("intake"))
    )
    params = spark.createDataFrame([(s,) for s in starts], "start date")
    return (
        params.join(anchors, "start", "left")
        .join(counts, "start", "left")
        .select("start", "anchor_car_id", F.coalesce("intake", F.lit(0)).cast("long").alias("intake"))
    )
