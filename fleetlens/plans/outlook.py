"""What comes next: expected installs, removals and fleet per segment, and customers at risk of leaving."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions import end_date, ntz, parse_contract_date, start_time
from fleetlens.operators import drop_total, keep_last
from fleetlens.plans.lifecycle import installed_only, vehicle_lifecycle
from fleetlens.rules import LEDGER_SEGMENTS, SEGMENT_EXTERNAL

#: Months whose trend and seasons a forecast learns from.
LEARNED = 36
#: Part of the trend that is carried on; growth seldom lasts in full.
CARRIED = 0.7


def _number(month: Column) -> Column:
    """Months since year 0 of a ``yyyyMM`` text."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 5, 2).cast("int") - 1


def _name(number: Column) -> Column:
    return F.format_string("%04d%02d", F.floor(number / 12).cast("int"), number % 12 + 1)


def fleet_forecast(ledgers: DataFrame, origins: Sequence[str], ahead: int = 12) -> DataFrame:
    """Expected installs, removals and fleet of every segment in the ``ahead`` months after each origin.

    ``ledgers`` are those of :func:`fleetlens.plans.ledger.all_ledgers` with
    all months.  A forecast starts from the mean of the last twelve months up
    to its origin and carries on part of the trend, times the season that the
    calendar month had in the last three years.  Later months have no say.
    """
    rows = drop_total(ledgers).select("segment", _number("month").alias("at"), "installs", "removals", "net")
    spark = ledgers.sparkSession
    asked = spark.createDataFrame([(s, o) for s in LEDGER_SEGMENTS for o in origins], "segment string, origin string")
    # One row per segment and origin: its months so far as a list, so the ledgers are read once.
    known = (
        asked.join(rows, "segment", "left")
        .withColumn("from", _number("origin"))
        .groupBy("segment", "origin", "from")
        .agg(
            F.collect_list(F.when(F.col("at") <= F.col("from"), F.struct("at", "installs", "removals"))).alias("months"),
            F.coalesce(F.sum(F.when(F.col("at") <= F.col("from"), F.col("net"))), F.lit(0)).alias("now"),
        )
    )
    first = F.greatest(F.coalesce(F.array_min(F.transform("months", lambda m: m["at"])), F.col("from")), F.col("from") - LEARNED + 1)
    past = known.select("segment", "origin", "from", "months", F.explode(F.sequence(first, F.col("from"))).alias("at"))
    of_month = F.get(F.filter("months", lambda m: m["at"] == F.col("at")), F.lit(0))
    past = past.select(
        "segment", "origin", "from", "at",
        F.explode(F.create_map(*[x for c in ("installs", "removals") for x in (F.lit(c), F.coalesce(of_month[c], F.lit(0)))])).alias("kind", "n"),
    )
    trend = past.groupBy("segment", "origin", "from", "kind").agg(
        F.avg(F.when(F.col("at") > F.col("from") - 12, F.col("n"))).alias("level"),
        F.coalesce(F.regr_slope("n", "at"), F.lit(0.0)).alias("slope"),
        F.regr_intercept("n", "at").alias("base"),
    )
    on_line = F.col("base") + F.col("slope") * F.col("at")
    # One more year without a season keeps a single odd month from counting in full.
    season = (
        past.join(trend, ["segment", "origin", "from", "kind"])
        .groupBy("segment", "origin", "kind", (F.col("at") % 12).alias("of_year"))
        .agg(((F.sum(F.when(on_line > 1, F.col("n") / on_line).otherwise(1.0)) + 1) / (F.count(F.lit(1)) + 1)).alias("season"))
    )
    future = trend.select("*", F.explode(F.sequence(F.lit(1), F.lit(ahead))).alias("step")).withColumn("of_year", (F.col("from") + F.col("step")) % 12)
    expected = F.greatest((F.col("level") + CARRIED * F.col("slope") * (F.col("step") + 5.5)) * F.coalesce("season", F.lit(1.0)), F.lit(0.0))
    numbers = (
        future.join(season, ["segment", "origin", "kind", "of_year"], "left")
        .groupBy("segment", "origin", "from", "step")
        .agg(*[F.sum(F.when(F.col("kind") == c, expected)).alias(c) for c in ("installs", "removals")])
    )
    so_far = numbers.groupBy("segment", "origin").agg(F.array_sort(F.collect_list(F.struct("step", "from", "installs", "removals"))).alias("steps"))
    each = so_far.join(known.select("segment", "origin", "now"), ["segment", "origin"]).select("*", F.explode("steps").alias("s"))
    change = F.aggregate(
        F.slice("steps", 1, F.col("s.step")), F.lit(0.0), lambda total, s: total + s["installs"] - s["removals"]
    )
    return each.select(
        "segment", "origin", _name(F.col("s.from") + F.col("s.step")).alias("month"), "s.installs", "s.removals",
        (F.col("now") + change).alias("fleet"),
    )


def churn_risk(registry: DataFrame, dates: Sequence[dt.date], months: int = 6, certainty: float = 1.0) -> DataFrame:
    """Risk of every external customer to have no vehicle left ``months`` after each date.

    A customer's vehicles tend to leave together.  Their common chance to
    leave is uncertain: it is known from the ``months`` before the date, from
    the customer's own vehicles and, worth ``certainty`` vehicles, from those of
    all.  The risk is the chance that all leave, over what that common chance
    may be.  Starts and ends from the date on have no say.
    """
    latest = keep_last(registry, "car_id")
    ended = end_date("in_use", "updated_at", "last_ignition_at", parse_contract_date("contract_end_raw"), "removed_at")
    times = latest.select(
        F.col("row_no").alias("_row"), start_time("created_at", "installed_at").alias("started"), ended.alias("ended")
    )
    cars = installed_only(vehicle_lifecycle(latest)).filter(F.col("segment") == SEGMENT_EXTERNAL)
    cars = cars.join(times, F.col("row_no") == F.col("_row")).filter(
        F.col("started").isNotNull() & ((F.col("in_use") == 1) | ((F.col("in_use") == 0) & F.col("ended").isNotNull()))
    )
    asked = F.array(*[F.struct(F.lit(d).alias("as_of"), ntz(d).alias("now"), F.add_months(F.lit(d), -months).cast("timestamp_ntz").alias("before")) for d in dates])
    dated = cars.select("company", "started", "ended", F.explode(asked).alias("d")).select("company", "started", "ended", "d.*")

    def serving(at: str) -> Column:
        return (F.col("started") < F.col(at)) & (F.col("ended").isNull() | (F.col("ended") >= F.col(at)))

    customers = dated.groupBy("as_of", "company").agg(
        F.count_if(serving("now")).alias("vehicles"),
        F.count_if(serving("before")).alias("had"),
        F.count_if(serving("before") & ~serving("now")).alias("lost"),
    )
    overall = customers.groupBy("as_of").agg(((F.sum("lost") + 1) / (F.sum("had") + 2)).alias("rate"))
    gone = F.col("lost") + certainty * F.col("rate")
    weight = F.col("had") + certainty
    # The chance that all of n leave falls with every vehicle: (gone + i) / (weight + i) for i below n.
    all_leave = F.aggregate(
        F.sequence(F.lit(0), F.col("vehicles") - 1), F.lit(0.0), lambda total, i: total + F.log((gone + i) / (weight + i))
    )
    return customers.filter("vehicles > 0").join(overall, "as_of").select("as_of", "company", "vehicles", F.exp(all_leave).alias("risk"))
