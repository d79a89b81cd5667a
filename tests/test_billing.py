"""Service days per contract and month, held against a plain count of days."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlens.plans.billing import service_days
from fleetlens.schemas import TABLES

AS_OF = dt.date(2024, 8, 1)


def _registry(spark, vehicles):
    """Made-up registry rows of (company, contract, start, end); an active vehicle has no end."""
    schema = TABLES["fleet_registry"]
    rows = []
    for i, (company, contract, start, end) in enumerate(vehicles):
        known = {
            "row_no": i, "source_file": "made-up", "car_id": i, "company": company, "contract_no": contract, "device_id": "1",
            "in_use": int(end is None), "created_at": start, "updated_at": end,
        }
        rows.append(tuple(known.get(name) for name in schema.fieldNames()))
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("as_of", [AS_OF, dt.date(2024, 2, 29), dt.date(2022, 5, 2)])
def test_days_equal_a_plain_count(spark, as_of):
    rng = random.Random(3)
    day = lambda: dt.datetime(2019, 12, 20) + dt.timedelta(days=rng.randrange(1800), hours=rng.randrange(24))
    contracts = [("a", "1"), ("a", None), (None, "1"), (None, None), ("b", "-")]
    vehicles = [(*rng.choice(contracts), day(), rng.choice([None, day()])) for _ in range(60)]
    # Two stays with months between them, whole months, a single day, and no day at all.
    vehicles += [("c", "1", dt.datetime(2020, m, 1), dt.datetime(2020, m + 2, 1)) for m in (1, 8)]
    vehicles += [("d", "1", dt.datetime(2020, 2, 29), dt.datetime(2020, 3, d)) for d in (1, 2)]
    vehicles += [("e", "1", dt.datetime(2020, 2, 29, 1), dt.datetime(2020, 2, 29, 5))]
    counted, days = Counter(), Counter()
    for company, contract, start, end in vehicles:
        last = min(end.date(), as_of) if end else as_of
        served = [start.date() + dt.timedelta(days=n) for n in range((last - start.date()).days)]
        days.update((company, contract, f"{d:%Y%m}") for d in served)
        counted.update({(company, contract, f"{d:%Y%m}") for d in served})
    got = service_days(_registry(spark, vehicles), as_of).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {k: (counted[k], days[k]) for k in days}
    assert len(got) == len(days)


def test_months_are_listed_after_all_grouping(spark):
    # Listed earlier, every vehicle would be grouped and moved once per month in service.
    plan = service_days(_registry(spark, []), AS_OF)._jdf.queryExecution().executedPlan().toString()
    above = plan[: plan.index("Exchange")]
    assert "sequence(" in above and "Aggregate" not in above
    assert "sequence(" not in plan[plan.index("Exchange") :]


def test_only_stays_move_to_find_the_last_row_of_a_vehicle(spark):
    node, moved = service_days(_registry(spark, []), AS_OF)._jdf.queryExecution().sparkPlan(), []
    while not node.children().isEmpty():
        if node.nodeName() == "Window":
            columns = node.child().output()
            moved.append({columns.apply(i).name() for i in range(columns.size())})
        node = node.children().head()
    assert moved[-1] == {"car_id", "row_no", "company", "contract_no", "first", "end"}


def test_a_later_row_without_service_replaces_an_earlier_one(spark):
    # Made-up vehicles: the last row of the first one has no start, that of the second one no company.
    start = dt.datetime(2024, 7, 2)
    rows = _registry(spark, [("a", "1", start, None), ("a", "1", None, None), ("a", "1", start, None), (None, "1", start, None)])
    same = rows.withColumn("car_id", F.floor(F.col("row_no") / 2))
    assert [tuple(r) for r in service_days(same.union(same), AS_OF).collect()] == [(None, "1", "202407", 1, 30)]
