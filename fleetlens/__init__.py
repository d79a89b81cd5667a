"""fleetlens: Spark-native analytics for connected-vehicle fleets.

The library turns a vehicle registry export, weekly unit-count exports per
customer and a few lookup lists (sales channels, fuel and toll cards,
hand-entered unit counts) into the reports a telematics operator runs every
week and month:

* weekly movement: installs and removals per customer and sales channel
  between two weekly exports (``fleetlens.plans.weekly``);
* monthly intake: deduplicate the registry, resolve payment cards, audit
  vehicles, and list the month's new vehicles with their sales channel
  (``fleetlens.plans.intake``);
* vehicle history: when every vehicle entered and left service, customer
  segments, churned customers and a monthly fleet ledger
  (``fleetlens.plans.lifecycle``, ``fleetlens.plans.churn``,
  ``fleetlens.plans.ledger``).

Every step is a function from DataFrames (or Columns) to a DataFrame (or
Column), so it composes with ``DataFrame.transform`` and lets Catalyst plan
the whole report.  ``fleetlens.jobs`` wires the steps to tables on disk.
"""

__version__ = "0.1.0"
