"""Fleet reports as compositions of DataFrame steps.

``weekly``: week-over-week movement per customer and channel.
``intake``: monthly intake and registry audits.
``lifecycle``: vehicle history table and fleet counts.
``churn``: customer status, churned customers.
``ledger``: monthly installs, removals and running fleet size.
``customers``: identity groups and reported-versus-registered units.
"""
