"""Structured Streaming jobs: registry and weekly export files arriving over time.

Each job reads new files from a folder, keeps its progress in a stream
checkpoint and stores its result so that a restart neither loses nor repeats
input:

* :mod:`fleetlens.streaming.current_vehicles`: upsert the latest registry row per vehicle;
* :mod:`fleetlens.streaming.ledger`: keep the four segment ledgers current;
* :mod:`fleetlens.streaming.weekly`: keep the week-over-week comparison current,
  late files included.
"""
