"""Streaming jobs on files built here, arriving in waves with restarts in between."""

from __future__ import annotations

import datetime as dt

import pytest
from fleetlens.plans import weekly as W
from fleetlens.plans.lifecycle import vehicle_lifecycle
from fleetlens.schemas import FLEET_REGISTRY, WEEKLY_UNITS
from fleetlens.streaming import current_vehicles
from fleetlens.streaming.current_vehicles import read_current_vehicles, start_current_vehicles
from fleetlens.streaming.weekly import read_weekly_history, start_weekly_stream


def _registry_rows(spark, rows):
    """Registry lines: (row_no, car_id, company, plate, in_use, device_id, created, installed, updated).

    Companies, plates and the business number are made up for the test.
    """
    full = []
    for row_no, car_id, company, plate, in_use, device, created, installed, updated in rows:
        full.append(
            (row_no, "export.xlsx", car_id, company, "100-00-00001", "RP1", "C1", plate, "M", "F", "S", "D",
             in_use, device, 1, dt.datetime.fromisoformat(created) if created else None,
             dt.datetime.fromisoformat(installed) if installed else None, None,
             dt.datetime.fromisoformat(updated) if updated else None, None, None, "2020-01-01", "20991231")
        )
    return spark.createDataFrame(full, FLEET_REGISTRY)


WAVE_1 = [
    (1, 10, "Acme", "1가1", 1, "D1", "2020-01-05", "2020-01-06", "2021-01-01"),
    (2, 11, "Acme", "1가2", 0, "D2", "2020-02-05", "2020-02-06", "2021-03-01"),
    (3, 12, None, None, 1, None, "2020-02-07", None, None),
    (4, 10, "Acme", "1가1(삭제)", 0, "D1", "2020-01-05", "2020-01-06", "2022-05-01"),
]
WAVE_2 = [
    (5, 13, "Beta직영", "2나1", 1, "D3", "2020-03-01", "2020-02-01", None),
    (6, 11, "Acme", "1가2", 0, "D2", "2020-02-05", "2020-02-06", "2021-03-01"),
    (7, 14, "-", "3다1", None, "D4", "2020-03-02", "2020-03-03", None),
]


def test_current_vehicles_upsert_across_restarts(spark, tmp_path):
    landing, table, ckpt = (str(tmp_path / n) for n in ("landing", "table", "ckpt"))
    _registry_rows(spark, WAVE_1).coalesce(1).write.parquet(landing, mode="append")
    start_current_vehicles(spark, landing, table, ckpt, merge_every=2, max_files_per_trigger=1)
    first = {r.car_id: r.row_no for r in read_current_vehicles(spark, table).collect()}
    assert first == {10: 4, 11: 2, 12: 3}
    _registry_rows(spark, WAVE_2).coalesce(1).write.parquet(landing, mode="append")
    start_current_vehicles(spark, landing, table, ckpt, merge_every=2, max_files_per_trigger=1)
    # A restart with nothing new changes nothing.
    start_current_vehicles(spark, landing, table, ckpt, merge_every=2, max_files_per_trigger=1)
    final = {r.car_id: r.row_no for r in read_current_vehicles(spark, table).collect()}
    assert final == {10: 4, 11: 6, 12: 3, 13: 5, 14: 7}


def test_current_vehicles_survive_a_crash_around_any_write(spark, tmp_path, monkeypatch):
    landing, table, ckpt = (str(tmp_path / n) for n in ("landing", "table", "ckpt"))
    write = current_vehicles.overwrite_partitions

    def crash_before(*args):
        raise RuntimeError("made-up crash before the write")

    def crash_after(*args):
        write(*args)
        raise RuntimeError("made-up crash after the write")

    for wave in (WAVE_1, WAVE_2):  # the second batch merges the table
        _registry_rows(spark, wave).coalesce(1).write.parquet(landing, mode="append")
        for crash in (crash_before, crash_after):
            monkeypatch.setattr(current_vehicles, "overwrite_partitions", crash)
            with pytest.raises(Exception, match="made-up crash"):
                start_current_vehicles(spark, landing, table, ckpt, merge_every=2)
        monkeypatch.setattr(current_vehicles, "overwrite_partitions", write)
        start_current_vehicles(spark, landing, table, ckpt, merge_every=2)
    assert {r.car_id: r.row_no for r in read_current_vehicles(spark, table).collect()} == {10: 4, 11: 6, 12: 3, 13: 5, 14: 7}


def _export(spark, name, week, exported, lines, first_row):
    rows = [(None,) * 3 + (None,) * 12]  # blank first line
    rows += [(c, "RP", "100-00-00001", u) + (None,) * 11 for c, u in lines]
    rows += [("합계", None, None, sum(u or 0 for _, u in lines)) + (None,) * 11]  # total line
    data = [
        (i, name, week, exported) + r for i, r in enumerate(rows, start=first_row)
    ]
    return spark.createDataFrame(data, WEEKLY_UNITS)


def test_weekly_stream_with_a_late_file(spark, tmp_path):
    landing = str(tmp_path / "landing")
    lines, out, ckpt = (str(tmp_path / n) for n in ("lines", "out", "ckpt"))
    w1, w2, w3 = dt.date(2024, 7, 1), dt.date(2024, 7, 8), dt.date(2024, 7, 15)
    t = dt.datetime(2024, 7, 20)
    files = [
        _export(spark, "w1.xlsx", w1, t, [("A", 5), ("B", 2)], 100),
        _export(spark, "w3.xlsx", w3, t, [("A", 9), ("B", None)], 300),
    ]
    late = _export(spark, "w2.xlsx", w2, t, [("A", 7), ("B", 3), ("C", 1)], 200)
    for f in files:
        f.coalesce(1).write.parquet(landing, mode="append")
    start_weekly_stream(spark, landing, lines, out, ckpt)
    assert read_weekly_history(spark, out).count() == 0  # no consecutive weeks yet
    late.coalesce(1).write.parquet(landing, mode="append")
    start_weekly_stream(spark, landing, lines, out, ckpt)
    streamed = sorted((tuple(r) for r in read_weekly_history(spark, out).collect()), key=repr)
    everything = files[0].unionByName(files[1]).unionByName(late)
    expected = sorted((tuple(r) for r in W.movement_history(everything).collect()), key=repr)
    assert streamed == expected
    assert len(streamed) == 5
    # A restart with no new files replaces nothing and duplicates nothing.
    start_weekly_stream(spark, landing, lines, out, ckpt)
    assert sorted((tuple(r) for r in read_weekly_history(spark, out).collect()), key=repr) == expected
    assert {r[1] for r in streamed} == {"A", "B", "C"}


def test_weekly_stream_counts_a_week_with_only_edge_lines(spark, tmp_path):
    landing, lines, out, ckpt = (str(tmp_path / n) for n in ("landing", "lines", "out", "ckpt"))
    t = dt.datetime(2024, 7, 20)
    _export(spark, "w1.xlsx", dt.date(2024, 7, 1), t, [], 100).coalesce(1).write.parquet(landing)
    start_weekly_stream(spark, landing, lines, out, ckpt)
    _export(spark, "w2.xlsx", dt.date(2024, 7, 8), t, [("A", 4)], 200).coalesce(1).write.parquet(landing, mode="append")
    start_weekly_stream(spark, landing, lines, out, ckpt)
    assert [(r.company, r.curr_units, r.prev_units) for r in read_weekly_history(spark, out).collect()] == [("A", 4, 0)]
