"""Alarms for unfinished runs equal a plain look at the log, however its events arrive."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.sources import tables
from tidemark.streaming.stalled import TIME_LIMIT, stream_stalled_runs

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _at(hours):
    return T0 + dt.timedelta(hours=hours)


# (run, event, hours after T0): in time, at the limit, late, never, never started, failed in time, started twice.
EVENTS = [
    (1, "started", 0), (1, "success", 1), (2, "started", 0), (2, "failed", 6), (3, "started", 0), (3, "success", 7), (4, "started", 5), (5, "success", 5),
    (6, "started", 20), (6, "failed", 20), (7, "started", 3), (7, "started", 1), (7, "success", 8), (4, "started", 5),
]


def _write(spark, folder, events):
    rows = [(run, "calls", "weekly", event, _at(h), None, None, None, None, None) for run, event, h in events]
    spark.createDataFrame(rows, tables.SCHEMAS["sync_events"]).coalesce(1).write.mode("append").parquet(f"{folder}/sync_events.parquet")


@pytest.mark.parametrize("parts", [[EVENTS], [EVENTS[7:], EVENTS[:7]], [EVENTS[::2], EVENTS[1::2]]])
def test_each_stalled_run_is_reported_once(spark, tmp_path, parts):
    for events in parts:
        _write(spark, tmp_path, events)
    alarms = stream_stalled_runs(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert sorted((r["run_id"], r["run_type"], r["deadline"] - r["started_at"]) for r in alarms) == [(n, "weekly", TIME_LIMIT) for n in (3, 4, 7)]


def test_alarms_come_when_the_limit_passes_and_survive_a_restart(spark, tmp_path):
    folder, out = str(tmp_path), str(tmp_path / "out")
    _write(spark, folder, [(1, "started", 0), (2, "started", 4)])
    ids = lambda now: sorted(r["run_id"] for r in stream_stalled_runs(spark, folder, out, now).collect())
    assert ids(_at(5)) == [] and ids(_at(7)) == [1]
    # A late finish and a repeated start change nothing; the second run finishes in time.
    _write(spark, folder, [(1, "success", 8), (1, "started", 0), (2, "success", 9)])
    assert ids(_at(8)) == [1] and ids(_at(30)) == [1]
