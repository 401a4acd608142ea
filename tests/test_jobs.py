"""Entity jobs on the landed tables: failures roll back, reruns only touch, commits are resumable."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.operators import history as hist
from tidemark.plans import catalogs, history_reports, windows
from tidemark.plans.engine import numbered_errors, sync_entity
from tidemark.plans.jobs import write_sync
from tidemark.plans.store import HistoryStore
from tidemark.sources import tables
from tidemark.sources.requests import endpoint_requests


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_grant_fold_continues_across_two_halves(spark, small_dir):
    runs = tables.extract_runs(spark, small_dir)
    spec = windows.GRANTS_SPEC
    requests = endpoint_requests(runs, spec.name)
    staged = windows.stage_grants(windows.endpoint_rows(runs, tables.grant_extracts(spark, small_dir), spec.name))
    whole = sync_entity(spec, requests, staged).history
    ordered = [r["extract_id"] for r in requests.where("_valid").orderBy("requested_at").collect()]
    first_ids = ordered[: len(ordered) // 2]
    first = sync_entity(spec, requests.where(F.col("extract_id").isin(first_ids)), staged).history
    stored = spark.createDataFrame(first.collect(), first.schema)
    rest = requests.where(~F.col("extract_id").isin(first_ids))
    second = sync_entity(spec, rest, staged, history=stored).history
    assert _rows(second) == _rows(whole)


def test_history_invariants_hold(spark, small_dir):
    for history in (
        windows.grants_result(spark, small_dir).history,
        windows.call_details_result(spark, small_dir).history,
        catalogs.catalog_result(spark, small_dir, "regiones").history,
    ):
        assert hist.integrity_violations(history).count() == 0
        assert hist.duplicate_current(history).count() == 0


def test_malformed_snapshot_fails_and_changes_nothing(spark, small_dir):
    result = catalogs.catalog_result(spark, small_dir, "actividades")
    report = result.requests.collect()
    failed = [r["extract_id"] for r in report if r["status"] == "failed"]
    assert failed, "the landed pages hold one snapshot with an HTML line"
    runs = tables.extract_runs(spark, small_dir)
    requests = endpoint_requests(runs, "actividades").where(~F.col("extract_id").isin(failed))
    pages = tables.catalog_pages(spark, small_dir)
    without = sync_entity(catalogs.CATALOG_SPECS["actividades"], requests, catalogs.stage_catalog_lines(pages, "actividades"))
    assert _rows(result.history) == _rows(without.history)
    events = result.events.where(F.col("run_id").isin(failed)).collect()
    assert sorted(e["event"] for e in events) == ["failed", "started"]


def test_rerun_of_last_request_only_touches(spark, small_dir):
    out = {r["endpoint"]: r for r in history_reports.rerun_idempotence_check(spark, small_dir).collect()}
    for row in out.values():
        assert row["inserted"] == 0 and row["updated"] == 0 and row["soft_deleted"] == 0
        assert row["changed_rows"] == 0 and row["touched"] > 0


def test_store_commits_are_resumable(spark, small_dir):
    root = tempfile.mkdtemp(prefix="store-")
    store = HistoryStore(spark, os.path.join(root, "store"))
    runs = tables.extract_runs(spark, small_dir)
    spec = catalogs.CATALOG_SPECS["sectores"]
    requests = endpoint_requests(runs, "sectores")
    staged = catalogs.stage_catalog_lines(tables.catalog_pages(spark, small_dir), "sectores")
    ids = [r["extract_id"] for r in requests.orderBy("requested_at").collect()]
    for extract_id in ids:
        store.apply(spec, requests.where(F.col("extract_id") == extract_id), staged)
    again = store.apply(spec, requests.where(F.col("extract_id") == ids[-1]), staged)
    assert again is None, "a committed request is skipped on rerun"
    one_by_one = store.read("sectores")
    at_once = sync_entity(spec, requests, staged).history
    assert _rows(one_by_one) == _rows(at_once)
    log = store.run_log()
    assert log.where("event = 'started'").count() == len(ids)


def test_scoped_catalog_fold_equals_one_fold_per_endpoint(spark, small_dir):
    endpoints = ["sectores", "objetivos", "organos", "reglamentos"]
    together = catalogs.catalogs_result(spark, small_dir, endpoints)
    apart = None
    for e in endpoints:
        h = catalogs.catalog_result(spark, small_dir, e).history.select(F.lit(e).alias("table_name"), "*")
        apart = h if apart is None else apart.unionByName(h)
    assert _rows(together.history) == _rows(apart)
    counters = {r["extract_id"]: r["soft_deleted"] for r in together.requests.collect()}
    assert len(counters) == sum(
        endpoint_requests(tables.extract_runs(spark, small_dir), e).count() for e in endpoints
    )


def test_run_log_and_error_log_of_a_detail_job(spark, small_dir):
    result = windows.call_details_result(spark, small_dir)
    report = {r["extract_id"]: r for r in result.requests.collect()}
    events = result.events.collect()
    per_run = {}
    for e in events:
        per_run.setdefault(e["run_id"], []).append(e)
    assert per_run.keys() == report.keys()
    for run_id, rows in per_run.items():
        kinds = sorted(r["event"] for r in rows)
        rep = report[run_id]
        assert kinds == sorted(["started", rep["status"]])
        done = next(r for r in rows if r["event"] != "started")
        if rep["status"] == "success":
            assert done["rows_inserted"] == rep["inserted"] + rep["updated"]
            assert done["rows_skipped"] == rep["skipped"]
            assert done["error"] is None
    errors = result.errors.collect()
    assert len({e["error_id"] for e in errors}) == len(errors)
    for e in errors:
        assert e["context"].startswith("convocatorias numConv=")
        assert e["content"] is not None and len(e["content"]) <= 200
        assert report[e["run_id"]]["status"] == "success"
    skipped = sum(r["skipped"] for r in report.values() if r["status"] == "success")
    assert skipped == len(errors)


def test_an_error_is_logged_as_failure_after_the_start(spark, small_dir, tmp_path):
    result = windows.call_details_result(spark, small_dir)
    # A history that fails while it is written.
    result.history = result.history.withColumn("payload", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        write_sync(spark, result, "stopped", str(tmp_path))
    events = spark.read.parquet(f"{tmp_path}/*/_sync_runs").collect()
    assert {e["run_id"] for e in events} == {r["extract_id"] for r in result.attempts.collect()}
    assert {e["event"] for e in events} == {"started", "failed"}
    assert all("stopped" in e["error"] for e in events if e["event"] == "failed")


def test_errors_are_numbered_in_order_and_beyond_earlier_ones(spark):
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    # Run ids as large as epoch microseconds; the bodies are made up.
    rows = [(1_735_693_200_000_000 + i % 3, "calls", f"c{i}", "<html>", at + dt.timedelta(days=i % 3)) for i in range(30)]
    rejects = spark.createDataFrame(rows, "run_id long, table_name string, context string, content string, occurred_at timestamp")
    errors = numbered_errors(rejects.repartition(5), after=100).orderBy("error_id").collect()
    assert len({e["error_id"] for e in errors}) == 30 and errors[0]["error_id"] > 100
    assert [e["occurred_at"] for e in errors] == sorted(e["occurred_at"] for e in errors)
