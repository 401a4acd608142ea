"""Work on many records sorts them once and shuffles keys and digests, not texts, where these suffice."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import staging
from tidemark.operators.history import repair_duplicate_current
from tidemark.operators.scd2 import fold, requests_frame
from tidemark.plans import history_reports, windows
from tidemark.plans.extract_audits import page_duplicate_audit
from tidemark.plans.redaction import merge_equal_versions
from tidemark.plans.snapshots import reconcile_snapshots
from tidemark.session import small_table
from tidemark.sources.tables import CALL_LISTINGS, DETAIL_RESPONSES, EXTRACT_RUNS

T1, T2 = (dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc) for day in (10, 11))
GRANT = "extract_id long, page_no int, fetched_at timestamp, id long, beneficiario string, fechaAlta string"


def lines(plan, kind: str) -> list[str]:
    return [line for line in str(plan).splitlines() if kind in line]


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory) -> str:
    """Grants made up for this test: the second request fetches one twice and no longer returns another."""
    folder = str(tmp_path_factory.mktemp("landed"))
    ask = lambda n, at: (n, "concesiones_busqueda", "weekly", dt.date(2025, 1, 1), dt.date(2025, 1, 9), "inclusive", at)
    grant = lambda n, at, key, name, day: (n, 1, at, key, name, f"2025-01-0{day}")
    rows = [grant(1, T1, 1, "A", 2), grant(1, T1, 2, "B", 9), grant(1, T1, 3, "C", 2)]
    rows += [grant(2, T2, 1, "A2", 2), grant(2, T2, 2, "B", 9), grant(2, T2, 2, "B", 9), grant(2, T2 + dt.timedelta(microseconds=1), 2, "B", 9)]
    small_table(spark, [ask(1, T1), ask(2, T2)], EXTRACT_RUNS).write.parquet(f"{folder}/extract_runs.parquet")
    small_table(spark, rows, GRANT).write.parquet(f"{folder}/grant_extracts.parquet")
    small_table(spark, [], CALL_LISTINGS).write.parquet(f"{folder}/call_listings.parquet")
    small_table(spark, [], DETAIL_RESPONSES).write.parquet(f"{folder}/detail_responses.parquet")
    return folder


def test_fold_sorts_the_records_once(spark):
    events = small_table(spark, [("a", "h", "{}", None, 1)], "_natural_key string, _row_hash string, payload string, _reg_date date, _seq long")
    history = fold(events, requests_frame(spark, [(1, T1, "full", None, None)])).history
    sorts = lines(history._jdf.queryExecution().executedPlan(), "Sort [_natural_key")
    assert len(sorts) == 1


def test_page_duplicates_compare_digests(spark, landed):
    report = page_duplicate_audit(spark, landed)
    assert not [line for line in lines(report._jdf.queryExecution().optimizedPlan(), "Aggregate [") if "beneficiario" in line]
    found = {r["extract_id"]: (r["rows"], r["distinct_rows"], r["distinct_keys"], r["repeated_rows"]) for r in report.collect()}
    assert found == {1: (3, 3, 3, 0), 2: (4, 3, 2, 1)}


def test_deleted_keys_read_the_grants_once(spark, landed):
    report = history_reports.deleted_keys_report(spark, landed)
    reads = lines(report._jdf.queryExecution().optimizedPlan(), "Relation [")
    assert len([read for read in reads if "beneficiario#" in read]) == 1
    assert [tuple(r) for r in report.collect()] == [("concesiones_busqueda", "[3]", T2.replace(tzinfo=None), 2, dt.date(2025, 1, 2))]


def test_rerun_stores_digests_instead_of_records(spark, landed, monkeypatch):
    stored = []
    write = history_reports.rewrite_history
    monkeypatch.setattr(history_reports, "rewrite_history", lambda *given: stored.append(write(*given)) or stored[-1])
    found = {r["endpoint"]: tuple(r)[1:] for r in history_reports.rerun_idempotence_check(spark, landed).collect()}
    assert found == {windows.GRANTS_SPEC.name: (2, 0, 0, 2, 0, 0)}
    assert dict(stored[0].dtypes)["payload"] == "bigint"


def test_repair_of_copies_leaves_the_records_of_other_keys_in_place(spark):
    current, closed = (None, True, T2, None), (T2, False, T1, None)
    row = lambda key, payload, end=current: (key, "h", T1, *end, payload)
    rows = [row("a", "1"), row("a", "1"), row("b", "1"), row("b", "2"), row("c", "1"), row("d", "1", closed), row("d", "1", closed), row(None, "1"), row(None, "1")]
    history = small_table(spark, rows, "_natural_key string, _row_hash string, _valid_from timestamp, _valid_to timestamp, _is_current boolean, _synced_at timestamp, _reg_date date, payload string")
    repaired = repair_duplicate_current(history)
    kept = sorted((r["_natural_key"] or "", r["payload"]) for r in repaired.collect())
    assert kept == [("", "1"), ("a", "1"), ("b", "1"), ("b", "2"), ("c", "1"), ("d", "1"), ("d", "1")]
    assert lines(repaired._jdf.queryExecution().executedPlan(), "BroadcastHashJoin")


def test_merging_versions_leaves_the_records_of_other_keys_in_place(spark):
    row = lambda key, start, end: (key, "h", start, end, end is None, start, None, "{}")
    rows = [row("a", T1, T2), row("a", T2, None), row("b", T1, None), row(None, T1, T2), row(None, T2, None)]
    history = small_table(spark, rows, "_natural_key string, _row_hash string, _valid_from timestamp, _valid_to timestamp, _is_current boolean, _synced_at timestamp, _reg_date date, payload string")
    merged = merge_equal_versions(history)
    found = sorted((r["_natural_key"] or "", r["_valid_from"], r["_valid_to"]) for r in merged.collect())
    start = T1.replace(tzinfo=None)
    assert found == [("", start, None), ("a", start, None), ("b", start, None)]
    assert lines(merged._jdf.queryExecution().executedPlan(), "BroadcastHashJoin")


def test_many_rows_are_dealt_out_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(staging, "ROWS_PER_TASK", 10)
    snapshot = spark.range(200).withColumn("name", F.lit("n"))
    history = reconcile_snapshots(spark, [(snapshot, T1), (snapshot.where("id < 150"), T2)], ["id"]).history
    held = [r["count"] for r in history.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 200 and len(held) > 20 and max(held) < 40
