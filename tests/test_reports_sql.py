"""Reports over landed tables and the run log, checked against independent DuckDB SQL."""

from __future__ import annotations

import os

import pytest

from tidemark.plans import extract_audits, run_reports

from compare import assert_same, duck

CASES = [
    ("hot_key_report", extract_audits.hot_key_report, extract_audits.HOT_KEY_REPORT_SQL),
    ("page_duplicate_audit", extract_audits.page_duplicate_audit, extract_audits.PAGE_DUPLICATE_AUDIT_SQL),
    ("batch_conflict_audit", extract_audits.batch_conflict_audit, extract_audits.BATCH_CONFLICT_AUDIT_SQL),
    ("validate_extract_requests", extract_audits.validate_extract_requests, extract_audits.VALIDATE_EXTRACT_REQUESTS_SQL),
    ("window_cascade_coverage", extract_audits.window_cascade_coverage, extract_audits.WINDOW_CASCADE_COVERAGE_SQL),
    ("window_boundary_audit", extract_audits.window_boundary_audit, extract_audits.WINDOW_BOUNDARY_AUDIT_SQL),
    ("late_arrival_audit", extract_audits.late_arrival_audit, extract_audits.LATE_ARRIVAL_AUDIT_SQL),
    ("quarantine_malformed", extract_audits.quarantine_rows, extract_audits.QUARANTINE_MALFORMED_SQL),
    ("detail_coverage_audit", extract_audits.detail_coverage_audit, extract_audits.DETAIL_COVERAGE_AUDIT_SQL),
    ("record_validation", extract_audits.record_validation, extract_audits.RECORD_VALIDATION_SQL),
    ("run_status", run_reports.run_status, run_reports.RUN_STATUS_SQL),
    ("sync_watermark", run_reports.sync_watermark, run_reports.SYNC_WATERMARK_SQL),
    ("run_counters_daily", run_reports.run_counters_daily, run_reports.RUN_COUNTERS_DAILY_SQL),
    ("run_durations", run_reports.run_durations, run_reports.RUN_DURATIONS_SQL),
    ("resume_after_stop", run_reports.resume_after_stop, run_reports.RESUME_AFTER_STOP_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, mid_dir, name, query, sql):
    expected = duck(sql, mid_dir)
    assert_same(query(spark, mid_dir), expected)


ODD_CASES = [c for c in CASES if c[0] in {"quarantine_malformed", "record_validation", "page_duplicate_audit", "run_status", "resume_after_stop", "batch_conflict_audit"}]


@pytest.mark.parametrize("name,query,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_matches_sql_on_odd_rows(spark, data_root, name, query, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows copy of the tables")
    assert_same(query(spark, odd), duck(sql, odd))
