"""Queries without reference SQL, checked against an exact equivalent, a round trip or a tolerance."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.functions.fingerprint import canonical_text
from tidemark.operators import history as hist
from tidemark.operators import run_log
from tidemark.plans import extract_audits, history_reports, windows
from tidemark.sources import tables


def _rows(df, cols=None):
    if cols:
        df = df.select(*cols)
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_export_round_trip(spark, small_dir, tmp_path):
    target = str(tmp_path / "export")
    report = {r["reg_month"]: (r["rows"], r["keys"]) for r in history_reports.export_current_partitioned(spark, small_dir, target).collect()}
    current = hist.current_rows(windows.grant_history(spark, small_dir))
    months = current.groupBy(F.date_format("_reg_date", "yyyy-MM").alias("m")).count().collect()
    assert report == {r["m"]: (r["count"], r["count"]) for r in months}
    written = spark.read.parquet(target).drop("reg_month", "export_id")
    assert _rows(written, list(current.columns)) == _rows(current)


def _json_equal(a, b):
    """Equality as JSON with key order and array order ignored and numbers by value."""

    def norm(v):
        if isinstance(v, dict):
            return ("o", tuple(sorted((k, norm(x)) for k, x in v.items())))
        if isinstance(v, list):
            return ("a", tuple(sorted((norm(x) for x in v), key=repr)))
        if isinstance(v, bool) or v is None or isinstance(v, str):
            return ("s", v)
        return ("n", Decimal(str(v)).normalize())

    return norm(a) == norm(b)


def test_canonical_payload_round_trips(spark, small_dir):
    rows = extract_audits.canonical_payload(spark, small_dir).select("extract_id", "lookup_key", "canonical").collect()
    raw = {(r["extract_id"], r["lookup_key"]): r["raw"] for r in tables.detail_responses(spark, small_dir).collect()}
    assert rows
    for r in rows:
        original = raw[(r["extract_id"], r["lookup_key"])]
        assert _json_equal(json.loads(r["canonical"]), json.loads(original))
        assert canonical_text(r["canonical"]) == r["canonical"], "canonical text is a fixed point"


def test_approx_distinct_keys_within_tolerance(spark, mid_dir):
    est = {(r["source"], r["extract_id"]): r["approx_keys"] for r in extract_audits.approx_distinct_keys(spark, mid_dir).collect()}
    exact = {}
    for source, name, key in (("grant_extracts", "grant_extracts", "id"), ("call_listings", "call_listings", "numeroConvocatoria")):
        for r in tables.read_table(spark, mid_dir, name).groupBy("extract_id").agg(F.countDistinct(key).alias("n")).collect():
            exact[(source, r["extract_id"])] = r["n"]
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        if n < 1000:
            assert est[k] == n
        else:
            assert abs(est[k] - n) <= 0.05 * n


def test_edit_lag_quantiles_within_rank_tolerance(spark, mid_dir):
    lags = sorted(r["lag_days"] for r in hist.edit_lags(windows.grant_history(spark, mid_dir)).collect())
    n = len(lags)
    assert n > 0
    for r in history_reports.approx_edit_lag_quantiles(spark, mid_dir).collect():
        value, q = r["lag_days"], r["q"]
        first = lags.index(value) + 1
        last = n - lags[::-1].index(value)
        assert first - 0.01 * n <= q * n <= last + 0.01 * n


def test_run_status_latest_is_unique_per_table(spark, small_dir):
    status = run_log.run_status(tables.sync_events(spark, small_dir))
    per_table = status.where("latest").groupBy("table_name").count().collect()
    assert all(r["count"] == 1 for r in per_table)
