"""Redacting a stored history gives what redacting every record on arrival would have given."""

from __future__ import annotations

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from tidemark.operators.staging import stage_typed
from tidemark.plans import redaction, windows
from tidemark.plans.engine import sync_entity
from tidemark.plans.jobs import rewrite_history
from tidemark.plans.store import HistoryStore
from tidemark.schema import HISTORY_COLUMNS
from tidemark.sources import tables
from tidemark.sources.requests import endpoint_requests

SPEC, POLICY = windows.GRANTS_SPEC, redaction.GRANT_POLICY


def _redacted_batch(spark, data_dir):
    """Grant rows redacted before they are staged."""
    runs = tables.extract_runs(spark, data_dir)
    rows = windows.endpoint_rows(runs, tables.grant_extracts(spark, data_dir), SPEC.name)
    kept = [c for c in tables.GRANT_RECORD_COLUMNS if c not in POLICY.remove]
    return endpoint_requests(runs, SPEC.name), stage_typed(redaction.redact_records(rows, POLICY), kept, SPEC.key_fields, reg_col=SPEC.reg_field)


def test_digest_is_hmac(spark):
    texts = ["Ana Pérez", "", None, "x" * 500]
    for key in (b"k", b"long key " * 20):
        found = spark.createDataFrame([(t,) for t in texts], "t string").select(redaction.keyed_digest(F.col("t"), key)).collect()
        assert [r[0] for r in found] == [None if t is None else hmac.new(key, t.encode(), hashlib.sha256).hexdigest() for t in texts]


def test_redacted_history_equals_redaction_on_arrival(spark, small_dir):
    found = rewrite_history(spark, redaction.redact_stored_history(spark, small_dir), "redacted")
    requests, staged = _redacted_batch(spark, small_dir)
    result = sync_entity(SPEC, requests, staged)
    expected = sorted(map(tuple, result.history.select(*HISTORY_COLUMNS).collect()), key=str)
    assert sorted(map(tuple, found.collect()), key=str) == expected
    assert len(expected) < windows.grant_history(spark, small_dir).count()

    # The last request once more: only sync times move.
    last = result.requests.where("status = 'success'").orderBy(F.desc("requested_at")).first()["extract_id"]
    again = sync_entity(SPEC, requests.where(F.col("extract_id") == last), staged.where(F.col("extract_id") == last), found)
    versions = lambda h: {tuple(r) for r in h.drop("_synced_at").collect()}
    assert versions(again.history) == versions(found)


def test_versions_apart_in_time_stay_apart(spark):
    rows = [("a", "h", 1, 2), ("a", "h", 2, 3), ("a", "h", 4, 5), ("a", "i", 5, 6), ("a", "h", 6, None), ("b", "h", 6, None)]
    history = spark.createDataFrame(rows, "_natural_key string, _row_hash string, a long, b long").select(
        "_natural_key", "_row_hash", F.timestamp_seconds("a").alias("_valid_from"), F.timestamp_seconds("b").alias("_valid_to"),
        F.col("b").isNull().alias("_is_current"), F.timestamp_seconds("a").alias("_synced_at"),
        F.lit(None).cast("date").alias("_reg_date"), F.lit("{}").alias("payload"),
    )
    merged = redaction.merge_equal_versions(history).select("_natural_key", F.unix_seconds("_valid_from"), F.unix_seconds("_valid_to"), F.unix_seconds("_synced_at"))
    assert {tuple(r) for r in merged.collect()} == {("a", 1, 3, 2), ("a", 4, 5, 4), ("a", 5, 6, 5), ("a", 6, None, 6), ("b", 6, None, 6)}


def test_protected_fields_are_refused(spark, small_dir):
    for field in ("id", "fechaAlta"):
        with pytest.raises(ValueError, match=field):
            redaction.RedactionPolicy((field,), (), b"k").check(SPEC)


def test_readers_see_only_the_replacement(spark, tmp_path, small_dir):
    store = HistoryStore(spark, str(tmp_path))
    history = rewrite_history(spark, windows.grant_history(spark, small_dir), "replaced")
    store.replace(SPEC.name, history, "load")
    assert store.read(SPEC.name).count() == history.count() and store.superseded_folders(SPEC.name) == []
    store.replace(SPEC.name, history.where("_is_current"), "prune")
    assert store.read(SPEC.name).where("not _is_current").isEmpty()
    assert len(store.superseded_folders(SPEC.name)) == 2
