"""Versions closed only because the source did not answer live on; everything else stays as it was."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.plans import repairs

RUNS = "extract_id long, endpoint string, run_type string, date_from date, date_to date, upper_bound string, requested_at timestamp"
PAGES = "extract_id long, endpoint string, sweep_value string, page_no int, line_no int, raw string"


def test_only_slices_that_answered_close_keys(spark, tmp_path):
    # Made-up snapshots: the second lacks slice A, the third holds no line, the fourth lacks key C/2 for good.
    lines = {1: [("C", 1), ("C", 2), ("A", 1)], 2: [("C", 1), ("C", 2)], 3: [], 4: [("C", 1), ("A", 1)]}
    at = lambda n: dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc)
    spark.createDataFrame([(n, "organos", "full", None, None, None, at(n)) for n in lines], RUNS).write.parquet(str(tmp_path / "extract_runs.parquet"))
    rows = [(n, "organos", s, 1, i, f'{{"id": {k}}}') for n, page in lines.items() for i, (s, k) in enumerate(page)]
    spark.createDataFrame(rows, PAGES).write.parquet(str(tmp_path / "catalog_pages.parquet"))
    history = repairs.repaired_catalogs(spark, str(tmp_path)).history
    day = lambda c: F.day(c)
    got = {tuple(r) for r in history.select("_natural_key", day("_valid_from"), day("_valid_to"), day("_synced_at")).collect()}
    assert got == {('["C",1]', 1, None, 4), ('["C",2]', 1, 4, 2), ('["A",1]', 1, None, 4)}


@pytest.fixture(scope="module")
def repaired(spark, small_dir):
    return repairs.repair_false_deletions(spark, small_dir)
