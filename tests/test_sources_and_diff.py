"""Request windows, chunks and scans, text-line pages, and the single-batch diff joins."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import diff
from tidemark.operators.scd2 import fold, requests_frame
from tidemark.sources import requests as req
from tidemark.sources.tables import read_json_lines

D = dt.date


def test_range_scans_and_chunk_assignment(spark):
    days = spark.createDataFrame([(D(2025, 1, d),) for d in range(1, 32)], "day date")
    assert req.range_scan_exclusive(days, "day", D(2025, 1, 3), D(2025, 1, 9)).count() == 7
    assert req.range_scan_inclusive(days, "day", D(2025, 1, 3), D(2025, 1, 9)).count() == 7
    sizes = {r["_chunk"]: r["count"] for r in req.range_chunks(days, "day", D(2025, 1, 1)).groupBy("_chunk").count().collect()}
    assert sizes == {0: 7, 1: 7, 2: 7, 3: 7, 4: 3}


def test_sweep_union_writes_the_slice_value(spark):
    a = spark.createDataFrame([(1, "x")], "id long, d string")
    b = spark.createDataFrame([(1, "x")], "id long, d string")
    out = req.sweep_union({"C": a, "A": b}, "idAdmon").orderBy("idAdmon").collect()
    assert [(r["idAdmon"], r["id"]) for r in out] == [("A", 1), ("C", 1)]


def test_json_lines_keep_malformed_lines(spark, tmp_path):
    page = tmp_path / "page1.jsonl"
    # Made-up page: two records and an error page line in between.
    page.write_text('{"id": 1, "descripcion": "A"}\n<html>error</html>\n{"descripcion": "B", "id": 2}\n')
    rows = read_json_lines(spark, str(page)).collect()
    assert [r["raw"] for r in rows][1] == "<html>error</html>"
    assert len(rows) == 3


def test_diff_joins_agree_with_fold_counters(spark):
    a, b, c = "a" * 64, "b" * 64, "c" * 64
    cur = spark.createDataFrame(
        [("[1]", a, D(2024, 1, 2)), ("[2]", a, D(2024, 1, 2)), ("[3]", a, D(2024, 1, 2)), ("[4]", a, D(2024, 2, 1))],
        "_natural_key string, _row_hash string, _reg_date date",
    )
    stg = spark.createDataFrame([("[1]", a), ("[2]", b), ("[5]", c)], "_natural_key string, _row_hash string")
    assert [r[0] for r in diff.diff_unchanged(cur, stg).select(diff.K).collect()] == ["[1]"]
    assert [r[0] for r in diff.diff_changed(cur, stg).select(diff.K).collect()] == ["[2]"]
    assert [r[0] for r in diff.diff_new(stg, cur).select(diff.K).collect()] == ["[5]"]
    assert sorted(r[0] for r in diff.diff_missing(cur, stg).select(diff.K).collect()) == ["[3]", "[4]"]
    window = (D(2024, 1, 1), D(2024, 1, 31))
    assert [r[0] for r in diff.diff_missing_in_window(cur, stg, *window).select(diff.K).collect()] == ["[3]"]
    stats = diff.diff_stats(cur, stg, fetched=3, deletion="window", window=window).collect()[0].asDict()

    t0, t1 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc)
    history = cur.select(
        "_natural_key", "_row_hash", F.lit(t0).cast("timestamp").alias("_valid_from"), F.lit(None).cast("timestamp").alias("_valid_to"),
        F.lit(True).alias("_is_current"), F.lit(t0).cast("timestamp").alias("_synced_at"), "_reg_date", F.lit("{}").alias("payload"),
    )
    events = stg.select("*", F.lit("{}").alias("payload"), F.lit(None).cast("date").alias("_reg_date"), F.lit(1).cast("long").alias("_seq"))
    counters = fold(events, requests_frame(spark, [(1, t1, "window", *window)]), history=history).counters().collect()[0]
    assert stats == {
        "fetched": 3, "inserted": counters["inserted"], "updated": counters["updated"],
        "touched": counters["touched"], "soft_deleted": counters["soft_deleted"], "skipped": 0,
    }
    assert (stats["inserted"], stats["updated"], stats["touched"], stats["soft_deleted"]) == (1, 1, 1, 1)


def test_batch_dedup_picks_one_winner_per_key(spark):
    from tidemark.operators.staging import pick_winners

    rows = [
        (1, "[1]", "a" * 64, (dt.datetime(2025, 1, 1, 1), 1)),
        (1, "[1]", "a" * 64, (dt.datetime(2025, 1, 1, 1), 1)),
        (1, "[1]", "b" * 64, (dt.datetime(2025, 1, 1, 2), 1)),
        (1, "[2]", "c" * 64, (dt.datetime(2025, 1, 1, 1), 2)),
        (1, "[2]", "d" * 64, (dt.datetime(2025, 1, 1, 1), 1)),
        (2, "[1]", "a" * 64, (dt.datetime(2025, 1, 2, 1), 1)),
    ]
    df = spark.createDataFrame(rows, "extract_id long, _natural_key string, _row_hash string, _pick struct<fetched_at:timestamp,page_no:int>")
    out = sorted((r["extract_id"], r["_natural_key"], r["_row_hash"][0]) for r in pick_winners(df).collect())
    # Latest fetch wins, then the highest page; identical copies collapse to one row.
    assert out == [(1, "[1]", "b"), (1, "[2]", "c"), (2, "[1]", "a")]
