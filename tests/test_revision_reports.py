"""Revision reports against brute-force models on collected histories."""

from __future__ import annotations

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tidemark.functions.fingerprint import changes_between
from tidemark.plans import  windows
from tidemark.plans.history_reports import changed_versions
from tidemark.plans.jobs import rewrite_history

CENT = Decimal("0.01")


def _cents(value) -> Decimal:
    return Decimal(str(value or 0)).quantize(CENT, ROUND_HALF_UP)


def test_changes_ignore_order_and_number_format():
    old = '{"a": 1.0, "b": [1, 2], "c": {"x": 1, "y": null}, "gone": null, "t": "1"}'
    assert changes_between(old, '{"c": {"y": null, "x": 1.00}, "b": [2, 1], "a": 1, "gone": null, "t": "1"}') == []
    found = changes_between(old, '{"a": 2, "b": [1, 2], "c": {"x": 1}, "t": 1, "new": null}')
    assert [(c["field"], c["change"], c["old_value"], c["new_value"]) for c in found] == [
        ("a", "changed", "1.0", "2"), ("c", "changed", '{"x":1,"y":null}', '{"x":1}'), ("gone", "removed", "null", None),
        ("new", "added", None, "null"), ("t", "changed", '"1"', "1"),
    ]


def test_changed_versions_sees_both_sides(spark, small_dir):
    history = rewrite_history(spark, windows.grant_history(spark, small_dir), "changed_versions")
    first, second = [r["_natural_key"] for r in history.select("_natural_key").distinct().orderBy("_natural_key").limit(2).collect()]
    assert changed_versions(history, history).count() == 0
    without = history.where(F.col("_natural_key") != first)
    touched = without.withColumn("_reg_date", F.when(F.col("_natural_key") != second, F.col("_reg_date")))
    for pair in ((history, touched), (touched, history)):
        assert {r["_natural_key"] for r in changed_versions(*pair).collect()} == {first, second}
