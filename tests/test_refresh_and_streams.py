"""Refreshing by window, streams over folders of parts, and exact fingerprints."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_day
from tidemark.functions.fingerprint import canonical_text

AS_OF = dt.date(2026, 1, 1)


def _versions(df):
    return sorted(map(tuple, df.select("_natural_key", "_row_hash", "_valid_from", "_valid_to").collect()), key=str)


def test_canonical_text_keeps_every_digit_and_surrogate():
    assert canonical_text('{"a": 1.00000000000000000000000000000001}') == '{"a":1.00000000000000000000000000000001}'
    assert canonical_text('{"a": 1.50, "b": 10, "c": -0.0, "d": 1e3}') == '{"a":1.5,"b":10,"c":0,"d":1000}'
    # Deliberately broken text: half of a surrogate pair.
    assert canonical_text('{"a": "é\\ud83d"}') == '{"a":"é\\ud83d"}'


def test_days_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        late = spark.range(1).select(utc_day(F.timestamp_micros(F.lit(1_735_693_200_000_000))).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert late["d"] == dt.date(2025, 1, 1)
