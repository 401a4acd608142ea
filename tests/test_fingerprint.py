"""Fingerprints: key format, canonical text and hashes on typed rows and JSON bodies."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.functions.fingerprint import (
    BODIES_AT_ONCE,
    canonical_json,
    canonical_record,
    canonical_text,
    json_record,
    natural_key,
    parse_day,
    row_hash,
)


def test_canonical_text_ignores_key_and_array_order():
    a = '{"b": [3, {"y": 1, "x": [2, 1]}], "a": "M"}'
    b = '{"a":"M","b":[{"x":[1,2],"y":1},3]}'
    assert canonical_text(a) == canonical_text(b)


@pytest.mark.parametrize(
    "left,right,equal",
    [
        ('{"n": 1}', '{"n": 1.0}', True),
        ('{"n": 0.10}', '{"n": 0.1}', True),
        ('{"n": 1e2}', '{"n": 100}', True),
        ('{"n": null}', "{}", False),
        ('{"s": "A"}', '{"s": "a"}', False),
        ('{"s": "a "}', '{"s": "a"}', False),
        ('{"s": "é"}', '{"s": "e\\u0301"}', False),
        ('{"a": [1, 1, 2]}', '{"a": [1, 2, 2]}', False),
        ('{"a": [10, 9]}', '{"a": [9, 10]}', True),
    ],
)
def test_canonical_text_compares_values(left, right, equal):
    assert (canonical_text(left) == canonical_text(right)) is equal


@pytest.mark.parametrize("body", ["<html>", "null", "[]", "[{}]", '"x"', "12", '{"a": 1', '{"a": NaN}', '{"a":1} junk', None])
def test_non_objects_have_no_canonical_text(body):
    assert canonical_text(body) is None


def test_empty_object_and_duplicate_keys_are_objects():
    assert canonical_text("{}") == "{}"
    assert canonical_text('{"a": 1, "a": 2}') == '{"a":2}'


def test_natural_key_format(spark):
    df = spark.createDataFrame([("M", 7, None), ("1", 1, "x")], "s string, n long, z string")
    keys = [r[0] for r in df.select(natural_key("s", "n", "z")).collect()]
    assert keys == ['["M",7,null]', '["1",1,"x"]']


def test_typed_hash_ignores_column_order_only(spark):
    df = spark.createDataFrame([(1, "a", None), (1, "a", "")], "id long, name string, note string")
    flipped = df.select("note", "name", "id")
    h1 = [r[0] for r in df.select(row_hash(canonical_record(df, df.columns))).collect()]
    h2 = [r[0] for r in flipped.select(row_hash(canonical_record(flipped, flipped.columns))).collect()]
    assert h1 == h2
    assert h1[0] != h1[1], "null and empty string must differ"
    assert all(len(h) == 64 for h in h1)


def test_nested_typed_canonical_sorts_arrays(spark):
    schema = "id long, kids array<struct<b:long,a:string>>"
    df = spark.createDataFrame([(1, [(2, "x"), (1, "y")]), (1, [(1, "y"), (2, "x")])], schema)
    texts = [r[0] for r in df.select(canonical_record(df, df.columns).alias("c")).collect()]
    assert texts[0] == texts[1]


def test_json_record_tags_keys_and_rejects(spark):
    rows = [
        ('{"id": 5, "idPES": 9, "x": [2, 1]}', "7"),
        ('{"x": [1, 2], "id": 5}', "7"),
        ("<html>error</html>", "8"),
        ('{"x": 1}', "9"),
    ]
    df = spark.createDataFrame(rows, "raw string, key string")
    rec = json_record(F.col("raw"), ["idPES"], tag_field="idPES", tag_value=F.col("key"), tag_as_number=True)
    out = df.select(rec.alias("r")).select("r.*").collect()
    assert out[0]["ok"] and out[0]["natural_key"] == "[7]"
    assert out[0]["canonical"] == out[1]["canonical"], "tagging replaces a stale key; array order is ignored"
    assert not out[2]["ok"]
    assert out[3]["natural_key"] == "[9]" and not out[3]["key_missing"]


def test_missing_key_field_is_flagged(spark):
    df = spark.createDataFrame([('{"a": 1}',), ('{"codigo": null}',)], "raw string")
    out = df.select(json_record(F.col("raw"), ["codigo"]).alias("r")).select("r.*").collect()
    assert out[0]["key_missing"] and out[0]["natural_key"] == "[null]"
    assert not out[1]["key_missing"] and out[1]["natural_key"] == "[null]"


def test_canonical_json_column(spark):
    df = spark.createDataFrame([('{"b":1,"a":[2,1]}',), ("[1]",)], "raw string")
    out = [r[0] for r in df.select(canonical_json(F.col("raw"))).collect()]
    assert out == ['{"a":[1,2],"b":1}', None]


def test_parse_day_accepts_unpadded_and_rejects_impossible(spark):
    df = spark.createDataFrame([("2025-3-7",), ("2025-03-07",), ("2025-2-30",), ("7/3/2025",), (None,)], "d string")
    out = [r[0] for r in df.select(parse_day("d")).collect()]
    assert [str(x) if x else None for x in out] == ["2025-03-07", "2025-03-07", None, None, None]


def test_bodies_keep_their_rows_across_slices(spark):
    n = 2 * BODIES_AT_ONCE + 1
    bodies = spark.range(0, n, 1, 1).select("id", F.when(F.col("id") % 3 > 0, F.format_string('{"b": 1.0, "a": %d}', "id")).alias("raw"))
    found = {r["id"]: r["text"] for r in bodies.select("id", canonical_json(F.col("raw")).alias("text")).collect()}
    assert found == {i: f'{{"a":{i},"b":1}}' if i % 3 else None for i in range(n)}


def test_python_gets_long_bodies_in_small_batches(spark):
    bodies = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("x"), 4000).alias("raw"))
    together = F.arrow_udf(lambda texts: pa.array([texts.nbytes] * len(texts), pa.int64()), "long")
    found = bodies.select(canonical_json(F.col("raw")).alias("text"), together("raw").alias("together")).agg(F.count("text"), F.max("together")).first()
    assert found[0] == 0 and found[1] < 4_000_000
