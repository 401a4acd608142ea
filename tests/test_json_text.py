"""Every valid JSON body is read, however deep it is nested and however long its numbers are."""

from __future__ import annotations

import json
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tidemark.functions import json_text
from tidemark.functions.fingerprint import canonical_json, canonical_text, is_json_object, json_record

DEEP = 50_000


def test_deep_and_long_bodies_keep_their_content(spark):
    deep = '{"id": 1, "x": ' + '[{"k": ' * DEEP + "[2, 1]" + "}]" * DEEP + "}"
    bodies = [
        deep, '{"id": ' + "7" * 10_000 + "}", '{"id": 1e5000000}', '{"id": 1e' + "9" * 30 + "}", '{"id": 1, "x": ' + "[" * 10_000 + "]" * 9_999 + "}",
    ]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "n int, raw string")
    record = json_record(F.col("raw"), ["id"])
    rows = df.select("n", record.alias("r"), canonical_json(F.col("raw")).alias("c"), is_json_object(F.col("raw")).alias("ok")).orderBy("n").collect()
    assert [r["ok"] for r in rows] == [r["r"]["ok"] for r in rows] == [True] * 4 + [False]
    assert rows[0]["c"] == rows[0]["r"]["canonical"] == '{"id":1,"x":' + '[{"k":' * DEEP + "[1,2]" + "}]" * DEEP + "}"
    assert rows[1]["r"]["natural_key"] == "[" + "7" * 10_000 + "]"
    assert rows[2]["c"] == '{"id":1E5000000}' and rows[4]["c"] is None


@pytest.mark.parametrize(
    "forms",
    [
        ["1e1000", "1" + "0" * 1000, "10e999", "1" + "0" * 1000 + ".0", "1.0E+1000"], ["1e-1000", "0." + "0" * 999 + "1", "10E-1001"],
        ["1" + "0" * 6000, "1e6000"], ["0", "-0", "0.0", "0e9", "-0.00E-999999999999999999999"], ["1e2", "100", "100.0"], ["0.10", "1e-1", "0.1"], ["-1.50", "-15e-1"],
        ["3" * 5000, "3" * 5000 + ".0", "3" * 4999 + ".3e1"],
    ],
)
def test_numbers_compare_by_value(forms):
    texts = {canonical_text(f'{{"n": {f}}}') for f in forms}
    assert len(texts) == 1
    text = texts.pop()
    assert canonical_text(text) == text and len(text) <= min(map(len, forms)) + 410


def test_both_parsers_and_writers_agree():
    pick = random.Random(1)

    def value(depth):
        kind = pick.randrange(8 if depth else 6)
        if kind < 6:
            return [None, True, "a\"\\\n é\ud83d", pick.randrange(-99, 99), pick.random(), ""][kind]
        parts = [value(depth - 1) for _ in range(pick.randrange(4))]
        return parts if kind == 6 else {str(i % 3): p for i, p in enumerate(parts)}

    for _ in range(500):
        text = json.dumps(value(4), indent=pick.choice([None, 1]))
        quick, slow = json_text.parse_json(text), json_text._parse_deep(text)
        for canonical in (True, False):
            assert json_text._write_deep(quick, canonical) == json_text._write(quick, canonical)
        assert json_text.write_json(slow, True) == json_text.write_json(quick, True)
        # Any change to a valid text is judged alike.
        at = pick.randrange(len(text))
        broken = text[:at] + pick.choice(["", ",", "}", "]", '"', "1", " ", "e"]) + text[at + 1 :]
        try:
            json.loads(broken, parse_constant=json_text._reject_constant)
            valid = True
        except ValueError:
            valid = False
        if valid:
            json_text._parse_deep(broken)
        else:
            with pytest.raises(ValueError):
                json_text._parse_deep(broken)


def test_written_numbers_keep_their_value():
    pick = random.Random(2)
    for _ in range(500):
        text = f"{pick.choice(['', '-'])}{pick.randrange(10 ** pick.randrange(1, 9))}.{pick.randrange(10 ** 6):06d}e{pick.randrange(-900, 900)}"
        assert Fraction(json_text.number_text(text)) == Fraction(text)
