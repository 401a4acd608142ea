"""Fingerprints: natural keys, payload text, canonical text and content hashes.

Two paths, one per kind of input, and a table keeps the path it started with:

- Typed rows (Parquet columns) are fingerprinted with native expressions that stay inside
  whole-stage codegen: ``natural_key``, ``payload_json`` and ``row_hash``.
- Schemaless JSON text (landed pages, detail bodies) goes through ``json_record``, one
  Arrow UDF that parses each body once and returns its key, payload and
  canonical text; the SHA-256 itself is computed natively from that text.

Canonical text sorts object keys and array elements (by their own canonical text) at every
depth, writes numbers by value (``1`` and ``1.0`` agree, ``0.10`` and ``0.1`` agree) and keeps
strings exactly, so two records share a hash exactly when they are equal as JSON with key and
element order ignored. A field that is null differs from an absent one.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tidemark.functions.json_text import json_object, parse_json, write_json

# A lookup key that is written as a number.
INTEGER = re.compile("-?[0-9]{1,1000}")
JSON_OPTIONS = {"ignoreNullFields": "false"}

# JSON bodies that a Python worker holds as Python values at once.
BODIES_AT_ONCE = 200

# Bytes of text that Spark hands to a Python worker at once, where the session sets no bound of its own.
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2_000_000

# The Arrow UDFs below use helpers of this module; ship them by value so that Python workers
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def natural_key(*cols: str | Column) -> Column:
    """Compact JSON array of the key values in key order, e.g. ``["M",7]``; null prints as null."""
    parts = [(F.col(c) if isinstance(c, str) else c).cast("variant") for c in cols]
    return F.to_json(F.array(*parts))


def payload_json(cols: Sequence[str]) -> Column:
    """The record as JSON object text in column order, null fields included."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_OPTIONS)


def _scalar_json(col: Column) -> Column:
    return F.coalesce(F.to_json(col.cast("variant")), F.lit("null"))


def canonical_column(col: Column, dtype: T.DataType) -> Column:
    """Canonical JSON text of a typed value: struct fields by name, arrays sorted, at any depth."""
    if isinstance(dtype, T.StructType):
        names = sorted(dtype.fields, key=lambda f: f.name)
        inner = [
            F.concat(F.lit(json.dumps(f.name, ensure_ascii=False) + ":"), canonical_column(col[f.name], f.dataType))
            for f in names
        ]
        body = F.concat(F.lit("{"), F.concat_ws(",", *inner), F.lit("}"))
        return F.when(col.isNull(), F.lit("null")).otherwise(body)
    if isinstance(dtype, T.ArrayType):
        elements = F.transform(col, lambda x: canonical_column(x, dtype.elementType))
        body = F.concat(F.lit("["), F.array_join(F.array_sort(elements), ","), F.lit("]"))
        return F.when(col.isNull(), F.lit("null")).otherwise(body)
    if isinstance(dtype, T.MapType):
        def entry(e):
            key_text = F.to_json(F.array(e["key"].cast("string")))
            key_text = key_text.substr(F.lit(2), F.length(key_text) - 2)
            return F.concat(key_text, F.lit(":"), canonical_column(e["value"], dtype.valueType))

        entries = F.transform(F.map_entries(col), entry)
        body = F.concat(F.lit("{"), F.array_join(F.array_sort(entries), ","), F.lit("}"))
        return F.when(col.isNull(), F.lit("null")).otherwise(body)
    return _scalar_json(col)


def canonical_record(df: DataFrame, cols: Sequence[str], exclude: Iterable[str] = ()) -> Column:
    """Canonical text of the record made of ``cols``, leaving ``exclude`` (top-level names) out."""
    dropped = set(exclude)
    kept = sorted(c for c in cols if c not in dropped)
    types = {f.name: f.dataType for f in df.schema.fields}
    if all(not isinstance(types[c], (T.StructType, T.ArrayType, T.MapType)) for c in kept):
        # Flat records: one native to_json over the name-sorted struct.
        # Adding zero turns -0.0 into 0.0, which compares equal to it.
        values = [(F.col(c) + F.lit(0.0)).alias(c) if isinstance(types[c], T.DoubleType) else F.col(c) for c in kept]
        return F.to_json(F.struct(*values), JSON_OPTIONS)
    struct_type = T.StructType([T.StructField(c, types[c]) for c in kept])
    return canonical_column(F.struct(*[F.col(c) for c in kept]), struct_type)


def row_hash(canonical: Column) -> Column:
    """64 lowercase hex digits: SHA-256 of the canonical UTF-8 text."""
    return F.sha2(canonical, 256)


def parse_day(text: str | Column) -> Column:
    """A registration day in ``yyyy-M-d`` form (one- or two-digit month and day); null if unreadable."""
    col = F.col(text) if isinstance(text, str) else text
    return F.try_to_date(col, "yyyy-M-d")


# ---------------------------------------------------------------------------------------------
# Schemaless JSON text


def per_body(work: Callable, kind: T.DataType) -> Callable:
    """A UDF that gives ``work(*values)`` for each row of its text columns.

    Spark hands over batches of ``BATCH_BYTES``, however many bodies these are. Only a few bodies
    are Python values at any moment, the rest stay Arrow text, so neither many nor long bodies
    fill the worker's memory.
    """
    arrow = to_arrow_type(kind)
    session = SparkSession.active()
    if session.conf.get(BATCH_BYTES_CONF, None) is None:
        session.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))

    def rows(first: pa.Array, second: pa.Array) -> pa.Array:
        done = []
        for start in range(0, len(first), BODIES_AT_ONCE):
            values = [column.slice(start, BODIES_AT_ONCE).to_pylist() for column in (first, second)]
            done.append(pa.array([work(*row) for row in zip(*values)], arrow))
        return pa.concat_arrays(done) if done else pa.array([], arrow)

    return F.arrow_udf(rows, kind)


class _Absent:
    pass


_ABSENT = _Absent()


def canonical_text(text: str | None) -> str | None:
    """Canonical text of a JSON object body, or None when the body is not a JSON object."""
    value = json_object(text)
    return None if value is None else write_json(value, True)


JSON_RECORD_TYPE = T.StructType(
    [
        T.StructField("ok", T.BooleanType()),
        T.StructField("natural_key", T.StringType()),
        T.StructField("key_missing", T.BooleanType()),
        T.StructField("payload", T.StringType()),
        T.StructField("canonical", T.StringType()),
        T.StructField("reg_text", T.StringType()),
    ]
)


def json_record(
    raw: Column,
    key_fields: Sequence[str],
    tag_field: str | None = None,
    tag_value: Column | None = None,
    tag_as_number: bool = False,
    exclude: Iterable[str] = (),
    reg_field: str | None = None,
) -> Column:
    """Parse one JSON body per row into ``ok, natural_key, key_missing, payload, canonical, reg_text``.

    ``ok`` is false when the body is not a JSON object (HTML, text, arrays, scalars, broken JSON);
    duplicate object keys are accepted, the last one winning. ``tag_field`` is set from
    ``tag_value`` (a string column, written as a number when ``tag_as_number``), replacing any
    field of that name. ``exclude`` names top-level fields left out of the canonical text only.
    ``key_missing`` is true when a key field is absent (a null value is a legal key part).
    """
    keys = list(key_fields)
    dropped = frozenset(exclude)

    def parse(text: str | None, tag: str | None) -> dict:
        value = json_object(text)
        if value is None:
            return {"ok": False}
        payload = text
        if tag_field is not None and tag is not None:
            value[tag_field] = int(tag) if tag_as_number and INTEGER.fullmatch(tag) else tag
            payload = write_json(value, False)
        parts = [value.get(k, _ABSENT) for k in keys]
        hashed = {k: v for k, v in value.items() if k not in dropped} if dropped else value
        reg = value.get(reg_field) if reg_field else None
        return {
            "ok": True,
            "natural_key": "[" + ",".join("null" if p is _ABSENT else write_json(p, False) for p in parts) + "]",
            "key_missing": any(p is _ABSENT for p in parts),
            "payload": payload,
            "canonical": write_json(hashed, True),
            "reg_text": reg if isinstance(reg, str) or reg is None else write_json(reg, False),
        }

    tag = tag_value if tag_value is not None else F.lit(None)
    return per_body(parse, JSON_RECORD_TYPE)(raw, tag.cast("string"))


def canonical_json(raw: Column) -> Column:
    """Canonical text of each JSON object body; null for bodies that are not JSON objects."""
    return per_body(lambda text, _: canonical_text(text), T.StringType())(raw, F.lit(None).cast("string"))


JSON_CHECK_TYPE = T.StructType(
    [
        T.StructField("ok", T.BooleanType()),
        T.StructField("key_missing", T.BooleanType()),
        T.StructField("reg_text", T.StringType()),
    ]
)


FIELD_CHANGES = T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in ("field", "change", "old_value", "new_value")]))


def changes_between(old: str, new: str) -> list[dict]:
    """Top-level fields that differ between two JSON objects, compared by canonical text."""
    before, after = parse_json(old), parse_json(new)
    found = []
    for field in sorted(before.keys() | after.keys()):
        values = [write_json(side[field], False) if field in side else None for side in (before, after)]
        if None in values or write_json(before[field], True) != write_json(after[field], True):
            change = "added" if values[0] is None else "removed" if values[1] is None else "changed"
            found.append({"field": field, "change": change, "old_value": values[0], "new_value": values[1]})
    return found


def field_changes(old: Column, new: Column) -> Column:
    """What changed from one JSON object to another: field, added/removed/changed, both values as JSON."""
    return per_body(changes_between, FIELD_CHANGES)(old, new)


def json_checks(
    raw: Column, key_fields: Sequence[str], tag_field: str | None = None, reg_field: str | None = None
) -> Column:
    """The light half of ``json_record``: ``ok``, ``key_missing`` and ``reg_text`` only.

    It parses each body but writes no text, so per-request checks cost a plain parse. A key
    field that ``tag_field`` will set counts as present.
    """
    keys = [k for k in key_fields if k != tag_field]

    def check(text: str | None, _) -> dict:
        value = json_object(text)
        if value is None:
            return {"ok": False}
        reg = value.get(reg_field) if reg_field else None
        return {
            "ok": True,
            "key_missing": any(k not in value for k in keys),
            "reg_text": reg if isinstance(reg, str) or reg is None else write_json(reg, False),
        }

    return per_body(check, JSON_CHECK_TYPE)(raw, F.lit(None).cast("string"))


def is_json_object(raw: Column) -> Column:
    """True when the body parses as one JSON object (``{}`` included); false for anything else."""
    return per_body(lambda text, _: json_object(text) is not None, T.BooleanType())(raw, F.lit(None).cast("string"))
