"""Staging: project a landed batch to key, hash, payload and registration day.

Every staged row carries the columns the versioning step needs plus flags that decide whether
its request may run at all:

``extract_id, _natural_key, _row_hash, payload, _reg_date, _pick`` and
``_ok`` (the record is a JSON object), ``_key_missing``, ``_date_problem`` (``missing_date`` or
``bad_date``), ``_reg_text`` (the registration text as received).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.fingerprint import (
    canonical_record,
    json_checks,
    json_record,
    natural_key,
    parse_day,
    payload_json,
    row_hash,
)

K = "_natural_key"
H = "_row_hash"

# Rows that one task puts in order at most, when keys are spread evenly.
ROWS_PER_TASK = 250_000

STAGED_COLUMNS = [
    "extract_id",
    K,
    H,
    "payload",
    "_reg_date",
    "_pick",
    "_ok",
    "_key_missing",
    "_date_problem",
    "_reg_text",
]


def tasks_for(spark: SparkSession, rows: int) -> int | None:
    """How many tasks ``rows`` are dealt out to, so that each has few enough for its memory.

    None where there are so few rows that the session's own number of shuffle partitions will do.
    """
    needed = -(-rows // ROWS_PER_TASK)
    return needed if needed > spark.sparkContext.defaultParallelism else None


def dealt(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``rows`` dealt out by ``keys``, to a given number of tasks (``tasks_for``) or the session's."""
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


def _check_exclusions(exclude: Iterable[str], key_cols: Sequence[str], reg_col: str | None) -> None:
    """Key and registration fields always count in the hash.

    Versioning relies on it: equal hashes must mean equal keys and equal registration days,
    because a touch keeps the stored day and deletion is scoped by it.
    """
    protected = set(key_cols) | ({reg_col} if reg_col else set())
    clash = protected & set(exclude)
    if clash:
        raise ValueError(f"key and registration fields cannot be left out of the hash: {sorted(clash)}")


def _date_problem(reg_text: Column, reg_date: Column) -> Column:
    return F.when(reg_text.isNull(), F.lit("missing_date")).when(reg_date.isNull(), F.lit("bad_date"))


def stage_typed(
    batch: DataFrame,
    record_cols: Sequence[str],
    key_cols: Sequence[str],
    reg_col: str | None = None,
    exclude: Iterable[str] = (),
    pick: Sequence[str] = ("fetched_at", "page_no"),
    keep: Sequence[str] = (),
    spread: bool = True,
    tasks: int | None = None,
) -> DataFrame:
    """Fingerprint typed rows natively: key, canonical hash (``exclude`` left out), payload, day.

    A null key column counts as a missing key. With ``reg_col`` the registration day is read
    as ``yyyy-M-d``; a missing or unreadable day is flagged. With ``spread`` the rows are first
    hash-partitioned by natural key, so the JSON and hash work runs on as many tasks as the
    shuffle has partitions (not as many as the input has row groups), the shuffle carries
    the compact typed columns rather than JSON text, and versioning reuses the partitioning.
    ``tasks`` is how many partitions that makes (see ``tasks_for``).
    """
    _check_exclusions(exclude, key_cols, reg_col)
    canonical = canonical_record(batch, record_cols, exclude)
    reg_text = F.col(reg_col) if reg_col else F.lit(None).cast("string")
    reg_date = parse_day(reg_text) if reg_col else F.lit(None).cast("date")
    key_missing = F.lit(False)
    for c in key_cols:
        key_missing = key_missing | F.col(c).isNull()
    if spread:
        batch = dealt(batch.withColumn(K, natural_key(*key_cols)), tasks, K)
    return batch.select(
        *keep,
        F.col("extract_id"),
        (F.col(K) if spread else natural_key(*key_cols)).alias(K),
        row_hash(canonical).alias(H),
        payload_json(record_cols).alias("payload"),
        reg_date.alias("_reg_date"),
        (F.struct(*[F.col(c) for c in pick]) if pick else F.lit(None)).alias("_pick"),
        F.lit(True).alias("_ok"),
        key_missing.alias("_key_missing"),
        (_date_problem(reg_text, reg_date) if reg_col else F.lit(None).cast("string")).alias("_date_problem"),
        reg_text.alias("_reg_text"),
    )


def digested(staged: DataFrame, tasks: int | None = None) -> DataFrame:
    """``staged`` (with ``spread=False``) with digests for records, dealt out by key.

    Histories folded from it can be compared and continued like those of whole records.
    """
    return dealt(staged.withColumns({H: F.unhex(H), "payload": F.xxhash64("payload")}), tasks, K)


def stage_json(
    batch: DataFrame,
    raw_col: str,
    key_fields: Sequence[str],
    reg_field: str | None = None,
    tag_field: str | None = None,
    tag_value: Column | None = None,
    tag_as_number: bool = False,
    exclude: Iterable[str] = (),
    pick: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Fingerprint JSON bodies: one Arrow UDF parses, tags and canonicalises each."""
    _check_exclusions(exclude, key_fields, reg_field)
    rec = json_record(
        F.col(raw_col),
        key_fields,
        tag_field=tag_field,
        tag_value=tag_value,
        tag_as_number=tag_as_number,
        exclude=exclude,
        reg_field=reg_field,
    )
    parsed = batch.withColumn("_rec", rec)
    reg_text = F.col("_rec.reg_text")
    reg_date = parse_day(reg_text) if reg_field else F.lit(None).cast("date")
    return parsed.select(
        *keep,
        F.col("extract_id"),
        F.col("_rec.natural_key").alias(K),
        row_hash(F.col("_rec.canonical")).alias(H),
        F.col("_rec.payload").alias("payload"),
        reg_date.alias("_reg_date"),
        (F.struct(*[F.col(c) for c in pick]) if pick else F.lit(None)).alias("_pick"),
        F.coalesce(F.col("_rec.ok"), F.lit(False)).alias("_ok"),
        F.coalesce(F.col("_rec.key_missing"), F.lit(False)).alias("_key_missing"),
        (_date_problem(reg_text, reg_date) if reg_field else F.lit(None).cast("string")).alias("_date_problem"),
        reg_text.alias("_reg_text"),
    )


def check_json(
    batch: DataFrame,
    raw_col: str,
    key_fields: Sequence[str],
    reg_field: str | None = None,
    tag_field: str | None = None,
) -> DataFrame:
    """The per-request check columns of ``stage_json`` from a light parse (no payload or hash)."""
    parsed = batch.withColumn("_chk", json_checks(F.col(raw_col), key_fields, tag_field=tag_field, reg_field=reg_field))
    reg_text = F.col("_chk.reg_text")
    reg_date = parse_day(reg_text) if reg_field else F.lit(None).cast("date")
    return parsed.select(
        F.col("extract_id"),
        F.coalesce(F.col("_chk.ok"), F.lit(False)).alias("_ok"),
        F.coalesce(F.col("_chk.key_missing"), F.lit(False)).alias("_key_missing"),
        (_date_problem(reg_text, reg_date) if reg_field else F.lit(None).cast("string")).alias("_date_problem"),
    )


def pick_winners(staged: DataFrame, by: Sequence[str] = ("extract_id",)) -> DataFrame:
    """One row per key and batch: greatest ``_pick``, then greatest hash; identical copies collapse."""
    order = Window.partitionBy(*by, K).orderBy(F.col("_pick").desc_nulls_last(), F.col(H).desc())
    ranked = staged.withColumn("_rank", F.row_number().over(order))
    return ranked.where("_rank = 1").drop("_rank")
