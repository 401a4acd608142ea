"""The request log: which extracts exist, in what order they apply, and which days they cover.

Windowed sources differ in how they state the end of a range: an ``exclusive`` upper bound is
the day after the last day asked for, an ``inclusive`` one is the last day. Every job turns a
request into the inclusive window ``[_win_start, _win_end]`` before anything else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXCLUSIVE = "exclusive"
INCLUSIVE = "inclusive"


def inclusive_end(date_to: Column, upper_bound: Column) -> Column:
    """Last day asked for: ``date_to`` minus one day for an exclusive bound."""
    return F.when(upper_bound == EXCLUSIVE, F.date_sub(date_to, 1)).otherwise(date_to)


def endpoint_requests(runs: DataFrame, endpoints: str | list[str]) -> DataFrame:
    """Requests of one or more endpoints with their inclusive window and a validity flag.

    Adds ``_win_start``, ``_win_end`` (null for snapshots) and ``_valid``: snapshots (both dates
    null) are valid; windowed requests are valid when ``date_from <= date_to``. Requests with a
    reversed range are kept but marked, so that callers can log and skip them.
    """
    names = [endpoints] if isinstance(endpoints, str) else list(endpoints)
    out = runs.where(F.col("endpoint").isin(names))
    return out.withColumns(
        {
            "_win_start": F.col("date_from"),
            "_win_end": inclusive_end(F.col("date_to"), F.col("upper_bound")),
            "_valid": (F.col("date_from").isNull() & F.col("date_to").isNull())
            | (F.col("date_from") <= F.col("date_to")),
        }
    )


def with_sequence(requests: DataFrame) -> DataFrame:
    """Number requests ``_seq`` = 1, 2, ... in ``requested_at`` order (ties by ``extract_id``).

    The request log holds one row per request series, so the single ordered window is small.
    """
    order = Window.orderBy("requested_at", "extract_id")
    return requests.withColumn("_seq", F.row_number().over(order).cast("long"))


def range_scan_exclusive(df: DataFrame, day: str | Column, start: dt.date, end: dt.date) -> DataFrame:
    """Rows whose day lies in ``[start, end]``, written as a half-open test ``< end + 1``."""
    col = F.col(day) if isinstance(day, str) else day
    return df.where((col >= F.lit(start)) & (col < F.date_add(F.lit(end), 1)))


def range_scan_inclusive(df: DataFrame, day: str | Column, start: dt.date, end: dt.date) -> DataFrame:
    """Rows whose day lies in ``[start, end]``, both ends included."""
    col = F.col(day) if isinstance(day, str) else day
    return df.where(col.between(F.lit(start), F.lit(end)))


def range_chunks(df: DataFrame, day: str | Column, start: dt.date, chunk_days: int = 7) -> DataFrame:
    """Assign each row to a contiguous piece of at most ``chunk_days`` days counted from ``start``.

    Adds ``_chunk`` (0-based), ``_chunk_start`` and ``_chunk_end``. Callers clip the last piece
    to the range end with ``least``; results never depend on the piece size.
    """
    col = F.col(day) if isinstance(day, str) else day
    idx = F.floor(F.datediff(col, F.lit(start)) / F.lit(chunk_days)).cast("int")
    chunk_start = F.date_add(F.lit(start), idx * chunk_days)
    return df.withColumns(
        {"_chunk": idx, "_chunk_start": chunk_start, "_chunk_end": F.date_add(chunk_start, chunk_days - 1)}
    )


def sweep_union(slices: dict[str, DataFrame], field: str) -> DataFrame:
    """Merge one slice per sweep value, writing the value into each row as ``field``."""
    frames = [df.withColumn(field, F.lit(value)) for value, df in slices.items()]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
