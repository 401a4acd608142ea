"""Reconcile a sequence of complete snapshots of any typed, keyed table into SCD2 history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.scd2 import DELETE_FULL
from tidemark.operators.staging import stage_typed
from tidemark.plans.engine import EntitySpec, SyncResult, sync_entity


def reconcile_snapshots(
    spark: SparkSession,
    snapshots: Sequence[tuple[DataFrame, dt.datetime]],
    key: Sequence[str],
    name: str = "snapshots",
    history: DataFrame | None = None,
) -> SyncResult:
    """Apply complete snapshots ``(frame, run time)`` in order; keys absent from a snapshot close.

    Every column of a frame is part of the record; ``key`` names the natural-key columns.
    Snapshot ``i`` (from 1) is logged as run ``i``.
    """
    spec = EntitySpec(name, tuple(key), deletion=DELETE_FULL)
    tagged = [frame.withColumn("extract_id", F.lit(i).cast("long")) for i, (frame, _) in enumerate(snapshots, start=1)]

    def staged(tasks: int | None = None, spread: bool = True) -> DataFrame:
        parts = [stage_typed(rows, frame.columns, key, pick=(), spread=spread, tasks=tasks) for rows, (frame, _) in zip(tagged, snapshots)]
        return reduce(DataFrame.unionByName, parts)

    request_rows = [(i, name, "full", None, None, None, at) for i, (_, at) in enumerate(snapshots, start=1)]
    requests = spark.createDataFrame(
        request_rows,
        "extract_id long, endpoint string, run_type string, date_from date, date_to date, upper_bound string, requested_at timestamp",
    ).withColumns({"_win_start": F.col("date_from"), "_win_end": F.col("date_to"), "_valid": F.lit(True)})
    return sync_entity(spec, requests, staged, history, checks=staged(spread=False))
