"""Single-batch diff of a staged batch against the current rows, as plain joins.

``cur`` is the current rows of a history (``_natural_key``, ``_row_hash``, ``_reg_date``, ...),
``stg`` one staged batch with one row per key (``_natural_key``, ``_row_hash``). These are the
building blocks a reader can run on their own (to preview a load, or to feed a table format's
``MERGE``); ``scd2.fold`` computes the same classification for many batches at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

K = "_natural_key"
H = "_row_hash"


def diff_unchanged(cur: DataFrame, stg: DataFrame) -> DataFrame:
    """Current rows whose key is in the batch with the same hash (they are only touched)."""
    return cur.join(stg.select(K, H), [K, H], "left_semi")


def diff_changed(cur: DataFrame, stg: DataFrame) -> DataFrame:
    """Current rows whose key is in the batch with another hash (they are closed and replaced)."""
    other = stg.select(K, F.col(H).alias("_batch_hash"))
    return cur.join(other, (cur[K] == other[K]) & (cur[H] != other["_batch_hash"]), "left_semi")


def diff_new(stg: DataFrame, cur: DataFrame) -> DataFrame:
    """Batch rows whose key has no current version (including keys deleted earlier)."""
    return stg.join(cur.select(K), K, "left_anti")


def diff_missing(cur: DataFrame, stg: DataFrame) -> DataFrame:
    """Current rows whose key is absent from the batch (all closed by a full snapshot)."""
    return cur.join(stg.select(K), K, "left_anti")


def diff_missing_in_window(cur: DataFrame, stg: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Absent current rows whose stored registration day lies in ``[start, end]``.

    Keys are matched across the whole history first; only deletion is limited to the window,
    so a row that merely aged out of the window is not returned.
    """
    in_window = F.col("_reg_date").isNotNull() & F.col("_reg_date").between(F.lit(start), F.lit(end))
    return diff_missing(cur, stg).where(in_window)


def diff_stats(
    cur: DataFrame,
    stg: DataFrame,
    fetched: int,
    skipped: int = 0,
    deletion: str = "full",
    window: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """Counters of applying ``stg`` to ``cur``, from one full outer join and one aggregate.

    ``deletion`` is ``full``, ``window`` (with ``window``) or ``none``; ``soft_deleted`` is 0
    without deletion. ``fetched`` and ``skipped`` are the batch's own counts.
    """
    left = cur.select(K, F.col(H).alias("_cur_hash"), "_reg_date")
    right = stg.select(K, F.col(H).alias("_stg_hash"))
    both = left.join(right, K, "full_outer")
    absent = F.col("_stg_hash").isNull() & F.col("_cur_hash").isNotNull()
    if deletion == "full":
        closes = absent
    elif deletion == "window":
        if window is None:
            raise ValueError("window deletion needs a (start, end) window")
        closes = absent & F.col("_reg_date").between(F.lit(window[0]), F.lit(window[1]))
    else:
        closes = F.lit(False)
    return both.agg(
        F.lit(fetched).cast("long").alias("fetched"),
        F.count_if(F.col("_cur_hash").isNull()).cast("long").alias("inserted"),
        F.count_if(F.col("_cur_hash").isNotNull() & F.col("_stg_hash").isNotNull() & (F.col("_cur_hash") != F.col("_stg_hash"))).cast("long").alias("updated"),
        F.count_if(F.col("_cur_hash") == F.col("_stg_hash")).cast("long").alias("touched"),
        F.count_if(F.coalesce(closes, F.lit(False))).cast("long").alias("soft_deleted"),
        F.lit(skipped).cast("long").alias("skipped"),
    )
