"""Reads over a history table: live rows, point-in-time reads, timelines, change feeds, audits.

All take a history DataFrame (the columns of ``tidemark.schema.HISTORY_COLUMNS``). Versions of a
key are half-open intervals ``[_valid_from, _valid_to)``; per-key logic uses windows partitioned
by the key, so the only shuffle is on ``_natural_key``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_day
from tidemark.operators.scd2 import BROADCAST_ROW_LIMIT

K = "_natural_key"
H = "_row_hash"


def current_rows(history: DataFrame) -> DataFrame:
    """The live version of every key."""
    return history.where(F.col("_is_current"))


def as_of(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """Versions valid at ``instant``: ``_valid_from <= instant < _valid_to`` (open end if null)."""
    at = F.lit(instant).cast("timestamp")
    return history.where((F.col("_valid_from") <= at) & (F.col("_valid_to").isNull() | (at < F.col("_valid_to"))))


def version_timeline(history: DataFrame) -> DataFrame:
    """Per key: versions, first seen, last synced, deleted, returns after deletion, edits."""
    w = Window.partitionBy(K).orderBy("_valid_from")
    prev_to = F.lag("_valid_to").over(w)
    marked = history.select(
        K,
        "_valid_from",
        "_synced_at",
        "_is_current",
        (F.col("_valid_from") > prev_to).alias("_return"),
        (F.col("_valid_from") == prev_to).alias("_change"),
    )
    return marked.groupBy(K).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("_valid_from").alias("first_seen"),
        F.max("_synced_at").alias("last_synced"),
        (~F.max(F.col("_is_current").cast("int")).cast("boolean")).alias("deleted"),
        F.count_if(F.coalesce(F.col("_return"), F.lit(False))).cast("long").alias("returns"),
        F.count_if(F.coalesce(F.col("_change"), F.lit(False))).cast("long").alias("changes"),
    )


def change_feed(history: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Inserts, updates and deletes at run times ``T`` with ``start < T <= end``; touches are not changes."""
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    starts = history.where((F.col("_valid_from") > lo) & (F.col("_valid_from") <= hi)).select(
        K, F.col("_valid_from").alias("change_at"), "payload", F.lit(True).alias("_starts")
    )
    ends = history.where((F.col("_valid_to") > lo) & (F.col("_valid_to") <= hi)).select(
        K, F.col("_valid_to").alias("change_at"), F.lit(True).alias("_ends")
    )
    both = starts.join(ends, [K, "change_at"], "full_outer")
    kind = (
        F.when(F.col("_starts") & F.col("_ends"), F.lit("update"))
        .when(F.col("_starts"), F.lit("insert"))
        .otherwise(F.lit("delete"))
    )
    return both.select(K, "change_at", kind.alias("change_type"), F.col("payload"))


def edits(history: DataFrame) -> DataFrame:
    """Versions that replaced an earlier version of the same key at the same instant."""
    w = Window.partitionBy(K).orderBy("_valid_from")
    prev_to = F.lag("_valid_to").over(w)
    return history.select("*", (F.col("_valid_from") == prev_to).alias("_edit")).where("_edit").drop("_edit")


def edit_lags(history: DataFrame) -> DataFrame:
    """Days from registration to the UTC day of each edit, as ``lag_days``."""
    return edits(history).select(
        K, F.datediff(utc_day("_valid_from"), F.col("_reg_date")).alias("lag_days")
    ).where(F.col("lag_days").isNotNull())


def duplicate_current(history: DataFrame) -> DataFrame:
    """Keys with more than one current row, and how many they have."""
    return (
        history.where(F.col("_is_current"))
        .groupBy(K)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def repair_duplicate_current(history: DataFrame) -> DataFrame:
    """Collapse byte-identical current rows to one copy; closed rows are kept as they are.

    Only a key with several current rows can have copies, so the records of all others stay where
    they are. Keys are counted by digest; one that only shares a digest with another loses nothing.
    """
    current = history.where(F.col("_is_current"))
    several = current.groupBy(F.xxhash64(K).alias("_digest")).agg(F.count("*").alias("_n")).where("_n > 1")
    if several.count() > BROADCAST_ROW_LIMIT:
        return history.where(~F.col("_is_current")).unionByName(current.dropDuplicates())
    marked = history.withColumn("_digest", F.xxhash64(K)).join(F.broadcast(several), "_digest", "left")
    single = marked.where(~F.col("_is_current") | (F.col("_is_current") & F.col("_n").isNull()))
    copied = marked.where(F.col("_is_current") & F.col("_n").isNotNull())
    return single.select(*history.columns).unionByName(copied.select(*history.columns).dropDuplicates())


HASH_PATTERN = "^[0-9a-f]{64}$"


def integrity_violations(history: DataFrame) -> DataFrame:
    """One row per key and broken history rule; a correct history gives no rows.

    Rules: ``two_current``, ``overlap`` (intervals of two versions intersect), ``empty_interval``,
    ``open_closed`` (current with an end, or closed without one), ``sync_order`` (synced before
    its start or after its end) and ``bad_hash``.
    """
    w = Window.partitionBy(K).orderBy("_valid_from", "_valid_to")
    running_end = F.max(F.coalesce("_valid_to", F.lit("9999-12-31").cast("timestamp"))).over(
        w.rowsBetween(Window.unboundedPreceding, -1)
    )
    rows = history.select(
        K,
        F.col("_is_current"),
        (F.col("_valid_from") < running_end).alias("overlap"),
        (F.col("_valid_to") <= F.col("_valid_from")).alias("empty_interval"),
        ((F.col("_is_current") & F.col("_valid_to").isNotNull()) | (~F.col("_is_current") & F.col("_valid_to").isNull())).alias("open_closed"),
        ((F.col("_synced_at") < F.col("_valid_from")) | (F.col("_synced_at") > F.col("_valid_to"))).alias("sync_order"),
        (~F.coalesce(F.col(H).rlike(HASH_PATTERN), F.lit(False))).alias("bad_hash"),
    )
    flags = ["overlap", "empty_interval", "open_closed", "sync_order", "bad_hash"]
    per_key = rows.groupBy(K).agg(
        (F.count_if(F.col("_is_current")) > 1).alias("two_current"),
        *[F.max(F.coalesce(F.col(f), F.lit(False)).cast("int")).cast("boolean").alias(f) for f in flags],
    )
    rules = ["two_current", *flags]
    exploded = per_key.select(K, F.explode(F.array(*[F.when(F.col(r), F.lit(r)) for r in rules])).alias("rule"))
    return exploded.where(F.col("rule").isNotNull())


def closed_without_successor(history: DataFrame) -> DataFrame:
    """Versions closed with no version of the same key starting at the same instant (deletions)."""
    starts = F.collect_set("_valid_from").over(Window.partitionBy(K))
    followed = F.col(K).isNotNull() & F.array_contains(starts, F.col("_valid_to"))
    return history.withColumn("_followed", followed).where("_valid_to is not null and not _followed").drop("_followed")
