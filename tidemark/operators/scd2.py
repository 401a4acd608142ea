"""Type-2 versioning: apply one or many batches to a history in a single set-based pass.

A history has one row per version of a key (see ``tidemark.schema``). Applying a batch at run
time ``T`` does, per key:

=========================  ===================================================  =============
current row?  in batch?     result                                               counter
=========================  ===================================================  =============
no            yes           new row, ``_valid_from = _synced_at = T``             inserted
yes           yes, same     ``_synced_at = T``; nothing else changes              touched
yes           yes, other    old row closed at ``T``; new row added                updated
yes           no            closed at ``T`` when the request's deletion rule      soft_deleted
                            covers it (full snapshot, or stored ``_reg_date``
                            inside the request's window); otherwise left alone
=========================  ===================================================  =============

``fold`` applies any number of ordered requests at once. Instead of looping, it lays every
key's observations out in request order (one shuffle on the key) and reads the versions off
that sequence with window functions:

* an observation opens a new version when it is the key's first, when the key was deleted
  since the previous observation, or when its hash differs from the previous one;
* after an observation with stored registration day ``d``, the key is deleted by the first
  later request whose rule covers ``d`` (found by an equi-join with a small calendar built
  from the request log), provided that request comes before the key's next observation.

Applying requests one at a time gives the same history; ``fold`` with a single request is the
incremental daily path. Existing current rows enter as observations at sequence 0 that keep
their stored times and payload, so a fold can continue any history. Closed rows never change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schema import HISTORY_COLUMNS

K = "_natural_key"
H = "_row_hash"

# Most rows a lookup table may have before it is joined by shuffle instead of broadcast.
BROADCAST_ROW_LIMIT = 2_000_000

DELETE_FULL = "full"
DELETE_WINDOW = "window"
DELETE_NONE = "none"

REQUEST_COLUMNS = ["_seq", "_run_ts", "_delete", "_win_start", "_win_end"]
EVENT_COLUMNS = [K, H, "payload", "_reg_date", "_seq"]

_STEP = T.StructType([T.StructField("seq", T.LongType()), T.StructField("ts", T.LongType())])


@dataclass
class FoldResult:
    """The folded history and the classified observations it was built from."""

    history: DataFrame
    classified: DataFrame
    touched_versions: DataFrame

    def current(self) -> DataFrame:
        return self.touched_versions.where(F.col("_is_current"))

    def newly_closed(self) -> DataFrame:
        """Versions closed by these requests (closed rows passed in are not repeated here)."""
        return self.touched_versions.where(~F.col("_is_current"))

    def counters(self) -> DataFrame:
        """Per request ``_seq``: inserted, updated, touched and soft_deleted."""
        return request_counters(self.classified)


def requests_frame(spark, rows) -> DataFrame:
    """A request table from tuples ``(_seq, _run_ts, _delete, _win_start, _win_end)``."""
    schema = "_seq long, _run_ts timestamp, _delete string, _win_start date, _win_end date"
    return spark.createDataFrame(rows, schema)


def _step(seq: Column, ts_us: Column) -> Column:
    return F.struct(seq.cast("long").alias("seq"), ts_us.cast("long").alias("ts"))


def fold(
    events: DataFrame,
    requests: DataFrame,
    history: DataFrame | None = None,
    pick: Column | None = None,
    bounds: tuple[int, int, int] | None = None,
    scope: str | None = None,
    held: DataFrame | None = None,
) -> FoldResult:
    """Apply ``requests`` in ``_seq`` order to ``history`` (or an empty one).

    ``events`` holds the staged batches: ``_natural_key, _row_hash, payload, _reg_date, _seq``.
    Several rows of one key in one request are allowed; the row with the greatest ``pick``
    (then the greatest hash) wins, and identical copies collapse. ``requests`` has one row per
    request: ``_seq`` (unique, at least 1), ``_run_ts``, ``_delete`` (``full``, ``window`` or
    ``none``) and the inclusive window ``_win_start``/``_win_end`` for ``window``.
    ``bounds`` (see ``request_bounds``) sizes the lookup tables; computed when not given.

    ``scope`` names a column of events, requests (and history) that splits one fold into
    independent tables, e.g. several catalogs: a request only observes, deletes and counts
    within its own scope, and the output keeps the column.

    ``held`` lists keys (``_natural_key, _seq`` and the scope) about which a request says nothing,
    because the source failed to answer for them: their current row, if any, is neither closed
    nor touched. A record that the request did return for such a key counts.
    """
    S = "_scope"
    scope_col = (F.col(scope) if scope else F.lit("")).alias(S)
    spark = events.sparkSession
    out_cols = ([scope] if scope else []) + HISTORY_COLUMNS
    req = requests.select(
        scope_col,
        F.col("_seq").cast("long").alias("_seq"),
        F.unix_micros(F.col("_run_ts").cast("timestamp")).alias("_ts_us"),
        F.col("_delete"),
        F.col("_win_start").cast("date").alias("_win_start"),
        F.col("_win_end").cast("date").alias("_win_end"),
    )
    if bounds is None:
        bounds = request_bounds(req)
    n_requests, covered_days, n_full = bounds

    # Next full snapshot after each request (and after sequence 0, the existing history).
    # The request table has one row per request, so this single ordered window is small.
    origin = req.select(S).distinct().select(
        S, F.lit(0).cast("long").alias("_seq"), F.lit(None).cast("long").alias("_ts_us"), F.lit(None).cast("string").alias("_delete")
    )
    after = Window.partitionBy(S).orderBy("_seq").rowsBetween(1, Window.unboundedFollowing)
    lookup = (
        req.select(S, "_seq", "_ts_us", "_delete")
        .unionByName(origin)
        .select(
            S,
            "_seq",
            "_ts_us",
            F.min(F.when(F.col("_delete") == DELETE_FULL, _step(F.col("_seq"), F.col("_ts_us")))).over(after).alias("_next_full"),
        )
    )

    new = events.select(
        scope_col,
        F.col(K),
        F.col(H),
        F.col("payload"),
        F.col("_reg_date").cast("date").alias("_reg_date"),
        F.col("_seq").cast("long").alias("_seq"),
        F.lit(None).cast("long").alias("_from_us"),
        F.lit(None).cast("long").alias("_synced_us"),
        (pick if pick is not None else F.lit(None)).alias("_pick"),
    )
    if held is not None:
        blank = [F.lit(None).cast(new.schema[c].dataType).alias(c) for c in (H, "payload", "_reg_date", "_from_us", "_synced_us", "_pick")]
        new = new.unionByName(held.select(scope_col, K, F.col("_seq").cast("long").alias("_seq"), *blank))
    parts = [new]
    closed = None
    untouched = None
    if history is not None:
        live = history.where(F.col("_is_current"))
        if n_full == 0:
            live, untouched = _split_live(live, events, req, covered_days, scope)
        parts.append(
            live.select(
                scope_col,
                F.col(K),
                F.col(H),
                F.col("payload"),
                F.col("_reg_date"),
                F.lit(0).cast("long").alias("_seq"),
                F.unix_micros("_valid_from").alias("_from_us"),
                F.unix_micros("_synced_at").alias("_synced_us"),
                F.lit(None).cast(new.schema["_pick"].dataType).alias("_pick"),
            )
        )
        closed = history.where(~F.col("_is_current")).select(*out_cols)
    observed = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    # One shuffle on the key; every window and aggregate below reuses this partitioning.
    # Batches staged already partitioned by the key (``stage_typed(spread=True)``) are not
    # shuffled again when there is no history to merge in.
    part = [S, K] if scope else [K]
    if len(parts) > 1 or held is not None:
        observed = observed.repartition(*part)
    # Winner per key and request: the first row of each request in (pick, hash) order.
    pick_order = Window.partitionBy(*part).orderBy("_seq", F.col("_pick").desc_nulls_last(), F.col(H).desc())
    observed = (
        observed.withColumn("_prev_seq", F.lag("_seq").over(pick_order))
        .where(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("_seq")))
        .drop("_prev_seq", "_pick")
    )
    upto_now = Window.partitionBy(*part).orderBy("_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if held is not None:
        # A held row stands for the version before it, which later requests may still close.
        last_day = F.last(F.when(F.col(H).isNotNull(), F.struct("_reg_date")), ignorenulls=True).over(upto_now)
        observed = observed.withColumn("_reg_date", last_day["_reg_date"])

    observed = observed.join(F.broadcast(lookup) if n_requests <= BROADCAST_ROW_LIMIT else lookup, [S, "_seq"], "left")

    windowed = req.where((F.col("_delete") == DELETE_WINDOW) & (F.col("_win_start") <= F.col("_win_end")))
    coverage = (
        windowed.select(
            F.col(S).alias("_cov_scope"),
            _step(F.col("_seq"), F.col("_ts_us")).alias("_s"),
            F.explode(F.sequence("_win_start", "_win_end")).alias("_day"),
        )
        .groupBy("_cov_scope", "_day")
        .agg(F.array_sort(F.collect_list("_s")).alias("_cov"))
    )
    if covered_days:
        right = F.broadcast(coverage) if covered_days <= BROADCAST_ROW_LIMIT else coverage
        cond = (observed[S] == right["_cov_scope"]) & (observed["_reg_date"] == right["_day"])
        observed = observed.join(right, cond, "left")
        next_window = F.array_min(F.filter("_cov", lambda s: s["seq"] > F.col("_seq")))
        next_delete = F.least(next_window, F.col("_next_full"))
    else:
        next_delete = F.col("_next_full")

    # The calendar's lists end here, so that what follows sorts and keeps slim rows.
    columns = [S, K, H, "payload", "_reg_date", "_seq", "_from_us", "_synced_us", "_ts_us"]
    observed = observed.select(*columns, next_delete.alias("_next_delete"))

    w = Window.partitionBy(*part).orderBy("_seq")
    next_seq = F.lead("_seq").over(w)
    # Deleted after this observation: the next request whose rule covers it, if that request
    # comes before the key's next observation.
    next_delete = F.col("_next_delete")
    deleted = F.when(
        next_delete.isNotNull() & (next_seq.isNull() | (next_delete["seq"] < next_seq)), next_delete
    )
    observed = observed.withColumn("_del", deleted)
    if held is not None:
        # A version ends with the first deletion after it or after a held row that stands for it.
        observed = observed.withColumn("_stands_for", F.count(H).over(upto_now))
        observed = observed.withColumn("_del", F.min("_del").over(Window.partitionBy(*part, "_stands_for"))).where(F.col(H).isNotNull())
    obs = observed.select(
        S,
        K,
        H,
        "payload",
        "_reg_date",
        "_seq",
        F.coalesce("_from_us", "_ts_us").alias("_from_us"),
        F.coalesce("_synced_us", "_ts_us").alias("_synced_us"),
        F.lead("_ts_us").over(w).alias("_next_ts"),
        "_del",
    )
    first = F.lag("_seq").over(w).isNull()
    prev_deleted = F.lag("_del").over(w).isNotNull()
    opens = F.coalesce(first | prev_deleted | (F.lag(H).over(w) != F.col(H)), F.lit(False))
    obs = obs.select(
        "*",
        opens.alias("_opens"),
        F.when(F.col("_seq") == 0, F.lit("existing"))
        .when(first | prev_deleted, F.lit("inserted"))
        .when(opens, F.lit("updated"))
        .otherwise(F.lit("touched"))
        .alias("_kind"),
    )

    # A version is its first observation with the end of its last one. Without the observations
    # between them the last one follows the first, so the order that is already there suffices.
    edges = obs.withColumn("_closes", F.coalesce(F.lead("_opens").over(w), F.lit(True))).where("_opens or _closes")
    end = F.struct("_synced_us", "_del", "_next_ts")
    versions = edges.withColumn("_end", F.when(F.col("_closes"), end).otherwise(F.lead(end).over(w))).where("_opens")
    valid_to_us = F.coalesce(F.col("_end._del.ts"), F.col("_end._next_ts"))
    folded = versions.select(
        *([F.col(S).alias(scope)] if scope else []),
        F.col(K),
        F.col(H),
        F.timestamp_micros("_from_us").alias("_valid_from"),
        F.timestamp_micros(valid_to_us).alias("_valid_to"),
        valid_to_us.isNull().alias("_is_current"),
        F.timestamp_micros("_end._synced_us").alias("_synced_at"),
        F.col("_reg_date"),
        F.col("payload"),
    )
    if untouched is not None:
        folded = folded.unionByName(untouched)
    full = closed.unionByName(folded) if closed is not None else folded
    classified = obs.select(S, K, H, "_seq", "_kind", F.col("_del")["seq"].alias("_deleted_by"))
    return FoldResult(history=full, classified=classified, touched_versions=folded)


def _split_live(live: DataFrame, events: DataFrame, req: DataFrame, covered_days: int, scope: str | None):
    """Split current rows into those the requests can change and those they cannot.

    Without a full snapshot among the requests, a current row can only change when its key is
    in a batch or its registration day lies in some request's window. The rest pass through
    without being shuffled, which keeps a daily window cheap against a large history. The
    batch keys are broadcast only when their counted number is within the limit; otherwise
    every current row goes through the fold.
    """
    cols = ([scope] if scope else []) + HISTORY_COLUMNS
    scope_col = F.col(scope) if scope else F.lit("")
    keys = events.select(scope_col.alias("_hit_scope"), F.col(K).alias("_hit_key")).distinct()
    n_keys = keys.count()
    if n_keys > BROADCAST_ROW_LIMIT or covered_days > BROADCAST_ROW_LIMIT:
        return live, None
    hit = F.broadcast(keys.select("_hit_scope", "_hit_key", F.lit(True).alias("_key_hit")))
    days = (
        req.where((F.col("_delete") == DELETE_WINDOW) & (F.col("_win_start") <= F.col("_win_end")))
        .select(F.col("_scope").alias("_day_scope"), F.explode(F.sequence("_win_start", "_win_end")).alias("_hit_day"))
        .distinct()
        .select("_day_scope", "_hit_day", F.lit(True).alias("_day_hit"))
    )
    live_scope = scope_col
    flagged = live.join(hit, (live_scope == F.col("_hit_scope")) & (live[K] == F.col("_hit_key")), "left").join(
        F.broadcast(days), (live_scope == F.col("_day_scope")) & (live["_reg_date"] == F.col("_hit_day")), "left"
    )
    affected = F.coalesce(F.col("_key_hit"), F.lit(False)) | F.coalesce(F.col("_day_hit"), F.lit(False))
    return (
        flagged.where(affected).select(*cols),
        flagged.where(~affected).select(*cols),
    )


def request_bounds(requests: DataFrame) -> tuple[int, int, int]:
    """``(requests, covered day-slots, full snapshots)``: size bounds of the fold's lookup tables.

    Computed from the request log (one row per request), which is cheap; callers that filter
    requests later may pass the bounds of the unfiltered log, since filtering only shrinks them.
    """
    win = (F.col("_delete") == DELETE_WINDOW) & (F.col("_win_start") <= F.col("_win_end"))
    row = requests.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(win, F.datediff("_win_end", "_win_start") + 1)).alias("days"),
        F.count_if(F.col("_delete") == DELETE_FULL).alias("full"),
    ).collect()[0]
    return int(row["n"] or 0), int(row["days"] or 0), int(row["full"] or 0)


def request_counters(classified: DataFrame) -> DataFrame:
    """Per request ``_seq``: inserted, updated, touched, soft_deleted from classified observations."""
    seen = (
        classified.where(F.col("_seq") > 0)
        .groupBy("_seq")
        .agg(
            F.count_if(F.col("_kind") == "inserted").alias("inserted"),
            F.count_if(F.col("_kind") == "updated").alias("updated"),
            F.count_if(F.col("_kind") == "touched").alias("touched"),
        )
    )
    deleted = (
        classified.where(F.col("_deleted_by").isNotNull())
        .groupBy(F.col("_deleted_by").alias("_seq"))
        .agg(F.count(F.lit(1)).alias("soft_deleted"))
    )
    out = seen.join(deleted, "_seq", "full_outer")
    return out.select(
        "_seq",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["inserted", "updated", "touched", "soft_deleted"]],
    )
