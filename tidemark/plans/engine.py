"""One job shape for every entity: stage, check, fold, count, log.

``EntitySpec`` describes an entity (key fields, deletion rule, registration field, what to do
with malformed bodies). ``sync_entity`` runs all of an entity's requests against a history:

1. per request, count the staged rows and find what would make it fail (a malformed line in
   a snapshot, a missing key field, a missing or unreadable registration day);
2. fold the batches of the requests that pass, in request order (``operators.scd2.fold``);
3. report per-request counters, the run log (``started`` then ``success`` or ``failed``) and
   the rejected bodies of successful requests.

A failed request contributes nothing to the history, exactly as if it had been rolled back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.scd2 import DELETE_FULL, DELETE_NONE, DELETE_WINDOW, FoldResult, H, K, fold, request_bounds
from tidemark.operators.staging import dealt, tasks_for
from tidemark.schema import ERROR_COLUMNS, HISTORY_COLUMNS, RUN_EVENT_COLUMNS
from tidemark.sources.requests import with_sequence

FAIL = "fail"
QUARANTINE = "quarantine"

INTERVAL_COLUMNS = [c for c in HISTORY_COLUMNS if c not in (H, "payload")]

# Characters of a rejected body kept in the error log.
REJECT_CONTENT_CHARS = 200


@dataclass(frozen=True)
class EntitySpec:
    """How one endpoint is versioned.

    ``deletion``: ``full`` (a snapshot; absent keys close), ``window`` (absent keys close only
    when their stored registration day lies in the request's window) or ``none``.
    ``malformed``: ``fail`` (a body that is not a JSON object fails its request) or
    ``quarantine`` (it is skipped, counted and logged with ``reject_context`` + lookup key).
    """

    name: str
    key_fields: tuple[str, ...]
    deletion: str = DELETE_FULL
    reg_field: str | None = None
    malformed: str = FAIL
    reject_context: str | None = None


class SyncResult:
    """Everything one entity job produces; nothing is written until ``jobs.publish`` runs.

    ``history`` is the folded history and ``attempts`` the requests it takes in, known before any
    folding; ``requests`` (per-request status and counters), ``events`` (run log rows) and
    ``rejects`` (rejected bodies; ``errors`` once numbered) are built on first use. So is
    ``intervals``: key, times and registration day of every version, for which no records are shuffled.
    """

    def __init__(self, history: DataFrame, attempts: DataFrame, requests=None, rejects=None, fold: FoldResult | None = None, intervals=None):
        self.history = history
        self.attempts = attempts
        self._parts = {"requests": requests, "rejects": rejects, "intervals": intervals}
        self.fold = fold

    def _get(self, name):
        value = self._parts[name]
        if callable(value):
            value = value()
            self._parts[name] = value
        return value

    @property
    def requests(self) -> DataFrame:
        return self._get("requests")

    @property
    def events(self) -> DataFrame:
        return started_rows(self.attempts).unionByName(finished_rows(self.requests))

    @property
    def intervals(self) -> DataFrame:
        return self._get("intervals")

    @property
    def rejects(self) -> DataFrame:
        return self._get("rejects")

    @property
    def errors(self) -> DataFrame:
        return numbered_errors(self.rejects)


def failure_texts(spec: EntitySpec) -> list[str]:
    """What makes a request of this entity fail, the first that applies being the one reported."""
    return [
        "record is not a JSON object", "missing key field: " + ",".join(spec.key_fields),
        f"missing registration date {spec.reg_field}", f"unreadable registration date {spec.reg_field}",
    ]


def _checked(spec: EntitySpec) -> list[bool]:
    """Which of the failures this entity's requests are checked for."""
    dates = bool(spec.reg_field) and spec.deletion == DELETE_WINDOW
    return [spec.malformed == FAIL, True, dates, dates]


def problem_code(spec: EntitySpec) -> Column:
    """For a staged row: the number (from 1) of the failure it causes, else null."""
    ok = F.col("_ok")
    causes = [~ok, ok & F.col("_key_missing"), ok & (F.col("_date_problem") == "missing_date"), ok & (F.col("_date_problem") == "bad_date")]
    return F.coalesce(*[F.when(cause, n) for n, (cause, checked) in enumerate(zip(causes, _checked(spec)), 1) if checked])


def _failure(spec: EntitySpec) -> Column:
    counts = ["malformed", "key_missing", "date_missing", "date_bad"]
    texts = zip(counts, failure_texts(spec), _checked(spec))
    return F.coalesce(*[F.when(F.col(count) > 0, text) for count, text, checked in texts if checked])


def request_status(spec: EntitySpec, valid: DataFrame, checks: DataFrame, scope: str | None = None) -> DataFrame:
    """Each of the numbered ``valid`` requests with what its staged rows (``checks``) hold, and its ``error`` if it fails."""
    uses_dates = spec.reg_field is not None and spec.deletion == DELETE_WINDOW
    stats = checks.groupBy("extract_id").agg(
        F.count_if(F.col("_ok")).alias("fetched"),
        F.count_if(~F.col("_ok")).alias("malformed"),
        F.count_if(F.col("_ok") & F.col("_key_missing")).alias("key_missing"),
        F.count_if(F.col("_ok") & (F.col("_date_problem") == "missing_date")).alias("date_missing"),
        F.count_if(F.col("_ok") & (F.col("_date_problem") == "bad_date")).alias("date_bad"),
    )
    status = valid.join(stats, "extract_id", "left").select(
        *([scope] if scope else []),
        "extract_id",
        "endpoint",
        "run_type",
        "requested_at",
        "_seq",
        "_win_start",
        "_win_end",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["fetched", "malformed", "key_missing", "date_missing", "date_bad"]],
    )
    status = status.withColumn("error", _failure(spec))
    if not uses_dates:
        status = status.withColumn("_win_start", F.lit(None).cast("date")).withColumn("_win_end", F.lit(None).cast("date"))
    # One row per request: computed once and held as a local table, so the checks pass over
    # the input runs once however often the plan below refers to the request statuses.
    return checks.sparkSession.createDataFrame(status.collect(), status.schema)


def sync_entity(
    spec: EntitySpec,
    requests: DataFrame,
    staged: DataFrame | Callable[[int | None], DataFrame],
    history: DataFrame | None = None,
    scope: str | None = None,
    checks: DataFrame | None = None,
    held: DataFrame | None = None,
    silent: Sequence[int] = (),
) -> SyncResult:
    """Apply every valid request of ``requests`` (see ``sources.requests.endpoint_requests``).

    ``staged`` holds the staged rows of all those requests (``operators.staging``), plus
    ``_reject_context``/``_reject_content`` for quarantined sources.

    With ``scope`` (a column of ``staged``, e.g. ``table_name``) one call versions several
    endpoints of the same kind at once, each into its own history: requests are scoped by
    their ``endpoint`` and the history keeps the scope column.

    ``checks`` is the same staging without the key partitioning (``stage_typed(spread=False)``)
    so that the per-request checks aggregate the input where it lies, without a shuffle. With it,
    ``staged`` may be a function of the number of tasks that the counted rows need (``tasks_for``).

    ``held`` lists keys that a request got no answer for (``extract_id, _natural_key`` and the
    scope), ``silent`` the requests that got none at all: neither closes or touches a version.
    """
    if scope:
        requests = requests.withColumn(scope, F.col("endpoint"))
    valid = with_sequence(requests.where(F.col("_valid")))

    uses_dates = spec.reg_field is not None and spec.deletion == DELETE_WINDOW
    status = request_status(spec, valid, checks if checks is not None else staged, scope)
    tasks = tasks_for(requests.sparkSession, status.agg(F.sum("fetched")).first()[0] or 0)
    if not isinstance(staged, DataFrame):
        staged = staged(tasks)
    good = status.where(F.col("error").isNull())
    fold_requests = good.select(
        *([scope] if scope else []),
        "_seq",
        F.col("requested_at").alias("_run_ts"),
        F.when(F.col("extract_id").isin(list(silent)), DELETE_NONE)
        .otherwise(spec.deletion if spec.deletion != DELETE_WINDOW or uses_dates else DELETE_NONE)
        .alias("_delete"),
        "_win_start",
        "_win_end",
    )
    # Size bounds come from the request log alone (failures only remove requests).
    bounds = request_bounds(
        valid.select(
            F.lit(spec.deletion if uses_dates or spec.deletion != DELETE_WINDOW else DELETE_NONE).alias("_delete"),
            "_win_start",
            "_win_end",
        )
    )
    numbered = lambda rows: rows.where(F.col("_ok")).join(F.broadcast(good.select("extract_id", "_seq")), "extract_id")
    events = numbered(staged)
    if held is not None:
        held = held.join(F.broadcast(good.select("extract_id", "_seq")), "extract_id")
    folded = fold(events, fold_requests, history=history, pick=F.col("_pick"), bounds=bounds, scope=scope, held=held)

    def counted() -> FoldResult:
        """The same fold for its counters and intervals: keys and hashes are dealt out, not whole records."""
        if history is not None or held is not None or checks is None or H not in checks.columns:
            return folded
        slim = dealt(numbered(checks).withColumns({H: F.unhex(H), "payload": F.lit(None).cast("string")}), tasks, K)
        return fold(slim, fold_requests, pick=F.col("_pick"), bounds=bounds, scope=scope)

    def report() -> DataFrame:
        skipped_expr = F.col("malformed") if spec.malformed == QUARANTINE else F.lit(0).cast("long")
        counters = counted().counters()
        return status.join(counters, "_seq", "left").select(
            "extract_id",
            F.col("endpoint").alias("table_name"),
            "run_type",
            "requested_at",
            F.when(F.col("error").isNull(), F.lit("success")).otherwise(F.lit("failed")).alias("status"),
            "error",
            "fetched",
            *[
                F.when(F.col("error").isNull(), F.coalesce(F.col(c), F.lit(0)).cast("long")).alias(c)
                for c in ["inserted", "updated", "touched", "soft_deleted"]
            ],
            skipped_expr.cast("long").alias("skipped"),
            "_seq",
        )

    def rejected() -> DataFrame:
        if spec.malformed != QUARANTINE:
            spark = staged.sparkSession
            return spark.createDataFrame([], "run_id long, table_name string, context string, content string, occurred_at timestamp")
        rejects = staged.where(~F.col("_ok")).join(
            F.broadcast(good.select("extract_id", "endpoint", "requested_at")), "extract_id"
        )
        return rejects.select(
            F.col("extract_id").alias("run_id"),
            F.col("endpoint").alias("table_name"),
            F.col("_reject_context").alias("context"),
            F.col("_reject_content").alias("content"),
            F.col("requested_at").alias("occurred_at"),
        )

    return SyncResult(
        history=folded.history.select(*([scope] if scope else []), *HISTORY_COLUMNS),
        attempts=status.select("extract_id", F.col("endpoint").alias("table_name"), "run_type", "requested_at", "error"),
        requests=report,
        rejects=rejected,
        fold=folded,
        intervals=lambda: counted().history.select(*([scope] if scope else []), *INTERVAL_COLUMNS),
    )


def _run_rows(report: DataFrame, event: Column, counters: dict[str, Column], error: Column) -> DataFrame:
    values = {
        "run_id": F.col("extract_id"), "table_name": F.col("table_name"), "run_type": F.col("run_type"),
        "event": event, "occurred_at": F.col("requested_at"), **counters, "error": error,
    }
    return report.select(*[values.get(c, F.lit(None).cast("long")).alias(c) for c in RUN_EVENT_COLUMNS])


def started_rows(attempts: DataFrame) -> DataFrame:
    """Run log rows that announce requests (extract_id, table_name, run_type, requested_at)."""
    return _run_rows(attempts, F.lit("started"), {}, F.lit(None).cast("string"))


def finished_rows(report: DataFrame) -> DataFrame:
    """Run log rows with the outcome of each request: ``success`` with counters, or ``failed``.

    The logged ``rows_inserted`` is inserted plus updated, as the run log has always counted.
    """
    counted = {
        "rows_fetched": F.col("fetched"), "rows_inserted": F.col("inserted") + F.col("updated"),
        "rows_soft_deleted": F.col("soft_deleted"), "rows_skipped": F.col("skipped"),
    }
    ok = F.col("status") == "success"
    return _run_rows(report, F.col("status"), {c: F.when(ok, v) for c, v in counted.items()}, F.col("error"))


def failed_rows(attempts: DataFrame, error: str) -> DataFrame:
    """Run log rows that record an error as the outcome of requests."""
    return _run_rows(attempts, F.lit("failed"), {}, F.lit(error))


def numbered_errors(rejects: DataFrame, after: int = 0) -> DataFrame:
    """Error log rows of rejected bodies, numbered above ``after`` so that later ones have larger ids.

    The sort spreads the rejects of a busy request over tasks; each task numbers its own stretch.
    """
    ordered = rejects.orderBy("occurred_at", "run_id", "context", "content")
    return ordered.withColumn("error_id", F.monotonically_increasing_id() + F.lit(after + 1)).select(*ERROR_COLUMNS)


def reject_columns(context_prefix: Column, lookup_key: Column, raw: Column) -> dict[str, Column]:
    """Context label and first characters of a body, for bodies that may be quarantined."""
    return {
        "_reject_context": F.concat(context_prefix, lookup_key),
        "_reject_content": F.substring(raw, 1, REJECT_CONTENT_CHARS),
    }


def _stack(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def union_results(results: list[SyncResult]) -> SyncResult:
    """Stack the results of several entities (their histories should carry ``table_name``)."""
    return SyncResult(
        history=_stack([r.history for r in results]),
        attempts=_stack([r.attempts for r in results]),
        requests=lambda: _stack([r.requests for r in results]),
        rejects=lambda: _stack([r.rejects for r in results]),
        intervals=lambda: _stack([r.intervals for r in results]),
    )


def with_table_name(result: SyncResult, name: str) -> SyncResult:
    """Prefix the history with a ``table_name`` column."""
    history = result.history.select(F.lit(name).alias("table_name"), *HISTORY_COLUMNS)
    return SyncResult(
        history=history,
        attempts=result.attempts,
        requests=lambda: result.requests,
        rejects=lambda: result.rejects,
        fold=result.fold,
        intervals=lambda: result.intervals.select(F.lit(name).alias("table_name"), *INTERVAL_COLUMNS),
    )
