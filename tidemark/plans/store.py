"""Lasting history tables, continued run by run, with their run log, error log and markers.

Plain Parquet has no transactions. Every run writes its changes (see
:mod:`tidemark.operators.batch_changes`) to a folder of its own and then appends one row per table
to the commit log; readers use only folders that the log names. A run that fails or stops half
way is therefore invisible, and a request that was applied is skipped when it comes again.

Three kinds of commit exist: changes, which add to what is stored; rewrites, which hold the whole
history of some keys and replace what was stored about these; and whole tables. After
``MERGE_AFTER`` commits a table is written whole, so that reading it stays cheap.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.batch_changes import RULES, batch_changes, changeable, comparable_pick, key_digests, merged_versions
from tidemark.operators.run_log import sync_watermark
from tidemark.operators.scd2 import BROADCAST_ROW_LIMIT
from tidemark.plans.engine import EntitySpec, failure_texts, numbered_errors, problem_code
from tidemark.schema import ERROR_SCHEMA, HISTORY_COLUMNS, RUN_EVENT_COLUMNS, RUN_EVENT_SCHEMA
from tidemark.session import small_table

MERGE_AFTER = 32

# From this many current rows on, a run looks up which of them its batch can change before any are shuffled.
LOOKUP_FROM = 200_000

K = "_natural_key"
CHANGES = (
    "_natural_key string, _valid_from timestamp, _row_hash string, _synced_at timestamp, _valid_to timestamp, _reg_date date, payload string, "
    "kind string, copies long, problem int, commit string, table_name string, settled int"
)
COMMITS = (
    "table_name string, commit string, seq long, run_ids array<long>, dropped_ids array<long>, kind string, filled boolean, current_rows long"
)
MARKERS = "table_name string, last_synced_at timestamp, last_run_id long"
COUNTERS = ["fetched", "inserted", "updated", "touched", "soft_deleted", "skipped"]


@dataclass(frozen=True)
class Request:
    """One request to apply: its entity, id in the log, time, and inclusive window (if any)."""

    spec: EntitySpec
    run_id: int
    run_type: str
    at: dt.datetime
    win_start: dt.date | None = None
    win_end: dt.date | None = None

    @classmethod
    def of(cls, spec: EntitySpec, row: Row) -> Request:
        """From a row of ``sources.requests.endpoint_requests``."""
        return cls(spec, row["extract_id"], row["run_type"], row["requested_at"], row["_win_start"], row["_win_end"])


def stacked(spec: EntitySpec, staged: DataFrame) -> DataFrame:
    """Staged rows of one entity in the common form in which several are applied together."""
    for name in ("_reject_context", "_reject_content"):
        if name not in staged.columns:
            staged = staged.withColumn(name, F.lit(None).cast("string"))
    return staged.select(
        F.lit(spec.name).alias("table_name"), "extract_id", K, "_row_hash", "payload", "_reg_date", comparable_pick(staged).alias("_pick"),
        "_ok", problem_code(spec).alias("_problem"), "_reject_context", "_reject_content",
    )


class HistoryStore:
    """The histories under one root folder (module docstring). One writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- reads -------------------------------------------------------------------------------
    def _read(self, path: str, schema) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{path}")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def run_log(self) -> DataFrame:
        return self._read("_sync_runs", RUN_EVENT_SCHEMA)

    def error_log(self) -> DataFrame:
        return self._read("_sync_errors", ERROR_SCHEMA)

    def sync_state(self) -> DataFrame:
        """The marker table: one row per table, with the time and id of its last successful run."""
        rows = self._read("_sync_state", MARKERS)
        return rows.groupBy("table_name").agg(F.max("last_synced_at").alias("last_synced_at"), F.max_by("last_run_id", F.struct("last_synced_at", "last_run_id")).alias("last_run_id"))

    def commits(self, *tables: str) -> list[Row]:
        """Commits of the given tables, or of all, in order (one small row per commit and table)."""
        rows = self._read("_commits", COMMITS).collect()
        return sorted((r for r in rows if not tables or r["table_name"] in tables), key=lambda r: (r["seq"], r["commit"]))

    def applied_runs(self, table: str) -> set[int]:
        return _applied(self.commits(table))

    def _path(self, row: Row) -> str:
        return f"{self.root}/changes/commit={row['commit']}/table_name={row['table_name']}"

    def _rows(self, used: list[Row]) -> DataFrame:
        """The stored rows of some commits, without what a later rewrite of their keys replaced."""
        paths = [self._path(row) for row in used if row["filled"]]
        if not paths:
            return self.spark.createDataFrame([], CHANGES)
        rows = self.spark.read.schema(CHANGES).option("basePath", f"{self.root}/changes").parquet(*paths)
        if any(row["kind"] == "rewrite" for row in used):
            last = F.max(F.when(F.col("kind") == "rewritten", F.col("commit"))).over(Window.partitionBy("table_name", K))
            rows = rows.withColumn("_last", last).where("_last is null or commit >= _last").drop("_last")
        return rows

    def read(self, table: str) -> DataFrame | None:
        """The published history of ``table``, or None before its first commit."""
        return self.read_all(table).select(*HISTORY_COLUMNS) if self.commits(table) else None

    def read_all(self, *tables: str) -> DataFrame:
        """The published histories of the given tables, or of all, with their ``table_name``."""
        commits = self.commits(*tables)
        used = _in_use(commits)
        rows = self._rows(used)
        if any(row["kind"] != "whole" for row in used):
            rows = merged_versions(rows.repartition("table_name", K), "_synced_at", "_valid_to", "_reg_date", "payload")
        return rows.withColumn("_is_current", F.col("_valid_to").isNull()).select("table_name", *HISTORY_COLUMNS)

    def current(self, commits: list[Row], only: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
        """Current versions (without payload) of the tables whose ``commits`` are given, dealt out by key.

        ``only`` may choose some of them by key and day, before they are shuffled.
        """
        open_rows = only(self._rows(_in_use(commits)).where("settled = 0")).repartition("table_name", K)
        return merged_versions(open_rows, "_valid_to", "_reg_date").where("_valid_to is null").drop("_valid_to")

    def superseded_folders(self, table: str) -> list[str]:
        """Folders that no reader uses since the table was written whole, for the storage's owner to delete."""
        commits = self.commits(table)
        used = {row["commit"] for row in _in_use(commits)}
        return [f"{self._path(row)}/settled={part}" for row in commits if row["commit"] not in used for part in (0, 1)]

    # -- writes ------------------------------------------------------------------------------
    def _name(self, seq: int, label: str) -> str:
        # Names sort like their numbers; every attempt has a folder of its own.
        return f"c{seq:09d}-{label}-{uuid.uuid4().hex[:12]}"

    def _write(self, commit: str, rows: DataFrame) -> None:
        # Records and their hashes take about half the space that they do with the default codec.
        rows.write.option("compression", "zstd").partitionBy("table_name", "settled").parquet(f"{self.root}/changes/commit={commit}")

    def _log_commits(self, rows: list[tuple]) -> None:
        small_table(self.spark, rows, COMMITS).write.mode("append").parquet(f"{self.root}/_commits")

    def log_events(self, rows: DataFrame) -> None:
        """Append to the run log."""
        rows.select(*RUN_EVENT_COLUMNS).write.mode("append").parquet(f"{self.root}/_sync_runs")

    def log_outcomes(self, rows: DataFrame) -> None:
        """Append terminal events to the run log and move the markers of the tables that succeeded."""
        self.log_events(rows)
        self.put_markers(sync_watermark(rows))

    def put_markers(self, markers: DataFrame) -> None:
        """Move the markers of the given tables (``MARKERS``); older ones change nothing."""
        markers.write.mode("append").parquet(f"{self.root}/_sync_state")

    def log_errors(self, rejects: DataFrame) -> None:
        """Append rejected bodies to the error log, numbered after the earlier ones."""
        last = self.error_log().agg(F.max("error_id")).first()[0] or 0
        numbered_errors(rejects, after=last).write.mode("append").parquet(f"{self.root}/_sync_errors")

    def replace(self, table: str, history: DataFrame, label: str, run_ids: list[int] = (), dropped_ids: list[int] = ()) -> None:
        """Make ``history`` the whole of ``table``, as a load, a repair or a redaction does.

        Requests applied before stay applied. Readers switch when the commit is complete.
        """
        self.replace_all(history.withColumn("table_name", F.lit(table)), label, {table: run_ids}, {table: dropped_ids})

    def replace_all(self, histories: DataFrame, label: str, run_ids: dict[str, list[int]], dropped_ids: dict[str, list[int]] | None = None) -> None:
        """Replace several tables at once: those named by ``run_ids``, the requests that their rows come from."""
        seq = max((r["seq"] for r in self.commits()), default=0) + 1
        commit = self._name(seq, label)
        rows = histories.select(
            *HISTORY_COLUMNS, F.lit("whole").alias("kind"), F.lit(0).cast("long").alias("copies"), F.lit(None).cast("int").alias("problem"),
            "table_name", F.when(F.col("_valid_to").isNull(), 0).otherwise(1).alias("settled"),
        )
        self._write(commit, rows.drop("_is_current"))
        written = self.spark.read.schema(CHANGES).parquet(f"{self.root}/changes/commit={commit}")
        found = {r["table_name"]: r["n"] for r in written.groupBy("table_name").agg(F.count_if(F.col("settled") == 0).alias("n")).collect()}
        dropped = dropped_ids or {}
        self._log_commits([(t, commit, seq, list(ids), list(dropped.get(t, ())), "whole", t in found, found.get(t, 0)) for t, ids in run_ids.items()])

    def rewrite_keys(self, table: str, keys: DataFrame, history: DataFrame, label: str, run_ids: list[int], dropped_ids: list[int]) -> None:
        """Replace all that is stored about ``keys`` by ``history``; a key without versions there is forgotten."""
        commits = self.commits(table)
        seq = max((r["seq"] for r in self.commits()), default=0) + 1
        commit = self._name(seq, label)
        rows = keys.select(K).distinct().join(history.select(*HISTORY_COLUMNS), K, "left")
        before = self.current(commits).join(keys.select(K).distinct(), K, "left_semi").count()
        self._write(commit, self._rewritten(table, rows))
        stored = self.spark.read.schema(CHANGES).parquet(f"{self.root}/changes/commit={commit}")
        size = stored.agg(F.count("*").alias("n"), F.count_if(F.col("_valid_from").isNotNull() & F.col("_valid_to").isNull()).alias("current")).first()
        current = (commits[-1]["current_rows"] if commits else 0) - before + size["current"]
        self._log_commits([(table, commit, seq, run_ids, dropped_ids, "rewrite", size["n"] > 0, current)])

    def put_keys(self, table: str, history: DataFrame | None, label: str, current_rows: int) -> None:
        """Store the whole history of some keys, in place of what is stored about them (None: of no key).

        ``current_rows`` is how many current rows the table has afterwards.
        """
        seq = max((r["seq"] for r in self.commits()), default=0) + 1
        commit = self._name(seq, label)
        filled = history is not None
        if filled:
            self._write(commit, self._rewritten(table, history))
            filled = not self.spark.read.schema(CHANGES).parquet(f"{self.root}/changes/commit={commit}").isEmpty()
        self._log_commits([(table, commit, seq, [], [], "rewrite", filled, current_rows)])

    def _rewritten(self, table: str, history: DataFrame) -> DataFrame:
        return history.select(*HISTORY_COLUMNS).drop("_is_current").withColumns(
            {"kind": F.lit("rewritten"), "copies": F.lit(0).cast("long"), "problem": F.lit(None).cast("int"), "table_name": F.lit(table), "settled": F.lit(0)}
        )

    # -- runs --------------------------------------------------------------------------------
    def _events(self, requests: list[Request], event: str, error: str | None = None) -> DataFrame:
        rows = [(r.run_id, r.spec.name, r.run_type, event, r.at, None, None, None, None, error) for r in requests]
        return small_table(self.spark, rows, RUN_EVENT_SCHEMA)

    def logged(self, requests: list[Request], work: Callable[[], list[dict]]) -> list[dict]:
        """Run ``work`` with its requests logged as started before, and as failed if it raises an error."""
        self.log_events(self._events(requests, "started"))
        try:
            return work()
        except Exception as error:
            self.log_events(self._events(requests, "failed", str(error)))
            raise

    def apply_requests(self, requests: list[Request], batch: Callable[[list[Request]], DataFrame]) -> list[dict]:
        """Apply at most one request per table, all in one pass; returns a report for each.

        ``batch`` reads and stages the rows of the given requests (``stacked``). Requests applied
        before are skipped. A request with a record that it must not hold fails and changes nothing.
        """
        commits = self.commits()
        todo = [r for r in requests if r.run_id not in _applied([c for c in commits if c["table_name"] == r.spec.name])]
        if len({r.spec.name for r in todo}) < len(todo):
            raise ValueError("one request per table at a time")
        return self.logged(todo, lambda: self._apply(todo, batch(todo), commits)) if todo else []

    def _apply(self, requests: list[Request], staged: DataFrame, commits: list[Row]) -> list[dict]:
        names = {r.spec.name: r for r in requests}
        rules = small_table(self.spark, [(r.spec.name, r.at, r.spec.deletion, r.win_start, r.win_end) for r in requests], RULES)
        seq = max((c["seq"] for c in commits), default=0) + 1
        commit = self._name(seq, "run")
        own = [c for c in commits if c["table_name"] in names]
        last = {c["table_name"]: c["current_rows"] for c in own}
        digests = key_digests(staged).persist() if sum(last.values()) >= LOOKUP_FROM else None
        try:
            few = digests is not None and digests.count() <= BROADCAST_ROW_LIMIT
            current = self.current(own, lambda rows: changeable(rows, digests, rules)) if few else self.current(own)
            self._write(commit, batch_changes(current, staged, rules).withColumn("settled", F.lit(0)))
        finally:
            if digests is not None:
                digests.unpersist()

        written = self.spark.read.schema(CHANGES).parquet(f"{self.root}/changes/commit={commit}")
        kinds = {"inserted": "inserted", "updated": "updated", "touched": "touched", "soft_deleted": "deleted"}
        found = written.groupBy("table_name").agg(
            F.coalesce(F.sum(F.when(F.col("kind") != "rejected", F.col("copies"))), F.lit(0)).alias("fetched"), F.min("problem").alias("problem"),
            *[F.count_if(F.col("kind") == kind).alias(name) for name, kind in kinds.items()],
            F.coalesce(F.sum(F.when(F.col("kind") == "rejected", F.col("copies"))), F.lit(0)).alias("skipped"),
        )
        counted = {r["table_name"]: r.asDict() for r in found.collect()}
        reports = []
        for name, request in names.items():
            counts = counted.get(name) or dict.fromkeys([*COUNTERS, "problem"], 0)
            error = failure_texts(request.spec)[counts["problem"] - 1] if counts["problem"] else None
            before = max((c for c in own if c["table_name"] == name), key=lambda c: c["seq"], default=None)
            current = (before["current_rows"] if before else 0) + (0 if error else counts["inserted"] - counts["soft_deleted"])
            report = {"table_name": name, "extract_id": request.run_id, "run_type": request.run_type, "status": "failed" if error else "success", "error": error}
            reports.append(report | {c: None if error else counts[c] for c in COUNTERS} | {"current_rows": current})

        good = [r for r in reports if not r["error"]]
        if good:
            self._log_commits([(r["table_name"], commit, seq, [r["extract_id"]], [], "changes", r["table_name"] in counted, r["current_rows"]) for r in good])
        self.log_events(self._outcomes(reports, names))
        if good:
            self.put_markers(small_table(self.spark, [(r["table_name"], names[r["table_name"]].at, r["extract_id"]) for r in good], MARKERS))
        if any(r["skipped"] for r in good):
            self.log_errors(self._rejects(written, [names[r["table_name"]] for r in good if r["skipped"]]))
        self._merge_long(own, [r["table_name"] for r in good])
        return reports

    def _outcomes(self, reports: list[dict], names: dict[str, Request]) -> DataFrame:
        rows = []
        for r in reports:
            counts = [None] * 4 if r["error"] else [r["fetched"], r["inserted"] + r["updated"], r["soft_deleted"], r["skipped"]]
            rows.append((r["extract_id"], r["table_name"], r["run_type"], r["status"], names[r["table_name"]].at, *counts, r["error"]))
        return small_table(self.spark, rows, RUN_EVENT_SCHEMA)

    def _rejects(self, written: DataFrame, requests: list[Request]) -> DataFrame:
        """One row per rejected body, repeats included."""
        runs = small_table(self.spark, [(r.spec.name, r.run_id, r.at) for r in requests], "table_name string, run_id long, occurred_at timestamp")
        bodies = written.where("kind = 'rejected'").join(F.broadcast(runs), "table_name")
        copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
        return bodies.select("run_id", "table_name", F.col(K).alias("context"), F.col("payload").alias("content"), "occurred_at", copies.alias("_copy")).drop("_copy")

    def _merge_long(self, commits: list[Row], tables: list[str]) -> None:
        """Write tables whole that have had many commits since they last were."""
        long = [t for t in tables if len(_in_use([c for c in commits if c["table_name"] == t])) >= MERGE_AFTER]
        if long:
            self.replace_all(self.read_all(*long), "merge", {t: [] for t in long})

    def apply(self, spec: EntitySpec, request: DataFrame, staged: DataFrame) -> dict | None:
        """Apply one request (a one-row ``endpoint_requests`` frame) to its table.

        Returns its report, or None when it was already applied. On an error a ``failed`` event
        is appended and the published history stays as it was.
        """
        rows = request.collect()
        if len(rows) != 1:
            raise ValueError("apply takes exactly one request")
        if not rows[0]["_valid"]:
            return {"extract_id": rows[0]["extract_id"], "status": "rejected", "error": "reversed range"}
        own = lambda requests: stacked(spec, staged.where(F.col("extract_id") == requests[0].run_id))
        reports = self.apply_requests([Request.of(spec, rows[0])], own)
        return reports[0] if reports else None


def _applied(commits: list[Row]) -> set[int]:
    found: set[int] = set()
    for row in commits:
        found = (found - set(row["dropped_ids"])) | set(row["run_ids"])
    return found


def _in_use(commits: list[Row]) -> list[Row]:
    """For each table, its last commit that holds all of it, and those after."""
    first = {row["table_name"]: row["commit"] for row in commits if row["kind"] == "whole"}
    return [row for row in commits if row["commit"] >= first.get(row["table_name"], "")]
