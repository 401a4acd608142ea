"""Reports over the run log of a deployment and the rejects of the detail jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import run_log
from tidemark.plans import catalogs, windows
from tidemark.plans.engine import finished_rows, union_results
from tidemark.plans.store import HistoryStore
from tidemark.session import new_run_folder
from tidemark.sources import tables


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged run's state from its latest event, with counters, and each table's latest run."""
    return run_log.run_status(tables.sync_events(spark, data_dir))


def sync_watermark(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Bring the marker table of the store in ``folder`` up to date with the run log and return it.

    It has one row per table; markers only move forward, so a log may be taken in again.
    """
    store = HistoryStore(spark, folder or new_run_folder(spark, "sync_state"))
    store.put_markers(run_log.sync_watermark(tables.sync_events(spark, data_dir)))
    return store.sync_state()


def run_counters_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged counters of successful runs summed per table and UTC day."""
    return run_log.run_counters_daily(tables.sync_events(spark, data_dir))


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds each finished run took from its start event to its terminal event."""
    return run_log.run_durations(tables.sync_events(spark, data_dir))


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, every valid request the stopped deployment still has to apply, with why."""
    return run_log.pending_requests(tables.extract_runs(spark, data_dir), tables.sync_events(spark, data_dir))


def error_log(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Append the rejected bodies of successful detail runs to the error log in ``folder``; return it newest first."""
    store = HistoryStore(spark, folder or new_run_folder(spark, "sync_errors"))
    jobs = [
        windows.call_details_result(spark, data_dir),
        catalogs.plan_detail_result(spark, data_dir, catalogs.PLAN_DETAILS_SPEC),
        catalogs.plan_detail_result(spark, data_dir, catalogs.PLAN_VALIDITY_SPEC),
    ]
    done = union_results(jobs)
    store.log_outcomes(finished_rows(done.requests))
    store.log_errors(done.rejects)
    return store.error_log().orderBy(F.col("error_id").desc())


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, landed tables registered as views under their names).

_RUN_STATE_SQL = """
WITH e AS (SELECT DISTINCT * FROM sync_events),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY table_name, run_id
    ORDER BY occurred_at DESC,
             CASE event WHEN 'failed' THEN 2 WHEN 'success' THEN 1 ELSE 0 END DESC) AS rn
  FROM e
), runs AS (
  SELECT table_name, run_id,
         min(occurred_at) FILTER (WHERE event = 'started') AS started_at,
         max(occurred_at) FILTER (WHERE event IN ('success', 'failed')) AS last_terminal_at,
         arg_max(run_type, occurred_at) AS run_type
  FROM e GROUP BY table_name, run_id
), status AS (
  SELECT r.table_name, r.run_id, r.run_type, k.event AS status, r.started_at, r.last_terminal_at,
         CASE WHEN k.event <> 'started' THEN k.occurred_at END AS finished_at,
         CASE WHEN k.event <> 'started' THEN k.rows_fetched END AS rows_fetched,
         CASE WHEN k.event <> 'started' THEN k.rows_inserted END AS rows_inserted,
         CASE WHEN k.event <> 'started' THEN k.rows_soft_deleted END AS rows_soft_deleted,
         CASE WHEN k.event <> 'started' THEN k.rows_skipped END AS rows_skipped,
         CASE WHEN k.event <> 'started' THEN k.error END AS error
  FROM runs r JOIN ranked k ON k.table_name = r.table_name AND k.run_id = r.run_id AND k.rn = 1
)
"""

RUN_STATUS_SQL = _RUN_STATE_SQL + """
SELECT table_name, run_id, run_type, status, started_at, finished_at, rows_fetched, rows_inserted,
       rows_soft_deleted, rows_skipped, error,
       row_number() OVER (PARTITION BY table_name ORDER BY started_at DESC NULLS LAST, run_id DESC) = 1 AS latest
FROM status
"""

RUN_DURATIONS_SQL = _RUN_STATE_SQL + """
SELECT table_name, run_id, status,
       (epoch_us(last_terminal_at) - epoch_us(started_at)) / 1e6 AS seconds
FROM status
WHERE started_at IS NOT NULL AND last_terminal_at IS NOT NULL
"""

SYNC_WATERMARK_SQL = """
SELECT table_name, max(occurred_at) AS last_synced_at, arg_max(run_id, (occurred_at, run_id)) AS last_run_id
FROM sync_events WHERE event = 'success' GROUP BY table_name
"""

RUN_COUNTERS_DAILY_SQL = """
WITH ok AS (
  SELECT table_name, run_id,
         arg_max((occurred_at, rows_fetched, rows_inserted, rows_soft_deleted, rows_skipped), occurred_at) AS e
  FROM (SELECT DISTINCT * FROM sync_events WHERE event = 'success')
  GROUP BY table_name, run_id
)
SELECT table_name, CAST(timezone('UTC', e[1]) AS DATE) AS day, count(*) AS runs,
       coalesce(sum(e[2]), 0) AS rows_fetched, coalesce(sum(e[3]), 0) AS rows_inserted,
       coalesce(sum(e[4]), 0) AS rows_soft_deleted, coalesce(sum(e[5]), 0) AS rows_skipped
FROM ok GROUP BY ALL
"""

RESUME_AFTER_STOP_SQL = """
WITH e AS (SELECT DISTINCT * FROM sync_events),
latest AS (
  SELECT table_name, run_id, arg_max(event, (occurred_at, CASE event WHEN 'failed' THEN 2 WHEN 'success' THEN 1 ELSE 0 END)) AS last,
         bool_or(event = 'success') AS has_success
  FROM e GROUP BY table_name, run_id
)
SELECT r.extract_id, r.endpoint AS table_name, r.requested_at,
       CASE WHEN l.last IS NULL THEN 'not_run' WHEN l.last = 'failed' THEN 'failed' ELSE 'unfinished' END AS status
FROM extract_runs r
LEFT JOIN latest l ON l.run_id = r.extract_id AND l.table_name = r.endpoint
WHERE ((r.date_from IS NULL AND r.date_to IS NULL) OR r.date_from <= r.date_to)
  AND NOT coalesce(l.has_success, false)
"""
