"""Whole loads: fold every request of some entities at once and publish the result.

The tables are those of :class:`tidemark.plans.store.HistoryStore`, so a nightly sync can go on
from what a load leaves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.engine import SyncResult, failed_rows, finished_rows, started_rows
from tidemark.plans.store import HistoryStore
from tidemark.schema import HISTORY_COLUMNS
from tidemark.session import fresh_folder, new_run_folder, small_table
from tidemark.sources import tables
from tidemark.sources.requests import endpoint_requests


def publish(spark: SparkSession, attempts: DataFrame, build: Callable[[], SyncResult], name: str, folder: str | None = None) -> DataFrame:
    """``load`` tables of their own in a fresh folder."""
    return load(HistoryStore(spark, fresh_folder(folder) if folder else new_run_folder(spark, name)), attempts, build)


def load(store: HistoryStore, attempts: DataFrame, build: Callable[[], SyncResult]) -> DataFrame:
    """Fold and write histories with their run log, error log and markers; return them as stored.

    ``attempts`` are the requests taken in (``extract_id, table_name, run_type, requested_at``). They
    are logged as started before ``build`` reads any input, and with their outcome once the
    histories are complete. A job that is stopped leaves them started; an error is logged as
    their failure, and no reader sees what was written until then.
    """
    spark = store.spark
    attempts = small_table(spark, attempts.select("extract_id", "table_name", "run_type", "requested_at").collect(), "extract_id long, table_name string, run_type string, requested_at timestamp")
    store.log_events(started_rows(attempts))
    try:
        result = build()
        own = result.history
        tables_read = [r["table_name"] for r in attempts.select("table_name").distinct().collect()]
        history = own if "table_name" in own.columns else own.withColumn("table_name", F.lit((tables_read or [""])[0]))
        reports = result.requests
        reports = small_table(spark, reports.collect(), reports.schema)
        applied = {name: [] for name in tables_read}
        for row in reports.where("status = 'success'").select("table_name", "extract_id").collect():
            applied[row["table_name"]].append(row["extract_id"])
        store.replace_all(history, "load", applied)
        store.log_outcomes(finished_rows(reports))
        store.log_errors(result.rejects)
    except Exception as error:
        store.log_events(failed_rows(attempts, str(error)))
        raise
    return store.read_all().select(*own.columns)


def publish_endpoints(spark: SparkSession, data_dir: str, endpoints: str | list[str], build: Callable[[], SyncResult], name: str, folder: str | None = None) -> DataFrame:
    """``publish`` every valid logged request of the given endpoints."""
    requests = endpoint_requests(tables.extract_runs(spark, data_dir), endpoints).where("_valid")
    return publish(spark, requests.withColumn("table_name", F.col("endpoint")), build, name, folder)


def write_sync(spark: SparkSession, result: SyncResult, name: str, folder: str | None = None) -> DataFrame:
    """``publish`` a result that is already built."""
    return publish(spark, result.attempts, lambda: result, name, folder)


def rewrite_history(spark: SparkSession, history: DataFrame, name: str, target: str | None = None) -> DataFrame:
    """Write a history to a fresh folder and return it as written."""
    target = fresh_folder(target) if target else new_run_folder(spark, name)
    history = history.select(*HISTORY_COLUMNS)
    history.write.parquet(target)
    return spark.read.schema(history.schema).parquet(target)
