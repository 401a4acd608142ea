"""Restoring versions that were closed only because the source failed to answer.

A key that a request got no answer for is neither confirmed nor deleted by it:

* a listed plan or call whose detail is missing or malformed;
* every key of a snapshot that came back without a line, or, in catalogs read in one slice per
  value, every key of a slice without one;
* every plan detail on a day whose plan listing is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_day
from tidemark.functions.fingerprint import natural_key
from tidemark.operators.staging import check_json
from tidemark.plans import catalogs, windows
from tidemark.plans.engine import EntitySpec, SyncResult, sync_entity, union_results, with_table_name
from tidemark.plans.jobs import load
from tidemark.plans.store import HistoryStore
from tidemark.session import new_run_folder
from tidemark.sources import tables
from tidemark.sources.requests import endpoint_requests

K = "_natural_key"


def _ids(requests: DataFrame) -> list[int]:
    """Request ids; the request log has one row for each."""
    return [r["extract_id"] for r in requests.select("extract_id").distinct().collect()]


def lost_slices(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """(extract_id, endpoint, sweep_value) of slices without any line in a snapshot that has other lines or none."""
    slices = pages.where("sweep_value is not null").select("endpoint", "sweep_value").distinct()
    asked = requests.select("endpoint", "extract_id").join(slices, "endpoint")
    return asked.join(pages.select("extract_id", "sweep_value").distinct(), ["extract_id", "sweep_value"], "left_anti")


def repaired_catalogs(spark: SparkSession, data_dir: str) -> SyncResult:
    """The catalogs' histories, with deletion limited to the snapshots and slices that hold lines."""
    endpoints = list(catalogs.CATALOG_SPECS)
    pages = tables.catalog_pages(spark, data_dir)
    requests = endpoint_requests(tables.extract_runs(spark, data_dir), endpoints)
    staged, checks = catalogs.catalog_lines(pages, endpoints)
    silent = requests.join(pages.select("extract_id").distinct(), "extract_id", "left_anti")
    swept = None
    for endpoint in catalogs.SWEEP_FIELDS:
        part = catalogs.stage_catalog_lines(pages, endpoint, keep=("sweep_value",)).where("_ok").select(F.lit(endpoint).alias("endpoint"), "sweep_value", K)
        swept = part if swept is None else swept.unionByName(part)
    lost = lost_slices(requests.where(F.col("endpoint").isin(list(catalogs.SWEEP_FIELDS))), pages)
    held = swept.distinct().join(lost, ["endpoint", "sweep_value"]).select("extract_id", F.col("endpoint").alias("table_name"), K)
    keys = sorted({k for e in endpoints for k in catalogs.CATALOG_SPECS[e].key_fields})
    return sync_entity(EntitySpec("catalogs", tuple(keys)), requests, staged, scope="table_name", checks=checks, held=held, silent=_ids(silent))


def unanswered(listed: DataFrame, staged: DataFrame) -> DataFrame:
    """Listed keys (extract_id, _natural_key) without a usable detail in the same request."""
    return listed.join(staged.where("_ok").select("extract_id", K), ["extract_id", K], "left_anti")


def repaired_plan_details(spark: SparkSession, data_dir: str, spec: EntitySpec) -> SyncResult:
    """A plan table's history, in which a plan without a usable detail stays as it was."""
    runs, pages = tables.extract_runs(spark, data_dir), tables.catalog_pages(spark, data_dir)
    batch = catalogs.listed_plan_details(spec, runs, pages, tables.detail_responses(spark, data_dir))
    staged = catalogs.stage_plan_details(spec, batch)
    requests = endpoint_requests(runs, spec.name)
    listed = requests.withColumn("_day", utc_day("requested_at")).join(catalogs.listed_plan_ids(runs, pages), "_day")
    # Lookup keys that are numbers are numbers in the natural key.
    number = F.col("lookup_key").rlike("^-?[0-9]+$")
    part = F.when(number, F.col("lookup_key").try_cast("long").cast("variant")).otherwise(F.col("lookup_key").cast("variant"))
    silent = requests.join(listed.select("extract_id"), "extract_id", "left_anti")
    checks = check_json(batch, "raw", spec.key_fields, tag_field="idPES")
    held = unanswered(listed.select("extract_id", natural_key(part).alias(K)), staged)
    return sync_entity(spec, requests, staged, checks=checks, held=held, silent=_ids(silent))


def repaired_call_details(spark: SparkSession, data_dir: str) -> SyncResult:
    """The call details' history, in which a listed call without a usable detail stays as it was."""
    spec, runs = windows.CALL_DETAILS_SPEC, tables.extract_runs(spark, data_dir)
    batch = windows.call_detail_batch(spark, data_dir)
    staged = windows.stage_call_details(batch)
    listed = windows.listed_call_keys(runs, tables.call_listings(spark, data_dir)).select("extract_id", natural_key("lookup_key").alias(K))
    checks = check_json(batch, "raw", spec.key_fields, reg_field=spec.reg_field)
    return sync_entity(spec, endpoint_requests(runs, spec.name), staged, checks=checks, held=unanswered(listed, staged))


def repaired_histories(spark: SparkSession, data_dir: str) -> SyncResult:
    plans = [with_table_name(repaired_plan_details(spark, data_dir, s), s.name) for s in (catalogs.PLAN_DETAILS_SPEC, catalogs.PLAN_VALIDITY_SPEC)]
    calls = with_table_name(repaired_call_details(spark, data_dir), windows.CALL_DETAILS_SPEC.name)
    return union_results([repaired_catalogs(spark, data_dir), *plans, calls])


def stored_histories(spark: SparkSession, data_dir: str) -> SyncResult:
    """The same tables as their sync jobs leave them."""
    details = [with_table_name(catalogs.plan_detail_result(spark, data_dir, s), s.name) for s in (catalogs.PLAN_DETAILS_SPEC, catalogs.PLAN_VALIDITY_SPEC)]
    details.append(with_table_name(windows.call_details_result(spark, data_dir), windows.CALL_DETAILS_SPEC.name))
    return union_results([catalogs.catalogs_result(spark, data_dir, list(catalogs.CATALOG_SPECS)), *details])


def repair_false_deletions(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Store the catalog and detail histories, then replace them by repaired ones, and return these.

    All tables switch in one commit, so a stop leaves them either as they were or repaired, and
    the next sync continues the repaired ones.
    """
    store = HistoryStore(spark, folder or new_run_folder(spark, "repair_false_deletions"))
    names = [*catalogs.CATALOG_SPECS, catalogs.PLAN_DETAILS_SPEC.name, catalogs.PLAN_VALIDITY_SPEC.name, windows.CALL_DETAILS_SPEC.name]
    requests = endpoint_requests(tables.extract_runs(spark, data_dir), names).where("_valid").withColumn("table_name", F.col("endpoint"))
    load(store, requests, lambda: stored_histories(spark, data_dir))
    store.replace_all(repaired_histories(spark, data_dir).history, "repair", {name: [] for name in names})
    return store.read_all()
