"""Windowed searches: date-windowed extracts folded in request order with scoped deletion.

A windowed request returns the records registered in its window, so a key absent from the
answer is closed only when its stored registration day lies inside that window; rows outside
it merely aged out. Keys match across the whole history, never only inside the window.

* grants (``concesiones_busqueda``): exclusive upper bound, registration field ``fechaAlta``;
* grants to political parties (``partidospoliticos_busqueda``): no registration field, so
  nothing is ever closed;
* call listings (``convocatorias_busqueda``): inclusive upper bound, ``fechaRecepcion``;
* call details (``convocatorias``): the calls listed by the same day's listing over the same
  window, each looked up once; malformed bodies are quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_day
from tidemark.operators.scd2 import DELETE_NONE, DELETE_WINDOW
from tidemark.operators.staging import check_json, digested, stage_json, stage_typed
from tidemark.plans.engine import QUARANTINE, EntitySpec, SyncResult, reject_columns, sync_entity
from tidemark.sources import tables
from tidemark.sources.requests import endpoint_requests

GRANTS_SPEC = EntitySpec("concesiones_busqueda", ("id",), deletion=DELETE_WINDOW, reg_field="fechaAlta")
PARTY_GRANTS_SPEC = EntitySpec("partidospoliticos_busqueda", ("id",), deletion=DELETE_NONE)
CALL_LISTING_SPEC = EntitySpec(
    "convocatorias_busqueda", ("numeroConvocatoria",), deletion=DELETE_WINDOW, reg_field="fechaRecepcion"
)
CALL_DETAILS_SPEC = EntitySpec(
    "convocatorias",
    ("codigo",),
    deletion=DELETE_WINDOW,
    reg_field="fechaRecepcion",
    malformed=QUARANTINE,
    reject_context="convocatorias numConv=",
)


def endpoint_rows(runs: DataFrame, landed: DataFrame, endpoint: str) -> DataFrame:
    """Landed rows of one endpoint's requests (the request log is small: broadcast semi-join)."""
    ids = runs.where(F.col("endpoint") == endpoint).select("extract_id")
    return landed.join(F.broadcast(ids), "extract_id", "left_semi")


def stage_grants(batch: DataFrame, spec: EntitySpec = GRANTS_SPEC, exclude=(), spread: bool = True, tasks: int | None = None) -> DataFrame:
    return stage_typed(
        batch,
        tables.GRANT_RECORD_COLUMNS,
        spec.key_fields,
        reg_col=spec.reg_field,
        exclude=exclude,
        pick=("fetched_at", "page_no"),
        spread=spread,
        tasks=tasks,
    )


def grants_result(spark: SparkSession, data_dir: str, history: DataFrame | None = None, digests: bool = False) -> SyncResult:
    """Fold every grant-search request into the grant history (of ``digested`` records if asked)."""
    runs = tables.extract_runs(spark, data_dir)
    batch = endpoint_rows(runs, tables.grant_extracts(spark, data_dir), GRANTS_SPEC.name)
    requests = endpoint_requests(runs, GRANTS_SPEC.name)
    checks = stage_grants(batch, spread=False)
    staged = lambda tasks: digested(checks, tasks) if digests else stage_grants(batch, tasks=tasks)
    return sync_entity(GRANTS_SPEC, requests, staged, history, checks=checks)


def party_grants_result(spark: SparkSession, data_dir: str, digests: bool = False) -> SyncResult:
    """Fold grants to political parties; the source gives no registration day, so nothing closes."""
    runs = tables.extract_runs(spark, data_dir)
    batch = endpoint_rows(runs, tables.grant_extracts(spark, data_dir), PARTY_GRANTS_SPEC.name)
    requests = endpoint_requests(runs, PARTY_GRANTS_SPEC.name)
    checks = stage_grants(batch, PARTY_GRANTS_SPEC, spread=False)
    staged = lambda tasks: digested(checks, tasks) if digests else stage_grants(batch, PARTY_GRANTS_SPEC, tasks=tasks)
    return sync_entity(PARTY_GRANTS_SPEC, requests, staged, checks=checks)


def stage_call_listings(batch: DataFrame, spread: bool = True, tasks: int | None = None) -> DataFrame:
    return stage_typed(
        batch,
        tables.CALL_RECORD_COLUMNS,
        CALL_LISTING_SPEC.key_fields,
        reg_col=CALL_LISTING_SPEC.reg_field,
        pick=("fetched_at", "page_no"),
        spread=spread,
        tasks=tasks,
    )


def call_listing_result(spark: SparkSession, data_dir: str, digests: bool = False) -> SyncResult:
    """Fold call-listing requests (inclusive upper bound) with window-scoped deletion."""
    runs = tables.extract_runs(spark, data_dir)
    batch = endpoint_rows(runs, tables.call_listings(spark, data_dir), CALL_LISTING_SPEC.name)
    requests = endpoint_requests(runs, CALL_LISTING_SPEC.name)
    checks = stage_call_listings(batch, spread=False)
    staged = lambda tasks: digested(checks, tasks) if digests else stage_call_listings(batch, tasks=tasks)
    return sync_entity(CALL_LISTING_SPEC, requests, staged, checks=checks)


def listed_call_keys(runs: DataFrame, listings: DataFrame) -> DataFrame:
    """Per call-detail request: the distinct codes its matching listing returned.

    The matching listing is the call-listing request made the same UTC day over the same window.
    Output: ``extract_id`` (the detail request) and ``lookup_key``.
    """
    detail_runs = runs.where(F.col("endpoint") == CALL_DETAILS_SPEC.name).select(
        "extract_id", utc_day("requested_at").alias("_day"), "date_from", "date_to"
    )
    listing_runs = runs.where(F.col("endpoint") == CALL_LISTING_SPEC.name).select(
        F.col("extract_id").alias("_listing_id"), utc_day("requested_at").alias("_day"), "date_from", "date_to"
    )
    pairs = detail_runs.join(listing_runs, ["_day", "date_from", "date_to"])
    codes = listings.select(F.col("extract_id").alias("_listing_id"), F.col("numeroConvocatoria").alias("lookup_key")).where(
        F.col("lookup_key").isNotNull()
    )
    return codes.join(F.broadcast(pairs.select("extract_id", "_listing_id")), "_listing_id").select(
        "extract_id", "lookup_key"
    ).distinct()


def listed_call_details(runs: DataFrame, listings: DataFrame, details: DataFrame) -> DataFrame:
    """Detail responses of the calls that each request's listing returned."""
    answered = details.where(F.col("endpoint") == CALL_DETAILS_SPEC.name)
    return answered.join(listed_call_keys(runs, listings), ["extract_id", "lookup_key"], "left_semi")


def call_detail_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail responses of each call-detail request whose key its listing returned."""
    return listed_call_details(
        tables.extract_runs(spark, data_dir), tables.call_listings(spark, data_dir), tables.detail_responses(spark, data_dir)
    )


def stage_call_details(batch: DataFrame) -> DataFrame:
    batch = batch.withColumns(
        reject_columns(F.lit(CALL_DETAILS_SPEC.reject_context), F.col("lookup_key"), F.col("raw"))
    )
    return stage_json(
        batch,
        "raw",
        CALL_DETAILS_SPEC.key_fields,
        reg_field=CALL_DETAILS_SPEC.reg_field,
        pick=("fetched_at",),
        keep=("_reject_context", "_reject_content"),
    )


def call_details_result(spark: SparkSession, data_dir: str) -> SyncResult:
    """Discover listed calls, take each call's detail once, quarantine malformed bodies, fold."""
    runs = tables.extract_runs(spark, data_dir)
    batch = call_detail_batch(spark, data_dir)
    requests = endpoint_requests(runs, CALL_DETAILS_SPEC.name)
    checks = check_json(batch, "raw", CALL_DETAILS_SPEC.key_fields, reg_field=CALL_DETAILS_SPEC.reg_field)
    return sync_entity(CALL_DETAILS_SPEC, requests, stage_call_details(batch), checks=checks)


# ---------------------------------------------------------------------------------------------
# Jobs: fold, then publish the history with its run log. Each takes the folder of landed tables.


def _publish(spark: SparkSession, data_dir: str, spec: EntitySpec, build) -> DataFrame:
    from tidemark.plans.jobs import publish_endpoints

    return publish_endpoints(spark, data_dir, spec.name, lambda: build(spark, data_dir), spec.name)


def grant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grant history every request leaves, without writing anything (for reports)."""
    return grants_result(spark, data_dir).history


def call_detail_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The call-detail history every request leaves, without writing anything (for reports)."""
    return call_details_result(spark, data_dir).history


def sync_grants_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grant history folded from every windowed grant search, deleting only inside each window."""
    return _publish(spark, data_dir, GRANTS_SPEC, grants_result)


def sync_party_grants_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of grants to political parties; absent keys never close."""
    return _publish(spark, data_dir, PARTY_GRANTS_SPEC, party_grants_result)


def sync_call_listing_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call history folded from windowed call listings (inclusive bound)."""
    return _publish(spark, data_dir, CALL_LISTING_SPEC, call_listing_result)


def sync_call_details_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call-detail history: listed calls looked up once per window, bad bodies quarantined."""
    return _publish(spark, data_dir, CALL_DETAILS_SPEC, call_details_result)
