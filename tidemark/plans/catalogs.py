"""Snapshot catalogs: every landed snapshot reconciled in request order; absent keys close.

Sources are landed pages read as raw text lines (``catalog_pages``), one JSON object per
line, so nothing about the records is inferred. Swept catalogs merge all slices of a
snapshot before reconciling and write the slice value into each record. The large-beneficiary
totals are typed rows restricted to the years the same day's year catalog lists; plan details
are looked up per listed plan, tagged with their key, and malformed bodies are quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_day
from tidemark.operators.staging import check_json, stage_json, stage_typed
from tidemark.plans.engine import (
    QUARANTINE,
    EntitySpec,
    SyncResult,
    reject_columns,
    sync_entity,
)
from tidemark.sources import tables
from tidemark.sources.requests import endpoint_requests

FLAT_CATALOGS = ("sectores", "actividades", "finalidades", "beneficiarios", "instrumentos", "objetivos")

# Slice field written into swept records, per swept endpoint.
SWEEP_FIELDS = {"organos": "idAdmon", "organos_agrupacion": "idAdmon", "reglamentos": "ambito"}

CATALOG_SPECS = {
    **{name: EntitySpec(name, ("id",)) for name in FLAT_CATALOGS},
    "regiones": EntitySpec("regiones", ("id",)),
    "organos": EntitySpec("organos", ("idAdmon", "id")),
    "organos_agrupacion": EntitySpec("organos_agrupacion", ("idAdmon", "id")),
    "reglamentos": EntitySpec("reglamentos", ("ambito", "id")),
    "sanciones_busqueda": EntitySpec("sanciones_busqueda", ("numeroConvocatoria", "sancionado", "fechaSancion")),
    "convocatorias_ultimas": EntitySpec("convocatorias_ultimas", ("id",)),
    "grandesbeneficiarios_anios": EntitySpec("grandesbeneficiarios_anios", ("id",)),
    "planesestrategicos_busqueda": EntitySpec("planesestrategicos_busqueda", ("id",)),
}

LARGE_BENEFICIARIES_SPEC = EntitySpec("grandesbeneficiarios_busqueda", ("idPersona", "ejercicio"))
PLAN_DETAILS_SPEC = EntitySpec(
    "planesestrategicos", ("idPES",), malformed=QUARANTINE, reject_context="planesestrategicos idPES="
)
PLAN_VALIDITY_SPEC = EntitySpec(
    "planesestrategicos_vigencia",
    ("idPES",),
    malformed=QUARANTINE,
    reject_context="planesestrategicos_vigencia idPES=",
)


def stage_catalog_lines(pages: DataFrame, endpoint: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stage the landed lines of one catalog endpoint (all its snapshots)."""
    spec = CATALOG_SPECS[endpoint]
    lines = pages.where(F.col("endpoint") == endpoint)
    sweep = SWEEP_FIELDS.get(endpoint)
    return stage_json(
        lines,
        "raw",
        spec.key_fields,
        tag_field=sweep,
        tag_value=F.col("sweep_value") if sweep else None,
        pick=("page_no", "line_no"),
        keep=keep,
    )


def check_catalog_lines(pages: DataFrame, endpoint: str) -> DataFrame:
    """The per-snapshot check columns of ``stage_catalog_lines`` from a light parse."""
    spec = CATALOG_SPECS[endpoint]
    lines = pages.where(F.col("endpoint") == endpoint)
    return check_json(lines, "raw", spec.key_fields, tag_field=SWEEP_FIELDS.get(endpoint))


def catalog_result(spark: SparkSession, data_dir: str, endpoint: str, history: DataFrame | None = None) -> SyncResult:
    """Fold every snapshot of one catalog endpoint."""
    runs = tables.extract_runs(spark, data_dir)
    pages = tables.catalog_pages(spark, data_dir)
    requests = endpoint_requests(runs, endpoint)
    return sync_entity(
        CATALOG_SPECS[endpoint],
        requests,
        stage_catalog_lines(pages, endpoint),
        history,
        checks=check_catalog_lines(pages, endpoint),
    )


def catalogs_result(spark: SparkSession, data_dir: str, endpoints) -> SyncResult:
    """Fold several catalog endpoints in one plan, each into its own history (``table_name``).

    All catalogs share one rule set (full snapshots, malformed lines fail their snapshot), so
    one scoped fold versions them together; each snapshot only touches its own endpoint.
    """
    endpoints = list(endpoints)
    runs = tables.extract_runs(spark, data_dir)
    pages = tables.catalog_pages(spark, data_dir)
    requests = endpoint_requests(runs, endpoints)
    staged, checks = catalog_lines(pages, endpoints)
    keys = sorted({k for e in endpoints for k in CATALOG_SPECS[e].key_fields})
    spec = EntitySpec("catalogs", tuple(keys))
    return sync_entity(spec, requests, staged, scope="table_name", checks=checks)


def catalog_lines(pages: DataFrame, endpoints) -> tuple[DataFrame, DataFrame]:
    """Staged lines of several endpoints (tagged with ``table_name``) and their check columns."""
    staged = checks = None
    for endpoint in endpoints:
        part = stage_catalog_lines(pages, endpoint).withColumn("table_name", F.lit(endpoint))
        check = check_catalog_lines(pages, endpoint)
        staged = part if staged is None else staged.unionByName(part)
        checks = check if checks is None else checks.unionByName(check)
    return staged, checks


def listed_years(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Years each day's year catalog lists: ``_day`` (UTC date of the request) and ``ejercicio``."""
    year_runs = runs.where(F.col("endpoint") == "grandesbeneficiarios_anios").select(
        "extract_id", utc_day("requested_at").alias("_day")
    )
    years = (
        pages.where(F.col("endpoint") == "grandesbeneficiarios_anios")
        .select("extract_id", F.get_json_object("raw", "$.id").cast("int").alias("ejercicio"))
        .where(F.col("ejercicio").isNotNull())
    )
    return years.join(year_runs, "extract_id").select("_day", "ejercicio").distinct()


def listed_totals(runs: DataFrame, pages: DataFrame, totals: DataFrame) -> DataFrame:
    """Yearly totals of the years that the same day's year catalog lists."""
    req_days = runs.where(F.col("endpoint") == LARGE_BENEFICIARIES_SPEC.name).select("extract_id", utc_day("requested_at").alias("_day"))
    # The request days are one row per request (broadcast); the year catalog comes from the
    # landed pages, so its size is left to adaptive execution, which broadcasts it at run time
    # when its measured size is small.
    catalog = listed_years(runs, pages)
    return totals.join(F.broadcast(req_days), "extract_id").join(catalog, ["_day", "ejercicio"], "left_semi")


def stage_large_beneficiaries(kept: DataFrame, spread: bool = True) -> DataFrame:
    record = ["idPersona", "beneficiario", "ejercicio", "ayudaETotal"]
    return stage_typed(kept, record, LARGE_BENEFICIARIES_SPEC.key_fields, pick=(), spread=spread)


def large_beneficiaries_result(spark: SparkSession, data_dir: str) -> SyncResult:
    """Yearly totals, restricted to the years the same day's year catalog lists, then folded."""
    runs = tables.extract_runs(spark, data_dir)
    kept = listed_totals(runs, tables.catalog_pages(spark, data_dir), tables.large_beneficiaries(spark, data_dir))
    requests = endpoint_requests(runs, LARGE_BENEFICIARIES_SPEC.name)
    return sync_entity(LARGE_BENEFICIARIES_SPEC, requests, stage_large_beneficiaries(kept), checks=stage_large_beneficiaries(kept, spread=False))


def listed_plan_ids(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Distinct plan ids listed per day: ``_day`` and ``lookup_key`` (text of the id)."""
    listing_runs = runs.where(F.col("endpoint") == "planesestrategicos_busqueda").select(
        "extract_id", utc_day("requested_at").alias("_day")
    )
    ids = pages.where(F.col("endpoint") == "planesestrategicos_busqueda").select(
        "extract_id", F.get_json_object("raw", "$.id").alias("lookup_key")
    )
    return ids.where(F.col("lookup_key").isNotNull()).join(listing_runs, "extract_id").select("_day", "lookup_key").distinct()


def listed_plan_details(spec: EntitySpec, runs: DataFrame, pages: DataFrame, details: DataFrame) -> DataFrame:
    """Detail responses of the plans listed the same day, with what the error log keeps of a bad one."""
    req_days = runs.where(F.col("endpoint") == spec.name).select("extract_id", utc_day("requested_at").alias("_day"))
    answered = details.where(F.col("endpoint") == spec.name).join(F.broadcast(req_days), "extract_id")
    batch = answered.join(listed_plan_ids(runs, pages), ["_day", "lookup_key"], "left_semi")
    return batch.withColumns(reject_columns(F.lit(spec.reject_context), F.col("lookup_key"), F.col("raw")))


def stage_plan_details(spec: EntitySpec, batch: DataFrame) -> DataFrame:
    return stage_json(
        batch,
        "raw",
        spec.key_fields,
        tag_field="idPES",
        tag_value=F.col("lookup_key"),
        tag_as_number=True,
        pick=("fetched_at",),
        keep=("_reject_context", "_reject_content"),
    )


def plan_detail_result(spark: SparkSession, data_dir: str, spec: EntitySpec) -> SyncResult:
    """Look up each listed plan's detail, tag it with ``idPES``, quarantine malformed bodies, fold."""
    runs = tables.extract_runs(spark, data_dir)
    batch = listed_plan_details(spec, runs, tables.catalog_pages(spark, data_dir), tables.detail_responses(spark, data_dir))
    checks = check_json(batch, "raw", spec.key_fields, tag_field="idPES")
    return sync_entity(spec, endpoint_requests(runs, spec.name), stage_plan_details(spec, batch), checks=checks)


def flat_catalogs(spark: SparkSession, data_dir: str) -> SyncResult:
    return catalogs_result(spark, data_dir, FLAT_CATALOGS)


def swept_organs(spark: SparkSession, data_dir: str) -> SyncResult:
    return catalogs_result(spark, data_dir, ("organos", "organos_agrupacion"))




# ---------------------------------------------------------------------------------------------
# Jobs: fold, then publish the history with its run log. Each takes the folder of landed tables.


def _publish(spark: SparkSession, data_dir: str, endpoints, build, name: str) -> DataFrame:
    from tidemark.plans.jobs import publish_endpoints

    return publish_endpoints(spark, data_dir, endpoints, lambda: build(spark, data_dir), name)


def _publish_catalog(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    return _publish(spark, data_dir, endpoint, lambda *where: catalog_result(*where, endpoint), endpoint)


def sync_flat_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of the six flat catalogs, one table per endpoint, keyed by ``id``."""
    return _publish(spark, data_dir, list(FLAT_CATALOGS), flat_catalogs, "flat_catalogs")


def sync_region_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of the region tree, one record per root; reordered children never re-version."""
    return _publish_catalog(spark, data_dir, "regiones")


def sync_swept_organs(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of the organ catalogs, all administration-type slices merged before reconciling."""
    return _publish(spark, data_dir, ["organos", "organos_agrupacion"], swept_organs, "organos")


def sync_swept_regulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of the regulation catalog, all scope slices merged before reconciling."""
    return _publish_catalog(spark, data_dir, "reglamentos")


def sync_sanctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of the sanctions listing under its composite key, where parts may be null."""
    return _publish_catalog(spark, data_dir, "sanciones_busqueda")


def sync_latest_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of the most-recent-calls listing, a snapshot catalog keyed by call id."""
    return _publish_catalog(spark, data_dir, "convocatorias_ultimas")


def sync_beneficiary_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of the catalog of years with published large-beneficiary totals."""
    return _publish_catalog(spark, data_dir, "grandesbeneficiarios_anios")


def sync_large_beneficiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of yearly large-beneficiary totals, only for years the same day's catalog lists."""
    return _publish(spark, data_dir, LARGE_BENEFICIARIES_SPEC.name, large_beneficiaries_result, LARGE_BENEFICIARIES_SPEC.name)


def sync_plan_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of the strategic-plan listing, keyed by plan id."""
    return _publish_catalog(spark, data_dir, "planesestrategicos_busqueda")


def sync_plan_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of plan details: listed ids looked up, tagged with ``idPES``, bad bodies quarantined."""
    return _publish(spark, data_dir, PLAN_DETAILS_SPEC.name, lambda *where: plan_detail_result(*where, PLAN_DETAILS_SPEC), PLAN_DETAILS_SPEC.name)


def sync_plan_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of plan validity records, discovered like plan details."""
    return _publish(spark, data_dir, PLAN_VALIDITY_SPEC.name, lambda *where: plan_detail_result(*where, PLAN_VALIDITY_SPEC), PLAN_VALIDITY_SPEC.name)
