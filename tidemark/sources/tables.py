"""Readers for the landed extracts, each under a declared schema (nothing is inferred).

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``. Declaring the schema keeps
jobs stable when a landed file lacks a column or carries an extra one, and lets Parquet prune
columns and push filters for every projection and predicate written against these frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _L, _I, _D, _B, _TS, _DT = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampType(),
    T.DateType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


EXTRACT_RUNS = _schema(
    ("extract_id", _L),
    ("endpoint", _S),
    ("run_type", _S),
    ("date_from", _DT),
    ("date_to", _DT),
    ("upper_bound", _S),
    ("requested_at", _TS),
)

# The record columns of a grant search row (everything but the envelope).
GRANT_RECORD_FIELDS = [
    ("id", _L),
    ("codConcesion", _S),
    ("fechaConcesion", _S),
    ("beneficiario", _S),
    ("instrumento", _S),
    ("importe", _D),
    ("ayudaEquivalente", _D),
    ("urlBR", _S),
    ("tieneProyecto", _B),
    ("numeroConvocatoria", _S),
    ("idConvocatoria", _L),
    ("convocatoria", _S),
    ("descripcionCooficial", _S),
    ("nivel1", _S),
    ("nivel2", _S),
    ("nivel3", _S),
    ("codigoInvente", _S),
    ("idPersona", _L),
    ("fechaAlta", _S),
]
GRANT_RECORD_COLUMNS = [name for name, _ in GRANT_RECORD_FIELDS]

GRANT_EXTRACTS = _schema(("extract_id", _L), ("page_no", _I), ("fetched_at", _TS), *GRANT_RECORD_FIELDS)

CALL_RECORD_FIELDS = [
    ("id", _L),
    ("mrr", _B),
    ("numeroConvocatoria", _S),
    ("descripcion", _S),
    ("descripcionLeng", _S),
    ("fechaRecepcion", _S),
    ("nivel1", _S),
    ("nivel2", _S),
    ("nivel3", _S),
    ("codigoInvente", _S),
]
CALL_RECORD_COLUMNS = [name for name, _ in CALL_RECORD_FIELDS]

CALL_LISTINGS = _schema(("extract_id", _L), ("page_no", _I), ("fetched_at", _TS), *CALL_RECORD_FIELDS)

DETAIL_RESPONSES = _schema(
    ("extract_id", _L), ("endpoint", _S), ("lookup_key", _S), ("fetched_at", _TS), ("raw", _S)
)

CATALOG_PAGES = _schema(
    ("extract_id", _L), ("endpoint", _S), ("sweep_value", _S), ("page_no", _I), ("line_no", _I), ("raw", _S)
)

BENEFICIARY_RECORD_COLUMNS = ["idPersona", "beneficiario", "ejercicio", "ayudaETotal"]

LARGE_BENEFICIARIES = _schema(
    ("extract_id", _L), ("idPersona", _L), ("beneficiario", _S), ("ejercicio", _I), ("ayudaETotal", _D)
)

SYNC_EVENTS = _schema(
    ("run_id", _L),
    ("table_name", _S),
    ("run_type", _S),
    ("event", _S),
    ("occurred_at", _TS),
    ("rows_fetched", _L),
    ("rows_inserted", _L),
    ("rows_soft_deleted", _L),
    ("rows_skipped", _L),
    ("error", _S),
)

SCHEMAS = {
    "extract_runs": EXTRACT_RUNS,
    "grant_extracts": GRANT_EXTRACTS,
    "call_listings": CALL_LISTINGS,
    "detail_responses": DETAIL_RESPONSES,
    "catalog_pages": CATALOG_PAGES,
    "large_beneficiaries": LARGE_BENEFICIARIES,
    "sync_events": SYNC_EVENTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table under its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def extract_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "extract_runs")


def grant_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "grant_extracts")


def call_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_listings")


def detail_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detail_responses")


def catalog_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_pages")


def large_beneficiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "large_beneficiaries")


def sync_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sync_events")


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed snapshot pages as raw text, one line per row (``raw``), with the file it came from.

    Lines are kept as text, so nothing is inferred and a malformed line stays visible to the
    quarantine step instead of being dropped or nulled by a JSON reader.
    """
    return spark.read.text(path).select(F.col("value").alias("raw"), F.input_file_name().alias("source_file"))


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table as a stream, whether it is a single file or a folder of parts."""
    # A pattern that only the table's own path matches: the source lists files and folders alike.
    path = table_path(data_dir, name)
    return spark.readStream.schema(SCHEMAS[name]).parquet(f"{path[:-1]}[{path[-1]}]")
