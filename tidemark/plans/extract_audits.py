"""Checks and profiles over landed extracts and the request log, run before or beside loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_day
from tidemark.functions.fingerprint import (
    canonical_json,
    canonical_record,
    is_json_object,
    json_record,
    natural_key,
    parse_day,
    payload_json,
    row_hash,
)
from tidemark.plans import windows
from tidemark.plans.engine import REJECT_CONTENT_CHARS
from tidemark.session import fresh_folder, new_run_folder
from tidemark.sources import tables
from tidemark.sources.requests import endpoint_requests

K = "_natural_key"
H = "_row_hash"
GRANTS = windows.GRANTS_SPEC.name


# ---------------------------------------------------------------------------------------------
# Fingerprints


def fingerprint_grants(batch: DataFrame, exclude=()) -> DataFrame:
    """Key, payload and order-insensitive hash of every grant row (``exclude`` left out of the hash)."""
    canonical = canonical_record(batch, tables.GRANT_RECORD_COLUMNS, exclude)
    return batch.select(
        "extract_id",
        "page_no",
        "id",
        natural_key("id").alias(K),
        row_hash(canonical).alias(H),
        payload_json(tables.GRANT_RECORD_COLUMNS).alias("payload"),
    )


def fingerprint_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed grant row with its natural key, record JSON and content hash."""
    return fingerprint_grants(tables.grant_extracts(spark, data_dir))


def hash_exclude_fields(spark: SparkSession, data_dir: str, exclude=("urlBR",)) -> DataFrame:
    """Grant fingerprints whose hash ignores the named top-level fields; the payload keeps them."""
    return fingerprint_grants(tables.grant_extracts(spark, data_dir), exclude)


def redact_fields_before_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grant fingerprints after nulling masked natural-person names (``***`` prefix, known person)."""
    raw = tables.grant_extracts(spark, data_dir)
    masked = F.col("idPersona").isNotNull() & F.coalesce(F.col("beneficiario").startswith("***"), F.lit(False))
    redacted = raw.withColumns(
        {"redacted": masked, "beneficiario": F.when(masked, F.lit(None)).otherwise(F.col("beneficiario"))}
    )
    return redacted.select(
        "extract_id",
        "page_no",
        "id",
        natural_key("id").alias(K),
        row_hash(canonical_record(redacted, tables.GRANT_RECORD_COLUMNS)).alias(H),
        payload_json(tables.GRANT_RECORD_COLUMNS).alias("payload"),
        "redacted",
    )


def canonical_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each detail body that is a JSON object, rewritten as its canonical text."""
    details = tables.detail_responses(spark, data_dir)
    out = details.select("extract_id", "endpoint", "lookup_key", "fetched_at", canonical_json(F.col("raw")).alias("canonical"))
    return out.where(F.col("canonical").isNotNull())


# ---------------------------------------------------------------------------------------------
# Batch quality


def batch_conflict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys returned more than once in one extract with differing content."""
    parts = []
    for source, df, cols, key in (
        ("grant_extracts", tables.grant_extracts(spark, data_dir), tables.GRANT_RECORD_COLUMNS, "id"),
        ("call_listings", tables.call_listings(spark, data_dir), tables.CALL_RECORD_COLUMNS, "numeroConvocatoria"),
    ):
        # Content equality: the canonical text compares every field, nulls equal to nulls.
        content = row_hash(canonical_record(df, cols))
        grouped = df.groupBy("extract_id", F.col(key).cast("string").alias("key")).agg(
            F.count(F.lit(1)).alias("copies"), F.countDistinct(content).alias("variants")
        )
        parts.append(grouped.where(F.col("variants") > 1).select(F.lit(source).alias("source"), "extract_id", "key", "copies", "variants"))
    return parts[0].unionByName(parts[1])


def page_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract: rows, distinct whole rows, distinct keys and rows returned more than once."""
    parts = []
    for source, df, cols, key in (
        ("grant_extracts", tables.grant_extracts(spark, data_dir), tables.GRANT_RECORD_COLUMNS, "id"),
        ("call_listings", tables.call_listings(spark, data_dir), tables.CALL_RECORD_COLUMNS, "numeroConvocatoria"),
    ):
        # Whole-row identity: the envelope and a digest of the record, which is shuffled in its
        # place, once and by key, so that rows and keys are counted where they then lie.
        digest = F.unhex(row_hash(canonical_record(df, cols))).alias("_digest")
        dealt = df.select("extract_id", "page_no", "fetched_at", key, digest).repartition("extract_id", key)
        per_row = dealt.groupBy(*dealt.columns).agg(F.count(F.lit(1)).alias("_n"))
        counts = per_row.groupBy("extract_id").agg(
            F.sum("_n").cast("long").alias("rows"),
            F.count(F.lit(1)).cast("long").alias("distinct_rows"),
            F.countDistinct(key).cast("long").alias("distinct_keys"),
        )
        parts.append(
            counts.select(
                F.lit(source).alias("source"),
                "extract_id",
                "rows",
                "distinct_rows",
                "distinct_keys",
                (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
            )
        )
    return parts[0].unionByName(parts[1])


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed raw record that is not a JSON object, with its position and first characters."""
    pages = tables.catalog_pages(spark, data_dir)
    details = tables.detail_responses(spark, data_dir)
    page_ctx = F.concat(
        F.col("endpoint"),
        F.lit(" extract="),
        F.col("extract_id").cast("string"),
        F.lit(" sweep="),
        F.coalesce(F.col("sweep_value"), F.lit("")),
        F.lit(" page="),
        F.col("page_no").cast("string"),
        F.lit(" line="),
        F.col("line_no").cast("string"),
    )
    bad_pages = pages.where(~is_json_object(F.col("raw"))).select(
        F.lit("catalog_pages").alias("source"),
        "extract_id",
        "endpoint",
        page_ctx.alias("context"),
        F.substring("raw", 1, REJECT_CONTENT_CHARS).alias("content"),
    )
    bad_details = details.where(~is_json_object(F.col("raw"))).select(
        F.lit("detail_responses").alias("source"),
        "extract_id",
        "endpoint",
        F.concat(F.col("endpoint"), F.lit(" key="), F.col("lookup_key")).alias("context"),
        F.substring("raw", 1, REJECT_CONTENT_CHARS).alias("content"),
    )
    return bad_pages.unionByName(bad_details)


def quarantine_malformed(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the quarantined records to their own table and return them."""
    target = fresh_folder(target) if target else new_run_folder(spark, "quarantine")
    rows = quarantine_rows(spark, data_dir)
    rows.write.parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def detail_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per call-detail request: listed keys answered, malformed, missing, and unlisted lookups."""
    runs = tables.extract_runs(spark, data_dir)
    listed = windows.listed_call_keys(runs, tables.call_listings(spark, data_dir))
    details = tables.detail_responses(spark, data_dir).where(F.col("endpoint") == windows.CALL_DETAILS_SPEC.name)
    per_key = details.groupBy("extract_id", "lookup_key").agg(
        F.max(is_json_object(F.col("raw")).cast("int")).alias("_has_object")
    )
    joined = listed.withColumn("_listed", F.lit(True)).join(per_key, ["extract_id", "lookup_key"], "full_outer")
    counts = joined.groupBy("extract_id").agg(
        F.count_if(F.col("_listed")).alias("listed"),
        F.count_if(F.col("_listed") & (F.col("_has_object") == 1)).alias("answered"),
        F.count_if(F.col("_listed") & (F.col("_has_object") == 0)).alias("malformed"),
        F.count_if(F.col("_listed") & F.col("_has_object").isNull()).alias("missing"),
        F.count_if(F.col("_listed").isNull()).alias("unlisted"),
    )
    requests = runs.where(F.col("endpoint") == windows.CALL_DETAILS_SPEC.name).select("extract_id")
    cols = ["listed", "answered", "malformed", "missing", "unlisted"]
    return requests.join(counts, "extract_id", "left").select(
        "extract_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]
    )


def record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that would fail a windowed run: missing keys, missing or unreadable registration days."""
    runs = tables.extract_runs(spark, data_dir)

    def problems(df: DataFrame, source: str, key: F.Column, reg: F.Column) -> DataFrame:
        problem = F.when(key.isNull(), F.lit("missing_key"))
        date_problem = F.when(reg.isNull(), F.lit("missing_date")).when(parse_day(reg).isNull(), F.lit("bad_date"))
        rows = df.select(
            F.lit(source).alias("source"),
            "extract_id",
            key.cast("string").alias("key"),
            F.array(
                F.when(problem.isNotNull(), F.struct(problem.alias("problem"), F.lit(None).cast("string").alias("value"))),
                F.when(date_problem.isNotNull(), F.struct(date_problem.alias("problem"), reg.alias("value"))),
            ).alias("_p"),
        )
        return rows.select("source", "extract_id", "key", F.explode("_p").alias("_q")).where(F.col("_q").isNotNull()).select(
            "source", "extract_id", "key", F.col("_q.problem").alias("problem"), F.col("_q.value").alias("value")
        )

    grants = windows.endpoint_rows(runs, tables.grant_extracts(spark, data_dir), GRANTS)
    listings = tables.call_listings(spark, data_dir)
    details = tables.detail_responses(spark, data_dir).where(F.col("endpoint") == windows.CALL_DETAILS_SPEC.name)
    rec = json_record(F.col("raw"), ["codigo"], reg_field="fechaRecepcion")
    parsed = details.withColumn("_rec", rec).where(F.col("_rec.ok"))
    code_present = ~F.col("_rec.key_missing")
    detail_rows = parsed.select(
        F.lit("detail_responses").alias("source"),
        "extract_id",
        F.col("lookup_key").alias("key"),
        F.array(
            F.when(~code_present, F.struct(F.lit("missing_key").alias("problem"), F.lit(None).cast("string").alias("value"))),
            F.when(
                F.col("_rec.reg_text").isNull(),
                F.struct(F.lit("missing_date").alias("problem"), F.lit(None).cast("string").alias("value")),
            ).when(
                parse_day(F.col("_rec.reg_text")).isNull(),
                F.struct(F.lit("bad_date").alias("problem"), F.col("_rec.reg_text").alias("value")),
            ),
        ).alias("_p"),
    )
    detail_problems = detail_rows.select("source", "extract_id", "key", F.explode("_p").alias("_q")).where(
        F.col("_q").isNotNull()
    ).select("source", "extract_id", "key", F.col("_q.problem").alias("problem"), F.col("_q.value").alias("value"))
    return (
        problems(grants, "grant_extracts", F.col("id"), F.col("fechaAlta"))
        .unionByName(problems(listings, "call_listings", F.col("numeroConvocatoria"), F.col("fechaRecepcion")))
        .unionByName(detail_problems)
    )


# ---------------------------------------------------------------------------------------------
# Windows and request log


def _grant_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return endpoint_requests(tables.extract_runs(spark, data_dir), GRANTS).where(F.col("_valid"))


def window_boundary_audit(spark: SparkSession, data_dir: str, request_day: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Adjacent single-day selections of one extract share no record and add up to the two-day one."""
    request = _grant_requests(spark, data_dir).where(utc_day("requested_at") == F.lit(request_day))
    rows = tables.grant_extracts(spark, data_dir).join(F.broadcast(request.select("extract_id")), "extract_id", "left_semi")
    days = rows.select("id", parse_day("fechaAlta").alias("_d")).where("_d is not null").groupBy("id", "_d").agg(F.count("*").alias("n"))
    calendar = request.select(F.explode(F.sequence("_win_start", F.date_sub("_win_end", 1))).alias("day"))
    # A record's copies meet the pairs (X, X+1) whose first or second day they fall on.
    spans = days.select("*", F.explode(F.array(F.col("_d"), F.date_sub("_d", 1))).alias("day"))
    first, second = F.col("_d") == F.col("day"), F.col("_d") == F.date_add("day", 1)
    copies = lambda cond: F.sum(F.when(cond, F.col("n")).otherwise(0))
    per_record = spans.groupBy("day", "id").agg(
        copies(first).alias("rows_day"), copies(second).alias("rows_next"), copies(F.col("_d").between(F.col("day"), F.date_add("day", 1))).alias("rows_pair")
    )
    per_day = per_record.groupBy("day").agg(
        *[F.sum(c).alias(c) for c in ("rows_day", "rows_next", "rows_pair")],
        F.count_if(F.expr("rows_day > 0 and rows_next > 0")).alias("overlap"), F.count_if(F.expr("rows_pair <> rows_day + rows_next")).alias("_off"),
    )
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("rows_day", "rows_next", "rows_pair", "overlap")]
    additive = (F.coalesce("overlap", F.lit(0)) == 0) & (F.coalesce("_off", F.lit(0)) == 0)
    return calendar.join(per_day, "day", "left").select("day", *counts, additive.alias("additive"))


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grant records first returned only after earlier requests covering their day had missed them."""
    requests = _grant_requests(spark, data_dir)
    rows = tables.grant_extracts(spark, data_dir).join(F.broadcast(requests.select("extract_id", "requested_at")), "extract_id")
    first = rows.groupBy("id").agg(
        F.min_by(F.col("fechaAlta"), F.struct("requested_at", "fetched_at", "page_no")).alias("_first_text"),
        F.min("requested_at").alias("first_seen"),
    )
    first = first.select("id", parse_day("_first_text").alias("reg_day"), "first_seen").where(F.col("reg_day").isNotNull())
    # One sorted list of covering requests per day, so that no record is repeated per request.
    covering = requests.select(F.explode(F.sequence("_win_start", "_win_end")).alias("reg_day"), "requested_at")
    covering = covering.groupBy("reg_day").agg(F.array_sort(F.collect_list("requested_at")).alias("_covering"))
    dated = first.join(covering, "reg_day").withColumn("first_covering", F.get("_covering", F.lit(0)))
    missed = F.size(F.filter("_covering", lambda t: t < F.col("first_seen"))).cast("long")
    return dated.where("first_seen > first_covering").select("id", "reg_day", "first_covering", "first_seen", missed.alias("missed"))


def hot_key_report(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The beneficiaries holding the most landed grant rows, with their share of all rows."""
    rows = tables.grant_extracts(spark, data_dir)
    counts = rows.groupBy("idPersona").agg(F.count(F.lit(1)).alias("rows"))
    # One number: every landed row, null persons included, as the share's denominator.
    total = counts.agg(F.sum("rows").alias("_total")).collect()[0]["_total"] or 0
    order = [F.col("rows").desc(), F.col("idPersona").asc()]
    ranked = counts.where(F.col("idPersona").isNotNull()).orderBy(*order).limit(top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "idPersona",
        F.col("rows").cast("long").alias("rows"),
        (F.col("rows") / F.lit(total)).cast("double").alias("share"),
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str, exact_below: int = 1000) -> DataFrame:
    """Estimated distinct keys per extract (HyperLogLog, 1% error); small extracts counted exactly."""
    parts = []
    for source, df, key in (
        ("grant_extracts", tables.grant_extracts(spark, data_dir), "id"),
        ("call_listings", tables.call_listings(spark, data_dir), "numeroConvocatoria"),
    ):
        est = df.groupBy("extract_id").agg(
            F.count(F.lit(1)).cast("long").alias("rows"), F.approx_count_distinct(key, 0.01).alias("_est")
        )
        # Extracts the estimate places near or under the threshold are counted exactly; they
        # are small by construction, so this second pass is cheap.
        small = est.where(F.col("_est") < int(exact_below * 1.1)).select("extract_id")
        exact = df.join(F.broadcast(small), "extract_id", "left_semi").groupBy("extract_id").agg(
            F.countDistinct(key).alias("_exact")
        )
        parts.append(
            est.join(exact, "extract_id", "left").select(
                F.lit(source).alias("source"),
                "extract_id",
                "rows",
                F.coalesce(F.col("_exact"), F.col("_est")).cast("double").alias("approx_keys"),
            )
        )
    return parts[0].unionByName(parts[1])


def window_cascade_coverage(
    spark: SparkSession, data_dir: str, first: dt.date = dt.date(2024, 1, 1), last: dt.date = dt.date(2025, 12, 31)
) -> DataFrame:
    """Per registration day: how many grant requests rescanned it, first and last, and the widest."""
    requests = _grant_requests(spark, data_dir).withColumn("_len", F.datediff("_win_end", "_win_start") + 1)
    covering = requests.select(F.explode(F.sequence("_win_start", "_win_end")).alias("day"), "requested_at", "run_type", "_len")
    per_day = covering.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
        F.max_by("run_type", F.struct("_len", "requested_at")).alias("widest"),
    )
    calendar = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    return calendar.join(per_day, "day", "left").select(
        "day", F.coalesce(F.col("requests"), F.lit(0)).cast("long").alias("requests"), "first_at", "last_at", "widest"
    )


# Expected upper bound per endpoint: windowed grant searches state an exclusive end, call
# listings and call details an inclusive one.
EXPECTED_BOUND = {
    "concesiones_busqueda": "exclusive",
    "partidospoliticos_busqueda": "exclusive",
    "convocatorias_busqueda": "inclusive",
    "convocatorias": "inclusive",
}
EXPECTED_LENGTH = {"weekly": 7, "monthly": 30, "annual": 365}


def validate_extract_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request whose parameters break the window rules, one row per broken rule."""
    runs = tables.extract_runs(spark, data_dir)
    windowed = F.col("run_type") != "full"
    bound_map = F.create_map(*[x for kv in EXPECTED_BOUND.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    length_map = F.create_map(*[x for kv in EXPECTED_LENGTH.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    end = F.when(F.col("upper_bound") == "exclusive", F.date_sub("date_to", 1)).otherwise(F.col("date_to"))
    expected_len = length_map[F.col("run_type")]
    rules = {
        "reversed_range": F.col("date_from") > F.col("date_to"),
        "missing_window": windowed
        & (F.col("date_from").isNull() | F.col("date_to").isNull() | F.col("upper_bound").isNull()),
        "window_on_snapshot": ~windowed
        & (F.col("date_from").isNotNull() | F.col("date_to").isNotNull() | F.col("upper_bound").isNotNull()),
        "wrong_bound": windowed
        & bound_map[F.col("endpoint")].isNotNull()
        & F.col("upper_bound").isNotNull()
        & (F.col("upper_bound") != bound_map[F.col("endpoint")]),
        "wrong_length": expected_len.isNotNull()
        & F.col("date_from").isNotNull()
        & F.col("date_to").isNotNull()
        & (
            (F.datediff(end, F.col("date_from")) + 1 != expected_len)
            | (end != F.date_sub(utc_day("requested_at"), 1))
        ),
    }
    flagged = runs.select(
        "extract_id",
        "endpoint",
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]).alias("_r"),
    )
    return flagged.select("extract_id", "endpoint", F.explode("_r").alias("reason")).where(F.col("reason").isNotNull())


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    first_window_end: dt.date = dt.date(2025, 10, 31),
    rescan_day: dt.date = dt.date(2026, 1, 1),
) -> DataFrame:
    """Classify grant ids between the backfill slice ending ``first_window_end`` and the annual rescan.

    Only rows registered on days both windows cover are compared; per id the sets of distinct
    content hashes decide: ``new`` (only in the rescan), ``missing`` (only in the slice),
    ``unchanged`` (equal sets) or ``changed``.
    """
    requests = _grant_requests(spark, data_dir)
    a = requests.where((F.col("run_type") == "backfill") & (F.col("_win_end") == F.lit(first_window_end)))
    b = requests.where((F.col("run_type") == "annual") & (utc_day("requested_at") == F.lit(rescan_day)))
    sides = a.select("extract_id", F.lit("a").alias("_side"), "_win_start", "_win_end").unionByName(
        b.select("extract_id", F.lit("b").alias("_side"), "_win_start", "_win_end")
    )
    scope = sides.agg(F.max("_win_start").alias("_lo"), F.min("_win_end").alias("_hi"))
    rows = tables.grant_extracts(spark, data_dir).join(F.broadcast(sides.select("extract_id", "_side")), "extract_id")
    hashed = rows.select(
        "id",
        "_side",
        parse_day("fechaAlta").alias("_day"),
        row_hash(canonical_record(rows, tables.GRANT_RECORD_COLUMNS)).alias(H),
    )
    # The shared days are two dates from the request log; as literals they become a plain filter.
    lo, hi = scope.collect()[0]
    in_scope = hashed.where(F.col("_day").between(F.lit(lo), F.lit(hi)))
    per_id = in_scope.groupBy("id").agg(
        F.array_sort(F.collect_set(F.when(F.col("_side") == "a", F.col(H)))).alias("_a"),
        F.array_sort(F.collect_set(F.when(F.col("_side") == "b", F.col(H)))).alias("_b"),
    )
    status = (
        F.when(F.size("_a") == 0, F.lit("new"))
        .when(F.size("_b") == 0, F.lit("missing"))
        .when(F.col("_a") == F.col("_b"), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return per_id.select("id", status.alias("status"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, landed tables registered as views under their names). Tests compare
# the Spark queries above with these independent formulations.

HOT_KEY_REPORT_SQL = """
WITH counts AS (SELECT idPersona, count(*) AS rows FROM grant_extracts GROUP BY idPersona),
total AS (SELECT count(*) AS n FROM grant_extracts)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, idPersona) AS INTEGER) AS rank,
       idPersona, rows, rows / n AS share
FROM counts, total
WHERE idPersona IS NOT NULL
ORDER BY rows DESC, idPersona
LIMIT 20
"""

PAGE_DUPLICATE_AUDIT_SQL = """
WITH g AS (
  SELECT extract_id, count(*) AS rows, count(DISTINCT id) AS distinct_keys FROM grant_extracts GROUP BY extract_id
), gd AS (
  SELECT extract_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM grant_extracts) GROUP BY extract_id
), c AS (
  SELECT extract_id, count(*) AS rows, count(DISTINCT numeroConvocatoria) AS distinct_keys FROM call_listings GROUP BY extract_id
), cd AS (
  SELECT extract_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM call_listings) GROUP BY extract_id
)
SELECT 'grant_extracts' AS source, extract_id, rows, distinct_rows, distinct_keys, rows - distinct_rows AS repeated_rows
FROM g JOIN gd USING (extract_id)
UNION ALL
SELECT 'call_listings', extract_id, rows, distinct_rows, distinct_keys, rows - distinct_rows
FROM c JOIN cd USING (extract_id)
"""

BATCH_CONFLICT_AUDIT_SQL = """
WITH g AS (
  SELECT extract_id, CAST(id AS VARCHAR) AS key, count(*) AS copies,
         count(DISTINCT to_json(struct_pack(id, codConcesion, fechaConcesion, beneficiario, instrumento, importe,
           ayudaEquivalente, urlBR, tieneProyecto, numeroConvocatoria, idConvocatoria, convocatoria,
           descripcionCooficial, nivel1, nivel2, nivel3, codigoInvente, idPersona, fechaAlta))) AS variants
  FROM grant_extracts GROUP BY extract_id, id
), c AS (
  SELECT extract_id, numeroConvocatoria AS key, count(*) AS copies,
         count(DISTINCT to_json(struct_pack(id, mrr, numeroConvocatoria, descripcion, descripcionLeng,
           fechaRecepcion, nivel1, nivel2, nivel3, codigoInvente))) AS variants
  FROM call_listings GROUP BY extract_id, numeroConvocatoria
)
SELECT 'grant_extracts' AS source, extract_id, key, copies, variants FROM g WHERE variants > 1
UNION ALL
SELECT 'call_listings', extract_id, key, copies, variants FROM c WHERE variants > 1
"""

VALIDATE_EXTRACT_REQUESTS_SQL = """
WITH r AS (
  SELECT *, CASE WHEN upper_bound = 'exclusive' THEN date_to - 1 ELSE date_to END AS last_day,
         CASE run_type WHEN 'weekly' THEN 7 WHEN 'monthly' THEN 30 WHEN 'annual' THEN 365 END AS want_days,
         CASE endpoint WHEN 'concesiones_busqueda' THEN 'exclusive' WHEN 'partidospoliticos_busqueda' THEN 'exclusive'
                       WHEN 'convocatorias_busqueda' THEN 'inclusive' WHEN 'convocatorias' THEN 'inclusive' END AS want_bound
  FROM extract_runs
)
SELECT extract_id, endpoint, 'reversed_range' AS reason FROM r WHERE date_from > date_to
UNION ALL
SELECT extract_id, endpoint, 'missing_window' FROM r
WHERE run_type <> 'full' AND (date_from IS NULL OR date_to IS NULL OR upper_bound IS NULL)
UNION ALL
SELECT extract_id, endpoint, 'window_on_snapshot' FROM r
WHERE run_type = 'full' AND (date_from IS NOT NULL OR date_to IS NOT NULL OR upper_bound IS NOT NULL)
UNION ALL
SELECT extract_id, endpoint, 'wrong_bound' FROM r
WHERE run_type <> 'full' AND want_bound IS NOT NULL AND upper_bound IS NOT NULL AND upper_bound <> want_bound
UNION ALL
SELECT extract_id, endpoint, 'wrong_length' FROM r
WHERE want_days IS NOT NULL AND date_from IS NOT NULL AND date_to IS NOT NULL
  AND (last_day - date_from + 1 <> want_days
       OR last_day <> CAST(timezone('UTC', requested_at) AS DATE) - 1)
"""

WINDOW_CASCADE_COVERAGE_SQL = """
WITH req AS (
  SELECT requested_at, run_type, date_from AS lo, date_to - 1 AS hi
  FROM extract_runs
  WHERE endpoint = 'concesiones_busqueda' AND date_from <= date_to
), days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
)
SELECT day, count(requested_at) AS requests, min(requested_at) AS first_at, max(requested_at) AS last_at,
       arg_max(run_type, (hi - lo, requested_at)) AS widest
FROM days LEFT JOIN req ON day BETWEEN lo AND hi
GROUP BY day
"""

WINDOW_BOUNDARY_AUDIT_SQL = """
WITH req AS (
  SELECT extract_id, date_from AS lo, date_to - 1 AS hi FROM extract_runs
  WHERE endpoint = 'concesiones_busqueda' AND date_from <= date_to
    AND CAST(timezone('UTC', requested_at) AS DATE) = DATE '2026-01-01'
), rows AS (
  SELECT id, try_strptime(fechaAlta, '%Y-%-m-%-d')::DATE AS d FROM grant_extracts WHERE extract_id IN (SELECT extract_id FROM req)
), days AS (
  SELECT CAST(x AS DATE) AS day FROM req, range(lo, hi, INTERVAL 1 DAY) t(x)
)
SELECT day,
       (SELECT count(*) FROM rows WHERE d = day) AS rows_day,
       (SELECT count(*) FROM rows WHERE d = day + 1) AS rows_next,
       (SELECT count(*) FROM rows WHERE d BETWEEN day AND day + 1) AS rows_pair,
       (SELECT count(*) FROM (SELECT id FROM rows WHERE d = day INTERSECT SELECT id FROM rows WHERE d = day + 1)) AS overlap,
       (SELECT count(*) FROM (SELECT id FROM rows WHERE d = day INTERSECT SELECT id FROM rows WHERE d = day + 1)) = 0 AS additive
FROM days
"""

LATE_ARRIVAL_AUDIT_SQL = """
WITH req AS (
  SELECT extract_id, requested_at, date_from AS lo, date_to - 1 AS hi FROM extract_runs
  WHERE endpoint = 'concesiones_busqueda' AND date_from <= date_to
), rows AS (
  SELECT g.id, g.fechaAlta, g.fetched_at, g.page_no, r.requested_at
  FROM grant_extracts g JOIN req r USING (extract_id)
), firsts AS (
  SELECT id, try_strptime(arg_min(fechaAlta, (requested_at, fetched_at, page_no)), '%Y-%-m-%-d')::DATE AS reg_day,
         min(requested_at) AS first_seen
  FROM rows GROUP BY id
)
SELECT f.id, f.reg_day, min(r.requested_at) AS first_covering, f.first_seen,
       count(*) FILTER (WHERE r.requested_at < f.first_seen) AS missed
FROM firsts f JOIN req r ON f.reg_day BETWEEN r.lo AND r.hi
GROUP BY f.id, f.reg_day, f.first_seen
HAVING f.first_seen > min(r.requested_at)
"""

_IS_OBJECT_SQL = "(CASE WHEN json_valid(raw) THEN json_type(raw) = 'OBJECT' ELSE false END)"

QUARANTINE_MALFORMED_SQL = f"""
SELECT 'catalog_pages' AS source, extract_id, endpoint,
       endpoint || ' extract=' || extract_id || ' sweep=' || coalesce(sweep_value, '')
         || ' page=' || page_no || ' line=' || line_no AS context,
       substr(raw, 1, 200) AS content
FROM catalog_pages WHERE NOT coalesce({_IS_OBJECT_SQL}, false)
UNION ALL
SELECT 'detail_responses', extract_id, endpoint, endpoint || ' key=' || lookup_key, substr(raw, 1, 200)
FROM detail_responses WHERE NOT coalesce({_IS_OBJECT_SQL}, false)
"""

DETAIL_COVERAGE_AUDIT_SQL = f"""
WITH det AS (
  SELECT extract_id, date_from, date_to, CAST(timezone('UTC', requested_at) AS DATE) AS day
  FROM extract_runs WHERE endpoint = 'convocatorias'
), lst AS (
  SELECT extract_id AS listing_id, date_from, date_to, CAST(timezone('UTC', requested_at) AS DATE) AS day
  FROM extract_runs WHERE endpoint = 'convocatorias_busqueda'
), listed AS (
  SELECT DISTINCT d.extract_id, c.numeroConvocatoria AS k
  FROM det d JOIN lst l ON d.day = l.day AND d.date_from = l.date_from AND d.date_to = l.date_to
  JOIN call_listings c ON c.extract_id = l.listing_id
  WHERE c.numeroConvocatoria IS NOT NULL
), resp AS (
  SELECT extract_id, lookup_key AS k, bool_or(coalesce({_IS_OBJECT_SQL}, false)) AS has_object
  FROM detail_responses WHERE endpoint = 'convocatorias' GROUP BY extract_id, lookup_key
)
SELECT d.extract_id,
  (SELECT count(*) FROM listed l WHERE l.extract_id = d.extract_id) AS listed,
  (SELECT count(*) FROM listed l JOIN resp r ON r.extract_id = l.extract_id AND r.k = l.k
    WHERE l.extract_id = d.extract_id AND r.has_object) AS answered,
  (SELECT count(*) FROM listed l JOIN resp r ON r.extract_id = l.extract_id AND r.k = l.k
    WHERE l.extract_id = d.extract_id AND NOT r.has_object) AS malformed,
  (SELECT count(*) FROM listed l WHERE l.extract_id = d.extract_id
    AND NOT EXISTS (SELECT 1 FROM resp r WHERE r.extract_id = l.extract_id AND r.k = l.k)) AS missing,
  (SELECT count(*) FROM resp r WHERE r.extract_id = d.extract_id
    AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.extract_id = r.extract_id AND l.k = r.k)) AS unlisted
FROM det d
"""

RECORD_VALIDATION_SQL = f"""
WITH g AS (
  SELECT g.extract_id, CAST(g.id AS VARCHAR) AS key, g.id IS NULL AS no_key, g.fechaAlta AS d
  FROM grant_extracts g JOIN extract_runs r USING (extract_id) WHERE r.endpoint = 'concesiones_busqueda'
), c AS (
  SELECT extract_id, numeroConvocatoria AS key, numeroConvocatoria IS NULL AS no_key, fechaRecepcion AS d
  FROM call_listings
), dt AS (
  SELECT extract_id, lookup_key AS key, NOT list_contains(json_keys(raw), 'codigo') AS no_key,
         json_extract_string(raw, '$.fechaRecepcion') AS d
  FROM detail_responses WHERE endpoint = 'convocatorias' AND coalesce({_IS_OBJECT_SQL}, false)
), all_rows AS (
  SELECT 'grant_extracts' AS source, * FROM g
  UNION ALL SELECT 'call_listings', * FROM c
  UNION ALL SELECT 'detail_responses', * FROM dt
)
SELECT source, extract_id, key, 'missing_key' AS problem, CAST(NULL AS VARCHAR) AS value FROM all_rows WHERE no_key
UNION ALL
SELECT source, extract_id, key, 'missing_date', NULL FROM all_rows WHERE d IS NULL
UNION ALL
SELECT source, extract_id, key, 'bad_date', d FROM all_rows
WHERE d IS NOT NULL AND try_strptime(d, '%Y-%-m-%-d') IS NULL
"""
