"""Reports over the grant and call histories the windowed jobs leave.

Each function takes the folder of landed tables, rebuilds the history it reads with the same
fold the sync job uses (nothing is written unless the report's purpose is to write), and
returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.fingerprint import parse_day
from tidemark.operators import history as hist
from tidemark.operators.staging import digested
from tidemark.plans import catalogs, windows
from tidemark.plans.engine import sync_entity
from tidemark.plans.jobs import rewrite_history
from tidemark.schema import HISTORY_COLUMNS, HISTORY_SCHEMA
from tidemark.session import checkpointed, fresh_folder, new_run_folder, small_table
from tidemark.sources import tables
from tidemark.sources.requests import endpoint_requests

UTC = dt.timezone.utc

K = "_natural_key"


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live version of every grant key."""
    return hist.current_rows(windows.grant_history(spark, data_dir))


def point_in_time_read(
    spark: SparkSession, data_dir: str, instant: dt.datetime = dt.datetime(2025, 12, 1, tzinfo=UTC)
) -> DataFrame:
    """The grant table as known at ``instant``, from the validity intervals of its history."""
    versions = hist.as_of(windows.grant_history(spark, data_dir), instant)
    return versions.select(K, "_row_hash", "_valid_from", "_valid_to", "_reg_date", "payload")


def version_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each grant key's life: versions, first and last seen, deleted, returns and edits."""
    return hist.version_timeline(windows.grant_history(spark, data_dir))


def change_feed(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = dt.datetime(2025, 12, 1, tzinfo=UTC),
    end: dt.datetime = dt.datetime(2026, 1, 1, 23, 59, 59, tzinfo=UTC),
) -> DataFrame:
    """Grant inserts, updates and deletes at run times in ``(start, end]``."""
    return hist.change_feed(windows.grant_history(spark, data_dir), start, end)


def late_edit_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits of grant records counted per lag in days between registration and correction."""
    lags = hist.edit_lags(windows.grant_history(spark, data_dir))
    return lags.groupBy(F.col("lag_days").cast("int").alias("lag_days")).agg(F.count(F.lit(1)).alias("edits"))


def approx_edit_lag_quantiles(spark: SparkSession, data_dir: str, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of edit lags (rank error well under 1% of the edits)."""
    lags = hist.edit_lags(windows.grant_history(spark, data_dir))
    probs = [float(q) for q in quantiles]
    est = lags.agg(F.percentile_approx("lag_days", probs, 10000).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in probs]).alias("q"), F.col("v").alias("lag"))
    return est.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").cast("double").alias("q"), F.col("p.lag").cast("double").alias("lag_days")
    )


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every broken history rule per grant key; a correct history gives no rows."""
    return hist.integrity_violations(windows.grant_history(spark, data_dir))


def typed_current_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current grants as a typed table: money as decimal(18,2) rounded half up, dates as dates."""
    schema = T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("idPersona", T.LongType()),
            T.StructField("idConvocatoria", T.LongType()),
            T.StructField("importe", T.DecimalType(38, 10)),
            T.StructField("ayudaEquivalente", T.DecimalType(38, 10)),
            T.StructField("fechaAlta", T.StringType()),
            T.StructField("fechaConcesion", T.StringType()),
            T.StructField("tieneProyecto", T.BooleanType()),
            T.StructField("beneficiario", T.StringType()),
            T.StructField("numeroConvocatoria", T.StringType()),
            T.StructField("instrumento", T.StringType()),
            T.StructField("nivel1", T.StringType()),
        ]
    )
    cur = hist.current_rows(windows.grant_history(spark, data_dir))
    rec = cur.select(F.from_json("payload", schema).alias("r"), "_valid_from")

    def money(c):
        return F.round(F.col(f"r.{c}"), 2).cast(T.DecimalType(18, 2)).alias(c)

    return rec.select(
        F.col("r.id").alias("id"),
        F.col("r.idPersona").alias("idPersona"),
        F.col("r.idConvocatoria").alias("idConvocatoria"),
        money("importe"),
        money("ayudaEquivalente"),
        parse_day(F.col("r.fechaAlta")).alias("fechaAlta"),
        parse_day(F.col("r.fechaConcesion")).alias("fechaConcesion"),
        F.col("r.tieneProyecto").alias("tieneProyecto"),
        F.col("r.beneficiario").alias("beneficiario"),
        F.col("r.numeroConvocatoria").alias("numeroConvocatoria"),
        F.col("r.instrumento").alias("instrumento"),
        F.col("r.nivel1").alias("nivel1"),
        F.col("_valid_from").alias("valid_from"),
    )


CALL_DETAIL_SCHEMA = T.StructType(
    [
        T.StructField("codigo", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField(
            "organo",
            T.StructType([T.StructField(n, T.StringType()) for n in ("nivel1", "nivel2", "nivel3")]),
        ),
        T.StructField("presupuestoTotal", T.DecimalType(38, 10)),
        T.StructField("fechaRecepcion", T.StringType()),
        T.StructField("fechaInicioSolicitud", T.StringType()),
        T.StructField("fechaFinSolicitud", T.StringType()),
        T.StructField("mrr", T.BooleanType()),
        T.StructField("abierto", T.BooleanType()),
        T.StructField(
            "sectores",
            T.ArrayType(T.StructType([T.StructField("descripcion", T.StringType()), T.StructField("codigo", T.StringType())])),
        ),
        T.StructField("fondos", T.ArrayType(T.StringType())),
        T.StructField("descripcion", T.StringType()),
    ]
)


def typed_call_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current call details as a typed table: nested organ, budget as decimal, parsed dates."""
    cur = hist.current_rows(windows.call_detail_history(spark, data_dir))
    rec = cur.select(F.from_json("payload", CALL_DETAIL_SCHEMA).alias("r"))
    by_code = F.array_sort(
        F.transform("r.sectores", lambda s: F.struct(s["codigo"].alias("c"), s["descripcion"].alias("d")))
    )
    return rec.select(
        F.col("r.codigo").alias("codigo"),
        F.col("r.id").alias("id"),
        F.col("r.organo").alias("organo"),
        F.round(F.col("r.presupuestoTotal"), 2).cast(T.DecimalType(18, 2)).alias("presupuestoTotal"),
        parse_day(F.col("r.fechaRecepcion")).alias("fechaRecepcion"),
        parse_day(F.col("r.fechaInicioSolicitud")).alias("fechaInicioSolicitud"),
        parse_day(F.col("r.fechaFinSolicitud")).alias("fechaFinSolicitud"),
        F.col("r.mrr").alias("mrr"),
        F.col("r.abierto").alias("abierto"),
        F.transform(by_code, lambda s: F.struct(s["d"].alias("descripcion"), s["c"].alias("codigo"))).alias("sectores"),
        F.array_sort("r.fondos").alias("fondos"),
        F.col("r.descripcion").alias("descripcion"),
    )


def asof_grant_call_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current grant with the call-detail version valid when the grant version was first seen.

    An equi-join on the call code plus a validity-interval condition. The call side is small
    per key; adaptive execution broadcasts it when its measured size allows, and otherwise
    splits the skewed partition of the most cited call.
    """
    grants = hist.current_rows(windows.grant_history(spark, data_dir)).select(
        F.col(K).alias("grant_key"),
        F.col("_valid_from").alias("grant_valid_from"),
        F.get_json_object("payload", "$.numeroConvocatoria").alias("numeroConvocatoria"),
    )
    calls = windows.call_detail_history(spark, data_dir).select(
        F.col(K).alias("call_key"),
        F.get_json_object("payload", "$.codigo").alias("_codigo"),
        F.col("_valid_from").alias("call_valid_from"),
        F.col("_valid_to").alias("_call_valid_to"),
    )
    cond = (
        (grants["numeroConvocatoria"] == calls["_codigo"])
        & (calls["call_valid_from"] <= grants["grant_valid_from"])
        & (calls["_call_valid_to"].isNull() | (grants["grant_valid_from"] < calls["_call_valid_to"]))
    )
    joined = grants.join(calls, cond, "left")
    return joined.select("grant_key", "grant_valid_from", "numeroConvocatoria", "call_key", "call_valid_from")


def region_tree_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per node of every current region tree: parent, root, depth, path, leaf.

    The tree is walked level by level: each level explodes the ``children`` arrays of the last
    one. The number of levels is the trees' depth.
    """
    # The current trees are stored once, so each level below starts from stored rows.
    roots = checkpointed(hist.current_rows(catalogs.catalog_result(spark, data_dir, "regiones").history))

    def node(raw):
        return (
            F.get_json_object(raw, "$.id").cast("long"),
            F.get_json_object(raw, "$.descripcion"),
            F.from_json(F.get_json_object(raw, "$.children"), T.ArrayType(T.StringType())),
        )

    rid, rdesc, rkids = node(F.col("payload"))
    level = roots.select(
        rid.alias("id"),
        F.lit(None).cast("long").alias("parent_id"),
        rid.alias("root_id"),
        F.lit(0).alias("depth"),
        rdesc.alias("path"),
        rkids.alias("_kids"),
    )
    levels = []
    while True:
        depth = len(levels)
        levels.append(level)
        nxt = level.select(
            F.col("id").alias("parent_id"), "root_id", "path", F.explode("_kids").alias("_raw")
        )
        cid, cdesc, ckids = node(F.col("_raw"))
        level = nxt.select(
            cid.alias("id"),
            "parent_id",
            "root_id",
            F.lit(depth + 1).alias("depth"),
            F.concat_ws(" > ", F.col("path"), cdesc).alias("path"),
            ckids.alias("_kids"),
        )
        if level.isEmpty():
            break
    out = levels[0]
    for df in levels[1:]:
        out = out.unionByName(df)
    return out.select(
        "id",
        "parent_id",
        "root_id",
        F.col("depth").cast("int").alias("depth"),
        "path",
        (F.col("_kids").isNull() | (F.size("_kids") == 0)).alias("leaf"),
    )


def organ_hierarchy_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per parent organ and child unit, per administration type, from current organs."""
    cur = hist.current_rows(catalogs.catalog_result(spark, data_dir, "organos").history)
    child = T.StructType([T.StructField("id", T.LongType()), T.StructField("descripcion", T.StringType())])
    rec = cur.select(
        F.get_json_object("payload", "$.idAdmon").alias("idAdmon"),
        F.get_json_object("payload", "$.id").cast("long").alias("parent_id"),
        F.from_json(F.get_json_object("payload", "$.children"), T.ArrayType(child)).alias("_children"),
    )
    return rec.select("idAdmon", "parent_id", F.explode("_children").alias("_c")).select(
        "idAdmon", "parent_id", F.col("_c.id").alias("child_id"), F.col("_c.descripcion").alias("child_descripcion")
    )


EXPORTS = "number long, folder string"


def _exports(spark: SparkSession, parent: str) -> list:
    try:
        return spark.read.schema(EXPORTS).parquet(f"{parent}/_exports").orderBy("number").collect()
    except AnalysisException:
        return []


def newest_export(spark: SparkSession, parent: str) -> DataFrame:
    """The rows of the last complete export below ``parent``."""
    months = T.StructType([*HISTORY_SCHEMA.fields, T.StructField("reg_month", T.StringType())])
    return spark.read.schema(months).parquet(_exports(spark, parent)[-1]["folder"])


def export_current_partitioned(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write current grants as Parquet partitioned by registration month; report each partition.

    Each export is a new ``export_id=<id>`` folder below ``target``, holding exactly the
    partitions of this export. Once it is complete, ``target/_exports`` names it, and readers take
    the newest (``newest_export``), so a month that only an earlier export held is no longer
    read. Nothing already written is deleted.
    """
    parent = target or new_run_folder(spark, "current_grants_by_month")
    target = fresh_folder(parent, "export_id")
    cur = hist.current_rows(windows.grant_history(spark, data_dir))
    out = cur.withColumn("reg_month", F.date_format("_reg_date", "yyyy-MM"))
    out.write.partitionBy("reg_month").parquet(target)
    number = len(_exports(spark, parent)) + 1
    small_table(spark, [(number, target)], EXPORTS).write.mode("append").parquet(f"{parent}/_exports")
    written = newest_export(spark, parent).select(*out.columns)
    return written.groupBy(F.col("reg_month").cast("string").alias("reg_month")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct(K).alias("keys")
    )


def deleted_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grant or call key a windowed request closed as deleted, with the closing request."""
    runs = tables.extract_runs(spark, data_dir)
    parts = []
    for name, result in (
        (windows.GRANTS_SPEC.name, windows.grants_result(spark, data_dir)),
        (windows.CALL_LISTING_SPEC.name, windows.call_listing_result(spark, data_dir)),
        (windows.CALL_DETAILS_SPEC.name, windows.call_details_result(spark, data_dir)),
    ):
        closing = runs.where(F.col("endpoint") == name).select("extract_id", F.col("requested_at").alias("closed_at"))
        gone = hist.closed_without_successor(result.intervals).select(K, F.col("_valid_to").alias("closed_at"), F.col("_reg_date").alias("reg_date"))
        parts.append(
            gone.join(F.broadcast(closing), "closed_at", "left").select(
                F.lit(name).alias("table_name"), K, "closed_at", "extract_id", "reg_date"
            )
        )
    out = parts[0]
    for df in parts[1:]:
        out = out.unionByName(df)
    return out


def diff_stats_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applied grant request, the counters it reports against the history before it."""
    report = windows.grants_result(spark, data_dir).requests
    return report.where(F.col("status") == "success").select(
        "extract_id", "fetched", "inserted", "updated", "touched", "soft_deleted", "skipped"
    )


def expired_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window days a grant request returned empty although current records were registered then.

    For each applied request and each day of its window with no returned row, count the
    versions current just before the request (``_valid_from < T <= _valid_to``) registered that
    day. Versions are first counted per (day, interval), which keeps the join small.
    """
    result = windows.grants_result(spark, data_dir)
    applied = result.requests.where(F.col("status") == "success").select("extract_id", "requested_at")
    runs = endpoint_requests(tables.extract_runs(spark, data_dir), windows.GRANTS_SPEC.name)
    req_days = runs.join(applied.select("extract_id"), "extract_id").select(
        "extract_id", "requested_at", F.explode(F.sequence("_win_start", "_win_end")).alias("day")
    )
    batch = windows.endpoint_rows(
        tables.extract_runs(spark, data_dir), tables.grant_extracts(spark, data_dir), windows.GRANTS_SPEC.name
    )
    seen = batch.select("extract_id", parse_day("fechaAlta").alias("day")).where(F.col("day").isNotNull()).distinct()
    empty = req_days.join(seen, ["extract_id", "day"], "left_anti")
    spans = result.history.groupBy(F.col("_reg_date").alias("day"), "_valid_from", "_valid_to").agg(
        F.count(F.lit(1)).alias("n")
    )
    t = F.col("requested_at")
    alive = (F.col("_valid_from") < t) & (F.col("_valid_to").isNull() | (t <= F.col("_valid_to")))
    joined = empty.join(spans, "day").where(alive)
    return joined.groupBy("extract_id", "day").agg(F.sum("n").cast("long").alias("current_before")).where(
        F.col("current_before") > 0
    )


def changed_versions(before: DataFrame, after: DataFrame, touched_at: dt.datetime | None = None) -> DataFrame:
    """Versions (key and start) that only one of two histories has, or that differ in any column.

    That a current version was seen again at ``touched_at`` is no change.
    """
    version = [K, "_valid_from"]
    if touched_at is not None:
        again = F.col("_is_current") & (F.col("_new_sync") == F.lit(touched_at))
        syncs = after.select(*version, F.col("_synced_at").alias("_new_sync")).dropDuplicates(version)
        before = before.join(syncs, version, "left").withColumn("_synced_at", F.when(again, F.col("_new_sync")).otherwise(F.col("_synced_at")))
    marked = [h.select(*version, F.xxhash64(*HISTORY_COLUMNS).alias(name)) for h, name in ((before, "_old"), (after, "_new"))]
    return marked[0].join(marked[1], version, "full_outer").where(~F.col("_old").eqNullSafe(F.col("_new"))).select(*version)


def rerun_idempotence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each endpoint's last request again a day later; only sync times may change.

    The histories hold digests of the records, which show every change to them.
    """
    runs = tables.extract_runs(spark, data_dir)
    cases = [
        (windows.GRANTS_SPEC, windows.grants_result, lambda b: windows.stage_grants(b, spread=False), tables.grant_extracts),
        (
            windows.PARTY_GRANTS_SPEC,
            windows.party_grants_result,
            lambda b: windows.stage_grants(b, windows.PARTY_GRANTS_SPEC, spread=False),
            tables.grant_extracts,
        ),
        (windows.CALL_LISTING_SPEC, windows.call_listing_result, lambda b: windows.stage_call_listings(b, spread=False), tables.call_listings),
    ]
    out = []
    for spec, job, stage, reader in cases:
        done = job(spark, data_dir, digests=True)
        before = rewrite_history(spark, done.history, "rerun_idempotence_check")
        # The last request that was applied; a failed one only where none was.
        latest = done.attempts.orderBy(F.col("error").isNotNull(), F.col("requested_at").desc(), F.col("extract_id").desc()).first()
        if latest is None:
            continue
        last = endpoint_requests(runs, spec.name).where(F.col("extract_id") == latest["extract_id"])
        again = last.withColumn("requested_at", F.col("requested_at") + F.expr("INTERVAL 1 DAY"))
        batch = reader(spark, data_dir).where(F.col("extract_id") == latest["extract_id"])
        rerun = sync_entity(spec, again, digested(stage(batch)), history=before, checks=stage(batch))
        rerun_at = again.first()["requested_at"]
        changed_rows = changed_versions(before, rerun.history, rerun_at).count()
        counters = rerun.requests.select(
            F.lit(spec.name).alias("endpoint"),
            "extract_id",
            "inserted",
            "updated",
            "touched",
            "soft_deleted",
            F.lit(changed_rows).cast("long").alias("changed_rows"),
        )
        out.append(counters)
    res = out[0]
    for df in out[1:]:
        res = res.unionByName(df)
    return res

