"""Redacting histories that are already stored, so that a new policy covers old versions too.

A policy removes fields and replaces others by keyed digests, which still tell people apart but
not who they are. Versions that differed only in what was redacted become one, exactly as if the
records had been redacted on arrival, so the next sync finds nothing changed.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.fingerprint import canonical_record, payload_json, row_hash
from tidemark.operators.scd2 import BROADCAST_ROW_LIMIT
from tidemark.plans import windows
from tidemark.plans.engine import EntitySpec
from tidemark.plans.store import HistoryStore
from tidemark.schema import HISTORY_COLUMNS
from tidemark.session import new_run_folder
from tidemark.sources import tables

K = "_natural_key"
H = "_row_hash"


@dataclass(frozen=True)
class RedactionPolicy:
    """Fields to ``remove``, fields to ``pseudonymize``, and the ``key`` of their digests."""

    remove: tuple[str, ...]
    pseudonymize: tuple[str, ...]
    key: bytes

    def check(self, spec: EntitySpec) -> None:
        """Refuse to touch the fields that versioning relies on."""
        clash = {*spec.key_fields, spec.reg_field} & {*self.remove, *self.pseudonymize}
        if clash:
            raise ValueError(f"key and registration fields cannot be redacted: {sorted(clash)}")


def keyed_digest(text: Column, key: bytes) -> Column:
    """HMAC-SHA-256 of the UTF-8 text as 64 lower-case hex digits; null stays null.

    Built from native hashes, so the key can be worked out from the query plan: keep plans and
    event logs of redaction jobs as closely as the key.
    """
    block = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in block)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("string").cast("binary")), 256))), 256)


def redact_records(records: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """``records`` (one column per field) under ``policy``; use it on new batches before staging them."""
    digests = {c: keyed_digest(F.col(c), policy.key) for c in policy.pseudonymize}
    return records.withColumns(digests).drop(*policy.remove)


def merge_equal_versions(history: DataFrame) -> DataFrame:
    """Join versions of a key that follow each other without a gap and have the same hash.

    Most keys have one version, whose record stays where it is. Keys are counted by digest; one that
    only shares a digest with another is looked at for nothing.
    """
    several = history.groupBy(F.xxhash64(K).alias("_digest")).agg(F.count("*").alias("_n")).where("_n > 1").select("_digest", F.lit(True).alias("_several"))
    if several.count() > BROADCAST_ROW_LIMIT:
        return _merged(history)
    marked = history.withColumn("_digest", F.xxhash64(K)).join(F.broadcast(several), "_digest", "left")
    return marked.where("_several is null").select(*HISTORY_COLUMNS).unionByName(_merged(marked.where("_several").select(*HISTORY_COLUMNS)))


def _merged(history: DataFrame) -> DataFrame:
    by_start = Window.partitionBy(K).orderBy("_valid_from")
    goes_on = (F.lag("_valid_to").over(by_start) == F.col("_valid_from")) & (F.lag(H).over(by_start) == F.col(H))
    upto = by_start.rowsBetween(Window.unboundedPreceding, 0)
    runs = history.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(upto))
    merged = runs.groupBy(K, "_run").agg(
        F.min_by(F.struct(H, "payload", "_reg_date", "_valid_from"), "_valid_from").alias("first"),
        F.max_by(F.struct("_valid_to", "_is_current", "_synced_at"), "_valid_from").alias("last"),
    )
    return merged.select(K, "first.*", "last.*").select(*HISTORY_COLUMNS)


def redact_history(history: DataFrame, spec: EntitySpec, fields: list[tuple[str, T.DataType]], policy: RedactionPolicy) -> DataFrame:
    """Every version of a typed history under ``policy``; ``fields`` are the record's names and types."""
    policy.check(spec)
    record = T.StructType([T.StructField(name, kind) for name, kind in fields])
    kept = [name for name, _ in fields if name not in policy.remove]
    versions = history.withColumn("_record", F.from_json("payload", record)).drop("payload", H)
    versions = redact_records(versions.select("*", "_record.*").drop("_record"), policy)
    texts = {H: row_hash(canonical_record(versions, kept)), "payload": payload_json(kept)}
    return merge_equal_versions(versions.withColumns(texts).select(*HISTORY_COLUMNS))


GRANT_POLICY = RedactionPolicy(remove=("importe", "ayudaEquivalente", "urlBR"), pseudonymize=("beneficiario",), key=b"registry-demo-key")


def redact_stored_history(spark: SparkSession, data_dir: str, policy: RedactionPolicy = GRANT_POLICY) -> DataFrame:
    """Store the grant history, then redact it in place: names become digests, amounts and links go.

    Returns the history as readers of the store see it afterwards, with ``beneficiario`` repeated
    as a column.
    """
    spec = windows.GRANTS_SPEC
    store = HistoryStore(spark, new_run_folder(spark, "redacted_grants"))
    store.replace(spec.name, windows.grant_history(spark, data_dir), "load")
    store.replace(spec.name, redact_history(store.read(spec.name), spec, tables.GRANT_RECORD_FIELDS, policy), "redact")
    return store.read(spec.name).withColumn("beneficiario", F.get_json_object("payload", "$.beneficiario"))
