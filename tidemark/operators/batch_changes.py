"""Apply one new batch per table to the current rows, writing down only what changes.

A history is kept as a list of changes: a version is opened (with its record), seen again (only
its sync time) or closed (only its end). All rows about one version share its key, start and
hash, and the version is what their greatest values add up to. So changes can be stored in any
order and more than once, a night on which nothing changed writes no record again, and current
rows take part in the diff without their payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.scd2 import DELETE_FULL, DELETE_WINDOW

K = "_natural_key"
H = "_row_hash"

VERSION = ["table_name", K, "_valid_from", H]
RULES = "table_name string, _run_ts timestamp, _delete string, _win_start date, _win_end date"


def comparable_pick(staged: DataFrame) -> Column:
    """The ``_pick`` of staged rows as a list of numbers, so that tables with other picks can be stacked."""
    kind = staged.schema["_pick"].dataType
    if not isinstance(kind, T.StructType):
        return F.lit(None).cast("array<bigint>")
    parts = [F.col("_pick")[f.name] for f in kind.fields]
    return F.array(*[(F.unix_micros(p) if isinstance(f.dataType, T.TimestampType) else p).cast("bigint") for p, f in zip(parts, kind.fields)])


def merged_versions(changes: DataFrame, *values: str) -> DataFrame:
    """The versions that ``changes`` add up to, with the asked ``values``."""
    return changes.where("_valid_from is not null").groupBy(*VERSION).agg(*[F.max(v).alias(v) for v in values])


def key_digests(staged: DataFrame) -> DataFrame:
    """One number (``_digest``) for each key of a batch, far smaller than the key itself."""
    return staged.where("_ok").select(F.xxhash64("table_name", K).alias("_digest")).distinct()


def changeable(stored: DataFrame, digests: DataFrame, rules: DataFrame) -> DataFrame:
    """The ``stored`` rows about versions that a batch can change, found without a shuffle.

    These are the versions of its keys (``key_digests``) and those that its request may close. All
    rows about a version have its key and day, so they stay or go together; rows without a day
    are kept where days decide. A key that only shares a digest with the batch changes nothing.
    """
    closes = (F.col("_delete") == DELETE_FULL) | (
        (F.col("_delete") == DELETE_WINDOW) & (F.col("_reg_date").isNull() | F.col("_reg_date").between(F.col("_win_start"), F.col("_win_end")))
    )
    named = stored.join(F.broadcast(rules), "table_name").withColumn("_digest", F.xxhash64("table_name", K))
    marked = named.join(F.broadcast(digests.withColumn("_in_batch", F.lit(True))), "_digest", "left")
    return marked.where(F.col("_in_batch").isNotNull() | closes).select(*stored.columns)


def batch_changes(current: DataFrame, staged: DataFrame, rules: DataFrame) -> DataFrame:
    """Changes from applying ``staged`` (at most one request per table) to ``current``.

    ``current`` has the columns of a version and ``_reg_date``; ``rules`` one row per table
    (``RULES``). Every staged key gives a row of ``kind`` inserted, updated, touched or rejected with
    its number of ``copies`` and its ``problem`` (what is wrong with it, if anything). Rows that
    the request closes are deleted; an updated key also closes its old version (replaced).
    """
    # Rejected bodies have no key of their own; equal ones are counted together.
    reject_key = F.concat(F.lit("!"), F.coalesce("_reject_context", F.lit("")), F.lit("!"), F.coalesce("_reject_content", F.lit("")))
    row = F.struct(F.col(H).alias("hash"), F.col("payload"), F.col("_reg_date").alias("day"), "_reject_context", "_reject_content")
    # Dealt out first, records are sorted once; few keys come twice in a batch.
    dealt = staged.withColumn(K, F.when(F.col("_ok"), F.col(K)).otherwise(reject_key)).repartition("table_name", K)
    batch = dealt.groupBy("table_name", K).agg(
        F.count("*").alias("copies"), F.min("_problem").alias("problem"), F.max_by(row, F.struct("_pick", H)).alias("new")
    )
    both = current.join(batch, ["table_name", K], "full_outer").join(F.broadcast(rules), "table_name")
    covered = (F.col("_delete") == DELETE_FULL) | ((F.col("_delete") == DELETE_WINDOW) & F.col("_reg_date").between(F.col("_win_start"), F.col("_win_end")))
    kind = (
        F.when(F.col("copies").isNotNull() & F.col("new.hash").isNull(), "rejected")
        .when(F.col("_valid_from").isNull(), "inserted")
        .when(F.col("new.hash") == F.col(H), "touched")
        .when(F.col("copies").isNotNull(), "updated")
        .when(covered, "deleted")
    )
    # True: a row that opens a version (or keeps a rejected body); false: one about the stored version.
    opens = F.when(F.col("kind") == "updated", F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.col("kind").isin("inserted", "rejected")))
    rows = both.withColumn("kind", kind).where("kind is not null").select("*", F.explode(opens).alias("opens"))
    new, seen = F.col("opens"), F.col("opens") | (F.col("kind") == "touched")
    rejected = F.col("kind") == "rejected"
    return rows.select(
        "table_name",
        F.when(rejected, F.col("new._reject_context")).otherwise(F.col(K)).alias(K),
        F.when(new & ~rejected, F.col("_run_ts")).otherwise(F.col("_valid_from")).alias("_valid_from"),
        F.when(new, F.col("new.hash")).otherwise(F.col(H)).alias(H),
        F.when(seen, F.col("_run_ts")).alias("_synced_at"),
        F.when(~seen, F.col("_run_ts")).alias("_valid_to"),
        F.when(new, F.col("new.day")).otherwise(F.col("_reg_date")).alias("_reg_date"),
        F.when(rejected, F.col("new._reject_content")).when(new, F.col("new.payload")).alias("payload"),
        F.when((F.col("kind") == "updated") & ~new, "replaced").otherwise(F.col("kind")).alias("kind"),
        F.when(new | (F.col("kind") == "touched"), F.col("copies")).otherwise(0).alias("copies"),
        "problem",
    )
