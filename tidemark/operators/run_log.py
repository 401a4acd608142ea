"""The run log: states, markers, durations and daily counters from ``started``/``success``/``failed`` events.

A run's state is its latest event; at equal times a terminal event beats ``started`` and
``failed`` beats ``success``. ``started`` alone means the run never finished. Repeated event
rows change nothing, because every aggregate here is a max or min over the same values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import utc_day

TERMINAL = ("success", "failed")
COUNTERS = ["rows_fetched", "rows_inserted", "rows_soft_deleted", "rows_skipped"]


def event_rank(event: Column) -> Column:
    """Tie-break among events logged at the same instant: failed > success > started."""
    return F.when(event == "failed", 2).when(event == "success", 1).otherwise(0)


def run_state_aggregates(events: DataFrame) -> DataFrame:
    """Per ``(table_name, run_id)``: its latest event row, first start and run type.

    Only maxima and minima are used, so the same code serves a batch read and a streaming
    aggregation, and duplicated events do not change the result.
    """
    latest = F.struct(
        F.col("occurred_at"),
        event_rank(F.col("event")).alias("_rank"),
        F.col("event"),
        *[F.col(c) for c in COUNTERS],
        F.col("error"),
    )
    return events.groupBy("table_name", "run_id").agg(
        F.max(latest).alias("_latest"),
        F.min(F.when(F.col("event") == "started", F.col("occurred_at"))).alias("started_at"),
        F.max(F.when(F.col("event").isin(*TERMINAL), F.col("occurred_at"))).alias("_last_terminal_at"),
        F.max(F.col("event") == "success").alias("_has_success"),
        F.max_by("run_type", "occurred_at").alias("run_type"),
    )


def finish_run_status(states: DataFrame) -> DataFrame:
    """Final columns of the run status, with ``latest`` marking each table's newest run."""
    terminal = F.col("_latest.event").isin(*TERMINAL)
    per_table = Window.partitionBy("table_name").orderBy(
        F.col("started_at").desc_nulls_last(), F.col("run_id").desc()
    )
    out = states.select(
        "table_name",
        "run_id",
        "run_type",
        F.col("_latest.event").alias("status"),
        "started_at",
        F.when(terminal, F.col("_latest.occurred_at")).alias("finished_at"),
        *[F.when(terminal, F.col(f"_latest.{c}")).alias(c) for c in COUNTERS],
        F.when(terminal, F.col("_latest.error")).alias("error"),
    )
    return out.withColumn("latest", F.row_number().over(per_table) == 1)


def run_status(events: DataFrame) -> DataFrame:
    """One row per logged run: state, start, finish, counters, error, and the per-table latest flag."""
    return finish_run_status(run_state_aggregates(events))


def sync_watermark(events: DataFrame) -> DataFrame:
    """One row per table: time and id of its last successful run (ties to the larger run id)."""
    ok = events.where(F.col("event") == "success")
    return ok.groupBy("table_name").agg(
        F.max("occurred_at").alias("last_synced_at"),
        F.max_by("run_id", F.struct("occurred_at", "run_id")).alias("last_run_id"),
    )


def run_counters_daily(events: DataFrame) -> DataFrame:
    """Sums of logged counters of successful runs per table and UTC day."""
    ok = events.where(F.col("event") == "success").dropDuplicates()
    one_per_run = ok.groupBy("table_name", "run_id").agg(
        F.max_by(F.struct("occurred_at", *COUNTERS), "occurred_at").alias("_e")
    )
    return one_per_run.groupBy("table_name", utc_day("_e.occurred_at").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        *[F.coalesce(F.sum(f"_e.{c}"), F.lit(0)).cast("long").alias(c) for c in COUNTERS],
    )


def run_durations(events: DataFrame) -> DataFrame:
    """Seconds from each finished run's first start to its latest terminal event."""
    states = run_state_aggregates(events)
    status = finish_run_status(states).select("table_name", "run_id", "status")
    done = states.where(F.col("started_at").isNotNull() & F.col("_last_terminal_at").isNotNull())
    seconds = (F.unix_micros("_last_terminal_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return done.select("table_name", "run_id", seconds.alias("seconds")).join(status, ["table_name", "run_id"]).select(
        "table_name", "run_id", "status", "seconds"
    )


def pending_requests(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Valid requests whose run has no ``success``: ``failed``, ``unfinished`` or ``not_run``."""
    states = run_state_aggregates(events).select(
        F.col("run_id").alias("extract_id"),
        F.col("table_name").alias("endpoint"),
        "_has_success",
        F.col("_latest.event").alias("_last"),
    )
    valid = requests.where(
        (F.col("date_from").isNull() & F.col("date_to").isNull()) | (F.col("date_from") <= F.col("date_to"))
    )
    joined = valid.join(states, ["extract_id", "endpoint"], "left")
    status = (
        F.when(F.col("_last").isNull(), F.lit("not_run"))
        .when(F.col("_last") == "failed", F.lit("failed"))
        .otherwise(F.lit("unfinished"))
    )
    return joined.where(~F.coalesce(F.col("_has_success"), F.lit(False))).select(
        "extract_id", F.col("endpoint").alias("table_name"), "requested_at", status.alias("status")
    )
