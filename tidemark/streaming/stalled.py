"""Alarms for runs that started but did not finish in time, from the run log read as a stream.

Every run keeps a small state: its first start and its first terminal event. A timer at the run's
deadline decides, so an alarm does not wait for further events. Time is moved by clock ticks of
their own, not by the events, so late and shuffled events count in full.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemark.session import fresh_folder, new_run_folder, small_table
from tidemark.sources import tables

TIME_LIMIT = dt.timedelta(hours=6)
ALARM = "table_name string, run_id long, run_type string, started_at timestamp, deadline timestamp"
# Microseconds since the epoch; ``reported`` also marks runs that ended in time.
STATE = "run_type string, started long, ended long, settled boolean"
NEVER = (1 << 63) - 1


def watch(events: DataFrame, ticks: DataFrame, limit: dt.timedelta = TIME_LIMIT) -> DataFrame:
    """Stream of alarms, one for each run without a terminal event up to its deadline.

    ``events`` is a stream of run-log events and ``ticks`` a stream of times (``tick``) that have
    passed. A run is judged once, when the clock passes its deadline; nothing that comes later
    reports it again. Repeated events count once.
    """
    span = limit // dt.timedelta(microseconds=1)

    def judge(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        run_type, started, ended, settled = state.get if state.exists else (None, NEVER, NEVER, False)
        for rows in frames:
            starts = rows[rows["event"] == "started"]
            if len(starts) and starts["at"].min() < started:
                first = starts.loc[starts["at"].idxmin()]
                run_type, started = first["run_type"], int(first["at"])
            ends = rows.loc[rows["event"].isin(["success", "failed"]), "at"]
            ended = min(ended, int(ends.min())) if len(ends) else ended
        deadline = started + span
        clock = state.getCurrentWatermarkMs() * 1000
        if not settled and started < NEVER and (state.hasTimedOut or clock > deadline):
            settled = True
            if ended > deadline:
                times = [pd.Timestamp(t, unit="us", tz="UTC") for t in (started, deadline)]
                yield pd.DataFrame([(*key, run_type, *times)], columns=["table_name", "run_id", "run_type", "started_at", "deadline"])
        state.update((run_type, started, ended, settled))
        if not settled and started < NEVER:
            # Timers have a resolution of one millisecond and must lie ahead of the clock.
            state.setTimeoutTimestamp(max(deadline // 1000, state.getCurrentWatermarkMs() + 1))

    none = F.lit(None)
    log = events.select("table_name", "run_id", "run_type", "event", F.unix_micros("occurred_at").alias("at"), none.cast("timestamp").alias("tick"))
    clock = ticks.select(F.lit("").alias("table_name"), F.lit(-1).cast("long").alias("run_id"), none.cast("string").alias("run_type"), F.lit("tick").alias("event"), F.lit(0).cast("long").alias("at"), "tick")
    runs = log.union(clock).withWatermark("tick", "0 seconds").groupBy("table_name", "run_id")
    return runs.applyInPandasWithState(judge, ALARM, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def stream_stalled_runs(spark: SparkSession, data_dir: str, folder: str | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Watch the run log until ``now`` and return all alarms raised so far.

    Without ``now``, time is taken to have passed every deadline. With the same ``folder``, a later
    run reads only new events and raises only new alarms.
    """
    folder = folder or new_run_folder(spark, "stream_stalled_runs")
    if now is None:
        last = tables.sync_events(spark, data_dir).agg(F.max("occurred_at")).first()[0] or dt.datetime.now()
        now = last + TIME_LIMIT + dt.timedelta(minutes=1)
    small_table(spark, [(now,)], "tick timestamp").write.parquet(fresh_folder(f"{folder}/clock", "tick_id"))
    ticks = spark.readStream.schema("tick timestamp").option("recursiveFileLookup", "true").parquet(f"{folder}/clock")
    query = (
        watch(tables.table_stream(spark, data_dir, "sync_events"), ticks)
        .writeStream.format("parquet")
        .option("path", f"{folder}/alarms")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(ALARM).parquet(f"{folder}/alarms")
