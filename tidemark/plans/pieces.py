"""Loading the grant history from scratch in pieces of days, each small enough to handle.

Pieces are cut by measured row counts, so a busy day gets a piece of its own and quiet weeks share
one. The source is dealt out by piece once; every piece then reads only its own rows. A grant
whose copies lie in several pieces is put together anew with each of them, so where the cuts fall
never shows in the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.fingerprint import parse_day
from tidemark.operators.scd2 import fold, request_bounds
from tidemark.plans import windows
from tidemark.plans.engine import problem_code
from tidemark.plans.store import HistoryStore
from tidemark.session import new_run_folder, small_table
from tidemark.sources import tables
from tidemark.sources.requests import endpoint_requests, with_sequence

REPORT = "piece int, first_day date, last_day date, source_rows long, keys long, current_rows long"


def cut_days(counts: dict[dt.date, int], first: dt.date, last: dt.date, most_days: int, most_rows: float) -> list[tuple[int, dt.date, dt.date]]:
    """Consecutive day ranges from ``first`` to ``last`` within both limits; a single day may exceed ``most_rows``."""
    pieces: list[tuple[int, dt.date, dt.date]] = []
    start, day, rows = first, first, 0
    while day <= last:
        own = counts.get(day, 0)
        if day > start and ((day - start).days >= most_days or rows + own > most_rows):
            pieces.append((len(pieces) + 1, start, day - dt.timedelta(days=1)))
            start, rows = day, 0
        rows += own
        day += dt.timedelta(days=1)
    return [*pieces, (len(pieces) + 1, start, last)]


def with_piece(rows: DataFrame, pieces: list[tuple[int, dt.date, dt.date]]) -> DataFrame:
    """``rows`` with the piece of their ``_day``; those without a day in the range belong to the last."""
    days = [(number, start + dt.timedelta(days=n)) for number, start, end in pieces for n in range((end - start).days + 1)]
    table = small_table(rows.sparkSession, days, "piece int, _day date")
    return rows.join(F.broadcast(table), "_day", "left").withColumn("piece", F.coalesce("piece", F.lit(len(pieces))))


def load_in_pieces(
    store: HistoryStore, requests: DataFrame, landed: DataFrame, most_days: int = 7, most_share: float = 0.01
) -> list[tuple]:
    """Load the ``landed`` grants of ``requests`` into ``store``; returns one ``REPORT`` row per piece.

    A piece has at most ``most_days`` days and ``most_share`` of all rows. Each is stored before the
    next one is read; pieces that an earlier, stopped run has stored are skipped.
    """
    spec, spark = windows.GRANTS_SPEC, store.spark
    bounds = requests.agg(F.min("_win_start"), F.max("_win_end")).first()
    if bounds[0] is None:
        return []
    source = landed.join(F.broadcast(requests.select("extract_id")), "extract_id", "left_semi").withColumn("_day", parse_day(spec.reg_field))
    counts = {r["_day"]: r["n"] for r in source.groupBy("_day").agg(F.count("*").alias("n")).collect()}
    pieces = cut_days(counts, *bounds, most_days, most_share * sum(counts.values()))

    placed = with_piece(source, pieces)
    sizes = {r["piece"]: r for r in placed.groupBy("piece").agg(F.count("*").alias("rows"), F.countDistinct("id").alias("keys")).collect()}
    first_in = {r["piece"]: r["n"] for r in placed.groupBy("id").agg(F.min("piece").alias("piece")).groupBy("piece").agg(F.count("*").alias("n")).collect()}
    done = {row["commit"].split("-")[1] for row in store.commits(spec.name)}

    # A request with an unusable record fails as a whole, whichever piece the record lies in.
    checked = windows.stage_grants(source, spec, spread=False).withColumn("_problem", problem_code(spec))
    failed = [r["extract_id"] for r in checked.where("_problem is not null").select("extract_id").distinct().collect()]
    good = with_sequence(requests.where(~F.col("extract_id").isin(failed)))
    log = good.select("extract_id", "_seq", F.col("requested_at").alias("_run_ts"), F.lit(spec.deletion).alias("_delete"), "_win_start", "_win_end")
    log = small_table(spark, log.collect(), log.schema)
    limits = request_bounds(log)

    # Grants with rows in several pieces have the earlier ones in each of the later pieces, too.
    spread = placed.groupBy("id").agg(F.collect_set("piece").alias("_pieces")).where("size(_pieces) > 1")
    later = F.filter("_pieces", lambda piece: piece >= F.col("piece"))
    dealt = placed.join(spread, "id", "left").withColumn("_load", F.explode(F.coalesce(later, F.array("piece"))))
    path = new_run_folder(spark, "grant_pieces")
    dealt.select("_load", *landed.columns).repartition("_load").write.partitionBy("_load").parquet(path)

    report, current = [], 0
    for number, start, end in pieces:
        rows, keys = (sizes[number]["rows"], sizes[number]["keys"]) if number in sizes else (0, 0)
        current += first_in.get(number, 0)
        report.append((number, start, end, rows, keys, current))
        if f"piece{number}" in done or "loaded" in done:
            continue
        history = None
        if rows:
            events = windows.stage_grants(spark.read.schema(landed.schema).parquet(f"{path}/_load={number}"), spec)
            events = events.join(F.broadcast(log.select("extract_id", "_seq")), "extract_id")
            history = fold(events, log, pick=F.col("_pick"), bounds=limits).history
        store.put_keys(spec.name, history, f"piece{number}", current)
    if "loaded" not in done:
        store.replace(spec.name, store.read(spec.name), "loaded", [r["extract_id"] for r in log.collect()])
    return report


def load_history_in_pieces(spark: SparkSession, data_dir: str, folder: str | None = None, most_days: int = 7, most_share: float = 0.01) -> DataFrame:
    """Load the backfilled grant history piece by piece; report every piece, empty ones included.

    With the same ``folder``, a later run goes on with the first piece that is not yet stored.
    """
    runs = tables.extract_runs(spark, data_dir)
    requests = endpoint_requests(runs, windows.GRANTS_SPEC.name).where("_valid and run_type = 'backfill'")
    store = HistoryStore(spark, folder or new_run_folder(spark, "load_history_in_pieces"))
    return small_table(spark, load_in_pieces(store, requests, tables.grant_extracts(spark, data_dir), most_days, most_share), REPORT)
