"""The set-based fold against a brute-force, one-request-at-a-time model of SCD2 versioning."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.scd2 import fold, requests_frame

UTC = dt.timezone.utc
BASE = dt.datetime(2025, 1, 1, tzinfo=UTC)
DAYS = [dt.date(2024, 1, d) for d in range(1, 6)]


def model(requests, batches, held=()):
    """Apply requests in order with plain Python; return the history as sorted tuples.

    ``held`` has pairs (sequence number, key) that a request says nothing about.
    """
    versions = []  # dicts: key, hash, payload, reg, from, to, synced
    current = {}
    for seq, ts, mode, lo, hi in requests:
        rows = batches.get(seq, [])
        winners = {}
        for key, h, payload, reg, pick in rows:
            best = winners.get(key)
            if best is None or (pick, h) > (best[3], best[0]):
                winners[key] = (h, payload, reg, pick)
        for key, v in list(current.items()):
            if key in winners or (seq, key) in held:
                continue
            covered = mode == "full" or (mode == "window" and v["reg"] is not None and lo <= v["reg"] <= hi)
            if covered:
                v["to"] = ts
                del current[key]
        for key, (h, payload, reg, _) in winners.items():
            v = current.get(key)
            if v is not None and v["hash"] == h:
                v["synced"] = ts
                continue
            if v is not None:
                v["to"] = ts
            new = {"key": key, "hash": h, "payload": payload, "reg": reg, "from": ts, "to": None, "synced": ts}
            versions.append(new)
            current[key] = new
    return sorted(
        (v["key"], v["hash"], v["from"], v["to"], v["to"] is None, v["synced"], v["reg"], v["payload"]) for v in versions
    )


def random_case(seed: int, modes=("full", "window", "none")):
    rnd = random.Random(seed)
    n_req = rnd.randint(1, 6)
    requests, batches = [], {}
    # The registration day is part of the hashed record, so one (key, hash) has one day.
    day_of = {}
    for seq in range(1, n_req + 1):
        mode = rnd.choice(list(modes))
        lo = rnd.choice(DAYS)
        hi = lo + dt.timedelta(days=rnd.randint(0, 3))
        ts = BASE + dt.timedelta(days=seq)
        requests.append((seq, ts, mode, lo if mode == "window" else None, hi if mode == "window" else None))
        rows = []
        for key in rnd.sample(["[1]", "[2]", "[3]", "[4]", "[5]"], rnd.randint(0, 5)):
            copies = rnd.randint(1, 3)
            for _ in range(copies):
                h = rnd.choice(["a" * 64, "b" * 64, "c" * 64])
                reg = day_of.setdefault((key, h), rnd.choice(DAYS + [None]))
                rows.append((key, h, f'{{"v":"{h[0]}"}}', reg, rnd.randint(0, 2)))
        batches[seq] = rows
    return requests, batches


def run_fold(spark, requests, batches, history=None, held=None):
    rows = [(k, h, p, r, seq, pick) for seq, batch in batches.items() for (k, h, p, r, pick) in batch]
    events = spark.createDataFrame(
        rows, "_natural_key string, _row_hash string, payload string, _reg_date date, _seq long, _pick int"
    )
    req = requests_frame(spark, requests)
    held = spark.createDataFrame(held, "_seq long, _natural_key string") if held else None
    return fold(events, req, history=history, pick=F.col("_pick"), held=held)


def collected(history):
    out = []
    for r in history.select(
        "_natural_key",
        "_row_hash",
        F.unix_micros("_valid_from").alias("f"),
        F.unix_micros("_valid_to").alias("t"),
        "_is_current",
        F.unix_micros("_synced_at").alias("s"),
        "_reg_date",
        "payload",
    ).collect():
        out.append(tuple(r))
    return sorted(out, key=repr)


def as_micros(rows):
    def us(x):
        return None if x is None else int(x.timestamp() * 1_000_000)

    return sorted(((k, h, us(f), us(t), c, us(s), reg, p) for k, h, f, t, c, s, reg, p in rows), key=repr)


@pytest.mark.parametrize("seed", range(8))
def test_fold_matches_sequential_model(spark, seed):
    requests, batches = random_case(seed)
    result = run_fold(spark, requests, batches)
    assert collected(result.history) == as_micros(model(requests, batches))


@pytest.mark.parametrize("seed", range(30, 42))
def test_held_keys_are_neither_closed_nor_touched(spark, seed):
    requests, batches = random_case(seed)
    rnd = random.Random(seed)
    held = [(r[0], key) for r in requests for key in ("[1]", "[2]", "[3]", "[9]") if rnd.random() < 0.5]
    result = run_fold(spark, requests, batches, held=held)
    assert collected(result.history) == as_micros(model(requests, batches, held))
    # The second half against the stored first half gives the same.
    cut = len(requests) // 2
    first = run_fold(spark, requests[:cut], {s: b for s, b in batches.items() if s <= cut}, held=[h for h in held if h[0] <= cut])
    stored = spark.createDataFrame(first.history.collect(), first.history.schema)
    second = run_fold(spark, requests[cut:], {s: b for s, b in batches.items() if s > cut}, stored, [h for h in held if h[0] > cut])
    assert collected(second.history) == as_micros(model(requests, batches, held))


@pytest.mark.parametrize("seed,modes", [(11, None), (12, None), (13, None), (21, ("window", "none")), (22, ("window",))])
def test_fold_continues_an_existing_history(spark, seed, modes):
    """The second half runs against the stored first half; windowed-only halves take the path
    where untouched current rows bypass the shuffle."""
    requests, batches = random_case(seed, modes) if modes else random_case(seed)
    if len(requests) < 2:
        requests.append((len(requests) + 1, BASE + dt.timedelta(days=30), "full", None, None))
    cut = len(requests) // 2
    first = run_fold(spark, requests[:cut], {s: b for s, b in batches.items() if s <= cut})
    # Lineage cut between the two halves, as a daily job reading its stored history would have.
    stored = spark.createDataFrame(first.history.collect(), first.history.schema)
    second = run_fold(spark, requests[cut:], {s: b for s, b in batches.items() if s > cut}, history=stored)
    assert collected(second.history) == as_micros(model(requests, batches))


def test_transitions_and_counters(spark):
    """One key per transition: insert, touch, update, windowed delete, aged out, no deletion."""
    t1, t2 = BASE + dt.timedelta(days=1), BASE + dt.timedelta(days=2)
    d_in, d_out = dt.date(2024, 1, 2), dt.date(2024, 1, 9)
    requests = [(1, t1, "window", dt.date(2024, 1, 1), dt.date(2024, 1, 10)), (2, t2, "window", dt.date(2024, 1, 1), dt.date(2024, 1, 3))]
    a, b = "a" * 64, "b" * 64
    batches = {
        1: [("[1]", a, "{}", d_in, 0), ("[2]", a, "{}", d_in, 0), ("[3]", a, "{}", d_in, 0), ("[4]", a, "{}", d_out, 0)],
        2: [("[1]", a, "{}", d_in, 0), ("[2]", b, "{}", d_in, 0), ("[5]", a, "{}", d_in, 0)],
    }
    result = run_fold(spark, requests, batches)
    counters = {r["_seq"]: r.asDict() for r in result.counters().collect()}
    assert counters[1] == {"_seq": 1, "inserted": 4, "updated": 0, "touched": 0, "soft_deleted": 0}
    # [1] touched, [2] updated, [5] inserted, [3] deleted (day inside), [4] aged out (day outside).
    assert counters[2] == {"_seq": 2, "inserted": 1, "updated": 1, "touched": 1, "soft_deleted": 1}
    assert collected(result.history) == as_micros(model(requests, batches))


def test_empty_snapshot_closes_everything(spark):
    t1, t2 = BASE + dt.timedelta(days=1), BASE + dt.timedelta(days=2)
    requests = [(1, t1, "full", None, None), (2, t2, "full", None, None)]
    batches = {1: [("[1]", "a" * 64, "{}", None, 0), ("[2]", "a" * 64, "{}", None, 0)], 2: []}
    result = run_fold(spark, requests, batches)
    assert result.history.where("_is_current").count() == 0
    assert {r["_seq"]: r["soft_deleted"] for r in result.counters().collect()}[2] == 2


def test_deleted_key_that_returns_is_inserted_again(spark):
    ts = [BASE + dt.timedelta(days=i) for i in range(1, 4)]
    requests = [(i + 1, ts[i], "full", None, None) for i in range(3)]
    a = "a" * 64
    batches = {1: [("[1]", a, "{}", None, 0)], 2: [], 3: [("[1]", a, "{}", None, 0)]}
    result = run_fold(spark, requests, batches)
    rows = collected(result.history)
    assert len(rows) == 2 and rows == as_micros(model(requests, batches))
    assert {r["_seq"]: r["inserted"] for r in result.counters().collect()}[3] == 1
