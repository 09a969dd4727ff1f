"""Streaming jobs reach the batch result whatever the chunking, across
restarts and replayed batches. Deliveries here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid

import pytest

from probelens.operators import cleaning
from probelens.sources.tables import STATUS_RESULTS
from probelens.streaming import current_status, ingest

T0 = dt.datetime(2024, 5, 1)


def _status_rows(n_runs=400, seed=11):
    """Runs of two scenarios on two queues with streaks, re-sends, late and
    out-of-order arrivals, unknown codes and unparsable times."""
    rng = random.Random(seed)
    rows = []
    status = 1
    for k in range(n_runs):
        if rng.random() < 0.15:
            status = 3 - status
        planned = T0 + dt.timedelta(minutes=10 * k)
        code = status if rng.random() > 0.03 else rng.choice([0, None])
        text = planned.strftime("%Y-%m-%d %H:%M:%S") if rng.random() > 0.03 else "N/A"
        delay = dt.timedelta(seconds=rng.randint(30, 600))
        if rng.random() < 0.1:
            delay = dt.timedelta(hours=rng.randint(3, 120))
        loaded = planned + delay
        row = (k + 1, 1 + k % 2, 100 + (k // 2) % 2, 5, text, code, planned.month, planned.day,
               planned.hour, planned.weekday(), 0, True, loaded)
        rows.append(row)
        if rng.random() < 0.05:
            rows.append(row[:-1] + (loaded + dt.timedelta(days=rng.randint(0, 3), hours=1),))
    return rows


def _land_in_chunks(spark, rows, schema, landing, loaded_index, chunks, start, order=None):
    rows = sorted(rows, key=lambda r: r[loaded_index])
    size = -(-len(rows) // chunks)
    for c in order or range(chunks):
        part = rows[c * size:(c + 1) * size]
        spark.createDataFrame(part, schema).write.parquet(os.path.join(landing, f"c={c:03d}"))
        start().awaitTermination()


def _work(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def test_status_ingest_stream_equals_batch(spark, scratch):
    rows = _status_rows()
    work = _work(scratch, "status-ingest")
    landing, table = os.path.join(work, "landing"), os.path.join(work, "table")
    quarantine, ckpt = os.path.join(work, "quarantine"), os.path.join(work, "ckpt")
    _land_in_chunks(spark, rows, STATUS_RESULTS, landing, 12, 5, lambda: ingest.start_status_ingest(
        spark, landing + "/*", table, quarantine, ckpt))
    got = sorted(tuple(r) for r in spark.read.parquet(table)
                 .select(*cleaning.CLEAN_STATUS_COLUMNS).collect())
    want = sorted(tuple(r) for r in cleaning.clean_statuses(
        spark.createDataFrame(rows, STATUS_RESULTS)).collect())
    assert got == want
    bad = spark.read.parquet(quarantine)
    assert bad.count() == bad.select("scs_id").distinct().count() > 0


def test_replayed_ingest_batch_adds_nothing(spark, scratch):
    rows = _status_rows(120, seed=5)
    work = _work(scratch, "replay")
    table, quarantine = os.path.join(work, "table"), os.path.join(work, "quarantine")
    batch = spark.createDataFrame(rows, STATUS_RESULTS)
    writer = ingest._batch_writer(spark, cleaning.clean_statuses,
                                  cleaning.quarantined_statuses, "scs_id", table, quarantine)
    writer(batch, 0)
    first = spark.read.parquet(table).count()
    writer(batch, 0)
    assert spark.read.parquet(table).count() == first
    assert spark.read.parquet(table).select("scs_id").distinct().count() == first


def _brute_current(rows):
    runs = {}
    for r in rows:
        sid, scn, que, text, code, loaded = r[0], r[1], r[2], r[4], r[5], r[12]
        if code not in (1, 2):
            continue
        try:
            t = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        runs[sid] = (scn, que, t, code)
    out = {}
    for sid, (scn, que, t, code) in runs.items():
        out.setdefault((scn, que), []).append(((t, sid), code))
    result = {}
    for key, seq in out.items():
        seq.sort()
        status = seq[-1][1]
        streak = []
        for run, code in reversed(seq):
            if code != status:
                break
            streak.append(run)
        result[key] = (status, seq[-1][0][0], streak[-1][0], len(streak))
    return result


def test_current_status_exact_under_late_arrivals_and_restarts(spark, scratch):
    rows = _status_rows(600, seed=23)
    work = _work(scratch, "current")
    landing, history = os.path.join(work, "landing"), os.path.join(work, "history")
    state, ckpt = os.path.join(work, "state"), os.path.join(work, "ckpt")
    _land_in_chunks(spark, rows, STATUS_RESULTS, landing, 12, 6,
                    lambda: current_status.start_current_status(spark, landing + "/*", history,
                                                                state, ckpt))
    got = {(r.scn_id, r.que_id): (r.status, r.last_time, r.since_time, r.streak_runs)
           for r in current_status.read_current_status(spark, state).collect()}
    assert got == _brute_current(rows)


def test_replayed_current_status_batch_counts_once(spark, scratch):
    rows = _status_rows(200, seed=8)
    work = _work(scratch, "current-replay")
    history, state = os.path.join(work, "history"), os.path.join(work, "state")
    ordered = sorted(rows, key=lambda r: r[12])
    first, second = ordered[:120], ordered[120:]
    writer = current_status._batch_writer(spark, history, state)
    writer(spark.createDataFrame(first, STATUS_RESULTS), 0)
    batch = spark.createDataFrame(second, STATUS_RESULTS)
    writer(batch, 1)
    # The same batch again, as after a failure before its progress was saved.
    writer(batch, 1)
    got = {(r.scn_id, r.que_id): (r.status, r.last_time, r.since_time, r.streak_runs)
           for r in current_status.read_current_status(spark, state).collect()}
    assert got == _brute_current(rows)
