"""Property tests against brute-force versions built in Python."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from probelens.operators import intervals as I
from probelens.operators import stats

START = dt.datetime(2024, 1, 8)


def _slots_rows(statuses, scn=1):
    return [(scn, START + dt.timedelta(minutes=15 * k), s) for k, s in enumerate(statuses)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.sampled_from([1, 2]), min_size=1, max_size=672))
def test_runs_and_pieces_cover_the_horizon(spark, statuses):
    # Long stretches make long runs likely: repeat each drawn status.
    statuses = [s for s in statuses for _ in range(max(1, 672 // (len(statuses) * 2)))][:672]
    df = spark.createDataFrame(_slots_rows(statuses), "scn_id long, slot timestamp_ntz, "
                                                      "status int")
    runs = sorted((r.x, r.x2, r.status) for r in I.status_runs(df).collect())
    pieces = sorted((r.x, r.x2, r.status) for r in I.split_long_runs(I.status_runs(df))
                    .collect())
    x0 = int((START - dt.datetime(1970, 1, 1)).total_seconds())
    end = x0 + 900 * len(statuses)
    for seq in (runs, pieces):
        assert seq[0][0] == x0 and seq[-1][1] == end
        assert all(a[1] == b[0] for a, b in zip(seq, seq[1:]))
        assert all(x < x2 for x, x2, _ in seq)
    # Brute force: seconds per status from the slots themselves.
    for status in (1, 2):
        want = 900 * statuses.count(status)
        assert sum(x2 - x for x, x2, s in pieces if s == status) == want
    assert all(a[2] != b[2] for a, b in zip(runs, runs[1:]))
    assert all(x2 - x < 172800 for x, x2, _ in pieces)
    for x, x2, s in runs:
        inside = [p for p in pieces if x <= p[0] < x2]
        if x2 - x >= 172800:
            assert all(p[1] - p[0] == 86400 for p in inside[1:])
            assert 0 < inside[0][1] - inside[0][0] <= 86400
        else:
            assert inside == [(x, x2, s)]


def _brute_median(values):
    return statistics.median(values) if values else None


def test_describe_is_exact_with_nulls_and_ties(spark):
    rng = random.Random(7)
    rows = []
    for g in range(6):
        n = [1, 2, 3, 10, 501, 3000][g]
        for _ in range(n):
            v = rng.choice([None, rng.random() * 100, float(rng.randint(0, 5))])
            rows.append((g, v))
    rows.append((99, None))
    rows.append((None, 1.0))
    df = spark.createDataFrame(rows, "g long, v double")
    got = {r.g: r for r in stats.describe(df, ["g"], "v").collect()}
    for g in range(6):
        values = [v for k, v in rows if k == g and v is not None]
        r = got[g]
        assert r.n == len(values) and r.rows == sum(1 for k, _ in rows if k == g)
        assert r.median == pytest.approx(_brute_median(values))
        assert r.min == min(values) and r.max == max(values)
        assert r.mean == pytest.approx(sum(values) / len(values))
    assert got[99].n == 0 and got[99].median is None and got[99].mean is None
    assert None not in got


@pytest.mark.parametrize("split", [4, 50])
def test_describe_narrowing_rounds_stay_exact(spark, monkeypatch, split):
    # Few buckets force many narrowing rounds.
    monkeypatch.setattr(stats, "SPLIT", split)
    rng = random.Random(split)
    rows = [(1, rng.expovariate(0.1)) for _ in range(3000)]
    rows += [(2, float(rng.randint(0, 9))) for _ in range(500)]
    rows += [(3, v) for v in (5.0, 1.0, 9.0, 1e9)]
    # Infinite values sort to the ends and must not stall the narrowing.
    rows += [(4, v) for v in [float("-inf")] * 7 + [float(k) for k in range(60)]
             + [float("inf")] * 9]
    # Neighbouring doubles, and a range wider than the largest double.
    rows += [(5, v) for v in (0.0, 5e-324, 5e-324, 1e-323)]
    rows += [(6, v) for v in (-1.7e308, -1.0, 3.0, 4.0, 1.7e308)]
    df = spark.createDataFrame(rows, "g long, v double").repartition(8)
    got = {r.g: r.median for r in stats.describe(df, ["g"], "v").collect()}
    for g in (1, 2, 3, 4, 5, 6):
        assert got[g] == statistics.median(v for k, v in rows if k == g)


def test_describe_hot_group_is_exact(spark):
    # One group holds most rows, with many ties around the middle.
    rng = random.Random(3)
    rows = [(1, float(rng.randint(0, 50))) for _ in range(20000)]
    rows += [(2, float(v)) for v in (1, 2, 3, 10)]
    df = spark.createDataFrame(rows, "g long, v double").repartition(8)
    got = {r.g: r.median for r in stats.describe(df, ["g"], "v").collect()}
    assert got[1] == statistics.median(v for g, v in rows if g == 1)
    assert got[2] == 2.5
