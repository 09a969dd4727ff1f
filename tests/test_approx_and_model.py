"""Approximate statistics stay within their stated error against exact values,
and the status model trains, saves, reloads and forecasts by its laws."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from probelens.plans import forecast, quality
from probelens.plans import inputs
from probelens.operators.durations import execution_totals


def _rank_ok(values, got, q, n):
    """Some rank of ``got`` in the sorted values lies within 0.01 n + 1 of ceil(q n).

    Sums of the same doubles taken in another order may differ in the last bit,
    so values match within a relative 1e-12.
    """
    s = sorted(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(s) if math.isclose(v, got, rel_tol=1e-12)]
    return any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


def test_approx_step_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    got = quality.approx_step_quantiles(spark, folder).collect()
    steps = inputs.steps(spark, folder).where("step_name IS NOT NULL AND duration IS NOT NULL")
    exact = {}
    for r in steps.select("scn_id", "step_name", "duration").collect():
        exact.setdefault((r.scn_id, r.step_name), []).append(r.duration)
    assert len(got) == len(exact)
    for r in got:
        values = exact[(r.scn_id, r.step_name)]
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(values, v, q, len(values))


def test_approx_distinct_within_ten_percent(spark):
    folder = data_dir("sf0.01")
    got = {(r.scn_id, r.month_start): r
           for r in quality.approx_distinct_executions(spark, folder).collect()}
    steps = inputs.steps(spark, folder)
    exact = (steps.groupBy("scn_id", F.trunc(F.to_date("planning_time"), "month")
                           .alias("month_start"))
             .agg(F.count(F.lit(1)).alias("steps"),
                  F.count_distinct("planning_time").alias("executions"),
                  F.count_distinct("que_id").alias("queues")).collect())
    assert len(got) == len(exact)
    for e in exact:
        g = got[(e.scn_id, e.month_start)]
        assert g.steps == e.steps
        assert abs(g.executions - e.executions) <= round(0.1 * e.executions)
        assert abs(g.queues - e.queues) <= round(0.1 * e.queues)


def test_approx_daily_median_within_rank_error(spark):
    folder = data_dir("sf0.01")
    got = quality.approx_daily_median_trend(spark, folder).collect()
    totals = execution_totals(inputs.steps(spark, folder)) \
        .withColumn("date", F.to_date("planning_time")).collect()
    by_day = {}
    for t in totals:
        by_day.setdefault((t.scn_id, t.date), []).append(t.total_duration)
    assert len(got) == len(by_day)
    for r in got:
        values = by_day[(r.scn_id, r.date)]
        assert r.executions == len(values)
        assert _rank_ok(values, r.median_total, 0.5, len(values))


@pytest.fixture(scope="module")
def fitted(spark, scratch):
    out = os.path.join(scratch, "model-test")
    report = forecast.fit_status_model(spark, data_dir("sf0.01"), output_dir=out).first()
    return out, report


def test_model_beats_or_matches_majority(fitted):
    _, report = fitted
    assert report.train_rows > 0 and report.test_rows > 0
    assert report.accuracy >= report.majority_accuracy - 0.002


def test_forecast_status_laws(spark, fitted):
    out, _ = fitted
    folder = data_dir("sf0.01")
    rows = forecast.forecast_status(spark, folder, output_dir=out).collect()
    listed = {r.scn_id for r in spark.read.parquet(
        os.path.join(folder, "forecast_sites.parquet")).select("scn_id").collect()}
    by_scn = {}
    for r in rows:
        by_scn.setdefault(r.scn_id, []).append((r.x, r.x2, r.status))
    assert set(by_scn) == listed
    for seq in by_scn.values():
        seq.sort()
        assert seq[0][0] == 1735516800 and seq[-1][1] == 1736121600
        assert all(a[1] == b[0] for a, b in zip(seq, seq[1:]))
        assert all(x < x2 and x2 - x < 172800 and s in (1, 2) for x, x2, s in seq)


def test_backtest_laws(spark, fitted):
    out, _ = fitted
    rows = forecast.forecast_backtest(spark, data_dir("sf0.01"), output_dir=out).collect()
    assert rows
    for r in rows:
        assert 0 <= r.agreed <= r.runs and r.agreement == pytest.approx(r.agreed / r.runs)
