"""The duration forecast keeps its laws and learns the hours at which a scenario is slow."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest
from conftest import data_dir

from probelens.operators.duration_forecast import forecast_durations
from probelens.plans import durations

TOTALS = "scn_id long, planning_time timestamp_ntz, total_duration double"


def test_law_on_recorded_executions(spark):
    folder = data_dir("sf0.1")
    rows = durations.forecast_durations(spark, folder).collect()
    usual = {r.scn_id: r.mean for r in durations.execution_totals(spark, folder)
             .where("planning_time < timestamp_ntz'2024-12-01'")
             .groupBy("scn_id").agg({"total_duration": "mean"}).toDF("scn_id", "mean").collect()}
    assert len(rows) == 168 * len(usual)
    assert all(math.isfinite(r.predicted_total) and r.predicted_total >= 0 for r in rows)
    real = [r for r in rows if r.executions]
    assert len(real) >= 1000
    error = sum(abs(r.predicted_total - r.actual_mean) for r in real)
    assert error <= 1.02 * sum(abs(usual[r.scn_id] - r.actual_mean) for r in real)


def test_later_executions_do_not_inform_the_forecast(spark):
    begin = datetime(2024, 5, 1)
    # Twice as slow in business hours.
    past = [(scn, begin - timedelta(hours=h), scn * (20.0 if 8 <= (begin - timedelta(hours=h)).hour < 18 else 10.0))
            for h in range(1, 1500) for scn in (1, 2)]
    later = [(1, begin + timedelta(hours=1), 9000.0), (3, begin + timedelta(hours=1), 5.0)]

    def forecast(rows):
        found = forecast_durations(spark.createDataFrame(rows, TOTALS), "2024-05-01", days=1)
        return {(r.scn_id, r.hour_start.hour): r for r in found.collect()}
    with_later, without = forecast(past + later), forecast(past)
    assert len(without) == 48
    assert {k: r.predicted_total for k, r in with_later.items()} == pytest.approx(
        {k: r.predicted_total for k, r in without.items()})
    assert (with_later[1, 1].executions, with_later[1, 1].actual_mean) == (1, 9000.0)
    assert 1.5 < without[1, 12].predicted_total / without[1, 3].predicted_total < 2.1
    assert 1.8 < without[2, 3].predicted_total / without[1, 3].predicted_total < 2.2
    assert forecast(later) == {}
