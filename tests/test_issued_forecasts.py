"""Issued forecasts against recorded runs and against the library's own forecast."""

from __future__ import annotations

from datetime import datetime

import pytest
from conftest import data_dir
from probelens.operators.issued import issued_forecast_accuracy
from probelens.plans import forecast

SMALL = "sf0.001"
FORECASTS = ("fc_id long, scn_id long, sit_id long, issued_at timestamp_ntz, slot_start timestamp_ntz, "
             "predicted_class int, probability double")


def at(hour, minute, second=0):
    return datetime(2024, 5, 6, hour, minute, second)


def test_runs_meet_every_slot_that_holds_them(spark):
    first, second, empty = (datetime(2024, 5, day) for day in (3, 4, 5))
    slots = [
        # Off the quarter hour, and delivered twice.
        (1, 1, 1, first, at(10, 7), 1, 0.75), (1, 1, 1, first, at(10, 7), 1, 0.75),
        # Overlaps the slot before it.
        (2, 1, 1, first, at(10, 15), 0, float("nan")),
        (3, 1, 1, second, at(10, 15), 0, 0.5), (4, 1, 1, empty, at(9, 0), 1, 1.0),
        (5, 2, 1, first, at(10, 15), 1, 1.0)]
    runs = [(1, at(10, 7), 2), (1, at(10, 21, 59), 1), (1, at(10, 22), 2), (1, at(10, 30), 2)]
    found = issued_forecast_accuracy(spark.createDataFrame(slots, FORECASTS), spark.createDataFrame(
        runs, "scn_id long, planning_time timestamp_ntz, status int"))
    assert sorted(map(tuple, found.collect())) == [
        (1, first, 2, 4, 1, 1, 1, 0.5, (0.25 ** 2 + 0.75 ** 2) / 2),
        (1, second, 1, 2, 0, 0, 1, 0.5, 0.25),
        (1, empty, 1, 0, 0, 0, 0, None, None),
        (2, first, 1, 0, 0, 0, 0, None, None)]


def test_forecast_from_history(spark):
    folder = data_dir("sf0.01")
    report = forecast.forecast_from_history(spark, folder).collect()
    sites = forecast.latest_sites(spark, folder)
    constant = {r.scn_id: r.scs_status for r in forecast.constant_scenarios(spark, folder).collect()}
    assert sorted(r.scn_id for r in report) == sorted(r.scn_id for r in sites.collect())
    for row in report:
        assert row.route == ("constant" if row.scn_id in constant else "model")
        assert (row.outlook == "available") == (row.down_minutes == 0)
        assert (row.outlook == "unavailable") == (row.down_minutes == pytest.approx(10080))
        if row.scn_id in constant:
            assert (row.intervals, row.down_minutes) == (7, 10080 * constant[row.scn_id])
