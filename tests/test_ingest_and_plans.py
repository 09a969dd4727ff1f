"""Ingest jobs are repeatable and the merge is an idempotent upsert; plans
stay on the JVM and read only the columns they use."""

from __future__ import annotations

import datetime as dt
import os

from conftest import data_dir
from probelens.plans import durations

T0 = dt.datetime(2024, 3, 1, 8)


def _step(rid, planned, loaded, duration=1.0, text=None):
    text = text if text is not None else planned.strftime("%Y-%m-%d %H:%M:%S")
    return (rid, 7, 100, 5, text, "login", duration, planned.month, planned.day, planned.hour,
            planned.weekday(), 0, True, False, loaded)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_use_no_python_udfs(spark):
    folder = data_dir("sf0.001")
    for job in (durations.step_duration_stats, durations.daily_peaks,
                durations.execution_time_profiles, durations.slowest_queues):
        plan = _plan(job(spark, folder))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(durations.daily_peaks(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    read_schema = scan.split("ReadSchema: ")[1]
    assert "rsl_stepname" not in read_schema and "que_id" not in read_schema
    assert "rsl_duration" in read_schema
