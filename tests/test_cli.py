"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import os

from conftest import data_dir
from probelens.__main__ import jobs, main


def test_jobs_are_the_plan_functions():
    names = jobs()
    assert {"daily_duration_trend", "forecast_status", "outage_episodes"} <= set(names)
    assert "model_path" not in names and "load_or_fit_model" not in names


def test_main_writes_the_result(spark, scratch):
    out = os.path.join(scratch, "cli")
    main(["step_ranking", data_dir("sf0.001"), "--output", out])
    result = spark.read.parquet(os.path.join(out, "step_ranking_result"))
    assert result.columns == ["scn_id", "step_name", "rank", "mean_duration"]
    assert result.count() > 0
