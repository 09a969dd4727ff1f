"""From statuses to a downtime report without any exported list."""

from __future__ import annotations

import os

from conftest import data_dir
from pyspark.sql import functions as F

from probelens.plans import forecast, inputs


def test_statuses_to_downtime_report(spark, scratch):
    folder = os.path.join(scratch, "tables")
    for name in ("status_results", "public_holidays"):
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet")).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    out = os.path.join(scratch, "output")
    made = forecast.forecast_status(spark, folder, output_dir=out, derived_lookups=True)
    report = forecast.forecast_downtime_report(spark, folder, out, forecast=made).collect()
    scenarios = inputs.decided_statuses(spark, folder).select("scn_id").distinct().collect()
    assert {r.scn_id for r in report} >= {r.scn_id for r in scenarios}
    assert {r.issued_at for r in report} == {None}

    by_day = forecast.downtime_by_weekday(spark, folder, made).groupBy("scn_id").agg(
        F.sum("minutes")).collect()
    down = {r.scn_id: r.down_minutes for r in report}
    assert all(abs(minutes - (down[scenario] or 0)) < 1e-6 for scenario, minutes in by_day)
