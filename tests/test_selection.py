"""Jobs limited to one scenario, a period, or both."""

from __future__ import annotations

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from probelens.plans import availability, durations, inputs
from probelens.session import selected, table_path

SMALL = "sf0.001"


@pytest.mark.parametrize("read", [inputs.steps, inputs.statuses])
def test_scenario_and_period(spark, read):
    rows = read(spark, data_dir(SMALL))
    scenario = rows.groupBy("scn_id").count().orderBy(F.desc("count"), "scn_id").first()[0]
    start, end = "2024-03-01", "2024-04-01"
    one = rows.where(F.col("scn_id") == scenario)

    def month(df, last="2024-04-01 00:00:00"):
        return df.where(f"planning_time between timestamp_ntz'2024-03-01' and timestamp_ntz'{last}'")

    for chosen, expected in (
            ({"scenario": scenario}, one),
            ({"start": start, "end": end}, month(rows)),
            ({"scenario": scenario, "start": start, "end": end}, month(one)),
            ({"start": start, "end": end, "whole_end_day": True},
             month(rows, "2024-04-01 23:59:59.999999")),
            ({"end": end}, rows.where("planning_time <= timestamp_ntz'2024-04-01'"))):
        with selected(**chosen):
            found = read(spark, data_dir(SMALL))
        assert found.columns == rows.columns
        assert 0 < found.count() == expected.count() < rows.count()
        assert found.exceptAll(expected).isEmpty()


def test_jobs_follow_the_selection(spark):
    scenario = durations.step_ranking(spark, data_dir(SMALL)).agg(F.min("scn_id")).first()[0]
    with selected(scenario=scenario):
        ranking = durations.step_ranking(spark, data_dir(SMALL))
        months = availability.monthly_availability(spark, data_dir(SMALL))
        own = table_path(spark, "execution_totals")
    assert {r.scn_id for r in ranking.collect()} == {scenario}
    assert {r.scn_id for r in months.collect()} <= {scenario}
    assert own != table_path(spark, "execution_totals")
