"""What is shuffled: rows or counts, whichever is smaller."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from probelens.operators import approx, audits, cleaning, durations, stats
from probelens.sources.tables import STATUS_RESULTS, STEP_RESULTS


def _plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _before_first_shuffle(df: DataFrame) -> str:
    return _plan(df).split("Exchange hashpartitioning")[-1]


@pytest.mark.parametrize("clean, schema", [(cleaning.clean_steps, STEP_RESULTS),
                                           (cleaning.clean_statuses, STATUS_RESULTS)])
def test_deliveries_are_dealt_out_before_they_are_grouped(spark, clean, schema):
    assert "Aggregate" not in _before_first_shuffle(clean(spark.createDataFrame([], schema)))


def test_sketches_are_made_after_the_shuffle(spark):
    steps = cleaning.clean_steps(spark.createDataFrame([], STEP_RESULTS))
    plan = _plan(approx.distinct_executions(steps))
    sketches, rest = plan.split("Exchange hashpartitioning", 1)
    assert "approx_count_distinct" in sketches and "approx_count_distinct" not in rest


def test_calendar_columns_are_counted_before_they_become_rows(spark):
    steps = cleaning.clean_steps(spark.createDataFrame([], STEP_RESULTS))
    counted = _plan(audits.calendar_audit(steps)).split("Aggregate", 1)[1]
    assert "Generate" not in counted


def test_profiles_shuffle_rows_before_they_are_multiplied(spark, monkeypatch):
    # One step has most rows; under the lower limit its medians are searched for by all tasks.
    steps = spark.range(4000).selectExpr(
        "1L AS scn_id", "IF(id < 3000, 'open', concat('step', id % 5)) AS step_name",
        "CAST(id * 7 % 1009 AS DOUBLE) AS duration",
        "CAST(id % 28 AS INT) AS day", "CAST(id % 24 AS INT) AS hour", "1 AS part_of_day",
        "CAST(id % 7 AS INT) AS day_of_week", "3 AS month", "id % 2 = 0 AS is_business_hour")
    whole = durations.step_calendar_profiles(steps)
    assert _plan(whole).index("Generate") < _plan(whole).index("Exchange")
    monkeypatch.setattr(stats, "ROWS_IN_ONE_TASK", 1000)
    searched = durations.step_calendar_profiles(steps)
    assert whole.where("step_name = 'open'").count() == 28 + 24 + 1 + 7 + 1 + 2
    assert whole.exceptAll(searched).isEmpty() and searched.exceptAll(whole).isEmpty()
