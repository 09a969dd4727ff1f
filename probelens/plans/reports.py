"""Reports over both fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probelens.operators import durations as D
from probelens.operators.period_report import period_report
from probelens.plans import inputs
from probelens.session import selected


def scenario_period_report(spark: SparkSession, tables_dir: str, scenario: int = 7,
                           start: str = "2024-03-01", end: str = "2024-05-31",
                           whole_end_day: bool = False) -> DataFrame:
    """How slow and how available one scenario was in a period, overall and by date, hour, weekday and month.

    The period ends at midnight of ``end`` unless the whole end day is asked for.
    """
    with selected(scenario, start, end, whole_end_day):
        return period_report(D.execution_totals(inputs.steps(spark, tables_dir)),
                             inputs.decided_statuses(spark, tables_dir))
