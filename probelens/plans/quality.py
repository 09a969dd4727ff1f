"""Data-quality and approximate-statistics jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from probelens.operators import approx, audits
from probelens.operators.durations import execution_totals
from probelens.plans import inputs
from probelens.sources import tables


def invalid_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected and suspect raw rows per table, reason and load date."""
    steps = audits.step_invalid_rows(tables.read_step_results(spark, tables_dir))
    statuses = audits.status_invalid_rows(tables.read_status_results(spark, tables_dir))
    return steps.unionByName(statuses)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, late rows (over two hours) and the longest delay per scenario and date."""
    steps = audits.late_arrivals(inputs.steps(spark, tables_dir), "step_results")
    statuses = audits.late_arrivals(inputs.statuses(spark, tables_dir), "status_results")
    return steps.unionByName(statuses)


def calendar_column_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored calendar columns of steps checked against the planning time."""
    return audits.calendar_audit(inputs.steps(spark, tables_dir))


def strict_vs_lenient_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many raw planning texts each parsing rule accepts, per table."""
    steps = audits.parse_outcomes(tables.read_step_results(spark, tables_dir),
                                  "rsl_planningtime", "step_results")
    statuses = audits.parse_outcomes(tables.read_status_results(spark, tables_dir),
                                     "scs_planningtime", "status_results")
    return steps.unionByName(statuses)


def approx_step_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each step's durations."""
    return approx.step_quantiles(inputs.steps(spark, tables_dir))


def approx_distinct_executions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step rows, and approximate executions and queues, per scenario and month."""
    return approx.distinct_executions(inputs.steps(spark, tables_dir))


def approx_daily_median_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Executions and an approximate median execution total per scenario and day."""
    return approx.daily_median_trend(execution_totals(inputs.steps(spark, tables_dir)))
