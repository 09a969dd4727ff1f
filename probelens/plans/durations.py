"""Duration jobs: each reads a folder of raw tables and returns its result.

Jobs that publish a table write it under the output folder (see
``probelens.session.output_dir``) and return the written table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelens import session
from probelens.operators import durations as D
from probelens.operators.duration_forecast import forecast_durations as expected_durations
from probelens.operators.forecast import holiday_dates
from probelens.operators.queue_factors import queue_speed_factors as speed_factors
from probelens.plans import inputs
from probelens.sources import sinks, tables


def execution_totals(spark: SparkSession, tables_dir: str,
                     output_dir: str | None = None) -> DataFrame:
    """One total per execution; written partitioned by planning date."""
    totals = D.execution_totals(inputs.steps(spark, tables_dir))
    out = totals.withColumn("planning_date", F.to_date("planning_time"))
    path = session.table_path(spark, "execution_totals", output_dir)
    return sinks.write_and_read(spark, out, path, ["planning_date"],
                                ["scn_id", "planning_time"]).select(*totals.columns)


def daily_duration_trend(spark: SparkSession, tables_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Daily execution-time statistics per scenario, empty days kept;
    written partitioned by month."""
    steps = inputs.steps(spark, tables_dir)
    trend = D.daily_trend(D.execution_totals(steps), inputs.scenario_names(spark, tables_dir))
    out = trend.withColumn("month", F.date_format("date", "yyyy-MM"))
    path = session.table_path(spark, "daily_duration_trend", output_dir)
    return sinks.write_and_read(spark, out, path, ["month"],
                                ["scn_id", "date"]).select(*trend.columns)


def scenario_duration_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period, executions and highest and lowest daily peak per scenario."""
    return D.duration_summary(inputs.steps(spark, tables_dir),
                              inputs.scenario_names(spark, tables_dir))


def step_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statistics of every step over all queues, empty days kept."""
    return D.step_daily_trend(inputs.steps(spark, tables_dir))


def daily_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest single step per scenario and planning date."""
    return D.daily_peaks(inputs.steps(spark, tables_dir))


def period_filtered_steps(spark: SparkSession, tables_dir: str, start: str = "2024-03-01",
                          end: str = "2024-03-31", whole_end_day: bool = True) -> DataFrame:
    """Steps of a period whose end date means its midnight unless whole."""
    steps = D.period_filter(inputs.steps(spark, tables_dir), start, end, whole_end_day)
    return steps.select("rsl_id", "scn_id", "planning_time", "step_name", "duration",
                        "in_default_period")


def execution_time_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Execution totals by hour, day, weekday and month of the planning time."""
    return D.execution_time_profiles(D.execution_totals(inputs.steps(spark, tables_dir)))


def execution_band_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Execution totals by stored part of day and business-hour flag."""
    return D.execution_band_profiles(inputs.steps(spark, tables_dir))


def step_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, median, min and max raw duration of every step."""
    return D.step_duration_stats(inputs.steps(spark, tables_dir))


def step_row_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of step rows by stored calendar columns."""
    return D.step_row_distribution(inputs.steps(spark, tables_dir))


def step_calendar_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw step durations by stored calendar columns, four statistics each."""
    return D.step_calendar_profiles(inputs.steps(spark, tables_dir))


def step_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct step names per scenario with row counts."""
    return D.step_catalog(inputs.steps(spark, tables_dir))


def queue_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queues that ran each step of each scenario, with labels and row counts."""
    return D.queue_catalog(inputs.steps(spark, tables_dir), inputs.queue_names(spark, tables_dir))


def queue_step_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean duration of every step on each queue, with queue labels."""
    return D.queue_step_means(inputs.steps(spark, tables_dir),
                              inputs.queue_names(spark, tables_dir))


def site_step_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean duration of every step at each site."""
    return D.site_step_means(inputs.steps(spark, tables_dir))


def queue_step_summary(spark: SparkSession, tables_dir: str,
                       labels: Sequence[str] = (), prefixes: Sequence[str] = ()) -> DataFrame:
    """Mean, min, max and median of each step on all queues or those chosen by label."""
    return D.queue_step_summary(inputs.steps(spark, tables_dir),
                                inputs.queue_names(spark, tables_dir), labels, prefixes)


def queue_daily_step_means(spark: SparkSession, tables_dir: str,
                           labels: Sequence[str] = (),
                           prefixes: Sequence[str] = ()) -> DataFrame:
    """Daily mean duration of each step on all queues or those chosen by label."""
    return D.queue_daily_step_means(inputs.steps(spark, tables_dir),
                                    inputs.queue_names(spark, tables_dir), labels, prefixes)


def slowest_queues(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten queues with the highest mean duration for each step."""
    return D.slowest_queues(inputs.steps(spark, tables_dir),
                            inputs.queue_names(spark, tables_dir), k)


def slowest_sites(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten sites with the highest mean duration for each step."""
    return D.slowest_sites(inputs.steps(spark, tables_dir), k)


def step_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps of each scenario ranked by mean duration."""
    return D.step_ranking(inputs.steps(spark, tables_dir))


def part_of_day_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts of day ranked by mean execution total per scenario."""
    return D.part_of_day_ranking(inputs.steps(spark, tables_dir))


def holiday_execution_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Execution totals on French and Tunisian holidays against other days."""
    totals = D.execution_totals(inputs.steps(spark, tables_dir))
    holidays = holiday_dates(tables.read_public_holidays(spark, tables_dir))
    return D.holiday_execution_profile(totals, holidays)


def step_slowdowns(spark: SparkSession, tables_dir: str,
                   before: tuple[str, str] = ("2024-09-01", "2024-09-30"),
                   after: tuple[str, str] = ("2024-10-01", "2024-10-31")) -> DataFrame:
    """Every step's median duration in two periods, such as before and after a release."""
    return D.step_slowdowns(inputs.steps(spark, tables_dir), before, after)


def forecast_durations(spark: SparkSession, tables_dir: str, start: str = "2024-12-01",
                       days: int = 7) -> DataFrame:
    """Expected execution time of every scenario for each hour of the next days, beside what happened."""
    totals = session.reuse(D.execution_totals(inputs.steps(spark, tables_dir))
                           .select("scn_id", "planning_time", "total_duration"))
    return expected_durations(totals, start, days)


def step_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a step was unusually slow or fast, measured against its own four weeks before."""
    return D.step_anomalies(inputs.steps(spark, tables_dir))


def queue_speed_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How slow each queue is in itself, whichever scenarios and steps it happens to run."""
    return speed_factors(inputs.steps(spark, tables_dir), inputs.queue_names(spark, tables_dir))
