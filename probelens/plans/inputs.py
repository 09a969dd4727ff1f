"""Cleaned inputs shared by the jobs.

By default each job cleans the raw deliveries in ``tables_dir`` itself. In a
scheduled pipeline the ingest jobs run first and write the cleaned tables;
setting ``probelens.cleaned.dir`` to their output folder makes every later job
read those tables instead. That skips the de-duplication shuffle in every job,
and filters on the planning date prune the date partitions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelens.operators import cleaning, dimensions
from probelens.operators.durations import filter_scenario, period_filter
from probelens.session import selection
from probelens.sources import sinks, tables

CLEANED_DIR_KEY = "probelens.cleaned.dir"
STEPS_TABLE = "step_results_clean"
STATUS_TABLE = "status_results_clean"


def _cleaned(spark: SparkSession, name: str, columns: list[str]) -> DataFrame | None:
    """The stored cleaned table, with its ``planning_date`` partition column so
    that date filters can prune folders."""
    folder = spark.conf.get(CLEANED_DIR_KEY, None)
    if not folder:
        return None
    return sinks.read_published(spark, os.path.join(folder, name)).select(
        *columns, "planning_date")


def of_scenario(df: DataFrame) -> DataFrame:
    """Rows of the selected scenario, or all (see ``probelens.session.selected``)."""
    scenario = selection().scenario
    return df if scenario is None else filter_scenario(df, scenario)


def _selected(df: DataFrame) -> DataFrame:
    """Rows of the selected scenario and period."""
    chosen = selection()
    if chosen.start or chosen.end:
        df = period_filter(df, chosen.start or "0001-01-01", chosen.end or "9999-12-31",
                           chosen.whole_end_day).drop("in_default_period")
    return of_scenario(df)


def steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned steps: one row per rsl_id whose planning time parses strictly."""
    stored = _cleaned(spark, STEPS_TABLE, cleaning.CLEAN_STEP_COLUMNS)
    if stored is not None:
        return _selected(stored)
    return _selected(cleaning.clean_steps(tables.read_step_results(spark, tables_dir)))


def statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned statuses: one row per scs_id whose planning time parses leniently."""
    stored = _cleaned(spark, STATUS_TABLE, cleaning.CLEAN_STATUS_COLUMNS)
    if stored is not None:
        return _selected(stored)
    return _selected(cleaning.clean_statuses(tables.read_status_results(spark, tables_dir)))


def status_data_mark(spark: SparkSession, tables_dir: str) -> str:
    """Changes when status rows arrive: their number and latest load time."""
    rows = _cleaned(spark, STATUS_TABLE, ["loaded_at"])
    if rows is None:
        rows = tables.read_status_results(spark, tables_dir).select(
            F.col("scs_loaded_at").alias("loaded_at"))
    return str(tuple(rows.agg(F.count(F.lit(1)), F.max("loaded_at")).first()))


def decided_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned statuses with status 1 or 2."""
    return cleaning.decided_statuses(statuses(spark, tables_dir))


def scenario_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.latest_scenario_names(tables.read_scenarios(spark, tables_dir))


def queue_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.latest_queue_names(tables.read_queues(spark, tables_dir))
