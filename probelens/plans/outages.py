"""Outage jobs: several scenarios, or both fact tables, brought together."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelens import session
from probelens.operators import availability as A
from probelens.operators import outage_warnings as W
from probelens.operators import outages as O
from probelens.operators.forecast import holiday_dates
from probelens.plans import inputs
from probelens.session import reuse
from probelens.sources import sinks, tables


def _statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decided statuses, stored once: finding the episodes reads them several times."""
    return reuse(inputs.decided_statuses(spark, tables_dir).select(
        "scs_id", *A.EPISODE_KEY, "planning_time", "status"))


def site_outage_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most scenarios down at the same moment, per site and date: site or application failure?"""
    decided = _statuses(spark, tables_dir)
    return O.site_outage_peaks(A.outage_episodes(decided, materialize=False), decided)


def outage_step_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often unavailable and available runs reach each step, to find where a scenario breaks."""
    return O.outage_step_profile(inputs.steps(spark, tables_dir),
                                 inputs.decided_statuses(spark, tables_dir))


def joint_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of scenarios that tend to be down at the same time, which hints at a shared component."""
    return O.joint_outages(A.outage_episodes(_statuses(spark, tables_dir), materialize=False))


def recurring_outage_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours of the week in which a scenario is regularly down, such as nightly maintenance."""
    return O.recurring_outage_windows(inputs.decided_statuses(spark, tables_dir))


def outage_warnings(spark: SparkSession, tables_dir: str, start: str = "2024-12-01", end: str = "2025-01-01",
                    output_dir: str | None = None) -> DataFrame:
    """How likely a scenario's runs are to be unavailable, for every hour with runs from ``start`` to ``end``.

    The model learns from what was loaded before ``start`` and is published as ``outage_warning_model``.
    An hour is judged by what was loaded before it began. Without anything to learn from, the
    scenario's own share of unavailable runs is the answer.
    """
    history = W.hourly_history(inputs.decided_statuses(spark, tables_dir), inputs.steps(spark, tables_dir), start)
    hours = reuse(W.with_features(history, holiday_dates(tables.read_public_holidays(spark, tables_dir))))
    begin, t = F.lit(start).cast("timestamp_ntz"), F.col("hour_start")
    past = hours.where(t < begin)
    asked = hours.where((t >= begin) & (t < F.lit(end).cast("timestamp_ntz")))
    if past.isEmpty():
        scored = asked.withColumn("probability", F.col("down_ever"))
    else:
        path = session.table_path(spark, "outage_warning_model", output_dir)
        version = sinks.new_version(path)
        W.fit_warning_model(past).save(version)
        sinks.announce(spark, path, version)
        scored = PipelineModel.load(version).transform(asked)
    return scored.select("scn_id", "hour_start", "runs", "down_runs", "probability")
