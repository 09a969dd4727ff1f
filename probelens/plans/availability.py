"""Availability and name jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelens import session
from probelens.operators import availability as A
from probelens.operators import dimensions
from probelens.plans import inputs
from probelens.sources import sinks, tables


def scenario_availability_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run counts by status, availability and period per scenario."""
    return A.availability_summary(inputs.statuses(spark, tables_dir),
                                  inputs.scenario_names(spark, tables_dir))


def status_breakdowns(spark: SparkSession, tables_dir: str,
                      labels: list[str] | None = None) -> DataFrame:
    """Runs per scenario, status and key for the eight status breakdowns."""
    return A.status_breakdowns(inputs.decided_statuses(spark, tables_dir),
                               inputs.queue_names(spark, tables_dir), labels)


def status_shares(spark: SparkSession, tables_dir: str,
                  labels: list[str] | None = None) -> DataFrame:
    """Each status as a percentage of its key's runs, with a one-decimal label."""
    return A.status_shares(status_breakdowns(spark, tables_dir, labels))


def monthly_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Availability per scenario and calendar month."""
    return A.monthly_availability(inputs.decided_statuses(spark, tables_dir))


def status_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily availability per scenario with days without runs kept."""
    return A.daily_availability(inputs.decided_statuses(spark, tables_dir))


def top_unavailable_queues(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten queue labels with the highest share of down runs per scenario."""
    return A.top_unavailable_queues(inputs.decided_statuses(spark, tables_dir),
                                    inputs.queue_names(spark, tables_dir), k)


def outage_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past outages per scenario, queue and site, with recovery time."""
    return A.outage_episodes(inputs.decided_statuses(spark, tables_dir))


def latest_queue_names(spark: SparkSession, tables_dir: str,
                       output_dir: str | None = None) -> DataFrame:
    """Current name per queue id; written as the queue name table."""
    names = inputs.queue_names(spark, tables_dir)
    return sinks.write_and_read(spark, names,
                                session.table_path(spark, "queue_names", output_dir))


def latest_scenario_names(spark: SparkSession, tables_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Current name per scenario id; written as the scenario name table."""
    names = inputs.scenario_names(spark, tables_dir)
    return sinks.write_and_read(spark, names,
                                session.table_path(spark, "scenario_names", output_dir))


def scenario_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scenarios present in either cleaned fact table, with display labels."""
    in_steps = inputs.steps(spark, tables_dir).select("scn_id").distinct() \
        .withColumn("in_steps", F.lit(True))
    in_statuses = inputs.statuses(spark, tables_dir).select("scn_id").distinct() \
        .withColumn("in_statuses", F.lit(True))
    both = in_steps.join(in_statuses, "scn_id", "full")
    labelled = dimensions.attach_label(both, inputs.scenario_names(spark, tables_dir),
                                       "scn_id", "scn_name", "scn_label")
    return labelled.select("scn_id", "scn_label",
                           F.coalesce("in_steps", F.lit(False)).alias("in_steps"),
                           F.coalesce("in_statuses", F.lit(False)).alias("in_statuses"))


def resolve_scenarios_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each label of the scenarios in the cleaned steps mapped to one id."""
    present = inputs.steps(spark, tables_dir).select("scn_id").distinct()
    labelled = dimensions.attach_label(present, inputs.scenario_names(spark, tables_dir),
                                       "scn_id", "scn_name", "scn_label")
    return dimensions.resolve_labels(labelled, "scn_id", "scn_label") \
        .select("scn_label", "scn_id", "matching_ids")


def unnamed_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scenario and queue ids used in the facts without a name row."""
    steps = inputs.steps(spark, tables_dir)
    statuses = inputs.statuses(spark, tables_dir)
    scenarios = dimensions.unnamed_ids(steps.select("scn_id"), statuses.select("scn_id"),
                                       tables.read_scenarios(spark, tables_dir), "scn_id",
                                       "scenario")
    queues = dimensions.unnamed_ids(steps.select("que_id"), statuses.select("que_id"),
                                    tables.read_queues(spark, tables_dir), "que_id", "queue")
    return scenarios.unionByName(queues)


def name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current names carried by more than one scenario or queue id."""
    scenarios = dimensions.shared_names(inputs.scenario_names(spark, tables_dir),
                                        "scn_id", "scn_name", "scenario")
    queues = dimensions.shared_names(inputs.queue_names(spark, tables_dir),
                                     "que_id", "que_name", "queue")
    return scenarios.unionByName(queues)
