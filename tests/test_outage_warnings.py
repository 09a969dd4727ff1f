"""Outage warnings beat each scenario's usual share and never look ahead."""

from __future__ import annotations

import os
import uuid
from datetime import datetime

import pytest
from conftest import data_dir
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from probelens import session
from probelens.plans import inputs
from probelens.plans.outages import outage_warnings
from probelens.sources import sinks, tables

CHANGED = datetime(2024, 12, 10, 7)


def _without(spark, folder, cut):
    """The tables with other values in all rows loaded from ``cut`` on."""
    later = F.col("scs_loaded_at") >= F.lit(cut)
    statuses = tables.read_status_results(spark, data_dir("sf0.01")).withColumn(
        "scs_status", F.when(later, 3 - F.col("scs_status")).otherwise(F.col("scs_status")))
    steps = tables.read_step_results(spark, data_dir("sf0.01")).withColumn(
        "rsl_duration", F.when(F.col("rsl_loaded_at") >= F.lit(cut), 5000.0).otherwise(F.col("rsl_duration")))
    statuses.write.parquet(f"{folder}/status_results.parquet")
    steps.write.parquet(f"{folder}/step_results.parquet")
    tables.read_public_holidays(spark, data_dir("sf0.01")).write.parquet(f"{folder}/public_holidays.parquet")
    return folder


def test_warnings_are_sharper_than_usual_shares_and_do_not_look_ahead(spark, scratch):
    rows = outage_warnings(spark, data_dir("sf0.01")).collect()
    december = F.lit("2024-12-01").cast("timestamp_ntz")
    usual = {r.scn_id: r.share for r in inputs.decided_statuses(spark, data_dir("sf0.01"))
             .where(F.col("planning_time") < december).groupBy("scn_id")
             .agg((F.avg("status") - 1).alias("share")).collect()}
    assert len(rows) >= 1000 and all(0 <= r.probability <= 1 for r in rows)
    squares = [((r.probability - r.down_runs / r.runs) ** 2, (usual[r.scn_id] - r.down_runs / r.runs) ** 2)
               for r in rows]
    assert sum(s[0] for s in squares) <= 0.85 * sum(s[1] for s in squares)

    changed = outage_warnings(spark, _without(spark, os.path.join(scratch, uuid.uuid4().hex), CHANGED)).collect()

    def until_change(found):
        return {(r.scn_id, r.hour_start): r.probability for r in found if r.hour_start <= CHANGED}
    assert until_change(changed) == pytest.approx(until_change(rows), abs=1e-12)
    assert {r.probability for r in changed} != {r.probability for r in rows}


def test_the_published_model_can_be_loaded(spark):
    outage_warnings(spark, data_dir("sf0.001"))
    path = session.table_path(spark, "outage_warning_model")
    assert PipelineModel.load(sinks.current_version(spark, path)).stages
