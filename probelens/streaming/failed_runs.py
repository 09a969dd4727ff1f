"""Unavailable runs as they stream in, each with the steps of the same run.

Steps and statuses arrive on two feeds, either one first. One stream reads both. Every micro-batch files its
timely rows, then joins its new runs with all steps so far and its new steps with the earlier runs. So
each pair of a run and a step is counted in exactly one batch, the one that brought the later of the two, and
the result doesn't depend on how the feeds interleave.

Only the days that a batch holds are looked up. What a batch writes lies under its number and is overwritten
when the batch is replayed after a failure. Rows loaded later than the allowance after their planning
time never count. All copies of an id carry the same values.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from probelens.functions.times import parse_lenient, parse_strict
from probelens.sources.sinks import replace_partitions, stored_rows, values
from probelens.sources.tables import STATUS_RESULTS, STEP_RESULTS
from probelens.streaming.aggregates import not_counted, run_batches, stream_source

RUN = ["scn_id", "que_id", "sit_id", "planning_time"]
FILED = ("id long, scn_id long, que_id long, sit_id long, planning_time timestamp_ntz, step_name string, "
         "duration double, day date, batch_id long")
PARTIALS = ("scs_id long, steps long, total_duration double, "
            "slowest struct<duration: double, order: long, name: string>, batch_id long")


def _partials(runs: DataFrame, steps: DataFrame, batch_id: int) -> DataFrame:
    """What the pairs completed by this batch add to each run."""
    new = F.col("batch_id") == batch_id
    left = runs.select(F.col("id").alias("scs_id"), *RUN, "day", "batch_id")
    right = steps.select("id", *RUN, "day", "step_name", "duration", "batch_id")
    pairs = (left.where(new).drop("batch_id").join(right.drop("batch_id"), ["day", *RUN])
             .unionByName(left.where(~new).drop("batch_id")
                          .join(right.where(new).drop("batch_id"), ["day", *RUN])))
    # The complement falls as ids rise, so the smallest id wins a tie.
    step = F.struct("duration", F.bitwise_not("id").alias("order"), F.col("step_name").alias("name"))
    return pairs.groupBy("scs_id").agg(
        F.count(F.lit(1)).alias("steps"), F.sum("duration").alias("total_duration"),
        F.max(F.when(F.col("duration").isNotNull(), step)).alias("slowest"))


def _batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.withColumn("day", F.to_date("planning_time")).persist()
        try:
            days = values(batch, "day")
            filed = {}
            for feed in ("runs", "steps"):
                table = os.path.join(path, feed)
                new = not_counted(batch.where(F.col("feed") == feed).drop("feed"), table, "id", batch_id)
                replace_partitions(new.withColumn("batch_id", F.lit(batch_id)), table, "day", "batch_id")
                filed[feed] = stored_rows(spark, table, FILED).where(
                    F.col("day").isin(days) & (F.col("batch_id") <= batch_id))
            replace_partitions(_partials(filed["runs"], filed["steps"], batch_id)
                               .withColumn("batch_id", F.lit(batch_id)),
                               os.path.join(path, "partials"), "batch_id")
        finally:
            batch.unpersist()
    return write


def start_failed_runs(spark: SparkSession, statuses: str, steps: str, path: str, checkpoint: str,
                      allowance_seconds: int = 7200, available_now: bool = True,
                      max_files: int | None = None) -> StreamingQuery:
    """Follow the folders ``statuses`` and ``steps`` and keep the unavailable runs in ``path``."""
    def timely(loaded: str):
        return F.col(loaded) <= F.timestamp_add("SECOND", F.lit(allowance_seconds), F.col("planning_time"))
    duration = F.col("rsl_duration")
    runs = (stream_source(spark, statuses, STATUS_RESULTS, max_files).where(F.col("scs_status") == 2)
            .withColumn("planning_time", parse_lenient("scs_planningtime")).where(timely("scs_loaded_at"))
            .select(F.lit("runs").alias("feed"), F.col("scs_id").alias("id"), *RUN,
                    F.lit(None).cast("string").alias("step_name"), F.lit(None).cast("double").alias("duration")))
    parts = (stream_source(spark, steps, STEP_RESULTS, max_files)
             .withColumn("planning_time", parse_strict("rsl_planningtime")).where(timely("rsl_loaded_at"))
             .select(F.lit("steps").alias("feed"), F.col("rsl_id").alias("id"), *RUN,
                     F.col("rsl_stepname").alias("step_name"),
                     F.when(~F.isnan(duration), duration).alias("duration")))
    return run_batches(runs.unionByName(parts).where(F.col("id").isNotNull()), _batch_writer(path),
                       checkpoint, available_now)


def read_failed_runs(spark: SparkSession, path: str) -> DataFrame:
    """One row per unavailable run so far, with its steps and the slowest of them."""
    found = (stored_rows(spark, os.path.join(path, "partials"), PARTIALS).groupBy("scs_id")
             .agg(F.sum("steps").alias("steps"), F.sum("total_duration").alias("total_duration"),
                  F.max("slowest").alias("slowest")))
    runs = stored_rows(spark, os.path.join(path, "runs"), FILED).select(F.col("id").alias("scs_id"), *RUN)
    return (runs.join(found, "scs_id", "left")
            .select("scs_id", *RUN, F.coalesce("steps", F.lit(0)).alias("steps"),
                    F.coalesce("total_duration", F.lit(0.0)).alias("total_duration"),
                    F.col("slowest.name").alias("slowest_step"),
                    F.col("slowest.duration").alias("slowest_duration")))
