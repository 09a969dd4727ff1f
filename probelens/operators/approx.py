"""Approximate statistics for long histories.

Each aggregate keeps a bounded sketch per group and merges partial sketches
across tasks, so cost does not depend on how large one group grows:
``percentile_approx`` (rank error at most n / accuracy, returning a value of
the group) and ``approx_count_distinct`` (HyperLogLog++, relative standard
deviation ``rsd``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10000
DISTINCT_RSD = 0.02


def step_quantiles(steps: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90 and p99 of durations per scenario and step."""
    q = F.percentile_approx("duration", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    return (steps.where(F.col("step_name").isNotNull() & F.col("duration").isNotNull())
            .groupBy("scn_id", "step_name")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("scn_id", "step_name", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def distinct_executions(steps: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Steps, approximate executions and approximate queues per scenario and month.

    Each task gets whole months of scenarios. Otherwise all tasks would hold sketches of all of them.
    """
    month = F.trunc(F.to_date("planning_time"), "month")
    return (steps.select("scn_id", month.alias("month_start"), "planning_time", "que_id")
            .repartition("scn_id", "month_start").groupBy("scn_id", "month_start")
            .agg(F.count(F.lit(1)).alias("steps"),
                 F.approx_count_distinct("planning_time", rsd).alias("executions"),
                 F.approx_count_distinct("que_id", rsd).alias("queues")))


def daily_median_trend(totals: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Executions and approximate median execution total per scenario and day."""
    return (totals.groupBy("scn_id", F.to_date("planning_time").alias("date"))
            .agg(F.count(F.lit(1)).alias("executions"),
                 F.percentile_approx("total_duration", 0.5, accuracy).alias("median_total")))
