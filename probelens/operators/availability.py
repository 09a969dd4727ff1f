"""Availability analytics over cleaned statuses, for all scenarios at once.

A status row is one run: 1 available, 2 not available, null for any other
code. Breakdowns count runs per key and status; shares divide by the key's
runs over both statuses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelens.functions.calendar import month_name, weekday_name
from probelens.functions.labels import flag_text, percent_label, status_label
from probelens.operators.dimensions import attach_label
from probelens.session import reuse


def availability_summary(statuses: DataFrame, scenario_names: DataFrame) -> DataFrame:
    """Run counts by status, availability percentage and period per scenario."""
    s = F.col("status")
    agg = statuses.groupBy("scn_id").agg(
        F.count_if(s == 1).alias("available"), F.count_if(s == 2).alias("not_available"),
        F.count_if(s.isNull()).alias("unknown"),
        F.min("planning_time").alias("first_time"), F.max("planning_time").alias("last_time"))
    decided = F.col("available") + F.col("not_available")
    pct = F.when(decided > 0, F.col("available") * 100.0 / decided)
    labelled = attach_label(agg, scenario_names, "scn_id", "scn_name", "scn_label")
    return labelled.select("scn_id", F.col("scn_label").alias("scn_name"), "available",
                           "not_available", "unknown", pct.alias("availability_pct"),
                           "first_time", "last_time")


def breakdown_dimensions() -> dict[str, Column]:
    """The eight keys of the status page, each as text; queues by id."""
    return {
        "queue": F.col("que_id").cast("string"),
        "site": F.col("sit_id").cast("string"),
        "month": month_name("month"),
        "day_of_week": weekday_name("day_of_week"),
        "part_of_day": flag_text("part_of_day"),
        "is_business_hour": flag_text("is_business_hour"),
        "day": flag_text("day"),
        "hour": flag_text("hour"),
    }


def status_breakdowns(decided: DataFrame, queue_names: DataFrame,
                      labels: list[str] | None = None) -> DataFrame:
    """Runs per scenario, dimension, value and status label.

    ``labels`` keeps only the listed status labels; None keeps both. Runs are
    counted by queue id first, and the counts of ids with the same name added up.
    """
    pairs = [F.struct(F.lit(name).alias("dimension"), expr.alias("value"))
             for name, expr in breakdown_dimensions().items()]
    long = (decided.select("scn_id", status_label("status").alias("status_label"),
                           F.explode(F.array(*pairs)).alias("_d"))
            .select("scn_id", "_d.dimension", "_d.value", "status_label")
            .where(F.col("value").isNotNull()))
    if labels:
        long = long.where(F.col("status_label").isin(labels))
    counts = (long.groupBy("scn_id", "dimension", "value", "status_label")
              .agg(F.count(F.lit(1)).alias("rows")))
    names = queue_names.select(F.lit("queue").alias("dimension"),
                               F.col("que_id").cast("string").alias("value"),
                               F.col("que_name").alias("_name"))
    return (counts.join(names, ["dimension", "value"], "left")
            .groupBy("scn_id", "dimension", F.coalesce("_name", "value").alias("value"),
                     "status_label")
            .agg(F.sum("rows").alias("rows")))


def status_shares(breakdowns: DataFrame) -> DataFrame:
    """Each status as a percentage of its key's runs, with a one-decimal label."""
    key = Window.partitionBy("scn_id", "dimension", "value")
    pct = F.col("rows") * 100.0 / F.sum("rows").over(key)
    return (breakdowns.withColumn("pct", pct)
            .withColumn("pct_label", percent_label("pct")))


def monthly_availability(decided: DataFrame) -> DataFrame:
    s = F.col("status")
    agg = (decided.groupBy("scn_id", F.trunc(F.to_date("planning_time"), "month")
                           .alias("month_start"))
           .agg(F.count_if(s == 1).alias("available"),
                F.count_if(s == 2).alias("not_available")))
    return agg.withColumn("availability_pct", F.col("available") * 100.0
                          / (F.col("available") + F.col("not_available")))


def daily_availability(decided: DataFrame) -> DataFrame:
    """Runs by status per scenario and planning date, every date from the
    scenario's first to its last kept; a date without runs has 0 runs and a
    null percentage."""
    s = F.col("status")
    daily = (decided.groupBy("scn_id", F.to_date("planning_time").alias("date"))
             .agg(F.count_if(s == 1).alias("available"),
                  F.count_if(s == 2).alias("not_available")))
    spine = (daily.groupBy("scn_id").agg(F.min("date").alias("_first"),
                                         F.max("date").alias("_last"))
             .select("scn_id", F.explode(F.sequence("_first", "_last")).alias("date")))
    runs = F.coalesce(F.col("available"), F.lit(0)) + F.coalesce(F.col("not_available"),
                                                                 F.lit(0))
    return (spine.join(daily, ["scn_id", "date"], "left")
            .select("scn_id", "date", runs.alias("runs"),
                    F.coalesce("available", F.lit(0)).alias("available"),
                    F.coalesce("not_available", F.lit(0)).alias("not_available"),
                    F.when(runs > 0, F.col("available") * 100.0 / runs)
                    .alias("availability_pct")))


def top_unavailable_queues(decided: DataFrame, queue_names: DataFrame, k: int = 10) -> DataFrame:
    """Per scenario, the queue labels with the highest share of down runs."""
    counts = (decided.groupBy("scn_id", "que_id")
              .agg(F.count(F.lit(1)).alias("runs"),
                   F.count_if(F.col("status") == 2).alias("down")))
    agg = (attach_label(counts, queue_names, "que_id", "que_name", "que_label")
           .groupBy("scn_id", "que_label")
           .agg(F.sum("runs").alias("runs"), F.sum("down").alias("down"))
           .withColumn("down_pct", F.col("down") * 100.0 / F.col("runs")))
    order = Window.partitionBy("scn_id").orderBy(F.col("down_pct").desc(), F.col("runs").desc(),
                                                 F.col("que_label").asc())
    return (agg.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("scn_id", "rank", "que_label", "runs", "down", "down_pct"))


EPISODE_KEY = ["scn_id", "que_id", "sit_id"]


def outage_episodes(decided: DataFrame, materialize: bool = True) -> DataFrame:
    """Maximal runs of consecutive status-2 results per scenario, queue and site.

    Runs are ordered by (planning_time, scs_id). An episode is identified by
    the last available run before it, and ends where the next available run
    recovers it. Both neighbours are found in two levels so that no window
    spans a group's whole history: first within each planning date, then
    across per-date summaries (one row per group and date).

    ``materialize=False`` tells that ``decided`` is cheap to read twice.
    """
    g = EPISODE_KEY
    order = F.struct("planning_time", "scs_id")
    # Read by the per-date summary and by the in-date windows.
    rows = decided.select(*g, "planning_time", "scs_id", "status",
                          F.to_date("planning_time").alias("_date"), order.alias("_o"))
    if materialize:
        rows = reuse(rows)
    up = F.when(F.col("status") == 1, F.col("_o"))

    per_day = (rows.groupBy(*g, "_date")
               .agg(F.max(up).alias("_last_up"), F.min(up).alias("_first_up")))
    days = Window.partitionBy(*g).orderBy("_date")
    carried = per_day.select(
        *g, "_date",
        F.max("_last_up").over(days.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_up_before_day"),
        F.min("_first_up").over(days.rowsBetween(1, Window.unboundedFollowing))
        .alias("_up_after_day"))

    in_day = Window.partitionBy(*g, "_date").orderBy("_o")
    down = (rows.select(
        *g, "_date", "_o", "status",
        F.max(up).over(in_day.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_in_day"),
        F.min(up).over(in_day.rowsBetween(1, Window.unboundedFollowing)).alias("_next_in_day"))
        .where(F.col("status") == 2)
        .join(carried, [*g, "_date"])
        .select(*g, "_o",
                F.coalesce("_prev_in_day", "_up_before_day").alias("_prev_up"),
                F.coalesce("_next_in_day", "_up_after_day").alias("_next_up")))

    return (down.groupBy(*g, F.col("_prev_up.planning_time").alias("_prev_t"),
                         F.col("_prev_up.scs_id").alias("_prev_id"))
            .agg(F.min("_o.planning_time").alias("start_time"),
                 F.max("_o.planning_time").alias("end_time"),
                 F.count(F.lit(1)).alias("down_runs"),
                 F.min("_next_up.planning_time").alias("recovered_at"))
            .select(*g, "start_time", "end_time", "down_runs", "recovered_at"))
