"""Speed and availability side by side, overall and by calendar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelens.functions.calendar import month_name, weekday_index, weekday_name
from probelens.operators.stats import describe
from probelens.session import reused

KEY = ["dimension", "value"]


def _by_calendar(rows: DataFrame, *columns: str) -> DataFrame:
    """One row per input row and dimension; all values are text."""
    t = F.col("planning_time")
    values: dict[str, Column] = {
        "all": F.lit("all"), "date": F.date_format(t, "yyyy-MM-dd"), "hour": F.hour(t).cast("string"),
        "weekday": weekday_name(weekday_index(t)), "month": month_name(F.month(t))}
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("value"))
                      for name, value in values.items()])
    return rows.select(*columns, F.inline(pairs))


def period_report(totals: DataFrame, decided: DataFrame) -> DataFrame:
    """Execution totals and statuses per calendar value; values with only one kind of them stay."""
    with reused(totals.select("planning_time", "total_duration")) as base:
        speed = describe(_by_calendar(base, "total_duration"), KEY, "total_duration", suffix="_total",
                         materialize=False)
    status = F.col("status")
    counts = _by_calendar(decided, "status").groupBy(*KEY).agg(
        F.count_if(status == 1).alias("available"), F.count_if(status == 2).alias("not_available"))
    available, runs = F.col("available"), F.col("available") + F.col("not_available")
    return (speed.join(counts, KEY, "full")
            .select(*KEY, F.coalesce("rows", F.lit(0)).alias("executions"), "mean_total", "median_total",
                    F.coalesce(available, F.lit(0)).alias("available"),
                    F.coalesce("not_available", F.lit(0)).alias("not_available"),
                    (available * 100.0 / F.nullif(runs, F.lit(0))).alias("availability_pct")))
