"""Expected execution totals by hour, learned from past executions.

A scenario's executions differ from its own usual total by calendar more than by anything else, and
single timeouts stretch some of them many times over. The model therefore learns the ratio of a total
to its scenario's usual one on a log scale, where a timeout weighs little: boosted regression trees over
calendar features and the level of the scenario. Executions of one hour are averaged before training,
so training rows grow with hours, not with runs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelens.functions.calendar import is_business_hour_of_hour, is_weekend, part_of_day_of_hour

FEATURES = ["hour", "weekday", "part_of_day", "is_business_hour", "is_weekend", "month_day", "usual"]


def _features(rows: DataFrame) -> DataFrame:
    t = F.col("hour_start")
    values = {"hour": F.hour(t), "weekday": F.weekday(t), "part_of_day": part_of_day_of_hour(F.hour(t)),
              "is_business_hour": is_business_hour_of_hour(F.hour(t)), "is_weekend": is_weekend(t),
              "month_day": F.dayofmonth(t)}
    return rows.withColumns({name: value.cast("double") for name, value in values.items()})


def hour_of(time: str) -> Column:
    return F.date_trunc("hour", F.col(time)).cast("timestamp_ntz")


def usual_totals(past: DataFrame) -> DataFrame:
    """``usual`` per scenario: the mean of ln(1 + total) over its past executions."""
    return past.groupBy("scn_id").agg(F.avg(F.log1p("total_duration")).alias("usual"))


def fit_duration_model(past: DataFrame, usual: DataFrame, seed: int = 42) -> PipelineModel:
    hours = (past.groupBy("scn_id", hour_of("planning_time").alias("hour_start"))
             .agg(F.avg(F.log1p("total_duration")).alias("mean_log"),
                  F.count(F.lit(1)).cast("double").alias("executions"))
             .join(usual, "scn_id")
             .withColumn("label", F.col("mean_log") - F.col("usual")))
    trees = GBTRegressor(featuresCol="features", labelCol="label", weightCol="executions", seed=seed,
                         maxIter=10, maxDepth=4, minInstancesPerNode=50)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees]).fit(
        _features(hours))


def forecast_durations(totals: DataFrame, start: str, days: int = 7) -> DataFrame:
    """Expected total of an execution in every hour of ``days`` days from ``start``, beside the real ones.

    ``totals`` are execution totals, read several times. Only those planned before ``start`` inform the
    forecast. Scenarios without any are left out.
    """
    begin = F.lit(start).cast("timestamp_ntz")
    end = begin + F.expr(f"INTERVAL {days} DAYS")
    past = totals.where(F.col("planning_time") < begin)
    usual = usual_totals(past)
    hours = F.sequence(begin, end - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))
    grid = usual.select("scn_id", "usual", F.explode(hours).alias("hour_start"))
    actual = (totals.where((F.col("planning_time") >= begin) & (F.col("planning_time") < end))
              .groupBy("scn_id", hour_of("planning_time").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("executions"), F.avg("total_duration").alias("actual_mean")))
    if usual.isEmpty():
        predicted = grid.withColumn("prediction", F.lit(0.0))
    else:
        predicted = fit_duration_model(past, usual).transform(_features(grid))
    expected = F.greatest(F.expm1(F.col("usual") + F.col("prediction")), F.lit(0.0))
    return (predicted.select("scn_id", "hour_start", expected.alias("predicted_total"))
            .join(actual, ["scn_id", "hour_start"], "left")
            .select("scn_id", "hour_start", "predicted_total",
                    F.coalesce("executions", F.lit(0)).alias("executions"), "actual_mean"))
