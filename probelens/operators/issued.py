"""Issued availability forecasts against recorded runs and against this library's own forecast.

An issue is one scenario and issue time. Its slots last 15 minutes from ``slot_start``, the end
excluded, and may begin at any moment. Rows that repeat an ``fc_id`` are one slot.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelens.functions.times import floor_to_minutes
from probelens.operators import forecast as M

ISSUE = ["scn_id", "issued_at"]


def issued_slots(forecasts: DataFrame) -> DataFrame:
    return forecasts.dropDuplicates(["fc_id"])


def _quarter(time: Column) -> Column:
    return floor_to_minutes(time, M.SLOT_MINUTES)


def issued_forecast_accuracy(forecasts: DataFrame, decided: DataFrame) -> DataFrame:
    """Outages foretold, missed and falsely announced, one row per issue.

    A slot of 15 minutes touches one or two quarters of the clock, and a run lies in one. They are
    brought together by scenario and quarter, then compared exactly: no range join, and a busy
    scenario is spread over its quarters.
    """
    slots = issued_slots(forecasts)
    start = F.col("slot_start")
    end = start + F.expr(f"INTERVAL {M.SLOT_MINUTES} MINUTES")
    quarters = F.array_distinct(F.array(
        _quarter(start), _quarter(end - F.expr("INTERVAL 0.000001 SECONDS"))))
    touched = slots.select(*ISSUE, start.alias("_from"), end.alias("_to"), "probability",
                           F.coalesce(F.col("predicted_class") == 1, F.lit(False)).alias("foretold"),
                           F.explode(quarters).alias("_quarter"))
    runs = decided.select("scn_id", "planning_time", (F.col("status") == 2).alias("down"),
                          _quarter(F.col("planning_time")).alias("_quarter"))
    pairs = touched.join(runs, ["scn_id", "_quarter"]).where(
        (F.col("planning_time") >= F.col("_from")) & (F.col("planning_time") < F.col("_to")))

    foretold, down, chance = F.col("foretold"), F.col("down"), F.col("probability")
    error = chance - F.when(down, 1.0).otherwise(0.0)
    counted = ["pairs", "hits", "false_alarms", "missed"]
    scores = pairs.groupBy(*ISSUE).agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(foretold & down).alias("hits"),
        F.count_if(foretold & ~down).alias("false_alarms"),
        F.count_if(~foretold & down).alias("missed"),
        F.avg((foretold == down).cast("double")).alias("accuracy"),
        F.avg(F.when(~F.isnan(chance), error * error)).alias("brier"))
    return (slots.groupBy(*ISSUE).agg(F.count(F.lit(1)).alias("slots"))
            .join(scores, ISSUE, "left")
            .select(*ISSUE, "slots", *[F.coalesce(c, F.lit(0)).alias(c) for c in counted],
                    "accuracy", "brier"))


def forecast_vs_issued(forecasts: DataFrame, routing: DataFrame, holidays: DataFrame,
                       model: PipelineModel) -> DataFrame:
    """How far the library's own forecast agrees with every issue for the same week.

    The own forecast of an issue covers seven days from the midnight after its issue time. It is
    constant within a quarter of the clock, so each issued slot is scored at the quarter in which it
    begins: one pass over all issues with one model, whatever their issue times. What the model makes of
    a scenario is worked out once for each; slots of scenarios that are not listed are only counted.
    """
    places = M.with_id_shares(model, routing)
    begins = F.to_date("issued_at").cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
    ends = begins + F.expr(f"INTERVAL {M.HORIZON_DAYS} DAYS")
    start = F.col("slot_start")
    slots = (issued_slots(forecasts)
             .select(*ISSUE, (F.col("predicted_class") + 1).alias("issued"), _quarter(start).alias("slot"),
                     ((start >= begins) & (start < ends)).alias("_inside"))
             .join(places.select("scn_id", "sit_id", "route", "constant_value", "id_shares"), "scn_id", "left")
             .withColumn("id_shares", F.coalesce("id_shares", array_to_vector(F.array(F.lit(1.0), F.lit(0.0))))))
    scored = M.score(model, M.model_input(M.time_features(slots, "slot", holidays)))
    own = F.when(F.col("route") == "constant", F.col("constant_value")).otherwise(F.col("status"))
    compared = F.col("_inside") & F.col("route").isNotNull()
    counts = scored.groupBy(*ISSUE).agg(
        F.count(F.lit(1)).alias("slots"), F.count_if(compared).alias("compared"),
        F.count_if(compared & (F.col("issued") == 2)).alias("issued_down"),
        F.count_if(compared & (own == 2)).alias("own_down"),
        F.count_if(compared & (own == F.col("issued"))).alias("agreed"))
    return counts.withColumn("agreement", F.col("agreed") / F.nullif("compared", F.lit(0)))
