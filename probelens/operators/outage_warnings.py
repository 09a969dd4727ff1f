"""How likely a scenario's runs are to be unavailable in the hour that begins.

A run's status is known once it is loaded. Everything known is therefore filed under the first full hour
after its load time, and an hour is judged by what lies in that hour's row and the rows before it: the last
statuses, their shares over growing spans, the same hour of earlier days, and how long steps took
lately compared with the weeks before. Windows run over at most one row per scenario and hour, whatever
the number of runs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelens.functions.times import epoch_seconds, from_epoch_seconds

DAY = 24
SPANS = {"day": DAY, "three_days": 3 * DAY, "week": 7 * DAY, "month": 28 * DAY}
# Runs that a scenario's own share must outweigh in a short history.
PRIOR_RUNS = 2.0
TRAINING_PARTITIONS = 32

FEATURES = ["last_down", "previous_down", "hours_since", *[f"down_{span}" for span in SPANS], "down_ever",
            "down_same_hour", "slowdown", "steps_day", "hour", "weekday", "is_fr_holiday", "is_tn_holiday"]


def _hour(time: str) -> Column:
    return F.floor(epoch_seconds(time) / 3600)


def _known(loaded: str) -> Column:
    """The first hour that begins after the load time."""
    return _hour(loaded) + 1


def hourly_history(statuses: DataFrame, steps: DataFrame, start: str) -> DataFrame:
    """One row per scenario and hour: what became known, and the runs planned in the hour.

    Of runs planned before ``start``, only those loaded before it are there to learn from.
    """
    down = (F.col("status") == 2).cast("long")
    begin = F.lit(start).cast("timestamp_ntz")
    known = statuses.groupBy("scn_id", _known("loaded_at").alias("hour_no")).agg(
        F.count(F.lit(1)).alias("known_runs"), F.sum(down).alias("known_down"),
        F.max_by(down, F.struct("planning_time", "scs_id")).alias("newest_down"))
    planned = (statuses.where((F.col("planning_time") >= begin) | (F.col("loaded_at") < begin))
               .groupBy("scn_id", _hour("planning_time").alias("hour_no"))
               .agg(F.count(F.lit(1)).alias("runs"), F.sum(down).alias("down_runs")))
    took = F.log1p(F.greatest("duration", F.lit(0.0)))
    timed = (steps.where(F.col("duration") < float("inf"))
             .groupBy("scn_id", _known("loaded_at").alias("hour_no"))
             .agg(F.count(F.lit(1)).alias("steps"), F.sum(took).alias("steps_log")))
    rows = (known.unionByName(planned, allowMissingColumns=True)
            .unionByName(timed, allowMissingColumns=True))
    return rows.groupBy("scn_id", "hour_no").agg(
        *[F.max(c).alias(c) for c in rows.columns if c not in ("scn_id", "hour_no")])


def with_features(history: DataFrame, holidays: DataFrame) -> DataFrame:
    """Hours with planned runs, each with the features known as it begins; none is null."""
    hours = Window.partitionBy("scn_id").orderBy("hour_no")
    same_hour = (Window.partitionBy("scn_id", F.pmod("known_hour", F.lit(DAY))).orderBy("hour_no")
                 .rangeBetween(-56 * DAY, 0))

    def over(column: str, span: int | None) -> Column:
        first = Window.unboundedPreceding if span is None else 1 - span
        return F.coalesce(F.sum(column).over(hours.rangeBetween(first, 0)), F.lit(0))

    ever = (over("known_down", None) + 0.1) / (over("known_runs", None) + 1.0)

    def share(span: int) -> Column:
        return (over("known_down", span) + PRIOR_RUNS * F.col("down_ever")) / (over("known_runs", span) + PRIOR_RUNS)

    def mean_log(span: int) -> Column:
        return over("steps_log", span) / F.nullif(over("steps", span), F.lit(0))
    newest = F.when(F.col("newest_down").isNotNull(), F.struct("hour_no", "newest_down"))
    before = F.last(newest, ignorenulls=True).over(hours.rowsBetween(Window.unboundedPreceding, -1))
    rows = (history.withColumns({
        "hour_start": from_epoch_seconds(F.col("hour_no") * 3600), "down_ever": ever,
        "_before": before, "_newest": F.coalesce(newest, before)})
        .withColumns({f"down_{span}": share(length) for span, length in SPANS.items()})
        .withColumns({
            "last_down": F.coalesce("_newest.newest_down", F.lit(-1)),
            "previous_down": F.coalesce("_before.newest_down", F.lit(-1)),
            "hours_since": F.coalesce(F.col("hour_no") - F.col("_newest.hour_no"), F.lit(-1)),
            "slowdown": F.coalesce(F.round(mean_log(DAY) - mean_log(28 * DAY), 6), F.lit(0.0)),
            "steps_day": over("steps", DAY),
            "hour": F.hour("hour_start"), "weekday": F.weekday("hour_start"), "date": F.to_date("hour_start")}))
    # What is known at an hour was mostly planned in the hour before; the row itself asks about its own hour.
    daily = (rows.select("scn_id", "hour_no", F.explode(F.array(F.lit(0), F.lit(1))).alias("asks"), "runs",
                         "known_runs", "known_down")
             .withColumn("known_hour", F.col("hour_no") - 1 + F.col("asks"))
             .withColumns({c: F.when(F.col("asks") == 0, F.col(c)) for c in ("known_runs", "known_down")})
             .withColumns({c: F.coalesce(F.sum(c).over(same_hour), F.lit(0)) for c in ("known_runs", "known_down")})
             .where((F.col("asks") == 1) & (F.col("runs") > 0))
             .select("scn_id", "hour_no", F.col("known_runs").alias("_runs"), F.col("known_down").alias("_down")))
    asked = (rows.where(F.col("runs") > 0).join(daily, ["scn_id", "hour_no"]).join(holidays, "date", "left")
             .withColumn("down_same_hour", (F.col("_down") + PRIOR_RUNS * F.col("down_ever"))
                         / (F.col("_runs") + PRIOR_RUNS)))
    values = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES]
    return asked.select("scn_id", "hour_start", "runs", "down_runs", *values)


def fit_warning_model(hours: DataFrame, seed: int = 42) -> PipelineModel:
    """Learn the share of unavailable runs of an hour.

    Rows are laid out by their content, so equal rows give equal trees on any cluster.
    """
    rows = (hours.withColumn("label", F.col("down_runs") / F.col("runs"))
            .repartition(TRAINING_PARTITIONS, "scn_id", "hour_start")
            .sortWithinPartitions("scn_id", "hour_start"))
    forest = RandomForestRegressor(featuresCol="features", labelCol="label", predictionCol="probability",
                                   numTrees=40, maxDepth=7, minInstancesPerNode=20, subsamplingRate=0.7, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows)
