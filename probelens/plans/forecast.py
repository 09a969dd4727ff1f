"""Forecast jobs: lookups, model training and scoring, intervals and reports.

``forecast_status`` is the end-to-end job: it routes every listed scenario to
its stored constant status or to the model, scores the model-routed
scenarios' 15-minute slots over seven days from the midnight after ``as_of``,
merges them into intervals, cuts long runs into days and writes the forecast
table. The downtime jobs summarise the latest issued forecasts.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelens import session
from probelens.operators import cleaning
from probelens.operators import forecast as M
from probelens.operators import intervals as I
from probelens.operators import issued
from probelens.operators.audits import stale_lookups
from probelens.plans import inputs
from probelens.sources import sinks, tables

AS_OF = "2024-12-29 10:00:00"
TRAIN_BEFORE = "2024-12-01 00:00:00"
BACKTEST_AS_OF = "2024-11-30 12:00:00"
CALENDAR_START = "2024-01-01"
CALENDAR_END = "2025-12-31"
SEED = 42


# Downtime of a forecast: the latest issued one, or the result of forecast_status

def _latest_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    slots = I.latest_issue_slots(
        inputs.of_scenario(tables.read_status_forecasts(spark, tables_dir)))
    return I.status_runs(slots)


def _latest_intervals(spark: SparkSession, tables_dir: str,
                      forecast: DataFrame | None = None) -> DataFrame:
    """Intervals of the latest issued forecasts, or of ``forecast`` if given."""
    if forecast is not None:
        return forecast
    return I.split_long_runs(_latest_runs(spark, tables_dir))


def status_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest issued forecast slots merged into intervals of equal status."""
    return _latest_runs(spark, tables_dir)


def split_long_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest forecast runs with runs of two days or more cut into days."""
    return _latest_intervals(spark, tables_dir)


def unavailable_intervals(spark: SparkSession, tables_dir: str,
                          forecast: DataFrame | None = None) -> DataFrame:
    """Down intervals of the latest forecasts with weekday, hour and minutes."""
    return I.unavailable_intervals(_latest_intervals(spark, tables_dir, forecast))


def forecast_outlook(spark: SparkSession, tables_dir: str,
                     forecast: DataFrame | None = None) -> DataFrame:
    """Whether each latest forecast is all available, all down or mixed."""
    return I.forecast_outlook(_latest_intervals(spark, tables_dir, forecast))


def downtime_by_weekday(spark: SparkSession, tables_dir: str,
                        forecast: DataFrame | None = None) -> DataFrame:
    """Forecast down minutes per scenario for all seven weekdays."""
    return I.downtime_by_weekday(_latest_intervals(spark, tables_dir, forecast))


def downtime_weekday_share(spark: SparkSession, tables_dir: str,
                           forecast: DataFrame | None = None) -> DataFrame:
    """Each weekday's share of a scenario's forecast down minutes."""
    return I.downtime_weekday_share(_latest_intervals(spark, tables_dir, forecast))


def downtime_by_hour(spark: SparkSession, tables_dir: str,
                     forecast: DataFrame | None = None) -> DataFrame:
    """Forecast down minutes per scenario and starting hour."""
    return I.downtime_by_hour(_latest_intervals(spark, tables_dir, forecast))


def downtime_heatmap(spark: SparkSession, tables_dir: str,
                     forecast: DataFrame | None = None) -> DataFrame:
    """Forecast down minutes per scenario as 24 hours by Monday to Sunday."""
    return I.downtime_heatmap(_latest_intervals(spark, tables_dir, forecast))


def forecast_downtime_report(spark: SparkSession, tables_dir: str,
                             output_dir: str | None = None,
                             forecast: DataFrame | None = None) -> DataFrame:
    """One summary line per scenario's latest forecast; written as a table.

    A ``forecast`` that is given has no issue time, so ``issued_at`` is null then.
    """
    if forecast is None:
        issues = (inputs.of_scenario(tables.read_status_forecasts(spark, tables_dir))
                  .groupBy("scn_id").agg(F.max("issued_at").alias("issued_at")))
    else:
        issues = forecast.select(
            "scn_id", F.lit(None).cast("timestamp_ntz").alias("issued_at")).distinct()
    report = I.downtime_report(_latest_intervals(spark, tables_dir, forecast), issues)
    return sinks.write_and_read(spark, report,
                                session.table_path(spark, "forecast_downtime_report",
                                                   output_dir))


# Lookups derived from the facts ---------------------------------------------

def constant_scenarios(spark: SparkSession, tables_dir: str,
                       output_dir: str | None = None) -> DataFrame:
    """Single-status scenarios in the model's coding; written for the forecast."""
    constants = M.constant_scenarios(inputs.decided_statuses(spark, tables_dir))
    return sinks.write_and_read(spark, constants,
                                session.table_path(spark, "constant_scenarios", output_dir))


def latest_sites(spark: SparkSession, tables_dir: str,
                 output_dir: str | None = None) -> DataFrame:
    """Latest queue and site per scenario; written for the forecast."""
    sites = M.latest_sites(inputs.statuses(spark, tables_dir))
    return sinks.write_and_read(spark, sites,
                                session.table_path(spark, "latest_sites", output_dir))


def stale_lookup_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported constant-status and site lists that differ from the facts."""
    exported_constants = tables.read_constant_status(spark, tables_dir).select(
        "scn_id", F.col("scs_status").cast("string").alias("value"))
    derived_constants = M.constant_scenarios(inputs.decided_statuses(spark, tables_dir)).select(
        "scn_id", F.col("scs_status").cast("string").alias("value"))
    exported_sites = M.forecast_routing(tables.read_forecast_sites(spark, tables_dir),
                                        tables.read_constant_status(spark, tables_dir)) \
        .select("scn_id", F.col("sit_id").cast("string").alias("value"))
    derived_sites = M.latest_sites(inputs.statuses(spark, tables_dir)).select(
        "scn_id", F.col("sit_id").cast("string").alias("value"))
    return stale_lookups(exported_constants, derived_constants, exported_sites, derived_sites)


# Routing, grid and features -------------------------------------------------

def _routing(spark: SparkSession, tables_dir: str, derived_lookups: bool = False) -> DataFrame:
    """Routes by the exported site and constant-status lists, or by the same lists
    derived from the statuses."""
    if derived_lookups:
        # Both lists are read from statuses that are cleaned once.
        with session.reused(inputs.statuses(spark, tables_dir).select(
                "scs_id", "scn_id", "que_id", "sit_id", "planning_time", "status")) as statuses:
            # One row per scenario, kept because a forecast reads the routes several times.
            return session.reuse(M.forecast_routing(
                M.latest_sites(statuses).withColumn("row_no", F.lit(1)),
                M.constant_scenarios(cleaning.decided_statuses(statuses))))
    return inputs.of_scenario(M.forecast_routing(
        tables.read_forecast_sites(spark, tables_dir),
        tables.read_constant_status(spark, tables_dir)))


def _holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.holiday_dates(tables.read_public_holidays(spark, tables_dir))


def forecast_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route each listed scenario to its constant status or the model, with its site."""
    return _routing(spark, tables_dir)


def forecast_grid(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The 15-minute slots of the seven-day horizon for model-routed scenarios."""
    return M.forecast_grid(_routing(spark, tables_dir), as_of)


def holiday_flags(spark: SparkSession, tables_dir: str, start: str = CALENDAR_START,
                  end: str = CALENDAR_END) -> DataFrame:
    """French and Tunisian public-holiday flags for every date of a range."""
    return M.holiday_flags(tables.read_public_holidays(spark, tables_dir), start, end)


def status_features(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                    train_before: str = TRAIN_BEFORE, output_dir: str | None = None) -> DataFrame:
    """Calendar and holiday features of every forecast slot, and its ids as the saved model encodes them."""
    grid = M.forecast_grid(_routing(spark, tables_dir), as_of)
    features = M.time_features(grid, "slot", _holidays(spark, tables_dir))
    return M.id_positions(load_or_fit_model(spark, tables_dir, train_before, output_dir), features)


# Model ----------------------------------------------------------------------

def model_path(spark: SparkSession, tables_dir: str, train_before: str,
               output_dir: str | None = None) -> str:
    """Where the model trained on ``tables_dir`` before ``train_before`` lives.

    The model settings and the state of the status rows are part of the key,
    so a model trained with other settings or on older data is never picked up.
    """
    data = inputs.status_data_mark(spark, tables_dir)
    settings = (f"{tables_dir}|{data}|{train_before}|{SEED}|"
                f"gbt-{M.MAX_ITER}-{M.MAX_DEPTH}-{M.MAX_BINS}-ids-{M.ID_PENALTY}-percents")
    tag = hashlib.sha1(settings.encode()).hexdigest()[:12]
    return session.table_path(spark, f"status_model_{tag}", output_dir)


def fit_status_model(spark: SparkSession, tables_dir: str, train_before: str = TRAIN_BEFORE,
                     output_dir: str | None = None) -> DataFrame:
    """Train on runs planned before ``train_before``, save the pipeline with its
    encoders, reload it and report held-out accuracy on the later runs.

    The cleaned runs are read by several steps and by the report, so they are
    persisted for the duration of the job, without the features that follow from them.
    """
    runs = (inputs.decided_statuses(spark, tables_dir)
            .select("scn_id", "sit_id", "planning_time", "status").persist())
    try:
        rows = M.training_rows(runs, _holidays(spark, tables_dir))
        cut = F.to_timestamp_ntz(F.lit(train_before))
        train = rows.where(F.col("planning_time") < cut)
        test = rows.where(F.col("planning_time") >= cut)
        path = model_path(spark, tables_dir, train_before, output_dir)
        version = sinks.new_version(path)
        M.fit_status_model(train, SEED).save(version)
        sinks.announce(spark, path, version)
        model = PipelineModel.load(version)

        counts = (runs.where(F.col("planning_time") < cut)
                  .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == 2).alias("ones")).first())
        majority = 1.0 if counts["ones"] * 2 > counts["n"] else 0.0
        report = M.accuracy(model, test, majority).first()
    finally:
        runs.unpersist()
    return spark.createDataFrame(
        [(counts["n"], report["test_rows"], report["majority_accuracy"], report["accuracy"])],
        "train_rows long, test_rows long, majority_accuracy double, accuracy double")


def load_or_fit_model(spark: SparkSession, tables_dir: str, train_before: str = TRAIN_BEFORE,
                      output_dir: str | None = None) -> PipelineModel:
    """The model published last for these data and settings; fitted if there is none."""
    path = model_path(spark, tables_dir, train_before, output_dir)
    if sinks.current_version(spark, path) is None:
        fit_status_model(spark, tables_dir, train_before, output_dir)
    return PipelineModel.load(sinks.current_version(spark, path))


def _scored_slots(spark: SparkSession, tables_dir: str, as_of: str, train_before: str,
                  output_dir: str | None, routing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scored slots of one scenario per kind, and the kind of every scenario (``scenario_kinds``)."""
    model = load_or_fit_model(spark, tables_dir, train_before, output_dir)
    kinds, members = M.scenario_kinds(model, routing)
    grid = M.forecast_grid(kinds, as_of, keep=["id_shares"])
    features = M.time_features(grid, "slot", _holidays(spark, tables_dir))
    return M.score(model, M.model_input(features)).select("scn_id", "slot", "status"), members


def score_slots(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                train_before: str = TRAIN_BEFORE, output_dir: str | None = None) -> DataFrame:
    """The saved model's status for every slot of every model-routed scenario."""
    return M.for_all_scenarios(*_scored_slots(spark, tables_dir, as_of, train_before, output_dir,
                                              _routing(spark, tables_dir)))


def constant_forecast(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Seven one-day intervals for every scenario routed to a constant status."""
    return M.constant_forecast(_routing(spark, tables_dir), as_of)


def _forecast(spark: SparkSession, tables_dir: str, as_of: str, train_before: str,
              output_dir: str | None, routing: DataFrame) -> DataFrame:
    slots, members = _scored_slots(spark, tables_dir, as_of, train_before, output_dir, routing)
    modelled = M.for_all_scenarios(I.split_long_runs(I.status_runs(slots)), members)
    return M.constant_forecast(routing, as_of).unionByName(modelled)


def forecast_status(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                    train_before: str = TRAIN_BEFORE,
                    output_dir: str | None = None, derived_lookups: bool = False) -> DataFrame:
    """The seven-day forecast of every listed scenario; written as a table.

    With ``derived_lookups`` every scenario with statuses is listed, at its latest
    site, and those with a single status keep it; no exported list is read.
    """
    forecast = _forecast(spark, tables_dir, as_of, train_before, output_dir,
                         _routing(spark, tables_dir, derived_lookups))
    return sinks.write_and_read(spark, forecast,
                                session.table_path(spark, "forecast_status", output_dir))


def forecast_backtest(spark: SparkSession, tables_dir: str, as_of: str = BACKTEST_AS_OF,
                      train_before: str = TRAIN_BEFORE,
                      output_dir: str | None = None) -> DataFrame:
    """Forecast a past week and measure agreement with the recorded statuses."""
    forecast = _forecast(spark, tables_dir, as_of, train_before, output_dir,
                         _routing(spark, tables_dir))
    start = M.horizon_start(as_of)
    end = F.timestamp_add("DAY", F.lit(M.HORIZON_DAYS), start)
    listed = tables.read_forecast_sites(spark, tables_dir).select("scn_id").distinct()
    t = F.col("planning_time")
    actual = (inputs.decided_statuses(spark, tables_dir)
              .where((t >= start) & (t < end))
              .join(listed, "scn_id", "left_semi"))
    return M.backtest(actual, forecast)


def forecast_from_history(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                          train_before: str = TRAIN_BEFORE,
                          output_dir: str | None = None) -> DataFrame:
    """Next week's downtime per scenario from recorded statuses alone, without exported lists.

    Writes the forecast's intervals and their downtime by weekday, by hour and as a grid of hours and
    weekdays, each under the name of its job followed by ``_from_history``.
    """
    routing = _routing(spark, tables_dir, derived_lookups=True)

    def published(df: DataFrame, job: str) -> DataFrame:
        return sinks.write_and_read(spark, df, session.table_path(spark, f"{job}_from_history", output_dir))
    forecast = published(_forecast(spark, tables_dir, as_of, train_before, output_dir, routing),
                         "forecast_status")
    published(I.downtime_by_weekday(forecast), "downtime_by_weekday")
    published(I.downtime_by_hour(forecast), "downtime_by_hour")
    published(I.downtime_heatmap(forecast), "downtime_heatmap")
    issues = routing.select("scn_id", F.lit(None).cast("timestamp_ntz").alias("issued_at"))
    return (I.downtime_report(forecast, issues).join(routing.select("scn_id", "route"), "scn_id")
            .select("scn_id", "route", "outlook", "intervals", "down_intervals", "down_minutes",
                    "worst_weekday", "first_down"))


# Issued forecasts -----------------------------------------------------------

def issued_forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every issued forecast scored against the runs that took place in its slots."""
    return issued.issued_forecast_accuracy(
        inputs.of_scenario(tables.read_status_forecasts(spark, tables_dir)),
        inputs.decided_statuses(spark, tables_dir))


def forecast_vs_issued(spark: SparkSession, tables_dir: str, train_before: str = TRAIN_BEFORE,
                       output_dir: str | None = None) -> DataFrame:
    """This library's forecast against every issued one for the same week, with one saved model."""
    return issued.forecast_vs_issued(
        inputs.of_scenario(tables.read_status_forecasts(spark, tables_dir)),
        _routing(spark, tables_dir), _holidays(spark, tables_dir),
        load_or_fit_model(spark, tables_dir, train_before, output_dir))
