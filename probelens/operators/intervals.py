"""Forecast intervals and the downtime summaries built on them.

A forecast is a sequence of 15-minute slots per scenario, each available (1)
or not (2). Consecutive slots of equal status merge into runs, half-open
intervals ``[x, x2)`` in epoch seconds (a zoneless time read as UTC). Runs of
48 hours or more are cut into one-day pieces counted back from the run's end,
so a 54-hour run gives pieces of 6, 24 and 24 hours.

Each window here is partitioned by scenario and holds one forecast's slots
(672 for seven days), so no partition grows with the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelens.functions.calendar import WEEKDAY_NAMES, weekday_index, weekday_name
from probelens.functions.times import epoch_seconds, from_epoch_seconds

SLOT_SECONDS = 900
DAY_SECONDS = 86400
LONG_RUN_SECONDS = 2 * DAY_SECONDS


def latest_issue_slots(forecasts: DataFrame) -> DataFrame:
    """Slots of each scenario's latest issue: scn_id, slot, status (1 or 2).

    Repeated rows of an fc_id count once.
    """
    latest = forecasts.groupBy("scn_id").agg(F.max("issued_at").alias("issued_at"))
    rows = (forecasts.join(latest, ["scn_id", "issued_at"], "left_semi")
            .dropDuplicates(["fc_id"]))
    return rows.select("scn_id", "issued_at", F.col("slot_start").alias("slot"),
                       (F.col("predicted_class") + 1).cast("int").alias("status"))


def status_runs(slots: DataFrame, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Merge consecutive slots of equal status into runs ``[x, x2)``.

    A missing slot does not break a run; a run ends where the next begins and
    the last ends one slot after its last slot.
    """
    by_slot = Window.partitionBy("scn_id").orderBy("slot")
    prev = F.lag("status").over(by_slot)
    change = F.when(prev.isNull() | (prev != F.col("status")), 1).otherwise(0)
    marked = (slots.select("scn_id", "slot", "status", change.alias("_chg"))
              .withColumn("_run", F.sum("_chg").over(
                  by_slot.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    runs = (marked.groupBy("scn_id", "_run")
            .agg(F.min("slot").alias("_first"), F.max("slot").alias("_last"),
                 F.first("status").alias("status")))
    by_start = Window.partitionBy("scn_id").orderBy("_first")
    x = epoch_seconds("_first")
    return runs.select(
        "scn_id", x.alias("x"),
        F.coalesce(F.lead(x).over(by_start),
                   epoch_seconds("_last") + F.lit(slot_seconds)).alias("x2"),
        F.col("status").cast("int").alias("status"))


def split_long_runs(runs: DataFrame, threshold: int = LONG_RUN_SECONDS,
                    piece: int = DAY_SECONDS) -> DataFrame:
    """Cut runs of ``threshold`` seconds or more into pieces of ``piece``
    seconds counted back from the run's end; the first piece takes the rest."""
    long = (F.col("x2") - F.col("x")) >= threshold
    ends = F.when(long, F.sequence(F.col("x2"), F.col("x") + 1, F.lit(-piece))) \
        .otherwise(F.array(F.col("x2")))
    pieces = runs.select("scn_id", "x", "status", long.alias("_long"),
                         F.explode(ends).alias("_end"))
    start = F.when(F.col("_long"), F.greatest(F.col("x"), F.col("_end") - piece)) \
        .otherwise(F.col("x"))
    return pieces.select("scn_id", start.alias("x"), F.col("_end").alias("x2"), "status")


def unavailable_intervals(intervals: DataFrame) -> DataFrame:
    """Status-2 intervals with start and end times, starting weekday and hour,
    and length in minutes."""
    start = from_epoch_seconds("x")
    return (intervals.where(F.col("status") == 2)
            .select("scn_id", "x", "x2", start.alias("start_time"),
                    from_epoch_seconds("x2").alias("end_time"),
                    weekday_name(weekday_index(start)).alias("weekday"),
                    F.hour(start).alias("hour"),
                    ((F.col("x2") - F.col("x")) / 60.0).alias("minutes")))


def _outlook(up: Column, down: Column) -> Column:
    return F.when(down == 0, "available").when(up == 0, "unavailable").otherwise("mixed")


def forecast_outlook(intervals: DataFrame) -> DataFrame:
    """'available', 'unavailable' or 'mixed' per scenario, with down minutes."""
    down = F.col("status") == 2
    agg = intervals.groupBy("scn_id").agg(
        F.count_if(F.col("status") == 1).alias("_up"), F.count_if(down).alias("_down"),
        F.coalesce(F.sum(F.when(down, (F.col("x2") - F.col("x")) / 60.0)),
                   F.lit(0.0)).alias("down_minutes"))
    return agg.select("scn_id", _outlook(F.col("_up"), F.col("_down")).alias("outlook"),
                      "down_minutes")


def _weekday_minutes(unavailable: DataFrame) -> DataFrame:
    return (unavailable.groupBy("scn_id", "weekday")
            .agg(F.sum("minutes").alias("minutes")))


def downtime_by_weekday(intervals: DataFrame) -> DataFrame:
    """Down minutes per scenario and starting weekday, all seven shown."""
    spine = (intervals.select("scn_id").distinct()
             .select("scn_id", F.posexplode(F.array(*[F.lit(d) for d in WEEKDAY_NAMES]))
                     .alias("weekday_index", "weekday")))
    minutes = _weekday_minutes(unavailable_intervals(intervals))
    return (spine.join(minutes, ["scn_id", "weekday"], "left")
            .select("scn_id", "weekday", F.col("weekday_index").cast("int"),
                    F.coalesce("minutes", F.lit(0.0)).alias("minutes")))


def downtime_weekday_share(intervals: DataFrame) -> DataFrame:
    """Each weekday's share of a scenario's down minutes; weekdays with none
    are left out."""
    minutes = _weekday_minutes(unavailable_intervals(intervals)).where(F.col("minutes") > 0)
    total = F.sum("minutes").over(Window.partitionBy("scn_id"))
    return minutes.select("scn_id", "weekday", "minutes",
                          (F.col("minutes") * 100.0 / total).alias("share_pct"))


def downtime_by_hour(intervals: DataFrame) -> DataFrame:
    """Down minutes per scenario and starting hour; hours without any omitted."""
    return (unavailable_intervals(intervals).groupBy("scn_id", "hour")
            .agg(F.sum("minutes").alias("minutes")))


def downtime_heatmap(intervals: DataFrame) -> DataFrame:
    """24 rows per scenario: down minutes by starting hour and weekday."""
    unavailable = unavailable_intervals(intervals)
    cells = unavailable.groupBy("scn_id", "hour").agg(*[
        F.sum(F.when(F.col("weekday") == day, F.col("minutes"))).alias(day.lower())
        for day in WEEKDAY_NAMES])
    spine = (intervals.select("scn_id").distinct()
             .select("scn_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")))
    grid = spine.join(cells, ["scn_id", "hour"], "left")
    return grid.select("scn_id", F.col("hour").cast("int"),
                       *[F.coalesce(day.lower(), F.lit(0.0)).alias(day.lower())
                         for day in WEEKDAY_NAMES])


def downtime_report(intervals: DataFrame, issues: DataFrame) -> DataFrame:
    """One line per scenario: outlook, interval counts, down minutes, the
    worst weekday (earliest from Monday on ties) and the first outage.

    ``issues`` has scn_id and issued_at of the forecast each scenario uses.
    """
    down = F.col("status") == 2
    start = from_epoch_seconds("x")
    days = intervals.groupBy("scn_id", weekday_index(start).alias("_day")).agg(
        F.count(F.lit(1)).alias("_all"), F.count_if(F.col("status") == 1).alias("_up"),
        F.count_if(down).alias("_down"),
        F.coalesce(F.sum(F.when(down, (F.col("x2") - F.col("x")) / 60.0)), F.lit(0.0))
        .alias("_minutes"),
        F.min(F.when(down, start)).alias("_first"))
    worst = F.struct((-F.col("_minutes")).alias("neg"), F.col("_day").alias("day"))
    report = days.groupBy("scn_id").agg(
        F.sum("_all").alias("intervals"), F.sum("_up").alias("_up"),
        F.sum("_down").alias("down_intervals"), F.sum("_minutes").alias("down_minutes"),
        F.min(F.when(F.col("_minutes") > 0, worst)).alias("_worst"),
        F.min("_first").alias("first_down"))
    return (report.join(issues, "scn_id", "left")
            .select("scn_id", "issued_at",
                    _outlook(F.col("_up"), F.col("down_intervals")).alias("outlook"),
                    "intervals", "down_intervals", "down_minutes",
                    weekday_name(F.col("_worst.day")).alias("worst_weekday"), "first_down"))
