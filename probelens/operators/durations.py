"""Duration analytics over cleaned steps, for all scenarios at once.

An execution is one scenario at one planning time; steps on different queues
or sites at that time belong to the same execution. Its total is the sum of its
non-null durations, 0 when all are null.

Every function takes cleaned steps (``probelens.operators.cleaning``) and
returns a lazy DataFrame keyed by ``scn_id`` plus its own keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelens.functions.calendar import month_name, weekday_index, weekday_name
from probelens.functions.labels import flag_text
from probelens.operators.dimensions import attach_label
from probelens.operators.stats import describe, describe_profiles
from probelens.session import reuse


STATISTICS = ("mean", "median", "min", "max")


def filter_scenario(df: DataFrame, scn_id: int) -> DataFrame:
    """Rows of one scenario, for drilling into a single journey."""
    return df.where(F.col("scn_id") == F.lit(scn_id))


def filter_step(steps: DataFrame, step_name: str) -> DataFrame:
    """Rows of one step, compared exactly as stored."""
    return steps.where(F.col("step_name") == F.lit(step_name))


def aggregate(df: DataFrame, by: Sequence[str], value: str, how: str) -> DataFrame:
    """One statistic (mean, median, min or max) of ``value`` per group of ``by``.

    An unknown statistic is an error rather than an empty result.
    """
    if how not in STATISTICS:
        raise ValueError(f"unknown statistic {how!r}; expected one of {STATISTICS}")
    stats = describe(df, by, value)
    return stats.select(*by, F.col(how).alias(f"{how}_{value}"))


def named_steps(steps: DataFrame) -> DataFrame:
    """Steps with a step name; names are compared exactly as stored."""
    return steps.where(F.col("step_name").isNotNull())


def execution_totals(steps: DataFrame) -> DataFrame:
    """One row per scn_id and planning_time: steps, total_duration, queues."""
    return (steps.groupBy("scn_id", "planning_time")
            .agg(F.count(F.lit(1)).alias("steps"),
                 F.coalesce(F.sum("duration"), F.lit(0.0)).alias("total_duration"),
                 F.count_distinct("que_id").alias("queues")))


def date_spine(bounds: DataFrame, key: str, first: str, last: str) -> DataFrame:
    """Every date from ``first`` to ``last`` for each ``key``."""
    return bounds.select(key, F.explode(F.sequence(F.col(first), F.col(last))).alias("date"))


def daily_trend(totals: DataFrame, scenario_names: DataFrame) -> DataFrame:
    """Mean, median, min and max execution total per scenario and date, with
    every date between a scenario's first and last planning date present;
    empty dates have 0 executions and null measures."""
    daily = totals.withColumn("date", F.to_date("planning_time"))
    # One scenario's executions on one date are bounded by its run schedule.
    stats = describe(daily, ["scn_id", "date"], "total_duration", suffix="_total",
                     bounded_groups=True)
    bounds = stats.groupBy("scn_id").agg(F.min("date").alias("_first"),
                                         F.max("date").alias("_last"))
    spine = date_spine(bounds, "scn_id", "_first", "_last")
    trend = spine.join(stats, ["scn_id", "date"], "left")
    trend = attach_label(trend, scenario_names, "scn_id", "scn_name", "scn_label")
    return trend.select(
        "scn_id", F.col("scn_label").alias("scn_name"), "date",
        F.coalesce(F.col("rows"), F.lit(0)).alias("executions"),
        "mean_total", "median_total", "min_total", "max_total")


def step_daily_trend(steps: DataFrame) -> DataFrame:
    """Mean, median, min and max raw duration of every step of every scenario
    per planning date, over all queues; every date from the step's first to its
    last is kept, a date without rows having 0 rows and null measures."""
    daily = named_steps(steps).withColumn("date", F.to_date("planning_time"))
    # One step of one scenario on one date is bounded by the run schedule.
    stats = describe(daily, ["scn_id", "step_name", "date"], "duration", suffix="_duration",
                     bounded_groups=True)
    bounds = stats.groupBy("scn_id", "step_name").agg(F.min("date").alias("_first"),
                                                      F.max("date").alias("_last"))
    spine = bounds.select("scn_id", "step_name",
                          F.explode(F.sequence("_first", "_last")).alias("date"))
    return (spine.join(stats, ["scn_id", "step_name", "date"], "left")
            .select("scn_id", "step_name", "date",
                    F.coalesce("rows", F.lit(0)).alias("rows"),
                    F.coalesce("n", F.lit(0)).alias("durations"),
                    "mean_duration", "median_duration", "min_duration", "max_duration"))


def daily_peaks(steps: DataFrame) -> DataFrame:
    """Longest single step per scenario and planning date."""
    return (steps.groupBy("scn_id", F.to_date("planning_time").alias("date"))
            .agg(F.count(F.lit(1)).alias("steps"), F.max("duration").alias("peak")))


def duration_summary(steps: DataFrame, scenario_names: DataFrame) -> DataFrame:
    """Headline figures per scenario: period covered, executions and the
    dates of the highest and lowest daily single-step peak (earliest date on
    ties).

    One pass: per scenario and date, then per scenario. A planning time falls
    on exactly one date, so distinct planning times add up across dates.
    """
    daily = (steps.groupBy("scn_id", F.to_date("planning_time").alias("date"))
             .agg(F.min("planning_time").alias("_first"), F.max("planning_time").alias("_last"),
                  F.count_distinct("planning_time").alias("_execs"),
                  F.max("duration").alias("peak")))
    has_peak = F.col("peak").isNotNull()
    summary = (daily.groupBy("scn_id")
               .agg(F.min("_first").alias("first_time"), F.max("_last").alias("last_time"),
                    F.sum("_execs").alias("executions"),
                    F.min(F.when(has_peak, F.struct((-F.col("peak")).alias("neg"), "date")))
                    .alias("_hi"),
                    F.min(F.when(has_peak, F.struct("peak", "date"))).alias("_lo")))
    summary = attach_label(summary, scenario_names, "scn_id", "scn_name", "scn_label")
    return summary.select(
        "scn_id", F.col("scn_label").alias("scn_name"), "first_time", "last_time",
        F.timestamp_diff("DAY", "first_time", "last_time").alias("whole_days"),
        F.col("executions").cast("long").alias("executions"),
        (-F.col("_hi.neg")).alias("highest_peak"), F.col("_hi.date").alias("highest_date"),
        F.col("_lo.peak").alias("lowest_peak"), F.col("_lo.date").alias("lowest_date"))


def period_filter(steps: DataFrame, start: str, end: str,
                  whole_end_day: bool = False) -> DataFrame:
    """Steps planned from ``start`` 00:00 to ``end``.

    The end date means its midnight (bounds included) unless the whole end day
    is asked for. ``in_default_period`` tells whether a row lies in the
    midnight-bounded period.
    """
    lo = F.to_timestamp_ntz(F.lit(start))
    midnight = F.to_timestamp_ntz(F.lit(end))
    t = F.col("planning_time")
    hi_ok = (t < F.timestamp_add("DAY", F.lit(1), midnight)) if whole_end_day else (t <= midnight)
    cond = (t >= lo) & hi_ok
    if "planning_date" in steps.columns:
        # A stored table partitioned by date: let the scan skip other dates.
        cond = cond & F.col("planning_date").between(F.to_date(F.lit(start)),
                                                     F.to_date(F.lit(end)))
    return steps.where(cond).withColumn("in_default_period", t <= midnight)


def _long_format(df: DataFrame, dims: dict[str, Column], keep: Sequence[str]) -> DataFrame:
    """One row per input row and dimension: columns ``dimension`` and ``value``."""
    pairs = [F.struct(F.lit(name).alias("dimension"), expr.alias("value"))
             for name, expr in dims.items()]
    return (df.select(*keep, F.explode(F.array(*pairs)).alias("_d"))
            .select(*keep, "_d.dimension", "_d.value"))


def execution_time_profiles(totals: DataFrame) -> DataFrame:
    """Execution totals by hour, day of month, weekday and month derived from
    the planning time (years pooled), with four statistics."""
    t = F.col("planning_time")
    dims = {"hour": F.hour(t), "day": F.dayofmonth(t), "weekday": weekday_index(t),
            "month": F.month(t)}
    stats = describe_profiles(reuse(totals.select("scn_id", "planning_time", "total_duration")), ["scn_id"],
                              lambda rows: _long_format(rows, dims, ["scn_id", "total_duration"]),
                              ["scn_id", "dimension", "value"], "total_duration", suffix="_total")
    return stats.select("scn_id", "dimension", F.col("value").cast("int").alias("value"),
                        F.col("rows").alias("executions"),
                        "mean_total", "median_total", "min_total", "max_total")


BANDS = ["part_of_day", "is_business_hour"]


def band_totals(steps: DataFrame, band: str) -> DataFrame:
    """Sums per scn_id, planning_time and stored band value (null values dropped)."""
    return (steps.where(F.col(band).isNotNull())
            .groupBy("scn_id", "planning_time", band)
            .agg(F.coalesce(F.sum("duration"), F.lit(0.0)).alias("total_duration")))


def execution_band_profiles(steps: DataFrame) -> DataFrame:
    """Execution totals profiled by stored part of day and business-hour flag."""
    parts = []
    for band in BANDS:
        parts.append(band_totals(steps, band)
                     .select("scn_id", F.lit(band).alias("band"),
                             flag_text(band).alias("band_value"), "total_duration"))
    long = parts[0].unionByName(parts[1])
    stats = describe(long, ["scn_id", "band", "band_value"], "total_duration", suffix="_total")
    return stats.select("scn_id", "band", "band_value", F.col("rows").alias("executions"),
                        "mean_total", "median_total", "min_total", "max_total")


def step_duration_stats(steps: DataFrame) -> DataFrame:
    """Four statistics of raw durations per scenario and exact step name."""
    stats = describe(named_steps(steps), ["scn_id", "step_name"], "duration", suffix="_duration")
    return stats.select("scn_id", "step_name", "rows", F.col("n").alias("durations"),
                        "mean_duration", "median_duration", "min_duration", "max_duration")


def step_slowdowns(steps: DataFrame, before: tuple[str, str], after: tuple[str, str]) -> DataFrame:
    """Median duration of every step in two periods and its change in percent.

    A period is its first and last day, both whole. A step row of both periods counts in each.
    """
    day = F.to_date("planning_time")
    periods = F.array_compact(F.array(*[
        F.when(day.between(F.lit(first).cast("date"), F.lit(last).cast("date")), name)
        for name, (first, last) in (("before", before), ("after", after))]))
    compared = (named_steps(steps).where(F.col("duration").isNotNull())
                .select("scn_id", "step_name", "duration", F.explode(periods).alias("period")))
    stats = describe(compared, ["scn_id", "step_name", "period"], "duration")
    columns = [F.max(F.when(F.col("period") == period, F.col(value))).alias(f"{period}_{name}")
               for period in ("before", "after") for value, name in (("n", "durations"), ("median", "median"))]
    sides = stats.groupBy("scn_id", "step_name").agg(*columns)
    change = (F.col("after_median") - F.col("before_median")) / F.nullif("before_median", F.lit(0.0)) * 100
    return sides.select("scn_id", "step_name",
                        F.coalesce("before_durations", F.lit(0)).alias("before_durations"), "before_median",
                        F.coalesce("after_durations", F.lit(0)).alias("after_durations"), "after_median",
                        change.alias("change_pct"))


# Seconds below which a difference of durations is rounding.
NO_DIFFERENCE = 1e-6


def _middle(values: Column) -> Column:
    """Median of an array: its middle value or the mean of the two middle ones; null if it is empty."""
    ordered, size = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def _difference(a: Column, b: Column) -> Column:
    return F.when(F.abs(a - b) <= NO_DIFFERENCE, 0.0).otherwise(a - b)


def step_anomalies(steps: DataFrame, days: int = 28) -> DataFrame:
    """Each step's median duration per date against the medians of the ``days`` dates before.

    ``score`` is the distance to the baseline's median in units of its spread, the median distance of the
    baseline's values to their median. The window holds one row per date of a step.
    """
    d = F.col("duration")
    finite = named_steps(steps).where(d.isNotNull() & ~F.isnan(d) & (F.abs(d) != float("inf")))
    # One step of one scenario on one date is bounded by the run schedule.
    daily = finite.groupBy("scn_id", "step_name", F.to_date("planning_time").alias("date")).agg(
        F.median("duration").alias("median_duration"))
    before = (Window.partitionBy("scn_id", "step_name").orderBy(F.unix_date("date")).rangeBetween(-days, -1))
    base = (daily.withColumn("_base", F.collect_list("median_duration").over(before))
            .withColumn("baseline_median", _middle(F.col("_base"))))
    distances = F.transform("_base", lambda v: F.abs(_difference(v, F.col("baseline_median"))))
    return (base.withColumn("spread", _difference(_middle(distances), F.lit(0.0)))
            .select("scn_id", "step_name", "date", "median_duration",
                    F.size("_base").cast("long").alias("baseline_days"), "baseline_median", "spread",
                    F.when(F.col("spread") > 0,
                           _difference(F.col("median_duration"), F.col("baseline_median")) / F.col("spread"))
                    .alias("score")))


def step_row_distribution(steps: DataFrame) -> DataFrame:
    """Count and share of step rows by stored calendar columns."""
    dims = {
        "month": month_name("month"),
        "day_of_week": weekday_name("day_of_week"),
        "is_weekend": flag_text("is_weekend"),
        "part_of_day": flag_text("part_of_day"),
        "is_business_hour": flag_text("is_business_hour"),
    }
    long = _long_format(steps, dims, ["scn_id"]).where(F.col("value").isNotNull())
    counts = long.groupBy("scn_id", "dimension", "value").agg(F.count(F.lit(1)).alias("rows"))
    per_dim = Window.partitionBy("scn_id", "dimension")
    return counts.withColumn("share_pct", F.col("rows") * 100.0 / F.sum("rows").over(per_dim))


CALENDAR_DIMENSIONS = ["day", "hour", "part_of_day", "day_of_week", "month", "is_business_hour"]


def step_calendar_profiles(steps: DataFrame) -> DataFrame:
    """Raw durations per step profiled by stored calendar columns."""
    dims = {d: flag_text(d) for d in CALENDAR_DIMENSIONS}
    base = reuse(named_steps(steps).select("scn_id", "step_name", "duration", *CALENDAR_DIMENSIONS))
    stats = describe_profiles(base, ["scn_id", "step_name"],
                              lambda rows: _long_format(rows, dims, ["scn_id", "step_name", "duration"]),
                              ["scn_id", "step_name", "dimension", "value"], "duration", suffix="_duration")
    return stats.select("scn_id", "step_name", "dimension", "value",
                        F.col("n").alias("durations"), "mean_duration", "median_duration",
                        "min_duration", "max_duration")


def step_catalog(steps: DataFrame) -> DataFrame:
    return (named_steps(steps).groupBy("scn_id", "step_name")
            .agg(F.count(F.lit(1)).alias("rows")))


def queue_catalog(steps: DataFrame, queue_names: DataFrame) -> DataFrame:
    counts = (named_steps(steps).groupBy("scn_id", "step_name", "que_id")
              .agg(F.count(F.lit(1)).alias("rows")))
    return (attach_label(counts, queue_names, "que_id", "que_name", "que_label")
            .select("scn_id", "step_name", "que_id", "que_label", "rows"))


def queue_step_means(steps: DataFrame, queue_names: DataFrame) -> DataFrame:
    means = (named_steps(steps).groupBy("scn_id", "step_name", "que_id")
             .agg(F.count(F.lit(1)).alias("rows"), F.avg("duration").alias("mean_duration")))
    return (attach_label(means, queue_names, "que_id", "que_name", "que_label")
            .select("scn_id", "step_name", "que_id", "que_label", "rows", "mean_duration"))


def site_step_means(steps: DataFrame) -> DataFrame:
    return (named_steps(steps).groupBy("scn_id", "step_name", "sit_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("duration").alias("mean_duration")))


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int | None,
          rank: str = "rank") -> DataFrame:
    """Rank rows within ``group`` by ``order``; keep the first ``k`` when given.

    The groups here are already aggregates (queues of one step, steps of one
    scenario), so each window partition is small. Spark plans the limit as a
    per-group limit before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank, F.row_number().over(w))
    return ranked.where(F.col(rank) <= k) if k is not None else ranked


def slowest_queues(steps: DataFrame, queue_names: DataFrame, k: int = 10) -> DataFrame:
    means = queue_step_means(steps, queue_names).where(F.col("mean_duration").isNotNull())
    ranked = top_k(means, ["scn_id", "step_name"],
                   [F.col("mean_duration").desc(), F.col("que_id").asc()], k)
    return ranked.select("scn_id", "step_name", "rank", "que_id", "que_label", "mean_duration")


def slowest_sites(steps: DataFrame, k: int = 10) -> DataFrame:
    means = site_step_means(steps).where(F.col("mean_duration").isNotNull())
    ranked = top_k(means, ["scn_id", "step_name"],
                   [F.col("mean_duration").desc(), F.col("sit_id").asc()], k)
    return ranked.select("scn_id", "step_name", "rank", "sit_id", "mean_duration")


def step_ranking(steps: DataFrame) -> DataFrame:
    means = (named_steps(steps).groupBy("scn_id", "step_name")
             .agg(F.avg("duration").alias("mean_duration"))
             .where(F.col("mean_duration").isNotNull()))
    ranked = top_k(means, ["scn_id"], [F.col("mean_duration").desc(), F.col("step_name").asc()],
                   None)
    return ranked.select("scn_id", "step_name", "rank", "mean_duration")


def part_of_day_ranking(steps: DataFrame) -> DataFrame:
    means = (band_totals(steps, "part_of_day").groupBy("scn_id", "part_of_day")
             .agg(F.avg("total_duration").alias("mean_total")))
    ranked = top_k(means, ["scn_id"], [F.col("mean_total").desc(), F.col("part_of_day").asc()],
                   None)
    return ranked.select("scn_id", "part_of_day", "rank", "mean_total")


def choose_queues(labelled: DataFrame, labels: Sequence[str] = (),
                  prefixes: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``que_label`` is one of ``labels`` or starts with a prefix;
    all rows if neither is given."""
    if not labels and not prefixes:
        return labelled
    cond = F.lit(False)
    if labels:
        cond = cond | F.col("que_label").isin(list(labels))
    for p in prefixes:
        cond = cond | F.col("que_label").startswith(p)
    return labelled.where(cond)


def queue_step_summary(steps: DataFrame, queue_names: DataFrame, labels: Sequence[str] = (),
                       prefixes: Sequence[str] = ()) -> DataFrame:
    """Four statistics per step on all queues or those chosen by label; every id
    whose label is chosen is kept."""
    labelled = attach_label(named_steps(steps), queue_names, "que_id", "que_name", "que_label")
    kept = choose_queues(labelled, labels, prefixes)
    stats = describe(kept, ["scn_id", "step_name", "que_id", "que_label"], "duration",
                     suffix="_duration")
    return stats.select("scn_id", "step_name", "que_id", "que_label", "rows", "mean_duration",
                        "min_duration", "max_duration", "median_duration")


def queue_daily_step_means(steps: DataFrame, queue_names: DataFrame, labels: Sequence[str] = (),
                           prefixes: Sequence[str] = ()) -> DataFrame:
    """Daily mean per step on the chosen queues; days without steps have no row."""
    labelled = attach_label(named_steps(steps), queue_names, "que_id", "que_name", "que_label")
    kept = choose_queues(labelled, labels, prefixes)
    return (kept.groupBy("scn_id", "step_name", F.to_date("planning_time").alias("date"),
                         "que_id", "que_label")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("duration").alias("mean_duration")))


def holiday_execution_profile(totals: DataFrame, holiday_dates: DataFrame) -> DataFrame:
    """Executions and mean total per scenario, country and holiday flag.

    ``holiday_dates`` has one row per date with ``is_fr_holiday`` and
    ``is_tn_holiday``; dates without a row are not holidays.
    """
    daily = totals.withColumn("date", F.to_date("planning_time"))
    flagged = daily.join(holiday_dates, "date", "left")
    pairs = F.array(
        F.struct(F.lit("FR").alias("country"),
                 F.coalesce("is_fr_holiday", F.lit(False)).alias("is_holiday")),
        F.struct(F.lit("TN").alias("country"),
                 F.coalesce("is_tn_holiday", F.lit(False)).alias("is_holiday")))
    long = flagged.select("scn_id", "total_duration", F.explode(pairs).alias("_c"))
    return (long.groupBy("scn_id", F.col("_c.country").alias("country"),
                         F.col("_c.is_holiday").alias("is_holiday"))
            .agg(F.count(F.lit(1)).alias("executions"),
                 F.avg("total_duration").alias("mean_total")))
