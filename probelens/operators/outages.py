"""Outages across queues, scenarios and sites, over the episodes of ``outage_episodes``.

An outage is open from its first unavailable run until the run that recovers it, that moment
excluded. Without a recovery it is open up to and including its last unavailable run. Times are
exact to the microsecond, so such an end is written as the microsecond after it and every outage
is a half-open span.

Spans are cut at midnight first. Every later window then holds one date of one site or scenario,
never its history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelens.functions.calendar import weekday_index, weekday_name
from probelens.session import reuse


def open_spans(episodes: DataFrame, last_included: bool = True) -> DataFrame:
    """``episodes`` with the half-open span [``opened``, ``closed``) of each; empty ones go.

    ``last_included`` tells whether an outage without a recovery includes its last moment.
    """
    last = F.col("end_time")
    if last_included:
        last = last + F.expr("INTERVAL 0.000001 SECONDS")
    return (episodes.withColumns({"opened": F.col("start_time"),
                                  "closed": F.coalesce(F.col("recovered_at"), last)})
            .where(F.col("opened") < F.col("closed")))


def daily_pieces(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each span cut at midnight: ``keys``, ``date``, and the piece [``opened``, ``closed``)."""
    last_moment = F.col("closed") - F.expr("INTERVAL 0.000001 SECONDS")
    dates = F.sequence(F.to_date("opened"), F.to_date(last_moment))
    midnight = F.col("date").cast("timestamp_ntz")
    return (spans.select(*keys, "opened", "closed", F.explode(dates).alias("date"))
            .select(*keys, "date", F.greatest("opened", midnight).alias("opened"),
                    F.least(F.col("closed"), midnight + F.expr("INTERVAL 1 DAY")).alias("closed")))


def merged_pieces(pieces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pieces of one date that overlap or touch, joined into one: time under several counts once."""
    day = Window.partitionBy(*keys, "date").orderBy("opened", "closed")
    before = F.max("closed").over(day.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(before.isNull() | (F.col("opened") > before), 1).otherwise(0)
    return (pieces.withColumn("_starts", starts)
            .withColumn("_group", F.sum("_starts").over(
                day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy(*keys, "date", "_group")
            .agg(F.min("opened").alias("opened"), F.max("closed").alias("closed"))
            .drop("_group"))


def site_outage_peaks(episodes: DataFrame, decided: DataFrame) -> DataFrame:
    """Per site and date, the most scenarios that were down at one moment.

    A scenario is down at a site while an outage of it is open there, on whichever queue. The
    beginnings and ends of a date are summed by moment before they are put in order, so the window
    holds no more rows than a date has moments at which something changes.
    """
    down = merged_pieces(daily_pieces(open_spans(episodes), ["sit_id", "scn_id"]),
                         ["sit_id", "scn_id"])
    changes = F.array(
        F.struct(F.col("opened").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("closed").alias("moment"), F.lit(-1).alias("change")))
    moments = (down.select("sit_id", "date", F.inline(changes))
               .groupBy("sit_id", "date", "moment").agg(F.sum("change").alias("change")))
    so_far = Window.partitionBy("sit_id", "date").orderBy("moment").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    peaks = (moments.withColumn("down", F.sum("change").over(so_far))
             .groupBy("sit_id", "date")
             .agg(F.min(F.struct((-F.col("down")).alias("fewest"), "moment")).alias("_peak")))
    counts = (down.groupBy("sit_id", "date", "scn_id").agg(F.lit(1).alias("one"))
              .groupBy("sit_id", "date").agg(F.count("one").alias("down_scenarios")))
    active = (decided.select("sit_id", F.to_date("planning_time").alias("date"), "scn_id").distinct()
              .groupBy("sit_id", "date").agg(F.count(F.lit(1)).alias("active_scenarios")))
    return (peaks.join(counts, ["sit_id", "date"]).join(active, ["sit_id", "date"], "left")
            .select("sit_id", "date", (-F.col("_peak.fewest")).alias("peak_scenarios"),
                    F.col("_peak.moment").alias("peak_at"), "down_scenarios",
                    F.coalesce("active_scenarios", F.lit(0)).alias("active_scenarios")))


MICROSECONDS_PER_MINUTE = 60_000_000


def _length(opened: str | Column, closed: str | Column) -> Column:
    """Whole microseconds of a span, so that sums are exact."""
    return F.timestamp_diff("MICROSECOND", opened, closed)


# Scenarios compared with each other in one task: a table of 8 MB.
BLOCK_SCENARIOS = 1024


def _comparison() -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """The comparison of two blocks; as an inner function it reaches workers without this package."""
    def common_downtime(blocks: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        """Microseconds that each scenario of one block was down together with each of another."""
        sides = []
        for block in blocks:
            own = pieces[pieces["own"] == block].sort_values(["day", "scn_id"])
            ids, first, place = np.unique(own["scn_id"], return_index=True, return_inverse=True)
            sides.append((ids, own["total"].to_numpy()[first], place,
                          *(own[c].to_numpy() for c in ("day", "opened", "closed"))))
        (ids_a, total_a, *a), (ids_b, total_b, *b) = sides
        both = np.zeros((len(ids_a), len(ids_b)), dtype=np.int64)
        for day in np.intersect1d(a[1], b[1]):
            (place_a, _, opened_a, closed_a), (place_b, _, opened_b, closed_b) = (
                [column[slice(*np.searchsorted(side[1], [day, day + 1]))] for column in side] for side in (a, b))
            common = np.minimum.outer(closed_a, closed_b) - np.maximum.outer(opened_a, opened_b)
            # A scenario's pieces of a day are neighbours; they are added up first.
            starts_a, starts_b = (np.flatnonzero(np.diff(place, prepend=-1)) for place in (place_a, place_b))
            common = np.add.reduceat(np.add.reduceat(common.clip(0), starts_a, axis=0), starts_b, axis=1)
            both[np.ix_(place_a[starts_a], place_b[starts_b])] += common
        if blocks[0] == blocks[1]:
            both = np.triu(both, 1)
        i, j = np.nonzero(both)
        return pd.DataFrame({"scn_a": ids_a[i], "scn_b": ids_b[j], "both": both[i, j],
                             "a": total_a[i], "b": total_b[j]})
    return common_downtime


def joint_outages(episodes: DataFrame) -> DataFrame:
    """Pairs of scenarios that were down at the same time, how long, and how alike their downtimes are.

    A scenario is down while an outage of it lasts, on whichever queue and site. Scenarios are dealt into blocks,
    and each pair of blocks is compared in one task, day by day. So a pair of scenarios is one sum in a table from
    the start, not a row for every hour in which both were down.
    """
    down = reuse(merged_pieces(daily_pieces(open_spans(episodes, last_included=False), ["scn_id"]), ["scn_id"])
                 .where(F.col("scn_id").isNotNull())
                 .select("scn_id", F.unix_date("date").alias("day"),
                         *(_length(F.lit("1970-01-01").cast("timestamp_ntz"), c).alias(c)
                           for c in ("opened", "closed"))))
    total = down.groupBy("scn_id").agg(F.sum(F.col("closed") - F.col("opened")).alias("total"))
    blocks = -(-total.count() // BLOCK_SCENARIOS) or 1
    own, other = F.pmod(F.xxhash64("scn_id"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    pairs = (down.join(total, "scn_id").select("*", own.alias("own"), other.alias("other"))
             .groupBy(F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))
             .applyInPandas(_comparison(), "scn_a long, scn_b long, both long, a long, b long"))
    ordered = F.col("scn_a") < F.col("scn_b")
    both, a, b = F.col("both"), F.col("a"), F.col("b")
    return pairs.select(
        F.least("scn_a", "scn_b").alias("scn_a"), F.greatest("scn_a", "scn_b").alias("scn_b"),
        *((minutes / MICROSECONDS_PER_MINUTE).alias(f"{name}_minutes") for name, minutes in (
            ("both", both), ("a", F.when(ordered, a).otherwise(b)), ("b", F.when(ordered, b).otherwise(a)))),
        (both / (a + b - both)).alias("likeness"))


WEEK_HOURS = 168


def recurring_outage_windows(decided: DataFrame, least_dates: int = 3) -> DataFrame:
    """Hours of the week in which a scenario is regularly down, neighbouring ones joined into windows.

    An hour of the week is regular if it has at least ``least_dates`` dates with an unavailable run, and they are
    more than half of its dates with a run. The week is a circle: Monday hour 0 follows Sunday hour 23.
    """
    t = F.col("planning_time")
    cell = weekday_index(t) * 24 + F.hour(t)
    dates = decided.groupBy("scn_id", cell.alias("cell"), F.to_date(t).alias("date")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("status") == 2).alias("down_runs"))
    regular = (dates.groupBy("scn_id", "cell")
               .agg(F.count(F.lit(1)).alias("dates"), F.count_if(F.col("down_runs") > 0).alias("down_dates"),
                    F.sum("runs").alias("runs"), F.sum("down_runs").alias("down_runs"))
               .where((F.col("down_dates") >= least_dates) & (F.col("down_dates") * 2 > F.col("dates"))))
    # At most one row per hour of the week and scenario from here on.
    scenario = Window.partitionBy("scn_id")
    chains = (regular.withColumn("chain", F.col("cell") - F.row_number().over(scenario.orderBy("cell")))
              .groupBy("scn_id", "chain")
              .agg(F.min("cell").alias("first"), F.max("cell").alias("last"), F.count(F.lit(1)).alias("hours"),
                   F.sum("runs").alias("runs"), F.sum("down_runs").alias("down_runs")))
    over_midnight = F.max(F.when(F.col("last") == WEEK_HOURS - 1, F.col("first"))).over(scenario)
    first = F.when(F.col("first") == 0, F.coalesce(over_midnight, F.lit(0))).otherwise(F.col("first"))
    return (chains.withColumn("start", first).groupBy("scn_id", "start")
            .agg(*(F.sum(c).alias(c) for c in ("hours", "runs", "down_runs")))
            .select("scn_id", weekday_name(F.floor(F.col("start") / 24)).alias("start_weekday"),
                    (F.col("start") % 24).cast("int").alias("start_hour"),
                    F.col("hours").cast("int").alias("hours"), "runs", "down_runs"))


RUN_KEY = ["scn_id", "que_id", "sit_id", "planning_time"]


def outage_step_profile(steps: DataFrame, decided: DataFrame) -> DataFrame:
    """How often unavailable and available runs reach each step, and how long it takes them.

    A run is one scenario, queue, site and planning time found in both tables; it is down if any of
    its statuses is. Statuses are reduced to one row a run before the join, so repeated ones multiply
    nothing. The steps are dealt by run once, which spreads a busy scenario over all tasks; the runs
    of a scenario are counted on one marked row each.
    """
    runs = decided.groupBy(*RUN_KEY).agg((F.max("status") == 2).alias("down"))
    per_step = (steps.select(*RUN_KEY, "step_name", "duration").join(runs, RUN_KEY)
                .groupBy(*RUN_KEY, "step_name", "down")
                .agg(F.sum("duration").alias("total"), F.count("duration").alias("durations")))
    run = Window.partitionBy(*RUN_KEY).orderBy("step_name")
    marked = per_step.withColumn("first", F.row_number().over(run) == 1)
    down, up = F.col("down"), ~F.col("down")

    def measures(kind: str, is_kind) -> list:
        return [F.count_if(is_kind & F.col("first")).alias(f"{kind}_first"),
                F.count_if(is_kind).alias(f"{kind}_reached"),
                (F.sum(F.when(is_kind, F.col("total")))
                 / F.nullif(F.sum(F.when(is_kind, F.col("durations"))), F.lit(0)))
                .alias(f"{kind}_mean")]
    profile = marked.groupBy("scn_id", "step_name").agg(*measures("up", up), *measures("down", down))
    # One row per step name: a scenario has few of them.
    scenario = Window.partitionBy("scn_id")
    return (profile.withColumns({f"{kind}_runs": F.sum(f"{kind}_first").over(scenario)
                                 for kind in ("up", "down")})
            .where(F.col("step_name").isNotNull())
            .select("scn_id", "step_name", "up_runs", "up_reached", "up_mean",
                    "down_runs", "down_reached", "down_mean"))
