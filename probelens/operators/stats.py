"""Mean, exact median, minimum and maximum per group, safe for huge groups.

Spark's exact ``median`` merges every distinct value of a group in one task.
A busy scenario can hold a third of all rows, so the median here is found
without gathering a group, by the same steps for every group:

1. One aggregation per group gives the count, mean, min and max.
2. The range of a group's values is cut into ``SPLIT`` equal buckets. An
   aggregation counts each bucket and keeps its smallest and largest value; it is
   combined before the shuffle, so a hot group is spread over every task. A
   window over the bucket totals, at most a few more than ``SPLIT`` rows a group,
   tells which buckets hold the two middle ranks.
3. If these are two buckets, or one with a single value, the median is known.
   Otherwise only the values of that bucket stay, and step 2 is repeated on them.

The smallest and largest value of a range never share a bucket, so every round
leaves fewer values. Usually two or three rounds are enough. The median of an even
count is the mean of the two middle values.

Where rows belong to several groups at once, such as an hour and a weekday, most groups
are small and the search would shuffle nearly every row again in each round.
``describe_profiles`` shuffles the rows once, before they are multiplied, and leaves only
the groups of very frequent keys to the search.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probelens.session import reuse, reused

# Value buckets per group and round.
SPLIT = 1024
# Rows of one key that a single task can describe whole.
ROWS_IN_ONE_TASK = 1_000_000


def _bucket(value: Column, low: Column, high: Column) -> Column:
    """Number of the value's bucket between ``low`` and ``high``.

    Infinite values and NaN, which Spark sorts last, have buckets of their own.
    Halves keep the width of the widest range finite.
    """
    largest = sys.float_info.max
    low = F.greatest(low, F.lit(-largest))
    high = F.least(high, F.lit(largest))
    width = F.nullif(high / 2 - low / 2, F.lit(0.0))
    place = F.coalesce(F.floor((value / 2 - low / 2) / width * SPLIT), F.lit(0))
    return (F.when(F.isnan(value), SPLIT + 1)
            .when(value > largest, SPLIT)
            .when(value < -largest, -1)
            .when(value == high, SPLIT - 1)
            .otherwise(F.least(place, F.lit(SPLIT - 1))))


def _place_ranks(values: DataFrame, keys: list[str]) -> DataFrame:
    """``_v1`` and ``_v2`` per group: the largest value of the bucket with rank
    ``_k1`` and the smallest of that with ``_k2``. If ``_v1`` is above ``_v2``, both
    ranks are in one bucket, and are then counted from its start."""
    totals = (values.groupBy(*keys, "_k1", "_k2",
                             _bucket(F.col("_v"), F.col("_lo"), F.col("_hi")).alias("_bucket"))
              .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_from"),
                   F.max("_v").alias("_to")))
    upto = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    totals = totals.withColumn("_end", F.sum("_c").over(upto))
    before = F.col("_end") - F.col("_c")

    def holds(rank: str) -> Column:
        return (before < F.col(rank)) & (F.col(rank) <= F.col("_end"))
    return totals.groupBy(*keys).agg(
        F.max(F.when(holds("_k1"), F.col("_to"))).alias("_v1"),
        F.min(F.when(holds("_k2"), F.col("_from"))).alias("_v2"),
        F.max(F.when(holds("_k1"), F.col("_k1") - before)).alias("_k1"),
        F.max(F.when(holds("_k2"), F.col("_k2") - before)).alias("_k2"))


def _medians(values: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """``_median`` of each group that has values."""
    n = F.col("_n")
    searched = summary.where(n > 0).select(
        *keys, F.floor((n + 1) / 2).alias("_k1"), (F.floor(n / 2) + 1).alias("_k2"),
        F.col("_min").alias("_lo"), F.col("_max").alias("_hi"))
    found = []
    with ExitStack() as copies:
        while not found or not searched.isEmpty():
            inside = values.join(searched, keys).where(F.col("_v").between(F.col("_lo"),
                                                                           F.col("_hi")))
            if found:
                inside = copies.enter_context(reused(inside))
                values = inside.select(*keys, "_v")
            placed = reuse(_place_ranks(inside, keys))
            known = F.col("_v1") <= F.col("_v2")
            found.append(placed.where(known).select(
                *keys, ((F.col("_v1") + F.col("_v2")) / 2).alias("_median")))
            searched = placed.where(~known).select(
                *keys, "_k1", "_k2", F.col("_v2").alias("_lo"), F.col("_v1").alias("_hi"))
    return reduce(DataFrame.unionByName, found)


def describe(df: DataFrame, keys: Sequence[str], value: str,
             prefix: str = "", suffix: str = "", bounded_groups: bool = False,
             materialize: bool = True) -> DataFrame:
    """One row per group of ``keys``.

    Columns: keys, ``rows`` (all rows), ``n`` (non-null values), then mean,
    median, min and max named ``{prefix}mean{suffix}`` and so on; the measures
    are null for a group without values. Rows with a null key are ignored.

    ``bounded_groups`` states that no group can grow with the history (for
    example one scenario on one day, bounded by its run schedule); the median
    is then Spark's exact one-pass ``median``.

    ``materialize=False`` tells that ``df`` is cheap to recompute (for example
    an explode of an already materialized table), so it is not written out
    before the passes. ``df`` is read before this returns, not later.
    """
    keys = list(keys)
    not_null_keys = F.lit(True)
    for k in keys:
        not_null_keys = not_null_keys & F.col(k).isNotNull()
    vals = (df.where(not_null_keys)
            .select(*keys, F.col(value).cast("double").alias("_v")))
    if bounded_groups:
        return (vals.groupBy(*keys)
                .agg(F.count(F.lit(1)).alias("rows"), F.count("_v").alias("n"),
                     F.avg("_v").alias(f"{prefix}mean{suffix}"),
                     F.median("_v").alias(f"{prefix}median{suffix}"),
                     F.min("_v").alias(f"{prefix}min{suffix}"),
                     F.max("_v").alias(f"{prefix}max{suffix}")))

    with ExitStack() as copies:
        if materialize:
            vals = copies.enter_context(reused(vals))
        summary = reuse(vals.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_rows"), F.count("_v").alias("_n"),
            F.avg("_v").alias("_mean"), F.min("_v").alias("_min"), F.max("_v").alias("_max")))
        middle = _medians(vals.where(F.col("_v").isNotNull()), summary, keys)

    return (summary.join(middle, keys, "left")
            .select(*keys, F.col("_rows").alias("rows"), F.col("_n").alias("n"),
                    F.col("_mean").alias(f"{prefix}mean{suffix}"),
                    F.col("_median").alias(f"{prefix}median{suffix}"),
                    F.col("_min").alias(f"{prefix}min{suffix}"),
                    F.col("_max").alias(f"{prefix}max{suffix}")))


def describe_profiles(rows: DataFrame, near: Sequence[str], profiles: Callable[[DataFrame], DataFrame],
                      keys: Sequence[str], value: str, suffix: str = "") -> DataFrame:
    """``describe`` of ``profiles(rows)``, which makes several rows of each row.

    ``near`` are those ``keys`` that ``rows`` already has. All groups of one value of ``near`` are described by
    one task, from rows shuffled once. Values with more than ``ROWS_IN_ONE_TASK`` rows, which are few, are spread
    over all tasks by ``describe``. ``rows`` are read several times before this returns and when the result is.
    """
    near = list(near)
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() // ROWS_IN_ONE_TASK)
    frequent = reuse(rows.groupBy(*near).agg(F.count(F.lit(1)).alias("_rows"))
                     .where(F.col("_rows") > ROWS_IN_ONE_TASK).select(*near))
    if frequent.isEmpty():
        return describe(profiles(rows.repartition(tasks, *near)), keys, value, suffix=suffix, bounded_groups=True)
    # At most one value of ``near`` per million rows.
    frequent = F.broadcast(frequent)
    others = rows.join(frequent, near, "left_anti").repartition(tasks, *near)
    return (describe(profiles(others), keys, value, suffix=suffix, bounded_groups=True)
            .unionByName(describe(profiles(rows.join(frequent, near, "left_semi")), keys, value, suffix=suffix,
                                  materialize=False)))
