"""How slow queues are in themselves, whatever runs on them.

The logarithm of a duration is taken as the sum of a value of its step and a value of its queue, fitted by
least squares. Steps are first summed up by step and queue, so the work no longer depends on the number
of rows. The values of the queues then solve a linear system that is never written out: conjugate gradients
only need its product with one vector, which is two joins and two sums. No list of queues is gathered anywhere.

Queues that share no step, not even through others, can't be compared, so they form groups, each with an
average of its own.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelens.operators.dimensions import attach_label
from probelens.operators.durations import named_steps
from probelens.session import reuse, reused

# The squared error left, as a part of that at the start.
TOLERANCE = 1e-20
STEP = ["scn_id", "step_name"]


def _cells(steps: DataFrame) -> DataFrame:
    """Steps per step and queue: their number and their part of the step's, and what exceeds the step's mean."""
    duration = F.col("duration")
    usable = named_steps(steps).where((duration > 0) & (duration < float("inf")))
    cells = usable.groupBy(*STEP, "que_id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.ln(duration)).alias("logs"))
    of_step = cells.groupBy(*STEP).agg(F.sum("n").alias("step_n"), F.sum("logs").alias("step_logs"))
    return cells.join(of_step, STEP).select(
        *STEP, "que_id", "n", (F.col("n") / F.col("step_n")).alias("part"),
        (F.col("logs") - F.col("n") * F.col("step_logs") / F.col("step_n")).alias("excess"))


def _spread(cells: DataFrame, vector: DataFrame, value: str, to_step, to_queue) -> DataFrame:
    """Carry ``value`` from the queues to their steps and back: ``que_id`` and ``back``."""
    through = cells.join(vector.select("que_id", value), "que_id").groupBy(*STEP).agg(to_step.alias("through"))
    return cells.join(through, STEP).groupBy("que_id").agg(to_queue.alias("back"))


def queue_groups(cells: DataFrame) -> DataFrame:
    """``group_id`` of each queue: the smallest queue that it shares a step with, directly or through others.

    Besides asking its neighbours, a queue takes over the group of the queue that its group is named
    after, so long chains close in few passes.
    """
    with ExitStack() as copies:
        groups = cells.select("que_id", F.col("que_id").alias("group_id")).distinct()
        while True:
            near = copies.enter_context(reused(
                _spread(cells, groups, "group_id", F.min("group_id"), F.min("through"))))
            named = near.select(F.col("que_id").alias("back"), F.col("back").alias("further"))
            after = copies.enter_context(reused(
                near.join(named, "back").select("que_id", F.col("further").alias("group_id"))))
            if after.join(groups, ["que_id", "group_id"], "left_anti").isEmpty():
                return reuse(after)
            groups = after


def _queue_values(cells: DataFrame) -> DataFrame:
    """``que_id``, its number of steps ``n`` and its fitted ``value``, up to a constant per group."""
    r, n, ap = F.col("r"), F.col("n"), F.col("ap")
    with ExitStack() as copies:
        state = copies.enter_context(reused(
            cells.groupBy("que_id").agg(F.sum("n").alias("n"), F.sum("excess").alias("r"))
            .select("que_id", "n", F.lit(0.0).alias("value"), "r", (r / n).alias("p"))))
        first = None
        while True:
            back = _spread(cells, state, "p", F.sum(F.col("part") * F.col("p")),
                           F.sum(F.col("n") * F.col("through")))
            moved = copies.enter_context(reused(
                state.join(back, "que_id").withColumn("ap", n * F.col("p") - F.col("back")).drop("back")))
            sums = moved.agg(F.sum(r * r / n), F.sum(F.col("p") * ap), F.sum(r * ap / n), F.sum(ap * ap / n)).first()
            error, curve, cross, square = (value or 0.0 for value in sums)
            first = error if first is None else first
            if error <= TOLERANCE * first or curve <= 0:
                return reuse(state.select("que_id", "n", "value"))
            length = error / curve
            turn = max(error - 2 * length * cross + length * length * square, 0.0) / error
            left = r - length * ap
            state = moved.select("que_id", "n", (F.col("value") + length * F.col("p")).alias("value"),
                                 left.alias("r"), (left / n + turn * F.col("p")).alias("p"))


def queue_speed_factors(steps: DataFrame, queue_names: DataFrame) -> DataFrame:
    """One row per queue: 1.2 means 20% slower than the average of its group over the same steps."""
    with reused(_cells(steps)) as cells:
        values = _queue_values(cells).join(queue_groups(cells), "que_id")
    means = values.groupBy("group_id").agg((F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean"))
    factors = values.join(means, "group_id").withColumn("factor", F.exp(F.col("value") - F.col("mean")))
    return (attach_label(factors, queue_names, "que_id", "que_name", "que_label")
            .select("que_id", "que_label", "group_id", F.col("n").alias("steps"), "factor"))
