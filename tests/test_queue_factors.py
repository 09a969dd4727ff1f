"""Queue factors equal a dense least-squares fit. Durations here are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from probelens.operators.queue_factors import queue_speed_factors

STEPS = "scn_id long, step_name string, que_id long, duration double"


def _factors(spark, rows):
    names = spark.createDataFrame([(1, "first")], "que_id long, que_name string")
    found = queue_speed_factors(spark.createDataFrame(rows, STEPS), names).collect()
    assert len(found) == len({r.que_id for r in found})
    return {r.que_id: r for r in found}


def _dense(rows):
    """Groups by repeated merging, values by numpy's least squares."""
    rows = [r for r in rows if r[1] is not None and r[3] and 0 < r[3] < math.inf]
    steps, queues = sorted({r[:2] for r in rows}), sorted({r[2] for r in rows})
    group = {q: q for q in queues}
    for _ in queues:
        for step in steps:
            members = {group[r[2]] for r in rows if r[:2] == step}
            group = {q: min(members) if g in members else g for q, g in group.items()}
    matrix = np.zeros((len(rows), len(steps) + len(queues)))
    for k, r in enumerate(rows):
        matrix[k, steps.index(r[:2])] = matrix[k, len(steps) + queues.index(r[2])] = 1
    values = np.linalg.lstsq(matrix, np.log([r[3] for r in rows]), rcond=None)[0][len(steps):]
    value = dict(zip(queues, values))
    mean = {g: np.mean([value[r[2]] for r in rows if group[r[2]] == g]) for g in set(group.values())}
    return {q: (group[q], sum(r[2] == q for r in rows), math.exp(value[q] - mean[group[q]])) for q in queues}


def test_factors_equal_a_dense_fit(spark):
    rng = random.Random(5)
    # A chain of queues, each sharing one step with the next, a pair apart from them, and a queue on its own.
    rows = [(1, f"s{k}", q, (1 + k) * (1 + q % 3) * rng.uniform(0.5, 2.0))
            for k in range(1, 8) for q in (k, k + 1) for _ in range(rng.randint(1, 6))]
    rows += [(2, "s1", q, q * rng.uniform(0.5, 2.0)) for q in (20, 30, 30)] + [(3, "s1", 40, 7.0)]
    rows += [(1, None, 50, 1.0), (1, "s1", 50, 0.0), (1, "s1", 50, None), (1, "s1", 50, math.inf)]
    found, expected = _factors(spark, rows), _dense(rows)
    assert {q: (r.group_id, r.steps) for q, r in found.items()} == {q: e[:2] for q, e in expected.items()}
    assert {q: r.factor for q, r in found.items()} == pytest.approx({q: e[2] for q, e in expected.items()}, rel=1e-7)
    assert found[40].factor == pytest.approx(1.0) and (found[1].que_label, found[2].que_label) == ("first", "2")


def test_no_steps_give_no_factors(spark):
    assert _factors(spark, []) == {}
