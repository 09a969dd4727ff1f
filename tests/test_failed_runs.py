"""Unavailable runs find their steps however the two feeds interleave. Rows are made up for the tests."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timedelta

import pytest

from probelens.sources.tables import STATUS_RESULTS, STEP_RESULTS
from probelens.streaming.failed_runs import read_failed_runs, start_failed_runs

PLANNED = datetime(2024, 5, 1, 10)


def _step(rsl_id, name, duration, delay=60, que_id=1):
    return {"rsl_id": rsl_id, "scn_id": 1, "que_id": que_id, "sit_id": 1, "rsl_planningtime": str(PLANNED),
            "rsl_stepname": name, "rsl_duration": duration, "rsl_loaded_at": PLANNED + timedelta(seconds=delay)}


def _status(scs_id, status, delay=60, que_id=1):
    return {"scs_id": scs_id, "scn_id": 1, "que_id": que_id, "sit_id": 1, "scs_planningtime": str(PLANNED),
            "scs_status": status, "scs_loaded_at": PLANNED + timedelta(seconds=delay)}


# Steps 2 and 3 tie; step 5 is a second late; step 1 and run 1 come twice.
STEPS = [[_step(1, "open", 1.5), _step(3, "late tie", 9.0)],
         [_step(2, None, 9.0), _step(1, "open", 1.5, 120), _step(4, "no value", float("nan"), 7200)],
         [_step(5, "too late", 50.0, 7201), _step(6, "no value", None, que_id=2)]]
STATUSES = [[_status(1, 2), _status(2, 1)], [_status(1, 2, 90), _status(3, 2, 7200), _status(4, 2, 7201)],
            [_status(5, 2, que_id=2), _status(6, 2, que_id=3), _status(7, None)]]
EXPECTED = {(1, 1, 4, 19.5, None, 9.0), (3, 1, 4, 19.5, None, 9.0), (5, 2, 1, 0.0, None, None),
            (6, 3, 0, 0.0, None, None)}


@pytest.mark.parametrize("order", [["both", "both", "both"], ["steps"] * 3 + ["statuses"] * 3,
                                   ["statuses", "both", "steps", "steps", "statuses"]],
                         ids=["together", "steps first", "mixed"])
def test_interleaving_and_restarts_do_not_matter(spark, scratch, order):
    work = os.path.join(scratch, f"failed-{uuid.uuid4().hex}")
    feeds = {"steps": (iter(STEPS), STEP_RESULTS), "statuses": (iter(STATUSES), STATUS_RESULTS)}
    for name, (_, schema) in feeds.items():
        spark.createDataFrame([], schema).write.parquet(f"{work}/{name}/c=first")
    for k, landed in enumerate(order):
        for name in feeds if landed == "both" else [landed]:
            rows, schema = feeds[name]
            spark.createDataFrame(next(rows), schema).coalesce(1).write.parquet(f"{work}/{name}/c={k}")
        start_failed_runs(spark, f"{work}/statuses/*", f"{work}/steps/*", f"{work}/state",
                          f"{work}/checkpoint").awaitTermination()
    found = read_failed_runs(spark, f"{work}/state")
    assert {(r.scs_id, r.que_id, r.steps, r.total_duration, r.slowest_step, r.slowest_duration)
            for r in found.collect()} == EXPECTED
    assert found.count() == len(EXPECTED)
