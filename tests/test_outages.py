"""Outages across scenarios and both fact tables, on small hand-worked tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from probelens.operators import outages
from probelens.operators.availability import outage_episodes
from probelens.operators.outages import (joint_outages, outage_step_profile, recurring_outage_windows,
                                          site_outage_peaks)

STATUS = "scs_id long, scn_id long, que_id long, sit_id long, planning_time timestamp_ntz, status int"
STEPS = "scn_id long, que_id long, sit_id long, planning_time timestamp_ntz, step_name string, duration double"


def at(day, hour, minute=0):
    return datetime(2024, 5, day, hour, minute)


def peaks(spark, rows):
    decided = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], STATUS)
    found = site_outage_peaks(outage_episodes(decided), decided)
    return sorted(map(tuple, found.collect()))


def test_peaks_of_touching_nested_and_open_outages(spark):
    rows = [
        # Scenario 1 is down from 10 to 12 on queue 1, within that also on queue 2.
        (1, 1, 9, at(1, 10), 2), (1, 1, 9, at(1, 12), 1),
        (1, 2, 9, at(1, 11), 2), (1, 2, 9, at(1, 11, 30), 1),
        # Scenario 2 goes down at the moment that scenario 1 recovers, and never recovers.
        (2, 1, 9, at(1, 12), 2), (2, 1, 9, at(3, 1), 2),
        # Scenario 3 is down at the last moment of scenario 2 only.
        (3, 1, 9, at(3, 1), 2), (3, 1, 9, at(3, 2), 1),
        # Recovered at its own start: never open.
        (4, 1, 9, at(5, 1), 2), (4, 1, 9, at(5, 1), 1)]
    assert peaks(spark, rows) == [
        (9, date(2024, 5, 1), 1, at(1, 10), 2, 2),
        (9, date(2024, 5, 2), 1, at(2, 0), 1, 0),
        (9, date(2024, 5, 3), 2, at(3, 1), 2, 2)]
    assert peaks(spark, []) == []


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(1, 2), st.integers(1, 2),
                          st.integers(0, 70), st.integers(1, 2)), min_size=1, max_size=25))
def test_peaks_equal_brute_force(spark, drawn):
    rows = [(scn, que, sit, at(1, 0) + timedelta(hours=hour), status)
            for scn, que, sit, hour, status in drawn]
    open_hours = {}
    tick = timedelta(microseconds=1)
    for place in {(r[0], r[1], r[2]) for r in rows}:
        runs = sorted((r[3], i, r[4]) for i, r in enumerate(rows) if r[:3] == place)
        start = last = None
        for when, _, status in [*runs, (None, None, 1)]:
            if status == 2:
                start, last = start or when, when
            elif start:
                open_hours.setdefault((place[2], place[0]), []).append((start, when or last + tick))
                start = None
    expected = {}
    for hour in range(72):
        moment = at(1, 0) + timedelta(hours=hour)
        for sit in (1, 2):
            down = [scn for (site, scn), spans in open_hours.items()
                    if site == sit and any(a <= moment < b for a, b in spans)]
            best = expected.get((sit, moment.date()), (0, None))[0]
            if len(down) > best:
                expected[sit, moment.date()] = (len(down), moment)
    assert {row[:2]: row[2:4] for row in peaks(spark, rows)} == expected


def test_step_profile_counts_a_run_once(spark):
    steps = spark.createDataFrame([
        (1, 1, 1, at(1, 1), "login", 2.0), (1, 1, 1, at(1, 1), "login", 4.0),
        (1, 1, 1, at(1, 1), "pay", None),
        (1, 1, 1, at(1, 2), "login", 8.0), (1, 1, 1, at(1, 2), None, 1.0),
        (1, 1, 1, at(1, 3), None, 1.0),
        (1, 2, 1, at(1, 1), "other queue", 1.0)], STEPS)
    decided = spark.createDataFrame([
        (1, 1, 1, 1, at(1, 1), 1), (2, 1, 1, 1, at(1, 1), 1),
        (3, 1, 1, 1, at(1, 2), 1), (4, 1, 1, 1, at(1, 2), 2),
        (5, 1, 1, 1, at(1, 3), 2), (6, 1, 1, 1, at(1, 4), 2)], STATUS)
    found = sorted(map(tuple, outage_step_profile(steps, decided).collect()))
    assert found == [(1, "login", 1, 1, 3.0, 2, 1, 8.0), (1, "pay", 1, 1, None, 2, 0, None)]
    assert outage_step_profile(steps, decided.limit(0)).isEmpty()


def test_joint_outages_share_time_on_any_queue(spark):
    rows = [
        # Scenario 1 is down from 10:30 to 12:00, its middle half hour on two queues.
        (1, 1, 9, at(1, 10, 30), 2), (1, 1, 9, at(1, 11, 30), 1),
        (1, 2, 8, at(1, 11), 2), (1, 2, 8, at(1, 12), 1),
        # Scenario 2 from 11:45 over midnight; scenario 3 only touches scenario 1.
        (2, 1, 9, at(1, 11, 45), 2), (2, 1, 9, at(2, 0, 15), 1),
        (3, 1, 9, at(1, 10), 2), (3, 1, 9, at(1, 10, 30), 1),
        # Never recovers after its only run: down for no time.
        (4, 1, 9, at(1, 11), 2)]
    decided = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], STATUS)
    assert list(map(tuple, joint_outages(outage_episodes(decided)).collect())) == [
        (1, 2, 15.0, 90.0, 750.0, 15 / 825)]


def test_windows_go_on_from_sunday_to_monday(spark):
    monday = datetime(2024, 4, 1)
    runs = [(1, monday + timedelta(weeks=w, hours=h), 2) for w in range(3) for h in (-1, 0, 1, 30)]
    runs += [(1, monday + timedelta(weeks=w, hours=50), 1 + w % 2) for w in range(6)]  # down half of the dates
    runs += [(2, monday + timedelta(hours=h), 2) for h in range(3 * 168)]
    decided = spark.createDataFrame(runs, "scn_id long, planning_time timestamp_ntz, status int")
    assert sorted(map(tuple, recurring_outage_windows(decided).collect())) == [
        (1, "Sunday", 23, 3, 9, 9), (1, "Tuesday", 6, 1, 3, 3), (2, "Monday", 0, 168, 504, 504)]


def test_joint_outages_sum_each_pair_once_in_blocks(spark, monkeypatch):
    # Made-up outages: 30 scenarios, each down for the first hours of 40 days, compared in blocks of about 4.
    monkeypatch.setattr(outages, "BLOCK_SCENARIOS", 4)
    episodes = spark.range(30 * 40).selectExpr(
        "id % 30 AS scn_id", "timestamp_ntz'2024-03-01 00:00:00' + make_dt_interval(CAST(id / 30 AS INT)) AS start_time") \
        .selectExpr("scn_id", "start_time", "start_time AS end_time",
                    "start_time + make_dt_interval(0, 0, CAST(scn_id + 1 AS INT) * 10) AS recovered_at")
    pairs = joint_outages(episodes)
    # Pairs are never dealt out hour by hour: no join multiplies the pieces.
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapGroupsInPandas" in plan and "hour" not in plan
    got = {(r.scn_a, r.scn_b): (r.both_minutes, r.a_minutes, r.b_minutes) for r in pairs.collect()}
    assert got == {(a, b): (400.0 * (a + 1), 400.0 * (a + 1), 400.0 * (b + 1))
                   for a in range(30) for b in range(a + 1, 30)}
