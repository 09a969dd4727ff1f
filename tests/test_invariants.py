"""Results do not depend on the session time zone or the shuffle layout, and
summaries of the same forecast agree with each other."""

from __future__ import annotations

import pytest

from conftest import data_dir
from probelens.plans import availability, durations, forecast
from sql_compare import compare


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("job", [durations.step_duration_stats, durations.daily_duration_trend,
                                 availability.outage_episodes, forecast.split_long_runs,
                                 forecast.unavailable_intervals])
def test_results_ignore_time_zone_and_partitioning(spark, job):
    folder = data_dir("sf0.001")
    first = job(spark, folder)
    base = _rows(first)
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = _rows(job(spark, folder))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    # Sums taken in another order may differ in the last bit.
    assert compare(first.columns, other, first.columns, base) == []


def test_forecast_summaries_agree(spark):
    folder = data_dir("sf0.01")
    outlook = {r.scn_id: r.down_minutes for r in forecast.forecast_outlook(spark, folder).collect()}
    heat = {}
    for r in forecast.downtime_heatmap(spark, folder).collect():
        heat[r.scn_id] = heat.get(r.scn_id, 0.0) + sum(
            (r.monday, r.tuesday, r.wednesday, r.thursday, r.friday, r.saturday, r.sunday))
    week = {}
    for r in forecast.downtime_by_weekday(spark, folder).collect():
        week[r.scn_id] = week.get(r.scn_id, 0.0) + r.minutes
    hours = {}
    for r in forecast.downtime_by_hour(spark, folder).collect():
        hours[r.scn_id] = hours.get(r.scn_id, 0.0) + r.minutes
    assert outlook.keys() == heat.keys() == week.keys()
    for scn, minutes in outlook.items():
        assert heat[scn] == pytest.approx(minutes) and week[scn] == pytest.approx(minutes)
        assert hours.get(scn, 0.0) == pytest.approx(minutes)
    shares = {}
    for r in forecast.downtime_weekday_share(spark, folder).collect():
        shares[r.scn_id] = shares.get(r.scn_id, 0.0) + r.share_pct
    assert all(total == pytest.approx(100.0) for total in shares.values())


def test_status_shares_sum_to_100(spark):
    totals = {}
    for r in availability.status_shares(spark, data_dir("sf0.001")).collect():
        key = (r.scn_id, r.dimension, r.value)
        totals[key] = totals.get(key, 0.0) + r.pct
    assert totals and all(t == pytest.approx(100.0) for t in totals.values())


def test_name_tables_are_broadcast(spark):
    plan = durations.slowest_queues(spark, data_dir("sf0.001"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
