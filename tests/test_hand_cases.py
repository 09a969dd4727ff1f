"""Small hand-worked cases, including odd rows: unparsable times, null
durations, unnamed queues, unknown status codes and forecast runs across days."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from probelens.functions.calendar import (is_business_hour_of_hour, is_month_end,
                                          part_of_day_of_hour)
from probelens.operators import availability as A
from probelens.operators import cleaning, dimensions
from probelens.operators import durations as D
from probelens.operators import intervals as I
from probelens.sources.tables import QUEUES, STATUS_RESULTS, STEP_RESULTS

T0 = dt.datetime(2024, 1, 1)


def _step(rid, scn, text, name, duration, que, sit):
    t = None
    try:
        t = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except (TypeError, ValueError):
        pass
    cal = (None,) * 7
    if t:
        part = 3
        if 6 <= t.hour <= 11:
            part = 0
        elif 12 <= t.hour <= 17:
            part = 1
        elif 18 <= t.hour <= 21:
            part = 2
        cal = (t.month, t.day, t.hour, t.weekday(), part, 8 <= t.hour <= 17, t.weekday() >= 5)
    return (rid, scn, que, sit, text, name, duration, *cal, T0 + dt.timedelta(days=10))


@pytest.fixture(scope="module")
def steps(spark):
    rows = [
        _step(1, 1, "2024-01-01 08:00:00", "login", 2.0, 10, 1),
        _step(2, 1, "2024-01-01 08:00:00", "search", 4.0, 10, 1),
        _step(3, 1, "2024-01-01 18:00:00", "login", 3.0, 11, 2),
        _step(4, 1, "2024-01-01 18:00:00", "search", 9.0, 11, 2),
        _step(5, 1, "2024-01-03 05:00:00", "login", 9.0, 10, 1),
        _step(6, 1, "2024-01-03 05:00:00", "login", 1.0, 99, 3),
        _step(7, 1, "2024-01-04 00:00:00", "login", 5.0, 10, 1),
        _step(8, 1, "2024-01-04 06:00:00", "login", 50.0, 10, 1),
        _step(9, 1, "not a time", "login", 7.0, 10, 1),
        _step(10, 2, "2024-01-01 08:00:00", "login", None, 10, 1),
        # A re-delivery of step 1, loaded later: it must not count twice.
        _step(1, 1, "2024-01-01 08:00:00", "login", 2.0, 10, 1)[:-1] + (T0 + dt.timedelta(days=11),),
    ]
    raw = spark.createDataFrame(rows, STEP_RESULTS)
    return cleaning.clean_steps(raw)


@pytest.fixture(scope="module")
def queue_names(spark):
    rows = [(10, "north", T0), (11, "south", T0), (11, "old south", T0 - dt.timedelta(days=5))]
    return dimensions.latest_queue_names(spark.createDataFrame(rows, QUEUES))


def test_cleaning_keeps_one_row_per_id_and_drops_bad_times(steps):
    ids = sorted(r.rsl_id for r in steps.collect())
    assert ids == [1, 2, 3, 4, 5, 6, 7, 8, 10]
    first = steps.where("rsl_id = 1").first()
    assert first.loaded_at == T0 + dt.timedelta(days=10)


def test_period_filter_reads_end_date_as_midnight(steps):
    default = D.period_filter(steps, "2024-01-01", "2024-01-04").where("scn_id = 1")
    assert sorted(r.rsl_id for r in default.collect()) == [1, 2, 3, 4, 5, 6, 7]
    whole = D.period_filter(steps, "2024-01-01", "2024-01-04", whole_end_day=True)
    assert 8 in [r.rsl_id for r in whole.collect()]


def test_execution_totals_and_daily_trend(spark, steps):
    period = D.period_filter(steps, "2024-01-01", "2024-01-04")
    totals = {(r.scn_id, r.planning_time): r.total_duration
              for r in D.execution_totals(period).collect()}
    scn1 = [totals[k] for k in sorted(k for k in totals if k[0] == 1)]
    assert scn1 == [6.0, 12.0, 10.0, 5.0]
    assert totals[(2, dt.datetime(2024, 1, 1, 8))] == 0.0
    names = spark.createDataFrame([(1, "Checkout")], "scn_id long, scn_name string")
    trend = D.daily_trend(D.execution_totals(period), names).where("scn_id = 1").orderBy("date")
    rows = trend.collect()
    assert [r.mean_total for r in rows] == [9.0, None, 10.0, 5.0]
    assert [r.executions for r in rows] == [2, 0, 1, 1]
    assert rows[0].median_total == 9.0 and rows[0].scn_name == "Checkout"


def test_duration_summary_peaks_and_ties(spark, steps):
    period = D.period_filter(steps, "2024-01-01", "2024-01-04")
    names = spark.createDataFrame([], "scn_id long, scn_name string")
    row = D.duration_summary(period, names).where("scn_id = 1").first()
    assert row.executions == 4 and row.whole_days == 2
    assert (row.highest_peak, row.highest_date) == (9.0, dt.date(2024, 1, 1))
    assert (row.lowest_peak, row.lowest_date) == (5.0, dt.date(2024, 1, 4))
    assert row.scn_name == "1"


def test_step_rows_by_weekday(steps):
    period = D.period_filter(steps, "2024-01-01", "2024-01-04").where("scn_id = 1")
    dist = {r.value: r.rows for r in D.step_row_distribution(period)
            .where("dimension = 'day_of_week'").collect()}
    assert dist == {"Monday": 4, "Wednesday": 2, "Thursday": 1}


def test_slowest_queues_and_queue_summary(steps, queue_names):
    period = D.period_filter(steps, "2024-01-01", "2024-01-04").where("scn_id = 1")
    top = D.slowest_queues(period, queue_names).where("step_name = 'login'").orderBy("rank")
    got = [(r.que_label, round(r.mean_duration, 6)) for r in top.collect()]
    assert got == [("north", round(16 / 3, 6)), ("south", 3.0), ("99", 1.0)]
    summary = D.queue_step_summary(period, queue_names, labels=["north"]) \
        .where("step_name = 'login'").first()
    assert (summary.min_duration, summary.max_duration, summary.median_duration) == (2.0, 9.0, 5.0)
    assert summary.mean_duration == pytest.approx(16 / 3)


@pytest.fixture(scope="module")
def statuses(spark):
    base = dict(month=1, day=1, hour=8, day_of_week=0, part_of_day=0, is_business_hour=True)
    rows = []
    sid = 0
    for que, code, n in [(10, 1, 15), (10, 2, 1), (99, 2, 2), (99, 0, 1)]:
        for _ in range(n):
            sid += 1
            text = f"2024-01-01 08:{sid:02d}:00"
            rows.append((sid, 1, que, 5, text, code, *base.values(), T0))
    raw = spark.createDataFrame(rows, STATUS_RESULTS)
    return cleaning.clean_statuses(raw)


def test_status_counts_and_shares(spark, statuses, queue_names):
    names = spark.createDataFrame([], "scn_id long, scn_name string")
    s = A.availability_summary(statuses, names).first()
    assert (s.available, s.not_available, s.unknown) == (15, 3, 1)
    decided = cleaning.decided_statuses(statuses)
    shares = A.status_shares(A.status_breakdowns(decided, queue_names)).where(
        "dimension = 'queue'")
    got = {(r.value, r.status_label): (r.pct, r.pct_label) for r in shares.collect()}
    assert got == {("north", "Available"): (93.75, "93.8%"),
                   ("north", "Not Available"): (6.25, "6.2%"),
                   ("99", "Not Available"): (100.0, "100.0%")}
    only_down = A.status_shares(A.status_breakdowns(decided, queue_names, ["Not Available"]))
    assert {r.value: r.pct for r in only_down.where("dimension = 'queue'").collect()} == \
        {"north": 100.0, "99": 100.0}


@pytest.fixture(scope="module")
def slots(spark):
    start = dt.datetime(2024, 1, 8)
    down = [(dt.datetime(2024, 1, 8, 23, 30), dt.datetime(2024, 1, 9, 0, 30)),
            (dt.datetime(2024, 1, 10, 6, 0), dt.datetime(2024, 1, 12, 12, 0))]
    rows = []
    for k in range(672):
        t = start + dt.timedelta(minutes=15 * k)
        status = 2 if any(a <= t < b for a, b in down) else 1
        rows.append((7, t, status))
    return spark.createDataFrame(rows, "scn_id long, slot timestamp_ntz, status int")


def test_runs_split_and_downtime(slots):
    runs = I.status_runs(slots).orderBy("x").collect()
    assert [(r.x2 - r.x) / 3600 for r in runs] == [23.5, 1, 29.5, 54, 60]
    pieces = I.split_long_runs(I.status_runs(slots))
    hours = [(r.x2 - r.x) / 3600 for r in pieces.orderBy("x").collect()]
    assert hours == [23.5, 1, 29.5, 6, 24, 24, 12, 24, 24]
    assert I.forecast_outlook(pieces).first().outlook == "mixed"
    week = {r.weekday: r.minutes for r in I.downtime_by_weekday(pieces).collect()}
    assert week["Monday"] == 60 and week["Wednesday"] == 1800 and week["Thursday"] == 1440
    assert week["Tuesday"] == 0 and week["Friday"] == 0 and len(week) == 7
    by_hour = {r.hour: r.minutes for r in I.downtime_by_hour(pieces).collect()}
    assert by_hour == {6: 360, 12: 2880, 23: 60}
    grid = I.downtime_heatmap(pieces).collect()
    cells = [getattr(r, d) for r in grid for d in
             ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")]
    assert len(cells) == 168 and sum(1 for c in cells if c) == 4 and sum(cells) == 3300
    report = I.downtime_report(pieces, slots.select("scn_id").distinct()
                               .withColumn("issued_at", F.lit(None).cast("timestamp_ntz")))
    r = report.first()
    assert (r.intervals, r.down_intervals, r.worst_weekday) == (9, 4, "Wednesday")
    assert r.first_down == dt.datetime(2024, 1, 8, 23, 30)


def test_calendar_boundaries(spark):
    hours = [0, 5, 6, 11, 12, 17, 18, 21, 22, 23]
    df = spark.createDataFrame([(h,) for h in hours], "h int")
    assert [r.p for r in df.select(part_of_day_of_hour("h").alias("p")).collect()] == \
        [3, 3, 0, 0, 1, 1, 2, 2, 3, 3]
    times = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 7, 59),), (dt.datetime(2024, 1, 1, 8, 0),),
         (dt.datetime(2024, 1, 1, 17, 59),), (dt.datetime(2024, 1, 1, 18, 0),)],
        "t timestamp_ntz")
    assert [r.b for r in times.select(is_business_hour_of_hour(F.hour("t")).alias("b"))
            .collect()] == [False, True, True, False]
    ends = spark.createDataFrame([(dt.datetime(2024, 2, 28),), (dt.datetime(2024, 2, 29),)],
                                 "t timestamp_ntz")
    assert [r.e for r in ends.select(is_month_end("t").alias("e")).collect()] == [False, True]


def test_single_statistic_and_selection_helpers(spark, steps):
    login = D.filter_step(D.filter_scenario(steps, 1), "login")
    medians = {r.step_name: r.median_duration for r in
               D.aggregate(login, ["step_name"], "duration", "median").collect()}
    # Login durations of scenario 1: 2, 3, 9, 1, 5 and 50.
    assert medians == {"login": (3.0 + 5.0) / 2}
    with pytest.raises(ValueError):
        D.aggregate(login, ["step_name"], "duration", "average")


def test_weekdays_sort_monday_first(spark):
    from probelens.functions.calendar import weekday_order
    df = spark.createDataFrame([("Sunday",), ("Monday",), ("Wednesday",)], "d string")
    assert [r.d for r in df.orderBy(weekday_order("d")).collect()] == \
        ["Monday", "Wednesday", "Sunday"]


def test_latest_names_ties_and_null_names(spark):
    rows = [(1, "alpha", T0), (1, "beta", T0), (1, "zeta", T0 - dt.timedelta(days=1)),
            (2, None, T0), (2, "named", T0 - dt.timedelta(days=1)),
            (3, None, T0), (4, "Épure", T0), (4, "Zulu", T0)]
    names = {r.que_id: r.que_name for r in
             dimensions.latest_queue_names(spark.createDataFrame(rows, QUEUES)).collect()}
    # Equal times: the greater name in code-point order wins ('É' sorts after 'Z').
    assert names == {1: "beta", 2: "named", 3: None, 4: "Épure"}
