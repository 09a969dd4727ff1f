"""Small inputs with results worked out by hand, with ties, nulls and empty groups."""

from __future__ import annotations

import datetime as dt

from probelens.operators import audits, dimensions
from probelens.operators import availability as A
from probelens.operators import durations as D
from probelens.sources.tables import STEP_RESULTS


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def rows_of(df, *columns):
    """The rows as tuples, in an order that allows nulls."""
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


def test_outages_span_midnight_and_end_at_the_next_available_run(spark):
    runs = [
        (1, 10, 5, "2024-01-01 08:00", 1, 1), (1, 10, 5, "2024-01-01 09:00", 2, 2),
        (1, 10, 5, "2024-01-01 23:00", 3, 2), (1, 10, 5, "2024-01-02 01:00", 4, 2),
        (1, 10, 5, "2024-01-04 02:00", 5, 1), (1, 10, 5, "2024-01-04 03:00", 6, 2),
        # At equal times the smaller run id comes first.
        (2, 10, 5, "2024-01-01 08:00", 7, 2), (2, 10, 5, "2024-01-01 08:00", 8, 1),
        (3, 10, 5, "2024-01-01 08:00", 9, 1),
    ]
    decided = spark.createDataFrame(
        [(a, b, c, at(t), i, s) for a, b, c, t, i, s in runs],
        "scn_id long, que_id long, sit_id long, planning_time timestamp_ntz, scs_id long, "
        "status int")
    got = rows_of(A.outage_episodes(decided), "scn_id", "start_time", "end_time", "down_runs",
                  "recovered_at")
    assert got == [
        (1, at("2024-01-01 09:00"), at("2024-01-02 01:00"), 3, at("2024-01-04 02:00")),
        (1, at("2024-01-04 03:00"), at("2024-01-04 03:00"), 1, None),
        (2, at("2024-01-01 08:00"), at("2024-01-01 08:00"), 1, at("2024-01-01 08:00")),
    ]


def test_unavailable_queues_add_up_ids_with_one_name_and_rank_ties_by_label(spark):
    counts = {10: (1, 1), 11: (0, 2), 12: (0, 1), 13: (1, 3)}  # available and not available
    decided = spark.createDataFrame(
        [(1, que, status) for que, n in counts.items() for status in (1, 2)
         for _ in range(n[status - 1])], "scn_id long, que_id long, status int")
    names = spark.createDataFrame([(10, "north"), (11, "north"), (13, "south")],
                                  "que_id long, que_name string")
    got = A.top_unavailable_queues(decided, names)
    assert rows_of(got) == [(1, 1, "12", 1, 1, 100.0), (1, 2, "north", 4, 3, 75.0),
                            (1, 3, "south", 4, 3, 75.0)]
    assert A.top_unavailable_queues(decided, names, 2).count() == 2


def test_monthly_and_daily_availability(spark):
    decided = spark.createDataFrame(
        [(1, at(t), s) for t, s in [("2024-01-30 08:00", 1), ("2024-01-30 09:00", 1),
                                    ("2024-01-30 10:00", 2), ("2024-01-30 11:00", 1),
                                    ("2024-02-01 00:00", 2)]],
        "scn_id long, planning_time timestamp_ntz, status int")
    assert rows_of(A.monthly_availability(decided)) == [
        (1, dt.date(2024, 1, 1), 3, 1, 75.0), (1, dt.date(2024, 2, 1), 0, 1, 0.0)]
    assert rows_of(A.daily_availability(decided), "date", "runs", "availability_pct") == [
        (dt.date(2024, 1, 30), 4, 75.0), (dt.date(2024, 1, 31), 0, None),
        (dt.date(2024, 2, 1), 1, 0.0)]


def test_stale_lookups_list_different_and_missing_values(spark):
    def lookup(*rows):
        return spark.createDataFrame(list(rows), "scn_id long, value string")
    got = audits.stale_lookups(lookup((1, "0"), (2, "1"), (3, "1")), lookup((1, "0"), (2, "0")),
                               lookup((1, "5")), lookup((1, "5"), (4, "6")))
    assert rows_of(got) == [("constant", 2, "1", "0"), ("constant", 3, "1", None),
                            ("site", 4, None, "6")]


def test_execution_profiles_pool_times_by_calendar(spark):
    totals = spark.createDataFrame(
        [(1, at("2024-01-01 08:00"), 2.0), (1, at("2024-01-08 08:30"), 4.0),
         (1, at("2024-02-01 09:00"), 12.0)],  # Monday, Monday, Thursday
        "scn_id long, planning_time timestamp_ntz, total_duration double")
    got = {(r.dimension, r.value): tuple(r)[3:] for r in D.execution_time_profiles(totals).collect()}
    pair, single = (2, 3.0, 3.0, 2.0, 4.0), (1, 12.0, 12.0, 12.0, 12.0)
    assert got == {
        ("hour", 8): pair, ("hour", 9): single, ("weekday", 0): pair, ("weekday", 3): single,
        ("month", 1): pair, ("month", 2): single, ("day", 1): (2, 7.0, 7.0, 2.0, 12.0),
        ("day", 8): (1, 4.0, 4.0, 4.0, 4.0)}


def test_band_profiles_total_each_band_of_an_execution(spark):
    first, second = at("2024-01-01 11:59"), at("2024-01-02 06:00")
    steps = spark.createDataFrame(
        [(1, first, 2.0, 0, True), (1, first, 3.0, 1, True), (1, first, 9.0, None, None),
         (1, second, None, 0, False)],
        "scn_id long, planning_time timestamp_ntz, duration double, part_of_day int, "
        "is_business_hour boolean")
    got = rows_of(D.execution_band_profiles(steps), "band", "band_value", "executions",
                  "mean_total", "max_total")
    assert got == [("is_business_hour", "false", 1, 0.0, 0.0),
                   ("is_business_hour", "true", 1, 5.0, 5.0),
                   ("part_of_day", "0", 2, 1.0, 2.0), ("part_of_day", "1", 1, 3.0, 3.0)]
    assert rows_of(D.part_of_day_ranking(steps)) == [(1, 0, 2, 1.0), (1, 1, 1, 3.0)]


def test_step_profiles_keep_groups_without_durations(spark):
    steps = spark.createDataFrame(
        [(1, "login", 2.0, 1, 8, 0, 0, 1, True), (1, "login", 4.0, 1, 9, 0, 0, 1, True),
         (1, "login", None, 2, 8, 0, 1, 1, True), (1, None, 7.0, 1, 8, 0, 0, 1, True)],
        "scn_id long, step_name string, duration double, day int, hour int, part_of_day int, "
        "day_of_week int, month int, is_business_hour boolean")
    got = {(r.dimension, r.value): (r.durations, r.median_duration)
           for r in D.step_calendar_profiles(steps).collect()}
    assert got == {("day", "1"): (2, 3.0), ("day", "2"): (0, None), ("hour", "8"): (1, 2.0),
                   ("hour", "9"): (1, 4.0), ("part_of_day", "0"): (2, 3.0),
                   ("day_of_week", "0"): (2, 3.0), ("day_of_week", "1"): (0, None),
                   ("month", "1"): (2, 3.0), ("is_business_hour", "true"): (2, 3.0)}


def test_step_lists_means_and_rankings(spark):
    day, later = at("2024-01-01 08:00"), at("2024-01-03 08:00")
    steps = spark.createDataFrame(
        [(1, "login", 2.0, 10, 5, day), (1, "login", 4.0, 11, 6, later), (1, "search", 3.0, 10, 5, day),
         (1, "logout", None, 10, 5, day), (1, None, 50.0, 10, 5, day)],
        "scn_id long, step_name string, duration double, que_id long, sit_id long, "
        "planning_time timestamp_ntz")
    names = spark.createDataFrame([(10, "north")], "que_id long, que_name string")
    assert rows_of(D.step_catalog(steps)) == [(1, "login", 2), (1, "logout", 1), (1, "search", 1)]
    assert rows_of(D.queue_catalog(steps, names)) == [
        (1, "login", 10, "north", 1), (1, "login", 11, "11", 1), (1, "logout", 10, "north", 1),
        (1, "search", 10, "north", 1)]
    assert rows_of(D.site_step_means(steps)) == [
        (1, "login", 5, 1, 2.0), (1, "login", 6, 1, 4.0), (1, "logout", 5, 1, None),
        (1, "search", 5, 1, 3.0)]
    assert rows_of(D.slowest_sites(steps, 1)) == [(1, "login", 1, 6, 4.0), (1, "search", 1, 5, 3.0)]
    # Equal means rank by name; a step without durations has no rank.
    assert rows_of(D.step_ranking(steps)) == [(1, "login", 1, 3.0), (1, "search", 2, 3.0)]
    assert rows_of(D.daily_peaks(steps)) == [(1, day.date(), 4, 50.0), (1, later.date(), 1, 4.0)]
    assert rows_of(D.queue_daily_step_means(steps, names, labels=["11"])) == [
        (1, "login", later.date(), 11, "11", 1, 4.0)]
    assert D.queue_daily_step_means(steps, names).count() == 4
    trend = D.step_daily_trend(steps).where("step_name = 'login'")
    assert rows_of(trend, "date", "rows", "median_duration") == [
        (day.date(), 1, 2.0), (dt.date(2024, 1, 2), 0, None), (later.date(), 1, 4.0)]


def test_names_missing_shared_and_resolved(spark):
    steps = spark.createDataFrame([(1,), (1,), (2,), (None,)], "que_id long")
    statuses = spark.createDataFrame([(3,), (2,)], "que_id long")
    queues = spark.createDataFrame([(2, "north"), (4, "north"), (5, None), (6, None)],
                                   "que_id long, que_name string")
    missing = dimensions.unnamed_ids(steps, statuses, queues, "que_id", "queue").where(
        "id is not null")
    assert rows_of(missing) == [("queue", 1, 2, 0), ("queue", 3, 0, 1)]
    assert rows_of(dimensions.shared_names(queues, "que_id", "que_name", "queue")) == [
        ("queue", "north", 2, 2)]
    labelled = spark.createDataFrame([(4, "north"), (2, "north"), (2, "north"), (7, "7")],
                                     "que_id long, label string")
    assert rows_of(dimensions.resolve_labels(labelled, "que_id", "label")) == [
        ("7", 7, 1), ("north", 2, 2)]


def test_invalid_rows_count_under_every_reason(spark):
    first, second = at("2024-03-01 10:00"), at("2024-03-02 10:00")
    good = (1, 1, 10, 5, "2024-03-01 08:00:00", "login", 2.0, 3, 1, 8, 4, 0, True, False)
    bad = (2, 1, 10, 5, "N/A", None, float("nan"), None, None, None, None, None, None, None)
    raw = spark.createDataFrame([(*good, first), (*good, second), (*bad, first)], STEP_RESULTS)
    got = rows_of(audits.step_invalid_rows(raw), "reason", "load_date", "rows")
    assert got == [("bad_time", first.date(), 1), ("null_calendar", first.date(), 1),
                   ("null_duration", first.date(), 1), ("null_step_name", first.date(), 1),
                   ("repeated_delivery", second.date(), 1)]
    outcomes = rows_of(audits.parse_outcomes(raw, "rsl_planningtime", "steps"))
    assert outcomes == [("steps", "both", 2), ("steps", "neither", 1)]


def test_lateness_and_calendar_audit(spark):
    planned = at("2024-03-01 08:00")
    clean = spark.createDataFrame(
        [(1, planned, planned + dt.timedelta(seconds=s), 3, 1, hour, 4, 0, True, weekend)
         for s, hour, weekend in [(7200.9, 8, False), (7201, 9, None)]],
        "scn_id long, planning_time timestamp_ntz, loaded_at timestamp_ntz, month int, day int, "
        "hour int, day_of_week int, part_of_day int, is_business_hour boolean, is_weekend boolean")
    assert rows_of(audits.late_arrivals(clean, "steps")) == [
        ("steps", 1, planned.date(), 2, 1, 7201)]
    found = {r.column_name: (r.rows, r.missing, r.mismatched)
             for r in audits.calendar_audit(clean).collect()}
    assert found["hour"] == (2, 0, 1) and found["is_weekend"] == (2, 1, 0)
    assert found["month"] == (2, 0, 0)
