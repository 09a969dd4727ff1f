"""Reference SQL (DuckDB) for the forecast jobs in ``probelens.plans.forecast``.

Jobs that depend on the trained model (scoring, the model-routed part of the
forecast and the backtest) have no SQL; their tests check laws instead.
"""

from probelens.plans.inputs_sql import INPUT_CTES

# Runs of the latest issued forecast per scenario, and their one-day pieces.
_INTERVALS = r""",
latest AS (SELECT scn_id, max(issued_at) AS issued_at FROM status_forecasts GROUP BY scn_id),
fslots AS (
  SELECT DISTINCT f.fc_id, f.scn_id, f.slot_start, f.predicted_class + 1 AS status
  FROM status_forecasts f JOIN latest USING (scn_id, issued_at)),
marked AS (
  SELECT *, CASE WHEN lag(status) OVER w IS NULL OR lag(status) OVER w <> status
                 THEN 1 ELSE 0 END AS chg
  FROM fslots WINDOW w AS (PARTITION BY scn_id ORDER BY slot_start)),
numbered AS (
  SELECT *, sum(chg) OVER (PARTITION BY scn_id ORDER BY slot_start
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM marked),
grouped AS (
  SELECT scn_id, run, min(slot_start) AS first_slot, max(slot_start) AS last_slot,
    any_value(status) AS status
  FROM numbered GROUP BY scn_id, run),
runs AS (
  SELECT scn_id, CAST(epoch(first_slot) AS BIGINT) AS x,
    coalesce(lead(CAST(epoch(first_slot) AS BIGINT)) OVER (PARTITION BY scn_id
                                                            ORDER BY first_slot),
             CAST(epoch(last_slot) AS BIGINT) + 900) AS x2,
    CAST(status AS INTEGER) AS status
  FROM grouped),
ends AS (
  SELECT scn_id, x, status, x2 - x >= 172800 AS is_long,
    unnest(CASE WHEN x2 - x >= 172800 THEN generate_series(x2, x + 1, -86400)
                ELSE [x2] END) AS e
  FROM runs),
pieces AS (
  SELECT scn_id, CASE WHEN is_long THEN greatest(x, e - 86400) ELSE x END AS x, e AS x2,
    status
  FROM ends),
down AS (
  SELECT scn_id, x, x2, make_timestamp(x * 1000000) AS start_time,
    make_timestamp(x2 * 1000000) AS end_time,
    dayname(make_timestamp(x * 1000000)) AS weekday,
    isodow(make_timestamp(x * 1000000)) - 1 AS weekday_index,
    CAST(hour(make_timestamp(x * 1000000)) AS INTEGER) AS hour,
    (x2 - x) / 60.0 AS minutes
  FROM pieces WHERE status = 2),
outlook AS (
  SELECT scn_id,
    CASE WHEN count(*) FILTER (WHERE status = 2) = 0 THEN 'available'
         WHEN count(*) FILTER (WHERE status = 1) = 0 THEN 'unavailable'
         ELSE 'mixed' END AS outlook,
    coalesce(sum((x2 - x) / 60.0) FILTER (WHERE status = 2), 0.0) AS down_minutes
  FROM pieces GROUP BY scn_id),
week AS (
  SELECT s.scn_id, w.weekday, CAST(w.weekday_index AS INTEGER) AS weekday_index,
    coalesce(sum(d.minutes), 0.0) AS minutes
  FROM (SELECT DISTINCT scn_id FROM pieces) s
  CROSS JOIN (SELECT * FROM (VALUES ('Monday', 0), ('Tuesday', 1), ('Wednesday', 2),
    ('Thursday', 3), ('Friday', 4), ('Saturday', 5), ('Sunday', 6)) t(weekday, weekday_index)) w
  LEFT JOIN down d ON d.scn_id = s.scn_id AND d.weekday = w.weekday
  GROUP BY s.scn_id, w.weekday, w.weekday_index)
"""

STATUS_RUNS_SQL = INPUT_CTES + _INTERVALS + r"""
SELECT scn_id, x, x2, status FROM runs
"""

SPLIT_LONG_RUNS_SQL = INPUT_CTES + _INTERVALS + r"""
SELECT scn_id, x, x2, status FROM pieces
"""

UNAVAILABLE_INTERVALS_SQL = INPUT_CTES + _INTERVALS + r"""
SELECT scn_id, x, x2, start_time, end_time, weekday, hour, minutes FROM down
"""

FORECAST_OUTLOOK_SQL = INPUT_CTES + _INTERVALS + r"""
SELECT scn_id, outlook, down_minutes FROM outlook
"""

DOWNTIME_BY_WEEKDAY_SQL = INPUT_CTES + _INTERVALS + r"""
SELECT scn_id, weekday, weekday_index, minutes FROM week
"""

DOWNTIME_WEEKDAY_SHARE_SQL = INPUT_CTES + _INTERVALS + r"""
SELECT scn_id, weekday, minutes, minutes * 100.0 / sum(minutes) OVER (PARTITION BY scn_id)
  AS share_pct
FROM week WHERE minutes > 0
"""

DOWNTIME_BY_HOUR_SQL = INPUT_CTES + _INTERVALS + r"""
SELECT scn_id, hour, sum(minutes) AS minutes FROM down GROUP BY ALL
"""

DOWNTIME_HEATMAP_SQL = INPUT_CTES + _INTERVALS + r""",
grid AS (
  SELECT scn_id, CAST(unnest(range(0, 24)) AS INTEGER) AS hour
  FROM (SELECT DISTINCT scn_id FROM pieces))
SELECT g.scn_id, g.hour,
  coalesce(sum(minutes) FILTER (WHERE weekday_index = 0), 0.0) AS monday,
  coalesce(sum(minutes) FILTER (WHERE weekday_index = 1), 0.0) AS tuesday,
  coalesce(sum(minutes) FILTER (WHERE weekday_index = 2), 0.0) AS wednesday,
  coalesce(sum(minutes) FILTER (WHERE weekday_index = 3), 0.0) AS thursday,
  coalesce(sum(minutes) FILTER (WHERE weekday_index = 4), 0.0) AS friday,
  coalesce(sum(minutes) FILTER (WHERE weekday_index = 5), 0.0) AS saturday,
  coalesce(sum(minutes) FILTER (WHERE weekday_index = 6), 0.0) AS sunday
FROM grid g LEFT JOIN down d ON d.scn_id = g.scn_id AND d.hour = g.hour
GROUP BY g.scn_id, g.hour
"""

FORECAST_DOWNTIME_REPORT_SQL = INPUT_CTES + _INTERVALS + r""",
counts AS (
  SELECT scn_id, count(*) AS intervals, count(*) FILTER (WHERE status = 2) AS down_intervals
  FROM pieces GROUP BY scn_id),
worst AS (
  SELECT scn_id, weekday AS worst_weekday FROM (
    SELECT *, row_number() OVER (PARTITION BY scn_id ORDER BY minutes DESC, weekday_index)
      AS rn FROM week WHERE minutes > 0) WHERE rn = 1),
firsts AS (SELECT scn_id, min(start_time) AS first_down FROM down GROUP BY scn_id)
SELECT o.scn_id, l.issued_at, o.outlook, c.intervals, c.down_intervals, o.down_minutes,
  w.worst_weekday, f.first_down
FROM outlook o JOIN counts c USING (scn_id) LEFT JOIN latest l USING (scn_id)
LEFT JOIN worst w USING (scn_id) LEFT JOIN firsts f USING (scn_id)
"""

CONSTANT_SCENARIOS_SQL = INPUT_CTES + r"""
SELECT scn_id, CAST(min(status) - 1 AS INTEGER) AS scs_status, count(*) AS runs
FROM decided GROUP BY scn_id HAVING min(status) = max(status)
"""

LATEST_SITES_SQL = INPUT_CTES + r"""
SELECT scn_id, arg_max(que_id, (planning_time, scs_id)) AS que_id,
  arg_max(sit_id, (planning_time, scs_id)) AS sit_id, max(planning_time) AS last_time
FROM clean_statuses GROUP BY scn_id
"""

_ROUTING = r""",
first_rows AS (
  SELECT scn_id, arg_min(que_id, row_no) AS que_id, arg_min(sit_id, row_no) AS sit_id
  FROM forecast_sites GROUP BY scn_id),
routing AS (
  SELECT f.scn_id, f.que_id, f.sit_id,
    CASE WHEN c.scn_id IS NOT NULL THEN 'constant' ELSE 'model' END AS route,
    CAST(c.scs_status + 1 AS INTEGER) AS constant_value
  FROM first_rows f LEFT JOIN constant_status c USING (scn_id)),
grid AS (
  SELECT scn_id, sit_id,
    unnest(generate_series(TIMESTAMP '2024-12-30 00:00:00', TIMESTAMP '2025-01-05 23:45:00',
                           INTERVAL 15 MINUTE)) AS slot
  FROM routing WHERE route = 'model')
"""

FORECAST_ROUTING_SQL = INPUT_CTES + _ROUTING + r"""
SELECT scn_id, que_id, sit_id, route, constant_value FROM routing
"""

FORECAST_GRID_SQL = INPUT_CTES + _ROUTING + r"""
SELECT scn_id, sit_id, slot FROM grid
"""

HOLIDAY_FLAGS_SQL = INPUT_CTES + r""",
dates AS (
  SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY))
              AS DATE) AS date)
SELECT d.date, coalesce(h.is_fr_holiday, false) AS is_fr_holiday,
  coalesce(h.is_tn_holiday, false) AS is_tn_holiday
FROM dates d LEFT JOIN holiday_days h USING (date)
"""

STATUS_FEATURES_SQL = INPUT_CTES + _ROUTING + r""",
training AS (SELECT * FROM decided WHERE planning_time < TIMESTAMP '2024-12-01 00:00:00'),
scn_places AS (
  SELECT scn_id, row_number() OVER (ORDER BY CAST(scn_id AS VARCHAR)) - 1 AS place
  FROM (SELECT DISTINCT scn_id FROM training)),
sit_places AS (
  SELECT sit_id, row_number() OVER (ORDER BY CAST(sit_id AS VARCHAR)) - 1 AS place
  FROM (SELECT DISTINCT sit_id FROM training))
SELECT g.scn_id, g.sit_id, g.slot, CAST(month(slot) AS INTEGER) AS month,
  CAST(day(slot) AS INTEGER) AS day, CAST(quarter(slot) AS INTEGER) AS quarter,
  CAST(slot AS DATE) = last_day(slot) AS is_month_end, day(slot) = 1 AS is_month_start,
  CAST(hour(slot) AS INTEGER) AS hour, CAST(minute(slot) AS INTEGER) AS minute,
  isodow(slot) >= 6 AS is_weekend,
  sin(2 * pi() * minute(slot) / 60) AS minute_sin,
  cos(2 * pi() * minute(slot) / 60) AS minute_cos,
  CAST(CASE WHEN hour(slot) < 6 THEN 3 WHEN hour(slot) < 12 THEN 0 WHEN hour(slot) < 18 THEN 1
            WHEN hour(slot) < 22 THEN 2 ELSE 3 END AS INTEGER) AS part_of_day,
  coalesce(h.is_tn_holiday, false) AS is_tn_holiday,
  coalesce(h.is_fr_holiday, false) AS is_fr_holiday,
  CAST(minute(slot) * minute(slot) AS INTEGER) AS minute_sq,
  ln(1 + minute(slot)) AS minute_log1p,
  hour(slot) BETWEEN 8 AND 17 AS is_business_hour,
  CAST(coalesce(c.place, (SELECT count(*) FROM scn_places)) AS INTEGER) AS scn_position,
  CAST(coalesce(p.place, (SELECT count(*) FROM sit_places)) AS INTEGER) AS sit_position
FROM grid g LEFT JOIN holiday_days h ON h.date = CAST(g.slot AS DATE)
LEFT JOIN scn_places c ON c.scn_id = g.scn_id LEFT JOIN sit_places p ON p.sit_id = g.sit_id
"""

CONSTANT_FORECAST_SQL = INPUT_CTES + _ROUTING + r"""
SELECT scn_id, CAST(1735516800 + 86400 * k AS BIGINT) AS x,
  CAST(1735516800 + 86400 * (k + 1) AS BIGINT) AS x2, constant_value AS status
FROM routing, range(0, 7) t(k) WHERE route = 'constant'
"""

STALE_LOOKUP_AUDIT_SQL = INPUT_CTES + _ROUTING + r""",
derived_constant AS (
  SELECT scn_id, CAST(min(status) - 1 AS VARCHAR) AS v
  FROM decided GROUP BY scn_id HAVING min(status) = max(status)),
derived_site AS (
  SELECT scn_id, CAST(arg_max(sit_id, (planning_time, scs_id)) AS VARCHAR) AS v
  FROM clean_statuses GROUP BY scn_id),
constant_cmp AS (
  SELECT 'constant' AS kind, coalesce(e.scn_id, d.scn_id) AS scn_id,
    CAST(e.scs_status AS VARCHAR) AS export_value, d.v AS derived_value
  FROM constant_status e FULL JOIN derived_constant d USING (scn_id)),
site_cmp AS (
  SELECT 'site' AS kind, coalesce(e.scn_id, d.scn_id) AS scn_id,
    CAST(e.sit_id AS VARCHAR) AS export_value, d.v AS derived_value
  FROM first_rows e FULL JOIN derived_site d USING (scn_id))
SELECT * FROM constant_cmp WHERE export_value IS DISTINCT FROM derived_value
UNION ALL
SELECT * FROM site_cmp WHERE export_value IS DISTINCT FROM derived_value
"""

# Every run is compared with every slot of its scenario.
ISSUED_FORECAST_ACCURACY_SQL = INPUT_CTES + r""",
issued AS (SELECT * FROM status_forecasts QUALIFY row_number() OVER (PARTITION BY fc_id) = 1),
pairs AS (
  SELECT i.scn_id, i.issued_at, i.predicted_class = 1 AS foretold, d.status = 2 AS down, i.probability
  FROM issued i JOIN decided d ON d.scn_id = i.scn_id AND d.planning_time >= i.slot_start
    AND d.planning_time < i.slot_start + INTERVAL 15 MINUTE),
scores AS (
  SELECT scn_id, issued_at, count(*) AS pairs, count(*) FILTER (WHERE foretold AND down) AS hits,
    count(*) FILTER (WHERE foretold AND NOT down) AS false_alarms,
    count(*) FILTER (WHERE NOT foretold AND down) AS missed,
    avg(CAST(foretold = down AS INTEGER)) AS accuracy,
    avg((probability - CAST(down AS INTEGER)) ** 2) FILTER (WHERE NOT isnan(probability)) AS brier
  FROM pairs GROUP BY ALL)
SELECT i.scn_id, i.issued_at, count(*) AS slots, coalesce(any_value(s.pairs), 0) AS pairs,
  coalesce(any_value(s.hits), 0) AS hits, coalesce(any_value(s.false_alarms), 0) AS false_alarms,
  coalesce(any_value(s.missed), 0) AS missed, any_value(s.accuracy) AS accuracy,
  any_value(s.brier) AS brier
FROM issued i LEFT JOIN scores s USING (scn_id, issued_at) GROUP BY i.scn_id, i.issued_at
"""
