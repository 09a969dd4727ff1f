"""Reference SQL (DuckDB) for the jobs in ``probelens.plans.reports``."""

from probelens.plans.inputs_sql import INPUT_CTES

_CALENDAR = """
  SELECT *, 'all' AS dimension, 'all' AS value FROM {0}
  UNION ALL SELECT *, 'date', strftime(planning_time, '%Y-%m-%d') FROM {0}
  UNION ALL SELECT *, 'hour', CAST(hour(planning_time) AS VARCHAR) FROM {0}
  UNION ALL SELECT *, 'weekday', dayname(planning_time) FROM {0}
  UNION ALL SELECT *, 'month', monthname(planning_time) FROM {0}"""

SCENARIO_PERIOD_REPORT_SQL = INPUT_CTES + r""",
executions AS (
  SELECT planning_time, coalesce(sum(duration), 0) AS total FROM clean_steps
  WHERE scn_id = 7 AND planning_time BETWEEN TIMESTAMP '2024-03-01' AND TIMESTAMP '2024-05-31'
  GROUP BY planning_time),
runs AS (
  SELECT planning_time, status FROM decided
  WHERE scn_id = 7 AND planning_time BETWEEN TIMESTAMP '2024-03-01' AND TIMESTAMP '2024-05-31'),
speed AS (
  SELECT dimension, value, count(*) AS executions, avg(total) AS mean_total, median(total) AS median_total
  FROM (""" + _CALENDAR.format("executions") + r""") GROUP BY ALL),
counts AS (
  SELECT dimension, value, count(*) FILTER (WHERE status = 1) AS available,
    count(*) FILTER (WHERE status = 2) AS not_available
  FROM (""" + _CALENDAR.format("runs") + r""") GROUP BY ALL)
SELECT dimension, value, coalesce(executions, 0) AS executions, mean_total, median_total,
  coalesce(available, 0) AS available, coalesce(not_available, 0) AS not_available,
  available * 100.0 / (available + not_available) AS availability_pct
FROM speed FULL JOIN counts USING (dimension, value)
"""

DAILY_REPORT_SQL = INPUT_CTES + r""",
executions AS (
  SELECT scn_id, planning_time, coalesce(sum(duration), 0.0) AS total FROM clean_steps GROUP BY ALL),
speed AS (
  SELECT scn_id, CAST(planning_time AS DATE) AS date, count(*) AS executions, avg(total) AS mean_total
  FROM executions GROUP BY ALL),
runs AS (
  SELECT scn_id, CAST(planning_time AS DATE) AS date, count(*) FILTER (WHERE status = 1) AS available,
    count(*) FILTER (WHERE status = 2) AS not_available
  FROM decided GROUP BY ALL)
SELECT scn_id, date, coalesce(executions, 0) AS executions, mean_total,
  coalesce(available, 0) AS available, coalesce(not_available, 0) AS not_available
FROM speed FULL JOIN runs USING (scn_id, date)
"""
