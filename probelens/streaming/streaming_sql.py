"""Reference SQL (DuckDB) for the streaming jobs: the final tables they reach
after consuming every delivery, restated as batch queries over the raw tables."""

from probelens.plans.inputs_sql import INPUT_CTES

STREAMED_STEP_TABLE_SQL = INPUT_CTES + r"""
SELECT rsl_id, scn_id, que_id, sit_id, planning_time, step_name, duration, loaded_at
FROM clean_steps
"""

STREAMED_STATUS_TABLE_SQL = INPUT_CTES + r"""
SELECT scs_id, scn_id, que_id, sit_id, planning_time, status, loaded_at FROM clean_statuses
"""

STREAMED_HOURLY_AVAILABILITY_SQL = INPUT_CTES + r"""
SELECT scn_id, date_trunc('hour', planning_time) AS window_start,
  count(*) FILTER (WHERE status = 1) AS available,
  count(*) FILTER (WHERE status = 2) AS not_available
FROM decided
WHERE loaded_at <= date_trunc('hour', planning_time) + INTERVAL 3 HOUR
GROUP BY ALL
"""

STREAMED_EXECUTION_TOTALS_SQL = INPUT_CTES + r"""
SELECT scn_id, planning_time, count(*) AS steps, coalesce(sum(duration), 0.0) AS total_duration
FROM clean_steps WHERE loaded_at <= planning_time + INTERVAL 2 HOUR
GROUP BY ALL
"""

STREAMED_CURRENT_STATUS_SQL = INPUT_CTES + r""",
ordered AS (
  SELECT scn_id, que_id, planning_time, scs_id, status,
    last_value(status) OVER w AS final_status,
    max(planning_time) OVER (PARTITION BY scn_id, que_id) AS last_time
  FROM decided
  WINDOW w AS (PARTITION BY scn_id, que_id ORDER BY planning_time, scs_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
boundary AS (
  SELECT scn_id, que_id, max((planning_time, scs_id)) FILTER (WHERE status <> final_status)
    AS bnd
  FROM ordered GROUP BY scn_id, que_id)
SELECT o.scn_id, o.que_id, CAST(any_value(final_status) AS INTEGER) AS status,
  any_value(last_time) AS last_time, min(planning_time) AS since_time,
  count(*) AS streak_runs
FROM ordered o JOIN boundary b USING (scn_id, que_id)
WHERE b.bnd IS NULL OR (o.planning_time, o.scs_id) > b.bnd
GROUP BY o.scn_id, o.que_id
"""

STREAMED_FAILED_RUNS_SQL = INPUT_CTES + r""",
runs AS (
  SELECT scs_id, scn_id, que_id, sit_id, planning_time FROM clean_statuses
  WHERE status = 2 AND loaded_at <= planning_time + INTERVAL 2 HOUR),
steps AS (SELECT * FROM clean_steps WHERE loaded_at <= planning_time + INTERVAL 2 HOUR)
SELECT scs_id, scn_id, que_id, sit_id, planning_time, count(s.rsl_id) AS steps,
  coalesce(sum(s.duration), 0.0) AS total_duration,
  arg_min(struct_pack(n := s.step_name), (-s.duration, s.rsl_id)) FILTER (WHERE s.duration IS NOT NULL).n
    AS slowest_step,
  max(s.duration) AS slowest_duration
FROM runs LEFT JOIN steps s USING (scn_id, que_id, sit_id, planning_time)
GROUP BY scs_id, scn_id, que_id, sit_id, planning_time
"""
