"""Reference SQL (DuckDB) for the availability and name jobs in
``probelens.plans.availability``."""

from probelens.plans.inputs_sql import INPUT_CTES

LATEST_QUEUE_NAMES_SQL = INPUT_CTES + r"""
SELECT que_id, que_name FROM que_names
"""

LATEST_SCENARIO_NAMES_SQL = INPUT_CTES + r"""
SELECT scn_id, scn_name FROM scn_names
"""

SCENARIO_CATALOG_SQL = INPUT_CTES + r""",
ids AS (
  SELECT scn_id, bool_or(s) AS in_steps, bool_or(t) AS in_statuses FROM (
    SELECT DISTINCT scn_id, true AS s, false AS t FROM clean_steps
    UNION ALL SELECT DISTINCT scn_id, false, true FROM clean_statuses) GROUP BY scn_id)
SELECT scn_id, coalesce(n.scn_name, CAST(scn_id AS VARCHAR)) AS scn_label, in_steps,
  in_statuses
FROM ids LEFT JOIN scn_names n USING (scn_id)
"""

RESOLVE_SCENARIOS_BY_NAME_SQL = INPUT_CTES + r""",
labels AS (
  SELECT DISTINCT scn_id, coalesce(n.scn_name, CAST(scn_id AS VARCHAR)) AS scn_label
  FROM (SELECT DISTINCT scn_id FROM clean_steps) LEFT JOIN scn_names n USING (scn_id))
SELECT scn_label, min(scn_id) AS scn_id, count(*) AS matching_ids FROM labels GROUP BY scn_label
"""

UNNAMED_IDS_SQL = INPUT_CTES + r""",
scn_use AS (
  SELECT scn_id AS id, sum(s) AS step_rows, sum(t) AS status_rows FROM (
    SELECT scn_id, 1 AS s, 0 AS t FROM clean_steps
    UNION ALL SELECT scn_id, 0, 1 FROM clean_statuses) GROUP BY scn_id),
que_use AS (
  SELECT que_id AS id, sum(s) AS step_rows, sum(t) AS status_rows FROM (
    SELECT que_id, 1 AS s, 0 AS t FROM clean_steps
    UNION ALL SELECT que_id, 0, 1 FROM clean_statuses) GROUP BY que_id)
SELECT 'scenario' AS kind, id, CAST(step_rows AS BIGINT) AS step_rows,
  CAST(status_rows AS BIGINT) AS status_rows
FROM scn_use WHERE id NOT IN (SELECT scn_id FROM scenarios WHERE scn_id IS NOT NULL)
UNION ALL
SELECT 'queue', id, CAST(step_rows AS BIGINT), CAST(status_rows AS BIGINT)
FROM que_use WHERE id NOT IN (SELECT que_id FROM queues WHERE que_id IS NOT NULL)
"""

NAME_CONFLICTS_SQL = INPUT_CTES + r"""
SELECT 'scenario' AS kind, scn_name AS name, count(*) AS ids, min(scn_id) AS first_id
FROM scn_names WHERE scn_name IS NOT NULL GROUP BY scn_name HAVING count(*) >= 2
UNION ALL
SELECT 'queue', que_name, count(*), min(que_id)
FROM que_names WHERE que_name IS NOT NULL GROUP BY que_name HAVING count(*) >= 2
"""

SCENARIO_AVAILABILITY_SUMMARY_SQL = INPUT_CTES + r""",
agg AS (
  SELECT scn_id, count(*) FILTER (WHERE status = 1) AS available,
    count(*) FILTER (WHERE status = 2) AS not_available,
    count(*) FILTER (WHERE status IS NULL) AS unknown,
    min(planning_time) AS first_time, max(planning_time) AS last_time
  FROM clean_statuses GROUP BY scn_id)
SELECT scn_id, coalesce(n.scn_name, CAST(scn_id AS VARCHAR)) AS scn_name, available,
  not_available, unknown,
  CASE WHEN available + not_available > 0
       THEN available * 100.0 / (available + not_available) END AS availability_pct,
  first_time, last_time
FROM agg LEFT JOIN scn_names n USING (scn_id)
"""

_BREAKDOWNS = r""",
labelled AS (
  SELECT d.*, coalesce(n.que_name, CAST(d.que_id AS VARCHAR)) AS que_label,
    CASE status WHEN 1 THEN 'Available' WHEN 2 THEN 'Not Available' END AS status_label
  FROM decided d LEFT JOIN que_names n USING (que_id)),
long AS (
  SELECT scn_id, 'queue' AS dimension, que_label AS value, status_label FROM labelled
  UNION ALL SELECT scn_id, 'site', CAST(sit_id AS VARCHAR), status_label FROM labelled
  UNION ALL SELECT scn_id, 'month',
    CASE WHEN month BETWEEN 1 AND 12 THEN
      (['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August',
        'September', 'October', 'November', 'December'])[month] END, status_label
  FROM labelled
  UNION ALL SELECT scn_id, 'day_of_week',
    CASE WHEN day_of_week BETWEEN 0 AND 6 THEN
      (['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'])
      [day_of_week + 1] END, status_label
  FROM labelled
  UNION ALL SELECT scn_id, 'part_of_day', CAST(part_of_day AS VARCHAR), status_label
  FROM labelled
  UNION ALL SELECT scn_id, 'is_business_hour', CAST(is_business_hour AS VARCHAR), status_label
  FROM labelled
  UNION ALL SELECT scn_id, 'day', CAST(day AS VARCHAR), status_label FROM labelled
  UNION ALL SELECT scn_id, 'hour', CAST(hour AS VARCHAR), status_label FROM labelled),
breakdowns AS (
  SELECT scn_id, dimension, value, status_label, count(*) AS rows
  FROM long WHERE value IS NOT NULL GROUP BY ALL)
"""

STATUS_BREAKDOWNS_SQL = INPUT_CTES + _BREAKDOWNS + r"""
SELECT scn_id, dimension, value, status_label, rows FROM breakdowns
"""

STATUS_SHARES_SQL = INPUT_CTES + _BREAKDOWNS + r""",
shares AS (
  SELECT *, rows * 100.0 / sum(rows) OVER (PARTITION BY scn_id, dimension, value) AS pct
  FROM breakdowns)
SELECT scn_id, dimension, value, status_label, rows, pct, printf('%.1f', pct) || '%'
  AS pct_label
FROM shares
"""

MONTHLY_AVAILABILITY_SQL = INPUT_CTES + r"""
SELECT scn_id, CAST(date_trunc('month', planning_time) AS DATE) AS month_start,
  count(*) FILTER (WHERE status = 1) AS available,
  count(*) FILTER (WHERE status = 2) AS not_available,
  count(*) FILTER (WHERE status = 1) * 100.0 / count(*) AS availability_pct
FROM decided GROUP BY ALL
"""

TOP_UNAVAILABLE_QUEUES_SQL = INPUT_CTES + r""",
agg AS (
  SELECT scn_id, coalesce(n.que_name, CAST(d.que_id AS VARCHAR)) AS que_label,
    count(*) AS runs, count(*) FILTER (WHERE status = 2) AS down
  FROM decided d LEFT JOIN que_names n USING (que_id) GROUP BY ALL),
ranked AS (
  SELECT *, down * 100.0 / runs AS down_pct,
    row_number() OVER (PARTITION BY scn_id ORDER BY down * 100.0 / runs DESC, runs DESC,
                       que_label COLLATE "binary") AS rank
  FROM agg)
SELECT scn_id, CAST(rank AS INTEGER) AS rank, que_label, runs, down, down_pct
FROM ranked WHERE rank <= 10
"""

OUTAGE_EPISODES_SQL = INPUT_CTES + r""",
ordered AS (
  SELECT scn_id, que_id, sit_id, planning_time, status,
    sum(CASE WHEN status = 1 THEN 1 ELSE 0 END) OVER (
      PARTITION BY scn_id, que_id, sit_id ORDER BY planning_time, scs_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ups_so_far,
    min(CASE WHEN status = 1 THEN planning_time END) OVER (
      PARTITION BY scn_id, que_id, sit_id ORDER BY planning_time, scs_id
      ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_up
  FROM decided)
SELECT scn_id, que_id, sit_id, min(planning_time) AS start_time,
  max(planning_time) AS end_time, count(*) AS down_runs, min(next_up) AS recovered_at
FROM ordered WHERE status = 2 GROUP BY scn_id, que_id, sit_id, ups_so_far
"""

STATUS_DAILY_TREND_SQL = INPUT_CTES + r""",
daily AS (
  SELECT scn_id, CAST(planning_time AS DATE) AS date,
    count(*) FILTER (WHERE status = 1) AS available,
    count(*) FILTER (WHERE status = 2) AS not_available
  FROM decided GROUP BY ALL),
spine AS (
  SELECT scn_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE)
    AS date
  FROM daily GROUP BY scn_id)
SELECT s.scn_id, s.date,
  coalesce(d.available, 0) + coalesce(d.not_available, 0) AS runs,
  coalesce(d.available, 0) AS available, coalesce(d.not_available, 0) AS not_available,
  CASE WHEN coalesce(d.available, 0) + coalesce(d.not_available, 0) > 0
       THEN d.available * 100.0 / (d.available + d.not_available) END AS availability_pct
FROM spine s LEFT JOIN daily d USING (scn_id, date)
"""
