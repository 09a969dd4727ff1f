"""Reference SQL (DuckDB) for the jobs in ``probelens.plans.outages``."""

from probelens.plans.availability_sql import OUTAGE_EPISODES_SQL
from probelens.plans.inputs_sql import INPUT_CTES

# Each outage's moments are compared with every outage of its site, as brute force.
SITE_OUTAGE_PEAKS_SQL = r"""
WITH decided_rows AS (SELECT * FROM (""" + INPUT_CTES + r""" SELECT * FROM decided)),
spans AS (
  SELECT sit_id, scn_id, start_time AS opened,
    coalesce(recovered_at, end_time + INTERVAL 1 MICROSECOND) AS closed
  FROM (""" + OUTAGE_EPISODES_SQL + r""")
  WHERE recovered_at IS NULL OR start_time < recovered_at),
days AS (
  SELECT *, CAST(unnest(generate_series(CAST(CAST(opened AS DATE) AS TIMESTAMP),
    CAST(CAST(closed - INTERVAL 1 MICROSECOND AS DATE) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
  FROM spans),
moments AS (SELECT DISTINCT sit_id, date, greatest(opened, CAST(date AS TIMESTAMP)) AS moment FROM days),
counted AS (
  SELECT m.sit_id, m.date, m.moment, count(DISTINCT s.scn_id) AS down
  FROM moments m JOIN spans s ON s.sit_id = m.sit_id AND s.opened <= m.moment AND m.moment < s.closed
  GROUP BY ALL),
active AS (
  SELECT sit_id, CAST(planning_time AS DATE) AS date, count(DISTINCT scn_id) AS active_scenarios
  FROM decided_rows GROUP BY ALL),
down_days AS (SELECT sit_id, date, count(DISTINCT scn_id) AS down_scenarios FROM days GROUP BY ALL),
peaks AS (
  SELECT sit_id, date, max(down) AS peak_scenarios, arg_max(moment, (down, -epoch_us(moment))) AS peak_at
  FROM counted GROUP BY ALL)
SELECT p.sit_id, p.date, p.peak_scenarios, p.peak_at, d.down_scenarios,
  coalesce(a.active_scenarios, 0) AS active_scenarios
FROM peaks p JOIN down_days d USING (sit_id, date) LEFT JOIN active a USING (sit_id, date)
"""

OUTAGE_STEP_PROFILE_SQL = INPUT_CTES + r""",
runs AS (
  SELECT scn_id, que_id, sit_id, planning_time, max(status) = 2 AS down FROM decided
  WHERE (scn_id, que_id, sit_id, planning_time) IN (
    SELECT (scn_id, que_id, sit_id, planning_time) FROM clean_steps)
  GROUP BY ALL),
totals AS (
  SELECT scn_id, count(*) FILTER (WHERE NOT down) AS up_runs, count(*) FILTER (WHERE down) AS down_runs
  FROM runs GROUP BY scn_id)
SELECT s.scn_id, s.step_name, any_value(t.up_runs) AS up_runs,
  count(DISTINCT (que_id, sit_id, planning_time)) FILTER (WHERE NOT down) AS up_reached,
  avg(duration) FILTER (WHERE NOT down) AS up_mean, any_value(t.down_runs) AS down_runs,
  count(DISTINCT (que_id, sit_id, planning_time)) FILTER (WHERE down) AS down_reached,
  avg(duration) FILTER (WHERE down) AS down_mean
FROM clean_steps s JOIN runs r USING (scn_id, que_id, sit_id, planning_time) JOIN totals t USING (scn_id)
WHERE step_name IS NOT NULL GROUP BY s.scn_id, s.step_name
"""

# Minutes of downtime are counted moment by moment between all starts and ends.
JOINT_OUTAGES_SQL = r"""
WITH spans AS (
  SELECT scn_id, start_time AS opened, coalesce(recovered_at, end_time) AS closed
  FROM (""" + OUTAGE_EPISODES_SQL + r""") WHERE start_time < coalesce(recovered_at, end_time)),
moments AS (SELECT opened AS moment FROM spans UNION SELECT closed FROM spans),
steps AS (SELECT moment, lead(moment) OVER (ORDER BY moment) AS next FROM moments),
down AS (
  SELECT DISTINCT s.scn_id, t.moment, epoch_us(t.next) - epoch_us(t.moment) AS us
  FROM spans s JOIN steps t ON s.opened <= t.moment AND t.moment < s.closed),
total AS (SELECT scn_id, sum(us) / 6e7 AS minutes FROM down GROUP BY scn_id),
both_down AS (
  SELECT a.scn_id AS scn_a, b.scn_id AS scn_b, sum(a.us) / 6e7 AS both_minutes
  FROM down a JOIN down b ON a.moment = b.moment AND a.scn_id < b.scn_id GROUP BY ALL)
SELECT scn_a, scn_b, both_minutes, a.minutes AS a_minutes, b.minutes AS b_minutes,
  both_minutes / (a.minutes + b.minutes - both_minutes) AS likeness
FROM both_down JOIN total a ON a.scn_id = scn_a JOIN total b ON b.scn_id = scn_b
"""

# The week is laid out twice, and chains that begin in its first copy count.
RECURRING_OUTAGE_WINDOWS_SQL = INPUT_CTES + r""",
dates AS (
  SELECT scn_id, (isodow(planning_time) - 1) * 24 + hour(planning_time) AS cell,
    CAST(planning_time AS DATE) AS date, count(*) AS runs, count(*) FILTER (WHERE status = 2) AS down_runs
  FROM decided GROUP BY ALL),
regular AS (
  SELECT scn_id, cell, sum(runs) AS runs, sum(down_runs) AS down_runs FROM dates GROUP BY ALL
  HAVING count(*) FILTER (WHERE down_runs > 0) >= 3 AND count(*) FILTER (WHERE down_runs > 0) > count(*) / 2),
starts AS (
  SELECT r.scn_id, r.cell AS start FROM regular r
  WHERE NOT EXISTS (FROM regular p WHERE p.scn_id = r.scn_id AND p.cell = (r.cell + 167) % 168)
  UNION ALL SELECT scn_id, 0 FROM regular GROUP BY scn_id HAVING count(*) = 168),
windows AS (
  SELECT scn_id, start, coalesce((
    SELECT min(k) FROM range(1, 168) t(k) WHERE NOT EXISTS (
      FROM regular r WHERE r.scn_id = s.scn_id AND r.cell = (s.start + k) % 168)), 168) AS hours
  FROM starts s)
SELECT w.scn_id, (['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'])
    [w.start // 24 + 1] AS start_weekday, CAST(w.start % 24 AS INTEGER) AS start_hour,
  CAST(any_value(w.hours) AS INTEGER) AS hours, CAST(sum(r.runs) AS BIGINT) AS runs,
  CAST(sum(r.down_runs) AS BIGINT) AS down_runs
FROM windows w JOIN regular r ON r.scn_id = w.scn_id AND (r.cell - w.start + 168) % 168 < w.hours
GROUP BY w.scn_id, w.start
"""
