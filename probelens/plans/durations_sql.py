"""Reference SQL (DuckDB) for the duration jobs in ``probelens.plans.durations``."""

from probelens.plans.inputs_sql import INPUT_CTES

_TOTALS = r""",
totals AS (
  SELECT scn_id, planning_time, count(*) AS steps,
    coalesce(sum(duration), 0.0) AS total_duration, count(DISTINCT que_id) AS queues
  FROM clean_steps GROUP BY scn_id, planning_time)
"""

EXECUTION_TOTALS_SQL = INPUT_CTES + _TOTALS + """
SELECT scn_id, planning_time, steps, total_duration, queues FROM totals
"""

DAILY_DURATION_TREND_SQL = INPUT_CTES + _TOTALS + r""",
daily AS (
  SELECT scn_id, CAST(planning_time AS DATE) AS date, count(*) AS executions,
    avg(total_duration) AS mean_total, median(total_duration) AS median_total,
    min(total_duration) AS min_total, max(total_duration) AS max_total
  FROM totals GROUP BY ALL),
spine AS (
  SELECT scn_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE)
    AS date
  FROM daily GROUP BY scn_id)
SELECT s.scn_id, coalesce(n.scn_name, CAST(s.scn_id AS VARCHAR)) AS scn_name, s.date,
  coalesce(d.executions, 0) AS executions, d.mean_total, d.median_total, d.min_total,
  d.max_total
FROM spine s LEFT JOIN daily d USING (scn_id, date) LEFT JOIN scn_names n USING (scn_id)
"""

SCENARIO_DURATION_SUMMARY_SQL = INPUT_CTES + r""",
span AS (
  SELECT scn_id, min(planning_time) AS first_time, max(planning_time) AS last_time,
    count(DISTINCT planning_time) AS executions
  FROM clean_steps GROUP BY scn_id),
peaks AS (
  SELECT scn_id, CAST(planning_time AS DATE) AS date, max(duration) AS peak
  FROM clean_steps GROUP BY ALL HAVING max(duration) IS NOT NULL),
hi AS (
  SELECT scn_id, peak AS highest_peak, date AS highest_date FROM (
    SELECT *, row_number() OVER (PARTITION BY scn_id ORDER BY peak DESC, date) AS rn
    FROM peaks) WHERE rn = 1),
lo AS (
  SELECT scn_id, peak AS lowest_peak, date AS lowest_date FROM (
    SELECT *, row_number() OVER (PARTITION BY scn_id ORDER BY peak, date) AS rn
    FROM peaks) WHERE rn = 1)
SELECT s.scn_id, coalesce(n.scn_name, CAST(s.scn_id AS VARCHAR)) AS scn_name,
  first_time, last_time,
  CAST(floor(epoch(last_time - first_time) / 86400) AS BIGINT) AS whole_days,
  executions, highest_peak, highest_date, lowest_peak, lowest_date
FROM span s LEFT JOIN hi USING (scn_id) LEFT JOIN lo USING (scn_id)
LEFT JOIN scn_names n USING (scn_id)
"""

DAILY_PEAKS_SQL = INPUT_CTES + r"""
SELECT scn_id, CAST(planning_time AS DATE) AS date, count(*) AS steps, max(duration) AS peak
FROM clean_steps GROUP BY ALL
"""

PERIOD_FILTERED_STEPS_SQL = INPUT_CTES + r"""
SELECT rsl_id, scn_id, planning_time, step_name, duration,
  planning_time <= TIMESTAMP '2024-03-31 00:00:00' AS in_default_period
FROM clean_steps
WHERE planning_time >= TIMESTAMP '2024-03-01 00:00:00'
  AND planning_time < TIMESTAMP '2024-04-01 00:00:00'
"""

EXECUTION_TIME_PROFILES_SQL = INPUT_CTES + _TOTALS + r""",
long AS (
  SELECT scn_id, 'hour' AS dimension, hour(planning_time) AS value, total_duration FROM totals
  UNION ALL SELECT scn_id, 'day', day(planning_time), total_duration FROM totals
  UNION ALL SELECT scn_id, 'weekday', isodow(planning_time) - 1, total_duration FROM totals
  UNION ALL SELECT scn_id, 'month', month(planning_time), total_duration FROM totals)
SELECT scn_id, dimension, CAST(value AS INTEGER) AS value, count(*) AS executions,
  avg(total_duration) AS mean_total, median(total_duration) AS median_total,
  min(total_duration) AS min_total, max(total_duration) AS max_total
FROM long GROUP BY ALL
"""

EXECUTION_BAND_PROFILES_SQL = INPUT_CTES + r""",
band_sums AS (
  SELECT scn_id, 'part_of_day' AS band, CAST(part_of_day AS VARCHAR) AS band_value,
    coalesce(sum(duration), 0.0) AS total
  FROM clean_steps WHERE part_of_day IS NOT NULL GROUP BY scn_id, planning_time, part_of_day
  UNION ALL
  SELECT scn_id, 'is_business_hour', CAST(is_business_hour AS VARCHAR),
    coalesce(sum(duration), 0.0)
  FROM clean_steps WHERE is_business_hour IS NOT NULL
  GROUP BY scn_id, planning_time, is_business_hour)
SELECT scn_id, band, band_value, count(*) AS executions, avg(total) AS mean_total,
  median(total) AS median_total, min(total) AS min_total, max(total) AS max_total
FROM band_sums GROUP BY ALL
"""

STEP_DURATION_STATS_SQL = INPUT_CTES + r"""
SELECT scn_id, step_name, count(*) AS rows, count(duration) AS durations,
  avg(duration) AS mean_duration, median(duration) AS median_duration,
  min(duration) AS min_duration, max(duration) AS max_duration
FROM clean_steps WHERE step_name IS NOT NULL GROUP BY ALL
"""

STEP_ROW_DISTRIBUTION_SQL = INPUT_CTES + r""",
long AS (
  SELECT scn_id, 'month' AS dimension,
    (['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August',
      'September', 'October', 'November', 'December'])[month] AS value
  FROM clean_steps WHERE month BETWEEN 1 AND 12
  UNION ALL SELECT scn_id, 'day_of_week',
    (['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'])
    [day_of_week + 1]
  FROM clean_steps WHERE day_of_week BETWEEN 0 AND 6
  UNION ALL SELECT scn_id, 'is_weekend', CAST(is_weekend AS VARCHAR) FROM clean_steps
  WHERE is_weekend IS NOT NULL
  UNION ALL SELECT scn_id, 'part_of_day', CAST(part_of_day AS VARCHAR) FROM clean_steps
  WHERE part_of_day IS NOT NULL
  UNION ALL SELECT scn_id, 'is_business_hour', CAST(is_business_hour AS VARCHAR)
  FROM clean_steps WHERE is_business_hour IS NOT NULL),
counts AS (SELECT scn_id, dimension, value, count(*) AS rows FROM long GROUP BY ALL)
SELECT scn_id, dimension, value, rows,
  rows * 100.0 / sum(rows) OVER (PARTITION BY scn_id, dimension) AS share_pct
FROM counts
"""

STEP_CALENDAR_PROFILES_SQL = INPUT_CTES + r""",
named AS (SELECT * FROM clean_steps WHERE step_name IS NOT NULL),
long AS (
  SELECT scn_id, step_name, 'day' AS dimension, CAST(day AS VARCHAR) AS value, duration
  FROM named
  UNION ALL SELECT scn_id, step_name, 'hour', CAST(hour AS VARCHAR), duration FROM named
  UNION ALL SELECT scn_id, step_name, 'part_of_day', CAST(part_of_day AS VARCHAR), duration
  FROM named
  UNION ALL SELECT scn_id, step_name, 'day_of_week', CAST(day_of_week AS VARCHAR), duration
  FROM named
  UNION ALL SELECT scn_id, step_name, 'month', CAST(month AS VARCHAR), duration FROM named
  UNION ALL SELECT scn_id, step_name, 'is_business_hour', CAST(is_business_hour AS VARCHAR),
    duration FROM named)
SELECT scn_id, step_name, dimension, value, count(duration) AS durations,
  avg(duration) AS mean_duration, median(duration) AS median_duration,
  min(duration) AS min_duration, max(duration) AS max_duration
FROM long WHERE value IS NOT NULL GROUP BY ALL
"""

STEP_CATALOG_SQL = INPUT_CTES + r"""
SELECT scn_id, step_name, count(*) AS rows FROM clean_steps
WHERE step_name IS NOT NULL GROUP BY ALL
"""

QUEUE_CATALOG_SQL = INPUT_CTES + r"""
SELECT scn_id, step_name, que_id, coalesce(any_value(n.que_name), CAST(que_id AS VARCHAR))
  AS que_label, count(*) AS rows
FROM clean_steps LEFT JOIN que_names n USING (que_id)
WHERE step_name IS NOT NULL GROUP BY scn_id, step_name, que_id
"""

QUEUE_STEP_MEANS_SQL = INPUT_CTES + r"""
SELECT scn_id, step_name, que_id, coalesce(any_value(n.que_name), CAST(que_id AS VARCHAR))
  AS que_label, count(*) AS rows, avg(duration) AS mean_duration
FROM clean_steps LEFT JOIN que_names n USING (que_id)
WHERE step_name IS NOT NULL GROUP BY scn_id, step_name, que_id
"""

SITE_STEP_MEANS_SQL = INPUT_CTES + r"""
SELECT scn_id, step_name, sit_id, count(*) AS rows, avg(duration) AS mean_duration
FROM clean_steps WHERE step_name IS NOT NULL GROUP BY ALL
"""

_CHOSEN = r""",
labelled AS (
  SELECT c.*, coalesce(n.que_name, CAST(c.que_id AS VARCHAR)) AS que_label
  FROM clean_steps c LEFT JOIN que_names n USING (que_id) WHERE step_name IS NOT NULL),
chosen AS (SELECT * FROM labelled WHERE starts_with(que_label, 'marsac-') OR que_label = '460')
"""

QUEUE_STEP_SUMMARY_SQL = INPUT_CTES + _CHOSEN + r"""
SELECT scn_id, step_name, que_id, que_label, count(*) AS rows, avg(duration) AS mean_duration,
  min(duration) AS min_duration, max(duration) AS max_duration,
  median(duration) AS median_duration
FROM chosen GROUP BY ALL
"""

QUEUE_DAILY_STEP_MEANS_SQL = INPUT_CTES + _CHOSEN + r"""
SELECT scn_id, step_name, CAST(planning_time AS DATE) AS date, que_id, que_label,
  count(*) AS rows, avg(duration) AS mean_duration
FROM chosen GROUP BY ALL
"""

SLOWEST_QUEUES_SQL = INPUT_CTES + r""",
means AS (
  SELECT scn_id, step_name, que_id, avg(duration) AS mean_duration
  FROM clean_steps WHERE step_name IS NOT NULL GROUP BY ALL HAVING avg(duration) IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY scn_id, step_name
                               ORDER BY mean_duration DESC, que_id) AS rank FROM means)
SELECT scn_id, step_name, CAST(rank AS INTEGER) AS rank, que_id,
  coalesce(n.que_name, CAST(que_id AS VARCHAR)) AS que_label, mean_duration
FROM ranked LEFT JOIN que_names n USING (que_id) WHERE rank <= 10
"""

SLOWEST_SITES_SQL = INPUT_CTES + r""",
means AS (
  SELECT scn_id, step_name, sit_id, avg(duration) AS mean_duration
  FROM clean_steps WHERE step_name IS NOT NULL GROUP BY ALL HAVING avg(duration) IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY scn_id, step_name
                               ORDER BY mean_duration DESC, sit_id) AS rank FROM means)
SELECT scn_id, step_name, CAST(rank AS INTEGER) AS rank, sit_id, mean_duration
FROM ranked WHERE rank <= 10
"""

STEP_RANKING_SQL = INPUT_CTES + r""",
means AS (
  SELECT scn_id, step_name, avg(duration) AS mean_duration
  FROM clean_steps WHERE step_name IS NOT NULL GROUP BY ALL HAVING avg(duration) IS NOT NULL)
SELECT scn_id, step_name,
  CAST(row_number() OVER (PARTITION BY scn_id ORDER BY mean_duration DESC,
                          step_name COLLATE "binary") AS INTEGER) AS rank,
  mean_duration
FROM means
"""

PART_OF_DAY_RANKING_SQL = INPUT_CTES + r""",
sums AS (
  SELECT scn_id, part_of_day, coalesce(sum(duration), 0.0) AS total
  FROM clean_steps WHERE part_of_day IS NOT NULL GROUP BY scn_id, planning_time, part_of_day),
means AS (SELECT scn_id, part_of_day, avg(total) AS mean_total FROM sums GROUP BY ALL)
SELECT scn_id, part_of_day,
  CAST(row_number() OVER (PARTITION BY scn_id ORDER BY mean_total DESC, part_of_day)
       AS INTEGER) AS rank, mean_total
FROM means
"""

HOLIDAY_EXECUTION_PROFILE_SQL = INPUT_CTES + _TOTALS + r""",
flagged AS (
  SELECT t.scn_id, t.total_duration, coalesce(h.is_fr_holiday, false) AS fr,
    coalesce(h.is_tn_holiday, false) AS tn
  FROM totals t LEFT JOIN holiday_days h ON h.date = CAST(t.planning_time AS DATE))
SELECT scn_id, 'FR' AS country, fr AS is_holiday, count(*) AS executions,
  avg(total_duration) AS mean_total FROM flagged GROUP BY scn_id, fr
UNION ALL
SELECT scn_id, 'TN', tn, count(*), avg(total_duration) FROM flagged GROUP BY scn_id, tn
"""

STEP_DAILY_TREND_SQL = INPUT_CTES + r""",
daily AS (
  SELECT scn_id, step_name, CAST(planning_time AS DATE) AS date, count(*) AS rows,
    count(duration) AS durations, avg(duration) AS mean_duration,
    median(duration) AS median_duration, min(duration) AS min_duration,
    max(duration) AS max_duration
  FROM clean_steps WHERE step_name IS NOT NULL GROUP BY ALL),
spine AS (
  SELECT scn_id, step_name,
    CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM daily GROUP BY scn_id, step_name)
SELECT s.scn_id, s.step_name, s.date, coalesce(d.rows, 0) AS rows,
  coalesce(d.durations, 0) AS durations, d.mean_duration, d.median_duration,
  d.min_duration, d.max_duration
FROM spine s LEFT JOIN daily d USING (scn_id, step_name, date)
"""

STEP_SLOWDOWNS_SQL = INPUT_CTES + r""",
compared AS (
  SELECT scn_id, step_name,
    count(*) FILTER (WHERE month(planning_time) = 9) AS before_durations,
    median(duration) FILTER (WHERE month(planning_time) = 9) AS before_median,
    count(*) FILTER (WHERE month(planning_time) = 10) AS after_durations,
    median(duration) FILTER (WHERE month(planning_time) = 10) AS after_median
  FROM clean_steps
  WHERE step_name IS NOT NULL AND duration IS NOT NULL
    AND planning_time >= TIMESTAMP '2024-09-01' AND planning_time < TIMESTAMP '2024-11-01'
  GROUP BY ALL)
SELECT *, (after_median - before_median) / nullif(before_median, 0) * 100 AS change_pct FROM compared
"""

STEP_ANOMALIES_SQL = INPUT_CTES + r""",
daily AS (
  SELECT scn_id, step_name, CAST(planning_time AS DATE) AS date, median(duration) AS median_duration
  FROM clean_steps WHERE step_name IS NOT NULL AND isfinite(duration) GROUP BY ALL),
base AS (
  SELECT d.scn_id, d.step_name, d.date, b.median_duration AS value
  FROM daily d JOIN daily b ON b.scn_id = d.scn_id AND b.step_name = d.step_name
    AND b.date BETWEEN d.date - 28 AND d.date - 1),
middle AS (
  SELECT scn_id, step_name, date, count(*) AS baseline_days, median(value) AS baseline_median
  FROM base GROUP BY ALL),
spreads AS (
  SELECT scn_id, step_name, date,
    median(CASE WHEN abs(value - baseline_median) <= 1e-6 THEN 0 ELSE abs(value - baseline_median) END) AS spread
  FROM base JOIN middle USING (scn_id, step_name, date) GROUP BY ALL)
SELECT d.scn_id, d.step_name, d.date, d.median_duration, coalesce(baseline_days, 0) AS baseline_days,
  baseline_median, CASE WHEN spread <= 1e-6 THEN 0 ELSE spread END AS spread,
  CASE WHEN spread > 1e-6 THEN CASE WHEN abs(d.median_duration - baseline_median) <= 1e-6 THEN 0
    ELSE d.median_duration - baseline_median END / spread END AS score
FROM daily d LEFT JOIN middle USING (scn_id, step_name, date) LEFT JOIN spreads USING (scn_id, step_name, date)
"""
