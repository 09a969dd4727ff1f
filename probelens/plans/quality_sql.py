"""Reference SQL (DuckDB) for the data-quality jobs in ``probelens.plans.quality``.

The approximate jobs have no SQL; their tests check the stated error bounds
against exact values.
"""

from probelens.plans.inputs_sql import INPUT_CTES

_STRICT_OK = r"""(CASE WHEN regexp_full_match(rsl_planningtime,
  '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  THEN try_strptime(rsl_planningtime, '%Y-%m-%d %H:%M:%S') END IS NOT NULL)"""

INVALID_ROW_REPORT_SQL = INPUT_CTES + r""",
sflags AS (
  SELECT CAST(rsl_loaded_at AS DATE) AS load_date,
    NOT """ + _STRICT_OK + r""" AS bad_time,
    rsl_duration IS NULL OR isnan(rsl_duration) AS null_duration,
    rsl_stepname IS NULL AS null_step_name, month IS NULL AS null_calendar,
    row_number() OVER (PARTITION BY rsl_id ORDER BY rsl_loaded_at) > 1 AS repeated
  FROM step_results),
tflags AS (
  SELECT CAST(scs_loaded_at AS DATE) AS load_date,
    NOT coalesce(regexp_full_match(t, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?')
                 AND try_cast(t AS TIMESTAMP) IS NOT NULL, false) AS bad_time,
    scs_status IS NULL OR scs_status NOT IN (1, 2) AS bad_status,
    month IS NULL AS null_calendar,
    row_number() OVER (PARTITION BY scs_id ORDER BY scs_loaded_at) > 1 AS repeated
  FROM (SELECT *, regexp_replace(scs_planningtime, '^\s+|\s+$', '', 'g') AS t
        FROM status_results)),
reasons AS (
  SELECT 'step_results' AS table_name, 'bad_time' AS reason, load_date FROM sflags
  WHERE bad_time
  UNION ALL SELECT 'step_results', 'null_duration', load_date FROM sflags WHERE null_duration
  UNION ALL SELECT 'step_results', 'null_step_name', load_date FROM sflags WHERE null_step_name
  UNION ALL SELECT 'step_results', 'null_calendar', load_date FROM sflags WHERE null_calendar
  UNION ALL SELECT 'step_results', 'repeated_delivery', load_date FROM sflags WHERE repeated
  UNION ALL SELECT 'status_results', 'bad_time', load_date FROM tflags WHERE bad_time
  UNION ALL SELECT 'status_results', 'bad_status', load_date FROM tflags WHERE bad_status
  UNION ALL SELECT 'status_results', 'null_calendar', load_date FROM tflags WHERE null_calendar
  UNION ALL SELECT 'status_results', 'repeated_delivery', load_date FROM tflags WHERE repeated)
SELECT table_name, reason, load_date, count(*) AS rows FROM reasons GROUP BY ALL
"""

LATE_ARRIVAL_REPORT_SQL = INPUT_CTES + r""",
delays AS (
  SELECT 'step_results' AS table_name, scn_id, CAST(planning_time AS DATE) AS planning_date,
    CAST(floor((epoch_us(loaded_at) - epoch_us(planning_time)) / 1000000.0) AS BIGINT) AS d
  FROM clean_steps
  UNION ALL
  SELECT 'status_results', scn_id, CAST(planning_time AS DATE),
    CAST(floor((epoch_us(loaded_at) - epoch_us(planning_time)) / 1000000.0) AS BIGINT)
  FROM clean_statuses)
SELECT table_name, scn_id, planning_date, count(*) AS rows,
  count(*) FILTER (WHERE d > 7200) AS late_rows, max(d) AS max_delay_s
FROM delays GROUP BY ALL
"""

CALENDAR_COLUMN_AUDIT_SQL = INPUT_CTES + r""",
derived AS (
  SELECT scn_id, month, day, hour, day_of_week, part_of_day, is_business_hour, is_weekend,
    month(planning_time) AS d_month, day(planning_time) AS d_day, hour(planning_time) AS d_hour,
    isodow(planning_time) - 1 AS d_dow,
    CASE WHEN hour(planning_time) < 6 THEN 3 WHEN hour(planning_time) < 12 THEN 0
         WHEN hour(planning_time) < 18 THEN 1 WHEN hour(planning_time) < 22 THEN 2
         ELSE 3 END AS d_pod,
    hour(planning_time) BETWEEN 8 AND 17 AS d_bh, isodow(planning_time) >= 6 AS d_we
  FROM clean_steps),
long AS (
  SELECT 'month' AS column_name, scn_id, month IS NULL AS miss, month <> d_month AS mis
  FROM derived
  UNION ALL SELECT 'day', scn_id, day IS NULL, day <> d_day FROM derived
  UNION ALL SELECT 'hour', scn_id, hour IS NULL, hour <> d_hour FROM derived
  UNION ALL SELECT 'day_of_week', scn_id, day_of_week IS NULL, day_of_week <> d_dow
  FROM derived
  UNION ALL SELECT 'part_of_day', scn_id, part_of_day IS NULL, part_of_day <> d_pod
  FROM derived
  UNION ALL SELECT 'is_business_hour', scn_id, is_business_hour IS NULL,
    is_business_hour <> d_bh FROM derived
  UNION ALL SELECT 'is_weekend', scn_id, is_weekend IS NULL, is_weekend <> d_we FROM derived)
SELECT column_name, scn_id, count(*) AS rows, count(*) FILTER (WHERE miss) AS missing,
  count(*) FILTER (WHERE mis) AS mismatched
FROM long GROUP BY ALL
"""

STRICT_VS_LENIENT_TIMES_SQL = INPUT_CTES + r""",
texts AS (
  SELECT 'step_results' AS table_name, rsl_planningtime AS t FROM step_results
  UNION ALL SELECT 'status_results', scs_planningtime FROM status_results),
judged AS (
  SELECT table_name, t,
    coalesce(regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             AND try_strptime(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS strict_ok,
    coalesce(regexp_full_match(regexp_replace(t, '^\s+|\s+$', '', 'g'),
                               '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?')
             AND try_cast(regexp_replace(t, '^\s+|\s+$', '', 'g') AS TIMESTAMP) IS NOT NULL,
             false) AS lenient_ok
  FROM texts)
SELECT table_name,
  CASE WHEN t IS NULL THEN 'null' WHEN strict_ok AND lenient_ok THEN 'both'
       WHEN strict_ok THEN 'strict_only' WHEN lenient_ok THEN 'lenient_only'
       ELSE 'neither' END AS outcome,
  count(*) AS rows
FROM judged GROUP BY ALL
"""
