"""Reference SQL (DuckDB dialect) for the cleaned inputs.

The query modules' ``*_SQL`` constants start with these common table
expressions and restate each job's result in plain SQL over the raw tables,
registered as views under their names. Tests compare every job with its SQL.
"""

# Cleaned steps and statuses, current names, and holiday dates.
INPUT_CTES = r"""
WITH
first_steps AS (
  SELECT * EXCLUDE (rn, readable)
    REPLACE (coalesce(readable, rsl_planningtime) AS rsl_planningtime) FROM (
    SELECT *, row_number() OVER (PARTITION BY rsl_id ORDER BY rsl_loaded_at) AS rn,
      arg_min(rsl_planningtime, rsl_loaded_at) FILTER (
        regexp_full_match(rsl_planningtime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        AND try_strptime(rsl_planningtime, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
        OVER (PARTITION BY rsl_id) AS readable
    FROM step_results WHERE rsl_id IS NOT NULL) WHERE rn = 1),
parsed_steps AS (
  SELECT rsl_id, scn_id, que_id, sit_id,
    CASE WHEN regexp_full_match(rsl_planningtime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(rsl_planningtime, '%Y-%m-%d %H:%M:%S') END AS planning_time,
    rsl_stepname AS step_name,
    CASE WHEN isnan(rsl_duration) THEN NULL ELSE rsl_duration END AS duration,
    month, day, hour, day_of_week, part_of_day, is_business_hour, is_weekend,
    rsl_loaded_at AS loaded_at, rsl_planningtime
  FROM first_steps),
clean_steps AS (
  SELECT * EXCLUDE (rsl_planningtime) FROM parsed_steps WHERE planning_time IS NOT NULL),
first_statuses AS (
  SELECT * EXCLUDE (rn, readable)
    REPLACE (coalesce(readable, scs_planningtime) AS scs_planningtime) FROM (
    SELECT *, row_number() OVER (PARTITION BY scs_id ORDER BY scs_loaded_at) AS rn,
      arg_min(scs_planningtime, scs_loaded_at) FILTER (
        regexp_full_match(regexp_replace(scs_planningtime, '^\s+|\s+$', '', 'g'),
                          '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?')
        AND try_cast(regexp_replace(scs_planningtime, '^\s+|\s+$', '', 'g') AS TIMESTAMP)
          IS NOT NULL) OVER (PARTITION BY scs_id) AS readable
    FROM status_results WHERE scs_id IS NOT NULL) WHERE rn = 1),
parsed_statuses AS (
  SELECT *, regexp_replace(scs_planningtime, '^\s+|\s+$', '', 'g') AS trimmed
  FROM first_statuses),
clean_statuses AS (
  SELECT scs_id, scn_id, que_id, sit_id,
    try_cast(trimmed AS TIMESTAMP) AS planning_time,
    CASE WHEN scs_status IN (1, 2) THEN scs_status END AS status,
    month, day, hour, day_of_week, part_of_day, is_business_hour,
    scs_loaded_at AS loaded_at
  FROM parsed_statuses
  WHERE regexp_full_match(trimmed, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?')
    AND try_cast(trimmed AS TIMESTAMP) IS NOT NULL),
decided AS (SELECT * FROM clean_statuses WHERE status IS NOT NULL),
scn_names AS (
  SELECT scn_id, arg_max(scn_name, (scn_updated, scn_name)) AS scn_name
  FROM scenarios WHERE scn_id IS NOT NULL GROUP BY scn_id),
que_names AS (
  SELECT q.que_id, n.que_name
  FROM (SELECT DISTINCT que_id FROM queues WHERE que_id IS NOT NULL) q
  LEFT JOIN (SELECT que_id, arg_max(que_name, (que_updated, que_name)) AS que_name
             FROM queues WHERE que_name IS NOT NULL GROUP BY que_id) n USING (que_id)),
holiday_days AS (
  SELECT holiday_date AS date,
    bool_or(upper(trim(country)) = 'FR') AS is_fr_holiday,
    bool_or(upper(trim(country)) = 'TN') AS is_tn_holiday
  FROM public_holidays GROUP BY holiday_date)
"""
