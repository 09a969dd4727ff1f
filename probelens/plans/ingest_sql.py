"""Reference SQL (DuckDB) for the ingest jobs in ``probelens.plans.ingest``."""

from probelens.plans.inputs_sql import INPUT_CTES

INGEST_STEP_RESULTS_SQL = INPUT_CTES + r"""
SELECT rsl_id, scn_id, que_id, sit_id, planning_time, step_name, duration, month, day, hour,
  day_of_week, part_of_day, is_business_hour, is_weekend, loaded_at
FROM clean_steps
"""

INGEST_STATUS_RESULTS_SQL = INPUT_CTES + r"""
SELECT scs_id, scn_id, que_id, sit_id, planning_time, status, month, day, hour, day_of_week,
  part_of_day, is_business_hour, loaded_at
FROM clean_statuses
"""

# The merged step table equals a full ingest of every delivery.
MERGED_STEP_TABLE_SQL = INPUT_CTES + r"""
SELECT rsl_id, scn_id, que_id, sit_id, planning_time, step_name, duration, loaded_at
FROM clean_steps
"""
