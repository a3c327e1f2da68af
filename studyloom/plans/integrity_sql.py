"""DuckDB SQL equivalents of the referential integrity jobs."""

from studyloom.plans.subjects_sql import SUBJECT_ID_LINEAGE


def _delete_check_sql(
    statement_number: int,
    targets_sql: str,
    key: str,
    child_tables: list[str],
    has_duplicates_sql: str = "false",
) -> str:
    child_count_sql = " + ".join(
        f"(SELECT count(*) FROM {child_table} c WHERE c.{key} = t.{key})"
        for child_table in child_tables
    )
    return f"""
    SELECT {statement_number} AS statement_number, *, bool_or(child_rows > 0) OVER () OR {has_duplicates_sql} AS refused
    FROM (SELECT CAST({key} AS VARCHAR) AS parent_key, {child_count_sql} AS child_rows FROM ({targets_sql}) t)
    """


def _remaining_rows_sql(table: str, key: str, statement_cte: str) -> str:
    return f"FROM {table} WHERE CAST({key} AS VARCHAR) NOT IN (SELECT parent_key FROM {statement_cte} WHERE NOT refused)"


_SENSOR_ROWS_WITHOUT_PATHS = (
    "FROM log_sensor_file WHERE coalesce(len(sensor_file_path), 0) = 0"
)
_SESSIONS_WITHOUT_TASKS = "FROM log_session ANTI JOIN tasks USING (log_session_id)"
_RENAMED_SUBJECTS = "FROM renamed WHERE current_id IS NOT NULL"
_HAS_DUPLICATE_IDS = (
    "(SELECT count(*) > count(DISTINCT coalesce(current_id, subject_id)) FROM renamed)"
)

PROTECT_REFERENCED_ROWS = f"""
WITH one AS ({_delete_check_sql(1, _SENSOR_ROWS_WITHOUT_PATHS, "log_sensor_file_id", ["log_file"])}),
sensors AS ({_remaining_rows_sql("log_sensor_file", "log_sensor_file_id", "one")}),
two AS ({_delete_check_sql(2, "FROM log_task WHERE task_id IS NULL", "log_task_id", ["sensors"])}),
tasks AS ({_remaining_rows_sql("log_task", "log_task_id", "two")}),
three AS ({_delete_check_sql(3, _SESSIONS_WITHOUT_TASKS, "log_session_id", ["tasks"])}),
sessions AS ({_remaining_rows_sql("log_session", "log_session_id", "three")}),
renamed AS (SELECT subject_id, current_id FROM subjects LEFT JOIN ({SUBJECT_ID_LINEAGE}) ON subject_id = old_id),
four AS ({_delete_check_sql(4, _RENAMED_SUBJECTS, "subject_id", ["study_forms", "sessions", "tasks"], _HAS_DUPLICATE_IDS)})
SELECT *, refused AS key_remains FROM (FROM one UNION ALL FROM two UNION ALL FROM three UNION ALL FROM four)
"""

RESEARCH_SNAPSHOT = """
WITH tests AS (
    SELECT subject_id FROM study_forms WHERE baseline.test_subject_boolean
    EXCEPT SELECT subject_id FROM study_forms WHERE NOT baseline.test_subject_boolean
),
test_sessions AS (FROM log_session SEMI JOIN tests USING (subject_id)),
test_tasks AS (
    FROM log_task WHERE subject_id IN (FROM tests) OR log_session_id IN (SELECT log_session_id FROM test_sessions)
),
test_sensors AS (FROM log_sensor_file SEMI JOIN test_tasks USING (log_task_id))
SELECT 'subjects' AS table_name, subject_id AS row_key, NULL::VARCHAR AS redcap_event_name
FROM subjects ANTI JOIN tests USING (subject_id)
UNION ALL SELECT 'study_forms', subject_id, redcap_event_name FROM study_forms ANTI JOIN tests USING (subject_id)
UNION ALL SELECT 'rating_scales', subject_id, redcap_event_name FROM rating_scales ANTI JOIN tests USING (subject_id)
UNION ALL SELECT 'survey_export', row_id::VARCHAR, NULL FROM survey_export ANTI JOIN tests ON record_id = subject_id
UNION ALL SELECT 'log_session', log_session_id::VARCHAR, NULL FROM log_session ANTI JOIN tests USING (subject_id)
UNION ALL SELECT 'log_task', log_task_id, NULL FROM log_task ANTI JOIN test_tasks USING (log_task_id)
UNION ALL SELECT 'log_sensor_file', log_sensor_file_id, NULL
FROM log_sensor_file ANTI JOIN test_tasks USING (log_task_id)
UNION ALL SELECT 'log_file', operation_id::VARCHAR, NULL FROM log_file ANTI JOIN test_sensors USING (log_sensor_file_id)
"""
