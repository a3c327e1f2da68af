"""DuckDB SQL reference queries for the table maintenance operations and integrity reports."""

TABLE_SCAN_WHERE = """
SELECT log_sensor_file_id, log_task_id, file_start_time, sensor_file_path
FROM log_sensor_file WHERE device_id = 'eye_tracker' AND year(file_start_time) = 2024
"""

NAMED_SQL_REPORT = """
SELECT application_id AS application, CAST(date_trunc('month', session_date) AS DATE) AS month_start,
    count(DISTINCT log_session_id) AS sessions, count(*) AS tasks, count(*) - count(task_id) AS cancelled_tasks
FROM log_task JOIN log_session USING (log_session_id) GROUP BY ALL
"""

PURGE_LEDGER_ROWS = """
SELECT * FROM log_file
EXCEPT SELECT * FROM log_file WHERE is_deleted AND dest_dirname LIKE '/nas/%' AND year(time_verified) < 2024
"""

LEDGER_BACKUP_COPY = "SELECT * FROM log_file"

EXPORT_AS_TEXT = "SELECT CAST(COLUMNS(*) AS VARCHAR) FROM log_file"

ASSIGN_SERIAL_KEYS = """
SELECT subject_id, 'SUBJ' || row_number() OVER (ORDER BY length(subject_id), subject_id) AS serial_key FROM subjects
"""

KEY_VIOLATIONS = """
SELECT 'session_day' AS key_name, subject_id AS first_value, CAST(session_date AS VARCHAR) AS second_value,
    CASE WHEN subject_id IS NULL OR session_date IS NULL THEN 'null' ELSE 'duplicate' END AS problem,
    count(*) AS row_count
FROM log_session GROUP BY subject_id, session_date HAVING count(*) > 1 OR problem = 'null'
UNION ALL
SELECT 'ledger_place', dest_dirname, fname, 'duplicate', count(*)
FROM log_file WHERE dest_dirname IS NOT NULL AND fname IS NOT NULL GROUP BY dest_dirname, fname HAVING count(*) > 1
"""

_FOREIGN_KEYS = (
    ("study_forms", "subject_id", "subjects"),
    ("log_session", "subject_id", "subjects"),
    ("log_task", "subject_id", "subjects"),
    ("log_task", "log_session_id", "log_session"),
    ("log_sensor_file", "log_task_id", "log_task"),
    ("log_file", "log_sensor_file_id", "log_sensor_file"),
)

FOREIGN_KEY_ORPHANS = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{column}' AS child_column, CAST({column} AS VARCHAR) AS orphan_value,
        count(*) AS row_count
    FROM {child} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent}) GROUP BY {column}"""
    for child, column, parent in _FOREIGN_KEYS
)

ID_FORMAT_VIOLATIONS = """
SELECT 'subjects' AS table_name, subject_id AS bad_id FROM subjects WHERE NOT regexp_full_match(subject_id, '[0-9]+')
UNION ALL
SELECT 'log_task', log_task_id FROM log_task WHERE NOT regexp_full_match(log_task_id, 'task_log_[0-9]+')
UNION ALL
SELECT 'log_sensor_file', log_sensor_file_id FROM log_sensor_file
WHERE NOT regexp_full_match(log_sensor_file_id, 'sens_log_[0-9]+')
"""
