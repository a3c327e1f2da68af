"""DuckDB SQL reference queries for the recording log jobs."""

from studyloom.plans.ledger_sql import base_name

BACKFILL_SESSIONS = """
SELECT log_task_id,
    (SELECT coalesce(max(log_session_id), 0) FROM log_session)
        + dense_rank() OVER (ORDER BY subject_id, CAST(date_times[1] AS DATE)) AS log_session_id,
    subject_id, CAST(date_times[1] AS DATE) AS session_date, 'recorder' AS application_id
FROM log_task t WHERE t.log_session_id IS NULL AND subject_id IS NOT NULL AND date_times[1] IS NOT NULL
"""

UPDATE_TASK_SUBJECTS = """
SELECT log_task_id, log_session_id, coalesce(s.subject_id, t.subject_id) AS subject_id, task_id,
    coalesce(s.subject_id, t.subject_id) IS DISTINCT FROM t.subject_id AS updated
FROM log_task t LEFT JOIN log_session s USING (log_session_id)
"""


def _file_exists_sql(path: str) -> str:
    return f"""EXISTS (
        SELECT 1 FROM disk_files d WHERE volume = '/nas' AND d.folder = t.folder AND file_name = {base_name(path)})"""


ATTACH_TASK_FILES = f"""
SELECT log_task_id, new_notes AS task_notes_file, new_outputs AS task_output_files,
    new_notes IS DISTINCT FROM a.task_notes_file OR new_outputs IS DISTINCT FROM a.task_output_files AS changed
FROM (
    SELECT *, CASE WHEN {_file_exists_sql("notes")} THEN notes ELSE task_notes_file END AS new_notes,
        CASE WHEN {_file_exists_sql("run || '_results.csv'")} AND {_file_exists_sql("run || '_outcomes.csv'")}
            THEN [run || '_results.csv', run || '_outcomes.csv'] ELSE task_output_files END AS new_outputs
    FROM (
        SELECT *, subject_id || '_' || strftime(date_times[1], '%Y-%m-%d') AS folder,
            folder || '/' || folder || '-' || stimulus_id || '-notes.txt' AS notes,
            folder || '/' || folder || strftime(date_times[1], '_%Hh-%Mm-%Ss_')
                || CASE WHEN stimulus_id LIKE '%DSC%' THEN 'DSC' WHEN stimulus_id LIKE '%MOT%' THEN 'MOT' END AS run
        FROM log_task
    ) t
) a
"""

REPAIR_SENSOR_PATHS = r"""
SELECT log_sensor_file_id, repaired AS sensor_file_path, repaired IS DISTINCT FROM s.sensor_file_path AS changed
FROM (
    SELECT *, CASE WHEN file_start_time >= TIMESTAMP '2024-07-01' AND file_end_time < TIMESTAMP '2024-07-03'
        THEN list_transform(sensor_file_path, lambda path: regexp_replace(path, '^([0-9]+_[0-9-]+)_[^/]*$', '\1/\0'))
        ELSE sensor_file_path END AS repaired
    FROM log_sensor_file
) s
"""

DEVICE_RECORDINGS = """
SELECT log_sensor_file_id, log_task_id, device_id, file_start_time, file_end_time, sensor_file_path,
    count(*) OVER same_files AS sensor_rows
FROM log_sensor_file WHERE len(sensor_file_path) > 0
WINDOW same_files AS (PARTITION BY sensor_file_path)
QUALIFY log_sensor_file_id = min(log_sensor_file_id) OVER same_files
"""

EXACT_DEVICE_USE = """
SELECT device_id, period, count(*) AS sensor_rows, count(DISTINCT subject_id) AS subjects,
    len(list_distinct(flatten(list(sensor_file_path)))) AS files
FROM (
    SELECT *, unnest([year(file_start_time) || '-Q' || quarter(file_start_time), 'all']) AS period
    FROM log_sensor_file JOIN log_task USING (log_task_id)
    WHERE file_start_time IS NOT NULL AND subject_id IS NOT NULL
)
GROUP BY device_id, period
"""
