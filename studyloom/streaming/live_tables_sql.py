"""DuckDB reference queries for each stream's expected result, regardless of input order and batching."""

from studyloom.plans.ledger_sql import REGISTER_NEW_FILES, UNREGISTERED_PATHS, base_name
from studyloom.plans.refresh_sql import REFRESHED_FORMS
from studyloom.plans.surveys_sql import LATEST_RESPONSES, given

STREAM_SURVEY_UPSERT = f"""
SELECT project, report, record_id, redcap_event_name, row_id, fetched_at, payload FROM ({LATEST_RESPONSES})
"""

STREAM_FORM_COMPLETION = f"""
SELECT project, report, count(*) AS responses, count(*) FILTER (status = '2') AS completed,
    count(*) FILTER (status <> '2') AS unfinished, count(*) - count(status) AS no_status,
    max(fetched_at) AS last_fetched_at
FROM (SELECT *, {given("answers[report || '_complete']")} AS status FROM ({LATEST_RESPONSES}))
GROUP BY project, report
"""

STREAM_FILE_REGISTRATION = (
    f"SELECT * FROM ({UNREGISTERED_PATHS}) WHERE size_bytes IS NOT NULL"
)

_OTHER_FORMS = ", ".join(
    f"CASE WHEN {form} IS NOT NULL THEN '{form}' END"
    for form in "anxiety baseline clinical consent demographic fatigue speech visit".split()
)

STREAM_STUDY_FORMS = f"""
SELECT * FROM (
    SELECT subject_id, redcap_event_name, prom.complete AS prom_complete, prom.end_time AS prom_end_time,
        prom.answers AS prom_answers, prom.total AS prom_total,
        list_filter([{_OTHER_FORMS}], lambda form: form IS NOT NULL) AS other_forms
    FROM ({REFRESHED_FORMS}) WHERE prom IS NOT NULL OR coalesce({_OTHER_FORMS}) IS NOT NULL
)
"""

# The IDs of appended rows depend on batching, so they are excluded.
STREAMED_LEDGER_WITHOUT_IDS = f"""
SELECT * EXCLUDE (operation_id), operation_id AS stored_operation_id FROM log_file
UNION ALL SELECT * EXCLUDE (operation_id), NULL FROM ({REGISTER_NEW_FILES})
"""

STREAM_COPY_BACKLOG = f"""
WITH ledger AS (SELECT *, {base_name("fname")} AS name FROM log_file WHERE fname IS NOT NULL)
SELECT dest_dirname, count(DISTINCT name) AS registered, count(DISTINCT name) FILTER (waits) AS waiting,
    min(time_verified) FILTER (waits) AS oldest_waiting
FROM (
    SELECT *, name NOT IN (
        SELECT name FROM ledger WHERE src_dirname IS NOT NULL AND is_finished AND NOT is_deleted) AS waits
    FROM ledger WHERE src_dirname IS NULL AND dest_dirname IS NOT NULL
)
GROUP BY dest_dirname
"""

STREAM_RECORDING_RUNS = """
WITH tasks AS (
    SELECT subject_id, task_id, date_times[1] AS start,
        start > lag(start) OVER (PARTITION BY subject_id ORDER BY start) + INTERVAL 30 MINUTE AS after_pause
    FROM log_task WHERE subject_id IS NOT NULL AND date_times[1] IS NOT NULL
)
SELECT subject_id, min(start) AS first_start, max(start) AS last_start, count(*) AS tasks,
    count(*) - count(task_id) AS cancelled_tasks
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY subject_id ORDER BY start) AS run FROM tasks)
GROUP BY subject_id, run
"""
