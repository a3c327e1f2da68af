"""DuckDB SQL reference queries for the ledger jobs."""

NOW = "TIMESTAMP '2025-01-15 00:00:00'"
SESSION_FILES = "SELECT * FROM disk_files WHERE volume = '/nas' AND folder <> 'old'"
ARCHIVED_FILES = "SELECT * FROM disk_files WHERE volume IN ('/archive/a', '/archive/b', '/archive/c', '/archive/d')"

# Two rows per file: its directory with and without a trailing slash.
FILES_WITH_DIRECTORY = "SELECT *, volume || '/' || folder || unnest(['', '/']) AS directory FROM disk_files"

LOGGED_PATHS = "SELECT log_sensor_file_id, log_task_id, unnest(sensor_file_path) AS fname FROM log_sensor_file"


def base_name(path: str) -> str:
    """Return a SQL expression for the base name of a path (the text after the last slash)."""
    return f"string_split({path}, '/')[-1]"


IS_VIDEO = "(ends_with(a.file_name, '.bag') OR ends_with(a.file_name, '.avi'))"
IS_SAME_FILE = f"""CASE WHEN {IS_VIDEO} THEN a.size_bytes = b.size_bytes AND a.modified_at = b.modified_at
    ELSE a.file_bytes = b.file_bytes END"""


def _matching_transfers_sql(transfers_sql: str) -> str:
    return f"""
    SELECT t.* FROM ({transfers_sql}) t
    JOIN ({FILES_WITH_DIRECTORY}) a ON a.directory = t.src_dirname AND a.file_name = {base_name("t.fname")}
    JOIN ({FILES_WITH_DIRECTORY}) b ON b.directory = t.dest_dirname AND b.file_name = a.file_name
    WHERE {IS_SAME_FILE}
    """


UNREGISTERED_PATHS = f"""
SELECT p.* EXCLUDE (folder), size_bytes, modified_at
FROM (
    SELECT '/nas/' || folder || '/' AS dest_dirname, fname, folder, min(log_sensor_file_id) AS log_sensor_file_id
    FROM ({LOGGED_PATHS}) JOIN (SELECT DISTINCT folder FROM ({SESSION_FILES})) ON starts_with(fname, folder)
    GROUP BY ALL
) p
ANTI JOIN log_file USING (dest_dirname, fname)
LEFT JOIN ({SESSION_FILES}) f ON f.folder = p.folder AND f.file_name = {base_name("fname")}
"""

ABSENT_SENSOR_FILES = f"""
SELECT dest_dirname, fname, log_sensor_file_id FROM ({UNREGISTERED_PATHS})
WHERE size_bytes IS NULL AND NOT regexp_matches(fname, 'xdf|txt|csv|jittered')
"""

REGISTER_NEW_FILES = f"""
SELECT (SELECT coalesce(max(operation_id), 0) FROM log_file) + row_number() OVER (ORDER BY fname, dest_dirname)
        AS operation_id,
    log_sensor_file_id, NULL::VARCHAR AS src_dirname, dest_dirname, fname, {NOW} AS time_verified,
    NULL::VARCHAR AS rsync_operation, false AS is_deleted, NULL::BOOLEAN AS is_finished
FROM ({UNREGISTERED_PATHS}) WHERE size_bytes IS NOT NULL
"""

RESOLVE_LISTED_FILES = f"""
SELECT line_id, operation, fname, log_sensor_file_id, CASE
    WHEN operation IS NULL THEN 'malformed'
    WHEN log_sensor_file_id IS NOT NULL THEN 'resolved'
    WHEN regexp_matches(fname, 'xdf|txt|csv|jittered|asc|log') THEN 'untracked'
    ELSE 'unresolved' END AS outcome
FROM (
    SELECT line_id, CASE WHEN len(pieces) >= 4 THEN pieces[1] END AS operation,
        CASE WHEN len(pieces) >= 4 THEN array_to_string(pieces[2:-3], ' ') END AS fname
    FROM (SELECT *, string_split(line_text, ' ') AS pieces FROM transfer_listing WHERE starts_with(line_text, '>f'))
)
LEFT JOIN (
    SELECT fname, min(log_sensor_file_id) AS log_sensor_file_id
    FROM ({LOGGED_PATHS}) JOIN log_task USING (log_task_id) WHERE task_id IS NOT NULL GROUP BY fname
) USING (fname)
"""


def _close_transfers_sql(ledger_name: str) -> str:
    open_transfers_sql = f"SELECT * FROM {ledger_name} WHERE is_finished = false"
    return f"""
    SELECT l.* REPLACE (CASE WHEN m.fname IS NULL THEN l.time_verified ELSE {NOW} END AS time_verified,
        m.fname IS NOT NULL AS is_finished)
    FROM ({open_transfers_sql}) l LEFT JOIN ({_matching_transfers_sql(open_transfers_sql)}) m USING (operation_id)
    """


CLOSE_FINISHED_TRANSFERS = f"SELECT operation_id, fname, time_verified, is_finished FROM ({_close_transfers_sql('log_file')})"


def _copy_actions_sql(ledger_name: str) -> str:
    return f"""
    WITH settled AS ({_close_transfers_sql(ledger_name)}),
    finished AS (SELECT * FROM (FROM {ledger_name} UNION ALL FROM settled) WHERE is_finished),
    listed AS (
        SELECT *, (SELECT count(*) FROM finished WHERE fname = line.fname) AS copies
        FROM (
            SELECT DISTINCT ON (fname) * FROM ({RESOLVE_LISTED_FILES}) JOIN transfer_listing USING (line_id)
            WHERE outcome = 'resolved' ORDER BY line_id
        ) line
    ),
    reopened AS (
        SELECT * REPLACE (false AS is_finished) FROM finished WHERE fname IN (
            SELECT fname FROM listed ANTI JOIN ({_matching_transfers_sql("FROM listed")}) USING (line_id) WHERE copies = 1)
    )
    SELECT *, CASE WHEN is_finished THEN 'close' ELSE 'drop' END AS action
    FROM settled ANTI JOIN reopened USING (operation_id)
    UNION ALL
    SELECT *, 'reopen' FROM reopened
    UNION ALL
    SELECT (SELECT coalesce(max(operation_id), 0) FROM {ledger_name}) + row_number() OVER (ORDER BY line_id),
        log_sensor_file_id, regexp_replace(src_dirname, '/?$', '/'), regexp_replace(dest_dirname, '/?$', '/'),
        fname, NULL, operation, false, false, 'insert'
    FROM listed WHERE copies <> 1
    """


COPY_SESSIONS = _copy_actions_sql("log_file")


def _deletions_sql(ledger_name: str) -> str:
    return f"""
    SELECT operation_id, dest_dirname, {base_name("fname")} AS base_name, CASE
        WHEN f.file_name IS NULL THEN 'not_found'
        WHEN NOT starts_with(dest_dirname, '/nas/') THEN 'check_failed'
        ELSE 'delete' END AS outcome, outcome = 'delete' AS is_deleted
    FROM {ledger_name} l LEFT JOIN ({FILES_WITH_DIRECTORY}) f ON directory = dest_dirname AND file_name = {base_name("fname")}
    WHERE contains(dest_dirname, '/nas/') AND is_finished IS NULL AND NOT l.is_deleted
        AND time_verified < {NOW} - INTERVAL 60 DAY
        AND {base_name("fname")} IN (
            SELECT {base_name("fname")} FROM {ledger_name}
            WHERE regexp_matches(dest_dirname, '/archive/[abcd]/') AND src_dirname IS NOT NULL AND is_finished
                AND NOT is_deleted AND time_verified < {NOW} - INTERVAL 45 DAY)
    """


DELETE_COPIED_FILES = _deletions_sql("log_file")

NIGHTLY_FILE_CYCLE = f"""
WITH registered AS MATERIALIZED (FROM log_file UNION ALL ({REGISTER_NEW_FILES})),
actions AS MATERIALIZED ({_copy_actions_sql("registered")}),
copied AS MATERIALIZED (
    SELECT * FROM registered ANTI JOIN actions USING (operation_id)
    UNION ALL SELECT * EXCLUDE (action) FROM actions WHERE action <> 'drop'
)
SELECT c.* REPLACE (coalesce(d.is_deleted, c.is_deleted) AS is_deleted), stored.operation_id AS stored_operation_id
FROM copied c LEFT JOIN ({_deletions_sql("copied")}) d USING (operation_id) LEFT JOIN log_file stored USING (operation_id)
"""

REPAIR_LEDGER_PATHS = """
SELECT r.*, r.src_dirname IS DISTINCT FROM l.src_dirname OR r.dest_dirname IS DISTINCT FROM l.dest_dirname
    OR r.fname IS DISTINCT FROM l.fname AS changed
FROM (
    SELECT operation_id, regexp_replace(src_dirname, '/?$', '/') AS src_dirname,
        regexp_replace(dest_dirname, '/?$', '/') AS dest_dirname, fname
    FROM log_file WHERE src_dirname IS NOT NULL
    UNION ALL
    SELECT operation_id, src_dirname, dest_dirname, CASE
        WHEN contains(fname, '/') OR NOT contains(fname, '_') OR fname LIKE '%.json' OR fname LIKE '%.asc' THEN fname
        ELSE split_part(fname, '_', 1) || '_' || split_part(fname, '_', 2) || '/' || fname END
    FROM log_file WHERE src_dirname IS NULL
) r JOIN log_file l USING (operation_id)
"""
