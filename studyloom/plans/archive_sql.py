"""DuckDB SQL reference queries for the archive reports."""

from studyloom.plans.ledger_sql import (
    ARCHIVED_FILES,
    IS_VIDEO,
    IS_SAME_FILE,
    SESSION_FILES,
    base_name,
)

COPY_VERIFICATION = f"""
SELECT folder, file_name, b.volume AS archive_volume,
    CASE WHEN NOT {IS_VIDEO} THEN sha1(a.file_bytes) END AS source_sha1,
    CASE WHEN NOT {IS_VIDEO} THEN sha1(b.file_bytes) END AS copy_sha1,
    CASE WHEN b.volume IS NULL THEN 'absent' WHEN {IS_SAME_FILE} THEN 'match' ELSE 'mismatch' END AS verdict
FROM ({SESSION_FILES}) a LEFT JOIN ({ARCHIVED_FILES}) b USING (folder, file_name)
"""

SESSION_BACKUP_STATUS = f"""
SELECT folder, count(*) AS files, count(*) FILTER (exposed) AS unprotected_files,
    CAST(coalesce(sum(size_bytes) FILTER (exposed), 0) AS BIGINT) AS unprotected_bytes,
    min(modified_at) FILTER (exposed) AS oldest_unprotected
FROM (
    SELECT folder, file_name, a.size_bytes, a.modified_at, NOT coalesce(bool_or({IS_SAME_FILE}), false) AS exposed
    FROM ({SESSION_FILES}) a LEFT JOIN ({ARCHIVED_FILES}) b USING (folder, file_name) GROUP BY ALL
)
GROUP BY folder
"""

LEDGER_DISK_AUDIT = f"""
SELECT * FROM (
    SELECT dirname, file_name, CASE
        WHEN size_bytes IS NULL AND live > 0 THEN 'lost'
        WHEN size_bytes IS NOT NULL AND deleted = logged THEN 'not_deleted'
        WHEN logged IS NULL AND folder <> 'old' AND NOT regexp_matches(file_name, 'xdf|txt|csv|jittered|asc|log')
            THEN 'unlogged' END AS problem,
        coalesce(logged, 0) AS ledger_rows, size_bytes
    FROM (
        SELECT regexp_replace(dest_dirname, '/$', '') AS dirname, {base_name("fname")} AS file_name, count(*) AS logged,
            count(*) FILTER (is_deleted) AS deleted,
            count(*) FILTER (NOT coalesce(is_deleted, false) AND coalesce(is_finished, true)) AS live
        FROM log_file WHERE dest_dirname IS NOT NULL AND fname IS NOT NULL GROUP BY ALL
    )
    FULL JOIN (SELECT volume || '/' || folder AS dirname, * FROM disk_files) USING (dirname, file_name)
) WHERE problem IS NOT NULL
"""

STORAGE_GROWTH = f"""
SELECT *, CAST(sum(added_bytes) OVER (PARTITION BY volume ORDER BY month_start) AS BIGINT) AS total_bytes
FROM (
    SELECT volume, CAST(date_trunc('month', modified_at) AS DATE) AS month_start, count(*) AS files,
        count(DISTINCT folder) AS folders, CAST(sum(size_bytes) AS BIGINT) AS added_bytes,
        CAST(coalesce(sum(size_bytes) FILTER ({IS_VIDEO}), 0) AS BIGINT) AS video_bytes
    FROM disk_files a GROUP BY ALL
)
"""

SESSION_FOLDERS = f"""
SELECT folder, CAST(sum(size_bytes) AS BIGINT) AS folder_bytes,
    (SELECT min(volume) FROM ({ARCHIVED_FILES}) WHERE folder = s.folder) AS archive_volume
FROM ({SESSION_FILES}) s GROUP BY folder
"""

ARCHIVE_LOADS = f"SELECT volume, CAST(sum(size_bytes) AS BIGINT) AS used_bytes FROM ({ARCHIVED_FILES}) GROUP BY volume"

COPY_DELAYS = f"""
SELECT left(dest_dirname, 10) AS archive_volume,
    list(CAST(floor((epoch_us(time_verified) - epoch_us(registered_at)) / 1e6) AS BIGINT)) AS delays
FROM log_file JOIN (
    SELECT {base_name("fname")} AS name, min(time_verified) AS registered_at
    FROM log_file WHERE src_dirname IS NULL GROUP BY ALL
) ON name = {base_name("fname")}
WHERE src_dirname IS NOT NULL AND is_finished AND regexp_matches(dest_dirname, '^/archive/[abcd]/')
    AND time_verified IS NOT NULL AND registered_at IS NOT NULL
GROUP BY ALL
"""
