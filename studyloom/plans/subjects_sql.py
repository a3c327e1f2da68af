"""DuckDB SQL reference queries for the subject jobs."""

from studyloom.plans.surveys_sql import VALID_EXPORT_ROWS, answer_sql, parse_iso_date

_DESCRIPTIVE_COLUMNS = """redcap_event_name, first_name_birth, middle_name_birth, last_name_birth, date_of_birth_subject,
    country_of_birth, gender_at_birth"""
_COLUMNS = f"subject_id, {_DESCRIPTIVE_COLUMNS}, birthplace, old_subject_id"
_IDENTITY_COLUMNS = "first_name_birth, last_name_birth, date_of_birth_subject"

SUBJECT_ENTRIES = f"""
SELECT * FROM (
    SELECT row_id, record_id AS subject_id, redcap_event_name,
        {answer_sql("first_name_birth")} AS first_name_birth,
        {answer_sql("middle_name_birth")} AS middle_name_birth,
        {answer_sql("last_name_birth")} AS last_name_birth,
        {parse_iso_date("answers['date_of_birth']")} AS date_of_birth_subject,
        {answer_sql("country_of_birth")} AS country_of_birth,
        {answer_sql("gender_at_birth")} AS gender_at_birth,
        {answer_sql("birthplace")} AS birthplace,
        {answer_sql("old_record_id")} AS old_subject_id,
        answers['subject_complete'] = '2' AND {answer_sql("end_time_subject")} IS NOT NULL AS completed
    FROM ({VALID_EXPORT_ROWS}) WHERE report = 'subject'
) WHERE first_name_birth IS NOT NULL AND last_name_birth IS NOT NULL AND date_of_birth_subject IS NOT NULL
"""

_ENTRIES_CTE = f"""
WITH RECURSIVE entries AS MATERIALIZED ({SUBJECT_ENTRIES}),
newest AS (SELECT * FROM entries QUALIFY row_id = max(row_id) OVER (PARTITION BY subject_id))
"""

SUBJECT_LOAD = f"""{_ENTRIES_CTE},
incoming AS (
    SELECT * FROM newest n
    WHERE completed AND NOT EXISTS (SELECT 1 FROM entries WHERE old_subject_id = n.subject_id AND row_id > n.row_id)
),
renames AS (
    SELECT s.subject_id, arg_max(i.subject_id, row_id) AS new_id
    FROM subjects s JOIN incoming i USING ({_IDENTITY_COLUMNS})
    WHERE i.old_subject_id = s.subject_id AND i.old_subject_id IS DISTINCT FROM s.old_subject_id
        AND i.subject_id NOT IN (SELECT subject_id FROM subjects)
    GROUP BY s.subject_id
),
renamed AS (
    SELECT coalesce(new_id, subject_id) AS subject_id, {_DESCRIPTIVE_COLUMNS}, birthplace,
        CASE WHEN new_id IS NULL THEN old_subject_id ELSE subject_id END AS old_subject_id
    FROM subjects LEFT JOIN renames USING (subject_id)
)
SELECT * FROM renamed ANTI JOIN incoming USING (subject_id)
UNION ALL
SELECT subject_id, {_DESCRIPTIVE_COLUMNS}, birthplace, (SELECT old_subject_id FROM renamed WHERE subject_id = i.subject_id)
FROM incoming i
"""

_COMPARED_COLUMNS = """birthplace country_of_birth first_name_birth last_name_birth middle_name_birth old_subject_id
    redcap_event_name"""
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN n.{name} IS DISTINCT FROM s.{name} THEN '{name}' END"
    for name in _COMPARED_COLUMNS.split()
)

SUBJECT_EXPORT_DIFF = rf"""{_ENTRIES_CTE}
SELECT subject_id, 'new' AS change_type, CAST([] AS VARCHAR[]) AS changed_columns
FROM newest ANTI JOIN subjects USING (subject_id)
UNION ALL
SELECT subject_id, 'changed', list_sort(list_filter([{_CHANGED_COLUMN_EXPRS},
    CASE WHEN regexp_replace(n.gender_at_birth, '\.0$', '')
        IS DISTINCT FROM regexp_replace(s.gender_at_birth, '\.0$', '') THEN 'gender_at_birth' END
    ], lambda name: name IS NOT NULL)) AS changed_columns
FROM newest n JOIN subjects s USING (subject_id)
WHERE len(changed_columns) > 0
"""

SUBJECT_ID_LINEAGE = f"""{_ENTRIES_CTE},
successors AS MATERIALIZED (
    SELECT old_subject_id AS old_id, arg_max(subject_id, row_id) AS new_id
    FROM entries WHERE old_subject_id <> subject_id GROUP BY old_subject_id
),
back_from_the_end AS (
    SELECT old_id, new_id AS current_id, 1 AS renames
    FROM successors WHERE new_id NOT IN (SELECT old_id FROM successors)
    UNION ALL
    SELECT s.old_id, b.current_id, renames + 1 FROM back_from_the_end b JOIN successors s ON s.new_id = b.old_id
)
SELECT old_id, current_id, renames, current_id IS NULL AS circular
FROM successors LEFT JOIN back_from_the_end USING (old_id)
"""

DUPLICATE_SUBJECT_GROUPS = f"""{_ENTRIES_CTE},
traits AS MATERIALIZED (
    SELECT subject_id AS record_id,
        [lower(trim(first_name_birth, ' ')), lower(trim(last_name_birth, ' ')), date_of_birth_subject::VARCHAR] AS trait
    FROM entries
    UNION
    SELECT record_id, [lower(trim(answers['contact_email'], ' '))] FROM ({VALID_EXPORT_ROWS})
    WHERE report = 'contact' AND trim({answer_sql("contact_email")}, ' ') <> ''
        AND record_id IN (SELECT subject_id FROM entries)
),
reachable AS (
    SELECT record_id, record_id AS other FROM traits
    UNION
    SELECT r.record_id, b.record_id FROM reachable r JOIN traits a ON a.record_id = r.other JOIN traits b USING (trait)
)
SELECT record_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY record_id
"""


def _key_violations_sql(key_name: str, key_cols: str) -> str:
    return f"""
    SELECT row_id, '{key_name}' AS key_name, subject_id,
        CASE WHEN stored THEN 'stored' ELSE 'batch' END AS conflict_with
    FROM entries LEFT JOIN (SELECT DISTINCT {key_cols}, true AS stored FROM subjects) USING ({key_cols})
    QUALIFY stored OR row_id > min(row_id) OVER (PARTITION BY {key_cols})
    """


INSERT_STRICT = f"""{_ENTRIES_CTE}
{_key_violations_sql("subject_id", "subject_id")} UNION ALL {_key_violations_sql("identity", _IDENTITY_COLUMNS)}
"""

UPSERT_BY_KEY = f"""{_ENTRIES_CTE}
SELECT * FROM subjects ANTI JOIN newest USING (subject_id)
UNION ALL
SELECT subject_id, {_DESCRIPTIVE_COLUMNS}, s.birthplace, s.old_subject_id
FROM newest LEFT JOIN (SELECT subject_id, birthplace, old_subject_id FROM subjects) s USING (subject_id)
"""

_STORED_AND_BATCH_ROWS = f"SELECT NULL AS row_id, {_COLUMNS} FROM subjects UNION ALL SELECT row_id, {_COLUMNS} FROM entries"

UPSERT_BY_IDENTITY = f"""{_ENTRIES_CTE},
merged AS (
    SELECT last_value(subject_id) OVER history AS subject_id, {_DESCRIPTIVE_COLUMNS}, birthplace,
        last_value(old_subject_id) OVER history AS old_subject_id
    FROM ({_STORED_AND_BATCH_ROWS})
    WINDOW history AS (
        PARTITION BY {_IDENTITY_COLUMNS} ORDER BY row_id NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    QUALIFY row_number() OVER history = 1
)
SELECT *, count(*) OVER (PARTITION BY subject_id) > 1 AS key_clash FROM merged
"""

_IS_ACCEPTED = """(present.last_name_birth = incoming.last_name_birth
    OR present.date_of_birth_subject = incoming.date_of_birth_subject)"""

UPSERT_CONDITIONAL = f"""{_ENTRIES_CTE},
steps AS MATERIALIZED (
    SELECT subject_id, row_id, struct_pack({_COLUMNS}) AS incoming,
        row_number() OVER (PARTITION BY subject_id ORDER BY row_id NULLS FIRST) AS step
    FROM ({_STORED_AND_BATCH_ROWS})
),
states AS (
    SELECT subject_id, step, incoming AS present, CAST(row_id IS NOT NULL AS BIGINT) AS applied, 0::BIGINT AS refused
    FROM steps WHERE step = 1
    UNION ALL
    SELECT n.subject_id, n.step, CASE WHEN {_IS_ACCEPTED} THEN incoming ELSE present END,
        applied + CAST({_IS_ACCEPTED} AS BIGINT), refused + CAST(NOT {_IS_ACCEPTED} AS BIGINT)
    FROM states s JOIN steps n ON n.subject_id = s.subject_id AND n.step = s.step + 1
)
SELECT present.*, applied, refused
FROM (SELECT * FROM states QUALIFY step = max(step) OVER (PARTITION BY subject_id))
"""
