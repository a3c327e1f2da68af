"""DuckDB SQL equivalents of the survey jobs."""

from studyloom.plans.dictionary_sql import (
    CHOICE_LABELS,
    CURRENT_FIELDS,
    TYPED_FIELDS,
    build_form_columns_sql,
)


def given(expr: str) -> str:
    """Return SQL that converts the missing-value placeholders of a payload string to null."""
    return f"nullif(nullif(nullif({expr}, ''), 'None'), 'nan')"


def answer_sql(key: str) -> str:
    """Return SQL that looks up the answer for a literal key, or null if it is missing."""
    return given(f"answers['{key}']")


def parse_iso_date(expr: str) -> str:
    """Return SQL that parses a yyyy-MM-dd string as a date, or null if it is not a valid date in that format."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001' THEN try_cast({expr} AS DATE) END"


VALID_EXPORT_ROWS = """
SELECT * FROM (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT'
        THEN CAST(CAST(payload AS JSON) AS MAP(VARCHAR, VARCHAR)) END END AS answers
    FROM survey_export WHERE record_id IS NOT NULL AND redcap_event_name IS NOT NULL
) WHERE NOT list_contains(map_keys(answers), 'error')
"""

LATEST_RESPONSES = f"""
SELECT * FROM ({VALID_EXPORT_ROWS})
QUALIFY row_id = max(row_id) OVER (PARTITION BY project, report, record_id, redcap_event_name)
"""

_REPORT_FIELDS = f"""
SELECT * FROM ({TYPED_FIELDS}) WHERE project <> 'wearables' AND form_name <> 'subject'
UNION ALL
SELECT project, report, field_name, field_order, database_type
FROM ({TYPED_FIELDS}) JOIN (SELECT DISTINCT project, report FROM survey_export) USING (project)
WHERE project = 'wearables' AND report <> 'subject'
"""

_IS_HALF_STEP = "project = 'main' AND report = 'prom_ataxia' AND starts_with(key, 'prom_ataxia_') AND value = '2.5'"
_IS_INTEGER_TEMPLATE = r"regexp_full_match(value, '-?[0-9]+(\.0+)?') AND try_cast(split_part(value, '.', 1) AS {}) IS NOT NULL"

_CELLS_CTE = rf"""
WITH responses AS ({LATEST_RESPONSES}),
cells AS (
    SELECT row_id, project, report, record_id, redcap_event_name, entry.key, {given("entry.value")} AS value
    FROM (SELECT *, unnest(map_entries(answers)) AS entry FROM responses)
),
known AS (SELECT project, form_name AS report, column_name, database_type FROM ({build_form_columns_sql(_REPORT_FIELDS)})),
held AS (
    SELECT project, report, split_part(key, '___', 1) AS column_name, count(DISTINCT row_id) AS responses
    FROM cells WHERE report <> 'subject' GROUP BY ALL
),
unknown_columns AS (SELECT * FROM held ANTI JOIN known USING (project, report, column_name)),
typed AS (SELECT * FROM (SELECT *, key AS column_name FROM cells) JOIN known USING (project, report, column_name)),
invalid AS (
    SELECT row_id, column_name, project, report, database_type, value AS raw_value FROM typed
    WHERE value IS NOT NULL AND NOT ({_IS_HALF_STEP}) AND NOT CASE database_type
        WHEN 'smallint' THEN {_IS_INTEGER_TEMPLATE.format("SMALLINT")}
        WHEN 'integer' THEN {_IS_INTEGER_TEMPLATE.format("INTEGER")}
        WHEN 'bigint' THEN {_IS_INTEGER_TEMPLATE.format("BIGINT")}
        WHEN 'double precision' THEN regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')
        WHEN 'boolean' THEN value IN ('0', '1')
        WHEN 'date' THEN {parse_iso_date("value")} IS NOT NULL
        WHEN 'timestamp' THEN {parse_iso_date("left(value, 10)")} IS NOT NULL
            AND regexp_full_match(substr(value, 11), ' ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
        WHEN 'varchar(255)' THEN length(value) <= 255
        WHEN 'varchar(15)' THEN length(value) <= 15
        ELSE true END
)
"""

UNKNOWN_REPORT_COLUMNS = f"{_CELLS_CTE} SELECT * FROM unknown_columns"

INVALID_ANSWERS = f"{_CELLS_CTE} SELECT * FROM invalid"

REPORT_COLUMN_COVERAGE = (
    f"{_CELLS_CTE} SELECT * FROM held JOIN known USING (project, report, column_name)"
)


def loaded_cells(condition: str) -> str:
    """Return the CTEs `loaded` (valid responses that match `condition`) and `loaded_cells` (their typed cells)."""
    return f"""{_CELLS_CTE},
    loaded AS (
        SELECT * FROM responses ANTI JOIN unknown_columns USING (project, report) ANTI JOIN invalid USING (row_id)
        WHERE report <> 'subject' AND {condition}
    ),
    boxes AS (
        SELECT *, split_part(key, '___', 1) AS column_name, substr(key, strpos(key, '___') + 3) AS box
        FROM cells WHERE contains(key, '___')
    ),
    loaded_cells AS (
        SELECT 'rc_' || report AS table_name, record_id AS subject_id, redcap_event_name, column_name,
            CASE WHEN database_type IN ('smallint', 'integer', 'bigint', 'double precision', 'boolean')
                THEN try_cast(stored AS DOUBLE) END AS number_value,
            CASE WHEN database_type IN ('date', 'timestamp') THEN try_cast(stored AS TIMESTAMP) END AS time_value,
            CASE WHEN database_type = 'text' OR database_type LIKE 'varchar%' THEN stored END AS text_value,
            CAST(NULL AS SMALLINT[]) AS codes
        FROM (SELECT *, CASE WHEN {_IS_HALF_STEP} THEN '23' ELSE value END AS stored FROM typed)
        SEMI JOIN loaded USING (row_id)
        WHERE value IS NOT NULL AND database_type <> 'smallint[]' AND key NOT IN ('subject_id', 'redcap_event_name')
        UNION ALL
        SELECT 'rc_' || report, record_id, redcap_event_name, column_name, NULL, NULL, NULL,
            coalesce(list_sort(list(try_cast(box AS SMALLINT)) FILTER (value = '1')), [])
        FROM boxes JOIN known USING (project, report, column_name) SEMI JOIN loaded USING (row_id)
        WHERE database_type = 'smallint[]' AND regexp_full_match(box, '[0-9]+')
        GROUP BY report, record_id, redcap_event_name, column_name
    )
    """


_COMPLETED_IN_MAIN = "project = 'main' AND answers[report || '_complete'] = '2'"

SURVEY_REFRESH = f"{loaded_cells(_COMPLETED_IN_MAIN)} SELECT * FROM loaded_cells"

SATELLITE_STUDY_REFRESH = (
    loaded_cells("project = 'satellite'") + "SELECT * FROM loaded_cells"
)

WEARABLES_REFRESH = f"""{loaded_cells("project = 'wearables' AND report = 'remote_behavior'")}
SELECT record_id AS subject_id, redcap_event_name,
    try_cast({answer_sql("redcap_repeat_instance")} AS INT) AS redcap_repeat_instance,
    {answer_sql("redcap_repeat_instrument")} AS redcap_repeat_instrument,
    try_cast({answer_sql("date_shipped")} AS DATE) AS date_shipped,
    try_cast({answer_sql("strap_size")} AS SMALLINT) AS strap_size,
    try_cast({answer_sql("days_worn")} AS BIGINT) AS days_worn,
    try_cast({answer_sql("mean_hours_worn")} AS DOUBLE) AS mean_hours_worn,
    try_cast({answer_sql("comfort")} AS SMALLINT) AS comfort,
    {answer_sql("charged_boolean")} = '1' AS charged_boolean,
    {answer_sql("diary_notes")} AS diary_notes,
    try_cast({answer_sql("end_time_diary")} AS TIMESTAMP) AS end_time_diary,
    (SELECT codes FROM loaded_cells c
        WHERE c.subject_id = l.record_id AND c.redcap_event_name = l.redcap_event_name AND column_name = 'worn_on'
    ) AS worn_on
FROM loaded l
"""

INFER_REPORT_SCHEMA = rf"""{_CELLS_CTE}
SELECT c.project, report, key AS column_name,
    CASE WHEN starts_with(key, 'date') THEN 'datetime'
        WHEN bool_and(regexp_full_match(value, '-?[0-9]+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) THEN 'float'
        ELSE 'string' END AS inferred_type,
    count(value) AS filled,
    CASE WHEN starts_with(field_label, '<') THEN '' ELSE coalesce(field_label, '') END AS question,
    coalesce(f.field_type, '') AS field_type
FROM cells c LEFT JOIN ({CURRENT_FIELDS}) f ON f.project = c.project AND f.field_name = c.key
GROUP BY c.project, report, key, field_label, f.field_type
"""

ANSWER_FREQUENCIES = f"""{_CELLS_CTE},
fields AS ({CURRENT_FIELDS}),
codes AS (
    SELECT row_id, c.project, report, field_name,
        CASE WHEN ends_with(value, '.0') THEN left(value, length(value) - 2) ELSE value END AS code
    FROM cells c JOIN fields f ON f.project = c.project AND field_name = key
    WHERE field_type IN ('radio', 'dropdown') AND value IS NOT NULL
    UNION ALL
    SELECT row_id, c.project, report, field_name, substr(key, length(field_name) + 4)
    FROM cells c JOIN fields f ON f.project = c.project AND starts_with(key, field_name || '___')
    WHERE field_type = 'checkbox' AND value = '1'
)
SELECT project, report, field_name, code, label, responses, responses / answered AS share
FROM (SELECT project, report, field_name, code, count(*) AS responses FROM codes GROUP BY ALL)
JOIN (SELECT project, report, field_name, count(DISTINCT row_id) AS answered FROM codes GROUP BY ALL)
    USING (project, report, field_name)
LEFT JOIN ({CHOICE_LABELS}) USING (project, field_name, code)
"""

ANSWER_CHANGE_HISTORY = f"""
SELECT * FROM (
    SELECT row_id, column_name, project, report, record_id, redcap_event_name,
        {given("earlier[column_name]")} AS old_value, {given("answers[column_name]")} AS new_value,
        coalesce(earlier[report || '_complete'] = '2', false) AS was_complete
    FROM (
        SELECT *, unnest(list_distinct(map_keys(earlier) || map_keys(answers))) AS column_name
        FROM (
            SELECT *, lag(answers) OVER (
                PARTITION BY project, report, record_id, redcap_event_name ORDER BY row_id) AS earlier
            FROM ({VALID_EXPORT_ROWS})
        ) WHERE earlier IS NOT NULL
    )
) WHERE old_value IS DISTINCT FROM new_value
"""

FREQUENT_FALLER_CONTACTS = rf"""
WITH responses AS (SELECT * FROM ({LATEST_RESPONSES}) WHERE project = 'main'),
falls AS (
    SELECT record_id, redcap_event_name AS falls_event, try_cast(answers['n_falls_6_mo'] AS DOUBLE) AS n_falls_6_mo
    FROM responses WHERE report = 'falls' AND regexp_full_match(answers['n_falls_6_mo'], '[0-9]+(\.[0-9]+)?')
)
SELECT record_id, redcap_event_name AS contact_event, falls_event,
    {answer_sql("contact_first_name")} AS contact_first_name, {answer_sql("contact_last_name")} AS contact_last_name,
    {answer_sql("contact_email")} AS contact_email, n_falls_6_mo
FROM responses JOIN falls USING (record_id)
WHERE report = 'contact' AND n_falls_6_mo >= 2
"""
