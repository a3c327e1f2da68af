"""DuckDB SQL reference queries for the jobs downstream of a survey refresh."""

from studyloom.plans.dictionary_sql import (
    CHOICE_LABELS,
    CURRENT_FIELDS,
    DICTIONARY_REFRESH,
    FORM_SCHEMAS,
)
from studyloom.plans.research_sql import CLINICAL_WIDE
from studyloom.plans.surveys_sql import (
    LATEST_RESPONSES,
    SURVEY_REFRESH,
    UNKNOWN_REPORT_COLUMNS,
)
from studyloom.plans.views_sql import NON_TEST_SUBJECTS, VISIT_CONTEXT

_IS_PROM_REPORT = "project = 'main' AND report = 'prom_ataxia'"


def _pivot_column_sql(
    name: str, sql_type: str, value_column: str = "number_value"
) -> str:
    return f"CAST(max({value_column}) FILTER (column_name = '{name}') AS {sql_type})"


REFRESHED_FORMS = f"""
WITH questions AS (
    SELECT list(column_name ORDER BY try_cast(substr(column_name, 13) AS INT)) AS names FROM ({FORM_SCHEMAS})
    WHERE project = 'main' AND form_name = 'prom_ataxia' AND regexp_full_match(column_name, 'prom_ataxia_[0-9]+')
),
reports AS (
    SELECT subject_id, redcap_event_name, map(list(column_name), list(number_value)) AS numbers,
        {_pivot_column_sql("end_time_prom_ataxia", "TIMESTAMP", "time_value")} AS end_time
    FROM ({SURVEY_REFRESH}) WHERE table_name = 'rc_prom_ataxia' GROUP BY ALL
),
fresh AS (
    SELECT subject_id, redcap_event_name, struct_pack(
        complete := numbers['prom_ataxia_complete']::INT, end_time := end_time,
        answers := list_transform(names, lambda name: numbers[name]::SMALLINT), total := numbers['total_prom_ataxia']
    ) AS fresh_prom
    FROM reports, questions
)
SELECT * EXCLUDE (prom, fresh_prom), CASE
    WHEN EXISTS (FROM ({LATEST_RESPONSES}) WHERE {_IS_PROM_REPORT}) AND NOT EXISTS (FROM ({UNKNOWN_REPORT_COLUMNS}) WHERE {_IS_PROM_REPORT})
    THEN fresh_prom ELSE prom END AS prom
FROM main.study_forms FULL JOIN fresh USING (subject_id, redcap_event_name)
"""

REFRESH_TO_VIEWS = f"""
WITH study_forms AS MATERIALIZED ({REFRESHED_FORMS})
SELECT subject_id, visit_date, test_subject_boolean, demographic_date, handedness, clinical_date, diagnoses,
    scales_date, sara_total, prom_date, prom_offset_days, recent_prom AS prom_recent, prom_answers, prom_total
FROM ({VISIT_CONTEXT})
"""


def _nearest_answers_join_sql(
    report: str, column_specs: dict[str, tuple[str, ...]]
) -> str:
    pivot_columns = ", ".join(
        f"{_pivot_column_sql(name, *spec)} AS {name}"
        for name, spec in column_specs.items()
    )
    gap_seconds = "abs(epoch(end_time) - epoch(session_date))"
    return f"""
    LEFT JOIN (
        SELECT DISTINCT ON (patient_id, session_date) patient_id, session_date,
            CAST(floor({gap_seconds} / 86400) AS INT) AS {report.split("_")[0]}_gap_days, {", ".join(column_specs)}
        FROM patients JOIN (
            SELECT subject_id AS patient_id, redcap_event_name, {pivot_columns},
                {_pivot_column_sql(f"end_time_{report}", "TIMESTAMP", "time_value")} AS end_time
            FROM refreshed WHERE table_name = 'rc_{report}' GROUP BY ALL
        ) USING (patient_id)
        WHERE end_time IS NOT NULL AND patient_id IN (SELECT subject_id FROM study_forms WHERE demographic IS NOT NULL)
        ORDER BY {gap_seconds}, redcap_event_name
    ) USING (patient_id, session_date)
    """


def _short_form(name: str) -> str:
    column_specs = {f"{name}_{number}": ("SMALLINT",) for number in range(1, 9)}
    return _nearest_answers_join_sql(
        f"{name}_short_form", column_specs | {f"total_{name}_short_form": ("DOUBLE",)}
    )


_FALLS_COLUMNS = {
    "n_falls_6_mo": ("BIGINT",),
    "date_last_fall": ("DATE", "time_value"),
    "fall_injury_boolean": ("BOOLEAN",),
    "fear_of_falling": ("SMALLINT",),
    "fall_places": ("SMALLINT[]", "codes"),
}

REFRESH_TO_WIDE_TABLE = f"""
WITH refreshed AS MATERIALIZED ({SURVEY_REFRESH}),
patients AS MATERIALIZED (
    SELECT patient_id, session_date, age_at_session, gender, primary_language, first_language, age_at_diagnosis,
        diagnosis, latest_diagnosis
    FROM ({CLINICAL_WIDE})
)
SELECT * FROM patients {_short_form("mood")} {_short_form("sleep")} {_nearest_answers_join_sql("falls", _FALLS_COLUMNS)}
"""

FEATURE_ANSWERS = f"""
SELECT feature, cells.*, question, list_transform(
    CASE WHEN field_type IN ('radio', 'dropdown') THEN [try_cast(number_value AS SMALLINT)]
        WHEN field_type = 'checkbox' THEN codes END,
    lambda code: book[CASE WHEN table_name = 'rc_prom_ataxia' AND code = 23 THEN '2.5' ELSE code::VARCHAR END]
) AS labels
FROM ({SURVEY_REFRESH}) cells
SEMI JOIN ({NON_TEST_SUBJECTS}) USING (subject_id)
JOIN (
    SELECT DISTINCT field_name AS column_name, question, unnest(feature_of_interest) AS feature
    FROM ({DICTIONARY_REFRESH}) WHERE project = 'main'
) USING (column_name)
LEFT JOIN (
    SELECT field_name AS column_name, field_type FROM ({CURRENT_FIELDS}) WHERE project = 'main'
) USING (column_name)
LEFT JOIN (
    SELECT field_name AS column_name, map(list(code), list(label)) AS book FROM ({CHOICE_LABELS})
    WHERE project = 'main' AND code IS NOT NULL GROUP BY ALL
) USING (column_name)
"""
