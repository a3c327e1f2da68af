"""DuckDB SQL equivalents of the research tables."""

from studyloom.plans.views_sql import (
    CODE_BOOK,
    NON_TEST_SUBJECTS,
    diagnosis_names,
    form,
    label,
    with_code_book,
)
from studyloom.sources.schemas import ALL_ITEMS, BARS, SARA, UPDRS

_QUESTIONNAIRES = ("prom", "speech", "fatigue", "anxiety")

_DIAGNOSES = f"""
SELECT * EXCLUDE (book), {diagnosis_names("primary_diagnosis")} AS names FROM ({with_code_book(form("clinical"))})
"""
_LATEST_DIAGNOSES = f"""
SELECT DISTINCT ON (subject_id) subject_id, names FROM ({_DIAGNOSES})
ORDER BY date_enrolled DESC NULLS LAST, redcap_event_name DESC
"""

SUBJECT_DISEASES = f"""
SELECT * FROM (SELECT DISTINCT subject_id, unnest(names) AS disease FROM ({_LATEST_DIAGNOSES}))
JOIN disease_categories USING (disease) JOIN ({NON_TEST_SUBJECTS}) USING (subject_id)
"""

COHORT_PAIR = f"""
WITH diseases AS ({SUBJECT_DISEASES})
SELECT 'hereditary_ataxia' AS cohort, subject_id, disease, short_name FROM diseases
WHERE list_has_all(subgroups, ['ataxia', 'hereditary']) AND list_has_any(phenotypes, ['gait', 'ocular'])
UNION ALL
SELECT 'other_movement', subject_id, disease, short_name FROM diseases
WHERE list_has_any(subgroups, ['parkinsonian', 'chorea'])
"""

COHORT_BY_SHORT_NAME = f"""
SELECT log_session_id, subject_id, session_date, list_sort(list(DISTINCT short_name)) AS short_names
FROM log_session JOIN ({SUBJECT_DISEASES}) USING (subject_id)
WHERE application_id = 'recorder' AND short_name IN ('ATX2', 'CTL1')
GROUP BY ALL
"""

COHORT_PROGRESSION = f"""
SELECT subgroup, count(*) AS subject_count, CAST(sum(ratings) AS BIGINT) AS rating_count, avg(slope) AS mean_slope
FROM (
    SELECT subject_id, count(*) AS ratings, regr_slope(sara_total, (visit_date - DATE '2020-01-01') / 365.25) AS slope
    FROM rating_scales
    WHERE list_contains(assessments_performed, 2) AND visit_date IS NOT NULL AND sara_total IS NOT NULL
    GROUP BY subject_id HAVING count(DISTINCT visit_date) >= 2
)
JOIN (SELECT DISTINCT subject_id, unnest(subgroups) AS subgroup FROM ({SUBJECT_DISEASES})) USING (subject_id)
WHERE subgroup IS NOT NULL
GROUP BY subgroup
"""

COHORT_RECORDINGS = f"""
SELECT *,
    (SELECT dest_dirname FROM log_file
        WHERE fname = file_path AND src_dirname IS NOT NULL AND is_finished AND NOT is_deleted
        ORDER BY operation_id DESC LIMIT 1) AS archive_dirname,
    (SELECT arg_min(sara_total, (abs(visit_date - task_date), redcap_event_name)) FROM rating_scales r
        WHERE r.subject_id = f.subject_id AND sara_total IS NOT NULL AND abs(visit_date - task_date) <= 60
    ) AS sara_total
FROM (
    SELECT DISTINCT log_task_id, unnest(sensor_file_path) AS file_path, subject_id, task_id,
        CAST(date_times[1] AS DATE) AS task_date
    FROM log_task JOIN log_sensor_file USING (log_task_id)
    WHERE subject_id IN (SELECT subject_id FROM ({SUBJECT_DISEASES}) WHERE list_contains(subgroups, 'ataxia'))
) f
WHERE file_path IS NOT NULL AND task_id IS NOT NULL AND task_date IS NOT NULL
"""

QUESTIONNAIRE_TOTALS_BY_AGE = " UNION ALL ".join(
    f"""SELECT '{name}' AS form,
        CAST(floor((year(end_time) - year(date_of_birth_subject)) / 10) * 10 AS INT) AS age_band, list(total) AS totals
    FROM ({form(name)}) JOIN subjects USING (subject_id) JOIN ({NON_TEST_SUBJECTS}) USING (subject_id)
    WHERE complete = 2 AND total IS NOT NULL AND end_time IS NOT NULL GROUP BY ALL"""
    for name in _QUESTIONNAIRES
)

_SCALE_TOTALS = " UNION ALL ".join(
    f"""SELECT subject_id, redcap_event_name, '{scale.name}' AS scale, {scale.name}_total AS entered_total,
        coalesce(list_sum(rated), 0) / {scale.divisor} AS computed_total, CAST(len(rated) AS INT) AS rated_items
    FROM (SELECT *, list_filter([{", ".join(scale.items)}], lambda score: score <= 95) AS rated FROM rating_scales)
    WHERE list_contains(assessments_performed, {scale.code})"""
    for scale in (BARS, SARA, UPDRS)
)

SCALE_TOTAL_AUDIT = f"SELECT * FROM ({_SCALE_TOTALS}) WHERE coalesce(abs(entered_total - computed_total) > 0.001, true)"

RATER_AGREEMENT = f"""
WITH scores AS (
    SELECT * FROM (
        SELECT subject_id, redcap_event_name, visit_date, unnest({ALL_ITEMS}) AS item,
            CAST(unnest([{", ".join(ALL_ITEMS)}]) AS INT) AS score
        FROM rating_scales JOIN ({NON_TEST_SUBJECTS}) USING (subject_id)
    ) WHERE score <= 95
)
SELECT item, count(*) AS pairs, count(*) FILTER (a.score = b.score) AS equal_pairs,
    avg(abs(a.score - b.score) / CASE WHEN starts_with(item, 'bars_') THEN 10 ELSE 1 END) AS mean_abs_difference
FROM scores a JOIN scores b USING (subject_id, visit_date, item)
WHERE a.redcap_event_name < b.redcap_event_name
GROUP BY item
"""

_EXISTING_FORMS = " UNION ".join(
    f"SELECT subject_id, '{name}' AS form FROM ({form(name)})"
    for name in ("demographic", "clinical", *_QUESTIONNAIRES)
)

MISSING_FORMS_REPORT = f"""
SELECT subject_id AS patient_id, form, sessions
FROM (
    SELECT *, unnest(['demographic', 'clinical', 'rating_scales', 'prom', 'speech', 'fatigue', 'anxiety']) AS form,
        unnest([1, 2, 3, 3, 3, 3, 3]) AS stage
    FROM (SELECT subject_id, count(*) AS sessions FROM log_session GROUP BY ALL)
    JOIN ({NON_TEST_SUBJECTS}) USING (subject_id)
)
ANTI JOIN ({_EXISTING_FORMS} UNION SELECT subject_id, 'rating_scales' FROM rating_scales) USING (subject_id, form)
QUALIFY stage = min(stage) OVER (PARTITION BY subject_id)
"""


def _age_sql(as_of: str) -> str:
    dob = "date_of_birth_subject"
    month_diff = f"CAST(date_diff('month', {dob}, {as_of}) AS INT)"
    months = f"""({month_diff} + CASE WHEN {as_of} >= {dob} AND {dob} + to_months({month_diff}) > {as_of} THEN -1
        WHEN {as_of} < {dob} AND {dob} + to_months({month_diff}) < {as_of} THEN 1 ELSE 0 END)"""
    return f"CAST(round_even({months} / 12 + ({as_of} - CAST({dob} + to_months({months}) AS DATE)) / 365, 0) AS INT)"


def _nearest_record_join_sql(
    name: str, source_sql: str, select_list: str, time_col: str = "end_time"
) -> str:
    gap_micros = (
        f"abs(epoch_us({time_col}) - epoch_us(CAST(session_date AS TIMESTAMP)))"
    )
    return f"""
    LEFT JOIN (
        SELECT DISTINCT ON (subject_id, session_date) subject_id, session_date,
            CAST({gap_micros} // 86400000000 AS INT) AS {name}_gap_days, {select_list}
        FROM days JOIN ({source_sql}) USING (subject_id) WHERE {time_col} IS NOT NULL
        ORDER BY {gap_micros}, redcap_event_name
    ) USING (subject_id, session_date)
    """


_TIMED_RATINGS = """
SELECT *, CASE WHEN count(visit_date) OVER (PARTITION BY subject_id) > 0 THEN visit_date ELSE end_time END AS taken
FROM rating_scales
"""
_NEAREST_QUESTIONNAIRE_JOINS = "".join(
    _nearest_record_join_sql(
        name, form(name), f"total AS {name}_total, answers AS {name}_answers"
    )
    for name in _QUESTIONNAIRES
)

CLINICAL_WIDE = f"""
WITH days AS (
    SELECT DISTINCT subject_id, session_date FROM log_session JOIN ({NON_TEST_SUBJECTS}) USING (subject_id)
    WHERE session_date IS NOT NULL
),
demographics AS ({form("demographic")})
SELECT subject_id AS patient_id, session_date, {_age_sql("session_date")} AS age_at_session,
    {label("gender_current")} AS gender, {label("primary_language")} AS primary_language,
    {label("first_language")} AS first_language, {_age_sql("year_primary_diagnosis")} AS age_at_diagnosis,
    diagnosis, names[1] AS latest_diagnosis, scales_gap_days, bars_total, sara_total, updrs_total,
    {", ".join(f"{name}_gap_days, {name}_total, {name}_answers" for name in _QUESTIONNAIRES)}
FROM (SELECT *, ({CODE_BOOK}) AS book FROM days SEMI JOIN demographics USING (subject_id))
JOIN ({_LATEST_DIAGNOSES}) USING (subject_id)
LEFT JOIN subjects USING (subject_id)
LEFT JOIN (
    SELECT DISTINCT ON (subject_id) * FROM demographics
    QUALIFY count(*) OVER (PARTITION BY subject_id) = 1 OR regexp_matches(redcap_event_name, '^(enrollment|v1)_')
    ORDER BY redcap_event_name
) USING (subject_id)
{_nearest_record_join_sql("clinical", _DIAGNOSES, "year_primary_diagnosis, names[1] AS diagnosis")}
{_nearest_record_join_sql("scales", _TIMED_RATINGS, "bars_total, sara_total, updrs_total", "taken")}
{_NEAREST_QUESTIONNAIRE_JOINS}
UNION ALL BY NAME
SELECT subject_id AS patient_id, session_date FROM days ANTI JOIN demographics USING (subject_id)
"""
