"""DuckDB SQL equivalents of the analytic views."""

from studyloom.plans.dictionary_sql import STORED_CODE_LABELS
from studyloom.sources.schemas import BARS, MICARS, SARA, SCALES, UHDRS, UPDRS, Scale

NON_TEST_SUBJECTS = "SELECT DISTINCT subject_id FROM study_forms WHERE baseline.test_subject_boolean = false"

CODE_BOOK = f"SELECT map(list(field_name || ':' || code), list(label)) FROM ({STORED_CODE_LABELS})"
"""Query for a lookup map from `<field>:<code>` to label. `label` expects this map in the `book` column."""


def form(name: str) -> str:
    """Return a query that selects the rows containing the given form and flattens its fields."""
    return f"SELECT subject_id, redcap_event_name, {name}.* FROM study_forms WHERE {name} IS NOT NULL"


def with_code_book(query: str) -> str:
    """Wrap a query to add the code-to-label map as the `book` column."""
    return f"SELECT *, ({CODE_BOOK}) AS book FROM ({query})"


def label(field: str, code: str | None = None) -> str:
    """Return a SQL expression that looks up the label for a field's code."""
    return f"book['{field}:' || {code or field}]"


def diagnosis_names(codes: str) -> str:
    """Return a SQL expression that maps a list of diagnosis codes to names."""
    return f"""list_transform(coalesce({codes}, []), lambda code: CASE code WHEN 5 THEN other_dementia
        WHEN 13 THEN other_neuropathy WHEN 23 THEN other_ataxia WHEN 24 THEN other_primary_diagnosis
        ELSE {label("primary_diagnosis", "code")} END)"""


def _form_header_sql(event: str = "redcap_event_name") -> str:
    return f"""subject_id, redcap_event_name,
        try_cast(regexp_extract({event}, 'v([0-9]+)_arm_([0-9]+)', 1) AS INT) AS sequence_num,
        try_cast(regexp_extract({event}, 'v([0-9]+)_arm_([0-9]+)', 2) AS INT) AS study_arm,
        coalesce(complete = 2, false) AS complete"""


def _contains_code(codes: str, code: int) -> str:
    return f"CASE WHEN list_contains({codes}, {code}) THEN true WHEN list_count({codes}) = len({codes}) THEN false END"


VISIT_DATES_CLEAN = (
    f"SELECT {_form_header_sql()}, visit_date, visit_time FROM ({form('visit')})"
)

VISIT_SPAN_ALL_SUBJECTS = f"""
SELECT subject_id, count(*) AS num_visits, min(visit_date) AS first_visit, max(visit_date) AS last_visit,
    CAST(max(visit_date) - min(visit_date) AS INT) AS total_days
FROM ({form("visit")}) GROUP BY subject_id
"""


def _scores(scale: Scale) -> str:
    divisor_sql = " / 10" if scale == BARS else ""
    columns = [
        f"CASE WHEN r.{item} > 95 THEN NULL ELSE r.{item}{divisor_sql} END AS {name}"
        for item, name in zip(scale.items, scale.clean_items)
    ]
    if scale == UPDRS:
        columns.append(
            "updrs_dyskinesia_boolean AS updrs_dyskinesia, updrs_dyskinesia_interfere, levodopa_minutes"
        )
    return ", ".join(columns)


def _ratings_query(columns: str) -> str:
    return f"""
    SELECT {_form_header_sql()}, visit_date, end_time, in_person = 1 AS in_person,
        CASE WHEN rater = 4 THEN other_rater ELSE {label("rater")} END AS rater_name, rater_comments, {columns}
    FROM ({with_code_book("FROM rating_scales")}) r
    """


def _scale_query(scale: Scale) -> str:
    return f"{_ratings_query(_scores(scale))} WHERE list_contains(assessments_performed, {scale.code})"


SCALE_BARS = _scale_query(BARS)
SCALE_SARA = _scale_query(SARA)
SCALE_MICARS = _scale_query(MICARS)
SCALE_UPDRS = _scale_query(UPDRS)
SCALE_UHDRS = _scale_query(UHDRS)

RATING_SCALES_CLEAN = _ratings_query(
    ", ".join(
        f"{_contains_code('assessments_performed', scale.code)} AS {scale.name}_performed, {_scores(scale)}"
        + (f", {scale.name}_total" if scale.has_total else "")
        for scale in SCALES
    )
)

CLINICAL_CLEAN = f"""
SELECT {_form_header_sql()}, date_enrolled, end_time,
    CASE WHEN c.neurologist = 99 THEN other_neurologist ELSE {label("neurologist", "c.neurologist")} END AS neurologist,
    primary_diagnosis AS diagnosis_ids, {diagnosis_names("primary_diagnosis")} AS diagnoses,
    latest_diagnosis_ids, {diagnosis_names("latest_diagnosis_ids")} AS latest_diagnoses,
    year_primary_diagnosis, age_symptom_onset, secondary_diagnosis, diagnosis_notes,
    {_contains_code("drug_trial_past_or_present", 1)} AS drug_trial_present,
    {_contains_code("drug_trial_past_or_present", 2)} AS drug_trial_past
FROM (
    SELECT *, ({CODE_BOOK}) AS book, first_value(primary_diagnosis) OVER (
        PARTITION BY subject_id ORDER BY date_enrolled DESC NULLS FIRST, redcap_event_name DESC) AS latest_diagnosis_ids
    FROM ({form("clinical")})
) c
"""

_GENDER_CODE = r"""
CASE WHEN regexp_full_match(gender_at_birth, '-?[0-9]+(\.0+)?') THEN try_cast(gender_at_birth AS INT) END
"""

_DEMOGRAPHIC_ROWS = f"""
SELECT paired.*, test_subject_boolean, race, ethnicity, date_of_birth_subject, {_GENDER_CODE} AS gender_code
FROM ({form("baseline")}) b
LEFT JOIN (
    SELECT d.*, subject_age_first_contact FROM ({form("demographic")}) d JOIN ({form("consent")}) USING (subject_id)
) paired ON paired.subject_id = b.subject_id
LEFT JOIN subjects s ON s.subject_id = paired.subject_id
"""

DEMOGRAPHIC_CLEAN = f"""
SELECT {_form_header_sql("replace(redcap_event_name, 'enrollment', 'v1')")}, test_subject_boolean, end_time,
    subject_age_first_contact AS age_first_contact, date_of_birth_subject AS date_of_birth,
    {label("gender_current", "nullif(gender_current, 7)")} AS gender,
    {label("gender_at_birth", "gender_code")} AS gender_at_birth,
    {label("handedness")} AS handedness,
    list_transform(coalesce(race, []), lambda code: {label("race", "nullif(code, 7)")}) AS race,
    list_transform(coalesce(ancestry, []), lambda code: {label("ancestry", "nullif(code, 12)")}) AS ancestry,
    {label("ethnicity", "nullif(ethnicity, 3)")} AS ethnicity,
    list_transform(coalesce(health_history, []), lambda code: {label("health_history", "code")}) AS health_history,
    {label("smartphone_ease_of_usage")} AS smartphone_ease_of_usage,
    CASE primary_language WHEN 11 THEN primary_language_other ELSE {label("primary_language")} END AS primary_language,
    CASE first_language WHEN 11 THEN first_language_other ELSE {label("first_language")} END AS first_language,
    {label("education")} AS education, {label("employment")} AS employment,
    {label("marital_status")} AS marital_status,
    CASE recruitment_mechanism WHEN 9 THEN recruitment_mechanism_other ELSE {label("recruitment_mechanism")} END
        AS recruitment_mechanism
FROM ({with_code_book(_DEMOGRAPHIC_ROWS)})
"""

_FIRST_BASELINES = f"SELECT DISTINCT ON (subject_id) * FROM ({form('baseline')}) ORDER BY redcap_event_name"

DEMOGRAPHIC_LOOKUPS = f"""
SELECT d.subject_id, d.redcap_event_name,
    CASE WHEN b.subject_id IS NULL THEN true ELSE test_subject_boolean END AS test_subject_boolean,
    CASE WHEN b.subject_id IS NULL THEN '' ELSE adult_remote_id END AS adult_remote_id,
    subject_age_first_contact AS age_first_contact, date_of_birth_subject AS date_of_birth
FROM ({form("demographic")}) d
LEFT JOIN ({_FIRST_BASELINES}) b USING (subject_id)
LEFT JOIN (
    SELECT DISTINCT ON (subject_id) * FROM ({form("consent")})
    QUALIFY count(*) OVER (PARTITION BY subject_id) = 1 OR current_instance = 1
    ORDER BY redcap_event_name
) USING (subject_id)
LEFT JOIN subjects USING (subject_id)
"""

LONGITUDINAL_SUMMARY = f"""
SELECT spans.*, age_first_contact, gender, latest_diagnosis_ids, latest_diagnoses, secondary_diagnosis, diagnosis_notes
FROM ({VISIT_SPAN_ALL_SUBJECTS}) spans
JOIN ({NON_TEST_SUBJECTS}) USING (subject_id)
LEFT JOIN (
    SELECT DISTINCT ON (subject_id) * FROM ({CLINICAL_CLEAN})
    ORDER BY date_enrolled DESC NULLS LAST, redcap_event_name DESC
) USING (subject_id)
LEFT JOIN (
    SELECT DISTINCT ON (subject_id) subject_id, age_first_contact,
        {label("gender_current", "nullif(gender_current, 7)")} AS gender
    FROM ({with_code_book(form("demographic"))})
    JOIN (SELECT subject_id, min(subject_age_first_contact) AS age_first_contact FROM ({form("consent")}) GROUP BY ALL)
        USING (subject_id)
    ORDER BY end_time DESC NULLS LAST, redcap_event_name DESC
) USING (subject_id)
"""

_DATED_FORMS = " UNION ALL ".join(
    f"SELECT '{name}' AS form, subject_id, redcap_event_name, CAST({name}.end_time AS DATE) AS day FROM study_forms"
    for name in ("demographic", "clinical", "prom", "speech", "fatigue", "anxiety")
)

NEAREST_ASSESSMENTS = f"""
SELECT DISTINCT ON (log_session_id, form) log_session_id, form, CAST(day IS NOT NULL AS INT) AS present,
    redcap_event_name AS matched_event, CAST(session_date - day AS INT) AS offset_days,
    coalesce(session_date - day BETWEEN -60 AND 60, false) AS recent
FROM (
    SELECT *, unnest(['demographic', 'clinical', 'prom', 'speech', 'fatigue', 'anxiety', 'rating_scales']) AS form
    FROM log_session WHERE subject_id IS NOT NULL AND session_date IS NOT NULL
)
LEFT JOIN (
    SELECT * FROM (
        {_DATED_FORMS}
        UNION ALL SELECT 'rating_scales', subject_id, redcap_event_name, CAST(end_time AS DATE) FROM rating_scales
    ) WHERE day IS NOT NULL
) USING (subject_id, form)
ORDER BY abs(session_date - day), redcap_event_name
"""

SESSION_VISIT_RECONCILIATION = """
WITH days AS (
    SELECT * FROM (
        SELECT subject_id, session_date AS on_date, 'session_without_visit' AS problem FROM log_session
        UNION SELECT subject_id, visit.visit_date, 'visit_without_session' FROM study_forms
    ) WHERE subject_id IS NOT NULL AND on_date IS NOT NULL
)
SELECT DISTINCT ON (lone.subject_id, lone.on_date) lone.*, other.on_date AS nearest_date,
    CAST(lone.on_date - other.on_date AS INT) AS offset_days
FROM (SELECT * FROM days QUALIFY count(*) OVER (PARTITION BY subject_id, on_date) = 1) lone
LEFT JOIN days other ON other.subject_id = lone.subject_id AND other.problem <> lone.problem
ORDER BY abs(lone.on_date - other.on_date), other.on_date
"""


def _nearest_assessment_join(
    name: str, source_query: str, day: str, columns: str
) -> str:
    return f"""
    LEFT JOIN (
        SELECT DISTINCT ON (log_session_id) log_session_id, CAST({day} AS DATE) AS {name}_date, {columns}
        FROM recorded v JOIN ({source_query}) r USING (subject_id) WHERE {day} IS NOT NULL
        ORDER BY abs(v.visit_date - CAST({day} AS DATE)), redcap_event_name
    ) {name} USING (log_session_id)
    """


_DATE_PROXIMITY_COLUMNS = ", ".join(
    f"""{name}_date, CAST(visit_date - {name}_date AS INT) AS {name}_offset_days,
    coalesce(abs(visit_date - {name}_date) <= 60, false) AS recent_{name}"""
    for name in ("demographic", "clinical", "scales", "prom")
)
_CONTEXT_SCORES = ", ".join(
    f"{_scores(scale)}, {scale.name}_total" for scale in (BARS, UPDRS, SARA)
)

VISIT_CONTEXT = f"""
WITH recorded AS (
    SELECT s.subject_id, session_date AS visit_date, min(log_session_id) AS log_session_id
    FROM log_session s JOIN study_forms f ON f.subject_id = s.subject_id AND f.visit.visit_date = session_date
    GROUP BY ALL
)
SELECT subject_id, log_session_id, visit_date, coalesce(test_subject_boolean, true) AS test_subject_boolean,
    {_DATE_PROXIMITY_COLUMNS},
    CAST(date_part('year', age(visit_date::TIMESTAMP, date_of_birth_subject::TIMESTAMP)) AS INT) AS age,
    CASE {_GENDER_CODE} WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' ELSE '?' END AS gender_at_birth,
    handedness, diagnosis_ids, diagnoses, coalesce(list_contains(diagnosis_ids, 0), false) AS is_control,
    regexp_replace(adult_remote_id, '[.]0$', '') AS remote_id,
    CASE WHEN handedness = 'Left' THEN bars_finger_nose_left ELSE bars_finger_nose_right END AS bars_dominant_arm,
    scales.* EXCLUDE (log_session_id, scales_date), prom_answers, prom_total
FROM recorded JOIN subjects USING (subject_id)
LEFT JOIN ({_FIRST_BASELINES}) USING (subject_id)
{_nearest_assessment_join("demographic", DEMOGRAPHIC_CLEAN, "end_time", "handedness")}
{_nearest_assessment_join("clinical", CLINICAL_CLEAN, "date_enrolled", "diagnosis_ids, diagnoses")}
{_nearest_assessment_join("scales", "FROM rating_scales", "end_time", _CONTEXT_SCORES)}
{_nearest_assessment_join("prom", form("prom"), "end_time", "answers AS prom_answers, total AS prom_total")}
"""

_PUBLISHED_VIEWS = {
    "visit_dates_clean": VISIT_DATES_CLEAN,
    "rating_scales_clean": RATING_SCALES_CLEAN,
    "clinical_clean": CLINICAL_CLEAN,
    "demographic_clean": DEMOGRAPHIC_CLEAN,
    "longitudinal_summary": LONGITUDINAL_SUMMARY,
    "scale_bars": SCALE_BARS,
    "scale_sara": SCALE_SARA,
    "scale_micars": SCALE_MICARS,
    "scale_updrs": SCALE_UPDRS,
    "scale_uhdrs": SCALE_UHDRS,
    "visit_context": VISIT_CONTEXT,
}

VIEWS_REBUILD = " UNION ALL ".join(
    f"""SELECT '{name}' AS view_name, {position} AS position, count(*) AS row_count,
        count(DISTINCT subject_id) AS subject_count FROM ({query})"""
    for position, (name, query) in enumerate(_PUBLISHED_VIEWS.items(), start=1)
)


def _export_view_query(
    name: str,
    event: str = "NULL::VARCHAR",
    day: str = "NULL::DATE",
    number: str = "NULL::BIGINT",
) -> str:
    return f"""SELECT '{name}' AS view_name,
        row_number() OVER (ORDER BY {number}, subject_id, {event}, {day}) AS position,
        subject_id, {event} AS redcap_event_name, {day} AS visit_date FROM ({_PUBLISHED_VIEWS[name]})"""


_SUBJECT_NUMBER = "CASE WHEN regexp_full_match(subject_id, '[0-9]{1,18}') THEN try_cast(subject_id AS BIGINT) END"

EXPORT_SORTED_VIEWS = " UNION ALL ".join(
    [
        *(
            _export_view_query(name, event="redcap_event_name")
            for name in _PUBLISHED_VIEWS
            if name.endswith("_clean")
        ),
        _export_view_query("longitudinal_summary"),
        _export_view_query("visit_context", day="visit_date", number=_SUBJECT_NUMBER),
    ]
)
