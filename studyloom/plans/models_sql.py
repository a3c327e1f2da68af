"""DuckDB SQL reference queries for the rows each model must score. They do not specify the predicted values."""

from studyloom.plans.research_sql import SUBJECT_DISEASES
from studyloom.plans.views_sql import NON_TEST_SUBJECTS
from studyloom.sources.schemas import ALL_ITEMS, SARA

_HELD_OUT = "ends_with(subject_id, '0') OR ends_with(subject_id, '5') AS held_out"

LABELLED_RATINGS = f"""
SELECT subject_id, redcap_event_name, {_HELD_OUT}, actual_group
FROM rating_scales JOIN (
    SELECT subject_id, min(subgroup) AS actual_group
    FROM (SELECT subject_id, unnest(subgroups) AS subgroup FROM ({SUBJECT_DISEASES}))
    WHERE subgroup IN ('control', 'ataxia', 'parkinsonian')
    GROUP BY subject_id HAVING count(DISTINCT subgroup) = 1
) USING (subject_id)
WHERE {" OR ".join(f"{item} <= 95" for item in ALL_ITEMS)}
"""

SELF_REPORTS = f"""
SELECT subject_id, redcap_event_name, {_HELD_OUT}, sara_total
FROM study_forms JOIN ({NON_TEST_SUBJECTS}) USING (subject_id) LEFT JOIN rating_scales USING (subject_id, redcap_event_name)
WHERE prom.answers IS NOT NULL
"""

SARA_POINTS = f"""
SELECT subject_id, redcap_event_name, [{", ".join(SARA.items)}] AS point
FROM rating_scales JOIN ({NON_TEST_SUBJECTS}) USING (subject_id)
WHERE list_contains(assessments_performed, 2) AND list_count(point) = 12 AND list_max(point) <= 95
"""
