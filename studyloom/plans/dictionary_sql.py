"""DuckDB SQL equivalents of the data dictionary jobs."""

WHITESPACE = "' ' || chr(9) || chr(10) || chr(13)"
IS_CHOICE_FIELD = "field_type IN ('radio', 'checkbox', 'dropdown')"

CURRENT_FIELDS = """
SELECT * FROM data_dictionary d
WHERE exported_at = (SELECT max(exported_at) FROM data_dictionary WHERE project = d.project)
"""

CHOICE_ENTRIES = f"""
SELECT project, exported_at, field_name, field_type,
    trim(unnest(entries), {WHITESPACE}) AS entry, generate_subscripts(entries, 1) AS place
FROM (
    SELECT *, string_split(
        CASE WHEN project = 'main' AND regexp_full_match(field_name, 'prom_ataxia_(5[4-9]|6[0-3])')
            THEN replace(select_choices_or_calculations, '2.5,', '2.5, Sometimes+Often')
            ELSE select_choices_or_calculations END, '|') AS entries
    FROM data_dictionary
)
"""

CHOICES = f"""
SELECT project, exported_at, field_name, field_type, left(entry, strpos(entry, ', ') - 1) AS code,
    arg_max(substr(entry, strpos(entry, ', ') + 2), place) AS label
FROM ({CHOICE_ENTRIES}) WHERE contains(entry, ', ')
GROUP BY ALL
"""

FIELDS_WITH_BAD_CHOICES = f"""
SELECT project, exported_at, field_name FROM ({CHOICE_ENTRIES}) WHERE {IS_CHOICE_FIELD} AND NOT contains(entry, ', ')
UNION
SELECT project, exported_at, field_name FROM data_dictionary
WHERE {IS_CHOICE_FIELD} AND select_choices_or_calculations IS NULL
"""

STORED_CODE_LABELS = f"""
SELECT field_name, code, label FROM ({CHOICES}) c
WHERE project = 'main' AND exported_at = (
    SELECT max(exported_at) FROM data_dictionary WHERE project = 'main' AND field_name = c.field_name)
"""

ANNOTATION_ENTRIES = f"""
SELECT *, length(entry) - length(replace(entry, '-', '')) = 1 AS is_pair
FROM (
    SELECT project, exported_at, field_name, field_annotation,
        trim(unnest(string_split(field_annotation, '|')), {WHITESPACE}) AS entry,
        generate_subscripts(string_split(field_annotation, '|'), 1) AS place
    FROM data_dictionary
)
WHERE entry <> '' AND NOT starts_with(entry, '@')
"""

CHOICE_LABELS = f"""
SELECT project, field_name, code, label, false AS malformed
FROM ({CHOICES}) SEMI JOIN ({CURRENT_FIELDS}) USING (project, exported_at, field_name) WHERE {IS_CHOICE_FIELD}
UNION ALL
SELECT project, field_name, NULL, NULL, true
FROM ({FIELDS_WITH_BAD_CHOICES}) SEMI JOIN ({CURRENT_FIELDS}) USING (project, exported_at, field_name)
"""

ANNOTATION_ERRORS = rf"""
SELECT project, field_name, list(entry ORDER BY place) FILTER (NOT is_pair) AS bad_entries,
    CASE WHEN arg_max(is_pair, place) THEN '' ELSE 'field_annotation reads: '
        || trim(regexp_replace(field_annotation, '[ \t\r\n]+', ' ', 'g'), ' ') END AS error
FROM ({ANNOTATION_ENTRIES}) SEMI JOIN ({CURRENT_FIELDS}) USING (project, exported_at, field_name)
GROUP BY project, field_name, field_annotation
HAVING NOT bool_and(is_pair)
"""

TYPED_FIELDS = f"""
SELECT * FROM (
    SELECT project, form_name, field_name, field_order, CASE
        WHEN field_type = 'calc' THEN 'double precision'
        WHEN field_type = 'checkbox' THEN 'smallint[]'
        WHEN field_type IN ('dropdown', 'radio', 'slider') THEN 'smallint'
        WHEN field_type = 'notes' THEN 'text'
        WHEN field_type = 'yesno' THEN 'boolean'
        WHEN field_type = 'file' THEN 'varchar(255)'
        WHEN field_type = 'text' THEN CASE text_validation_type_or_show_slider_number
            WHEN 'date_mdy' THEN 'date'
            WHEN 'datetime_mdy' THEN 'timestamp'
            WHEN 'datetime_seconds_mdy' THEN 'timestamp'
            WHEN 'datetime_seconds_ymd' THEN 'timestamp'
            WHEN 'email' THEN 'varchar(255)'
            WHEN 'mrn_6d' THEN 'integer'
            WHEN 'number' THEN 'bigint'
            WHEN 'phone' THEN 'varchar(15)'
            ELSE 'text' END
        END AS database_type
    FROM ({CURRENT_FIELDS})
) WHERE database_type IS NOT NULL
"""


def build_form_columns_sql(fields_sql: str) -> str:
    """Build a query that lists each form's table columns from the typed fields selected by `fields_sql`."""
    return f"""
    SELECT project, form_name,
        CAST(row_number() OVER (PARTITION BY project, form_name ORDER BY part, field_order, field_name) AS INT)
            AS position,
        field_name AS column_name, database_type
    FROM (
        SELECT project, form_name, field_name, field_order, database_type,
            CASE WHEN database_type = 'smallint[]' THEN 3 ELSE 1 END AS part
        FROM ({fields_sql})
        UNION ALL
        SELECT project, form_name,
            unnest(['subject_id', 'redcap_repeat_instance', 'redcap_event_name', 'redcap_repeat_instrument',
                form_name || '_complete']),
            unnest([1, 2, 3, 4, 5]),
            unnest(['varchar(255)', 'integer', 'varchar(255)', 'varchar(255)', 'integer']), 2
        FROM (SELECT DISTINCT project, form_name FROM ({fields_sql}))
    )
    """


FORM_SCHEMAS = build_form_columns_sql(f"{TYPED_FIELDS} AND form_name <> 'subject'")

DICTIONARY_REFRESH = f"""
WITH tags AS (SELECT * FROM ({ANNOTATION_ENTRIES}) WHERE is_pair), choices AS ({CHOICES})
SELECT project, field_name, form_name,
    coalesce((SELECT arg_max(substr(entry, 3), place) FROM tags t
        WHERE t.project = d.project AND t.exported_at = d.exported_at AND t.field_name = d.field_name
            AND starts_with(entry, 'T-')), form_name) AS database_table_name,
    CASE WHEN field_type = 'descriptive' THEN trim(field_label, chr(10)) END AS form_description,
    CASE WHEN field_annotation IS NOT NULL THEN coalesce((SELECT list(substr(entry, 5) ORDER BY place) FROM tags t
        WHERE t.project = d.project AND t.exported_at = d.exported_at AND t.field_name = d.field_name
            AND starts_with(entry, 'FOI-')), []) END AS feature_of_interest,
    CASE WHEN field_type IS DISTINCT FROM 'descriptive' THEN coalesce((
        SELECT trim(section_header, chr(10)) FROM data_dictionary h
        WHERE h.project = d.project AND h.exported_at = d.exported_at AND h.matrix_group_name = d.matrix_group_name
            AND h.section_header IS NOT NULL
            AND (h.field_order < d.field_order OR h.field_order = d.field_order AND h.field_name <= d.field_name)
        ORDER BY h.field_order DESC, h.field_name DESC LIMIT 1), '') || trim(field_label, chr(10)) END AS question,
    (SELECT list_sort(list(code || '=' || label)) FROM choices c
        WHERE c.project = d.project AND c.exported_at = d.exported_at AND c.field_name = d.field_name
            AND c.{IS_CHOICE_FIELD}) AS response_array,
    exported_at AS last_updated
FROM data_dictionary d
WHERE project IN ('main', 'satellite') AND exported_at = (
    SELECT max(exported_at) FROM data_dictionary WHERE project = d.project AND field_name = d.field_name)
"""

DICTIONARY_PROBLEMS = f"""
SELECT project, exported_at, field_name, 'unknown_field_type' AS problem, field_type AS detail
FROM data_dictionary
WHERE coalesce(field_type, '') NOT IN (
    'calc', 'checkbox', 'descriptive', 'dropdown', 'file', 'notes', 'radio', 'slider', 'text', 'yesno')
UNION ALL
SELECT project, exported_at, field_name, 'malformed_choices', select_choices_or_calculations
FROM data_dictionary SEMI JOIN ({FIELDS_WITH_BAD_CHOICES}) USING (project, exported_at, field_name)
UNION ALL
SELECT DISTINCT project, exported_at, field_name, 'malformed_annotation', field_annotation
FROM ({ANNOTATION_ENTRIES}) WHERE NOT is_pair
"""

_DEFINITION_COLUMNS = """field_annotation field_label field_type form_name matrix_group_name required_field
    section_header select_choices_or_calculations text_validation_type_or_show_slider_number""".split()
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in _DEFINITION_COLUMNS
)

DICTIONARY_CHANGES = f"""
WITH fields AS (
    SELECT *,
        (SELECT min(exported_at) FROM data_dictionary WHERE project = d.project AND exported_at > d.exported_at)
            AS next_export,
        exported_at > min(exported_at) OVER (PARTITION BY project) AS has_earlier
    FROM data_dictionary d
)
SELECT * FROM (
    SELECT coalesce(a.project, b.project) AS project, coalesce(a.next_export, b.exported_at) AS exported_at,
        coalesce(a.field_name, b.field_name) AS field_name,
        CASE WHEN a.project IS NULL THEN 'added' WHEN b.project IS NULL THEN 'retired' ELSE 'changed' END
            AS change_type,
        CASE WHEN a.project = b.project THEN list_filter([{_CHANGED_COLUMN_EXPRS}], lambda name: name IS NOT NULL) ELSE [] END
            AS changed_columns
    FROM (SELECT * FROM fields WHERE next_export IS NOT NULL) a
    FULL JOIN (SELECT * FROM fields WHERE has_earlier) b
        ON a.project = b.project AND a.next_export = b.exported_at AND a.field_name = b.field_name
) WHERE change_type <> 'changed' OR len(changed_columns) > 0
"""
