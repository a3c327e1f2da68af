"""Jobs downstream of a survey refresh: the stored forms and their views, the wide table, and answers by feature.

Jobs read tables from `data_dir` and write new versions to `output_dir`, which is normally the same directory.
Without `output_dir`, a job does a dry run in a scratch directory. Every stage replaces its tables in full, so an
interrupted job leaves the previous versions readable and is safe to rerun.
"""

import re
from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from studyloom.plans.dictionary import (
    get_current_fields,
    dictionary_refresh,
    parse_choices,
)
from studyloom.plans.research import PATIENT_SCHEMA, clinical_wide
from studyloom.plans.surveys import (
    HALF_STEP,
    HALF_STEP_CODE,
    HALF_STEP_REPORT,
    MAIN,
    refresh_project,
    survey_refresh,
)
from studyloom.plans.views import views_rebuild
from studyloom.sources.folders import next_version_path, create_scratch_dir, table_paths
from studyloom.sources.schemas import (
    DATA_DICTIONARY,
    FORM_KEY,
    RATING_SCALES,
    STUDY_FORMS,
)
from studyloom.sources.stored_table import StoredTable

# Maps each stored form that comes from the survey server to its refreshed source table.
SOURCE_TABLE_BY_FORM = MappingProxyType({"prom": "rc_prom_ataxia"})

WIDE_SURVEY_TABLES = ("rc_mood_short_form", "rc_sleep_short_form", "rc_falls")
WIDE_SURVEY_SCHEMA = f"""
    mood_gap_days int, {", ".join(f"mood_{number} smallint" for number in range(1, 9))}, total_mood_short_form double,
    sleep_gap_days int, {", ".join(f"sleep_{number} smallint" for number in range(1, 9))},
    total_sleep_short_form double, falls_gap_days int, n_falls_6_mo bigint, date_last_fall date,
    fall_injury_boolean boolean, fear_of_falling smallint, fall_places array<smallint>
"""


def _map_form_fields(
    table: str, columns: Sequence[str], fields: Sequence[StructField]
) -> list[Column]:
    """Map a survey table's columns to a form's fields, using null for fields with no matching column.

    A field matches a column of the same name, optionally with the report name as a prefix or suffix, such as
    `end_time_falls`. `answers` is an array of the numbered question columns, such as `mood_3`, in numeric order.
    """
    report = table.split("_", 1)[-1]
    numbered_matches = filter(
        None, (re.fullmatch(r"(.+)_([0-9]+)", name) for name in columns)
    )
    questions = sorted(
        (int(match[2]), match[0])
        for match in numbered_matches
        if report.startswith(match[1])
    )
    field_exprs = (
        {"answers": F.array(*(name for _, name in questions))} if questions else {}
    )
    for field in fields:
        for name in (f"{report}_{field.name}", f"{field.name}_{report}", field.name):
            if name in columns:
                field_exprs[field.name] = F.col(name)
    if not any(field.name in field_exprs for field in fields):
        raise ValueError(f"table {table} has none of the columns of its form")
    return [
        field_exprs.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
        for field in fields
    ]


def replace_form(
    forms: DataFrame, form: str, table: str, survey_df: DataFrame
) -> DataFrame:
    """Replace one form in the study forms with the rows of a typed survey table, dropping events left with no forms."""
    form_names = forms.drop(*FORM_KEY).columns
    if form not in form_names:
        raise ValueError(f"the study has no form {form}")
    form_struct = F.struct(
        *_map_form_fields(table, survey_df.columns, forms.schema[form].dataType.fields)
    )
    joined = forms.drop(form).join(
        survey_df.select(*FORM_KEY, form_struct.alias(form)), FORM_KEY, "full"
    )
    return joined.select(*forms.columns).dropna("all", subset=form_names)


def to_rating_scales(table: str, survey_df: DataFrame) -> DataFrame:
    """Convert a typed survey table to the `rating_scales` schema."""
    fields = [
        field
        for field in StructType.fromDDL(RATING_SCALES)
        if field.name not in FORM_KEY
    ]
    return survey_df.select(
        *FORM_KEY, *_map_form_fields(table, survey_df.columns, fields)
    )


def assemble_study_forms(
    spark: SparkSession, data_dir: str, output_dir: str, sources: Mapping[str, str]
) -> None:
    """Replace forms in `study_forms`, or the `rating_scales` table, with the rows of typed survey tables.

    `sources` maps each target to its source table, e.g. `{"prom": "rc_prom_ataxia"}`. Other forms are unchanged, and
    `study_forms` is written as a single new version. If a table has none of its form's columns, nothing is written.
    """
    forms_table = StoredTable(
        spark, "study_forms", output_dir, data_dir, schema=STUDY_FORMS, missing_ok=True
    )
    forms, ratings = forms_table.rows, None
    for form, table in sources.items():
        survey_df = spark.read.parquet(*table_paths(spark, table, output_dir, data_dir))
        if form == "rating_scales":
            ratings = to_rating_scales(table, survey_df)
        else:
            forms = replace_form(forms, form, table, survey_df)

    if forms is not forms_table.rows:
        forms_table.replace(forms)
    if ratings is not None:
        ratings.write.parquet(next_version_path(spark, "rating_scales", output_dir))


def refresh_to_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sources: Mapping[str, str] = SOURCE_TABLE_BY_FORM,
    source: str = "survey_export",
) -> DataFrame:
    """Refresh the data dictionary, the main study's survey tables and their downstream forms, then publish the views.

    `source` is either the export or the polled `responses` table. A form is left unchanged if its report is rejected or
    has no responses. Returns the main columns of the published `visit_context` view.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    dictionary_refresh(spark, data_dir, output_dir)
    source_reports = [
        table.removeprefix(MAIN.table_prefix) for table in sources.values()
    ]
    loaded_tables = refresh_project(
        spark, data_dir, output_dir, MAIN, source=source, never_skipped=source_reports
    )
    refreshed_sources = {
        form: table for form, table in sources.items() if table in loaded_tables
    }
    assemble_study_forms(spark, data_dir, output_dir, refreshed_sources)
    views_rebuild(spark, [output_dir, data_dir])

    return spark.table("visit_context").select(
        "subject_id",
        "visit_date",
        "test_subject_boolean",
        "demographic_date",
        "handedness",
        "clinical_date",
        "diagnoses",
        "scales_date",
        "sara_total",
        "prom_date",
        "prom_offset_days",
        F.col("recent_prom").alias("prom_recent"),
        "prom_answers",
        "prom_total",
    )


def refresh_to_wide_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    assessments: Sequence[str] = WIDE_SURVEY_TABLES,
    target: str = "survey_wide",
) -> DataFrame:
    """Refresh the given survey tables and build a wide table joining each session to each survey's nearest response.

    A rejected or missing report matches no session and is listed in `<target>_missing_forms` for every patient.
    With the default assessments, the result has a fixed schema, with nulls for columns missing from a source table.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    reports = [table.removeprefix(MAIN.table_prefix) for table in assessments]
    loaded_tables = refresh_project(spark, data_dir, output_dir, MAIN, reports)
    empty_df = spark.createDataFrame(
        [], "subject_id string, redcap_event_name string"
    ).limit(0)
    surveys = {table: loaded_tables.get(table, empty_df) for table in assessments}
    wide_df = clinical_wide(spark, data_dir, output_dir, assessments, target, surveys)
    if tuple(assessments) != WIDE_SURVEY_TABLES:
        return wide_df
    return wide_df.to(StructType.fromDDL(f"{PATIENT_SCHEMA}, {WIDE_SURVEY_SCHEMA}"))


def feature_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the main study and join non-test subjects' answers to the data dictionary's features of interest.

    Returns one row per non-empty cell and feature of its field, including the `question`. For coded answers, `labels`
    holds the label of each code in order, with null for codes not in the dictionary.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    dictionary_exports = spark.read.schema(DATA_DICTIONARY).parquet(
        *table_paths(spark, "data_dictionary", data_dir)
    )
    forms = spark.read.schema(STUDY_FORMS).parquet(
        *table_paths(spark, "study_forms", output_dir, data_dir)
    )
    is_main_project = F.col("project") == MAIN.name
    column_name = F.col("field_name").alias("column_name")

    non_test_subjects = (
        forms.where(~F.col("baseline.test_subject_boolean"))
        .select("subject_id")
        .distinct()
    )
    field_choices = parse_choices(
        get_current_fields(dictionary_exports.where(is_main_project))
    ).select(column_name, "field_type", "choices")
    features = (
        dictionary_refresh(spark, data_dir, output_dir)
        .where(is_main_project)
        .select(
            column_name,
            "question",
            F.explode(F.array_distinct("feature_of_interest")).alias("feature"),
        )
        .join(field_choices, "column_name", "left")
    )

    def lookup_label(code: Column) -> Column:
        is_half_step = (F.col("table_name") == MAIN.table_prefix + HALF_STEP_REPORT) & (
            code == int(HALF_STEP_CODE)
        )
        return F.col("choices")[
            F.when(is_half_step, HALF_STEP).otherwise(code.cast("string"))
        ]

    field_type = F.col("field_type")
    single_choice_codes = F.array(F.col("number_value").try_cast("smallint"))
    codes = F.when(field_type.isin("radio", "dropdown"), single_choice_codes).when(
        field_type == "checkbox", F.col("codes")
    )
    cells = survey_refresh(spark, data_dir, output_dir)
    return (
        cells.join(features.hint("rebalance"), "column_name")
        .join(non_test_subjects.hint("rebalance"), "subject_id", "left_semi")
        .select(
            "feature",
            *cells.columns,
            "question",
            F.transform(codes, lookup_label).alias("labels"),
        )
    )
