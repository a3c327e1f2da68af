"""Validate survey reports against the data dictionary, load them into typed tables, and profile them.

`survey_export` has one row per fetch of a report row, so each edit adds another row. A *response* is the latest
valid row for a project, report, record and event.

Jobs read tables from `data_dir` and write new versions to `output_dir`, which is normally the same directory.
Without `output_dir`, a job does a dry run in a scratch directory.
"""

import json
import logging
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studyloom.functions.answers import (
    CHECKBOX_SEPARATOR,
    DECIMAL_PATTERN,
    NULL_STRINGS,
    answer_map,
    extract_answer_strings,
    export_validation_error,
    parse_answer,
    with_parsed_answers,
)
from studyloom.operators.row_changes import quoted
from studyloom.operators.skew_safe import combine_per_key, add_row_numbers
from studyloom.plans.dictionary import (
    CHECKBOX_TYPE,
    CHOICE_TYPES,
    SUBJECT_FORM,
    DB_TYPE_BY_FIELD_TYPE,
    DB_TYPE_BY_VALIDATION,
    get_current_fields,
    build_form_columns,
    parse_choices,
)
from studyloom.sources.folders import (
    ensure_checkpoint_dir,
    next_version_path,
    create_scratch_dir,
    table_paths,
)
from studyloom.sources.schemas import (
    COMPLETE,
    DATA_DICTIONARY,
    FORM_KEY,
    RESPONSE_KEY,
    SURVEY_EXPORT,
)
from studyloom.sources.settings import preferred_settings
from studyloom.sources.stored_table import StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ProjectConfig:
    """Settings for loading a project's reports. `completed_only` also skips reports without a status column."""

    name: str
    table_prefix: str = "rc_"
    completed_only: bool = False


MAIN = ProjectConfig("main", completed_only=True)
SATELLITE = ProjectConfig("satellite")
WEARABLES = ProjectConfig("wearables", table_prefix="wear_")
PROJECTS = {project.name: project for project in (MAIN, SATELLITE, WEARABLES)}

# In these projects a report contains the fields of every form, so the forms are treated as one form, `ALL_FORMS`.
SINGLE_FORM_PROJECTS = [WEARABLES.name]
ALL_FORMS = "*"

# Codes are integers, so this report of the main project stores the half-step value 2.5 as code 23.
HALF_STEP_REPORT = "prom_ataxia"
HALF_STEP, HALF_STEP_CODE = "2.5", "23"

# Every step reads all answers of a response, so shredding the variant into Parquet columns would only add overhead.
WHOLE_VARIANTS = {
    "spark.sql.variant.inferShreddingSchema": "false",
    "spark.sql.variant.pushVariantIntoScan": "false",
}

TABLES_LOADED_AT_ONCE = 8
FETCHES_PER_WINDOW = 100_000

TABLE_CELLS = """
    table_name string, subject_id string, redcap_event_name string, column_name string,
    number_value double, time_value timestamp_ntz, text_value string, codes array<smallint>
"""
WEARABLES_DIARY = """
    subject_id string, redcap_event_name string, redcap_repeat_instance int, redcap_repeat_instrument string,
    date_shipped date, strap_size smallint, days_worn bigint, mean_hours_worn double, comfort smallint,
    charged_boolean boolean, diary_notes string, end_time_diary timestamp_ntz, worn_on array<smallint>
"""


def get_latest_responses(export: DataFrame) -> DataFrame:
    """Return each response's key, `row_id` and `payload`. Repeated fetches are pre-aggregated before the shuffle."""
    return (
        export.where(export_validation_error().isNull())
        .groupBy(*RESPONSE_KEY)
        .agg(
            F.max("row_id").alias("row_id"),
            F.max_by("payload", "row_id").alias("payload"),
        )
    )


def _get_allowed_columns(dictionary: DataFrame) -> DataFrame:
    """Return the columns that the current dictionaries allow in each form, with their position and type."""
    form_name = F.when(
        F.col("project").isin(SINGLE_FORM_PROJECTS), ALL_FORMS
    ).otherwise(F.col("form_name"))
    return (
        build_form_columns(
            get_current_fields(dictionary).withColumn("form_name", form_name)
        )
        .groupBy("project", "form_name", "column_name")
        .agg(
            F.min("position").alias("position"),
            F.min_by("database_type", "position").alias("database_type"),
        )
    )


def _with_database_type(df: DataFrame, allowed_columns: DataFrame) -> DataFrame:
    """Look up `database_type` by project, report and `column_name`; null if the report's form lacks the column."""
    is_single_form = F.col("project").isin(SINGLE_FORM_PROJECTS)
    name = F.col("column_name")
    is_status = name == F.concat("report", F.lit("_complete"))
    return (
        df.withColumn(
            "form_name", F.when(is_single_form, ALL_FORMS).otherwise(F.col("report"))
        )
        .withColumn(
            "known_as",
            F.when(is_single_form & is_status, f"{ALL_FORMS}_complete").otherwise(name),
        )
        .join(
            allowed_columns.withColumnRenamed("column_name", "known_as"),
            ["project", "form_name", "known_as"],
            "left",
        )
        .select(*df.columns, "database_type")
    )


def _count_responses_by_column(
    responses: DataFrame, allowed_columns: DataFrame, keys: Column
) -> DataFrame:
    """Count `responses` per report and column, and add the column's type. A checkbox's options count as one column.

    Responses with no `keys` are counted under a null `column_name`.
    """
    column_names = F.transform(
        keys, lambda key: F.substring_index(key, CHECKBOX_SEPARATOR, 1)
    )
    counts = (
        responses.where(F.col("report") != SUBJECT_FORM)
        .select(
            "project",
            "report",
            F.explode_outer(F.array_distinct(column_names)).alias("column_name"),
        )
        .groupBy("project", "report", "column_name")
        .agg(F.count("*").alias("responses"))
    )
    return _with_database_type(counts, allowed_columns)


def _find_type_mismatches(
    responses: DataFrame, allowed_columns: DataFrame, raw_answers: Column
) -> DataFrame:
    """Return the entries of the `raw_answers` map that do not parse as their column's type, with their `row_id`."""
    value = F.col("raw_value")
    database_type = F.col("database_type")
    is_half_step = (
        (value == HALF_STEP)
        & (F.col("project") == MAIN.name)
        & (F.col("report") == HALF_STEP_REPORT)
        & F.col("column_name").startswith(f"{HALF_STEP_REPORT}_")
    )
    is_mismatch = F.lit(False)
    for db_type in sorted(
        {*DB_TYPE_BY_FIELD_TYPE.values(), *DB_TYPE_BY_VALIDATION.values()}
        - {CHECKBOX_TYPE, "text"}
    ):
        is_mismatch |= (database_type == db_type) & parse_answer(
            value, db_type
        ).isNull()

    entries = F.explode(raw_answers).alias("column_name", "raw_value")
    answers = (
        responses.where(F.col("report") != SUBJECT_FORM)
        .select("row_id", "project", "report", entries)
        .where(~value.isin(NULL_STRINGS) & ~is_half_step)
    )
    return (
        _with_database_type(answers, allowed_columns)
        .where(is_mismatch)
        .select(
            "row_id", "column_name", "project", "report", "database_type", "raw_value"
        )
    )


def unknown_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report columns that are missing from the dictionary. Loading such a report would lose answers."""
    export = spark.read.schema(SURVEY_EXPORT).parquet(
        *table_paths(spark, "survey_export", data_dir)
    )
    dictionary = spark.read.schema(DATA_DICTIONARY).parquet(
        *table_paths(spark, "data_dictionary", data_dir)
    )
    counts = _count_responses_by_column(
        get_latest_responses(export),
        _get_allowed_columns(dictionary),
        F.json_object_keys("payload"),
    )
    return counts.where(
        F.col("column_name").isNotNull() & F.col("database_type").isNull()
    ).drop("database_type")


def report_column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns of each form's schema that appear in its report, with their type and response count."""
    export = spark.read.schema(SURVEY_EXPORT).parquet(
        *table_paths(spark, "survey_export", data_dir)
    )
    dictionary = spark.read.schema(DATA_DICTIONARY).parquet(
        *table_paths(spark, "data_dictionary", data_dir)
    )
    counts = _count_responses_by_column(
        get_latest_responses(export),
        _get_allowed_columns(dictionary),
        F.json_object_keys("payload"),
    )
    return counts.where(F.col("database_type").isNotNull())


def invalid_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answers that do not match their field's type in the dictionary."""
    export = spark.read.schema(SURVEY_EXPORT).parquet(
        *table_paths(spark, "survey_export", data_dir)
    )
    dictionary = spark.read.schema(DATA_DICTIONARY).parquet(
        *table_paths(spark, "data_dictionary", data_dir)
    )
    raw_answers = F.from_json("payload", "map<string,string>")
    return _find_type_mismatches(
        get_latest_responses(export), _get_allowed_columns(dictionary), raw_answers
    )


class ProjectForms:
    """Applies a project's current dictionary to responses whose `answers` were parsed by `with_parsed_answers`."""

    def __init__(self, dictionary: DataFrame, project: ProjectConfig):
        ensure_checkpoint_dir(dictionary.sparkSession)
        self.project = project
        self.allowed = _get_allowed_columns(
            dictionary.where(F.col("project") == project.name)
        ).checkpoint()
        self.types = defaultdict(dict)
        for column in sorted(self.allowed.collect(), key=lambda row: row.position):
            self.types[column.form_name][column.column_name] = column.database_type

    def column_types(self, report: str) -> dict[str, str]:
        """Return the database type of each column of a report's table, in order; empty if the report has no form."""
        types = self.types.get(
            ALL_FORMS if self.project.name in SINGLE_FORM_PROJECTS else report, {}
        )
        return {
            f"{report}_complete" if name == f"{ALL_FORMS}_complete" else name: dtype
            for name, dtype in types.items()
        }

    def held_columns(self, responses: DataFrame) -> DataFrame:
        """Count `responses` per report and column, and add the column's type if the dictionary defines it."""
        return _count_responses_by_column(
            responses, self.allowed, F.map_keys(answer_map())
        )

    @staticmethod
    def findings() -> list[Column]:
        """Return aggregates over `held_columns`: reports that are `answered` or have an `unknown` or `status` column."""
        report = F.col("report")
        name = F.col("column_name")
        return [
            F.collect_set(report).alias("answered"),
            F.collect_set(
                F.when(name.isNotNull() & F.col("database_type").isNull(), report)
            ).alias("unknown"),
            F.collect_set(
                F.when(name == F.concat(report, F.lit("_complete")), report)
            ).alias("status"),
        ]

    def refusals(
        self, metrics: Mapping[str, Collection[str]], never_skipped: Collection[str]
    ) -> dict[str, str]:
        """Return the rejection reason for each report that has responses but must not be loaded."""
        reasons = {}
        for report in metrics["answered"]:
            if report in metrics["unknown"] or not self.column_types(report):
                reasons[report] = "it has unknown columns"
            elif self.project.completed_only and report not in (
                *metrics["status"],
                *never_skipped,
            ):
                reasons[report] = "it has no status column"
        return reasons

    def ill_typed(self, responses: DataFrame) -> DataFrame:
        """Return a quarantine row for each type mismatch. Any mismatch excludes the response from its table."""
        reason = F.concat(F.lit("not a "), "database_type").alias("reason")
        mismatches = _find_type_mismatches(responses, self.allowed, answer_map())
        return mismatches.select("row_id", "report", reason, "raw_value", "column_name")

    def typed_table(
        self, responses: DataFrame, report: str, quarantined: DataFrame
    ) -> DataFrame:
        """Build the typed table for one report, excluding quarantined responses."""
        valid_df = responses.where(F.col("report") == report).join(
            quarantined.select("row_id"), "row_id", "left_anti"
        )
        if self.project.completed_only:
            valid_df = valid_df.where(
                extract_answer_strings([f"{report}_complete"])[0] == str(COMPLETE)
            )
        has_half_steps = (self.project.name, report) == (MAIN.name, HALF_STEP_REPORT)
        return _build_typed_table(valid_df, self.column_types(report), has_half_steps)


def refresh_project(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    project: ProjectConfig,
    reports: Sequence[str] | None = None,
    source: str = "survey_export",
    never_skipped: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Replace the typed table of each of a project's reports (by default all), and return the tables by name.

    A report with a column missing from the dictionary is rejected with a warning and keeps its existing table;
    `<project>_report_columns` lists that column with a null type. Invalid rows and responses with a type mismatch
    are written to `<project>_quarantine` with the reason. Both tables retain the results of earlier runs for reports
    that are not refreshed. `source` names the export or a polled response table. A report in `never_skipped` that has
    no status column is treated as having no completed responses.
    """
    export = spark.read.schema(SURVEY_EXPORT).parquet(
        *table_paths(spark, source, output_dir, data_dir)
    )
    dictionary = spark.read.schema(DATA_DICTIONARY).parquet(
        *table_paths(spark, "data_dictionary", data_dir)
    )
    export = export.where(
        (F.col("project") == project.name) & (F.col("report") != SUBJECT_FORM)
    )
    if reports is not None:
        export = export.where(F.col("report").isin(*reports))
    with preferred_settings(spark, WHOLE_VARIANTS), ThreadPoolExecutor(1) as pool:
        staged_future = pool.submit(
            inheritable_thread_target(spark)(_stage_responses),
            export,
            create_scratch_dir(spark),
        )
        forms = ProjectForms(dictionary, project)
        return _load_tables(
            staged_future.result(), forms, data_dir, output_dir, reports, never_skipped
        )


def _stage_responses(export: DataFrame, work_dir: str) -> DataFrame:
    """Stage the responses with their parsed `answers` and every invalid row with its `fault`, partitioned by report.

    This way the export is read, parsed and shuffled only once for all reports.
    """
    error = F.col("fault")
    content = F.struct(
        "answers", F.when(error.isNotNull(), F.col("payload")).alias("raw_value")
    )
    staged = (
        with_parsed_answers(export)
        .groupBy(
            *RESPONSE_KEY,
            error,
            F.when(error.isNotNull(), F.col("row_id")).alias("unusable_row"),
        )
        .agg(
            F.max("row_id").alias("row_id"),
            F.max_by(content, "row_id").alias("content"),
        )
        .select(*RESPONSE_KEY, error, "row_id", "content.*")
    )
    staged.write.partitionBy("report").parquet(f"{work_dir}/responses")
    return export.sparkSession.read.schema(staged.schema).parquet(
        f"{work_dir}/responses"
    )


def _load_tables(
    staged: DataFrame,
    forms: ProjectForms,
    data_dir: str,
    output_dir: str,
    reports: Sequence[str] | None,
    never_skipped: Sequence[str],
) -> dict[str, DataFrame]:
    """Write the validation results and typed tables for `refresh_project` from the staged rows of its reports."""
    spark = staged.sparkSession
    project = forms.project
    error = F.col("fault")
    responses = staged.where(error.isNull())

    def write_validation_table(suffix: str, df: DataFrame) -> DataFrame:
        table_name = f"{project.name}_{suffix}"
        if reports is None:
            path = next_version_path(spark, table_name, output_dir)
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)
        existing = StoredTable(
            spark, table_name, output_dir, data_dir, schema=df.schema, missing_ok=True
        )
        is_refreshed = F.col("report").isin(*reports)
        return existing.replace(
            df.unionByName(existing.rows.where(~is_refreshed))
        ).where(is_refreshed)

    invalid_rows = staged.where(error.isNotNull()).select(
        "row_id", "report", error.alias("reason"), "raw_value"
    )
    errors_df = invalid_rows.unionByName(
        forms.ill_typed(responses), allowMissingColumns=True
    )
    observation = Observation()
    column_counts = forms.held_columns(responses).observe(
        observation, *forms.findings()
    )
    with ThreadPoolExecutor(1) as pool:
        quarantine_future = pool.submit(
            inheritable_thread_target(spark)(write_validation_table),
            "quarantine",
            errors_df,
        )
        write_validation_table(
            "report_columns", column_counts.where(F.col("column_name").isNotNull())
        )
    quarantined = quarantine_future.result()
    metrics = observation.get

    rejected_reports = forms.refusals(metrics, never_skipped)
    empty_reports = dict.fromkeys(
        set(reports or ()) - set(metrics["answered"]), "it has no responses"
    )
    for report, reason in sorted((rejected_reports | empty_reports).items()):
        log.warning(
            "report %s of project %s is not loaded: %s", report, project.name, reason
        )
    valid_reports = [
        report for report in metrics["answered"] if report not in rejected_reports
    ]

    def load_report(report: str) -> DataFrame:
        table = forms.typed_table(responses, report, quarantined)

        # Key uniqueness is asserted during the write, so a duplicate fails it and leaves the existing table in place.
        is_unique = F.assert_true(
            F.col("_rows") == 1, f"report {report} would hold a subject and event twice"
        ).isNull()
        validated = table.withColumn(
            "_rows", F.count("*").over(Window.partitionBy(*FORM_KEY))
        ).where(is_unique)
        path = next_version_path(spark, project.table_prefix + report, output_dir)
        validated.drop("_rows").write.parquet(path)
        return spark.read.schema(table.schema).parquet(path)

    # Reports vary widely in size, so load several concurrently to keep the cluster busy.
    with ThreadPoolExecutor(TABLES_LOADED_AT_ONCE) as pool:
        futures = {
            report: pool.submit(inheritable_thread_target(spark)(load_report), report)
            for report in valid_reports
        }
    return {
        project.table_prefix + report: futures[report].result()
        for report in sorted(futures)
    }


def _build_typed_table(
    responses: DataFrame, column_types: Mapping[str, str], has_half_steps: bool
) -> DataFrame:
    """Convert one report's valid responses to its table schema. Columns missing from the report are null.

    A form can have hundreds of columns. Columns that share a conversion are parsed as one array, which keeps the
    generated code small enough to compile.
    """
    answers = F.col("texts")

    def get_checked_codes(field: str) -> Column:
        prefix = field + CHECKBOX_SEPARATOR
        keys = F.filter(F.map_keys(answers), lambda key: key.startswith(prefix))
        suffixes = F.transform(keys, lambda key: F.substr(key, F.lit(len(prefix) + 1)))
        codes = F.filter(suffixes, lambda suffix: suffix.rlike(r"\A[0-9]+\z"))
        checked = F.filter(
            codes, lambda code: answers[F.concat(F.lit(prefix), code)] == "1"
        )
        return F.when(
            F.size(codes) > 0,
            F.sort_array(F.transform(checked, lambda code: code.try_cast("smallint"))),
        )

    def parse_columns(
        names: Sequence[str], database_type: str, recode_half_steps: bool
    ) -> Column:
        values = extract_answer_strings(names)
        if recode_half_steps:
            values = F.transform(
                values,
                lambda value: F.when(value == HALF_STEP, HALF_STEP_CODE).otherwise(
                    value
                ),
            )
        return F.transform(values, lambda value: parse_answer(value, database_type))

    # `exprs` maps each output column to the SQL expression that selects it from the parsed arrays.
    arrays, exprs, groups = (
        {},
        {"subject_id": "record_id", "redcap_event_name": "redcap_event_name"},
        defaultdict(list),
    )
    for name, database_type in column_types.items():
        if database_type == CHECKBOX_TYPE and name not in exprs:
            exprs[name] = f"boxes_{len(arrays)}"
            arrays[exprs[name]] = get_checked_codes(name)
        elif name not in exprs:
            groups[
                database_type,
                has_half_steps and name.startswith(f"{HALF_STEP_REPORT}_"),
            ].append(name)
    for group_index, (conversion, names) in enumerate(groups.items()):
        arrays[f"alike_{group_index}"] = parse_columns(names, *conversion)
        exprs |= {
            name: f"alike_{group_index}[{index}]" for index, name in enumerate(names)
        }

    parsed_df = responses.withColumn("texts", answer_map()).withColumns(arrays)
    return parsed_df.selectExpr(*(exprs[name] for name in column_types)).toDF(
        *column_types
    )


def survey_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    project: ProjectConfig = MAIN,
    reports: Sequence[str] | None = None,
) -> DataFrame:
    """Run `refresh_project` and unpivot the written tables into one, for searching all answers or comparing loads.

    Each non-null cell outside the key columns becomes a row, with its value in the column that matches its type.
    """
    tables = refresh_project(
        spark, data_dir, output_dir or create_scratch_dir(spark), project, reports
    )

    schema = StructType.fromDDL(TABLE_CELLS)
    target_by_type = {
        "date": "time_value",
        "timestamp_ntz": "time_value",
        "string": "text_value",
        "array<smallint>": "codes",
    }
    cells = spark.createDataFrame([], schema).limit(0)
    value_columns = schema.names[4:]
    null_struct = F.lit(None).cast(StructType(schema.fields[3:]))
    empty_cell = F.struct(*(null_struct[name].alias(name) for name in schema.names[3:]))

    def build_cells(names: list[str], target: str) -> Column:
        cast_sql = ", ".join(
            f"cast({quoted(name)} AS {schema[target].dataType.simpleString()})"
            for name in names
        )
        return F.zip_with(
            F.from_json(F.lit(json.dumps(names)), "array<string>"),
            F.expr(f"array({cast_sql})"),
            lambda name, value: empty_cell.withField("column_name", name).withField(
                target, value
            ),
        )

    for table_name, table in tables.items():
        columns_by_target = defaultdict(list)
        for name, spark_type in table.drop(*FORM_KEY).dtypes:
            columns_by_target[target_by_type.get(spark_type, "number_value")].append(
                name
            )
        row_cells = F.concat(
            *(build_cells(names, target) for target, names in columns_by_target.items())
        )
        unpivoted = table.select(
            F.lit(table_name).alias("table_name"), *FORM_KEY, F.inline(row_cells)
        )
        cells = cells.unionByName(unpivoted.dropna("all", subset=value_columns))
    return cells


def satellite_study_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reports: Sequence[str] | None = None,
) -> DataFrame:
    """Run `survey_refresh` for the satellite study, which has its own dictionary and keeps incomplete responses."""
    return survey_refresh(spark, data_dir, output_dir, SATELLITE, reports)


def wearables_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the wearables study's single table and return its diary columns; empty if the report is rejected."""
    tables = refresh_project(
        spark,
        data_dir,
        output_dir or create_scratch_dir(spark),
        WEARABLES,
        ["remote_behavior"],
    )
    if not tables:
        return spark.createDataFrame([], WEARABLES_DIARY)
    return tables["wear_remote_behavior"].to(StructType.fromDDL(WEARABLES_DIARY))


def infer_report_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer each report column's type from its non-missing values and add its metadata from the dictionary.

    Columns named `date...` are assumed to be datetimes. A question that starts with `<` is HTML and is left empty.
    The result is also written to `report_schemas_json`, with each column's choices, in the format `load_csv` reads.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    export = spark.read.schema(SURVEY_EXPORT).parquet(
        *table_paths(spark, "survey_export", output_dir, data_dir)
    )
    dictionary = spark.read.schema(DATA_DICTIONARY).parquet(
        *table_paths(spark, "data_dictionary", data_dir)
    )

    # Types widen from integer to float to string, so a column gets the widest type that any of its values needs.
    value = F.col("value")
    is_digit = (F.octet_length(value) == 1) & value.between("0", "9")
    type_rank = (
        F.when(is_digit | value.rlike(r"\A-?[0-9]+\z"), 1)
        .when(value.rlike(DECIMAL_PATTERN), 2)
        .when(~value.isin(NULL_STRINGS), 3)
    )
    entries = F.explode(F.from_json("payload", "map<string,string>")).alias(
        "column_name", "value"
    )
    column_stats = (
        get_latest_responses(export)
        .select("project", "report", entries)
        .withColumn("width", type_rank)
        .groupBy("project", "report", "column_name")
        .agg(F.max("width").alias("width"), F.count("width").alias("filled"))
    )

    fields = parse_choices(get_current_fields(dictionary)).withColumnRenamed(
        "field_name", "column_name"
    )
    inferred_type = (
        F.when(F.col("column_name").startswith("date"), "datetime")
        .when(F.col("width") == 1, "integer")
        .when(F.col("width") == 2, "float")
        .otherwise("string")
    )
    report_schemas = column_stats.join(
        fields, ["project", "column_name"], "left"
    ).select(
        "project",
        "report",
        "column_name",
        inferred_type.alias("inferred_type"),
        "filled",
        F.when(~F.col("field_label").startswith("<"), F.col("field_label"))
        .otherwise("")
        .alias("question"),
        F.coalesce("field_type", F.lit("")).alias("field_type"),
        F.coalesce("choices", F.create_map()).alias("choices"),
    )
    path = next_version_path(spark, "report_schemas", output_dir)
    report_schemas.write.parquet(path)
    report_schemas = spark.read.schema(report_schemas.schema).parquet(path)

    report_schemas.select(
        F.concat_ws("_", "project", "report").alias("table"),
        F.col("column_name").alias("name"),
        F.col("inferred_type").alias("type"),
        F.lit("NULLABLE").alias("mode"),
        "choices",
        "question",
        "field_type",
    ).write.json(next_version_path(spark, "report_schemas_json", output_dir))
    return report_schemas.drop("choices")


def answer_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the responses per code of each choice question, with their share of the responses that answered it.

    Codes missing from the dictionary are also counted, with a null label.
    """
    ensure_checkpoint_dir(spark)
    export = spark.read.schema(SURVEY_EXPORT).parquet(
        *table_paths(spark, "survey_export", data_dir)
    )
    dictionary = spark.read.schema(DATA_DICTIONARY).parquet(
        *table_paths(spark, "data_dictionary", data_dir)
    )
    fields = get_current_fields(dictionary)
    field_key = ["project", "field_name"]
    question_key = ["project", "report", "field_name"]

    # Each entry yields a single-choice candidate under its own key and, if it is a checked option, a checkbox
    # candidate under its field name. The semi join with the dictionary keeps the correct one. Only a field's first
    # checked option counts toward the number of responses that answered it.
    answers = F.col("answers")
    checked_keys = F.col("ticked")
    checked_fields = F.col("ticked_fields")
    candidates_type = "array<struct<field_name string, is_box boolean, given string, is_first boolean>>"
    as_choices = F.transform(
        F.map_entries(answers),
        lambda entry: F.struct(entry["key"], F.lit(False), entry["value"], F.lit(True)),
    )
    as_checkboxes = F.transform(
        checked_fields,
        lambda name, index: F.struct(
            name,
            F.lit(True),
            F.substr(checked_keys[index], F.length(name) + len(CHECKBOX_SEPARATOR) + 1),
            F.array_position(checked_fields, name) == index + 1,
        ),
    )
    is_checkbox = F.col("is_box")
    raw_code = F.col("given")
    choice_fields = fields.where(F.col("field_type").isin(CHOICE_TYPES)).select(
        *field_key, (F.col("field_type") == "checkbox").alias("is_box")
    )
    checked_entries = F.map_filter(
        answers, lambda key, value: (value == "1") & key.contains(CHECKBOX_SEPARATOR)
    )
    counts = (
        get_latest_responses(export)
        .withColumn("answers", F.from_json("payload", "map<string,string>"))
        .withColumn("ticked", F.map_keys(checked_entries))
        .withColumn(
            "ticked_fields",
            F.transform(
                checked_keys, lambda key: F.substring_index(key, CHECKBOX_SEPARATOR, 1)
            ),
        )
        .select(
            "project",
            "report",
            F.inline(
                F.concat(
                    as_choices.cast(candidates_type),
                    as_checkboxes.cast(candidates_type),
                )
            ),
        )
        .where(is_checkbox | ~raw_code.isin(NULL_STRINGS))
        .join(choice_fields, [*field_key, "is_box"], "left_semi")
        .groupBy(
            *question_key,
            F.when(is_checkbox, raw_code)
            .otherwise(F.regexp_replace(raw_code, r"\.0\z", ""))
            .alias("code"),
        )
        .agg(
            F.count("*").alias("responses"),
            F.count_if("is_first").alias("first_answers"),
        )
        .checkpoint()
    )

    question_totals = counts.groupBy(*question_key).agg(
        F.sum("first_answers").alias("answered")
    )
    choice_labels = parse_choices(fields).select(
        *field_key, F.explode("choices").alias("code", "label")
    )
    return (
        counts.join(question_totals.hint("rebalance"), question_key)
        .join(choice_labels, [*field_key, "code"], "left")
        .select(
            *question_key,
            "code",
            "label",
            "responses",
            (F.col("responses") / F.col("answered")).alias("share"),
        )
    )


def answer_change_history(
    spark: SparkSession, data_dir: str, window_rows: int = FETCHES_PER_WINDOW
) -> DataFrame:
    """Return the audit trail of edits: every value that changed between consecutive valid fetches of a response."""
    export = spark.read.schema(SURVEY_EXPORT).parquet(
        *table_paths(spark, "survey_export", data_dir)
    )
    fetches = export.where(export_validation_error().isNull()).select(
        *RESPONSE_KEY, "row_id", "payload"
    )
    previous_payload = F.lag("payload").over(
        Window.partitionBy(*RESPONSE_KEY).orderBy("row_id")
    )

    # Skewed keys with too many fetches for one window partition use distributed row numbers and a self-join instead.
    hot_keys = (
        export.dropna(subset=RESPONSE_KEY)
        .groupBy(*RESPONSE_KEY)
        .count()
        .where(F.col("count") > window_rows)
    )
    if hot_keys.isEmpty():
        pairs = fetches.withColumn("previous", previous_payload)
    else:
        hot_keys_path = f"{create_scratch_dir(spark)}/busy"
        hot_keys.write.parquet(hot_keys_path)
        hot_keys = spark.read.schema(hot_keys.schema).parquet(hot_keys_path)
        numbered = add_row_numbers(
            fetches.join(hot_keys, RESPONSE_KEY, "left_semi"),
            [*RESPONSE_KEY, "row_id"],
            "turn",
        )
        shifted = numbered.select(
            *RESPONSE_KEY,
            (F.col("turn") + 1).alias("turn"),
            F.col("payload").alias("previous"),
        )
        pairs = (
            fetches.join(hot_keys, RESPONSE_KEY, "left_anti")
            .withColumn("previous", previous_payload)
            .unionByName(numbered.join(shifted, [*RESPONSE_KEY, "turn"]).drop("turn"))
        )

    def diff_values(_: Column, old: Column, new: Column) -> Column:
        values = F.struct(
            parse_answer(old).alias("old_value"), parse_answer(new).alias("new_value")
        )
        return F.when(~old.eqNullSafe(new), values)

    edits = F.map_zip_with(
        "earlier", F.from_json("payload", "map<string,string>"), diff_values
    )
    was_complete = F.col("earlier")[F.concat("report", F.lit("_complete"))].eqNullSafe(
        str(COMPLETE)
    )
    return (
        pairs.where(F.col("payload") != F.col("previous"))
        .withColumn("earlier", F.from_json("previous", "map<string,string>"))
        .withColumns(
            {
                "was_complete": was_complete,
                "edits": F.map_filter(edits, lambda _, edit: edit.isNotNull()),
            }
        )
        .select(
            "row_id",
            *RESPONSE_KEY,
            "was_complete",
            F.explode("edits").alias("column_name", "edit"),
        )
        .select("row_id", "column_name", *RESPONSE_KEY, "edit.*", "was_complete")
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def frequent_faller_contacts(
    spark: SparkSession, data_dir: str, at_least: float = 2
) -> DataFrame:
    """Return a follow-up list joining each subject's contact forms to each of their forms reporting frequent falls."""
    ensure_checkpoint_dir(spark)
    export = spark.read.schema(SURVEY_EXPORT).parquet(
        *table_paths(spark, "survey_export", data_dir)
    )
    contact_columns = ["contact_first_name", "contact_last_name", "contact_email"]

    answers = F.col("answers")
    report = F.col("report")
    event = F.col("redcap_event_name")
    forms = (
        get_latest_responses(
            export.where(
                (F.col("project") == MAIN.name) & report.isin("contact", "falls")
            )
        )
        .withColumn("answers", F.from_json("payload", "map<string,string>"))
        .select(
            *RESPONSE_KEY,
            *(parse_answer(answers[name]).alias(name) for name in contact_columns),
            parse_answer(answers["n_falls_6_mo"], "double precision").alias(
                "n_falls_6_mo"
            ),
        )
        .checkpoint()
    )
    contacts = forms.where(report == "contact").select(
        "record_id", event.alias("contact_event"), *contact_columns
    )
    falls = forms.where(
        (report == "falls") & (F.col("n_falls_6_mo") >= at_least)
    ).select("record_id", event.alias("falls_event"), "n_falls_6_mo")
    return combine_per_key([contacts, falls], "record_id").select(
        "record_id", "contact_event", "falls_event", *contact_columns, "n_falls_6_mo"
    )
