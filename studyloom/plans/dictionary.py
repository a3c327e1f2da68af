"""Data dictionary jobs: extract each survey field's question text, answer choices and target column.

The survey server periodically exports a full snapshot of each project's dictionary. An export has one row per field,
so its size depends on the questionnaires rather than the number of subjects, and window partitions stay small.

Jobs read tables from `data_dir` and write new versions to `output_dir`, which is normally the same directory.
Without `output_dir`, a job performs a dry run in a scratch directory.
"""

import logging
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyloom.sources.folders import (
    ensure_checkpoint_dir,
    next_version_path,
    create_scratch_dir,
    table_paths,
)
from studyloom.sources.schemas import DATA_DICTIONARY

log = logging.getLogger(__name__)

WHITESPACE = " \t\r\n"
CHOICE_TYPES = ["radio", "checkbox", "dropdown"]
CHECKBOX_TYPE = "smallint[]"

# This form populates the subject table instead of having its own table.
SUBJECT_FORM = "subject"

# These fields of the main project allow the half-step value 2.5, which has no label in the dictionary.
HALF_STEP_FIELDS = [f"prom_ataxia_{number}" for number in range(54, 64)]
HALF_STEP_CHOICE = "2.5, Sometimes+Often"

# Database type mappings by field type and, for text fields, by validation type.
DB_TYPE_BY_FIELD_TYPE = {
    "calc": "double precision",
    "checkbox": CHECKBOX_TYPE,
    "dropdown": "smallint",
    "radio": "smallint",
    "slider": "smallint",
    "notes": "text",
    "yesno": "boolean",
    "file": "varchar(255)",
    "text": "text",
}
DB_TYPE_BY_VALIDATION = {
    "date_mdy": "date",
    "datetime_mdy": "timestamp",
    "datetime_seconds_mdy": "timestamp",
    "datetime_seconds_ymd": "timestamp",
    "email": "varchar(255)",
    "mrn_6d": "integer",
    "number": "bigint",
    "phone": "varchar(15)",
}

# Columns included in every form table, in addition to its fields and status column.
METADATA_COLUMNS = {
    "subject_id": "varchar(255)",
    "redcap_repeat_instance": "integer",
    "redcap_event_name": "varchar(255)",
    "redcap_repeat_instrument": "varchar(255)",
}


def get_current_fields(exports_df: DataFrame) -> DataFrame:
    """Return the fields of each project's latest export with `database_type`, null for fields that store no answer."""
    field_type = F.col("field_type")
    validation = F.col("text_validation_type_or_show_slider_number")
    field_type_map = F.create_map(*map(F.lit, chain(*DB_TYPE_BY_FIELD_TYPE.items())))
    validation_map = F.create_map(*map(F.lit, chain(*DB_TYPE_BY_VALIDATION.items())))
    database_type = F.coalesce(
        F.when(field_type == "text", validation_map[validation]),
        field_type_map[field_type],
    )
    return (
        exports_df.withColumn(
            "latest_export", F.max("exported_at").over(Window.partitionBy("project"))
        )
        .where(F.col("exported_at") == F.col("latest_export"))
        .select(*exports_df.columns, database_type.alias("database_type"))
    )


def parse_choices(fields_df: DataFrame) -> DataFrame:
    """Parse `1, Yes | 2, No` into a `choices` map, and set `has_bad_choice` for null text or malformed entries.

    Entries are split on the first ', ', so labels may contain commas. Duplicate codes keep their last label.
    """

    def add_choice(acc: Column, entry: Column) -> Column:
        code = F.substring_index(entry, ", ", 1)
        label = F.substr(entry, F.instr(entry, ", ") + 2)
        return F.map_concat(
            F.map_filter(acc, lambda key, _: key != code), F.create_map(code, label)
        )

    raw_text = F.col("select_choices_or_calculations")
    needs_patch = (F.col("project") == "main") & F.col("field_name").isin(
        HALF_STEP_FIELDS
    )
    patched_text = F.when(
        needs_patch, F.replace(raw_text, F.lit("2.5,"), F.lit(HALF_STEP_CHOICE))
    ).otherwise(raw_text)
    entries = F.transform(
        F.split(patched_text, r"\|"), lambda entry: F.btrim(entry, F.lit(WHITESPACE))
    )
    valid_entries = F.filter(entries, lambda entry: entry.contains(", "))
    return fields_df.withColumns(
        {
            "choices": F.aggregate(
                valid_entries, F.create_map().cast("map<string,string>"), add_choice
            ),
            "has_bad_choice": raw_text.isNull()
            | (F.size(valid_entries) < F.size(entries)),
        }
    )


def parse_annotation(fields_df: DataFrame) -> DataFrame:
    """Parse annotations like `FOI-gait | T-extras | @HIDDEN`, ignoring the `@` entries meant for the survey server.

    Adds `tags` (the key-value entries in order), `bad_entries` (entries without exactly one hyphen) and
    `ends_badly` (whether the last entry is malformed). All three are null if the annotation is null.
    """

    def is_tag(entry: Column) -> Column:
        return entry.rlike(r"\A[^-]*-[^-]*\z")

    def parse_tag(entry: Column) -> Column:
        return F.struct(
            F.substring_index(entry, "-", 1).alias("key"),
            F.substring_index(entry, "-", -1).alias("value"),
        )

    trimmed = F.transform(
        F.split("field_annotation", r"\|"),
        lambda entry: F.btrim(entry, F.lit(WHITESPACE)),
    )
    entries = F.filter(trimmed, lambda entry: (entry != "") & ~entry.startswith("@"))
    return fields_df.withColumns(
        {
            "tags": F.transform(F.filter(entries, is_tag), parse_tag),
            "bad_entries": F.filter(entries, lambda entry: ~is_tag(entry)),
            "ends_badly": ~is_tag(F.try_element_at(entries, F.lit(-1))),
        }
    )


def build_form_columns(fields_df: DataFrame) -> DataFrame:
    """Build each form's columns from `get_current_fields`: scalar fields, metadata and status, then checkboxes."""
    typed_df = fields_df.where(
        (F.col("form_name") != SUBJECT_FORM) & F.col("database_type").isNotNull()
    )
    answer_columns_df = typed_df.select(
        "project",
        "form_name",
        F.when(F.col("database_type") == CHECKBOX_TYPE, 3)
        .otherwise(1)
        .alias("section"),
        "field_order",
        F.col("field_name").alias("column_name"),
        "database_type",
    )
    status_name = F.concat("form_name", F.lit("_complete"))
    metadata_types = F.create_map(
        *map(F.lit, chain(*METADATA_COLUMNS.items())), status_name, F.lit("integer")
    )
    forms_df = typed_df.select(
        "project", "form_name", F.lit(2).alias("section")
    ).distinct()
    metadata_columns_df = forms_df.select(
        "*",
        F.posexplode(metadata_types).alias(
            "field_order", "column_name", "database_type"
        ),
    )
    form_window = Window.partitionBy("project", "form_name").orderBy(
        "section", "field_order", "column_name"
    )
    return answer_columns_df.unionByName(metadata_columns_df).select(
        "project",
        "form_name",
        F.row_number().over(form_window).alias("position"),
        "column_name",
        "database_type",
    )


def build_code_label_maps(
    exports_df: DataFrame, field_names: Sequence[str]
) -> dict[str, Column]:
    """Build a code-to-label map for each field from the latest main project export that contains it.

    At most one row per field is collected. The maps are embedded in the query plan as literals, so decoding needs
    no join and works inside arrays.
    """
    fields_df = exports_df.where(
        (F.col("project") == "main") & F.col("field_name").isin(*field_names)
    )
    latest_choices = dict(
        parse_choices(fields_df)
        .groupBy("field_name")
        .agg(F.max_by("choices", "exported_at"))
        .collect()
    )
    label_maps = {}
    for name in field_names:
        # Stored codes are integers, so choice codes like `2.5`, `3.0` or `01` never match.
        choices = latest_choices.get(name) or {}
        codes = [
            code
            for code in choices
            if code.removeprefix("-").isdecimal() and len(code) < 10
        ]
        entries = [
            (int(code), choices[code]) for code in codes if str(int(code)) == code
        ]
        label_maps[name] = F.create_map(*map(F.lit, chain(*entries))).cast(
            "map<int,string>"
        )
    return label_maps


def form_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered columns and database types of each survey form's table.

    Fields whose type is neither mapped nor descriptive are skipped, and logged with their type.
    """
    exports_df = spark.read.schema(DATA_DICTIONARY).parquet(
        *table_paths(spark, "data_dictionary", data_dir)
    )
    fields_df = get_current_fields(exports_df)
    unmapped_df = fields_df.where(
        F.col("database_type").isNull() & ~F.col("field_type").eqNullSafe("descriptive")
    )
    for row in unmapped_df.select("field_name", "project", "field_type").collect():
        log.warning(
            "field %s of project %s has the unknown type %r and gets no column", *row
        )
    return build_form_columns(fields_df)


def choice_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the codebook: one row per field and code, plus a `malformed` row per field with bad or missing choices."""
    exports_df = spark.read.schema(DATA_DICTIONARY).parquet(
        *table_paths(spark, "data_dictionary", data_dir)
    )
    coded_df = parse_choices(
        get_current_fields(exports_df).where(F.col("field_type").isin(CHOICE_TYPES))
    )
    labels_df = coded_df.select(
        "project", "field_name", F.explode("choices").alias("code", "label")
    )
    malformed_df = coded_df.where(F.col("has_bad_choice")).select(
        "project", "field_name"
    )
    return labels_df.unionByName(malformed_df, allowMissingColumns=True).withColumn(
        "malformed", F.col("code").isNull()
    )


def annotation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed annotations for data managers to fix. `error` quotes those whose last entry is malformed."""
    exports_df = spark.read.schema(DATA_DICTIONARY).parquet(
        *table_paths(spark, "data_dictionary", data_dir)
    )
    normalized = F.regexp_replace(
        F.btrim("field_annotation", F.lit(WHITESPACE)), f"[{WHITESPACE}]+", " "
    )
    error = F.when(
        F.col("ends_badly"), F.concat(F.lit("field_annotation reads: "), normalized)
    ).otherwise("")
    return (
        parse_annotation(get_current_fields(exports_df))
        .where(F.size("bad_entries") > 0)
        .select("project", "field_name", "bad_entries", error.alias("error"))
    )


def dictionary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: fields 'added', 'retired' or 'changed' in each export relative to the previous one."""
    exports_df = spark.read.schema(DATA_DICTIONARY).parquet(
        *table_paths(spark, "data_dictionary", data_dir)
    )
    key_cols = ["project", "exported_at", "field_name"]
    compare_cols = sorted(set(exports_df.columns) - {*key_cols, "field_order"})
    export_pairs_df = (
        exports_df.select("project", "exported_at")
        .distinct()
        .withColumn(
            "predecessor",
            F.lag("exported_at").over(
                Window.partitionBy("project").orderBy("exported_at")
            ),
        )
        .where(F.col("predecessor").isNotNull())
    )
    current_df = exports_df.join(export_pairs_df, ["project", "exported_at"]).select(
        *key_cols, F.struct(*compare_cols).alias("new")
    )
    previous_df = (
        exports_df.withColumnRenamed("exported_at", "predecessor")
        .join(export_pairs_df, ["project", "predecessor"])
        .select(*key_cols, F.struct(*compare_cols).alias("old"))
    )

    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "retired").otherwise("changed")
    )
    changed_cols = F.array(
        *(
            F.when((old != new) & ~old[name].eqNullSafe(new[name]), name)
            for name in compare_cols
        )
    )
    return (
        previous_df.join(current_df, key_cols, "full")
        .where(~old.eqNullSafe(new))
        .select(
            *key_cols,
            change_type.alias("change_type"),
            F.array_compact(changed_cols).alias("changed_columns"),
        )
    )


def dictionary_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    projects: Sequence[str] = ("main", "satellite"),
) -> DataFrame:
    """Enrich the projects' exports and upsert them into `rc_data_dictionary`, retaining retired fields.

    Each field takes its values from the latest export that contains it, so reruns are idempotent and late-arriving
    exports cannot overwrite newer data. The raw and enriched exports are also written as CSV, and validation errors
    to `dictionary_problems`. Returns the stored dictionary, with each field's JSON choices converted to an array of
    `code=label` strings.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or create_scratch_dir(spark)
    exports_df = spark.read.schema(DATA_DICTIONARY).parquet(
        *table_paths(spark, "data_dictionary", data_dir)
    )
    exports_df = exports_df.where(F.col("project").isin(*projects))

    # Forward-fill the section header: every matrix question needs it for context, but only the first row has it.
    matrix_window = Window.partitionBy(
        "project", "exported_at", "matrix_group_name"
    ).orderBy("field_order", "field_name")
    section_header = F.last(
        F.btrim("section_header", F.lit("\n")), ignorenulls=True
    ).over(matrix_window)
    prefix = F.coalesce(
        F.when(F.col("matrix_group_name").isNotNull(), section_header), F.lit("")
    )
    parsed_df = (
        parse_choices(parse_annotation(exports_df))
        .withColumn("prefix", prefix)
        .checkpoint()
    )

    label = F.btrim("field_label", F.lit("\n"))
    is_descriptive = F.col("field_type").eqNullSafe("descriptive")
    is_coded = F.col("field_type").isin(CHOICE_TYPES)
    table_tags = F.filter("tags", lambda tag: tag["key"] == "T")["value"]
    enriched_df = parsed_df.select(
        "project",
        "field_name",
        "form_name",
        F.coalesce(F.try_element_at(table_tags, F.lit(-1)), "form_name").alias(
            "database_table_name"
        ),
        F.when(is_descriptive, label).alias("form_description"),
        F.filter("tags", lambda tag: tag["key"] == "FOI")["value"].alias(
            "feature_of_interest"
        ),
        F.when(~is_descriptive, F.concat("prefix", label)).alias("question"),
        F.when(is_coded & (F.size("choices") > 0), F.to_json("choices")).alias(
            "response_array"
        ),
        F.col("exported_at").alias("last_updated"),
    )

    flat_df = enriched_df.withColumn(
        "feature_of_interest", F.to_json("feature_of_interest")
    )
    csv_options = {
        "escape": '"',
        "quoteAll": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    exports_df.write.csv(
        next_version_path(spark, "raw_dictionary_csv", output_dir),
        header=True,
        **csv_options,
    )
    flat_df.write.csv(
        next_version_path(spark, "enriched_dictionary_csv", output_dir),
        header=True,
        **csv_options,
    )

    has_known_type = (
        F.col("field_type").isin(*DB_TYPE_BY_FIELD_TYPE, "descriptive").eqNullSafe(True)
    )
    checks = {
        "unknown_field_type": (~has_known_type, "field_type"),
        "malformed_choices": (
            is_coded & F.col("has_bad_choice"),
            "select_choices_or_calculations",
        ),
        "malformed_annotation": (F.size("bad_entries") > 0, "field_annotation"),
    }
    violations = [
        F.when(
            is_invalid,
            F.struct(
                F.lit(problem).alias("problem"), F.col(detail_col).alias("detail")
            ),
        )
        for problem, (is_invalid, detail_col) in checks.items()
    ]
    problems_df = parsed_df.select(
        "project",
        "exported_at",
        "field_name",
        F.inline(F.array_compact(F.array(*violations))),
    )
    problems_df.write.parquet(
        next_version_path(spark, "dictionary_problems", output_dir)
    )

    versions_df = enriched_df.withColumn("is_incoming", F.lit(True))
    if stored_paths := table_paths(
        spark, "rc_data_dictionary", output_dir, data_dir, missing_ok=True
    ):
        versions_df = versions_df.unionByName(
            spark.read.parquet(*stored_paths).withColumn("is_incoming", F.lit(False))
        )
    latest_record = F.max_by(
        F.struct(*enriched_df.columns), F.struct("last_updated", "is_incoming")
    )
    path = next_version_path(spark, "rc_data_dictionary", output_dir)
    versions_df.groupBy("project", "field_name").agg(
        latest_record.alias("newest")
    ).select("newest.*").write.parquet(path)

    choices = F.map_entries(F.from_json("response_array", "map<string,string>"))
    choice_strings = F.transform(
        choices, lambda choice: F.concat_ws("=", choice["key"], choice["value"])
    )
    return (
        spark.read.schema(enriched_df.schema)
        .parquet(path)
        .withColumn("response_array", F.sort_array(choice_strings))
    )
