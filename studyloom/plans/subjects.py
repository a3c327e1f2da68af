"""Jobs that load the subject table from the subject report and resolve ids that belong to the same person.

A *subject entry* is any valid row of the subject report, historical or current, with a first name, last name and
valid date of birth. These three values form the subject's *identity*. The insert and upsert jobs apply all entries
in ingestion order.

Jobs read tables from `data_dir` and write new versions to `output_dir`, which is normally the same directory.
If `output_dir` is omitted, the job is a dry run that writes to a scratch directory.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.functions.answers import export_validation_error, parse_answer
from studyloom.operators.row_changes import (
    conform_batch,
    find_insert_conflicts,
    skip_conflicting_rows,
    update_rows,
    upsert,
    upsert_where,
)
from studyloom.operators.skew_safe import contract_to_stars, resolve_chains
from studyloom.plans.dictionary import SUBJECT_FORM
from studyloom.sources.folders import (
    ensure_checkpoint_dir,
    next_version_path,
    create_scratch_dir,
    table_paths,
)
from studyloom.sources.schemas import (
    COMPLETE,
    IDENTITY_COLUMNS,
    SUBJECTS,
    SURVEY_EXPORT,
)
from studyloom.sources.stored_table import StoredTable

UNIQUE_KEYS = {"subject_id": ["subject_id"], "identity": IDENTITY_COLUMNS}

# Maps each answer-derived column of the subject table to its key in the report payload.
REPORT_KEYS = {
    "first_name_birth": "first_name_birth",
    "middle_name_birth": "middle_name_birth",
    "last_name_birth": "last_name_birth",
    "date_of_birth_subject": "date_of_birth",
    "country_of_birth": "country_of_birth",
    "gender_at_birth": "gender_at_birth",
    "birthplace": "birthplace",
    "old_subject_id": "old_record_id",
}

# Maps each target table to its source projects; None means all projects.
LOAD_TARGETS = {"subjects": None, "satellite_subjects": ["satellite"]}


def parse_subject_rows(export_df: DataFrame) -> DataFrame:
    """Parse valid subject report rows into the subject table schema, including rows with an incomplete identity.

    The result also includes `row_id`, `project`, the `answers` map, and a `completed` flag that is true when the
    form is marked complete and has an end time.
    """
    answers = F.col("answers")
    answer_cols = [
        parse_answer(
            answers[key], "date" if name == "date_of_birth_subject" else "text"
        ).alias(name)
        for name, key in REPORT_KEYS.items()
    ]
    is_completed = (answers["subject_complete"] == str(COMPLETE)) & parse_answer(
        answers["end_time_subject"]
    ).isNotNull()
    # explode blocks predicate pushdown so the payload is parsed once. Otherwise each downstream filter re-parses it.
    return (
        export_df.where(
            (F.col("report") == SUBJECT_FORM) & export_validation_error().isNull()
        )
        .withColumn(
            "answers", F.explode(F.array(F.from_json("payload", "map<string,string>")))
        )
        .select(
            F.col("record_id").alias("subject_id"),
            "redcap_event_name",
            *answer_cols,
            "row_id",
            "project",
            "answers",
            is_completed.alias("completed"),
        )
    )


def subject_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    targets: Mapping[str, Sequence[str] | None] = LOAD_TARGETS,
) -> DataFrame:
    """Load completed subject records into each target table and return the first target table.

    Id changes are applied before the upsert so that a renamed subject is not duplicated. Report rows with an
    incomplete identity are written to `subject_quarantine`. Identities that end up with multiple ids are kept and
    reported in `<target>_shared_identities`.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or create_scratch_dir(spark)
    export_df = spark.read.schema(SURVEY_EXPORT).parquet(
        *table_paths(spark, "survey_export", output_dir, data_dir)
    )
    parsed_df = parse_subject_rows(export_df).drop("answers").checkpoint()

    is_name_missing = (
        F.col("first_name_birth").isNull() | F.col("last_name_birth").isNull()
    )
    reason = F.when(is_name_missing, "a name is missing").otherwise(
        "no valid day of birth"
    )
    quarantine_df = parsed_df.where(
        is_name_missing | F.col("date_of_birth_subject").isNull()
    ).withColumn("reason", reason)
    quarantine_df.write.parquet(
        next_version_path(spark, "subject_quarantine", output_dir)
    )

    loaded_dfs = []
    for target, projects in targets.items():
        table = StoredTable(
            spark, target, output_dir, data_dir, schema=SUBJECTS, missing_ok=True
        )
        stored_df = table.rows
        entries_df = parsed_df.dropna(subset=IDENTITY_COLUMNS)
        if projects is not None:
            entries_df = entries_df.where(F.col("project").isin(*projects))

        # Keep the latest entry per id. A newer entry that lists the id as its former id acts as a tombstone.
        former_ids_df = entries_df.where(
            F.col("old_subject_id") != F.col("subject_id")
        ).select(F.col("old_subject_id").alias("subject_id"), "row_id")
        incoming_df = (
            entries_df.select(
                "subject_id",
                "row_id",
                F.struct(*stored_df.columns, "row_id", "completed").alias("entry"),
            )
            .unionByName(former_ids_df, allowMissingColumns=True)
            .groupBy("subject_id")
            .agg(F.max_by("entry", "row_id").alias("entry"))
            .where(F.col("entry.completed"))
            .select("entry.*")
            .drop("completed")
            .checkpoint()
        )

        rename_candidates_df = stored_df.where(
            ~F.col("old_subject_id").eqNullSafe(F.col("subject_id"))
        ).select(F.col("subject_id").alias("old_subject_id"), *IDENTITY_COLUMNS)
        id_changes_df = (
            incoming_df.join(
                rename_candidates_df, ["old_subject_id", *IDENTITY_COLUMNS], "left_semi"
            )
            .join(stored_df, "subject_id", "left_anti")
            .groupBy("old_subject_id")
            .agg(F.max_by("subject_id", "row_id").alias("subject_id"))
            .withColumn("stored_id", F.col("old_subject_id"))
        )
        renamed_df = update_rows(
            stored_df, id_changes_df, "subject_id", match="stored_id"
        ).drop("updated")

        subjects_df = table.replace(
            upsert(
                renamed_df, incoming_df.drop("old_subject_id"), ["subject_id"], "row_id"
            )
        )
        loaded_dfs.append(subjects_df)

        duplicates_df = (
            subjects_df.groupBy(*IDENTITY_COLUMNS).count().where(F.col("count") > 1)
        )
        shared_identities_df = subjects_df.join(
            duplicates_df.hint("rebalance"), IDENTITY_COLUMNS, "left_semi"
        ).select("subject_id", *IDENTITY_COLUMNS)
        shared_identities_df.write.parquet(
            next_version_path(spark, f"{target}_shared_identities", output_dir)
        )
    return loaded_dfs[0]


def subject_export_diff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return subjects whose latest entry is 'new' or 'changed' relative to the stored table, with the changed columns.

    Dates are not compared, and gender codes are normalized so that `1.0` equals `1`. Report columns missing from the
    table schema are written to `subjects_extra_columns`.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    export_df = spark.read.schema(SURVEY_EXPORT).parquet(
        *table_paths(spark, "survey_export", output_dir, data_dir)
    )
    stored_df = spark.read.schema(SUBJECTS).parquet(
        *table_paths(spark, "subjects", output_dir, data_dir)
    )
    entries_df = parse_subject_rows(export_df).dropna(subset=IDENTITY_COLUMNS)

    report_columns_df = entries_df.select(
        F.explode(F.map_keys("answers")).alias("column_name")
    )
    extra_columns_df = report_columns_df.where(
        ~F.col("column_name").isin(*REPORT_KEYS.values(), *stored_df.columns)
    ).distinct()
    extra_columns_df.write.parquet(
        next_version_path(spark, "subjects_extra_columns", output_dir)
    )

    compare_cols = sorted(
        set(stored_df.columns) - {"subject_id", "date_of_birth_subject"}
    )
    compare_struct = F.struct(*compare_cols).withField(
        "gender_at_birth", F.regexp_replace("gender_at_birth", r"\.0\z", "")
    )
    latest_df = entries_df.groupBy("subject_id").agg(
        F.max_by(compare_struct, "row_id").alias("new")
    )
    old, new = F.col("old"), F.col("new")
    changed_cols = F.array(
        *(
            F.when(old.isNotNull() & ~old[name].eqNullSafe(new[name]), name)
            for name in compare_cols
        )
    )
    return (
        latest_df.join(
            stored_df.select("subject_id", compare_struct.alias("old")),
            "subject_id",
            "left",
        )
        .where(~old.eqNullSafe(new))
        .select(
            "subject_id",
            F.when(old.isNull(), "new").otherwise("changed").alias("change_type"),
            F.array_compact(changed_cols).alias("changed_columns"),
        )
    )


def insert_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the subject entries and return unique key violations. If there are any, nothing is written."""
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or create_scratch_dir(spark)
    export_df = spark.read.schema(SURVEY_EXPORT).parquet(
        *table_paths(spark, "survey_export", output_dir, data_dir)
    )
    table = StoredTable(spark, "subjects", output_dir, data_dir, schema=SUBJECTS)
    stored_df = table.rows
    entries_df = (
        parse_subject_rows(export_df)
        .dropna(subset=IDENTITY_COLUMNS)
        .drop("project", "answers", "completed")
    )
    batch_df = conform_batch(stored_df, entries_df, "row_id").checkpoint()

    conflicts_df = find_insert_conflicts(stored_df, batch_df, UNIQUE_KEYS, "row_id")
    violations_df = conflicts_df.select(
        "row_id", "key_name", "subject_id", "conflict_with"
    ).checkpoint()
    if violations_df.isEmpty():
        table.append(batch_df.drop("row_id"))
    return violations_df


def insert_skip_conflicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append entries in order, skipping any whose id or identity is already present, and return the resulting table."""
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or create_scratch_dir(spark)
    export_df = spark.read.schema(SURVEY_EXPORT).parquet(
        *table_paths(spark, "survey_export", output_dir, data_dir)
    )
    table = StoredTable(spark, "subjects", output_dir, data_dir, schema=SUBJECTS)
    stored_df = table.rows
    batch_df = (
        parse_subject_rows(export_df)
        .dropna(subset=IDENTITY_COLUMNS)
        .select(*stored_df.columns, "row_id")
        .checkpoint()
    )

    table.append(
        skip_conflicting_rows(stored_df, batch_df, UNIQUE_KEYS, "row_id").drop("row_id")
    )
    return table.reopened().rows


def upsert_by_key(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest entry for each subject id and return the resulting table.

    Birthplace and former id are excluded from the batch, so existing subjects keep their stored values.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    export_df = spark.read.schema(SURVEY_EXPORT).parquet(
        *table_paths(spark, "survey_export", output_dir, data_dir)
    )
    table = StoredTable(spark, "subjects", output_dir, data_dir, schema=SUBJECTS)
    stored_df = table.rows
    upsert_cols = [
        name
        for name in stored_df.columns
        if name not in ("birthplace", "old_subject_id")
    ]
    batch_df = (
        parse_subject_rows(export_df)
        .dropna(subset=IDENTITY_COLUMNS)
        .select(*upsert_cols, "row_id")
    )
    return table.replace(upsert(stored_df, batch_df, ["subject_id"], "row_id"))


def upsert_by_identity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert entries on the identity columns, updating only the id and former id of matched rows.

    This can produce duplicate subject ids. Affected rows are flagged with `key_clash` in the result, and the stored
    table is replaced only if there are none.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or create_scratch_dir(spark)
    export_df = spark.read.schema(SURVEY_EXPORT).parquet(
        *table_paths(spark, "survey_export", output_dir, data_dir)
    )
    table = StoredTable(spark, "subjects", output_dir, data_dir, schema=SUBJECTS)
    stored_df = table.rows
    batch_df = (
        parse_subject_rows(export_df)
        .dropna(subset=IDENTITY_COLUMNS)
        .select(*stored_df.columns, "row_id")
    )

    merged_df = upsert(
        stored_df,
        batch_df,
        IDENTITY_COLUMNS,
        "row_id",
        update=["subject_id", "old_subject_id"],
    ).checkpoint()
    duplicate_ids_df = (
        merged_df.groupBy("subject_id").count().where(F.col("count") > 1).checkpoint()
    )
    if duplicate_ids_df.isEmpty():
        table.replace(merged_df)
    is_duplicate_id = F.col("count").isNotNull().alias("key_clash")
    return merged_df.join(duplicate_ids_df, "subject_id", "left").select(
        *stored_df.columns, is_duplicate_id
    )


def upsert_conditional(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert entries on subject id, rejecting any that match neither the current row's last name nor date of birth.

    Such an entry is assumed to be a different person with a mistyped id. Returns the resulting table with counts of
    `applied` and `refused` entries per subject.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or create_scratch_dir(spark)
    export_df = spark.read.schema(SURVEY_EXPORT).parquet(
        *table_paths(spark, "survey_export", output_dir, data_dir)
    )
    table = StoredTable(spark, "subjects", output_dir, data_dir, schema=SUBJECTS)
    stored_df = table.rows
    batch_df = (
        parse_subject_rows(export_df)
        .dropna(subset=IDENTITY_COLUMNS)
        .select(*stored_df.columns, "row_id")
    )

    match_any_cols = ["last_name_birth", "date_of_birth_subject"]
    merged_df = upsert_where(
        stored_df, batch_df, ["subject_id"], "row_id", match_any_cols
    ).checkpoint()
    table.replace(merged_df.select(*stored_df.columns))
    return merged_df


def subject_id_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each former id to its current id and rename count. Both are null if the chain contains a cycle."""
    export_df = spark.read.schema(SURVEY_EXPORT).parquet(
        *table_paths(spark, "survey_export", data_dir)
    )
    successors_df = (
        parse_subject_rows(export_df)
        .dropna(subset=IDENTITY_COLUMNS)
        .where(F.col("old_subject_id") != F.col("subject_id"))
        .groupBy(F.col("old_subject_id").alias("node"))
        .agg(F.max_by("subject_id", "row_id").alias("target"))
    )
    return resolve_chains(successors_df).select(
        F.col("node").alias("old_id"),
        F.col("target").alias("current_id"),
        F.col("steps").cast("int").alias("renames"),
        F.col("target").isNull().alias("circular"),
    )


def duplicate_subject_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group records into connected components by shared identity or email address.

    Returns each record with its group's minimum id and size. Names and email addresses are trimmed and lowercased
    before comparison, and matches are transitive.
    """
    ensure_checkpoint_dir(spark)
    export_df = spark.read.schema(SURVEY_EXPORT).parquet(
        *table_paths(spark, "survey_export", data_dir)
    )

    # `trait` is the match key: an array holding either an identity (three strings) or an email address (one string).
    identity = F.array(
        *(F.lower(F.trim(F.col(name).cast("string"))) for name in IDENTITY_COLUMNS)
    )
    email = F.lower(
        F.trim(
            parse_answer(
                F.from_json("payload", "contact_email string")["contact_email"]
            )
        )
    )
    contacts_df = export_df.where(
        (F.col("report") == "contact") & export_validation_error().isNull()
    )
    match_keys_df = (
        parse_subject_rows(export_df)
        .dropna(subset=IDENTITY_COLUMNS)
        .select(F.col("subject_id").alias("record_id"), identity.alias("trait"))
        .unionByName(contacts_df.select("record_id", F.array(email).alias("trait")))
        .distinct()
        .checkpoint()
    )
    is_identity = F.size("trait") == len(IDENTITY_COLUMNS)
    record_ids_df = match_keys_df.where(is_identity).select("record_id").distinct()
    valid_keys_df = match_keys_df.where(is_identity | (F.col("trait")[0] != "")).join(
        record_ids_df.hint("rebalance"), "record_id"
    )

    # Linking each record to the minimum id per match key yields the same components without generating all pairs.
    min_ids_df = valid_keys_df.groupBy("trait").agg(
        F.min("record_id").alias("low"), F.count("*").alias("holders")
    )
    edges_df = valid_keys_df.join(
        min_ids_df.where(F.col("holders") > 1).hint("rebalance"), "trait"
    )
    members_df = contract_to_stars(
        edges_df.select(F.col("record_id").alias("high"), "low")
    ).toDF("record_id", "group_id")

    group_sizes_df = members_df.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    return (
        record_ids_df.join(members_df, "record_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "record_id"))
        .join(group_sizes_df.hint("rebalance"), "group_id", "left")
        .select(
            "record_id",
            "group_id",
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
