"""Research tables for analysts: the wide clinical table, cohorts and their outcomes, and rating quality checks.

Only non-test subjects are included: those with a baseline form whose test subject flag is false. Aggregated
DataFrames are rebalanced before joining to a subject's rows so that adaptive query execution can split skewed keys.
"""

import json
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import and_, or_
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studyloom.operators.row_changes import quoted
from studyloom.operators.skew_safe import join_nearest_records
from studyloom.plans.dictionary import build_code_label_maps
from studyloom.plans.views import OTHER_DIAGNOSES, RECENT_DAYS, diagnosis_names
from studyloom.sources.folders import (
    ensure_checkpoint_dir,
    next_version_path,
    create_scratch_dir,
    table_paths,
)
from studyloom.sources.schemas import (
    ALL_ITEMS,
    BARS,
    COMPLETE,
    DATA_DICTIONARY,
    DISEASE_CATEGORIES,
    FORM_KEY,
    MAX_VALID_SCORE,
    LOG_FILE,
    LOG_SENSOR_FILE,
    LOG_SESSION,
    LOG_TASK,
    QUESTIONNAIRES,
    RATING_SCALES,
    SARA,
    STUDY_FORMS,
    SUBJECTS,
    UPDRS,
)

ASSESSMENTS = ("scales", *QUESTIONNAIRES)
COHORTS_CONFIG_PATH = Path(__file__).with_name("cohorts.json")

PATIENT_SCHEMA = """
    patient_id string, session_date date, age_at_session int, gender string, primary_language string,
    first_language string, age_at_diagnosis int, diagnosis string, latest_diagnosis string
"""


def rounded_age(birth_date: Column, as_of: Column) -> Column:
    """Compute age in years as whole calendar months / 12 + remaining days / 365, rounded half to even."""
    month_diff = (
        (F.year(as_of) - F.year(birth_date)) * 12 + F.month(as_of) - F.month(birth_date)
    )
    sign = F.when(as_of >= birth_date, 1).otherwise(-1)
    is_partial_month = (
        F.datediff(as_of, F.add_months(birth_date, month_diff)) * sign < 0
    )
    months = month_diff - sign * is_partial_month.cast("int")
    return F.rint(
        months / 12 + F.datediff(as_of, F.add_months(birth_date, months)) / 365
    ).cast("int")


def clinical_wide(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    assessments: Sequence[str] = ASSESSMENTS,
    target: str = "clinical_wide",
    surveys: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Rebuild the wide table of demographics, diagnosis and nearest assessments per patient and session date.

    Each assessment is one of ASSESSMENTS or the name of a refreshed survey table, taken from `surveys` if present
    and otherwise read from storage. Survey tables are matched on end time and add all their answer columns under
    their original names.

    Patients without demographics have only the key columns populated. Patients with demographics but no clinical
    form are excluded. Both groups are listed in `<target>_missing_forms`, along with patients missing an assessment.
    Returns the written table.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    surveys = dict(surveys or {})
    for name in set(assessments) - {*ASSESSMENTS, *surveys}:
        if not (
            paths := table_paths(spark, name, output_dir, data_dir, missing_ok=True)
        ):
            raise ValueError(
                f"the assessments must be survey tables or among {ASSESSMENTS}, which {name} is not"
            )
        surveys[name] = spark.read.parquet(*paths)

    # Prune nested fields explicitly; a null check on a form would otherwise read the entire struct.
    read_schema = """
        subject_id string, redcap_event_name string, baseline struct<test_subject_boolean boolean>,
        demographic struct<gender_current smallint, primary_language smallint, first_language smallint>,
        clinical struct<date_enrolled date, end_time timestamp_ntz, primary_diagnosis array<smallint>,
            other_dementia string, other_neuropathy string, other_ataxia string, other_primary_diagnosis string,
            year_primary_diagnosis date>
    """
    for name in QUESTIONNAIRES:
        read_schema += f", {name} struct<end_time timestamp_ntz, answers array<smallint>, total double>"
    sessions = spark.read.schema(LOG_SESSION).parquet(
        *table_paths(spark, "log_session", data_dir)
    )
    subjects = spark.read.schema(SUBJECTS).parquet(
        *table_paths(spark, "subjects", data_dir)
    )
    forms = spark.read.schema(read_schema).parquet(
        *table_paths(spark, "study_forms", data_dir)
    )
    dictionary = spark.read.schema(DATA_DICTIONARY).parquet(
        *table_paths(spark, "data_dictionary", data_dir)
    )
    coded = {
        "gender": "gender_current",
        "primary_language": "primary_language",
        "first_language": "first_language",
    }
    labels = build_code_label_maps(dictionary, ["primary_diagnosis", *coded.values()])

    diagnoses = diagnosis_names(
        F.col("clinical.primary_diagnosis"), labels["primary_diagnosis"]
    )
    forms = forms.select(
        "*", *(f"clinical.{field}" for field in OTHER_DIAGNOSES.values())
    )
    forms = forms.withColumn("diagnosis", F.get(diagnoses, 0))

    # Use the patient's demographic form if there is exactly one; otherwise use the one from enrollment.
    event = F.col("redcap_event_name")
    has_demographic = F.col("demographic").isNotNull()
    has_clinical = F.col("clinical").isNotNull()
    is_enrollment = event.startswith("enrollment_") | event.startswith("v1_")
    codes = F.struct(*(f"demographic.{field}" for field in coded.values()))
    patients = (
        forms.groupBy("subject_id")
        .agg(
            F.bool_or(~F.col("baseline.test_subject_boolean")).alias("is_real"),
            F.bool_or(has_demographic).alias("has_demographic"),
            F.bool_or(has_clinical).alias("has_clinical"),
            F.when(
                F.count_if(has_demographic) == 1,
                F.min_by(codes, F.when(has_demographic, event)),
            )
            .otherwise(F.min_by(codes, F.when(has_demographic & is_enrollment, event)))
            .alias("codes"),
            F.max_by(
                "diagnosis",
                F.when(has_clinical, F.struct("clinical.date_enrolled", event)),
            ).alias("latest"),
        )
        .where(F.col("is_real") & (F.col("has_clinical") | ~F.col("has_demographic")))
        .join(
            subjects.select("subject_id", "date_of_birth_subject"), "subject_id", "left"
        )
    )
    # Materialize patients so the optimizer knows their size; they filter every input to the nearest-record join.
    patients_path = f"{create_scratch_dir(spark)}/patients"
    patients.write.parquet(patients_path)
    patients = spark.read.schema(patients.schema).parquet(patients_path)

    def gap_days(record: Column) -> Column:
        return F.extract(
            F.lit("DAY"), F.abs(record["taken_at"] - F.col("day").cast("timestamp_ntz"))
        )

    birth_date = F.col("date_of_birth_subject")
    clinical_time = F.col("clinical.end_time").alias("taken_at")
    form_records = [
        F.struct(
            event, clinical_time, "clinical.year_primary_diagnosis", "diagnosis"
        ).alias("clinical")
    ]
    columns = {
        "age_at_session": rounded_age(birth_date, F.col("day")),
        **{name: labels[field][F.col("codes")[field]] for name, field in coded.items()},
        "age_at_diagnosis": rounded_age(
            birth_date, F.col("clinical.year_primary_diagnosis")
        ),
        "diagnosis": F.col("clinical.diagnosis"),
        "latest_diagnosis": F.col("latest"),
    }
    ddl_parts, sources = [PATIENT_SCHEMA], []
    for name in assessments:
        if name == "scales":
            # Match ratings on visit date. Fall back to end time only if none of a subject's ratings has a visit date.
            totals = ["bars_total", "sara_total", "updrs_total"]
            ratings = spark.read.schema(RATING_SCALES).parquet(
                *table_paths(spark, "rating_scales", data_dir)
            )
            dated = F.struct(event, F.col("visit_date").alias("taken_at"), *totals)
            undated = F.struct(
                event,
                F.when(F.isnull("visit_date"), F.col("end_time")).alias("taken_at"),
                *totals,
            )
            sources.append(
                ratings.select(
                    "subject_id",
                    dated.alias("by_visit_date"),
                    undated.alias("by_end_time"),
                )
            )
            rating = F.coalesce("by_visit_date", "by_end_time")
            columns |= {
                "scales_gap_days": gap_days(rating),
                **{total: rating[total] for total in totals},
            }
            ddl_parts.append(
                "scales_gap_days int, bars_total double, sara_total double, updrs_total double"
            )
        elif name in QUESTIONNAIRES:
            form = F.col(name)
            taken_at = form["end_time"].alias("taken_at")
            form_records.append(
                F.struct(event, taken_at, f"{name}.total", f"{name}.answers").alias(
                    name
                )
            )
            columns[f"{name}_gap_days"] = gap_days(form)
            columns |= {
                f"{name}_total": form["total"],
                f"{name}_answers": form["answers"],
            }
            ddl_parts.append(
                f"{name}_gap_days int, {name}_total double, {name}_answers array<smallint>"
            )
        else:
            survey, report, record_col = (
                surveys[name],
                name.split("_", 1)[-1],
                f"survey_{len(sources)}",
            )
            end_col = f"end_time_{report}"
            gap_col = f"{report.split('_')[0]}_gap_days"
            metadata_cols = [
                f"{report}_complete",
                f"start_time_{report}",
                end_col,
                f"comments_{report}",
            ]
            answers = survey.drop(
                *FORM_KEY,
                *metadata_cols,
                "redcap_repeat_instance",
                "redcap_repeat_instrument",
            )
            gap_col = f"{report}_gap_days" if gap_col in columns else gap_col
            if duplicate_cols := sorted(columns.keys() & {gap_col, *answers.columns}):
                raise ValueError(
                    f"the columns {duplicate_cols} of {name} are in the wide table already"
                )
            taken_at = (
                F.col(quoted(end_col)) if end_col in survey.columns else F.lit(None)
            ).try_cast("timestamp_ntz")
            record = F.struct(
                event, taken_at.alias("taken_at"), *map(quoted, answers.columns)
            )
            sources.append(survey.select("subject_id", record.alias(record_col)))
            columns[gap_col] = gap_days(F.col(record_col))
            columns |= {answer: F.col(record_col)[answer] for answer in answers.columns}
            ddl_parts += [
                f"{quoted(gap_col)} int",
                *(f"{quoted(answer)} {dtype}" for answer, dtype in answers.dtypes),
            ]

    session_dates = (
        sessions.select("subject_id", F.col("session_date").alias("day"))
        .dropna()
        .distinct()
    )
    inputs = [session_dates, forms.select("subject_id", *form_records), *sources]
    # Key uniqueness is asserted during the write, so a duplicate fails the job and leaves the previous version intact.
    wide = (
        join_nearest_records(
            *(df.join(patients, "subject_id", "left_semi") for df in inputs)
        )
        .join(patients, "subject_id")
        .withColumn(
            "key_is_unique",
            F.count("*").over(Window.partitionBy("subject_id", "day")) == 1,
        )
        .where(
            F.assert_true(
                "key_is_unique", f"{target} would hold a patient and session date twice"
            ).isNull()
        )
        .select(
            F.col("subject_id").alias("patient_id"),
            F.col("day").alias("session_date"),
            *(
                F.when(F.col("has_demographic"), value).alias(name)
                for name, value in columns.items()
            ),
        )
        .to(StructType.fromDDL(", ".join(ddl_parts)))
    )

    path = next_version_path(spark, target, output_dir)
    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(
            inheritable_thread_target(spark)(wide.write.parquet), path
        )
        missing_forms = missing_forms_report(spark, data_dir, assessments, surveys)
        missing_forms.write.parquet(
            next_version_path(spark, f"{target}_missing_forms", output_dir)
        )
    write_future.result()
    return spark.read.schema(wide.schema).parquet(path)


def missing_forms_report(
    spark: SparkSession,
    data_dir: str,
    assessments: Sequence[str] = ASSESSMENTS,
    surveys: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """For each patient with sessions, list the wide table's source forms for which the patient has no rows.

    If the demographic or clinical form is missing, only the first missing of the two is reported, since the wide
    table omits that patient's assessments anyway.
    """
    # Reading one small field per form is enough to check whether the form exists.
    form_names = ["demographic", "clinical", *QUESTIONNAIRES]
    read_schema = "subject_id string, baseline struct<test_subject_boolean boolean>, "
    read_schema += ", ".join(f"{form} struct<complete int>" for form in form_names)
    sessions = spark.read.schema(LOG_SESSION).parquet(
        *table_paths(spark, "log_session", data_dir)
    )
    forms = spark.read.schema(read_schema).parquet(
        *table_paths(spark, "study_forms", data_dir)
    )

    is_non_test = (~F.col("baseline.test_subject_boolean")).alias("is_real")
    presence = forms.select(
        "subject_id",
        is_non_test,
        *(F.col(form).isNotNull().alias(form) for form in form_names),
    )
    required_forms = [
        "rating_scales" if name == "scales" else name for name in assessments
    ]
    for table in sorted(set(required_forms) - set(form_names)):
        df = (surveys or {}).get(table)
        if df is None:
            df = spark.read.schema("subject_id string").parquet(
                *table_paths(spark, table, data_dir)
            )
        presence = presence.unionByName(
            df.select("subject_id", F.lit(True).alias(table)), allowMissingColumns=True
        )
    patients = (
        presence.unionByName(
            sessions.select("subject_id", "log_session_id"), allowMissingColumns=True
        )
        .groupBy(F.col("subject_id").alias("patient_id"))
        .agg(
            F.bool_or("is_real").alias("is_real"),
            F.count("log_session_id").alias("sessions"),
            *(F.count_if(form).alias(form) for form in presence.columns[2:]),
        )
        .where(F.col("is_real") & (F.col("sessions") > 0))
    )
    missing_forms = (
        F.when(F.col("demographic") == 0, F.lit(["demographic"]))
        .when(F.col("clinical") == 0, F.lit(["clinical"]))
        .otherwise(
            F.array_compact(
                F.array(*(F.when(F.col(form) == 0, form) for form in required_forms))
            )
        )
    )
    return patients.select(
        "patient_id", F.explode(missing_forms).alias("form"), "sessions"
    )


def get_subject_diseases(
    forms: DataFrame, categories: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Return each non-test subject's distinct diseases and categories from the latest clinical form by enrollment."""
    labels = build_code_label_maps(dictionary, ["primary_diagnosis"])[
        "primary_diagnosis"
    ]
    diagnosis = F.struct(
        "clinical.primary_diagnosis",
        *(f"clinical.{field}" for field in OTHER_DIAGNOSES.values()),
    )
    non_test_ids = (
        forms.where(~F.col("baseline.test_subject_boolean"))
        .select("subject_id")
        .distinct()
    )
    return (
        forms.where(F.col("clinical").isNotNull())
        .groupBy("subject_id")
        .agg(
            F.max_by(
                diagnosis, F.struct("clinical.date_enrolled", "redcap_event_name")
            ).alias("latest")
        )
        .join(non_test_ids, "subject_id")
        .select("subject_id", "latest.*")
        .withColumn(
            "disease",
            F.explode(
                F.array_distinct(diagnosis_names(F.col("primary_diagnosis"), labels))
            ),
        )
        .join(categories, "disease")
        .select("subject_id", *categories.columns)
    )


def cohort_condition(cohort: dict) -> Column:
    """Build a predicate that matches the `disease_categories` rows in a configured cohort.

    A cohort specifies either `short_names`, which takes precedence, or `subgroups` and `phenotypes`. `subgroup_rule`
    and `phenotype_rule` set whether all ('and', the default) or any ('or') of those tags must match. A cohort with
    no criteria matches no rows.
    """
    conditions = []
    for column, rule_name in (
        ("subgroups", "subgroup_rule"),
        ("phenotypes", "phenotype_rule"),
    ):
        rule = cohort.get(rule_name, "and")
        if rule not in ("and", "or"):
            raise ValueError(
                f"{rule_name} of cohort {cohort['name']} must be 'and' or 'or', not {rule!r}"
            )
        if cohort.get(column):
            tag_conditions = [F.array_contains(column, tag) for tag in cohort[column]]
            conditions.append(reduce(and_ if rule == "and" else or_, tag_conditions))
    if cohort.get("short_names"):
        return F.col("short_name").isin(cohort["short_names"])
    return reduce(and_, conditions) if conditions else F.lit(False)


def cohort_pair(
    spark: SparkSession, data_dir: str, config_path: str | Path = COHORTS_CONFIG_PATH
) -> DataFrame:
    """Return the members of each cohort in a JSON config file, along with their qualifying diseases."""
    cohorts = json.loads(Path(config_path).read_text(encoding="utf-8"))
    cohort_names = F.array(
        *(F.when(cohort_condition(cohort), cohort["name"]) for cohort in cohorts)
    )

    forms = spark.read.schema(STUDY_FORMS).parquet(
        *table_paths(spark, "study_forms", data_dir)
    )
    categories = spark.read.schema(DISEASE_CATEGORIES).parquet(
        *table_paths(spark, "disease_categories", data_dir)
    )
    dictionary = spark.read.schema(DATA_DICTIONARY).parquet(
        *table_paths(spark, "data_dictionary", data_dir)
    )
    diseases = categories.select(
        F.explode(F.array_compact(cohort_names)).alias("cohort"),
        "disease",
        "short_name",
    )
    return get_subject_diseases(forms, diseases, dictionary).select(
        "cohort", "subject_id", "disease", "short_name"
    )


def cohort_by_short_name(
    spark: SparkSession,
    data_dir: str,
    short_names: Sequence[str] = ("ATX2", "CTL1"),
    application: str = "recorder",
) -> DataFrame:
    """Return the clinic sessions of subjects who have a disease listed in `short_names`."""
    sessions = spark.read.schema(LOG_SESSION).parquet(
        *table_paths(spark, "log_session", data_dir)
    )
    forms = spark.read.schema(STUDY_FORMS).parquet(
        *table_paths(spark, "study_forms", data_dir)
    )
    categories = spark.read.schema(DISEASE_CATEGORIES).parquet(
        *table_paths(spark, "disease_categories", data_dir)
    )
    dictionary = spark.read.schema(DATA_DICTIONARY).parquet(
        *table_paths(spark, "data_dictionary", data_dir)
    )

    members = (
        get_subject_diseases(
            forms, categories.where(F.col("short_name").isin(*short_names)), dictionary
        )
        .groupBy("subject_id")
        .agg(F.sort_array(F.collect_set("short_name")).alias("short_names"))
    )
    return (
        sessions.where(F.col("application_id") == application)
        .join(members.hint("rebalance"), "subject_id")
        .select("log_session_id", "subject_id", "session_date", "short_names")
    )


def cohort_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ataxia progression by disease subgroup as the mean per-subject SARA slope, in points per year."""
    ratings = spark.read.schema(RATING_SCALES).parquet(
        *table_paths(spark, "rating_scales", data_dir)
    )
    forms = spark.read.schema(STUDY_FORMS).parquet(
        *table_paths(spark, "study_forms", data_dir)
    )
    categories = spark.read.schema(DISEASE_CATEGORIES).parquet(
        *table_paths(spark, "disease_categories", data_dir)
    )
    dictionary = spark.read.schema(DATA_DICTIONARY).parquet(
        *table_paths(spark, "data_dictionary", data_dir)
    )

    slopes = (
        ratings.where(F.array_contains("assessments_performed", SARA.code))
        .where(F.col("visit_date").isNotNull() & F.col("sara_total").isNotNull())
        .groupBy("subject_id")
        .agg(
            (F.regr_slope("sara_total", F.unix_date("visit_date")) * 365.25).alias(
                "slope"
            ),
            F.count("*").alias("ratings"),
            (F.min("visit_date") < F.max("visit_date")).alias("has_two_dates"),
        )
        .where(F.col("has_two_dates"))
    )
    memberships = (
        get_subject_diseases(forms, categories, dictionary)
        .select("subject_id", F.explode(F.array_compact("subgroups")).alias("subgroup"))
        .distinct()
    )
    return (
        memberships.join(slopes, "subject_id")
        .groupBy("subgroup")
        .agg(
            F.count("*").alias("subject_count"),
            F.sum("ratings").alias("rating_count"),
            F.avg("slope").alias("mean_slope"),
        )
    )


def cohort_recordings(
    spark: SparkSession, data_dir: str, subgroup: str = "ataxia"
) -> DataFrame:
    """Return sensor files for a subgroup's completed tasks, with archive location and nearest recent SARA total."""
    ensure_checkpoint_dir(spark)
    tasks = spark.read.schema(LOG_TASK).parquet(
        *table_paths(spark, "log_task", data_dir)
    )
    sensor_files = spark.read.schema(LOG_SENSOR_FILE).parquet(
        *table_paths(spark, "log_sensor_file", data_dir)
    )
    file_log = spark.read.schema(LOG_FILE).parquet(
        *table_paths(spark, "log_file", data_dir)
    )
    ratings = spark.read.schema(RATING_SCALES).parquet(
        *table_paths(spark, "rating_scales", data_dir)
    )
    forms = spark.read.schema(STUDY_FORMS).parquet(
        *table_paths(spark, "study_forms", data_dir)
    )
    categories = spark.read.schema(DISEASE_CATEGORIES).parquet(
        *table_paths(spark, "disease_categories", data_dir)
    )
    dictionary = spark.read.schema(DATA_DICTIONARY).parquet(
        *table_paths(spark, "data_dictionary", data_dir)
    )

    members = get_subject_diseases(
        forms, categories.where(F.array_contains("subgroups", subgroup)), dictionary
    )
    completed_tasks = (
        tasks.select(
            "log_task_id",
            "subject_id",
            "task_id",
            F.get("date_times", 0).cast("date").alias("day"),
        )
        .where(F.col("task_id").isNotNull() & F.col("day").isNotNull())
        .join(members.select("subject_id").hint("rebalance"), "subject_id", "left_semi")
        .checkpoint()
    )
    rating = F.struct(
        "redcap_event_name", F.col("visit_date").alias("taken_at"), "sara_total"
    )
    sara_ratings = ratings.where(F.col("sara_total").isNotNull()).select(
        "subject_id", rating.alias("rating")
    )
    recent_ratings = (
        join_nearest_records(
            completed_tasks.select("subject_id", "day").distinct(), sara_ratings
        )
        .where(F.abs(F.datediff("day", "rating.taken_at")) <= RECENT_DAYS)
        .select("subject_id", "day", "rating.sara_total")
    )
    archived_files = (
        file_log.where(
            F.col("src_dirname").isNotNull()
            & F.col("is_finished")
            & ~F.col("is_deleted")
        )
        .groupBy(F.col("fname").alias("file_path"))
        .agg(F.max_by("dest_dirname", "operation_id").alias("archive_dirname"))
    )
    # Without the rebalance, `distinct` would reuse the join's partitioning and a skewed task key could not be split.
    files = (
        completed_tasks.join(recent_ratings, ["subject_id", "day"], "left")
        .join(sensor_files.select("log_task_id", "sensor_file_path"), "log_task_id")
        .hint("rebalance")
        .select(
            *completed_tasks.columns,
            "sara_total",
            F.explode("sensor_file_path").alias("file_path"),
        )
        .where(F.col("file_path").isNotNull())
        .distinct()
    )
    task_date = F.col("day").alias("task_date")
    return files.join(archived_files.hint("rebalance"), "file_path", "left").select(
        "log_task_id",
        "file_path",
        "subject_id",
        "task_id",
        task_date,
        "archive_dirname",
        "sara_total",
    )


def approx_score_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reference percentiles of each questionnaire's total by ten-year age band, using mergeable sketches."""
    forms = spark.read.schema(STUDY_FORMS).parquet(
        *table_paths(spark, "study_forms", data_dir)
    )
    subjects = spark.read.schema(SUBJECTS).parquet(
        *table_paths(spark, "subjects", data_dir)
    )

    non_test_ids = (
        forms.where(~F.col("baseline.test_subject_boolean"))
        .select("subject_id")
        .distinct()
    )
    birth_years = subjects.join(non_test_ids, "subject_id").select(
        "subject_id", F.year("date_of_birth_subject").alias("born")
    )
    responses = [
        F.struct(
            F.lit(name).alias("form"),
            f"{name}.complete",
            f"{name}.end_time",
            f"{name}.total",
        )
        for name in QUESTIONNAIRES
    ]
    age = F.year(F.col("end_time").cast("date")) - F.col("born")
    percentiles = F.percentile_approx("total", [0.1, 0.5, 0.9], accuracy=1_000)
    return (
        forms.select("subject_id", F.inline(F.array(*responses)))
        .where(
            (F.col("complete") == COMPLETE)
            & F.col("total").isNotNull()
            & F.col("end_time").isNotNull()
        )
        .join(birth_years.hint("rebalance"), "subject_id")
        .groupBy("form", (age - F.pmod(age, 10)).alias("age_band"))
        .agg(
            F.count("*").alias("responses"),
            percentiles[0].alias("p10"),
            percentiles[1].alias("p50"),
            percentiles[2].alias("p90"),
        )
    )


def scale_total_audit(
    spark: SparkSession, data_dir: str, tolerance: float = 0.001
) -> DataFrame:
    """Return performed scales whose entered total is null or differs from the total computed from valid item scores."""
    ratings = spark.read.schema(RATING_SCALES).parquet(
        *table_paths(spark, "rating_scales", data_dir)
    )

    audits = []
    for scale in (BARS, SARA, UPDRS):
        scores_col = f"{scale.name}_scores"
        valid_scores = F.filter(
            F.array(*scale.items), lambda item: item <= MAX_VALID_SCORE
        )
        ratings = ratings.withColumn(
            scores_col,
            F.when(F.array_contains("assessments_performed", scale.code), valid_scores),
        )
        score_sum = F.aggregate(
            scores_col, F.lit(0), lambda total, score: total + score
        )
        audits.append(
            F.struct(
                F.lit(scale.name).alias("scale"),
                F.col(f"{scale.name}_total").alias("entered_total"),
                (score_sum / scale.divisor).alias("computed_total"),
                F.size(scores_col).alias("rated_items"),
            )
        )
    entered = F.col("entered_total")
    computed = F.col("computed_total")
    is_mismatch = entered.isNull() | (F.abs(entered - computed) > tolerance)
    return ratings.select(*FORM_KEY, F.inline(F.array(*audits))).where(
        computed.isNotNull() & is_mismatch
    )


def rater_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-item agreement between pairs of ratings of the same non-test subject on the same day.

    Pairs are counted without a self-join. Each visit's ratings are aggregated into a small score histogram per item,
    and cumulative sums over it give the number of pairs and the sum of their absolute differences.
    """
    ratings = spark.read.schema(RATING_SCALES).parquet(
        *table_paths(spark, "rating_scales", data_dir)
    )
    forms = spark.read.schema(STUDY_FORMS).parquet(
        *table_paths(spark, "study_forms", data_dir)
    )
    visit_key = ["subject_id", "visit_date"]

    non_test_ids = (
        forms.where(~F.col("baseline.test_subject_boolean"))
        .select("subject_id")
        .distinct()
    )
    multi_rated_visits = (
        ratings.groupBy(*visit_key)
        .count()
        .where(F.col("count") > 1)
        .join(non_test_ids, "subject_id", "left_semi")
    )
    score, frequency = F.col("score"), F.col("times")
    histograms = (
        ratings.join(multi_rated_visits.hint("rebalance"), visit_key, "left_semi")
        .select(*visit_key, F.posexplode(F.array(*ALL_ITEMS)).alias("place", "score"))
        .where(score <= MAX_VALID_SCORE)
        .groupBy(*visit_key, "place", "score")
        .agg(F.count("*").alias("times"))
    )

    score_window = Window.partitionBy(*visit_key, "place").orderBy(score)
    running_count = F.sum(frequency).over(score_window)
    running_sum = F.sum(frequency * score).over(score_window)
    item = F.lit(ALL_ITEMS)[F.col("place")]
    divisor = F.when(item.isin(BARS.items), BARS.divisor).otherwise(1)
    return (
        histograms.select(
            "place",
            F.shiftright(frequency * (frequency - 1), 1).alias("equal_pairs"),
            (frequency * (running_count - frequency)).alias("unequal_pairs"),
            (frequency.cast("double") * (score * running_count - running_sum)).alias(
                "difference"
            ),
        )
        .groupBy("place")
        .agg(
            F.sum(F.col("equal_pairs") + F.col("unequal_pairs")).alias("pairs"),
            F.sum("equal_pairs").alias("equal_pairs"),
            F.sum("difference").alias("difference"),
        )
        .where(F.col("pairs") > 0)
        .withColumn(
            "mean_abs_difference", F.col("difference") / F.col("pairs") / divisor
        )
        .select(item.alias("item"), "pairs", "equal_pairs", "mean_abs_difference")
    )
