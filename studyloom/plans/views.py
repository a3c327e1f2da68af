"""Analytic views that decode stored forms and ratings and match them to their visits.

Each view reads tables from a study folder and returns a DataFrame. `views_rebuild` registers them as temp views.

Per-subject aggregates are rebalanced before being joined back to the detail rows. AQE only splits a skewed partition
when both join inputs come directly from a shuffle, which is not otherwise the case for an aggregated input.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyloom.functions.answers import parse_answer
from studyloom.operators.skew_safe import combine_per_key, join_nearest_records
from studyloom.plans.dictionary import build_code_label_maps
from studyloom.sources.folders import (
    Folders,
    next_version_path,
    create_scratch_dir,
    table_paths,
)
from studyloom.sources.schemas import (
    BARS,
    COMPLETE,
    DATA_DICTIONARY,
    FORM_KEY,
    MAX_VALID_SCORE,
    LOG_SESSION,
    MICARS,
    QUESTIONNAIRES,
    RATING_SCALES,
    SARA,
    SCALES,
    STUDY_FORMS,
    SUBJECTS,
    UHDRS,
    UPDRS,
    Scale,
)

VISIT_EVENT = r"v([0-9]+)_arm_([0-9]+)"

# Maximum number of days between an assessment and a visit for the assessment to count as recent.
RECENT_DAYS = 60

# Diagnosis code for healthy controls, and a mapping from each "other" diagnosis code to its free-text field.
CONTROL_CODE = 0
OTHER_DIAGNOSES = {
    5: "other_dementia",
    13: "other_neuropathy",
    23: "other_ataxia",
    24: "other_primary_diagnosis",
}

# Per-field codes for "other" (single-choice fields) and "prefer not to say".
OTHER_CODES = {
    "rater": 4,
    "neurologist": 99,
    "primary_language": 11,
    "first_language": 11,
    "recruitment_mechanism": 9,
}
DECLINED_CODES = {"gender_current": 7, "race": 7, "ancestry": 12, "ethnicity": 3}


def diagnosis_names(codes: Column, labels: Column) -> Column:
    """Map an array of diagnosis codes to names, preserving order. "Other" codes use the row's free-text fields."""

    def decode_diagnosis(code: Column) -> Column:
        name = labels[code]
        for other_code, free_text_field in OTHER_DIAGNOSES.items():
            name = F.when(code == other_code, F.col(free_text_field)).otherwise(name)
        return name

    return F.coalesce(F.transform(codes, decode_diagnosis), F.array())


def _form_header_columns(
    event_name: Column | str = "redcap_event_name",
) -> list[Column | str]:
    """Return the leading columns of every form view: form key, visit number, study arm and completion flag."""
    visit, arm = (
        F.nullif(F.regexp_extract(event_name, VISIT_EVENT, group), F.lit(""))
        for group in (1, 2)
    )
    return [
        *FORM_KEY,
        visit.try_cast("int").alias("sequence_num"),
        arm.try_cast("int").alias("study_arm"),
        F.col("complete").eqNullSafe(COMPLETE).alias("complete"),
    ]


def _item_scores(scale: Scale) -> list[Column]:
    """Return a scale's item scores in points (null if unrated), plus the dyskinesia and levodopa columns for UPDRS."""
    columns = []
    for item, name in zip(scale.items, scale.clean_items):
        raw_score = F.col(item)
        points = raw_score if scale.divisor == 1 else raw_score / scale.divisor
        columns.append(F.when(raw_score <= MAX_VALID_SCORE, points).alias(name))
    if scale == UPDRS:
        columns.append(F.col("updrs_dyskinesia_boolean").alias("updrs_dyskinesia"))
        columns += [F.col("updrs_dyskinesia_interfere"), F.col("levodopa_minutes")]
    return columns


def visit_dates_clean(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return scheduled visits with their visit number, study arm and completion flag."""
    forms = spark.read.schema(STUDY_FORMS).parquet(
        *table_paths(spark, "study_forms", data_dir)
    )
    visits = forms.where(F.col("visit").isNotNull()).select(*FORM_KEY, "visit.*")
    return visits.select(*_form_header_columns(), "visit_date", "visit_time")


def visit_span_all_subjects(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the visit count and days between first and last visit per subject, including test subjects."""
    forms = spark.read.schema(STUDY_FORMS).parquet(
        *table_paths(spark, "study_forms", data_dir)
    )
    return (
        forms.where(F.col("visit").isNotNull())
        .groupBy("subject_id")
        .agg(
            F.count("*").alias("num_visits"),
            F.min("visit.visit_date").alias("first_visit"),
            F.max("visit.visit_date").alias("last_visit"),
        )
        .withColumn("total_days", F.datediff("last_visit", "first_visit"))
    )


def rating_scales_clean(
    spark: SparkSession, data_dir: Folders, only: Scale | None = None
) -> DataFrame:
    """Return clinician ratings with the rater name and each scale's performed flag, cleaned item scores and total.

    If `only` is set, filter to ratings where that scale was performed and include only its item scores.
    """
    ratings = spark.read.schema(RATING_SCALES).parquet(
        *table_paths(spark, "rating_scales", data_dir)
    )
    dictionary = spark.read.schema(DATA_DICTIONARY).parquet(
        *table_paths(spark, "data_dictionary", data_dir)
    )
    rater_map = build_code_label_maps(dictionary, ["rater"])["rater"]

    if only:
        ratings = ratings.where(F.array_contains("assessments_performed", only.code))
        scores = _item_scores(only)
    else:
        scores = []
        for scale in SCALES:
            scores.append(
                F.array_contains("assessments_performed", scale.code).alias(
                    f"{scale.name}_performed"
                )
            )
            scores += _item_scores(scale)
            if scale.has_total:
                scores.append(f"{scale.name}_total")

    rater = F.col("rater")
    return ratings.select(
        *_form_header_columns(),
        "visit_date",
        "end_time",
        (F.col("in_person") == 1).alias("in_person"),
        F.when(rater == OTHER_CODES["rater"], F.col("other_rater"))
        .otherwise(rater_map[rater])
        .alias("rater_name"),
        "rater_comments",
        *scores,
    )


def scale_bars(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return item scores, in points, for visits where the Brief Ataxia Rating Scale (BARS) was performed."""
    return rating_scales_clean(spark, data_dir, only=BARS)


def scale_sara(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return item scores for visits where the SARA ataxia scale was performed."""
    return rating_scales_clean(spark, data_dir, only=SARA)


def scale_micars(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return item scores for visits where the MICARS ataxia scale was performed."""
    return rating_scales_clean(spark, data_dir, only=MICARS)


def scale_updrs(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return item scores and medication findings for visits where the UPDRS motor scale was performed."""
    return rating_scales_clean(spark, data_dir, only=UPDRS)


def scale_uhdrs(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return item scores for visits where the UHDRS motor scale was performed."""
    return rating_scales_clean(spark, data_dir, only=UHDRS)


def clinical_clean(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return clinical forms with decoded diagnoses, joined to the diagnosis codes from the subject's latest form.

    A form with a null date counts as the latest. "Other" codes from the latest form are decoded using the current
    row's free-text fields.
    """
    forms = spark.read.schema(STUDY_FORMS).parquet(
        *table_paths(spark, "study_forms", data_dir)
    )
    dictionary = spark.read.schema(DATA_DICTIONARY).parquet(
        *table_paths(spark, "data_dictionary", data_dir)
    )
    labels = build_code_label_maps(dictionary, ["primary_diagnosis", "neurologist"])

    clinical = forms.where(F.col("clinical").isNotNull()).select(
        *FORM_KEY, "clinical.*"
    )
    nulls_last_key = F.struct(
        F.col("date_enrolled").isNull(), "date_enrolled", "redcap_event_name"
    )
    latest_diagnoses = clinical.groupBy("subject_id").agg(
        F.max_by("primary_diagnosis", nulls_last_key).alias("latest_diagnosis_ids")
    )

    neurologist_code = F.col("neurologist")
    neurologist = F.when(
        neurologist_code == OTHER_CODES["neurologist"], F.col("other_neurologist")
    )
    return clinical.join(latest_diagnoses.hint("rebalance"), "subject_id").select(
        *_form_header_columns(),
        "date_enrolled",
        "end_time",
        neurologist.otherwise(labels["neurologist"][neurologist_code]).alias(
            "neurologist"
        ),
        F.col("primary_diagnosis").alias("diagnosis_ids"),
        diagnosis_names(F.col("primary_diagnosis"), labels["primary_diagnosis"]).alias(
            "diagnoses"
        ),
        "latest_diagnosis_ids",
        diagnosis_names(
            F.col("latest_diagnosis_ids"), labels["primary_diagnosis"]
        ).alias("latest_diagnoses"),
        "year_primary_diagnosis",
        "age_symptom_onset",
        "secondary_diagnosis",
        "diagnosis_notes",
        F.array_contains("drug_trial_past_or_present", 1).alias("drug_trial_present"),
        F.array_contains("drug_trial_past_or_present", 2).alias("drug_trial_past"),
    )


def demographic_clean(
    spark: SparkSession, data_dir: Folders, keep_anonymous: bool = True
) -> DataFrame:
    """Return one decoded row per combination of a subject's baseline, demographic and consent forms.

    Declined answers become null and "other" answers are replaced with their free text. If a subject has no
    demographic or no consent form, each baseline yields a row with a null subject ID, unless `keep_anonymous` is False.
    """
    forms = spark.read.schema(STUDY_FORMS).parquet(
        *table_paths(spark, "study_forms", data_dir)
    )
    subjects = spark.read.schema(SUBJECTS).parquet(
        *table_paths(spark, "subjects", data_dir)
    )
    dictionary = spark.read.schema(DATA_DICTIONARY).parquet(
        *table_paths(spark, "data_dictionary", data_dir)
    )
    coded_fields = [
        "gender_current",
        "gender_at_birth",
        "handedness",
        "race",
        "ancestry",
        "ethnicity",
        "health_history",
        "smartphone_ease_of_usage",
        "primary_language",
        "first_language",
        "education",
        "employment",
        "marital_status",
        "recruitment_mechanism",
    ]
    labels = build_code_label_maps(dictionary, coded_fields)

    birth_info = subjects.select(
        "subject_id",
        F.col("date_of_birth_subject").alias("date_of_birth"),
        parse_answer(F.col("gender_at_birth"), "integer").alias("gender_at_birth"),
    )
    # Keep the event name on each input so that rows for a skewed subject are distinct and can be spread across tasks.
    demographics = forms.where(F.col("demographic").isNotNull()).select(
        *FORM_KEY, "demographic.*"
    )
    consents = forms.where(F.col("consent").isNotNull()).select(
        "subject_id",
        F.col("redcap_event_name").alias("consent_event"),
        F.col("consent.subject_age_first_contact").alias("age_first_contact"),
    )
    baselines = forms.where(F.col("baseline").isNotNull()).select(
        "subject_id", F.col("redcap_event_name").alias("baseline_event"), "baseline.*"
    )

    joined = combine_per_key(
        [demographics, consents.join(birth_info, "subject_id", "left"), baselines],
        "subject_id",
    )
    if keep_anonymous:
        matched_ids = (
            demographics.select("subject_id")
            .distinct()
            .intersect(consents.select("subject_id").distinct())
        )
        anonymous = baselines.join(
            matched_ids.hint("rebalance"), "subject_id", "left_anti"
        ).drop("subject_id")
        joined = joined.unionByName(anonymous, allowMissingColumns=True)

    def decode_field(field: str) -> Column:
        def lookup_label(code: Column) -> Column:
            if field in DECLINED_CODES:
                return F.when(code != DECLINED_CODES[field], labels[field][code])
            if field in OTHER_CODES:
                return F.when(
                    code == OTHER_CODES[field], F.col(f"{field}_other")
                ).otherwise(labels[field][code])
            return labels[field][code]

        if field in ("race", "ancestry", "health_history"):
            return F.coalesce(F.transform(field, lookup_label), F.array())
        return lookup_label(F.col(field))

    return joined.select(
        *_form_header_columns(
            F.replace("redcap_event_name", F.lit("enrollment"), F.lit("v1"))
        ),
        "test_subject_boolean",
        "end_time",
        "age_first_contact",
        "date_of_birth",
        *(decode_field(field).alias(field) for field in coded_fields),
    ).withColumnRenamed("gender_current", "gender")


def demographic_lookups(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return one row per demographic form, enriched from the subject's first baseline and current consent.

    A subject with no baseline is treated as a test subject. If a subject has only one consent form, it is used
    regardless of its `current_instance` flag.
    """
    read_schema = """
        subject_id string, redcap_event_name string, demographic struct<complete int>,
        baseline struct<test_subject_boolean boolean, adult_remote_id string>,
        consent struct<subject_age_first_contact double, current_instance smallint>
    """
    forms = spark.read.schema(read_schema).parquet(
        *table_paths(spark, "study_forms", data_dir)
    )
    subjects = spark.read.schema(SUBJECTS).parquet(
        *table_paths(spark, "subjects", data_dir)
    )

    baseline_fields = F.struct(
        "baseline.test_subject_boolean", "baseline.adult_remote_id"
    )
    baselines = (
        forms.where(F.col("baseline").isNotNull())
        .groupBy("subject_id")
        .agg(F.min_by(baseline_fields, "redcap_event_name").alias("baseline"))
    )
    age = F.col("consent.subject_age_first_contact")
    current_consent_age = F.min_by(
        age, F.when(F.col("consent.current_instance") == 1, F.col("redcap_event_name"))
    )
    consents = (
        forms.where(F.col("consent").isNotNull())
        .groupBy("subject_id")
        .agg(
            F.when(F.count("*") == 1, F.min(age))
            .otherwise(current_consent_age)
            .alias("age_first_contact")
        )
    )
    birth_dates = subjects.select(
        "subject_id", F.col("date_of_birth_subject").alias("date_of_birth")
    )
    subject_lookup = baselines.join(consents, "subject_id", "full").join(
        birth_dates, "subject_id", "full"
    )

    baseline = F.col("baseline")
    return (
        forms.where(F.col("demographic").isNotNull())
        .select(*FORM_KEY)
        .join(subject_lookup.hint("rebalance"), "subject_id", "left")
        .select(
            *FORM_KEY,
            F.when(baseline.isNull(), True)
            .otherwise(baseline["test_subject_boolean"])
            .alias("test_subject_boolean"),
            F.when(baseline.isNull(), "")
            .otherwise(baseline["adult_remote_id"])
            .alias("adult_remote_id"),
            "age_first_contact",
            "date_of_birth",
        )
    )


def longitudinal_summary(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return one row per non-test subject with visits: visit count, date span, and latest diagnosis and demographics.

    All forms for an event are stored in the same row, so a single aggregation over the table is enough.
    """
    # Prune nested fields with an explicit schema; a null check on a form would otherwise read the entire struct.
    read_schema = """
        subject_id string, redcap_event_name string, visit struct<visit_date date>,
        baseline struct<test_subject_boolean boolean>, consent struct<subject_age_first_contact double>,
        demographic struct<end_time timestamp_ntz, gender_current smallint>,
        clinical struct<date_enrolled date, primary_diagnosis array<smallint>, other_dementia string,
            other_neuropathy string, other_ataxia string, other_primary_diagnosis string,
            secondary_diagnosis string, diagnosis_notes string>
    """
    forms = spark.read.schema(read_schema).parquet(
        *table_paths(spark, "study_forms", data_dir)
    )
    dictionary = spark.read.schema(DATA_DICTIONARY).parquet(
        *table_paths(spark, "data_dictionary", data_dir)
    )
    labels = build_code_label_maps(dictionary, ["primary_diagnosis", "gender_current"])

    # max_by ignores rows with a null ordering key, so only rows that contain the form are considered.
    event = F.col("redcap_event_name")
    enrolled = F.col("clinical.date_enrolled")
    nulls_first_key = F.when(F.col("clinical").isNotNull(), F.struct(enrolled, event))
    nulls_last_key = F.when(
        F.col("clinical").isNotNull(), F.struct(enrolled.isNull(), enrolled, event)
    )
    end_time_key = F.when(
        F.col("demographic").isNotNull(), F.struct("demographic.end_time", event)
    )
    text_cols = [
        f"clinical.{name}"
        for name in (
            *OTHER_DIAGNOSES.values(),
            "secondary_diagnosis",
            "diagnosis_notes",
        )
    ]
    subjects = forms.groupBy("subject_id").agg(
        F.bool_or(~F.col("baseline.test_subject_boolean")).alias("is_real"),
        F.count_if(F.col("visit").isNotNull()).alias("num_visits"),
        F.min("visit.visit_date").alias("first_visit"),
        F.max("visit.visit_date").alias("last_visit"),
        (
            F.bool_or(F.col("demographic").isNotNull())
            & F.bool_or(F.col("consent").isNotNull())
        ).alias("consented"),
        F.min("consent.subject_age_first_contact").alias("age_first_contact"),
        F.max_by("demographic.gender_current", end_time_key).alias("gender_code"),
        F.max_by("clinical.primary_diagnosis", nulls_last_key).alias(
            "latest_diagnosis_ids"
        ),
        F.max_by(F.struct(*text_cols), nulls_first_key).alias("texts"),
    )

    consented = F.col("consented")
    gender = F.col("gender_code")
    is_gender_disclosed = consented & (gender != DECLINED_CODES["gender_current"])
    diagnoses = diagnosis_names(
        F.col("latest_diagnosis_ids"), labels["primary_diagnosis"]
    )
    return (
        subjects.where(F.col("is_real") & (F.col("num_visits") > 0))
        .select("*", "texts.*")
        .select(
            "subject_id",
            "num_visits",
            "first_visit",
            "last_visit",
            F.datediff("last_visit", "first_visit").alias("total_days"),
            F.when(consented, F.col("age_first_contact")).alias("age_first_contact"),
            F.when(is_gender_disclosed, labels["gender_current"][gender]).alias(
                "gender"
            ),
            "latest_diagnosis_ids",
            F.when(F.col("texts").isNotNull(), diagnoses).alias("latest_diagnoses"),
            "secondary_diagnosis",
            "diagnosis_notes",
        )
    )


def visit_context(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Join each recorded visit to the demographic, clinical, rating and self-report records nearest in time.

    Returns one row per visit, defined as a date on which a known subject has both a session and a scheduled visit.
    Each match includes its date, its offset in days and a recency flag.
    """
    sessions = spark.read.schema(LOG_SESSION).parquet(
        *table_paths(spark, "log_session", data_dir)
    )
    subjects = spark.read.schema(SUBJECTS).parquet(
        *table_paths(spark, "subjects", data_dir)
    )
    forms = spark.read.schema(STUDY_FORMS).parquet(
        *table_paths(spark, "study_forms", data_dir)
    )
    ratings = spark.read.schema(RATING_SCALES).parquet(
        *table_paths(spark, "rating_scales", data_dir)
    )
    dictionary = spark.read.schema(DATA_DICTIONARY).parquet(
        *table_paths(spark, "data_dictionary", data_dir)
    )
    labels = build_code_label_maps(dictionary, ["primary_diagnosis", "handedness"])

    scheduled_visits = forms.select(
        "subject_id", F.col("visit.visit_date").alias("day")
    )
    visits = (
        sessions.select(
            "subject_id", F.col("session_date").alias("day"), "log_session_id"
        )
        .unionByName(scheduled_visits, allowMissingColumns=True)
        .where(F.col("subject_id").isNotNull() & F.col("day").isNotNull())
        .groupBy("subject_id", "day")
        .agg(
            F.when(
                F.bool_or(F.isnull("log_session_id")), F.min("log_session_id")
            ).alias("log_session_id")
        )
        .where(F.col("log_session_id").isNotNull())
    )

    scores = [
        column
        for scale in (BARS, UPDRS, SARA)
        for column in (*_item_scores(scale), f"{scale.name}_total")
    ]
    event = F.col("redcap_event_name")
    diagnosis_ids = F.col("clinical.primary_diagnosis")
    demographic = F.struct(
        event,
        F.to_date("demographic.end_time").alias("taken_at"),
        "demographic.handedness",
    )
    clinical = F.struct(
        event,
        F.col("clinical.date_enrolled").alias("taken_at"),
        diagnosis_ids.alias("diagnosis_ids"),
        diagnosis_names(diagnosis_ids, labels["primary_diagnosis"]).alias("diagnoses"),
    )
    prom = F.struct(
        event,
        F.to_date("prom.end_time").alias("taken_at"),
        "prom.answers",
        "prom.total",
    )
    form_records = forms.select(
        "*", *(f"clinical.{field}" for field in OTHER_DIAGNOSES.values())
    ).select(
        "subject_id",
        demographic.alias("demographic"),
        clinical.alias("clinical"),
        prom.alias("prom"),
    )
    rating = F.struct(
        event,
        F.to_date("end_time").alias("taken_at"),
        F.struct(*scores).alias("scores"),
    )

    baseline_fields = F.struct(
        "baseline.test_subject_boolean", "baseline.adult_remote_id"
    )
    enrollment = forms.groupBy("subject_id").agg(
        F.min_by(
            baseline_fields,
            F.when(F.col("baseline").isNotNull(), F.col("redcap_event_name")),
        ).alias("baseline"),
        F.bool_or(F.col("consent").isNotNull()).alias("consented"),
    )
    # As in demographic_clean, include demographics only for subjects with both a baseline and a consent form.
    matched = (
        join_nearest_records(
            visits, form_records, ratings.select("subject_id", rating.alias("scales"))
        )
        .join(
            subjects.select("subject_id", "date_of_birth_subject", "gender_at_birth"),
            "subject_id",
        )
        .join(enrollment, "subject_id")
        .withColumn(
            "demographic",
            F.when(
                F.col("consented") & F.col("baseline").isNotNull(), F.col("demographic")
            ),
        )
    )

    proximity_cols = []
    for name in ("demographic", "clinical", "scales", "prom"):
        offset = F.datediff("day", f"{name}.taken_at")
        proximity_cols += [
            F.col(f"{name}.taken_at").alias(f"{name}_date"),
            offset.alias(f"{name}_offset_days"),
            F.coalesce(F.abs(offset) <= RECENT_DAYS, F.lit(False)).alias(
                f"recent_{name}"
            ),
        ]
    # Encode dates as yyyyMMdd integers: each completed year adds 10,000 to the difference, even across leap days.
    day, dob = (
        F.year(c) * 10_000 + F.month(c) * 100 + F.dayofmonth(c)
        for c in ("day", "date_of_birth_subject")
    )
    sex = parse_answer(F.col("gender_at_birth"), "integer")
    handedness = labels["handedness"][F.col("demographic.handedness")]
    matched_scores = F.col("scales.scores")
    remote_id = F.col("baseline.adult_remote_id")
    return matched.select(
        "subject_id",
        "log_session_id",
        F.col("day").alias("visit_date"),
        F.coalesce("baseline.test_subject_boolean", F.lit(True)).alias(
            "test_subject_boolean"
        ),
        *proximity_cols,
        ((day - dob) / 10_000).cast("int").alias("age"),
        F.when(sex == 1, "Male")
        .when(sex == 2, "Female")
        .otherwise("?")
        .alias("gender_at_birth"),
        handedness.alias("handedness"),
        "clinical.diagnosis_ids",
        "clinical.diagnoses",
        F.array_contains("clinical.diagnosis_ids", CONTROL_CODE)
        .eqNullSafe(True)
        .alias("is_control"),
        F.regexp_replace(remote_id, r"\.0\z", "").alias("remote_id"),
        F.when(handedness == "Left", matched_scores["bars_finger_nose_left"])
        .otherwise(matched_scores["bars_finger_nose_right"])
        .alias("bars_dominant_arm"),
        "scales.scores.*",
        F.col("prom.answers").alias("prom_answers"),
        F.col("prom.total").alias("prom_total"),
    )


def nearest_assessments(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the subject's nearest form for each dated session and form type, with presence and recency flags."""
    sessions = spark.read.schema(LOG_SESSION).parquet(
        *table_paths(spark, "log_session", data_dir)
    )
    forms = spark.read.schema(STUDY_FORMS).parquet(
        *table_paths(spark, "study_forms", data_dir)
    )
    ratings = spark.read.schema(RATING_SCALES).parquet(
        *table_paths(spark, "rating_scales", data_dir)
    )

    dated_sessions = sessions.where(
        F.col("subject_id").isNotNull() & F.col("session_date").isNotNull()
    ).select("log_session_id", "subject_id", F.col("session_date").alias("day"))
    end_times = {
        form: f"{form}.end_time"
        for form in ("demographic", "clinical", *QUESTIONNAIRES)
    }
    end_times["rating_scales"] = "end_time"
    *form_structs, rating = (
        F.struct("redcap_event_name", F.to_date(time).alias("taken_at")).alias(form)
        for form, time in end_times.items()
    )
    days = dated_sessions.select("subject_id", "day").distinct()
    matches = join_nearest_records(
        days,
        forms.select("subject_id", *form_structs),
        ratings.select("subject_id", rating),
    )

    offset = F.datediff("day", "match.taken_at")
    return (
        dated_sessions.join(matches, ["subject_id", "day"])
        .unpivot(["log_session_id", "day"], list(end_times), "form", "match")
        .select(
            "log_session_id",
            "form",
            F.col("match").isNotNull().cast("int").alias("present"),
            F.col("match.redcap_event_name").alias("matched_event"),
            offset.alias("offset_days"),
            F.coalesce(F.abs(offset) <= RECENT_DAYS, F.lit(False)).alias("recent"),
        )
    )


def session_visit_reconciliation(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the unmatched dates `visit_context` drops: sessions with no scheduled visit and visits with no session.

    Each row includes the subject's nearest date from the other source, since most mismatches are mistyped dates.
    """
    sessions = spark.read.schema(LOG_SESSION).parquet(
        *table_paths(spark, "log_session", data_dir)
    )
    forms = spark.read.schema(STUDY_FORMS).parquet(
        *table_paths(spark, "study_forms", data_dir)
    )

    day = F.col("on_date")
    is_session = F.col("is_session")
    subject_days = (
        sessions.select(
            "subject_id",
            F.col("session_date").alias("on_date"),
            F.lit(True).alias("is_session"),
        )
        .union(forms.select("subject_id", "visit.visit_date", F.lit(False)))
        .where(F.col("subject_id").isNotNull() & day.isNotNull())
        .groupBy("subject_id", "on_date")
        .agg(
            F.bool_or(is_session).alias("has_session"),
            F.bool_or(~is_session).alias("has_visit"),
        )
    )

    # The aggregation leaves at most one row per subject and date, so the window partitions are small.
    w_asc = Window.partitionBy("subject_id").orderBy(day)
    w_desc = Window.partitionBy("subject_id").orderBy(day.desc())
    has_session = F.col("has_session")
    has_visit = F.col("has_visit")
    session_day = F.when(has_session, day)
    visit_day = F.when(has_visit, day)
    before = F.when(has_session, F.max(visit_day).over(w_asc)).otherwise(
        F.max(session_day).over(w_asc)
    )
    after = F.when(has_session, F.min(visit_day).over(w_desc)).otherwise(
        F.min(session_day).over(w_desc)
    )
    nearest = F.when(F.datediff(after, day) < F.datediff(day, before), after).otherwise(
        F.coalesce(before, after)
    )
    return (
        subject_days.withColumn("nearest_date", nearest)
        .where(has_session != has_visit)
        .select(
            "subject_id",
            "on_date",
            F.when(has_session, "session_without_visit")
            .otherwise("visit_without_session")
            .alias("problem"),
            "nearest_date",
            F.datediff(day, "nearest_date").alias("offset_days"),
        )
    )


VIEWS = {
    "visit_dates_clean": visit_dates_clean,
    "rating_scales_clean": rating_scales_clean,
    "clinical_clean": clinical_clean,
    "demographic_clean": demographic_clean,
    "longitudinal_summary": longitudinal_summary,
    "scale_bars": scale_bars,
    "scale_sara": scale_sara,
    "scale_micars": scale_micars,
    "scale_updrs": scale_updrs,
    "scale_uhdrs": scale_uhdrs,
    "visit_context": visit_context,
}

# Sort columns for views with a defined row order. Views sorted by visit date sort by numeric subject ID first.
SORT_COLUMNS = {
    "visit_dates_clean": FORM_KEY,
    "rating_scales_clean": FORM_KEY,
    "clinical_clean": FORM_KEY,
    "demographic_clean": FORM_KEY,
    "longitudinal_summary": ["subject_id"],
    "visit_context": ["subject_id", "visit_date"],
}
EXPORT_INDEX = "view_name string, position bigint, subject_id string, redcap_event_name string, visit_date date"


def views_rebuild(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Drop and recreate the session's temp views from the current tables.

    Idempotent, so an interrupted rebuild can be rerun. Returns the row count and distinct subject count per view.
    """
    for name in reversed(VIEWS):
        spark.catalog.dropTempView(name)
    for name, build_view in VIEWS.items():
        build_view(spark, data_dir).createOrReplaceTempView(name)

    counts = [
        spark.table(name).agg(
            F.lit(name).alias("view_name"),
            F.lit(position).alias("position"),
            F.count("*").alias("row_count"),
            F.count_distinct("subject_id").alias("subject_count"),
        )
        for position, name in enumerate(VIEWS, start=1)
    ]
    return reduce(DataFrame.unionByName, counts)


def export_view(
    spark: SparkSession, data_dir: Folders, output_dir: str, view: str
) -> None:
    """Write a view to Parquet, sorted for readability by numeric subject ID, then visit. The views are unsorted."""
    df = VIEWS[view](spark, data_dir)
    visit_sort_cols = [
        name
        for name in ("visit_date", "sequence_num", "redcap_event_name")
        if name in df.columns
    ]
    sort_keys = [
        F.col("subject_id").try_cast("bigint"),
        F.col("subject_id"),
        *map(F.col, visit_sort_cols),
    ]
    df.orderBy(*(key.asc_nulls_last() for key in sort_keys)).write.parquet(
        next_version_path(spark, view, output_dir)
    )


def export_sorted_views(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    names: Sequence[str] = tuple(SORT_COLUMNS),
) -> DataFrame:
    """Write each view to `<view>_export`, globally sorted ascending when its files are read in file name order.

    Strings sort by code point, with nulls last. Returns the sort columns and `position` of every exported row,
    read back from the written files.
    """
    if unknown := sorted(set(names) - set(SORT_COLUMNS)):
        raise ValueError(f"the views {unknown} have no row order")
    output_dir = output_dir or create_scratch_dir(spark)
    subject_number = F.when(
        F.col("subject_id").rlike(r"\A[0-9]{1,18}\z"),
        F.col("subject_id").try_cast("bigint"),
    )
    cumulative_window = Window.partitionBy("view_name").orderBy("file_name")

    index = spark.createDataFrame([], EXPORT_INDEX).limit(0)
    for name in names:
        df, columns = VIEWS[name](spark, data_dir), SORT_COLUMNS[name]
        sort_keys = [subject_number] * ("visit_date" in columns) + [
            F.col(column) for column in columns
        ]
        path = next_version_path(spark, f"{name}_export", output_dir)
        df.orderBy(*(key.asc_nulls_last() for key in sort_keys)).write.parquet(path)

        written = spark.read.schema(df.schema).parquet(path)
        written = written.select(
            F.lit(name).alias("view_name"),
            "_metadata.file_name",
            "_metadata.row_index",
            *columns,
        )
        file_offsets = (
            written.groupBy("view_name", "file_name")
            .agg(F.count("*").alias("rows"))
            .select(
                "file_name",
                (F.sum("rows").over(cumulative_window) - F.col("rows") + 1).alias(
                    "start"
                ),
            )
        )
        numbered = written.join(file_offsets, "file_name").withColumn(
            "position", F.col("start") + F.col("row_index")
        )
        index = index.unionByName(
            numbered.select("view_name", "position", *columns), allowMissingColumns=True
        )
    return index
