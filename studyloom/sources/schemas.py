"""Schemas and keys of the study's tables, and the items of the five clinician rating scales."""

import re
from dataclasses import dataclass

# Stored item values above this are missing-value codes that say why an item was not rated; they are not scores.
MAX_VALID_SCORE = 95

# Status code of a form that was filled in and signed off.
COMPLETE = 2


@dataclass(frozen=True)
class Scale:
    """A rating scale: its code in `assessments_performed`, its items and how they are stored."""

    name: str
    code: int
    item_names: str
    divisor: int = 1
    has_total: bool = False

    @property
    def items(self) -> list[str]:
        """Stored column names, in the order of the paper form."""
        return [f"{self.name}_{item}" for item in self.item_names.split()]

    @property
    def clean_items(self) -> list[str]:
        """Column names used in the views: the stored names without the item number suffix."""
        return [re.sub(r"_[0-9]+[a-z]?$", "", item) for item in self.items]


# Item names follow the rating form; most are suffixed with their item number on the form.
BARS = Scale(
    "bars",
    1,
    "gait heel_shin_right heel_shin_left finger_nose_right finger_nose_left speech oculomotor",
    divisor=10,
    has_total=True,
)
SARA = Scale(
    "sara",
    2,
    """gait_1 stance_2 sitting_3 speech_disturbance_4 finger_chase_right_5 finger_chase_left_5
    finger_nose_right_6 finger_nose_left_6 alternating_hand_movements_right_7
    alternating_hand_movements_left_7 heel_shin_right_8 heel_shin_left_8""",
    has_total=True,
)
MICARS = Scale(
    "micars",
    4,
    """rebound_right_16 rebound_left_16 overshoot_arms_right_17 overshoot_arms_left_17 spiral_18
    dysarthria_fluency_of_speech_19 dysarthria_clarity_of_speech_20 dysarthria_alternating_syllables_21
    nystagmus_23 abnormalities_ocular_pursuit_24 dysmetria_saccade_25 saccadic_intrusions_26""",
)
UPDRS = Scale(
    "updrs",
    3,
    """speech_1 facial_expressions_2 rigidity_neck_3 rigidity_rue_3 rigidity_lue_3 rigidity_rle_3
    rigidity_lle_3 finger_tapping_right_4 finger_tapping_left_4 hand_movements_right_5 hand_movements_left_5
    pronation_supination_right_6 pronation_supination_left_6 toe_tapping_right_7 toe_tapping_left_7
    leg_agility_right_8 leg_agility_left_8 arising_from_chair_9 gait_10 gait_freeze_11 postural_stability_12
    posture_13 global_spontaneity_of_movement_14 postural_tremor_right_15 postural_tremor_left_15
    kinetic_tremor_right_16 kinetic_tremor_left_16 rest_tremor_rue_17 rest_tremor_lue_17 rest_tremor_rle_17
    rest_tremor_lle_17 rest_tremor_lip_jaw_17 tremor_constancy_of_rest_tremor_18""",
    has_total=True,
)
UHDRS = Scale(
    "uhdrs",
    5,
    """pursuit_horizontal_1a pursuit_vertical_1b saccade_initation_horizontal_2a
    saccade_initation_vertical_2b saccade_velocity_horizontal_3a saccade_velocity_vertical_3b dysarthria_4
    tongue_protrusion_5 finger_taps_right_6a finger_taps_left_6b pronate_supinate_hands_right_7a
    pronate_supinate_hands_left_7b luria rigidity_arms_right_9a rigidity_arms_left_9b bradykinesia_body
    maximal_dystonia_trunk_11a maximal_dystonia_rue_11b maximal_dystonia_lue_11c maximal_dystonia_rle_11d
    maximal_dystonia_lle_11e maximal_chorea_face_12a maximal_chorea_bol_12b maximal_chorea_trunk_12c
    maximal_chorea_rue_12d maximal_chorea_lue_12e maximal_chorea_rle_12f maximal_chorea_lle_12g gait_13
    tandem_walking_14 tandem_retropulsion_pull_test_15 diagnosis_confidence_level_17""",
)

SCALES = (BARS, SARA, MICARS, UPDRS, UHDRS)
ALL_ITEMS = [item for scale in SCALES for item in scale.items]

QUESTIONNAIRES = ["prom", "speech", "fatigue", "anxiety"]

FORM_KEY = ["subject_id", "redcap_event_name"]
RESPONSE_KEY = ["project", "report", "record_id", "redcap_event_name"]
IDENTITY_COLUMNS = ["first_name_birth", "last_name_birth", "date_of_birth_subject"]

DATA_DICTIONARY = """
    field_name string, project string, exported_at timestamp_ntz, field_order int, form_name string,
    section_header string, field_type string, field_label string, select_choices_or_calculations string,
    text_validation_type_or_show_slider_number string, required_field string, matrix_group_name string,
    field_annotation string
"""

DISEASE_CATEGORIES = "disease string, short_name string, subgroups array<string>, phenotypes array<string>"

SURVEY_EXPORT = """
    row_id bigint, fetched_at timestamp_ntz, project string, report string, record_id string,
    redcap_event_name string, payload string
"""

SUBJECTS = """
    subject_id string, redcap_event_name string, first_name_birth string, middle_name_birth string,
    last_name_birth string, date_of_birth_subject date, country_of_birth string, gender_at_birth string,
    birthplace string, old_subject_id string
"""

_QUESTIONNAIRE = "struct<complete int, end_time timestamp_ntz, answers array<smallint>, total double>"

STUDY_FORMS = f"""
    subject_id string, redcap_event_name string,
    visit struct<complete int, visit_date date, visit_time string>,
    baseline struct<test_subject_boolean boolean, race array<smallint>, ethnicity smallint, adult_remote_id string>,
    consent struct<subject_age_first_contact double, current_instance smallint>,
    demographic struct<complete int, end_time timestamp_ntz, gender_current smallint, handedness smallint,
        smartphone_ease_of_usage smallint, primary_language smallint, first_language smallint,
        education smallint, employment smallint, marital_status smallint, recruitment_mechanism smallint,
        ancestry array<smallint>, health_history array<smallint>, primary_language_other string,
        first_language_other string, recruitment_mechanism_other string>,
    clinical struct<complete int, date_enrolled date, end_time timestamp_ntz, neurologist smallint,
        other_neurologist string, primary_diagnosis array<smallint>, other_dementia string,
        other_neuropathy string, other_ataxia string, other_primary_diagnosis string,
        year_primary_diagnosis date, age_symptom_onset double, secondary_diagnosis string,
        diagnosis_notes string, drug_trial_past_or_present array<smallint>>,
    prom {_QUESTIONNAIRE}, speech {_QUESTIONNAIRE}, fatigue {_QUESTIONNAIRE}, anxiety {_QUESTIONNAIRE}
"""

RATING_SCALES = f"""
    subject_id string, redcap_event_name string, complete int, visit_date date, end_time timestamp_ntz,
    in_person smallint, rater smallint, other_rater string, rater_comments string,
    assessments_performed array<smallint>, {", ".join(f"{item} smallint" for item in ALL_ITEMS)},
    bars_total double, sara_total double, updrs_total double, updrs_dyskinesia_boolean boolean,
    updrs_dyskinesia_interfere boolean, levodopa_minutes bigint
"""

LOG_SESSION = (
    "log_session_id bigint, subject_id string, session_date date, application_id string"
)

LOG_TASK = """
    log_task_id string, log_session_id bigint, subject_id string, task_id string, stimulus_id string,
    date_times array<timestamp_ntz>, task_notes_file string, task_output_files array<string>
"""

LOG_SENSOR_FILE = """
    log_sensor_file_id string, log_task_id string, device_id string, sensor_id string,
    file_start_time timestamp_ntz, file_end_time timestamp_ntz, true_temporal_resolution double,
    sensor_file_path array<string>
"""

LOG_FILE = """
    operation_id bigint, log_sensor_file_id string, src_dirname string, dest_dirname string, fname string,
    time_verified timestamp_ntz, rsync_operation string, is_deleted boolean, is_finished boolean
"""

# A disk scan contains either the content of each file or only its hash; the other column reads as null.
DISK_FILES = """
    folder string, volume string, file_name string, size_bytes bigint, modified_at timestamp_ntz,
    file_bytes binary, sha1 string
"""

TRANSFER_LISTING = (
    "line_id bigint, src_dirname string, dest_dirname string, line_text string"
)
