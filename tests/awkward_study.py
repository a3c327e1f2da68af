"""Generate a small study dataset in which nearly every row is an edge case.

All names, addresses and diagnoses are synthetic, and the malformed strings are intentional. Values are sampled
from small pools so that ties, duplicates and orphaned foreign keys are common.
"""

import json
import random
from datetime import date, datetime, timedelta

from studyloom.sources.schemas import ALL_ITEMS

SUBJECTS = ["1", "2", "007", "é3", "4\n", *map(str, range(5, 48))]
EVENTS = [
    "enrollment_arm_1",
    "v1_arm_1",
    "v1_retest_arm_1",
    "v2_arm_1",
    "v12_arm_2",
    "V3_arm_1",
    "xv04_arm_7v5_arm_6",
]
SAMPLE_DATES = [
    date(2024, 2, 29) + timedelta(days) for days in (-61, -60, -2, 0, 1, 2, 10, 60, 365)
]
BIRTH_DATES = [
    date(2000, 2, 29),
    date(1990, 8, 29),
    date(1991, 8, 31),
    date(1985, 3, 1),
]
# 02:30 on 10 March 2024 does not exist in the test session's time zone (DST gap).
TIMES_OF_DAY = [
    timedelta(seconds=seconds)
    for seconds in (0, 9000, 10800, 12600.000001, 43200, 86399.5)
]
NOW = datetime(2025, 1, 15)

CODED_FIELDS = """gender_current gender_at_birth handedness race ancestry ethnicity health_history education employment
    smartphone_ease_of_usage primary_language first_language marital_status recruitment_mechanism neurologist rater"""
CHOICES = [
    "1, Right | 2, Left|3, Either, or both | 7, Declined | 11, Other | 12, Declined | 99, Other",
    " 1, It's \\ ${HOME}\t|\n2, Left | 2, Twice | 01, Padded | 3.0, Three | 4,  spaced",
    "0, Never|2.5,|1, Ünïcode | broken",
    "",
    None,
]
ANNOTATIONS = [
    "FOI-gait | T-a |\nFOI-arm|T-b",
    "@HIDDEN-x-y | foi-low | FOI-",
    " bad  \t entry | DB-y | a-b-c\n",
    "a-b-c | DB-y | @TAG",
    " | ",
    None,
]
FIELD_TYPES = {
    "date_last_fall": ("text", "date_mdy"),
    "n_falls_6_mo": ("calc", None),
    "fall_injury_boolean": ("yesno", None),
    "fall_places": ("checkbox", None),
    "comments_falls": ("notes", None),
    "odd.name`s": ("text", "number"),
    "contact_email": ("text", "email"),
    "contact_phone": ("text", "phone"),
    "contact_first_name": ("text", "zipcode"),
    "prom_ataxia_54": ("radio", None),
    "prom_ataxia_2": ("dropdown", None),
    "end_time_prom": ("text", "datetime_mdy"),
    "chart": ("text", "mrn_6d"),
    "worn_on": ("checkbox", None),
    "days_worn": ("text", "number"),
    "comfort": ("slider", "number"),
    "lookup": ("sql", None),
    "intro": ("descriptive", None),
    "untyped": (None, None),
}
FORMS = {
    "falls": [
        "date_last_fall",
        "n_falls_6_mo",
        "fall_injury_boolean",
        "fall_places",
        "comments_falls",
        "odd.name`s",
    ],
    "contact": ["contact_email", "contact_phone", "contact_first_name"],
    "prom_ataxia": ["prom_ataxia_54", "prom_ataxia_2", "end_time_prom", "chart"],
    "remote_behavior": ["worn_on", "days_worn", "comfort"],
    "admin": ["lookup", "intro", "untyped"],
}
# Field name -> (values that are valid for its type, near-miss invalid values).
ANSWERS = {
    "date_last_fall": (
        ["2024-02-29", "0001-01-01"],
        ["2023-02-29", "2024-2-9", "2024-02-29\n", "0000-01-01"],
    ),
    "n_falls_6_mo": (
        ["2", "1.99", "02.50", "-3", "17"],
        ["1e3", ".5", "2.", " 2", "NaN", "٣"],
    ),
    "fall_injury_boolean": (["0", "1"], ["true", "1.0"]),
    "comments_falls": (
        ['a, "b"\nc\\', " spaced ", "null", "😀\r\nx\ry", "#x", '"'],
        ["NaN"],
    ),
    "odd.name`s": (
        ["9223372036854775807.0", "-0", "00012"],
        ["9223372036854775808", "+1"],
    ),
    "contact_email": (
        [
            "A@x.invalid",
            " a@x.invalid ",
            "É@x.invalid",
            "é@x.invalid",
            "  ",
            "😀" * 255,
        ],
        ["x" * 256],
    ),
    "contact_phone": (["1" * 15], ["1" * 16]),
    "contact_first_name": (["Zed"], ["none"]),
    "prom_ataxia_54": (["2.5", "0", "1.0", "3.00", "32767"], ["32768", "2.50"]),
    "prom_ataxia_2": (["2.5", "2", "3.0", "-32768"], ["x.0", ".0"]),
    "end_time_prom": (
        ["2024-03-10 02:30", "2024-03-10 23:59:59"],
        ["2024-03-10 24:00", "2024-03-10T10:00", "2024-03-10"],
    ),
    "chart": (["2147483647"], ["2147483648", "2.5"]),
    "days_worn": (["3.0", "4"], ["3.5"]),
    "comfort": (["100", "7.0"], ["many"]),
}
MALFORMED_PAYLOADS = [None, "", "null", "[]", "3", "{'a':'b'}", '[{"a":"b"}]', "{}{}"]
ERROR_PAYLOADS = ['{"error":null}', '{"\\u0065rror":"x"}']

FOLDERS = [
    "1_2024-03-10",
    "1_2024-03-1",
    "11_2024-03-10",
    "2_2024-02-29",
    "old",
    "é3_2024-03-01",
]
FILE_SUFFIXES = [
    "_c.bag",
    "_c.avi",
    "_c.AVI",
    "_a  b.hdf5",
    "_größe.hdf5",
    "_x.csv",
    "_eye.asc",
    "_m.json",
    "_catalog.h5",
]
ARCHIVES = ["/archive/a", "/archive/b", "/archive/c"]


def generate_edge_case_tables(seed):
    """Return shuffled rows for all twelve tables, keyed by table name."""
    generator = _StudyDataGenerator(seed)
    table_names = """data_dictionary disease_categories survey_export subjects study_forms rating_scales log_session log_task
        log_sensor_file log_file disk_files transfer_listing"""
    tables = {name: list(getattr(generator, name)()) for name in table_names.split()}
    for rows in tables.values():
        generator.shuffle(rows)
    return tables


class _StudyDataGenerator(random.Random):
    def any_of(self, values, null_rate=0.15):
        return None if self.random() < null_rate else self.choice(values)

    def list_of(self, values, null_rate=0.15):
        return (
            None
            if self.random() < null_rate
            else [self.any_of(values) for _ in range(self.randrange(4))]
        )

    def moment(self, null_rate=0.15):
        return self.any_of(
            [
                datetime.combine(self.choice(SAMPLE_DATES), datetime.min.time())
                + self.choice(TIMES_OF_DAY)
            ],
            null_rate,
        )

    def path(self, folder=None):
        folder = folder or self.choice(FOLDERS)
        return self.choice(
            [f"{folder}/"] * 4 + ["", f"{folder}/sub/"]
        ) + self.file_name(folder)

    def file_name(self, folder):
        return f"{folder}_{self.randrange(3)}{self.choice(FILE_SUFFIXES)}"

    def data_dictionary(self):
        fields = [
            (form, name, *FIELD_TYPES[name])
            for form, names in FORMS.items()
            for name in names
        ]
        fields += [("subject", name, "radio", None) for name in CODED_FIELDS.split()]
        for project in ("main", "satellite", "wearables"):
            for year in (2022, 2023, 2024):
                for form, name, field_type, validation in fields:
                    if self.random() < (0.2 if year < 2024 or form == "subject" else 0):
                        continue
                    yield {
                        "field_name": name,
                        "project": project,
                        "exported_at": datetime(year, 1, 1),
                        "field_order": self.randrange(12),
                        "form_name": form,
                        "section_header": self.any_of(
                            ["\nIn the past week: \n", "\n", " Ever "], 0.7
                        ),
                        "field_type": field_type,
                        "field_label": self.any_of(
                            ["\n\nHow often?\n", "<b>Bold</b>", " <i>"]
                        ),
                        "select_choices_or_calculations": self.choice(
                            CHOICES[:3] * 2 + CHOICES
                        ),
                        "text_validation_type_or_show_slider_number": validation,
                        "matrix_group_name": self.any_of(["m", "M"], 0.4),
                        "field_annotation": self.choice(ANNOTATIONS),
                    }
        diagnoses = "0, Control | 1, Alpha | 2, Beta | 3, Gamma, late | 4, Unlisted | 5, Other | 23, Other"
        yield (
            "primary_diagnosis",
            "main",
            datetime(2023, 1, 1),
            1,
            "clinical",
            None,
            None,
            None,
            diagnoses,
        )

    def disease_categories(self):
        yield "Control", "CTL1", ["control"], []
        yield "Alpha", "ATX2", ["ataxia", None, "hereditary", "ataxia"], [None, "gait"]
        yield "Beta", None, ["parkinsonian", "hereditary"], None
        yield "Gamma, late", "ATX2", ["ataxia", "chorea", "hereditary"], ["ocular"]
        yield "Own text", "OTH1", None, ["gait"]

    def survey_export(self):
        for row_id in self.sample(range(-50, 2**45), 900):
            report = self.choice(["subject", "subject", "falls", "falls", *FORMS])
            project = (
                "wearables"
                if report == "remote_behavior"
                else self.choice(["main", "main", "satellite"])
            )
            record_ids = (
                SUBJECTS + list(map(str, range(50, 110)))
                if report == "subject"
                else SUBJECTS[:20]
            )
            answers = (
                self.subject_answers(record_ids)
                if report == "subject"
                else self.report_answers(report)
            )
            if self.random() < 0.9:
                answers[f"{report}_complete"] = self.choice(
                    ["2"] * 6 + ["0", "2.0", "", None]
                )
            payload = json.dumps(answers, ensure_ascii=self.random() < 0.5)
            if self.random() < 0.12:
                mutated_payloads = [
                    payload[:-1],
                    payload + "x",
                    payload + "]",
                    f" {payload}\n",
                    "{}",
                ]
                payload = self.choice(
                    [*MALFORMED_PAYLOADS, *ERROR_PAYLOADS, *mutated_payloads]
                )
            record_id = self.any_of(record_ids, 0.03)
            event = self.any_of(EVENTS[:3], 0.03)
            yield row_id, self.moment(0), project, report, record_id, event, payload

    def report_answers(self, report):
        answers = {}
        for name in self.sample(FORMS[report], len(FORMS[report]) - self.randrange(2)):
            if FIELD_TYPES[name][0] == "checkbox":
                option_codes = self.sample(["1", "10", "2", "x"], self.randrange(4))
                answers |= {
                    f"{name}___{code}": self.choice(["1", "1", "0", "1.0", ""])
                    for code in option_codes
                }
            else:
                valid_values, invalid_values = ANSWERS.get(name, (["1"], ["?"]))
                answers[name] = self.choice(
                    self.choice(
                        [valid_values] * 8
                        + [invalid_values]
                        + [["", "None", "nan", None]] * 2
                    )
                )
        if report == "contact" and self.random() < 0.75:
            answers.pop("contact_email", None)
        return answers

    def subject_answers(self, record_ids):
        person_idx = self.choice([*range(len(SUBJECTS))] * 4 + [*range(400)])
        first_name, last_name, birth_date = self.identity(person_idx)
        old_ids = [
            self.choice(record_ids),
            SUBJECTS[person_idx % len(SUBJECTS)],
            "",
            "nan",
            "",
        ]
        return {
            "first_name_birth": self.choice(
                [first_name] * 12 + [f" {first_name.upper()} ", "None"]
            ),
            "last_name_birth": last_name,
            "date_of_birth": self.choice(
                [birth_date.isoformat()] * 12 + ["2001-02-29"]
            ),
            "middle_name_birth": self.any_of(["M", ""]),
            "gender_at_birth": self.any_of(["1", "1.0", "1.0.0", "2"]),
            "birthplace": self.any_of(["Here", "nan"]),
            "old_record_id": (
                old_ids[1] if person_idx < len(SUBJECTS) else self.choice(old_ids)
            ),
            "end_time_subject": self.choice(["2024-01-01 10:00"] * 6 + ["None"]),
        }

    def identity(self, person_idx):
        return (
            f"Émi{person_idx // 12}",
            f"Last{person_idx % 3}",
            BIRTH_DATES[person_idx % 4],
        )

    def subjects(self):
        for person_idx, subject_id in enumerate(SUBJECTS[:-2]):
            first_name, last_name, birth_date = self.identity(person_idx)
            gender = self.any_of(["1", "1.0", "2.0", "", "9"])
            yield subject_id, EVENTS[
                0
            ], first_name, "M", last_name, birth_date, None, gender, "Here", self.any_of(
                [subject_id, "77"], 0.7
            )

    def study_forms(self):
        codes = [1, 2, 3, 4, 7, 9, 11, 12, 99]
        statuses = [0, 2, 2]

        def make_demographic_form():
            coded_fields = CODED_FIELDS.split()
            return (
                {name: self.any_of(codes) for name in coded_fields}
                | {name: self.list_of(codes) for name in ("ancestry", "health_history")}
                | {
                    f"{name}_other": self.any_of([f"own {name}"])
                    for name in coded_fields
                }
                | {"complete": self.any_of(statuses), "end_time": self.moment()}
            )

        def make_clinical_form():
            free_text_fields = (
                "other_dementia",
                "other_neuropathy",
                "other_ataxia",
                "other_primary_diagnosis",
            )
            return {
                name: self.any_of(["Own text", "Alpha", "alpha", name])
                for name in free_text_fields
            } | {
                "complete": self.any_of(statuses),
                "date_enrolled": self.any_of(SAMPLE_DATES[2:6], 0.25),
                "end_time": self.moment(),
                "neurologist": self.any_of(codes),
                "other_neurologist": self.any_of(["Dr. Own"]),
                "primary_diagnosis": self.list_of(
                    [0, 1, 1, 1, 2, 3, 3, 4, 5, 13, 23, 24, 77], 0.08
                ),
                "year_primary_diagnosis": self.any_of(
                    [*SAMPLE_DATES, date(1989, 2, 28), date(1983, 9, 1)]
                ),
                "diagnosis_notes": self.any_of(["a", "b", "c"]),
                "drug_trial_past_or_present": self.list_of([1, 2, 3]),
            }

        def make_questionnaire_form():
            answers = self.list_of([0, 1, 4, 23, 99])
            total = self.any_of([0.0, 1.5, 7.0, 30.25])
            return {
                "complete": self.any_of(statuses),
                "end_time": self.moment(),
                "answers": answers,
                "total": total,
            }

        form_factories = dict.fromkeys(
            ("prom", "speech", "fatigue", "anxiety"), make_questionnaire_form
        ) | {
            "visit": lambda: {
                "complete": self.any_of(statuses),
                "visit_date": self.any_of(SAMPLE_DATES),
            },
            "baseline": lambda: {
                "test_subject_boolean": self.any_of([False, False, True]),
                "race": self.list_of(codes),
                "ethnicity": self.any_of(codes),
                "adult_remote_id": self.any_of(["12.0", "7", ""]),
            },
            "consent": lambda: {
                "subject_age_first_contact": self.any_of([20.0, 31.5, 44.0]),
                "current_instance": self.any_of([0, 1]),
            },
            "demographic": make_demographic_form,
            "clinical": make_clinical_form,
        }
        for subject_id in SUBJECTS:
            fill_rates = {
                form: self.choice([0, 0.2, 0.5, 0.5, 0.8, 0.8])
                for form in form_factories
            }
            for event in EVENTS:
                filled_forms = [
                    form for form in form_factories if self.random() < fill_rates[form]
                ]
                forms = {
                    form: form_factories[form]() if self.random() < 0.93 else {}
                    for form in filled_forms
                }
                yield {"subject_id": subject_id, "redcap_event_name": event} | forms

    def rating_scales(self):
        for subject_id in SUBJECTS[1:]:
            null_date_rate = self.choice([0.1, 0.1, 0.1, 1])
            for event in self.sample(EVENTS, self.randrange(1, 7)):
                scores = self.choice(
                    [
                        [0, 1, 2, 4],
                        [0, 1, 2, 4],
                        [0],
                        [0, 5, 95, 96, -1, None],
                        [96, 32767, None],
                    ]
                )
                yield {item: self.choice(scores) for item in ALL_ITEMS} | {
                    "subject_id": subject_id,
                    "redcap_event_name": event,
                    "complete": self.any_of([1, 2]),
                    "visit_date": self.any_of(SAMPLE_DATES[::2], null_date_rate),
                    "end_time": self.moment(),
                    "in_person": self.any_of([0, 1, 2]),
                    "rater": self.any_of([1, 2, 4, 50]),
                    "other_rater": self.any_of(["Own rater"]),
                    "assessments_performed": self.choice(
                        [[1, 2, 3, 4, 5], self.list_of([1, 2, 3, 4, 5])]
                    ),
                    **{
                        f"{scale}_total": self.any_of([0.0, 0.0005, 1.2, 21.0])
                        for scale in ("bars", "sara", "updrs")
                    },
                    "updrs_dyskinesia_boolean": self.any_of([True, False]),
                }

    def log_session(self):
        for session_id in range(-3, 330):
            yield session_id, self.any_of([*SUBJECTS, "404"]), self.any_of(
                SAMPLE_DATES
            ), self.any_of(["recorder", "recorder_home"])

    def log_task(self):
        for task_id in [
            *(f"task_log_{n}" for n in range(250)),
            "task_log_",
            "task_log_1\n",
            "Task_log_1",
            "task_log_١",
        ]:
            subject_id = self.any_of(SUBJECTS)
            start = self.moment()
            if self.random() < 0.25:
                subject_id = "1"
                start = datetime(2024, 3, 10) + self.choice(TIMES_OF_DAY)
            timestamps = self.choice([[start]] * 4 + [[start, self.moment()], [], None])
            stimulus = self.any_of(["DSC_MOT", "MOT_1", "dsc", "a/b"])
            output_files = self.list_of(["kept.csv"], 0.6)
            yield task_id, self.any_of(range(280, 340), 0.3), subject_id, self.any_of(
                ["t"]
            ), stimulus, timestamps, None, output_files

    def log_sensor_file(self):
        fault_boundaries = [
            datetime(2024, 7, day) + timedelta(microseconds=offset)
            for day in (1, 3)
            for offset in (-1, 0)
        ]
        for sensor_file_id in [*(f"sens_log_{n}" for n in range(300)), " sens_log_1"]:
            start = self.any_of([*fault_boundaries, self.moment()])
            end = self.any_of(fault_boundaries)
            paths = self.list_of(
                [self.path(), self.path(), self.path(), "", "1_2024", "1_x_y.bag"], 0.05
            )
            task_id = self.any_of([f"task_log_{self.randrange(260)}"])
            device = self.choice(["eye_tracker", "cam"])
            yield sensor_file_id, task_id, device, "s", start, end, 1.0, paths

    def log_file(self):
        timestamps = [
            NOW - timedelta(days, microseconds=offset)
            for days in (1, 45, 60, 400, 500)
            for offset in (0, 120_000)
        ]
        for row_id in self.sample(range(10_000), 500):
            folder = self.choice(FOLDERS)

            def random_directory(*volumes):
                return f"{self.choice(volumes)}/{folder}{self.choice(['/'] * 5 + ['', '//'])}"

            if self.random() < 0.4:
                source = None
                target = random_directory(
                    "/nas", "/nas", "/nas", "/mirror/nas", "/archive/a"
                )
                is_finished = self.any_of([True, False], 0.85)
            else:
                source = random_directory("/nas")
                target = random_directory(*ARCHIVES, "/archive/ab", "/x/archive/a")
                is_finished = self.any_of([True, True, False], 0.05)
            target = self.any_of([target], 0.03)
            fname = self.any_of([self.path(folder)] * 20 + ["plain", "a_b"], 0.03)
            is_deleted = self.any_of([False, False, False, True], 0.05)
            sensor_file_id = self.any_of([f"sens_log_{self.randrange(320)}"])
            yield row_id, sensor_file_id, source, target, fname, self.any_of(
                timestamps, 0.05
            ), source and ">f", is_deleted, is_finished

    def disk_files(self):
        start_times = ("02h-30m-00s", "23h-59m-59s", "00h-00m-00s")
        runs = [
            f"_{start_time}_{task_type}"
            for start_time in start_times
            for task_type in ("DSC", "MOT")
        ]
        task_suffixes = [
            "-MOT_1-notes.txt",
            *(
                f"{run}_{output_type}.csv"
                for run in runs
                for output_type in ("results", "outcomes")
            ),
        ]
        for folder in [*FOLDERS, *(f"new_{n}" for n in range(9))]:
            names = {
                self.file_name(folder) for _ in range(40 if folder in FOLDERS else 2)
            }
            if folder == FOLDERS[0]:
                names |= {folder + suffix for suffix in task_suffixes} | {
                    "b-notes.txt",
                    "sub/.hidden",
                    "_x [1]%20.gz",
                }
            for volume in (
                ["/nas", "/mirror/nas", *ARCHIVES] if folder in FOLDERS else ["/nas"]
            ):
                for name in sorted(names):
                    if self.random() < 0.8:
                        size = self.choice([5, 5, 5, 0, 900])
                        modified_at = NOW - self.choice(
                            [TIMES_OF_DAY[0]] * 3 + TIMES_OF_DAY[3:4]
                        )
                        yield folder, volume, name, size, modified_at, self.any_of(
                            [b"same"] * 5 + [b"", b"\x00\xff"], 0.1
                        )

    def transfer_listing(self):
        for line_number in range(260):
            folder = self.choice(FOLDERS)
            valid_line = f">f{self.choice(['+++', '.st'])} {self.path(folder)} 2025/01/13 20:05:15"
            edge_case_lines = [
                "",
                ">f",
                ">f a b",
                ">f  a b",
                valid_line + " ",
                " " + valid_line,
                "cd+ x/ a b",
            ]
            line = self.any_of([valid_line] * 20 + edge_case_lines, 0.03)
            yield line_number, f"/nas/{folder}", f"{self.choice(ARCHIVES)}/{folder}", line
