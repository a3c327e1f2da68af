"""Tests for column expressions against values computed by hand or in plain Python."""

from datetime import date, timedelta

import pytest
from dateutil.relativedelta import relativedelta
from pyspark.sql import functions as F

from studyloom.functions.answers import export_validation_error, parse_answer
from studyloom.plans.research import rounded_age
from studyloom.plans.views import visit_context, visit_dates_clean
from studyloom.sources.schemas import ALL_ITEMS, UHDRS
from tests.support import bag, make_dataframe, to_records, write_tables


def evaluate(spark, schema, rows, expression):
    indexed_df = make_dataframe(
        spark, f"place int, {schema}", [(index, *row) for index, row in enumerate(rows)]
    )
    records = to_records(indexed_df.select("place", expression.alias("result")))
    return [row["result"] for row in sorted(records, key=lambda row: row["place"])]


def assert_evaluates_to(spark, expression, cases, data_type="string"):
    assert evaluate(
        spark, f"value {data_type}", [(value,) for value in cases], expression
    ) == list(cases.values())


BIRTH_DATES = [
    date(2000, 2, 29),
    date(1999, 8, 31),
    date(2000, 1, 31),
    date(2001, 12, 1),
]
BIRTH_AND_REFERENCE_DATES = [
    (dob, date(1998, 1, 1) + timedelta(days))
    for dob in BIRTH_DATES
    for days in range(2_700)
]


def test_rounded_age_matches_relativedelta(spark):
    deltas = [relativedelta(as_of, dob) for dob, as_of in BIRTH_AND_REFERENCE_DATES]
    assert evaluate(
        spark,
        "born date, day date",
        BIRTH_AND_REFERENCE_DATES,
        rounded_age(F.col("born"), F.col("day")),
    ) == [round(delta.years + delta.months / 12 + delta.days / 365) for delta in deltas]


def test_age_at_visit_is_in_completed_years(spark, tmp_path):
    def completed_years(start, end):
        return end.year - start.year - ((end.month, end.day) < (start.month, start.day))

    data_dir = write_tables(
        tmp_path,
        subjects=[
            {"subject_id": str(dob), "date_of_birth_subject": dob}
            for dob in BIRTH_DATES
        ],
        log_session=[
            (session_id, str(dob), as_of)
            for session_id, (dob, as_of) in enumerate(BIRTH_AND_REFERENCE_DATES)
        ],
        study_forms=[
            (str(dob), str(as_of), {"visit_date": as_of})
            for dob, as_of in BIRTH_AND_REFERENCE_DATES
        ],
        rating_scales=[],
        data_dictionary=[],
    )
    ages = [
        completed_years(dob, as_of) if dob <= as_of else -completed_years(as_of, dob)
        for dob, as_of in BIRTH_AND_REFERENCE_DATES
    ]
    assert bag(visit_context(spark, data_dir).select("log_session_id", "age")) == bag(
        list(enumerate(ages))
    )


def test_parses_visit_number_arm_and_status(spark, tmp_path):
    statuses = {
        "v12_arm_2": 2,
        "xv03_arm_4v5_arm_6": 1,
        "enrollment_arm_1": None,
        "V1_arm_1": 2,
    }
    data_dir = write_tables(
        tmp_path,
        study_forms=[
            ("1", event, {"complete": code}) for event, code in statuses.items()
        ],
    )
    assert bag(
        visit_dates_clean(spark, data_dir).select(
            "sequence_num", "study_arm", "complete"
        )
    ) == bag([(12, 2, True), (3, 4, False), (None, None, False), (None, None, True)])


def test_item_names():
    assert len(set(ALL_ITEMS)) == 96
    assert {"uhdrs_luria", "uhdrs_gait", "uhdrs_finger_taps_right"} <= set(
        UHDRS.clean_items
    )


def evaluate_export_faults(spark, payloads):
    rows = [("1", "v1", payload) for payload in payloads]
    return evaluate(
        spark,
        "record_id string, redcap_event_name string, payload string",
        rows,
        export_validation_error(),
    )


def test_payload_must_be_single_valid_json_object(spark):
    # The payloads are synthetic, and the invalid ones are intentionally malformed.
    valid = ["{}", ' {"a": "b"}\n', '{"a": {"b": [1]}, "c": null}']
    invalid = [
        None,
        "",
        "null",
        "3",
        "[{}]",
        '{"a":"b"',
        '{"a":"b"} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{'a':'b'}",
        '{"a":"\n"}',
    ]
    invalid += ['{"a":"\\q"}', '{"a":"b",}', '{"a":NaN}', "{},null", "{},null]"]
    assert set(evaluate_export_faults(spark, valid)) == {None}
    assert set(evaluate_export_faults(spark, invalid)) == {
        "payload is not a whole JSON object"
    }


def test_server_error_is_detected_only_by_top_level_key(spark):
    assert set(
        evaluate_export_faults(spark, ['{"error":null}', '{"\\u0065rror":""}'])
    ) == {"the server answered with an error"}
    assert set(
        evaluate_export_faults(spark, ['{"a":"error"}', '{"a":{"error":""}}'])
    ) == {None}


@pytest.mark.parametrize(
    ("database_type", "fitting", "misfits"),
    [
        (
            "smallint",
            ["3", "3.00", "-32768", "007"],
            ["32768", "2.5", "3.", "+3", " 3", "3\n", "٣"],
        ),
        ("integer", ["0", "9"], ["-", "+", ".", " ", "x"]),
        ("bigint", ["9223372036854775807.0"], ["9223372036854775808", "1e3"]),
        ("double precision", ["-1.25", "7"], [".5", "NaN", "1e3"]),
        ("boolean", ["0", "1"], ["true", "1.0"]),
        (
            "date",
            ["2024-02-29"],
            ["2023-02-29", "2024-2-9", "2024-02-29 10:00", "0000-01-01"],
        ),
        (
            "timestamp",
            ["2024-03-10 02:30"],
            ["2024-03-10", "2024-03-10 24:00", "2024-02-30 10:00"],
        ),
        (
            "timestamp",
            ["2024-03-10 23:59:59"],
            ["2024-03-10 23:59:60", "2024-03-10 23:59:59.5"],
        ),
        ("varchar(15)", ["😀" * 15], ["x" * 16]),
        ("text", ["anything\n", "NaN"], ["", "None", "nan", None]),
    ],
)
def test_parse_answer_accepts_only_valid_values_for_type(
    spark, database_type, fitting, misfits
):
    cases = dict.fromkeys(fitting, True) | dict.fromkeys(misfits, False)
    assert_evaluates_to(
        spark, parse_answer(F.col("value"), database_type).isNotNull(), cases
    )
