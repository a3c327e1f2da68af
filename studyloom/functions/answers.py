"""Parse and validate survey server exports, which store each row's answers as a JSON object of strings.

Spark's built-in parsers are lenient: `from_json` ignores trailing garbage, and casts trim their input and accept
`2024-2-9` or `1e3`. Study data must be parsed exactly or rejected, so these expressions add strict validation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values the export uses for an unanswered question.
NULL_STRINGS = ["", "None", "nan"]

# Option k of checkbox field f is exported under the key `f___k`.
CHECKBOX_SEPARATOR = "___"

INTEGER_TYPES = ["smallint", "integer", "bigint"]

# Anchor with \z because $ would allow a trailing newline. Exports often write the code 3 as `3.0`.
INTEGER_PATTERN = r"\A-?[0-9]+(?:\.0+)?\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
DAY = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATETIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?\z"


def _first_validation_error(is_single_object: Column, has_error: Column) -> Column:
    return (
        F.when(
            F.col("record_id").isNull() | F.col("redcap_event_name").isNull(),
            "no record or event",
        )
        .when(~is_single_object, "payload is not a whole JSON object")
        .when(has_error, "the server answered with an error")
    )


def export_validation_error() -> Column:
    """Return the validation error for a `survey_export` row, or null if the row is valid.

    To detect trailing content, the payload is parsed as the first element of an array and must be immediately
    followed by a hash-based sentinel that the payload cannot forge. The answers are skipped, not materialized.
    """
    payload = F.col("payload")
    sentinel = F.xxhash64(payload)
    wrapped = F.concat(
        F.lit("["), payload, F.lit(',{"_end":'), sentinel.cast("string"), F.lit("}]")
    )
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    expected = F.array(
        F.struct(F.lit(None).cast("bigint").alias("_end")),
        F.struct(sentinel.alias("_end")),
    )
    is_single_object = F.from_json(
        wrapped, "array<struct<_end: bigint>>", strict_options
    ).eqNullSafe(expected)
    may_have_error_key = payload.contains("error") | payload.contains("\\u00")
    return _first_validation_error(
        is_single_object,
        may_have_error_key & F.array_contains(F.json_object_keys(payload), "error"),
    )


def with_parsed_answers(export_df: DataFrame) -> DataFrame:
    """Add an `answers` variant column and a `fault` column to `survey_export` rows, parsing each payload once.

    `fault` holds the same errors as `export_validation_error`, and the same sentinel detects trailing content. Variants
    do not support duplicate keys, so such payloads, which are ambiguous anyway, are treated as invalid objects here.
    """
    payload = F.col("payload")
    parsed = F.col("_parsed")
    sentinel = F.xxhash64(payload)
    is_single_value = F.try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(sentinel)
    has_error = F.try_variant_get(parsed, "$[0].error", "variant").isNotNull()
    wrapped = F.concat(
        F.lit("["), payload, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    return export_df.withColumn("_parsed", F.try_parse_json(wrapped)).select(
        *export_df.columns,
        F.try_variant_get(parsed, "$[0]", "variant").alias("answers"),
        _first_validation_error(
            is_single_value & payload.rlike(r"\A\s*\{"), has_error
        ).alias("fault"),
    )


def answer_map() -> Column:
    """Cast the `answers` variant to a map of strings."""
    return F.col("answers").cast("map<string,string>")


def extract_answer_strings(keys: Sequence[str]) -> Column:
    """Extract the values of `keys` from the `answers` variant as an array of strings.

    If all keys are valid identifiers, they are looked up by binary search. A form can have hundreds of keys, and
    building a single SQL expression is much faster than building one Column per key.
    """
    if not all(key.isidentifier() for key in keys):
        return F.array(*(answer_map()[key] for key in keys))
    lookups = ", ".join(f"variant_get(answers, '$.{key}', 'string')" for key in keys)
    return F.expr(f"array({lookups})")


def parse_answer(text: Column, database_type: str = "text") -> Column:
    """Parse an exported string as `database_type`, returning null if it is missing or invalid.

    Integers are never cast through double, so bigint values keep full precision.
    """
    if database_type in INTEGER_TYPES:
        # Fast path: most answers are a single digit, and a length check is much cheaper than a regex match.
        is_integer = (F.octet_length(text) == 1) | text.rlike(INTEGER_PATTERN)
        return F.when(
            is_integer, F.substring_index(text, ".", 1).try_cast(database_type)
        )
    if database_type == "double precision":
        return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    if database_type == "boolean":
        return F.when(text.isin("0", "1"), text == "1")
    if database_type == "date":
        return F.when(text.rlike(DAY), text.try_cast("date"))
    if database_type == "timestamp":
        return F.when(text.rlike(DATETIME_PATTERN), text.try_cast("timestamp_ntz"))
    if database_type.startswith("varchar("):
        max_length = int(database_type.removeprefix("varchar(").removesuffix(")"))
        return F.when(~text.isin(NULL_STRINGS) & (F.length(text) <= max_length), text)
    if database_type == "text":
        return F.when(~text.isin(NULL_STRINGS), text)
    raise ValueError(f"no answer can be read as {database_type!r}")
