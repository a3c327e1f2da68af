"""Convert tool-use chat logs into ordered, validated lines of canonical JSON, using only built-in Spark functions.

A message has `conv_id`, `turn`, `role` and `text`. It may also have `tool_calls`, a list of (`id`, `name`,
`arguments`), where the arguments are a JSON string. A message with role 'tool' is a tool result and references its
call through `tool_call_id`. Arguments reference the output of another call as `${id}` or `${id.field}`.

No step collects a whole conversation into a single task, so conversations of any length can be formatted.
"""

import itertools
import json
import operator
from collections.abc import Mapping
from decimal import Decimal
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyloom.operators.skew_safe import resolve_chains, add_row_numbers
from studyloom.sources.folders import create_scratch_dir

MESSAGES_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, "
    "tool_calls array<struct<id string, name string, arguments string>>, tool_call_id string"
)
REFERENCE_PATTERN = r"\$\{([^{}.]++)[^{}]*+\}"
CYCLE_LEVEL = 1 << 62

# Capture a JSON number's sign, integer part, fraction and exponent, and tokenize JSON to isolate candidate numbers.
JSON_NUMBER_PATTERN = r"\A(-?)(0|[1-9][0-9]*)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z"
JSON_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"?|[-+.0-9eE]++|[^-+.0-9eE"]++'
MAX_DECIMAL_PRECISION = 38

# Supported JSON Schema keywords: per-type bounds, other validation keywords, definitions and unchecked annotations.
BOUND_KEYWORDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
    "minProperties": ("object", operator.ge),
    "maxProperties": ("object", operator.le),
}
ASSERTION_KEYWORDS = {
    "type",
    "enum",
    "const",
    "multipleOf",
    "pattern",
    "uniqueItems",
    "required",
}
APPLICATOR_KEYWORDS = {
    "properties",
    "additionalProperties",
    "prefixItems",
    "items",
    "allOf",
    "anyOf",
    "oneOf",
    "not",
    "$ref",
}
DEFINITION_KEYWORDS = {"$defs", "definitions"}
ANNOTATION_KEYWORDS = {
    "$schema",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
    "deprecated",
}


def normalize_json_number(number: Column) -> Column:
    """Format a JSON number as a plain decimal without redundant zeros, or null if it exceeds MAX_DECIMAL_PRECISION."""
    sign, integer, fraction, exponent = (
        F.regexp_extract(number, JSON_NUMBER_PATTERN, group) for group in range(1, 5)
    )
    shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    trimmed_digits = F.ltrim(F.concat(integer, fraction), F.lit("0"))
    digits = F.rtrim(trimmed_digits, F.lit("0"))
    point = F.length(trimmed_digits) - F.length(fraction) + shift

    def format_decimal(parts: Column) -> Column:
        digits = parts["digits"]
        point = parts["point"].try_cast("int")
        length = F.length(digits)
        unsigned = (
            F.when(
                point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
            )
            .when(
                point >= length, F.concat(digits, F.repeat(F.lit("0"), point - length))
            )
            .otherwise(
                F.concat(F.left(digits, point), F.lit("."), F.substr(digits, point + 1))
            )
        )
        fits_precision = (length <= MAX_DECIMAL_PRECISION) & point.between(
            length - MAX_DECIMAL_PRECISION, MAX_DECIMAL_PRECISION
        )
        return F.when(digits == "", "0").when(fits_precision, F.concat(sign, unsigned))

    return F.transform(
        F.array(F.struct(digits.alias("digits"), point.alias("point"))), format_decimal
    )[0]


def parse_canonical_json(text: Column) -> Column:
    """Parse JSON into a variant with normalized numbers, or null unless the input is exactly one JSON value.

    Numbers that fit in MAX_DECIMAL_PRECISION digits are preserved exactly; others are rounded to the nearest double.
    A number that overflows a double has no JSON representation and makes the input invalid.
    """

    def normalize_token(token: Column) -> Column:
        rounded = token.try_cast("double").cast("string")
        number = F.coalesce(
            normalize_json_number(token),
            F.when(rounded.rlike(JSON_NUMBER_PATTERN), normalize_json_number(rounded)),
            rounded,
        )
        return F.when(token.rlike(JSON_NUMBER_PATTERN), number).otherwise(token)

    # Spark already parses short numbers without an exponent exactly, so most inputs can skip tokenization.
    tokens = F.transform(
        F.regexp_extract_all(text, F.lit(JSON_TOKEN_PATTERN), 0), normalize_token
    )
    needs_normalization = text.rlike(f"[0-9][eE]|[0-9.]{{{MAX_DECIMAL_PRECISION + 1}}}")
    normalized = F.when(needs_normalization, F.array_join(tokens, "")).otherwise(text)

    # The parser ignores trailing content. To detect it, require an unpredictable sentinel right after the value.
    sentinel = F.xxhash64(text)

    def unwrap_value(parsed_array: Column) -> Column:
        is_fully_parsed = F.try_variant_get(parsed_array, "$[1]", "bigint") == sentinel
        return F.when(
            is_fully_parsed, F.try_variant_get(parsed_array, "$[0]", "variant")
        )

    wrapped = F.concat(
        F.lit("["), normalized, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    return F.transform(F.array(F.try_parse_json(wrapped)), unwrap_value)[0]


def schema_violation(
    value: Column,
    schema: Mapping[str, Any] | bool,
    path: str = "$",
    definitions: Mapping[str, Any] | None = None,
) -> Column:
    """Return a variant's first JSON Schema validation error, or null if the value is valid or missing.

    The schema is compiled into a single expression. Each `$ref` is resolved against `definitions`, which defaults to
    the schema's own. Raises ValueError for an undefined or recursive `$ref`, or an unsupported keyword.
    """
    if isinstance(schema, bool):
        return F.when(value.isNotNull() & F.lit(not schema), f"{path} is not allowed")
    if (
        unsupported := schema.keys()
        - BOUND_KEYWORDS.keys()
        - ASSERTION_KEYWORDS
        - APPLICATOR_KEYWORDS
        - DEFINITION_KEYWORDS
        - ANNOTATION_KEYWORDS
    ):
        raise ValueError(
            f"the schema of {path} has keywords that cannot be checked: {sorted(unsupported)}"
        )
    if definitions is None:
        definitions = {
            f"#/{section}/{name}": schema[section][name]
            for section in DEFINITION_KEYWORDS
            for name in schema.get(section, ())
        }
    validate = partial(schema_violation, definitions=definitions)

    text = F.to_json(value)
    number = F.try_variant_get(value, "$", "double")
    string = F.try_variant_get(value, "$", "string")
    items = F.try_variant_get(value, "$", "array<variant>")
    fields = F.try_variant_get(value, "$", "map<string,variant>")
    is_type = {
        "object": text.startswith("{"),
        "array": text.startswith("["),
        "string": text.startswith('"'),
        "boolean": text.isin("true", "false"),
        "null": text == "null",
        "number": text.rlike("^-?[0-9]"),
        "integer": text.rlike("^-?[0-9]") & (number == F.rint(number)),
    }
    measures = {
        "number": number,
        "string": F.length(string),
        "array": F.size(items),
        "object": F.size(fields),
    }

    errors = []
    if "type" in schema:
        types = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        has_type = F.array_contains(F.array(*(is_type[name] for name in types)), True)
        errors.append(F.when(~has_type, f"{path} is not of type {' or '.join(types)}"))
    if "enum" in schema:
        choices = [
            F.to_json(parse_canonical_json(F.lit(json.dumps(choice))))
            for choice in schema["enum"]
        ]
        errors.append(F.when(~text.isin(*choices), f"{path} is none of its choices"))
    if "const" in schema:
        errors.append(validate(value, {"enum": [schema["const"]]}, path))
    if "multipleOf" in schema:
        # Use decimal arithmetic so that 0.3 is a multiple of 0.1. Fall back to double only on decimal overflow.
        exact_remainder = F.try_variant_get(value, "$", "decimal(38,18)") % Decimal(
            str(schema["multipleOf"])
        )
        remainder = F.coalesce(exact_remainder, number % schema["multipleOf"])
        errors.append(
            F.when(
                is_type["number"] & (remainder != 0), f"{path} breaks its multipleOf"
            )
        )
    if schema.get("uniqueItems"):
        distinct_items = F.array_distinct(
            F.transform(items, lambda item: F.to_json(item))
        )
        errors.append(
            F.when(F.size(distinct_items) < F.size(items), f"{path} repeats an item")
        )
    for keyword, (json_type, compare) in BOUND_KEYWORDS.items():
        if keyword in schema:
            errors.append(
                F.when(
                    is_type[json_type] & ~compare(measures[json_type], schema[keyword]),
                    f"{path} breaks its {keyword}",
                )
            )
    if "pattern" in schema:
        errors.append(
            F.when(
                is_type["string"] & ~string.rlike(schema["pattern"]),
                f"{path} breaks its pattern",
            )
        )
    for name in schema.get("required", ()):
        errors.append(
            F.when(~F.map_contains_key(fields, name), f"{path}.{name} is missing")
        )
    properties = schema.get("properties", {})
    prefix_schemas = schema.get("prefixItems", [])
    errors += [
        validate(fields[name], subschema, f"{path}.{name}")
        for name, subschema in properties.items()
    ]
    errors += [
        validate(F.get(items, index), subschema, f"{path}[{index}]")
        for index, subschema in enumerate(prefix_schemas)
    ]

    extra_values = F.map_values(
        F.map_filter(fields, lambda name, _: ~name.isin(*properties))
    )
    extra_items = (
        F.filter(items, lambda _, index: index >= len(prefix_schemas))
        if prefix_schemas
        else items
    )
    for keyword, values, subpath in (
        ("additionalProperties", extra_values, f"{path}.*"),
        ("items", extra_items, f"{path}[]"),
    ):
        if keyword in schema:
            errors.append(
                F.array_min(
                    F.transform(
                        values, lambda item: validate(item, schema[keyword], subpath)
                    )
                )
            )

    if "$ref" in schema:
        remaining_definitions = dict(definitions)
        if (subschema := remaining_definitions.pop(schema["$ref"], None)) is None:
            raise ValueError(
                f"the schema of {path} refers to {schema['$ref']}, which is undefined or recursive"
            )
        errors.append(schema_violation(value, subschema, path, remaining_definitions))
    errors += [
        validate(value, subschema, path) for subschema in schema.get("allOf", ())
    ]
    for keyword in ("anyOf", "oneOf"):
        if keyword in schema:
            match_count = sum(
                (
                    validate(value, subschema, path).isNull().cast("int")
                    for subschema in schema[keyword]
                ),
                F.lit(0),
            )
            error = F.when(match_count == 0, f"{path} matches none of its alternatives")
            errors.append(
                error
                if keyword == "anyOf"
                else error.when(match_count > 1, f"{path} is ambiguous")
            )
    if "not" in schema:
        errors.append(
            F.when(
                validate(value, schema["not"], path).isNull(), f"{path} is not allowed"
            )
        )
    return F.when(value.isNotNull(), F.coalesce(*errors, F.lit(None).cast("string")))


def compute_dependency_levels(edges: DataFrame) -> DataFrame:
    """Return each source `node` with its longest path length as `level`, or CYCLE_LEVEL if it reaches a cycle.

    Each node selects one of its targets, and the resulting chains are measured by pointer jumping. Nodes then switch
    to a deeper target until the levels converge, so even a very deep graph takes only a few iterations.
    """
    spark = edges.sparkSession
    work_dir = create_scratch_dir(edges.sparkSession)
    selected_edges = edges.groupBy("node").agg(F.max("target").alias("target"))
    for iteration in itertools.count():
        levels = resolve_chains(selected_edges).select(
            "node", F.coalesce("steps", F.lit(CYCLE_LEVEL)).alias("level")
        )
        candidate_level = F.least(F.coalesce("level", F.lit(0)) + 1, F.lit(CYCLE_LEVEL))
        state = (
            edges.join(levels.toDF("target", "level"), "target", "left")
            .groupBy("node")
            .agg(
                F.max(F.struct(candidate_level.alias("level"), "target")).alias(
                    "deepest"
                )
            )
            .join(levels, "node")
            .join(selected_edges, "node")
        )
        state.write.parquet(f"{work_dir}/pass-{iteration}")
        state = spark.read.schema(state.schema).parquet(f"{work_dir}/pass-{iteration}")
        has_deeper_target = F.col("deepest.level") > F.col("level")
        if state.where(has_deeper_target).isEmpty():
            return state.select("node", "level")
        target = F.when(has_deeper_target, F.col("deepest.target")).otherwise(
            F.col("target")
        )
        selected_edges = state.select("node", target.alias("target"))


def link_tool_calls(
    messages: DataFrame, tools: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    """Return one row per text, call and result in `messages`, validating calls against the JSON Schemas in `tools`.

    `position` is zero-based within each conversation. Messages are ordered by turn. A message's calls follow its text
    in dependency order (by `level`, then list order), and each result directly follows its call.
    `json` is canonical: keys sorted at every depth, normalized numbers, no whitespace, and null fields omitted.
    `status` is 'ok' or the first of the following that applies, with `detail` describing invalid arguments:

    * calls: missing_id, duplicate_id, unknown_tool, malformed_arguments, invalid_arguments, unknown_reference (matches
      no call in this or an earlier message), circular_reference (these calls sort last), unanswered;
    * results: orphan_result (no matching call, or from a turn before it), duplicate_result; these keep their own turn.

    No rows are dropped or deduplicated; only a message with calls and null text has no text row. Null turns sort last,
    ties are broken by content, and null `conv_id`s form a single conversation. Empty and very long texts are preserved,
    empty input produces no rows, and extra columns are ignored regardless of their names.
    """
    spark = messages.sparkSession
    work_dir = create_scratch_dir(spark)
    turn = F.col("turn")
    is_result = F.col("role").eqNullSafe("tool")
    content_cols = ["role", "text", "tool_calls", "tool_call_id"]
    message_sort_key = F.struct(
        turn.isNull().alias("undated"),
        turn,
        F.xxhash64(*content_cols).alias("content"),
        F.monotonically_increasing_id().alias("row"),
    )

    # Index 0 is the message text, followed by its calls. Staging keeps the generated IDs of duplicate rows stable.
    is_call = F.col("index") > 0
    padded_calls = F.array_prepend(F.coalesce("tool_calls", F.array()), None)
    items = (
        messages.select("conv_id", message_sort_key.alias("message"), *content_cols)
        .select("*", F.posexplode(padded_calls).alias("index", "call"))
        .where(
            is_call
            | is_result
            | F.col("text").isNotNull()
            | (F.size(padded_calls) == 1)
        )
        .select(
            F.struct("conv_id").alias("conversation"),
            F.when(is_call, F.col("call.id"))
            .when(is_result, F.col("tool_call_id"))
            .alias("call_id"),
            F.struct("message", "index").alias("place"),
            F.when(is_call, "call")
            .when(is_result, "result")
            .otherwise("text")
            .alias("kind"),
            "role",
            F.col("call.name").alias("tool"),
            F.when(is_call, F.col("call.arguments"))
            .otherwise(F.col("text"))
            .alias("body"),
        )
    )
    items.write.parquet(f"{work_dir}/items")
    items = spark.read.schema(items.schema).parquet(f"{work_dir}/items")

    # Deduplicate calls and results to the first row per call ID, so a heavily repeated ID cannot fan out the join.
    join_keys = ["conversation", "call_id"]
    item_sort_key = F.col("place")
    is_call = F.col("kind") == "call"
    is_result = F.col("kind") == "result"
    items_with_id = items.where(F.col("call_id").isNotNull())
    calls = (
        items_with_id.where(is_call)
        .groupBy(*join_keys)
        .agg(F.min(F.struct("place", "tool")).alias("first_call"))
    )

    def get_turn_key(col_name: str) -> Column:
        return F.struct(f"{col_name}.message.undated", f"{col_name}.message.turn")

    is_at_or_after_call = get_turn_key("place") >= get_turn_key("first_call.place")
    matched_results = (
        items_with_id.where(is_result)
        .join(calls.hint("rebalance").hint("shuffle_hash"), join_keys)
        .where(is_at_or_after_call)
    )
    results = matched_results.groupBy(*join_keys).agg(
        F.min("place").alias("first_result")
    )
    links = calls.join(results.hint("shuffle_hash"), join_keys, "left")
    links.write.parquet(f"{work_dir}/links")
    links = spark.read.schema(links.schema).parquet(f"{work_dir}/links")

    referenced_ids = F.array_distinct(
        F.regexp_extract_all("body", F.lit(REFERENCE_PATTERN))
    )
    references = (
        items.where(is_call)
        .select(
            "conversation",
            F.explode(referenced_ids).alias("call_id"),
            item_sort_key.alias("node"),
        )
        .join(links, join_keys, "left")
        .select("node", F.col("first_call.place").alias("target"))
    )
    references.write.parquet(f"{work_dir}/references")
    references = spark.read.schema(references.schema).parquet(f"{work_dir}/references")

    # Calls from earlier messages already sort first, so only references within a message affect the order.
    source_message = F.col("node.message")
    target_message = F.col("target.message")
    dangling_refs = references.where(
        target_message.isNull() | (target_message > source_message)
    )
    dependency_info = (
        compute_dependency_levels(references.where(target_message == source_message))
        .unionByName(
            dangling_refs.select("node", F.lit(True).alias("dangles")),
            allowMissingColumns=True,
        )
        .groupBy(F.col("node").alias("anchor"))
        .agg(F.max("level").alias("level"), F.max("dangles").alias("dangles"))
    )

    is_first_result = is_result & (item_sort_key == F.col("first_result"))
    parsed = F.col("parsed")
    level = F.coalesce("level", F.lit(0))
    violations = [
        F.when(F.col("tool") == name, schema_violation(parsed, schema))
        for name, schema in tools.items()
    ]
    call_status = (
        F.when(F.col("call_id").isNull(), "missing_id")
        .when(item_sort_key != F.col("first_call.place"), "duplicate_id")
        .when(F.col("tool").isNull() | ~F.col("tool").isin(*tools), "unknown_tool")
        .when(parsed.isNull(), "malformed_arguments")
        .when(F.col("detail").isNotNull(), "invalid_arguments")
        .when(F.col("dangles"), "unknown_reference")
        .when(level == CYCLE_LEVEL, "circular_reference")
        .when(F.col("first_result").isNull(), "unanswered")
    )
    is_orphan = F.col("first_call").isNull() | ~is_at_or_after_call
    result_status = F.when(is_orphan, "orphan_result").when(
        ~is_first_result, "duplicate_result"
    )

    # Variants store object keys in sorted order. A body that is not valid JSON is kept as a string.
    payload = F.coalesce(parsed, F.col("body").cast("variant"))
    tool = F.when(is_result, F.col("first_call.tool")).otherwise(F.col("tool"))
    line = F.struct(
        F.when(is_call, payload).alias("arguments"),
        F.when(F.col("kind") == "text", F.col("body")).alias("content"),
        F.col("call_id").alias("id"),
        tool.alias("name"),
        F.when(is_result, payload).alias("output"),
        "role",
        F.col("kind").alias("type"),
    )
    lines = (
        items_with_id.join(links, join_keys, "left")
        .unionByName(items.where(F.col("call_id").isNull()), allowMissingColumns=True)
        .withColumn(
            "anchor",
            F.when(is_first_result, F.col("first_call.place")).otherwise(item_sort_key),
        )
        .join(dependency_info, "anchor", "left")
        .withColumn(
            "parsed", F.when(is_call | is_result, parse_canonical_json(F.col("body")))
        )
        .withColumn("detail", F.coalesce(*violations, F.lit(None).cast("string")))
        .select(
            "conversation",
            F.struct(
                "anchor.message",
                level.alias("level"),
                "anchor.index",
                is_result.alias("after"),
            ).alias("order"),
            F.col("place.message.turn").alias("turn"),
            "kind",
            "call_id",
            tool.alias("tool"),
            F.when((is_call | is_first_result) & (level < CYCLE_LEVEL), level).alias(
                "level"
            ),
            F.coalesce(
                F.when(is_call, call_status).when(is_result, result_status), F.lit("ok")
            ).alias("status"),
            "detail",
            F.to_json(line, {"ignoreNullFields": "true"}).alias("json"),
        )
    )

    numbered = add_row_numbers(lines, ["conversation", "order"], "number")
    conversation_offsets = numbered.groupBy("conversation").agg(
        F.min("number").alias("opening")
    )
    position = F.col("number") - F.col("opening")
    return numbered.join(conversation_offsets.hint("rebalance"), "conversation").select(
        "conversation.conv_id",
        position.alias("position"),
        *lines.drop("conversation", "order").columns,
    )


def format_tool_logs(
    spark: SparkSession, messages_path: str, tools_path: str, output_path: str
) -> DataFrame:
    """Format a Parquet table of messages, given a JSON file that maps each tool's name to its schema.

    The output is partitioned by status, so rows that need repair can be read separately.
    """
    tools = json.loads(spark.read.text(tools_path, wholetext=True).first().value)
    lines = link_tool_calls(
        spark.read.schema(MESSAGES_SCHEMA).parquet(messages_path), tools
    )
    lines.write.partitionBy("status").parquet(output_path)
    return spark.read.schema(lines.schema).parquet(output_path)
