"""Test linking, ordering, validating and serialising tool calls. All chat turns are synthetic."""

import json
import random
from functools import cache

import pytest
from pyspark.sql import functions as F

from studyloom.llm import tool_calls
from tests.llm.corpus import documents

TOOLS = {"look": {"type": "object", "required": ["at"]}}


def call(call_id, *dependencies, name="look"):
    return (
        call_id,
        name,
        json.dumps({"at": [f"${{{dependency}.text}}" for dependency in dependencies]}),
    )


def test_calls_are_ordered_validated_and_followed_by_results(spark, tmp_path):
    invalid_calls = [
        call(None),
        call("a"),
        call("d", name="leap"),
        ("e", "look", '{"at": '),
        ("f", "look", "{}"),
        call("g", "later"),
        call("h", "i"),
        call("i", "h"),
        call("j", "c"),
    ]
    messages = [
        (1, 0, "user", "Look.", None, None),
        (
            1,
            1,
            "assistant",
            "Looking.",
            [call("c", "a", "b"), call("b", "a"), call("a")],
            None,
        ),
        (
            1,
            2,
            "tool",
            ' {"z": [1, {"y": null, "x": 2.50}], "é": "\\u0041"} ',
            None,
            "c",
        ),
        (1, 3, "tool", "plain", None, "a"),
        (1, 3, "tool", "plain", None, "a"),
        (1, 4, "tool", None, None, "b"),
        (1, 5, "assistant", None, invalid_calls, None),
        (1, 6, "assistant", None, [call("later")], None),
        (1, None, None, None, None, None),
        (2, 0, "tool", "for another conversation", None, "j"),
        (None, 0, "assistant", None, [call("a")], None),
        (None, 1, "tool", "1", None, "a"),
    ]
    documents(spark, messages[::-1], tool_calls.MESSAGES_SCHEMA).write.parquet(
        str(tmp_path / "messages")
    )
    (tmp_path / "tools.json").write_text(json.dumps(TOOLS))
    paths = [str(tmp_path / name) for name in ("messages", "tools.json", "lines")]
    lines = (
        tool_calls.format_tool_logs(spark, *paths)
        .orderBy(F.asc_nulls_last("conv_id"), "position")
        .collect()
    )

    assert [line.position for line in lines] == [*range(20), 0, 0, 1]
    assert [(line.kind, line.call_id, line.level, line.status) for line in lines] == [
        ("text", None, None, "ok"),
        ("text", None, None, "ok"),
        *(
            (kind, call_id, level, "ok")
            for level, call_id in enumerate("abc")
            for kind in ("call", "result")
        ),
        ("result", "a", None, "duplicate_result"),
        ("call", None, 0, "missing_id"),
        ("call", "a", 0, "duplicate_id"),
        ("call", "d", 0, "unknown_tool"),
        ("call", "e", 0, "malformed_arguments"),
        ("call", "f", 0, "invalid_arguments"),
        ("call", "g", 0, "unknown_reference"),
        ("call", "j", 0, "unanswered"),
        ("call", "h", None, "circular_reference"),
        ("call", "i", None, "circular_reference"),
        ("call", "later", 0, "unanswered"),
        ("text", None, None, "ok"),
        ("result", "j", None, "orphan_result"),
        ("call", "a", 0, "ok"),
        ("result", "a", 0, "ok"),
    ]
    assert [line.detail for line in lines if line.detail] == ["$.at is missing"]
    assert (
        lines[2].json
        == '{"arguments":{"at":[]},"id":"a","name":"look","role":"assistant","type":"call"}'
    )
    assert json.loads(lines[7].json)["output"] == {
        "z": [1, {"x": 2.5, "y": None}],
        "é": "A",
    }
    for line in lines:
        assert line.json == json.dumps(
            json.loads(line.json),
            sort_keys=True,
            separators=(",", ":"),
            ensure_ascii=False,
        )


def test_canonicalises_numbers_and_rejects_overflow(spark):
    cases = {
        "100": [
            "1e2",
            "100",
            "100.0",
            "1.00E+2",
            "10000e-2",
            "100." + "0" * 50,
            "100." + "0" * 50 + "1",
        ],
        "-0.00000015": ["-1.5e-7", "-0.000000150"],
        "0": ["-0.0", "0e99999999999", "1e-400"],
        "9007199254740993": ["9007199254740993", "9.007199254740993e15"],
        "1.0E40": ["1e40", "1" + "0" * 40],
        '["1e2 \\" 1e2",true,12.5]': ['["1e2 \\" 1e2", true, 125e-1]'],
        None: [
            "1e400",
            "[-1e400]",
            "[01e2]",
            "[1e]",
            "1" + "0" * 400,
            "42 results",
            "{} {}",
            "1,2",
            "",
            None,
        ],
    }
    texts = spark.createDataFrame(
        [(text,) for inputs in cases.values() for text in inputs], "text string"
    )
    actual = texts.select(
        "text", F.to_json(tool_calls.parse_canonical_json(F.col("text")))
    ).collect()
    assert dict(actual) == {
        text: canonical for canonical, inputs in cases.items() for text in inputs
    }


def test_links_match_sequential_reference(spark):
    """Calls and results share a few IDs and arrive in random order. One result is very long."""
    rng, messages, expected = random.Random(2), [], []
    for conv_id in range(30):
        blocks, block_by_call_id = [], {}
        for turn in range(8):
            call_id = rng.choice("abc")
            if rng.random() < 0.4:
                messages.append(
                    (conv_id, turn, "assistant", None, [call(call_id)], None)
                )
                blocks.append(
                    [
                        (
                            conv_id,
                            turn,
                            (
                                "duplicate_id"
                                if call_id in block_by_call_id
                                else "unanswered"
                            ),
                        )
                    ]
                )
                block_by_call_id.setdefault(call_id, blocks[-1])
                continue
            messages.append(
                (
                    conv_id,
                    turn,
                    "tool",
                    "1e2 " * (1 if expected else 50_000),
                    None,
                    call_id,
                )
            )
            if len(block := block_by_call_id.get(call_id, [])) == 1:
                block[:] = [(*block[0][:2], "ok"), (conv_id, turn, "ok")]
            else:
                blocks.append(
                    [(conv_id, turn, "duplicate_result" if block else "orphan_result")]
                )
        expected += [line for block in blocks for line in block]

    lines = sorted(
        tool_calls.link_tool_calls(
            documents(spark, messages, tool_calls.MESSAGES_SCHEMA), TOOLS
        ).collect()
    )
    assert [(line.conv_id, line.turn, line.status) for line in lines] == expected
    assert {
        json.loads(line.json)["output"] for line in lines if line.kind == "result"
    } == {100, "1e2 " * 50_000}


def test_dependency_levels_match_longest_path_lengths(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(150), 150)
    dependencies = {
        node: rng.sample(nodes[max(0, i - 4) : i], min(i, 2))
        for i, node in enumerate(nodes)
    }
    get_level = cache(
        lambda node: max(
            (get_level(target) + 1 for target in dependencies[node]), default=0
        )
    )
    edges = [
        (node, target) for node in dependencies for target in dependencies[node]
    ] + [(-1, -2), (-2, -1), (-2, 5), (-3, -1)]

    actual = dict(
        tool_calls.compute_dependency_levels(
            spark.createDataFrame(edges, "node int, target int")
        ).collect()
    )
    assert actual == {node: get_level(node) for node in nodes[1:]} | dict.fromkeys(
        [-1, -2, -3], tool_calls.CYCLE_LEVEL
    )


def test_validates_basic_schema_keywords(spark):
    schema = {
        "type": "object",
        "properties": {
            "count": {"type": "integer", "minimum": 1, "exclusiveMaximum": 5},
            "tags": {
                "type": ["array", "null"],
                "maxItems": 2,
                "items": {"type": "string", "pattern": "^[a-z]+$"},
            },
            "unit": {"enum": ["m", 1]},
            "where": {"required": ["a.b"], "additionalProperties": {"type": "boolean"}},
        },
        "additionalProperties": False,
    }
    cases = {
        '{"count": 4.0, "tags": null, "unit": 1, "where": {"a.b": true}}': None,
        '{"tags": ["a", "b"], "where": 3}': None,
        "[]": "$ is not of type object",
        '{"count": "2"}': "$.count is not of type integer",
        '{"count": 1.5}': "$.count is not of type integer",
        '{"count": null}': "$.count is not of type integer",
        '{"count": 0}': "$.count breaks its minimum",
        '{"count": 5}': "$.count breaks its exclusiveMaximum",
        '{"tags": ["a", "b", "c"]}': "$.tags breaks its maxItems",
        '{"tags": ["a", "B"]}': "$.tags[] breaks its pattern",
        '{"unit": "1"}': "$.unit is none of its choices",
        '{"where": {}}': "$.where.a.b is missing",
        '{"where": {"a.b": 0}}': "$.where.* is not of type boolean",
        '{"other": null}': "$.* is not allowed",
    }
    arguments = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(
            arguments.select(
                "text", tool_calls.schema_violation(F.parse_json("text"), schema)
            ).collect()
        )
        == cases
    )


def test_validates_schema_composition_refs_and_tuples(spark):
    schema = {
        "$defs": {
            "step": {"type": "number", "multipleOf": 0.1},
            "point": {
                "prefixItems": [{"const": "xy"}, {"$ref": "#/$defs/step"}],
                "items": {"type": "null"},
            },
        },
        "properties": {
            "start": {"$ref": "#/$defs/point"},
            "end": {"anyOf": [{"$ref": "#/$defs/step"}, {"type": "null"}]},
            "size": {"oneOf": [{"type": "integer"}, {"type": "number", "minimum": 2}]},
            "name": {"allOf": [{"minLength": 2}, {"not": {"const": "root"}}]},
            "seen": {"uniqueItems": True},
        },
        "minProperties": 1,
    }
    cases = {
        '{"start": ["xy", 0.3, null], "end": null, "size": 1, "name": "ab", "seen": [1, "1", null]}': None,
        '{"start": [], "end": 0.7, "size": 2.5, "seen": "aa"}': None,
        "{}": "$ breaks its minProperties",
        '{"start": ["yx"]}': "$.start[0] is none of its choices",
        '{"start": ["xy", 0.35]}': "$.start[1] breaks its multipleOf",
        '{"start": ["xy", 1, 2]}': "$.start[] is not of type null",
        '{"end": "0.1"}': "$.end matches none of its alternatives",
        '{"size": 1.5}': "$.size matches none of its alternatives",
        '{"size": 3}': "$.size is ambiguous",
        '{"name": "a"}': "$.name breaks its minLength",
        '{"name": "root"}': "$.name is not allowed",
        '{"seen": [{"a": 1, "b": 2}, {"b": 2.0, "a": 1}]}': "$.seen repeats an item",
    }
    arguments = spark.createDataFrame([(text,) for text in cases], "text string")
    assert (
        dict(
            arguments.select(
                "text", tool_calls.schema_violation(F.parse_json("text"), schema)
            ).collect()
        )
        == cases
    )


@pytest.mark.parametrize(
    ("schema", "message"),
    [
        ({"anyOf": [{"unevaluatedItems": False}]}, "unevaluatedItems"),
        ({"$ref": "other.json"}, "undefined"),
        (
            {
                "$ref": "#/$defs/tree",
                "$defs": {"tree": {"items": {"$ref": "#/$defs/tree"}}},
            },
            "recursive",
        ),
    ],
)
def test_rejects_unsupported_schema(spark, schema, message):
    with pytest.raises(ValueError, match=message):
        tool_calls.schema_violation(F.parse_json("text"), schema)


def test_handles_empty_log_without_tools(spark):
    assert (
        tool_calls.link_tool_calls(
            documents(spark, [], tool_calls.MESSAGES_SCHEMA), {}
        ).count()
        == 0
    )
