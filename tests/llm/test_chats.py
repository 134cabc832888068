"""Tests for tool call ordering, linking, validation and canonical JSON. All turns are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from cartledger.llm import queries
from cartledger.llm.chats import format_chats
from cartledger.llm.json_values import canonical, parse_json_object, violations
from cartledger.llm.messages import parse_message
from tests.support import read_rows

TOOLS = {
    "add": {
        "properties": {"a": {"anyOf": [{"type": "integer"}, {"type": "object"}]}},
        "required": ["a"],
        "additionalProperties": False,
    }
}


def format_tool_call(call_id, a=1, name="add"):
    body = json.dumps({"name": name, "id": call_id, "arguments": {"a": a}})
    return f"<tool_call>{body}</tool_call>"


def result(call_id):
    return json.dumps({"tool_call_id": call_id, "content": f"of {call_id}"})


def collect_formatted_chats(spark, rows, **options):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    extra_columns = {
        name: F.lit("extra") for name in ("chat", "id", "json", "parsed", "part")
    }
    formatted_df = format_chats(turns_df.withColumns(extra_columns), TOOLS, **options)
    return formatted_df.orderBy("conv_id", "first_turn", "shard").collect()


def test_canonical_json():
    value = parse_json_object(
        '{ "b": [1.0, 1e2, 0.5, true], "a": "\\u00e9\\u001F\\ud800" }'
    )
    assert canonical(value) == '{"a":"é\\u001f\\ud800","b":[1,100,0.5,true]}'
    for text in (
        "[]",
        "{",
        '{"a": NaN}',
        '{"a": 1e999}',
        '{"a":' + "[" * 500 + "]" * 500 + "}",
    ):
        assert parse_json_object(text) is None


@pytest.mark.parametrize(
    ("value", "schema", "expected"),
    [
        (True, {"type": "integer"}, ["$: type"]),
        (None, {"type": ["string", "null"]}, []),
        (True, {"enum": [1], "const": 1}, ["$: enum", "$: const"]),
        ("abc", {"maxLength": 2, "pattern": "^b"}, ["$: pattern", "$: maxLength"]),
        (
            [1, 7],
            {"items": {"maximum": 5}, "minItems": 3},
            ["$: minItems", "$[1]: maximum"],
        ),
        ({"b": 1}, TOOLS["add"], ["$.a: required", "$.b: not allowed"]),
        ({"a": "1"}, TOOLS["add"], ["$.a: anyOf"]),
    ],
)
def test_schema_violations(value, schema, expected):
    assert list(violations(value, schema)) == expected


def test_reports_dependency_cycle_and_keeps_calls():
    text = (
        format_tool_call("x", {"$ref": "y"})
        + format_tool_call("y", {"$ref": "x"})
        + format_tool_call("z")
        + "<tool_call>{oops"
    )
    message = parse_message("assistant", text, TOOLS)
    assert message.calls == ['"z"', '"x"', '"y"']
    assert message.problems == ["bad_call", 'cycle "x"', 'cycle "y"']
    assert json.loads(message.json)["content"] == "<tool_call>{oops"


def test_results_follow_their_calls_in_dependency_order(spark):
    turns = [
        (
            "assistant",
            "Sure. "
            + format_tool_call("late", {"$ref": "early"})
            + format_tool_call("early", 2.0),
        ),
        ("tool", result("late")),
        ("user", "Well?"),
        ("tool", result("early")),
    ]
    [record] = collect_formatted_chats(
        spark, [(1, turn, *row) for turn, row in enumerate(turns)] * 2
    )
    assert record.messages == (
        '[{"content":"Sure.","role":"assistant","tool_calls":['
        '{"arguments":{"a":2},"id":"early","name":"add"},'
        '{"arguments":{"a":{"$ref":"early"}},"id":"late","name":"add"}]},'
        '{"content":"of early","role":"tool","tool_call_id":"early"},'
        '{"content":"of late","role":"tool","tool_call_id":"late"},'
        '{"content":"Well?","role":"user"}]'
    )
    assert (record.n_messages, record.n_calls, record.n_linked, record.valid) == (
        4,
        2,
        2,
        True,
    )


def test_reports_broken_links_without_dropping_messages(spark):
    chats = {
        None: (
            [
                format_tool_call("a"),
                result("a"),
                format_tool_call("b", {"$ref": "a"}),
                result("b"),
            ],
            [],
        ),
        1: ([format_tool_call("a")], ['no_result "a"']),
        2: (
            [result("a"), format_tool_call("a")],
            ['no_result "a"', 'unlinked_result "a"'],
        ),
        3: (
            [format_tool_call("a"), format_tool_call("a"), result("a")],
            ['repeated_id "a"', 'unlinked_result "a"'],
        ),
        4: (
            [format_tool_call("a", {"$ref": "gone"}), result("a")],
            ['bad_reference "gone"'],
        ),
        5: (
            [format_tool_call("a", name="drop"), result("a"), "{"],
            ["bad_result", 'unknown_tool "a"'],
        ),
        6: (
            [format_tool_call("a", "one"), result("a")],
            ['bad_arguments "a" $.a: anyOf'],
        ),
        7: ([format_tool_call("a"), result("a"), result("a")], ['several_results "a"']),
    }
    rows = [
        (conv_id, turn, "tool" if text[0] == "{" else "assistant", text)
        for conv_id, (texts, _) in chats.items()
        for turn, text in enumerate(texts)
    ]
    actual = {
        row.conv_id: (row.n_messages, row.problems)
        for row in collect_formatted_chats(spark, rows)
    }
    assert actual == {
        conv_id: (len(texts), problems) for conv_id, (texts, problems) in chats.items()
    }


def test_handles_edge_case_rows(spark):
    long_text = "word " * 200_000
    rows = [(1, None, "user", "lost"), (1, 0, None, None), (1, 0, "user", long_text)]
    assert [
        json.loads(record.messages) for record in collect_formatted_chats(spark, rows)
    ] == [
        [{"role": "user", "content": "lost"}],
        [{"role": None, "content": ""}, {"role": "user", "content": long_text}],
    ]
    assert collect_formatted_chats(spark, []) == []


def test_record_size_is_bounded_for_large_conversations(spark):
    rows = [(1, n, "user", str(n)) for n in range(95)]
    rows += [(2, 7, "user", str(n)) for n in range(300)]
    records = collect_formatted_chats(spark, rows, part_turns=10)
    contents = [
        int(m["content"]) for record in records for m in json.loads(record.messages)
    ]
    assert contents[:95] == list(range(95)) and sorted(contents[95:]) == list(
        range(300)
    )
    assert max(record.n_messages for record in records) <= 25


def test_sample_conversations_round_trip(spark, small_tables):
    rows = sorted(
        tuple(row.values()) for row in read_rows(small_tables, "conversations")
    )
    records = (
        queries.chat_records(spark, small_tables, TOOLS).orderBy("conv_id").collect()
    )
    messages = [
        (record.conv_id, message["role"], message["content"])
        for record in records
        for message in json.loads(record.messages)
    ]
    assert messages == [(conv_id, role, text) for conv_id, _, role, text in rows]
