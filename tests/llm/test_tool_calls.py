"""Test tool call linking, ordering, validation and serialization. All chats are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from corpusmill.llm.json_schema import violations
from corpusmill.llm.tool_calls import format_chats
from tests.support import make_df, tuples

pytestmark = pytest.mark.usefixtures("side_by_side")

TOOLS = [
    ("f", '{"type": "object"}'),
    ("g", '{"required": ["x"]}'),
    ("g", None),
    (None, "{}"),
]


def call(call_id, *depends_on, name="f", arguments=None) -> str:
    body = {
        "name": name,
        "id": call_id,
        "arguments": arguments or {},
        "depends_on": depends_on,
    }
    return f"<tool_call>{json.dumps(body)}</tool_call>"


def result(call_id, content="ok") -> str:
    return (
        f"<tool_result>{json.dumps({'id': call_id, 'content': content})}</tool_result>"
    )


def collect_formatted_chats(spark, turns: list[tuple]) -> list[tuple]:
    turns_df = make_df(spark, turns, "conversations").repartition(3)
    turns_df = turns_df.withColumns(
        {name: F.lit(0) for name in ("link", "place", "name", "record")}
    )
    return tuples(
        format_chats(turns_df, make_df(spark, TOOLS, "name string, parameters string"))
    )


def test_formats_chat_as_canonical_json(spark):
    raw_json = '{ "z": 1.50, "a": {"y": [2.0, null], "b": "\\u00e9\\n"} }'
    turns = [
        (1, 0, "user", " My <tool_call> is no call. "),
        (
            1,
            1,
            "assistant",
            f"Let me see.\n{call('b', 'a')}\n{call('a', arguments=raw_json)}",
        ),
        (1, 2, "tool", result("b") + result("a", {"n": 1, "k": True})),
    ]
    first_call = '"arguments":{"a":{"b":"é\\n","y":[2,null]},"z":1.5},'
    first_call += '"depends_on":[],"id":"a","name":"f"'
    second_call = '"arguments":{},"depends_on":["a"],"id":"b","name":"f"'
    assert [row[1:] for row in collect_formatted_chats(spark, turns)] == [
        (
            0,
            0,
            "message",
            None,
            [],
            '{"content":" My <tool_call> is no call. ","role":"user"}',
        ),
        (1, 0, "message", None, [], '{"content":"Let me see.","role":"assistant"}'),
        (
            1,
            1,
            "call",
            "a",
            [],
            f'{{{first_call},"result":{{"k":true,"n":1}},"role":"assistant"}}',
        ),
        (1, 2, "call", "b", [], f'{{{second_call},"result":"ok","role":"assistant"}}'),
    ]


def test_normalizes_number_formatting(spark):
    raw_json = r'[1e2, 100.0, -2.5E-7, 1.2e10, 0e0, 1e-30, 1e30, "\" 1.0E2 1.0", true]'
    canonical_json = (
        r'[100,100,-0.00000025,12000000000,0,1.0E-30,1.0E30,"\" 1.0E2 1.0",true]'
    )
    results = (result("a", "?") + result("stray", "?")).replace('"?"', raw_json)
    turns = [
        (1, 0, "assistant", call("a", arguments=raw_json)),
        (1, 1, "tool", results),
    ]
    assert [
        row[6].count(canonical_json) for row in collect_formatted_chats(spark, turns)
    ] == [2, 1]


def test_reports_each_validation_error(spark):
    calls = [
        call("ring1", "ring2"),
        call("ring2", "ring1"),
        call("behind", "ring1"),
        call("ahead", "later"),
        call("lost", "elsewhere"),
        call("fine", "early"),
        call("alien", name="h"),
        call("bare", name="g"),
        call("twin"),
        call("echo"),
    ]
    result_ids = (
        "ring1 ring2 behind ahead lost fine alien bare twin echo later stray".split()
    )
    turns = [
        (1, 0, "tool", result("early")),
        (1, 1, "assistant", call("early") + call("twin") + call("mute")),
        (1, 2, "assistant", "".join(calls)),
        (1, 3, "assistant", call("later") + '<tool_call>{"id": "cut'),
        (
            1,
            4,
            "tool",
            "".join(map(result, result_ids)) + result("echo", 2) + "<tool_result>7",
        ),
        (2, 0, "assistant", call("elsewhere")),
        (2, 1, "tool", result("elsewhere") + result("mute")),
    ]
    assert {
        row[3:5]: row[5] for row in collect_formatted_chats(spark, turns) if row[5]
    } == {
        **{("call", call_id): ["cycle"] for call_id in ("ring1", "ring2", "behind")},
        **{("call", call_id): ["unmet_dependency"] for call_id in ("ahead", "lost")},
        **{("result", call_id): ["no_call"] for call_id in ("stray", "twin", "mute")},
        **{(kind, None): ["malformed"] for kind in ("call", "result")},
        ("call", "alien"): ["unknown_tool"],
        ("call", "bare"): ["$.x: required"],
        ("call", "twin"): ["duplicate_id"],
        ("call", "echo"): ["several_results"],
        ("call", "early"): ["early_result"],
        ("call", "mute"): ["missing_result"],
    }


def test_sorts_random_dags_and_long_chain_topologically(spark):
    rng = random.Random(5)
    turns = []
    dependencies = {}
    for turn in range(12):
        blocks = []
        for _ in range(300 if turn == 0 else rng.randrange(1, 15)):
            previous_ids = list(dependencies)
            call_id = f"c{len(dependencies)}"
            dependencies[call_id] = (
                previous_ids[-1:] if turn == 0 else rng.sample(previous_ids[-12:], 3)
            )
            blocks.append(call(call_id, *dependencies[call_id]))
        turns.append((1, turn, "assistant", "".join(rng.sample(blocks, len(blocks)))))
    rows = collect_formatted_chats(
        spark, [*turns, (1, 99, "tool", "".join(map(result, dependencies)))]
    )
    positions = {row[4]: i for i, row in enumerate(rows)}
    assert len(rows) == len(dependencies) and not any(row[5] for row in rows)
    assert all(
        positions[parent] < positions[child]
        for child in dependencies
        for parent in dependencies[child]
    )


def test_reused_call_id_does_not_cause_join_fanout(spark):
    exchange = [("assistant", call("a")), ("tool", result("a"))]
    turns = [(1, i, *turn) for i, turn in enumerate(exchange * 300)]
    errors = [row[5] for row in collect_formatted_chats(spark, turns)]
    assert errors == [["duplicate_id"], ["no_call"]] * 300


def test_handles_nulls_duplicates_and_empty_input(spark):
    turns = [
        (None, 1, "assistant", call("a")),
        (None, None, "tool", result("a", "x" * 10**6)),
    ] * 2
    rows = collect_formatted_chats(spark, [*turns, (3, None, None, None)])
    assert [row[:6] for row in rows] == [
        *[(None, 1, 1, "call", "a", [])] * 2,
        (3, None, 0, "message", None, []),
    ]
    assert len(json.loads(rows[0][6])["result"]) == 10**6
    assert rows[2][6] == '{"content":"","role":null}'
    assert collect_formatted_chats(spark, []) == []


def test_reports_json_schema_violations(spark):
    nested_schema = {
        "properties": {"a": {"items": {"properties": {"b": {"type": "integer"}}}}}
    }
    cases = [
        (
            {"a": [{"b": b} for b in (1, 2.0, 2.5, "3")]},
            nested_schema,
            "$.a[2].b $.a[3].b",
            "type",
        ),
        (
            {"a": 1, "b": 2},
            {**nested_schema, "additionalProperties": False},
            "$.b",
            "not allowed",
        ),
        ({"a": None}, {"required": ["a", "b"]}, "$.b", "required"),
        ([None, "s", True], {"items": {"type": ["null", "string"]}}, "$[2]", "type"),
        (["1", 1, {"k": 1}], {"items": {"enum": [1, {"k": 1}]}}, "$[0]", "enum"),
        ([1, 2], {"items": {"const": 1}}, "$[1]", "const"),
        ([0, 1, "0"], {"items": {"minimum": 1}}, "$[0]", "minimum"),
        ([1, 1.5], {"items": {"maximum": 1}}, "$[1]", "maximum"),
        (["", "é", 5], {"items": {"minLength": 1}}, "$[0]", "minLength"),
        (["é", "ab"], {"items": {"maxLength": 1}}, "$[1]", "maxLength"),
        ([[], [1]], {"items": {"minItems": 1}}, "$[0]", "minItems"),
        ([1, 2], {"maxItems": 1, "required": ["a"]}, "$", "maxItems"),
        ("{}", {"type": "object"}, "$", "type"),
        ({"a": 1}, {"format": "unheard of"}, "", ""),
        ({"a": 1}, None, "", ""),
    ]
    rows = [
        (n, json.dumps(case[0]), json.dumps(case[1])) for n, case in enumerate(cases)
    ]
    violations_df = make_df(spark, rows, "n int, value string, rules string").select(
        "n", violations(F.parse_json("value"), F.parse_json("rules")).alias("found")
    )
    assert [errors for _, errors in tuples(violations_df)] == [
        [f"{path}: {rule}" for path in paths.split()] for _, _, paths, rule in cases
    ]
