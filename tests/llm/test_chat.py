"""Tests for chat formatting, using synthetic turns, tool calls and tool results."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from junctionflow.llm import json_values
from junctionflow.llm.chat import format_conversations
from tests.llm.corpora import with_conflicting_columns, table
from tests.support import collect_dicts

TOOLS = {
    "add": {
        "type": "object",
        "properties": {
            "terms": {"type": "array", "items": {"type": "number"}, "minItems": 1}
        },
        "required": ["terms"],
        "additionalProperties": False,
    }
}


def call(call_id: str, *terms, name: str = "add") -> str:
    terms = [{"$ref": term} if isinstance(term, str) else term for term in terms]
    body = {"name": name, "id": call_id, "arguments": {"terms": terms}}
    return f"<tool_call>{json.dumps(body)}</tool_call>"


def result(call_id: str, content) -> str:
    return (
        f"<tool_result>{json.dumps({'id': call_id, 'content': content})}</tool_result>"
    )


TURNS = [
    (1, 0, "user", "Add é."),
    (1, 0, "user", "Add é."),
    (1, 1, "assistant", "Sure. " + call("b", "a", 1.0) + call("a", 2, 3)),
    (1, 2, "tool", result("b", "</tool_result>")),
    (1, 3, "assistant", call("c", "b")),
    (1, 4, "tool", result("c", 6) + result("a", {"z": 5, "y": None})),
    (2, 0, "tool", result("e", 0)),
    (
        2,
        1,
        "assistant",
        call("a", "b") + call("b", "a") + call("e", name="halt") + "<tool_call>{",
    ),
    (2, 2, "assistant", call("e", True, "later")),
    (2, 3, "tool", result("a", 1) + result("a", 2) + result("b", 3)),
    (2, 4, "assistant", call("later", 1)),
    (3, 0, None, None),
    (3, 0, "user", call("u", 1) + "x" * 1_000_000),
    (3, None, "user", "no turn"),
    (None, 0, "user", "no conversation"),
    *[(4, turn, "assistant", call(f"c{turn}", turn)) for turn in range(25)],
    *[(4, 25 + turn, "tool", result(f"c{24 - turn}", 24 - turn)) for turn in range(25)],
]


@pytest.fixture(scope="module")
def parts(spark):
    turns = table(
        spark, TURNS[::-1], "conv_id long, turn long, role string, text string"
    )
    rows = collect_dicts(
        format_conversations(with_conflicting_columns(turns), TOOLS, turns_per_part=10)
    )
    return {(row["conv_id"], row["part"]): row for row in rows}


def test_output_is_unaffected_by_duplicates_and_repartitioning(spark, parts):
    turns = table(spark, TURNS * 4, "conv_id long, turn long, role string, text string")
    rows = collect_dicts(
        format_conversations(turns.repartition(7), TOOLS, turns_per_part=10)
    )
    assert len(rows) == len(parts)
    assert {(row["conv_id"], row["part"]): row for row in rows} == parts


def test_tool_calls_are_sorted_by_dependency_and_followed_by_results(parts):
    assert parts[1, 0]["json"] == (
        '{"messages":[{"content":"Add é.","role":"user"},'
        '{"content":"Sure.","role":"assistant","tool_calls":['
        '{"arguments":{"terms":[2,3]},"id":"a","name":"add"},'
        '{"arguments":{"terms":[{"$ref":"a"},1]},"id":"b","name":"add"}]},'
        '{"content":{"y":null,"z":5},"role":"tool","tool_call_id":"a"},'
        '{"content":"</tool_result>","role":"tool","tool_call_id":"b"},'
        '{"content":"","role":"assistant","tool_calls":['
        '{"arguments":{"terms":[{"$ref":"b"}]},"id":"c","name":"add"}]},'
        '{"content":6,"role":"tool","tool_call_id":"c"}]}'
    )
    assert [parts[1, 0][name] for name in ("n_messages", "n_calls", "problems")] == [
        6,
        3,
        [],
    ]


def test_reports_all_validation_errors_without_dropping_data(parts):
    assert parts[2, 0]["problems"] == [
        "turn 1: e: unknown tool",
        "turn 1: unreadable tool_call",
        "turn 1: a: circular reference",
        "turn 1: b: circular reference",
        "turn 1: e: result before its call",
        "turn 2: e: $.terms[0]: type",
        "turn 2: e: unresolved reference to later",
        "turn 2: e: repeated id",
        "turn 3: a: result without a call",
        "turn 4: later: no result",
    ]
    assert (parts[2, 0]["n_calls"], parts[2, 0]["json"].count("tool_call_id")) == (5, 4)


def test_preserves_turns_with_nulls_or_long_text(parts):
    null_message, long_message = json.loads(parts[3, 0]["json"])["messages"]
    assert (
        null_message == {"role": None, "content": ""}
        and long_message["content"] == TURNS[12][3]
    )
    assert (
        "no turn" in parts[3, None]["json"]
        and "no conversation" in parts[None, None]["json"]
    )


def test_matches_calls_to_results_across_conversation_parts(parts):
    assert sorted(part for conv_id, part in parts if conv_id == 4) == [0, 1, 2]
    messages = [
        m for part in range(3) for m in json.loads(parts[4, part]["json"])["messages"]
    ]
    assert [message["content"] for message in messages[1::2]] == list(range(25))


@pytest.mark.parametrize(
    ("text", "canonical"),
    [
        (
            "[1E30, 4.50, 2e-3, 1e-7, -0.0, 1e20]",
            "[1e+30,4.5,0.002,1e-7,0,100000000000000000000]",
        ),
        (r'{"\ufb33": 1, "\ud83d\ude00": 2, "\r": 3}', '{"\\r":3,"😀":2,"\ufb33":1}'),
        (r'"\u000f\/\u0041"', r'"\u000f/A"'),
    ],
    ids=["numbers", "keys", "escapes"],
)
def test_canonical_json_serialization(text, canonical):
    assert json_values.canonical(json_values.parse(text)) == canonical


SCALARS = st.none() | st.booleans() | st.integers() | st.floats(-1e15, 1e15) | st.text()


@settings(deadline=None, database=None)
@given(st.dictionaries(st.text(), SCALARS | st.lists(SCALARS, max_size=4), max_size=4))
def test_canonical_json_round_trips(value):
    assert json_values.parse(json_values.canonical(value)) == value


@pytest.mark.parametrize(
    "text",
    ["NaN", "1e999", '{"a": 1, "a": 2}', r'{"\ud800": 1}', "[" * 10**5],
    ids=range(5),
)
def test_rejects_invalid_or_ambiguous_json(text):
    with pytest.raises(ValueError):
        json_values.parse(text)


@pytest.mark.parametrize(
    ("schema", "good", "bad", "fault"),
    [
        ({"type": "integer"}, 2.0, True, "$: type"),
        ({"type": ["string", "null"], "maxLength": 1}, None, "ab", "$: maxLength"),
        ({"enum": [1, "a"]}, 1.0, True, "$: enum"),
        ({"exclusiveMinimum": 0}, 0.1, 0, "$: exclusiveMinimum"),
        (
            {"anyOf": [{"const": 0}, {"type": "string", "pattern": "^a"}]},
            "ab",
            "ba",
            "$: anyOf",
        ),
        (TOOLS["add"], {"terms": [1]}, {}, "$.terms: required"),
        (
            TOOLS["add"],
            {"terms": [1]},
            {"terms": [1], "more": 1},
            "$.more: not allowed",
        ),
    ],
)
def test_validates_schema_keywords(schema, good, bad, fault):
    actual = [
        list(json_values.iter_violations(value, schema, lambda _: False))
        for value in (good, bad)
    ]
    assert actual == [[], [fault]]


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        json_values.check_schema({"items": {"oneOf": []}})
