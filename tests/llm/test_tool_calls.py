"""Tool-call linking on a made-up conversation log."""

import pytest

from panelcast.llm.tool_calls import canonical, link_tool_calls, problems

CALLS = "conv_id long, call_id string, position long, after string, tool string, arguments string"
RESULTS = "conv_id long, call_id string, position long, content string"
RULES = '{"type":"object","required":["q"],"properties":{"q":{"type":"string"}}}'


def test_calls_are_linked_ordered_and_checked(spark):
    calls = [
        (1, "c", 1, "b", "find", '{"q": "z", "n": 2.0}'),
        (1, "b", 5, "a", "find", '{"n": 1}'),
        (1, "a", 9, None, "find", '{"q": "x"}'),
        (1, "a", 11, None, "find", '{"q": "later copy"}'),
        (2, "x", 1, "y", "find", "not json"),
        (2, "y", 2, "x", "other", None),
        (None, "n", 1, None, "find", "{}"),
    ]
    results = [(1, "a", 10, "ok"), (1, "c", 2, None), (3, "lost", 1, "?")]
    schemas = spark.createDataFrame([("find", RULES)], "tool string, schema string")
    frames = spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS)
    found = {(r.conv_id, r.call_id): r for r in link_tool_calls(*frames, schemas).collect()}
    assert {k: (r.status, r.depth) for k, r in found.items()} == {
        (1, "a"): ("linked", 0),
        (1, "b"): ("no result", 1),
        (1, "c"): ("linked", 2),
        (2, "x"): ("circular", None),
        (2, "y"): ("circular", None),
        (3, "lost"): ("no call", None),
    }
    assert found[1, "b"].problem == "arguments.q: missing"
    assert found[1, "c"].line == '{"arguments":{"n":2,"q":"z"},"result":null,"tool":"find"}'
    assert found[2, "x"].problem == "arguments are not JSON"
    assert found[2, "y"].problem == "no single schema for the tool"
    assert link_tool_calls(frames[0].limit(0), frames[1].limit(0), schemas).count() == 0


def test_schema_rules_and_canonical_form():
    schema = {"type": "array", "items": {"type": "integer", "maximum": 3}}
    assert problems([1, 5, True, "a"], schema) == [
        "arguments[1]: out of range",
        "arguments[2]: not integer",
        "arguments[3]: not integer",
    ]
    assert canonical({"b": [1.0, 1.5], "a": "é"}) == '{"a":"é","b":[1,1.5]}'


@pytest.mark.parametrize(
    "value, schema, expected",
    [
        (None, {"type": ["string", "null"]}, []),
        (3, {"type": ["string", "null"]}, ["arguments: not string or null"]),
        ("ab", {"pattern": "^b"}, ["arguments: does not match the pattern"]),
        ("ab", {"maxLength": 1}, ["arguments: length out of range"]),
        ([], {"minItems": 1}, ["arguments: length out of range"]),
        (3, {"anyOf": [{"type": "string"}, {"minimum": 4}]}, ["arguments: fits none of the alternatives"]),
        ({"a": 1}, {"additionalProperties": {"type": "string"}}, ["arguments.a: not string"]),
        (3, {"multipleOf": 2, "title": "x"}, ["arguments: schema keyword multipleOf is not checked"]),
        (3, {"type": "text"}, ["arguments: not text"]),
    ],
)
def test_schema_keywords_are_checked_or_named(value, schema, expected):
    assert problems(value, schema) == expected
