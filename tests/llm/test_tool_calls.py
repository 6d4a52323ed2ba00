import json
import random

import pytest

from stockroom.llm import tool_calls
from stockroom.llm.tool_calls import call_order, fault, link_tool_calls

SCHEMAS = {"add": {"type": "object", "required": ["a"], "additionalProperties": False, "properties": {"a": {"type": "number"}, "of": {"type": "array", "items": {"type": "integer"}}}}}
CALL = "conv_id long, call_id string, turn long, name string, arguments string, needs array<string>, message string"


def test_made_up_calls_are_linked_ordered_and_judged(spark):
    rows = [
        (1, "a", 5, "add", '{"of": [2], "a": 1.50}', ["b"], "x"),
        (1, "a", 9, "add", "{}", None, "x"),  # repeats an identifier
        (1, "b", 7, "add", '{"a": 2}', ["c", "nothing"], "x"),
        (1, "c", 8, "add", '{"a": 3}', None, "x"),
        (1, "d", 9, "add", '{"a": "3"}', ["c"], "x"),
        (2, "a", 1, "add", '{"a": 1}', ["b"], "x"), (2, "b", 2, "add", '{"a": 1}', ["a"], "x"), (2, "e", 3, "add", '{"a": 1}', [], "x"),
        (3, "a", None, "sub", None, None, "x"), (3, "b", 1, "add", "{", None, "x"), (3, "c", 1, "add", None, None, "x"),
        (None, "a", 1, "add", "{}", None, "x"), (3, None, 1, "add", "{}", None, "x"),
    ]
    results = [(1, "a", 6, "ü\n"), (1, "b", 8, None), (1, "c", 9, "three"), (1, "c", 9, "three"), (4, "z", 1, "lost"), (None, "a", 1, "")]
    calls = spark.createDataFrame(rows, CALL)
    answers = spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string")
    got = link_tool_calls(calls, answers, SCHEMAS).collect()
    status = {(r.conv_id, r.call_id): r.status for r in got}
    assert status == {
        (1, "a"): "ok", (1, "b"): "ok", (1, "c"): "ok", (1, "d"): "bad_arguments", (2, "a"): "cyclic", (2, "b"): "cyclic", (2, "e"): "no_result",
        (3, "a"): "unknown_tool", (3, "b"): "bad_arguments", (3, "c"): "bad_arguments", (4, "z"): "no_call",
    }
    first = sorted((r for r in got if r.conv_id == 1), key=lambda r: (r.after_turn, r.step, r.turn, r.call_id))
    assert [r.call_id for r in first] == ["c", "b", "a", "d"]
    assert first[2].message == '{"arguments":{"a":1.5,"of":[2]},"id":"a","name":"add","result":"ü\\n"}'
    assert json.loads(first[1].message)["result"] is None
    assert link_tool_calls(calls.limit(0), answers.limit(0), SCHEMAS).collect() == []


def test_long_chains_follow_what_they_need(spark):
    rows = [(1, f"c{i}", i, [f"c{i - 1}"]) for i in range(500)] + [(2, f"c{i}", i, [f"c{i + 1}"]) for i in range(6)]
    got = {(r.conv_id, r.call_id): (r.after_turn, r.step) for r in call_order(spark.createDataFrame(rows, "conv_id long, call_id string, turn long, needs array<string>")).collect()}
    assert all(got[1, f"c{i}"] == (i, 0) for i in range(500))
    assert all(got[2, f"c{i}"] == (5, 5 - i) for i in range(6))


def by_rule(calls):
    """Each call's place, raised until it stands behind all it needs; a place that rises for ever is cyclic."""
    place = {c: (turn, 0) for c, (turn, _) in calls.items()}
    for _ in range(len(calls) ** 2 + 2):
        place = {c: max([(turn, 0), *((place[n][0], place[n][1] + 1) for n in needs if n in place)]) for c, (turn, needs) in calls.items()}
    return {c: (t, step, False) if step <= len(calls) else (t, tool_calls.NEVER, True) for c, (t, step) in place.items()}


@pytest.mark.parametrize("together", [0, 100_000])
def test_order_matches_the_rule_in_one_piece_and_in_rounds(spark, monkeypatch, together):
    monkeypatch.setattr(tool_calls, "TOGETHER", together)
    rnd = random.Random(6)
    convs = {v: {f"c{k}": (rnd.randint(0, 4), rnd.sample([f"c{i}" for i in range(9)], rnd.choice([0, 0, 1, 1, 2]))) for k in range(rnd.randint(1, 8))} for v in range(40)}
    rows = [(v, c, *call) for v, calls in convs.items() for c, call in calls.items()]
    got = call_order(spark.createDataFrame(rows, "conv_id long, call_id string, turn long, needs array<string>")).collect()
    assert {(r.conv_id, r.call_id): (r.after_turn, r.step, r.cyclic) for r in got} == {(v, c): p for v, calls in convs.items() for c, p in by_rule(calls).items()}


def test_faults_name_their_place():
    assert fault({"a": 1, "of": [1, True]}, SCHEMAS["add"]) == "arguments.of[1]: not integer"
    assert fault({"a": 1, "b": 1}, SCHEMAS["add"]) == "arguments.b: unknown"
    assert fault({}, SCHEMAS["add"]) == "arguments.a: missing"


@pytest.mark.parametrize("schema, good, bad", [
    ({"type": "null"}, [None], [0, False]),
    ({"type": ["string", "null"]}, ["a", None], [1]),
    ({"minimum": 1, "exclusiveMaximum": 3}, [1, 2.9, "0"], [0, 3]),
    ({"exclusiveMinimum": 1, "maximum": 3}, [3], [1, 4]),
    ({"multipleOf": 0.1}, [0.3, 7], [0.35]),
    ({"pattern": "^a+$", "minLength": 2, "maxLength": 3}, ["aa", 5], ["a", "ab", "aaaa"]),
    ({"minItems": 1, "maxItems": 2, "uniqueItems": True}, [[1], [1, True]], [[], [1, 1.0], [1, 2, 3]]),
    ({"minProperties": 1, "maxProperties": 1, "additionalProperties": {"type": "integer"}}, [{"a": 1}], [{}, {"a": "1"}, {"a": 1, "b": 1}]),
    ({"const": {"a": [1]}}, [{"a": [1.0]}], [{"a": [True]}, None]),
    ({"enum": [1, None]}, [1, None], [True]),
    ({"anyOf": [{"type": "string"}, {"minimum": 5}]}, ["a", 6], [4]),
    ({"oneOf": [{"minimum": 1}, {"minimum": 5}]}, [3], [0, 6]),
    ({"allOf": [{"minimum": 1}, {"maximum": 5}], "not": {"const": 2}}, [3], [0, 2, 6]),
])
def test_each_keyword_is_checked(schema, good, bad):
    assert [v for v in good if fault(v, schema)] == [] and [v for v in bad if not fault(v, schema)] == []


@pytest.mark.parametrize("inner", [{"$ref": "#/x"}, {"type": "text"}, {"pattern": "("}, {"minimum": "1"}, {"items": [{}]}, {"anyOf": [{"contains": {}}]}])
def test_schemas_that_would_not_be_checked_in_full_are_refused(inner):
    with pytest.raises(ValueError, match="add.properties.a"):
        link_tool_calls(None, None, {"add": {"properties": {"a": inner}}})
