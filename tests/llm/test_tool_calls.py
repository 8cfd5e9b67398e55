"""Tool calls: links, order, schema errors and canonical JSON. The conversations are made up."""

import json

from revertex.llm.tool_calls import link_tool_calls

SCHEMA = json.dumps({
    "type": "object",
    "properties": {"q": {"type": "string"}, "n": {"type": "integer"}, "x": {"type": "number"}, "f": {"type": "array"}},
    "required": ["q"],
    "additionalProperties": False,
})


def run(spark, calls, results):
    c = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, after array<string>")
    r = spark.createDataFrame(results, "conv_id long, call_id string, content string, errors string")
    t = spark.createDataFrame([("find", SCHEMA), ("find", SCHEMA), ("free", None)], "name string, parameters string")
    return {(r.conv_id, r.call_id): r for r in link_tool_calls(c, r, t).collect()}


def test_calls(spark):
    calls = [
        (1, 1, "a", "find", '{"q": "é", "n": 2,  "x": 1.5}', None),
        (1, 1, "a", "find", '{"q": "é", "n": 2,  "x": 1.5}', None),
        (1, 1, "b", "find", '{"n": "2", "zz": {"b": 1, "a": [1, 2]}}', ["a", "gone"]),
        (1, 3, "c", "free", '{"any": null}', ["b", "a"]),
        (1, 3, "d", "other", "{}", []),
        (1, 5, "e", "find", "not json", ["f"]),
        (1, 5, "f", "find", '{"q": "", "f": []}', ["e"]),
        (2, 1, "a", "find", None, None),
        (None, None, None, None, None, None),
    ]
    results = [(1, "a", "two", ""), (1, "a", "one", ""), (2, "zz", "lost", ""), (1, "c", None, ""), (None, None, "x", "")]
    made = run(spark, calls, results)
    assert len(made) == 8
    assert {k[1]: r.level for k, r in made.items() if k[0] == 1} == {"a": 0, "b": 1, "c": 2, "d": 0, "e": None, "f": None}
    assert made[1, "a"].errors == [] and made[1, "c"].errors == []
    assert made[1, "b"].errors == ["missing: q", "unknown: zz", "wrong type: n"]
    assert made[1, "d"].errors == ["unknown tool"]
    assert made[1, "e"].errors == ["not a JSON object", "circular"] and made[1, "f"].errors == ["circular"]
    assert made[2, "a"].errors == ["not a JSON object"]
    assert made[1, "a"].json == '{"arguments":{"n":2,"q":"é","x":1.5},"id":"a","name":"find","result":"one"}'
    assert made[1, "b"].json == '{"arguments":{"n":"2","zz":{"a":[1,2],"b":1}},"id":"b","name":"find"}'
    assert made[1, "a"].answered and made[1, "c"].answered and not made[2, "a"].answered


def test_empty_tables(spark):
    assert run(spark, [], []) == {}
