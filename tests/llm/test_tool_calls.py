"""Tool-call linking on made-up calls."""

from __future__ import annotations

from ordermart.llm.tool_calls import link_tool_calls

CALLS = "conv_id bigint, call_id string, name string, arguments string, level string, content int"
RESULTS = "conv_id bigint, call_id string, content string, name string"
SCHEMAS = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}, "b": {"type": "string"}, "c": {"type": "array", "items": {"type": "number"}}}, "additionalProperties": False}}


def test_calls_are_linked_ordered_and_checked(spark):
    # Made-up calls: a chain given in the wrong order, a circle, and arguments with faults.
    rows = [
        (1, "z", "add", '{"b": "é", "a": 1}'),
        (1, "y", "add", '{"a":2,"b":"$result:z"}'),
        (1, "a", "add", '{"a":3,"c":["$result:y","$result:z"]}'),
        (1, "b", "add", '{"a":3,"b":"$result:y"}'),
        (2, "p", "add", '{"a":1,"b":"$result:q"}'),
        (2, "q", "add", '{"a":1,"b":"$result:p"}'),
        (2, "r", "add", '{"a":1,"b":"$result:gone"}'),
        (2, "s", "sub", "{}"),
        (2, "t", "add", "{"),
        (2, "u", "add", '{"a":true}'),
        (2, "v", "add", '{"a":1,"x":0}'),
        (2, "w", None, None),
        (2, "w", None, None),
        (None, "z", "add", '{"a":1}'),
        (3, None, "add", '{"a":1}'),
    ]
    calls = spark.createDataFrame([(*row, None, None) for row in rows], CALLS)
    results = spark.createDataFrame([(1, "z", "one", None), (1, "b", "two", None), (1, "b", "twx", None), (2, "nobody", "x", None), (None, "z", "x", None)], RESULTS)
    got = {(r["conv_id"], r["call_id"]): (r["level"], r["status"], r["turn"]) for r in link_tool_calls(calls, results, SCHEMAS).collect()}
    assert len(got) == 12
    assert got[1, "z"] == (0, "ok", '{"arguments":{"a":1,"b":"é"},"id":"z","name":"add","result":"one"}')
    assert got[1, "y"][:2] == (1, "no result")
    assert got[1, "a"][:2] == (2, "invalid")
    assert got[1, "b"] == (2, "ok", '{"arguments":{"a":3,"b":"$result:y"},"id":"b","name":"add","result":"two"}')
    assert {got[2, c][:2] for c in "pq"} == {(None, "circular")}
    assert got[2, "r"][:2] == (0, "no result")
    assert got[2, "s"][1] == "unknown tool"
    assert got[2, "t"][1:] == ("invalid", None)
    assert got[2, "u"][1] == got[2, "v"][1] == "invalid"
    assert got[2, "w"] == (0, "unknown tool", None)


def test_escapes_long_and_broken_arguments(spark):
    # Made-up arguments: half a surrogate pair, a reference written with an escape, NaN, and very long or deep ones.
    rows = [
        (1, "café", "add", '{"a":1,"b":"\\ud83d"}'),
        (1, "b", "add", '{"a":1,"b":"$result:caf\\u00e9"}'),
        (1, "c", "add", '{"a":1,"c":[NaN]}'),
        (1, "d", "add", '{"a":1,"b":"' + "x" * 3_000_000 + '"}'),
        (1, "e", "add", "[" * 100_000 + "]" * 100_000),
        (1, "f", "add", '{"a":1,"b":"say \\"$result:b\\""}'),
    ]
    calls = spark.createDataFrame([(*row, None, None) for row in rows], CALLS)
    got = {r["call_id"]: (r["level"], r["status"], r["turn"]) for r in link_tool_calls(calls, spark.createDataFrame([], RESULTS), SCHEMAS).collect()}
    assert got["café"] == (0, "no result", '{"arguments":{"a":1,"b":"\\ud83d"},"id":"café","name":"add","result":null}')
    assert got["b"][:2] == (1, "no result")
    assert got["c"] == got["e"] == (0, "invalid", None)
    assert got["d"][:2] == (0, "no result") and len(got["d"][2]) > 3_000_000
    assert got["f"][:2] == (0, "no result")


def test_empty_tables(spark):
    assert link_tool_calls(spark.createDataFrame([], CALLS), spark.createDataFrame([], RESULTS), SCHEMAS).count() == 0
