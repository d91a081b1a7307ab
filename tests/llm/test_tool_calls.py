"""Tool calls of a made-up conversation, with every kind of fault."""

from __future__ import annotations

from tessera.llm.tool_calls import link_tool_calls


def test_calls_are_linked_ordered_and_checked(spark):
    calls = spark.createDataFrame([
        (1, 0, "a", "find", '{"q": "x", "n": 2}', None), (1, 4, "b", "find", '{"n": "two", "q": "y", "z": 1}', "a"),
        (1, 2, "c", "find", '{"n": 1}', "b"), (1, 6, "d", "gone", "{}", "missing"), (1, 8, "e", "find", "[1", None),
        (1, 9, "f", "find", '{"q": ""}', "g"), (1, 9, "g", "find", '{"q": ""}', "f"), (1, 9, "a", "find", "{}", None),
        (None, 0, "a", "find", "{}", None)],
        "conv_id long, turn int, call_id string, name string, arguments string, after string")
    results = spark.createDataFrame([(1, 1, "a", 'say "hi"'), (1, 3, "a", "late"), (2, 1, "b", "other")],
                                    "conv_id long, turn int, call_id string, text string")
    fields = spark.createDataFrame([("find", "q", "string", True), ("find", "n", "integer", False)],
                                   "name string, field string, type string, required boolean")
    rows = link_tool_calls(calls, results, fields).collect()
    assert sorted((r.call_id, r.faults[0]) for r in rows if r.faults and r.faults[0].startswith("no ")) == [
        ("a", "no call"), ("a", "no identifier"), ("b", "no call")]
    assert len(rows) == 11 and [r.result_turn for r in rows if (r.call_id, r.turn) == ("a", 9)] == [None]
    found = {r.call_id: r for r in rows if r.conv_id == 1 and r.turn is not None and (r.call_id, r.turn) != ("a", 9)}
    assert {k: r.level for k, r in found.items()} == {"a": 0, "b": 1, "c": 2, "d": 0, "e": 0, "f": None, "g": None}
    assert {k: r.faults for k, r in found.items()} == {
        "a": [], "b": ["unexpected z", "wrong type of n"], "c": ["missing q"], "d": ["unknown tool"],
        "e": ["arguments are not an object"], "f": [], "g": []}
    assert found["a"].call_message == '{"arguments":{"n":2,"q":"x"},"id":"a","name":"find","role":"assistant"}'
    assert found["a"].result_message == '{"content":"say \\"hi\\"","id":"a","role":"tool"}'
    assert found["e"].call_message == '{"arguments":"[1","id":"e","name":"find","role":"assistant"}'
    assert found["b"].result_message is None


def test_identifiers_used_again_link_turn_by_turn(spark):
    # Made-up chat that names each call alike; the second call gets no result.
    calls = spark.createDataFrame([(1, t, "call_0", "find", "{}", "call_0" if t else None) for t in (0, 2, 4)],
                                  "conv_id long, turn int, call_id string, name string, arguments string, after string")
    results = spark.createDataFrame([(1, 1, "call_0", "x"), (1, 5, "call_0", "y"), (1, 6, None, "z")],
                                    "conv_id long, turn int, call_id string, text string")
    fields = spark.createDataFrame([("find", "q", "string", False)],
                                   "name string, field string, type string, required boolean")
    found = {(r.turn, r.result_turn, r.level) for r in link_tool_calls(calls, results, fields).collect()}
    assert found == {(0, 1, 0), (2, None, 1), (4, 5, 2), (None, 6, None)}
