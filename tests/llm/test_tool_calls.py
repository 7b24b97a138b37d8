"""Linking of tool calls; the conversations here are made up for the test."""

import json
import random

from vitalframe.llm import tool_calls

CALLS = "conversation long, call_id string, tool string, arguments string, after array<string>, step int"
TOOLS = "tool string, parameters array<struct<name string, type string, required boolean>>"


def test_calls_are_linked_ordered_and_checked(spark):
    calls = spark.createDataFrame([
        (1, "c", "find", '{"n": 2, "q": "é \\"x\\"", "deep": {"z": 1, "a": [1, null]}}', ["b", "a"], 9),
        (1, "a", "find", '{"q": 5}', None, 9), (1, "b", "find", '{"n": 1.5}', ["a", "gone"], 9),
        (2, "a", "other", "{}", [], 9), (2, "b", "find", "not json", ["c"], 9), (2, "c", "find", '{"q": "1"}', ["b"], 9),
        (2, "d", "find", None, ["c"], 9), (1, "a", "find", '{"q": 5}', None, 9), (None, "a", "find", "{}", [], 9),
        (3, None, "find", "{}", [], 9), (3, "a", None, '[1]', [None], 9)], CALLS)
    results = spark.createDataFrame([(1, "c", "done"), (1, "a", None), (2, "z", "lost"), (1, "c", "later"), (None, "a", "x")],
                                    "conversation long, call_id string, content string")
    tools = spark.createDataFrame([("find", [("q", "string", True), ("n", "integer", False), ("deep", "object", False)])], TOOLS)
    got = {(r.conversation, r.call_id): r for r in tool_calls.link_calls(calls, results, tools).collect()}
    assert {k: r.step for k, r in got.items()} == {
        (1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (2, "a"): 0, (2, "b"): None, (2, "c"): None, (2, "d"): None, (3, "a"): 0}
    assert {k: r.faults for k, r in got.items()} == {
        (1, "a"): ["not string q"], (1, "b"): ["missing q", "not integer n"], (1, "c"): [], (2, "a"): ["unknown tool"],
        (2, "b"): ["arguments are no JSON object"], (2, "c"): [], (2, "d"): ["arguments are no JSON object"],
        (3, "a"): ["unknown tool"]}
    assert sorted(k for k, r in got.items() if r.answered) == [(1, "a"), (1, "c")]
    text = got[(1, "c")].json
    want = {"arguments": {"deep": {"a": [1, None], "z": 1}, "n": 2, "q": 'é "x"'}, "call_id": "c", "result": "done",
            "step": 2, "tool": "find"}
    assert text == json.dumps(want, separators=(",", ":"), sort_keys=True, ensure_ascii=False)


def test_arguments_of_other_kinds_are_a_fault_of_their_call(spark):
    texts = ["[1,2]", "5", '"x"', "null", "true", "{", None, "{}"]
    calls = spark.createDataFrame([(1, str(i), "find", t, None, 9) for i, t in enumerate(texts)], CALLS)
    results = spark.createDataFrame([], "conversation long, call_id string, content string")
    tools = spark.createDataFrame([("find", [])], TOOLS)
    got = {int(r.call_id): r.faults for r in tool_calls.link_calls(calls, results, tools).collect()}
    assert got == {i: [] if t == "{}" else ["arguments are no JSON object"] for i, t in enumerate(texts)}


def test_empty_tables(spark):
    calls = spark.createDataFrame([], CALLS)
    results = spark.createDataFrame([], "conversation long, call_id string, content string")
    assert tool_calls.link_calls(calls, results, spark.createDataFrame([], TOOLS)).count() == 0


def plain_steps(after):
    """Step of every call by repeated passes; calls in or behind a circle stay out."""
    known = {}
    while True:
        ready = {c: 1 + max((known[n] for n in needs if n in after), default=-1) for c, needs in after.items()
                 if c not in known and all(n in known for n in needs if n in after)}
        if not ready:
            return known
        known |= ready


def test_steps_match_repeated_passes(spark):
    rng = random.Random(4)
    graphs = {0: {str(i): [str(i - 1)] for i in range(300)}, 1: {str(i): [str((i + 1) % 7)] for i in range(7)},
              2: {str(i): [str(i - 1), str(i - 2), "0"] for i in range(1, 12)}, 3: {"a": ["a"], "b": ["a", "c"], "c": []}}
    for g in range(4, 24):
        size = rng.randint(1, 25)
        graphs[g] = {str(i): [str(rng.randint(0, i if rng.random() < 0.97 else size)) if rng.random() < 0.05
                              else str(rng.randint(-1, i - 1)) for _ in range(rng.randint(0, 3))] for i in range(size)}
    rows = [(g, c, needs) for g, graph in graphs.items() for c, needs in graph.items()]
    calls = spark.createDataFrame(rows, "conversation long, call_id string, after array<string>")
    got = {(r.conversation, r.call_id): r.step for r in tool_calls.steps(calls).collect()}
    assert got == {(g, c): step for g, graph in graphs.items() for c, step in plain_steps(graph).items()}
