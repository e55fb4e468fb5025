"""Archive revisits and tool calls, over small made-up records."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta

import pytest

from binforge.llm.revisits import canonical_url, resolve_revisits
from binforge.llm import tool_calls
from binforge.llm.tool_calls import argument_errors, call_steps, format_chats

RECORD = (
    "record_id string, url string, captured_at timestamp, kind string, digest string, etag string, last_modified string,"
    " headers map<string,string>, response_id string"
)
START = datetime(2024, 1, 1, tzinfo=UTC)


def test_addresses_of_one_page_have_one_form(spark):
    same = [
        "http://Example.org/a/?b=2&a=1", "https://www.example.org:443/a?a=1&utm_source=x&b=2#top", " HTTP://example.org/a/?a=1&b=2&fbclid=9 ",
    ]
    rows = spark.createDataFrame([(url,) for url in [*same, "https://example.org/A", "example.org", None]], "url string")
    assert [row[0] for row in rows.select(canonical_url()).collect()] == ["example.org/a?a=1&b=2"] * 3 + ["example.org/A", "example.org", None]


def test_revisits_find_the_latest_earlier_response(spark):
    rng = random.Random(8)
    records = []
    for i in range(400):
        kind = rng.choice(["response", "revisit"])
        at = START + timedelta(minutes=rng.randrange(4000))
        records.append((f"r{i:03}", f"http://h/{rng.randrange(5)}", at, kind, None, rng.choice(["a", 'W/"b"']), None, None, "clash"))
    got = {row.record_id: row for row in resolve_revisits(spark.createDataFrame(records, RECORD)).collect()}
    assert len(got) == sum(r[3] == "revisit" for r in records)
    for record in records:
        if record[3] == "revisit":
            earlier = [r for r in records if r[3] == "response" and r[1] == record[1] and r[2] < record[2]]
            last = max(earlier, key=lambda r: (r[2], r[0]), default=None)
            row = got[record[0]]
            assert row.resolution == ("missing" if last is None else "resolved" if last[5] == record[5] else "changed")
            assert row.response_id == (last[0] if last and last[5] == record[5] else None)


def test_only_permitted_headers_are_updated(spark):
    records = [
        ("a", "http://h/", START, "response", "d", None, "Mon", {"Content-Type": "text/html", "Age": "1", "X": "1"}, None),
        ("b", "http://h/#f", START + timedelta(1), "revisit", None, "t", "Mon", {"content-type": "no", "AGE": "2"}, None),
        ("c", None, START, "revisit", None, None, None, None, None),
        ("d", "http://h/", None, "revisit", None, None, None, None, None),
        ("e", "http://h/", START + timedelta(1), "revisit", "other", None, None, {"A": "1"}, None),
        ("f", "http://h/", START + timedelta(1), None, None, None, None, None, None),
    ]
    frame = spark.createDataFrame(records, RECORD)
    got = {row.record_id: (row.response_id, row.resolution, row.headers) for row in resolve_revisits(frame).collect()}
    assert got == {
        "b": ("a", "resolved", {"content-type": "text/html", "age": "2", "x": "1"}),
        "c": (None, "missing", {}),
        "d": (None, "missing", {}),
        "e": (None, "changed", {"a": "1"}),
    }
    assert resolve_revisits(frame.limit(0)).count() == 0


SCHEMAS = {"find": {"q": ("string", True), "n": ("integer", False)}, "stop": {}}


@pytest.fixture()
def chat(spark):
    """Builds made-up calls and results and returns the formatted lines by id and part."""

    def build(calls, results, messages=()):
        lines = format_chats(
            spark.createDataFrame(list(messages), "conv_id bigint, turn int, role string, text string, json string"),
            spark.createDataFrame(calls, "conv_id bigint, turn int, call_id string, name string, arguments string, waits_for array<string>"),
            spark.createDataFrame(results, "conv_id bigint, call_id string, content string"),
            SCHEMAS,
        )
        return {(row.conv_id, row.call_id, row.part): row for row in lines.collect()}

    return build


def test_calls_are_linked_ordered_and_canonical(chat):
    calls = [
        (1, 3, "c", "stop", "{}", ["b", "a"]),
        (1, 3, "b", "find", '{"q": "x", "n": 2}', ["a"]),
        (1, 3, "a", "find", '{ "n":1,"q":"é"}', None),
        (1, 5, "d", "stop", "{}", ["c"]),
    ]
    lines = chat(calls, [(1, i, f"r{i}") for i in "abcd"] + [(2, "a", "lost")], [(1, 0, "user", "Hi", "x"), (None, None, None, None, None)])
    assert [lines[1, i, 1].step for i in "abcd"] == [0, 1, 2, 0]
    assert lines[1, "a", 1].json == '{"arguments":{"n":1,"q":"é"},"id":"a","name":"find"}'
    assert lines[1, "a", 2].json == '{"content":"ra","role":"tool","tool_call_id":"a"}'
    assert {lines[1, i, part].status for i in "abcd" for part in (1, 2)} == {"linked"}
    assert lines[2, "a", 2].status == "orphan"
    assert lines[1, None, 0].json == '{"content":"Hi","role":"user"}'
    assert lines[None, None, 0].status == "message"


@pytest.mark.parametrize(
    ("name", "arguments", "errors"),
    [
        ("find", '{"n": 1}', ["missing q"]),
        ("find", '{"q": 1, "z": 0}', ["q is no string", "unknown z"]),
        ("find", '{"q": null}', ["q is no string"]),
        ("find", "[1]", ["arguments are no object"]),
        ("find", "{broken", ["arguments are no object"]),
        ("find", None, ["arguments are no object"]),
        ("other", "{}", ["unknown tool"]),
        (None, "{}", ["unknown tool"]),
    ],
)
def test_broken_calls_say_why(chat, name, arguments, errors):
    line = chat([(1, 1, "a", name, arguments, None)], [])[1, "a", 1]
    assert line.status == "invalid" and json.loads(line.json)["errors"] == errors


def test_calls_that_cannot_be_ordered_or_linked(chat):
    calls = [
        (1, 1, "a", "stop", "{}", ["b"]), (1, 1, "b", "stop", "{}", ["a"]), (1, 1, "c", "stop", "{}", ["none"]),
        (1, 1, "d", "stop", "{}", ["e"]), (1, 2, "e", "stop", "{}", []), (1, 2, "e", "stop", "{}", []), (1, 1, None, "stop", "{}", None),
    ]
    lines = chat(calls, [(1, None, "x"), (1, "e", "z"), (1, "e", "y")])
    assert {i: lines[1, i, 1].status for i in ["a", "b", "c", "d", "e", None]} == {
        "a": "unordered", "b": "unordered", "c": "unordered", "d": "unordered", "e": "linked", None: "no_result",
    }
    assert json.loads(lines[1, "e", 2].json)["content"] == "y"
    assert lines[1, None, 2].status == "orphan"
    assert chat([], []) == {}


def plain_steps(waits: dict[str, list[str]]) -> dict[str, int]:
    steps: dict[str, int] = {}
    while ready := [c for c in waits if c not in steps and all(w in steps for w in waits[c])]:
        steps |= {c: max((steps[w] + 1 for w in waits[c]), default=0) for c in ready}
    return steps


def test_long_chains_take_few_rounds_and_equal_a_plain_sort(spark, monkeypatch):
    rng, rounds = random.Random(6), []
    chain = {f"c{i}": [f"c{i - 1}"] if i else [] for i in range(1000)}
    tangle = {f"t{i}": sorted({f"t{rng.randrange(i)}" for _ in range(rng.randrange(4))}) if i else [] for i in range(60)}
    circle = {f"o{i}": [f"o{(i + 1) % 5}"] for i in range(5)} | {"after": ["o1", "t1"], "side": ["c999", "t59"]}
    waits = chain | tangle | circle
    frame = spark.createDataFrame([(1, 1, call, found) for call, found in waits.items()], "conv_id int, turn int, call_id string, waits_for array<string>")
    save = tool_calls.save
    monkeypatch.setattr(tool_calls, "save", lambda df, name: rounds.append(name) or save(df, name))
    assert {row.call_id: row.step for row in call_steps(frame).collect()} == plain_steps(waits)
    assert len(rounds) < 20


NESTED = {
    "book": {
        "seats": ({"type": "array", "items": {"type": "object", "properties": {"row": ("integer", True), "side": ({"type": "string", "enum": ["left", "é"]}, False)}}}, True),
        "days": ({"type": "array", "items": "integer"}, False),
    }
}


@pytest.mark.parametrize(
    ("arguments", "errors"),
    [
        ('{"seats": [{"row": 1, "side": "é"}, {"row": 2}], "days": []}', []),
        ('{"seats": []}', []),
        ('{"seats": [{"row": "1"}, {"side": "up"}, {"side": "up", "row": 3}, 4]}', ["missing seats[].row", "seats[] is no object", "seats[].row is no integer", "seats[].side is not allowed"]),
        ('{"seats": {}, "days": [1, null, "x"]}', ["days[] is no integer", "seats is no array"]),
        ('{"seats": [{"row": 1, "hat": 2}]}', ["unknown seats[].hat"]),
    ],
)
def test_nested_arguments_are_checked(spark, arguments, errors):
    row = spark.sql("select 'book' as name, parse_json(:text) as arguments", {"text": arguments}).select(argument_errors(NESTED)).first()
    assert sorted(row[0]) == errors


def test_very_long_arguments_and_results(chat):
    text = "A made-up answer. " * 50_000
    lines = chat([(1, 1, "a", "find", json.dumps({"q": text}), None)], [(1, "a", text)])
    assert json.loads(lines[1, "a", 1].json)["arguments"]["q"] == json.loads(lines[1, "a", 2].json)["content"] == text
