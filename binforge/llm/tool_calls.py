"""Chat transcripts with tool calls, as canonical JSON lines.

Calls and results arrive as separate records. They are joined by identifier, ordered so
that every call comes after those whose results it uses, checked against the tools'
schemas and written as JSON with sorted keys.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binforge.llm.storage import save

#: How Spark names the types of JSON values, per type of a JSON schema.
JSON_TYPES = {
    "string": "^STRING",
    "integer": "^BIGINT",
    "number": "^(BIGINT|DOUBLE|DECIMAL)",
    "boolean": "^BOOLEAN",
    "array": "^ARRAY",
    "object": "^OBJECT",
}

#: What a value must be: a JSON type, or a table with ``type`` and, where wanted, ``properties`` (parameters of
#: an object), ``items`` (the rule for each element of an array) and ``enum`` (the allowed values).
Rule = str | dict
#: Per parameter its rule and whether it is required.
Parameters = dict[str, tuple[Rule, bool]]
#: Per tool its parameters.
Schemas = dict[str, Parameters]


def _field_errors(value: Column, parameters: Parameters, prefix: str = "") -> Column:
    """What is wrong with the fields of an object, a variant."""
    fields = F.map_keys(F.from_json(F.to_json(value), "map<string,string>"))
    found = []
    for name, (rule, required) in parameters.items():
        missing = F.array(F.lit(f"missing {prefix}{name}")) if required else F.array().cast("array<string>")
        errors = _value_errors(F.variant_get(value, f"$['{name}']", "variant"), rule, f"{prefix}{name}")
        found.append(F.when(F.array_contains(fields, name), errors).otherwise(missing))
    names = F.array(*map(F.lit, parameters)).cast("array<string>")
    unknown = F.transform(F.array_except(fields, names), lambda field: F.concat(F.lit(f"unknown {prefix}"), field))
    return F.concat(*found, unknown)


def _value_errors(value: Column, rule: Rule, name: str) -> Column:
    """What is wrong with a value, at any depth; each kind of error is listed once."""
    rule = {"type": rule} if isinstance(rule, str) else rule
    found = [F.array().cast("array<string>")]
    if "enum" in rule:
        allowed = F.to_json(value).isin([json.dumps(v, ensure_ascii=False, separators=(",", ":")) for v in rule["enum"]])
        found.append(F.when(allowed, found[0]).otherwise(F.array(F.lit(f"{name} is not allowed"))))
    if "properties" in rule:
        found.append(_field_errors(value, rule["properties"], f"{name}."))
    if "items" in rule:
        elements = F.try_variant_get(value, "$", "array<variant>")
        found.append(F.array_distinct(F.flatten(F.transform(elements, lambda element: _value_errors(element, rule["items"], f"{name}[]")))))
    is_kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID")).rlike(JSON_TYPES[rule["type"]])
    return F.when(is_kind, F.concat(*found)).otherwise(F.array(F.lit(f"{name} is no {rule['type']}")))


def argument_errors(schemas: Schemas, name: str = "name", arguments: str = "arguments") -> Column:
    """An array of what is wrong with a call; empty if nothing is. ``arguments`` is a variant."""
    errors = F.when(F.lit(False), F.array().cast("array<string>"))
    is_object = F.coalesce(F.schema_of_variant(arguments).startswith("OBJECT"), F.lit(False))
    for tool, parameters in schemas.items():
        found = F.when(is_object, _field_errors(F.col(arguments), parameters)).otherwise(F.array(F.lit("arguments are no object")))
        errors = errors.when(F.col(name) == tool, found)
    return errors.otherwise(F.array(F.lit("unknown tool")))


def call_steps(calls: DataFrame) -> DataFrame:
    """The place of each call among those of its turn: 0, or one more than the last it waits for.

    ``calls`` has ``conv_id, turn, call_id`` and ``waits_for`` (ids of calls in the same
    conversation). Returns ``conv_id, call_id, step``; calls that wait for each other in a
    circle, for a later turn or for an unknown call are left out.

    A call's step is at least ``more`` above that of ``first_id``, or at least ``more`` where
    that is null. In each round, what a call waits for is replaced by what that in turn waits
    for, if it is one call at most. So chains get shorter by half, and a chain takes as many
    rounds as the logarithm of its length. Only calls that wait for several others, which do
    so too, take a round per link.
    """
    key = ["conv_id", "call_id"]
    waits = calls.select("conv_id", "turn", "call_id", F.explode(F.array_distinct("waits_for")).alias("first_id"))
    targets = calls.select("conv_id", F.col("turn").alias("first_turn"), F.col("call_id").alias("first_id"))
    edges = waits.join(targets, ["conv_id", "first_id"], "left")
    blocked = edges.where("first_turn is null or first_turn > turn").select(*key).distinct()
    free = calls.select(*key, F.lit(None).cast("string").alias("first_id"), F.lit(0).alias("more"))
    bounds = free.unionByName(edges.where("first_turn = turn").select(*key, "first_id", F.lit(1).alias("more")))
    bounds = save(bounds.join(blocked, key, "left_anti"), "steps")
    is_open, n_done = F.col("first_id").isNotNull(), -1
    while True:
        by_call = bounds.groupBy(*key).agg(
            F.count("first_id").alias("n_open"), F.max(F.when(~is_open, F.col("more"))).alias("least"),
            F.max("first_id").alias("next_id"), F.max(F.when(is_open, F.col("more"))).alias("next_more"),
        )
        counts = by_call.agg(F.count("*").alias("calls"), F.count_if(F.col("n_open") == 0).alias("done")).first()
        if counts.done in (counts.calls, n_done):
            return by_call.where("n_open = 0").select(*key, F.col("least").alias("step"))
        n_done = counts.done
        simple = by_call.where("n_open <= 1").withColumnRenamed("call_id", "first_id").drop("n_open")
        bound = lambda first, more: F.struct(first.alias("first_id"), more.alias("more"))
        replaced = F.array(
            bound(F.lit(None).cast("string"), F.col("more") + F.col("least")),
            F.when(F.col("next_id").isNotNull(), bound(F.col("next_id"), F.col("more") + F.col("next_more"))),
        )
        same = F.array(bound(F.col("first_id"), F.col("more")))
        opened = bounds.where(is_open).join(simple, ["conv_id", "first_id"], "left")
        opened = opened.select(*key, F.explode(F.array_compact(F.when(F.col("least").isNull(), same).otherwise(replaced))).alias("b"))
        merged = bounds.where(~is_open).unionByName(opened.select(*key, "b.first_id", "b.more"))
        bounds = save(merged.groupBy(*key, "first_id").agg(F.max("more").alias("more")), "steps")


def format_chats(messages: DataFrame, calls: DataFrame, results: DataFrame, schemas: Schemas) -> DataFrame:
    """Conversations as one canonical JSON line per message, call and result.

    ``messages`` has ``conv_id, turn, role, text``; ``calls`` has ``conv_id, turn, call_id,
    name, arguments`` (JSON text) and ``waits_for`` (array of call ids, or null); ``results``
    has ``conv_id, call_id, content``. Other columns are ignored.

    Returns ``conv_id, turn, step, part, call_id, status, json``. Sorted by the first five,
    the lines are in order: the message (part 0), then per step its calls (1) and their
    results (2). Messages have step -1 and status ``message``. A call and its result have
    status ``linked``, or ``no_result``, ``invalid`` (arguments that break the schema or are
    no JSON), ``unordered`` (it waits for itself, a later turn or an unknown call) or
    ``orphan`` (a result without a call). Rows that repeat an id in a conversation count
    once: of calls the earliest, of results the smallest text. Calls and results without an
    id cannot be linked and count as ``no_result`` and ``orphan``.
    """
    keys = ["conv_id", "call_id"]
    columns = F.struct("turn", "name", "arguments", F.coalesce("waits_for", F.array().cast("array<string>")).alias("waits_for"))
    known = save(
        calls.where("call_id is not null and conv_id is not null").groupBy(*keys).agg(F.min(columns).alias("c")).select(*keys, "c.*"), "calls"
    )
    answers = results.where("call_id is not null and conv_id is not null").groupBy(*keys).agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    linked = known.join(answers, keys, "full").join(call_steps(known), keys, "left")
    nameless_calls = calls.where("call_id is null or conv_id is null").select(*keys, "turn", "name", "arguments", F.lit(0).alias("step"))
    nameless_results = results.where("call_id is null or conv_id is null").select(*keys, "content", F.lit(True).alias("answered"))
    linked = linked.unionByName(nameless_calls, True).unionByName(nameless_results, True)
    parsed = linked.withColumn("parsed", F.try_parse_json("arguments"))
    is_call = F.col("name").isNotNull() | F.col("arguments").isNotNull() | F.col("turn").isNotNull()
    checked = parsed.withColumn("errors", argument_errors(schemas, arguments="parsed")).withColumn(
        "status",
        F.when(~is_call, "orphan").when(F.size("errors") > 0, "invalid").when(F.col("step").isNull(), "unordered")
        .when(F.col("answered").isNull(), "no_result").otherwise("linked"),
    )
    call = F.to_json(
        F.struct(F.col("parsed").alias("arguments"), F.when(F.size("errors") > 0, F.col("errors")).alias("errors"), F.col("call_id").alias("id"), "name")
    )
    result = F.to_json(F.struct("content", F.lit("tool").alias("role"), F.col("call_id").alias("tool_call_id")))
    lines = F.array(
        F.when(is_call, F.struct(F.lit(1).alias("part"), call.alias("json"))),
        F.when(F.col("answered"), F.struct(F.lit(2).alias("part"), result.alias("json"))),
    )
    tools = checked.select("conv_id", "turn", "step", "call_id", "status", F.explode(F.array_compact(lines)).alias("line"))
    said = messages.select(
        "conv_id", "turn", F.lit(-1).alias("step"), F.lit(0).alias("part"), F.lit(None).cast("string").alias("call_id"),
        F.lit("message").alias("status"), F.to_json(F.struct(F.col("text").alias("content"), "role")).alias("json"),
    )
    return said.unionByName(tools.select("conv_id", "turn", "step", "line.part", "call_id", "status", "line.json"))
