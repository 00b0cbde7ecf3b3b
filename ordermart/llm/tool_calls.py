"""Link tool calls with their results and write them as training turns in canonical JSON.

A call refers to the result of another call of its conversation with an argument that is the text
``$result:<call_id>``. Calls are ordered so that each comes after all calls it refers to.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.frames import stored

KEY = ["conv_id", "call_id"]
REFERENCE = "$result:"
SURROGATE = re.compile("[\ud800-\udfff]")

KINDS: dict[str, tuple[type, ...]] = {"string": (str,), "integer": (int,), "number": (int, float), "boolean": (bool,), "array": (list,), "object": (dict,), "null": (type(None),)}


def parse(text: str | None) -> Any:
    """The value of a JSON text; anything else, NaN and infinity included, is a ValueError."""

    def refuse(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    return json.loads(text or "", parse_constant=refuse)


def canonical(value: Any) -> str:
    """JSON with sorted keys, no spaces, and characters as they are, but for halves of surrogate pairs."""
    written = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return SURROGATE.sub(lambda half: f"\\u{ord(half[0]):04x}", written)


def references(arguments: str | None) -> list[str]:
    """The ids of all calls whose results some arguments refer to."""
    try:
        left, found = [parse(arguments)], set()
    except (ValueError, RecursionError):
        return []
    while left:
        value = left.pop()
        if isinstance(value, str) and value.startswith(REFERENCE) and not SURROGATE.search(value):
            found.add(value[len(REFERENCE) :])
        elif isinstance(value, dict | list):
            left += value.values() if isinstance(value, dict) else value
    return sorted(found)


def problems(value: Any, schema: dict, at: str = "arguments") -> Iterator[str]:
    """Departures from a schema of type, enum, required, properties, items and additionalProperties."""
    kind = schema.get("type")
    if kind and not (isinstance(value, KINDS[kind]) and (kind == "boolean" or not isinstance(value, bool))):
        yield f"{at}: not of type {kind}"
        return
    if "enum" in schema and value not in schema["enum"]:
        yield f"{at}: not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        yield from (f"{at}.{name}: missing" for name in schema.get("required", []) if name not in value)
        for name, own in sorted(value.items()):
            if name in known:
                yield from problems(own, known[name], f"{at}.{name}")
            elif not schema.get("additionalProperties", True):
                yield f"{at}.{name}: unknown"
    if isinstance(value, list) and "items" in schema:
        for i, own in enumerate(value):
            yield from problems(own, schema["items"], f"{at}[{i}]")


def call_levels(calls: DataFrame) -> DataFrame:
    """conv_id, call_id and level of every call that can be ordered.

    Calls without references have level 0, others one more than the highest they refer to. Each
    pass settles one level for all conversations at once. Calls in a circle, or after one, get none.
    """
    needed = calls.select(*KEY, F.explode("needs").alias("needs"))
    there = calls.select("conv_id", F.col("call_id").alias("needs"))
    edges = stored(needed.join(there, ["conv_id", "needs"]), "call-references")
    waiting = edges.groupBy(*KEY).agg(F.count("*").alias("n"))
    levels = stored(calls.select(*KEY).join(waiting, KEY, "left_anti").withColumn("level", F.lit(0)), "call-levels")
    latest, level = levels, 0
    while not latest.isEmpty():
        level += 1
        # An edge is settled in the pass after its target; the last one settles the call.
        settled = edges.join(latest.select("conv_id", F.col("call_id").alias("needs")), ["conv_id", "needs"], "left_semi")
        left = stored(edges.join(latest.select("conv_id", F.col("call_id").alias("needs")), ["conv_id", "needs"], "left_anti"), "call-references")
        latest = stored(settled.select(*KEY).distinct().join(left, KEY, "left_anti").withColumn("level", F.lit(level)), "call-levels")
        levels, edges = levels.unionByName(latest), left
    return levels


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call, with its result, order and turn as canonical JSON.

    ``calls`` has conv_id, call_id, name and arguments (JSON text), ``results`` conv_id, call_id
    and content, ``schemas`` the JSON Schema of each tool's arguments. Returns conv_id, call_id,
    level (calls of a conversation sorted by level and call_id come after all they refer to; NULL in
    a circle), status and turn. The status is the first that applies of: ``circular``, ``unknown
    tool``, ``invalid`` (arguments that are no JSON or break the schema), ``no result`` and ``ok``.
    ``turn`` is NULL unless the arguments are JSON.

    Calls and results without conv_id or call_id are left out. If an id is repeated, the smallest
    name with its arguments, and the smallest content, count. References to absent calls order nothing.
    """
    named = calls.where("conv_id IS NOT NULL AND call_id IS NOT NULL")
    single = named.groupBy(*KEY).agg(F.min(F.struct("name", "arguments")).alias("call"))

    def find_references(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            needs = pa.array(list(map(references, batch["arguments"].to_pylist())), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns, needs], [*batch.schema.names, "needs"])

    read = single.select(F.col("conv_id").cast("bigint"), F.col("call_id").cast("string"), F.col("call.name").cast("string").alias("name"), F.col("call.arguments").cast("string").alias("arguments"))
    unique = stored(read.mapInArrow(find_references, "conv_id bigint, call_id string, name string, arguments string, needs array<string>"), "calls")
    answers = results.where("conv_id IS NOT NULL AND call_id IS NOT NULL").groupBy(*KEY).agg(F.min("content").alias("content"))
    linked = unique.join(answers.hint("shuffle_hash"), KEY, "left").join(call_levels(unique), KEY, "left")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            statuses, turns = [], []
            for row in batch.select(["call_id", "name", "arguments", "content", "level"]).to_pylist():
                try:
                    arguments = parse(row["arguments"])
                    turn = canonical({"arguments": arguments, "id": row["call_id"], "name": row["name"], "result": row["content"]})
                except (ValueError, RecursionError):
                    arguments, turn = None, None
                schema = schemas.get(row["name"])
                if row["level"] is None:
                    status = "circular"
                elif schema is None:
                    status = "unknown tool"
                elif turn is None or any(problems(arguments, schema)):
                    status = "invalid"
                else:
                    status = "no result" if row["content"] is None else "ok"
                statuses.append(status)
                turns.append(turn)
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["call_id"], batch["level"], pa.array(statuses, pa.string()), pa.array(turns, pa.string())], ["conv_id", "call_id", "level", "status", "turn"])

    columns = linked.select(F.col("conv_id").cast("bigint"), F.col("call_id").cast("string"), "name", "arguments", "content", "level")
    return columns.mapInArrow(finish, "conv_id bigint, call_id string, level int, status string, turn string")
