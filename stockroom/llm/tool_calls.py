"""Tool calls and their results as ordered, validated chat messages."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.staging import discard, saved

_KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list, "null": type(None)}

#: Calls and needs of a conversation that one task orders in one piece, at most.
TOGETHER = 100_000
#: The step of cyclic calls.
NEVER = 1 << 40

#: The schema of the schemas that fault() understands in full.
SCHEMA = {"type": ["object", "boolean"], "additionalProperties": False}
_KIND, _SCHEMAS = {"enum": list(_KINDS)}, {"type": "array", "minItems": 1, "items": SCHEMA}
SCHEMA["properties"] = {
    "type": {"anyOf": [_KIND, {"type": "array", "minItems": 1, "items": _KIND}]}, "enum": {"type": "array"}, "const": True,
    "properties": {"type": "object", "additionalProperties": SCHEMA}, "required": {"type": "array", "items": {"type": "string"}},
    "additionalProperties": SCHEMA, "items": SCHEMA, "uniqueItems": {"type": "boolean"},
    "allOf": _SCHEMAS, "anyOf": _SCHEMAS, "oneOf": _SCHEMAS, "not": SCHEMA,
    "pattern": {"type": "string", "format": "regex"}, "format": {"const": "regex"}, "multipleOf": {"type": "number", "exclusiveMinimum": 0},
    **dict.fromkeys(["minimum", "maximum", "exclusiveMinimum", "exclusiveMaximum"], {"type": "number"}),
    **dict.fromkeys(["minLength", "maxLength", "minItems", "maxItems", "minProperties", "maxProperties"], {"type": "integer", "minimum": 0}),
    **dict.fromkeys(["$schema", "$id", "$comment", "title", "description", "default", "examples", "deprecated", "readOnly", "writeOnly"], True),
}


def canonical(value) -> str:
    """JSON with sorted keys, no spare spaces, and text as it is."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _is(value, kind: str) -> bool:
    return isinstance(value, _KINDS[kind]) and (kind == "boolean" or not isinstance(value, bool))


def _key(value):
    """Equal for equal JSON values only: 1 is 1.0, but not true."""
    if isinstance(value, dict):
        return "object", frozenset((k, _key(v)) for k, v in value.items())
    if isinstance(value, list):
        return "array", tuple(map(_key, value))
    return ("boolean", value) if isinstance(value, bool) else value


def _is_regex(text: str) -> bool:
    try:
        return bool(re.compile(text))
    except re.error:
        return False


def _size_fault(value, schema: dict) -> str | None:
    """Why a number, or the length of a text, list or object, is out of bounds."""
    if _is(value, "number"):
        if "exclusiveMinimum" in schema and value <= schema["exclusiveMinimum"] or "exclusiveMaximum" in schema and value >= schema["exclusiveMaximum"]:
            return "out of range"
        if "multipleOf" in schema and Fraction(str(value)) % Fraction(str(schema["multipleOf"])):
            return f"not a multiple of {schema['multipleOf']}"
        size, least, most = value, "minimum", "maximum"
    elif what := {str: "Length", list: "Items", dict: "Properties"}.get(type(value)):
        size, least, most = len(value), f"min{what}", f"max{what}"
    else:
        return None
    if least in schema and size < schema[least]:
        return f"below {least}"
    return f"above {most}" if most in schema and size > schema[most] else None


def fault(value, schema: dict | bool, at: str = "arguments") -> str | None:
    """Why a value breaks a JSON schema, which must itself keep to SCHEMA. Patterns are Python's."""
    if isinstance(schema, bool):
        return None if schema else f"{at}: not allowed"
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is(value, k) for k in kinds):
        return f"{at}: not {' or '.join(kinds)}"
    if "enum" in schema and _key(value) not in map(_key, schema["enum"]):
        return f"{at}: not a listed value"
    if "const" in schema and _key(value) != _key(schema["const"]):
        return f"{at}: not the one value allowed"
    if found := _size_fault(value, schema):
        return f"{at}: {found}"
    if isinstance(value, str):
        if "pattern" in schema and not re.search(schema["pattern"], value):
            return f"{at}: does not match its pattern"
        if schema.get("format") == "regex" and not _is_regex(value):
            return f"{at}: not a regular expression"
    if isinstance(value, dict):
        known, others = schema.get("properties", {}), schema.get("additionalProperties", True)
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name}: missing"
        for name, inner in value.items():
            if name not in known and others is False:
                return f"{at}.{name}: unknown"
            if found := fault(inner, known.get(name, others), f"{at}.{name}"):
                return found
    if isinstance(value, list):
        if schema.get("uniqueItems") and len(set(map(_key, value))) < len(value):
            return f"{at}: repeats an item"
        for k, inner in enumerate(value):
            if found := fault(inner, schema.get("items", True), f"{at}[{k}]"):
                return found
    for inner in schema.get("allOf", []):
        if found := fault(value, inner, at):
            return found
    if "anyOf" in schema and all(fault(value, s, at) for s in schema["anyOf"]):
        return f"{at}: fits no schema of anyOf"
    if "oneOf" in schema and sum(not fault(value, s, at) for s in schema["oneOf"]) != 1:
        return f"{at}: does not fit exactly one schema of oneOf"
    if "not" in schema and not fault(value, schema["not"], at):
        return f"{at}: fits what it must not"
    return None


def place_calls(calls: list[dict]) -> Iterator[tuple[int, int, bool]]:
    """(after_turn, step, cyclic) of each of a conversation's calls, see call_order()."""
    at = {c["call_id"]: k for k, c in enumerate(calls)}
    needs = [{at[n] for n in c["needs"] or () if n in at} for c in calls]
    needed_by: list[list[int]] = [[] for _ in calls]
    for k, inner in enumerate(needs):
        for n in inner:
            needed_by[n].append(k)
    # The latest turn among a call and all that it needs, found from the latest calls on.
    after: dict[int, int] = {}
    for k in sorted(range(len(calls)), key=lambda k: -calls[k]["turn"]):
        waiting = [k]
        while waiting:
            n = waiting.pop()
            if n not in after:
                after[n] = calls[k]["turn"]
                waiting += needed_by[n]
    # Only needs of the same place in time set the steps; calls that never become free are cyclic.
    open_needs = [sum(after[n] == after[k] for n in inner) for k, inner in enumerate(needs)]
    step, free = [0] * len(calls), [k for k, n in enumerate(open_needs) if not n]
    for k in free:
        for later in needed_by[k]:
            if after[later] == after[k]:
                step[later] = max(step[later], step[k] + 1)
                open_needs[later] -= 1
                if not open_needs[later]:
                    free.append(later)
    for k, n in enumerate(open_needs):
        yield after[k], NEVER if n else step[k], n > 0


def call_order(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, after_turn, step, cyclic) of `calls` (conv_id, call_id, turn, needs array<string>).

    Sorting a conversation by (after_turn, step, turn, call_id) puts each call behind all that it needs.
    A call keeps its own turn unless it needs a call of the same or a later turn; then it follows that one.
    Calls that need themselves by way of others are cyclic, and so are those that must follow them out of
    turn. Unknown needs are ignored. A conversation is ordered in one piece unless its calls and needs are
    more than TOGETHER; these are ordered by joins, in as many rounds as their longest chain out of turn.
    """
    large = saved(calls.groupBy("conv_id").agg(F.sum(1 + F.coalesce(F.size("needs"), F.lit(0))).alias("n")).where(F.col("n") > TOGETHER).select("conv_id"))
    if large.isEmpty():
        return _order_at_once(calls)
    return _order_at_once(calls.join(large, "conv_id", "left_anti")).union(_order_in_rounds(calls.join(large, "conv_id", "left_semi")))


def _order_at_once(calls: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [[dict(zip(names, (c["call_id"], *place))) for c, place in zip(conv, place_calls(conv))] for conv in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, kind)], ["conv_id", "places"])

    names = ["call_id", "after_turn", "step", "cyclic"]
    kind = pa.list_(pa.struct(list(zip(names, (pa.string(), pa.int64(), pa.int64(), pa.bool_())))))
    whole = calls.groupBy("conv_id").agg(F.collect_list(F.struct("call_id", F.col("turn").cast("long").alias("turn"), "needs")).alias("calls"))
    placed = whole.mapInArrow(run, f"conv_id {dict(calls.dtypes)['conv_id']}, places array<struct<call_id: string, after_turn: long, step: long, cyclic: boolean>>")
    return placed.select("conv_id", F.inline("places"))


def _order_in_rounds(calls: DataFrame) -> DataFrame:
    keys = ["conv_id", "call_id"]
    needs = saved(
        calls.select("conv_id", "call_id", F.explode("needs").alias("need")).distinct()
        .join(calls.select("conv_id", F.col("call_id").alias("need")), ["conv_id", "need"])
    )
    place = saved(calls.select(*keys, F.struct(F.col("turn").cast("long").alias("after_turn"), F.lit(0).cast("long").alias("step")).alias("place"), F.lit(0).alias("moved"), F.lit(False).alias("cyclic")))
    settled = []
    while True:
        behind = F.struct(F.col("place.after_turn").alias("after_turn"), (F.col("place.step") + 1).alias("step"))
        least = (
            needs.join(place.select("conv_id", F.col("call_id").alias("need"), "place"), ["conv_id", "need"])
            .groupBy(*keys).agg(F.max(behind).alias("least"))
        )
        moves = saved(place.where("not cyclic").join(least, keys).where("least > place").select(*keys, "least"))
        active = moves.select("conv_id").distinct()
        settled.append(saved(place.join(active, "conv_id", "left_anti").select(*keys, "place.after_turn", "place.step", "cyclic")))
        if moves.isEmpty():
            return reduce(DataFrame.union, settled)
        new = place.join(active, "conv_id", "left_semi").join(moves, keys, "left").select(*keys, F.coalesce("least", "place").alias("place"), F.when(F.col("least").isNull(), F.col("moved")).otherwise(1).alias("moved"), "cyclic")
        # Without a cycle, no chain of moved calls is longer than their number in the conversation.
        most = new.groupBy("conv_id").agg(F.sum("moved").alias("most")).where("most > 0")
        cyclic = F.col("cyclic") | F.coalesce(F.col("place.step") > F.col("most"), F.lit(False))
        step = F.when(cyclic, F.lit(NEVER)).otherwise(F.col("place.step"))
        before, place = place, saved(new.join(most, "conv_id", "left").select(*keys, F.struct("place.after_turn", step.alias("step")).alias("place"), "moved", cyclic.alias("cyclic")))
        discard(before)
        discard(moves)


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Join calls and results by identifier into one canonical JSON message per call.

    `calls`: conv_id, call_id, turn, name, arguments (JSON), needs (array of call_ids); `results`: conv_id,
    call_id, turn, content; other columns are ignored. Returns conv_id, call_id, after_turn, step, turn (the
    order, see call_order()), status, fault and message. Status is the first that holds: no_call (a result
    without a call), cyclic, unknown_tool, bad_arguments, no_result, or ok; only ok ones have a message. Of
    repeated identifiers the earliest row counts, by turn and then by content. Rows whose conv_id or call_id
    is null link with nothing and are left out. Schemas with keywords that would not be checked are refused.
    """
    for name, schema in schemas.items():
        if found := fault(schema, SCHEMA, name):
            raise ValueError(f"Unsupported schema: {found}")
    keys = ["conv_id", "call_id"]
    calls = saved(
        calls.dropna(subset=keys).groupBy(*keys).agg(F.min(F.struct(F.coalesce("turn", F.lit(0)).alias("turn"), "name", "arguments", F.coalesce("needs", F.array()).cast("array<string>").alias("needs"))).alias("c")).select(*keys, "c.*")
    )
    results = results.dropna(subset=keys).groupBy(*keys).agg(F.min(F.struct(F.col("turn").alias("result_turn"), "content")).alias("r"))
    rows = calls.join(call_order(calls), keys).join(results, keys, "full").select(
        *keys, F.coalesce("after_turn", "r.result_turn").alias("after_turn"), "step", F.coalesce("turn", "r.result_turn").alias("turn"),
        F.col("turn").isNotNull().alias("called"), "cyclic", "name", "arguments", F.col("r").isNotNull().alias("answered"), "r.content",
    )

    def judge(row: dict) -> tuple[str, str | None, str | None]:
        if not row["called"]:
            return "no_call", None, None
        if row["cyclic"]:
            return "cyclic", None, None
        if row["name"] not in schemas:
            return "unknown_tool", None, None
        try:
            arguments = json.loads(row["arguments"] or "null")
            found = fault(arguments, schemas[row["name"]])
            message = canonical({"arguments": arguments, "id": row["call_id"], "name": row["name"], "result": row["content"]})
        except (ValueError, RecursionError):
            return "bad_arguments", "arguments: not JSON", None
        if found:
            return "bad_arguments", found, None
        return ("ok", None, message) if row["answered"] else ("no_result", None, None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            status, faults, messages = zip(*map(judge, b.to_pylist())) if b.num_rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([*b.columns[:5], *(pa.array(x, pa.string()) for x in (status, faults, messages))], names)

    names = [*keys, "after_turn", "step", "turn", "status", "fault", "message"]
    kinds = [*(dict(rows.dtypes)[n] for n in names[:5]), "string", "string", "string"]
    return rows.mapInArrow(run, ", ".join(map(" ".join, zip(names, kinds))))
