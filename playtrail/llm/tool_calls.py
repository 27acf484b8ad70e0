"""Tool-call linking for chat training data.

Calls and results are joined by conversation and call identifier.  A call may
follow another one (``follows``); its level is one more than that call's, so
sorting by level puts every call after those it builds on.  Levels come from
pointer doubling: each round doubles how far every call looks back, so a chain
of a million calls takes twenty rounds, and a conversation of any size is
spread over all tasks.  Arguments are checked against the tool's schema, and
call and result become one line of canonical JSON (sorted keys, no spaces).

Every call and every result comes out, and ``problem`` says what is wrong, the
first that applies: ``no_call`` (a result alone), ``repeated_result`` (an earlier
result answers the call), ``repeated_id`` (an earlier call has the identifier), ``cycle``, ``unknown_tool``, ``invalid_json``,
``invalid_arguments``, ``no_result``.  Of several results the first goes with the
call, and each other one is a row of its own.
Calls that follow an unknown call begin a chain.  Null identifiers link nothing.
Arguments nested too deeply to be read count as ``invalid_json`` and stay text.  A
schema with unsupported keywords is an error before any row is read.  Empty tables
give an empty result.
"""

from __future__ import annotations

import json
import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.session import stored

TYPES = {
    "string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None),
}


#: Keywords that are checked, and those that only describe.
CHECKED = {
    "type", "enum", "const", "anyOf", "properties", "required", "additionalProperties", "items", "minimum", "maximum", "exclusiveMinimum",
    "exclusiveMaximum", "minLength", "maxLength", "pattern", "minItems", "maxItems",
}
NOTES = {"title", "description", "default", "examples", "$schema", "$id", "$comment", "format", "deprecated", "readOnly", "writeOnly"}


def check_schema(schema: object, place: str) -> None:
    """Raise an error for keywords that ``valid`` would pass over."""
    if isinstance(schema, bool):
        return
    if unknown := sorted(schema.keys() - CHECKED - NOTES):
        raise ValueError(f"the schema of {place} uses {unknown}, which aren't supported")
    kinds = schema.get("type", [])
    if other := {kinds} - TYPES.keys() if isinstance(kinds, str) else set(kinds) - TYPES.keys():
        raise ValueError(f"the schema of {place} names unknown types {sorted(other)}")
    parts = [*schema.get("properties", {}).items(), *enumerate(schema.get("anyOf", []))]
    parts += [(k, schema[k]) for k in ("items", "additionalProperties") if k in schema]
    for name, part in parts:
        check_schema(part, f"{place}.{name}")


def equal(a: object, b: object) -> bool:
    """Equality as in JSON, where true isn't 1."""
    return isinstance(a, bool) == isinstance(b, bool) and a == b


def of_kind(value: object, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, TYPES[kind]) or kind == "integer" and isinstance(value, float) and value.is_integer()


def within(value: float, schema: dict, names: tuple[str, str]) -> bool:
    return schema.get(names[0], -math.inf) <= value <= schema.get(names[1], math.inf)


def valid(value: object, schema: dict | bool) -> bool:
    """Whether a value fits a JSON schema made of the ``CHECKED`` keywords."""
    if isinstance(schema, bool):
        return schema
    kinds = schema.get("type", [])
    if kinds and not any(of_kind(value, k) for k in ([kinds] if isinstance(kinds, str) else kinds)):
        return False
    if "enum" in schema and not any(equal(value, x) for x in schema["enum"]) or "const" in schema and not equal(value, schema["const"]):
        return False
    if "anyOf" in schema and not any(valid(value, s) for s in schema["anyOf"]):
        return False
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return within(value, schema, ("minimum", "maximum")) and schema.get("exclusiveMinimum", -math.inf) < value < schema.get("exclusiveMaximum", math.inf)
    if isinstance(value, str):
        return within(len(value), schema, ("minLength", "maxLength")) and bool(re.search(schema.get("pattern", ""), value))
    if isinstance(value, dict):
        known, others = schema.get("properties", {}), schema.get("additionalProperties", True)
        return all(k in value for k in schema.get("required", ())) and all(valid(v, known.get(k, others)) for k, v in value.items())
    if isinstance(value, list):
        return within(len(value), schema, ("minItems", "maxItems")) and all(valid(v, schema.get("items", True)) for v in value)
    return True


def canonical(value: object) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def levels(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``level`` of every call with unique identifiers; NULL in or after a cycle."""
    keys = ["conv_id", "call_id"]
    up = calls.select(*keys, F.col("follows").alias("up")).join(
        calls.select("conv_id", F.col("call_id").alias("up"), F.lit(True).alias("there")), ["conv_id", "up"], "left"
    )
    state = stored(up.select(*keys, F.when(F.col("there"), F.col("up")).alias("up"), F.when(F.col("there"), 1).otherwise(0).cast("long").alias("level")), "call-levels")
    rounds = math.ceil(math.log2(state.count() + 1)) + 1
    for _ in range(rounds):
        if state.where("up is not null").isEmpty():
            break
        ahead = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("level").alias("more"))
        joined = state.join(ahead, ["conv_id", "up"], "left")
        state = stored(joined.select(*keys, F.col("next").alias("up"), (F.col("level") + F.coalesce("more", F.lit(0))).alias("level")), "call-levels")
    return state.select(*keys, F.when(F.col("up").isNull(), F.col("level")).alias("level"))


def link_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Link calls to results, order, check and serialise them.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments``
    (JSON text) and ``follows``; ``results`` has ``conv_id``, ``turn``,
    ``call_id`` and ``result``.  Returns one row per call, lone result or further result:
    ``conv_id``, ``level``, ``turn``, ``call_id``, ``problem`` and ``message``.
    """
    for name, schema in schemas.items():
        check_schema(schema, name)
    keys = ["conv_id", "call_id"]
    calls = stored(calls.select("conv_id", "turn", "call_id", "name", "arguments", "follows").withColumn("row", F.monotonically_increasing_id()), "tool-calls")
    results = stored(results.select("conv_id", "turn", "call_id", "result").withColumn("row", F.monotonically_increasing_id()), "tool-results")
    own = calls.groupBy(*keys).agg(F.min(F.struct("turn", "row")).alias("first")).select(*keys, F.col("first.row").alias("row"))
    first = calls.join(own.select("row"), "row")
    named = first.where("conv_id is not null and call_id is not null")
    answers = results.groupBy(*keys).agg(F.min(F.struct("turn", "result", "row")).alias("answer"))
    linked = named.join(answers.hint("shuffle_hash"), keys, "left").join(levels(named), keys, "left").withColumn("repeated", F.lit(False))
    others = calls.join(named.select("row"), "row", "left_anti").select(
        *linked.columns[:2], *[F.lit(None).cast(t).alias(c) if c in ("answer", "level") else F.col("call_id").isNotNull().alias(c) if c == "repeated" else F.col(c) for c, t in linked.dtypes[2:]]
    )

    @F.udf("problem string, message string")
    def finish(name, call_id, arguments, repeated, level, answered, result):
        value, problem = None, None
        try:
            value = json.loads(arguments or "null", parse_constant=lambda x: float(x) / 0)
            canonical(value)
            fits = name not in schemas or valid(value, schemas[name])
        except (ValueError, ZeroDivisionError, RecursionError):
            value, fits, problem = arguments, True, "invalid_json"
        if name not in schemas:
            problem = "unknown_tool"
        elif not fits:
            problem = "invalid_arguments"
        if repeated or level is None:
            problem = "repeated_id" if repeated else "cycle" if call_id is not None else problem
        message = {"arguments": value, "id": call_id, "name": name, "result": result}
        return problem or (None if answered else "no_result"), canonical(message)

    out = linked.unionByName(others).select(
        "conv_id", "level", "turn", "call_id",
        finish("name", "call_id", "arguments", "repeated", "level", F.col("answer").isNotNull(), F.col("answer.result")).alias("done"),
    )
    message = F.to_json(F.struct(F.col("call_id").alias("id"), "result"), {"ignoreNullFields": "false"})
    alone = lambda rows, problem: rows.select(
        "conv_id", F.lit(None).cast("long").alias("level"), "turn", "call_id", F.struct(F.lit(problem).alias("problem"), message.alias("message")).alias("done")
    )
    lone = results.join(named.select(*keys), keys, "left_anti")
    further = results.join(named.select(*keys), keys, "left_semi").join(answers.select("answer.row"), "row", "left_anti")
    out = out.unionByName(alone(lone, "no_call")).unionByName(alone(further, "repeated_result"))
    return out.select("conv_id", "level", "turn", "call_id", "done.problem", "done.message")
