"""Tool calls of conversations linked with their results and written as canonical JSON.

Calls and results meet in an equi-join on conversation and call identifier.  A
call may use results of others: its arguments name them as ``{"$result": id}``.
Calls are put in an order in which every call follows those it uses.  Arguments
are checked against the tool's JSON schema, and each linked call becomes one JSON
text with sorted keys and no spare white space, so equal calls are equal texts.
"""

from __future__ import annotations

import json
import operator
import re
from collections.abc import Callable
from fractions import Fraction
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.frames import numbered_within
from shelfscope.session import cut_lineage

TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None)}
REFERENCE = r'\{\s*"\$result"\s*:\s*"([^"]+)"\s*\}'


def canonical(value: Any) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _is_number(value: Any) -> bool:
    return isinstance(value, (int, float)) and not isinstance(value, bool)


def _has_type(value: Any, kind: str) -> bool:
    if kind == "integer":
        return _is_number(value) and (isinstance(value, int) or value.is_integer())
    return _is_number(value) if kind == "number" else isinstance(value, TYPES[kind])


def _same(a: Any, b: Any) -> bool:
    return a == b if _is_number(a) and _is_number(b) else canonical(a) == canonical(b)


def _matches(pattern: str, text: str) -> bool:
    return re.search(pattern, text) is not None


# Keywords that limit a value: the values they apply to, and the test that must hold.
LIMITS: dict[str, tuple[Callable[[Any], bool], Callable[[Any, Any], bool]]] = {
    "enum": (lambda v: True, lambda v, allowed: any(_same(v, a) for a in allowed)),
    "const": (lambda v: True, _same),
    "minimum": (_is_number, operator.ge), "maximum": (_is_number, operator.le),
    "exclusiveMinimum": (_is_number, operator.gt), "exclusiveMaximum": (_is_number, operator.lt),
    "multipleOf": (_is_number, lambda v, step: Fraction(str(v)) % Fraction(str(step)) == 0),
    "minLength": (lambda v: isinstance(v, str), lambda v, n: len(v) >= n),
    "maxLength": (lambda v: isinstance(v, str), lambda v, n: len(v) <= n),
    "pattern": (lambda v: isinstance(v, str), lambda v, pattern: _matches(pattern, v)),
    "minItems": (lambda v: isinstance(v, list), lambda v, n: len(v) >= n),
    "maxItems": (lambda v: isinstance(v, list), lambda v, n: len(v) <= n),
    "uniqueItems": (lambda v: isinstance(v, list), lambda v, on: not on or len({canonical(x) for x in v}) == len(v)),
    "minProperties": (lambda v: isinstance(v, dict), lambda v, n: len(v) >= n),
    "maxProperties": (lambda v: isinstance(v, dict), lambda v, n: len(v) <= n),
}
# Keywords with a meaning of their own below, and those that only describe.
HANDLED = {"type", "properties", "required", "additionalProperties", "items", "anyOf", "allOf", "oneOf", "not", "$ref"}
DESCRIBING = {"title", "description", "default", "examples", "format", "$schema", "$id", "$defs", "definitions",
              "$comment", "deprecated", "readOnly", "writeOnly"}


def _part(root: Any, pointer: str) -> Any:
    """The part of a schema that a local reference such as ``#/$defs/name`` names."""
    part = root
    for step in pointer.removeprefix("#").split("/")[1:]:
        part = part[step.replace("~1", "/").replace("~0", "~")]
    return part


def schema_errors(value: Any, schema: Any, at: str = "$", root: Any = None, inside: tuple[str, ...] = ()) -> list[str]:
    """Where ``value`` breaks a JSON schema.

    A reference to another call's result stands for a value of any type.  Keywords that are
    not known, and parts of the schema that make no sense, are reported as errors as well.
    """
    root = schema if root is None else root
    if schema is True or isinstance(value, dict) and set(value) == {"$result"}:
        return []
    if schema is False:
        return [f"{at}: not allowed"]
    if not isinstance(schema, dict):
        return [f"{at}: schema not understood"]
    errors = [f"{at}: {name} not supported" for name in sorted(schema.keys() - LIMITS.keys() - HANDLED - DESCRIBING)]

    def check(part: Any) -> list[str]:
        return schema_errors(value, part, at, root, inside)

    try:
        if "$ref" in schema:
            name = schema["$ref"]
            if name in inside or not name.startswith("#"):
                return [*errors, f"{at}: reference {name} not supported"]
            errors += schema_errors(value, _part(root, name), at, root, (*inside, name))
        kinds = schema.get("type", [])
        kinds = [kinds] if isinstance(kinds, str) else kinds
        if kinds and not any(_has_type(value, k) for k in kinds):
            return [*errors, f"{at}: not of type {'/'.join(kinds)}"]
        errors += [f"{at}: breaks {name}" for name, (applies, holds) in LIMITS.items()
                   if name in schema and applies(value) and not holds(value, schema[name])]
        for part in schema.get("allOf", []):
            errors += check(part)
        if "anyOf" in schema and all(check(part) for part in schema["anyOf"]):
            errors.append(f"{at}: breaks anyOf")
        if "oneOf" in schema and sum(not check(part) for part in schema["oneOf"]) != 1:
            errors.append(f"{at}: breaks oneOf")
        if "not" in schema and not check(schema["not"]):
            errors.append(f"{at}: breaks not")
        if isinstance(value, dict):
            known, rest = schema.get("properties", {}), schema.get("additionalProperties", True)
            errors += [f"{at}.{name}: missing" for name in schema.get("required", []) if name not in value]
            for name in sorted(value):
                if name not in known and rest is False:
                    errors.append(f"{at}.{name}: unknown")
                else:
                    errors += schema_errors(value[name], known.get(name, rest), f"{at}.{name}", root)
        if isinstance(value, list):
            errors += [e for i, v in enumerate(value)
                       for e in schema_errors(v, schema.get("items", True), f"{at}[{i}]", root)]
    except (AttributeError, KeyError, TypeError, ValueError, ZeroDivisionError, re.error):
        errors.append(f"{at}: schema not understood")
    return errors


def _write_json(batches):
    for batch in batches:
        errors, texts = [], []
        for row in batch.to_pylist():
            try:
                arguments = json.loads(row["arguments"] or "null")
                found = (schema_errors(arguments, json.loads(row["schema"])) if row["schema"]
                         else ["$: unknown tool"])
            except (ValueError, RecursionError):
                arguments, found = row["arguments"], ["$: not JSON"]
            errors.append(found)
            texts.append(canonical({"arguments": arguments, "id": row["call_id"], "name": row["name"],
                                    "result": row["result"], "step": row["step"]}))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("conv_id", "turn", "call_id", "number", "step")),
             pa.array(errors, pa.list_(pa.string())), pa.array(texts, pa.string())],
            names=["conv_id", "turn", "call_id", "number", "step", "errors", "json"])


def call_steps(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``step``: 0 for calls that use no result, else one more than the last used.

    Each round settles the calls whose used calls are all settled, for all
    conversations at once; rounds end with the longest chain.  Calls in a cycle,
    or that use an unknown call, get a null step.
    """
    uses = calls.select("conv_id", "call_id", F.explode(F.array_distinct(
        F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1)))).alias("used")).distinct()
    names = calls.select("conv_id", "call_id").distinct()
    uses = cut_lineage(uses)
    settled = names.join(uses.select("conv_id", "call_id").distinct(), ["conv_id", "call_id"], "left_anti")
    fresh = settled = cut_lineage(settled.withColumn("step", F.lit(0)))
    waiting = uses
    while not fresh.isEmpty() and not waiting.isEmpty():
        known = settled.select("conv_id", F.col("call_id").alias("used"), "step")
        fresh = cut_lineage(waiting.join(known, ["conv_id", "used"], "left").groupBy("conv_id", "call_id")
                            .agg(F.max("step").alias("step"), F.count_if(F.col("step").isNull()).alias("open"))
                            .where("open = 0").select("conv_id", "call_id", (F.col("step") + 1).alias("step")))
        waiting = cut_lineage(waiting.join(fresh, ["conv_id", "call_id"], "left_anti"))
        settled = settled.unionByName(fresh)
    return settled


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call: ``conv_id``, ``turn``, ``call_id``, ``number``, ``step``, ``errors`` and ``json``.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``name`` and ``arguments``
    (JSON text); ``results`` has ``conv_id``, ``turn``, ``call_id`` and
    ``content``; ``tools`` has ``name`` and ``schema`` (JSON text) and is a short
    list.  Sorting a conversation by ``step`` and ``turn`` puts every call after
    those it uses.

    Calls that are equal in everything count once.  Different calls with one identifier
    are numbered by turn, and so are its results: each call gets the result of its number,
    or null.  Calls without conversation or identifier are left out, and results without
    a call are ignored.
    """
    keys = ["conv_id", "call_id"]
    calls = numbered_within(calls.where("conv_id is not null and call_id is not null")
                            .select(*keys, "turn", "name", "arguments").distinct(),
                            keys, ["turn", "name", "arguments"], "number")
    answers = numbered_within(results.where("conv_id is not null and call_id is not null")
                              .select(*keys, "turn", F.col("content").alias("result")).distinct(),
                              keys, ["turn", "result"], "number").drop("turn")
    schemas = tools.groupBy("name").agg(F.min("schema").alias("schema"))
    linked = (calls.join(answers, [*keys, "number"], "left").join(call_steps(calls), keys, "left")
              .join(schemas, "name", "left"))
    return linked.select("conv_id", "turn", "call_id", "number", "name", "arguments", "schema", "result", "step").mapInArrow(
        _write_json, "conv_id long, turn long, call_id string, number long, step int, errors array<string>, json string")
