"""Tool calls of conversations linked to their results, ordered and checked.

Logs hold calls and results as separate messages, out of order and partly missing. Each
call is joined to its result by identifier, gets a place after every call whose result it
uses, has its arguments checked against the tool's schema, and becomes one canonical JSON
line for training data.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.storage import stored

TYPES = {
    "object": dict,
    "array": list,
    "string": str,
    "boolean": bool,
    "number": (int, float),
    "integer": int,
    "null": type(None),
}
#: Schema keywords that are checked, and those that ask for nothing.
CHECKED = set(
    "type enum minimum maximum minLength maxLength minItems maxItems pattern anyOf allOf "
    "properties required additionalProperties items".split()
)
NOTES = set("title description default examples deprecated readOnly writeOnly $schema $id $comment".split())


def canonical(value: object) -> str:
    """JSON with sorted keys, no spaces and whole numbers without a fraction."""

    def plain(x: object) -> object:
        if isinstance(x, dict):
            return {k: plain(v) for k, v in x.items()}
        if isinstance(x, list):
            return [plain(v) for v in x]
        return int(x) if isinstance(x, float) and x.is_integer() else x

    return json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _has_type(value: object, kind: str) -> bool:
    if isinstance(value, bool) and kind in ("number", "integer"):
        return False
    return isinstance(value, TYPES.get(kind, ()))


def _size_problems(value: object, schema: dict, at: str) -> list[str]:
    """What a text or list breaks of a schema's lengths and pattern."""
    found = []
    for kind, least, most in ((str, "minLength", "maxLength"), (list, "minItems", "maxItems")):
        if isinstance(value, kind) and not schema.get(least, 0) <= len(value) <= schema.get(most, len(value)):
            found.append(f"{at}: length out of range")
    if isinstance(value, str) and "pattern" in schema:
        try:
            if not re.search(schema["pattern"], value):
                found.append(f"{at}: does not match the pattern")
        except re.error:
            found.append(f"{at}: pattern of the schema cannot be read")
    return found


def problems(value: object, schema: dict | bool, at: str = "arguments") -> list[str]:
    """What a value breaks of a JSON schema; keywords that are not checked are named, too."""
    if isinstance(schema, bool):
        return [] if schema else [f"{at}: not allowed"]
    found = [f"{at}: schema keyword {k} is not checked" for k in sorted(schema.keys() - CHECKED - NOTES)]
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_has_type(value, kind) for kind in kinds):
        return [*found, f"{at}: not {' or '.join(kinds)}"]
    if "enum" in schema and value not in schema["enum"]:
        found.append(f"{at}: not among the allowed values")
    if isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        found.append(f"{at}: out of range")
    found += _size_problems(value, schema, at)
    if "anyOf" in schema and all(problems(value, choice, at) for choice in schema["anyOf"]):
        found.append(f"{at}: fits none of the alternatives")
    found += [x for part in schema.get("allOf", []) for x in problems(value, part, at)]
    if isinstance(value, dict):
        known, others = schema.get("properties", {}), schema.get("additionalProperties", True)
        found += [f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for k, v in value.items():
            if k not in known and others is False:
                found.append(f"{at}.{k}: unknown")
            else:
                found += problems(v, known.get(k, others), f"{at}.{k}")
    if isinstance(value, list) and "items" in schema:
        found += [x for i, v in enumerate(value) for x in problems(v, schema["items"], f"{at}[{i}]")]
    return found


def _checked_by(values: object, rules: str) -> list[str]:
    """``problems`` by a schema's JSON text, which may itself be malformed."""
    try:
        return problems(values, json.loads(rules))
    except (AttributeError, TypeError, ValueError):
        return ["the tool's schema cannot be read"]


def depths(calls: DataFrame) -> DataFrame:
    """Number of calls before each of ``calls (conv_id, call_id, after)`` in its chain.

    ``after`` names the call whose result a call uses. Every round doubles the distance a
    call looks back, so a chain of n calls takes log2(n) rounds. Calls on a circle never
    reach a first call and get no depth; an ``after`` that names no call counts as none.
    """
    ids = calls.select(F.col("conv_id").alias("known_conv"), F.col("call_id").alias("back"))
    same = (F.col("conv_id") == F.col("known_conv")) & (F.col("after") == F.col("back"))
    start = calls.select("conv_id", "call_id", "after").join(ids, same, "left")
    start = start.select("conv_id", "call_id", "back", F.col("back").isNotNull().cast("long").alias("depth"))
    jumps = stored(start, "call-chains")
    reach, total = 1, jumps.count()
    while reach <= total and not jumps.where("back is not null").isEmpty():
        further = jumps.select("conv_id", F.col("call_id").alias("back"), F.col("back").alias("next"), F.col("depth").alias("more"))
        jumps = stored(
            jumps.join(further, ["conv_id", "back"], "left").select(
                "conv_id", "call_id", F.col("next").alias("back"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
            ),
            "call-chains",
        )
        reach *= 2
    return jumps.select("conv_id", "call_id", F.when(F.col("back").isNull(), F.col("depth")).alias("depth"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per tool call or orphaned result, with its canonical JSON line.

    ``calls``: conv_id, call_id, position, after, tool, arguments (JSON text).
    ``results``: conv_id, call_id, position, content. ``schemas``: tool, schema (JSON text).

    ``depth, position`` order the calls of a conversation so that each one follows the call
    it depends on. ``status`` is ``linked``, ``no result``, ``no call`` or ``circular``.
    ``problem`` says what is wrong with the arguments, null if nothing is; a tool without a
    schema, or with two, is a problem too. Calls and results without identifiers are left
    out, as nothing can refer to them. Of repeated identifiers the earliest message counts.
    """
    keys = ["conv_id", "call_id"]

    def earliest(rows: DataFrame, columns: list[str]) -> DataFrame:
        first = F.min(F.struct("position", *columns)).alias("row")
        return rows.dropna(subset=keys).groupBy(*keys).agg(first).select(*keys, "row.*")

    calls = stored(earliest(calls, ["after", "tool", "arguments"]), "calls")
    answers = earliest(results, ["content"]).withColumnRenamed("position", "answered")
    one_schema = schemas.groupBy("tool").agg(F.min("schema").alias("schema"), F.countDistinct("schema").alias("versions"))

    @F.pandas_udf("problem string, line string")
    def checked(tool: pd.Series, arguments: pd.Series, content: pd.Series, schema: pd.Series) -> pd.DataFrame:
        rows = []
        for name, text, result, rules in zip(tool, arguments, content, schema):
            try:
                values = json.loads(text or "{}")
                body = {"tool": name, "arguments": values, "result": result}
                found = _checked_by(values, rules) if rules else ["no single schema for the tool"]
                rows.append(("; ".join(found) or None, canonical(body)))
            except (ValueError, RecursionError):
                rows.append(("arguments are not JSON", None))
        return pd.DataFrame(rows, columns=["problem", "line"])

    status = (
        F.when(F.col("position").isNull(), "no call")
        .when(F.col("depth").isNull(), "circular")
        .when(F.col("answered").isNull(), "no result")
        .otherwise("linked")
    )
    rules = F.when(F.col("versions") == 1, F.col("schema"))
    ordered = calls.withColumn("position", F.coalesce("position", F.lit(-1))).join(depths(calls), keys)
    return (
        ordered.join(answers, keys, "full")
        .join(one_schema, "tool", "left")
        .withColumn("checked", F.when(F.col("position").isNotNull(), checked("tool", "arguments", "content", rules)))
        .select(*keys, "depth", "position", "tool", status.alias("status"), "checked.problem", "checked.line")
    )
