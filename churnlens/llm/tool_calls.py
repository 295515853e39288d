"""Linking tool calls of chats with their results.

Calls and results are joined by identifier, ordered so that every call follows
the one whose result it uses, checked against the tools' argument schemas, and
written as canonical JSON: sorted keys, no spaces, characters unescaped.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.sources.storage import materialize, run_folder

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict,
         "null": type(None)}


def schema_fault(value, schema: dict, path: str = "$") -> str | None:
    """First departure of a JSON value from a schema (type, enum, required, properties, items), or None."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, TYPES[k]) and (k == "boolean" or not isinstance(value, bool)) for k in kinds):
        return f"{path}: not {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{path}: not an allowed value"
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{path}.{name}: missing"
        for name in sorted(value):
            if name in properties:
                if fault := schema_fault(value[name], properties[name], f"{path}.{name}"):
                    return fault
            elif schema.get("additionalProperties") is False:
                return f"{path}.{name}: unknown"
    if isinstance(value, list) and "items" in schema:
        return next((f for i, v in enumerate(value) if (f := schema_fault(v, schema["items"], f"{path}[{i}]"))), None)
    return None


def canonical(value) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def call_depths(calls: DataFrame, folder: str) -> DataFrame:
    """Add ``depth``, the number of calls before each one along ``parent_id``; null on a cycle.

    Every round doubles the distance that a call looks back, so even a chain of
    a million calls takes 20 rounds.  A parent that does not exist counts as none.
    """
    keys = calls.select("conv_id", "call_id", "parent_id")
    known = keys.select("conv_id", F.col("call_id").alias("parent_id"), F.lit(1).alias("known"))
    state = materialize(
        keys.join(known, ["conv_id", "parent_id"], "left")
        .select("conv_id", "call_id", F.when(F.col("known") == 1, F.col("parent_id")).alias("ancestor"))
        .withColumn("depth", F.when(F.col("ancestor").isNull(), 0).otherwise(1).cast("long")), f"{folder}/depth-0")
    longest, turn = state.count(), 0
    while (1 << turn) <= 2 * longest and not state.filter("ancestor is not null").isEmpty():
        turn += 1
        above = state.select("conv_id", F.col("call_id").alias("ancestor"), F.col("ancestor").alias("next"),
                             F.col("depth").alias("more"))
        state = materialize(state.join(above, ["conv_id", "ancestor"], "left").select(
            "conv_id", "call_id", F.col("next").alias("ancestor"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), f"{folder}/depth-{turn}")
    return calls.join(state.select("conv_id", "call_id", F.when(F.col("ancestor").isNull(), F.col("depth")).alias("depth")),
                      ["conv_id", "call_id"])


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Join calls (conv_id, call_id, turn, name, arguments, parent_id) with results (conv_id, call_id, content).

    Returns one row per call: ``conv_id``, ``call_id``, ``depth``, ``turn``,
    ``fault`` (null if all is well) and ``message``, the call and its result as
    canonical JSON.  Ordering a conversation by depth, turn and call_id puts
    every call behind its parent.  Repeated calls or results of one identifier
    count once, the smallest of them; calls without an identifier are left out.
    Unknown tools, arguments that are not JSON or break the schema, missing
    results and circular parents are named in ``fault``, as are results without a
    call, which come with no depth and turn.  Arguments nested too deeply to be read, or with half
    a character, count as not JSON.
    """
    folder = run_folder(calls.sparkSession, "tool_calls")
    fields = ["turn", "name", "arguments", "parent_id"]
    one = (calls.filter("conv_id is not null and call_id is not null").groupBy("conv_id", "call_id")
           .agg(F.min(F.struct(*fields)).alias("call")).select("conv_id", "call_id", "call.*"))
    one = call_depths(materialize(one, f"{folder}/calls"), folder)
    answers = results.groupBy("conv_id", "call_id").agg(F.min(F.struct("content")).alias("answer"))
    answers = answers.filter("conv_id is not null and call_id is not null")
    joined = one.withColumn("called", F.lit(True)).join(answers.hint("shuffle_hash"), ["conv_id", "call_id"], "full").select(
        "conv_id", "call_id", "depth", "turn", "name", "arguments", "called", F.col("answer").isNotNull().alias("answered"),
        "answer.content")

    def written(row) -> tuple[str | None, str]:
        fault = "no call" if not row["called"] else None if row["depth"] is not None else "circular parents"
        try:
            arguments = json.loads(row["arguments"] or "")
            canonical(arguments).encode()
            fault = fault or (schema_fault(arguments, schemas[row["name"]]) if row["name"] in schemas else "unknown tool")
        except (ValueError, RecursionError):
            arguments, fault = row["arguments"], fault or "arguments are not JSON"
        fault = fault or (None if row["answered"] else "no result")
        return fault, canonical({"id": row["call_id"], "name": row["name"], "arguments": arguments,
                                 "result": row["content"]})

    def run(batches):
        for batch in batches:
            found = [written(row) for row in batch.to_pylist()]
            yield pa.record_batch([*batch.columns[:4], pa.array([f for f, _ in found], pa.string()),
                                   pa.array([m for _, m in found], pa.string())],
                                  ["conv_id", "call_id", "depth", "turn", "fault", "message"])

    kinds = dict(joined.dtypes)
    return joined.mapInArrow(run, f"conv_id {kinds['conv_id']}, call_id {kinds['call_id']}, depth long, "
                                  f"turn {kinds['turn']}, fault string, message string")
