"""Link the tool calls of conversations to their results, check and serialise them.

Calls and results are joined by conversation and call id.  Calls that need the
results of others come after them: each pass places the calls whose needs are all
placed, so calls get the level of a topological order.  Arguments are checked
against the tool's JSON schema, and each call becomes one line of canonical JSON,
with sorted keys and no spaces.  Rows are spread by call, so a conversation of
any length is no task of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revertex.session import cut_lineage

#: What ``schema_of_variant`` says of values of each JSON schema type, as a pattern.
TYPES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DOUBLE|DECIMAL.*",
    "boolean": "BOOLEAN",
    "array": "ARRAY.*",
    "object": "OBJECT.*",
    "null": "VOID",
}
_SCHEMA = "struct<properties:map<string,struct<type:string>>,required:array<string>,additionalProperties:boolean>"
KEY = ["conv_id", "call_id"]


def call_levels(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``level``: 0 without needs, else one more than the highest need.

    ``after`` lists the ids of calls that must come first.  A need that is no call
    of the conversation is ignored.  Calls in a circle, or behind one, get no row.
    """
    ids = cut_lineage(calls.select(*KEY).distinct())
    needs = calls.select("conv_id", "call_id", F.explode("after").alias("need")).distinct()
    known = ids.select("conv_id", F.col("call_id").alias("need"))
    waiting = cut_lineage(needs.join(known, ["conv_id", "need"]))
    ready = cut_lineage(ids.join(waiting, KEY, "left_anti"))
    levels, level = ready.withColumn("level", F.lit(0)), 0
    while not waiting.isEmpty() and not ready.isEmpty():
        level += 1
        placed = ready.select("conv_id", F.col("call_id").alias("need"))
        left = cut_lineage(waiting.join(placed, ["conv_id", "need"], "left_anti"))
        ready = cut_lineage(waiting.select(*KEY).distinct().join(left, KEY, "left_anti"))
        waiting = left
        levels = levels.union(ready.withColumn("level", F.lit(level)))
    return levels


def argument_errors(arguments: Column, schema: Column) -> Column:
    """What is wrong with JSON arguments under a schema (parsed as a struct), as sorted messages."""
    types = F.transform_values(F.from_json(arguments, "map<string,variant>"), lambda k, v: F.coalesce(F.schema_of_variant(v), F.lit("VOID")))
    allowed = F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair])
    properties = F.coalesce(schema["properties"], F.from_json(F.lit("{}"), "map<string,struct<type:string>>"))
    none = F.array().cast("array<string>")
    names = F.map_keys(types)
    missing = F.array_except(F.coalesce(schema["required"], none), names)
    unknown = F.when(schema["additionalProperties"] == F.lit(False), F.array_except(names, F.map_keys(properties))).otherwise(none)
    wrong = F.filter(
        names,
        lambda n: F.coalesce(~F.regexp_like(types[n], F.concat(F.lit("^("), allowed[properties[n]["type"]], F.lit(")$"))), F.lit(False)),
    )
    say = lambda what, which: F.transform(which, lambda n: F.concat(F.lit(what), n))
    found = F.array_sort(F.concat(say("missing: ", missing), say("unknown: ", unknown), say("wrong type: ", wrong)))
    return F.when(types.isNull(), F.array(F.lit("not a JSON object"))).otherwise(found)


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call: ``conv_id``, ``turn``, ``level``, ``call_id``, ``errors``, ``answered`` and ``json``.

    * ``calls``: ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` (JSON) and ``after`` (ids of calls)
    * ``results``: ``conv_id``, ``call_id`` and ``content``
    * ``tools``: ``name`` and ``parameters`` (a JSON schema)

    Turn, level and call id order the calls of a conversation.  Repeated rows
    count once; of several results of a call the smallest is taken, and results
    without a call are left out.  A call of an unknown tool, with arguments that
    are no JSON object or do not fit, or in a circle of needs, says so in
    ``errors``.  Calls without an id or a conversation have no result.
    """
    calls = calls.select("conv_id", "turn", "call_id", "name", "arguments", "after").distinct()
    answers = results.groupBy(*KEY).agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    schemas = tools.groupBy("name").agg(F.from_json(F.min("parameters"), _SCHEMA).alias("schema"), F.lit(True).alias("known"))
    linked = (
        calls.join(call_levels(calls), KEY, "left").join(answers, KEY, "left").join(schemas, "name", "left")
    )
    some = lambda condition, text: F.when(condition, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
    errors = F.concat(
        some(F.col("known").isNull(), "unknown tool"),
        F.when(F.col("known").isNull(), F.array().cast("array<string>")).otherwise(argument_errors(F.coalesce("arguments", F.lit("")), F.col("schema"))),
        some(F.col("level").isNull() & F.col("call_id").isNotNull() & F.col("conv_id").isNotNull(), "circular"),
    )
    line = F.to_json(F.struct(F.try_parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"), "name", F.col("content").alias("result")))
    return linked.select(
        "conv_id", "turn", "level", "call_id", errors.alias("errors"), F.coalesce("answered", F.lit(False)).alias("answered"), line.alias("json")
    )
