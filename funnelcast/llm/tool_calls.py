"""Tool calls of conversations: linked with their results, ordered, validated, and written as canonical JSON.

Messages arrive in any order and may repeat. A call and its result share an
identifier and meet in a hash join on it. A call that builds on another call
names it as its parent and has to come after it, whatever the turns say.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcast.session import fresh_path

#: How the types of tool schemas begin in Spark's description of a JSON value.
TYPES = {"string": ("STRING",), "integer": ("BIGINT",), "number": ("BIGINT", "DOUBLE", "DECIMAL"),
         "boolean": ("BOOLEAN",), "array": ("ARRAY",), "object": ("OBJECT",)}
KEY = ["conv_id", "call_id"]


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = fresh_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def canonical_json(text: Column) -> Column:
    """``text`` with sorted keys and no spaces; null where it isn't JSON or repeats a key."""
    return F.to_json(F.try_parse_json(text))


def argument_errors(name: Column, arguments: Column, tools: Mapping[str, Mapping]) -> Column:
    """What is wrong with a call, as an array of short texts; empty for a valid one.

    ``tools`` maps a tool's name to ``properties`` (argument to type) and
    ``required`` (argument names). It is part of the plan, so it should hold
    hundreds of tools at most.
    """
    parsed = F.try_parse_json(arguments)
    checks = F.when(parsed.isNull(), F.array(F.lit("not json")))
    for tool, schema in tools.items():
        found = []
        for argument, kind in schema["properties"].items():
            value = F.try_variant_get(parsed, f"$['{argument}']", "variant")
            actual = F.schema_of_variant(value)
            right = F.lit(False)
            for prefix in TYPES[kind]:
                right = right | actual.startswith(prefix)
            found.append(F.when(value.isNotNull() & ~right, F.lit(f"{argument} is not {kind}")))
            if argument in schema.get("required", ()):
                found.append(F.when(value.isNull(), F.lit(f"{argument} is missing")))
        known = F.array(*map(F.lit, schema["properties"])).cast("array<string>")
        unknown = F.transform(F.array_except(F.json_object_keys(F.to_json(parsed)), known),
                              lambda key: F.concat(key, F.lit(" is unknown")))
        errors = F.concat(F.array_compact(F.array(*found).cast("array<string>")), F.coalesce(unknown, F.array(F.lit("not an object"))))
        checks = checks.when(name == tool, errors)
    return checks.otherwise(F.array(F.lit("unknown tool")))


def _ordered(calls: DataFrame) -> DataFrame:
    """``calls`` with ``after`` (the latest turn among a call and those it builds on), ``depth`` and ``cyclic``.

    Every round doubles how far each call looks up its chain of parents, so that
    a chain of n calls takes log n rounds. What no round resolves lies on a
    cycle or hangs from one.
    """
    known = calls.select("conv_id", F.col("call_id").alias("parent_id"), F.lit(True).alias("_known"))
    nodes = _stored(calls.join(known, ["conv_id", "parent_id"], "left").select(
        *KEY, F.when(F.col("_known"), F.col("parent_id")).alias("up"), F.col("_known").cast("int").alias("depth"),
        F.col("turn").alias("after")).fillna(0, ["depth"]), "call-chains")
    left = nodes.where("up is not null").count()
    while left:
        above = nodes.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("_up"),
                             F.col("depth").alias("_depth"), F.col("after").alias("_after"))
        nodes = _stored(nodes.join(above, ["conv_id", "up"], "left").select(
            *KEY, F.col("_up").alias("up"), (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
            F.greatest("after", "_after").alias("after")), "call-chains")
        before, left = left, nodes.where("up is not null").count()
        if left == before:
            break
    return nodes.select(*KEY, "after", F.when(F.col("up").isNull(), F.col("depth")).alias("depth"),
                        F.col("up").isNotNull().alias("cyclic"))


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """One row per call identifier of a conversation.

    ``messages`` has ``conv_id``, ``turn``, ``role`` (``assistant`` for calls,
    ``tool`` for results), ``call_id``, ``parent_id``, ``name`` and ``content``
    (arguments or result). Of repeated calls or results the first by turn
    counts. ``status`` is ``linked``, ``unanswered`` (no result) or ``orphan``
    (no call). Sorting a conversation by ``after``, ``depth`` and ``call_id``
    puts every call behind the one it builds on; calls on a cycle have no
    ``depth`` and the error ``cyclic``. ``record`` is the call with its result
    as canonical JSON; a result that isn't JSON is kept as a JSON text. Rows
    without a conversation or an identifier are no calls. Other columns are
    ignored; an empty table gives no rows.
    """
    given = messages.where("conv_id is not null and call_id is not null")

    def first(role: str, *columns: str) -> DataFrame:
        fields = F.struct(F.coalesce("turn", F.lit(0)).cast("long").alias("turn"), *columns)
        return given.where(F.col("role") == role).groupBy(*KEY).agg(F.min(fields).alias("m")).select(*KEY, "m.*")

    calls = _stored(first("assistant", "name", "content", "parent_id"), "tool-calls")
    results = _stored(first("tool", "content").select(*KEY, F.col("turn").alias("result_turn"),
                                                      F.col("content").alias("result")), "tool-results")
    linked = calls.withColumn("_call", F.lit(True)).join(results.hint("shuffle_hash"), KEY, "full").join(_ordered(calls), KEY, "left")
    errors = F.when(F.col("_call"), argument_errors(F.coalesce("name", F.lit("")), F.coalesce("content", F.lit("")), tools))
    errors = F.when(F.col("cyclic"), F.concat(errors, F.array(F.lit("cyclic")))).otherwise(errors)
    status = F.when(F.col("_call").isNull(), "orphan").when(F.col("result_turn").isNull(), "unanswered").otherwise("linked")
    result = F.coalesce(canonical_json(F.col("result")), F.to_json(F.to_variant_object(F.array("result"))).substr(
        F.lit(2), F.length(F.to_json(F.to_variant_object(F.array("result")))) - 2))
    quoted = F.to_json(F.struct(F.col("call_id").alias("id"), "name"))
    record = F.when(F.col("_call"), F.concat(
        F.lit('{"arguments":'), F.coalesce(canonical_json(F.col("content")), F.lit("null")), F.lit(","),
        F.substring(quoted, F.lit(2), F.length(quoted) - 2), F.lit(',"result":'), F.when(F.col("result_turn").isNotNull(), result)
        .otherwise("null"), F.lit("}")))
    return linked.select(*KEY, "name", status.alias("status"), F.coalesce("after", "result_turn").alias("after"), "depth",
                         errors.alias("errors"), record.alias("record"))
