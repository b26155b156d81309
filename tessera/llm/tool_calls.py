"""Linking of tool calls to their results in chat transcripts.

An assistant message may hold calls, a tool message one result:

    {"tool_calls": [{"id": "a", "name": "search", "arguments": {"query": "x"}}]}
    {"tool_call_id": "a", "content": "found"}

An argument may use the result of another call by naming it as ``${id}``. Calls are
joined with their results by identifier, put in an order in which every call comes
after those it uses, checked against the tools' parameters and written as canonical
JSON: keys sorted, no spaces. Work is spread by call, so a very long conversation is
no heavier than many short ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

CALLS = "tool_calls array<struct<id string, name string, arguments string>>"
RESULT = "tool_call_id string, content string"
KEY = ["conv_id", "call_id"]

# How the JSON types of a parameter show in Spark's description of a value.
TYPES = {
    "string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*", "boolean": "BOOLEAN",
    "array": "ARRAY<.*", "object": "OBJECT<.*",
}


def _has_type(value: Column, wanted: Column) -> Column:
    seen = F.schema_of_variant(value)
    return reduce(lambda found, t: found.when(wanted == t[0], seen.rlike(f"^(?:{t[1]})$")), TYPES.items(), F.when(F.lit(False), False))


def _calls(messages: DataFrame) -> DataFrame:
    """One row per identifier; where one is used again the earliest call stands."""
    said = messages.where("role = 'assistant'").select("conv_id", "turn", F.from_json("text", CALLS).alias("said"))
    calls = said.select("conv_id", "turn", F.explode("said.tool_calls").alias("call")).where("call.id is not null").distinct()
    first = F.min(F.struct("turn", "call.name", "call.arguments"))
    return calls.groupBy("conv_id", F.col("call.id").alias("call_id")).agg(first.alias("first"), F.count(F.lit(1)).alias("uses")).select(
        *KEY, "first.*", "uses"
    )


def _results(messages: DataFrame) -> DataFrame:
    found = messages.where("role = 'tool'").select("conv_id", "turn", F.from_json("text", RESULT).alias("said"))
    found = found.where("said.tool_call_id is not null")
    first = F.min(F.struct("turn", "said.content")).alias("first")
    return found.groupBy("conv_id", F.col("said.tool_call_id").alias("call_id")).agg(first).select(
        *KEY, F.col("first.turn").alias("result_turn"), F.col("first.content").alias("content")
    )


def _chains(single: DataFrame) -> DataFrame:
    """For calls that use one other (conv_id, call_id, next): the first call down the chain
    that does not, its distance, and whether there is none because the chain runs in a
    circle. Every round doubles the distance seen."""
    chains, before = single.select(*KEY, "next", F.lit(1).cast("long").alias("distance"), F.lit(False).alias("endless")), -1
    while True:
        ahead = chains.select("conv_id", F.col("call_id").alias("next"), F.col("next").alias("after"), F.col("distance").alias("more"))
        chains = chains.join(ahead, ["conv_id", "next"], "left").select(
            *KEY, F.coalesce("after", "next").alias("next"), (F.col("distance") + F.coalesce("more", F.lit(0))).alias("distance"),
            F.col("after").isNotNull().alias("endless"),
        ).checkpoint()
        going_on = chains.where("endless").count()
        # As long as a chain with an end goes on, every round finishes some of its calls.
        if going_on in (0, before):
            return chains
        before = going_on


def call_levels(uses: DataFrame) -> DataFrame:
    """Levels of calls that use others, from rows (conv_id, call_id, used): one more
    than the highest level used, where calls without a row have level 0. Calls on or
    behind a cycle get none. Chains of calls that use one other each are passed in a few
    rounds, however long; calls that use several take one round per level among them."""
    ensure_checkpoint_dir(uses.sparkSession)
    uses = uses.distinct().checkpoint()
    counts = uses.groupBy(*KEY).agg(F.min("used").alias("next"), F.count(F.lit(1)).alias("n")).checkpoint()
    chains = _chains(counts.where("n = 1"))
    forks = counts.where("n > 1").select("conv_id", F.col("call_id").alias("next"), F.lit(True).alias("fork"))
    down = chains.withColumnRenamed("call_id", "used")
    waiting = (
        uses.join(counts.where("n > 1").select(*KEY), KEY, "left_semi")
        .join(down, ["conv_id", "used"], "left")
        .select(*KEY, F.coalesce("next", "used").alias("next"), (1 + F.coalesce("distance", F.lit(0))).alias("level"), "endless")
        .join(forks, ["conv_id", "next"], "left")
        .select(*KEY, "next", "level", F.coalesce(F.col("endless") | F.col("fork"), "endless", "fork", F.lit(False)).alias("blocked"))
        .checkpoint()
    )
    levels = waiting.limit(0).select(*KEY, "level")
    while True:
        ready = waiting.groupBy(*KEY).agg(F.max("level").alias("level"), F.max("blocked").alias("blocked"))
        ready = ready.where("not blocked").select(*KEY, "level").checkpoint()
        if ready.isEmpty():
            break
        levels = levels.unionByName(ready)
        reached = ready.select("conv_id", F.col("call_id").alias("next"), F.col("level").alias("below"))
        waiting = waiting.join(ready, KEY, "left_anti").join(reached, ["conv_id", "next"], "left").select(
            *KEY, "next", (F.col("level") + F.coalesce("below", F.lit(0))).alias("level"), (F.col("blocked") & F.col("below").isNull()).alias("blocked")
        ).checkpoint()
    below = levels.select("conv_id", F.col("call_id").alias("next"), F.col("level").alias("below"))
    ended = chains.where("not endless").join(forks, ["conv_id", "next"], "left").join(below, ["conv_id", "next"], "left")
    ended = ended.where("fork is null or below is not null")
    levels = levels.unionByName(ended.select(*KEY, (F.col("distance") + F.coalesce("below", F.lit(0))).alias("level")))
    return levels.withColumn("level", F.col("level").cast("int"))


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call: conv_id, call_id, turn, result_turn, level, valid, problems, message.

    ``messages`` has conv_id, turn, role and text; ``tools`` has name and parameters,
    an array of (name, type, required). Sorting a conversation by level, then turn,
    puts every call after those it uses. ``problems`` lists what is wrong and ``valid``
    says that nothing is. Text that is not JSON of the shape above holds no calls.
    Null texts, roles and identifiers are passed over, as are results without a call.
    A repeated identifier stands for its earliest call, a repeated result for its
    earliest. Empty tables give an empty result; other columns are ignored.
    """
    calls = _calls(messages.select("conv_id", "turn", "role", "text"))
    references = F.regexp_extract_all(F.coalesce("arguments", F.lit("")), F.lit(r"\$\{([^}]+)\}"), 1)
    used = calls.select(*KEY, F.explode(F.array_distinct(references)).alias("used"))
    there = calls.select("conv_id", F.col("call_id").alias("used"), F.lit(True).alias("there"))
    used = used.join(there, ["conv_id", "used"], "left").select(*KEY, "used", "there")
    levels = call_levels(used.where("there").drop("there"))
    unknown = used.where("there is null").groupBy(*KEY).agg(F.sort_array(F.collect_set("used")).alias("unknown"))
    known = tools.select(F.col("name").alias("tool"), "parameters").dropDuplicates(["tool"])
    linked = (
        calls.join(_results(messages).hint("shuffle_hash"), KEY, "left")
        .join(levels, KEY, "left")
        .join(unknown, KEY, "left")
        .join(used.where("there").select(*KEY).distinct().withColumn("uses_others", F.lit(True)), KEY, "left")
        .join(known, F.col("name") == F.col("tool"), "left")
        .withColumn("parsed", F.try_parse_json("arguments"))
        .withColumn("given", F.expr("try_cast(parsed as map<string, variant>)"))
    )
    names = F.transform("parameters", lambda p: p["name"])
    missing = F.filter("parameters", lambda p: p["required"] & ~F.array_contains(F.map_keys("given"), p["name"]))
    mistyped = F.filter("parameters", lambda p: ~F.coalesce(_has_type(F.element_at("given", p["name"]), p["type"]), F.lit(True)))
    extra = F.filter(F.map_keys("given"), lambda key: ~F.array_contains(names, key))
    cyclic = F.col("uses_others") & F.col("level").isNull()

    def each(items: Column, label: str, name=lambda item: item["name"]) -> Column:
        return F.coalesce(F.transform(items, lambda item: F.concat(F.lit(label), name(item))), F.array().cast("array<string>"))

    def when(condition: Column, label: str) -> Column:
        return F.when(condition, F.array(F.lit(label))).otherwise(F.array().cast("array<string>"))

    problems = F.concat(
        when(F.col("uses") > 1, "repeated identifier"),
        when(F.col("result_turn").isNull(), "no result"),
        when(F.col("result_turn") <= F.col("turn"), "result before call"),
        when(F.col("tool").isNull(), "unknown tool"),
        when(F.col("given").isNull(), "arguments are no object"),
        when(cyclic, "cyclic reference"),
        each(F.col("unknown"), "unknown reference: ", lambda item: item),
        each(missing, "missing: "),
        each(mistyped, "wrong type: "),
        each(extra, "unexpected: ", lambda item: item),
    )
    # Fields in the order of their names, as canonical JSON has them.
    message = F.to_json(
        F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name", F.col("content").alias("result"))
    )
    level = F.when(~F.coalesce(cyclic, F.lit(False)), F.coalesce("level", F.lit(0)))
    return linked.select(*KEY, "turn", "result_turn", level.alias("level"), problems.alias("problems"), message.alias("message")).select(
        *KEY, "turn", "result_turn", "level", (F.size("problems") == 0).alias("valid"), "problems", "message"
    )
