"""Link tool calls in chats to their results, and check and order them.

A chat trained on tool use needs each call beside its result, calls that use
other results after those, and arguments that fit the tool. Calls and results
meet in a hash join on the chat and the call's identifier. Order comes from
repeated rounds: a call is placed once all calls it needs are placed, and only
needs still open go on to the next round. Arguments
are parsed as JSON, held against the tool's parameters, and written in one
canonical form: keys sorted, no white space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandicast.llm.storage import saved

CALL = ["conv_id", "call_id"]

# How a parsed value's type is written, for each type name of JSON Schema.
TYPE_PATTERNS = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*",
    "boolean": "BOOLEAN",
    "array": "ARRAY.*",
    "object": "OBJECT.*",
    "null": "VOID",
}

# What stands one step below each of some values, as a fold over a path's steps.
BELOW = """
flatten(transform(values, v -> coalesce(
  CASE WHEN step = '*' THEN try_cast(v AS array<variant>)
       ELSE map_values(map_filter(try_cast(v AS map<string, variant>), (k, x) -> k = step)) END,
  CAST(array() AS array<variant>))))
"""

# Each parameter with the values given for it and whether one is missing.
FOUND = f"""
transform(transform(params, p -> named_struct(
    'param', p, 'last', element_at(split(p.name, '/'), -1),
    'parents', aggregate(slice(split(p.name, '/'), 1, size(split(p.name, '/')) - 1), array(parsed),
                         (values, step) -> {BELOW}))),
  f -> named_struct(
    'name', f.param.name, 'type', f.param.type, 'allowed', f.param.allowed,
    'missing', f.param.required AND exists(f.parents, o ->
                 startswith(schema_of_variant(o), IF(f.last = '*', 'ARRAY', 'OBJECT'))
                 AND size(aggregate(array(f.last), array(o), (values, step) -> {BELOW})) = 0),
    'given', aggregate(array(f.last), f.parents, (values, step) -> {BELOW})))
"""

# Objects whose keys the tool lists, the arguments themselves first.
OBJECTS = """
concat(array(named_struct('path', '', 'given', array(parsed))),
       transform(filter(found, f -> f.type = 'object' AND exists(found, g -> startswith(g.name, concat(f.name, '/')))),
                 f -> named_struct('path', concat(f.name, '/'), 'given', f.given)))
"""

PROBLEMS = """
CASE
  WHEN params IS NULL THEN array('unknown tool')
  WHEN parsed IS NULL OR schema_of_variant(parsed) NOT LIKE 'OBJECT%' THEN array('arguments are not a JSON object')
  ELSE concat(
    transform(filter(found, f -> f.missing), f -> concat('missing ', f.name)),
    transform(filter(found, f -> types[f.type] IS NULL), f -> concat('unknown type for ', f.name)),
    transform(filter(found, f -> exists(f.given, v ->
                NOT schema_of_variant(v) RLIKE concat('^(', types[f.type], ')$')
                AND NOT (f.type = 'integer' AND schema_of_variant(v) RLIKE '^(DOUBLE|FLOAT|DECIMAL.*)$'
                         AND coalesce(try_cast(v AS DOUBLE) % 1 = 0, false)))),
              f -> concat('wrong type of ', f.name)),
    transform(filter(found, f -> exists(f.given, v ->
                NOT coalesce(array_contains(f.allowed, try_cast(v AS STRING)), f.allowed IS NULL))),
              f -> concat('value not allowed for ', f.name)),
    flatten(transform(objects, o -> transform(
      array_sort(array_except(
        array_distinct(flatten(transform(o.given, v -> coalesce(map_keys(try_cast(v AS map<string, variant>)),
                                                                CAST(array() AS array<string>))))),
        transform(filter(found, f -> startswith(f.name, o.path)),
                  f -> split(substring(f.name, length(o.path) + 1), '/')[0]))),
      k -> concat('unexpected ', o.path, k)))))
END
"""


def steps(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, step)``: 0 for calls that need none, else one more
    than the latest call needed. Calls in a circle, and those after it, are
    left out. Needs that name no call of the chat are ignored here.
    """
    known = calls.select(*CALL).distinct()
    needs = calls.select(*CALL, F.explode("needs").alias("need")).distinct()
    needs = saved(needs.join(known.withColumnRenamed("call_id", "need"), ["conv_id", "need"], "left_semi"), "needs")
    newest = placed = saved(known.join(needs, CALL, "left_anti").withColumn("step", F.lit(0)), "placed-calls")
    step = 0
    while not newest.isEmpty():
        step += 1
        here = newest.select("conv_id", F.col("call_id").alias("need"))
        met = needs.join(here, ["conv_id", "need"], "left_semi").select(*CALL).distinct()
        needs = saved(needs.join(here, ["conv_id", "need"], "left_anti"), "needs")
        newest = saved(met.join(needs, CALL, "left_anti").withColumn("step", F.lit(step)), "placed-calls")
        placed = placed.union(newest)
    return placed


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per row of ``calls``: its step, its problems and its canonical JSON.

    ``calls(conv_id, call_id, name, arguments, needs)`` holds JSON text in
    ``arguments`` and identifiers of other calls of the chat in ``needs``;
    ``results(conv_id, call_id, content)`` may come in any order;
    ``tools(name, params)`` lists ``(name, type, required)`` for each parameter,
    with JSON Schema's type names. ``place/city`` names a property of the object
    ``place``, ``days/*`` the items of the array ``days``; required items mean an
    array that isn't empty. An object without listed properties may hold anything.
    A fourth field, ``allowed``, may list the values that a parameter takes, as
    text. A number without a fraction is an integer, also when written as 1.0.

    ``problems`` is empty for a sound call. Types that JSON Schema does not have, arguments that are no JSON object,
    tools not listed, results that are missing or differ, and needs that are
    unknown or go in a circle (``step`` is then null) are named there. Repeated
    calls are each reported. Calls without an identifier have no result and no
    step. If a tool is listed twice, the first listing by value counts.
    """
    answers = results.filter("call_id is not null").groupBy(*CALL).agg(
        F.min("content").alias("result"), F.count("*").alias("_answers"), F.max("content").alias("_last")
    )
    if "allowed" not in tools.schema["params"].dataType.elementType.names:
        anything = F.lit(None).cast("array<string>")
        tools = tools.withColumn("params", F.transform("params", lambda p: p.withField("allowed", anything)))
    tools = tools.groupBy("name").agg(F.min("params").alias("params"))
    needs = F.coalesce("needs", F.array().cast("array<string>"))
    calls = calls.select(*CALL, "name", "arguments", needs.alias("needs"))
    known = calls.select("conv_id", F.col("call_id").alias("need")).distinct()
    lost = calls.select(*CALL, F.explode("needs").alias("need")).join(known, ["conv_id", "need"], "left_anti")
    lost = lost.select(*CALL).distinct().withColumn("_lost", F.lit(True))

    linked = calls.join(answers, CALL, "left").join(tools, "name", "left")
    linked = linked.join(steps(calls.filter("call_id is not null")), CALL, "left").join(lost, CALL, "left")
    types = F.create_map(*[F.lit(x) for pair in TYPE_PATTERNS.items() for x in pair])
    parsed = linked.withColumns({"parsed": F.expr("try_parse_json(arguments)"), "types": types})
    parsed = parsed.withColumn("found", F.expr(FOUND)).withColumn("objects", F.expr(OBJECTS))
    others = F.array_compact(
        F.array(
            F.when(F.col("_answers").isNull(), "no result"),
            F.when(F.col("result") != F.col("_last"), "results differ"),
            F.when(F.col("_lost"), "needs an unknown call"),
            F.when(F.col("step").isNull(), "cannot be ordered"),
        )
    )
    record = F.to_json(
        F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name", "result"),
        {"ignoreNullFields": "false"},
    )
    return parsed.select(*CALL, "step", F.concat(F.expr(PROBLEMS), others).alias("problems"), record.alias("record"))
