"""Tool calls of conversations: linked, ordered, checked and serialised.

Runs as DataFrame expressions only.  JSON is held as variants, whose objects
keep their keys sorted, so equal values serialise to equal text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalframe.llm.common import stored

KEY = ["conversation", "call_id"]
#: Types a tool can declare, with the variant types that satisfy them.
TYPES = {
    "string": "^STRING", "boolean": "^BOOLEAN", "integer": "^BIGINT", "number": "^(BIGINT|DECIMAL|DOUBLE|FLOAT)",
    "array": "^ARRAY", "object": "^OBJECT", "null": "^VOID",
}


def steps(calls: DataFrame) -> DataFrame:
    """``(conversation, call_id, step)``: 0 for calls that wait for none, else one more
    than the latest call they wait for.  Calls in or behind a circle have no row.

    ``calls`` has ``after``, an array of call ids.  Ids that no call of the
    conversation has are ignored.

    Every call keeps its longest known paths back.  In each round a path that ends
    at a call with only one path of its own goes on along that one, so path lengths
    double and a chain takes as many rounds as the logarithm of its length.  Paths
    that meet count as one, the longest; null is the start, where all paths end.
    """
    known = stored(calls.select(*KEY).distinct(), "calls")
    most = known.count()
    waits = (calls.select(*KEY, F.explode("after").alias("needs")).distinct()
             .join(known.select("conversation", F.col("call_id").alias("needs")), ["conversation", "needs"]))
    paths = known.join(waits, KEY, "left").select(*KEY, "needs", F.lit(1).cast("long").alias("length"))
    own = Window.partitionBy(*KEY)
    open_length = F.max(F.when(F.col("needs").isNotNull(), F.col("length"))).over(own)
    before = None
    while True:
        paths = stored(paths, "paths")
        # Paths never grow in number, and each one that goes on grows in length.
        now = paths.agg(F.count("*"), F.sum("length"), F.count("needs")).first()
        if now == before or not now[2]:
            break
        before = now
        onward = (paths.groupBy("conversation", F.col("call_id").alias("needs"))
                  .agg(F.count("*").alias("ways"), F.max("needs").alias("further"), F.max("length").alias("more"))
                  .where("ways = 1"))
        grown = paths.join(onward, ["conversation", "needs"], "left").select(
            *KEY, F.when(F.col("ways").isNull(), F.col("needs")).otherwise(F.col("further")).alias("needs"),
            (F.col("length") + F.coalesce("more", F.lit(0))).alias("length"))
        # A path longer than there are calls runs in a circle.  One that has reached the
        # start is of no use beside an open one that is sure to become as long.
        paths = (grown.repartition(*KEY).groupBy(*KEY, "needs").agg(F.max("length").alias("length"))
                 .select("*", F.max("length").over(own).alias("_longest"), open_length.alias("_open"))
                 .where((F.col("_longest") <= most)
                        & (F.col("needs").isNotNull() | F.col("_open").isNull() | (F.col("length") > F.col("_open") + 1)))
                 .drop("_longest", "_open"))
    return (paths.groupBy(*KEY).agg(F.count("needs").alias("open"), (F.max("length") - 1).cast("int").alias("step"))
            .where("open = 0").drop("open"))


def _faults(arguments: Column, parameters: Column) -> Column:
    """What is wrong with the arguments (variant) by the tool's declared parameters."""
    given = F.try_variant_get(arguments, "$", "map<string,variant>")
    missing = F.transform(F.filter(parameters, lambda p: p["required"] & ~F.map_contains_key(given, p["name"])),
                          lambda p: F.concat(F.lit("missing "), p["name"]))

    def wrong(p: Column) -> Column:
        kind = F.schema_of_variant(given[p["name"]])
        matches = F.lit(False)
        for name, pattern in TYPES.items():
            matches = matches | ((p["type"] == name) & kind.rlike(pattern))
        return F.map_contains_key(given, p["name"]) & ~matches

    mistyped = F.transform(F.filter(parameters, wrong), lambda p: F.concat(F.lit("not "), p["type"], F.lit(" "), p["name"]))
    unknown = F.transform(F.array_except(F.map_keys(given), F.transform(parameters, lambda p: p["name"])),
                          lambda name: F.concat(F.lit("unknown "), name))
    return (F.when(parameters.isNull(), F.array(F.lit("unknown tool")))
            .when(given.isNull(), F.array(F.lit("arguments are no JSON object")))
            .otherwise(F.array_sort(F.concat(missing, mistyped, unknown))))


def link_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call, with its result, its step, its faults and its canonical JSON.

    * ``calls``: ``conversation``, ``call_id``, ``tool``, ``arguments`` (JSON text),
      ``after`` (ids of calls whose results it needs)
    * ``results``: ``conversation``, ``call_id``, ``content``
    * ``tools``: ``tool``, ``parameters`` (array of name, type, required), one row per tool

    Returns ``conversation, call_id, tool, step, answered, faults, json``.  Within a
    conversation, ascending ``step`` is an order in which every call follows those it
    needs; it is null for calls in or behind a circle.  Calls that share conversation
    and id count once, by the smallest tool and arguments; of several results the
    smallest content is taken.  Calls without conversation or id are left out, as
    are results without a call.
    """
    named = F.col("conversation").isNotNull() & F.col("call_id").isNotNull()
    calls = (calls.where(named).groupBy(*KEY)
             .agg(F.min(F.struct("tool", "arguments", F.coalesce("after", F.array().cast("array<string>")).alias("after")))
                  .alias("call")).select(*KEY, "call.*"))
    calls = stored(calls, "tool-calls")
    answers = (results.where(named).groupBy(*KEY)
               .agg(F.min(F.struct(F.coalesce("content", F.lit("")).alias("content"))).alias("answer")))
    linked = (calls.drop("after").join(answers, KEY, "left").join(steps(calls), KEY, "left")
              .join(tools.select("tool", "parameters"), "tool", "left")
              .withColumn("arguments", F.try_parse_json("arguments")))
    record = F.struct("arguments", "call_id", F.col("answer.content").alias("result"), "step", "tool")
    return linked.select(*KEY, "tool", "step", F.col("answer").isNotNull().alias("answered"),
                         _faults(F.col("arguments"), F.col("parameters")).alias("faults"), F.to_json(record).alias("json"))
