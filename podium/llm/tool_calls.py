"""Links tool calls of chats with their results and writes them as canonical JSON.

Calls and results meet in a hash join on conversation and call id.  A call may
build on the result of an earlier one; its step is the length of that chain,
found by pointer doubling, so a conversation of any length is ordered without
gathering it in one task.  Arguments are parsed once and checked against the
declared parameters of the tool.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from podium.session import checkpoint_root

# Tool -> parameter -> (JSON type, whether it is required).
Schemas = dict[str, dict[str, tuple[str, bool]]]

# Patterns of the parsed value's type for each JSON type.
_TYPES = {"string": "^STRING$", "boolean": "^BOOLEAN$", "integer": r"^(BIGINT|DECIMAL\(\d+,0\))$",
          "number": "^(BIGINT|DECIMAL|DOUBLE|FLOAT)", "array": "^ARRAY", "object": "^OBJECT", "null": "^VOID$"}


def steps(calls: DataFrame) -> DataFrame:
    """Topological step of every call: 0, or one more than the call named in ``after``.

    ``calls`` has distinct (conv_id, call_id).  A call that follows an unknown one
    starts at 0; calls that wait for each other in a circle get a null step.
    """
    checkpoint_root(calls.sparkSession)
    known = calls.select("conv_id", F.col("call_id").alias("after")).withColumn("found", F.lit(True))
    state = calls.select("conv_id", "call_id", "after").join(known, ["conv_id", "after"], "left").select(
        "conv_id", "call_id", F.when(F.col("found"), F.col("after")).alias("up"),
        F.when(F.col("found"), 1).otherwise(0).cast("long").alias("step")).checkpoint()
    total, left = state.agg(F.count("*"), F.count("up")).first()
    for _ in range(total.bit_length() + 1):
        if not left:
            break
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("__up"),
                             F.col("step").alias("__step"))
        moved = state.where("up is not null").join(above, ["conv_id", "up"]).select(
            "conv_id", "call_id", F.col("__up").alias("up"), (F.col("step") + F.col("__step")).alias("step"))
        state = state.where("up is null").unionByName(moved).checkpoint()
        left = state.agg(F.count("up")).first()[0]
    return state.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("step")).alias("step"))


def _problems(name: Column, arguments: Column, schemas: Schemas) -> Column:
    """What is wrong with the parsed arguments of a call, as a sorted list of texts."""
    rows = [x for tool, params in schemas.items() for x in (F.lit(tool), F.array(
        *[F.struct(F.lit(p).alias("name"), F.lit(_TYPES[kind]).alias("type"), F.lit(kind).alias("kind"),
                   F.lit(must).alias("must")) for p, (kind, must) in params.items()]))]
    params = F.create_map(*rows)[name]
    given = F.try_variant_get(arguments, "$", "map<string,variant>")
    kinds = F.transform_values(given, lambda k, v: F.schema_of_variant(v))
    missing = F.transform(F.filter(params, lambda p: p["must"] & ~F.map_contains_key(given, p["name"])),
                          lambda p: F.concat(p["name"], F.lit(" is missing")))
    wrong = F.transform(F.filter(params, lambda p: ~F.coalesce(F.regexp_like(kinds[p["name"]], p["type"]), F.lit(True))),
                        lambda p: F.concat(p["name"], F.lit(" is not of type "), p["kind"]))
    unknown = F.transform(F.array_except(F.map_keys(given), F.transform(params, lambda p: p["name"])),
                          lambda k: F.concat(k, F.lit(" is not a parameter")))
    return (F.when(params.isNull(), F.array(F.lit("unknown tool")))
            .when(given.isNull(), F.array(F.lit("arguments are not a JSON object")))
            .otherwise(F.array_sort(F.concat(missing, wrong, unknown))))


def link(calls: DataFrame, results: DataFrame, schemas: Schemas) -> DataFrame:
    """One row per tool call, or result without a call, with its canonical JSON message.

    ``calls`` has conv_id, turn, call_id, name, arguments (JSON text) and after
    (call_id or null); ``results`` has conv_id, call_id and content.  Other columns
    are ignored.  Rows without a conversation or call id cannot be linked and are
    listed as they are.  Of repeated calls with one id the earliest counts, and of
    repeated results the alphabetically first.  Messages of a conversation are in
    order by (step, turn, call_id): a call never comes before the one it builds on.

    Returns conv_id, call_id, turn, step, answered, arguments (as given), problems
    and message.  The message has sorted keys at every level and no optional
    spaces; arguments that are not valid JSON are null in it.
    """
    usable = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    columns = ("turn", "name", "arguments", "after")
    first = calls.where(usable).groupBy("conv_id", "call_id").agg(F.min(F.struct(*columns)).alias("c"))
    first = first.select("conv_id", "call_id", "c.*")
    loose = calls.where(~usable).select("conv_id", "call_id", *columns).withColumn("step", F.lit(0).cast("long"))
    ordered = first.join(steps(first), ["conv_id", "call_id"]).unionByName(loose).withColumn("called", F.lit(True))
    answers = results.where(usable).groupBy("conv_id", "call_id").agg(F.min("content").alias("content"))
    answers = answers.unionByName(results.where(~usable).select("conv_id", "call_id", "content"))
    both = ordered.join(answers.withColumn("answered", F.lit(True)), ["conv_id", "call_id"], "full")
    parsed = both.withColumn("parsed", F.try_parse_json("arguments"))
    problems = F.when(F.col("called"), _problems(F.col("name"), F.col("parsed"), schemas)).otherwise(
        F.array(F.lit("result without a call")))
    rows = parsed.withColumn("problems", problems).withColumn("answered", F.coalesce("answered", F.lit(False)))
    message = F.to_json(F.struct(F.col("parsed").alias("arguments"), "call_id", "name", "problems",
                                 F.col("content").alias("result"), "step"), {"ignoreNullFields": "false"})
    return rows.select("conv_id", "call_id", "turn", "step", "answered", "arguments", "problems",
                       message.alias("message"))
