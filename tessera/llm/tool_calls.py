"""Tool calls of chat conversations, linked to their results and written as canonical JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import store

# JSON schema types by the first word of the SQL type that a parsed value has.
JSON_TYPES = {
    "BIGINT": "integer", "DECIMAL": "number", "DOUBLE": "number", "FLOAT": "number", "STRING": "string",
    "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}

_TYPE_OF = ("element_at(map(" + ", ".join(f"'{sql}', '{name}'" for sql, name in JSON_TYPES.items())
            + "), regexp_extract(schema_of_variant({value}), '^[A-Z]+', 0))")


def call_levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level): how many calls come before each one along its ``after`` links.

    Links are followed in doubling steps, so a chain of n calls takes about
    log2(n) rounds.  A link to an unknown call counts as none.  Calls on a
    cycle, or after one, have a null level.
    """
    known = calls.select("conv_id", F.col("call_id").alias("after"))
    steps = store(calls.select("conv_id", "call_id", "after").join(
        known.withColumn("known", F.lit(True)), ["conv_id", "after"], "left")
        .select("conv_id", "call_id", F.when(F.col("known"), F.col("after")).alias("next"))
        .withColumn("level", F.when(F.col("next").isNull(), 0).otherwise(1)))
    unfinished = steps.where("next IS NOT NULL").count()
    while unfinished:
        further = steps.select("conv_id", F.col("call_id").alias("next"), F.col("next").alias("then"),
                               F.col("level").alias("more"))
        steps = store(steps.join(further, ["conv_id", "next"], "left").select(
            "conv_id", "call_id", F.col("then").alias("next"),
            (F.col("level") + F.coalesce("more", F.lit(0))).alias("level")))
        before, unfinished = unfinished, steps.where("next IS NOT NULL").count()
        if before == unfinished:
            break
    return steps.select("conv_id", "call_id", F.when(F.col("next").isNull(), F.col("level")).alias("level"))


def tool_schemas(fields: DataFrame) -> DataFrame:
    """One row per tool from its argument fields (name, field, type, required)."""
    return fields.groupBy("name").agg(
        F.map_from_entries(F.collect_set(F.struct("field", "type"))).alias("types"),
        F.collect_set(F.when(F.col("required"), F.col("field"))).alias("needed"))


def _resolved(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, after) by unique ids: the latest earlier call that ``after`` names, or else its first."""
    named = calls.where("call_id IS NOT NULL").selectExpr("conv_id", "call_id", "turn", "_id AS target", "null AS ref")
    links = calls.where("after IS NOT NULL").selectExpr("conv_id", "after", "turn", "null", "_id").union(named) \
        .toDF("conv_id", "call_id", "turn", "target", "ref").selectExpr("ref AS _id", """coalesce(
            last(target, true) OVER (PARTITION BY conv_id, call_id ORDER BY turn, ref IS NULL),
            min(if(target IS NULL, null, struct(turn, target))) OVER (PARTITION BY conv_id, call_id).target) AS link""") \
        .where("_id IS NOT NULL")
    return calls.join(links, "_id", "left").selectExpr("conv_id", "_id AS call_id", "link AS after")


def _answered(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Calls with their results, and results without a call, whose ``_id`` is null.

    Calls open and results close, like brackets; the two of a pair follow each
    other among those of equal depth.
    """
    events = calls.selectExpr("*", "1 AS step", "CAST(null AS STRING) AS text").unionByName(
        results.selectExpr("conv_id", "turn", "call_id", "text", "-1 AS step"), allowMissingColumns=True)
    order = "ORDER BY turn, step DESC, name DESC, arguments DESC, _id DESC, text"
    known = "conv_id IS NOT NULL AND call_id IS NOT NULL"
    pairs = events.where(known).selectExpr("*", f"""sum(step) OVER (PARTITION BY conv_id, call_id {order}
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) + if(step < 0, 1, 0) AS depth""") \
        .selectExpr("*", *[f"{value} OVER (PARTITION BY conv_id, call_id, depth {order}) AS {name}" for name, value in {
            "before": "lag(step)", "next": "lead(struct(step, turn, text))"}.items()]) \
        .where("step > 0 OR before IS NULL OR before < 0") \
        .withColumn("r", F.expr("if(step < 0, struct(step, turn, text), if(next.step < 0, next, null))"))
    others = events.where(f"NOT ({known})").withColumn("r", F.expr("if(step < 0, struct(step, turn, text), null)"))
    columns = ["_id", "conv_id", "if(step > 0, turn, null) AS turn", "call_id", "name", "arguments",
               "r IS NOT NULL AS answered", "r.turn AS result_turn", "r.text AS result"]
    return pairs.selectExpr(*columns).unionAll(others.selectExpr(*columns))


def link_tool_calls(calls: DataFrame, results: DataFrame, fields: DataFrame) -> DataFrame:
    """Each call with its result, order and faults, and the pair of chat messages as canonical JSON.

    ``calls`` (conv_id, turn, call_id, name, arguments, after) hold JSON text in
    ``arguments`` and in ``after`` the call whose result they build on.
    ``results`` (conv_id, turn, call_id, text) link by conv_id and call_id, and
    ``fields`` (name, field, type, required) describe each tool's arguments.

    Sorting by conv_id, level, turn and call_id puts every call after those it
    builds on.  JSON keys are sorted and white space
    is dropped; arguments that are no JSON object are a fault and stay text.
    """
    calls = store(calls.select("conv_id", "turn", "call_id", "name", "arguments", "after")
                  .withColumn("_id", F.monotonically_increasing_id()))
    levels = call_levels(_resolved(calls)).select(F.col("call_id").alias("_id"), "level")
    object_type = "CAST(parsed AS MAP<STRING, VARIANT>)"
    wrong = _TYPE_OF.format(value="given[k]")
    return _answered(calls, results).join(levels, "_id", "left") \
        .join(tool_schemas(fields), "name", "left") \
        .withColumn("parsed", F.expr("try_parse_json(arguments)")) \
        .withColumn("given", F.expr(f"if(schema_of_variant(parsed) LIKE 'OBJECT%', {object_type}, null)")) \
        .withColumn("faults", F.expr(f"""
            CASE WHEN _id IS NULL THEN array('no call')
                 WHEN conv_id IS NULL OR call_id IS NULL THEN array('no identifier')
                 WHEN types IS NULL THEN array('unknown tool')
                 WHEN given IS NULL THEN array('arguments are not an object')
                 ELSE sort_array(concat(
                   transform(filter(needed, k -> NOT map_contains_key(given, k)), k -> 'missing ' || k),
                   transform(filter(map_keys(given), k -> NOT map_contains_key(types, k)), k -> 'unexpected ' || k),
                   transform(filter(map_keys(given), k -> map_contains_key(types, k) AND types[k] <> {wrong}
                       AND NOT (types[k] = 'number' AND {wrong} = 'integer')), k -> 'wrong type of ' || k))) END""")) \
        .selectExpr(
            "conv_id", "level", "turn", "call_id", "name", "result_turn", "size(faults) = 0 AS valid", "faults",
            """if(_id IS NULL, null, to_json(named_struct(
                 'arguments', coalesce(if(given IS NULL, null, parsed), CAST(arguments AS VARIANT)),
                 'id', call_id, 'name', name, 'role', 'assistant'))) AS call_message""",
            """if(NOT answered, null, to_json(named_struct(
                 'content', coalesce(result, ''), 'id', call_id, 'role', 'tool'))) AS result_message""")
