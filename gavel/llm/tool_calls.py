"""Links the tool calls of chats to their results, orders and checks them, and writes canonical JSON.

A chat is a table of events, one row per message, call or result, so that a chat of any length is
spread over many tasks. Results meet their calls in a hash join on chat and call id. A result comes
after its call, and a call after the results that its arguments quote as "$<call id>"; the order is
found by peeling off calls whose needs are met, round by round.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.sources.tables import new_output_path, write_table

KEY = ["conv_id", "call_id"]
_TYPES = {
    "object": dict, "array": list, "string": str, "boolean": bool, "null": type(None), "integer": int, "number": (int, float),
}


def schema_error(value, schema: dict, calls: frozenset | set = frozenset(), at: str = "arguments") -> str | None:
    """First way in which a value breaks a JSON schema (type, enum, minimum, maximum, properties,
    required, additionalProperties, items), or None. The quoted result of one of ``calls`` ("$<call id>")
    fits any type."""
    if isinstance(value, str) and value[:1] == "$" and value[1:] in calls:
        return None
    kinds = schema.get("type") or []
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, _TYPES[k]) and not (isinstance(value, bool) and k in ("integer", "number")) for k in kinds):
        return f"{at} is not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at} is not a permitted value"
    if isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{at} is out of range"
    if isinstance(value, list):
        return next(filter(None, (schema_error(x, schema.get("items", {}), calls, f"{at}[{i}]") for i, x in enumerate(value))), None)
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name} is missing"
        for name in sorted(value):
            if name not in known and schema.get("additionalProperties") is False:
                return f"{at}.{name} is unknown"
            if error := schema_error(value[name], known.get(name, {}), calls, f"{at}.{name}"):
                return error
    return None


def parse_json(text: str):
    """The value of a JSON text. Raises ValueError for texts that are none or can't be written again: not finite
    numbers, lone surrogates, or nesting too deep to follow."""
    def no_number(name):
        raise ValueError(f"{name} is no JSON number")
    try:
        value = json.loads(text, parse_constant=no_number)
        canonical_json(value).encode()
    except (RecursionError, OverflowError) as error:
        raise ValueError(str(error)) from error
    return value


def canonical_json(value) -> str:
    """One text per value: sorted names, no spaces, characters unescaped, whole floats as integers."""
    def plain(x):
        if isinstance(x, dict):
            return {k: plain(v) for k, v in x.items()}
        if isinstance(x, list):
            return [plain(v) for v in x]
        return int(x) if isinstance(x, float) and x.is_integer() else x
    return json.dumps(plain(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def _order_calls(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """calls (conv_id, call_id, turn, text) -> conv_id, call_id, at, step; calls in a cycle are left out. Also
    returns conv_id, call_id, quoted: the calls whose results a call quotes.

    ``at`` is the latest turn among a call and what it needs, ``step`` its place within that turn.
    """
    spark = calls.sparkSession
    needs = calls.select(*KEY, "turn", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(r'"\$([^"]+)"')))).alias("need"))
    known = calls.select("conv_id", F.col("call_id").alias("need"))
    waiting = write_table(needs.join(known, ["conv_id", "need"], "left_semi"), new_output_path(spark, "call_needs"))
    quoted = waiting.groupBy(*KEY).agg(F.collect_set("need").alias("quoted"))
    done = calls.join(waiting, KEY, "left_anti").select(*KEY, F.col("turn").alias("at"), F.lit(0).alias("step"))
    done = write_table(done, new_output_path(spark, "ordered_calls"))
    while not waiting.isEmpty():
        met = waiting.join(done.withColumnRenamed("call_id", "need"), ["conv_id", "need"], "left")
        last = F.max(F.struct("at", "step"))
        ready = met.groupBy(*KEY, "turn").agg(F.count("*").alias("n"), F.count("at").alias("m"), last.alias("last")).where("n = m")
        ready = write_table(ready.select(
            *KEY, F.greatest("turn", "last.at").alias("at"),
            F.when(F.col("last.at") >= F.col("turn"), F.col("last.step") + 2).otherwise(0).alias("step"),
        ), new_output_path(spark, "ordered_calls"))
        if ready.isEmpty():
            break
        done = done.unionByName(ready)
        waiting = write_table(waiting.join(ready, KEY, "left_anti"), new_output_path(spark, "call_needs"))
    return done, quoted


def link_tool_calls(events: DataFrame, tools: DataFrame) -> DataFrame:
    """events (conv_id, turn, role, text, call_id, name), tools (name, schema) -> one row per
    distinct event: conv_id, at, step, turn, role, call_id, status, json.

    A row of role ``call`` has the tool's name and its arguments as JSON text, one of role ``result`` what
    the tool returned; other roles are messages. Sorting a chat by at, step, turn and call_id puts
    results after their calls and calls after what they need. ``status`` is ok, or says what is wrong:

    - call: no id or chat, repeated id (only the first by turn counts), cycle, unknown tool, invalid JSON, a breach of the schema,
      or no result
    - result: no call

    ``json`` is the event in canonical JSON. Null turns count as -1, null texts as empty; fully repeated rows
    count once. Tool names must be distinct. Other columns are ignored.
    """
    events = events.select(
        "conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"), "role", F.coalesce("text", F.lit("")).alias("text"),
        "call_id", "name",
    ).distinct()
    calls, results = events.where("role = 'call'"), events.where("role = 'result'")
    first = calls.where("call_id is not null").groupBy(*KEY).agg(F.min(F.struct("turn", "name", "text")).alias("first"))
    order, quoted = _order_calls(first.select(*KEY, "first.turn", "first.text"))
    answered = results.select(*KEY).distinct().withColumn("answered", F.lit(True))
    linked = first.join(order, KEY, "left").join(answered, KEY, "left").join(quoted, KEY, "left")
    own = F.struct("turn", "name", "text")
    later = F.col("at") >= F.col("turn")
    # The whole key joins, so a long chat is spread by its calls; messages need no join.
    joined = events.where("role in ('call', 'result')").join(linked, KEY, "left").join(
        tools.select("name", F.col("schema").alias("schema")), "name", "left"
    ).select(
        "conv_id", F.greatest("turn", "at").alias("at"),
        F.when(F.col("role") == "call", F.coalesce("step", F.lit(0))).when(later, F.col("step") + 1).otherwise(0).alias("step"),
        "turn", "role", "call_id", "name", "text", "schema", "quoted",
        F.when(F.col("role") == "result", F.when(F.col("first").isNull(), "no call"))
        .when(F.col("call_id").isNull(), "no id").when(F.col("conv_id").isNull(), "no chat").when(~own.eqNullSafe(F.col("first")), "repeated id").when(F.col("at").isNull(), "cycle")
        .when(F.col("schema").isNull(), "unknown tool").when(F.col("answered").isNull(), "no result").alias("status"),
    )
    plain = events.where("role is null or role not in ('call', 'result')").select(
        "conv_id", F.col("turn").alias("at"), F.lit(0).alias("step"), "turn", "role", "call_id", "name", "text",
        F.lit(None).cast("string").alias("schema"), F.lit(None).cast("array<string>").alias("quoted"), F.lit(None).cast("string").alias("status"),
    )

    def write(batches):
        for batch in batches:
            status, texts = [], []
            for row in batch.select(["role", "call_id", "name", "text", "schema", "quoted", "status"]).to_pylist():
                wrong, event = row["status"], {"role": row["role"], "content": row["text"]}
                if row["role"] == "call":
                    try:
                        value = parse_json(row["text"])
                    except ValueError:
                        value, wrong = row["text"], wrong if wrong not in (None, "no result") else "invalid JSON"
                    else:
                        if wrong in (None, "no result"):
                            wrong = schema_error(value, json.loads(row["schema"]), set(row["quoted"] or ())) or wrong
                    event = {"role": "call", "id": row["call_id"], "name": row["name"], "arguments": value}
                elif row["role"] == "result":
                    event["id"] = row["call_id"]
                status.append(wrong or "ok")
                texts.append(canonical_json(event))
            kept = [batch.column(c) for c in ("conv_id", "at", "step", "turn", "role", "call_id")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(status, pa.string()), pa.array(texts, pa.string())],
                ["conv_id", "at", "step", "turn", "role", "call_id", "status", "json"],
            )

    return joined.unionByName(plain).mapInArrow(
        write, "conv_id long, at long, step int, turn long, role string, call_id string, status string, json string"
    )
