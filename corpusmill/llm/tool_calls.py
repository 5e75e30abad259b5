"""Formatting chats that use tools as canonical JSON records, with built-in functions only.

An assistant turn may hold any number of calls, and a turn with the role ``tool`` any number of
results::

    <tool_call>{"id": "b", "name": "f", "arguments": {...}, "depends_on": ["a"]}</tool_call>
    <tool_result>{"id": "b", "content": ...}</tool_result>

Ids count within a conversation. A call can wait only for calls of its own or an earlier turn. The
turns are thus in topological order already, and what is left is to sort the calls inside each
turn, which happens inside the row. No conversation is ever gathered in one place, and neither are
the calls that reuse one id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.functions.columns import once
from corpusmill.llm.documents import text_or_empty
from corpusmill.llm.json_schema import (
    canonical_json,
    get_json_field,
    json_type,
    violations,
)
from corpusmill.workspace import materialize

# A block that is never closed runs to the end of its turn.
_TOOL_CALL_PATTERN = r"(?s)<tool_call>(.*?)(?:</tool_call>|\z)"
_TOOL_RESULT_PATTERN = r"(?s)<tool_result>(.*?)(?:</tool_result>|\z)"
_UNREACHABLE_LEVEL = 2**31 - 1


def format_chats(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for each message, each call with its result, and each result that fits no call.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    ``tools`` holds ``name`` and ``parameters``, a JSON Schema; of several, the greatest counts.

    Returns ``conv_id``, ``turn``, ``step``, ``kind``, ``call_id``, ``problems`` and ``record``.
    In the order of ``turn`` and ``step``, every call without problems follows those it waits for.
    Step 0 is the turn's own text, which is left out where the turn holds only blocks. ``record``
    is JSON with sorted keys and no spare white space or zeros. ``problems`` may name:

    - ``malformed``: the block is not a JSON object with an id, and for a call a name;
    - ``unknown_tool``, or whatever ``violations`` finds in the arguments;
    - ``cycle``: the call waits, directly or not, for calls of its turn that wait for each other;
    - ``unmet_dependency``: it waits for an id that no call has by then;
    - ``duplicate_id``: several calls have the id, so none of them gets a result;
    - ``missing_result``, ``early_result`` (not in a later turn), ``several_results`` (the first
      is taken), or for a result ``no_call``.

    Null is a value like any other in ``conv_id`` and ``role``, a null turn is neither before nor
    after any other, and a null text is empty. A repeated row gives its records again, but is not a
    second call or result. Rows that tie on ``turn`` each number their own steps.
    """
    turns = turns.select("conv_id", "turn", "role", text_or_empty())
    calls = materialize(_validate_calls(_extract_calls(turns), tools), "calls")
    results = _extract_results(turns)
    issued = materialize(_deduplicate_by_id(calls, "call"), "call-ids")
    sole = issued.filter("NOT many_calls").selectExpr(
        "link", "first_call.origin", "true AS sole"
    )
    answered = _deduplicate_by_id(results, "result", "content").hint("shuffle_hash")
    checked = calls.join(
        _find_unmet_dependencies(calls, issued), ["link", "origin"], "left"
    )
    linked = checked.join(
        sole.join(answered, "link", "left"), ["link", "origin"], "left"
    )
    strays = results.join(sole, "link", "left_anti")
    return (
        _build_message_records(turns)
        .unionByName(_build_call_records(linked))
        .unionByName(_build_unmatched_result_records(strays))
    )


def _extract_blocks(pattern: str) -> Column:
    return F.regexp_extract_all("text", F.lit(pattern), 1)


def _block_key_columns(call_id: Column, place: str) -> list[Column]:
    """``link`` pairs calls with results, and ``origin`` tells blocks apart but not their copies."""
    origin = F.struct(
        "turn", F.col(place).alias("place"), F.xxhash64("text").alias("text_hash")
    )
    return [
        F.struct("conv_id", call_id.alias("call_id")).alias("link"),
        origin.alias("origin"),
    ]


def _extract_calls(turns: DataFrame) -> DataFrame:
    def parse(block: Column) -> Column:
        return once(F.try_parse_json(block), lambda call: _parse_call(call, block))

    in_order = once(
        F.transform(_extract_blocks(_TOOL_CALL_PATTERN), parse), _sort_topologically
    )
    return (
        turns.filter(
            (F.col("role") == "assistant") & F.col("text").contains("<tool_call>")
        )
        .select("*", F.posexplode(in_order).alias("place", "sorted"))
        .select(
            *_block_key_columns(F.col("sorted.call.id"), "place"),
            *(
                f"sorted.call.{name}"
                for name in ("name", "arguments", "depends_on", "raw")
            ),
            "sorted.outside",
            (F.col("sorted.level") == _UNREACHABLE_LEVEL).alias("in_cycle"),
        )
    )


def _parse_call(call: Column, block: Column) -> Column:
    call_id = get_json_field(call, "id", "string")
    name = get_json_field(call, "name", "string")
    given = get_json_field(call, "arguments")
    # Many chat services send the arguments as JSON inside a string.
    unwrapped = F.when(
        json_type(given) == "string", F.try_parse_json(given.cast("string"))
    )
    lone_id = F.array(get_json_field(call, "depends_on", "string"))
    awaited = F.array_compact(
        F.coalesce(get_json_field(call, "depends_on", "array<string>"), lone_id)
    )
    return F.struct(
        call_id.alias("id"),
        name.alias("name"),
        F.coalesce(unwrapped, given, F.parse_json(F.lit("{}"))).alias("arguments"),
        F.sort_array(F.array_distinct(awaited)).alias("depends_on"),
        F.when(call_id.isNull() | name.isNull(), block).alias("raw"),
    )


def _sort_topologically(calls: Column) -> Column:
    """One turn's calls by ``level`` and then as written, each with the ids it needs ``outside``."""
    ids = calls["id"]

    def places_awaited(call: Column) -> Column:
        inside = F.array_intersect(call["depends_on"], ids)
        return F.transform(
            inside, lambda one: F.array_position(ids, one).cast("int") - 1
        )

    def rank(level: Column, place: Column) -> Column:
        return F.struct(
            F.coalesce(level, F.lit(_UNREACHABLE_LEVEL)).alias("level"),
            place.alias("place"),
        )

    def entry(ranked: Column) -> Column:
        call = calls[ranked["place"]]
        outside = F.array_except(call["depends_on"], ids).alias("outside")
        return F.struct(ranked["level"].alias("level"), call.alias("call"), outside)

    levels = once(F.transform(calls, places_awaited), _compute_dependency_levels)
    return F.transform(F.sort_array(F.transform(levels, rank)), entry)


def _compute_dependency_levels(awaited: Column) -> Column:
    """Kahn's algorithm in waves: a call's level is the wave in which all it awaits has one."""

    def wave(levels: Column, number: Column) -> Column:
        def placed(own: Column, places: Column) -> Column:
            is_ready = F.forall(places, lambda place: levels[place].isNotNull())
            return F.coalesce(own, F.when(is_ready, number))

        is_moving = (number == 0) | F.array_contains(levels, number - 1)
        return F.when(is_moving, F.zip_with(levels, awaited, placed)).otherwise(levels)

    unplaced = F.array_repeat(F.lit(None).cast("int"), F.size(awaited))
    return F.aggregate(F.sequence(F.lit(0), F.size(awaited) - 1), unplaced, wave)


def _extract_results(turns: DataFrame) -> DataFrame:
    call_id = get_json_field(F.col("result"), "id", "string")
    return (
        turns.filter(F.col("role") == "tool")
        .select(
            "*",
            F.posexplode(_extract_blocks(_TOOL_RESULT_PATTERN)).alias("place", "block"),
        )
        .withColumn("result", F.try_parse_json("block"))
        .select(
            *_block_key_columns(call_id, "place"),
            "block",
            canonical_json(get_json_field(F.col("result"), "content")).alias("content"),
            F.when(call_id.isNull(), F.col("block")).alias("raw"),
        )
    )


def _deduplicate_by_id(blocks: DataFrame, kind: str, *details: str) -> DataFrame:
    """One row for each id, so that a join gives no more rows however often an id is reused."""
    return (
        blocks.filter(F.col("link.call_id").isNotNull())
        .groupBy("link")
        .agg(
            F.min(F.struct("origin", *details)).alias(f"first_{kind}"),
            (F.min("origin") != F.max("origin")).alias(f"many_{kind}s"),
        )
    )


def _find_unmet_dependencies(calls: DataFrame, issued: DataFrame) -> DataFrame:
    awaited = calls.select("link", "origin", F.explode("outside").alias("call_id"))
    is_met = (F.struct("link.conv_id", "call_id") == F.col("issued_link")) & (
        F.col("first_call.origin.turn") < F.col("origin.turn")
    )
    unmet = awaited.join(
        issued.withColumnRenamed("link", "issued_link"), is_met, "left_anti"
    )
    return unmet.select("link", "origin", F.lit(True).alias("is_unmet")).distinct()


def _validate_calls(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Each call with its ``violations``, and its arguments as text. Schemas are parsed once."""
    schemas = materialize(
        tools.groupBy("name").agg(F.max("parameters").alias("rules")), "tools"
    )
    schemas = schemas.withColumns(
        {"rules": F.try_parse_json("rules"), "is_known": F.lit(True)}
    )
    found = violations(F.col("arguments"), F.col("rules"))
    found = F.when(F.col("is_known"), found).otherwise(F.lit(["unknown_tool"]))
    return (
        calls.join(schemas, "name", "left")
        .withColumns(
            {"violations": found, "arguments": canonical_json(F.col("arguments"))}
        )
        .drop("rules", "is_known")
    )


def _build_message_records(turns: DataFrame) -> DataFrame:
    prose = (
        F.when(
            F.col("role") == "assistant",
            F.regexp_replace("text", _TOOL_CALL_PATTERN, ""),
        )
        .when(
            F.col("role") == "tool", F.regexp_replace("text", _TOOL_RESULT_PATTERN, "")
        )
        .otherwise(F.col("text"))
    )
    trimmed = F.nullif(F.btrim("prose", F.lit(" \t\r\n")), F.lit(""))
    content = F.when(F.col("prose") == F.col("text"), F.col("text")).otherwise(trimmed)
    return (
        turns.withColumn("prose", prose)
        .withColumn("content", F.explode(F.array_compact(F.array(content))))
        .select(
            *("conv_id", "turn"),
            F.lit(0).alias("step"),
            F.lit("message").alias("kind"),
            F.lit(None).cast("string").alias("call_id"),
            F.array().cast("array<string>").alias("problems"),
            _record(content=F.col("content"), role=F.col("role")),
        )
    )


def _build_call_records(linked: DataFrame) -> DataFrame:
    result = F.col("first_result")
    is_sole = F.col("sole").isNotNull()
    faults = {
        "cycle": F.col("in_cycle"),
        "unmet_dependency": F.col("is_unmet"),
        "duplicate_id": ~is_sole,
        "missing_result": is_sole & result.isNull(),
        "early_result": result["origin"]["turn"] <= F.col("origin.turn"),
        "several_results": F.col("many_results"),
    }
    named = F.array_compact(
        F.array(*(F.when(holds, name) for name, holds in faults.items()))
    )
    # Arguments and result are canonical already, and sort before and after the other members.
    middle = _record(
        depends_on=F.col("depends_on"), id=F.col("link.call_id"), name=F.col("name")
    )
    record = F.concat(
        *(
            F.lit('{"arguments":'),
            "arguments",
            F.lit(","),
            F.btrim(middle, F.lit("{}")),
        ),
        *(F.lit(',"result":'), F.coalesce(result["content"], F.lit("null"))),
        F.lit(',"role":"assistant"}'),
    )
    return _build_block_rows(linked, "call", F.concat("violations", named), record)


def _build_unmatched_result_records(strays: DataFrame) -> DataFrame:
    content = get_json_field(F.try_parse_json("block"), "content")
    others = F.col("link.call_id").alias("id"), F.lit("tool").alias("role")
    record = canonical_json(F.struct(content.alias("content"), *others))
    return _build_block_rows(strays, "result", F.lit(["no_call"]), record)


def _build_block_rows(
    blocks: DataFrame, kind: str, problems: Column, record: Column
) -> DataFrame:
    is_malformed = F.col("raw").isNotNull()
    return blocks.select(
        *("link.conv_id", "origin.turn"),
        (F.col("origin.place") + 1).alias("step"),
        F.lit(kind).alias("kind"),
        "link.call_id",
        F.when(is_malformed, F.lit(["malformed"]))
        .otherwise(problems)
        .alias("problems"),
        F.when(is_malformed, _record(raw=F.col("raw")))
        .otherwise(record)
        .alias("record"),
    )


def _record(**members: Column) -> Column:
    """A JSON object with sorted keys. Variants keep theirs sorted at every depth."""
    fields = (value.alias(name) for name, value in sorted(members.items()))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("record")
