"""Tool calls of chats, linked to their results and written as canonical JSON."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.session import materialize, ship_package

_TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None)}


def _is(value, kind: str) -> bool:
    if kind in ("integer", "number"):
        whole = isinstance(value, int) or (isinstance(value, float) and value.is_integer())
        return not isinstance(value, bool) and (whole if kind == "integer"
                                                else isinstance(value, (int, float)))
    return isinstance(value, _TYPES[kind])


def problems(value, schema: dict, at: str = "$") -> list[str]:
    """Where a JSON value departs from a schema, of which these words are read: type, enum,
    minimum, maximum, required, properties, additionalProperties and items."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is(value, k) for k in kinds):
        return [f"{at}: not of type {' or '.join(kinds)}"]
    found = []
    if "enum" in schema and not any(value == x and type(value) is type(x)
                                    for x in schema["enum"]):
        found.append(f"{at}: not an allowed value")
    if _is(value, "number"):
        if value < schema.get("minimum", value):
            found.append(f"{at}: below the minimum")
        if value > schema.get("maximum", value):
            found.append(f"{at}: above the maximum")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for k in sorted(value):
            if k in known:
                found += problems(value[k], known[k], f"{at}.{k}")
            elif schema.get("additionalProperties") is False:
                found.append(f"{at}.{k}: unknown")
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            found += problems(item, schema["items"], f"{at}[{i}]")
    return found


def canonical(value) -> str:
    """JSON with sorted keys and without white space; equal values give equal texts."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _refuse(constant: str):
    raise ValueError(f"{constant} is no JSON value")


def _written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        errors, texts = [], []
        for r in batch.to_pylist():
            arguments, own = None, []
            try:
                arguments = json.loads(r["arguments"] or "", parse_constant=_refuse)
                own = ["unknown tool"] if r["schema"] is None else problems(
                    arguments, json.loads(r["schema"]))
            except (ValueError, RecursionError):
                own = ["arguments are no JSON"]
            errors.append(own)
            texts.append(canonical({"id": r["call_id"], "name": r["name"], "arguments": arguments,
                                    "result": r["result"]}))
        yield batch.select(["conv_id", "place", "turn", "call_id", "name", "answered"]) \
            .append_column("errors", pa.array(errors, pa.list_(pa.string()))) \
            .append_column("json", pa.array(texts, pa.string()))


def _places(calls: DataFrame) -> DataFrame:
    """Place of each call: its turn, or later if a call whose result it needs comes later.

    Only calls that stand before one that they need move, so each round is a join over those.
    A call that would move further than its chat has calls is in a circle and gets no place.
    """
    key = ["conv_id", "call_id"]
    many = calls.groupBy("conv_id").agg(F.count("call_id").alias("calls"), F.max("turn").alias("end"))
    places = materialize(calls.join(many, "conv_id").select(
        *key, F.col("turn").alias("place"), (F.col("end") + F.col("calls")).alias("last")))
    needs = materialize(calls.select(*key, F.explode(F.array_distinct("needs")).alias("need"))
                        .filter("need is not null"))
    while True:
        before = places.select("conv_id", F.col("call_id").alias("need"),
                               F.col("place").alias("earlier"))
        late = materialize(needs.join(before, ["conv_id", "need"]).groupBy(*key)
                           .agg(F.max("earlier").alias("earlier"))
                           .join(places, key).filter("earlier >= place and place <= last")
                           .select(*key, (F.col("earlier") + 1).alias("moved")))
        if late.isEmpty():
            return places.select(*key, F.when(F.col("place") <= F.col("last"), F.col("place"))
                                 .alias("place"))
        places = materialize(places.join(late, key, "left").select(
            *key, F.coalesce("moved", "place").alias("place"), "last"))


def plain_messages(messages: DataFrame) -> DataFrame:
    """Turns that neither call a tool nor answer a call, as rows beside those of the calls.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Returns the columns of
    ``link_tool_calls`` with a row per message: its turn is its ``place``, ``json`` holds its role
    and content, and what only calls have is null.
    """
    ship_package(messages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [canonical({"role": r["role"], "content": r["text"]})
                     for r in batch.to_pylist()]
            yield batch.select(["conv_id", "turn"]).append_column(
                "json", pa.array(texts, pa.string()))

    turn = F.col("turn").cast("long").alias("turn")
    written = messages.select(F.col("conv_id").cast("long").alias("conv_id"), turn, "role", "text") \
        .mapInArrow(run, "conv_id long, turn long, json string")
    missing = {"call_id": "string", "name": "string", "answered": "boolean",
               "errors": "array<string>"}
    return written.select("conv_id", F.col("turn").alias("place"), "turn",
                          *(F.lit(None).cast(t).alias(c) for c, t in missing.items()), "json")


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Join calls with their results, order them, check their arguments and write them as JSON.

    - ``calls``: ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` (JSON text) and
      ``needs`` (ids of the calls whose results it uses).
    - ``results``: ``conv_id``, ``turn``, ``call_id`` and ``text``.
    - ``tools``: ``name`` and ``schema`` (JSON Schema of the arguments).

    Returns a row per call: ``conv_id``, ``place`` (sorting a chat by place and turn puts each call
    after those that it needs; null in a circle), ``turn``, ``call_id``, ``name``, ``answered``,
    ``errors`` (empty if the arguments are valid) and ``json``.  Of calls or results that repeat an
    id within a chat, the one of the earliest turn counts.  Calls without an id or chat and results
    without a call are left out.  Needs of unknown calls are ignored.  Columns beyond these are
    ignored, and empty tables return none.
    """
    ship_package(calls.sparkSession)
    key = ["conv_id", "call_id"]
    named = "conv_id is not null and call_id is not null"
    first = F.min(F.struct(F.coalesce("turn", F.lit(0)).cast("long").alias("turn"), "name",
                           "arguments", "needs")).alias("c")
    calls = calls.filter(named).groupBy(*key).agg(first).select(*key, "c.*")
    answers = results.filter(named).groupBy(*key).agg(
        F.min(F.struct("turn", "text")).alias("answer"))
    schemas = tools.filter("name is not null").groupBy("name").agg(F.min("schema").alias("schema"))
    linked = calls.join(answers, key, "left").join(_places(calls), key).join(
        schemas, "name", "left").select(
            F.col("conv_id").cast("long").alias("conv_id"), F.col("place").cast("long").alias("place"),
            "turn", "call_id", "name", F.col("answer").isNotNull().alias("answered"), "arguments",
            "schema", F.col("answer.text").alias("result"))
    return linked.mapInArrow(_written, "conv_id long, place long, turn long, call_id string, "
                             "name string, answered boolean, errors array<string>, json string")
