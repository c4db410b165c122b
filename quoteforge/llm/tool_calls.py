"""Chat formatting: link tool calls with their results and write them as canonical JSON.

Calls and results come as separate tables, in any order.  They are joined by identifier,
put into an order in which every call follows the one it builds on, checked against the
schemas of the tools, and written as JSON with sorted keys and no needless space.

Everything is a DataFrame operation.  The depth of a call in its chain is found by
doubling: each pass looks twice as far up, so a chain of a thousand calls needs ten passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteforge.llm.tables import stored

KEY = ["conv_id", "call_id"]
# Names that schemas use for JSON types, and the variant types they allow.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DECIMAL.*|DOUBLE|FLOAT", "boolean": "BOOLEAN", "array": "ARRAY<.*", "object": "OBJECT<.*", "null": "VOID"}


def depths(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``depth``: how many calls stand above a call in its chain.

    The depth is null for calls in a circle and for those that build on one.
    ``calls`` has one row for each call; an unknown ``parent_id`` counts as none.
    """
    known = calls.select("conv_id", F.col("call_id").alias("parent_id"), F.lit(True).alias("known"))
    frame = calls.join(known, ["conv_id", "parent_id"], "left").select(*KEY, F.when(F.col("known"), F.col("parent_id")).alias("up"), F.when(F.col("known"), 1).otherwise(0).alias("depth"))
    waiting = None
    while True:
        frame = stored(frame)
        left = frame.filter("up is not null").count()
        if left in (0, waiting):
            return frame.select(*KEY, F.when(F.col("up").isNull(), F.col("depth")).alias("depth"))
        waiting = left
        above = frame.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("further"), F.col("depth").alias("more"))
        frame = frame.join(above, ["conv_id", "up"], "left").select(*KEY, F.col("further").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))


def link_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row for each tool call, in order within its conversation, with its result and canonical JSON.

    * ``calls``: ``conv_id``, ``call_id``, ``parent_id`` (the call it builds on, or null), ``name``,
      ``arguments`` (JSON text).
    * ``results``: ``conv_id``, ``call_id``, ``content``.
    * ``schemas``: ``name`` and ``parameters``, an array of structs with ``name``, ``type`` (a JSON
      type) and ``required``; one row for each tool.

    Returns ``conv_id``, ``depth``, ``call_id``, ``status`` and ``json``.  Sorting a conversation by
    ``depth`` and ``call_id`` puts every call after the one it builds on.  ``status`` is the
    first that holds: ``no call`` (a result whose call is missing), ``circular``, ``unknown
    tool``, ``bad json``, ``bad arguments`` (one is missing, unknown or of a wrong type), ``no
    result``, or ``ok``.

    Rows without a key are left out.  Of calls or results with the same key, the
    smallest by content counts.
    """
    keyed = "conv_id is not null and call_id is not null"
    one_call = calls.filter(keyed).groupBy(*KEY).agg(F.min(F.struct("name", "arguments", "parent_id")).alias("call")).select(*KEY, "call.*")
    one_result = results.filter(keyed).groupBy(*KEY).agg(F.min("content").alias("content"), F.lit(True).alias("answered"))
    one_call = stored(one_call)
    linked = one_call.withColumn("called", F.lit(True)).join(depths(one_call), KEY).join(one_result, KEY, "full")
    tools = schemas.filter("name is not null").groupBy("name").agg(F.min("parameters").alias("parameters"))
    parsed = linked.join(tools, "name", "left").withColumn("given", F.try_parse_json("arguments"))
    kinds = F.expr("transform_values(cast(if(schema_of_variant(given) like 'OBJECT<%', given, null) as map<string, variant>), (k, v) -> schema_of_variant(v))")
    typed = parsed.withColumn("kinds", kinds)

    def fits(parameter: Column) -> Column:
        kind = F.element_at("kinds", parameter["name"])
        right = F.lit(False)
        for name, pattern in TYPES.items():
            right = right | ((parameter["type"] == name) & kind.rlike(f"^({pattern})$"))
        return F.when(kind.isNull(), ~F.coalesce(parameter["required"], F.lit(False))).otherwise(right)

    names = F.transform("parameters", lambda p: p["name"])
    valid = F.forall("parameters", fits) & (F.size(F.array_except(F.map_keys("kinds"), names)) == 0)
    status = (
        F.when(F.col("called").isNull(), "no call")
        .when(F.col("depth").isNull(), "circular")
        .when(F.col("parameters").isNull(), "unknown tool")
        .when(F.col("given").isNull(), "bad json")
        .when(~F.coalesce(valid, F.lit(False)), "bad arguments")
        .when(F.col("answered").isNull(), "no result")
        .otherwise("ok")
    )
    def text(column: str) -> Column:
        """A JSON string, or null: what ``to_json`` writes for the column between ``{"v":`` and ``}``."""
        written = F.to_json(F.struct(F.col(column).cast("string").alias("v")))
        return F.when(F.col(column).isNull(), "null").otherwise(F.substr(written, F.lit(6), F.length(written) - 6))

    # A variant keeps the keys of every object in order, at all levels.
    parts = {"arguments": F.coalesce(F.to_json("given"), text("arguments")), "id": text("call_id"), "name": text("name"), "result": text("content")}
    json = F.concat(F.lit("{"), F.concat_ws(",", *[F.concat(F.lit(f'"{key}":'), value) for key, value in parts.items()]), F.lit("}"))
    return typed.select("conv_id", "depth", "call_id", status.alias("status"), json.alias("json"))
