"""Payload validation: the ordered spot-quote and price-history rules.

Validators are column expressions, so judging a payload costs no shuffle and
no Python.  Each returns a struct ``(error_code, error_field, error_index)``
whose fields are null for a valid payload.

Spot-quote rules, first failure wins (``usd`` is fully checked before ``brl``):
malformed_json, not_object, missing_asset, asset_not_object, then per currency
missing_currency, null_price, non_numeric, non_positive, out_of_range.

History rules, per series (``usd_prices`` fully before ``brl_prices``):
missing_series, series_not_array, empty_series, then item by item bad_pair,
non_numeric, non_positive, out_of_range; the lowest failing index wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteforge.functions import json as J
from quoteforge.functions.columns import settle
from quoteforge.functions.time import MAX_EPOCH_MS, MIN_EPOCH_MS
from quoteforge.schemas import HISTORY_ENDPOINT, PRICE

# Error codes, in rule order.
SPOT_RULES = (
    "malformed_json",
    "not_object",
    "missing_asset",
    "asset_not_object",
    "missing_currency",
    "null_price",
    "non_numeric",
    "non_positive",
    "out_of_range",
)
HISTORY_RULES = (
    "malformed_json",
    "not_object",
    "missing_series",
    "series_not_array",
    "empty_series",
    "bad_pair",
    "non_numeric",
    "non_positive",
    "out_of_range",
)

# Human-readable text stored with quarantined payloads.
ERROR_TEXT = {
    "malformed_json": "payload is not valid JSON",
    "not_object": "payload root is not an object",
    "missing_asset": "asset key absent",
    "asset_not_object": "asset value is not an object",
    "missing_currency": "currency key absent",
    "null_price": "price is null",
    "non_numeric": "price is not a number",
    "non_positive": "price must be > 0",
    "out_of_range": "value out of range",
    "missing_series": "price series absent",
    "series_not_array": "price series is not an array",
    "empty_series": "price series is empty",
    "bad_pair": "item is not a [timestamp, price] pair",
}

_ERROR = "struct<error_code:string,error_field:string,error_index:int>"


def _error(code: Column | str, field: Column | str | None = None, index: Column | None = None) -> Column:
    c = F.lit(code) if isinstance(code, str) else code
    f = F.lit(field) if isinstance(field, str) or field is None else field
    i = index if index is not None else F.lit(None)
    return F.struct(
        c.cast("string").alias("error_code"),
        f.cast("string").alias("error_field"),
        i.cast("int").alias("error_index"),
    )


def _no_error() -> Column:
    return F.lit(None).cast(_ERROR)


def _is_number_type(t: Column) -> Column:
    """True for the ``schema_of_variant`` type names of JSON numbers."""
    return F.coalesce(t.isin(*J.NUMBER_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def _currency_error(x: str, t: str, as_double: str, as_price: str, currency: str) -> Column:
    """First failing rule for one currency, from its staged value, type and casts."""
    return (
        F.when(F.col(x).isNull(), _error("missing_currency", currency))
        .when(F.col(t) == "VOID", _error("null_price", currency))
        .when(~_is_number_type(F.col(t)), _error("non_numeric", currency))
        .when(F.col(as_double) <= 0, _error("non_positive", currency))
        .when(F.col(as_price).isNull(), _error("out_of_range", currency))
        .otherwise(_no_error())
    )


def with_spot_error(
    df: DataFrame, payload: str = "payload", asset: str = "asset", out: str = "_e", currencies: tuple[str, str] = ("usd", "brl")
) -> DataFrame:
    """Add ``out``: the first failing spot-quote rule for ``payload`` keyed by ``asset`` (exact case).

    Staged projections: the payload is parsed once, each lookup and cast is
    its own column, and the rules read plain columns, so no JSON work repeats.
    """
    p = "_spot_"
    d = df.withColumn(p + "v", J.parse(payload))
    d = d.withColumn(p + "root", J.as_object(F.col(p + "v")))
    d = d.withColumn(p + "val", J.member(F.col(p + "root"), F.col(asset)))
    d = d.withColumn(p + "quote", J.as_object(F.col(p + "val")))
    staged = []
    for k, cur in enumerate(currencies):
        x, t, dbl, dec = (f"{p}{k}_{n}" for n in ("x", "t", "d", "p"))
        d = d.withColumn(x, J.member(F.col(p + "quote"), cur))
        d = d.withColumn(t, F.schema_of_variant(F.col(x)))
        d = d.withColumn(dbl, F.try_variant_get(F.col(x), "$", "double"))
        d = d.withColumn(dec, F.try_variant_get(F.col(x), "$", PRICE.simpleString()))
        staged.append((x, t, dbl, dec, cur))
    d = d.withColumn(p + "e0", _currency_error(*staged[0]))
    d = d.withColumn(p + "e1", _currency_error(*staged[1]))
    a = F.col(asset)
    err = (
        F.when(F.col(p + "v").isNull(), _error("malformed_json"))
        .when(F.col(p + "root").isNull(), _error("not_object"))
        .when(F.col(p + "val").isNull(), _error("missing_asset", a))
        .when(F.col(p + "quote").isNull(), _error("asset_not_object", a))
        .when(F.col(p + "e0").isNotNull(), F.col(p + "e0"))
        .otherwise(F.col(p + "e1"))
    )
    d = d.withColumn(out, err)
    return settle(d.drop(*[c for c in d.columns if c.startswith(p)]), [out])


def validate_realtime(spot: DataFrame, id_col: str = "request_id") -> DataFrame:
    """Judge each spot response: ``id, asset, is_valid, error_code, error_field``."""
    judged = with_spot_error(spot.select(id_col, "asset", "payload"))
    return judged.select(
        id_col,
        "asset",
        F.col("_e").isNull().alias("is_valid"),
        F.col("_e.error_code").alias("error_code"),
        F.col("_e.error_field").alias("error_field"),
    )


def _typed_items(pairs: Column) -> Column:
    """Per item of ``array<array<variant>>``: shape, element types and casts."""

    def one(pair: Column) -> Column:
        ts = F.get(pair, F.lit(0))
        price = F.get(pair, F.lit(1))
        return F.struct(
            (pair.isNull() | (F.size(pair) != 2)).alias("bad"),
            F.schema_of_variant(ts).alias("t0"),
            F.schema_of_variant(price).alias("t1"),
            F.try_variant_get(ts, "$", "decimal(38,6)").alias("ms"),
            F.try_variant_get(price, "$", "double").alias("d1"),
            F.try_variant_get(price, "$", PRICE.simpleString()).alias("p1"),
        )

    return F.transform(pairs, one)


def _item_codes(typed: Column) -> Column:
    def one(s: Column, i: Column) -> Column:
        ts_ok = F.coalesce(s["ms"].between(F.lit(MIN_EPOCH_MS), F.lit(MAX_EPOCH_MS)), F.lit(False))
        code = (
            F.when(s["bad"], F.lit("bad_pair"))
            .when(~_is_number_type(s["t0"]) | ~_is_number_type(s["t1"]), F.lit("non_numeric"))
            .when(s["d1"] <= 0, F.lit("non_positive"))
            .when(s["p1"].isNull() | ~ts_ok, F.lit("out_of_range"))
        )
        return F.struct(code.alias("code"), i.alias("idx"))

    return F.transform(typed, one)


def with_series_error(df: DataFrame, series: str, name: str, out: str) -> DataFrame:
    """Add ``out``: the first failing rule of the series in variant column ``series``
    (SQL null when absent).  Staged like ``with_spot_error``."""
    p = f"_ser_{out}_"
    d = df.withColumn(p + "arr", J.as_array(F.col(series)))
    d = d.withColumn(p + "pairs", F.transform(F.col(p + "arr"), J.as_array))
    d = d.withColumn(p + "typed", _typed_items(F.col(p + "pairs")))
    d = d.withColumn(p + "codes", _item_codes(F.col(p + "typed")))
    d = d.withColumn(p + "first", F.get(F.filter(F.col(p + "codes"), lambda e: e["code"].isNotNull()), F.lit(0)))
    first = F.col(p + "first")
    err = (
        F.when(F.col(series).isNull(), _error("missing_series", name))
        .when(F.col(p + "arr").isNull(), _error("series_not_array", name))
        .when(F.size(F.col(p + "arr")) == 0, _error("empty_series", name))
        .when(first.isNotNull(), _error(first["code"], name, first["idx"]))
        .otherwise(_no_error())
    )
    d = d.withColumn(out, err)
    return d.drop(*[c for c in d.columns if c.startswith(p)])


def with_history_payload_error(df: DataFrame, payload: str = "payload", out: str = "_e") -> DataFrame:
    """Add ``out``: the first failing rule for a stored history payload
    ``{usd_prices, brl_prices, days}``."""
    p = "_hist_"
    d = df.withColumn(p + "v", J.parse(payload))
    d = d.withColumn(p + "root", J.as_object(F.col(p + "v")))
    d = d.withColumn(p + "usd", J.member(F.col(p + "root"), "usd_prices"))
    d = d.withColumn(p + "brl", J.member(F.col(p + "root"), "brl_prices"))
    d = with_series_error(d, p + "usd", "usd_prices", p + "ue")
    d = with_series_error(d, p + "brl", "brl_prices", p + "be")
    err = (
        F.when(F.col(p + "v").isNull(), _error("malformed_json"))
        .when(F.col(p + "root").isNull(), _error("not_object"))
        .when(F.col(p + "ue").isNotNull(), F.col(p + "ue"))
        .otherwise(F.col(p + "be"))
    )
    d = d.withColumn(out, err)
    return settle(d.drop(*[c for c in d.columns if c.startswith(p)]), [out])


# --- pairing the two currency responses of a history request ---------------------------------


def pair_currency_responses(history: DataFrame) -> DataFrame:
    """One row per history request: its USD and BRL responses side by side.

    Identical repeated responses count once.  Should a request carry two
    different responses for one currency, the latest collected (then the
    greatest text) is kept so the result stays deterministic.
    Output: ``request_id, asset, days, usd_collected_at, brl_collected_at,
    usd_response, brl_response, has_usd, has_brl``.

    One aggregate keyed by ``request_id`` keeps the latest USD and the latest
    BRL response side by side; partial aggregation collapses repeated
    deliveries before the shuffle.
    """
    h = history.filter(F.col("endpoint") == HISTORY_ENDPOINT)
    response = F.struct("collected_at", "payload", "asset", "days")
    best = h.groupBy("request_id").agg(
        F.max(F.when(F.col("vs_currency") == "usd", response)).alias("u"),
        F.max(F.when(F.col("vs_currency") == "brl", response)).alias("b"),
    )
    return best.select(
        "request_id",
        F.coalesce(F.col("u.asset"), F.col("b.asset")).alias("asset"),
        F.coalesce(F.col("u.days"), F.col("b.days")).alias("days"),
        F.col("u.collected_at").alias("usd_collected_at"),
        F.col("b.collected_at").alias("brl_collected_at"),
        F.col("u.payload").alias("usd_response"),
        F.col("b.payload").alias("brl_response"),
        F.col("u").isNotNull().alias("has_usd"),
        F.col("b").isNotNull().alias("has_brl"),
    )


def judge_history_requests(paired: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Validate paired history requests and build the payload bronze stores.

    Adds ``usd_prices``/``brl_prices`` (JSON text of each series; ``[]`` when
    the response is missing or has no ``prices``; null when it is null or
    unparseable), ``payload`` (the combined ``{usd_prices, brl_prices, days}``
    text), ``usd_points``, ``is_complete`` (both responses are there) and the error fields.
    Columns of ``paired`` named in ``also`` are kept.
    """
    # Each response is parsed once.  A missing response, a non-object response
    # or an object without ``prices`` gives an empty series; a null or
    # unparseable response makes the request malformed.
    empty = F.parse_json(F.lit("[]"))
    df = paired.withColumn("_uv", J.parse("usd_response")).withColumn("_bv", J.parse("brl_response"))
    df = df.withColumn("_up", J.member(J.as_object(F.col("_uv")), "prices"))
    df = df.withColumn("_bp", J.member(J.as_object(F.col("_bv")), "prices"))

    def series(has: str, v: str, prices: str) -> Column:
        return (
            F.when(~F.col(has), empty)
            .when(F.col(v).isNull(), F.lit(None).cast("variant"))
            .when(F.col(prices).isNull(), empty)
            .otherwise(F.col(prices))
        )

    df = df.select(
        "*",
        series("has_usd", "_uv", "_up").alias("_usd"),
        series("has_brl", "_bv", "_bp").alias("_brl"),
        (F.col("has_usd") & F.col("_uv").isNull()).alias("_usd_bad"),
        (F.col("has_brl") & F.col("_bv").isNull()).alias("_brl_bad"),
    ).drop("_uv", "_bv", "_up", "_bp")
    df = with_series_error(df, "_usd", "usd_prices", "_usd_err")
    df = with_series_error(df, "_brl", "brl_prices", "_brl_err")
    # An unreadable response spoils the whole request before any series rule.
    err = (
        F.when(F.col("_usd_bad"), _error("malformed_json", "usd_prices"))
        .when(F.col("_brl_bad"), _error("malformed_json", "brl_prices"))
        .when(F.col("_usd_err").isNotNull(), F.col("_usd_err"))
        .otherwise(F.col("_brl_err"))
    )
    usd_text = J.to_text(F.col("_usd"))
    brl_text = J.to_text(F.col("_brl"))
    payload = F.concat(
        F.lit('{"usd_prices":'),
        F.coalesce(usd_text, F.lit("null")),
        F.lit(',"brl_prices":'),
        F.coalesce(brl_text, F.lit("null")),
        F.lit(',"days":'),
        F.coalesce(F.col("days").cast("string"), F.lit("null")),
        F.lit("}"),
    )
    judged = df.select(
        "request_id",
        "asset",
        "days",
        F.coalesce("usd_collected_at", "brl_collected_at").alias("collected_at"),
        usd_text.alias("usd_prices"),
        brl_text.alias("brl_prices"),
        payload.alias("payload"),
        err.alias("_e"),
        F.coalesce(F.size(J.as_array(F.col("_usd"))), F.lit(0)).alias("_n_usd"),
        (F.col("has_usd") & F.col("has_brl")).alias("is_complete"),
        *also,
    )
    judged = settle(judged, ["usd_prices", "brl_prices", "payload", "_e", "_n_usd"])
    return judged.select(
        "request_id",
        "asset",
        "days",
        "collected_at",
        "usd_prices",
        "brl_prices",
        "payload",
        F.col("_e").isNull().alias("is_valid"),
        F.col("_e.error_code").alias("error_code"),
        F.col("_e.error_field").alias("error_field"),
        F.col("_e.error_index").alias("error_index"),
        F.when(F.col("_e").isNull(), F.col("_n_usd")).otherwise(F.lit(0)).cast("int").alias("usd_points"),
        "is_complete",
        *also,
    )


def validate_historical(history: DataFrame) -> DataFrame:
    """Judge each distinct history request: ``request_id, asset, is_valid, error_code,
    error_field, error_index``."""
    judged = judge_history_requests(pair_currency_responses(history))
    return judged.select("request_id", "asset", "is_valid", "error_code", "error_field", "error_index")


def error_message(code: Column | str, field: Column | str, index: Column | str | None = None) -> Column:
    """``code: text`` message stored with a quarantined payload."""
    c = J.col_of(code)
    texts = F.create_map(*[x for k, v in ERROR_TEXT.items() for x in (F.lit(k), F.lit(v))])
    where = F.when(J.col_of(field).isNotNull(), F.concat(F.lit(" ("), J.col_of(field), F.lit(")")))
    if index is not None:
        where = F.when(
            J.col_of(index).isNotNull(),
            F.concat(F.lit(" ("), J.col_of(field), F.lit(" item "), J.col_of(index).cast("string"), F.lit(")")),
        ).otherwise(where)
    return F.concat(c, F.lit(": "), F.coalesce(F.element_at(texts, c), F.lit("rejected")), F.coalesce(where, F.lit("")))
