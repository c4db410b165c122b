"""Audits of landed responses, bronze rows and history payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteforge.functions import json as J
from quoteforge.functions.columns import settle
from quoteforge.functions.time import epoch_ms_to_timestamp, micros, seconds_between, utc_day
from quoteforge.operators.silver import explode_history, extract_realtime
from quoteforge.operators.validation import with_spot_error
from quoteforge.schemas import LANDED_COLUMNS, SPOT_ENDPOINT

SLOT_SECONDS = 300
SLOTS_PER_DAY = 288
DIVERGENCE_WINDOW_SECONDS = 600


def landing_duplicates(landed: DataFrame) -> DataFrame:
    """Groups of landed rows equal in all eight columns (nulls equal), with their copies."""
    return (
        landed.groupBy(*LANDED_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("request_id", "endpoint", "vs_currency", "collected_at", "copies")
    )


def redelivered_requests(landed: DataFrame, raw_realtime: DataFrame) -> DataFrame:
    """Distinct landed spot rows whose request id is already a bronze id, and what changed."""
    spot = landed.filter(F.col("endpoint") == SPOT_ENDPOINT).select(*LANDED_COLUMNS).dropDuplicates()
    stored = raw_realtime.select(
        F.col("id").alias("request_id"), F.col("payload").alias("_sp"), F.col("collected_at").alias("_sc")
    )
    j = spot.join(stored, "request_id", "inner")
    return j.select(
        "request_id",
        "collected_at",
        F.coalesce(F.col("payload") == F.col("_sp"), F.lit(False)).alias("same_payload"),
        F.coalesce(F.col("collected_at") == F.col("_sc"), F.lit(False)).alias("same_collected_at"),
    )


def bronze_payload_audit(raw_realtime: DataFrame) -> DataFrame:
    """Stored spot rows whose payload the quote rules would reject."""
    judged = with_spot_error(raw_realtime.select("id", "asset", "collected_at", "payload"))
    return judged.filter(F.col("_e").isNotNull()).select(
        "id", "asset", "collected_at", F.col("_e.error_code").alias("error_code"), F.col("_e.error_field").alias("error_field")
    )


def event_times(items: Column) -> Column:
    """Timestamps of the readable items of a series (``array<variant>``), nulls dropped."""
    pairs = F.transform(items, J.as_array)
    firsts = F.transform(pairs, lambda p: J.element(p, 0))
    ms = F.transform(
        firsts,
        lambda t: F.when(
            F.coalesce(F.schema_of_variant(t).isin(*J.NUMBER_TYPES) | F.schema_of_variant(t).startswith("DECIMAL"), F.lit(False)),
            F.try_variant_get(t, "$", "decimal(38,6)"),
        ),
    )
    return F.filter(F.transform(ms, epoch_ms_to_timestamp), lambda t: t.isNotNull())


def _with_points(rows: DataFrame) -> DataFrame:
    """History rows plus the first and last event time of their points and the points of each currency.

    Computed per row with array functions: no explode, no shuffle.
    """
    own = rows.columns
    d = rows.select("*", J.as_object(J.parse("payload")).alias("_root"))
    for side in ("usd", "brl"):
        d = d.withColumn(f"_{side}_items", J.as_array(J.member(F.col("_root"), f"{side}_prices")))
    d = settle(d.select(*own, event_times(F.col("_usd_items")).alias("_u"), event_times(F.col("_brl_items")).alias("_b")), ["_u", "_b"])
    return d.select(
        *own,
        F.least(F.array_min("_u"), F.array_min("_b")).alias("first_event"),
        F.greatest(F.array_max("_u"), F.array_max("_b")).alias("last_event"),
        F.coalesce(F.size("_u"), F.lit(0)).cast("int").alias("usd_points"),
        F.coalesce(F.size("_b"), F.lit(0)).cast("int").alias("brl_points"),
    )


def with_event_span(rows: DataFrame) -> DataFrame:
    """History rows plus ``first_event`` and ``last_event``, the time span of their points."""
    return _with_points(rows).drop("usd_points", "brl_points")


def history_event_span(raw_historical: DataFrame) -> DataFrame:
    """First and last event time and point counts of each stored history payload."""
    return _with_points(raw_historical.select("id", "asset", "payload")).drop("payload")


def history_revisions(points: DataFrame) -> DataFrame:
    """History USD points reported by several payloads with different prices."""
    usd = points.filter((F.col("currency") == "usd") & F.col("price").isNotNull())
    g = usd.groupBy("asset", "price_timestamp").agg(
        F.countDistinct("id").alias("payloads"),
        F.countDistinct("price").alias("versions"),
        F.min("price").alias("min_usd"),
        F.max("price").alias("max_usd"),
    )
    return g.filter((F.col("payloads") >= 2) & (F.col("versions") >= 2))


def unmatched_history_points(points: DataFrame) -> DataFrame:
    """Per asset: all and unmatched USD and BRL points (no partner at the exact timestamp).

    Two aggregates, no join: points are counted per (asset, timestamp) and
    currency, then a timestamp's points are unmatched when the other currency
    has none there.
    """
    per_ts = points.groupBy("asset", "price_timestamp").agg(
        F.count_if(F.col("currency") == "usd").alias("u"),
        F.count_if(F.col("currency") == "brl").alias("b"),
    )
    return per_ts.groupBy("asset").agg(
        F.sum("u").cast("long").alias("usd_points"),
        F.sum("b").cast("long").alias("brl_points"),
        F.sum(F.when(F.col("b") == 0, F.col("u")).otherwise(F.lit(0))).cast("long").alias("usd_unmatched"),
        F.sum(F.when(F.col("u") == 0, F.col("b")).otherwise(F.lit(0))).cast("long").alias("brl_unmatched"),
    )


def realtime_backfill_divergence(
    raw_realtime: DataFrame, raw_historical: DataFrame, window_seconds: int = DIVERGENCE_WINDOW_SECONDS
) -> DataFrame:
    """Each spot quote against the latest history USD point at or before it (within the window).

    An as-of join without a join: quotes and points are ordered together by time, and each quote
    takes the last point before it.  They are dealt out by asset and buckets of ``window_seconds``, so a busy
    asset is spread over many tasks.  A point counts in its own bucket and the next one, so a quote finds every
    point of ``[t - window, t]`` in its own.
    """
    bucket = F.floor(micros("price_timestamp") / F.lit(window_seconds * 1_000_000))
    quotes = extract_realtime(raw_realtime).filter(F.col("btc_usd") > 0).select(
        "asset", "price_timestamp", F.lit(True).alias("is_quote"), "id", F.col("btc_usd").alias("price"), bucket.alias("_b")
    )
    points = explode_history(raw_historical).filter((F.col("currency") == "usd") & (F.col("price") > 0)).select(
        "asset", "price_timestamp", F.lit(False).alias("is_quote"), "collected_at", "id", "pos", "price", F.explode(F.array(bucket, bucket + 1)).alias("_b")
    )
    # Of the points at one instant, the best comes last.
    so_far = Window.partitionBy("asset", "_b").orderBy("price_timestamp", "is_quote", "collected_at", "id", "pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    point = F.when(~F.col("is_quote"), F.struct(F.col("price_timestamp").alias("at"), "price"))
    met = quotes.unionByName(points, allowMissingColumns=True).withColumn("h", F.last(point, ignorenulls=True).over(so_far))
    near = met.filter(F.col("is_quote") & (seconds_between("h.at", "price_timestamp") <= F.lit(float(window_seconds))))
    return near.select(
        "id",
        "asset",
        "price_timestamp",
        F.col("price").alias("spot_usd"),
        F.col("h.at").alias("history_timestamp"),
        F.col("h.price").alias("history_usd"),
        ((F.col("price") - F.col("h.price")) / F.col("h.price")).cast("double").alias("rel_diff"),
    )


def coverage_per_day(raw_realtime: DataFrame) -> DataFrame:
    """Per asset and UTC day: quotes, distinct 5-minute slots with a quote, and coverage."""
    slot = F.floor(micros("collected_at") / F.lit(SLOT_SECONDS * 1_000_000))
    per_slot = raw_realtime.groupBy("asset", utc_day("collected_at").alias("day"), slot.alias("slot")).agg(
        F.count(F.lit(1)).alias("q")
    )
    return per_slot.groupBy("asset", "day").agg(
        F.sum("q").cast("long").alias("quotes"),
        F.count(F.lit(1)).cast("int").alias("slots"),
    ).withColumn("coverage", F.col("slots") / F.lit(float(SLOTS_PER_DAY)))


def asset_freshness(raw_realtime: DataFrame, as_of: Column) -> DataFrame:
    """Per asset, the newest quote collected at or before ``as_of`` and its age in seconds."""
    return (
        raw_realtime.filter(F.col("collected_at") <= as_of)
        .groupBy("asset")
        .agg(F.max("collected_at").alias("last_collected_at"))
        .select("asset", "last_collected_at", seconds_between("last_collected_at", as_of).alias("age_seconds"))
    )


def approx_assets_per_day(raw_realtime: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact quote count and an approximate distinct asset count (HyperLogLog++)."""
    return raw_realtime.groupBy(utc_day("collected_at").alias("day")).agg(
        F.count(F.lit(1)).alias("quotes"),
        F.approx_count_distinct("asset", rsd).cast("long").alias("assets"),
    )


def approx_daily_price_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per asset and UTC day: approximate median and 95th-percentile USD price."""
    df = silver.filter(F.col("btc_usd").isNotNull())
    q = F.percentile_approx("btc_usd", F.array(F.lit(0.5), F.lit(0.95)), accuracy)
    g = df.groupBy("asset", utc_day("price_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return g.select(
        "asset", "day", "n", F.col("q")[0].cast("double").alias("p50_usd"), F.col("q")[1].cast("double").alias("p95_usd")
    )
