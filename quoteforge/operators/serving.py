"""Serving queries over the stored series and rollups: latest rows, quotes, chart series.

Top-k reads are ``orderBy(...).limit(k)``, which Spark runs as a per-task
top-k followed by one small merge; no full sort is shuffled.  Per-key "latest
row" reads are a ``min`` over an ordering struct, an aggregate with partial
aggregation, so a hot key does not pile into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteforge.functions.text import clock_time, grouped_amount, iso_utc
from quoteforge.functions.time import floor_to, micros, minus_seconds, utc_day
from quoteforge.operators.rollups import width_of
from quoteforge.schemas import GRANULARITIES, ROLLUP_COLUMNS

RECENT_PRICES = 1000
RECENT_ROLLUPS = 500
DEFAULT_ASSET = "orecoin"
SERIES_COLUMNS = ("btc_usd", "btc_brl", "usd_brl")


def newest_first_order() -> list[Column]:
    """Serving order of silver rows: newest event, newest collection, source, prices."""
    return [
        F.col("price_timestamp").desc(),
        F.col("collected_at").desc(),
        F.col("source").asc_nulls_last(),
        F.col("btc_usd").desc_nulls_last(),
        F.col("btc_brl").desc_nulls_last(),
        F.col("usd_brl").desc_nulls_last(),
    ]


def recent_prices(silver: DataFrame, asset: str = DEFAULT_ASSET, limit: int = RECENT_PRICES) -> DataFrame:
    """The latest ``limit`` silver rows of one asset, newest first."""
    return (
        silver.filter(F.col("asset") == F.lit(asset))
        .orderBy(*newest_first_order())
        .limit(limit)
        .select("price_timestamp", "btc_usd", "btc_brl", "usd_brl", "source", "collected_at")
    )


def _newest_first_key() -> Column:
    """A struct whose ascending order is the serving order (nulls placed as it requires)."""

    def desc_nulls_last(c: str) -> list[Column]:
        return [F.col(c).isNull().alias(f"{c}_null"), (-F.col(c)).alias(f"{c}_neg")]

    return F.struct(
        (-micros("price_timestamp")).alias("ts_neg"),
        (-micros("collected_at")).alias("col_neg"),
        F.col("source").isNull().alias("src_null"),
        F.col("source").alias("src"),
        *desc_nulls_last("btc_usd"),
        *desc_nulls_last("btc_brl"),
        *desc_nulls_last("usd_brl"),
    )


def latest_quote(silver: DataFrame, keys=("asset",)) -> DataFrame:
    """Newest row per key in serving order; its null prices stay null."""
    keys = list(keys)
    best = silver.groupBy(*keys).agg(
        F.min(F.struct(_newest_first_key().alias("k"), "price_timestamp", "btc_usd", "btc_brl", "usd_brl")).alias("b")
    )
    return best.select(*keys, "b.price_timestamp", "b.btc_usd", "b.btc_brl", "b.usd_brl")


def select_series(silver: DataFrame, column: str, asset: str = DEFAULT_ASSET, limit: int = RECENT_PRICES) -> DataFrame:
    """Time plus one of the price or rate columns of an asset's latest rows."""
    if column not in SERIES_COLUMNS:
        raise ValueError(f"unknown series column {column!r}; expected one of {SERIES_COLUMNS}")
    return recent_prices(silver, asset, limit).select(
        "price_timestamp", F.col(column).cast("decimal(29,12)").alias("value")
    )


def format_quote(latest: DataFrame) -> DataFrame:
    """Display text of each key's latest quote: ``$ 117,937.00``, ``R$ ...``, rate, clock time."""
    return latest.select(
        "asset",
        F.concat(F.lit("$ "), grouped_amount("btc_usd", 2)).alias("usd_text"),
        F.concat(F.lit("R$ "), grouped_amount("btc_brl", 2)).alias("brl_text"),
        F.concat(F.lit("R$ "), grouped_amount("usd_brl", 4)).alias("rate_text"),
        clock_time("price_timestamp").alias("time_text"),
    )


def iso_timestamps(silver: DataFrame) -> DataFrame:
    """The series with event and collection times as ISO-8601 UTC text."""
    return silver.select(
        "asset",
        iso_utc("price_timestamp").alias("price_time"),
        "btc_usd",
        "btc_brl",
        "usd_brl",
        "source",
        iso_utc("collected_at").alias("collected_time"),
    )


def recent_rollups(rollup: DataFrame, granularity: str, asset: str = DEFAULT_ASSET, limit: int = RECENT_ROLLUPS) -> DataFrame:
    """The ``limit`` newest buckets of one asset's rollup."""
    width_of(granularity)
    return (
        rollup.filter(F.col("asset") == F.lit(asset))
        .orderBy(F.col("interval_timestamp").desc())
        .limit(limit)
        .select(*[c for c in ROLLUP_COLUMNS if c != "asset"])
    )


def volatility_envelope(recent: DataFrame) -> DataFrame:
    """The high-low band as one ring: highs newest to oldest, then lows oldest to newest.

    ``recent`` is bounded (it is a top-k read), so numbering it needs no partitioning.
    """
    w = Window.orderBy(F.col("interval_timestamp").desc())
    ranked = recent.select("interval_timestamp", "max_btc_usd", "min_btc_usd", F.row_number().over(w).alias("r"))
    n = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    ranked = ranked.withColumn("n", n)
    highs = ranked.select(
        F.col("r").cast("int").alias("position"),
        F.lit("max").alias("side"),
        "interval_timestamp",
        F.col("max_btc_usd").alias("price"),
    )
    lows = ranked.select(
        (F.lit(2) * F.col("n") + 1 - F.col("r")).cast("int").alias("position"),
        F.lit("min").alias("side"),
        "interval_timestamp",
        F.col("min_btc_usd").alias("price"),
    )
    return highs.unionByName(lows)


def resolution_by_age(rollups: dict[str, DataFrame], as_of: Column) -> DataFrame:
    """One tiered history: 2-hour buckets for the last week, 4-hour for the month, daily before."""
    day = utc_day(as_of)
    cut7 = minus_seconds(day, 7 * 86_400)
    cut30 = minus_seconds(day, 30 * 86_400)
    r2 = rollups[GRANULARITIES["2h"][0]].filter(F.col("interval_timestamp") >= cut7)
    r4 = rollups[GRANULARITIES["4h"][0]].filter(
        (F.col("interval_timestamp") >= cut30) & (F.col("interval_timestamp") < cut7)
    )
    rd = rollups[GRANULARITIES["daily"][0]].filter(F.col("interval_timestamp") < cut30)
    parts = [
        r2.select(F.lit("2h").alias("granularity"), *ROLLUP_COLUMNS),
        r4.select(F.lit("4h").alias("granularity"), *ROLLUP_COLUMNS),
        rd.select(F.lit("daily").alias("granularity"), *ROLLUP_COLUMNS),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def order_newest_first(silver: DataFrame, slice_seconds: int = 60) -> DataFrame:
    """The whole series newest first with a gap-free ``position`` from 1.

    Rows are numbered within slices of time.  Each slice starts after all later
    ones, a running total over a table with one row per slice of the calendar.
    """
    order = [
        F.col("price_timestamp").desc(),
        F.col("asset").asc(),
        F.col("collected_at").desc(),
        F.col("source").asc_nulls_last(),
        F.col("btc_usd").desc_nulls_last(),
        F.col("btc_brl").desc_nulls_last(),
    ]
    cols = ["asset", "price_timestamp", "btc_usd", "btc_brl", "source", "collected_at"]
    sliced = silver.select(*cols, floor_to("price_timestamp", slice_seconds).alias("_slice"))
    later = Window.orderBy(F.col("_slice").desc()).rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n")).select("_slice", F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_slice").orderBy(*order))
    numbered = sliced.withColumn("_place", place).join(starts, "_slice")
    return numbered.select((F.col("_before") + F.col("_place")).cast("long").alias("position"), *cols)


__all__ = [
    "recent_prices",
    "latest_quote",
    "select_series",
    "format_quote",
    "iso_timestamps",
    "recent_rollups",
    "volatility_envelope",
    "resolution_by_age",
    "order_newest_first",
]


def asset_risk_report(series: DataFrame) -> DataFrame:
    """Return, volatility and greatest fall of each asset over its daily closing prices.

    ``series`` has one row per asset and timestamp.  A day's close is its last USD price;
    days without rows have none.  Volatility is the sample standard deviation of the
    logarithms of successive closes' ratios.  Windows run over daily closes, of which an
    asset has at most one per day of the calendar.
    """
    closes = series.groupBy("asset", utc_day("price_timestamp").alias("day")).agg(
        F.max_by("btc_usd", "price_timestamp").cast("double").alias("close")
    )
    by_day = Window.partitionBy("asset").orderBy("day")
    ratio = F.log(F.col("close") / F.lag("close").over(by_day))
    fall = 1 - F.col("close") / F.max("close").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    daily = closes.select("asset", "day", "close", ratio.alias("step"), fall.alias("fall"))
    return daily.groupBy("asset").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").alias("closes"),
        (F.max_by("close", "day") / F.min_by("close", "day") - 1).alias("total_return"),
        F.stddev_samp("step").alias("volatility"),
        F.max("fall").alias("max_drawdown"),
    )


def latest_with_day_range(silver: DataFrame, daily: DataFrame) -> DataFrame:
    """Each asset's newest quote with the high, low and row count of its day, from the daily rollup."""
    day = daily.select(
        "asset",
        F.col("interval_timestamp").alias("_day"),
        F.col("max_btc_usd").alias("day_high"),
        F.col("min_btc_usd").alias("day_low"),
        F.col("records_count").alias("day_rows"),
    )
    return latest_quote(silver).withColumn("_day", utc_day("price_timestamp")).join(day, ["asset", "_day"], "left").drop("_day")
