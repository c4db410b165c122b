"""Time downsampling of the silver series: 2-hour, 4-hour and daily buckets.

Buckets are epoch-aligned ``[start, start + width)``; a UTC day is 86,400 s,
so daily buckets are midnight UTC whatever the session zone.  Six measures per
asset and non-empty bucket: average, maximum and minimum USD price and average
BRL price to 2 places, average of the already rounded rate to 4 places, all
halves away from zero, and the row count.  Averages are per row.  No
granularity is computed from the rounded measures of a finer rollup, so no
rounding compounds; only exact sums are shared.

The aggregate is a hash aggregate keyed by ``(asset, bucket)`` with partial
aggregation before the shuffle: a hot asset costs one small partial row per
bucket per task, not a skewed shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteforge.functions.time import floor_to
from quoteforge.schemas import GRANULARITIES, ROLLUP_COLUMNS, ROLLUP_PRICE, ROLLUP_RATE

# The averaged columns, with the type that holds their mean before it is rounded, and the places it is rounded to.
MEANS = {"btc_usd": (T.DecimalType(28, 16), 2), "btc_brl": (T.DecimalType(28, 16), 2), "usd_brl": (T.DecimalType(33, 8), 4)}


def width_of(granularity: str) -> int:
    if granularity not in GRANULARITIES:
        raise ValueError(f"unknown granularity {granularity!r}; expected one of {sorted(GRANULARITIES)}")
    return GRANULARITIES[granularity][1]


def exact_mean(total: Column, count: Column, mean: T.DecimalType, places: int) -> Column:
    """The exact decimal ``total`` divided by ``count``, rounded once, halves away from zero.

    The quotient is rounded to the type ``mean`` first, so a value just under a half can end
    above it.  Multiplying back by the count shows that, and one step is taken off.
    """
    count = F.when(count > 0, count).cast("decimal(12,0)")
    rounded = F.round((total / count).cast(mean), places)
    step = F.lit(Decimal(1).scaleb(-places))
    twice = 2 * (rounded * count - total)
    return F.when((rounded > 0) & (twice > count * step), rounded - step).when((rounded < 0) & (-twice > count * step), rounded + step).otherwise(rounded)


def rollup(silver: DataFrame, width_seconds: int) -> DataFrame:
    """Downsample a silver series to buckets of ``width_seconds`` per asset."""
    return _measures(_sums(silver, width_seconds), [])


def all_rollups(silver: DataFrame) -> DataFrame:
    """All granularities from one pass over a silver series, told apart by ``granularity``.

    Only the finest buckets are summed from the series.  The coarser ones consist of them.
    """
    finest = _sums(silver, min(width for _, width in GRANULARITIES.values()))
    buckets = F.array(*[F.struct(F.lit(name).alias("granularity"), floor_to("interval_timestamp", width).alias("at")) for name, (_, width) in GRANULARITIES.items()])
    parts = finest.select("*", F.inline(buckets)).drop("interval_timestamp").withColumnRenamed("at", "interval_timestamp")
    merge = {"high": F.max, "low": F.min}
    merged = parts.groupBy("granularity", "asset", "interval_timestamp").agg(*[merge.get(c, F.sum)(c).alias(c) for c in finest.columns if c not in ("asset", "interval_timestamp")])
    return _measures(merged, ["granularity"])


def _sums(silver: DataFrame, width_seconds: int) -> DataFrame:
    """What the measures of each bucket follow from, without any rounding."""
    bucketed = silver.select("asset", floor_to("price_timestamp", width_seconds).alias("interval_timestamp"), *MEANS)
    totals = [measure(c).alias(f"{c}_{name}") for c in MEANS for name, measure in (("total", F.sum), ("count", F.count))]
    return bucketed.groupBy("asset", "interval_timestamp").agg(
        *totals, F.max("btc_usd").alias("high"), F.min("btc_usd").alias("low"), F.count(F.lit(1)).alias("records_count")
    )


def _measures(sums: DataFrame, keys: list[str]) -> DataFrame:
    means = {f"avg_{c}": exact_mean(F.col(f"{c}_total"), F.col(f"{c}_count"), mean, places) for c, (mean, places) in MEANS.items()}
    return sums.select(
        *keys,
        "asset",
        "interval_timestamp",
        means["avg_btc_usd"].cast(ROLLUP_PRICE).alias("avg_btc_usd"),
        F.round("high", 2).cast(ROLLUP_PRICE).alias("max_btc_usd"),
        F.round("low", 2).cast(ROLLUP_PRICE).alias("min_btc_usd"),
        means["avg_btc_brl"].cast(ROLLUP_PRICE).alias("avg_btc_brl"),
        means["avg_usd_brl"].cast(ROLLUP_RATE).alias("avg_usd_brl"),
        "records_count",
    ).select(*keys, *ROLLUP_COLUMNS)


def rollup_at(silver: DataFrame, granularity: str) -> DataFrame:
    """Rollup at ``'2h'``, ``'4h'`` or ``'daily'``."""
    return rollup(silver, width_of(granularity))


def rollup_lineage(origins: DataFrame) -> DataFrame:
    """Which stored payloads supplied the prices of each bucket, and for how many of its rows.

    ``origins`` is ``silver.price_origins``.  A spot quote has an id of its own and supplies both prices of
    one row, so it is listed as it is.  Only the points of histories are counted: first in the
    finest buckets, which the coarser ones consist of.
    """
    finest = min(width for _, width in GRANULARITIES.values())
    payload, rows = ["asset", "bronze_table", "bronze_id"], ["usd_rows", "brl_rows"]
    one = F.lit(1).cast("long")
    of_spot = F.col("bronze_table") == "raw_realtime"
    quotes = origins.filter(of_spot).select("asset", "bronze_table", F.col("usd_id").alias("bronze_id"), F.col("price_timestamp").alias("at"), one.alias("usd_rows"), one.alias("brl_rows"))
    sides = F.array(*[F.struct(F.col(f"{side}_id").alias("bronze_id"), *[F.lit(int(side == x)).alias(f"{x}_rows") for x in ("usd", "brl")]) for side in ("usd", "brl")])
    parts = origins.filter(~of_spot).select("asset", "bronze_table", floor_to("price_timestamp", finest).alias("at"), F.inline(sides))
    counts = parts.groupBy(*payload, "at").agg(*[F.sum(c).alias(c) for c in rows])
    buckets = F.array(*[F.struct(F.lit(name).alias("granularity"), floor_to("at", width).alias("interval_timestamp")) for name, (_, width) in GRANULARITIES.items()])
    totals = counts.select(*payload, *rows, F.inline(buckets)).groupBy("granularity", "interval_timestamp", *payload).agg(*[F.sum(c).alias(c) for c in rows])
    listed = totals.unionByName(quotes.select(*payload, *rows, F.inline(buckets)))
    return listed.select("granularity", "asset", "interval_timestamp", "bronze_table", "bronze_id", *rows)
