"""Gaps in a series and the recovery decision built on them.

Consecutive pairs are found in two phases so no window ever spans a whole
asset: ``lead`` runs within each ``(asset, hour)`` slice, and the slices are
stitched by pairing each slice's last point with the next non-empty slice's
first point, on a summary with one row per slice.  The union equals one
global ``lead`` per asset, repeated timestamps included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteforge.functions.time import floor_to, micros, minus_seconds, seconds_between

GAP_THRESHOLD_SECONDS = 14_400
LOOKBACK_DAYS = 7
BOOTSTRAP_DAYS = 15
GAP_BACKFILL_DAYS = 7
SLICE_SECONDS = 3_600


def consecutive_pairs(
    df: DataFrame,
    keys: list[str] | tuple[str, ...] = ("asset",),
    ts: str = "price_timestamp",
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Pair every row with the next one per key in time order.

    Output: ``*keys, price_timestamp, next_timestamp, diff_seconds``; the last
    row of each key gives nothing.  ``diff_seconds`` is exact, with microsecond
    fractions.
    """
    keys = list(keys)
    sliced = df.select(*keys, F.col(ts).alias("_t"), floor_to(ts, slice_seconds).alias("_slice")).filter(
        F.col("_t").isNotNull()
    )
    inner_w = Window.partitionBy(*keys, "_slice").orderBy("_t")
    inner = (
        sliced.select(*keys, "_t", F.lead("_t").over(inner_w).alias("_next"))
        .filter(F.col("_next").isNotNull())
    )
    summary = sliced.groupBy(*keys, "_slice").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    edge_w = Window.partitionBy(*keys).orderBy("_slice")
    edges = (
        summary.select(*keys, F.col("_last").alias("_t"), F.lead("_first").over(edge_w).alias("_next"))
        .filter(F.col("_next").isNotNull())
    )
    pairs = inner.unionByName(edges)
    return pairs.select(
        *keys,
        F.col("_t").alias("price_timestamp"),
        F.col("_next").alias("next_timestamp"),
        seconds_between("_t", "_next").alias("diff_seconds"),
    )


def recent(df: DataFrame, as_of: Column, lookback_days: int = LOOKBACK_DAYS, ts: str = "price_timestamp") -> DataFrame:
    """Rows with ``ts >= as_of - lookback_days``; no upper bound."""
    return df.filter(F.col(ts) >= minus_seconds(as_of, lookback_days * 86_400))


def consecutive_gaps(silver: DataFrame, as_of: Column, lookback_days: int = LOOKBACK_DAYS, keys=("asset",)) -> DataFrame:
    """Pairs of consecutive recent points per key.  The lookback applies before pairing."""
    return consecutive_pairs(recent(silver, as_of, lookback_days), keys)


def hours(diff_seconds: Column | str) -> Column:
    """Seconds as hours to 2 places, rounded on the exact decimal value, halves away from zero."""
    c = F.col(diff_seconds) if isinstance(diff_seconds, str) else diff_seconds
    return F.round(c.cast("decimal(20,6)") / F.lit(3600).cast("decimal(4,0)"), 2).cast("double")


def largest_per_key(pairs: DataFrame, keys=("asset",)) -> DataFrame:
    """The pair with the greatest ``diff_seconds`` per key; ties go to the earliest start."""
    keys = list(keys)
    best = pairs.groupBy(*keys).agg(
        F.max(
            F.struct(
                F.col("diff_seconds").alias("d"),
                (-micros("price_timestamp")).alias("neg_start"),
                F.col("price_timestamp").alias("s"),
                F.col("next_timestamp").alias("e"),
            )
        ).alias("b")
    )
    return best.select(
        *keys,
        F.col("b.s").alias("price_timestamp"),
        F.col("b.e").alias("next_timestamp"),
        F.col("b.d").alias("diff_seconds"),
        hours(F.col("b.d")).alias("hours"),
    )


def largest_gap(silver: DataFrame, as_of: Column, lookback_days: int = LOOKBACK_DAYS, keys=("asset",)) -> DataFrame:
    return largest_per_key(consecutive_gaps(silver, as_of, lookback_days, keys), keys)


def long_gaps(silver: DataFrame, threshold_seconds: float = GAP_THRESHOLD_SECONDS, keys=("asset",)) -> DataFrame:
    """Every gap over the threshold between distinct timestamps of each key's whole history."""
    keys = list(keys)
    distinct_ts = silver.select(*keys, "price_timestamp").dropDuplicates([*keys, "price_timestamp"])
    pairs = consecutive_pairs(distinct_ts, keys)
    return pairs.filter(F.col("diff_seconds") > F.lit(float(threshold_seconds))).select(
        *keys,
        F.col("price_timestamp").alias("gap_start"),
        F.col("next_timestamp").alias("gap_end"),
        "diff_seconds",
        hours("diff_seconds").alias("hours"),
    )


def row_count(silver: DataFrame, keys=("asset",)) -> DataFrame:
    """Rows per key plus one total row with null keys; an empty table gives the total row 0."""
    keys = list(keys)
    per_key = silver.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    total = silver.agg(F.count(F.lit(1)).alias("rows")).select(
        *[F.lit(None).cast("string").alias(k) for k in keys], "rows"
    )
    return per_key.unionByName(total)


def recovery_plan(
    silver: DataFrame,
    as_of: Column,
    lookback_days: int = LOOKBACK_DAYS,
    threshold_seconds: float = GAP_THRESHOLD_SECONDS,
    bootstrap_days: int = BOOTSTRAP_DAYS,
    gap_days: int = GAP_BACKFILL_DAYS,
    keys=("asset",),
) -> DataFrame:
    """Per key: ``reason`` (bootstrap, gap, healthy, insufficient_data) and ``backfill_days``.

    An empty series gives one ``bootstrap`` row with null keys.  A gap counts
    when the largest recent interval is strictly over the threshold.
    """
    keys = list(keys)
    largest = largest_gap(silver, as_of, lookback_days, keys)
    present = silver.select(*keys).dropDuplicates(keys)
    joined = present.join(largest, keys, "left")
    reason = (
        F.when(F.col("diff_seconds").isNull(), F.lit("insufficient_data"))
        .when(F.col("diff_seconds") > F.lit(float(threshold_seconds)), F.lit("gap"))
        .otherwise(F.lit("healthy"))
    )
    per_key = joined.select(
        *keys,
        reason.alias("reason"),
        F.when(reason == "gap", F.lit(gap_days)).cast("int").alias("backfill_days"),
        F.col("price_timestamp").alias("gap_start"),
        F.col("next_timestamp").alias("gap_end"),
        "diff_seconds",
    )
    boot = (
        silver.agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") == 0)
        .select(
            *[F.lit(None).cast("string").alias(k) for k in keys],
            F.lit("bootstrap").alias("reason"),
            F.lit(bootstrap_days).cast("int").alias("backfill_days"),
            F.lit(None).cast("timestamp").alias("gap_start"),
            F.lit(None).cast("timestamp").alias("gap_end"),
            F.lit(None).cast("double").alias("diff_seconds"),
        )
    )
    return per_key.unionByName(boot)


def request_windows(history_responses: DataFrame) -> DataFrame:
    """Time window each landed history request covers: ``[collected_at - days, collected_at]``.

    Identical repeated responses count once; responses with null ``days`` are
    ignored.  A request's window spans all its responses' windows.
    """
    r = history_responses.filter(F.col("days").isNotNull()).select(
        "request_id", "asset", "collected_at", "days"
    ).dropDuplicates()
    start = F.timestamp_micros(micros("collected_at") - F.col("days").cast("long") * F.lit(86_400_000_000))
    return r.groupBy("request_id", "asset").agg(
        F.min(start).alias("window_start"), F.max("collected_at").alias("window_end")
    )


def gap_overlaps(gaps: DataFrame, windows: DataFrame, keys=("asset",)) -> DataFrame:
    """Every (gap, request) whose window overlaps the open gap interval, with the overlap length.

    A range join made an equi-join: both sides are expanded to the UTC days
    they touch and joined on ``(keys, day)``; the exact overlap is then tested
    and each pair kept once.
    """
    keys = list(keys)
    day_us = 86_400_000_000

    def days_of(start: str, end: str) -> Column:
        first = F.floor(micros(start) / F.lit(day_us))
        last = F.floor(micros(end) / F.lit(day_us))
        return F.explode(F.sequence(first.cast("long"), last.cast("long")))

    g = gaps.select(*keys, "gap_start", "gap_end", days_of("gap_start", "gap_end").alias("_day"))
    w = windows.select(*keys, "request_id", "window_start", "window_end", days_of("window_start", "window_end").alias("_day"))
    j = g.join(w, [*keys, "_day"], "inner")
    lo = F.greatest("gap_start", "window_start")
    hi = F.least("gap_end", "window_end")
    j = j.filter(hi > lo).select(*keys, "gap_start", "gap_end", "request_id", seconds_between(lo, hi).alias("overlap_seconds"))
    return j.groupBy(*keys, "gap_start", "gap_end", "request_id").agg(F.max("overlap_seconds").alias("overlap_seconds"))
