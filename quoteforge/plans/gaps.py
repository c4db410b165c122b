"""Gap and recovery-planning queries over the stored silver series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteforge.functions import json as J
from quoteforge.functions.time import as_of_literal
from quoteforge.operators import arrivals, audit, backfills, gaps, ingest
from quoteforge.plans import DEFAULT_AS_OF
from quoteforge.schemas import HISTORY_ENDPOINT
from quoteforge.session import configure
from quoteforge.sources.landed import read_landed
from quoteforge.sources.lake import Lake, read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(configure(spark), folder, name)


def consecutive_gaps(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, lookback_days: int = gaps.LOOKBACK_DAYS) -> DataFrame:
    """Each recent silver point paired with the next one per asset."""
    return gaps.consecutive_gaps(_t(spark, folder, "silver_prices"), as_of_literal(as_of), lookback_days)


def largest_gap(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, lookback_days: int = gaps.LOOKBACK_DAYS) -> DataFrame:
    """The longest recent interval per asset."""
    return gaps.largest_gap(_t(spark, folder, "silver_prices"), as_of_literal(as_of), lookback_days)


def long_gaps(spark: SparkSession, folder: str, threshold_seconds: float = gaps.GAP_THRESHOLD_SECONDS) -> DataFrame:
    """Every gap over the threshold in each asset's whole history."""
    return gaps.long_gaps(_t(spark, folder, "silver_prices"), threshold_seconds)


def silver_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows per asset plus the total."""
    return gaps.row_count(_t(spark, folder, "silver_prices"))


def recovery_plan(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per asset: whether recent data has a gap over four hours and what to backfill."""
    return gaps.recovery_plan(Lake(configure(spark), None, base=folder).table("silver_prices"), as_of_literal(as_of))


def exact_gap_backfill(spark: SparkSession, folder: str, threshold_seconds: float = gaps.GAP_THRESHOLD_SECONDS) -> DataFrame:
    """Every long gap matched to the landed history requests whose window overlaps it."""
    configure(spark)
    landed = read_landed(spark, f"{folder.rstrip('/')}/landed_responses.parquet", fmt="parquet")
    windows = gaps.request_windows(landed.filter(landed.endpoint == HISTORY_ENDPOINT))
    return gaps.gap_overlaps(gaps.long_gaps(_t(spark, folder, "silver_prices"), threshold_seconds), windows).select(
        "asset", "gap_start", "gap_end", "request_id", "overlap_seconds"
    )


def fewest_backfills(spark: SparkSession, folder: str, threshold_seconds: float = gaps.GAP_THRESHOLD_SECONDS) -> DataFrame:
    """Per asset, the fewest arrived histories that close its long gaps, and the gap time that none can close."""
    known = ingest.stored_ids(*[_t(spark, folder, name) for name in ("raw_realtime", "raw_historical", "quarantine")])
    judged = arrivals.judge_history_arrivals(arrivals.history_responses(_t(spark, folder, "response_arrivals"), known))
    points = audit.event_times(J.as_array(J.parse("usd_prices")))
    windows = judged.filter("is_valid").select("request_id", "asset", F.array_min(points).alias("window_start"), F.array_max(points).alias("window_end"))
    return backfills.fewest_backfills(gaps.long_gaps(_t(spark, folder, "silver_prices"), threshold_seconds), windows)


# Reference SQL (DuckDB, tables as views under their names).
SILVER_ROW_COUNT_SQL = """
SELECT asset, count(*) AS rows FROM silver_prices GROUP BY asset
UNION ALL
SELECT NULL, count(*) FROM silver_prices
"""

LONG_GAPS_SQL = """
WITH d AS (SELECT DISTINCT asset, price_timestamp FROM silver_prices WHERE price_timestamp IS NOT NULL),
p AS (
  SELECT asset, price_timestamp AS gap_start,
         lead(price_timestamp) OVER (PARTITION BY asset ORDER BY price_timestamp) AS gap_end
  FROM d
)
SELECT asset, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 AS diff_seconds,
       ((2 * (epoch_us(gap_end) - epoch_us(gap_start)) + 36000000) // 72000000) / 100.0 AS hours
FROM p WHERE gap_end IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 14400000000
"""

CONSECUTIVE_GAPS_SQL = """
WITH r AS (
  SELECT asset, price_timestamp FROM silver_prices
  WHERE price_timestamp >= TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 7 DAY
), p AS (
  SELECT asset, price_timestamp, lead(price_timestamp) OVER (PARTITION BY asset ORDER BY price_timestamp) AS next_timestamp
  FROM r
)
SELECT asset, price_timestamp, next_timestamp,
       (epoch_us(next_timestamp) - epoch_us(price_timestamp)) / 1000000.0 AS diff_seconds
FROM p WHERE next_timestamp IS NOT NULL
"""

EXACT_GAP_BACKFILL_SQL = f"""
WITH gaps AS ({LONG_GAPS_SQL}), windows AS (
  SELECT request_id, asset, min(collected_at - to_days(days)) AS window_start, max(collected_at) AS window_end
  FROM landed_responses WHERE endpoint = 'market_chart' AND days IS NOT NULL GROUP BY ALL
)
SELECT asset, gap_start, gap_end, request_id,
       (epoch_us(least(gap_end, window_end)) - epoch_us(greatest(gap_start, window_start))) / 1000000.0 AS overlap_seconds
FROM gaps JOIN windows USING (asset)
WHERE least(gap_end, window_end) > greatest(gap_start, window_start)
"""
