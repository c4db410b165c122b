"""Rollup queries: downsampling silver and serving or checking stored rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteforge.functions.time import as_of_literal
from quoteforge.operators import arrivals, checks, rollups, serving, silver
from quoteforge.operators.ingest import stored_ids
from quoteforge.plans import DEFAULT_AS_OF
from quoteforge.schemas import GRANULARITIES
from quoteforge.session import configure
from quoteforge.sources.lake import Lake, read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(configure(spark), folder, name)


def _stored_rollups(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {table: _t(spark, folder, table) for table, _ in GRANULARITIES.values()}


def rollup_2h(spark: SparkSession, folder: str) -> DataFrame:
    """Stored silver downsampled to epoch-aligned 2-hour buckets per asset."""
    return rollups.rollup_at(_t(spark, folder, "silver_prices"), "2h")


def rollup_4h(spark: SparkSession, folder: str) -> DataFrame:
    """Stored silver downsampled to epoch-aligned 4-hour buckets per asset."""
    return rollups.rollup_at(_t(spark, folder, "silver_prices"), "4h")


def rollup_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Stored silver downsampled to UTC days per asset."""
    return rollups.rollup_at(_t(spark, folder, "silver_prices"), "daily")


def recent_rollups(spark: SparkSession, folder: str, granularity: str = "2h", asset: str = serving.DEFAULT_ASSET) -> DataFrame:
    """The 500 newest stored buckets of one asset at a granularity."""
    rollups.width_of(granularity)
    table = GRANULARITIES[granularity][0]
    buckets = Lake(configure(spark), folder).newest(table, F.col("asset") == asset, serving.RECENT_ROLLUPS)
    return serving.recent_rollups(buckets, granularity, asset)


def volatility_envelope(spark: SparkSession, folder: str, granularity: str = "2h", asset: str = serving.DEFAULT_ASSET) -> DataFrame:
    """The high-low band over an asset's recent buckets as one ordered ring."""
    return serving.volatility_envelope(recent_rollups(spark, folder, granularity, asset))


def resolution_by_age(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """2-hour buckets for the last week, 4-hour for the month, daily before."""
    return serving.resolution_by_age(_stored_rollups(spark, folder), as_of_literal(as_of))


def rollup_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Stored coarse buckets that disagree with the stored 2-hour rows inside them."""
    return checks.rollup_consistency(_stored_rollups(spark, folder))


def rollup_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """The stored payloads behind each rollup bucket that a rebuild makes."""
    return rollups.rollup_lineage(silver.price_origins(_t(spark, folder, "raw_realtime"), _t(spark, folder, "raw_historical")))


def rollup_refresh_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Per rollup table, the days that newly arrived responses touch, and what refreshing them replaces."""
    log = _t(spark, folder, "response_arrivals")
    known = stored_ids(*[_t(spark, folder, name) for name in ("raw_realtime", "raw_historical", "quarantine")])
    spot = arrivals.judge_spot_arrivals(log, known)
    history = arrivals.judge_history_arrivals(arrivals.history_responses(log, known))
    return arrivals.rollup_refresh_cost(spot, history, _stored_rollups(spark, folder))


# Reference SQL (DuckDB, tables as views under their names).  Averages use
# exact integer arithmetic in units of 1e-12 so rounding is half away from zero
# on the exact value, as in the Spark plan.
_ROLLUP_SQL = """
WITH b AS (
  SELECT asset,
         make_timestamptz((epoch_us(price_timestamp) // {us}) * {us}) AS interval_timestamp,
         btc_usd,
         CAST(btc_usd * 1000000000000 AS HUGEINT) AS u,
         CAST(btc_brl * 1000000000000 AS HUGEINT) AS b,
         CAST(usd_brl * 10000 AS HUGEINT) AS r
  FROM silver_prices
), s AS (
  SELECT asset, interval_timestamp,
         sum(u) AS su, count(u) AS nu, max(btc_usd) AS mx, min(btc_usd) AS mn,
         sum(b) AS sb, count(b) AS nb, sum(r) AS sr, count(r) AS nr, count(*) AS n
  FROM b GROUP BY asset, interval_timestamp
)
SELECT asset, interval_timestamp,
  CASE WHEN nu > 0 THEN CAST(CAST(sign(su) * ((2 * abs(su) + nu * 10000000000) // (2 * nu * 10000000000)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2)) END AS avg_btc_usd,
  CAST(round(mx, 2) AS DECIMAL(15,2)) AS max_btc_usd,
  CAST(round(mn, 2) AS DECIMAL(15,2)) AS min_btc_usd,
  CASE WHEN nb > 0 THEN CAST(CAST(sign(sb) * ((2 * abs(sb) + nb * 10000000000) // (2 * nb * 10000000000)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(15,2)) END AS avg_btc_brl,
  CASE WHEN nr > 0 THEN CAST(CAST(sign(sr) * ((2 * abs(sr) + nr) // (2 * nr)) AS DECIMAL(30,0)) * 0.0001 AS DECIMAL(30,4)) END AS avg_usd_brl,
  CAST(n AS BIGINT) AS records_count
FROM s
"""
ROLLUP_2H_SQL = _ROLLUP_SQL.format(us=7_200_000_000)
ROLLUP_4H_SQL = _ROLLUP_SQL.format(us=14_400_000_000)
ROLLUP_DAILY_SQL = _ROLLUP_SQL.format(us=86_400_000_000)

RECENT_ROLLUPS_SQL = """
SELECT interval_timestamp, avg_btc_usd, max_btc_usd, min_btc_usd, avg_btc_brl, avg_usd_brl, records_count
FROM prices_aggregated_2h WHERE asset = 'orecoin'
ORDER BY interval_timestamp DESC LIMIT 500
"""

RESOLUTION_BY_AGE_SQL = """
WITH c AS (SELECT TIMESTAMPTZ '2026-04-01 00:00:00+00' AS d)
SELECT '2h' AS granularity, r.* FROM prices_aggregated_2h r, c WHERE interval_timestamp >= d - INTERVAL 7 DAY
UNION ALL
SELECT '4h', r.* FROM prices_aggregated_4h r, c
  WHERE interval_timestamp >= d - INTERVAL 30 DAY AND interval_timestamp < d - INTERVAL 7 DAY
UNION ALL
SELECT 'daily', r.* FROM prices_aggregated_daily r, c WHERE interval_timestamp < d - INTERVAL 30 DAY
"""

VOLATILITY_ENVELOPE_SQL = """
WITH recent AS (
  SELECT *, row_number() OVER (ORDER BY interval_timestamp DESC) AS r, count(*) OVER () AS n
  FROM (SELECT * FROM prices_aggregated_2h WHERE asset = 'orecoin' ORDER BY interval_timestamp DESC LIMIT 500)
)
SELECT CAST(r AS INTEGER) AS position, 'max' AS side, interval_timestamp, max_btc_usd AS price FROM recent
UNION ALL SELECT CAST(2 * n + 1 - r AS INTEGER), 'min', interval_timestamp, min_btc_usd FROM recent
"""

ROLLUP_CONSISTENCY_SQL = """
WITH fine AS (
  SELECT granularity, asset, make_timestamptz((epoch_us(interval_timestamp) // width) * width) AS interval_timestamp,
         CAST(sum(records_count) AS BIGINT) AS fine_count, max(max_btc_usd) AS fine_max, min(min_btc_usd) AS fine_min
  FROM prices_aggregated_2h, (VALUES ('4h', 14400000000), ('daily', 86400000000)) AS g(granularity, width)
  GROUP BY ALL
), coarse AS (
  SELECT '4h' AS granularity, * FROM prices_aggregated_4h UNION ALL SELECT 'daily', * FROM prices_aggregated_daily
)
SELECT granularity, asset, interval_timestamp, fine_count, c.records_count AS coarse_count,
       fine_max, c.max_btc_usd AS coarse_max, fine_min, c.min_btc_usd AS coarse_min
FROM fine FULL JOIN coarse c USING (granularity, asset, interval_timestamp)
WHERE fine_count IS DISTINCT FROM c.records_count OR fine_max IS DISTINCT FROM c.max_btc_usd OR fine_min IS DISTINCT FROM c.min_btc_usd
"""
