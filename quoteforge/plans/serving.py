"""Serving queries over the stored silver series and bronze spot quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteforge.functions.time import as_of_literal
from quoteforge.operators import audit, serving
from quoteforge.operators.silver import dedup_latest
from quoteforge.plans import DEFAULT_AS_OF
from quoteforge.session import configure
from quoteforge.sources.lake import Lake, read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(configure(spark), folder, name)


def _latest_prices(spark: SparkSession, folder: str, asset: str) -> DataFrame:
    """The days of the stored series that hold an asset's latest 1,000 rows."""
    return Lake(configure(spark), folder).newest("silver_prices", F.col("asset") == asset, serving.RECENT_PRICES)


def recent_prices(spark: SparkSession, folder: str, asset: str = serving.DEFAULT_ASSET) -> DataFrame:
    """The latest 1,000 silver rows of one asset, newest first."""
    return serving.recent_prices(_latest_prices(spark, folder, asset), asset)


def latest_quote(spark: SparkSession, folder: str) -> DataFrame:
    """Newest USD price, BRL price and rate of every asset."""
    return serving.latest_quote(_t(spark, folder, "silver_prices"))


def select_series(spark: SparkSession, folder: str, column: str = "btc_usd", asset: str = serving.DEFAULT_ASSET) -> DataFrame:
    """One chart series: time plus USD price, BRL price or rate of an asset's latest rows."""
    return serving.select_series(_latest_prices(spark, folder, asset), column, asset)


def format_quote(spark: SparkSession, folder: str) -> DataFrame:
    """Display text of each asset's latest quote."""
    return serving.format_quote(serving.latest_quote(_t(spark, folder, "silver_prices")))


def iso_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """The stored series with ISO-8601 UTC time text."""
    return serving.iso_timestamps(_t(spark, folder, "silver_prices"))


def order_newest_first(spark: SparkSession, folder: str) -> DataFrame:
    """The whole stored series newest first, with positions."""
    return serving.order_newest_first(_t(spark, folder, "silver_prices"))


def coverage_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset and UTC day, the share of 5-minute polling slots with a spot quote."""
    return audit.coverage_per_day(_t(spark, folder, "raw_realtime"))


def asset_freshness(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per asset, the newest spot quote at or before ``as_of`` and its age."""
    return audit.asset_freshness(_t(spark, folder, "raw_realtime"), as_of_literal(as_of))


def approx_assets_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, spot quotes and the approximate number of assets quoted."""
    return audit.approx_assets_per_day(_t(spark, folder, "raw_realtime"))


def approx_daily_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset and UTC day, approximate median and 95th-percentile USD price."""
    return audit.approx_daily_price_quantiles(_t(spark, folder, "silver_prices"))


def asset_risk_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return, volatility and greatest fall of each asset over its stored series."""
    return serving.asset_risk_report(dedup_latest(_t(spark, folder, "silver_prices")))


# Reference SQL (DuckDB, tables as views under their names).
COVERAGE_PER_DAY_SQL = """
SELECT asset, make_timestamptz((epoch_us(collected_at) // 86400000000) * 86400000000) AS day,
       count(*) AS quotes,
       CAST(count(DISTINCT epoch_us(collected_at) // 300000000) AS INTEGER) AS slots,
       count(DISTINCT epoch_us(collected_at) // 300000000) / 288.0 AS coverage
FROM raw_realtime GROUP BY ALL
"""

ASSET_FRESHNESS_SQL = """
SELECT asset, max(collected_at) AS last_collected_at,
       (epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us(max(collected_at))) / 1000000.0 AS age_seconds
FROM raw_realtime WHERE collected_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00' GROUP BY asset
"""

ASSET_RISK_REPORT_SQL = """
WITH valid AS (SELECT * FROM silver_prices WHERE btc_usd > 0 AND btc_brl > 0),
best AS (
  SELECT * FROM valid QUALIFY row_number() OVER (
    PARTITION BY asset, price_timestamp
    ORDER BY collected_at DESC, CASE source WHEN 'coingecko_realtime' THEN 0 WHEN 'coingecko_historical' THEN 1 ELSE 2 END,
             btc_usd DESC, btc_brl DESC) = 1
), closes AS (
  SELECT asset, make_timestamptz((epoch_us(price_timestamp) // 86400000000) * 86400000000) AS day,
         CAST(arg_max(btc_usd, price_timestamp) AS DOUBLE) AS price
  FROM best GROUP BY ALL
), steps AS (
  SELECT *, ln(price / lag(price) OVER (PARTITION BY asset ORDER BY day)) AS step FROM closes
), falls AS (
  SELECT a.asset, max((a.price - b.price) / a.price) AS fall
  FROM closes a JOIN closes b ON a.asset = b.asset AND a.day <= b.day GROUP BY a.asset
)
SELECT asset, min(day) AS first_day, max(day) AS last_day, count(*) AS closes,
       arg_max(price, day) / arg_min(price, day) - 1 AS total_return,
       CASE WHEN count(step) > 1 THEN stddev_samp(step) END AS volatility, any_value(fall) AS max_drawdown
FROM steps JOIN falls USING (asset) GROUP BY asset
"""

_SERVING_ORDER = """price_timestamp DESC, collected_at DESC, source ASC NULLS LAST,
  btc_usd DESC NULLS LAST, btc_brl DESC NULLS LAST, usd_brl DESC NULLS LAST"""

RECENT_PRICES_SQL = f"""
SELECT price_timestamp, btc_usd, btc_brl, usd_brl, source, collected_at
FROM silver_prices WHERE asset = 'orecoin' ORDER BY {_SERVING_ORDER} LIMIT 1000
"""

SELECT_SERIES_SQL = f"SELECT price_timestamp, CAST(btc_usd AS DECIMAL(29,12)) AS value FROM ({RECENT_PRICES_SQL})"

LATEST_QUOTE_SQL = f"""
SELECT asset, price_timestamp, btc_usd, btc_brl, usd_brl FROM silver_prices
QUALIFY row_number() OVER (PARTITION BY asset ORDER BY {_SERVING_ORDER}) = 1
"""

ORDER_NEWEST_FIRST_SQL = """
SELECT row_number() OVER (ORDER BY price_timestamp DESC, asset, collected_at DESC, source ASC NULLS LAST,
                          btc_usd DESC NULLS LAST, btc_brl DESC NULLS LAST) AS position,
       asset, price_timestamp, btc_usd, btc_brl, source, collected_at
FROM silver_prices
"""

ISO_TIMESTAMPS_SQL = """
SELECT asset, strftime(price_timestamp AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS price_time, btc_usd, btc_brl, usd_brl, source,
       strftime(collected_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS collected_time
FROM silver_prices
"""
