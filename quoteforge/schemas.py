"""Fixed schemas of the landed responses and the layer tables."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(24, 12)
RATE = T.DecimalType(29, 4)
ROLLUP_PRICE = T.DecimalType(15, 2)
ROLLUP_RATE = T.DecimalType(30, 4)

SPOT_SOURCE = "coingecko_realtime"
HISTORY_SOURCE = "coingecko_historical"
ACCEPTED_SOURCES = (SPOT_SOURCE, HISTORY_SOURCE)

SPOT_ENDPOINT = "simple_price"
HISTORY_ENDPOINT = "market_chart"

LANDED = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("asset", T.StringType()),
        T.StructField("vs_currency", T.StringType()),
        T.StructField("days", T.IntegerType()),
        T.StructField("collected_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)
LANDED_COLUMNS = [f.name for f in LANDED.fields]

RAW_REALTIME = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("collected_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
        T.StructField("processed", T.BooleanType()),
        T.StructField("asset", T.StringType()),
    ]
)

RAW_HISTORICAL = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("collected_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
        T.StructField("days", T.IntegerType()),
        T.StructField("processed", T.BooleanType()),
        T.StructField("asset", T.StringType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("collected_at", T.TimestampType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("rejected_payload", T.StringType()),
    ]
)

PIPELINE_LOGS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("records_processed", T.IntegerType()),
        T.StructField("records_failed_quality", T.IntegerType()),
        T.StructField("error_message", T.StringType()),
    ]
)

SILVER = T.StructType(
    [
        T.StructField("asset", T.StringType()),
        T.StructField("price_timestamp", T.TimestampType()),
        T.StructField("btc_usd", PRICE),
        T.StructField("btc_brl", PRICE),
        T.StructField("usd_brl", RATE),
        T.StructField("source", T.StringType()),
        T.StructField("collected_at", T.TimestampType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER.fields]

ROLLUP = T.StructType(
    [
        T.StructField("asset", T.StringType()),
        T.StructField("interval_timestamp", T.TimestampType()),
        T.StructField("avg_btc_usd", ROLLUP_PRICE),
        T.StructField("max_btc_usd", ROLLUP_PRICE),
        T.StructField("min_btc_usd", ROLLUP_PRICE),
        T.StructField("avg_btc_brl", ROLLUP_PRICE),
        T.StructField("avg_usd_brl", ROLLUP_RATE),
        T.StructField("records_count", T.LongType()),
    ]
)
ROLLUP_COLUMNS = [f.name for f in ROLLUP.fields]

# Stored layer tables and their schemas.
TABLES = {
    "raw_realtime": RAW_REALTIME,
    "raw_historical": RAW_HISTORICAL,
    "quarantine": QUARANTINE,
    "pipeline_logs": PIPELINE_LOGS,
    "silver_prices": SILVER,
    "prices_aggregated_2h": ROLLUP,
    "prices_aggregated_4h": ROLLUP,
    "prices_aggregated_daily": ROLLUP,
}

# Rollup granularities: name, stored table and bucket width in seconds.
GRANULARITIES = {
    "2h": ("prices_aggregated_2h", 7200),
    "4h": ("prices_aggregated_4h", 14400),
    "daily": ("prices_aggregated_daily", 86400),
}

# Layer each table belongs to.
LAYERS = {
    "raw_realtime": "bronze",
    "raw_historical": "bronze",
    "quarantine": "bronze",
    "pipeline_logs": "monitoring",
    "silver_prices": "silver",
    "prices_aggregated_2h": "gold",
    "prices_aggregated_4h": "gold",
    "prices_aggregated_daily": "gold",
}
