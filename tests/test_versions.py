"""Replaced tables keep their last complete version, and queries read only the days they need.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from quoteforge.operators.rollups import rollup
from quoteforge.plans import rollups
from quoteforge.schemas import SILVER
from quoteforge.sources.lake import Lake, init_layers, register_layers

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def series(spark, days, price=1):
    """Three prices a day of two assets; the second one is only quoted on the first five days."""
    at = [(asset, START + dt.timedelta(days=day, hours=8 * part)) for day in range(days) for part in range(3) for asset in ("coin", "old") if asset == "coin" or day < 5]
    return spark.createDataFrame([(asset, time, Decimal(price), Decimal(5), Decimal(5), "coingecko_realtime", time) for asset, time in at], SILVER)


def test_recent_buckets_of_a_stored_rollup(spark, scratch):
    Lake(spark, scratch).replace("prices_aggregated_2h", rollup(series(spark, 300), 7200), "interval_timestamp")
    found = rollups.recent_rollups(spark, scratch, "2h", "coin").collect()
    assert len(found) == 500 and found[0].interval_timestamp > found[-1].interval_timestamp and "PartitionFilters: [isnotnull(event_date" in plan_of(rollups.recent_rollups(spark, scratch, "2h", "coin"))


def plan_of(df):
    return df._jdf.queryExecution().toString()


def test_averages_are_rounded_once(spark):
    just_under = [("1.005",)] * 30_000 + [("1.004999",)]
    prices = spark.createDataFrame(just_under, "price string").selectExpr("'coin' asset", "timestamp'2026-01-01' price_timestamp", "cast(price as decimal(24,12)) btc_usd", "-cast(price as decimal(24,12)) btc_brl", "cast(5 as decimal(29,4)) usd_brl")
    made = rollup(prices, 7200).first()
    assert (made.avg_btc_usd, made.avg_btc_brl, made.max_btc_usd) == (Decimal("1.00"), Decimal("-1.00"), Decimal("1.01"))


def test_layers_are_schemas_of_the_catalog(spark, scratch):
    lake = Lake(spark, f"{scratch}/store")
    init_layers(lake)
    for _ in range(2):
        register_layers(lake, "test_")
        assert {"test_bronze", "test_silver", "test_gold", "test_monitoring"} <= {r.namespace for r in spark.sql("SHOW SCHEMAS").collect()}
        assert spark.table("test_bronze.raw_realtime").count() == 0 and not spark.catalog.tableExists("test_silver.silver_prices")
    lake.append("raw_realtime", spark.createDataFrame([(1, START, "{}", False, "coin")], lake.table("raw_realtime").schema), "a")
    lake.replace("prices_aggregated_2h", rollup(series(spark, 1), 86400), "interval_timestamp")
    register_layers(lake, "test_")
    assert spark.table("test_bronze.raw_realtime").columns == lake.table("raw_realtime").columns
    assert spark.table("test_bronze.raw_realtime").count() == 1 and spark.table("test_gold.prices_aggregated_2h").count() == 2
