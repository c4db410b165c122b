"""Values at the edges of rounding, and tables that are missing or broken."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from quoteforge.functions.time import as_of_literal
from quoteforge.jobs import runs
from quoteforge.operators import checks, gaps, rollups, serving
from quoteforge.plans import gaps as gap_plans

SILVER = "asset string, price_timestamp timestamp, btc_usd decimal(24,12), btc_brl decimal(24,12), usd_brl decimal(29,4), source string, collected_at timestamp"
NOON = dt.datetime(2026, 3, 1, 12)


def series(spark, rates, asset="coin", step=1):
    rows = [(asset, NOON + dt.timedelta(seconds=i * step), Decimal(1), Decimal(5), Decimal(r), "manual", NOON) for i, r in enumerate(rates)]
    return spark.createDataFrame(rows, SILVER)


def test_hours_round_once(spark):
    row = spark.range(1).select(gaps.hours(F.lit(18017.999)).alias("h"), gaps.hours(F.lit(18018.0)).alias("g")).first()
    assert (row.h, row.g) == (5.0, 5.01)


def test_average_rate_rounds_once(spark):
    # 10,000 of 20,001 rates lie one step higher: the mean is just under half a step.
    rates = spark.range(20001).select(
        F.lit("coin").alias("asset"), F.lit(NOON).alias("price_timestamp"), F.lit(1).cast("decimal(24,12)").alias("btc_usd"),
        F.lit(5).cast("decimal(24,12)").alias("btc_brl"), F.when(F.col("id") < 10000, 5.0001).otherwise(5.0).cast("decimal(29,4)").alias("usd_brl"),
    )
    assert rollups.rollup_at(rates, "2h").first().avg_usd_brl == Decimal("5.0000")


def test_outliers_keep_all_digits_and_skip_days_without_a_rate(spark):
    found = checks.fx_outliers(series(spark, ["5.3299", "5.3299", "6.0297"])).collect()
    assert [abs(r.rel_dev - 0.6998 / 5.3299) < 1e-12 for r in found] == [True]
    assert checks.fx_outliers(series(spark, ["0", "0", "1"])).count() == 0


def test_positions_have_no_gap_with_or_without_exchange_reuse(spark):
    rows = series(spark, ["5"] * 500, step=7).unionByName(series(spark, ["5"] * 300, "other", step=11))
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        found = serving.order_newest_first(rows).orderBy("position").collect()
        assert [r.position for r in found] == list(range(1, 801))
        assert all(a.price_timestamp >= b.price_timestamp for a, b in zip(found, found[1:]))
    spark.conf.unset("spark.sql.exchange.reuse")


def test_recovery_plan_without_a_silver_table(spark, scratch):
    assert gap_plans.recovery_plan(spark, scratch).columns == gaps.recovery_plan(series(spark, ["5"]), as_of_literal("2026-04-01 00:00:00")).columns
    assert gap_plans.recovery_plan(spark, scratch).count() == 1


def test_broken_lines_are_rejected_once(spark, scratch):
    """Responses made up for the test: one good, one cut off, one with a text where a number belongs."""
    good = {"request_id": 1, "source": "api", "endpoint": "simple_price", "asset": "coin", "vs_currency": "usd,brl", "collected_at": "2026-03-01T12:00:00.000000Z", "payload": '{"coin":{"usd":1.5,"brl":7.5}}'}
    lines = [json.dumps(good), json.dumps(good)[:60], json.dumps(good | {"request_id": "two"})]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{scratch}/landed")
    for batch in ("1", "2"):
        runs.ingest_realtime(spark, f"{scratch}/none", root=f"{scratch}/lake", batch=batch, landed=f"{scratch}/landed", fmt="json")
    assert [r.id for r in spark.read.parquet(f"{scratch}/lake/raw_realtime.parquet").collect()] == [1]
    rejected = spark.read.parquet(f"{scratch}/lake/quarantine.parquet")
    assert sorted(r.rejected_payload for r in rejected.collect()) == sorted(lines[1:])
    assert all(r.error_message.startswith("malformed_json") for r in rejected.collect())
