"""Audits, estimates and checks on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

from pyspark.sql import functions as F
from quoteforge.operators import audit, checks, ingest, rollups, serving, silver
from quoteforge.schemas import LANDED, SILVER

NOON = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
MS = int(NOON.timestamp() * 1000)
HISTORY = "id long, asset string, collected_at timestamp, payload string"


def at(seconds):
    return (NOON + dt.timedelta(seconds=seconds)).replace(tzinfo=None)


def history(spark, *given):
    """Stored histories from lists of ``(second, price)`` for USD and BRL."""
    series = lambda points: [[MS + 1000 * s, p] for s, p in points]
    made = [(i, "coin", NOON + dt.timedelta(seconds=i), json.dumps({"usd_prices": series(u), "brl_prices": series(b)})) for i, (u, b) in enumerate(given)]
    return spark.createDataFrame([*made, (99, "coin", NOON, "{")], HISTORY)


def test_history_audits(spark):
    stored = history(spark, ([(0, 2), (60, 3)], [(0, 10)]), ([(0, 2.0), (60, 4)], [(90, 11)]))
    spans = {r.id: tuple(r)[2:] for r in audit.history_event_span(stored).collect()}
    assert spans == {0: (at(0), at(60), 2, 1), 1: (at(0), at(90), 2, 1), 99: (None, None, 0, 0)}
    points = silver.explode_history(stored)
    assert [tuple(r)[1:] for r in audit.history_revisions(points).collect()] == [(at(60), 2, 2, Decimal(3), Decimal(4))]
    assert [tuple(r) for r in audit.unmatched_history_points(points).collect()] == [("coin", 4, 2, 2, 1)]


def test_quotes_meet_the_latest_history_point_before_them(spark):
    quotes = [(i, "coin", NOON + dt.timedelta(seconds=s), '{"coin":{"usd":3,"brl":15}}') for i, s in enumerate((-1, 0, 599, 600, 660, 661))]
    stored = history(spark, ([(0, 1), (60, 2)], []), ([(60, 4)], []))
    found = audit.realtime_backfill_divergence(spark.createDataFrame(quotes, HISTORY), stored).orderBy("id").collect()
    assert [(r.id, r.history_timestamp, r.rel_diff) for r in found] == [(1, at(0), 2.0), (2, at(60), -0.25), (3, at(60), -0.25), (4, at(60), -0.25)]


def prices(spark, *given):
    made = [("coin", NOON + dt.timedelta(seconds=s), None if p is None else Decimal(p), Decimal("1234567.895"), Decimal("5.3312"), source, NOON) for s, p, source in given]
    return spark.createDataFrame(made, SILVER)


def test_estimates_stay_within_their_error(spark):
    quotes = spark.range(20_000).select(F.concat(F.lit("a"), F.col("id") % 3000).alias("asset"), F.lit(NOON).alias("collected_at"))
    day = audit.approx_assets_per_day(quotes).first()
    assert day.quotes == 20_000 and abs(day.assets - 3000) <= 150
    series = spark.range(1, 1002).select(F.lit("coin").alias("asset"), F.lit(NOON).alias("price_timestamp"), F.col("id").cast("decimal(24,12)").alias("btc_usd"))
    found = audit.approx_daily_price_quantiles(series).first()
    assert found.n == 1001 and abs(found.p50_usd - 501) <= 10 and abs(found.p95_usd - 951) <= 10


def test_quotes_as_text(spark):
    row = serving.format_quote(serving.latest_quote(prices(spark, (5, "117937", "x")))).first()
    assert tuple(row) == ("coin", "$ 117,937.00", "R$ 1,234,567.90", "R$ 5.3312", "12:00:05")


def test_figures_of_an_ingest(spark):
    spot = [(i, "api", "simple_price", "coin", "usd,brl", None, NOON, text) for i, text in enumerate(['{"coin":{"usd":1,"brl":5}}', "{"])]
    landed = spark.createDataFrame(spot, LANDED)
    figures = ingest.ingest_metrics(ingest.judge_spot(landed), ingest.judge_history(landed.filter("false")))
    assert sorted(tuple(r) for r in figures.collect()) == [("ingest_historical", "SUCCESS", 0, 0), ("ingest_realtime", "FAILURE", 1, 1)]


def test_risk_of_a_series(spark):
    day = 86_400
    found = serving.asset_risk_report(prices(spark, (0, "7", "x"), (60, "10", "x"), (day, "20", "x"), (3 * day, "5", "x"), (4 * day, "10", "x"))).first()
    steps = [math.log(2), math.log(0.25), math.log(2)]
    mean = sum(steps) / 3
    assert (found.closes, found.total_return, found.max_drawdown) == (4, 0.0, 0.75)
    assert math.isclose(found.volatility, math.sqrt(sum((s - mean) ** 2 for s in steps) / 2))
    assert serving.asset_risk_report(prices(spark, (0, "7", "x"), (day, "8", "x"))).first().volatility is None


def plan(df):
    return df._jdf.queryExecution().optimizedPlan()


def test_quotes_do_not_meet_every_point_of_a_busy_asset(spark):
    stored = history(spark, ([(0, 1), (0, 2), (5, 0)], []), ([(0, 3)], []))
    quotes = spark.createDataFrame([(i, "coin", NOON + dt.timedelta(seconds=9), '{"coin":{"usd":3,"brl":15}}') for i in range(3)], HISTORY)
    found = audit.realtime_backfill_divergence(quotes, stored)
    assert sorted((r.id, r.history_usd) for r in found.collect()) == [(0, 3), (1, 3), (2, 3)]
    assert "Join" not in plan(found).toString()


def test_only_histories_are_counted_for_the_lineage(spark):
    made = [("coin", NOON, "raw_realtime", 1, 1), ("coin", NOON, "raw_historical", 2, 3), ("coin", NOON + dt.timedelta(hours=3), "raw_historical", 2, 2)]
    found = rollups.rollup_lineage(spark.createDataFrame(made, "asset string, price_timestamp timestamp, bronze_table string, usd_id long, brl_id long"))
    daily = found.filter("granularity = 'daily'").select("bronze_id", "usd_rows", "brl_rows")
    assert sorted(map(tuple, daily.collect())) == [(1, 1, 1), (2, 2, 1), (3, 0, 1)] and found.count() == 10
    histories, quotes = (plan(found).children().apply(i).toString() for i in range(2))
    assert "Aggregate" in histories and "Aggregate" not in quotes


def test_candidates_carry_only_what_decides_and_is_kept(spark):
    quotes = spark.createDataFrame([(1, "coin", NOON, '{"coin":{"usd":3,"brl":15}}')], HISTORY)
    assert silver.spot_candidates(quotes).schema["spot"].dataType.names == ["collected_at", "id", "btc_usd", "btc_brl"]


def test_coarser_rollups_share_the_sums_of_the_finest(spark):
    at = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    # The mean of all three is exactly 1.005, which rounds up.
    prices = ["1.004", "1.004", "1.007"]
    series = [("a", at + dt.timedelta(hours=h), Decimal(p), None, None, "s", at) for h, p in zip((0, 1, 2), prices)]
    found = rollups.all_rollups(spark.createDataFrame(series, "asset string, price_timestamp timestamp, btc_usd decimal(24,12), btc_brl decimal(24,12), usd_brl decimal(29,4), source string, collected_at timestamp"))
    assert {(r.granularity, r.interval_timestamp.hour, r.avg_btc_usd, r.avg_btc_brl, r.records_count) for r in found.collect()} >= {("daily", 0, Decimal("1.01"), None, 3), ("4h", 0, Decimal("1.01"), None, 3)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.rindex("Aggregate")


def test_known_prices_alone_are_not_compared_again(spark):
    at = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    quotes = spark.createDataFrame(
        [(i, at + dt.timedelta(milliseconds=i), f'{{"a": {{"usd": {i}, "brl": {5 * i}}}}}', False, "a") for i in (1, 2, 1500)],
        "id long, collected_at timestamp, payload string, processed boolean, asset string",
    )
    known = spark.createDataFrame(silver.best_candidates(quotes, None).collect(), silver.best_candidates(quotes, None).schema)
    built = silver.build_silver(None, None, known)
    assert sorted(built.collect()) == sorted(silver.build_silver(quotes, None).collect())
    assert "Aggregate" not in built._jdf.queryExecution().optimizedPlan().toString()
