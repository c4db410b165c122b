"""Requests judged by arrival, and the store they lead to.  All responses are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from quoteforge.jobs import schedule
from quoteforge.operators import arrivals, rollups, silver
from quoteforge.plans import monitoring
from quoteforge.schemas import GRANULARITIES, LANDED
from quoteforge.sources.lake import Lake

NOON = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
POINT = int(NOON.timestamp() * 1000) - 3_600_000


def minutes(n):
    return (NOON + dt.timedelta(minutes=n)).replace(tzinfo=None)


def log(spark, *given):
    """Arrivals from ``(minute, request_id, currency, price)``; a spot quote has no currency."""
    rows = []
    for number, (minute, request, currency, price) in enumerate(given):
        at = NOON + dt.timedelta(minutes=minute)
        payload = {"prices": [[POINT + request, price]]} if currency else {"coin": {"usd": price, "brl": 5 * price}}
        rows.append((number, at, request, "api", "market_chart" if currency else "simple_price", "coin", currency or "usd,brl", 1 if currency else None, at, json.dumps(payload)))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LANDED.fields)
    return spark.createDataFrame(rows, f"arrival_id long, arrived_at timestamp, {fields}")


@pytest.fixture()
def feed(spark):
    return log(
        spark,
        (0, 1, None, 2.0),  # exactly at a run, so it belongs to the next one
        (1, 2, None, -1.0),
        (2, 3, "usd", 2.0),
        (3, 3, "brl", 10.0),
        (4, 4, "brl", 10.0),
        (61, 4, "usd", 2.0),
        (90, 4, "usd", 2.0),  # delivered again
        (4, 5, "usd", 2.0),
        (70, 5, "brl", -1.0),
        (4, 6, "usd", 2.0),  # never completed
        (99, 1, None, 2.0),  # delivered again
    )


def rows(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_every_run_is_logged(spark, scratch, feed):
    lake = Lake(spark, scratch)
    _, history, figures = schedule.replay(lake, feed, "a")
    assert rows(figures) == [
        (minutes(5), "ingest_historical", "FAILURE", 1, 3),
        (minutes(5), "ingest_realtime", "FAILURE", 1, 1),
        (minutes(65), "ingest_historical", "SUCCESS", 1, 0),
        (minutes(75), "ingest_historical", "FAILURE", 0, 1),
    ]
    assert rows(arrivals.reopened(history).select("request_id", "first_judged_at", "reopened_at", "destination", "error_code", "usd_points")) == [
        (4, minutes(5), minutes(65), "raw_historical", None, 1),
        (5, minutes(5), minutes(75), "quarantine", "non_positive", 0),
    ]
    assert monitoring.recent_runs(spark, scratch).count() == 4


def test_a_second_run_adds_nothing_and_a_late_currency_completes(spark, scratch, feed):
    lake = Lake(spark, scratch)
    ids = lambda name: [r.id for r in lake.table(name).orderBy("id").collect()]
    for batch in ("a", "b"):
        schedule.replay(lake, feed, batch)
        assert (ids("raw_realtime"), ids("raw_historical"), ids("quarantine")) == ([1], [3, 4], [2, 5, 6])
    schedule.replay(lake, log(spark, (5000, 6, "brl", 10.0)), "c")
    assert (ids("raw_historical"), ids("quarantine")) == ([3, 4, 6], [2, 5])


def test_lineage_counts_every_row_once(spark, scratch, feed):
    lake = Lake(spark, scratch)
    schedule.replay(lake, feed, "a")
    bronze = lake.table("raw_realtime"), lake.table("raw_historical")
    lineage = rollups.rollup_lineage(silver.price_origins(*bronze))
    assert rows(lineage.filter("granularity = 'daily'").select("bronze_table", "bronze_id", "usd_rows", "brl_rows")) == [
        ("raw_historical", 3, 1, 1), ("raw_historical", 4, 1, 1), ("raw_realtime", 1, 1, 1),
    ]
    per_bucket = lineage.groupBy("granularity", "interval_timestamp").agg({"usd_rows": "sum"}).toDF("granularity", "at", "n")
    for name in GRANULARITIES:
        expected = rollups.rollup_at(silver.build_silver(*bronze), name).select("interval_timestamp", "records_count")
        assert rows(per_bucket.filter(per_bucket.granularity == name).select("at", "n")) == rows(expected)


def test_refresh_cost_counts_days_points_and_buckets(spark, feed):
    known = spark.createDataFrame([], "id long")
    spot, history = arrivals.judge_spot_arrivals(feed, known), arrivals.judge_history_arrivals(arrivals.history_responses(feed, known))
    stored = {"prices_aggregated_2h": rollups.rollup_at(silver.build_silver(None, spark.createDataFrame([], "id long, asset string, collected_at timestamp, payload string")), "2h")}
    found = rows(arrivals.rollup_refresh_cost(spot, history, stored))
    assert found == [("prices_aggregated_2h", minutes(-720), 5, 2, 0, 0)]
