"""What jobs write to a store is what its queries read.  All responses are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from quoteforge.jobs import  runs
from quoteforge.plans import monitoring, serving
from quoteforge.schemas import LANDED, TABLES
from quoteforge.sources.landed import write_landed
from quoteforge.sources.lake import BASE_TABLES, Lake, init_layers, read_table

NOON = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)
POINT = int(NOON.timestamp() * 1000) - 3_600_000


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def responses(spark, *given):
    made = [
        {"source": "api", "asset": "coin", "collected_at": NOON + dt.timedelta(seconds=i)} | one for i, one in enumerate(given)
    ]
    return spark.createDataFrame([tuple(one.get(c) for c in LANDED.names) for one in made], LANDED)


def spot(request, usd):
    return {"request_id": request, "endpoint": "simple_price", "vs_currency": "usd,brl", "payload": json.dumps({"coin": {"usd": usd, "brl": 5 * usd}})}


def history(request, currency, price, **changed):
    return {"request_id": request, "endpoint": "market_chart", "vs_currency": currency, "days": 1, "payload": json.dumps({"prices": [[POINT + request, price]]})} | changed


def test_queries_see_what_jobs_wrote(spark, scratch):
    store = f"{scratch}/store"
    assert set(init_layers(Lake(spark, store))) == set(BASE_TABLES)
    assert init_layers(Lake(spark, store)) == []
    assert all(read_table(spark, store, name).count() == 0 for name in TABLES)
    for batch, price in (("1", 2.0), ("2", 3.0)):
        write_landed(responses(spark, *[spot(i, price) for i in range(int(batch))]), f"{scratch}/landed-{batch}", 1)
        runs.ingest_realtime(spark, store, root=store, batch=batch, landed=f"{scratch}/landed-{batch}", fmt="json")
        runs.rebuild_layers(spark, store, root=store)
    assert [float(r.btc_usd) for r in serving.latest_quote(spark, store).collect()] == [3.0]
    assert [(r.job_name, r.status, r.records_processed) for r in monitoring.recent_runs(spark, store).collect()] == [("ingest_realtime", "SUCCESS", 1)] * 2
    assert read_table(spark, store, "raw_realtime").count() == 2
