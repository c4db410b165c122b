"""Spark plans against literal row-by-row versions of the same rules (see ``bruteforce``)."""

from __future__ import annotations

import datetime as dt

import bruteforce
import pytest
from support import data_dir

from quoteforge.operators import silver, validation
from quoteforge.sources.lake import read_table


def _naive(t):
    if t is not None and t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def test_stored_spot_rules_match_literal_rules(spark):
    rt = read_table(spark, data_dir("sf0.01"), "raw_realtime")
    rows = validation.with_spot_error(rt.select("payload", "asset"), out="e").collect()
    bad = [r for r in rows if ((r.e.error_code, r.e.error_field) if r.e else (None, None)) != bruteforce.spot_rule(r.payload, r.asset)]
    assert not bad, [(r.payload, r.asset) for r in bad[:5]]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_build_silver_matches_join_then_rank(spark, sf):
    folder = data_dir(sf)
    rt = read_table(spark, folder, "raw_realtime")
    hist = read_table(spark, folder, "raw_historical")
    got = {
        (r.asset, r.price_timestamp, r.btc_usd, r.btc_brl, r.usd_brl, r.source, r.collected_at)
        for r in silver.build_silver(rt, hist).collect()
    }
    rt_rows = [dict(r.asDict(), collected_at=_naive(r.collected_at)) for r in rt.collect()]
    hist_rows = [dict(r.asDict(), collected_at=_naive(r.collected_at)) for r in hist.collect()]
    want = bruteforce.build_silver(rt_rows, hist_rows)
    assert got == want, (sorted(got - want)[:3], sorted(want - got)[:3])


def test_explode_history_matches_literal_points(spark):
    hist = read_table(spark, data_dir("odd"), "raw_historical")
    got = {(r.id, r.currency, r.pos, r.price_timestamp, r.price) for r in silver.explode_history(hist).collect()}
    want = {
        (r.id, cur, pos, t, p)
        for r in hist.collect()
        for cur, pos, t, p in bruteforce.points(r.payload)
    }
    assert got == want


def test_silver_does_not_depend_on_input_order_or_partitioning(spark):
    folder = data_dir("sf0.001")
    rt = read_table(spark, folder, "raw_realtime")
    hist = read_table(spark, folder, "raw_historical")
    a = set(silver.build_silver(rt, hist).collect())
    b = set(silver.build_silver(rt.repartition(13).orderBy("payload"), hist.repartition(3)).collect())
    assert a == b
