"""Golden case: a handful of spot quotes and two overlapping histories, bronze to gold.

All rows are made up for the test.  They cover the latest-collection rule,
the bucket edges, exact-half rounding, a newer invalid quote that must not hide
an older valid one, history replacing a quote in the same second, a 1 ms
mismatch between USD and BRL points, and a revised history point.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from quoteforge.functions.time import as_of_literal
from quoteforge.operators import gaps, rollups, silver
from quoteforge.schemas import RAW_HISTORICAL, RAW_REALTIME

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def wall(text: str) -> dt.datetime:
    """UTC wall-clock time as the session (pinned to UTC) returns it."""
    return dt.datetime.fromisoformat(text)


def spot(i, at, usd, brl):
    return (i, ts(at), f'{{"bitcoin":{{"usd":{usd},"brl":{brl}}}}}', False, "bitcoin")


SPOT = [
    spot(1, "2026-04-26 12:00:00.100", "117937", "628748"),
    spot(2, "2026-04-26 12:00:00.900", "118000", "629000"),
    spot(3, "2026-04-26 13:59:59.999", "100000", "533124.96"),
    spot(4, "2026-04-26 14:00:00.000", "100000", "533125"),
    spot(5, "2026-04-26 14:00:00.500", "-1", "600000"),
    spot(6, "2026-04-26 18:00:00.250", "70000", "350000"),
    spot(7, "2026-04-27 00:00:00.000", "117937", "628748"),
]

HIST = [
    (
        1,
        ts("2026-04-26 22:00:00"),
        '{"usd_prices":[[1777226400000,78000],[1777233625299,78100.5],[1777237256720,78090.25],[1777240000001,78050]],'
        '"brl_prices":[[1777226400000,390000],[1777233625299,390934.75],[1777237256720,390879.31],[1777240000002,390800]],"days":1}',
        1,
        False,
        "bitcoin",
    ),
    (
        2,
        ts("2026-04-27 01:00:00"),
        '{"usd_prices":[[1777237256720,78095]],"brl_prices":[[1777237256720,390900]],"days":1}',
        1,
        False,
        "bitcoin",
    ),
]

EXPECTED_SILVER = [
    ("2026-04-26 12:00:00", "118000", "629000", "5.3305", "coingecko_realtime", "2026-04-26 12:00:00.900"),
    ("2026-04-26 13:59:59", "100000", "533124.96", "5.3312", "coingecko_realtime", "2026-04-26 13:59:59.999"),
    ("2026-04-26 14:00:00", "100000", "533125", "5.3313", "coingecko_realtime", "2026-04-26 14:00:00"),
    ("2026-04-26 18:00:00", "78000", "390000", "5.0000", "coingecko_historical", "2026-04-26 22:00:00"),
    ("2026-04-26 20:00:25.299", "78100.5", "390934.75", "5.0055", "coingecko_historical", "2026-04-26 22:00:00"),
    ("2026-04-26 21:00:56.720", "78095", "390900", "5.0054", "coingecko_historical", "2026-04-27 01:00:00"),
    ("2026-04-27 00:00:00", "117937", "628748", "5.3312", "coingecko_realtime", "2026-04-27 00:00:00"),
]

EXPECTED_GOLD = {
    "2h": [
        ("2026-04-26 12:00", "109000.00", "118000.00", "100000.00", "581062.48", "5.3309", 2),
        ("2026-04-26 14:00", "100000.00", "100000.00", "100000.00", "533125.00", "5.3313", 1),
        ("2026-04-26 18:00", "78000.00", "78000.00", "78000.00", "390000.00", "5.0000", 1),
        ("2026-04-26 20:00", "78097.75", "78100.50", "78095.00", "390917.38", "5.0055", 2),
        ("2026-04-27 00:00", "117937.00", "117937.00", "117937.00", "628748.00", "5.3312", 1),
    ],
    "4h": [
        ("2026-04-26 12:00", "106000.00", "118000.00", "100000.00", "565083.32", "5.3310", 3),
        ("2026-04-26 16:00", "78000.00", "78000.00", "78000.00", "390000.00", "5.0000", 1),
        ("2026-04-26 20:00", "78097.75", "78100.50", "78095.00", "390917.38", "5.0055", 2),
        ("2026-04-27 00:00", "117937.00", "117937.00", "117937.00", "628748.00", "5.3312", 1),
    ],
    "daily": [
        ("2026-04-26 00:00", "92032.58", "118000.00", "78000.00", "477847.45", "5.1673", 6),
        ("2026-04-27 00:00", "117937.00", "117937.00", "117937.00", "628748.00", "5.3312", 1),
    ],
}


@pytest.fixture(scope="module")
def bronze(spark):
    rt = spark.createDataFrame(SPOT, RAW_REALTIME)
    hist = spark.createDataFrame(HIST, RAW_HISTORICAL)
    return rt, hist


@pytest.fixture(scope="module")
def built(bronze):
    rt, hist = bronze
    return silver.build_silver(rt, hist)


def test_silver_matches_golden(built):
    got = sorted(
        (r.price_timestamp, r.btc_usd, r.btc_brl, r.usd_brl, r.source, r.collected_at) for r in built.collect()
    )
    want = sorted(
        (wall(a), Decimal(b), Decimal(c), Decimal(d), e, wall(f)) for a, b, c, d, e, f in EXPECTED_SILVER
    )
    assert [(g[0], g[1], g[2], g[3], g[4], g[5]) for g in got] == want
    assert all(r.asset == "bitcoin" for r in built.collect())


@pytest.mark.parametrize("granularity", ["2h", "4h", "daily"])
def test_rollups_match_golden(built, granularity):
    got = sorted(
        (
            r.interval_timestamp,
            r.avg_btc_usd,
            r.max_btc_usd,
            r.min_btc_usd,
            r.avg_btc_brl,
            r.avg_usd_brl,
            r.records_count,
        )
        for r in rollups.rollup_at(built, granularity).collect()
    )
    want = sorted(
        (wall(a), Decimal(b), Decimal(c), Decimal(d), Decimal(e), Decimal(f), n)
        for a, b, c, d, e, f, n in EXPECTED_GOLD[granularity]
    )
    assert got == want


def test_consecutive_gaps_of_golden_series(built):
    pairs = gaps.consecutive_gaps(built, as_of_literal("2026-04-27 02:00:00"))
    diffs = sorted(r.diff_seconds for r in pairs.collect())
    assert diffs == sorted([7199.0, 1.0, 14400.0, 7225.299, 3631.421, 10743.28])


def test_join_fanout_is_visible_in_align_currencies(bronze):
    _, hist = bronze
    aligned = silver.align_currencies(silver.explode_history(hist))
    # 2 matched points of payload 1 alone, plus the revised point matched 2 x 2 ways.
    assert aligned.count() == 2 + 4


def test_rollup_counts_sum_to_silver_rows(built):
    n = built.count()
    for g in ("2h", "4h", "daily"):
        assert rollups.rollup_at(built, g).groupBy().sum("records_count").first()[0] == n
