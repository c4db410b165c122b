"""Recovery decisions for small series made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from quoteforge.functions.time import as_of_literal
from quoteforge.operators import gaps
from quoteforge.schemas import SILVER

AS_OF = "2026-04-27 02:00:00"
GOLDEN = [
    "2026-04-26 12:00:00",
    "2026-04-26 13:59:59",
    "2026-04-26 14:00:00",
    "2026-04-26 18:00:00",
    "2026-04-26 20:00:25.299",
    "2026-04-26 21:00:56.720",
    "2026-04-27 00:00:00",
]

CASES = [
    ([], "bootstrap", 15),
    (GOLDEN, "healthy", None),
    (["2026-04-26 00:00:00", "2026-04-26 04:00:00.001"], "gap", 7),
    (["2026-04-23 23:00:00", "2026-04-26 01:00:00"], "gap", 7),
    (["2026-04-01 00:00:00", "2026-04-02 00:00:00"], "insufficient_data", None),
    (["2026-04-19 00:00:00", "2026-04-26 00:00:00"], "insufficient_data", None),
    (["2026-04-21 00:00:00", "2026-04-21 00:05:00"], "healthy", None),
]


def series(spark, times):
    rows = [
        ("bitcoin", dt.datetime.fromisoformat(t).replace(tzinfo=dt.timezone.utc), None, None, None, "coingecko_realtime",
         dt.datetime.fromisoformat(t).replace(tzinfo=dt.timezone.utc))
        for t in times
    ]
    return spark.createDataFrame(rows, SILVER)


@pytest.mark.parametrize("times,reason,days", CASES)
def test_recovery_plan_cases(spark, times, reason, days):
    plan = gaps.recovery_plan(series(spark, times), as_of_literal(AS_OF)).collect()
    assert len(plan) == 1
    assert (plan[0].reason, plan[0].backfill_days) == (reason, days)


def test_gap_reports_the_longest_pair(spark):
    plan = gaps.recovery_plan(series(spark, ["2026-04-26 00:00:00", "2026-04-26 04:00:00.001"]), as_of_literal(AS_OF)).first()
    assert plan.diff_seconds == pytest.approx(14400.001)
    assert plan.gap_start == dt.datetime(2026, 4, 26, 0, 0)


def test_largest_gap_ties_go_to_earliest(spark):
    times = ["2026-04-26 00:00:00", "2026-04-26 01:00:00", "2026-04-26 02:00:00"]
    best = gaps.largest_gap(series(spark, times), as_of_literal(AS_OF)).first()
    assert best.price_timestamp == dt.datetime(2026, 4, 26, 0, 0)
    assert best.hours == 1.0


def test_long_gaps_ignores_repeats_and_open_end(spark):
    times = ["2026-04-20 00:00:00", "2026-04-20 00:00:00", "2026-04-20 06:00:00", "2026-04-20 07:00:00"]
    found = gaps.long_gaps(series(spark, times)).collect()
    assert [(r.diff_seconds, r.hours) for r in found] == [(21600.0, 6.0)]
