"""The fewest histories that close all gaps, against trying every choice.  All times are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

from quoteforge.operators.backfills import fewest_backfills, fewest_cover


def open_time(gaps, histories):
    return {t for a, b in gaps for t in range(a, b)} - {t for a, b, _ in histories for t in range(a, b)}


def test_no_smaller_choice_covers_as_much():
    draw = random.Random(6)
    for _ in range(300):
        edges = sorted(draw.sample(range(40), 2 * draw.randint(1, 4)))
        gaps = list(zip(edges[::2], edges[1::2]))
        histories = sorted((a, a + draw.randint(0, 12), i) for i, a in enumerate(draw.choices(range(36), k=draw.randint(0, 7))))
        uncovered, chosen = fewest_cover(gaps, histories)
        rest = open_time(gaps, histories)
        assert uncovered == len(rest) and open_time(gaps, [h for h in histories if h[2] in chosen]) == rest
        assert all(open_time(gaps, few) != rest for n in range(len(chosen)) for few in combinations(histories, n))


def test_choice_by_asset(spark):
    at = lambda hour: dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)
    gaps = spark.createDataFrame([("coin", at(0), at(10)), ("coin", at(20), at(30)), ("other", at(0), at(5))], "asset string, gap_start timestamp, gap_end timestamp")
    histories = [(1, "coin", at(-5), at(6)), (2, "coin", at(-5), at(4)), (3, "coin", at(5), at(25)), (4, "coin", at(6), at(9)), (5, "coin", at(12), at(18)), (6, "third", at(0), at(50))]
    windows = spark.createDataFrame(histories, "request_id long, asset string, window_start timestamp, window_end timestamp")
    found = {r.asset: tuple(r)[1:] for r in fewest_backfills(gaps, windows).collect()}
    assert found == {"coin": (2, 72_000.0, 18_000.0, 2, [1, 3]), "other": (1, 18_000.0, 18_000.0, 0, [])}
