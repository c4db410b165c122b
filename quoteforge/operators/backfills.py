"""Which landed histories close the gaps of a series, with as few of them as possible.

A history covers the time from its first to its last USD point.  Walking along an asset's
gaps, the first moment that is still open needs some history that covers it, and the one that
reaches furthest is never worse than another.  So taking it each time gives the least number.

How it scales.  Only histories that meet a gap take part, found by a join on shared days, and of those
that start at the same moment only the longest.  An asset's gaps and histories are then a short
list of times and ids, which one task walks once in order.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteforge.functions.time import micros
from quoteforge.operators.gaps import gap_overlaps

CHOICE = "asset string, gaps long, gap_seconds double, uncovered_seconds double, histories long, request_ids array<long>"


def fewest_cover(gaps: list[tuple[int, int]], histories: list[tuple[int, int, int]]) -> tuple[int, list[int]]:
    """The time in ``gaps`` that no history covers, and the fewest histories that cover the rest.

    Gaps are disjoint ``(start, end)`` in order; histories are ``(start, end, id)`` sorted by start.
    """
    chosen: list[int] = []
    uncovered, covered_to, furthest, at = 0, None, None, 0
    for start, end in gaps:
        now = start if covered_to is None else max(start, covered_to)
        while now < end:
            while at < len(histories) and histories[at][0] <= now:
                reach = (histories[at][1], histories[at][2])
                furthest = reach if furthest is None else max(furthest, reach)
                at += 1
            if furthest is not None and furthest[0] > now:
                now = covered_to = furthest[0]
                chosen.append(furthest[1])
            else:
                following = min(end, histories[at][0]) if at < len(histories) else end
                uncovered += following - now
                now = following
    return uncovered, chosen


def _choose(key: tuple, rows: pa.Table) -> pa.Table:
    given = sorted((r["start"], r["end"], r["request_id"]) for r in rows.to_pylist() if r["request_id"] is not None)
    gaps = sorted((r["start"], r["end"]) for r in rows.to_pylist() if r["request_id"] is None)
    uncovered, chosen = fewest_cover(gaps, given)
    made = {"asset": key[0].as_py(), "gaps": len(gaps), "gap_seconds": sum(b - a for a, b in gaps) / 1e6, "uncovered_seconds": uncovered / 1e6, "histories": len(chosen), "request_ids": chosen}
    return pa.Table.from_pylist([made], pa.schema([("asset", pa.string()), ("gaps", pa.int64()), ("gap_seconds", pa.float64()), ("uncovered_seconds", pa.float64()), ("histories", pa.int64()), ("request_ids", pa.list_(pa.int64()))]))


def fewest_backfills(gaps: DataFrame, histories: DataFrame) -> DataFrame:
    """For each asset with gaps, the fewest histories that close all that histories can close.

    ``gaps`` has ``asset``, ``gap_start`` and ``gap_end``; ``histories`` has ``request_id``, ``asset``,
    ``window_start`` and ``window_end``.  ``uncovered_seconds`` is the gap time that no history covers.
    """
    meeting = gap_overlaps(gaps, histories).select("request_id").distinct()
    useful = histories.join(meeting, "request_id", "left_semi").groupBy("asset", micros("window_start").alias("start"))
    useful = useful.agg(F.max(F.struct(micros("window_end").alias("end"), "request_id")).alias("best")).select("asset", "start", "best.end", "best.request_id")
    open_time = gaps.select("asset", micros("gap_start").alias("start"), micros("gap_end").alias("end"), F.lit(None).cast("long").alias("request_id"))
    return open_time.unionByName(useful.join(gaps.select("asset").distinct(), "asset", "left_semi")).groupBy("asset").applyInArrow(_choose, CHOICE)
