"""Backfill and gap recovery.

``backfill`` loads landed price histories covering the last N days, then
rebuilds the layers and runs the quality report.  ``auto_recover`` asks the
recovery plan which assets need history (an empty series: every asset, 15
days; a recent gap over four hours: that asset, 7 days), loads it, and always
rebuilds and checks.  ``recover_until_healthy`` repeats that until no asset
needs history or no landed history can be loaded any more; each productive
round stores at least one new request, so the loop ends.  Its first round rebuilds everything; the next
ones rebuild the days that their new histories touch, which gives the same tables.

Histories are fetched by whatever collector lands them; these jobs only read
what has landed, and the recovery plan tells the collector what to fetch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteforge.functions import json as J
from quoteforge.functions.time import as_of_literal, micros
from quoteforge.jobs.ingest import metrics, new_history, store_history
from quoteforge.jobs.layers import rebuild_layers, refresh_after, run_quality_report
from quoteforge.jobs.runlog import log_finish, log_start, utc_now
from quoteforge.operators import gaps, ingest
from quoteforge.operators.audit import event_times
from quoteforge.sources.lake import Lake

BACKFILL_JOB = "backfill"
RECOVER_JOB = "auto_recover"
DEFAULT_BACKFILL_DAYS = 30


def parse_days(value, default: int = DEFAULT_BACKFILL_DAYS) -> int:
    """``days`` as an integer; absent or not convertible to an integer gives ``default``."""
    if value is None or isinstance(value, bool):
        return default
    try:
        if isinstance(value, float):
            return int(value) if value.is_integer() else default
        return int(str(value).strip())
    except (TypeError, ValueError):
        return default


def last_usd_point(usd_prices: Column) -> Column:
    """Latest timestamp among the items of a ``usd_prices`` JSON array text."""
    return F.array_max(event_times(J.as_array(J.parse(usd_prices))))


def cutoff(as_of: Column, days: Column) -> Column:
    return F.timestamp_micros(micros(as_of) - days.cast("long") * F.lit(86_400_000_000))


def load_history(lake: Lake, landed: DataFrame, batch: str, job_name: str, window_days: DataFrame | int, as_of: Column,
                 now: dt.datetime | None = None) -> DataFrame:
    """Store new landed history requests whose latest USD point lies in their window.

    ``window_days`` is a number of days for every asset, or a frame ``(asset,
    days)`` naming the assets to load and their window.  Rejected requests of
    those assets are quarantined; valid ones outside the window stay landed.
    Returns the staged judgment of the considered requests, with ``loaded``.
    """
    job_batch = f"{batch}-{job_name}"
    log_start(lake, job_name, job_batch, now or utc_now())
    try:
        new = new_history(lake, landed, job_batch)
        judged = ingest.judge_history(new)
        if isinstance(window_days, int):
            judged = judged.withColumn("window_days", F.lit(window_days))
        else:
            judged = judged.join(window_days.select("asset", F.col("days").alias("window_days")), "asset", "inner")
        in_window = last_usd_point(F.col("usd_prices")) >= cutoff(as_of, F.col("window_days"))
        judged = judged.withColumn("loaded", ~F.col("is_valid") | F.coalesce(in_window, F.lit(False)))
        staged = lake.write_stage(f"{job_batch}/judged", judged)
        considered = staged.filter("loaded")
        store_history(lake, considered, new, job_batch)
        log_finish(lake, job_name, job_batch, metrics(considered, "usd_points"))
    except Exception as err:
        log_finish(lake, job_name, job_batch, None, f"{type(err).__name__}: {err}")
        raise
    return staged


def backfill(lake: Lake, landed: DataFrame, batch: str, days=DEFAULT_BACKFILL_DAYS, as_of: str | dt.datetime | None = None,
             now: dt.datetime | None = None) -> DataFrame:
    """Load ``days`` of landed history, rebuild the layers, run the checks; return silver."""
    when = as_of_literal(as_of if as_of is not None else utc_now())
    load_history(lake, landed, batch, BACKFILL_JOB, parse_days(days), when, now)
    rebuild_layers(lake)
    return lake.table("silver_prices")


def _plan_days(plan: DataFrame, landed: DataFrame) -> DataFrame:
    """``(asset, days)`` to load: planned assets, or every landed asset when bootstrapping."""
    wanted = plan.filter(F.col("backfill_days").isNotNull())
    per_asset = wanted.filter(F.col("asset").isNotNull()).select("asset", F.col("backfill_days").alias("days"))
    # The plan has at most one bootstrap row (null asset); it applies to every landed asset.
    boot = wanted.filter(F.col("asset").isNull()).select("backfill_days").first()
    if boot is None:
        return per_asset
    every = landed.select("asset").dropDuplicates().withColumn("days", F.lit(int(boot["backfill_days"])))
    return per_asset.unionByName(every).groupBy("asset").agg(F.max("days").alias("days"))


def auto_recover(lake: Lake, landed: DataFrame, batch: str, as_of: str | dt.datetime | None = None,
                 now: dt.datetime | None = None, round_no: int | None = None) -> DataFrame:
    """Plan, load the history the plan asks for, then always rebuild and check.

    ``round_no`` counts repeated recoveries of one store; from the second on, only the days with new
    histories are rebuilt.  Returns the plan with, per asset, the history requests loaded and rejected.
    """
    when = as_of_literal(as_of if as_of is not None else utc_now())
    silver = lake.read("silver_prices")
    if silver is None:
        silver = lake.table("silver_prices")
    plan = lake.write_stage(f"{batch}-plan", gaps.recovery_plan(silver, when))
    staged = load_history(lake, landed, batch, RECOVER_JOB, _plan_days(plan, landed), when, now)
    if round_no is None or round_no == 1:
        rebuild_layers(lake, repeated=round_no is not None)
    else:
        refresh_after(lake, None, lake.read_batch("raw_historical", f"{batch}-{RECOVER_JOB}"), f"{batch}-refresh")
        run_quality_report(lake)
    counts = staged.filter("loaded").groupBy("asset").agg(
        F.count_if("is_valid").alias("requests_loaded"), F.count_if(~F.col("is_valid")).alias("requests_rejected")
    )
    return plan.join(counts, "asset", "left").fillna(0, subset=["requests_loaded", "requests_rejected"])


def recover_until_healthy(lake: Lake, landed: DataFrame, batch: str, as_of: str | dt.datetime | None = None,
                          now: dt.datetime | None = None) -> DataFrame:
    """Repeat ``auto_recover`` until every asset is healthy or nothing more can be loaded.

    Returns the final recovery plan with the round it was reached in.
    """
    when = as_of_literal(as_of if as_of is not None else utc_now())
    round_no = 0
    while True:
        round_no += 1
        result = auto_recover(lake, landed, f"{batch}-r{round_no}", as_of, now, round_no)
        final = lake.write_stage(f"{batch}-r{round_no}-after", gaps.recovery_plan(lake.table("silver_prices"), when))
        if final.filter("backfill_days is not null").isEmpty() or result.filter("requests_loaded > 0").isEmpty():
            return final.withColumn("rounds", F.lit(round_no))
