"""Jobs over an arrival log: responses with the moment each one landed.

They judge what has arrived as the five-minute schedule would have, in one pass over all
runs, and store the verdicts: valid requests go to bronze, rejected ones to quarantine,
and one row per run and job to the run log.  Requests that still lack a currency stay
open, so a response at any later time completes them.  Running a job again on the
resulting store adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteforge.jobs.ingest import OPEN_HISTORY, metrics, store_history, store_spot
from quoteforge.jobs.layers import rebuild_layers
from quoteforge.jobs.recovery import cutoff, last_usd_point
from quoteforge.jobs.runlog import log_finish, log_runs, log_start, utc_now
from quoteforge.operators import arrivals as arrived
from quoteforge.operators import ingest, serving
from quoteforge.schemas import LANDED
from quoteforge.sources.lake import Lake

LOAD_JOB = "load_history"
MAX_LOAD_DAYS = 60


def stored_ids(lake: Lake, batch: str) -> DataFrame:
    """Ids that the store held before ``batch``."""
    return ingest.stored_ids(*[lake.table_before(name, batch) for name in ("raw_realtime", "raw_historical", "quarantine")])


def _responses(lake: Lake, arrivals: DataFrame, batch: str) -> DataFrame:
    return arrived.history_responses(arrivals, stored_ids(lake, batch), lake.table_before(OPEN_HISTORY, batch, LANDED))


def replay(lake: Lake, arrivals: DataFrame, batch: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ingest an arrival log as batch ``batch``; returns the judged spot and history requests and the figures of all runs."""
    responses = _responses(lake, arrivals, batch)
    spot = lake.write_stage(f"{batch}/spot", arrived.judge_spot_arrivals(arrivals, stored_ids(lake, batch)))
    history = lake.write_stage(f"{batch}/history", arrived.judge_history_arrivals(responses))
    figures = lake.write_stage(f"{batch}/runs", arrived.run_figures(spot, history))
    store_spot(lake, spot, f"{batch}-rt")
    store_history(lake, history, responses, f"{batch}-hist")
    log_runs(lake, figures, batch)
    return spot, history, figures


def serve_cycle(lake: Lake, arrivals: DataFrame, batch: str) -> DataFrame:
    """One full cycle: ingest what has arrived, rebuild and check all layers, serve each asset's latest quote and day range."""
    replay(lake, arrivals, batch)
    rebuild_layers(lake)
    return serving.latest_with_day_range(lake.table("silver_prices"), lake.table("prices_aggregated_daily"))


def load_arrived_history(lake: Lake, arrivals: DataFrame, batch: str, days: int, as_of: Column, now: dt.datetime | None = None) -> DataFrame:
    """Bring arrived histories of the last ``days`` (1 to 60) into bronze; silver and the rollups stay as they are.

    Returns one row per request with its ``destination``.  Valid requests whose latest USD
    point is older are ``outside_window`` and stored nowhere.
    """
    if type(days) is not int or not 1 <= days <= MAX_LOAD_DAYS:
        raise ValueError(f"days must be a whole number from 1 to {MAX_LOAD_DAYS}, not {days!r}")
    log_start(lake, LOAD_JOB, batch, now or utc_now())
    try:
        responses = _responses(lake, arrivals, batch)
        judged = arrived.judge_history_arrivals(responses).withColumn("last_point", F.when(F.col("is_valid"), last_usd_point(F.col("usd_prices"))))
        inside = F.coalesce(F.col("last_point") >= cutoff(as_of, F.lit(days)), F.lit(False))
        destination = F.when(~F.col("is_valid"), "quarantine").when(inside, "raw_historical").otherwise("outside_window")
        staged = lake.write_stage(f"{batch}/history", judged.withColumn("destination", destination))
        loaded = staged.filter("destination != 'outside_window'")
        store_history(lake, loaded, responses, batch)
        log_finish(lake, LOAD_JOB, batch, metrics(loaded, "usd_points"))
    except Exception as err:
        log_finish(lake, LOAD_JOB, batch, None, f"{type(err).__name__}: {err}")
        raise
    return staged.select("request_id", "asset", "destination", "error_code", "last_point")
