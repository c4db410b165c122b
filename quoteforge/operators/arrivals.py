"""Judging responses by the moment they arrived, as a fixed ingest schedule would have met them.

Runs happen every five minutes, and a response belongs to the first run after its
arrival.  If a response arrives more than once, only the first arrival counts.  A
history request needs a USD and a BRL response.  If they belong to different runs, it is
incomplete at the first of these and judged as a whole at the second.

All runs are judged in one pass: the run is a column, not a loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteforge.functions.time import floor_to, plus_seconds, utc_day
from quoteforge.operators.ingest import HISTORICAL_JOB, REALTIME_JOB, historical_bronze_rows, realtime_bronze_rows, unstored
from quoteforge.operators.silver import explode_history
from quoteforge.operators.validation import judge_history_requests, with_spot_error
from quoteforge.schemas import GRANULARITIES, HISTORY_ENDPOINT, SPOT_ENDPOINT

RUN_SECONDS = 300


def run_of(arrived_at: Column | str) -> Column:
    """The first run strictly after an arrival."""
    return plus_seconds(floor_to(arrived_at, RUN_SECONDS), RUN_SECONDS)


def judge_spot_arrivals(arrivals: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Each new spot request, judged at its run: ``run_at`` and the columns of ``ingest.judge_spot``."""
    spot = unstored(arrivals.filter(F.col("endpoint") == SPOT_ENDPOINT), known_ids)
    first = spot.groupBy("request_id").agg(F.min(F.struct("arrived_at", "arrival_id", "asset", "collected_at", "payload")).alias("r"))
    judged = with_spot_error(first.select("request_id", run_of("r.arrived_at").alias("run_at"), "r.asset", "r.collected_at", "r.payload"))
    return judged.select(
        "run_at",
        "request_id",
        "asset",
        "collected_at",
        "payload",
        F.col("_e").isNull().alias("is_valid"),
        F.col("_e.error_code").alias("error_code"),
        F.col("_e.error_field").alias("error_field"),
    )


def history_responses(arrivals: DataFrame, known_ids: DataFrame, waiting: DataFrame | None = None) -> DataFrame:
    """History responses of requests that are not stored yet.

    ``waiting`` has responses of still incomplete requests that earlier ingests have kept.
    They come before all arrivals and have no run of their own.
    """
    new = unstored(arrivals.filter(F.col("endpoint") == HISTORY_ENDPOINT), known_ids)
    return new if waiting is None else new.unionByName(unstored(waiting, known_ids), allowMissingColumns=True)


def judge_history_arrivals(responses: DataFrame) -> DataFrame:
    """Each history request, judged over all that has arrived.

    Has the columns of ``ingest.judge_history``, and ``first_run`` and ``last_run``: the runs of
    its first and second currency, equal if there is only one.  Requests of which nothing new
    has arrived are left out.
    """
    response = F.struct("arrived_at", "arrival_id", "collected_at", "payload", "asset", "days")
    sides = responses.groupBy("request_id").agg(*[F.min(F.when(F.col("vs_currency") == c, response)).alias(c) for c in ("usd", "brl")])
    runs = [run_of("usd.arrived_at"), run_of("brl.arrived_at")]
    has_usd = F.col("usd").isNotNull()
    paired = sides.select(
        "request_id",
        *[F.when(has_usd, F.col("usd")[c]).otherwise(F.col("brl")[c]).alias(c) for c in ("asset", "days")],
        F.col("usd.collected_at").alias("usd_collected_at"),
        F.col("brl.collected_at").alias("brl_collected_at"),
        F.col("usd.payload").alias("usd_response"),
        F.col("brl.payload").alias("brl_response"),
        has_usd.alias("has_usd"),
        F.col("brl").isNotNull().alias("has_brl"),
        F.least(*runs).alias("first_run"),
        F.greatest(*runs).alias("last_run"),
    )
    return judge_history_requests(paired.filter("last_run is not null"), ("first_run", "last_run"))


def run_figures(spot: DataFrame, history: DataFrame) -> DataFrame:
    """One row per run and job: ``run_at, job_name, status, records_processed, records_failed_quality``."""

    def part(judged: DataFrame, run: str, job: str, processed: Column, failed: Column) -> DataFrame:
        return judged.select(F.col(run).alias("run_at"), F.lit(job).alias("job_name"), processed.cast("long").alias("ok"), failed.cast("long").alias("bad"))

    rejected = ~F.col("is_valid")
    every = (
        part(spot, "run_at", REALTIME_JOB, F.col("is_valid").cast("int"), rejected)
        .unionByName(part(history, "last_run", HISTORICAL_JOB, F.col("usd_points"), rejected))
        .unionByName(part(history.filter("first_run < last_run"), "first_run", HISTORICAL_JOB, F.lit(0), F.lit(1)))
    )
    totals = every.groupBy("run_at", "job_name").agg(F.sum("ok").alias("records_processed"), F.sum("bad").alias("records_failed_quality"))
    status = F.when(F.col("records_failed_quality") > 0, "FAILURE").otherwise("SUCCESS").alias("status")
    return totals.select("run_at", "job_name", status, "records_processed", "records_failed_quality")


def reopened(history: DataFrame) -> DataFrame:
    """History requests whose second currency came in a later run than the first, with the final verdict."""
    return history.filter("is_complete and first_run < last_run").select(
        "request_id",
        "asset",
        "days",
        F.col("first_run").alias("first_judged_at"),
        F.col("last_run").alias("reopened_at"),
        F.when(F.col("is_valid"), "raw_historical").otherwise("quarantine").alias("destination"),
        "error_code",
        "usd_points",
    )


def rollup_refresh_cost(spot: DataFrame, history: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """Per rollup table and UTC day that new bronze rows touch: what a refresh and a full rebuild replace.

    ``spot`` and ``history`` are judged requests; ``stored`` has the rollup tables by name.
    """
    finest = min(width for _, width in GRANULARITIES.values())
    quotes = realtime_bronze_rows(spot).select("asset", F.col("collected_at").alias("at"))
    points = quotes.unionByName(explode_history(historical_bronze_rows(history)).select("asset", F.col("price_timestamp").alias("at")))
    counts = points.groupBy("asset", floor_to("at", finest).alias("at")).agg(F.count("*").alias("n"))
    tables = F.array(*[F.struct(F.lit(table).alias("table_name"), floor_to("at", width).alias("bucket")) for table, width in GRANULARITIES.values()])
    buckets = counts.select("asset", "n", F.inline(tables)).groupBy("table_name", "asset", "bucket").agg(F.sum("n").alias("n"))
    touched = buckets.groupBy("table_name", utc_day("bucket").alias("day")).agg(F.sum("n").alias("new_points"), F.count("*").alias("touched_buckets"))

    days = totals = None
    for name, table in stored.items():
        per_day = table.groupBy(F.lit(name).alias("table_name"), utc_day("interval_timestamp").alias("day")).agg(F.count("*").alias("stored_rows"))
        total = table.agg(F.count("*").alias("table_rows")).select(F.lit(name).alias("table_name"), "table_rows")
        days = per_day if days is None else days.unionByName(per_day)
        totals = total if totals is None else totals.unionByName(total)
    costs = touched.join(days, ["table_name", "day"], "left").join(totals, "table_name")
    return costs.select("table_name", "day", "new_points", "touched_buckets", F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"), "table_rows")
