"""Job runs over a folder of stored tables, returning what the job wrote.

Each function takes ``(spark, folder)``: the tables found in ``folder`` are the
store's starting state (read-only), landed responses are read from
``<folder>/landed_responses.parquet`` unless ``landed`` names JSON Lines, and
everything the job writes goes to ``root`` (by default a fresh folder under
the session's checkpoint folder, which on a cluster is shared storage).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteforge.functions.time import as_of_literal
from quoteforge.jobs import ingest as ingest_jobs
from quoteforge.jobs import layers, recovery, schedule
from quoteforge.jobs.runlog import run_log
from quoteforge.operators import arrivals, checks
from quoteforge.plans import DEFAULT_AS_OF
from quoteforge.session import configure, scratch_root
from quoteforge.sources.landed import read_landed
from quoteforge.sources.lake import Lake, read_table


def open_lake(spark: SparkSession, folder: str, root: str | None, label: str) -> Lake:
    configure(spark)
    return Lake(spark, root or scratch_root(spark, label), base=folder)


def landed_responses(spark: SparkSession, folder: str, landed: str | None = None, fmt: str = "parquet") -> DataFrame:
    return read_landed(spark, landed or f"{folder.rstrip('/')}/landed_responses.parquet", fmt)


def ingest_realtime(spark: SparkSession, folder: str, root: str | None = None, batch: str = "1",
                    landed: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Ingest the landed spot responses; returns the outcome per new request."""
    lake = open_lake(spark, folder, root, "ingest-realtime")
    return ingest_jobs.ingest_realtime(lake, landed_responses(spark, folder, landed, fmt), batch)


def ingest_historical(spark: SparkSession, folder: str, root: str | None = None, batch: str = "1",
                      landed: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Ingest the landed history responses; returns the outcome per new request."""
    lake = open_lake(spark, folder, root, "ingest-historical")
    return ingest_jobs.ingest_historical(lake, landed_responses(spark, folder, landed, fmt), batch)


def rebuild_layers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rebuild silver from bronze and the rollups from silver; returns the stacked rollups."""
    lake = open_lake(spark, folder, root, "rebuild")
    return layers.rebuild_layers(lake)


def backfill(spark: SparkSession, folder: str, root: str | None = None, days=recovery.DEFAULT_BACKFILL_DAYS,
             as_of: str = DEFAULT_AS_OF, batch: str = "1") -> DataFrame:
    """Load landed history of the last ``days``, rebuild, check; returns the silver."""
    lake = open_lake(spark, folder, root, "backfill")
    return recovery.backfill(lake, landed_responses(spark, folder), batch, days, as_of)


def auto_recover(spark: SparkSession, folder: str, root: str | None = None, as_of: str = DEFAULT_AS_OF,
                 batch: str = "1") -> DataFrame:
    """Plan, load planned history, rebuild and check; returns the plan and what was loaded."""
    lake = open_lake(spark, folder, root, "auto-recover")
    return recovery.auto_recover(lake, landed_responses(spark, folder), batch, as_of)


def recover_until_healthy(spark: SparkSession, folder: str, root: str | None = None, as_of: str = DEFAULT_AS_OF,
                          batch: str = "1") -> DataFrame:
    """Repeat recovery until healthy or nothing more loads; returns the final plan."""
    lake = open_lake(spark, folder, root, "recover")
    return recovery.recover_until_healthy(lake, landed_responses(spark, folder), batch, as_of)


def positive_price_check(spark: SparkSession, folder: str, root: str | None = None, batch: str = "1") -> DataFrame:
    """Quarantine stored silver rows with a zero or negative price or rate; returns them."""
    lake = open_lake(spark, folder, root, "positive-price")
    found = lake.write_stage(f"{batch}/positive_price", checks.positive_price_check(lake.table("silver_prices")))
    lake.append("positive_price_quarantine", found, batch)
    return found


def _arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "response_arrivals")


def replay_schedule(spark: SparkSession, folder: str, root: str | None = None, batch: str = "replay") -> DataFrame:
    """Ingest the arrival log as the five-minute schedule would have; returns the run log of every run."""
    return schedule.replay(open_lake(spark, folder, root, "replay"), _arrivals(spark, folder), batch)[2]


def quarantine_reopen(spark: SparkSession, folder: str, root: str | None = None, batch: str = "replay") -> DataFrame:
    """Ingest the arrival log; returns the history requests reopened when their second currency arrived."""
    _, history, _ = schedule.replay(open_lake(spark, folder, root, "reopen"), _arrivals(spark, folder), batch)
    return arrivals.reopened(history)


def ingest_to_serving(spark: SparkSession, folder: str, root: str | None = None, batch: str = "cycle") -> DataFrame:
    """One full cycle from arrived responses to each asset's latest quote and day range."""
    return schedule.serve_cycle(open_lake(spark, folder, root, "cycle"), _arrivals(spark, folder), batch)


def load_history(spark: SparkSession, folder: str, root: str | None = None, days: int = 7, as_of: str = DEFAULT_AS_OF,
                 batch: str = "load") -> DataFrame:
    """Bring arrived histories of the last ``days`` into bronze without a rebuild; returns where each request went."""
    lake = open_lake(spark, folder, root, "load-history")
    return schedule.load_arrived_history(lake, _arrivals(spark, folder), batch, days, as_of_literal(as_of))


def pipeline_logs(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The run log of a store: base rows plus the latest state of logged runs."""
    lake = open_lake(spark, folder, root, "logs")
    return run_log(lake)


__all__ = [
    "ingest_realtime",
    "ingest_historical",
    "rebuild_layers",
    "backfill",
    "auto_recover",
    "recover_until_healthy",
    "positive_price_check",
    "replay_schedule",
    "quarantine_reopen",
    "ingest_to_serving",
    "load_history",
    "pipeline_logs",
]


# Reference SQL (DuckDB, tables as views under their names).
POSITIVE_PRICE_CHECK_SQL = """
SELECT asset, price_timestamp, btc_usd, btc_brl, usd_brl,
       list_filter([CASE WHEN btc_usd <= 0 THEN 'btc_usd' END,
                    CASE WHEN btc_brl <= 0 THEN 'btc_brl' END,
                    CASE WHEN usd_brl <= 0 THEN 'usd_brl' END], lambda x: x IS NOT NULL) AS failed_columns
FROM silver_prices
WHERE btc_usd <= 0 OR btc_brl <= 0 OR usd_brl <= 0
"""
