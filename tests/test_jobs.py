"""Jobs that write: idempotent replays, backfill laws, and day-level refresh."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from support import data_dir
from quoteforge.jobs import recovery
from quoteforge.operators.monitoring import run_log_state
from quoteforge.sources.landed import read_landed
from quoteforge.sources.lake import Lake, read_table

SF = "sf0.001"


def landed(spark):
    return read_landed(spark, f"{data_dir(SF)}/landed_responses.parquet", "parquet")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_backfill_twice_changes_no_row(spark, scratch):
    lake = Lake(spark, scratch, base=data_dir(SF))
    first = rows(recovery.backfill(lake, landed(spark), "x", days="not a number", as_of="2026-04-01 00:00:00"))
    second = rows(recovery.backfill(lake, landed(spark), "y", days=30, as_of="2026-04-01 00:00:00"))
    assert first == second


@pytest.mark.parametrize("value,days", [(None, 30), ("7", 7), ("abc", 30), (7.5, 30), (True, 30), (12, 12)])
def test_backfill_days_parameter(value, days):
    assert recovery.parse_days(value) == days


def test_run_log_state_from_events(spark):
    logs = read_table(spark, data_dir("sf0.01"), "pipeline_logs")
    starts = logs.select("id", "job_name", "started_at")
    finished = logs.filter(F.col("finished_at").isNotNull()).select(
        "id", "finished_at", "status", "records_processed", "records_failed_quality", "error_message"
    )
    state = run_log_state(starts.orderBy(F.rand(1)), finished.unionByName(finished).orderBy(F.rand(2)))
    assert state.count() == logs.select("id").distinct().count()
    got = {tuple(r) for r in state.filter(F.col("finished_at").isNotNull()).collect()}
    want = {tuple(r) for r in logs.filter(F.col("finished_at").isNotNull()).collect()}
    assert got == want
    open_runs = state.filter(F.col("finished_at").isNull())
    assert open_runs.filter("status <> 'RUNNING' OR records_processed <> 0 OR records_failed_quality <> 0").count() == 0
