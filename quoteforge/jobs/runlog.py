"""The run log as append-only events.

Parquet offers no ``UPDATE``, so a run is logged as a start event when it
opens and a finish event when it closes; ``pipeline_logs`` is the base log
plus the latest state of every run built from the events.  Run ids derive
from the job name and batch label, so a replayed run writes the same events
to the same partitions and changes nothing.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteforge.functions.time import as_of_literal
from quoteforge.operators.monitoring import RUN_COLUMNS, run_log_state
from quoteforge.sources.lake import Lake

EVENTS = "run_events"
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("records_processed", T.IntegerType()),
        T.StructField("records_failed_quality", T.IntegerType()),
        T.StructField("error_message", T.StringType()),
    ]
)


def run_id(job_name: str, batch: str) -> int:
    """A positive 60-bit id, the same for every replay of one job batch."""
    return int(hashlib.sha256(f"{job_name}|{batch}".encode()).hexdigest()[:15], 16)


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def log_start(lake: Lake, job_name: str, batch: str, started_at: dt.datetime) -> int:
    rid = run_id(job_name, batch)
    row = lake.spark.range(1).select(
        F.lit(rid).cast("long").alias("id"),
        F.lit("start").alias("event"),
        F.lit(job_name).alias("job_name"),
        as_of_literal(started_at).alias("started_at"),
        F.lit(None).cast("timestamp").alias("finished_at"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("int").alias("records_processed"),
        F.lit(None).cast("int").alias("records_failed_quality"),
        F.lit(None).cast("string").alias("error_message"),
    )
    lake.append(EVENTS, row, f"{job_name}-{batch}-start")
    return rid


def log_finish(lake: Lake, job_name: str, batch: str, metrics: DataFrame | None, error: str | None = None) -> None:
    """Append the finish event.  ``metrics`` is a one-row frame with ``status``,
    ``records_processed`` and ``records_failed_quality``; an ``error`` makes the
    run a ``FAILURE`` with zero counters."""
    rid = run_id(job_name, batch)
    finished = as_of_literal(utc_now())
    if error is not None or metrics is None:
        src = lake.spark.range(1).select(
            F.lit("FAILURE").alias("status"),
            F.lit(0).alias("records_processed"),
            F.lit(0).alias("records_failed_quality"),
            F.lit(error).cast("string").alias("error_message"),
        )
    else:
        src = metrics.select(
            "status",
            "records_processed",
            "records_failed_quality",
            F.when(F.col("status") == "FAILURE", F.concat(F.col("records_failed_quality").cast("string"), F.lit(" payload(s) quarantined"))).alias(
                "error_message"
            ),
        )
    row = src.select(
        F.lit(rid).cast("long").alias("id"),
        F.lit("finish").alias("event"),
        F.lit(job_name).alias("job_name"),
        F.lit(None).cast("timestamp").alias("started_at"),
        finished.alias("finished_at"),
        F.col("status"),
        F.col("records_processed").cast("int"),
        F.col("records_failed_quality").cast("int"),
        F.col("error_message"),
    )
    lake.append(EVENTS, row, f"{job_name}-{batch}-finish")


def log_runs(lake: Lake, figures: DataFrame, batch: str) -> None:
    """Log many finished runs at once: ``run_at, job_name, status, records_processed, records_failed_quality``."""
    digest = F.sha2(F.concat_ws("|", "job_name", F.lit(batch), F.col("run_at").cast("string")), 256)
    failed = F.when(F.col("status") == "FAILURE", F.concat(F.col("records_failed_quality").cast("string"), F.lit(" payload(s) quarantined")))
    runs = figures.select(
        F.conv(F.substring(digest, 1, 15), 16, 10).cast("long").alias("id"),
        F.explode(F.array(F.lit("start"), F.lit("finish"))).alias("event"),
        "job_name",
        F.col("run_at").alias("started_at"),
        F.col("run_at").alias("finished_at"),
        "status",
        F.col("records_processed").cast("int").alias("records_processed"),
        F.col("records_failed_quality").cast("int").alias("records_failed_quality"),
        failed.alias("error_message"),
    )
    lake.append(EVENTS, runs, f"{batch}-runs")


def run_log(lake: Lake) -> DataFrame:
    """``pipeline_logs``: the base log plus the latest state of every logged run."""
    base = lake.read("pipeline_logs")
    events = lake.read(EVENTS)
    parts = []
    if base is not None:
        parts.append(base.select(*RUN_COLUMNS))
    if events is not None:
        starts = events.filter(F.col("event") == "start").select("id", "job_name", "started_at")
        finishes = events.filter(F.col("event") == "finish").select(
            "id", "finished_at", "status", "records_processed", "records_failed_quality", "error_message"
        )
        parts.append(run_log_state(starts, finishes).select(*RUN_COLUMNS))
    if not parts:
        from quoteforge.schemas import PIPELINE_LOGS

        return lake.spark.createDataFrame([], PIPELINE_LOGS)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
