"""The run log: append-only run events, their latest state, and monitoring views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteforge.functions.time import minus_seconds, seconds_between, utc_day
from quoteforge.schemas import PIPELINE_LOGS

RECENT_RUNS = 50
RECENT_QUARANTINE = 50
STALE_AFTER_SECONDS = 3600
RUN_COLUMNS = [f.name for f in PIPELINE_LOGS.fields]

START_EVENT_COLUMNS = ["id", "job_name", "started_at"]
FINISH_EVENT_COLUMNS = ["id", "finished_at", "status", "records_processed", "records_failed_quality", "error_message"]


def run_log_state(starts: DataFrame, finishes: DataFrame) -> DataFrame:
    """Latest state of each started run from append-only start and finish events.

    A run with a finish event takes its values; one without is ``RUNNING``
    with zero counters.  Finish events may arrive in any order and repeat: a
    repeated finish event changes nothing, and should one run ever have two
    different finish events the latest ``finished_at`` wins.
    """
    first_start = starts.groupBy("id").agg(F.min(F.struct("started_at", "job_name")).alias("s"))
    last_finish = finishes.groupBy("id").agg(
        F.max(
            F.struct(
                "finished_at", "status", "records_processed", "records_failed_quality", "error_message"
            )
        ).alias("f")
    )
    j = first_start.join(last_finish, "id", "left")
    done = F.col("f").isNotNull()
    return j.select(
        "id",
        F.col("s.job_name").alias("job_name"),
        F.col("s.started_at").alias("started_at"),
        F.col("f.finished_at").alias("finished_at"),
        F.when(done, F.col("f.status")).otherwise(F.lit("RUNNING")).alias("status"),
        F.when(done, F.col("f.records_processed")).otherwise(F.lit(0)).cast("int").alias("records_processed"),
        F.when(done, F.col("f.records_failed_quality")).otherwise(F.lit(0)).cast("int").alias("records_failed_quality"),
        F.col("f.error_message").alias("error_message"),
    )


def start_event(run_id: int, job_name: str, started_at: Column) -> list[Column]:
    return [F.lit(run_id).cast("long").alias("id"), F.lit(job_name).alias("job_name"), started_at.alias("started_at")]


def recent_runs(logs: DataFrame, limit: int = RECENT_RUNS) -> DataFrame:
    """The ``limit`` latest runs, all columns unchanged."""
    return logs.orderBy(F.col("started_at").desc(), F.col("id").desc()).limit(limit).select(*RUN_COLUMNS)


def run_kpis(runs: DataFrame) -> DataFrame:
    """Total, successful and failed runs; other statuses count only in the total."""
    return runs.agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(F.col("status") == "SUCCESS").cast("long").alias("success_runs"),
        F.count_if(F.col("status") == "FAILURE").cast("long").alias("failed_runs"),
    )


def run_success_rate(kpis: DataFrame) -> DataFrame:
    return kpis.select(
        F.when(F.col("total_runs") > 0, F.col("success_runs") / F.col("total_runs")).cast("double").alias("success_rate")
    )


def status_label(status: Column | str) -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return F.when(s == "SUCCESS", F.lit("Success")).when(s == "FAILURE", F.lit("Failure")).otherwise(F.lit("Running"))


def status_labels(logs: DataFrame) -> DataFrame:
    return logs.select("id", "status", status_label("status").alias("label"))


def recent_quarantine(quarantine: DataFrame, limit: int = RECENT_QUARANTINE) -> DataFrame:
    """The ``limit`` latest rejects; the payload text is served as stored."""
    return (
        quarantine.orderBy(F.col("collected_at").desc(), F.col("id").desc())
        .limit(limit)
        .select("id", "collected_at", "error_message", F.col("rejected_payload").alias("payload"))
    )


def quarantine_kpi(quarantine: DataFrame, cap: int = RECENT_QUARANTINE) -> DataFrame:
    """Quarantined rows as the monitoring page shows them: capped at ``cap``."""
    return quarantine.agg(F.least(F.count(F.lit(1)), F.lit(cap).cast("long")).alias("quarantined"))


def normalized_message(message: Column | str) -> Column:
    """Trim, collapse inner white space, lower-case; null stays null."""
    m = F.col(message) if isinstance(message, str) else message
    return F.lower(F.trim(F.regexp_replace(m, r"\s+", " ")))


def quarantine_by_error(quarantine: DataFrame) -> DataFrame:
    """Rows per UTC day and normalized error message."""
    return quarantine.groupBy(
        utc_day("collected_at").alias("day"), normalized_message("error_message").alias("message")
    ).agg(F.count(F.lit(1)).alias("n"))


def stale_runs(logs: DataFrame, as_of: Column, stale_after_seconds: int = STALE_AFTER_SECONDS) -> DataFrame:
    """Unfinished runs (running or no status) started at least ``stale_after_seconds`` before ``as_of``."""
    cond = (
        F.col("finished_at").isNull()
        & (F.col("status").isNull() | (F.col("status") == "RUNNING"))
        & (F.col("started_at") <= minus_seconds(as_of, stale_after_seconds))
    )
    return logs.filter(cond).select("id", "job_name", "started_at", "status", seconds_between("started_at", as_of).alias("age_seconds"))


def run_durations(logs: DataFrame) -> DataFrame:
    """Per job: runs, finished runs, clock-skewed runs, and average and maximum duration."""
    d = F.when(F.col("finished_at").isNotNull(), seconds_between("started_at", "finished_at"))
    df = logs.select("job_name", d.alias("d"))
    ok = F.when(F.col("d") >= 0, F.col("d"))
    return df.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("d").alias("finished"),
        F.count_if(F.col("d") < 0).cast("long").alias("skewed"),
        F.avg(ok).alias("avg_seconds"),
        F.max(ok).alias("max_seconds"),
    )


def job_daily_summary(logs: DataFrame) -> DataFrame:
    """Per job and UTC day of start: runs by outcome and record sums."""
    return logs.groupBy("job_name", utc_day("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "SUCCESS").cast("long").alias("success"),
        F.count_if(F.col("status") == "FAILURE").cast("long").alias("failure"),
        F.count_if(F.col("status").isNull() | ~F.col("status").isin("SUCCESS", "FAILURE")).cast("long").alias("other"),
        F.coalesce(F.sum("records_processed"), F.lit(0)).cast("long").alias("records_processed"),
        F.coalesce(F.sum("records_failed_quality"), F.lit(0)).cast("long").alias("records_failed_quality"),
    )


__all__ = [
    "run_log_state",
    "recent_runs",
    "run_kpis",
    "run_success_rate",
    "status_labels",
    "recent_quarantine",
    "quarantine_kpi",
    "quarantine_by_error",
    "stale_runs",
    "run_durations",
    "job_daily_summary",
]
