"""Monitoring queries over the run log and the quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteforge.functions.time import as_of_literal
from quoteforge.jobs.runlog import run_log
from quoteforge.operators import monitoring
from quoteforge.plans import DEFAULT_AS_OF
from quoteforge.session import configure
from quoteforge.sources.lake import Lake


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    """The stored run log and the runs that jobs have logged since."""
    return run_log(Lake(configure(spark), folder))


def _rejected(spark: SparkSession, folder: str) -> DataFrame:
    return Lake(configure(spark), folder).table("quarantine")


def recent_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The latest 50 runs."""
    return monitoring.recent_runs(_runs(spark, folder))


def run_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Total, successful and failed runs among the latest 50."""
    return monitoring.run_kpis(monitoring.recent_runs(_runs(spark, folder)))


def run_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of successful runs among the latest 50."""
    return monitoring.run_success_rate(run_kpis(spark, folder))


def status_label(spark: SparkSession, folder: str) -> DataFrame:
    """Display label of every run's status."""
    return monitoring.status_labels(_runs(spark, folder))


def recent_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The latest 50 rejected payloads."""
    return monitoring.recent_quarantine(_rejected(spark, folder))


def quarantine_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined payloads as listed on the monitoring page (at most 50)."""
    return monitoring.quarantine_kpi(_rejected(spark, folder))


def quarantine_by_error(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined payloads per UTC day and normalized error message."""
    return monitoring.quarantine_by_error(_rejected(spark, folder))


def stale_runs(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, stale_after_seconds: int = monitoring.STALE_AFTER_SECONDS) -> DataFrame:
    """Runs that never finished and started long before ``as_of``."""
    return monitoring.stale_runs(_runs(spark, folder), as_of_literal(as_of), stale_after_seconds)


def run_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Run time statistics per job, clock-skewed runs counted apart."""
    return monitoring.run_durations(_runs(spark, folder))


def job_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per job and UTC day: runs by outcome and records processed and rejected."""
    return monitoring.job_daily_summary(_runs(spark, folder))


# Reference SQL (DuckDB, tables as views under their names).
RECENT_RUNS_SQL = """
SELECT id, job_name, started_at, finished_at, status, records_processed, records_failed_quality, error_message
FROM pipeline_logs ORDER BY started_at DESC, id DESC LIMIT 50
"""

RUN_KPIS_SQL = """
WITH r AS (SELECT * FROM pipeline_logs ORDER BY started_at DESC, id DESC LIMIT 50)
SELECT count(*) AS total_runs,
       CAST(count(*) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS success_runs,
       CAST(count(*) FILTER (WHERE status = 'FAILURE') AS BIGINT) AS failed_runs
FROM r
"""

STATUS_LABEL_SQL = """
SELECT id, status,
       CASE WHEN status = 'SUCCESS' THEN 'Success' WHEN status = 'FAILURE' THEN 'Failure' ELSE 'Running' END AS label
FROM pipeline_logs
"""

RECENT_QUARANTINE_SQL = """
SELECT id, collected_at, error_message, rejected_payload AS payload
FROM quarantine ORDER BY collected_at DESC, id DESC LIMIT 50
"""

QUARANTINE_KPI_SQL = "SELECT CAST(least(count(*), 50) AS BIGINT) AS quarantined FROM quarantine"

QUARANTINE_BY_ERROR_SQL = """
SELECT make_timestamptz((epoch_us(collected_at) // 86400000000) * 86400000000) AS day,
       lower(trim(regexp_replace(error_message, '\\s+', ' ', 'g'))) AS message,
       count(*) AS n
FROM quarantine GROUP BY ALL
"""

STALE_RUNS_SQL = """
SELECT id, job_name, started_at, status,
       (epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us(started_at)) / 1000000.0 AS age_seconds
FROM pipeline_logs
WHERE finished_at IS NULL AND (status IS NULL OR status = 'RUNNING')
  AND started_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 3600 SECOND
"""

RUN_DURATIONS_SQL = """
WITH d AS (
  SELECT job_name, CASE WHEN finished_at IS NOT NULL THEN (epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0 END AS d
  FROM pipeline_logs
)
SELECT job_name, count(*) AS runs, count(d) AS finished,
       CAST(count(*) FILTER (WHERE d < 0) AS BIGINT) AS skewed,
       avg(d) FILTER (WHERE d >= 0) AS avg_seconds,
       max(d) FILTER (WHERE d >= 0) AS max_seconds
FROM d GROUP BY job_name
"""

JOB_DAILY_SUMMARY_SQL = """
SELECT job_name, make_timestamptz((epoch_us(started_at) // 86400000000) * 86400000000) AS day,
       count(*) AS runs,
       CAST(count(*) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS success,
       CAST(count(*) FILTER (WHERE status = 'FAILURE') AS BIGINT) AS failure,
       CAST(count(*) FILTER (WHERE status IS NULL OR status NOT IN ('SUCCESS', 'FAILURE')) AS BIGINT) AS other,
       CAST(coalesce(sum(records_processed), 0) AS BIGINT) AS records_processed,
       CAST(coalesce(sum(records_failed_quality), 0) AS BIGINT) AS records_failed_quality
FROM pipeline_logs GROUP BY ALL
"""

RUN_SUCCESS_RATE_SQL = """
SELECT avg(CASE WHEN status = 'SUCCESS' THEN 1.0 ELSE 0.0 END) AS success_rate
FROM (SELECT * FROM pipeline_logs ORDER BY started_at DESC, id DESC LIMIT 50)
"""
