"""Ingest decisions: which landed requests are new, how each is judged, what gets written.

These are pure plans; ``quoteforge.jobs.ingest`` stages them and writes.

Skipping stored requests at scale: the stored id set grows with all history,
a landed batch does not.  So the stored ids are first semi-joined to the
batch's ids (the small side can be broadcast, and Spark can prune the large
scan with a runtime filter built from it), giving the few ids that were seen
before; the batch is then anti-joined to that small set.  The large id column
is never shuffled against the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteforge.operators.validation import (
    error_message,
    judge_history_requests,
    pair_currency_responses,
    with_spot_error,
)
from quoteforge.schemas import HISTORY_ENDPOINT, LANDED_COLUMNS, SPOT_ENDPOINT
from quoteforge.sources.landed import CORRUPT

REALTIME_JOB = "ingest_realtime"
HISTORICAL_JOB = "ingest_historical"


def stored_ids(*tables: DataFrame) -> DataFrame:
    """The ``id`` column of every given stored table, as one frame."""
    out = None
    for t in tables:
        part = t.select("id")
        out = part if out is None else out.unionByName(part)
    return out


def unstored(batch: DataFrame, known_ids: DataFrame, id_col: str = "request_id") -> DataFrame:
    """Rows of ``batch`` whose id is not in ``known_ids``."""
    ids = batch.select(F.col(id_col).alias("id")).dropDuplicates()
    seen = known_ids.select("id").join(ids, "id", "left_semi").dropDuplicates()
    return batch.join(seen.withColumnRenamed("id", id_col), id_col, "left_anti")


def new_landed_requests(landed: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Distinct ``(request_id, endpoint)`` not yet stored, with their landed row counts."""
    counts = landed.groupBy("request_id", "endpoint").agg(F.count(F.lit(1)).alias("responses"))
    return unstored(counts, known_ids)


def one_spot_response(spot: DataFrame) -> DataFrame:
    """One response per spot request.  Identical repeats collapse; should one request
    carry two different responses, the latest collected (then greatest text) is kept."""
    best = spot.groupBy("request_id").agg(
        F.max(F.struct("collected_at", "payload", "asset", "source", "endpoint", "vs_currency", "days")).alias("r")
    )
    return best.select("request_id", *[F.col(f"r.{c}").alias(c) for c in LANDED_COLUMNS if c != "request_id"])


def judge_spot(spot: DataFrame) -> DataFrame:
    """Judge one response per request: ``request_id, asset, collected_at, payload,
    is_valid, error_code, error_field``."""
    return with_spot_error(one_spot_response(spot).select("request_id", "asset", "collected_at", "payload")).select(
        "request_id",
        "asset",
        "collected_at",
        "payload",
        F.col("_e").isNull().alias("is_valid"),
        F.col("_e.error_code").alias("error_code"),
        F.col("_e.error_field").alias("error_field"),
    )


def judge_history(history: DataFrame) -> DataFrame:
    """Pair and judge each history request (see ``judge_history_requests``)."""
    return judge_history_requests(pair_currency_responses(history))


def new_spot(landed: DataFrame, raw_realtime: DataFrame, quarantine: DataFrame) -> DataFrame:
    spot = landed.filter(F.col("endpoint") == SPOT_ENDPOINT).select(*LANDED_COLUMNS)
    return unstored(spot, stored_ids(raw_realtime, quarantine))


def new_history(landed: DataFrame, raw_historical: DataFrame, quarantine: DataFrame) -> DataFrame:
    whole = landed.filter(F.col(CORRUPT).isNull()) if CORRUPT in landed.columns else landed
    hist = whole.filter(F.col("endpoint") == HISTORY_ENDPOINT).select(*LANDED_COLUMNS)
    return unstored(hist, stored_ids(raw_historical, quarantine))


def with_waiting(new: DataFrame, waiting: DataFrame) -> DataFrame:
    """New history responses, each with those that its request already had.

    ``waiting`` holds the responses of requests that lacked a currency so far.  A new
    response equal to one of them is a repeated delivery and is left out.
    """
    key = F.xxhash64(*LANDED_COLUMNS).alias("_key")
    known = waiting.select("request_id", key)
    fresh = new.select("*", key).join(known, ["request_id", "_key"], "left_anti").select(*LANDED_COLUMNS)
    partners = waiting.join(fresh.select("request_id"), "request_id", "left_semi").select(*LANDED_COLUMNS)
    return fresh.unionByName(partners)


def destination(valid: Column, bronze: str) -> Column:
    return F.when(valid, F.lit(bronze)).otherwise(F.lit("quarantine"))


def spot_outcomes(judged: DataFrame) -> DataFrame:
    return judged.select(
        "request_id", "asset", "collected_at", destination(F.col("is_valid"), "raw_realtime").alias("destination"), "error_code"
    )


def history_outcomes(judged: DataFrame) -> DataFrame:
    return judged.select(
        "request_id",
        "asset",
        "days",
        destination(F.col("is_valid"), "raw_historical").alias("destination"),
        "error_code",
        "usd_points",
    )


def realtime_bronze_rows(judged: DataFrame) -> DataFrame:
    """Valid spot requests as bronze rows; the payload text is stored as received."""
    return judged.filter("is_valid").select(
        F.col("request_id").alias("id"), "collected_at", "payload", F.lit(False).alias("processed"), "asset"
    )


def historical_bronze_rows(judged: DataFrame) -> DataFrame:
    """Valid history requests as bronze rows with the combined payload."""
    return judged.filter("is_valid").select(
        F.col("request_id").alias("id"),
        "collected_at",
        "payload",
        F.col("days").cast("int").alias("days"),
        F.lit(False).alias("processed"),
        "asset",
    )


def quarantine_rows(judged_spot: DataFrame | None, judged_history: DataFrame | None) -> DataFrame:
    """Rejected requests as quarantine rows: id, time, first error and payload text."""
    parts = []
    if judged_spot is not None:
        parts.append(
            judged_spot.filter(~F.col("is_valid")).select(
                F.col("request_id").alias("id"),
                "collected_at",
                "error_code",
                error_message("error_code", "error_field").alias("error_message"),
                F.col("payload").alias("rejected_payload"),
            )
        )
    if judged_history is not None:
        parts.append(
            judged_history.filter(~F.col("is_valid")).select(
                F.col("request_id").alias("id"),
                "collected_at",
                "error_code",
                error_message("error_code", "error_field", "error_index").alias("error_message"),
                F.col("payload").alias("rejected_payload"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_metrics(judged_spot: DataFrame, judged_history: DataFrame) -> DataFrame:
    """Run-log figures per job: status, records processed and records rejected.

    A job with no new requests still gets a row: zeros and ``SUCCESS``.
    """
    spot = judged_spot.agg(
        F.count_if("is_valid").cast("long").alias("records_processed"),
        F.count_if(~F.col("is_valid")).cast("long").alias("records_failed_quality"),
    ).select(F.lit(REALTIME_JOB).alias("job_name"), "*")
    hist = judged_history.agg(
        F.coalesce(F.sum(F.when(F.col("is_valid"), F.col("usd_points"))), F.lit(0)).cast("long").alias("records_processed"),
        F.count_if(~F.col("is_valid")).cast("long").alias("records_failed_quality"),
    ).select(F.lit(HISTORICAL_JOB).alias("job_name"), "*")
    both = spot.unionByName(hist)
    return both.select(
        "job_name",
        F.when(F.col("records_failed_quality") > 0, F.lit("FAILURE")).otherwise(F.lit("SUCCESS")).alias("status"),
        "records_processed",
        "records_failed_quality",
    )


def with_broken_lines(landed: DataFrame, seen_at: Column) -> DataFrame:
    """Landed rows in which each line that is no valid envelope is a spot response with the line as payload.

    Its id is negative and derived from the text, so a line delivered again has the
    same id and is not stored twice.
    """
    broken = F.col(CORRUPT).isNotNull()
    own = {
        "request_id": -(F.pmod(F.xxhash64(CORRUPT), F.lit(1 << 62)) + 1),
        "endpoint": F.lit(SPOT_ENDPOINT),
        "asset": F.lit(""),
        "collected_at": seen_at,
        "payload": F.col(CORRUPT),
    }
    return landed.select(*[F.when(broken, own[c]).otherwise(F.col(c)).alias(c) if c in own else F.col(c) for c in LANDED_COLUMNS])


def reject_broken_lines(judged: DataFrame) -> DataFrame:
    """Judged spot responses with every broken line (the only ones with a negative id) rejected as such."""
    broken = F.col("request_id") < 0
    return judged.withColumns(
        {
            "is_valid": F.col("is_valid") & ~broken,
            "error_code": F.when(broken, "malformed_json").otherwise(F.col("error_code")),
            "error_field": F.when(~broken, F.col("error_field")),
        }
    )
