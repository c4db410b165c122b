"""Data-quality checks on the silver series, the rollups and the base tables.

Checks report; they never block or change data.  A violation listing that
comes back empty means the check passes.  ``quality_report`` runs the 23
silver and rollup checks with one aggregate per table.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteforge.functions.time import floor_to, plus_seconds, utc_day
from quoteforge.operators.silver import implied_fx
from quoteforge.schemas import ACCEPTED_SOURCES, GRANULARITIES, RATE

SILVER_REQUIRED = ("price_timestamp", "btc_usd", "btc_brl", "usd_brl", "source", "collected_at")
ROLLUP_REQUIRED = ("interval_timestamp", "avg_btc_usd", "avg_btc_brl", "avg_usd_brl")
UNIQUE_COLUMN = {
    "silver_prices": "price_timestamp",
    "prices_aggregated_2h": "interval_timestamp",
    "prices_aggregated_4h": "interval_timestamp",
    "prices_aggregated_daily": "interval_timestamp",
}
RUN_STATUSES = ("SUCCESS", "FAILURE", "RUNNING")
JOB_NAME_MAX = 100
FX_TOLERANCE = 0.02


def repeated_values(df: DataFrame, column: str, keys=("asset",)) -> DataFrame:
    """Non-null ``(keys, column)`` values occurring in more than one row."""
    keys = list(keys)
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_unique(tables: dict[str, DataFrame], keys=("asset",)) -> DataFrame:
    """Repeated series timestamps per key across the silver and rollup tables."""
    out = None
    for name, df in tables.items():
        col = UNIQUE_COLUMN[name]
        part = repeated_values(df, col, keys).select(
            F.lit(name).alias("table_name"), *keys, F.col(col).alias("value"), "occurrences"
        )
        out = part if out is None else out.unionByName(part)
    return out


def null_columns(columns: tuple[str, ...]) -> Column:
    """Names of the null columns among ``columns``, in order."""
    return F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull()
    )


def check_not_null(silver: DataFrame, columns: tuple[str, ...] = SILVER_REQUIRED) -> DataFrame:
    """Rows with a null in any required column, listing which."""
    cond = None
    for c in columns:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return silver.filter(cond).select("asset", "price_timestamp", "collected_at", null_columns(columns).alias("null_columns"))


def check_accepted_values(df: DataFrame, column: str = "source", accepted=ACCEPTED_SOURCES) -> DataFrame:
    """Distinct non-null values outside ``accepted`` with their row counts."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _unique_failures(df: DataFrame, column: str, keys: list[str]) -> DataFrame:
    return repeated_values(df, column, keys).agg(F.count(F.lit(1)).alias("failures"))


def check_constraints(
    raw_realtime: DataFrame, raw_historical: DataFrame, quarantine: DataFrame, pipeline_logs: DataFrame
) -> DataFrame:
    """Key, not-null, status and length constraints of the base tables; ``failures`` 0 passes."""

    def counts(name: str, df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
        agg = df.agg(*[F.count_if(cond).alias(cname) for cname, cond in checks])
        stacked = agg.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("constraint_name"), F.col(c).cast("long").alias("failures")) for c, _ in checks])
            ).alias("s")
        )
        return stacked.select(F.lit(name).alias("table_name"), "s.constraint_name", "s.failures")

    def unique(name: str, df: DataFrame) -> DataFrame:
        return _unique_failures(df, "id", []).select(
            F.lit(name).alias("table_name"), F.lit("id_unique").alias("constraint_name"), F.col("failures").cast("long")
        )

    parts = [
        counts("raw_realtime", raw_realtime, [("id_not_null", F.col("id").isNull()), ("payload_not_null", F.col("payload").isNull())]),
        unique("raw_realtime", raw_realtime),
        counts("raw_historical", raw_historical, [("id_not_null", F.col("id").isNull()), ("payload_not_null", F.col("payload").isNull())]),
        unique("raw_historical", raw_historical),
        counts("quarantine", quarantine, [("id_not_null", F.col("id").isNull()), ("rejected_payload_not_null", F.col("rejected_payload").isNull())]),
        unique("quarantine", quarantine),
        counts(
            "pipeline_logs",
            pipeline_logs,
            [
                ("id_not_null", F.col("id").isNull()),
                ("job_name_not_null", F.col("job_name").isNull()),
                ("job_name_length", F.length("job_name") > JOB_NAME_MAX),
                ("started_at_not_null", F.col("started_at").isNull()),
                ("status_values", F.col("status").isNotNull() & ~F.col("status").isin(*RUN_STATUSES)),
            ],
        ),
        unique("pipeline_logs", pipeline_logs),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(silver: DataFrame, rollups: dict[str, DataFrame], keys=("asset",)) -> DataFrame:
    """The 23 checks: ``table_name, column_name, check_name, failures, passed``.

    Silver: unique timestamp per key, six not-null columns, accepted sources.
    Each rollup: unique and not-null bucket, three not-null averages.
    """
    keys = list(keys)

    def not_null_rows(name: str, df: DataFrame, columns) -> DataFrame:
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        return agg.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(name).alias("table_name"),
                            F.lit(c).alias("column_name"),
                            F.lit("not_null").alias("check_name"),
                            F.col(c).cast("long").alias("failures"),
                        )
                        for c in columns
                    ]
                )
            ).alias("s")
        ).select("s.*")

    def unique_row(name: str, df: DataFrame, column: str) -> DataFrame:
        return _unique_failures(df, column, keys).select(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit("unique").alias("check_name"),
            F.col("failures").cast("long"),
        )

    accepted = check_accepted_values(silver).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("silver_prices").alias("table_name"),
        F.lit("source").alias("column_name"),
        F.lit("accepted_values").alias("check_name"),
        F.col("failures").cast("long"),
    )
    parts = [unique_row("silver_prices", silver, "price_timestamp"), not_null_rows("silver_prices", silver, SILVER_REQUIRED), accepted]
    for name, df in rollups.items():
        parts.append(unique_row(name, df, "interval_timestamp"))
        parts.append(not_null_rows(name, df, ROLLUP_REQUIRED))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def positive_price_check(silver: DataFrame) -> DataFrame:
    """Rows with a zero or negative price or rate (nulls are not failures here)."""
    cols = ("btc_usd", "btc_brl", "usd_brl")
    failed = F.filter(F.array(*[F.when(F.col(c) <= 0, F.lit(c)) for c in cols]), lambda x: x.isNotNull())
    return (
        silver.select("asset", "price_timestamp", *cols, failed.alias("failed_columns"))
        .filter(F.size("failed_columns") > 0)
    )


def referential_check(silver: DataFrame, rollups: dict[str, DataFrame], keys=("asset",)) -> DataFrame:
    """Rollup rows with no silver row of their key inside ``[interval, interval + width)``.

    Silver is summarized to the first and last time per key and aligned
    bucket; a stored bucket, aligned or not, intersects at most two aligned
    buckets, so testing those two summaries is exact.
    """
    keys = list(keys)
    out = None
    for granularity, (table, width) in GRANULARITIES.items():
        if table not in rollups:
            continue
        summary = (
            silver.filter(F.col("price_timestamp").isNotNull())
            .groupBy(*keys, floor_to("price_timestamp", width).alias("_b"))
            .agg(F.min("price_timestamp").alias("_first"), F.max("price_timestamp").alias("_last"))
        )
        r = rollups[table].select(*keys, "interval_timestamp", "records_count")
        start = F.col("interval_timestamp")
        end = plus_seconds(start, width)
        lower = r.select("*", floor_to("interval_timestamp", width).alias("_b"))
        upper = r.select("*", plus_seconds(floor_to("interval_timestamp", width), width).alias("_b"))
        candidates = lower.unionByName(upper)
        hits = candidates.join(summary, [*keys, "_b"], "inner").filter(
            (F.col("_last") >= start) & (F.col("_first") < end)
        ).select(*keys, "interval_timestamp").dropDuplicates()
        orphans = r.join(hits, [*keys, "interval_timestamp"], "left_anti").select(
            F.lit(granularity).alias("granularity"), *keys, "interval_timestamp", "records_count"
        )
        out = orphans if out is None else out.unionByName(orphans)
    return out


def rollup_consistency(rollups: dict[str, DataFrame], keys=("asset",)) -> DataFrame:
    """Coarse buckets whose count, high or low disagrees with the 2-hour rows inside them."""
    keys = list(keys)
    fine = rollups["prices_aggregated_2h"]
    out = None
    for granularity in ("4h", "daily"):
        table, width = GRANULARITIES[granularity]
        agg = fine.groupBy(*keys, floor_to("interval_timestamp", width).alias("interval_timestamp")).agg(
            F.sum("records_count").cast("long").alias("fine_count"),
            F.max("max_btc_usd").alias("fine_max"),
            F.min("min_btc_usd").alias("fine_min"),
            F.lit(True).alias("_fine"),
        )
        coarse = rollups[table].select(
            *keys,
            "interval_timestamp",
            F.col("records_count").alias("coarse_count"),
            F.col("max_btc_usd").alias("coarse_max"),
            F.col("min_btc_usd").alias("coarse_min"),
            F.lit(True).alias("_coarse"),
        )
        j = agg.join(coarse, [*keys, "interval_timestamp"], "full_outer")
        differs = (
            F.col("_fine").isNull()
            | F.col("_coarse").isNull()
            | ~F.col("fine_count").eqNullSafe(F.col("coarse_count"))
            | ~F.col("fine_max").eqNullSafe(F.col("coarse_max"))
            | ~F.col("fine_min").eqNullSafe(F.col("coarse_min"))
        )
        part = j.filter(differs).select(
            F.lit(granularity).alias("granularity"),
            *keys,
            "interval_timestamp",
            "fine_count",
            "coarse_count",
            "fine_max",
            "coarse_max",
            "fine_min",
            "coarse_min",
        )
        out = part if out is None else out.unionByName(part)
    return out


def implied_fx_mismatch(silver: DataFrame) -> DataFrame:
    """Rows whose stored rate differs from ``round(brl / usd, 4)`` (null vs value differs)."""
    expected = F.when(F.col("btc_brl").isNotNull(), implied_fx("btc_usd", "btc_brl")).cast(RATE)
    return (
        silver.select("asset", "price_timestamp", "btc_usd", "btc_brl", "usd_brl", expected.alias("expected_usd_brl"))
        .filter(~F.col("usd_brl").eqNullSafe(F.col("expected_usd_brl")))
    )


def daily_median_rate(silver: DataFrame) -> DataFrame:
    """Per UTC day, the ``ceil(n/2)``-th smallest non-null rate over all keys.

    Exact and distributed: rates are counted per (day, value), then a running
    count over the distinct values of each day finds the median.  Memory per
    day is bounded by the distinct rates that day, not by its rows.
    """
    counts = (
        silver.filter(F.col("usd_brl").isNotNull())
        .groupBy(utc_day("price_timestamp").alias("day"), "usd_brl")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    w = Window.partitionBy("day").orderBy("usd_brl").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy("day")
    ranked = counts.select(
        "day", "usd_brl", F.sum("c").over(w).alias("cum"), F.sum("c").over(total).alias("n")
    )
    return (
        ranked.filter(F.col("cum") >= F.ceil(F.col("n") / 2))
        .groupBy("day")
        .agg(F.min("usd_brl").alias("day_median"))
    )


def fx_outliers(silver: DataFrame, tolerance: float = FX_TOLERANCE) -> DataFrame:
    """Rows whose rate strays more than ``tolerance`` from the day's median rate; days with a median of zero have none."""
    medians = daily_median_rate(silver)
    rows = silver.filter(F.col("usd_brl").isNotNull()).select(
        "asset", "price_timestamp", "usd_brl", utc_day("price_timestamp").alias("day")
    )
    # One row per calendar day, whatever the number of rows.
    j = rows.join(F.broadcast(medians.filter("day_median != 0")), "day", "inner")
    off = F.col("usd_brl") - F.col("day_median")
    return j.filter(F.abs(off) > F.lit(Decimal(str(tolerance))) * F.abs("day_median")).select(
        "asset",
        "price_timestamp",
        "usd_brl",
        F.col("day_median").cast(RATE).alias("day_median"),
        (off.cast("double") / F.col("day_median").cast("double")).alias("rel_dev"),
    )


__all__ = [
    "check_unique",
    "check_not_null",
    "check_accepted_values",
    "check_constraints",
    "quality_report",
    "positive_price_check",
    "referential_check",
    "rollup_consistency",
    "implied_fx_mismatch",
    "fx_outliers",
]
