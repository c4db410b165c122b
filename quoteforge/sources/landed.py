"""Landed API responses: one JSON envelope per line (or the same columns in Parquet).

The envelope has a fixed schema; ``payload`` is read as text so malformed
JSON survives byte for byte.  No schema is ever inferred from payloads.
Lines that do not parse as an envelope keep their text in ``_corrupt_record``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteforge.schemas import HISTORY_ENDPOINT, LANDED, LANDED_COLUMNS, SPOT_ENDPOINT

CORRUPT = "_corrupt_record"
# Timestamp text in landed JSON: ISO-8601 with microseconds and offset, so no precision is lost.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
LANDED_WITH_CORRUPT = T.StructType(LANDED.fields + [T.StructField(CORRUPT, T.StringType())])


def read_landed(spark: SparkSession, path: str | list[str], fmt: str = "json") -> DataFrame:
    """Read landed responses with the envelope schema.

    ``fmt`` is ``"json"`` (JSON Lines, the landing format) or ``"parquet"``.
    The result has the eight envelope columns plus ``_corrupt_record``.
    """
    if fmt == "json":
        return (
            spark.read.schema(LANDED_WITH_CORRUPT)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT)
            .option("timeZone", "UTC")
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .json(path)
        )
    if fmt == "parquet":
        df = spark.read.schema(LANDED).parquet(*([path] if isinstance(path, str) else path))
        return df.withColumn(CORRUPT, F.lit(None).cast("string"))
    raise ValueError(f"unknown landed format {fmt!r}; use 'json' or 'parquet'")


def envelope(landed: DataFrame) -> DataFrame:
    """The eight envelope columns, dropping the corrupt-line column."""
    return landed.select(*LANDED_COLUMNS)


def scan_realtime(landed: DataFrame) -> DataFrame:
    """Spot-quote responses, every row kept (repeats and bad payloads included)."""
    return envelope(landed.filter(F.col("endpoint") == SPOT_ENDPOINT))


def scan_historical(landed: DataFrame) -> DataFrame:
    """Price-history responses, one per currency, every row kept."""
    return envelope(landed.filter(F.col("endpoint") == HISTORY_ENDPOINT))


def write_landed(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write envelope rows as JSON Lines (used to land responses and in tests)."""
    out = df.select(*LANDED_COLUMNS)
    if files:
        out = out.repartition(files)
    out.write.mode("append").option("timeZone", "UTC").option("timestampFormat", TIMESTAMP_FORMAT).json(path)
