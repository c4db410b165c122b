"""Continuously maintained spot-price rollups from bronze spot quotes read as a stream.

Each micro-batch of quotes is appended to bronze, and the UTC days it touches
are recomputed: silver (latest collection per asset and second, invalid
prices dropped first) and the rollups.  A quote that arrives late, with an
old collection time, simply touches an old day, which is recomputed; the
newest, unfinished bucket is always present.  There is no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quoteforge.jobs.layers import refresh_days, touched_days
from quoteforge.schemas import RAW_REALTIME
from quoteforge.session import configure
from quoteforge.sources.lake import Lake


def process_quotes(lake: Lake, batch_df: DataFrame, epoch_id: int) -> None:
    batch = f"q{epoch_id}"
    lake.append("raw_realtime", batch_df.select(*[f.name for f in RAW_REALTIME.fields]), batch)
    new_rt = lake.read_batch("raw_realtime", batch)
    if new_rt is not None:
        refresh_days(lake, touched_days(new_rt, None), f"stream/{batch}")


def start_rollup_stream(
    spark: SparkSession,
    lake: Lake,
    quotes_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start maintaining the rollups from Parquet files of bronze spot quotes in ``quotes_dir``."""
    configure(spark)
    reader = spark.readStream.schema(RAW_REALTIME)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(quotes_dir)
    writer = stream.writeStream.foreachBatch(lambda df, epoch: process_quotes(lake, df, epoch)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()
