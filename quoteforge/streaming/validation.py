"""Running counts of landed spot responses per validation outcome.

A native streaming aggregate: each response is judged by the quote rules as it
streams in and counted per error code in Spark's state store; the complete
counts are written after every micro-batch.  The checkpoint holds the state,
so a restart neither loses nor double-counts a response.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteforge.operators.validation import validate_realtime
from quoteforge.session import configure
from quoteforge.sources.landed import LANDED_WITH_CORRUPT, TIMESTAMP_FORMAT, scan_realtime


def start_validation_counts(
    spark: SparkSession,
    landed_dir: str,
    checkpoint: str,
    output: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep ``output`` (Parquet) holding ``error_code, n`` over all spot responses landed so far."""
    configure(spark)
    reader = spark.readStream.schema(LANDED_WITH_CORRUPT).option("timeZone", "UTC").option("timestampFormat", TIMESTAMP_FORMAT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    judged = validate_realtime(scan_realtime(reader.json(landed_dir)))
    counts = judged.groupBy("error_code").agg(F.count(F.lit(1)).alias("n"))

    def publish(df, epoch_id):
        df.write.mode("overwrite").parquet(output)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()
