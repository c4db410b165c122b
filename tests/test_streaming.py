"""Streams equal their batch versions, across micro-batches and a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from support import data_dir
from quoteforge.operators import rollups, silver, validation
from quoteforge.sources.landed import envelope, read_landed, scan_realtime, write_landed
from quoteforge.sources.lake import Lake, read_table
from quoteforge.streaming.rollups import start_rollup_stream
from quoteforge.streaming.validation import start_validation_counts

SF = "sf0.001"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def halves(df):
    tagged = df.withColumn("_h", F.rand(5) < 0.5)
    return tagged.filter("_h").drop("_h"), tagged.filter("NOT _h").drop("_h")


def test_stream_rollup_equals_batch_rollup(spark, scratch):
    quotes = read_table(spark, data_dir(SF), "raw_realtime")
    first, second = halves(quotes)
    lake = Lake(spark, os.path.join(scratch, "lake"))
    qdir, ckpt = os.path.join(scratch, "quotes"), os.path.join(scratch, "ckpt")
    first.repartition(2).write.parquet(qdir, mode="append")
    start_rollup_stream(spark, lake, qdir, ckpt, max_files_per_trigger=1).awaitTermination()
    second.repartition(2).write.parquet(qdir, mode="append")
    start_rollup_stream(spark, lake, qdir, ckpt, max_files_per_trigger=1).awaitTermination()
    want = rollups.rollup_at(silver.build_silver(quotes, None), "2h")
    assert rows(lake.table("prices_aggregated_2h")) == rows(want)


def test_stream_validation_counts_equal_batch_counts(spark, scratch):
    folder = data_dir(SF)
    landed = envelope(read_landed(spark, f"{folder}/landed_responses.parquet", "parquet"))
    first, second = halves(landed)
    ldir, ckpt, out = (os.path.join(scratch, x) for x in ("landed", "ckpt", "out"))
    write_landed(first, ldir, 2)
    start_validation_counts(spark, ldir, ckpt, out, max_files_per_trigger=1).awaitTermination()
    write_landed(second, ldir, 2)
    start_validation_counts(spark, ldir, ckpt, out, max_files_per_trigger=1).awaitTermination()
    want = validation.validate_realtime(scan_realtime(landed)).groupBy("error_code").count()
    assert rows(spark.read.parquet(out)) == rows(want)
