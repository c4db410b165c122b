"""Structured Streaming: continuous ingest, a continuously maintained rollup, and
running validation counts.

Stateful work that a streaming aggregate cannot express exactly (latest-wins
deduplication, late data of any age, the unfinished bucket) is kept in tables
and refreshed per micro-batch with the batch operators inside
``foreachBatch``; there is no watermark, so no late quote is dropped.  Every
batch's writes are keyed by its epoch, so a replayed epoch rewrites the same
partitions, and the checkpoint makes a restart resume where it stopped.
"""
