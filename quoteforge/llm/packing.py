"""Conflict-constrained best-fit packing of documents into training sequences.

A bin is one training sequence of ``capacity`` words.  Documents go in from the
longest to the shortest.  Open bins are kept in order of the room they have left, and
each carries two bitmaps: sources that may add nothing more to it, and duplicate
clusters it already holds.  The search starts at the tightest bin with enough room
and moves on to the next larger one until a bin has no conflict; if none has, a new bin
is opened.

Packing needs no shuffle.  Each task packs its rows in loads of bounded size, so memory
does not grow with the data, and a task that runs again makes the same bins.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteforge.llm.words import slices, split

PARTS = pa.list_(pa.struct([("doc_id", pa.int64()), ("first_word", pa.int32()), ("n_words", pa.int32()), ("text", pa.string())]))
SCHEMA = "bin_id long, n_words long, parts array<struct<doc_id: long, first_word: int, n_words: int, text: string>>"


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int, per_source: int) -> list[list[int]]:
    """Bins, as lists of positions in ``sizes``; no size may exceed ``capacity``."""
    source_bits = {x: 1 << i for i, x in enumerate(dict.fromkeys(sources))}
    cluster_bits = {x: 1 << i for i, (x, n) in enumerate(Counter(clusters).items()) if n > 1}
    room: list[tuple[int, int]] = []
    bins, full, held, counts = [], [], [], []
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        source, cluster = source_bits[sources[item]], cluster_bits.get(clusters[item], 0)
        at = bisect_left(room, (sizes[item], -1))
        while at < len(room) and (full[room[at][1]] & source or held[room[at][1]] & cluster):
            at += 1
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left, chosen = capacity, len(bins)
            bins.append([])
            full.append(0)
            held.append(0)
            counts.append(Counter())
        bins[chosen].append(item)
        held[chosen] |= cluster
        counts[chosen][source] += 1
        if counts[chosen][source] >= per_source:
            full[chosen] |= source
        if left > sizes[item]:
            insort(room, (left - sizes[item], chosen))
    return bins


def pack(docs: DataFrame, capacity: int = 2048, per_source: int = 4, cluster: str | None = None) -> DataFrame:
    """Pack documents into bins of at most ``capacity`` words.

    Returns one row for each bin: ``bin_id`` (unique), ``n_words`` and ``parts``, each with
    ``doc_id``, the position of its first word in the document, its word count and its text.
    Documents longer than a bin are cut into parts; together, the parts of a document
    hold its whole text from the first word on.

    A bin holds at most ``per_source`` parts of one ``source`` (a null source counts as
    one) and one part of a duplicate cluster.  ``cluster`` names the column with the
    cluster; without it, texts with the same words are a cluster.  Documents without
    words, null texts included, are in no bin.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = TaskContext.get().partitionId() << 40
        for batch in slices(batches):
            words = split(batch.column("text"))
            spaced, starts = words.spaced()
            given = batch.column("cluster").to_pylist()
            ids, origins = batch.column("doc_id").to_pylist(), batch.column("source").to_pylist()
            first, begins = words.first.tolist(), words.begins.tolist()
            parts, sources, clusters = [], [], []
            for i in range(len(batch)):
                group = xxhash.xxh64_intdigest(spaced[starts[first[i]] : starts[first[i + 1]]]) if given[i] is None else given[i]
                for at in range(first[i], first[i + 1], capacity):
                    stop = min(at + capacity, first[i + 1])
                    end = int(words.start[stop]) if stop < first[i + 1] else begins[i + 1] - 1
                    parts.append((ids[i], at - first[i], stop - at, words.raw[int(words.start[at]) : end].decode()))
                    sources.append(origins[i])
                    clusters.append(group)
            bins = best_fit([x[2] for x in parts], sources, clusters, capacity, per_source)
            rows = [[dict(zip(("doc_id", "first_word", "n_words", "text"), parts[i])) for i in one] for one in bins]
            yield pa.record_batch({
                "bin_id": pa.array(range(made, made + len(bins)), pa.int64()),
                "n_words": pa.array([sum(x["n_words"] for x in row) for row in rows], pa.int64()),
                "parts": pa.array(rows, PARTS),
            })
            made += len(bins)

    group = F.lit(None).cast("string") if cluster is None else F.col(cluster).cast("string")
    source = F.col("source").cast("string") if "source" in docs.columns else F.lit(None).cast("string")
    return docs.select("doc_id", "text", source.alias("source"), group.alias("cluster")).mapInArrow(packed, SCHEMA)
