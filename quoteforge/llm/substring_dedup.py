"""Substring deduplication: cut passages that already occur earlier in the corpus.

A window is ``window`` consecutive words of one document.  A window is a
repeat if the same words also start earlier: in a document with a smaller
``doc_id``, or earlier in the same document.  Every word that a repeated window
covers is cut.  Windows are judged on the texts as given, not on what is left.

How it scales.  Windows are never sent one by one.  Each window belongs to the
bucket of its minimiser, the smallest hash among its short word sequences.
Neighbouring windows mostly share it, so a whole run of them travels as one
packed string (about three times the text in total, compressed).  A run that
repeats within one slice of the input travels only once, so a passage that
fills the corpus does not fill its bucket.  Inside a bucket the windows are
sorted by hash, and equal hashes are confirmed word by word.  A task holds one bucket at
a time.  There are ``buckets_per_partition`` for each of ``spark.sql.shuffle.partitions``, so
set that to grow with the corpus: one for every 10 MB of text keeps buckets at a few MB.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteforge.llm.tables import carried, restored, schema_with
from quoteforge.llm.words import Words, chained, slices, split, without

SPANS = "doc_id long, text_key int, start int, stop int"
# Tells texts apart that share a ``doc_id``.
TEXT_KEY = "cast(xxhash64(text) & 2147483647 as int)"


def _span_batch(doc, text_key, start, stop) -> pa.RecordBatch:
    return pa.record_batch({"doc_id": pa.array(doc, pa.int64()), "text_key": pa.array(text_key, pa.int32()), "start": pa.array(start, pa.int32()), "stop": pa.array(stop, pa.int32())})


def _packed(table: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 1))) as writer:
        writer.write_batch(table)
    return sink.getvalue().to_pybytes()


def _unpacked(blob: bytes) -> pa.Table:
    return pa.ipc.open_stream(blob).read_all()


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values, by the run's first position."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def _runs(window: int, minimiser: int, buckets: int):
    """Map side: cut texts into packed runs of windows with one minimiser."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=4 << 20):
            words = split(batch.column("text"))
            if len(words.start) < window:
                continue
            order = chained(words.keys(), minimiser) >> np.uint64(1)
            # Sequences of very short words are common, so they name a bucket only where nothing else can.
            # Separators count as one byte each, so that copies spaced differently get the same bucket.
            spaced, starts = words.spaced()
            order[starts[minimiser:] - starts[:-minimiser] <= 4 * minimiser] |= np.uint64(1 << 63)
            least = _smallest(order, window - minimiser + 1)
            text_of = words.text_of
            whole = text_of[: len(least)] == text_of[window - 1 :]
            begins = whole.copy()
            begins[1:] &= (least[1:] != least[:-1]) | ~whole[:-1]
            ends = whole.copy()
            ends[:-1] &= begins[1:] | ~whole[1:]
            first, last = np.flatnonzero(begins), np.flatnonzero(ends) + window
            if not len(first):
                continue
            # The earliest document comes first, so that it keeps a run which others repeat.
            doc_ids, text_keys = (batch.column(c).to_numpy()[text_of[first]] for c in ("doc_id", "text_key"))
            if np.any(np.diff(doc_ids) < 0):
                order = np.argsort(doc_ids, kind="stable")
                first, last, doc_ids, text_keys = first[order], last[order], doc_ids[order], text_keys[order]
            at = first - words.first[text_of[first]]
            packed = [spaced[a:b] for a, b in zip(starts[first].tolist(), (starts[last] - 1).tolist())]
            seen: dict[bytes, int] = {}
            origin = np.array([seen.setdefault(x, i) for i, x in enumerate(packed)])
            earliest = np.flatnonzero(origin == np.arange(len(origin)))
            later = (doc_ids != doc_ids[origin]) | (at != at[origin])
            if later.any():
                spans = _span_batch(doc_ids[later], text_keys[later], at[later], (at + last - first)[later])
                yield pa.record_batch({"bucket": pa.array([-1 - int(first[later][0])], pa.int64()), "packed": pa.array([_packed(spans)], pa.binary())})
            bucket = (least[first[earliest]] % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            bucket, chosen = bucket[order], earliest[order]
            rows = pa.record_batch({"text": pa.array([packed[i] for i in chosen.tolist()], pa.binary()), "doc_id": pa.array(doc_ids[chosen]), "text_key": pa.array(text_keys[chosen]), "at": pa.array(at[chosen].astype(np.int32))})
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
            blobs = [_packed(rows.slice(a, b - a)) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
            yield pa.record_batch({"bucket": pa.array(bucket[cuts[:-1]]), "packed": pa.array(blobs, pa.binary())})

    return cut


def _edges(words: Words, first: np.ndarray, window: int) -> tuple[list[int], list[int]]:
    return words.start[first].tolist(), words.end[first + window - 1].tolist()


def _repeats(window: int):
    """Reduce side: sort the windows of one bucket and return those that start earlier elsewhere."""

    def find(key: tuple, group: pa.Table) -> pa.Table:
        parts = [_unpacked(x) for x in group.column("packed").to_pylist()]
        if key[0].as_py() < 0:
            return pa.concat_tables(parts)
        runs = pa.concat_tables(parts).combine_chunks()
        runs = runs.sort_by([("doc_id", "ascending"), ("at", "ascending")])
        words = split(runs.column("text").combine_chunks())
        run = words.text_of
        keys = chained(words.keys(), window)
        todo = np.flatnonzero(run[: len(keys)] == run[window - 1 :])
        doc = runs.column("doc_id").to_numpy()[run[todo]]
        at = runs.column("at").to_numpy()[run[todo]] + (todo - words.first[run[todo]])
        repeated = np.zeros(len(todo), bool)
        left = np.arange(len(todo))
        while len(left):
            order = left[np.argsort(keys[todo[left]], kind="stable")]
            heads = np.flatnonzero(np.diff(keys[todo[order]], prepend=~keys[todo[order[:1]]]))
            head = order[np.repeat(heads, np.diff(heads, append=len(order)))]
            rest = order != head
            order, head = order[rest], head[rest]
            same = np.array([words.raw[a:b] == words.raw[c:d] for a, b, c, d in zip(*_edges(words, todo[order], window), *_edges(words, todo[head], window))], bool)
            repeated[order[same & ((doc[order] != doc[head]) | (at[order] != at[head]))]] = True
            left = np.sort(order[~same])  # equal hashes of different words: compare these among themselves
        found = np.flatnonzero(repeated)
        opens = np.ones(len(found), bool)
        opens[1:] = (np.diff(found) != 1) | (np.diff(run[todo[found]]) != 0)
        first = found[opens]
        last = found[np.roll(opens, -1)] if len(found) else first
        text_key = runs.column("text_key").to_numpy()[run[todo[first]]]
        return pa.Table.from_batches([_span_batch(doc[first], text_key, at[first], at[last] + window)])

    return find


def repeated_spans(docs: DataFrame, window: int = 20, minimiser: int = 3, buckets_per_partition: int = 8) -> DataFrame:
    """Word spans that repeat an earlier passage: ``doc_id``, ``text_key``, ``start``, ``stop`` (exclusive), possibly overlapping."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = (
        docs.select("doc_id", "text", F.expr(TEXT_KEY).alias("text_key"))
        .filter("doc_id is not null and text is not null")
        .mapInArrow(_runs(window, minimiser, partitions * buckets_per_partition), "bucket long, packed binary")
    )
    return runs.groupBy("bucket").applyInArrow(_repeats(window), SPANS)


def _cut(with_text: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=4 << 20):
            texts, n_words, n_removed, digests = [], [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                raw = (text or "").encode()
                words = raw.split()
                kept = np.ones(len(words), bool)
                for span in spans or ():
                    kept[span["start"] : span["stop"]] = False
                left = words
                if not kept.all():
                    left = [words[i] for i in np.flatnonzero(kept).tolist()]
                    if with_text:
                        text = without(text, split(pa.array([text])), 0, kept)
                texts.append(text)
                n_words.append(len(words))
                n_removed.append(len(words) - len(left))
                digests.append(hashlib.sha256(b" ".join(left)).hexdigest())
            made = {"n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "kept_sha256": pa.array(digests, pa.string())}
            columns = {n: batch.column(n) for n in batch.schema.names if n not in ("spans", "text", "text_key")}
            yield pa.record_batch(columns | ({"text": pa.array(texts, pa.string())} if with_text else {}) | made)

    return cut


def _without_repeats(docs: DataFrame, window: int, with_text: bool) -> DataFrame:
    spans = repeated_spans(docs, window).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    others = [c for c in docs.columns if c != "text"]
    schema = schema_with(docs, others, "text string, " * with_text + "n_words long, n_removed long, kept_sha256 string")
    return docs.withColumn("text_key", F.expr(TEXT_KEY)).join(spans, ["doc_id", "text_key"], "left").mapInArrow(_cut(with_text), schema)


def cut_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """The documents, with all their columns, without the passages that occur earlier in the corpus.

    What is left of a text keeps its line breaks.  A null text stays null.  A
    document shorter than a window is never cut.  Documents without a ``doc_id`` have
    no place in the order: they are returned uncut and cut nothing.  Rows that repeat
    a ``doc_id`` and text are one document given twice: they are cut alike, and not
    for being the same.  Different texts under one ``doc_id`` are cut each for its own
    repeats, and not for a passage that stands at the same place in both.  An empty table gives an empty result.
    """
    return restored(_without_repeats(carried(docs), window, True), docs)


def repeat_report(docs: DataFrame, window: int = 20) -> DataFrame:
    """What ``cut_repeats`` does to each document.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``, the SHA-256 of the
    kept words joined by one space.
    """
    return _without_repeats(docs.select("doc_id", "text"), window, False)
