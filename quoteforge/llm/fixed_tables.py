"""Tables of a fixed size that every task fills on its own and Spark adds up."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quoteforge.llm.words import slices

PARTS = 256


def summed(rows: DataFrame, fill: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int, finish: Callable[[np.ndarray], np.ndarray] = np.asarray) -> np.ndarray:
    """Add up the tables of ``size`` whole numbers that ``fill`` makes, one in each task.

    ``finish`` turns the sums into what comes back to the driver; it sees one part of
    the table at a time.  ``size`` must be a multiple of ``PARTS`` and, like all that
    is sent, does not depend on the number of rows.
    """

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, numbers in enumerate(np.split(fill(batches), PARTS)):
            if numbers.any():
                packed = pa.compress(numbers.tobytes(), "zstd", asbytes=True)
                yield pa.record_batch({"part": pa.array([part]), "kind": pa.array([numbers.dtype.str]), "packed": pa.array([packed], pa.binary())})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = None, np.zeros(size // PARTS, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                part, kind = row["part"], np.dtype(row["kind"])
                total += np.frombuffer(pa.decompress(row["packed"], total.size * kind.itemsize, "zstd"), kind)
        yield pa.record_batch({"part": pa.array([part]), "packed": pa.array([finish(total).tobytes()], pa.binary())})

    parts = rows.mapInArrow(filled, "part long, kind string, packed binary").groupBy("part").applyInArrow(added, "part long, packed binary")
    empty = finish(np.zeros(size // PARTS, np.int64))
    made = np.tile(empty, (PARTS, 1))
    for row in parts.collect():
        made[row.part] = np.frombuffer(row.packed, empty.dtype)
    return made.ravel()


def ahead(values: np.ndarray, lead: int, fill) -> np.ndarray:
    """The value ``lead`` places further on, or ``fill`` past the end."""
    return np.append(values[lead:], np.full(lead, fill, values.dtype))[: len(values)]


def marked(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which places have their bit set in a table; none does for -1."""
    return (places >= 0) & (table[places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1).astype(bool)


def frequent_sequences(docs: DataFrame, read: Callable[[pa.RecordBatch, int], Any], least: int, bits: int, sizes: list[int], pairs: np.ndarray | None = None) -> list[np.ndarray]:
    """For each of ``sizes`` a table of bits: whether the sequences of so many words at a place occur ``least`` times or more.

    Sequences may share a place, so a frequent one is always marked, and now and then a rare one too.
    ``read(batch, bits)`` gives the words of a batch; its ``places(size)`` says where the sequence
    from each word on is counted, -1 for nowhere.  With the table of ``pairs``, only sequences made of frequent pairs are counted.
    """
    kind = np.min_scalar_type(2 * least)
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    def fill(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        seen = np.zeros((len(sizes), 1 << bits), kind)
        for batch in slices(batches, size=4 << 20):
            words = read(batch, bits)
            goes_on = None if shared.value is None else marked(shared.value, words.places(2))
            for size, table in zip(sizes, seen):
                places = words.places(size)
                counted = places >= 0
                for lead in range(size - 1 if goes_on is not None else 0):
                    counted &= ahead(goes_on, lead, False)
                places = np.sort(places[counted])
                first = np.flatnonzero(np.diff(places, prepend=-1))
                times = np.minimum(np.diff(first, append=len(places)), least).astype(kind)
                table[places[first]] = np.minimum(table[places[first]] + times, least)
        return seen.ravel()

    return list(summed(docs, fill, len(sizes) << bits, lambda total: np.packbits(total >= least)).reshape(len(sizes), -1))
