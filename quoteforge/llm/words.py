"""Words of a text column as flat arrays, for work inside Spark tasks.

A word is a run of bytes that are no separators.  The default separators are
space, tab, newline, vertical tab, form feed and carriage return.  Texts are
handled as UTF-8 bytes, so words keep every other character as it is.  Null
texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\f\r"
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``size`` bytes of text, or one row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


@dataclass
class Words:
    """Words of several texts: word ``i`` is ``raw[start[i]:end[i]]``; text ``d`` has words ``first[d]`` to ``first[d + 1]`` and starts at ``begins[d]``."""

    raw: bytes
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    inside: np.ndarray
    begins: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Number of words in each text."""
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def keys(self) -> np.ndarray:
        """A 64-bit key for each word, built from eight bytes at a time."""
        eight = np.ndarray(len(self.raw) - 7, np.uint64, self.raw, 0, (1,))
        length = self.end - self.start
        keys = _paired(length.astype(np.uint64), eight[self.start] & FIRST_BYTES[np.minimum(length, 8)])
        at, longer = 8, np.flatnonzero(length > 8)
        while len(longer):
            more = eight[self.start[longer] + at] & FIRST_BYTES[np.minimum(length[longer] - at, 8)]
            keys[longer] = _paired(keys[longer], more)
            at += 8
            longer = longer[length[longer] > at]
        return keys

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """All words, each followed by one space, and where each word starts (with the total length last)."""
        keep = self.inside.copy()
        keep[self.end] = True
        letters = np.where(self.inside, np.frombuffer(self.raw, np.uint8), np.uint8(32))[keep]
        starts = np.zeros(len(self.start) + 1, np.int64)
        np.cumsum(self.end - self.start + 1, out=starts[1:])
        return letters.tobytes(), starts


def split(texts: pa.Array, separators: bytes = SPACES, fold: bool = False) -> Words:
    """Split texts into words.  ``fold`` lower-cases A to Z first."""
    docs = [x or b"" for x in texts.cast(pa.binary()).to_pylist()]
    raw = b"\n".join([*docs, b"\n" * 8])
    if fold:
        raw = raw.translate(LOWER)
    word_byte = np.ones(256, bool)
    word_byte[list(separators)] = False
    inside = word_byte[np.frombuffer(raw, np.uint8)]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    start, end = edges[0::2], edges[1::2]
    begins = np.zeros(len(docs) + 1, np.int64)
    np.cumsum([len(x) + 1 for x in docs], out=begins[1:])
    return Words(raw, start, end, np.searchsorted(start, begins), inside, begins)


def _paired(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit key for each pair of keys; the order of a pair counts."""
    keys = left * np.uint64(0x9E3779B97F4A7C15)
    keys += right
    keys ^= keys >> np.uint64(32)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(29)
    return keys


def chained(keys: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit key for each run of ``length`` keys, by the run's first position."""
    made, reach, size = None, 0, 1
    while True:
        if length & size:
            made = keys if made is None else _paired(made[: max(0, len(keys) - reach)], keys[reach:])
            reach += size
        size *= 2
        if size > length:
            return made
        keys = _paired(keys[: max(0, len(keys) - size // 2)], keys[size // 2 :])


def without(text: str, words: Words, text_index: int, kept: np.ndarray) -> str:
    """A text without the words that are not ``kept``; what follows a word goes with it."""
    first, last = words.first[text_index], words.first[text_index + 1]
    raw = text.encode()
    stops = [*(words.start[first:last] - words.begins[text_index]).tolist(), len(raw)]
    edges = np.flatnonzero(np.diff(kept, prepend=False, append=False)).tolist()
    return b"".join(raw[stops[a] : stops[b]] for a, b in zip(edges[0::2], edges[1::2])).decode()
