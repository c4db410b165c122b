"""Benchmark decontamination with a suffix automaton of the test items.

Texts are read as lower-cased runs of letters, digits and other non-ASCII characters.
A window is ``window`` consecutive words of a test item; an item with fewer words is
one window as a whole.  Wherever a window occurs in a document, its words are hit.

One automaton holds every word sequence of all items.  A document streams through it
once, and the automaton always knows the longest item passage that ends at the
current word, so all windows are found at any offset in one pass and without a shuffle.
The automaton is sent to every task and holds at most ``block_words`` item words.
A larger benchmark is cut into blocks, which the documents pass one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteforge.llm.tables import carried, restored, schema_with, stored
from quoteforge.llm.words import slices, split, without

SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


class Automaton:
    """Generalised suffix automaton of items, each a list of word keys."""

    def __init__(self, items: list[tuple[str | None, list[int]]], window: int) -> None:
        self.window = window
        self.least = min([window, *(len(words) for _, words in items)])
        self.vocabulary = np.array(sorted({w for _, words in items for w in words}), np.uint64)
        self.length, self.link, self.next = [0], [-1], [{}]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.items: list[set] = [set() for _ in self.length]
        self.short: list[list] = [[] for _ in self.length]
        for name, words in items:
            self._enter(name, words)
        # The state of the last ``window`` words of each state, and the short items that end it.
        self.home = list(range(len(self.length)))
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            above = self.link[state]
            if self.length[above] >= window:
                self.home[state] = self.home[above]
            self.short[state] = self.short[state] + self.short[above]

    def _copy(self, state: int, length: int) -> int:
        self.length.append(length)
        self.link.append(self.link[state])
        self.next.append(dict(self.next[state]))
        self.link[state] = len(self.length) - 1
        return len(self.length) - 1

    def _redirect(self, state: int, word: int, old: int, new: int) -> None:
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]

    def _extend(self, last: int, word: int) -> int:
        """Add a word after the passage that ends in state ``last``."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            fresh = self._copy(known, self.length[last] + 1)
            self._redirect(last, word, known, fresh)
            return fresh
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        self.next.append({})
        fresh, state = len(self.length) - 1, last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = fresh
            state = self.link[state]
        if state >= 0:
            self.link[fresh] = self._extend(state, word)
        return fresh

    def _enter(self, name: str | None, words: list[int]) -> None:
        """Note the item at every state whose passages it contains."""
        state = 0
        for word in words:
            state = self.next[state][word]
            at = state
            while at > 0 and self.length[at] >= self.window and name not in self.items[at]:
                self.items[at].add(name)
                at = self.link[at]
        if 0 < len(words) < self.window:
            self.short[state].append((len(words), name))

    def match(self, words: list[int], hit: np.ndarray, found: set) -> None:
        """Stream words through the automaton; mark those that are hit and add the names of the items."""
        state = matched = 0
        for place, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.next[state]:
                continue
            state = self.next[state][word]
            matched += 1
            if matched >= self.window:
                hit[place - self.window : place] = True
                found |= self.items[self.home[state]]
            for length, name in self.short[state]:
                if length <= matched:
                    hit[place - length : place] = True
                    found.add(name)


def _blocks(items: DataFrame, block_words: int) -> Iterator[list[tuple[str | None, list[int]]]]:
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").filter("text is not null").toLocalIterator():
        words = split(pa.array([row.text]), SEPARATORS, fold=True).keys().tolist()
        if words and size + len(words) > block_words and block:
            yield block
            block, size = [], 0
        if words:
            block.append((row.item_id, words))
            size += len(words)
    yield block


def _matched(automaton: Automaton | None, with_text: bool, cut: bool):
    """Find hits; add them to those of earlier blocks.  With ``cut``, also cut them from the text."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split(batch.column("text"), SEPARATORS, fold=True)
            keys, first = words.keys(), words.first.tolist()
            hit = np.zeros(len(keys), bool)
            names = [set(x or ()) for x in batch.column("items").to_pylist()]
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                for span in spans or ():
                    hit[first[i] + span["start"] : first[i] + span["stop"]] = True
            if automaton and automaton.vocabulary.size:
                at = np.minimum(np.searchsorted(automaton.vocabulary, keys), len(automaton.vocabulary) - 1)
                known = automaton.vocabulary[at] == keys
                # A match lies inside one text and in a run of words that all occur in items.
                opens = known.copy()
                opens[1:] &= ~known[:-1] | (np.diff(words.text_of) != 0)
                closes = known.copy()
                closes[:-1] &= ~known[1:] | (np.diff(words.text_of) != 0)
                starts, stops = np.flatnonzero(opens), np.flatnonzero(closes) + 1
                long = stops - starts >= automaton.least
                for a, b in zip(starts[long].tolist(), stops[long].tolist()):
                    automaton.match(keys[a:b].tolist(), hit[a:b], names[int(words.text_of[a])])
            texts, spans = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                own = hit[first[i] : first[i + 1]]
                edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist()
                spans.append([{"start": a, "stop": b} for a, b in zip(edges[0::2], edges[1::2])])
                texts.append(without(text, words, i, ~own) if edges and cut else text)
            made = {
                "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                "items": pa.array([sorted(x for x in n if x is not None) for n in names], pa.list_(pa.string())),
                "n_words": pa.array(words.counts),
            }
            columns = {n: batch.column(n) for n in batch.schema.names if n not in made and n != "text"}
            yield pa.record_batch(columns | ({"text": pa.array(texts, pa.string())} if with_text else {}) | made)

    return match


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10, cut: bool = False, block_words: int = 100_000) -> DataFrame:
    """The benchmark passages in each document.

    ``items`` has ``item_id`` and ``text``.  Returns the columns of ``docs``, and ``n_words``,
    ``spans`` (word positions ``start`` to ``stop`` that are hit) and ``items`` (the ids of
    items with a window in the text, as strings in order).  ``text`` is returned only
    with ``cut``, without the hit words.  Columns of ``docs`` with the added names are replaced.

    A null text has no words.  Items without words match nothing; items without an
    id hit words but are not listed.  Each row given is one row returned.
    """
    docs = docs.drop("spans", "items", "n_words")
    others = [c for c in docs.columns if c != "text"]
    found = docs.selectExpr("*", "cast(array() as array<struct<start: int, stop: int>>) spans", "cast(array() as array<string>) items")
    blocks = list(_blocks(items, block_words))
    for i, block in enumerate(blocks, 1):
        last = i == len(blocks)
        added = "text string, " * (cut or not last) + "spans array<struct<start: int, stop: int>>, items array<string>, n_words long"
        found = found.mapInArrow(_matched(Automaton(block, window), cut or not last, cut and last), schema_with(docs, others, added))
        found = found if last else stored(found.drop("n_words"))
    return found


def _hits() -> Column:
    return F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["stop"] - x["start"])


def leak_report(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (of the item ids, comma-joined) and ``contaminated``."""
    found = find_leaks(docs.select("doc_id", "text"), items, window).withColumn("n_hit", _hits())
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = 10, max_share: float = 0.5) -> DataFrame:
    """The documents, with all their columns, without benchmark passages.

    Documents of which more than ``max_share`` of the words are hit go as a whole.
    """
    found = find_leaks(carried(docs), items, window, cut=True)
    return restored(found.filter(_hits() <= max_share * F.col("n_words")), docs)
