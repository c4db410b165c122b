"""Phrase collocations: word sequences that occur together far more often than apart.

A phrase of two or more words is cut in two at every place.  Its score is how often it
occurs against how often both parts do, at the cut where this is lowest.

How it works.  A window starts at every word and holds the words after it, up to the
longest phrase; where a piece of text ends, empty words fill it up.  Only these windows are counted.
A phrase starts as many windows as it has occurrences, so Spark's ROLLUP over the
windows' words gives the counts of all shorter phrases, of single words and of all words.

How it scales.  A phrase below ``least`` occurrences is of no interest, and neither is any
that holds it.  So words, pairs and longer sequences are counted first, in tables of fixed size in which
sequences may share a place.  Where a place stays below ``least``, all its sequences are rare, and
windows end before they become one.  Only frequent phrases are then left to shuffle.  The tables never
hide a frequent phrase, so their size changes the amount of shuffled data and no result; with
``2 ** bits`` places, one for every ten words of text is plenty.  A task holds two bytes for each place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteforge.llm.fixed_tables import ahead, frequent_sequences, marked
from quoteforge.llm.tables import stored
from quoteforge.llm.words import chained, slices, split

BREAKS = b".,;:!?\n\x0b\x0c\r"


class Sequence:
    """The words of some texts in a row, lower-cased."""

    def __init__(self, batch: pa.RecordBatch, bits: int) -> None:
        self.words, self.bits = split(batch.column("text"), b" \t" + BREAKS, fold=True), bits
        raw = np.frombuffer(self.words.raw, np.uint8)
        self.piece = np.cumsum(np.isin(raw, np.frombuffer(BREAKS, np.uint8)), dtype=np.int32)[self.words.start]
        language = np.array([zlib.crc32(x.encode()) for x in batch.column("lang").to_pylist()], np.uint64)
        self.language = language[self.words.text_of]
        self.keys = self.words.keys()

    def places(self, size: int) -> np.ndarray:
        """Where in a table of ``2 ** bits`` places the ``size`` words from each word on are counted; -1 if its piece of text ends before."""
        made = np.full(len(self.keys), -1)
        if len(made) >= size:
            whole = self.piece[size - 1 :] == self.piece[: len(made) - size + 1]
            mixed = (chained(self.keys, size) ^ self.language[: len(whole)]) * np.uint64(0x9E3779B97F4A7C15)
            made[: len(whole)] = np.where(whole, (mixed >> np.uint64(64 - self.bits)).astype(np.int64), -1)
        return made

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """The number of each word in a list of the distinct words, and that list."""
        letters = np.frombuffer(self.words.raw, np.uint8)[self.words.inside]
        edges = np.zeros(len(self.keys) + 1, np.int64)
        np.cumsum(self.words.end - self.words.start, out=edges[1:])
        coded = pa.Array.from_buffers(pa.large_string(), len(self.keys), [None, pa.py_buffer(edges), pa.py_buffer(letters)]).dictionary_encode()
        return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def _windows(docs: DataFrame, longest: int, least: int, bits: int) -> DataFrame:
    """Distinct windows with their counts: ``lang``, ``w0``, ``w1`` ... and ``n``.

    A window is shuffled as one text, which takes less space than a column for each word.  Words have no spaces inside.
    """
    frequent = frequent_sequences(docs, Sequence, least, bits, [1, 2])
    frequent += frequent_sequences(docs, Sequence, least, bits, list(range(3, longest + 1)), frequent[1]) if longest > 2 else []
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=4 << 20):
            words = Sequence(batch, bits)
            if not len(words.keys):
                continue
            number, distinct = words.numbered()
            columns, inside, none = [], np.ones(len(number), bool), len(distinct)
            for lead in range(longest):
                inside &= marked(shared.value[lead], words.places(lead + 1))
                columns.append(np.where(inside, ahead(number, lead, none), none))
            code = batch.column("lang").dictionary_encode().indices.to_numpy().astype(np.int64)[words.words.text_of]
            for column in columns:
                _, first, code, n = np.unique(code * (none + 1) + column, return_index=True, return_inverse=True, return_counts=True)
            distinct = pa.concat_arrays([distinct.cast(pa.string()), pa.array([""])])
            language = batch.column("lang").take(pa.array(words.words.text_of[first]))
            window = pc.binary_join_element_wise(*[distinct.take(pa.array(column[first])) for column in columns], " ")
            yield pa.record_batch({"lang": language, "window": window, "n": pa.array(n)})

    counted = docs.mapInArrow(cut, "lang string, window string, n long").groupBy("lang", "window").agg(F.sum("n").alias("n"))
    words = counted.select("lang", F.split("window", " ").alias("words"), "n")
    return words.select("lang", *[F.col("words")[i].alias(f"w{i}") for i in range(longest)], "n")


def phrase_counts(docs: DataFrame, longest: int = 4, least: int = 30, bits: int = 25) -> DataFrame:
    """Phrases, single words included, with at least ``least`` occurrences: ``lang``, ``phrase``, ``size`` (its words) and ``f``.

    The row without words, of size 0, has the number of all words of its language.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    words = [F.col(f"w{i}") for i in range(longest)]
    sums = _windows(texts, longest, least, bits).rollup("lang", *words).agg(F.sum("n").alias("f"))
    last = F.coalesce(*reversed(words))
    named = sums.filter("lang is not null").filter(last.isNull() | ((last != "") & (F.col("f") >= least)))
    size = sum((word.isNotNull().cast("int") for word in words), F.lit(0))
    return named.select("lang", F.concat_ws(" ", *words).alias("phrase"), size.alias("size"), "f")


def _joined(first, count):
    return F.array_join(F.slice("words", first, count), " ")


def _scored(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Each candidate with its score at the cut where this is lowest."""
    places = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    cuts = candidates.select("lang", "phrase", "words", "size", F.col("f").alias("a"), places)
    cuts = cuts.select("lang", "phrase", "a", "k", _joined(F.lit(1), F.col("k")).alias("first"), _joined(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(count)), ["lang", part])
    score = F.expr("(cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0))) div (cast(l as decimal(19, 0)) + cast(r as decimal(19, 0)))")
    return cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")


def _covering(candidates: DataFrame) -> DataFrame:
    """For each shorter phrase inside a candidate, the count of the most frequent candidate that holds it."""
    inner = F.expr("""
        flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), at -> array_join(slice(words, at, n), ' '))))
    """)
    held = candidates.filter("size > 2").select("lang", F.explode(inner).alias("phrase"), "f")
    return held.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, covered: int = 80, top: int = 2000, bits: int = 25) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its first and second part do,
    and ``n`` how many words the language has.  ``score`` is two million times ``a`` over ``l + r``,
    rounded down.  Phrases lie within pieces of text between line breaks and the marks
    ``. , ; : ! ?``, and A to Z count as a to z.  A phrase is left out if a longer one holds it
    and has at least ``covered`` percent of its occurrences.

    ``docs`` has ``text`` and ``lang``; other columns are ignored.  A null text has no words, a null
    ``lang`` is ``und``, and repeated rows count each time.  Equal scores go by ``a``, then by the phrase's
    bytes.  A language without a frequent phrase has no row, so an empty table gives an empty result.
    """
    counts = stored(phrase_counts(docs, longest, least, bits))
    candidates = counts.filter("size > 1").withColumn("words", F.split("phrase", " "))
    ranked = _scored(candidates, counts).join(_covering(candidates), ["lang", "phrase"], "left").filter(f"longer is null or 100 * longer < {covered} * a")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")
    best = ranked.withColumn("rank", rank).filter(F.col("rank") <= top)
    totals = counts.filter("size = 0").select("lang", F.col("f").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
