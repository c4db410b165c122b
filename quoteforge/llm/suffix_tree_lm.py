"""Language-model scores from a probabilistic suffix tree over words.

A text is read as its lower-cased words and an end sign.  A base model gives each
token its smoothed share of all training tokens.  The tree corrects it with what
stands before the token.  How many earlier tokens it looks at varies, up to ``DEPTH``: a
context is retained only if what follows it diverges enough from what follows
its longest retained suffix.  Each distribution is smoothed with that of this suffix;
the shortest is the base model.

How it scales.  The tree is a Spark table of word sequences and grows with the corpus.  Its
levels are built one after the other by joins, as a sequence needs the probability that its suffix gives.
The score of a text is a sum over its sequences: each adds what it changes in the
logarithm of a probability.  So texts meet the tree in one shuffle, and no text is ever gathered in one place.
Sequences travel in packed lists, dealt out by their first two tokens: one entry holds
all sequences that start at a token, and frequent words are short numbers in it.

Two shortcuts save work and change no score.  Sequences that occur less than ``least`` times
are mostly known as rare from tables of fixed size, before they are shuffled.  And the most
frequent words and sequences, of which there can only be a few, are sent to every task, which looks them up by itself.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteforge.llm.fixed_tables import frequent_sequences, marked, summed
from quoteforge.llm.tables import discard, stored
from quoteforge.llm.words import chained, slices, split

DEPTH = 3
END_KEY = np.uint64(0)


class Tokens:
    """The tokens of some texts in a row: words, lower-cased, and an end sign after each text."""

    def __init__(self, batch: pa.RecordBatch, bits: int = 26) -> None:
        words = split(batch.column("text"), fold=True)
        self.bits, self.counts = bits, words.counts + 1
        self.text_of = np.repeat(np.arange(len(batch)), self.counts)
        self.keys = np.full(len(self.text_of), END_KEY)
        self.keys[np.arange(len(words.start)) + words.text_of] = words.keys()

    def whole(self, size: int) -> np.ndarray:
        """The tokens from which on ``size`` tokens stand in one text."""
        return np.flatnonzero(self.text_of[: max(0, len(self.keys) - size + 1)] == self.text_of[size - 1 :])

    def places(self, size: int) -> np.ndarray:
        """Where in a table of ``2 ** bits`` places the ``size`` tokens from each one on are counted."""
        made, first = np.full(len(self.keys), -1), self.whole(size)
        if len(first):
            made[first] = place_of(chained(self.keys, size)[first], self.bits)
        return made


def place_of(keys: np.ndarray, bits: int, factor: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    return (keys * np.uint64(factor) >> np.uint64(64 - bits)).astype(np.int64)


def two_places(keys: np.ndarray, bits: int) -> list[np.ndarray]:
    """Two places for each key.  A key is only taken as marked if both are, which others rarely cause."""
    return [place_of(keys, bits), place_of(keys, bits, 0xC2B2AE3D27D4EB4F)]


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key stands first, and how often it occurs."""
    _, first, n = np.unique(keys, return_index=True, return_counts=True)
    return first, n


def _planes(numbers: np.ndarray) -> np.ndarray:
    """Numbers as the steps between them, first bytes first, which compresses better."""
    return np.ascontiguousarray(np.diff(numbers, prepend=numbers.dtype.type(0)).view(np.uint8).reshape(-1, numbers.itemsize).T)


def _joined(planes: np.ndarray, kind: type) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind)


def _pressed(parts: tuple) -> bytes:
    raw = pickle.dumps(parts, 5)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def _opened(packed: bytes) -> tuple:
    return pickle.loads(pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True))


class FrequentWords:
    """Words that every task knows, with a value for each.  The more frequent a word, the smaller its number, from 1 on."""

    def __init__(self, words: pa.Table) -> None:
        words = words.sort_by([("n", "descending"), ("key", "ascending")])
        self.by_number = np.append(np.uint64(0), words.column("key").to_numpy().view(np.uint64))
        order = np.argsort(self.by_number[1:])
        self.keys, self.numbers = self.by_number[1:][order], (order + 1).astype(np.uint32)
        self.values = np.append(0.0, words.column("value").to_numpy())

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The number of each word, 0 for others."""
        at, hit = found_at(self.keys, keys)
        return np.where(hit, self.numbers[at], np.uint32(0)) if len(self.keys) else np.zeros(len(keys), np.uint32)

    def pack(self, keys: np.ndarray, numbers: np.ndarray, first: np.ndarray, length: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray, tuple]]:
        """Sequences of ``length`` tokens from ``first`` on, for each bucket: its number, which of them it has, and these packed.

        Sequences with the same first two tokens meet in one bucket, and single words in that of their key.
        """
        reach = np.minimum(first + np.arange(DEPTH + 1)[:, None], len(keys) - 1)
        lead = numbers[reach[:3]].astype(np.uint64)
        lead = np.where(lead[0] > 0, lead[0] << np.uint64(42) | lead[1] << np.uint64(20) | lead[2] >> np.uint64(2), keys[first] >> np.uint64(22))
        bucket = bucket_of(np.where(length > 1, np.append(chained(keys, 2), END_KEY)[first], keys[first]), buckets)
        order = np.argsort(lead)
        order = order[np.argsort(bucket[order], kind="stable")]
        edges = np.flatnonzero(np.diff(bucket[order].astype(np.int64), prepend=-1, append=-1))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            chosen = order[a:b]
            inside = np.arange(DEPTH + 1)[:, None] < length[chosen]
            tokens = reach[:, chosen][inside]
            short = numbers[tokens]
            yield int(bucket[chosen[0]]), chosen, (length[chosen], _planes(short), _planes(keys[tokens[short == 0]]))

    def unpack(self, length: np.ndarray, short: np.ndarray, others: np.ndarray) -> np.ndarray:
        """The tokens of packed sequences, a column for each sequence."""
        short = _joined(short, np.uint32)
        keys = self.by_number[short]
        keys[short == 0] = _joined(others, np.uint64)
        tokens = np.zeros((DEPTH + 1, len(length)), np.uint64)
        tokens[np.arange(DEPTH + 1)[:, None] < length] = keys
        return tokens


def found_at(listed: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in a sorted list, and whether it does."""
    if not len(listed):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(listed, keys), len(listed) - 1)
    return at, listed[at] == keys


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each key, as ``pmod`` gives it."""
    return (keys.view(np.int64) % buckets).astype(np.min_scalar_type(buckets))


def runs_of(tokens: np.ndarray, size: int) -> np.ndarray:
    """A key for the first ``size`` tokens of each column."""
    return chained(tokens[:size].T.ravel(), size)[::size]


def partitions(frame: DataFrame) -> int:
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def token_counts(docs: DataFrame) -> DataFrame:
    """How often (``n``) each token (``key``) occurs in the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=8 << 20):
            keys = Tokens(batch).keys
            first, n = _distinct(keys)
            yield pa.record_batch({"key": pa.array(keys[first].view(np.int64)), "n": pa.array(n)})

    return docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def sequence_counts(docs: DataFrame, words: Broadcast[FrequentWords], least: int, bits: int) -> DataFrame:
    """Sequences of two and more tokens that occur ``least`` times or more.

    ``size`` is the number of tokens and ``n`` the number of occurrences.  ``key`` stands for the sequence,
    ``context`` for all but its last token and ``shorter`` for all but its first.  Where the context has two tokens or more,
    ``total`` is how often it occurs, and ``followed`` how often with one of its ``kinds`` sequences.
    """
    docs = docs.select("text")
    buckets = partitions(docs) * 4
    frequent = frequent_sequences(docs, Tokens, least, bits, [2])
    frequent += frequent_sequences(docs, Tokens, least, bits, list(range(3, DEPTH + 2)), frequent[0])
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From each token on its longest frequent sequence, which holds the shorter ones."""
        for batch in slices(batches, size=8 << 20):
            tokens = Tokens(batch, bits)
            length, whole = np.ones(len(tokens.keys), np.uint8), np.zeros(len(tokens.keys), np.uint64)
            for size, table in enumerate(shared.value, 2):
                at = np.flatnonzero(marked(table, tokens.places(size)) & (length == size - 1))
                if not len(at):
                    break
                length[at], whole[at] = size, chained(tokens.keys, size)[at]
            at = np.flatnonzero(length > 1)
            if not len(at):
                continue
            first, n = _distinct(whole[at])
            first = at[first]
            made = [(bucket, _pressed((*parts, n[chosen].astype(np.min_scalar_type(n[chosen].max()))))) for bucket, chosen, parts in words.value.pack(tokens.keys, words.value.number(tokens.keys), first, length[first], buckets)]
            yield pa.record_batch({"bucket": pa.array([bucket for bucket, _ in made], pa.int32()), "packed": pa.array([packed for _, packed in made], pa.binary())})

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The counts of all sequences in one bucket."""
        found: dict[int, list[np.ndarray]] = {size: [] for size in range(2, DEPTH + 2)}
        for batch in batches:
            for packed in batch.column("packed").to_pylist():
                length, *parts, n = _opened(packed)
                tokens = words.value.unpack(length, *parts)
                for size, rows in found.items():
                    chosen = tokens[:, length >= size]
                    rows.append(np.stack([runs_of(chosen, size), runs_of(chosen, size - 1), runs_of(chosen[1:], size - 1), n[length >= size].astype(np.uint64)]))
        before = None
        for size, parts in found.items():
            longs = np.concatenate(parts, axis=1)
            longs = longs[:, np.argsort(longs[0], kind="stable")]
            first = np.flatnonzero(np.diff(longs[0], prepend=~longs[0, :1]))
            n = (np.add.reduceat(longs[3], first) if len(first) else longs[3]).view(np.int64)
            sequence, context, shorter, n = *longs[:3, first[n >= least]], n[n >= least]
            columns = {"key": sequence, "context": context, "shorter": shorter, "n": n}
            if before:
                _, group, kinds = np.unique(context, return_inverse=True, return_counts=True)
                columns |= {"total": before[1][found_at(before[0], context)[0]] if len(n) else n, "followed": np.bincount(group, n).astype(np.int64)[group], "kinds": kinds[group]}
            before = sequence, n
            made = {name: pa.array(x.view(np.int64)) for name, x in columns.items()}
            none = pa.nulls(len(n), pa.int64())
            yield pa.record_batch({"bucket": pa.array(np.full(len(n), key[0].as_py(), np.int32)), "size": pa.array(np.full(len(n), size, np.int32))} | {"total": none, "followed": none, "kinds": none} | made)

    return docs.mapInArrow(pack, "bucket int, packed binary").groupBy("bucket").applyInArrow(add, "bucket int, size int, total long, followed long, kinds long, key long, context long, shorter long, n long")


def grow(sequences: DataFrame, tokens: DataFrame, divergence: float, strength: float) -> DataFrame:
    """The tree as a table: ``key`` of a sequence, its occurrences ``n``, and the ``value`` it adds to the log10 probability of a text.

    ``tokens`` has ``key``, ``n`` and ``p``, the base model's probability.  A sequence that is also a context has two rows, whose
    values add up.  ``bucket`` is that of its first two tokens, and null for single tokens.

    After a context, a sequence that occurs ``n`` times has the probability ``n / (total + strength)``, and
    what is left over is shared out as the longest retained suffix says.  A context is retained if
    the log-likelihood it gains by this exceeds ``divergence`` times the logarithm of its total for each
    sequence.  It then adds the logarithm of what it leaves over wherever it occurs, and
    each of its sequences adds the difference between that and its own gain.
    """
    known, values = tokens, []
    left = 1 - F.col("followed") / (F.col("total") + strength)
    p = F.col("n") / (F.col("total") + strength) + left * F.col("before")
    for size in range(2, DEPTH + 2):
        seen = sequences.filter(F.col("size") == size).drop("size")
        if size == 2:
            totals = seen.groupBy("context").agg(F.sum("n").alias("followed"), F.count("*").alias("kinds"))
            totals = totals.join(tokens.select(F.col("key").alias("context"), F.col("n").alias("total")), "context")
            seen = seen.drop("total", "followed", "kinds").join(totals, "context")
        rows = stored(seen.join(known.select(F.col("key").alias("shorter"), F.col("p").alias("before")), "shorter").drop("shorter"))
        contexts = rows.groupBy("context").agg(F.sum(F.col("n") * F.log(p / F.col("before"))).alias("gain"), *[F.first(name).alias(name) for name in ("bucket", "total", "followed", "kinds")])
        gain = F.col("gain") + (F.col("total") - F.col("followed")) * F.log(left)
        bucket = F.lit(None).cast("int") if size == 2 else F.col("bucket")
        retained = stored(contexts.filter(gain > divergence * F.col("kinds") * F.log("total")).select(bucket.alias("bucket"), F.col("context").alias("key"), F.col("total").alias("n"), F.log10(left).alias("value")))
        judged = rows.join(retained.select(F.col("key").alias("context"), "value"), "context", "left")
        known = stored(judged.select("bucket", "key", "n", F.when(F.col("value").isNull(), F.col("before")).otherwise(p).alias("p"), (F.log10(p / F.col("before")) - F.col("value")).alias("value")))
        discard(rows)
        values += [known.filter("value is not null").drop("p"), retained]
    return reduce(DataFrame.unionByName, values)


def _marks(keys: DataFrame, bits: int) -> np.ndarray:
    """A table of bits that marks both places of each ``key``."""

    def fill(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        table = np.zeros(1 << bits, np.uint8)
        for batch in batches:
            for places in two_places(batch.column("key").to_numpy().view(np.uint64), bits):
                table[places] = 1
        return table

    return summed(keys.select("key"), fill, 1 << bits, lambda total: np.packbits(total > 0))


def score_documents(
    docs: DataFrame, training: DataFrame, least: int = 4, divergence: float = 2.0, strength: float = 1.0, frequent: float = 1 / 2_000_000, bits: int = 25
) -> DataFrame:
    """Score each document with a model learned from ``training``.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those that
    occur in training texts), ``train_tokens``, ``base_score`` (from smoothed token
    frequencies) and ``score`` (from the suffix tree), both log10 of a probability.

    A null text counts as empty: one end.  Rows that share a ``doc_id``, or
    have none, are added up into one.  With no training text every token is
    unknown, and both scores take it as certain.

    ``least``, ``divergence`` and ``strength`` shape the tree (see ``grow``).  Words and sequences with at least
    the share ``frequent`` of all tokens are sent to every task, and tables of fixed size have ``2 ** bits``
    places; neither changes a score.
    """
    spark, buckets = docs.sparkSession, partitions(docs)
    counts = stored(token_counts(training))
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    floor = max(size.tokens + 0.5 * (size.distinct + 1), 0.5)
    often = F.col("n") >= frequent * size.tokens
    base = (F.col("n") + 0.5) / floor
    words = spark.sparkContext.broadcast(FrequentWords(counts.filter(often).select("key", "n", F.log10(base).alias("value")).toArrow()))
    sequences = stored(sequence_counts(training, words, least, bits))
    tree = grow(sequences, counts.filter(F.col("n") >= least).withColumn("p", base), divergence, strength)
    discard(sequences)
    listed = tree.filter(often).groupBy("key").agg(F.sum("value").alias("value")).toArrow()
    order = np.argsort(listed.column("key").to_numpy().view(np.uint64))
    listed = listed.column("key").to_numpy().view(np.uint64)[order], np.append(listed.column("value").to_numpy()[order], 0.0)
    shared = spark.sparkContext.broadcast((listed, _marks(tree.filter(~often), bits + 2)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What is frequent is added up for each text; other words and marked sequences are packed for their buckets."""
        (listed, gains), marks = shared.value
        for part, batch in enumerate(slices(batches, size=8 << 20)):
            tokens, texts = Tokens(batch), len(batch)
            numbers = words.value.number(tokens.keys)
            gain, longest = np.zeros(texts), np.zeros(len(tokens.keys), np.uint8)
            for length in range(1, DEPTH + 2):
                first = tokens.whole(length)
                if not len(first):
                    break
                runs = chained(tokens.keys, length)[first]
                at, found = found_at(listed, runs)
                gain += np.bincount(tokens.text_of[first], np.where(found, gains[at], 0.0), texts)
                if length > 1:
                    one, other = two_places(runs, bits + 2)
                    longest[first[~found & marked(marks, one) & marked(marks, other)]] = length
            rare, begins = np.flatnonzero(numbers == 0), np.flatnonzero(longest)
            first, length = np.append(rare, begins), np.append(np.ones(len(rare), np.uint8), longest[begins])
            sums = tokens.counts, np.bincount(tokens.text_of, numbers > 0, texts), np.bincount(tokens.text_of, words.value.values[numbers], texts), gain
            made = [(int(bucket_of(np.bitwise_xor.reduce(tokens.keys, keepdims=True), buckets)[0]), _pressed((np.arange(texts), *sums)))]
            owner = tokens.text_of[first].astype(np.min_scalar_type(texts))
            made += [(bucket, _pressed((*parts, owner[chosen]))) for bucket, chosen, parts in words.value.pack(tokens.keys, numbers, first, length, buckets)]
            yield pa.record_batch({
                "bucket": pa.array([bucket for bucket, _ in made], pa.int32()),
                "slice": pa.array(np.full(len(made), TaskContext.get().partitionId() << 32 | part)),
                "doc_ids": pa.array([batch.column("doc_id").to_pylist(), *[None] * (len(made) - 1)], pa.list_(pa.int64())),
                "packed": pa.array([packed for _, packed in made], pa.binary()),
            })

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What the words and sequences of one bucket add to the texts of each slice."""
        tables, texts = [], []
        for batch in batches:
            known = batch.filter(batch.column("packed").is_null())
            tables.append([known.column(name).to_numpy() for name in ("key", "n", "value")])
            given = batch.filter(batch.column("packed").is_valid())
            whole = given.column("doc_ids").is_valid()
            yield given.filter(whole).select(["slice", "doc_ids", "packed"])
            given = given.filter(pc.invert(whole))
            texts += zip(given.column("slice").to_pylist(), given.column("packed").to_pylist())
        keys, n, values = map(np.concatenate, zip(*tables))
        order = np.argsort(keys.view(np.uint64))
        keys = keys.view(np.uint64)[order]
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        n, values = (np.append(np.add.reduceat(x[order], first) if len(first) else x, x.dtype.type(0)) for x in (n, values))
        keys = keys[first]
        made = []
        for _, packed in texts:
            length, *parts, owner = _opened(packed)
            tokens, gain = words.value.unpack(length, *parts), np.zeros(len(length))
            for size in range(1, DEPTH + 2):
                chosen = np.flatnonzero(length == 1 if size == 1 else length >= size)
                at, found = found_at(keys, runs_of(tokens[:, chosen], size))
                gain[chosen] += np.where(found, values[at], 0.0)
                if size == 1:
                    count, single = np.where(found, n[at], 0), owner[chosen]
            at = np.flatnonzero(np.bincount(owner))
            known, base = (np.bincount(single, x, at[-1] + 1)[at] for x in (count > 0, np.log10((count + 0.5) / floor)))
            made.append(_pressed((at.astype(owner.dtype), np.zeros(1, np.int64), known.astype(np.int32), base, np.bincount(owner, gain)[at])))
        yield pa.record_batch({"slice": pa.array([part for part, _ in texts], pa.int64()), "doc_ids": pa.nulls(len(made), pa.list_(pa.int64())), "packed": pa.array(made, pa.binary())})

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The texts of one slice with all that was added to them."""
        rows = [row for batch in batches for row in batch.to_pylist()]
        doc_ids = next(row["doc_ids"] for row in rows if row["doc_ids"] is not None)
        sums = {"n_tokens": np.zeros(len(doc_ids), np.int64), "n_known": np.zeros(len(doc_ids), np.int64), "base_score": np.zeros(len(doc_ids)), "gain": np.zeros(len(doc_ids))}
        for row in rows:
            at, *parts = _opened(row["packed"])
            for made, part in zip(sums.values(), parts):
                made[at] += part.astype(made.dtype)
        yield pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64())} | {name: pa.array(x) for name, x in sums.items()})

    alone = F.pmod("key", F.lit(buckets)).cast("int")
    table = counts.select(alone.alias("bucket"), "key", "n", F.lit(0.0).alias("value"), often.alias("often"))
    table = table.unionByName(tree.select(F.coalesce(F.pmod("bucket", F.lit(buckets)), alone).alias("bucket"), "key", F.lit(0).cast("long").alias("n"), "value", often.alias("often")))
    texts = docs.select("doc_id", "text").mapInArrow(scored, "bucket int, slice long, doc_ids array<long>, packed binary")
    sums = table.filter("not often").drop("often").unionByName(texts, allowMissingColumns=True).groupBy("bucket").applyInArrow(add, "slice long, doc_ids array<long>, packed binary")
    sums = sums.groupBy("slice").applyInArrow(total, "doc_id long, n_tokens long, n_known long, base_score double, gain double")
    return sums.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
        F.lit(size.tokens).cast("long").alias("train_tokens"),
        F.sum("base_score").alias("base_score"),
        F.sum(F.col("base_score") + F.col("gain")).alias("score"),
    )
