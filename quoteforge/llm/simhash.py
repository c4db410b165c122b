"""SimHash near-duplicate detection with BK-trees.

Each text gets a 64-bit fingerprint: a bit is set if more than half of the
text's word shingles have it set in their XXH64 hash.  Texts whose fingerprints
differ in at most ``max_bits`` bits are linked, and linked texts form groups.

How it scales.  A BK-tree over the whole corpus would send almost every search
through almost every node, because random fingerprints lie about 32 bits apart.
So fingerprints are first dealt to shards.  The 64 bits are cut into
``max_bits + 2`` blocks; fingerprints within the distance agree in at least two of
them, and each pair of blocks with its values is a shard.  Each shard gets a
BK-tree of its own, in the task that Spark gave the shard to.  Only distinct
fingerprints travel, so a group of copies counts once, and each shard reports
just enough links to hold its groups together.  Groups that span shards are
joined by ``components``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteforge.llm.components import components
from quoteforge.llm.tables import schema_with, stored
from quoteforge.llm.words import slices, split

BITS = 64
HASH_SEED = 42


def fingerprints_of(texts: pa.Array, shingle: int) -> np.ndarray:
    """Fingerprint of each text.  Texts shorter than a shingle count as one shingle, texts without words get zero."""
    words = split(texts, fold=True)
    counts, stops = words.counts, words.first[1:][words.text_of]
    index = np.arange(len(words.start))
    index = index[(index + shingle <= stops) | (index == words.first[words.text_of])]
    spaced, starts = words.spaced()
    ends = starts[np.minimum(index + shingle, stops[index])] - 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(spaced[a:b], HASH_SEED) for a, b in zip(starts[index].tolist(), ends.tolist())), np.uint64, len(index))
    made = np.zeros(len(counts), np.uint64)
    filled = np.flatnonzero(counts)
    if len(filled):
        n = np.maximum(counts[filled] - shingle + 1, 1)
        first = np.concatenate([[0], np.cumsum(n)[:-1]])
        for bit in range(BITS):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), first)
            made[filled] |= (2 * ones > n).astype(np.uint64) << np.uint64(bit)
    return made.view(np.int64)


def fingerprints(docs: DataFrame, shingle: int = 3, others: list[str] | None = None) -> DataFrame:
    """``doc_id``, the columns ``others`` and ``fingerprint`` (its 64 bits as a long) of every document."""
    kept = ["doc_id", *(others or [])]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch({c: batch.column(c) for c in kept} | {"fingerprint": pa.array(fingerprints_of(batch.column("text"), shingle))})

    return docs.select(*kept, "text").mapInArrow(hashed, schema_with(docs, kept, "fingerprint long"))


class Tree:
    """A BK-tree: the children of a node are keyed by their Hamming distance to it."""

    def __init__(self) -> None:
        self.nodes: list[tuple[int, int, dict]] = []

    def add(self, value: int, label: int, radius: int) -> list[int]:
        """Labels of the values within ``radius`` of ``value``, which then joins the tree."""
        found: list[int] = []
        if not self.nodes:
            self.nodes.append((value, label, {}))
            return found
        ahead = [self.nodes[0]]
        while ahead:
            node, name, children = ahead.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                found.append(name)
            if len(children) > 2 * radius + 1:
                ahead += [children[d] for d in range(distance - radius, distance + radius + 1) if d in children]
            else:
                ahead += [x for d, x in children.items() if abs(d - distance) <= radius]
        _, _, children = self.nodes[0]
        distance = (self.nodes[0][0] ^ value).bit_count()
        while distance in children:
            node, _, children = children[distance]
            distance = (node ^ value).bit_count()
        children[distance] = (value, label, {})
        return found


def shard_links(values: list[int], labels: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join all values within ``radius`` of each other, one fewer than each group has members."""
    tree, parent, links = Tree(), {}, []

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for value, label in zip(values, labels):
        for other in tree.add(value, label, radius):
            a, b = root(label), root(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((label, other))
    return links


def _search(radius: int):
    """Search each shard of a partition that is sorted by shard."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pa.concat_batches([rest, batch])
            yield from _finished(rest, False)
            rest = _open_shard(rest)
        if rest is not None:
            yield from _finished(rest, True)

    def _edges(batch: pa.RecordBatch) -> np.ndarray:
        pair, shard = batch.column("pair").to_numpy(), batch.column("shard").to_numpy()
        changes = np.flatnonzero((np.diff(pair) != 0) | (np.diff(shard) != 0)) + 1
        return np.concatenate([[0], changes, [len(pair)]])

    def _open_shard(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.slice(int(_edges(batch)[-2]))

    def _finished(batch: pa.RecordBatch, last: bool) -> Iterator[pa.RecordBatch]:
        edges = _edges(batch)
        edges = edges if last else edges[:-1]
        values, labels = batch.column("fingerprint").to_numpy().view(np.uint64), batch.column("label").to_numpy()
        links = []
        for i in np.flatnonzero(np.diff(edges) > 1).tolist():
            a, b = edges[i], edges[i + 1]
            links += shard_links(values[a:b].tolist(), labels[a:b].tolist(), radius)
        if links:
            a, b = zip(*links)
            yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return linked


def links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` between the labels of distinct fingerprints (``fingerprint``, ``label``) within ``max_bits`` bits."""
    edges = [round(i * BITS / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    signed = [m - (1 << BITS) * (m >> (BITS - 1)) for m in (a | b for a, b in combinations(blocks, 2))]
    shards = F.explode(F.array(*[F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shard")) for i, m in enumerate(signed)]))
    dealt = prints.select("fingerprint", "label", shards.alias("at")).select("at.pair", "at.shard", "fingerprint", "label")
    return dealt.repartition("pair", "shard").sortWithinPartitions("pair", "shard").mapInArrow(_search(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Every document with its ``fingerprint`` (16 hex digits) and ``component_id``, the smallest ``doc_id`` of its group.

    Texts without words, null ones included, have fingerprint zero and are
    linked like any other.  Rows without a ``doc_id`` get a fingerprint but belong
    to no group (``component_id`` is null).  Rows that repeat a ``doc_id`` are
    returned as often as they occur.  An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle))
    distinct = prints.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("label"))
    groups = components(links(distinct, max_bits))
    named = distinct.join(groups, F.col("label") == F.col("node"), "left")
    named = named.select("fingerprint", F.coalesce("component", "label").alias("component_id"))
    shown = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return prints.join(named, "fingerprint", "left").select(
        "doc_id", shown, F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents left when each group of near copies keeps only one row.

    That is the row with the smallest ``doc_id``; rows without one come last.  Rows are judged by
    their own text, so a ``doc_id`` that two texts share may lose one of them and keep the other.
    """
    text_key = F.xxhash64("text").alias("text_key")
    prints = stored(fingerprints(docs.select("doc_id", "text", text_key), shingle, ["text_key"]))
    distinct = prints.select("fingerprint", F.col("fingerprint").alias("label")).distinct()
    groups = components(links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    rows = prints.join(groups, "fingerprint", "left").groupBy(F.coalesce("component", "fingerprint").alias("group"), "doc_id", "text_key").agg(F.count("*").alias("n"))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    judged = stored(rows.join(rows.groupBy("group").agg(F.min(place).alias("kept")), "group").select("doc_id", "text_key", "n", (place == F.col("kept")).alias("stays")))

    def rows_of(chosen: DataFrame, how: str) -> DataFrame:
        chosen = chosen.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
        return docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["id"]) & (F.xxhash64(docs["text"]) == chosen["key"]), how)

    # Of rows that agree in both doc_id and text, any one will do.
    alike = rows_of(judged.filter("stays and n > 1"), "left_semi").groupBy("doc_id", "text").agg(F.first(F.struct(*docs.columns)).alias("row"))
    return rows_of(judged.filter("not stays or n > 1"), "left_anti").select(*docs.columns).unionByName(alike.select("row.*"))
