"""Hard-negative mining: for each anchor and positive, the closest rows of other labels that are not too close.

Vectors are compared by the inner product of their components, each multiplied by
``levels`` and cut to a whole number, so scores are exact and ties are real.  An
anchor's positives are its best rows of the same label.  Its hard negatives for a
positive are the best rows of other labels that score at most as high as that positive, and at
least four fifths of it.

How it works.  Anchors are grouped by direction.  For all members of a group the
angle between a row and the group's centre, less the group's widest angle, bounds
what the row can score.  So each group sorts the rows by that bound once, and every member walks
this shared list only until no row further down can enter its own lists.

How it scales.  Rows stay where Spark put them: each task walks its own rows and
returns the best of them for each anchor, and Spark ranks these.  Anchors grow
with the table, so they go to the tasks in blocks of at most ``block_numbers`` components; the
table is read twice for each block.  A block's results are stored before the next one begins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteforge.llm.tables import stored

LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
TILE_NUMBERS = 8_000_000


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of ``width``: longer ones are cut, shorter ones filled with zeros."""
    flat, lengths = lists.flatten().to_numpy(zero_copy_only=False), pc.list_value_length(lists).to_numpy()
    if (lengths == width).all():
        return flat.reshape(-1, width)
    made = np.zeros((len(lengths), width), np.int64)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    inside = place < width
    made[np.repeat(np.arange(len(lengths)), lengths)[inside], place[inside]] = flat[inside]
    return made


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of whole numbers; those beyond 64 bits stay at its ends."""
    limit = int((2**53 / max(left.shape[1], 1)) ** 0.5)
    wide_left, wide_right = (((x > limit) | (x < -limit)).any(axis=1) for x in (left, right))
    made = np.zeros((len(left), len(right)), np.int64)
    made[np.ix_(~wide_left, ~wide_right)] = left[~wide_left].astype(np.float64) @ right[~wide_right].astype(np.float64).T
    for rows, others in ((wide_left, np.ones(len(right), bool)), (~wide_left, wide_right)):
        if rows.any() and others.any():
            exact = left[rows].astype(object) @ right[others].astype(object).T
            made[np.ix_(rows, others)] = np.clip(exact, LOWEST + 1, HIGHEST).astype(np.int64)
    return made


def _units(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.sqrt(np.sum(vectors.astype(np.float64) ** 2, axis=1))
    return vectors / np.maximum(lengths, 1)[:, None], lengths


class Anchors:
    """A block of anchors, grouped by direction."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, rounds: int = 5) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        units, self.lengths = _units(vectors)
        groups = min(64, int(np.ceil(np.sqrt(len(ids)) / 2)))
        self.centres = units[np.linspace(0, len(ids) - 1, groups).astype(int)]
        for _ in range(rounds):
            self.group = np.argmax(units @ self.centres.T, axis=1)
            sums = np.zeros_like(self.centres)
            np.add.at(sums, self.group, units)
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            self.centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), self.centres)
        self.group = np.argmax(units @ self.centres.T, axis=1)
        self.width = np.zeros(groups)
        np.maximum.at(self.width, self.group, np.arccos(np.clip(np.sum(units * self.centres[self.group], axis=1), -1, 1)))


@dataclass
class Lists:
    """The best rows found for each anchor in each of its lists; a list takes scores from ``low`` to ``high``."""

    low: np.ndarray
    high: np.ndarray
    scores: np.ndarray
    ids: np.ndarray

    @classmethod
    def empty(cls, low: np.ndarray, high: np.ndarray, size: int) -> Lists:
        return cls(low, high, np.full((*low.shape, size), LOWEST), np.zeros((*low.shape, size), np.int64))

    def least(self, anchors: np.ndarray) -> np.ndarray:
        """The lowest score that can still enter each list."""
        return np.maximum(self.low[anchors], self.scores[anchors, :, -1])

    def enter(self, anchor: np.ndarray, which: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Put rows into the anchors' lists number ``which``: higher scores first, then smaller ids."""
        size = self.scores.shape[2]
        owners, owner = np.unique(anchor, return_inverse=True)
        owner = np.concatenate([owner, np.repeat(np.arange(len(owners)), size)])
        scores = np.concatenate([scores, self.scores[owners, which].ravel()])
        ids = np.concatenate([ids, self.ids[owners, which].ravel()])
        order = np.lexsort((ids, ~scores, owner))
        best = order[np.searchsorted(owner[order], np.arange(len(owners)))[:, None] + np.arange(size)]
        self.scores[owners, which], self.ids[owners, which] = scores[best], ids[best]


def walk(anchors: Anchors, lists: Lists, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same_label: bool) -> None:
    """Let every anchor take what belongs in its lists from the given rows."""
    units, lengths = _units(vectors)
    wanted = (lists.low <= lists.high).any(axis=1)
    for group, centre in enumerate(anchors.centres):
        left = np.flatnonzero((anchors.group == group) & wanted)
        if not len(left):
            continue
        angle = np.arccos(np.clip(units @ centre, -1, 1)) - anchors.width[group]
        reach = lengths * np.cos(np.maximum(angle, 0))
        order = np.argsort(-reach, kind="stable")
        at, step = 0, 128
        while at < len(order) and len(left):
            rows = order[at : at + step]
            for part in np.array_split(left, -(-len(left) // 1024)):
                scores = products(anchors.vectors[part], vectors[rows])
                fits = (labels[rows] == anchors.labels[part][:, None]) == same_label
                fits &= ids[rows] != anchors.ids[part][:, None]
                least = lists.least(part)
                for which in range(least.shape[1]):
                    found = fits & (scores >= least[:, which, None]) & (scores <= lists.high[part, which, None])
                    member, row = np.nonzero(found)
                    if len(member):
                        lists.enter(part[member], which, scores[member, row], ids[rows[row]])
            at, step = at + step, min(2 * step, 4096)
            if at < len(order):
                # Certified: what is left of the list scores lower than anything these anchors still take.
                most = anchors.lengths[left] * reach[order[at]] * (1 + 1e-9) + 1
                left = left[lists.least(left).min(axis=1) <= most]


def _tiles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows * width > TILE_NUMBERS:
            yield pa.Table.from_batches(held).combine_chunks()
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def _best(rows: DataFrame, anchors: Anchors, low: np.ndarray, high: np.ndarray, size: int, same_label: bool) -> DataFrame:
    """The best ``size`` rows of each anchor's lists: ``anchor`` and ``list`` (their numbers), ``place``, ``vec_id``, ``score``."""
    shared = rows.sparkSession.sparkContext.broadcast((anchors, low, high))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, low, high = shared.value
        lists, width = Lists.empty(low, high, size), anchors.vectors.shape[1]
        for tile in _tiles(batches, max(width, 1)):
            vectors = matrix(tile.column("vector").chunk(0), width)
            walk(anchors, lists, tile.column("vec_id").to_numpy(), tile.column("label").to_numpy(), vectors, same_label)
        anchor, which, place = np.nonzero(lists.scores > LOWEST)
        for at in range(0, len(anchor), 100_000):
            a, b, c = (x[at : at + 100_000] for x in (anchor, which, place))
            yield pa.record_batch({"anchor": pa.array(a), "list": pa.array(b), "vec_id": pa.array(lists.ids[a, b, c]), "score": pa.array(lists.scores[a, b, c])})

    found = rows.mapInArrow(search, "anchor long, list long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor", "list").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("place", place).filter(F.col("place") <= size)


def _mined(rows: DataFrame, block: pa.Table, width: int, positives: int, negatives: int) -> DataFrame:
    """Hard negatives of one block of anchors."""
    block = block.combine_chunks()
    anchors = Anchors(block.column("vec_id").to_numpy(), block.column("label").to_numpy(), matrix(block.column("vector").chunk(0), width))
    free = np.full((len(block), 1), LOWEST + 1)
    near = _best(rows, anchors, free, np.full_like(free, HIGHEST), positives, True).toArrow()
    at = near.column("anchor").to_numpy(), near.column("place").to_numpy() - 1
    high, ids = np.full((len(block), positives), LOWEST), np.zeros((len(block), positives), np.int64)
    high[at], ids[at] = near.column("score").to_numpy(), near.column("vec_id").to_numpy()
    # No row scores from four fifths of a negative number up to that number, and none is sought for a missing positive.
    low = np.where(high < 0, HIGHEST, high - high // 5)
    found = _best(rows, anchors, low, high, negatives, False)
    shared = rows.sparkSession.sparkContext.broadcast((anchors.ids, ids, high))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor_ids, positive_ids, positive_scores = shared.value
        for batch in batches:
            at = batch.column("anchor").to_numpy(), batch.column("list").to_numpy()
            yield pa.record_batch({
                "anchor_id": pa.array(anchor_ids[at[0]]),
                "positive_id": pa.array(positive_ids[at]),
                "rank": batch.column("place"),
                "negative_id": batch.column("vec_id"),
                "positive_score": pa.array(positive_scores[at]),
                "negative_score": batch.column("score"),
            })

    return found.mapInArrow(named, RESULT)


RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def mine(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 5, levels: int = 256, block_numbers: int = 4_000_000) -> DataFrame:
    """Hard negatives of the rows that satisfy ``anchors``, an SQL condition on ``vec_id`` and ``label``.

    ``vectors`` has ``vec_id``, ``label`` (a whole number) and ``embedding``; other columns are ignored.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.  Equal scores go by the smaller ``vec_id``.

    Rows without a ``vec_id``, label or vector, or with a component that is null or not
    finite, take no part.  Of rows that repeat a ``vec_id`` the smallest by label, then by
    vector, counts.  Of vectors that differ in length only the common components count.
    An anchor with fewer positives or negatives gets those that exist, so an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    finite = F.coalesce(F.forall("embedding", lambda x: F.abs(x) < float("inf")), F.lit(False))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * levels))
    given = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    given = given.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
    partitions = max(spark.sparkContext.defaultParallelism, given.count() // 200_000)
    rows = stored(given.repartition(partitions, "vec_id").groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))
    chosen = rows.filter(anchors)
    size = chosen.agg(F.count("*").alias("rows"), F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("width")).first()
    blocks = -(-size.rows * max(size.width, 1) // block_numbers)
    mined = []
    for block in range(blocks):
        part = chosen.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if len(part):
            mined.append(stored(_mined(rows, part, size.width, positives, negatives)))
    return reduce(DataFrame.unionByName, mined) if mined else spark.createDataFrame([], RESULT)
