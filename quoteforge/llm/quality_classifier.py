"""Quality scores from random-indexing word vectors and a small neural network.

Each word has an index vector, a few plus and minus ones at places that follow from its
hash.  Its word vector is the sum of the index vectors of the words around it, over the whole
corpus, so words that stand in like places get like vectors.  Words that echo the one before
count as one word of their own, as an average would not show them.  A text is the average of its
words' vectors.  A network with two layers turns that into the odds of a good text.  These are
divided by a temperature, chosen on labelled texts kept apart, so that scores are honest probabilities.

How it scales.  Word vectors live in a table of ``ROWS`` rows, which words share by their hash, so
it has the same size for every corpus.  Every task fills one from its texts and Spark adds
them up.  The network learns from a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteforge.llm.fixed_tables import summed
from quoteforge.llm.tables import schema_with
from quoteforge.llm.words import SPACES, Words, slices, split

ROWS = 1 << 16
WIDTH = 64
REACH = 2
MARKS = 4
ECHO = np.uint64(0x5D1B2C3A49F8E607)
# Letters (other alphabets included) are 1, digits 2 and other marks 3; a word of a text is a run of one kind.
KINDS = np.full(256, 3, np.uint8)
KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
KINDS[48:58] = 2
KINDS[list(SPACES)] = 0


def runs(texts: pa.Array) -> Words:
    """Runs of letters, of digits and of other marks, with upper and lower case as they are."""
    words = split(texts)
    kind = KINDS[np.frombuffer(words.raw, np.uint8)]
    edges = np.flatnonzero(np.diff(kind, prepend=np.uint8(0)))
    opens = np.flatnonzero(kind[edges])
    start = edges[opens]
    return Words(words.raw, start, edges[opens + 1], np.searchsorted(start, words.begins), words.inside, words.begins)


def keys_of(words: Words) -> np.ndarray:
    """A 64-bit key for each word.  A word that repeats one of the ``REACH`` before it gets the key ``ECHO`` instead."""
    keys, text_of = words.keys(), words.text_of
    echo = np.zeros(len(keys), bool)
    for away in range(1, REACH + 1):
        echo[away:] |= (keys[away:] == keys[:-away]) & (text_of[away:] == text_of[:-away])
    echo &= KINDS[np.frombuffer(words.raw, np.uint8)[words.start]] == 1
    return np.where(echo, ECHO, keys)


def context_sums(words: Words) -> np.ndarray:
    """For each row of the table, the sum of the index vectors around its words."""
    keys, text_of = keys_of(words), words.text_of
    row = (keys >> np.uint64(48)).astype(np.int64)
    sums = np.zeros(ROWS * WIDTH)
    for away in range(1, REACH + 1):
        near = text_of[away:] == text_of[:-away]
        for owner, other, side in ((row[away:][near], keys[:-away][near], 0), (row[:-away][near], keys[away:][near], 1)):
            for mark in range(MARKS):
                # Seven bits of the hash name a place and a sign; the side shifts them, so order counts.
                bits = (other >> np.uint64(7 * mark + 3 * side)).astype(np.int64)
                sums += np.bincount(owner * WIDTH + bits % WIDTH, 1.0 - 2.0 * (bits >> 6 & 1), ROWS * WIDTH)
    return sums


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The table of word vectors, each of length one, learned from all texts."""

    def fill(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(ROWS * WIDTH)
        for batch in slices(batches, size=4 << 20):
            sums += context_sums(runs(batch.column("text")))
        return sums.astype(np.int64)

    sums = summed(docs.select("text"), fill, ROWS * WIDTH).reshape(ROWS, WIDTH)
    return (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray, step: int = 200_000) -> np.ndarray:
    """The average vector of each text's words, zeros for a text without words."""
    words = runs(texts)
    row, text_of = (keys_of(words) >> np.uint64(48)).astype(np.int64), words.text_of
    sums = np.zeros((len(texts), WIDTH))
    for at in range(0, len(row), step):
        owner = text_of[at : at + step]
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        sums[owner[first]] += np.add.reduceat(vectors[row[at : at + step]], first)
    return sums / np.maximum(words.counts, 1)[:, None]


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


@dataclass
class Network:
    """Two layers: ``WIDTH`` averages to hidden units, and these to the log odds of a good text."""

    weights: list[np.ndarray]
    middle: np.ndarray
    spread: np.ndarray
    temperature: float = 1.0

    def _hidden(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(inputs @ self.weights[0] + self.weights[1], 0)

    def odds(self, features: np.ndarray) -> np.ndarray:
        return (self._hidden((features - self.middle) / self.spread) @ self.weights[2] + self.weights[3]) / self.temperature

    def scores(self, features: np.ndarray) -> np.ndarray:
        return _chance(self.odds(features))

    @classmethod
    def fit(cls, features: np.ndarray, good: np.ndarray, hidden: int = 32, rounds: int = 60, decay: float = 1e-4) -> Network:
        """Learn from all but every fifth text, and choose the temperature on those."""
        apart = np.arange(len(good)) % 5 == 4
        learned, truth = features[~apart], good[~apart].astype(np.float64)
        draw = np.random.default_rng(0)
        weights = [draw.normal(0, (2 / WIDTH) ** 0.5, (WIDTH, hidden)), np.zeros(hidden), draw.normal(0, (1 / hidden) ** 0.5, hidden), np.zeros(1)]
        made = cls(weights, learned.mean(axis=0), learned.std(axis=0) + 1e-3)
        inputs = (learned - made.middle) / made.spread
        means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(rounds):
            for part in np.array_split(draw.permutation(len(truth)), -(-len(truth) // 256)):
                seen = made._hidden(inputs[part])
                error = (_chance(seen @ weights[2] + weights[3]) - truth[part]) / len(part)
                back = error[:, None] * weights[2] * (seen > 0)
                slopes = [inputs[part].T @ back, back.sum(axis=0), seen.T @ error, error.sum(keepdims=True)]
                step += 1
                for weight, slope, mean, square in zip(weights, slopes, means, squares):
                    slope = slope + decay * weight
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope**2 - square)
                    weight -= 0.003 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        if apart.any():
            odds, sign = made.odds(features[apart]), np.where(good[apart], -1.0, 1.0)
            made.temperature = float(min(np.geomspace(0.25, 16, 61), key=lambda t: np.logaddexp(0, sign * odds / t).mean()))
        return made


Model = tuple[np.ndarray, Network | None]


def train(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> Model:
    """Learn word vectors from all ``docs``, and good from bad texts from those in ``labels``.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad; rows without either are
    ignored.  At most ``sample`` labels are used, chosen by a hash of their ``doc_id``.
    """
    vectors = word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    usable = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).filter("doc_id is not null and quality is not null")
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = pooled(batch.column("text"), shared.value).astype(np.float32)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "quality": batch.column("quality"), "features": pa.array([x.tobytes() for x in found], pa.binary())})

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(chosen), "doc_id")
    learned = texts.mapInArrow(features, "doc_id long, quality int, features binary").orderBy("doc_id", "features").limit(sample).toArrow()
    if not len(learned):
        return vectors, None
    inputs = np.frombuffer(b"".join(learned.column("features").to_pylist()), np.float32).reshape(-1, WIDTH)
    return vectors, Network.fit(inputs.astype(np.float64), learned.column("quality").to_numpy() == 1)


def score(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """Score each text: ``doc_id``, ``score`` (the probability that it is good) and ``predicted`` (1 from ``threshold`` on, else 0).

    A null text counts as empty, and a text without words gets the score of an average of nothing.
    Rows are scored one by one, so repeated ones get the same score.  A model that has seen no
    label gives 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, network = shared.value
        for batch in slices(batches):
            scores = network.scores(pooled(batch.column("text"), vectors)) if network else np.full(len(batch), 0.5)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(scores), "predicted": pa.array((scores >= threshold).astype(np.int32))})

    return docs.select("doc_id", "text").mapInArrow(scored, schema_with(docs, ["doc_id"], "score double, predicted int"))
