"""Language identification in two steps: first the family, then the language within it.

Texts are described by how often hashed three-byte sequences occur in them, in
whole texts.  One linear support vector machine per language family picks the
family.  Inside it, one machine for each pair of languages decides between the two,
and the language that wins most pairs is the prediction.  Closely related
languages thus get machines that look only at what tells them apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteforge.llm.tables import stored
from quoteforge.llm.words import slices, split

# Families of common languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "turkic": ["az", "kk", "ky", "tr", "tt", "uz"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "uralic": ["et", "fi", "hu"],
}
UNKNOWN = "und"


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def features_of(texts: pa.Array, size: int) -> np.ndarray:
    """A row of ``size`` numbers for each text: square roots of the shares of its hashed three-byte sequences."""
    words = split(texts, fold=True)
    spaced, starts = words.spaced()
    letters = np.frombuffer(b"  " + spaced, np.uint8).astype(np.uint32)
    mixed = (letters[:-2] | letters[1:-1] << np.uint32(8) | letters[2:] << np.uint32(16)) * np.uint32(2654435761)
    bins = (mixed >> np.uint32(8)) % np.uint32(size)
    lengths = np.diff(starts[words.first])
    counts = np.bincount(np.repeat(np.arange(len(texts)) * size, lengths) + bins, minlength=len(texts) * size).reshape(-1, size)
    return np.sqrt(counts / np.maximum(lengths, 1)[:, None])


def _described(size: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=1 << 20):
            rows = features_of(batch.column("text"), size)
            flat = pa.array(rows.ravel())
            yield pa.record_batch({"lang": batch.column("lang"), "features": pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * size), flat)})

    return describe


class LanguageModel:
    """Weights of the machines: each separates the languages or families of its first name from those of its second."""

    def __init__(self, languages: list[str], size: int) -> None:
        self.languages, self.size = languages, size
        self.families = sorted({family_of(x) for x in languages})
        self.names: list[tuple[str, str | None]] = []
        self.weights: list[np.ndarray] = []

    def add(self, name: tuple[str, str | None], weights: np.ndarray) -> None:
        self.names.append(name)
        self.weights.append(weights)

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and a certainty from 0 to 1 for each row of features."""
        if not self.languages:
            return np.zeros(len(features), int), np.zeros(len(features))
        margins = dict(zip(self.names, (np.column_stack([features, np.ones(len(features))]) @ np.array(self.weights).T).T)) if self.weights else {}
        nothing = np.zeros(len(features))
        of_family = np.array([margins.get((x, None), nothing) for x in self.families])
        family = of_family.argmax(axis=0)
        sure = 1 / (1 + np.exp(-2 * of_family.max(axis=0))) if len(self.families) > 1 else nothing + 1
        language = np.zeros(len(features), int)
        for i, name in enumerate(self.families):
            members = [k for k, x in enumerate(self.languages) if family_of(x) == name]
            # A pair is won by the sign of its margin; the margin itself only settles ties.
            won = {k: nothing.copy() for k in members}
            for a, b in combinations(members, 2):
                margin = margins[self.languages[a], self.languages[b]]
                share = 1 / (1 + np.exp(-2 * margin))
                won[a] += (margin > 0) + share / 1000
                won[b] += (margin <= 0) + (1 - share) / 1000
            best = np.array([won[k] for k in members]).argmax(axis=0)
            here = family == i
            language[here] = np.array(members)[best[here]]
            for a, b in combinations(range(len(members)), 2):
                share = 1 / (1 + np.exp(-2 * margins[self.languages[members[a]], self.languages[members[b]]]))
                sure = np.where(here & (best == a), np.minimum(sure, share), np.where(here & (best == b), np.minimum(sure, 1 - share), sure))
        return language, sure


def train(docs: DataFrame, per_language: int = 1000, size: int = 1024, steps: int = 20) -> LanguageModel:
    """Fit the machines on labelled documents (``doc_id``, ``text``, ``lang``).

    About ``per_language`` documents of each language are used, chosen by a hash of
    their id; rows without a text or a language are not.
    """
    labelled = docs.filter("text is not null and lang is not null and doc_id is not null")
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    model = LanguageModel(sorted(counts), size)
    if len(counts) < 2:
        return model
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])[F.col("lang")]
    rows = stored(labelled.filter(place < share).select("lang", "text").mapInArrow(_described(size), "lang string, features array<double>")).coalesce(4)
    rows = rows.withColumn("features", array_to_vector("features"))

    def machine(name: tuple[str, str | None], first: list[str], second: list[str]) -> None:
        chosen = rows.filter(F.col("lang").isin(first + second)).withColumn("label", F.col("lang").isin(first).cast("double"))
        fitted = LinearSVC(maxIter=steps, regParam=1e-4, standardization=False).fit(chosen)
        model.add(name, np.append(fitted.coefficients.toArray(), fitted.intercept))

    if len(model.families) > 1:
        for name in model.families:
            inside = [x for x in model.languages if family_of(x) == name]
            machine((name, None), inside, [x for x in model.languages if x not in inside])
    for a, b in combinations(model.languages, 2):
        if family_of(a) == family_of(b):
            machine((a, b), [a], [b])
    return model


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of each document, from its text alone.

    A text that is null or has no letter is ``und`` with score 0, as is every text
    if the model has learned no language.  Each row given is one row returned.
    """

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=1 << 20):
            language, sure = model.predict(features_of(batch.column("text"), model.size))
            names = np.array([*model.languages, UNKNOWN], object)
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False) & bool(model.languages)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "lang_pred": pa.array(names[np.where(lettered, language, len(model.languages))], pa.string()),
                "score": pa.array(np.where(lettered, sure, 0.0)),
            })

    lettered = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))
    return docs.select("doc_id", "text", lettered.alias("lettered")).mapInArrow(named, "doc_id long, lang_pred string, score double")
