"""Licences in texts, found by the Dice coefficient over word bigrams.

Spans of a text are compared with templates: short notices that name a licence, the
headers of source files, and whole licence texts.  A span may start at any word, inside
a line or across line breaks.  The Dice coefficient of two sets of bigrams is twice their
common part over the sum of their sizes.

How it scales.  Everything is a DataFrame expression on the rows as they are read,
without a shuffle.  A span that reaches the limit has a set share of its template's
bigrams.  So each template has a few words of which any such span has one, and texts
without any of them are dropped first.  The others are compared only with templates
of which they have that share.
"""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteforge.functions.columns import settle

# Short notices by which works name their licence, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", "Released under the Simplified BSD License."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", "Released under the New BSD License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "GPL-2.0-only": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3."],
    "LGPL-3.0-only": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "MPL-2.0": ["This work is subject to the terms of the Mozilla Public License, version 2.0."],
}

# Files named by SPDX identifier, with the whole text of a licence or the header it asks for.
TEXTS = Path(__file__).parent / "license_texts"


def known_licenses() -> dict[str, list[str]]:
    """The notices, headers and whole texts of each licence."""
    known = {name: list(texts) for name, texts in NOTICES.items()}
    for file in sorted(TEXTS.glob("*.txt")):
        known.setdefault(file.name.rsplit(".", 2)[0], []).append(file.read_text())
    return known


def words(text: Column) -> Column:
    """The words of a text, in lower case and without punctuation."""
    return F.filter(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), lambda w: w != "")


def bigrams(of: Column) -> Column:
    """The pairs of neighbouring words, in order."""
    return F.zip_with(F.slice(of, F.lit(1), F.greatest(F.size(of) - 1, F.lit(0))), F.slice(of, F.lit(2), F.size(of)), lambda a, b: F.concat_ws(" ", a, b))


def _marks(pairs: list[str], need: float) -> set[str]:
    """Words of which every span has one that shares ``need`` of the distinct ``pairs``; long words first, as they are rarer."""
    left, marks = set(pairs), set()
    while len(left) >= need:
        count = Counter(w for pair in left for w in set(pair.split(" ")))
        mark = max(count, key=lambda w: (min(len(w), 7) if w not in ("licensed", "license") else 6, count[w], w))
        marks.add(mark)
        left = {pair for pair in left if mark not in pair.split(" ")}
    return marks


def _spans(least: float) -> str:
    """SQL for the spans of ``pairs`` that are closest to the template ``t``.

    Along the text, a new bigram of the template earns a span 2 - least and any other one
    costs it least.  A span ends where its sum is highest before it falls to zero, or
    before the template's opening comes again.
    """
    enough = "size(s.seen) >= t.need"
    found = f"if({enough}, array_append(s.found, struct(s.start as start, s.stop as stop)), s.found)"
    left = f"(s.total - {least}D * (h.i - s.after))"
    state = "named_struct('start', {}, 'after', h.i + 1, 'total', {}, 'best', {}, 'stop', {}, 'seen', {}, 'found', {})"
    fresh = state.format("h.i", f"{2 - least}D", f"{2 - least}D", "h.i + 1", "array(h.pair)", found)
    total = f"({left} + {2 - least}D)"
    longer = state.format("s.start", total, f"greatest(s.best, {total})", f"if({total} > s.best, h.i + 1, s.stop)", "array_append(s.seen, h.pair)", "s.found")
    again = state.format("s.start", left, "s.best", "s.stop", "s.seen", "s.found")
    step = f"case when {left} <= 0 or ({enough} and h.pair = t.opening) then {fresh} when array_contains(s.seen, h.pair) then {again} else {longer} end"
    none = "named_struct('start', 0, 'after', 0, 'total', 0D, 'best', 0D, 'stop', 0, 'seen', cast(array() as array<string>), 'found', cast(array() as array<struct<start: int, stop: int>>))"
    hits = "filter(transform(pairs, (pair, i) -> struct(i, pair)), h -> array_contains(t.pairs, h.pair))"
    return f"aggregate({hits}, {none}, (s, h) -> {step}, s -> {found})"


def find_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None, least: float = 0.8) -> DataFrame:
    """The licence notices, headers and texts in each document.

    Returns ``doc_id``, ``line`` (where it starts, from 0), ``license``, ``dice`` and ``notice`` (the
    lines it touches, as they stand), one row for each span of words that reaches ``least``
    with a template.  Of spans that overlap, the one with most in common with its template
    counts, and of equals the first by name.  A null text has none, and neither
    have texts or templates of a single word.
    """
    spark = docs.sparkSession
    known = [(name, text) for name, texts in sorted((notices or known_licenses()).items()) for text in texts]
    rows = spark.createDataFrame(known, "license string, text string").select("license", bigrams(words(F.col("text"))).alias("pairs")).filter("size(pairs) > 0").collect()
    if not rows:
        return docs.selectExpr("doc_id", "0 line", "'' license", "0D dice", "'' notice").filter("false")
    templates, marks = [], set()
    for name, pairs in rows:
        distinct = list(dict.fromkeys(pairs))
        need = least / (2 - least) * len(distinct) - 1e-9
        marks |= _marks(distinct, need)
        templates.append((name, distinct, need, pairs[0] if pairs.count(pairs[0]) == 1 else None))
    table = spark.createDataFrame([(templates,)], "templates array<struct<license: string, pairs: array<string>, need: double, opening: string>>")

    marked = settle(docs.select("doc_id", "text", words(F.col("text")).alias("words")), ["words"])
    marked = marked.filter(F.arrays_overlap("words", F.array(*map(F.lit, sorted(marks)))))
    paired = settle(marked.select("doc_id", "text", bigrams(F.col("words")).alias("pairs")), ["pairs"]).crossJoin(F.broadcast(table))
    near = "filter(templates, t -> size(pairs) >= t.need and size(array_intersect(t.pairs, pairs)) >= t.need)"
    part = "slice(pairs, x.start + 1, x.stop - x.start)"
    spans = f"flatten(transform({near}, t -> transform({_spans(least)}, x -> struct(x.start, x.stop, t.license, size(t.pairs) as size, size(array_distinct({part})) as own, size(array_intersect({part}, t.pairs)) as common))))"
    measured = f"transform({spans}, x -> struct({least}D * (x.size + x.own) - 2 * x.common as rank, x.license, x.start, x.stop, 2 * x.common / (x.size + x.own) as dice))"
    found = settle(paired.select("doc_id", "text", F.expr(f"array_sort(filter({measured}, x -> x.dice >= {least}D))").alias("spans")), ["spans"]).filter("size(spans) > 0")
    # From the best span on, each is taken that overlaps none taken before.
    taken = "aggregate(spans, slice(spans, 1, 0), (kept, x) -> if(exists(kept, k -> k.start <= x.stop and x.start <= k.stop), kept, array_append(kept, x)))"
    lines = F.split("text", "\n")
    line_of = F.flatten(F.transform(lines, lambda line, i: F.array_repeat(i, F.size(words(line)))))
    placed = settle(found.select("doc_id", lines.alias("lines"), line_of.alias("line_of"), F.expr(taken).alias("spans")), ["lines", "line_of", "spans"])
    one = placed.select("doc_id", "lines", "line_of", F.explode("spans").alias("x"))
    return one.selectExpr("doc_id", "line_of[x.start] line", "x.license", "x.dice", "array_join(slice(lines, line_of[x.start] + 1, line_of[x.stop] - line_of[x.start] + 1), '\n') notice")
