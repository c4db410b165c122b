"""Collocations against plain counting, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from quoteforge.llm import collocations

DOCS = "doc_id long, text string, lang string, n long, words string"


def plain_collocations(rows, least, top=2000):
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", folded):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[a : a + n])) for n in range(1, 5) for a in range(len(words) - n + 1))
    frequent = {(lang, p): n for (lang, p), n in counts.items() if len(p) > 1 and n >= least}
    found = {}
    for (lang, p), a in frequent.items():
        held = [q for (other, q), n in frequent.items() if other == lang and len(q) > len(p) and 100 * n >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q)))]
        if not held:
            cuts = [(counts[lang, p[:k]], counts[lang, p[k:]]) for k in range(1, len(p))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), l, r))
    return {(lang, rank, p.decode(), -a, l, r, totals[lang], -score) for lang, kept in found.items() for rank, (score, a, p, l, r) in enumerate(sorted(kept)[:top], 1)}


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    words = ["In", "the", "boat", "Straße", "ÉTÉ", "été", "new", "YORK", "city", "hall", " ", "a-b", "x" * 30]
    prose = lambda n: "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", "\r\n", "\x0b"]) for _ in range(n))
    texts = [(prose(draw.randint(0, 120)), draw.choice(["en", "en", "de", None])) for _ in range(150)]
    texts += [("new york city hall " * 40, "en"), ("Tic tac toe; " * 30, "fr"), ("rare pair", "fr"), (None, "en"), ("", None), (" \t\n.", "de"), ("one", "it"), ("in the boat " * 3000, "und")]
    return [(i, text, lang, 1, "kept") for i, (text, lang) in enumerate(texts)]


@pytest.mark.parametrize(("least", "bits"), [(30, 25), (5, 11), (300, 12)])
def test_collocations_match_plain_counting(spark, rows, least, bits):
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    found = collocations.collocations(docs, least=least, bits=bits).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_collocations(rows, least)


def test_only_the_best_are_listed(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    assert set(map(tuple, collocations.collocations(docs, least=5, top=3, bits=16).collect())) == plain_collocations(rows, 5, 3)
    assert collocations.collocations(docs.filter("false"), bits=16).collect() == []


def test_a_window_is_shuffled_as_one_text(spark, rows):
    texts = spark.createDataFrame(rows, DOCS).select("lang", "text").fillna("und", ["lang"])
    windows = collocations._windows(texts, 4, 30, 16)
    assert windows.columns == ["lang", "w0", "w1", "w2", "w3", "n"]
    plan = windows._jdf.queryExecution().optimizedPlan().toString()
    grouped = next(line for line in plan.splitlines() if "Aggregate" in line)
    assert grouped.split("]")[0].count("#") == 2
